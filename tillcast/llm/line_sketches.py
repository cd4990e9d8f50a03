"""Per-line sketches for the similarity join: set size, rarest-word prefix and bitmap signature.

Lines are identified by ``LINE_KEY``, which sorts in corpus order. They are compared within size
classes whose bounds double, and the signature width grows with the class. A line that could match
one in the next class gets a second sketch in that class, flagged with ``is_guest``.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from tillcast.llm import buffers

DOCUMENT_KEY = ["doc", "variant"]
LINE_KEY = [*DOCUMENT_KEY, "line_no"]

_SKETCH_SCHEMA = """doc long, variant int, line_no int, digest binary, size int, size_class int,
    is_guest boolean, signature binary, n_unique int, n_common int, prefix array<int>"""
_BASE_CLASS_SIZE = 80
_MAX_SIGNATURE_CLASS = 6
_COUNTER_SHAPE = (256, 2**14)
_TEXT_BATCH_BYTES = 2**20
# Each word's sort key packs its line index, frequency level and hash into one integer.
_LINE_SHIFT, _LEVEL_SHIFT = 48, 40
_MAX_LINES_PER_BATCH = 2 ** (64 - _LINE_SHIFT)


def signature_word_count(size_class: np.ndarray | int) -> np.ndarray | int:
    """Return the signature width of a size class, in 64-bit words."""
    return 1 << np.minimum(size_class, _MAX_SIGNATURE_CLASS)


def sketch_lines(texts: DataFrame, threshold: Fraction, common_count: int) -> DataFrame:
    """Compute sketches for all non-blank lines in ``texts`` (doc, variant, text).

    ``size`` is the number of distinct words in a line. Sorted rarest first, the first ``n_unique``
    occur nowhere else. ``prefix`` holds the hashes of the words that follow, at least one of which
    any similar line must share. Only the last ``n_common`` prefix words can occur ``common_count``
    times or more. Identical lines have the same ``digest``, and each word toggles one bit of
    ``signature``.
    """
    terminated = texts.withColumn("text", concat("text", lit("\n")))
    levels = texts.sparkSession.sparkContext.broadcast(
        _compute_frequency_levels(terminated)
    )
    sketch_fn = partial(
        _sketches,
        levels=levels,
        threshold=threshold,
        common=_quantize_counts(common_count),
    )
    return terminated.mapInArrow(sketch_fn, _SKETCH_SCHEMA)


def _quantize_counts(counts: np.ndarray | int) -> np.ndarray:
    return (4 * np.log2(np.maximum(counts, 1))).astype(np.uint8)


def _compute_frequency_levels(texts: DataFrame) -> np.ndarray:
    """Compute log-scaled corpus word counts in a 4 MB table, regardless of vocabulary size.

    Hash collisions overestimate word frequencies. Any ordering that is consistent across lines
    yields the same matches, so collisions only affect performance.
    """
    schema = "row long, packed binary"
    partial_counts = texts.select("text").mapInArrow(_count_words, schema)
    level_rows = partial_counts.repartition("row").mapInArrow(_merge_counts, schema)
    levels = np.zeros(_COUNTER_SHAPE, np.uint8)
    for row, packed in level_rows.collect():
        levels[row] = np.frombuffer(packed, np.uint8)
    return levels.ravel()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_COUNTER_SHAPE, np.uint32)
    for batch in buffers.rebatch_by_bytes(batches, "text", _TEXT_BATCH_BYTES):
        _, hashes = _words(buffers.to_flat_bytes(batch["text"])[0])
        np.add.at(counts.ravel(), _counter_index(hashes), np.uint32(1))
    if len(nonzero_rows := np.flatnonzero(counts.any(axis=1))):
        packed = [buffers.pack_records(counts[row]) for row in nonzero_rows]
        yield pa.record_batch({"row": nonzero_rows, "packed": packed})


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for row, packed in zip(batch["row"].to_pylist(), batch["packed"], strict=True):
            counts = buffers.unpack_records(packed.as_py(), np.dtype(np.uint32))
            totals[row] = totals.get(row, np.int64(0)) + counts
    if totals:
        packed = [_quantize_counts(counts).tobytes() for counts in totals.values()]
        yield pa.record_batch({"row": list(totals), "packed": packed})


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_COUNTER_SHAPE[0] * _COUNTER_SHAPE[1] - 1)


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of each word. ``data`` must end with whitespace."""
    is_space = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    starts, ends = np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T
    return starts, buffers.hash_spans(data, starts, ends - starts)


def _sketches(
    batches: Iterator[pa.RecordBatch],
    levels: Broadcast,
    threshold: Fraction,
    common: int,
) -> Iterator[pa.RecordBatch]:
    for batch in buffers.rebatch_by_bytes(batches, "text", _TEXT_BATCH_BYTES):
        data, offsets = buffers.to_flat_bytes(batch["text"])
        line_starts = np.concatenate([[0], np.flatnonzero(data == ord("\n")) + 1])
        first_lines = np.searchsorted(line_starts, offsets)
        word_starts, hashes = _words(data)
        first_words = np.searchsorted(word_starts, line_starts)
        nonblank_lines = np.flatnonzero(np.diff(first_words))
        for start in range(0, len(nonblank_lines), _MAX_LINES_PER_BATCH):
            lines = nonblank_lines[start : start + _MAX_LINES_PER_BATCH]
            doc_rows = np.searchsorted(first_lines, lines, "right") - 1
            spans = zip(
                line_starts[lines].tolist(),
                line_starts[lines + 1].tolist(),
                strict=True,
            )
            line_ids = {
                **{name: batch[name].take(doc_rows) for name in DOCUMENT_KEY},
                "line_no": (lines - first_lines[doc_rows]).astype(np.int32),
                "digest": [
                    xxhash.xxh128_digest(data[begin:end]) for begin, end in spans
                ],
            }
            word_keys = _sort_by_rarity(
                hashes[first_words[lines[0]] : first_words[lines[-1] + 1]],
                first_words[lines + 1] - first_words[lines],
                levels.value,
            )
            yield _sketch_batch(pa.record_batch(line_ids), word_keys, threshold, common)


def _sort_by_rarity(
    hashes: np.ndarray, word_counts: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    """Return deduplicated word keys, sorted by line and then rarest first.

    ``hashes`` covers consecutive lines, and ``word_counts`` gives the number of words in each.
    """
    word_keys = hashes >> (64 - _LEVEL_SHIFT)
    word_keys |= levels[_counter_index(hashes)].astype(np.uint64) << _LEVEL_SHIFT
    word_keys |= np.repeat(
        np.arange(len(word_counts), dtype=np.uint64) << _LINE_SHIFT, word_counts
    )
    word_keys.sort()
    return word_keys[np.concatenate([[True], word_keys[1:] != word_keys[:-1]])]


def _sketch_batch(
    line_ids: pa.RecordBatch, word_keys: np.ndarray, threshold: Fraction, common: int
) -> pa.RecordBatch:
    numer, denom = threshold.as_integer_ratio()
    line_keys = np.arange(line_ids.num_rows, dtype=np.uint64) << _LINE_SHIFT
    starts, shared_starts, common_starts = (
        np.searchsorted(word_keys, line_keys | int(level) << _LEVEL_SHIFT)
        for level in (0, 1, common)
    )
    sizes = np.diff(starts, append=len(word_keys))
    class_limits = _BASE_CLASS_SIZE << np.arange(32)
    own_classes = np.searchsorted(class_limits, sizes)
    n_classes = np.searchsorted(class_limits, sizes * denom // numer) - own_classes + 1

    line = np.repeat(np.arange(len(sizes)), n_classes)
    size_class = buffers.concat_ranges(own_classes, n_classes)
    start = starts[line]
    size = sizes[line]
    is_guest = size_class > own_classes[line]
    min_match_size = np.where(
        is_guest, class_limits[size_class - 1] + 1, -(-size * numer // denom)
    )
    min_overlap = -(-(size + min_match_size) * numer // (numer + denom))
    prefix_end = start + size - min_overlap + 1
    prefix_lengths = np.maximum(prefix_end - shared_starts[line], 0)
    prefixes = word_keys[
        buffers.concat_ranges(shared_starts[line], prefix_lengths)
    ].astype(np.int32)

    bit_widths = 64 * signature_word_count(size_class)
    bit_offsets = buffers.lengths_to_offsets(bit_widths)
    bit_indices = word_keys.view(np.int64)[
        buffers.concat_ranges(start, size)
    ] & np.repeat(bit_widths - 1, size)
    bit_counts = np.bincount(
        bit_indices + np.repeat(bit_offsets[:-1], size), minlength=bit_offsets[-1]
    )
    return pa.record_batch(
        {
            **dict(
                zip(line_ids.column_names, line_ids.take(line).columns, strict=True)
            ),
            "size": size.astype(np.int32),
            "size_class": size_class.astype(np.int32),
            "is_guest": is_guest,
            "signature": buffers.from_flat_bytes(
                np.packbits(bit_counts.astype(np.uint8) & 1), bit_offsets // 8
            ),
            "n_unique": (shared_starts[line] - start).astype(np.int32),
            "n_common": np.clip(
                prefix_end - common_starts[line], 0, prefix_lengths
            ).astype(np.int32),
            "prefix": pa.ListArray.from_arrays(
                buffers.lengths_to_offsets(prefix_lengths), prefixes
            ),
        }
    )
