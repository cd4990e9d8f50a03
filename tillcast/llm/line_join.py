"""Generate candidate pairs of similar lines using the PPJoin filters (Xiao et al., 2008).

- Prefix filter: similar lines share one of their rarest words, so a line is indexed under each.
- Length and positional filters: both lines must have enough words left from the first shared word
  onward. A posting stores this bound as ``reach``, the maximum size of a matching line.
- Bitmap filter (Sandes et al., 2020): the Hamming distance between two signatures is a lower
  bound on the number of words in which the lines differ.

The filters produce no false negatives. Postings are shuffled in compressed blocks to fixed-size
buckets, and the posting lists of very frequent words are sharded to limit skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, size

from tillcast.llm import buffers
from tillcast.llm.line_sketches import LINE_KEY, signature_word_count
from tillcast.llm.shipping import broadcast_object
from tillcast.operators import skew
from tillcast.sources import scratch

EARLIER_LINE_KEY = [f"earlier_{name}" for name in LINE_KEY]

_PACKED_POSTINGS_SCHEMA = "size_class int, bucket int, packed binary"
_PAIRS_SCHEMA = """doc long, variant int, line_no int,
    earlier_doc long, earlier_variant int, earlier_line_no int, has_more boolean"""
_BUCKET_BYTES = 16 * 2**20
_MAX_SPLIT_WORDS = 2**20
_WORD_FILTER_SIZE = 2**22
_SKETCH_BATCH_BYTES = 2 * 2**20
_PAIR_BATCH_SIZE = 2**18
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class _BucketLayout:
    """Bucket counts per size class and shard counts per sharded word."""

    buckets: dict[int, int]
    split_words: np.ndarray
    shard_counts: np.ndarray

    def shards_of(self, words: np.ndarray) -> np.ndarray:
        n_shards = np.ones(len(words), np.int64)
        split_indices = np.flatnonzero(np.isin(words, self.split_words))
        n_shards[split_indices] = self.shard_counts[
            np.searchsorted(self.split_words, words[split_indices])
        ]
        return n_shards


class LineSimilarityJoin:
    """Self-joins a staged table of sketches to find earlier candidate matches for each line."""

    def __init__(self, sketches: DataFrame, threshold: Fraction, shard_postings: int):
        self._sketches = sketches
        self._threshold = threshold
        posting_counts = dict(
            sketches.groupBy("size_class").agg(F.sum(size("prefix"))).collect()
        )
        bucket_counts = {
            size_class: 1 + count * _posting_dtype(size_class).itemsize // _BUCKET_BYTES
            for size_class, count in posting_counts.items()
        }
        shard_size = max(
            shard_postings, sum(posting_counts.values()) // _MAX_SPLIT_WORDS
        )
        self._common = sketches.filter("n_common > 0").selectExpr(
            *LINE_KEY, "explode(slice(prefix, -n_common, n_common)) AS word"
        )
        self._split = (
            self._common.groupBy("word").count().filter(col("count") > shard_size)
        )
        words, counts = (
            column.to_numpy() for column in self._split.toArrow().sort_by("word")
        )
        layout = _BucketLayout(bucket_counts, words, -(-counts // shard_size))
        self._layout = broadcast_object(sketches.sparkSession, layout)
        self._splits = len(words) > 0

    def partly_searched(self) -> DataFrame:
        """Return the lines for which the all-lines search probes only one shard of some word."""
        if not self._splits:
            return self._sketches.select(*LINE_KEY).limit(0)
        return self._common.join(broadcast(self._split), "word", "semi").select(
            *LINE_KEY
        )

    def candidates(self, quota: int, lines: DataFrame | None = None) -> DataFrame:
        """Stage and return the (``LINE_KEY``, ``EARLIER_LINE_KEY``) pairs that pass all filters.

        Each line gets the first ``quota`` candidates per word, and ``has_more`` marks searches
        that stopped at this limit. If ``lines`` is given, only those lines are used as probes,
        and they search every shard.
        """
        pack = partial(_pack_postings, layout=self._layout, threshold=self._threshold)
        sketches = self._sketches.drop("is_guest", "n_common")
        if lines is None:
            # Size classes are independent, so search them in two passes to reduce peak disk usage.
            subsets = (
                sketches.filter(f"size_class {predicate}")
                for predicate in ("= 0", "> 0")
            )
            bundles = (
                df.mapInArrow(partial(pack, asks=True), _PACKED_POSTINGS_SCHEMA)
                for df in subsets
            )
            return reduce(
                DataFrame.union, (self._searched(df, quota) for df in bundles)
            )
        probes = scratch.stage_as_parquet(
            skew.skew_join(sketches, lines, LINE_KEY, "semi"), "askers"
        )
        pack_index = partial(pack, asks=False, wanted=_broadcast_word_filter(probes))
        probe_postings = probes.mapInArrow(
            partial(pack, asks=True, every_shard=True), _PACKED_POSTINGS_SCHEMA
        )
        return self._searched(
            sketches.mapInArrow(pack_index, _PACKED_POSTINGS_SCHEMA).union(
                probe_postings
            ),
            quota,
        )

    def _searched(self, bundles: DataFrame, quota: int) -> DataFrame:
        search = partial(_search_bucket, threshold=self._threshold, quota=quota)
        pairs = bundles.groupBy("size_class", "bucket").applyInArrow(
            lambda bucket: search(bucket), _PAIRS_SCHEMA
        )
        distinct_pairs = pairs.groupBy(*LINE_KEY, *EARLIER_LINE_KEY).agg(
            F.max("has_more").alias("has_more")
        )
        return scratch.stage_as_parquet(distinct_pairs, "pairs")


def _broadcast_word_filter(sketches: DataFrame) -> Broadcast:
    """Broadcast a fixed-size filter of (prefix word, size class) pairs; allows false positives."""
    words = sketches.select(explode("prefix").alias("word"), "size_class")
    slots = (
        words.selectExpr(f"pmod(word ^ size_class, {_WORD_FILTER_SIZE})")
        .distinct()
        .toArrow()
    )
    word_filter = np.zeros(_WORD_FILTER_SIZE, bool)
    word_filter[slots[0].to_numpy()] = True
    return sketches.sparkSession.sparkContext.broadcast(word_filter)


def _posting_dtype(size_class: int) -> np.dtype:
    return np.dtype(
        [
            ("signature", "<u8", (signature_word_count(size_class),)),
            ("doc", "<i8"),
            ("variant", "<i4"),
            ("line_no", "<i4"),
            ("cell", "<u4"),
            ("size", "<i4"),
            ("reach", "<i4"),
            ("asks", "<i4"),
        ]
    )


def _pack_postings(
    batches: Iterator[pa.RecordBatch],
    layout: Broadcast,
    threshold: Fraction,
    asks: bool,
    every_shard: bool = False,
    wanted: Broadcast | None = None,
) -> Iterator[pa.RecordBatch]:
    for batch in buffers.rebatch_by_bytes(batches, "signature", _SKETCH_BATCH_BYTES):
        size_classes = batch["size_class"].to_numpy()
        for size_class in np.unique(size_classes).tolist():
            sketches = batch.filter(size_classes == size_class)
            row_indices, words, max_sizes = _extract_prefix_words(sketches, threshold)
            if wanted is not None:
                mask = wanted.value[(words ^ size_class) % _WORD_FILTER_SIZE]
                row_indices, words, max_sizes = (
                    row_indices[mask],
                    words[mask],
                    max_sizes[mask],
                )
            lines = _build_line_records(sketches, size_class, asks)
            n_shards = layout.value.shards_of(words)
            if every_shard:
                row_indices, words, max_sizes = (
                    np.repeat(a, n_shards) for a in (row_indices, words, max_sizes)
                )
                shard_ids = buffers.concat_ranges(0, n_shards)
            else:
                shard_ids = (lines["doc"] ^ lines["variant"] ^ lines["line_no"])[
                    row_indices
                ] % n_shards
            cells = (words + shard_ids * _HASH_MULTIPLIER).astype(np.uint32)
            buckets = (cells % layout.value.buckets[size_class]).astype(np.int32)
            order = np.argsort(buckets)
            postings = lines.take(row_indices[order])
            postings["cell"], postings["reach"] = cells[order], max_sizes[order]
            bucket_ids, starts = np.unique(buckets[order], return_index=True)
            parts = (
                postings[start:end] for start, end in pairwise([*starts, len(order)])
            )
            yield pa.record_batch(
                {
                    "size_class": np.full(len(bucket_ids), size_class, np.int32),
                    "bucket": bucket_ids,
                    "packed": pa.array(map(buffers.pack_records, parts), pa.binary()),
                }
            )


def _build_line_records(
    sketches: pa.RecordBatch, size_class: int, asks: bool
) -> np.ndarray:
    lines = np.zeros(sketches.num_rows, _posting_dtype(size_class))
    for name in (*LINE_KEY, "size"):
        lines[name] = sketches[name]
    signatures = buffers.to_flat_bytes(sketches["signature"])[0].view("<u8")
    lines["signature"], lines["asks"] = signatures.reshape(len(lines), -1), asks
    return lines


def _extract_prefix_words(
    sketches: pa.RecordBatch, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return the row index, hash and maximum match size (``reach``) of each prefix word."""
    numer, denom = threshold.as_integer_ratio()
    lengths = sketches["prefix"].value_lengths().to_numpy()
    row_indices = np.repeat(np.arange(sketches.num_rows), lengths)
    sizes = sketches["size"].to_numpy()[row_indices]
    n_remaining = sizes - buffers.concat_ranges(
        sketches["n_unique"].to_numpy(), lengths
    )
    return (
        row_indices,
        sketches["prefix"].flatten().to_numpy(),
        n_remaining * (numer + denom) // numer - sizes,
    )


def _search_bucket(bundles: pa.Table, threshold: Fraction, quota: int) -> pa.Table:
    dtype = _posting_dtype(bundles["size_class"][0].as_py())
    parts = [
        buffers.unpack_records(packed.as_py(), dtype) for packed in bundles["packed"]
    ]
    postings = np.concatenate(parts)
    postings = postings.take(
        np.lexsort([postings[name] for name in (*LINE_KEY[::-1], "cell")])
    )
    later, earlier, has_more = _find_candidate_pairs(postings, threshold, quota)
    columns = [postings[name][side] for side in (later, earlier) for name in LINE_KEY]
    return pa.table([*columns, has_more], [*LINE_KEY, *EARLIER_LINE_KEY, "has_more"])


def _find_candidate_pairs(
    postings: np.ndarray, threshold: Fraction, quota: int
) -> tuple[np.ndarray, ...]:
    """Scan each probe's posting list (``cell``) from the start, in growing strides, for matches."""
    numer, denom = threshold.as_integer_ratio()
    sizes, max_sizes, signatures = (
        postings[name].copy() for name in ("size", "reach", "signature")
    )
    cell_starts = _find_run_starts(postings["cell"])
    n_earlier = (
        _find_run_starts(*(postings[name] for name in ("cell", *LINE_KEY)))
        - cell_starts
    )
    n_found = np.zeros(len(postings), np.int64)
    has_more = np.zeros(len(postings), bool)
    pairs = [np.empty((2, 0), np.int64)]
    active = np.flatnonzero((postings["asks"] != 0) & (n_earlier > 0))
    n_scanned = 0
    while len(active):
        stride = max(
            1, min(n_scanned, _PAIR_BATCH_SIZE // (len(active) * signatures.shape[1]))
        )
        scan_lengths = np.minimum(stride, n_earlier[active] - n_scanned)
        later = np.repeat(active, scan_lengths)
        earlier = buffers.concat_ranges(cell_starts[active] + n_scanned, scan_lengths)
        size_mask = (sizes[earlier] <= max_sizes[later]) & (
            sizes[later] <= max_sizes[earlier]
        )
        later = later[size_mask]
        earlier = earlier[size_mask]
        diff_bits = signatures.take(later, axis=0) ^ signatures.take(earlier, axis=0)
        diff_bound = (sizes[later].astype(np.int64) + sizes[earlier]) * (denom - numer)
        bitmap_mask = (
            np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64) * (numer + denom)
            <= diff_bound
        )
        later = later[bitmap_mask]
        earlier = earlier[bitmap_mask]
        within_quota = (
            n_found[later] + np.arange(len(later)) - _find_run_starts(later) < quota
        )
        pairs.append(np.stack([later[within_quota], earlier[within_quota]]))
        np.add.at(n_found, later, 1)
        n_scanned += stride
        active = active[n_earlier[active] > n_scanned]
        quota_reached = n_found[active] >= quota
        has_more[active[quota_reached]] = True
        active = active[~quota_reached]
    later, earlier = np.concatenate(pairs, axis=1)
    return later, earlier, has_more[later] | (n_found[later] > quota)


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the start index of its run of consecutive equal rows."""
    starts = np.arange(len(columns[0]))
    starts[1:] *= np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.maximum.accumulate(starts)
