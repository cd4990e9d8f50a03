"""Read and write token ids as Simple-8b shard files, sorted by ascending ``doc_id``.

A shard file has the following sections, all stored as little-endian 64-bit integers:

=========  =====================================================================
words      The encoded token ids of all documents, concatenated.
escapes    Values too wide to fit in a word.
blocks     Token, word and escape offsets of each block, plus a final end entry.
documents  Per document: its id, a validity flag for the id, and its token count.
footer     Counts of words, escapes, block rows and documents; a magic number.
=========  =====================================================================

The ``manifest`` Parquet table in the same directory lists the files in order with their starting
token offsets. Each task attempt writes a unique file, which is committed only by being listed in
the manifest, so a lost executor leaves at most an orphaned file that is never read.
"""

import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.llm import buffers, corpus, simple8b, task_files
from tillcast.llm.buffers import TOKEN_ID_DTYPE
from tillcast.llm.scans import with_prefix_aggregates
from tillcast.llm.shipping import broadcast_object
from tillcast.sources import files, scratch

_MAGIC = int.from_bytes(b"SIMPLE8B", "little")
_TEXT_BATCH_BYTES = 4 * 2**20
_TOKEN_BATCH_SIZE = 2**19


def write_token_shards(
    docs: DataFrame,
    encoder: Callable[[pa.Array], pa.Array],
    folder: str,
    block_ids: int = 256,
) -> None:
    """Tokenize ``docs`` and write the token ids to a new ``folder`` on storage shared by executors.

    ``encoder`` maps texts to binary values of little-endian unsigned 32-bit ids. Texts are sorted
    before encoding because they are smaller than their token ids.

    Null text is treated as empty. Null document ids sort first, and rows with the same id are
    ordered by text. Other columns are ignored, and empty input produces no shard files.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token shards")
    write_partition = partial(
        _write_shard,
        encoder=broadcast_object(spark, encoder),
        folder=files.qualify_path(spark, folder),
        block_ids=block_ids,
    )
    shards = (
        docs.select(col("doc_id").cast("long"), corpus.text_or_empty().alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, "shard long, file string, n_tokens long")
    )
    manifest = with_prefix_aggregates(
        scratch.stage_as_parquet(shards, "shards"),
        [],
        ["shard"],
        sums={"start": col("n_tokens")},
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    files.require_path(
        spark, f"{folder}/manifest/_SUCCESS", "complete manifest of token shards"
    )
    manifest = spark.read.parquet(f"{folder}/manifest")
    read_partition = partial(_read_shards, folder=files.qualify_path(spark, folder))
    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "shard"
    )
    return partitioned_manifest.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class ShardReader:
    """Random-access reader for an open shard file."""

    def __init__(self, file: pa.NativeFile):
        footer = task_files.read_array(file, "<i8", 5, max(file.size() - 5 * 8, 0))
        n_words, n_escapes, n_blocks, n_docs, magic = footer
        if magic != _MAGIC:
            raise ValueError("not a token shard, or one that was cut short")
        tables_offset = 8 * (n_words + n_escapes)
        tables = task_files.read_array(
            file, "<i8", 3 * (n_blocks + n_docs), tables_offset
        ).reshape(-1, 3)
        doc_ids, has_id, lengths = tables[n_blocks:].T
        self.doc_ids = pa.array(doc_ids, mask=has_id == 0)
        self.offsets = buffers.lengths_to_offsets(lengths)
        self._file = file
        self._n_words = n_words
        self._blocks = tables[:n_blocks].T.copy()

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        token_offsets, word_offsets, escape_offsets = self._blocks
        first = np.searchsorted(token_offsets, start, "right") - 1
        last = np.searchsorted(token_offsets, end)
        read_uint64 = partial(task_files.read_array, self._file, "<u8")
        values = simple8b.decode(
            read_uint64(
                word_offsets[last] - word_offsets[first], 8 * word_offsets[first]
            ),
            read_uint64(
                escape_offsets[last] - escape_offsets[first],
                8 * (self._n_words + escape_offsets[first]),
            ),
        )
        return values[start - token_offsets[first] : end - token_offsets[first]]


def _write_shard(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, folder: str, block_ids: int
) -> Iterator[pa.RecordBatch]:
    batches = buffers.rebatch_by_bytes(batches, "text", _TEXT_BATCH_BYTES)
    if (first_batch := next(batches, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.s8b"
    escapes = []
    blocks = [np.zeros((1, 3), np.int64)]
    documents = []
    with task_files.create(f"{folder}/{file_name}") as file:
        for batch in chain([first_batch], batches):
            data, offsets = buffers.to_flat_bytes(encoder.value(batch["text"]))
            encoded = simple8b.encode(data.view(TOKEN_ID_DTYPE), block_ids)
            file.write(encoded.words.astype("<u8"))
            escapes.append(encoded.escapes)
            blocks.append(encoded.blocks)
            doc_ids, lengths = (
                batch["doc_id"],
                np.diff(offsets) // TOKEN_ID_DTYPE.itemsize,
            )
            documents.append(
                np.column_stack([doc_ids.fill_null(0), doc_ids.is_valid(), lengths])
            )
        blocks, documents = np.concatenate(blocks).cumsum(axis=0), np.concatenate(
            documents
        )
        n_tokens, n_words, n_escapes = blocks[-1]
        footer = np.array([n_words, n_escapes, len(blocks), len(documents), _MAGIC])
        for section in (np.concatenate(escapes), blocks, documents, footer):
            file.write(section.astype("<i8").tobytes())
    yield pa.record_batch(
        {"shard": [shard_id], "file": [file_name], "n_tokens": [n_tokens]}
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with task_files.open_input(f"{folder}/{shard['file']}") as file:
            reader = ShardReader(file)
            for start, end in buffers.iter_row_ranges(
                reader.offsets, _TOKEN_BATCH_SIZE
            ):
                offsets = reader.offsets[start : end + 1]
                ids = reader.ids(offsets[0], offsets[-1]).astype(TOKEN_ID_DTYPE)
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:end],
                        "start": shard["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": buffers.from_flat_bytes(
                            ids, (offsets - offsets[0]) * ids.itemsize
                        ),
                    }
                )
