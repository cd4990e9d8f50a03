"""SentencePiece encoding and decoding, with words deduplicated across the corpus before encoding.

If no piece has a whitespace marker after another character, a text's token ids are the
concatenated ids of its marker-prefixed words. Each distinct word is therefore tokenized only once:

1. Documents are packed into blocks, and each block lists its distinct words.
2. The word lists are hash-partitioned into buckets. Each bucket tokenizes its words once and
   returns the ids for each list in the same order.
3. The encoded lists are joined back to their blocks and mapped to the original word positions.

Even the most frequent word is shuffled only once per block, so there are no hot keys. Word lists
are shuffled compressed rather than as one row per word.
"""

import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, collect_set, struct
from sentencepiece import SentencePieceProcessor

from tillcast.errors import MalformedModelError
from tillcast.llm import buffers, corpus
from tillcast.llm.buffers import TOKEN_ID_DTYPE
from tillcast.llm.chunks import Chunks

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_WORD_LISTS_SCHEMA = "block string, bucket int, packed binary"
_WORD_BATCH_SIZE = 2**17


class PieceModel:
    """A SentencePiece model, read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, model_file: str | Path):
        model_bytes = Path(model_file).read_bytes()
        _require_word_pieces(
            SentencePieceProcessor(model_proto=model_bytes), model_file
        )
        self._content = spark.sparkContext.broadcast(model_bytes)

    def encode(
        self,
        docs: DataFrame,
        block_bytes: int = 16 * 2**20,
        buckets: int | None = None,
        decode: bool = False,
    ) -> DataFrame:
        """Encode each row of ``docs`` to ``doc_id`` and ``ids``, matching SentencePiece exactly.

        ``ids`` holds little-endian unsigned 32-bit integers, starting with BOS and ending with
        EOS; a null or empty text yields only those two. Texts are never truncated. Duplicate rows
        and rows with null ids are preserved, other columns are ignored, and empty input gives no
        rows. A task holds the distinct words of one bucket in memory; ``buckets`` defaults to the
        number of shuffle partitions. With ``decode``, a ``decoded`` column is added in the same
        pass, so an encode/decode round trip does not need a second Python worker.
        """
        corpus.limit_arrow_batch_size(docs)
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        buckets = buckets or n_partitions
        texts = docs.select(
            col("doc_id").cast("long"), corpus.text_or_empty().alias("text")
        )
        # Sort so that a retried task produces the same blocks.
        blocks = (
            texts.sortWithinPartitions("doc_id", "text")
            .mapInArrow(
                partial(_blocks, model=self._content, size=block_bytes),
                "block string, doc_ids array<long>, texts binary",
            )
            .repartition(n_partitions, "block")
        )
        encoded_lists = (
            blocks.mapInArrow(
                partial(_emit_word_lists, buckets=buckets), _WORD_LISTS_SCHEMA
            )
            .repartition(n_partitions, "bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(
                partial(_encode_word_lists, model=self._content), _WORD_LISTS_SCHEMA
            )
        )
        lists_by_block = encoded_lists.groupBy("block").agg(
            collect_set(struct("bucket", "packed"))
        )
        return blocks.join(lists_by_block, "block", "left").mapInArrow(
            partial(
                _assemble_documents, model=self._content, buckets=buckets, decode=decode
            ),
            "doc_id long, ids binary" + ", decoded string" * decode,
        )

    def decoded(self, ids: Column | str) -> Column:
        """Decode an ``ids`` column produced by ``encode`` back to text. Null input gives null."""
        model = self._content

        @arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            processor = SentencePieceProcessor(model_proto=model.value)
            return (_decode_ids(batch, processor) for batch in batches)

        return decode(ids)


class _WordEncodingCache(dict):
    """A cache of packed token ids by word, filled on first use.

    Each word starts with its whitespace markers, represented as spaces.
    """

    def __init__(self, processor: SentencePieceProcessor):
        marker_ids = [processor.piece_to_id(_SPACE_MARKER)]
        super().__init__({b" ": np.array(marker_ids, TOKEN_ID_DTYPE).tobytes()})
        self._processor = processor

    def ids(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids for an array of distinct words."""
        words = words.to_pylist()
        if uncached := [word for word in words if word not in self]:
            # Strip the first marker, because SentencePiece adds it back.
            encoded = self._processor.encode(
                [word[1:].decode() for word in uncached], num_threads=1
            )
            id_lists = pa.array(encoded, pa.list_(pa.uint32()))
            offsets = id_lists.offsets.to_numpy() * TOKEN_ID_DTYPE.itemsize
            packed = buffers.from_flat_bytes(
                id_lists.values.to_numpy().astype(TOKEN_ID_DTYPE), offsets
            )
            self.update(zip(uncached, packed.to_pylist(), strict=True))
        return pa.array([self[word] for word in words], pa.binary())


def _require_word_pieces(
    processor: SentencePieceProcessor, model_path: str | Path
) -> None:
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    if invalid_pieces := [
        piece
        for piece in pieces
        if re.search(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}", piece)
    ]:
        raise MalformedModelError(
            f"{model_path} has pieces that cross white space: {invalid_pieces[:3]}"
        )
    if processor.normalize("a") != f"{_SPACE_MARKER}a":
        raise MalformedModelError(
            f"{model_path} does not mark the first word of a text"
        )
    if min(processor.bos_id(), processor.eos_id()) < 0:
        raise MalformedModelError(f"{model_path} lacks a begin or an end id")


def _blocks(
    batches: Iterator[pa.RecordBatch], model: Broadcast, size: int
) -> Iterator[pa.RecordBatch]:
    """Normalise texts and pack them into blocks keyed by a content hash."""
    processor = SentencePieceProcessor(model_proto=model.value)
    for batch in buffers.rebatch_by_bytes(batches, "text", size):
        normalized = (
            processor.normalize(text.as_py()).replace(_SPACE_MARKER, " ")
            for text in batch["text"]
        )
        texts = buffers.pack_strings(pa.array(normalized, pa.string()))
        doc_ids = batch["doc_id"].to_pylist()
        block_id = xxhash.xxh128_hexdigest(repr(doc_ids).encode() + texts)
        doc_ids = pa.array([doc_ids], pa.list_(pa.int64()))
        yield pa.record_batch(
            {"block": [block_id], "doc_ids": doc_ids, "texts": [texts]}
        )


def _partition_words(words: pa.Array, buckets: int) -> dict[int, np.ndarray]:
    """Hash-partition ``words`` and return the word indices for each non-empty bucket."""
    data, offsets = buffers.to_flat_bytes(words)
    bucket_ids = buffers.hash_spans(data, offsets[:-1], np.diff(offsets)) % buckets
    order = np.argsort(bucket_ids, kind="stable")
    nonempty_buckets, starts = np.unique(bucket_ids[order], return_index=True)
    return dict(
        zip(nonempty_buckets.tolist(), np.split(order, starts)[1:], strict=True)
    )


def _pack_list_row(block_id: str, bucket: int, values: pa.Array) -> pa.RecordBatch:
    bucket = pa.array([bucket], pa.int32())
    packed = [buffers.pack_strings(values)]
    return pa.record_batch({"block": [block_id], "bucket": bucket, "packed": packed})


def _emit_word_lists(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, texts in zip(batch["block"], batch["texts"], strict=True):
            words = Chunks.of(buffers.unpack_strings(texts.as_py()), b" ").distinct
            for bucket, indices in _partition_words(words, buckets).items():
                yield _pack_list_row(block_id.as_py(), bucket, words.take(indices))


def _encode_word_lists(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    processor = SentencePieceProcessor(model_proto=model.value)
    current_bucket, cache = None, None
    for batch in batches:
        for block_id, bucket, words in zip(*batch.columns, strict=True):
            if bucket.as_py() != current_bucket:
                current_bucket = bucket.as_py()
                cache = _WordEncodingCache(processor)
            ids = cache.ids(buffers.unpack_strings(words.as_py()))
            yield _pack_list_row(block_id.as_py(), current_bucket, ids)


def _assemble_documents(
    batches: Iterator[pa.RecordBatch], model: Broadcast, buckets: int, decode: bool
) -> Iterator[pa.RecordBatch]:
    processor = SentencePieceProcessor(model_proto=model.value)
    bos, eos = (
        np.array(i, TOKEN_ID_DTYPE).tobytes()
        for i in (processor.bos_id(), processor.eos_id())
    )
    for batch in batches:
        for _, doc_ids, texts, encoded_lists in zip(*batch.columns, strict=True):
            block = Chunks.of(buffers.unpack_strings(texts.as_py()), b" ")
            word_ids = _restore_word_order(
                encoded_lists.as_py(), _partition_words(block.distinct, buckets)
            )
            for rows, chunks in block.pieces(_WORD_BATCH_SIZE):
                ids = pc.binary_join_element_wise(
                    bos, chunks.joined(word_ids), eos, b""
                )
                decoded = {"decoded": _decode_ids(ids, processor)} if decode else {}
                yield pa.record_batch(
                    {"doc_id": doc_ids.values[rows], "ids": ids, **decoded}
                )


def _restore_word_order(
    encoded_lists: list[dict] | None, bucket_indices: dict[int, np.ndarray]
) -> pa.Array:
    if not bucket_indices:
        return pa.array([], pa.binary())
    ids_by_bucket = {entry["bucket"]: entry["packed"] for entry in encoded_lists}
    bucketed_ids = pa.concat_arrays(
        [buffers.unpack_strings(ids_by_bucket[bucket]) for bucket in bucket_indices]
    )
    return bucketed_ids.take(np.argsort(np.concatenate(list(bucket_indices.values()))))


def _decode_ids(ids: pa.Array, processor: SentencePieceProcessor) -> pa.Array:
    def decode_row(packed: pa.Scalar) -> str:
        return (
            processor.decode(np.frombuffer(packed.as_py(), TOKEN_ID_DTYPE).tolist())
            or ""
        )

    return pa.array(
        (decode_row(row) if row.is_valid else None for row in ids), pa.string()
    )
