"""Near-duplicate detection with SimHash and deletion-variant signatures.

Fingerprints are split into k // 2 + 1 segments, so two fingerprints within Hamming distance k differ
by at most one bit in some segment. Each segment is indexed once per wildcard bit position, so such
fingerprints share a signature. Using a few long segments keeps false-positive candidates rare.

Oversized signature buckets are split recursively by the same rule, applied to the bits outside their
segment. This loses no matches and bounds every bucket, regardless of the number of near-duplicates.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    lit,
    struct,
)

from tillcast.llm import corpus, graphs
from tillcast.sources import scratch

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each input row.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. ``bucket_size`` affects only
    the execution plan, not the result.

    Null and blank texts have fingerprint zero and are matched like any other. Duplicate rows each
    produce an output row. Rows with a null id are included, but ``component_id`` is null only if
    the component has no other id. Other columns are ignored, and empty input returns no rows.
    """
    members = _assign_components(docs, shingle_words, max_distance, bucket_size)
    return members.selectExpr(
        "key.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "leader.doc_id AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 1024,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``near_duplicate_groups`` component.

    The row with the smallest id is kept, with ties broken by row hash.
    """
    key_col = corpus.unique_column_name(docs, "key")
    members = _assign_components(docs, shingle_words, max_distance, bucket_size)
    representative_keys = members.filter("key = leader").select(
        col("key").alias(key_col)
    )
    return (
        corpus.deduplicate_with_row_key(docs, key_col)
        .join(representative_keys, key_col, "semi")
        .drop(key_col)
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the bitwise majority of the XXH64 hashes of a text's shingles, as a signed integer.

    Only ASCII letters are lowercased. A text with too few words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return edges (``high``, ``low``) between distinct fingerprints.

    The edges form the same connected components as the set of all pairs within ``max_distance``.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(
            f"max_distance must be from 0 to {_FINGERPRINT_BITS - 1}, not {max_distance}"
        )
    num_segments = max_distance // 2 + 1
    pending_df = fingerprints.selectExpr(
        "fingerprint", "0L AS signature", "fingerprint AS free_bits"
    )
    width, bucket_dfs = _FINGERPRINT_BITS, []
    while True:
        members = scratch.stage_as_parquet(
            _filter_shared_signatures(
                _explode_variants(pending_df, width, num_segments)
            ),
            "signatures",
        )
        width -= width // num_segments
        needs_split = (col("n_members") > bucket_size) & lit(width >= num_segments)
        bucket_dfs.append(
            members.filter(~needs_split)
            .groupBy("signature")
            .agg(collect_list("fingerprint").alias("members"))
        )
        pending_df = members.filter(needs_split).drop("n_members")
        if pending_df.isEmpty():
            break
    verify = partial(_verify_buckets, max_distance=max_distance)
    return reduce(DataFrame.union, bucket_dfs).mapInArrow(verify, "high long, low long")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and component representative's key (``leader``)."""

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    doc_fingerprints = docs.select(
        corpus.row_key(docs).alias("key"),
        fingerprint_udf(corpus.text_or_empty().cast("binary")).alias("fingerprint"),
    )
    doc_fingerprints = scratch.stage_as_parquet(doc_fingerprints, "fingerprints")
    min_key = F.min(struct(isnull("key.doc_id").alias("unnamed"), "key")).alias("first")
    distinct_fingerprints = scratch.stage_as_parquet(
        doc_fingerprints.groupBy("fingerprint").agg(min_key), "distinct"
    )

    # Each 8-byte fingerprint explodes into 64 rows, so partitioning by file size gives too few tasks.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = distinct_fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    roots = graphs.connected_components(
        find_spanning_edges(repartitioned_df, max_distance, bucket_size)
    )
    components = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components = scratch.stage_as_parquet(
        components.withColumn("root", coalesce("root", "fingerprint")), "rooted"
    )
    representatives = components.groupBy("root").agg(
        F.min("first")["key"].alias("leader")
    )
    assignments = components.join(
        scratch.stage_as_parquet(representatives, "leaders"), "root"
    )
    return doc_fingerprints.join(
        assignments.select("fingerprint", "leader"), "fingerprint"
    )


def _explode_variants(df: DataFrame, width: int, num_segments: int) -> DataFrame:
    """Emit one row per wildcard position in the lowest ``width`` bits of ``free_bits``.

    The wildcard's segment is hashed into the signature, and the other segments remain in
    ``free_bits``. ``sides`` encodes the value of the masked bit: 1 if unset, 2 if set, and 3
    (both) for a segment's first wildcard.
    """
    bounds = [width * i // num_segments for i in range(num_segments + 1)]
    wildcards_sql = ", ".join(
        f"({_bit_mask_sql(bit, bit + 1)} AS wildcard, {_bit_mask_sql(low, high)} AS segment, "
        f"{_bit_mask_sql(0, low)} AS below, {high - low} AS length, {bit == low} AS is_first)"
        for low, high in pairwise(bounds)
        for bit in range(low, high)
    )
    return df.selectExpr("*", f"inline(array({wildcards_sql}))").selectExpr(
        "fingerprint",
        "xxhash64(signature, wildcard, free_bits & segment & ~wildcard) AS signature",
        "(free_bits & below) | (shiftrightunsigned(free_bits, length) & ~below) AS free_bits",
        "if(is_first, 3, if((free_bits & wildcard) = 0, 1, 2)) AS sides",
    )


def _bit_mask_sql(low: int, high: int) -> str:
    mask = 2**high - 2**low
    return f"{mask - 2**_FINGERPRINT_BITS if high == _FINGERPRINT_BITS else mask}L"


def _filter_shared_signatures(variants: DataFrame) -> DataFrame:
    """Keep variants that share a signature. Identical segments match once, not once per wildcard."""
    shared_signatures = variants.groupBy("signature").agg(
        count("*").alias("n_members"), bit_or("sides").alias("sides")
    )
    shared_signatures = scratch.stage_as_parquet(
        shared_signatures.filter("n_members > 1 AND sides = 3").drop("sides"), "shared"
    )
    return variants.drop("sides").join(shared_signatures, "signature")


def _verify_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within each bucket and link each non-root fingerprint to its root."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        bucket_sizes = batch["members"].value_lengths().to_numpy()
        bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
        nodes, node_indices = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        left, offset = np.arange(len(members)), 1
        while len(left := left[left + offset < bucket_ends[left]]):
            differing_bits = (members[left] ^ members[left + offset]).view(np.uint64)
            match_indices = left[np.bitwise_count(differing_bits) <= max_distance]
            roots = _union_components(
                roots, node_indices[match_indices], node_indices[match_indices + offset]
            )
            offset += 1
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"high": nodes[non_roots], "low": nodes[roots[non_roots]]}
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
