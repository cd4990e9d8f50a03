"""Size estimation, partitioning and join helpers for tables with skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, desc, expr, xxhash64

SMALL_TABLE_BYTES = 64 * 2**20
HOT_KEY_ROWS = 250_000
TASK_ROWS = 500_000
SHARES_PER_TASK = 64
_FIELD_BYTES = 16


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether a table of scalars and numeric arrays fits in a broadcast or a single task."""
    return estimate_size_bytes(df) <= SMALL_TABLE_BYTES


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a table of scalars and numeric arrays."""
    size_exprs = [f"{_FIELD_BYTES * len(df.columns)}L"]
    for name, dtype in df.dtypes:
        if dtype == "string":
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif dtype.startswith("array"):
            size_exprs.append(f"8L * coalesce(array_size({name}), 0)")
    [[size_bytes]] = df.selectExpr(f"sum({' + '.join(size_exprs)})").collect()
    return size_bytes or 0


def finest_division(df: DataFrame) -> int:
    """Return the maximum useful number of buckets, each a small fraction of a shuffle partition.

    This scales with the shuffle partition count, and so with the data volume the session is tuned for.
    """
    return SHARES_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores regardless of size, for small but compute-heavy inputs."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def repartition_by_keys(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Hash-partition roughly ``n_rows`` rows by key so each partition can be sorted in memory.

    The partition count scales with the row count, independent of the shuffle partition setting.
    """
    if n_rows <= TASK_ROWS:
        return df
    return df.repartition(_compute_num_partitions(df, n_rows), *keys)


def repartition_by_range(df: DataFrame, n_rows: int, key: str) -> DataFrame:
    """Like ``repartition_by_keys``, but with range partitioning. Scans the input twice."""
    return df.repartitionByRange(
        _compute_num_partitions(df, n_rows) if n_rows > TASK_ROWS else 1, key
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> list[Row]:
    """Collect ``key_hash``, ``n_rows`` and any extra aggregates for keys that would overload a task.

    Keys are identified by hash, which bounds the result size regardless of key length. A collision
    only causes a regular key to be treated as hot. At most ``finest_division`` keys are returned,
    largest first; any key beyond that limit is smaller than one bucket.
    """
    key_counts = df.groupBy(xxhash64(*keys).alias("key_hash")).agg(
        expr("count(*) AS n_rows"), *extra_aggs
    )
    hot_keys = key_counts.filter(f"n_rows > {HOT_KEY_ROWS}")
    return hot_keys.orderBy(desc("n_rows")).limit(finest_division(df)).collect()


def is_hot_key(keys: Sequence[str], hot: Sequence[Row]) -> Column:
    """Build a predicate matching rows whose key was returned by ``find_hot_keys``."""
    hashes = ", ".join(f"{key.key_hash}L" for key in hot)
    return expr(f"xxhash64({', '.join(keys)}) IN ({hashes})" if hot else "false")


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    known_small: bool = False,
) -> DataFrame:
    """Join a skewed ``df`` to a ``lookup_df`` that is unique on the join keys.

    A small lookup table is broadcast in full. Otherwise only its hot keys are broadcast, and the
    remaining rows use a shuffle join free of skew. The lookup table is scanned more than once, so
    materialise it if it is expensive. Set ``known_small`` if the caller has already checked its size.
    """
    keys = list(keys)
    if known_small or is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    is_hot = is_hot_key(keys, find_hot_keys(df, keys))
    hot_joined_df = df.filter(is_hot).join(
        broadcast(lookup_df.filter(is_hot)), keys, how
    )
    return hot_joined_df.unionByName(df.filter(~is_hot).join(lookup_df, keys, how))


def _compute_num_partitions(df: DataFrame, n_rows: int) -> int:
    cores = df.sparkSession.sparkContext.defaultParallelism
    return cores * math.ceil(n_rows / (cores * TASK_ROWS))
