"""Ranking, row numbering and deduplication without sorting a large group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tillcast.functions.columns import to_aliased_columns
from tillcast.operators import skew
from tillcast.sources import scratch


def get_top_n(df: DataFrame, count: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``count`` rows in the given order, with a 1-based ``rank_no``."""
    top_df = df.orderBy(*order_by).limit(count)
    return top_df.withColumn("rank_no", row_number().over(Window.orderBy(*order_by)))


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], count: int, *order_by: Column | str
) -> DataFrame:
    """Return the first ``count`` rows per key, with a 1-based ``rank_no``.

    Spark applies the limit in every task before the shuffle, which keeps hot keys small.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(f"rank_no <= {count}")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_cols``. Nulls rank lowest."""
    return get_top_n_per_key(df, keys, 1, *map(desc, version_cols)).drop("rank_no")


def add_row_number_by_block(
    df: DataFrame, group_col: str, output_col: str
) -> DataFrame:
    """Add a zero-based row number per group, ordered by ``_block`` and then by position in it.

    Rows of the same group and block must be contiguous within one partition. They are first staged
    with their positions, so a retried task cannot number them differently. After that, only the
    block sizes are shuffled.
    """
    staged_df = scratch.stage_as_parquet(
        df.withColumn("_place", monotonically_increasing_id()), "blocks"
    )
    block_stats_df = staged_df.groupBy(group_col, "_block").agg(
        *to_aliased_columns({"n": "count(*)", "start": "min(_place)"})
    )
    cumulative_count = F.sum("n").over(Window.partitionBy(group_col).orderBy("_block"))
    offsets_df = block_stats_df.select(
        group_col, "_block", (cumulative_count - expr("n + start")).alias("_shift")
    )
    joined_df = skew.skew_join(
        staged_df, scratch.checkpointed(offsets_df), [group_col, "_block"], "inner"
    )
    return joined_df.withColumn(output_col, expr("_place + _shift")).drop(
        "_block", "_place", "_shift"
    )


def add_row_number_sorted(
    df: DataFrame, group_col: str, order_col: str, output_col: str
) -> DataFrame:
    """Add a zero-based row number per group by ``order_col``, range-partitioning large groups."""
    sorted_df = df.repartitionByRange(group_col, order_col).sortWithinPartitions(
        group_col, order_col
    )
    return add_row_number_by_block(
        sorted_df.withColumn("_block", spark_partition_id()), group_col, output_col
    )


def seeded_sample(df: DataFrame, count: int, seed: int) -> DataFrame:
    """Return a uniform sample, numbered by ``rank_no``, determined only by the seed and ``row_id``.

    A smaller sample is a prefix of a larger one.
    """
    hashed_df = df.withColumn("_ticket", expr(f"md5('{seed}:' || string(row_id))"))
    return get_top_n(hashed_df, count, "_ticket", "row_id").drop("_ticket")
