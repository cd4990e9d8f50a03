"""Prefix scans over ordered groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    greatest,
    spark_partition_id,
    zeroifnull,
)

from tillcast.sources import scratch


def with_prefix_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows with the same non-null keys.

    For a key's first row, sums are 0 and maxima are null. A plain window would send all rows of a
    key to one task, so rows are instead range-partitioned evenly and scanned within each partition.
    Only a key that continues from the previous partition needs a carry, so the broadcast table
    has at most one row per partition.

    ``df`` is read twice, once to sample the range bounds, so materialize it first if it is
    expensive to compute.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregations = [(name, F.sum, value) for name, value in sums.items()]
    aggregations += [(name, F.max, value) for name, value in maxima.items()]
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = scratch.stage_as_parquet(partitioned_df, "ranges")

    carry_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carries = (
        partitioned_df.groupBy("_range", *keys)
        .agg(*(agg_fn(value).alias(name) for name, agg_fn, value in aggregations))
        .withColumns(
            {
                f"_carry_{name}": agg_fn(name).over(carry_window)
                for name, agg_fn, _ in aggregations
            }
        )
        .withColumn("_continues", count("*").over(carry_window) > 0)
        .filter("_continues")
        .drop("_continues", *sums, *maxima)
    )

    local_window = Window.partitionBy("_range", *keys).orderBy(*order_by)
    local_window = local_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_cols = {
        name: zeroifnull(F.sum(value).over(local_window)) + zeroifnull(f"_carry_{name}")
        for name, value in sums.items()
    } | {
        name: greatest(F.max(value).over(local_window), f"_carry_{name}")
        for name, value in maxima.items()
    }
    joined_df = partitioned_df.join(broadcast(carries), ["_range", *keys], "left")
    return joined_df.select(
        *df.columns, *(value.alias(name) for name, value in prefix_cols.items())
    )
