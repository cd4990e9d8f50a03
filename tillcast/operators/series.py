"""Skew-resistant window functions over sales time series.

A series is the rows of one key, ordered by ``sale_date`` and ``row_id``. A standard window sends
each series to a single task. Here, hot series are split into consecutive chunks, each padded with
overlap rows copied from earlier chunks, so the result matches that of the standard window.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    last,
    lit,
    struct,
    trunc,
    when,
)

from tillcast.functions.columns import to_aliased_columns
from tillcast.operators import skew
from tillcast.operators.ranking import get_top_n_per_key
from tillcast.schema import SERIES_KEY_COLUMNS
from tillcast.sources import scratch

WindowColumnsFn = Callable[[WindowSpec], Mapping[str, Column]]

SERIES_ORDER = ("sale_date", "row_id")

_SAMPLES_PER_CHUNK = 20
_SERIES_HASH_BUCKETS = 8192
_NULL_KEY_SALT_BUCKETS = 2**20


def has_series_key_and_date(keys: Sequence[str] = SERIES_KEY_COLUMNS) -> Column:
    """Return a predicate that is true when all series keys and ``sale_date`` are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in (*keys, "sale_date")))


def last_rows(
    df: DataFrame, count: int, keys: Sequence[str] = SERIES_KEY_COLUMNS
) -> DataFrame:
    """Return the last ``count`` rows per series. Spark also applies the limit before the shuffle."""
    return get_top_n_per_key(df, keys, count, *map(desc, SERIES_ORDER)).drop("rank_no")


def get_series_tails(
    df: DataFrame, count: int, keys: Sequence[str] = SERIES_KEY_COLUMNS
) -> DataFrame:
    """Compute ``last_rows`` for long series, sorting only the months that contain those rows.

    All rows must satisfy ``has_series_key_and_date``. The input is scanned twice, so it should be
    persisted or cheap to recompute.
    """
    monthly_counts = df.groupBy(
        *keys, trunc("sale_date", "month").alias("_month")
    ).count()
    running_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(desc("_month"))
    )
    tail_months = monthly_counts.withColumn("_since", running_count).filter(
        f"_since - count < {count}"
    )
    cutoffs = tail_months.groupBy(*keys).agg(
        *to_aliased_columns({"_from": "min(_month)", "_rows": "max(_since)"})
    )
    cutoffs = scratch.checkpointed(cutoffs)
    [[n_rows]] = cutoffs.selectExpr("coalesce(sum(_rows), 0)").collect()
    recent_rows = skew.skew_join(df, cutoffs.drop("_rows"), keys, "inner").filter(
        "sale_date >= _from"
    )
    return last_rows(
        skew.repartition_by_keys(recent_rows.select(*df.columns), n_rows, "row_id"),
        count,
        keys,
    )


def find_hot_series(
    df: DataFrame, keys: Sequence[str] = SERIES_KEY_COLUMNS
) -> list[Row]:
    """Return the series large enough to need splitting, with their date and row id ranges."""
    range_aggregates = {
        "first_day": "unix_date(min(sale_date))",
        "last_day": "unix_date(max(sale_date))",
        "first_id": "min(row_id)",
        "last_id": "max(row_id)",
    }
    return skew.find_hot_keys(
        df.filter(has_series_key_and_date(keys)),
        keys,
        *to_aliased_columns(range_aggregates),
    )


def with_lookback_columns(
    df: DataFrame,
    lookback: int,
    build_columns: WindowColumnsFn,
    keys: Sequence[str] = SERIES_KEY_COLUMNS,
    fill_forward: bool = False,
    hot: Sequence[Row] | None = None,
) -> DataFrame:
    """Add window columns from ``build_columns``, which may read up to ``lookback`` preceding rows.

    The new columns are null for rows with a null key or date. With ``fill_forward``, nulls are
    replaced by the last non-null value in the series, regardless of ``lookback``. Pass the result
    of ``find_hot_series`` as ``hot`` to reuse it across calls on the same DataFrame.
    """
    hot = find_hot_series(df, keys) if hot is None else hot
    chunks, was_split = _assign_chunks(
        df.withColumn("_member", has_series_key_and_date(keys)), keys, hot
    )
    chunks = chunks.withColumn("_borrowed", lit(False))
    chunk_keys = (*keys, "_piece")
    if was_split:
        tails = last_rows(chunks.filter("_piece > 0"), lookback + 1, chunk_keys)
        chunks = chunks.unionByName(_build_overlap_rows(tails, lookback, keys))

    chunks = skew.repartition_by_keys(chunks, df.count(), *chunk_keys)
    window = Window.partitionBy(*chunk_keys).orderBy(*SERIES_ORDER)
    columns = dict(build_columns(window))
    result = derived = chunks.withColumns(columns).filter("NOT _borrowed")
    if fill_forward:
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        result = derived.withColumns(
            {name: last(name, True).over(running_window) for name in columns}
        )
        if was_split:
            result = _forward_fill_across_chunks(
                result,
                _get_chunk_last_values(derived, tails, build_columns, keys),
                keys,
            )
    masked_exprs = {name: f"IF(_member, {name}, NULL)" for name in columns}
    return result.select(*df.columns, *to_aliased_columns(masked_exprs))


def _assign_chunks(
    df: DataFrame, keys: Sequence[str], hot: Sequence[Row]
) -> tuple[DataFrame, bool]:
    """Add the chunk id column ``_piece`` and also return whether any series was split.

    The id is 0 for a regular series and increases from 1 along a hot series. Rows with a null key
    or date are salted across negative ids, because null keys can be skewed too.
    """
    chunk_id = expr(
        f"IF(_member, 0L, -1 - pmod(xxhash64(row_id), {_NULL_KEY_SALT_BUCKETS}))"
    )
    if not hot:
        return df.withColumn("_piece", chunk_id), False

    position = when(col("_member") & skew.is_hot_key(keys, hot), _position(keys, hot))
    positioned = df.withColumn("_position", position)
    bucketizer = Bucketizer(
        splits=_compute_chunk_boundaries(positioned, hot),
        inputCol="_position",
        outputCol="_bucket",
    )
    chunk_id = coalesce(expr("bigint(_bucket) + 1"), chunk_id)
    return (
        bucketizer.transform(positioned).select(*df.columns, chunk_id.alias("_piece")),
        True,
    )


def _position(keys: Sequence[str], hot: Sequence[Row]) -> Column:
    """Return a position that is non-decreasing within a series: hash bucket plus fractional offset.

    The offset includes ``row_id``, so even a series concentrated on a single date can be split.
    """
    first_day = min(key.first_day for key in hot)
    first_id = min(key.first_id for key in hot)
    day_span = max(key.last_day for key in hot) - first_day + 1
    id_span = max(key.last_id for key in hot) - first_id + 1
    hash_bucket = f"pmod(xxhash64({', '.join(keys)}), {_SERIES_HASH_BUCKETS})"
    intraday_offset = f"(double(row_id) - ({first_id}D)) / {id_span}D"
    return expr(
        f"{hash_bucket} + (unix_date(sale_date) - ({first_day}) + {intraday_offset}) / {day_span}"
    )


def _compute_chunk_boundaries(positioned: DataFrame, hot: Sequence[Row]) -> list[float]:
    """Sample split points that divide the hot rows about evenly. They affect only load balance."""
    n_hot_rows = sum(key.n_rows for key in hot)
    n_chunks = min(
        math.ceil(2 * n_hot_rows / skew.HOT_KEY_ROWS), skew.finest_division(positioned)
    )
    sample_fraction = min(1.0, n_chunks * _SAMPLES_PER_CHUNK / n_hot_rows)
    sample = positioned.select("_position").dropna().sample(sample_fraction, seed=0)
    positions = sorted(position for (position,) in sample.collect())
    step = max(1, len(positions) // n_chunks)
    # Bucketizer needs at least one inner split; positions are never negative.
    return sorted({-math.inf, 0.0, *positions[step::step], math.inf})


def _build_overlap_rows(
    tails: DataFrame, lookback: int, keys: Sequence[str]
) -> DataFrame:
    """Replicate each chunk's trailing rows to the later chunks whose lookback includes them."""
    following_window = (
        Window.partitionBy(*keys).orderBy(*SERIES_ORDER).rowsBetween(1, lookback)
    )
    with_target_chunks = tails.withColumn(
        "_reached", collect_set("_piece").over(following_window)
    )
    replicated = with_target_chunks.withColumn(
        "_piece", expr("explode(array_remove(_reached, _piece))")
    )
    return replicated.withColumn("_borrowed", lit(True)).drop("_reached")


def _get_chunk_last_values(
    derived: DataFrame,
    tails: DataFrame,
    build_columns: WindowColumnsFn,
    keys: Sequence[str],
) -> DataFrame:
    """Return the last non-null value of each derived column for each chunk of a hot series.

    These values are usually all on the chunk's last row, which can be computed from ``tails``
    alone. The hot series are rescanned only if a chunk ends with a null.
    """
    chunk_keys = (*keys, "_piece")
    columns = dict(build_columns(Window.partitionBy(*keys).orderBy(*SERIES_ORDER)))
    last_values = last_rows(tails.withColumns(columns), 1, chunk_keys).select(
        *chunk_keys, *columns
    )
    last_values = scratch.checkpointed(last_values)
    if last_values.filter(" OR ".join(f"{name} IS NULL" for name in columns)).isEmpty():
        return last_values
    last_non_null_exprs = {
        name: f"max_by({name}, struct({', '.join(SERIES_ORDER)})) FILTER (WHERE {name} IS NOT NULL)"
        for name in columns
    }
    return (
        derived.filter("_piece > 0")
        .groupBy(*chunk_keys)
        .agg(*to_aliased_columns(last_non_null_exprs))
    )


def _forward_fill_across_chunks(
    df: DataFrame, last_values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Fill each chunk's leading nulls with the last non-null values from earlier chunks."""
    chunk_keys = [*keys, "_piece"]
    value_columns = last_values.drop(*chunk_keys).columns
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fill_values = struct(
        *[last(name, True).over(preceding_window).alias(name) for name in value_columns]
    )
    joined = df.join(
        last_values.select(*chunk_keys, fill_values.alias("_inherited")),
        chunk_keys,
        "left",
    )
    return joined.withColumns(
        {name: coalesce(name, f"_inherited.{name}") for name in value_columns}
    )
