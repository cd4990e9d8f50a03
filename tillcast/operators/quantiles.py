"""Exact quantiles without a global sort or a single-task aggregation.

Spark's ``percentile`` merges every distinct value in a single task. Here each pass builds a
histogram with a bounded number of buckets, and the next pass refines the buckets that contain a
target rank. Counts and prices usually resolve in the first pass, arbitrary doubles in the second or
third.
"""

import math
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from typing import NamedTuple, TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tillcast.functions.columns import to_aliased_columns

Key = TypeVar("Key", bound=Hashable)

# Buckets per sign in the first pass. Half of them cover magnitudes below _TYPICAL_MAGNITUDE.
_FIRST_PASS_BUCKETS = 65_536
_TYPICAL_MAGNITUDE = 100
_REFINEMENT_BUCKETS = 4096


class _ValueRange(NamedTuple):
    """An inclusive range of values of a SQL expression."""

    value: str
    low: float = -math.inf
    high: float = math.inf


def exact_quantiles(
    rows: DataFrame, values: Mapping[Key, str], probabilities: Sequence[float]
) -> dict[Key, list[float | None]]:
    """Compute linearly interpolated quantiles of the finite values of each SQL expression.

    Quantiles are ``None`` for an expression with no finite values. ``rows`` is scanned once per
    pass for all expressions together, so it should be materialised or cheap to recompute.
    """
    full_ranges = {key: _ValueRange(f"double({sql})") for key, sql in values.items()}
    histograms = _build_initial_histograms(rows, sorted(set(full_ranges.values())))
    positions = {
        key: [
            probability * (int(histograms[value_range]["n"].sum()) - 1)
            for probability in probabilities
        ]
        for key, value_range in full_ranges.items()
        if value_range in histograms
    }
    # Track each target rank as a value range and a rank within that range.
    targets = {
        (key, rank): (full_ranges[key], rank)
        for key in positions
        for position in positions[key]
        for rank in (math.floor(position), math.ceil(position))
    }
    while histograms:
        for target, (value_range, rank) in targets.items():
            if value_range in histograms:
                targets[target] = _narrow_range(
                    value_range, rank, histograms[value_range]
                )
        unresolved = {
            value_range
            for value_range, _ in targets.values()
            if value_range.low < value_range.high
        }
        histograms = _build_refined_histograms(rows, sorted(unresolved))

    def interpolate(key: Key, position: float) -> float:
        lower = targets[key, math.floor(position)][0].low
        upper = targets[key, math.ceil(position)][0].low
        return lower + (upper - lower) * (position % 1)

    quantiles = {
        key: [interpolate(key, position) for position in positions[key]]
        for key in positions
    }
    return {key: quantiles.get(key, [None] * len(probabilities)) for key in values}


def exact_medians(
    rows: DataFrame, values: Mapping[Key, str]
) -> dict[Key, float | None]:
    """Compute the median of each SQL expression using ``exact_quantiles``."""
    return {
        key: median for key, [median] in exact_quantiles(rows, values, [0.5]).items()
    }


def _build_initial_histograms(
    rows: DataFrame, ranges: Sequence[_ValueRange]
) -> dict[_ValueRange, pd.DataFrame]:
    """Build histograms over all finite values, with buckets that widen as magnitude grows."""
    if not ranges:
        return {}
    exprs_sql = ", ".join(value_range.value for value_range in ranges)
    values_df = rows.selectExpr(f"posexplode(array({exprs_sql})) AS (span, value)")
    normalised_sql = f"sign(value) * (1 - {_TYPICAL_MAGNITUDE} / (abs(value) + {_TYPICAL_MAGNITUDE}))"
    finite_df = values_df.where("abs(value) < double('inf')")
    return _count_buckets(
        finite_df, f"{normalised_sql} * {_FIRST_PASS_BUCKETS}", ranges
    )


def _build_refined_histograms(
    rows: DataFrame, ranges: Sequence[_ValueRange]
) -> dict[_ValueRange, pd.DataFrame]:
    """Build an equal-width histogram per range. Ranges of the same expression never overlap."""
    if not ranges:
        return {}
    when_clauses = defaultdict(str)
    for range_idx, (expr, low, high) in enumerate(ranges):
        when_clauses[
            expr
        ] += f"WHEN {expr} >= {low!r}D AND {expr} <= {high!r}D THEN {range_idx} "
    struct_exprs = (
        f"(CASE {clauses}END AS span, {expr} AS value)"
        for expr, clauses in when_clauses.items()
    )
    values_df = rows.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
    lower_bounds = ", ".join(f"{value_range.low!r}D" for value_range in ranges)
    widths = ", ".join(
        f"{value_range.high - value_range.low!r}D" for value_range in ranges
    )
    normalised_sql = f"(value - array({lower_bounds})[span]) / array({widths})[span]"
    return _count_buckets(
        values_df.where("span IS NOT NULL"),
        f"{normalised_sql} * {_REFINEMENT_BUCKETS}",
        ranges,
    )


def _count_buckets(
    values: DataFrame, bucket_sql: str, ranges: Sequence[_ValueRange]
) -> dict[_ValueRange, pd.DataFrame]:
    """Return the count, min and max of each non-empty bucket, sorted, per non-empty range."""
    buckets_df = values.groupBy(
        "span", *to_aliased_columns({"cell": f"floor({bucket_sql})"})
    ).agg(
        *to_aliased_columns(
            {"n": "count(*)", "low": "min(value)", "high": "max(value)"}
        )
    )
    buckets_pdf = buckets_df.toArrow().to_pandas().sort_values("cell")
    return {
        ranges[range_idx]: histogram
        for range_idx, histogram in buckets_pdf.groupby("span")
    }


def _narrow_range(
    value_range: _ValueRange, rank: int, histogram: pd.DataFrame
) -> tuple[_ValueRange, int]:
    """Return the smallest known range containing the zero-based ``rank``, and the rank in it."""
    counts = histogram["n"].to_numpy()
    bucket_idx = np.searchsorted(np.cumsum(counts), rank, side="right")
    rank -= int(counts[:bucket_idx].sum())
    low = float(histogram["low"].iloc[bucket_idx])
    high = float(histogram["high"].iloc[bucket_idx])
    if rank == 0:
        high = low
    elif rank == counts[bucket_idx] - 1:
        low = high
    return _ValueRange(value_range.value, low, high), rank
