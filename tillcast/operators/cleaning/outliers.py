"""Outlier detection with interquartile range (IQR) fences."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tillcast.operators.quantiles import exact_quantiles
from tillcast.operators.totals import nullify_non_finite_prices
from tillcast.sources.tables import create_small_dataframe

_QUARTILES = (0.25, 0.75)


@dataclass(frozen=True)
class OutlierFence:
    """Lower and upper outlier bounds for a measure; both are ``None`` if it had no values."""

    measure: str
    q1: float | None
    q3: float | None
    factor: float

    @property
    def lower(self) -> float | None:
        return None if self.q1 is None else self.q1 - self.factor * (self.q3 - self.q1)

    @property
    def upper(self) -> float | None:
        return None if self.q1 is None else self.q3 + self.factor * (self.q3 - self.q1)

    @property
    def outside_sql(self) -> str:
        """SQL predicate that is true for values strictly outside the bounds and false for nulls."""
        if self.q1 is None:
            return "false"
        predicate = (
            f"{self.measure} < {self.lower!r}D OR {self.measure} > {self.upper!r}D"
        )
        return f"coalesce({predicate}, false)"

    def breached(self) -> Column:
        return expr(self.outside_sql)


def compute_independent_fences(
    sales: DataFrame, measures: Sequence[str], factor: float
) -> list[OutlierFence]:
    """Compute each fence from the full table, so the order of the measures does not matter."""
    quartiles = exact_quantiles(sales, {name: name for name in measures}, _QUARTILES)
    return [OutlierFence(name, *quartiles[name], factor) for name in measures]


def compute_sequential_fences(
    sales: DataFrame, measures: Sequence[str], factor: float
) -> list[OutlierFence]:
    """Compute fences in measure order, each on the rows that pass all preceding fences.

    A naive implementation needs one scan per measure. Dropping a few rows rarely moves a quartile,
    so each scan instead recomputes all pending fences using the bounds from the previous scan. A
    fence is final once a scan leaves all preceding fences unchanged, which usually takes two scans.
    """
    sales = nullify_non_finite_prices(sales)
    fences = [OutlierFence(name, None, None, factor) for name in measures]
    n_converged = 0
    while n_converged < len(fences):
        previous_fences = list(fences)
        outlier_predicates = ["false"]
        masked_exprs = {}
        for step, fence in enumerate(previous_fences):
            if step >= n_converged:
                masked_exprs[step] = (
                    f"IF({' OR '.join(outlier_predicates)}, NULL, {fence.measure})"
                )
            outlier_predicates.append(fence.outside_sql)
        for step, quartiles in exact_quantiles(sales, masked_exprs, _QUARTILES).items():
            fences[step] = OutlierFence(measures[step], *quartiles, factor)
            if fences[:step] == previous_fences[:step]:
                n_converged = step + 1
    return fences


def first_outlier_measure(fences: Sequence[OutlierFence]) -> Column:
    """Return a column with the name of the first measure outside its fences, or null if none is."""
    outlier_cases = [when(fence.breached(), fence.measure) for fence in fences]
    return coalesce(*outlier_cases, lit(None).cast("string"))


def drop_outliers(sales: DataFrame, fences: Sequence[OutlierFence]) -> DataFrame:
    """Return the rows within all fences, with non-finite prices set to null."""
    inliers = nullify_non_finite_prices(sales)
    for fence in fences:
        inliers = inliers.filter(~fence.breached())
    return inliers


def audit_fences(sales: DataFrame, fences: Sequence[OutlierFence]) -> DataFrame:
    """Return one row per sequential fence with its bounds and its input and dropped row counts."""
    counts_by_measure = dict(
        nullify_non_finite_prices(sales)
        .groupBy(first_outlier_measure(fences))
        .count()
        .collect()
    )
    rows_in = sum(counts_by_measure.values())
    audit_rows = []
    for step_no, fence in enumerate(fences, 1):
        rows_dropped = counts_by_measure.get(fence.measure, 0)
        bounds = (fence.q1, fence.q3, fence.lower, fence.upper)
        audit_rows.append((fence.measure, step_no, rows_in, *bounds, rows_dropped))
        rows_in -= rows_dropped
    return create_small_dataframe(
        sales.sparkSession,
        audit_rows,
        "measure string, step_no int, rows_in bigint, q1 double, q3 double, "
        "lower_fence double, upper_fence double, rows_dropped bigint",
    )


def flag_outliers(sales: DataFrame, fences: Sequence[OutlierFence]) -> DataFrame:
    """Return one row per ``row_id`` and measure whose value is outside its fences."""
    checks = [
        struct(
            lit(fence.measure).alias("measure"),
            col(fence.measure).cast("double").alias("measure_value"),
            lit(fence.lower).cast("double").alias("lower_fence"),
            lit(fence.upper).cast("double").alias("upper_fence"),
            fence.breached().alias("breached"),
        )
        for fence in fences
    ]
    outliers = nullify_non_finite_prices(sales).filter(
        first_outlier_measure(fences).isNotNull()
    )
    return (
        outliers.select("row_id", inline(array(*checks)))
        .filter("breached")
        .drop("breached")
    )


def approximate_fences(
    sales: DataFrame,
    measures: Sequence[str],
    factor: float,
    relative_error: float = 0.0002,
) -> DataFrame:
    """Return approximate quartiles and fences per measure, with exact counts of values outside them."""
    sales = nullify_non_finite_prices(sales)
    quartile_exprs = [
        f"approx_percentile(double({name}), array(0.25, 0.5, 0.75), {round(1 / relative_error)})"
        for name in measures
    ]
    estimates = [
        quartiles or [None] * 3
        for quartiles in sales.selectExpr(*quartile_exprs).first()
    ]
    fences = [
        OutlierFence(name, q1, q3, factor)
        for name, (q1, _, q3) in zip(measures, estimates)
    ]

    def build_summary(fence: OutlierFence, median: float | None) -> Column:
        stats = {"q1": fence.q1, "q2": median, "q3": fence.q3}
        stats |= {"lower_fence": fence.lower, "upper_fence": fence.upper}
        return struct(
            lit(fence.measure).alias("measure"),
            count(fence.measure).alias("n_values"),
            *[lit(value).cast("double").alias(name) for name, value in stats.items()],
            count_if(fence.breached()).alias("n_outside"),
        )

    summaries = [
        build_summary(fence, median) for fence, (_, median, _) in zip(fences, estimates)
    ]
    return sales.agg(array(*summaries).alias("reports")).select(inline("reports"))
