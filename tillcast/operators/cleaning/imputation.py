"""Impute missing values: the median for numeric columns and the mode for categorical columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from tillcast.concurrency import run_concurrently
from tillcast.operators.quantiles import exact_medians
from tillcast.operators.totals import nullify_non_finite_prices
from tillcast.schema import DIMENSION_COLUMNS, MEASURE_COLUMNS

UNKNOWN_LABEL = "Unknown"
# Aggregates the output of ``count_labels``. Ties go to the lowest label by code point.
MODE_SQL = (
    "coalesce(min_by(value, struct(-n, value)) FILTER (WHERE value IS NOT NULL), "
    f"'{UNKNOWN_LABEL}')"
)

FillValues = Mapping[str, float | str | None]


def count_labels(
    sales: DataFrame, columns: Sequence[str] = DIMENSION_COLUMNS
) -> DataFrame:
    """Return value counts, including nulls, as ``column_name``, ``value`` and ``n``.

    Columns are counted independently, because grouping by all of them would make each task hold
    far more value combinations than there are distinct values.
    """
    unpivoted = sales.unpivot([], list(columns), "column_name", "value")
    return unpivoted.groupBy("column_name", "value").agg(expr("count(*) AS n"))


def compute_median_fills(sales: DataFrame) -> FillValues:
    """Return the exact median of each measure column, or ``None`` if it has no values."""
    return exact_medians(sales, {name: name for name in MEASURE_COLUMNS})


def compute_mode_fills(sales: DataFrame) -> FillValues:
    """Return the mode of each dimension column, or 'Unknown' if it has no values."""
    modes = count_labels(sales).groupBy("column_name").agg(expr(MODE_SQL))
    return dict.fromkeys(DIMENSION_COLUMNS, UNKNOWN_LABEL) | dict(modes.collect())


def compute_fill_values(sales: DataFrame) -> FillValues:
    """Compute the null replacement value for every measure and dimension column."""
    medians, modes = run_concurrently(
        sales.sparkSession,
        lambda: compute_median_fills(sales),
        lambda: compute_mode_fills(sales),
    )
    return {**medians, **modes}


def fill_missing(sales: DataFrame, fill_values: FillValues) -> DataFrame:
    """Impute nulls and non-finite prices, counting each row's imputed values in ``n_filled``.

    Measures are cast to double because the median of an integer column can be fractional.
    """
    non_null_fills = {
        name: value for name, value in fill_values.items() if value is not None
    }
    n_filled = expr(
        " + ".join(["0", *(f"int({name} IS NULL)" for name in non_null_fills)])
    )
    measure_casts = {name: col(name).cast("double") for name in MEASURE_COLUMNS}
    with_fill_count = nullify_non_finite_prices(sales).withColumns(
        {**measure_casts, "n_filled": n_filled}
    )
    return with_fill_count.withColumns(
        {name: coalesce(name, lit(value)) for name, value in non_null_fills.items()}
    )
