"""Sales trends over time.

Window functions run over daily or monthly totals, so partition size is bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    avg,
    count,
    desc,
    lag,
    row_number,
    trunc,
    try_divide,
    when,
)

from tillcast.functions.columns import to_aliased_columns
from tillcast.functions.dates import month_name
from tillcast.operators.ranking import get_top_n_per_key
from tillcast.operators.totals import (
    DIMENSIONS,
    aggregate_non_null_keys,
    unpivot_dimensions,
    aggregate_totals,
    with_year_and_month,
)

PROJECTION_DAYS = 30


def moving_average(n_days: int, keys: Sequence[str] = ()) -> Column:
    """Average ``units`` over the trailing ``n_days`` days with sales; null until the window is full."""
    window = Window.partitionBy(*keys).orderBy("sale_date").rowsBetween(1 - n_days, 0)
    return when(count("*").over(window) == n_days, avg("units").over(window))


def compute_daily_trend(sales: DataFrame) -> DataFrame:
    """Compute daily units, promotions, mean price and mean stock, with a 30-day moving average."""
    daily_totals = aggregate_non_null_keys(sales, "sale_date").withColumn(
        "ma_30", moving_average(30)
    )
    return daily_totals.select(
        "sale_date", "units", "promotions", "avg_price", "avg_stock", "ma_30"
    )


def compute_monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute monthly units and their percent change from the previous month with sales."""
    with_month = sales.withColumn("month_start", trunc("sale_date", "month"))
    previous_units = lag("units").over(Window.orderBy("month_start"))
    growth = 100 * (try_divide("units", previous_units) - 1)
    monthly_totals = aggregate_non_null_keys(with_month, "month_start").withColumn(
        "growth_pct", growth
    )
    return monthly_totals.selectExpr(
        "month_start",
        "units",
        "growth_pct",
        "IF(growth_pct > 0, 'up', 'down') AS direction",
    )


def compute_seasonal_profile(sales: DataFrame) -> DataFrame:
    """Compute mean units per row by calendar month, flagging the earliest peak and low months."""

    def is_first_by(order: Column) -> Column:
        return row_number().over(Window.orderBy(order, "month")) == 1

    monthly_totals = aggregate_totals(with_year_and_month(sales), "month").filter(
        "unit_rows > 0"
    )
    return monthly_totals.select(
        "month",
        month_name("month", short=True).alias("month_name"),
        "avg_units",
        is_first_by(desc("avg_units")).alias("is_peak"),
        is_first_by(asc("avg_units")).alias("is_low"),
    )


def aggregate_daily_members(
    sales: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Sum daily ``units`` per ``dimension`` and ``member``, omitting days without sales."""
    keys = ("dimension", "member", "sale_date")
    return aggregate_non_null_keys(unpivot_dimensions(sales, dimensions), *keys).select(
        *keys, "units"
    )


def compute_drilldown(
    sales: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return the output of ``aggregate_daily_members`` with a 7-day moving average."""
    daily_totals = aggregate_daily_members(sales, dimensions)
    return daily_totals.withColumn("ma_7", moving_average(7, ["dimension", "member"]))


def list_drilldown_options(
    sales: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """List the dimension members available for drill-down, with their first and last sale dates."""
    partial_aggs = {"first_date": "min(sale_date)", "last_date": "max(sale_date)"}
    date_ranges = sales.groupBy(*dimensions).agg(*to_aliased_columns(partial_aggs))
    final_aggs = {"first_date": "min(first_date)", "last_date": "max(last_date)"}
    return (
        unpivot_dimensions(date_ranges, dimensions)
        .groupBy("dimension", "member")
        .agg(*to_aliased_columns(final_aggs))
    )


def naive_projection(daily_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Average the latest 30 daily totals per key. Days without sales are skipped, not zero-filled."""
    recent_totals = get_top_n_per_key(
        daily_totals, keys, PROJECTION_DAYS, desc("sale_date")
    )
    aggregates = {
        "n_days": "int(count(*))",
        "last_date": "max(sale_date)",
        "projected_units": "avg(units)",
    }
    return recent_totals.groupBy(*keys).agg(*to_aliased_columns(aggregates))
