"""Daily time series (``ds``, ``y``) and forecast date ranges."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    expr,
    first,
    last,
    lit,
    sequence,
)

from tillcast.functions.columns import to_aliased_columns, to_column_map
from tillcast.functions.dates import is_in_period
from tillcast.operators.totals import nullify_non_finite_prices, aggregate_non_null_keys

# Best and worst cases scale the prediction interval bounds by +20% and -20%.
SCENARIOS = {"best_case": "yhat_upper * 1.2D", "worst_case": "yhat_lower * 0.8D"}
STABLE_THRESHOLD_PCT = 5


def aggregate_daily_demand(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum units ``y`` per key and sale date ``ds``. Even a skewed key yields one row per day."""
    daily_totals = aggregate_non_null_keys(sales, *keys, "sale_date")
    return daily_totals.selectExpr(*keys, "sale_date AS ds", "units AS y")


def explode_date_range(start_date: Column | date, end_date: Column | date) -> Column:
    """Return a generator column ``ds`` with one row per day of an inclusive date range."""
    return explode(sequence(lit(start_date), lit(end_date))).alias("ds")


def explode_horizon_dates(last_date: Column | date, horizon: int) -> Column:
    """Return a generator column ``ds`` for the ``horizon`` days after ``last_date``."""
    return explode_date_range(
        date_add(lit(last_date), 1), date_add(lit(last_date), horizon)
    )


def with_scenarios(forecast: DataFrame) -> DataFrame:
    """Add ``best_case`` and ``worst_case`` columns derived from the prediction interval."""
    return forecast.withColumns(to_column_map(SCENARIOS))


def summarise_forecast(
    forecast: DataFrame, keys: Sequence[str], decimals: int | None = None
) -> DataFrame:
    """Return the total, daily mean, peak, low and trend direction of ``yhat`` per key.

    Ties resolve to the earliest ``ds``. If set, ``decimals`` is the precision of comparisons.
    """
    tolerance = f"1e-{decimals}" if decimals else "0"
    series_window = Window.partitionBy(*keys)
    extremes = {
        "highest": F.max("yhat").over(series_window),
        "lowest": F.min("yhat").over(series_window),
    }
    first_yhat = "min_by(yhat, ds)"
    last_yhat = "max_by(yhat, ds)"
    agg_exprs = {
        "n_days": "count(*)",
        "total_forecast": "sum(yhat)",
        "daily_average": "avg(yhat)",
        "peak_day": f"min(ds) FILTER (WHERE highest - yhat <= {tolerance})",
        "peak_yhat": "max(yhat)",
        "low_day": f"min(ds) FILTER (WHERE yhat - lowest <= {tolerance})",
        "low_yhat": "min(yhat)",
        "trend_change_pct": f"IF(abs({first_yhat}) > {tolerance}, ({last_yhat} - {first_yhat}) / {first_yhat} * 100, NULL)",
    }
    change_pct = (
        f"round(trend_change_pct, {decimals})" if decimals else "trend_change_pct"
    )
    trend = expr(f"""
        CASE WHEN {change_pct} > {STABLE_THRESHOLD_PCT} THEN 'growing'
             WHEN {change_pct} < -{STABLE_THRESHOLD_PCT} THEN 'declining'
             ELSE 'stable'
        END""")
    summary = (
        forecast.withColumns(extremes)
        .groupBy(*keys)
        .agg(*to_aliased_columns(agg_exprs))
    )
    return summary.withColumn("trend", trend)


def build_regressor_series(
    sales: DataFrame, period: tuple[date, date], horizon: int
) -> DataFrame:
    """Return daily ``y``, mean ``price`` and mean ``promotion`` over a period plus the horizon.

    Both regressors are forward-filled, with leading gaps back-filled. ``y`` is not filled.
    """
    start_date, end_date = period
    agg_exprs = {
        "y": "coalesce(sum(units_sold), 0)",
        "price": "avg(price_unit)",
        "promotion": "avg(promotion_flag)",
    }
    period_sales = nullify_non_finite_prices(sales.filter(is_in_period(period)))
    daily_sales = period_sales.groupBy(col("sale_date").alias("ds")).agg(
        *to_aliased_columns(agg_exprs)
    )
    calendar = sales.sparkSession.range(1).select(
        explode_date_range(start_date, end_date + timedelta(days=horizon))
    )

    running_window = Window.orderBy("ds").rowsBetween(Window.unboundedPreceding, 0)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled_regressors = {
        name: coalesce(
            last(name, True).over(running_window), first(name, True).over(full_window)
        )
        for name in ("price", "promotion")
    }
    return calendar.join(daily_sales, "ds", "left").withColumns(filled_regressors)
