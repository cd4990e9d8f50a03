"""Forecast many series at once with a linear trend and multiplicative weekday and month indices.

Fitting uses window functions and aggregations over daily totals, with a single shuffle by series.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    regr_slope,
    when,
)

from tillcast.config import Forecasting, band_deviations
from tillcast.functions.columns import (
    to_aliased_columns,
    to_column_map,
    with_scalar_columns,
)
from tillcast.functions.metrics import metric_columns
from tillcast.operators.analytics.trends import PROJECTION_DAYS
from tillcast.operators.forecasting.daily import explode_horizon_dates, with_scenarios

_MIN_TREND = 1e-6


def fit(daily_demand: DataFrame, keys: Sequence[str], origin: date) -> DataFrame:
    """Return one row per series with its trend, seasonal indices and residual standard deviation.

    ``daily_demand`` is the output of ``aggregate_daily_demand``. The trend measures time in days
    since ``origin``. ``weekday_index`` starts on Monday and ``month_index`` in January; a weekday
    or month without usable data defaults to 1.
    """

    def build_index_array(factor_column: str, date_part: str, values: range) -> str:
        index_exprs = (
            f"coalesce(max({factor_column}) FILTER (WHERE {date_part} = {value}), 1)"
            for value in values
        )
        return f"array({', '.join(index_exprs)})"

    agg_exprs = {
        "n_days": "count(*)",
        "slope": "max(slope)",
        "intercept": "max(intercept)",
        "weekday_index": build_index_array("weekday_factor", "weekday", range(7)),
        "month_index": build_index_array("month_factor", "month", range(1, 13)),
        "residual_std": "stddev_samp(y - predicted)",
        "origin": f"DATE'{origin}'",
        "last_date": "max(ds)",
    }
    return (
        _with_fitted_predictions(daily_demand, keys, origin, lit(True))
        .groupBy(*keys)
        .agg(*to_aliased_columns(agg_exprs))
    )


def predict(dated_models: DataFrame) -> DataFrame:
    """Add the prediction ``yhat`` to model rows from ``fit`` that also have a date ``ds``."""
    trend = "(intercept + slope * datediff(ds, origin))"
    seasonality = "weekday_index[weekday(ds)] * month_index[month(ds) - 1]"
    return dated_models.withColumn("yhat", expr(f"{trend} * {seasonality}"))


def forecast(
    models: DataFrame, keys: Sequence[str], settings: Forecasting
) -> DataFrame:
    """Forecast each series with prediction intervals and scenarios.

    The horizon starts after the latest date across all series.
    """
    with_latest_date = with_scalar_columns(
        models, models.selectExpr("max(last_date) AS latest_date")
    )
    predictions = predict(
        with_latest_date.select(
            "*", explode_horizon_dates(col("latest_date"), settings.horizon_days)
        )
    )
    half_width = f"{band_deviations(settings.band_level)}D * residual_std"
    bounds = (
        f"yhat - {half_width} AS yhat_lower",
        f"yhat + {half_width} AS yhat_upper",
    )
    return with_scenarios(predictions.selectExpr(*keys, "ds", "yhat", *bounds))


def backtest(
    daily_demand: DataFrame, keys: Sequence[str], origin: date, train_end: date
) -> DataFrame:
    """Fit each series up to ``train_end``, then evaluate it and a naive baseline on later days."""
    fitted = _with_fitted_predictions(
        daily_demand, keys, origin, col("ds") <= lit(train_end)
    )
    series_window = Window.partitionBy(*keys)
    recency_rank = count("known").over(series_window.orderBy(desc("ds")))
    recent_demand = expr(f"IF(age <= {PROJECTION_DAYS}, known, NULL)")
    with_baseline = fitted.withColumn("age", recency_rank).withColumns(
        {
            "naive": avg(recent_demand).over(series_window),
            "n_train": count("known").over(series_window),
        }
    )
    holdout = with_baseline.filter("known IS NULL AND n_train > 0").withColumn(
        "actual", col("y")
    )
    return holdout.groupBy(*keys, "n_train").agg(
        expr("count(*) AS n_test"),
        *metric_columns("mae", "rmse", "bias"),
        expr("avg(abs(naive - actual)) AS naive_mae"),
    )


def _with_fitted_predictions(
    daily_demand: DataFrame, keys: Sequence[str], origin: date, is_train: Column
) -> DataFrame:
    """Add the series' model parameters and ``predicted`` to all rows, fitting on training rows."""
    date_parts = {
        "t": f"datediff(ds, DATE'{origin}')",
        "weekday": "weekday(ds)",
        "month": "month(ds)",
    }
    features = daily_demand.withColumns(
        {**to_column_map(date_parts), "known": when(is_train, col("y"))}
    )

    series_window = Window.partitionBy(*keys)
    slope = coalesce(regr_slope("known", "t").over(series_window), lit(0.0))
    mean_t = avg(expr("IF(known IS NULL, NULL, t)")).over(series_window)
    with_trend = features.withColumns(
        {"slope": slope, "intercept": avg("known").over(series_window) - slope * mean_t}
    ).withColumn("trend", expr("intercept + slope * t"))

    mean_ratio = avg(expr(f"IF(trend > {_MIN_TREND}, known / trend, NULL)"))
    seasonal_factors = {
        f"{date_part}_factor": coalesce(
            mean_ratio.over(Window.partitionBy(*keys, date_part)), lit(1.0)
        )
        for date_part in ("weekday", "month")
    }
    predicted = expr("trend * weekday_factor * month_factor")
    return with_trend.withColumns(seasonal_factors).withColumn("predicted", predicted)
