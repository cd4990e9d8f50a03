"""Summarise the log of issued forecasts and evaluate it against actual sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, when

from tillcast.functions.columns import to_aliased_columns
from tillcast.functions.metrics import (
    RANKED_METRICS,
    best_model,
    metric_columns,
    direction_match,
)
from tillcast.functions.numbers import finite_or_null, is_finite
from tillcast.operators.forecasting.changing_trend import HISTORY_DAYS
from tillcast.operators.forecasting.daily import summarise_forecast, with_scenarios
from tillcast.operators.ranking import get_latest_per_key, get_top_n_per_key
from tillcast.operators.skew import skew_join
from tillcast.sources import scratch

TIE_TOLERANCE = 1e-9

_VERSION_COLUMNS = ("issued_at", "run_id")
_COMPARED_MODELS = ("seasonal", "boosted")


def summarise_runs(forecast_log: DataFrame) -> DataFrame:
    """Return the total, daily mean, peak, low and trend direction per run, model and product."""
    run_keys = ("run_id", "model_name", "sku")
    forecasts = (
        forecast_log.filter(is_finite("yhat"))
        .select(*run_keys, "ds", "yhat")
        .distinct()
    )
    return summarise_forecast(forecasts, run_keys)


def build_scenarios_with_history(
    forecast_log: DataFrame, daily_demand: DataFrame, model_name: str
) -> DataFrame:
    """Union a model's latest run per product with the last 90 days of demand before that run.

    ``daily_demand`` is the output of ``aggregate_daily_demand`` by sku.
    """
    latest_runs = get_latest_per_key(
        forecast_log.filter(col("model_name") == model_name), ["sku"], _VERSION_COLUMNS
    )
    value_columns = [
        finite_or_null(name).alias(name)
        for name in ("yhat", "yhat_lower", "yhat_upper")
    ]
    issued = forecast_log.select("sku", "run_id", "ds", *value_columns)
    run_keys = ["sku", "run_id"]
    latest_forecasts = skew_join(
        issued,
        scratch.checkpointed(latest_runs.select(run_keys)),
        run_keys,
        "left_semi",
    ).distinct()

    start_dates = latest_forecasts.groupBy(run_keys).agg(F.min("ds").alias("first_day"))
    history = daily_demand.join(start_dates, "sku").filter("ds < first_day")
    actuals = get_top_n_per_key(history, ["sku"], HISTORY_DAYS, desc("ds")).selectExpr(
        "sku", "ds", "'actual' AS kind", "run_id", "double(y) AS units"
    )
    forecast = latest_forecasts.selectExpr(
        "sku",
        "ds",
        "'forecast' AS kind",
        "run_id",
        "yhat AS units",
        "yhat_lower",
        "yhat_upper",
    )
    return with_scenarios(forecast).unionByName(actuals, allowMissingColumns=True)


def get_latest_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return the latest finite forecast per product, day and model."""
    return get_latest_per_key(
        forecast_log.filter(is_finite("yhat")),
        ["sku", "ds", "model_name"],
        _VERSION_COLUMNS,
    )


def join_actuals(forecasts: DataFrame, daily_demand: DataFrame) -> DataFrame:
    """Join ``get_latest_forecasts`` to daily demand by sku, adding ``predicted`` and ``actual``."""
    actuals = daily_demand.selectExpr("sku", "ds", "y AS actual")
    return forecasts.join(actuals, ["sku", "ds"]).withColumn("predicted", col("yhat"))


def residuals(forecast_actuals: DataFrame) -> DataFrame:
    """Return each forecast's residual, lead time and whether its interval contains the actual."""
    is_in_interval = expr("actual >= yhat_lower AND actual <= yhat_upper")
    flagged = forecast_actuals.withColumn(
        "in_band",
        when(is_finite("yhat_lower") & is_finite("yhat_upper"), is_in_interval),
    )
    return flagged.selectExpr(
        "model_name",
        "sku",
        "ds",
        "run_id",
        "datediff(ds, date(issued_at)) AS days_ahead",
        "yhat",
        "actual",
        "yhat - actual AS residual",
        "in_band",
    )


def compute_error_metrics(forecast_actuals: DataFrame) -> DataFrame:
    """Compute error metrics per model and product over days with both a forecast and an actual."""
    keys = ("model_name", "sku")
    with_direction = forecast_actuals.withColumn(
        "agrees", direction_match(Window.partitionBy(*keys).orderBy("ds"))
    )
    return with_direction.groupBy(*keys).agg(
        expr("count(*) AS n_days"),
        *metric_columns("mae", "rmse", "bias", mape="mape_nonzero"),
        *metric_columns("r2", "variance_explained"),
        expr("100 * avg(agrees) AS directional_accuracy"),
    )


def compare_models(forecast_actuals: DataFrame) -> DataFrame:
    """Compare 'seasonal' and 'boosted' per product and metric, on the days that both forecast."""

    def pivot_by_model(column: str) -> dict[str, str]:
        return {
            name: f"max({column}) FILTER (WHERE model_name = '{name}')"
            for name in _COMPARED_MODELS
        }

    pivoted = (
        forecast_actuals.groupBy("sku", "ds", "actual")
        .agg(*to_aliased_columns(pivot_by_model("predicted")))
        .dropna()
    )
    common_predictions = pivoted.unpivot(
        ["sku", "actual"], list(_COMPARED_MODELS), "model_name", "predicted"
    )
    metrics = common_predictions.groupBy("sku", "model_name").agg(
        expr("count(*) AS n_days"), *metric_columns(*RANKED_METRICS)
    )
    metric_values = metrics.unpivot(
        ["sku", "model_name", "n_days"], None, "metric", "value"
    )
    comparison = metric_values.groupBy("sku", "metric", "n_days").agg(
        *to_aliased_columns(pivot_by_model("value"))
    )
    return comparison.withColumn("best_model", best_model(TIE_TOLERANCE))
