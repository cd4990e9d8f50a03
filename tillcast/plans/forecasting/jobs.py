"""Jobs that forecast from ``sales_facts`` or evaluate the forecasts in ``forecast_log``."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillcast.config import DEFAULT_SETTINGS, Forecasting, Settings
from tillcast.functions.columns import with_scalar_columns
from tillcast.functions.dates import is_in_period
from tillcast.operators.forecasting import changing_trend, issued, seasonal_index
from tillcast.operators.forecasting.daily import (
    aggregate_daily_demand,
    explode_horizon_dates,
    explode_date_range,
    summarise_forecast,
    with_scenarios,
)
from tillcast.operators.skew import repartition_by_keys
from tillcast.plans.cleaning.stage import CLEANED_TABLE
from tillcast.plans.modelling import training
from tillcast.plans.workflow.stages import stored_or_built
from tillcast.schema import SERIES_KEY_COLUMNS
from tillcast.sources import scratch
from tillcast.sources.tables import load_table, read_input, read_sales, save_table
from tillcast.sources.workspace import Workspace

_FORECAST_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")
_SERIES_MODELS_TABLE = "series_indices"
_QUARTER_HORIZON_AND_INTERVAL = (90, 80)


def series_seasonal_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save a trend with weekday and month indices for every product and region."""
    daily_demand = _load_daily_demand(
        spark, data_dir, SERIES_KEY_COLUMNS, settings.periods.train
    )
    models = seasonal_index.fit(
        daily_demand, SERIES_KEY_COLUMNS, settings.periods.first_date
    )
    model_dir = Workspace.open(spark, output_dir).model_path(_SERIES_MODELS_TABLE)
    return save_table(models, model_dir).drop("origin", "last_date")


def saved_series_outlook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    first_day: date | None = None,
) -> DataFrame:
    """Forecast every product and region from the saved models and summarise each forecast.

    Forecasts start on ``first_day``, by default the day after the training period. ``output_dir``
    must match the one passed to ``series_seasonal_fit``; if omitted, that job is run first.
    """
    workspace = Workspace.open(spark, output_dir)
    if output_dir is None:
        series_seasonal_fit(spark, data_dir, workspace.root, settings)
    models = load_table(spark, workspace.model_path(_SERIES_MODELS_TABLE))
    cutoff_date = (first_day or settings.periods.test_start) - timedelta(days=1)
    future_df = models.select(
        "*", explode_horizon_dates(cutoff_date, settings.forecasting.horizon_days)
    )
    return summarise_forecast(
        seasonal_index.predict(future_df), SERIES_KEY_COLUMNS, decimals=6
    ).drop("n_days")


def series_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast every product and region past the study period, with prediction intervals and scenarios."""
    origin = settings.periods.first_date
    daily_demand = _load_daily_demand(
        spark, data_dir, SERIES_KEY_COLUMNS, settings.periods.study
    )
    models = scratch.checkpointed(
        seasonal_index.fit(daily_demand, SERIES_KEY_COLUMNS, origin)
    )
    return seasonal_index.forecast(models, SERIES_KEY_COLUMNS, settings.forecasting)


def series_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest each product and region's forecast against a naive baseline on the holdout period."""
    daily_demand = _load_daily_demand(
        spark, data_dir, SERIES_KEY_COLUMNS, settings.periods.study
    )
    return seasonal_index.backtest(
        daily_demand, SERIES_KEY_COLUMNS, *settings.periods.train
    )


def total_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save a model of total daily demand, then predict over the history and the horizon."""
    periods = settings.periods
    forecasting = settings.forecasting
    daily_demand = scratch.checkpointed(
        _load_daily_demand(spark, data_dir, (), periods.study)
    )
    in_train = is_in_period(periods.train, "ds")
    model = save_table(
        changing_trend.fit(daily_demand.filter(in_train), (), forecasting),
        Workspace.open(spark, output_dir).model_path("total_demand"),
    )
    horizon_end = periods.last_date + timedelta(days=forecasting.horizon_days)
    forecast = changing_trend.predict(
        model.select("*", explode_date_range(periods.first_date, horizon_end))
    )
    return forecast.join(daily_demand, "ds", "left").select(
        "ds", "y", in_train.alias("in_train"), *_FORECAST_COLUMNS
    )


def demand_outlook(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the last 90 days of total demand plus a forecast with best- and worst-case scenarios."""
    daily_demand = scratch.checkpointed(
        _load_daily_demand(spark, data_dir, (), settings.periods.study)
    )
    return changing_trend.build_outlook(daily_demand, settings.forecasting)


def forecast_from_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    requests: Sequence[tuple[int, int]] | None = None,
) -> DataFrame:
    """Forecast total demand after the last cleaned sale using the saved model, without refitting.

    Each request is a horizon in days and a prediction interval level. The defaults are the configured
    pair and 90 days at 80 percent. Each request's summary is repeated on all of its daily rows.
    """
    default_request = (
        settings.forecasting.horizon_days,
        settings.forecasting.band_level,
    )
    validated_requests = [
        Forecasting(*request)
        for request in requests or (default_request, _QUARTER_HORIZON_AND_INTERVAL)
    ]
    request_structs = {
        f"({r.horizon_days} AS horizon_days, {r.band_level} AS level_pct)"
        for r in validated_requests
    }
    workspace = stored_or_built(
        "feature_engineering", spark, data_dir, output_dir, settings
    )
    if output_dir is None:
        training.train_seasonal(workspace, settings)
    model = load_table(spark, workspace.model_path(training.SEASONAL))
    latest_date_df = workspace.load(CLEANED_TABLE).selectExpr(
        "max(sale_date) AS latest_date"
    )

    request_keys = ["horizon_days", "level_pct"]
    future_df = (
        with_scalar_columns(model, latest_date_df)
        .selectExpr(
            "* EXCEPT (band_level)",
            f"inline(array({', '.join(sorted(request_structs))}))",
        )
        .selectExpr(
            "*",
            "level_pct AS band_level",
            "explode(sequence(latest_date + 1, latest_date + horizon_days)) AS ds",
        )
    )
    forecast = scratch.checkpointed(
        changing_trend.predict(future_df).select(
            *request_keys, "ds", *_FORECAST_COLUMNS
        )
    )
    return with_scenarios(forecast).join(
        summarise_forecast(forecast, request_keys).drop("n_days"), request_keys
    )


def product_demand_forecasts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a model per product and join its out-of-sample forecast to actual sales."""
    periods = settings.periods
    horizon = settings.forecasting.horizon_days
    sales = read_sales(spark, data_dir)
    train_df = aggregate_daily_demand(
        sales.filter(is_in_period(periods.train)), ["sku"]
    )
    models = changing_trend.fit(train_df, ["sku"], settings.forecasting).filter(
        "n_days >= 2"
    )
    forecast = changing_trend.predict(
        models.select("*", explode_horizon_dates(periods.train_end, horizon))
    )
    forecast_period = (periods.test_start, periods.train_end + timedelta(days=horizon))
    actuals = aggregate_daily_demand(
        sales.filter(is_in_period(forecast_period)), ["sku"]
    )
    joined_df = forecast.join(actuals, ["sku", "ds"], "left")
    return joined_df.selectExpr(
        "sku", "ds", "n_days AS n_train", "y", *_FORECAST_COLUMNS
    )


def demand_decomposition(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decompose each category's daily demand into trend, weekly and yearly components."""
    daily_demand = scratch.checkpointed(
        _load_daily_demand(spark, data_dir, ["category"], settings.periods.study)
    )
    return changing_trend.decompose(daily_demand, ["category"], settings.forecasting)


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every issued forecast: total, daily mean, peak, low and direction."""
    return issued.summarise_runs(read_input(spark, data_dir, "forecast_log"))


def forecast_scenarios_with_history(
    spark: SparkSession, data_dir: str, model_name: str = "seasonal"
) -> DataFrame:
    """Combine each product's recent sales with its latest forecast and best- and worst-case scenarios."""
    daily_demand = aggregate_daily_demand(read_sales(spark, data_dir), ["sku"])
    forecast_log = read_input(spark, data_dir, "forecast_log")
    return issued.build_scenarios_with_history(forecast_log, daily_demand, model_name)


def forecast_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residuals between actual sales and the latest forecast for each product and day."""
    return issued.residuals(_load_forecasts_with_actuals(spark, data_dir))


def forecast_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the issued forecasts for every model and product against actual daily sales."""
    return issued.compute_error_metrics(_load_forecasts_with_actuals(spark, data_dir))


def forecast_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the better model for each product and metric, using only dates both models forecast."""
    return issued.compare_models(_load_forecasts_with_actuals(spark, data_dir))


def _load_daily_demand(
    spark: SparkSession, data_dir: str, keys: Sequence[str], period: tuple[date, date]
) -> DataFrame:
    """Load daily demand, with each series colocated in a bounded-size partition for model fitting."""
    sales = read_sales(spark, data_dir).filter(is_in_period(period))
    daily_demand = aggregate_daily_demand(sales, keys)
    return (
        repartition_by_keys(daily_demand, sales.count(), *keys)
        if keys
        else daily_demand
    )


def _load_forecasts_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts = issued.get_latest_forecasts(read_input(spark, data_dir, "forecast_log"))
    return issued.join_actuals(
        forecasts, aggregate_daily_demand(read_sales(spark, data_dir), ["sku"])
    )
