"""Test that forecasts recover known patterns and beat simple baselines on held-out days."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_rows_equal
from tests.rows import day, append_rows, sales
from tillcast.config import Forecasting, Settings
from tillcast.errors import MissingInputError
from tillcast.operators.forecasting import changing_trend
from tillcast.operators.forecasting.curve import fit_curve
from tillcast.operators.forecasting.daily import explode_date_range
from tillcast.plans.forecasting import jobs
from tillcast.sources.tables import load_table, read_sales

START_DATE = date(2022, 1, 1)


def test_decompose_recovers_changepoint_and_both_seasonalities(spark):
    t = np.arange(1000)
    trend = 100 + 0.2 * t - 0.3 * np.maximum(t - 500, 0)
    weekly = 0.1 * np.sin(2 * np.pi * t / 7)
    yearly = 0.2 * np.cos(2 * np.pi * t / 365.25)
    y = trend * (1 + weekly + yearly) + np.random.default_rng(0).normal(size=len(t))
    dates = [day(n, START_DATE) for n in range(len(t))]
    daily_df = spark.createDataFrame(pd.DataFrame({"k": "k", "ds": dates, "y": y}))

    components = (
        changing_trend.decompose(daily_df, ["k"], Forecasting())
        .orderBy("ds")
        .toPandas()
    )
    np.testing.assert_allclose(components.trend, trend, rtol=0.02)
    np.testing.assert_allclose(components.weekly, weekly, atol=0.01)
    np.testing.assert_allclose(components.yearly, yearly, atol=0.01)


@pytest.mark.parametrize(
    "y",
    [
        [5],
        [5, 9],
        [0] * 600,
        [7] * 600,
        [-3, 3] * 300,
        [1] * 599 + [10**9],
        range(-300, 300),
    ],
    ids=[
        "one day",
        "two days",
        "zeros",
        "constant",
        "alternating",
        "spike",
        "through zero",
    ],
)
@pytest.mark.parametrize("simplify", [False, True])
def test_fit_is_finite_for_edge_case_series(y, simplify):
    days = np.arange(len(y))
    curve = fit_curve(
        days, days % 365, np.array(y, dtype=float), Forecasting(), simplify
    )
    assert all(np.isfinite(value).all() for value in curve.values())
    assert min(curve["bands"]) >= 0


def test_summer_only_product_has_no_yearly_seasonality():
    days = np.array([n for n in range(1100) if 150 < n % 365 < 250])
    curve = fit_curve(
        days, days % 365, np.ones(len(days)), Forecasting(), simplify=True
    )
    assert len(curve["yearly_terms"]) == 0


def test_total_forecast_beats_mean_baseline_with_calibrated_interval(
    spark, medium_dir, workspace
):
    forecast_df = jobs.total_demand_forecast(spark, medium_dir, workspace.root)
    forecast = forecast_df.toPandas()
    assert len(forecast) == 1126
    train = forecast[forecast.in_train].dropna()
    assert 0.9 <= train.y.between(train.yhat_lower, train.yhat_upper).mean() <= 0.995
    holdout = forecast[forecast.ds.between(date(2023, 7, 1), date(2023, 9, 28))]
    assert (holdout.yhat - holdout.y).abs().mean() <= 0.5 * (
        train.y.mean() - holdout.y
    ).abs().mean()

    model_df = load_table(spark, workspace.model_path("total_demand"))
    reloaded_df = changing_trend.predict(
        model_df.select("*", explode_date_range(START_DATE, date(2025, 1, 30)))
    )
    assert_rows_equal(
        reloaded_df.select("ds", "yhat"), forecast_df.select("ds", "yhat")
    )


@pytest.mark.parametrize(
    "gap", [("2022-10-05", "2022-11-03"), ("2022-08-01", "2022-09-29")]
)
def test_yearly_seasonality_is_fitted_despite_date_gap(
    spark, medium_dir, tmp_path, workspace, gap
):
    df = read_sales(spark, medium_dir).where(
        f"sale_date NOT BETWEEN '{gap[0]}' AND '{gap[1]}'"
    )
    data_dir = append_rows(tmp_path, "sales_facts", df)
    forecast = jobs.total_demand_forecast(spark, data_dir, workspace.root).toPandas()
    assert (
        len(
            load_table(spark, workspace.model_path("total_demand")).first().yearly_terms
        )
        == 20
    )
    train_mean = forecast[forecast.in_train].y.mean()
    holdout = forecast[forecast.ds.between(date(2023, 7, 1), date(2023, 9, 28))]
    assert (holdout.yhat - holdout.y).abs().mean() <= 0.5 * (
        train_mean - holdout.y
    ).abs().mean()


def test_saved_series_models_forecast_without_sales_data(spark, tmp_path, workspace):
    with pytest.raises(MissingInputError, match="series_indices"):
        jobs.saved_series_outlook(spark, "no sales", workspace.root)
    df = sales(spark, sale_date=[day(0), day(1), day(2)], units_sold=[10, 20, 30])
    jobs.series_seasonal_fit(
        spark, append_rows(tmp_path, "sales_facts", df), workspace.root
    )
    settings = Settings(forecasting=Forecasting(horizon_days=7))
    [row] = jobs.saved_series_outlook(
        spark, "no sales", workspace.root, settings, day(3)
    ).collect()
    assert (row.total_forecast, row.trend_change_pct) == pytest.approx((490, 150))
    assert (row.low_day, row.peak_day, row.trend) == (day(3), day(9), "growing")


def test_sales_after_training_period_do_not_leak_into_forecast(
    spark, small_dir, tmp_path
):
    train_df = read_sales(spark, small_dir).where("sale_date <= DATE'2023-06-30'")
    forecast_df = jobs.total_demand_forecast(
        spark, append_rows(tmp_path, "sales_facts", train_df)
    )
    assert_rows_equal(
        forecast_df.drop("y"), jobs.total_demand_forecast(spark, small_dir).drop("y")
    )


def test_product_forecasts_beat_per_product_mean_baseline(spark, medium_dir):
    forecast = jobs.product_demand_forecasts(spark, medium_dir).toPandas()
    assert (forecast.groupby("sku").size() == 30).all() and forecast.n_train.min() >= 2
    assert forecast.yhat.between(forecast.yhat_lower, forecast.yhat_upper).all()

    train_df = read_sales(spark, medium_dir).where(
        "sale_date BETWEEN '2022-01-01' AND '2023-06-30'"
    )
    sku_means = (
        train_df.toPandas()
        .groupby(["sku", "sale_date"])
        .units_sold.sum()
        .groupby("sku")
        .mean()
    )
    long_series = forecast[forecast.n_train >= 500]
    assert (long_series.yhat - long_series.y).abs().mean() <= 0.95 * (
        long_series.sku.map(sku_means) - long_series.y
    ).abs().mean()


def test_decomposition_beats_linear_trend_baseline(spark, odd_dir):
    components = jobs.demand_decomposition(spark, odd_dir).toPandas()
    np.testing.assert_allclose(
        components.fitted,
        components.trend * (1 + components.weekly + components.yearly),
    )
    linear_sse = 0
    for _, series in components.groupby("category"):
        t = series.ds.map(date.toordinal) - START_DATE.toordinal()
        assert series.groupby(t % 7).weekly.nunique().max() == 1
        assert (
            series.groupby(series.ds.map("{:%m-%d}".format)).yearly.nunique().max() == 1
        )
        if len(series) > 2:
            linear_sse += np.sum(
                (np.polyval(np.polyfit(t, series.y, 1), t) - series.y) ** 2
            )
    assert np.sum(components.residual**2) <= 0.95 * linear_sse


def test_outlook_respects_horizon_and_band_level(spark, small_dir):
    def run_outlook(**overrides):
        settings = Settings(forecasting=Forecasting(**overrides))
        return (
            jobs.demand_outlook(spark, small_dir, settings).toPandas().set_index("ds")
        )

    wide_band = run_outlook(horizon_days=7)
    narrow_band = run_outlook(horizon_days=90, band_level=80)
    assert wide_band.kind.value_counts().to_dict() == {"actual": 90, "forecast": 7}
    assert narrow_band.index.max() == date(2025, 3, 31)
    first_day = date(2025, 1, 1)
    assert (
        narrow_band.units[first_day]
        < narrow_band.yhat_upper[first_day]
        < wide_band.yhat_upper[first_day]
    )
    assert wide_band.best_case[first_day] == pytest.approx(
        1.2 * wide_band.yhat_upper[first_day]
    )


def test_series_forecast_extrapolates_linear_trend_and_is_flat_for_single_day(
    spark, tmp_path
):
    df = sales(
        spark,
        sku=["line"] * 3 + ["lone"],
        sale_date=[day(0), day(1), day(2), day(0)],
        units_sold=[10, 20, 30, 4],
    )
    settings = Settings(forecasting=Forecasting(horizon_days=7))
    forecast = jobs.series_forecast(
        spark, append_rows(tmp_path, "sales_facts", df), settings
    ).toPandas()
    linear, single_day = (
        forecast[forecast.sku == sku].sort_values("ds") for sku in ("line", "lone")
    )
    np.testing.assert_allclose(linear.yhat, np.arange(40, 110, 10))
    assert single_day.yhat.tolist() == [4] * 7 and single_day.yhat_lower.isna().all()
