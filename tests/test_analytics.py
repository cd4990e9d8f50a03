"""Tests for edge cases, tie-breaking and approximate counts in the analytics reports."""

import pytest
from pyspark.sql.functions import reverse

from tests.compare import assert_rows_equal
from tests.rows import day, sales
from tillcast.errors import MissingInputError
from tillcast.operators.analytics import headline, portfolio, pricing, rollups, trends
from tillcast.operators.totals import aggregate_totals
from tillcast.plans.analytics import jobs
from tillcast.plans.forecasting.jobs import series_backtest


@pytest.mark.parametrize(("age", "growth"), [(29, 0), (30, 50), (59, 50), (60, 0)])
def test_growth_compares_consecutive_30_day_windows(spark, age, growth):
    df = sales(spark, sale_date=[day(0), day(-age)], units_sold=[15, 10])
    assert headline.compute_kpis(df).first().growth_pct == growth


def test_lift_is_null_for_empty_group_and_zero_for_zero_baseline(spark):
    df = sales(
        spark,
        sku=["never", "idle", "idle", "lifted", "lifted"],
        promotion_flag=[0, 0, 1, 0, 1],
        units_sold=[5, 0, 5, 4, 5],
    )
    lifts = {
        row.member: row.lift_pct
        for row in pricing.compute_promotion_lift(df, ["sku"]).collect()
    }
    assert lifts == {
        "never": None,
        "idle": 0,
        "lifted": 25,
        "all": pytest.approx(200 / 3),
    }


def test_constant_price_gives_null_correlation_slope_and_high_price_units(spark):
    df = sales(spark, price_unit=[0.7] * 49, units_sold=range(49)).repartition(5)
    stats = pricing.compute_price_volume_correlation(df).first()
    assert (stats.correlation, stats.strength) == (None, "Moderate")
    assert (stats.high_price_units, stats.low_price_units) == (None, 24)
    assert portfolio.build_product_scorecard(df).first().price_slope is None


def test_ties_resolve_to_earliest_month_and_lowest_label(spark):
    df = sales(spark, sale_date=[day(100), day(0)], region=["b", "a"], sku=["b", "a"])
    leaders = {row.dimension: row for row in rollups.find_yearly_leaders(df).collect()}
    assert leaders["month"].top_member == leaders["month"].low_member == "January"
    assert leaders["region"].top_member == leaders["region"].low_member == "a"
    assert (
        trends.compute_seasonal_profile(df)
        .filter("is_peak AND is_low")
        .first()
        .month_name
        == "Jan"
    )
    assert portfolio.best_sellers(df, 1).first().sku == "a"


def test_reports_match_on_raw_and_preaggregated_input(spark):
    df = sales(
        spark, sku=["a", "a", "b"], price_unit=[1.0, None, 4.0], units_sold=[1, 2, None]
    )
    totals_df = aggregate_totals(df, "sale_date", "sku", "region")
    assert_rows_equal(
        portfolio.compute_regional_performance(totals_df),
        portfolio.compute_regional_performance(df),
    )
    assert_rows_equal(
        trends.compute_daily_trend(totals_df), trends.compute_daily_trend(df)
    )


def test_portfolio_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(120_000).selectExpr(
        "IF(id < 3, NULL, DATE'2023-01-15') AS sale_date",
        "string(id DIV 2) AS sku",
        "IF(id % 2 = 0, '', NULL) AS brand",
        "string(id % 2) AS region",
    )
    estimates_df = headline.estimate_portfolio_size(df)
    overall = estimates_df.filter("period = 'all'").first()
    assert (overall.n_rows, overall.n_brands) == (120_000, 1)
    assert (overall.n_skus, overall.n_series) == pytest.approx(
        (60_000, 120_000), rel=0.03
    )

    with_duplicates_df = headline.estimate_portfolio_size(
        df.union(df).repartition(7, reverse("sku"))
    )
    assert_rows_equal(with_duplicates_df.drop("n_rows"), estimates_df.drop("n_rows"))


def test_standalone_dashboard_refresh_requires_cleaned_table(spark, workspace):
    with pytest.raises(MissingInputError, match="cleaned"):
        jobs.refresh_dashboard(spark, None, workspace.root)


def test_scans_prune_columns_and_push_down_date_filters(spark, small_dir, capsys):
    jobs.top_products_by_units(spark, small_dir).explain("formatted")
    assert "ReadSchema: struct<sku:string,units_sold:bigint>" in capsys.readouterr().out

    series_backtest(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(sale_date,2022-01-01)" in plan
    assert plan.count("hashpartitioning") == 2
