"""Reporting jobs over ``sales_facts``. Only the dashboard uses cleaned data."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.config import DEFAULT_SETTINGS, Settings
from tillcast.operators.analytics import (
    dashboard,
    headline,
    portfolio,
    pricing,
    rollups,
    trends,
)
from tillcast.plans.cleaning.stage import CLEANED_TABLE
from tillcast.plans.workflow.stages import run_through
from tillcast.sources.tables import read_sales
from tillcast.sources.workspace import Workspace


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Recompute the ``dashboard`` table from the stored cleaned sales.

    If ``data_dir`` is given, its sales are cleaned first; otherwise the cleaned table must exist.
    """
    workspace = Workspace.open(spark, output_dir)
    if data_dir:
        run_through("preprocessing", workspace, data_dir, settings)
    return workspace.save(
        "dashboard", dashboard.compute_dashboard_metrics(workspace.load(CLEANED_TABLE))
    )


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, revenue, prices, portfolio size and growth over the last 30 days."""
    return headline.compute_kpis(read_sales(spark, data_dir))


def portfolio_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active products, brands and series, overall and by month, using sketches."""
    return headline.estimate_portfolio_size(read_sales(spark, data_dir))


def top_products_by_units(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the top products by units sold."""
    return portfolio.best_sellers(read_sales(spark, data_dir), count)


def top_products_by_revenue(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top products by revenue, estimated as units times mean price."""
    return portfolio.top_earners(read_sales(spark, data_dir), count)


def regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regions by volume, price, number of products and revenue."""
    return portfolio.compute_regional_performance(read_sales(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of total units sold."""
    return portfolio.compute_category_share(read_sales(spark, data_dir))


def brand_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise volume, mean price and categories per brand."""
    brands = portfolio.aggregate_by_brand(read_sales(spark, data_dir))
    return brands.select("brand", "units", "avg_price", "categories")


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product: volume, reach, recent growth, peak month and price sensitivity."""
    return portfolio.build_product_scorecard(read_sales(spark, data_dir))


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales lift from promotions, overall and per category, region and product."""
    return pricing.compute_promotion_lift(read_sales(spark, data_dir))


def price_volume_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price-volume correlation and mean sales above and below the mean price."""
    return pricing.compute_price_volume_correlation(read_sales(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sales by calendar month and identify the peak and low months."""
    return trends.compute_seasonal_profile(read_sales(spark, data_dir))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily units, price, stock and promotions, with a 30-day moving average."""
    return trends.compute_daily_trend(read_sales(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month growth in units sold and its direction."""
    return trends.compute_monthly_growth(read_sales(spark, data_dir))


def drilldown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales with a 7-day moving average for every category, region and product."""
    return trends.compute_drilldown(read_sales(spark, data_dir))


def drilldown_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the drill-down categories, regions and products with their first and last sale dates."""
    return trends.list_drilldown_options(read_sales(spark, data_dir))


def naive_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every category, region and product as the mean of its last 30 days with sales."""
    daily_totals = trends.aggregate_daily_members(read_sales(spark, data_dir))
    return trends.naive_projection(daily_totals, ["dimension", "member"])


def multi_grain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales at seven grains of year, month, region and category into one table."""
    return rollups.aggregate_by_grains(read_sales(spark, data_dir))


def yearly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best- and worst-performing month, region and category for each year."""
    return rollups.find_yearly_leaders(read_sales(spark, data_dir))
