"""Sales performance by product, brand, region and category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tillcast.functions.columns import to_aliased_columns, with_scalar_columns
from tillcast.functions.numbers import growth_pct
from tillcast.operators.analytics.headline import trailing_units_aggregates
from tillcast.operators.ranking import get_top_n
from tillcast.operators.totals import (
    nullify_non_finite_prices,
    aggregate_non_null_keys,
    aggregate_with_detail,
)

_REVENUE_APPROX = "units * avg_price AS revenue_approx"


def best_sellers(sales: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` products by units sold, breaking ties by lowest SKU."""
    top_products = get_top_n(
        aggregate_non_null_keys(sales, "sku"), n, desc("units"), "sku"
    )
    return top_products.select("sku", "rank_no", "units")


def top_earners(sales: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` products by approximate revenue (units times mean price)."""
    products = aggregate_non_null_keys(sales, "sku").selectExpr("*", _REVENUE_APPROX)
    priced_products = products.filter("revenue_approx IS NOT NULL")
    top_products = get_top_n(priced_products, n, desc("revenue_approx"), "sku")
    return top_products.select("sku", "rank_no", "units", "avg_price", "revenue_approx")


def aggregate_by_region(sales: DataFrame) -> DataFrame:
    """Aggregate totals per region, with its distinct product count in ``n_skus``."""
    return aggregate_with_detail(sales, "region", "sku", n_skus="count(sku)")


def aggregate_by_product(sales: DataFrame) -> DataFrame:
    """Aggregate totals per product, with its distinct region count in ``n_regions``."""
    return aggregate_with_detail(sales, "sku", "region", n_regions="count(region)")


def aggregate_by_brand(sales: DataFrame) -> DataFrame:
    """Aggregate totals per brand, with a sorted array of its ``categories``."""
    return aggregate_with_detail(
        sales, "brand", "category", categories="sort_array(collect_list(category))"
    )


def compute_regional_performance(sales: DataFrame) -> DataFrame:
    """Return units, mean price, product count, and actual and approximate revenue per region."""
    return aggregate_by_region(sales).selectExpr(
        "region", "units", "avg_price", "n_skus", "revenue", _REVENUE_APPROX
    )


def compute_category_share(sales: DataFrame) -> DataFrame:
    """Compute each category's percentage of the total units across categories."""
    categories = aggregate_non_null_keys(sales, "category").select("category", "units")
    grand_total = categories.selectExpr("sum(units) AS all_units")
    return with_scalar_columns(categories, grand_total).selectExpr(
        "category", "units", "try_divide(100D * units, all_units) AS share_pct"
    )


def build_product_scorecard(sales: DataFrame) -> DataFrame:
    """Compute volume, region count, growth, peak month and price slope per product from sales rows.

    All metrics come from a single aggregation, so no per-product joins are needed.
    """
    latest_date = sales.selectExpr("max(sale_date) AS latest_date")
    product_sales = with_scalar_columns(
        nullify_non_finite_prices(sales).filter("sku IS NOT NULL"), latest_date
    )
    monthly_means = ", ".join(
        f"avg(units_sold) FILTER (WHERE month = {month})" for month in range(1, 13)
    )
    units_filter = "FILTER (WHERE units_sold IS NOT NULL)"
    aggregates = {
        "units": "coalesce(sum(units_sold), 0)",
        "avg_price": "avg(price_unit)",
        "n_regions": "count(DISTINCT region)",
        **trailing_units_aggregates("units_sold"),
        "monthly_means": f"array({monthly_means})",
        "prices_differ": f"min(price_unit) {units_filter} < max(price_unit) {units_filter}",
        "slope": "regr_slope(units_sold, price_unit)",
    }
    products = (
        product_sales.withColumn("month", F.month("sale_date"))
        .groupBy("sku")
        .agg(*to_aliased_columns(aggregates))
    )
    growth = growth_pct("last_30_units", "prev_30_units")
    return products.withColumn("growth_pct", growth).selectExpr(
        "sku",
        "units",
        "avg_price",
        "n_regions",
        "growth_pct",
        "int(array_position(monthly_means, array_max(monthly_means))) AS peak_month",
        "IF(prices_differ, slope, NULL) AS price_slope",
    )
