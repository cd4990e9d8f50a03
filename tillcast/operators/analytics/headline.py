"""Top-level KPIs for the whole business."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trunc

from tillcast.functions.columns import (
    to_aliased_columns,
    to_column_map,
    with_scalar_columns,
)
from tillcast.functions.numbers import growth_pct
from tillcast.operators.totals import nullify_non_finite_prices, aggregate_totals

GROWTH_WINDOW_DAYS = 30


def trailing_units_aggregates(units_col: str) -> dict[str, str]:
    """Build SQL sums of units for the 30 days ending at column ``latest_date`` and the prior 30."""
    period_sql = f"datediff(latest_date, sale_date) DIV {GROWTH_WINDOW_DAYS}"
    return {
        name: f"coalesce(sum({units_col}) FILTER (WHERE {period_sql} = {index}), 0)"
        for index, name in enumerate(["last_30_units", "prev_30_units"])
    }


def compute_volume_metrics(daily_totals: DataFrame) -> DataFrame:
    """Return one row with row count, units, revenue, promotions, mean price and 30-day growth."""
    with_latest_date = daily_totals.selectExpr(
        "*", "max(sale_date) OVER () AS latest_date"
    )
    aggregates = {
        "n_rows": "coalesce(sum(n_rows), 0)",
        "total_units": "coalesce(sum(units), 0)",
        "total_revenue": "double(coalesce(sum(revenue), 0))",
        "promotions": "coalesce(sum(promotions), 0)",
        "avg_price": "try_divide(double(sum(price_sum)), sum(price_rows))",
        "latest_date": "max(sale_date)",
        **trailing_units_aggregates("units"),
    }
    growth = growth_pct("last_30_units", "prev_30_units")
    return with_latest_date.agg(*to_aliased_columns(aggregates)).withColumn(
        "growth_pct", growth
    )


def count_skus_and_brands(sales: DataFrame) -> DataFrame:
    """Return one row with the exact distinct counts ``n_skus`` and ``n_brands``."""
    products = sales.select("sku", "brand").distinct()
    return products.selectExpr(
        "count(DISTINCT sku) AS n_skus", "count(DISTINCT brand) AS n_brands"
    )


def compute_kpis(sales: DataFrame) -> DataFrame:
    """Summarize sales rows into one row of volume, revenue, price, portfolio and growth KPIs."""
    price_range = nullify_non_finite_prices(sales).selectExpr(
        "max(price_unit) - min(price_unit) AS price_range"
    )
    volume = compute_volume_metrics(aggregate_totals(sales, "sale_date"))
    metrics = with_scalar_columns(
        with_scalar_columns(volume, price_range), count_skus_and_brands(sales)
    )
    per_unit_exprs = {"revenue_per_unit": "try_divide(total_revenue, total_units)"}
    return metrics.withColumns(to_column_map(per_unit_exprs)).select(
        "total_units",
        "total_revenue",
        "revenue_per_unit",
        "avg_price",
        "price_range",
        "n_skus",
        "n_brands",
        "promotions",
        "latest_date",
        "last_30_units",
        "prev_30_units",
        "growth_pct",
    )


def estimate_portfolio_size(sales: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct products, brands and series in sales rows, per month and for period 'all'.

    Theta sketches keep the 2^``sketch_bits`` lowest hashes, so row order and duplicates do not
    affect the result. The default has about 0.8% relative error. 'all' is the union of the months.
    """
    hashes = {
        "n_skus": "nvl2(sku, xxhash64(sku), NULL)",
        "n_brands": "nvl2(brand, xxhash64(brand), NULL)",
        "n_series": "IF(sku IS NULL OR region IS NULL, NULL, xxhash64(sku, region))",
    }
    sketches = {
        name: f"theta_sketch_agg({sql}, {sketch_bits})" for name, sql in hashes.items()
    }
    aggregates = to_aliased_columns({"n_rows": "count(*)", **sketches})
    monthly_sketches = sales.groupBy(trunc("sale_date", "month").alias("month")).agg(
        *aggregates
    )
    placeholder_row = sales.limit(0).agg(*aggregates)
    periods = expr(
        "explode(array_compact(array('all', date_format(month, 'yyyy-MM'))))"
    )
    estimates = {
        name: f"theta_sketch_estimate(theta_union_agg({name}, {sketch_bits}))"
        for name in hashes
    }
    return (
        monthly_sketches.unionByName(placeholder_row, allowMissingColumns=True)
        .withColumn("period", periods)
        .groupBy("period")
        .agg(*to_aliased_columns({"n_rows": "sum(n_rows)", **estimates}))
    )
