"""All dashboard sales metrics in a single long-format table."""

from functools import reduce

from pyspark.sql import DataFrame

from tillcast.functions.columns import with_scalar_columns
from tillcast.operators.analytics import headline, portfolio, trends
from tillcast.operators.totals import aggregate_non_null_keys, aggregate_totals
from tillcast.sources import scratch

TOP_PRODUCT_COUNT = 3
KPIS = (
    "total_units",
    "total_revenue",
    "avg_price",
    "n_skus",
    "n_brands",
    "promotions",
    "growth_pct",
)


def compute_dashboard_metrics(sales: DataFrame) -> DataFrame:
    """Return ``panel``, ``item`` and ``figure`` rows for all panels, using two scans of ``sales``."""
    daily_totals, product_totals = scratch.checkpoint_all(
        aggregate_totals(sales, "sale_date"),
        aggregate_totals(sales, "sku", "brand", "region", "category"),
    )

    kpis = with_scalar_columns(
        headline.compute_volume_metrics(daily_totals),
        headline.count_skus_and_brands(product_totals),
    )
    daily_trend = trends.compute_daily_trend(daily_totals)
    month_sql = "date_format(month_start, 'yyyy-MM')"
    panels = {
        "kpi": (kpis.unpivot([], list(KPIS), "name", "value"), "name", "value"),
        "top_product": (
            portfolio.best_sellers(product_totals, TOP_PRODUCT_COUNT),
            "sku",
            "units",
        ),
        "region": (
            aggregate_non_null_keys(product_totals, "region"),
            "region",
            "units",
        ),
        "category": (
            aggregate_non_null_keys(product_totals, "category"),
            "category",
            "units",
        ),
        "daily": (daily_trend, "sale_date", "units"),
        "daily_ma30": (daily_trend, "sale_date", "ma_30"),
        "season": (trends.compute_seasonal_profile(daily_totals), "month", "avg_units"),
        "monthly_growth": (
            trends.compute_monthly_growth(daily_totals),
            month_sql,
            "growth_pct",
        ),
    }
    panel_dfs = [
        df.selectExpr(f"'{name}'", f"string({item})", f"double({value})")
        for name, (df, item, value) in panels.items()
    ]
    return reduce(DataFrame.union, panel_dfs).toDF("panel", "item", "figure")
