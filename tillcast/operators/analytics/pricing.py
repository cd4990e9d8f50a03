"""Effects of promotions and price on sales volume. Inputs must be sales rows, not aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, when

from tillcast.functions.columns import to_aliased_columns, with_scalar_columns
from tillcast.functions.numbers import growth_pct
from tillcast.operators.totals import (
    DIMENSIONS,
    nullify_non_finite_prices,
    unpivot_dimensions,
)

STRONG_CORRELATION_THRESHOLD = 0.5
_PROMOTION_FLAGS = {"promo": 1, "regular": 0}


def compute_promotion_lift(
    sales: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compare mean units of promoted and regular rows, overall ('all') and per dimension member.

    The lift is null if either group is empty, and 0 if the regular mean is not positive.
    """
    partial_aggs, count_aggs, mean_aggs = {}, {}, {}
    for group, flag in _PROMOTION_FLAGS.items():
        partial_aggs[f"{group}_n"] = (
            f"count(units_sold) FILTER (WHERE promotion_flag = {flag})"
        )
        partial_aggs[f"{group}_units"] = (
            f"sum(units_sold) FILTER (WHERE promotion_flag = {flag})"
        )
        count_aggs[f"{group}_rows"] = f"sum({group}_n)"
        mean_aggs[f"{group}_avg"] = f"try_divide(sum({group}_units), sum({group}_n))"

    placeholder_row = sales.limit(0).agg(*to_aliased_columns(partial_aggs))
    subtotals = sales.groupBy(*dimensions).agg(*to_aliased_columns(partial_aggs))
    subtotals = subtotals.unionByName(
        placeholder_row, allowMissingColumns=True
    ).withColumn("all", lit("all"))
    by_member = unpivot_dimensions(subtotals, ["all", *dimensions]).groupBy(
        "dimension", "member"
    )
    has_both_groups = expr("promo_rows > 0 AND regular_rows > 0")
    lift = when(has_both_groups, growth_pct("promo_avg", "regular_avg"))
    return by_member.agg(*to_aliased_columns(count_aggs | mean_aggs)).withColumn(
        "lift_pct", lift
    )


def compute_price_volume_correlation(sales: DataFrame) -> DataFrame:
    """Return one row with the price-units correlation and mean units split at the mean price."""
    priced_sales = nullify_non_finite_prices(sales).filter("price_unit IS NOT NULL")
    # Clamp to the minimum so that rounding error cannot put the mean of identical prices below it.
    mean_price = priced_sales.selectExpr(
        "greatest(avg(price_unit), min(price_unit)) AS mean_price"
    )
    paired_price = expr("IF(units_sold IS NULL, NULL, price_unit)")
    observations = with_scalar_columns(priced_sales, mean_price).withColumn(
        "price", paired_price
    )
    has_variance = "min(price) < max(price) AND min(units_sold) < max(units_sold)"
    stddev_product = "stddev_pop(price) * stddev_pop(units_sold)"
    correlation = f"IF({has_variance}, try_divide(covar_pop(price, units_sold), {stddev_product}), NULL)"
    aggregates = {
        "n_pairs": "count(units_sold)",
        "correlation": correlation,
        "strength": f"IF(abs({correlation}) > {STRONG_CORRELATION_THRESHOLD}, 'Strong', 'Moderate')",
        "avg_price": "max(mean_price)",
        "high_price_units": "avg(units_sold) FILTER (WHERE price > mean_price)",
        "low_price_units": "avg(units_sold) FILTER (WHERE price <= mean_price)",
    }
    return observations.agg(*to_aliased_columns(aggregates))
