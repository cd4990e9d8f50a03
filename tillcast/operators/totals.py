"""Additive sales aggregates shared by reports, documents and running totals.

Every function accepts either raw sales rows or totals pre-aggregated at a finer grain. A job that
needs many metrics can therefore scan the sales once and derive them all from the small result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, when

from tillcast.functions.columns import to_aliased_columns, to_column_map
from tillcast.functions.numbers import to_decimal_sql, finite_or_null

# Per-row contribution to each additive measure.
AMOUNT_EXPRS = {
    "n_rows": "1L",
    "units": "units_sold",
    "unit_rows": "bigint(units_sold IS NOT NULL)",
    "revenue": "units_sold * price_unit",
    "price_sum": "price_unit",
    "price_rows": "bigint(price_unit IS NOT NULL)",
    "stock_sum": "stock_available",
    "stock_rows": "bigint(stock_available IS NOT NULL)",
    "promotions": "promotion_flag",
    "promo_rows": "bigint(promotion_flag = 1)",
}
_SUM_EXPRS = {name: f"coalesce(sum({name}), 0)" for name in AMOUNT_EXPRS}
MEAN_EXPRS = {
    "avg_units": "try_divide(units, unit_rows)",
    "avg_price": "try_divide(price_sum, price_rows)",
    "avg_stock": "try_divide(stock_sum, stock_rows)",
}

DIMENSIONS = ("category", "region", "sku")


def nullify_non_finite_prices(sales: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null."""
    return sales.withColumn("price_unit", finite_or_null("price_unit"))


def with_decimal_amounts(sales: DataFrame) -> DataFrame:
    """Like ``with_amounts``, but cast doubles to scale-4 decimals, for metrics formatted as text."""
    decimal_exprs = {
        name: to_decimal_sql(name, 24, 4)
        for name, dtype in sales.dtypes
        if dtype == "double"
    }
    return sales.withColumns(to_column_map(decimal_exprs)).withColumns(
        to_column_map(AMOUNT_EXPRS)
    )


def with_amounts(sales: DataFrame) -> DataFrame:
    """Add the ``AMOUNT_EXPRS`` columns, unless the input is pre-aggregated and already has them."""
    if set(AMOUNT_EXPRS) <= set(sales.columns):
        return sales
    return nullify_non_finite_prices(sales).withColumns(to_column_map(AMOUNT_EXPRS))


def aggregate_totals(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate all ``AMOUNT_EXPRS`` and ``MEAN_EXPRS`` per key. Spark prunes the unused ones.

    Nulls are ignored; with no values, a sum is 0 and a mean is null.
    """
    return (
        with_amounts(sales)
        .groupBy(*keys)
        .agg(*to_aliased_columns(_SUM_EXPRS))
        .withColumns(to_column_map(MEAN_EXPRS))
    )


def aggregate_non_null_keys(sales: DataFrame, *keys: str) -> DataFrame:
    """Apply ``aggregate_totals`` to the rows whose grouping keys are all non-null."""
    return aggregate_totals(
        sales.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys)), *keys
    )


def aggregate_with_detail(
    sales: DataFrame, key: str, detail_col: str, **extra_aggs: str
) -> DataFrame:
    """Like ``aggregate_non_null_keys``, plus aggregates over each key's distinct ``detail_col`` values."""
    detail_totals = aggregate_totals(
        sales.filter(f"{key} IS NOT NULL"), key, detail_col
    )
    return (
        detail_totals.groupBy(key)
        .agg(*to_aliased_columns(_SUM_EXPRS | extra_aggs))
        .withColumns(to_column_map(MEAN_EXPRS))
    )


def with_year_and_month(sales: DataFrame) -> DataFrame:
    """Drop rows with a null sale date and add ``year`` and ``month`` columns."""
    date_parts = {"year": "year(sale_date)", "month": "month(sale_date)"}
    return sales.filter("sale_date IS NOT NULL").withColumns(to_column_map(date_parts))


def aggregate_at_grains(
    sales: DataFrame, grains: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Aggregate totals over several named grouping sets, identified by the ``grain`` column.

    A row contributes to each grain for which its keys are non-null. Sales are pre-aggregated to
    the finest grain, so only that smaller result is expanded once per grouping set.
    """
    keys = list(dict.fromkeys(key for grain in grains.values() for key in grain))

    def matches_grain(grain: Sequence[str]) -> Column:
        conditions = (
            f"{key} IS NOT NULL" if key in grain else f"grouping({key}) = 1"
            for key in keys
        )
        return expr(" AND ".join(conditions))

    grain_name = coalesce(
        *[when(matches_grain(grain), name) for name, grain in grains.items()]
    )
    grouped = aggregate_totals(sales, *keys).groupingSets(
        [list(grain) for grain in grains.values()], *keys
    )
    grain_totals = grouped.agg(
        grain_name.alias("grain"), *to_aliased_columns(_SUM_EXPRS)
    )
    return grain_totals.filter("grain IS NOT NULL").withColumns(
        to_column_map(MEAN_EXPRS)
    )


def unpivot_dimensions(
    df: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Unpivot to one row per non-null dimension, as ``dimension`` (name) and ``member`` (value)."""
    stack_args = ", ".join(f"'{name}', {name}" for name in dimensions)
    stack_expr = f"stack({len(dimensions)}, {stack_args}) AS (dimension, member)"
    return df.selectExpr("*", stack_expr).filter("member IS NOT NULL")
