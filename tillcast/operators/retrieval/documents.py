"""Render sales totals as text documents at the fourteen grains used for question answering.

The builders expect the output of ``with_decimal_amounts``, or aggregates of it, so that formatted
figures are exact and independent of partitioning.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillcast.functions.columns import to_aliased_columns, with_scalar_columns
from tillcast.functions.dates import month_name
from tillcast.functions.numbers import divide_half_even
from tillcast.functions.text import (
    format_with_commas,
    format_fixed_point,
    format_template,
)
from tillcast.operators.analytics import portfolio
from tillcast.operators.analytics.rollups import (
    GRAIN_KEYS,
    GRAINS,
    LEADER_AGGREGATES,
    aggregate_yearly_members,
)
from tillcast.operators.totals import (
    with_decimal_amounts,
    aggregate_totals,
    aggregate_at_grains,
    with_year_and_month,
)
from tillcast.sources import scratch

DOCUMENT_KEYS = (
    "doc_scope",
    "year",
    "month",
    "region",
    "category",
    "brand",
    "sku",
    "sale_date",
)

# Text templates by scope. Rankings start with the top member, as search favours leading text.
TOTAL_TEMPLATES = {
    "overall": (
        "Overall total sales across the full dataset ({first_year}-{last_year}): {units} units "
        "sold across {n_regions} regions, {n_skus} SKUs, and {n_categories} categories. "
        "Average price per unit: ${price}. Total revenue: ${revenue}."
    ),
    "year": (
        "Total sales in {year} were {units} units. Average price was ${price} per unit, "
        "total revenue ${revenue}. Promotion-flagged transactions: {promo_rows}."
    ),
}
ROLLUP_TEMPLATES = {
    scope: "Total sales "
    + subject
    + " were {units} units at average price ${price} per unit."
    for scope, subject in {
        "year_region": "in region {region} in {year}",
        "year_category": "of {category} category in {year}",
        "year_region_category": "of {category} category in region {region} in {year}",
        "year_month": "in {month} {year}",
        "year_month_category": "of {category} category in {month} {year}",
    }.items()
}
BREAKDOWN_TEMPLATES = {
    "year_monthly_breakdown": (
        "The month with the highest sales in {year} was {top_member} with {top_units} units. "
        "The month with the lowest sales in {year} was {low_member} with {low_units} units. "
        "Full monthly breakdown for {year}: {members}."
    ),
    "year_regional_breakdown": (
        "The top-performing region in {year} was {top_member} with {top_units} units. "
        "The region with the most sales in {year} was {top_member}. "
        "Full regional breakdown for {year}: {members}."
    ),
    "year_category_breakdown": (
        "The top-performing category in {year} was {top_member} with {top_units} units. "
        "The category with the most sales in {year} was {top_member}. "
        "Full category breakdown for {year}: {members}."
    ),
}
ENTITY_TEMPLATES = {
    "brand": (
        "Brand {brand} had total sales of {units} units at average price ${price} per unit. "
        "Categories: {categories}."
    ),
    "daily": (
        "On {sale_date}, sales were {plain_units} units, avg price ${price}, stock {stock}, "
        "{promotions} promos."
    ),
    "sku": (
        "Product {sku} sold {plain_units} units across {n_regions} regions at avg price ${price}."
    ),
    "region": "Region {region} sold {plain_units} units, {n_skus} products, avg price ${price}.",
}

_BREAKDOWN_SCOPE_BY_DIMENSION = dict(
    zip(("month", "region", "category"), BREAKDOWN_TEMPLATES, strict=True)
)
_union_by_name = partial(
    reduce, lambda left, right: left.unionByName(right, allowMissingColumns=True)
)


def prepare_document_amounts(sales: DataFrame) -> DataFrame:
    """Drop sales without a date and convert amounts to decimals for the document builders."""
    return with_decimal_amounts(sales.filter("sale_date IS NOT NULL"))


def document_id() -> Column:
    """Return a hash of ``DOCUMENT_KEYS`` that is stable across rebuilds of the document store."""
    return xxhash64(to_json(struct(*DOCUMENT_KEYS)))


def build_all_documents(sales: DataFrame) -> DataFrame:
    """Build ``doc_id``, ``DOCUMENT_KEYS`` and ``content`` for all scopes in two scans of sales."""
    amounts = prepare_document_amounts(sales)
    daily_totals, product_totals = scratch.checkpoint_all(
        aggregate_totals(amounts, "sale_date", "region", "category"),
        aggregate_totals(amounts, "sku", "brand", "region", "category"),
    )
    documents = [
        total_documents(daily_totals, product_totals),
        rollup_documents(daily_totals),
        breakdown_documents(daily_totals),
        entity_documents(daily_totals, product_totals),
    ]
    return _union_by_name(documents).select(
        document_id().alias("doc_id"), *DOCUMENT_KEYS, "content"
    )


def total_documents(daily_totals: DataFrame, product_totals: DataFrame) -> DataFrame:
    """Build overall and yearly total documents. Both inputs must aggregate the same sales."""
    count_exprs = {
        "n_regions": "count(DISTINCT region)",
        "n_skus": "count(DISTINCT sku)",
        "n_categories": "count(DISTINCT category)",
    }
    distinct_counts = (
        product_totals.select("region", "sku", "category")
        .distinct()
        .agg(*to_aliased_columns(count_exprs))
    )
    totals = _cells(daily_totals, TOTAL_TEMPLATES).selectExpr(
        "*", "min(year) OVER () AS first_year", "max(year) OVER () AS last_year"
    )
    return with_scalar_columns(totals, distinct_counts).select(
        "doc_scope", "year", _content(TOTAL_TEMPLATES)
    )


def rollup_documents(amounts: DataFrame) -> DataFrame:
    """Build documents for yearly sales rolled up by month, region and category."""
    return _cells(amounts, ROLLUP_TEMPLATES).select(
        "doc_scope", *GRAIN_KEYS, _content(ROLLUP_TEMPLATES)
    )


def breakdown_documents(amounts: DataFrame) -> DataFrame:
    """Build yearly breakdowns: months chronologically, regions and categories by descending units."""
    entry = format_template(
        "{member}: {units} units", units=_format_as_integer("units")
    ).alias("entry")
    entries = sort_array(collect_list(struct("month", -col("units"), "member", entry)))
    rankings = (
        aggregate_yearly_members(amounts)
        .groupBy("year", col("dimension").alias("doc_scope"))
        .agg(
            *to_aliased_columns(LEADER_AGGREGATES),
            array_join(entries["entry"], ", ").alias("members")
        )
    )
    breakdowns = rankings.replace(_BREAKDOWN_SCOPE_BY_DIMENSION, subset="doc_scope")
    return breakdowns.select("doc_scope", "year", _content(BREAKDOWN_TEMPLATES))


def entity_documents(daily_totals: DataFrame, product_totals: DataFrame) -> DataFrame:
    """Build one document per brand, day, product and region; inputs match ``total_documents``."""
    totals_by_scope = {
        "brand": portfolio.aggregate_by_brand(product_totals),
        "daily": aggregate_totals(daily_totals, "sale_date"),
        "sku": portfolio.aggregate_by_product(product_totals),
        "region": portfolio.aggregate_by_region(product_totals),
    }
    entity_totals = _union_by_name(
        df.withColumn("doc_scope", lit(scope)) for scope, df in totals_by_scope.items()
    )
    return entity_totals.select(
        "doc_scope", "brand", "sale_date", "sku", "region", _content(ENTITY_TEMPLATES)
    )


def _cells(amounts: DataFrame, templates: dict[str, str]) -> DataFrame:
    totals = aggregate_at_grains(
        with_year_and_month(amounts), {scope: GRAINS[scope] for scope in templates}
    )
    return totals.withColumnRenamed("grain", "doc_scope")


def _content(templates: dict[str, str]) -> Column:
    """Render the template for each row's ``doc_scope`` using that row's totals."""
    formatted_values = {
        "units": format_with_commas("units"),
        "plain_units": format_fixed_point("units"),
        "top_units": _format_as_integer("top_units"),
        "low_units": _format_as_integer("low_units"),
        "revenue": format_with_commas("revenue"),
        "promo_rows": format_with_commas("promo_rows"),
        "promotions": format_fixed_point("promotions"),
        "price": format_fixed_point(divide_half_even("price_sum", "price_rows", 2), 2),
        "stock": format_fixed_point(divide_half_even("stock_sum", "stock_rows", 0)),
        "month": month_name("month"),
        "categories": array_join("categories", ", "),
    }
    cases = [
        when(col("doc_scope") == scope, format_template(template, **formatted_values))
        for scope, template in templates.items()
    ]
    return coalesce(*cases).alias("content")


def _format_as_integer(column_name: str) -> Column:
    return format_with_commas(col(column_name).cast("bigint"))
