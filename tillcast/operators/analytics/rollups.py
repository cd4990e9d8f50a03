"""Sales rollups by year, month, region and category, with yearly top and bottom performers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tillcast.functions.columns import to_aliased_columns
from tillcast.functions.dates import month_name
from tillcast.operators.totals import aggregate_at_grains, with_year_and_month

GRAINS = {
    "overall": (),
    "year": ("year",),
    "year_region": ("year", "region"),
    "year_category": ("year", "category"),
    "year_region_category": ("year", "region", "category"),
    "year_month": ("year", "month"),
    "year_month_category": ("year", "month", "category"),
}
GRAIN_KEYS = ("year", "month", "region", "category")

# Applied to the output of ``aggregate_yearly_members``. Ties go to the earliest month or lowest label.
LEADER_AGGREGATES = {
    "n_members": "count(*)",
    "top_member": "min_by(member, struct(-units, month, member))",
    "top_units": "max(units)",
    "low_member": "min_by(member, struct(units, month, member))",
    "low_units": "min(units)",
}


def aggregate_by_grains(sales: DataFrame) -> DataFrame:
    """Aggregate sales with non-null dates at all ``GRAINS``; keys outside a row's grain are null."""
    totals = aggregate_at_grains(with_year_and_month(sales), GRAINS)
    return totals.select(
        "grain", *GRAIN_KEYS, "n_rows", "promo_rows", "units", "revenue", "avg_price"
    )


def aggregate_yearly_members(sales: DataFrame) -> DataFrame:
    """Sum ``units`` per ``year``, ``dimension`` and ``member`` (a month, region or category)."""
    grains = {name: ("year", name) for name in ("month", "region", "category")}
    totals = aggregate_at_grains(with_year_and_month(sales), grains)
    member = coalesce(month_name("month"), "region", "category")
    return totals.select(
        "year",
        col("grain").alias("dimension"),
        member.alias("member"),
        "month",
        "units",
    )


def find_yearly_leaders(sales: DataFrame) -> DataFrame:
    """Return the members with the most and fewest units for each year and dimension."""
    return (
        aggregate_yearly_members(sales)
        .groupBy("year", "dimension")
        .agg(*to_aliased_columns(LEADER_AGGREGATES))
    )
