"""Materialised totals by month and category, refreshed only for groups affected by change records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillcast.functions.columns import to_aliased_columns
from tillcast.operators.skew import skew_join
from tillcast.operators.totals import (
    nullify_non_finite_prices,
    aggregate_totals,
    with_year_and_month,
)
from tillcast.operators.updates.entries import latest_entries, within_ids_of
from tillcast.sources import scratch
from tillcast.sources.versioned import VersionedTable

ROLLUP_KEYS = ("year", "month", "category")


def create_rollup(table: VersionedTable, history: DataFrame) -> None:
    """Initialise the rollup table from the full sales history."""
    totals = aggregate_totals(_with_rollup_keys(history), *ROLLUP_KEYS)
    table.create(totals.select(*ROLLUP_KEYS, "n_rows", "units", "avg_price"), "year")


def refresh_rollup(
    table: VersionedTable, history: DataFrame, changes: DataFrame
) -> DataFrame:
    """Upsert totals for the history plus all change records to date; return the affected groups.

    In the result, ``old_`` metrics come from the history and ``new_`` metrics include the changes.
    Groups are recomputed rather than adjusted by deltas, so the refresh is idempotent. Groups of
    superseded change records are recomputed too, as an earlier refresh may have counted them.
    """
    latest_changes = scratch.checkpointed(latest_entries(changes))
    changed_ids = latest_changes.selectExpr("row_id", "true AS replaced")
    replaced_rows = skew_join(
        within_ids_of(history, latest_changes), changed_ids, ["row_id"], "left_semi"
    )
    all_versions = replaced_rows.unionByName(
        changes.filter("row_id IS NOT NULL"), allowMissingColumns=True
    )
    stale_keys = scratch.checkpointed(
        _with_rollup_keys(all_versions).select(*ROLLUP_KEYS).distinct()
    )

    # A literal date enables predicate pushdown, skipping all history before the first stale month.
    [[start_date]] = stale_keys.selectExpr("min(make_date(year, month, 1))").collect()
    recent_history = _with_rollup_keys(
        skew_join(
            history.filter(col("sale_date") >= lit(start_date)), changed_ids, ["row_id"]
        )
    )
    columns = (*ROLLUP_KEYS, "units_sold", "price_unit")
    flagged_rows = recent_history.selectExpr(
        *columns, "true AS was_in", "replaced IS NULL AS is_in"
    ).union(
        _with_rollup_keys(latest_changes).selectExpr(
            *columns, "false AS was_in", "true AS is_in"
        )
    )
    agg_exprs = {
        "old_rows": "count_if(was_in)",
        "old_units": "coalesce(sum(units_sold) FILTER (WHERE was_in), 0)",
        "new_rows": "count_if(is_in)",
        "new_units": "coalesce(sum(units_sold) FILTER (WHERE is_in), 0)",
        "new_avg_price": "avg(price_unit) FILTER (WHERE is_in)",
        "touched": "any(was_in != is_in)",
    }
    affected_rows = skew_join(
        nullify_non_finite_prices(flagged_rows), stale_keys, ROLLUP_KEYS, "left_semi"
    )
    totals = scratch.checkpointed(
        affected_rows.groupBy(*ROLLUP_KEYS).agg(*to_aliased_columns(agg_exprs))
    )

    updates = totals.filter("new_rows > 0").selectExpr(
        *ROLLUP_KEYS,
        "new_rows AS n_rows",
        "new_units AS units",
        "new_avg_price AS avg_price"
    )
    table.upsert(updates, ROLLUP_KEYS, replacing=stale_keys)
    return totals.filter("touched").drop("touched")


def _with_rollup_keys(sales: DataFrame) -> DataFrame:
    return with_year_and_month(sales.filter("category IS NOT NULL"))
