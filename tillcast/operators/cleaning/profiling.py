"""Data quality profiling and summary statistics for sales tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    posexplode,
    unix_date,
    when,
)

from tillcast.config import Periods
from tillcast.functions.columns import to_aliased_columns
from tillcast.functions.dates import is_in_period
from tillcast.functions.text import (
    format_with_commas,
    format_fixed_point,
    format_template,
)
from tillcast.operators.cleaning import imputation
from tillcast.operators.totals import (
    with_decimal_amounts,
    nullify_non_finite_prices,
    aggregate_totals,
)
from tillcast.schema import DIMENSION_COLUMNS, MEASURE_COLUMNS, SALES_COLUMNS
from tillcast.sources import scratch
from tillcast.sources.tables import create_small_dataframe

# One template per line of the plain-text report.
REPORT_LINE_TEMPLATES = (
    "Sales Report Summary",
    "Total Sales: {units} units",
    "Total Revenue: ${revenue}",
    "Number of Transactions: {n_rows}",
)


def build_quality_profile(sales: DataFrame) -> DataFrame:
    """Return the missing count, distinct count and imputation value of each sales column."""
    numeric_df = nullify_non_finite_prices(sales).withColumn(
        "sale_date", unix_date("sale_date")
    )
    double_columns = [
        name
        for name, dtype in numeric_df.dtypes
        if name in MEASURE_COLUMNS and dtype == "double"
    ]
    integer_columns = [
        name for name in ("sale_date", *MEASURE_COLUMNS) if name not in double_columns
    ]
    value_counts = [imputation.count_labels(sales)] + [
        numeric_df.unpivot([], names, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(expr("count(*) AS n"))
        .withColumn("value", col("value").cast("string"))
        for names in (double_columns, integer_columns)
    ]
    agg_exprs = {
        "n_missing": "sum(n) FILTER (WHERE value IS NULL)",
        "n_distinct": "count(value)",
        "most_frequent": imputation.MODE_SQL,
    }
    column_stats = (
        reduce(DataFrame.unionByName, value_counts)
        .groupBy("column_name")
        .agg(*to_aliased_columns(agg_exprs))
    )

    medians = imputation.compute_median_fills(sales)
    columns_df = create_small_dataframe(
        sales.sparkSession,
        [(name, medians.get(name)) for name in SALES_COLUMNS],
        "column_name string, fill_number double",
    )
    label_fill_sql = f"coalesce(most_frequent, '{imputation.UNKNOWN_LABEL}')"
    return columns_df.join(column_stats, "column_name", "left").selectExpr(
        "column_name",
        "coalesce(n_missing, 0) AS n_missing",
        "coalesce(n_distinct, 0) AS n_distinct",
        "fill_number",
        f"IF(column_name IN {DIMENSION_COLUMNS}, {label_fill_sql}, NULL) AS fill_text",
    )


def summarise_splits(sales: DataFrame, periods: Periods) -> DataFrame:
    """Return row counts, date ranges, distinct counts and sales, overall and for each split.

    Empty splits are included.
    """
    split_periods = {
        "train": periods.train,
        "validation": periods.validation,
        "test": periods.test,
    }
    split_flags = {"all": lit(True)} | {
        name: is_in_period(period) for name, period in split_periods.items()
    }

    def aggregate_by_split(df: DataFrame, agg_exprs: dict[str, str]) -> DataFrame:
        split_names = array(*[when(col(name), name) for name in split_flags])
        return (
            df.withColumn("split", explode(split_names))
            .groupBy("split")
            .agg(*to_aliased_columns(agg_exprs))
        )

    dimensions = ["sku", "brand", "region"]
    grouped = sales.withColumns(split_flags).groupingSets(
        [["sale_date", *split_flags], [*dimensions, *split_flags]],
        "sale_date",
        *dimensions,
        *split_flags,
    )
    total_exprs = {"n_rows": "count(*)", "units": "coalesce(sum(units_sold), 0)"}
    subtotals = scratch.checkpointed(
        grouped.agg(
            *to_aliased_columns({"is_day": "grouping(sale_date) = 0"} | total_exprs)
        )
    )
    volume_stats = aggregate_by_split(
        subtotals.filter("is_day"),
        {
            "total_records": "sum(n_rows)",
            "first_date": "min(sale_date)",
            "last_date": "max(sale_date)",
            "total_sales": "sum(units)",
            "avg_sales_per_day": "avg(units) FILTER (WHERE sale_date IS NOT NULL)",
        },
    )
    distinct_counts = aggregate_by_split(
        subtotals.filter("NOT is_day"),
        {
            "unique_products": "count(DISTINCT sku)",
            "unique_brands": "count(DISTINCT brand)",
            "unique_regions": "count(DISTINCT region)",
        },
    )
    splits = create_small_dataframe(
        sales.sparkSession, [(name,) for name in split_flags], "split string"
    )
    summary = splits.join(volume_stats, "split", "left").join(
        distinct_counts, "split", "left"
    )
    count_columns = distinct_counts.columns[1:]
    return summary.fillna(0, ["total_records", "total_sales", *count_columns]).select(
        "split",
        "total_records",
        "first_date",
        "last_date",
        *count_columns,
        "total_sales",
        "avg_sales_per_day",
    )


def build_report_lines(sales: DataFrame) -> DataFrame:
    """Return the units, revenue and transactions summary as ``line_no`` and ``line_text`` rows."""
    formatted_totals = {
        "units": format_fixed_point("units"),
        "revenue": format_with_commas("revenue", 2),
    }
    lines = array(
        *[
            format_template(template, **formatted_totals)
            for template in REPORT_LINE_TEMPLATES
        ]
    )
    numbered_lines = aggregate_totals(with_decimal_amounts(sales)).select(
        posexplode(lines)
    )
    return numbered_lines.selectExpr("pos + 1 AS line_no", "col AS line_text")
