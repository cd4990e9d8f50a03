"""Validate CSV exports per file and parse their lines into typed columns.

Spark's CSV reader matches columns by position and does not report a record's source line. Column
order varies between these exports and records need line-level lineage, so they are processed as a
table of ``file_name``, ``line_no`` and ``line_text``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from tillcast.functions.columns import to_aliased_columns, to_column_map
from tillcast.operators.skew import skew_join
from tillcast.schema import SALES_COLUMNS, SALES_TYPES

# Field values that are parsed as null.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "NaN")

_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'
_FIELD_PATTERN = rf",((?:{_QUOTED_FIELD_PATTERN})?[^,]*)"
_BYTE_ORDER_MARK = "\ufeff"
_INTEGER_PATTERN = r"[+-]?\d+"
_TYPE_PATTERNS = {
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)",
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
}
_EXPECTED_COLUMNS_SQL = f"array{SALES_COLUMNS}"


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, removing enclosing quotes and unescaping doubled quotes."""

    def unquote(field: Column) -> Column:
        unquoted = replace(
            regexp_replace(field, f"^{_QUOTED_FIELD_PATTERN}", "$1"),
            lit('""'),
            lit('"'),
        )
        return when(field.startswith('"'), unquoted).otherwise(field)

    fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``status``, ``data_lines`` and missing or extra columns.

    Only files with status 'loaded' are safe to append. ``header`` holds the file's column names
    and ``header_no`` the line number of the header, which is the first non-empty line.
    """
    is_non_empty = col("line_text") != ""
    file_stats = lines.groupBy("file_name").agg(
        F.min(when(is_non_empty, struct("line_no", "line_text"))).alias("first"),
        count_if(is_non_empty).alias("n_lines"),
        F.max(size(split_fields(col("line_text")))).alias("most_fields"),
    )
    header = split_fields(regexp_replace("first.line_text", f"^{_BYTE_ORDER_MARK}", ""))
    status = expr(f"""
        CASE WHEN NOT endswith(file_name, '.csv') THEN 'not_csv'
             WHEN header IS NULL THEN 'empty'
             WHEN sort_array(header) != sort_array({_EXPECTED_COLUMNS_SQL}) THEN 'other_columns'
             WHEN most_fields > size(header) THEN 'unreadable'
             ELSE 'loaded'
        END""")

    def column_diff_sql(left: str, right: str) -> str:
        return f"IF(status = 'other_columns', sort_array(array_except({left}, {right})), array())"

    audit_exprs = {
        "data_lines": "greatest(n_lines - 1, 0)",
        "missing_columns": column_diff_sql(_EXPECTED_COLUMNS_SQL, "header"),
        "extra_columns": column_diff_sql("header", _EXPECTED_COLUMNS_SQL),
        "header_no": "first.line_no",
    }
    audited = file_stats.withColumn("header", header).withColumn("status", status)
    return audited.select(
        "file_name", "status", *to_aliased_columns(audit_exprs), "header"
    )


def parse_sales_lines(lines: DataFrame, audit: DataFrame) -> DataFrame:
    """Parse the data lines of loaded files into typed sales columns, matched by header name.

    ``reason`` is null for valid lines. For invalid lines it lists the fields that failed type
    validation, and ``line_text`` retains the raw line.
    """
    column_mappings = audit.filter("status = 'loaded'").selectExpr(
        "file_name",
        "header_no",
        f"transform({_EXPECTED_COLUMNS_SQL}, name -> int(array_position(header, name)) - 1) AS places",
    )
    loaded_lines = skew_join(
        lines.filter("line_text != ''"), column_mappings, ["file_name"], "inner"
    )
    field_sql = "get(fields, place)"
    values = expr(
        f"transform(places, place -> IF({field_sql} IN {NULL_MARKERS}, NULL, {field_sql}))"
    )
    raw_records = (
        loaded_lines.filter("line_no > header_no")
        .withColumn("fields", split_fields(col("line_text")))
        .withColumn("texts", values)
        .withColumns(
            to_column_map(
                {name: f"texts[{index}]" for index, name in enumerate(SALES_COLUMNS)}
            )
        )
    )

    cast_exprs = {
        name: rf"IF({name} RLIKE r'^{_TYPE_PATTERNS[dtype]}\z', try_cast({name} AS {dtype}), NULL)"
        for name, dtype in SALES_TYPES.items()
        if dtype in _TYPE_PATTERNS
    }
    cast_errors_sql = ", ".join(
        f"IF({name} IS NOT NULL AND typed.{name} IS NULL, '{name} is no {SALES_TYPES[name]}', NULL)"
        for name in cast_exprs
    )
    reason = expr(f"nullif(concat_ws('; ', {cast_errors_sql}), '')")
    validated = raw_records.withColumn(
        "typed", struct(*to_aliased_columns(cast_exprs))
    ).withColumn("reason", reason)
    return validated.selectExpr(
        "file_name",
        "line_no",
        *[f"typed.{name}" if name in cast_exprs else name for name in SALES_COLUMNS],
        "reason",
        "IF(reason IS NULL, NULL, line_text) AS line_text",
    )


def append_exports(sales: DataFrame | None, exported: DataFrame) -> DataFrame:
    """Append exported rows to ``sales``, assigning increasing ``row_id`` values by file and line."""
    line_counts = exported.groupBy("file_name").agg(F.max("line_no").alias("n_lines"))
    offsets = line_counts.selectExpr(
        "file_name", "sum(n_lines) OVER (ORDER BY file_name) - n_lines AS lines_before"
    )
    max_row_id = (
        lit(0)
        if sales is None
        else sales.selectExpr("coalesce(max(row_id), 0)").scalar()
    )
    row_id = max_row_id + expr("lines_before + line_no")
    new_rows = skew_join(exported, offsets, ["file_name"]).select(
        row_id.alias("row_id"), *SALES_COLUMNS
    )
    return new_rows if sales is None else sales.unionByName(new_rows)
