"""Helpers for building columns from named SQL expressions and scalar subqueries."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Return one aliased column per SQL expression, for ``select`` and ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def to_column_map(expressions: Mapping[str, str]) -> dict[str, Column]:
    """Convert named SQL expressions to a name-to-column mapping for ``withColumns``."""
    return {name: expr(sql) for name, sql in expressions.items()}


def with_scalar_columns(df: DataFrame, scalars_df: DataFrame) -> DataFrame:
    """Add the columns of the single-row ``scalars_df`` to every row using a scalar subquery."""
    with_struct_df = df.withColumn("_figures", scalars_df.select(struct("*")).scalar())
    return with_struct_df.select(*df.columns, "_figures.*")
