"""Builders for small test tables. Tests specify only the columns they care about."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillcast.schema import TABLE_SCHEMAS, to_ddl
from tillcast.sources.tables import create_small_dataframe

DEFAULT_SALE = {
    "sale_date": date(2023, 1, 2),
    "sku": "tea",
    "brand": "Leaf",
    "segment": "Core",
    "category": "Drinks",
    "channel": "Shop",
    "region": "North",
    "pack_type": "Solo",
    "price_unit": 2.0,
    "promotion_flag": 0,
    "delivery_days": 2,
    "stock_available": 100,
    "units_sold": 10,
}


def day(offset: int, start: date = date(2023, 1, 2)) -> date:
    return start + timedelta(days=offset)


def make_sale(row_id: int | None, **values: Any) -> dict[str, Any]:
    return {"row_id": row_id, **DEFAULT_SALE, **values}


def make_batch_entry(
    entry_id: int, row_id: int | None, hour: int = 0, **values: Any
) -> dict[str, Any]:
    """Build an entry in the 2025-01-13 batch, sent at ``hour``, for a sale from the previous week."""
    batch_metadata = {
        "batch_date": date(2025, 1, 13),
        "sent_at": datetime(2025, 1, 13, hour),
    }
    return {
        "entry_id": entry_id,
        **batch_metadata,
        **make_sale(row_id, sale_date=date(2025, 1, 8)),
        **values,
    }


def table(
    spark: SparkSession, name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build a DataFrame with the schema of input table ``name``; omitted columns are null."""
    values = [[row.get(column) for column in TABLE_SCHEMAS[name]] for row in rows]
    return create_small_dataframe(spark, values, to_ddl(TABLE_SCHEMAS[name]))


def sales(spark: SparkSession, **columns: Iterable[Any]) -> DataFrame:
    """Build default sales rows with the given columns overridden and ``row_id`` starting at 1."""
    records = enumerate(zip(*columns.values(), strict=True), 1)
    rows = [
        make_sale(row_id, **dict(zip(columns, values))) for row_id, values in records
    ]
    return table(spark, "sales_facts", rows)


def append_rows(folder: Path, name: str, rows: DataFrame | pa.Table) -> str:
    """Append rows as a new Parquet file to table ``name`` under ``folder`` and return ``folder``."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    rows = rows.toArrow() if isinstance(rows, DataFrame) else rows
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(folder)


def column(df: DataFrame, name: str, order_by: str = "row_id") -> list[Any]:
    return [row[name] for row in df.orderBy(order_by).collect()]
