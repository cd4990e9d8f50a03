"""Read and write Parquet tables: data folder inputs and results used by downstream jobs."""

import threading
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.config import Settings
from tillcast.errors import MissingInputError
from tillcast.schema import TABLE_SCHEMAS
from tillcast.sources import files

# Written after a table's data, so it also serves as the success marker.
_SCHEMA_FILE = "_schema.json"
_WRITE_OPTIONS = {
    # With one open writer per output partition, a task need not sort by the partition columns first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # The JVM does not JIT-compile larger methods, which codegen would emit for wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
_options_lock = threading.Lock()
_option_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def with_input_paths(data_dir: str, settings: Settings) -> Settings:
    """Return a copy of the settings with the workflow's input paths pointing to ``data_dir``."""
    paths = replace(
        settings.paths,
        sales=input_path(data_dir, "sales_facts"),
        holidays=input_path(data_dir, "holiday_calendar"),
        questions=input_path(data_dir, "analyst_questions"),
    )
    return replace(settings, paths=paths)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from a data folder."""
    return read_input_at(spark, input_path(data_dir, name), name)


def read_input_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the declared columns of input table ``name``, raising if the table or a column is missing."""
    files.require_path(spark, path, f"input table {name}")
    df = spark.read.parquet(path)
    missing_columns = sorted(set(TABLE_SCHEMAS[name]) - set(df.columns))
    if missing_columns:
        raise MissingInputError(
            f"{path} lacks the columns {', '.join(missing_columns)}"
        )
    return df.selectExpr(*TABLE_SCHEMAS[name])


def get_table_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash a table's file paths, sizes and modification times without reading the file contents."""
    files_df = spark.read.format("binaryFile").load(path)
    return str(
        files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
    )


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales history from a data folder."""
    return read_input(spark, data_dir, "sales_facts")


@contextmanager
def direct_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily set write options that let tasks stream rows to their files without sorting.

    Existing session values take precedence. Options set here are unset when the last concurrent write ends.
    """
    with _options_lock:
        managed_options = [
            name
            for name in _WRITE_OPTIONS
            if _option_ref_counts[spark, name] or spark.conf.get(name, None) is None
        ]
        for name in managed_options:
            _option_ref_counts[spark, name] += 1
            spark.conf.set(name, _WRITE_OPTIONS[name])
    try:
        yield
    finally:
        with _options_lock:
            for name in managed_options:
                _option_ref_counts[spark, name] -= 1
                if not _option_ref_counts[spark, name]:
                    del _option_ref_counts[spark, name]
                    spark.conf.unset(name)


def save_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table in ``folder`` and return a DataFrame that reads the saved data."""
    spark = df.sparkSession
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    with direct_writes(spark):
        writer.partitionBy(*partition_by).parquet(folder)
    files.write_json(spark, f"{folder}/{_SCHEMA_FILE}", df.schema.jsonValue())
    return _read_parquet(spark, folder, df.schema)


def is_saved(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` holds a complete table written by ``save_table``."""
    return files.read_json(spark, f"{folder}/{_SCHEMA_FILE}") is not None


def load_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load a table written by ``save_table``, raising if it is missing or partially written."""
    schema_json = files.read_json(spark, f"{folder}/{_SCHEMA_FILE}")
    if schema_json is None:
        raise MissingInputError(
            f"no complete table in {folder}; run the job that writes it"
        )
    return _read_parquet(spark, folder, StructType.fromJson(schema_json))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _read_parquet(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(folder).selectExpr(*schema.names)
