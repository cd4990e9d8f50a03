"""Document helpers shared by the corpus operators, including word splitting and row keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    regexp_extract_all,
    row_number,
    struct,
    to_json,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Each batch is copied several times off-heap, which Spark's default does not account for.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def row_key(docs: DataFrame) -> Column:
    """Build a non-null key from ``doc_id`` and a row hash, shared only by duplicate rows.

    Operators compute results on narrow projections and join them back to the documents on this
    key, which works even when ids are null or not unique.
    """
    escaped_names = (name.replace("`", "``") for name in docs.columns if name != "text")
    metadata_json = to_json(struct(*(f"`{name}`" for name in escaped_names)))
    return struct(
        "doc_id", xxhash64("text", isnull("text"), metadata_json).alias("row_hash")
    )


def deduplicate_with_row_key(docs: DataFrame, key: str) -> DataFrame:
    """Add ``row_key`` as the column ``key`` and drop duplicate rows."""
    keyed = docs.withColumn(key, row_key(docs))
    row_num_col = unique_column_name(keyed, "copy_no")
    numbered = keyed.withColumn(
        row_num_col, row_number().over(Window.partitionBy(key).orderBy(key))
    )
    return numbered.filter(col(row_num_col) == 1).drop(row_num_col)


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column exists."""
    updated = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated
    return updated.withColumn("n_chars", length("text").cast("long"))
