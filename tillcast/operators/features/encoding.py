"""Label encoding for categorical columns, fitted on training data and applied to any rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillcast.functions.columns import to_aliased_columns
from tillcast.operators import skew
from tillcast.operators.cleaning.imputation import count_labels
from tillcast.operators.ranking import add_row_number_sorted
from tillcast.sources import scratch, tables

UNSEEN_LABEL_CODE = -1


def code_name(label: str) -> str:
    """Return the name of the encoded column for a categorical column."""
    return f"{label}_encoded"


@dataclass
class Vocabulary:
    """Lookup table of ``column_name``, ``label`` and ``code``, the label's index in code point order.

    It is kept as a DataFrame because there may be too many products to collect to the driver. The
    metadata of ``code`` lists the fitted columns, including those that had no labels.
    """

    table: DataFrame

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> Self:
        labels = count_labels(train, columns).selectExpr(
            "column_name", "value AS label"
        )
        labels = scratch.checkpointed(labels.dropna().distinct())
        if skew.is_broadcastable(labels):
            row_number = F.row_number().over(
                Window.partitionBy("column_name").orderBy("label")
            )
            indexed_labels = labels.withColumn("code", row_number - 1)
        else:
            indexed_labels = add_row_number_sorted(
                labels, "column_name", "label", "code"
            )
        code = (
            col("code").cast("int").alias("code", metadata={"columns": list(columns)})
        )
        return cls(
            scratch.checkpointed(indexed_labels.select("column_name", "label", code))
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(tables.load_table(spark, folder))

    def save(self, folder: str) -> None:
        tables.save_table(self.table, folder)

    @property
    def columns(self) -> list[str]:
        return self.table.schema["code"].metadata["columns"]

    @cached_property
    def _is_small(self) -> bool:
        return skew.is_broadcastable(self.table)

    def encode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``<column>_encoded``, using -1 for null or unseen labels and 0 for unfitted columns."""
        encoded = df
        for name in columns:
            if name in self.columns:
                entries = self.table.filter(f"column_name = '{name}'")
                lookup = entries.selectExpr(
                    f"label AS {name}", f"code AS {code_name(name)}"
                )
                encoded = skew.skew_join(
                    encoded, lookup, [name], known_small=self._is_small
                )
            else:
                encoded = encoded.withColumn(code_name(name), lit(0))
        code_exprs = {
            column: f"coalesce({column}, {UNSEEN_LABEL_CODE})"
            for column in map(code_name, columns)
        }
        return encoded.select(*df.columns, *to_aliased_columns(code_exprs))
