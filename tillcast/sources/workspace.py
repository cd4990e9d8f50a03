"""The output folder of a job: its tables, models and reports."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources import files, scratch, tables
from tillcast.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Workspace:
    """A directory with ``tables/``, ``models/`` and ``reports/``. Writes overwrite by name."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> Self:
        """Open the workspace at ``root``, or a new one in the shared scratch directory."""
        return cls(spark, root or scratch.new_scratch_path(spark, "workspace"))

    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def model_path(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def report_path(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        return tables.save_table(df, self.table_path(name), partition_by)

    def load(self, name: str) -> DataFrame:
        return tables.load_table(self.spark, self.table_path(name))

    def count(self, name: str) -> int | None:
        """Return a table's row count, or ``None`` if it is missing or partially written."""
        is_complete = tables.is_saved(self.spark, self.table_path(name))
        return self.load(name).count() if is_complete else None

    def versioned(self, name: str) -> VersionedTable:
        """Return a versioned table, which supports incremental updates."""
        return VersionedTable(self.spark, self.table_path(name))

    def read_report(self, name: str) -> Any | None:
        return files.read_json(self.spark, self.report_path(f"{name}.json"))

    def report_json(self, name: str, content: Any) -> None:
        files.write_json(self.spark, self.report_path(f"{name}.json"), content)

    def report_text(self, name: str, lines: Sequence[str]) -> None:
        files.write_text(
            self.spark, self.report_path(f"{name}.txt"), "\n".join(lines) + "\n"
        )

    def report_csv(self, name: str, summary_df: DataFrame) -> None:
        """Write a small DataFrame (one row per metric or feature) as a single CSV file."""
        summary_df.coalesce(1).write.csv(
            self.report_path(name), mode="overwrite", header=True
        )

    def report_rows(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame of any size as JSON Lines."""
        df.write.json(self.report_path(name), mode="overwrite", ignoreNullFields=False)
