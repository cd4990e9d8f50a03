"""Shared streaming components: file source, base job, deduplication store and idempotent sink."""

import re
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillcast.errors import MissingInputError
from tillcast.schema import TABLE_SCHEMAS, to_ddl
from tillcast.sources import files, scratch, tables
from tillcast.sources.versioned import build_id_range_partition_expr
from tillcast.sources.workspace import Workspace


def read_landing_stream(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a landing directory or a single Parquet file using the schema of table ``name``."""
    files.require_path(spark, path, f"landing place of {name}")
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file source requires a directory or a glob, so escape the path and convert it to a glob.
    parent, sep, basename = re.sub(
        r"([*?\[\]{}\\])", r"\\\1", path.rstrip("/")
    ).rpartition("/")
    return reader.parquet(f"{parent}{sep}{{{basename}}}")


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and outputs in one workspace."""

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as Spark can replay a batch on restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result for all data processed so far."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start with trigger interval ``every``; if unset, process the available files and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint_path = f"{self.workspace.root}/progress/{type(self).__name__}"
        writer = stream_df.writeStream.foreachBatch(self.process)
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process the files that have arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


class SeenIdStore:
    """Deduplicates a stream using a table of previously seen IDs, partitioned by ID range.

    A micro-batch reads and rewrites only the affected partitions. Spark's streaming
    ``dropDuplicates`` would keep every ID in its state store indefinitely.
    """

    def __init__(self, workspace: Workspace, name: str, id_column: str) -> None:
        self._table = workspace.versioned(name)
        self._id = id_column

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Record and return one row per ID not seen in an earlier batch. Idempotent on replay."""
        new_df = scratch.checkpointed(batch_df.dropDuplicates([self._id]))
        if not self._table.exists:
            self._table.create(
                self._noted(new_df, batch_id),
                build_id_range_partition_expr(new_df, self._id),
            )
            return new_df
        seen_df = self._table.read_around(new_df).filter(f"batch_no < {batch_id}")
        new_df = scratch.checkpointed(new_df.join(seen_df, self._id, "left_anti"))
        self._table.upsert(self._noted(new_df, batch_id), [self._id])
        return new_df

    def _noted(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.selectExpr(self._id, f"{batch_id}L AS batch_no")


class BatchLog:
    """An append-only table with one directory per micro-batch, which is overwritten on replay."""

    def __init__(self, workspace: Workspace, name: str) -> None:
        self._spark = workspace.spark
        self._folder = workspace.table_path(name)

    def append(self, df: DataFrame, batch_id: int) -> None:
        tables.save_table(df, self._batch_folder(batch_id))

    def read(self) -> DataFrame:
        """Read all fully written batches."""
        batch_paths = [
            f"{self._folder}/{name}"
            for name in files.list_names(self._spark, self._folder)
        ]
        if batch_paths and not tables.is_saved(self._spark, batch_paths[-1]):
            batch_paths.pop()
        if not batch_paths:
            raise MissingInputError(f"nothing has arrived in {self._folder} yet")
        schema = tables.load_table(self._spark, batch_paths[-1]).schema
        return self._spark.read.schema(schema).parquet(*batch_paths)

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self._folder}/batch-{batch_id:010}"
