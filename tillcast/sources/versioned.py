"""Versioned Parquet tables that support partition-level updates and stay readable if a job fails."""

import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.errors import MissingInputError
from tillcast.sources import files
from tillcast.sources.tables import direct_writes

MAX_PARTITIONS = 4096
_ROWS_PER_PARTITION = 5_000_000
_MIN_PARTITIONS = 8
_NUM_SALT_BUCKETS = 4
_PARTITIONS_PER_TASK = 15
_MIN_IDS_PER_PARTITION = 65_536


def build_id_range_partition_expr(df: DataFrame, id_column: str = "row_id") -> str:
    """Build a SQL expression that range-partitions ``id_column``, with ranges sized for ``df``.

    IDs follow load order, so new sales and most corrections fall into the last few partitions.
    """
    stats_df = df.selectExpr("count(*)", f"min({id_column})", f"max({id_column})")
    n_rows, min_id, max_id = stats_df.first()
    n_partitions = min(
        max(n_rows // _ROWS_PER_PARTITION, _MIN_PARTITIONS), MAX_PARTITIONS // 2
    )
    id_span = max_id - min_id + 1 if n_rows else 0
    return f"{id_column} DIV {max(math.ceil(id_span / n_partitions), _MIN_IDS_PER_PARTITION)}"


def _count_max_partitions_per_task(df: DataFrame, partition_expr: str) -> int:
    task_partitions_df = df.selectExpr(
        "spark_partition_id() AS task", f"{partition_expr} AS part"
    ).distinct()
    return (
        task_partitions_df.groupBy("task")
        .count()
        .selectExpr("coalesce(max(count), 0)")
        .first()[0]
    )


class VersionedTable:
    """A copy-on-write table partitioned by an integer SQL expression over its key.

    Each update writes the affected partitions to a new folder, then publishes a commit file that
    lists the folder of every partition, so updates are atomic for readers. ``notes`` is metadata
    committed with the data, which lets a job track what it has applied. Only one writer at a time
    is supported, and files are never deleted; see ``superseded_folders``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        names = files.list_names(spark, f"{folder}/commits")
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        self.version = max(versions, default=0)
        self._state = files.read_json(spark, self._commit_path(self.version))

    @property
    def exists(self) -> bool:
        return self._state is not None

    @property
    def notes(self) -> dict[str, Any]:
        return self._current()["notes"]

    def read(self) -> DataFrame:
        return self._read(self._current()["parts"])

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read only the partitions that the given keys map to."""
        return self._read(self._parts_of(keys_df))

    def create(
        self,
        df: DataFrame,
        partition_expr: str = "0",
        notes: Mapping[str, Any] | None = None,
        stored: bool = False,
    ) -> None:
        """Create or overwrite the table with ``df``.

        Set ``stored`` if ``df`` is materialised and therefore cheap to scan twice. It is then
        shuffled only if a task would otherwise write to many partitions.
        """
        partition_expr = f"pmod(coalesce({partition_expr}, 0), {MAX_PARTITIONS})"
        skip_shuffle = (
            stored
            and _count_max_partitions_per_task(df, partition_expr)
            <= _PARTITIONS_PER_TASK
        )
        schema = df.schema.toNullable().jsonValue()
        partitions = self._write(df, partition_expr, skip_shuffle)
        self._commit(
            {
                "schema": schema,
                "part": partition_expr,
                "parts": partitions,
                "notes": dict(notes or {}),
            }
        )

    def update(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        notes: Mapping[str, Any] | None = None,
        clustered: bool = False,
    ) -> None:
        """Rewrite the partitions that ``keys_df`` maps to by applying ``transform`` to their rows.

        Set ``clustered`` to skip the shuffle when each task of the result covers few table partitions.
        """
        state = self._current()
        affected_ids = self._parts_of(keys_df)
        partitions = {
            part_id: folder
            for part_id, folder in state["parts"].items()
            if part_id not in affected_ids
        }
        if affected_ids:
            existing_df = self._read(affected_ids)
            partitions |= self._write(
                transform(existing_df).to(existing_df.schema), state["part"], clustered
            )
        self._commit(
            state | {"parts": partitions, "notes": state["notes"] | dict(notes or {})}
        )

    def upsert(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        replacing: DataFrame | None = None,
    ) -> None:
        """Delete the rows whose keys appear in ``replacing`` (default: ``df``), then insert ``df``."""
        keys_df = df if replacing is None else replacing
        self.update(
            keys_df,
            lambda old_df: old_df.join(
                keys_df, list(key_columns), "left_anti"
            ).unionByName(df),
        )

    def superseded_folders(self) -> list[str]:
        """List the folders that the current version does not reference, for a retention job to delete."""
        active_folders = set(self._current()["parts"].values())
        write_ids = files.list_names(self._spark, f"{self._folder}/data")
        all_folders = [
            folder
            for write_id in write_ids
            for folder in self._parts_in(f"data/{write_id}").values()
        ]
        return [
            f"{self._folder}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def _current(self) -> dict[str, Any]:
        if self._state is None:
            raise MissingInputError(f"no table has been committed in {self._folder}")
        return self._state

    def _parts_of(self, keys_df: DataFrame) -> set[str]:
        partitions_df = keys_df.selectExpr(self._current()["part"]).distinct()
        return {str(part_id) for (part_id,) in partitions_df.collect()}

    def _read(self, part_ids: Iterable[str]) -> DataFrame:
        folders = self._current()["parts"]
        schema = self._current()["schema"]
        paths = [
            f"{self._folder}/{folders[part_id]}"
            for part_id in part_ids
            if part_id in folders
        ]
        return self._spark.read.schema(StructType.fromJson(schema)).parquet(*paths)

    def _write(
        self, df: DataFrame, partition_expr: str, skip_shuffle: bool = False
    ) -> dict[str, str]:
        write_dir = f"data/{uuid.uuid4().hex}"
        output_df = df.selectExpr("*", f"{partition_expr} AS part")
        if not skip_shuffle:
            # Salting spreads each partition over a few tasks; the rebalance splits skewed ones further.
            salted_df = output_df.selectExpr(
                "*", f"pmod(hash(*), {_NUM_SALT_BUCKETS}) AS _salt"
            )
            output_df = salted_df.hint("rebalance", "part", "_salt").drop("_salt")
        with direct_writes(df.sparkSession):
            output_df.write.partitionBy("part").parquet(f"{self._folder}/{write_dir}")
        return self._parts_in(write_dir)

    def _parts_in(self, write_dir: str) -> dict[str, str]:
        names = files.list_names(self._spark, f"{self._folder}/{write_dir}")
        return {
            name.removeprefix("part="): f"{write_dir}/{name}"
            for name in names
            if name.startswith("part=")
        }

    def _commit(self, state: dict[str, Any]) -> None:
        files.write_json_atomic(self._spark, self._commit_path(self.version + 1), state)
        self._state, self.version = state, self.version + 1

    def _commit_path(self, version: int) -> str:
        return f"{self._folder}/commits/{version:010}.json"
