"""Materialise intermediate results so that they survive executor loss.

All files are written to the shared folder configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillcast.concurrency import run_concurrently
from tillcast.errors import SettingsError
from tillcast.sources import files


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which checkpoints also use.

    Only a session on a single machine may leave the setting out.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_root = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_root and sc.master.partition("[")[0] != "local":
            raise SettingsError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_root or tempfile.mkdtemp(prefix="tillcast-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, for results with no configured output location."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint an aggregate for reuse by several consumers, truncating its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(checkpointed, df) for df in dfs]
    )


def stage_as_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Stage row-level data as Parquet, which is smaller than a checkpoint and allows column pruning."""
    spark = rows.sparkSession
    staging_path = (
        f"{files.create_scratch_folder(spark, get_shared_folder(spark), purpose)}/rows"
    )
    rows.write.parquet(staging_path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(staging_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
