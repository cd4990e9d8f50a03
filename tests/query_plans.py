"""Helpers for inspecting Spark query plans and stage parallelism in tests."""

import io
from collections.abc import Callable
from contextlib import redirect_stdout
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def max_stage_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the largest task count among its stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return max(stage.numTasks for stage in stages if stage)
