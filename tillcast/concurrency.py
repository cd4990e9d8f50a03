"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently to use idle cores, and return their results in input order.

    The actions inherit the caller's job group and tags. If one fails, its exception is raised
    after all of them have finished.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(inherit_properties(action)) for action in actions]
    return [future.result() for future in futures]
