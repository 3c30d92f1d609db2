"""Helpers for sizing task parallelism and running Spark actions concurrently."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

TASK_ROWS_SETTING = "spark.tallyhouse.taskRows"
_DEFAULT_TASK_ROWS = 500_000


def default_task_count(spark: SparkSession) -> int:
    """Return the task count to use when Spark cannot size a stage from its input bytes."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def task_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to sort or group ``row_count`` rows in memory.

    Spark sizes scan tasks by compressed bytes, so a single task can receive many millions of rows.
    """
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    return max(1, math.ceil(row_count / rows_per_task))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_most: int | None = None
) -> list[Any]:
    """Run actions concurrently, up to ``at_most`` at a time, so straggler tasks do not leave the cluster idle.

    Returns results in input order. Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(at_most or len(actions)) as pool:
        # Use one wrapper per thread, because each holds its own copy of the job group and local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
