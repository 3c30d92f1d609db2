"""Scratch storage for intermediate results, in a directory shared by all executors.

The directory is configured by ``spark.checkpoint.dir``, and its contents survive executor loss.
This module never deletes files: apply a retention policy as you would for any checkpoint directory.
"""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.paths import qualify_path


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. If none is configured, set one that all executors can access."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    elif not warehouse_dir.startswith("file:"):
        sc.setCheckpointDir(f"{warehouse_dir}/checkpoints")
    else:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return qualify_path(
        spark, f"{get_scratch_root(spark)}/tallyhouse/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, truncating lineage to avoid recomputation."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also collect the given aggregate metrics in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed), observation.get
