"""Seeded, exact-size sampling that is independent of row order and partitioning."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from tallyhouse.concurrency import default_task_count
from tallyhouse.functions.draws import RowRandomGenerator
from tallyhouse.functions.nulls import null_to_zero
from tallyhouse.operators.windows import SlicedWindow
from tallyhouse.scratch import materialize_with_metrics

_COPIES_PER_CHUNK = 10_000
_MARGIN_STDDEVS = 6


def sample_exactly(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample ``fraction`` of the rows without replacement, rounding the sample size half to even.

    Each row, including each duplicate, gets its own random sort key, and the rows with the lowest keys
    are selected. Only keys below a threshold slightly above ``fraction`` are ranked.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    row_count = df.count()
    sample_size = round(Fraction(str(fraction)) * row_count)
    if sample_size == 0:
        return df.limit(0)

    keyed_df = _with_sample_keys(df, seed)
    threshold = (sample_size + _MARGIN_STDDEVS * math.sqrt(sample_size)) / row_count
    while True:
        below_threshold = keyed_df.where(col("_ticket") < threshold)
        candidates, metrics = materialize_with_metrics(below_threshold, rows=count("*"))
        if metrics["rows"] >= sample_size:
            break
        threshold *= 2

    ranked = SlicedWindow.fit(candidates, [], "_ticket").preceding(
        candidates, then_by=[col(name) for name in df.columns], _ahead=(F.sum, lit(1))
    )
    return ranked.where(null_to_zero(col("_ahead")) < sample_size).select(*df.columns)


def with_duplicates(df: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Append exact duplicates of a seeded ``fraction`` of the rows, flagged by ``is_copy``."""
    duplicates = sample_exactly(df, fraction, seed).withColumn("is_copy", lit(True))
    return df.withColumn("is_copy", lit(False)).unionByName(duplicates)


def _with_sample_keys(df: DataFrame, seed: int) -> DataFrame:
    # Spark's hash functions skip nulls, so add null flags to distinguish (1, null) from (null, 1).
    hash_inputs = [
        expr for name in df.columns for expr in (col(name), col(name).isNull())
    ]
    sample_key = RowRandomGenerator(seed, [*hash_inputs, col("_copy")]).uniform(
        "ticket"
    )
    return _number_duplicates(df).select(*df.columns, sample_key.alias("_ticket"))


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Number identical rows from 1 in ``_copy``. Large groups are split into chunks across tasks."""
    groups = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    is_large = col("_copies") > _COPIES_PER_CHUNK
    chunk_starts = sequence(lit(1), "_copies", lit(_COPIES_PER_CHUNK))
    large_group_chunks = (
        groups.where(is_large)
        .withColumn("_first", explode(chunk_starts))
        .repartition(default_task_count(df.sparkSession), *df.columns, "_first")
    )
    chunks = (
        groups.where(~is_large)
        .withColumn("_first", lit(1))
        .unionByName(large_group_chunks)
    )
    chunk_end = least("_copies", col("_first") + (_COPIES_PER_CHUNK - 1))
    return chunks.select(
        *df.columns, explode(sequence("_first", chunk_end)).alias("_copy")
    )
