"""Deduplication of repeated rows and versions to one row per key.

These operators are aggregations, so map-side partial aggregation sends the reducer one row per key
and task, however many duplicates there are. When key cardinality is high enough for this to exhaust
a task's memory, :func:`aggregate_in_buckets` pre-aggregates only the hot keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from tallyhouse.concurrency import task_count_for_rows
from tallyhouse.operators.skew import HotKeys, find_hot_keys

_COPIES_PER_CHUNK = 10_000


@dataclass(frozen=True)
class Portions:
    """Partitioning plan for an aggregation: the number of ``tasks`` and the ``hot`` keys to aggregate map-side.

    The plan affects only performance, never results, so it can be reused for similar data with the same keys.
    """

    tasks: int
    hot: HotKeys

    @classmethod
    def fit(cls, rows: DataFrame, keys: Sequence[str], row_count: int) -> "Portions":
        """Build a plan for ``row_count`` rows, scanning for hot keys only if more than one task is needed."""
        num_tasks = task_count_for_rows(rows.sparkSession, row_count)
        return cls(
            num_tasks,
            (
                find_hot_keys(rows, keys, row_count=row_count)
                if num_tasks > 1
                else HotKeys(tuple(keys))
            ),
        )

    @classmethod
    def fit_copies(cls, rows: DataFrame, keys: Sequence[str]) -> "Portions":
        """Like :meth:`fit`, but first count the rows and estimate whether all distinct keys fit in one task."""
        row_count, key_count = rows.agg(
            count("*"), approx_count_distinct(xxhash64(*keys))
        ).first()
        if task_count_for_rows(rows.sparkSession, key_count) == 1:
            return cls(1, HotKeys(tuple(keys)))
        return cls.fit(rows, keys, row_count)


def aggregate_in_buckets(
    rows: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
    partitioning: Portions | None = None,
) -> DataFrame:
    """Apply ``agg_fn``, an aggregation by ``keys``, scaling the task count to keep task size bounded.

    Non-hot keys are repartitioned before aggregation; hot keys are aggregated map-side.
    Without ``partitioning``, ``rows`` is scanned several times, so pass a materialized table, not a shuffle result.
    """
    partitioning = partitioning or Portions.fit(rows, keys, rows.count())
    if partitioning.tasks == 1:
        return agg_fn(rows)
    num_partitions = max(
        partitioning.tasks, rows.sparkSession.sparkContext.defaultParallelism
    )
    is_hot = partitioning.hot.contains_row()
    non_hot_result = agg_fn(rows.where(~is_hot).repartition(num_partitions, *keys))
    return (
        non_hot_result.unionByName(agg_fn(rows.where(is_hot)))
        if partitioning.hot
        else non_hot_result
    )


def get_max_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the maximum row per key by ``order``. Null keys are grouped together and null values sort lowest.

    Ties are broken by the maximum of the remaining columns from left to right, so the result does not
    depend on row order. ``aggregates`` are computed over all rows of each key.
    """
    order_cols = {term for term in order if isinstance(term, str)}
    order_exprs = [
        term if isinstance(term, str) else term.alias(f"_rank_{position}")
        for position, term in enumerate(order)
    ]
    tiebreak_cols = [name for name in rows.columns if name not in {*keys, *order_cols}]
    max_rows = rows.groupBy(*keys).agg(
        F.max(struct(*order_exprs, *tiebreak_cols)).alias("_winner"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    columns = [name if name in keys else f"_winner.{name}" for name in rows.columns]
    return max_rows.select(*columns, *aggregates)


def deduplicate_with_counts(
    rows: DataFrame,
    columns: Sequence[str],
    partitioning: Portions | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return one row per distinct combination of ``columns``, with its row count in ``copies``.

    The result is exact. If ``partitioning`` is omitted, ``rows`` is scanned first to determine it.
    """

    def count_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*columns).agg(
            count("*").alias("copies"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )

    return aggregate_in_buckets(
        rows,
        columns,
        count_duplicates,
        partitioning or Portions.fit_copies(rows, columns),
    )


def expand_duplicates(deduplicated: DataFrame, index_col: str) -> DataFrame:
    """Repeat each row ``copies`` times, numbered from 0 in ``index_col``. Large counts are split across tasks."""
    chunk_starts = sequence(lit(0), col("copies") - 1, lit(_COPIES_PER_CHUNK))
    chunks = deduplicated.withColumn(index_col, explode(chunk_starts)).repartition(
        *deduplicated.columns, index_col
    )
    chunk_end = least(col(index_col) + _COPIES_PER_CHUNK, col("copies")) - 1
    return chunks.withColumn(
        index_col, explode(sequence(col(index_col), chunk_end))
    ).drop("copies")
