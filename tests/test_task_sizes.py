"""Larger inputs increase the task count, not the rows each task sorts or groups in memory."""

from collections.abc import Iterator
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id, when

from tallyhouse.concurrency import TASK_ROWS_SETTING
from tallyhouse.models.current_lines import MergeReport, merge_lines
from tallyhouse.models.relations import CURRENT_LINES
from tallyhouse.operators.dedup import deduplicate_with_counts
from tallyhouse.quality.profile import check_keys
from tallyhouse.sources.compaction import compact
from tallyhouse.sources.raw_table import RawTable
from tallyhouse.sources.warehouse import Relation
from tests.support import (
    LARGE_DATA_CONF,
    to_multiset,
    make_df,
    make_lines,
    march,
    override_spark_conf,
)

ROWS_PER_TASK = 200


@pytest.fixture(autouse=True)
def small_tasks(spark) -> Iterator[None]:
    with override_spark_conf(spark, {TASK_ROWS_SETTING: str(ROWS_PER_TASK)}):
        yield


@pytest.fixture
def held(spark, monkeypatch) -> list[int]:
    """Record the maximum distinct keys or rows per task for each groupBy, sort and partitioned write."""
    max_task_sizes = []
    df_class = type(spark.range(0))
    group_by = df_class.groupBy
    sort = df_class.sortWithinPartitions
    partition_by = DataFrameWriter.partitionBy

    def record_max_task_size(df, keys=()):
        rows = df.select(spark_partition_id(), *keys).collect()
        partition_counts = to_multiset(
            [row[:1] for row in (set(rows) if keys else rows)]
        )
        max_task_sizes.append(max(partition_counts.values(), default=0))

    def spy_group_by(df, *keys):
        if keys:
            record_max_task_size(df, keys)
        return group_by(df, *keys)

    def spy_sort(df, *sort_columns):
        record_max_task_size(df)
        return sort(df, *sort_columns)

    def spy_partition_by(writer, *columns):
        if columns:
            record_max_task_size(writer._df)
        return partition_by(writer, *columns)

    monkeypatch.setattr(df_class, "groupBy", spy_group_by)
    monkeypatch.setattr(df_class, "sortWithinPartitions", spy_sort)
    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    return max_task_sizes


def test_compaction_writes_one_file_of_sorted_runs_with_bounded_task_size(
    spark, warehouse, held
):
    raw_table = RawTable(warehouse)
    lines = (
        {"load_date": date(2024, 4, 1 + n % 3), "updated_at": march(1 + n % 5)}
        for n in range(2_000)
    )
    raw_table.append_nights(make_lines(spark, *lines))
    rows_before = to_multiset(raw_table.read().drop("part"))
    held.clear()
    compact(raw_table)
    assert max(held) < 2 * ROWS_PER_TASK
    assert to_multiset(raw_table.read().drop("part")) == rows_before
    (file,) = raw_table.read().inputFiles()
    dates = pq.read_table(file.removeprefix("file://"))["updated_date"].to_pylist()
    assert (
        sum(current < previous for previous, current in zip(dates, dates[1:]))
        < len(dates) / ROWS_PER_TASK
    )


def test_deduplication_bounds_task_size_for_skewed_null_and_unique_keys(spark, held):
    key = when(col("id") < 3_000, col("id")).when(col("id") < 8_000, -1)
    deduplicated_df = deduplicate_with_counts(
        spark.range(13_000, numPartitions=1).select(key.alias("key")), ["key"]
    )
    assert max(held) < 2 * ROWS_PER_TASK
    assert to_multiset(deduplicated_df) == to_multiset(
        [(-1, 5_000), (None, 5_000), *((n, 1) for n in range(3_000))]
    )


def test_candidate_key_check_bounds_task_size(spark, held):
    lines = ({"order_id": n // 2, "order_line_id": n % 2} for n in range(2_000))
    df = make_lines(
        spark, *lines, *[{"order_id": None}] * 3, {"order_id": 0, "order_line_id": None}
    ).coalesce(1)
    results_df = check_keys(
        df, {"order": ["order_id"], "line": ["order_id", "order_line_id"]}
    )
    assert max(held) < 2 * ROWS_PER_TASK
    assert to_multiset(results_df) == to_multiset(
        [
            ("order", 3, 1000, 1000, 1001, False, False),
            ("line", 4, 2000, 0, 0, True, False),
        ]
    )


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_merge_bounds_task_size_for_large_batch_and_week_partition(
    spark, warehouse, held, settings
):
    table = warehouse.table(CURRENT_LINES)
    existing = [
        {"order_id": n, "order_ts": march(20 if n < 10 else 1)} for n in range(2_000)
    ]
    merge_lines(table, make_lines(spark, *existing))
    changes = [
        {**line, "updated_at": march(25), "country": None}
        for line in (*existing[5:15], {"order_id": -1})
    ]
    held.clear()
    with override_spark_conf(spark, settings):
        report = merge_lines(table, make_lines(spark, *existing, *changes).coalesce(1))
    assert max(held) < 2 * ROWS_PER_TASK
    assert report == MergeReport(inserted=1, replaced=10, ignored=2_000, set_aside=0)
    assert to_multiset(table.read().drop("order_week")) == to_multiset(
        make_lines(spark, *existing[:5], *changes, *existing[15:])
    )


def test_retained_rows_are_written_to_partitions_without_sorting(
    spark, warehouse, held
):
    schema = "id int, day date, slot int"
    day = date(2024, 3, 1)
    retained_df = make_df(
        spark, schema, [(n, day if n % 2 else None, 2) for n in range(1_000)]
    ).coalesce(1)
    table = warehouse.table(Relation("marts", "slots"))
    partition_paths = table.write_partitions(
        make_df(spark, schema, [(-1, day, 2)]), "day", "slot", retained=retained_df
    )
    assert max(held) < 2 * ROWS_PER_TASK
    assert {
        name: spark.read.parquet(path).count() for name, path in partition_paths.items()
    } == {
        "day=2024-03-01/slot=2": 501,
        "day=__HIVE_DEFAULT_PARTITION__/slot=2": 500,
    }
