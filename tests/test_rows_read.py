"""Jobs avoid redundant scans, and skipping a scan never changes the result."""

from datetime import date

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from tallyhouse.concurrency import TASK_ROWS_SETTING
from tallyhouse.models.current_lines import MergeReport, merge_lines
from tallyhouse.models.relations import CURRENT_LINES
from tallyhouse.operators.dedup import Portions, deduplicate_with_counts
from tallyhouse.plans.crosscheck import TOTALS_DURING_COMPACTION
from tallyhouse.plans.queries import compact_raw_table
from tallyhouse.sources.compaction import data_files
from tallyhouse.sources.raw_table import RawTable
from tallyhouse.sources.warehouse import Table
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    to_multiset,
    make_df,
    make_lines,
    march,
    override_spark_conf,
)

MULTI_TASK_CONF = {**LARGE_DATA_CONF, TASK_ROWS_SETTING: "200"}


class RowsReadCounter:
    """Counts rows read from instrumented order line DataFrames using an accumulator."""

    def __init__(self, spark: SparkSession) -> None:
        self.rows = spark.sparkContext.accumulator(0)

    def watch(self, lines_df: DataFrame) -> DataFrame:
        accumulator = self.rows

        @udf("boolean", useArrow=False)
        def count_row(_):
            accumulator.add(1)
            return True

        return lines_df.where(count_row("status"))


@pytest.fixture
def table_reads(spark, monkeypatch) -> RowsReadCounter:
    counter = RowsReadCounter(spark)
    original_read = Table.read
    monkeypatch.setattr(
        Table, "read", lambda table: counter.watch(original_read(table))
    )
    return counter


def test_compaction_stages_share_task_sizing_scans(spark, tmp_path, table_reads):
    regular_rows = [
        {"order_id": n, "load_date": date(2024, 4, 1 + n % 3)} for n in range(497)
    ]
    rows_with_nulls = [
        {"order_id": None, "currency": None},
        {"order_id": None, "currency": None},
        {"quantity": None},
    ]
    make_lines(spark, *regular_rows, *rows_with_nulls).write.parquet(
        str(tmp_path / "raw_orders.parquet")
    )
    with override_spark_conf(spark, {TASK_ROWS_SETTING: "200"}):
        stages_df = compact_raw_table(spark, str(tmp_path))
    assert_matches_sql(
        stages_df.drop("data_files"), TOTALS_DURING_COMPACTION, str(tmp_path)
    )
    sizing_scans = 1
    metric_scans = 4 * 2
    planning_scans = 4
    write_scans = 2 * 2
    assert (
        0
        < table_reads.rows.value
        <= 500 * (sizing_scans + metric_scans + planning_scans + write_scans)
    )


def test_duplicate_counts_are_correct_with_partitioning_fitted_to_other_data(spark):
    def make_keys_df(*keys):
        return make_df(spark, "key int", [(key,) for key in keys])

    with override_spark_conf(spark, MULTI_TASK_CONF):
        partitioning = Portions.fit_copies(
            make_keys_df(*range(500), *[None] * 100, *[7] * 100), ["key"]
        )
    assert partitioning.tasks == 4 and len(partitioning.hot.hashes) == 2
    deduplicated_df = deduplicate_with_counts(
        make_keys_df(None, None, 1, *[2] * 100), ["key"], partitioning
    )
    assert to_multiset(deduplicated_df) == to_multiset([(None, 2), (1, 1), (2, 100)])
    assert deduplicate_with_counts(make_keys_df(), ["key"], partitioning).isEmpty()


def test_list_data_files_reports_row_counts_and_skips_empty_files(spark, warehouse):
    raw_table = RawTable(warehouse)
    for row_count in (0, 1, 3):
        raw_table.append(
            make_lines(spark, *[{"order_id": None}] * row_count).coalesce(1)
        )
    assert len(raw_table.read().inputFiles()) == 3
    assert to_multiset(data_files(raw_table).select("rows")) == to_multiset(
        [(1,), (3,)]
    )


def test_merge_counts_batch_once_and_skips_hot_key_detection_on_target(
    spark, warehouse, table_reads
):
    table = warehouse.table(CURRENT_LINES)
    batch_reads = RowsReadCounter(spark)
    stored_rows = [
        {"order_id": n, "order_ts": march(1 + 7 * (n % 2))} for n in range(600)
    ]
    merge_lines(table, make_lines(spark, *stored_rows))
    batch_df = make_lines(
        spark,
        *stored_rows[:200],
        *({**row, "updated_at": march(25)} for row in stored_rows[200:500])
    )
    with override_spark_conf(spark, MULTI_TASK_CONF):
        report = merge_lines(table, batch_reads.watch(batch_df))
    assert report == MergeReport(inserted=0, replaced=300, ignored=200, set_aside=0)
    assert 0 < batch_reads.rows.value <= 3 * 500
    assert 0 < table_reads.rows.value < 4 * 600


@pytest.mark.parametrize(
    "settings", [{}, MULTI_TASK_CONF], ids=["broadcast", "shuffled"]
)
def test_merge_reports_null_duplicate_and_stale_rows(spark, warehouse, settings):
    table = warehouse.table(CURRENT_LINES)
    tied_row = {"order_id": 1}
    original_row = {"order_id": 2}
    other_week_row = {"order_id": 3, "order_ts": march(20)}
    updated_row = {
        **original_row,
        "updated_at": march(2),
        "status": None,
        "quantity": None,
    }
    new_row = {"order_id": 3, "order_ts": march(12), "currency": None}
    stale_rows = [
        {**tied_row, "country": "ZZ"},
        {**other_week_row, "updated_at": march(1)},
    ]
    invalid_rows = [
        {column: None}
        for column in ("order_id", "order_line_id", "order_ts", "updated_at")
    ]
    with override_spark_conf(spark, settings):
        assert merge_lines(table, make_lines(spark)) == MergeReport(0, 0, 0, 0)
        assert merge_lines(
            table, make_lines(spark, tied_row, original_row, other_week_row)
        ) == MergeReport(3, 0, 0, 0)
        other_week_files = {
            file for file in table.read().inputFiles() if "2024-03-18" in file
        }
        assert merge_lines(table, make_lines(spark, *invalid_rows)) == MergeReport(
            0, 0, 0, 4
        )
        report = merge_lines(
            table,
            make_lines(
                spark,
                *[updated_row] * 300,
                new_row,
                new_row,
                *stale_rows,
                *invalid_rows
            ),
        )
    assert report == MergeReport(inserted=1, replaced=1, ignored=302, set_aside=4)
    assert to_multiset(table.read().drop("order_week")) == to_multiset(
        make_lines(spark, tied_row, updated_row, other_week_row, new_row)
    )
    assert other_week_files and other_week_files <= set(table.read().inputFiles())
