"""Tests for raw table maintenance: batch rollback, compaction, export and replay."""

from datetime import date, datetime

import pytest
from tallyhouse.ingest.replay import quarantine_invalid, replay_quarantine
from tallyhouse.models.relations import DAILY_SALES, STAGED_LINES
from tallyhouse.plans.crosscheck import FACT_AFTER_ROLLBACKS, TOTALS_DURING_COMPACTION
from tallyhouse.plans.drills import simulate_write_crash
from tallyhouse.plans.queries import compact_raw_table, withdraw_loaded_batch
from tallyhouse.sources.compaction import data_files
from tallyhouse.sources.exports import EXPORT_WATERMARK, EXPORTED_LINES, export_changes
from tallyhouse.sources.raw_table import RawTable
from tests.support import assert_matches_sql, to_multiset, make_lines, march

BATCH_DATE = date(2024, 3, 2)


def test_rollback_removes_duplicate_batch(spark, medium_dir):
    assert_matches_sql(
        withdraw_loaded_batch(spark, medium_dir), FACT_AFTER_ROLLBACKS, medium_dir
    )


def test_interrupted_compaction_leaves_table_unchanged(spark, awkward_dir):
    stages_df = compact_raw_table(spark, awkward_dir)
    assert_matches_sql(
        stages_df.drop("data_files"), TOTALS_DURING_COMPACTION, awkward_dir
    )
    file_counts = dict(stages_df.select("stage", "data_files").collect())
    assert (
        file_counts["before"]
        == file_counts["stopped"]
        > file_counts["compacted"]
        == file_counts["repeated"]
        == 1
    )


def test_exports_each_version_once_and_only_within_lookback(spark, warehouse):
    def append_versions(*timestamps):
        RawTable(warehouse).append(
            make_lines(
                spark, *({"updated_at": ts, "country": None} for ts in timestamps)
            )
        )

    dst_gap_ts = datetime(2024, 3, 10, 2, 30)
    append_versions(march(1), march(12, 2).replace(minute=30), None)
    export_changes(warehouse)
    append_versions(
        march(10, 2), dst_gap_ts, dst_gap_ts, march(12, 2).replace(minute=30)
    )
    with simulate_write_crash(warehouse, EXPORT_WATERMARK) as failing_warehouse:
        export_changes(failing_warehouse)
    assert [export_changes(warehouse), export_changes(warehouse)] == [2, 3]
    exported_df = (
        warehouse.table(EXPORTED_LINES).read().select("export_run", "updated_at")
    )
    assert to_multiset(exported_df) == to_multiset(
        [(1, march(1)), (1, march(12, 2).replace(minute=30)), (2, dst_gap_ts)]
    )


def test_updated_date_filter_skips_scanning_other_loads(spark, warehouse):
    raw_table = RawTable(warehouse)
    for day in (1, 20):
        raw_table.append(make_lines(spark, *[{"updated_at": march(day)}] * day))
    filtered_df = raw_table.read().where("updated_date < '2024-03-10'")
    assert len(filtered_df.collect()) == 1
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 1
