"""Streaming jobs apply each micro-batch exactly once and produce the same tables regardless of batch boundaries."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import substring_index, xxhash64

from tallyhouse.schema import LINE_COLUMNS
from tallyhouse.sources.tables import read_input
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.streaming import crosscheck, jobs
from tallyhouse.streaming.customers import LIVE_CUSTOMERS, CustomerHistoryStream
from tallyhouse.streaming.ingest import (
    STREAM_QUARANTINE,
    IngestStream,
    LoadMonitorStream,
)
from tallyhouse.streaming.jobs import RunningTotals
from tallyhouse.streaming.landing import CsvLanding, LineLanding
from tallyhouse.streaming.sales import (
    COUNTED_ORDERS,
    LATE_LINES,
    DailySalesStream,
    LateLineStream,
    NetSalesStream,
)
from tests.support import (
    HEADER,
    assert_matches_sql,
    to_multiset,
    corrupt_files,
    make_csv_record,
    make_lines,
    march,
)


def crash_and_restart(job, landing):
    """Apply the pending batch, fail before Spark commits it to the checkpoint, then restart the query."""

    class CrashingJob(type(job)):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise RuntimeError("lost")

    with pytest.raises(StreamingQueryException, match="lost"):
        CrashingJob(job.warehouse).catch_up(landing.stream())
    job.catch_up(landing.stream())


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        (DailySalesStream, crosscheck.DATED_DAILY_SALES),
        (NetSalesStream, crosscheck.NET_SALES_BY_CURRENCY),
        (CustomerHistoryStream, crosscheck.VERSION_PER_UPDATE),
        (LoadMonitorStream, crosscheck.LOAD_VERDICTS),
    ],
    ids=["daily", "net", "customers", "monitor"],
)
def test_out_of_order_data_and_batch_replay_do_not_change_results(
    spark, warehouse, awkward_dir, tmp_path, job_type, sql
):
    raw_df = read_input(spark, awkward_dir, "raw_orders")
    in_first_batch = xxhash64(*LINE_COLUMNS) < 0
    landing = LineLanding(spark, str(tmp_path))
    job = job_type(warehouse)
    for batch_df in (raw_df.where(in_first_batch), raw_df.where(~in_first_batch)):
        landing.deliver(batch_df)
        crash_and_restart(job, landing)
    assert_matches_sql(job.result(), sql, awkward_dir)


def test_ingest_stores_lines_and_quarantines_bad_records_exactly_once(
    spark, warehouse, tmp_path
):
    landing = CsvLanding(spark, str(tmp_path))
    job = IngestStream(warehouse)
    (tmp_path / "1.csv").write_text(
        "\n".join([HEADER, make_csv_record(), make_csv_record(quantity="two")])
    )
    crash_and_restart(job, landing)
    second_batch = [
        HEADER,
        make_csv_record(unit_price="10.004"),
        make_csv_record(quantity="2"),
        make_csv_record(quantity="1.5"),
    ]
    (tmp_path / "2.csv").write_text("\r\n".join(second_batch))
    crash_and_restart(job, landing)
    assert to_multiset(job.result().select("quantity")) == to_multiset([(1,), (2,)])
    assert to_multiset(
        warehouse.table(STREAM_QUARANTINE).read().select("quantity", "reason")
    ) == to_multiset([("two", "bad_quantity"), ("1.5", "quantity not_whole")])


def test_load_spanning_batches_does_not_mark_its_own_lines_late(
    spark, warehouse, tmp_path
):
    def make_sale(load_day, sales_day):
        return {"load_date": date(2024, 3, load_day), "order_ts": march(sales_day)}

    landing = LineLanding(spark, str(tmp_path))
    job = LateLineStream(warehouse)
    for batch_rows in (
        [make_sale(6, 5), make_sale(7, 20)],
        [make_sale(7, 3), make_sale(7, 2), make_sale(8, 17), make_sale(8, 18)],
    ):
        landing.deliver(make_lines(spark, *batch_rows))
        crash_and_restart(job, landing)
    counts = {
        row.sales_date.day: (row.on_time_lines, row.late_lines)
        for row in job.result().collect()
    }
    assert counts == {
        2: (0, 1),
        3: (1, 0),
        5: (1, 0),
        17: (0, 1),
        18: (1, 0),
        20: (1, 0),
    }
    assert to_multiset(
        warehouse.table(LATE_LINES).read().select("order_ts")
    ) == to_multiset([(march(2),), (march(17),)])

    landing.deliver(make_lines(spark, make_sale(7, 6)))
    with pytest.raises(StreamingQueryException, match="out of order"):
        job.catch_up(landing.stream())


@pytest.mark.parametrize("job_type", [DailySalesStream, NetSalesStream, LateLineStream])
def test_recovers_from_crash_before_totals_update_and_detects_lost_checkpoint(
    spark, warehouse, monkeypatch, job_type
):
    job = job_type(warehouse)
    first_df, second_df = (
        job.prepare(make_lines(spark, {"order_id": 1}, {"order_id": order_id}))
        for order_id in (2, 3)
    )
    reference_job = job_type(Warehouse.sandbox(spark))
    for batch_id, batch_df in enumerate([first_df, second_df]):
        reference_job.apply(batch_df, batch_id)
        with monkeypatch.context() as patch:
            patch.setattr(RunningTotals, "add", lambda *_: None)
            job.apply(batch_df, batch_id)
        job.apply(batch_df, batch_id)
    assert to_multiset(job.result()) == to_multiset(reference_job.result())
    with pytest.raises(RuntimeError, match="checkpoint was lost"):
        job.apply(first_df, 0)


def test_retry_after_partial_publish_preserves_all_customer_versions(
    spark, warehouse, monkeypatch
):
    def make_updates(*days):
        return job.prepare(
            make_lines(spark, *({"updated_at": march(day)} for day in days))
        )

    def publish_first_partition_only(table, locations):
        original_publish(table, dict([min(locations.items())]))

    job = CustomerHistoryStream(warehouse)
    original_publish = Table._publish_partitions
    job.apply(make_updates(1, 12), 0)
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_publish_partitions", publish_first_partition_only)
        job.apply(make_updates(5, 20), 1)
    job.apply(make_updates(5, 20), 1)
    assert to_multiset(job.result().select("valid_from", "valid_to")) == to_multiset(
        [
            (march(1), march(5)),
            (march(5), march(12)),
            (march(12), march(20)),
            (march(20), None),
        ]
    )


def test_ingest_stream_tolerates_schema_drift_and_malformed_files(
    spark, warehouse, tmp_path
):
    files = {
        "extra.csv": f"note,{HEADER}\n\"two\nlines\",{make_csv_record(order_id='1')}",
        "renamed.csv": f"{HEADER.replace('quantity', 'qty')}\n{make_csv_record(order_id='2')}",
        "unclosed.csv": f"{HEADER}\n\"{make_csv_record(order_id='3')}",
        "empty.csv": "",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    job = IngestStream(warehouse)
    job.catch_up(CsvLanding(spark, str(tmp_path)).stream())
    assert to_multiset(job.result().select("order_id")) == to_multiset([(1,)])
    quarantined_df = (
        warehouse.table(STREAM_QUARANTINE)
        .read()
        .select(substring_index("path", "/", -1), "reason")
    )
    assert to_multiset(quarantined_df) == to_multiset(
        [("renamed.csv", "bad_quantity"), ("unclosed.csv", "unclosed_quote")]
    )


def test_batch_reads_only_its_dates_and_partition_count_stays_bounded(
    spark, warehouse, monkeypatch
):
    def make_sales(day, *order_ids):
        return job.prepare(
            make_lines(
                spark,
                *(
                    {"order_id": order_id, "order_ts": march(day)}
                    for order_id in order_ids
                ),
            )
        )

    def list_filtered_partitions(table, within=""):
        assert "sales_date=" in within
        return list_partitions(table, within)

    job = DailySalesStream(warehouse)
    state_table = warehouse.table(COUNTED_ORDERS)
    list_partitions = Table.partitions
    monkeypatch.setattr(jobs, "LEDGER_SLOTS", 2)
    monkeypatch.setattr(Table, "partitions", list_filtered_partitions)
    job.apply(make_sales(1, 99), 0)
    corrupt_files(state_table.read().inputFiles())
    for batch_id in range(1, 7):
        job.apply(make_sales(2, *range(batch_id)), batch_id)
    assert to_multiset(job.result().select("orders", "units_sold")) == to_multiset(
        [(1, 1), (6, 21)]
    )
    assert len(state_table.read().inputFiles()) == 3


def test_late_customer_update_rewrites_only_affected_partition(spark, warehouse):
    def make_updates(customer_id, *days):
        return job.prepare(
            make_lines(
                spark,
                *(
                    {"customer_id": customer_id, "updated_at": march(day)}
                    for day in days
                ),
            )
        )

    job = CustomerHistoryStream(warehouse)
    table = warehouse.table(LIVE_CUSTOMERS)
    job.apply(make_updates(1, 1, 6, 12, 20).union(make_updates(2, 1, 7, 13, 27)), 0)
    files_before = set(table.read().inputFiles())
    job.apply(make_updates(1, 5), 1)
    assert {
        file.split("/")[-2] for file in files_before ^ set(table.read().inputFiles())
    } == {"closing_week=2024-03-04"}
    assert job.result().count() == 9
