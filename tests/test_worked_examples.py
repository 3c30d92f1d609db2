"""Tests for history jobs and reports on small tables with hand-computed expected results."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.history import queries as history
from tallyhouse.quality import queries as quality
from tallyhouse.reports import queries as reports
from tests.awkward import write_tables
from tests.support import DEFAULT_LINE, to_multiset, march

# (customer_id, country, start day, end day) in March. Covers an overlap, a gap, a tie and an inverted interval.
VERSIONS = [
    (1, "US", 1, 5),
    (1, "US", 4, 8),
    (1, "DE", 10, None),
    (1, "FR", 10, 12),
    (2, "GB", 3, None),
    (3, "IN", 6, 2),
]


def make_batch_date(day: int) -> date:
    return date(2024, 3, day)


@pytest.fixture
def tables(tmp_path, small_dir):
    def write(*lines: dict, runs: tuple[tuple, ...] = ()) -> str:
        versions = [
            {
                "customer_id": customer_id,
                "country": country,
                "valid_from": march(start),
                "valid_to": end and march(end),
            }
            for customer_id, country, start, end in VERSIONS
        ]
        rows_by_table = {
            "raw_orders": [{**DEFAULT_LINE, **line} for line in lines],
            "customer_versions": versions,
            "load_runs": [
                {"run_date": make_batch_date(day), "lookback_days": lookback}
                for day, lookback in runs
            ],
        }
        return write_tables(tmp_path, Path(small_dir), rows_by_table)

    return write


def test_history_audit(spark, tables):
    assert to_multiset(history.customer_history_audit(spark, tables())) == to_multiset(
        [(1, 4, 1, 0, 1, 2, False), (2, 1, 1, 0, 0, 0, True), (3, 1, 0, 1, 0, 0, False)]
    )


def test_history_repair(spark, tables):
    assert to_multiset(
        history.customer_history_repair(spark, tables()).drop("status")
    ) == to_multiset(
        [
            (1, "US", march(1), march(4), False),
            (1, "US", march(4), march(10), False),
            (1, "FR", march(10), None, True),
            (2, "GB", march(3), None, True),
            (3, "IN", march(6), None, True),
        ]
    )


def test_history_compaction(spark, tables):
    assert to_multiset(
        history.customer_history_compact(spark, tables()).drop("status")
    ) == to_multiset(
        [
            (1, "US", march(1), march(8), False, 2),
            (1, "DE", march(10), None, True, 1),
            (1, "FR", march(10), march(12), False, 1),
            (2, "GB", march(3), None, True, 1),
        ]
    )


def test_customers_as_of_run_dates(spark, tables):
    counts_df = history.customers_as_of_runs(
        spark, tables(runs=((4, None), (8, None), (10, None)))
    )
    expected = [(4, "US"), (4, "GB"), (8, "GB"), (10, "DE"), (10, "FR"), (10, "GB")]
    assert to_multiset(counts_df.drop("status")) == to_multiset(
        [(make_batch_date(day), country, 1) for day, country in expected]
    )


def test_sales_by_customer_version(spark, tables):
    sales = [(1, 4), (1, 8), (1, 11), (1, 11), (2, 2), (None, 4)]
    data_dir = tables(
        *(
            {"customer_id": customer_id, "order_ts": march(day)}
            for customer_id, day in sales
        )
    )
    attributed_df = history.sales_by_customer_version(spark, data_dir).drop(
        "sales_month", "currency"
    )
    assert to_multiset(attributed_df) == to_multiset(
        [(True, "US", 1, 10), (True, "DE", 2, 20), (False, None, 3, 30)]
    )


def test_backfill_uses_only_latest_line_per_load_date(spark, tables):
    updates = [(2, 1, "US"), (2, 2, "CA"), (3, 1, "ZZ"), (4, 2, "ZZ"), (5, 4, "CA")]
    data_dir = tables(
        *(
            {
                "load_date": make_batch_date(load_day),
                "updated_at": march(day),
                "country": country,
            }
            for load_day, day, country in updates
        )
    )
    assert to_multiset(
        history.customer_history_backfill(spark, data_dir).drop("customer_id", "status")
    ) == to_multiset(
        [
            ("CA", march(2), march(4), False, make_batch_date(2)),
            ("CA", march(4), None, True, make_batch_date(5)),
        ]
    )


def test_schedule_misses_late_arriving_line_outside_lookback(spark, tables):
    arrivals = [(6, 1), (6, 4), (6, 5), (7, 1), (7, 4), (7, 6)]
    sales = (
        {"order_id": n, "load_date": make_batch_date(load_day), "order_ts": march(day)}
        for n, (load_day, day) in enumerate(arrivals)
    )
    data_dir = tables(*sales, runs=((6, None), (7, 1)))
    assert to_multiset(
        reports.daily_sales_schedule_replay(spark, data_dir)
    ) == to_multiset(
        [
            (make_batch_date(day), n, n, 10 * n, make_batch_date(run_day))
            for day, n, run_day in [(1, 1, 6), (4, 2, 7), (5, 1, 7), (6, 1, 7)]
        ]
    )
    assert to_multiset(reports.stale_fact_days(spark, data_dir)) == to_multiset(
        [(make_batch_date(1), 1, 1, 10)]
    )


def test_stale_pending_version_does_not_reopen_completed_line(spark, tables):
    versions = [
        (1, 2, 1, "pending"),
        (2, 2, 1, "pending"),
        (1, 3, 3, "completed"),
        (1, 4, 2, "pending"),
    ]
    lines = (
        {
            "order_id": order_id,
            "quantity": 3 * order_id,
            "load_date": make_batch_date(load_day),
            "updated_at": march(day),
            "status": status,
        }
        for order_id, load_day, day, status in versions
    )
    assert to_multiset(reports.pending_backlog(spark, tables(*lines))) == to_multiset(
        [
            (make_batch_date(2), 2, 9),
            (make_batch_date(3), 1, 6),
            (make_batch_date(4), 1, 6),
        ]
    )


def test_line_corrections(spark, tables):
    correction = {"updated_at": march(2), "country": "CA"}
    data_dir = tables(
        {},
        {**correction, "quantity": 2},
        {"order_id": 2},
        {**correction, "order_id": 2},
        {"order_id": 3},
    )
    assert to_multiset(reports.line_corrections(spark, data_dir)) == to_multiset(
        [("country", 2, 1), ("quantity", 1, 1)]
    )


def test_customer_coverage(spark, tables):
    data_dir = tables(
        *({"customer_id": customer_id} for customer_id in (1, 1, 9, 9, None))
    )
    assert to_multiset(quality.check_customer_coverage(spark, data_dir)) == to_multiset(
        [(make_batch_date(2), 2, 1, 5, 3)]
    )


def test_quantiles_distinguish_amounts_beyond_double_precision(spark, tables):
    prices = [Decimal("9999999999.99") - cents * Decimal("0.01") for cents in range(10)]
    data_dir = tables(
        *({"quantity": 2_000_001, "unit_price": price} for price in prices)
    )
    (quantiles,) = reports.approx_amount_quantiles(spark, data_dir).collect()
    assert (quantiles.p50, quantiles.p90, quantiles.p99) == tuple(
        2_000_001 * prices[rank] for rank in (5, 1, 0)
    )
