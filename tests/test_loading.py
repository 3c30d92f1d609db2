"""Batches load atomically and exactly once, and produce a load report."""

from datetime import date, datetime
from zoneinfo import ZoneInfo

import pytest
from tallyhouse.schema import LINE_COLUMNS
from tallyhouse.sources.queries import ensure_raw_table
from tallyhouse.sources.raw_table import RawTable
from tallyhouse.sources.tables import read_input
from tallyhouse.sources.warehouse import Table
from tests.support import to_multiset

BATCH_DATE = date(2024, 3, 2)


def read_raw_order_ids(warehouse):
    return sorted(line.order_id for line in RawTable(warehouse).read().collect())


def test_updated_at_defaults_to_insert_time(spark, awkward_dir):
    def now() -> datetime:
        return datetime.now(
            ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))
        ).replace(tzinfo=None)

    start = now()
    stored_rows = ensure_raw_table(spark, awkward_dir).collect()
    rows_without_defaults = [
        (*row[:-1], None if start <= row.updated_at <= now() else row.updated_at)
        for row in stored_rows
    ]
    assert to_multiset(rows_without_defaults) == to_multiset(
        read_input(spark, awkward_dir, "raw_orders").select(*LINE_COLUMNS)
    )
