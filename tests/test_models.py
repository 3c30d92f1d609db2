"""Tests for late-arriving data in the daily fact table, customer snapshot and current lines table."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.models import relations
from tallyhouse.models.currency import aggregate_daily_sales_usd
from tallyhouse.models.current_lines import MergeReport, merge_lines
from tallyhouse.models.daily_sales import refresh_daily_sales
from tallyhouse.models.lines import get_dated_sales, enrich_lines, stage_lines
from tallyhouse.sources.tables import SCHEMAS
from tests.support import to_multiset, make_df, make_lines, march, override_spark_conf


@pytest.fixture
def fact(spark, warehouse):
    """Create a daily fact table with one sale per day from March 7 to 10."""
    table = warehouse.table(relations.DAILY_SALES)
    rows = [(date(2024, 3, day), 1, 1, Decimal(10)) for day in range(7, 11)]
    table.replace(make_df(spark, SCHEMAS["inherited_fact"], rows))
    return table


@pytest.fixture
def completed(spark):
    """Return the next run's order lines, with late arrivals for March 7 and 8 and no rows for March 9."""
    sales = [
        (1, 7, 8, 1),
        (2, 7, 23, 5),
        (3, 8, 8, 1),
        (4, 8, 0, 2),
        (6, 10, 8, 1),
        (6, 10, 9, 1),
        (7, 11, 8, 4),
    ]
    rows = (
        {"order_id": order_id, "order_ts": march(day, hour), "quantity": units}
        for order_id, day, hour, units in sales
    )
    return make_lines(spark, *rows)


def collect_measures_by_day(table):
    return {
        sales_date.day: tuple(measures)
        for sales_date, *measures in table.read().collect()
    }


def test_incremental_refresh_recomputes_only_lookback_window(fact, completed):
    expected = {
        7: (1, 1, 10),
        8: (2, 3, 30),
        9: (1, 1, 10),
        10: (1, 2, 20),
        11: (1, 4, 40),
    }
    for _ in range(2):
        refresh_daily_sales(fact, completed)
        assert collect_measures_by_day(fact) == expected and fact.read().count() == 5


def test_longer_lookback_includes_older_late_arrivals(fact, completed):
    refresh_daily_sales(fact, completed, lookback_days=3)
    assert collect_measures_by_day(fact)[7] == (2, 6, 60)


def test_full_refresh_backfills_late_data_and_drops_empty_days(fact, completed):
    refresh_daily_sales(fact, completed, full_refresh=True)
    assert collect_measures_by_day(fact) == {
        7: (2, 6, 60),
        8: (2, 3, 30),
        10: (1, 2, 20),
        11: (1, 4, 40),
    }


def test_fact_schema_evolves_when_measures_change(fact, completed):
    fact.replace(
        fact.read().selectExpr(
            "sales_date", "int(orders)", "units_sold", "gross_revenue"
        )
    )
    refresh_daily_sales(fact, completed, measures=("orders", "lines"))
    assert fact.read().dtypes == [
        ("sales_date", "date"),
        ("orders", "bigint"),
        ("lines", "bigint"),
    ]
    assert collect_measures_by_day(fact) == {
        7: (1, None),
        8: (2, 2),
        9: (1, None),
        10: (1, 2),
        11: (1, 1),
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_line_amount_overflow_raises(spark, ansi):
    overflow_df = make_lines(
        spark, {"quantity": 1000, "unit_price": Decimal("9999999999.99")}
    )
    with override_spark_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match="line_amount does not fit"):
            enrich_lines(overflow_df).collect()


def test_staging_truncates_strings_by_code_point(spark):
    staged_row = stage_lines(make_lines(spark, {"currency": " \U0001f4b6de"})).first()
    assert staged_row.currency == " \U0001f4b6d"


def test_merge_reports_every_row_and_does_not_rewrite_other_partitions(
    spark, warehouse
):
    table = warehouse.table(relations.CURRENT_LINES)
    merge_lines(
        table,
        make_lines(
            spark,
            {"order_id": 1},
            {"order_id": 2},
            {"order_id": 9, "order_ts": march(20)},
        ),
    )
    other_week_files = {
        file for file in table.read().inputFiles() if "2024-03-18" in file
    }
    batch_df = make_lines(
        spark,
        {"order_id": 1, "updated_at": march(2), "country": None},
        {"order_id": 2, "country": "ZZ"},
        {"order_id": 3},
        {"order_id": 3},
        {"order_id": None},
    )
    assert merge_lines(table, batch_df) == MergeReport(
        inserted=1, replaced=1, ignored=2, set_aside=1
    )
    assert merge_lines(table, batch_df) == MergeReport(
        inserted=0, replaced=0, ignored=4, set_aside=1
    )
    assert to_multiset(table.read().select("order_id", "country")) == to_multiset(
        [(1, None), (2, "US"), (3, "US"), (9, "US")]
    )
    assert other_week_files and other_week_files <= set(table.read().inputFiles())


def test_noop_merge_skips_write(spark, warehouse):
    table = warehouse.table(relations.CURRENT_LINES)
    batch_df = make_lines(spark, {}, {"order_ts": march(20)})
    merge_lines(table, batch_df)
    merge_lines(table, batch_df)
    assert table.unused_folders() == []


def test_usd_conversion_uses_corrected_as_of_rate_and_rounds_per_line(spark):
    rates = [
        ("EUR", march(1, 10), Decimal("9"), march(1)),
        ("EUR", march(1, 10), Decimal("1.0005"), march(30)),
        ("EUR", march(4, 11), Decimal("2"), None),
        ("EUR", march(4, 9), Decimal("0"), march(4)),
        ("USD", march(1), Decimal("3"), march(1)),
    ]
    orders = [
        ("EUR", 1, 9),
        *[("EUR", 1, 10)] * 2,
        ("EUR", 4, 10),
        ("EUR", 4, 11),
        ("USD", 4, 0),
        (None, 5, 0),
    ]
    sales_df = make_lines(
        spark,
        *(
            {"currency": currency, "order_ts": march(day, hour)}
            for currency, day, hour in orders
        )
    )
    converted_df = aggregate_daily_sales_usd(
        get_dated_sales(sales_df), make_df(spark, SCHEMAS["exchange_rates"], rates)
    )
    assert {
        row.sales_date.day: (row.revenue_usd, row.unrated_lines)
        for row in converted_df.collect()
    } == {
        1: (Decimal("20.02"), 1),
        4: (Decimal("40.01"), 0),
        5: (None, 1),
    }
