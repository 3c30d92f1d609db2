"""Predefined model builds over a directory of input tables, each in its own sandbox warehouse."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.functions.lines import is_completed
from tallyhouse.models import relations
from tallyhouse.models.currency import aggregate_daily_sales_usd
from tallyhouse.models.current_lines import merge_lines
from tallyhouse.models.daily_sales import (
    LOOKBACK_DAYS,
    aggregate_daily_sales,
    get_latest_days,
    refresh_daily_sales,
    refresh_affected_days,
)
from tallyhouse.models.lines import (
    get_dated_sales,
    enrich_lines,
    get_latest_versions,
    publish_staging_view,
)
from tallyhouse.operators.dedup import deduplicate_with_counts
from tallyhouse.quality.profile import describe_columns
from tallyhouse.schema import LINE_COLUMNS
from tallyhouse.sources.raw_table import RawTable
from tallyhouse.sources.tables import (
    filter_loaded_after,
    filter_loaded_through,
    read_input,
    split_loads,
)
from tallyhouse.sources.warehouse import Warehouse


def stage_orders_view(
    spark: SparkSession, data_dir: str, published_after: date = date(2024, 3, 1)
) -> DataFrame:
    """Publish the staging view partway through loading, and read all loads through it."""
    lines = read_input(spark, data_dir, "raw_orders")
    warehouse = Warehouse.sandbox(spark)
    raw = RawTable(warehouse)
    view = warehouse.table(relations.STAGED_LINES)
    raw.append(filter_loaded_through(lines, published_after))
    publish_staging_view(view, raw.table)
    raw.append(filter_loaded_after(lines, published_after))
    return view.read()


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table of completed lines with their amount."""
    table = Warehouse.sandbox(spark).table(relations.ENRICHED_LINES)
    table.replace(enrich_lines(read_input(spark, data_dir, "raw_orders")))
    return table.read()


def publish_described_table(
    spark: SparkSession, data_dir: str, first_publish_date: date = date(2024, 3, 1)
) -> DataFrame:
    """Publish the enriched lines, overwrite them with all loads, and return the table's documentation."""
    lines = read_input(spark, data_dir, "raw_orders")
    table = Warehouse.sandbox(spark).table(relations.ENRICHED_LINES)
    table.replace(enrich_lines(filter_loaded_through(lines, first_publish_date)))
    table.replace(enrich_lines(lines))
    return describe_columns(table)


def dedup_exact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicate lines, adding each line's occurrence count and first load date."""
    lines = read_input(spark, data_dir, "raw_orders")
    return deduplicate_with_counts(
        lines, LINE_COLUMNS, first_load_date=F.min("load_date")
    )


def latest_line_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each raw line, with its version count."""
    return get_latest_versions(
        read_input(spark, data_dir, "raw_orders"), versions=count("*")
    )


def upsert_order_lines(
    spark: SparkSession,
    data_dir: str,
    prior_merge_dates: Sequence[date] = (date(2024, 3, 1), date(2024, 3, 25)),
) -> DataFrame:
    """Upsert the loads in successive batches and return the current lines table."""
    lines = read_input(spark, data_dir, "raw_orders")
    table = Warehouse.sandbox(spark).table(relations.CURRENT_LINES)
    for batch in split_loads(lines, prior_merge_dates):
        merge_lines(table, batch)
    return table.read().select(*lines.columns)


def daily_sales_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily sales fact table from all completed lines."""
    fact = Warehouse.sandbox(spark).table(relations.DAILY_SALES)
    refresh_daily_sales(fact, _read_completed_lines(spark, data_dir), full_refresh=True)
    return fact.read()


def daily_sales_incremental(
    spark: SparkSession,
    data_dir: str,
    prior_run_dates: Sequence[date] = (date(2024, 3, 18), date(2024, 3, 25)),
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Refresh the fact table as of each of ``prior_run_dates``, then once more with all loads."""
    completed_lines = _read_completed_lines(spark, data_dir)
    fact = Warehouse.sandbox(spark).table(relations.DAILY_SALES)
    for run_date in prior_run_dates:
        refresh_daily_sales(
            fact, filter_loaded_through(completed_lines, run_date), lookback_days
        )
    refresh_daily_sales(fact, completed_lines, lookback_days)
    return fact.read()


def daily_sales_merge_stored(
    spark: SparkSession, data_dir: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Incrementally refresh a copy of ``inherited_fact`` from the completed lines."""
    fact = Warehouse.sandbox(spark).table(relations.DAILY_SALES)
    fact.replace(read_input(spark, data_dir, "inherited_fact"))
    refresh_daily_sales(fact, _read_completed_lines(spark, data_dir), lookback_days)
    return fact.read()


def daily_sales_touched_days(
    spark: SparkSession, data_dir: str, build_date: date = date(2024, 3, 25)
) -> DataFrame:
    """Build the fact table as of ``build_date``, then recompute only the days affected by later loads."""
    sales = get_dated_sales(read_input(spark, data_dir, "raw_orders"))
    fact = Warehouse.sandbox(spark).table(relations.DAILY_SALES)
    refresh_daily_sales(fact, filter_loaded_through(sales, build_date))
    refresh_affected_days(fact, sales, arrivals=filter_loaded_after(sales, build_date))
    return fact.read()


def daily_sales_in_one_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily sales fact table in US dollars."""
    sales = get_dated_sales(read_input(spark, data_dir, "raw_orders"))
    fact = Warehouse.sandbox(spark).table(relations.CONVERTED_DAILY_SALES)
    fact.replace(
        aggregate_daily_sales_usd(sales, read_input(spark, data_dir, "exchange_rates"))
    )
    return fact.read()


def latest_sales_days(spark: SparkSession, data_dir: str, days: int = 10) -> DataFrame:
    """Return orders, units and revenue for the most recent days."""
    return get_latest_days(
        aggregate_daily_sales(_read_completed_lines(spark, data_dir)), days
    )


def _read_completed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_orders").where(is_completed())
