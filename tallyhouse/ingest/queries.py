"""Predefined ingest queries over a directory of input tables. Each load uses its own sandbox warehouse."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.parsing import TIME_FORMATS, TimeFormat
from tallyhouse.ingest import replay, screening
from tallyhouse.ingest.contract import contract_violations
from tallyhouse.models.lines import stage_lines
from tallyhouse.schema import LINE_COLUMNS, LINE_KEY
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.raw_table import RawTable
from tallyhouse.sources.tables import read_input
from tallyhouse.sources.warehouse import Warehouse


def replay_quarantined_records(
    spark: SparkSession, data_dir: str, formats: Sequence[TimeFormat] = TIME_FORMATS
) -> DataFrame:
    """Quarantine the feed's invalid records and replay them with additional timestamp formats.

    Returns each record's outcome and, if it was loaded, the stored order line.
    """
    warehouse = Warehouse.sandbox(spark)
    replay.quarantine_invalid(warehouse, read_input(spark, data_dir, "order_feed"))
    outcomes = replay.replay_quarantine(warehouse, formats)
    is_loaded = col("outcome") == "loaded"
    loaded = outcomes.where(is_loaded).join(RawTable(warehouse).read(), list(LINE_KEY))
    not_loaded = outcomes.where(~is_loaded).select("record_id", "outcome")
    return loaded.select("record_id", "outcome", *LINE_COLUMNS).unionByName(
        not_loaded, allowMissingColumns=True
    )


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing and extra columns of each archived export."""
    return screening.detect_header_drift(read_input(spark, data_dir, "order_files"))


def duplicate_file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived exports that duplicate an earlier file and would double-count its sales."""
    return screening.find_duplicate_files(read_input(spark, data_dir, "order_files"))


def coerce_timestamp_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's timestamps from ISO 8601, day-first, month-first and epoch formats."""
    feed = read_input(spark, data_dir, "order_feed")
    return screening.coerce_times(feed, TIME_FORMATS).select(
        "record_id", "order_ts", "order_ts_form", "updated_at", "updated_at_form"
    )


def compare_feed_with_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed record as new, newer, already stored, stale or unreadable."""
    return screening.compare_with_stored(
        read_input(spark, data_dir, "order_feed"),
        read_input(spark, data_dir, "raw_orders"),
    )


def _file_id(path_column: str) -> Column:
    return substring_index(substring_index(path_column, "/", -1), ".", 1).cast("bigint")
