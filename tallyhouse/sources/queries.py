"""Predefined queries that run the sources and sinks against a directory of input tables."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.models.lines import stage_lines
from tallyhouse.operators.sampling import sample_exactly, with_duplicates
from tallyhouse.schema import LINE_COLUMNS, LOADED_LINE_SCHEMA
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.date_layout import DateLayout
from tallyhouse.sources.exports import EXPORTED_LINES, LOOKBACK, export_changes
from tallyhouse.sources.raw_table import RawTable
from tallyhouse.sources.synthetic import generate_synthetic_lines
from tallyhouse.sources.tables import read_input, split_loads
from tallyhouse.sources.warehouse import Warehouse


def synthetic_order_lines(
    spark: SparkSession,
    data_dir: str,
    end: datetime = datetime(2024, 4, 1),
    days: int = 60,
    seed: int = 42,
) -> DataFrame:
    """Generate synthetic order lines with the same row count as the raw table."""
    row_count = read_input(spark, data_dir, "raw_orders").count()
    return generate_synthetic_lines(spark, end, row_count, days, seed)


def sample_lines_exact(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """Return a deterministic sample of exactly ``fraction`` of the raw order lines."""
    return sample_exactly(read_input(spark, data_dir, "raw_orders"), fraction, seed)


def inject_duplicates(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """Return the raw order lines plus flagged duplicates of a sample, for testing deduplication."""
    return with_duplicates(read_input(spark, data_dir, "raw_orders"), fraction, seed)


def ensure_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a new raw table, using the column default where ``updated_at`` is null."""
    lines_df = read_input(spark, data_dir, "raw_orders")
    has_updated_at = col("updated_at").isNotNull()
    warehouse = Warehouse.sandbox(spark)
    raw_table = RawTable(warehouse)
    for batch_df in (
        lines_df.where(has_updated_at),
        lines_df.where(~has_updated_at).drop("updated_at"),
    ):
        warehouse.create_layers()
        raw_table.create()
        raw_table.append(batch_df)
    return raw_table.read().select(*LINE_COLUMNS)


def date_layout_range_read(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 2, 26, 12),
    end: datetime = datetime(2024, 3, 11, 12),
) -> DataFrame:
    """Write the lines partitioned by the week of ``updated_at`` and read back the given time range."""
    layout = DateLayout(
        new_scratch_path(spark, "lines-by-update"), LOADED_LINE_SCHEMA, "updated_at"
    )
    layout.append(read_input(spark, data_dir, "raw_orders"))
    return layout.read_range(spark, start, end)


def export_changed_lines(
    spark: SparkSession,
    data_dir: str,
    cutoff_dates: Sequence[date] = (date(2024, 3, 18), date(2024, 3, 25)),
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Append the lines in successive loads, export the changes after each and return all exports."""
    warehouse = Warehouse.sandbox(spark)
    for batch_df in split_loads(
        read_input(spark, data_dir, "raw_orders"), cutoff_dates
    ):
        RawTable(warehouse).append(batch_df)
        export_changes(warehouse, lookback)
    return (
        warehouse.table(EXPORTED_LINES)
        .read()
        .select(col("export_run").cast("int"), *LINE_COLUMNS)
    )
