"""Incremental export of new order line versions to downstream systems."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.times import timestamp_ntz_literal
from tallyhouse.schema import LINE_COLUMNS
from tallyhouse.sources.raw_table import RawTable
from tallyhouse.sources.warehouse import Relation, Warehouse

EXPORTED_LINES = Relation(
    "marts",
    "exported_lines",
    "Each distinct line version, under the run that exported it",
)
EXPORT_WATERMARK = Relation(
    "intermediate",
    "export_mark",
    "The last finished export run and the latest time exported",
)

LOOKBACK = timedelta(days=2)


def export_changes(warehouse: Warehouse, lookback: timedelta = LOOKBACK) -> int:
    """Write the next export to its own partition and return its run number, starting at 1.

    Exports the distinct, not yet exported raw lines whose ``updated_at`` is at or after the watermark minus
    ``lookback``. Older data is not scanned, so lines arriving outside the lookback window are never exported,
    nor are lines with a null ``updated_at``. An interrupted run is retried under the same run number.
    """
    export_table = warehouse.table(EXPORTED_LINES)
    watermark_table = warehouse.table(EXPORT_WATERMARK)
    last_completed_run, watermark = (
        watermark_table.read().first() if watermark_table.exists() else (0, None)
    )

    def filter_to_lookback(df: DataFrame) -> DataFrame:
        is_in_window = col("updated_at").isNotNull()
        if watermark is not None:
            cutoff = watermark - lookback
            is_in_window = (col("updated_date") >= lit(cutoff.date())) & (
                col("updated_at") >= timestamp_ntz_literal(cutoff)
            )
        return df.where(is_in_window).select(*LINE_COLUMNS, "updated_date")

    changes_df = filter_to_lookback(RawTable(warehouse).read()).distinct()
    if last_completed_run:
        changes_df = changes_df.subtract(
            filter_to_lookback(
                export_table.read().where(col("export_run") <= last_completed_run)
            )
        )
    current_run = last_completed_run + 1
    export_table.put_partition(changes_df, export_run=current_run)

    timestamps_df = (
        export_table.read()
        .where(col("export_run") == current_run)
        .select(col("updated_at").alias("latest"))
    )
    if last_completed_run:
        timestamps_df = timestamps_df.union(watermark_table.read().select("latest"))
    watermark_table.replace(
        timestamps_df.agg(
            lit(current_run).alias("export_run"), F.max("latest").alias("latest")
        )
    )
    return current_run
