"""Streaming ingestion of source records and data quality monitoring of loaded data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, lit, struct, when

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.nulls import any_null
from tallyhouse.functions.times import day_of
from tallyhouse.ingest.cleaning import rejection_reason
from tallyhouse.ingest.contract import parse_records, to_stored_types
from tallyhouse.schema import LINE_COLUMNS, LINE_KEY, STATUSES
from tallyhouse.scratch import materialize_with_metrics
from tallyhouse.sources.csv_files import parse_lines
from tallyhouse.sources.raw_table import RawTable
from tallyhouse.sources.warehouse import Relation
from tallyhouse.streaming.jobs import BatchLedger, RunningTotals, StreamJob

STREAM_QUARANTINE = Relation(
    "raw",
    "stream_quarantine",
    "Invalid streamed records as delivered, with their file and the reason",
)
STREAMED_LINES = Relation(
    "intermediate",
    "streamed_lines",
    "Each distinct line that the ingest stream has appended",
)
STREAM_COUNTS = Relation(
    "raw",
    "stream_counts",
    "How many valid and invalid records the ingest stream has read",
)
LOAD_VERDICTS = Relation("marts", "load_verdicts", "Failed row checks per nightly load")


class IngestStream(StreamJob):
    """Deduplicates valid lines from incoming CSV files and appends each to the raw table exactly once.

    Columns may be in any order and extra columns are allowed. Invalid records are quarantined, including all
    records of a file with a missing column. A file with an unclosed quote gets one entry with null fields.
    """

    name = "ingest"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = RunningTotals(self.warehouse.table(STREAM_COUNTS), ["valid"])
        if counts.includes(batch_id):
            return
        is_valid = col("reason").isNull()
        records_df, metrics = materialize_with_metrics(
            self._assess(batch_df), invalid=count_if(~is_valid)
        )

        def quarantine_invalid_records() -> None:
            if metrics["invalid"]:
                invalid_df = records_df.where(~is_valid).select(
                    "delivered.*", "path", "reason"
                )
                self.warehouse.table(STREAM_QUARANTINE).put_partition(
                    invalid_df, batch_id=batch_id
                )

        run_concurrently(
            self.warehouse.spark,
            lambda: self._append_unseen(records_df.where(is_valid), batch_id),
            quarantine_invalid_records,
        )
        counts.add(
            records_df.groupBy(is_valid.alias("valid")).agg(
                count("*").alias("records")
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return RawTable(self.warehouse).read().select(*LINE_COLUMNS)

    def _assess(self, csv_lines_df: DataFrame) -> DataFrame:
        """Parse, validate and cast records. Rejected ones get a ``reason`` and keep raw values in ``delivered``."""
        csv_result = parse_lines(csv_lines_df, LINE_COLUMNS, path=col("file"))
        parsed_df = parse_records(
            csv_result.records.withColumn("delivered", struct(*LINE_COLUMNS))
        )
        records_df = to_stored_types(parsed_df.withColumn("reason", rejection_reason()))
        records_df = records_df.withColumn(
            "delivered", when(col("reason").isNotNull(), col("delivered"))
        )
        malformed_files_df = csv_result.files.where("unclosed").select(
            "path", lit("unclosed_quote").alias("reason")
        )
        return records_df.unionByName(malformed_files_df, allowMissingColumns=True)

    def _append_unseen(self, valid_df: DataFrame, batch_id: int) -> None:
        ledger = BatchLedger(self.warehouse.table(STREAMED_LINES), batch_id)
        lines_df = valid_df.select(
            *LINE_COLUMNS, day_of("order_ts").alias("sales_date")
        )
        existing_df = ledger.earlier_on_days_of(lines_df, col("sales_date"))
        new_df = ledger.record(
            lines_df.distinct().join(existing_df, lines_df.columns, "left_anti")
        )
        RawTable(self.warehouse).append(
            new_df.withColumn("source", lit("stream")), load_id=f"stream-{batch_id:012}"
        )


class LoadMonitorStream(StreamJob):
    """Tracks whether each nightly load passes checks for nulls, unknown statuses and negative measures."""

    name = "load_monitor"
    _FAULTS = ("null_rows", "bad_status_rows", "negative_rows")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "load_date",
            any_null([*LINE_KEY, "quantity"]).alias("null_rows"),
            (~col("status").isin(*STATUSES)).alias("bad_status_rows"),
            ((col("quantity") < 0) | (col("unit_price") < 0)).alias("negative_rows"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        totals = RunningTotals(self.warehouse.table(LOAD_VERDICTS), ["load_date"])
        if not totals.includes(batch_id):
            failure_counts = (count_if(name).alias(name) for name in self._FAULTS)
            increments_df = batch_df.groupBy("load_date").agg(
                count("*").alias("row_count"), *failure_counts
            )
            totals.add(increments_df, batch_id, passed=greatest(*self._FAULTS) == 0)

    def result(self) -> DataFrame:
        return self.warehouse.table(LOAD_VERDICTS).read().drop("batch_id")
