"""Base class and state tables shared by the streaming jobs.

Order lines can arrive arbitrarily late and must not be dropped, so watermarks cannot be used to
expire state. The jobs store state in warehouse tables instead, and each micro-batch reads only the
dates it affects. Spark can replay the last batch after a restart, so every job is idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import is_in_days
from tallyhouse.scratch import materialize
from tallyhouse.sources.warehouse import Table, Warehouse

LEDGER_SLOTS = 16


class StreamJob(ABC):
    """A streaming job that updates warehouse tables and checkpoints under the warehouse root."""

    name: ClassVar[str]

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Select the rows and columns of the input stream that :meth:`apply` needs."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Must be idempotent if the last batch is replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's stored output as of the last processed batch."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start from the checkpoint, with a trigger interval such as ``"5 minutes"`` or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.option(
                "checkpointLocation", self.warehouse.folder("checkpoints", self.name)
            )
            .foreachBatch(self.apply)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data available since the last checkpoint, then stop."""
        self.start(stream).awaitTermination()


@dataclass(frozen=True)
class BatchLedger:
    """A batch-scoped view of a state table to which each batch adds rows with a ``sales_date``.

    Each date has up to ``LEDGER_SLOTS`` partitions. Batches write to them round-robin, merging their rows with
    the existing ones. Regardless of the number of batches, a lookup therefore scans a bounded number of
    partitions per date, and a batch rewrites only a small fraction of the data for the dates it affects.
    """

    table: Table
    batch_id: int

    def earlier_on_days_of(self, rows: DataFrame, date_col: Column) -> DataFrame:
        """Return records from previous batches for the dates in ``rows``, with the same columns as ``rows``."""
        return (
            self._earlier(rows, date_col).select(*rows.columns)
            if self.table.exists()
            else rows.limit(0)
        )

    def record(self, rows: DataFrame) -> DataFrame:
        """Write and return this batch's rows, overwriting any from a previous attempt."""
        batch_rows = materialize(rows)
        slot = self.batch_id % LEDGER_SLOTS
        merged = batch_rows.withColumns(
            {"batch_id": lit(self.batch_id).cast("bigint"), "slot": lit(slot)}
        )
        if self.batch_id >= LEDGER_SLOTS and self.table.exists():
            merged = merged.unionByName(
                self._earlier(batch_rows, col("sales_date")).where(col("slot") == slot)
            )
        self.table.replace_partitions(merged, "slot", "sales_date")
        return batch_rows

    def _earlier(self, rows: DataFrame, date_col: Column) -> DataFrame:
        dates = [value for (value,) in rows.select(date_col).distinct().collect()]
        return self.table.read().where(
            is_in_days(col("sales_date"), dates) & (col("batch_id") < self.batch_id)
        )


@dataclass(frozen=True)
class RunningTotals:
    """A table of running totals by key, committed together with the ID of the last applied batch.

    Jobs update it as the final step of a batch, so it also serves as the batch's commit marker.
    """

    table: Table
    keys: Sequence[str]

    def includes(self, batch_id: int) -> bool:
        """Return whether this batch has already been applied."""
        last_batch_id = (
            self.table.read().agg(F.max("batch_id")).first()[0]
            if self.table.exists()
            else None
        )
        if last_batch_id is not None and last_batch_id > batch_id:
            raise RuntimeError(
                f"{self.table.name} is ahead of the stream, whose checkpoint was lost."
            )
        return last_batch_id == batch_id

    def add(self, increments: DataFrame, batch_id: int, **derived: Column) -> None:
        """Add a batch's increments to the stored totals and recompute the ``derived`` columns."""
        sum_exprs = [
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in increments.schema
            if field.name not in self.keys
        ]
        rows = increments.withColumn("batch_id", lit(batch_id).cast("bigint"))
        if self.table.exists():
            rows = self.table.read().drop(*derived).unionByName(rows)
        totals = rows.groupBy(*self.keys).agg(
            *sum_exprs, F.max("batch_id").alias("batch_id")
        )
        self.table.replace(totals.withColumns(derived))
