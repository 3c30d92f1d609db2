"""Roll back a batch that was loaded into the warehouse by mistake."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import bool_or, col, count, lit

from tallyhouse.functions.lines import is_completed
from tallyhouse.functions.times import is_in_days
from tallyhouse.models.daily_sales import replace_days
from tallyhouse.models.relations import DAILY_SALES
from tallyhouse.sources.raw_table import RawTable
from tallyhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batch:
    """The rows from one source on one load date. If they were loaded in several runs, ``load_id`` selects one."""

    load_date: date
    source: str | None
    load_id: str | None = None

    def contains_row(self) -> Column:
        """Return a predicate that matches this batch's rows in the raw table. Never evaluates to null."""
        condition = col("load_date").eqNullSafe(lit(self.load_date)) & col(
            "source"
        ).eqNullSafe(self.source)
        return (
            condition
            if self.load_id is None
            else condition & col("load_id").eqNullSafe(self.load_id)
        )


@dataclass(frozen=True)
class RollbackResult:
    """The number of deleted rows and the affected sales dates, which may include None."""

    rows: int
    days: frozenset[date | None]


def roll_back_batch(warehouse: Warehouse, batch: Batch) -> RollbackResult:
    """Delete a batch from the raw table and recompute the affected sales dates in the fact table.

    Identical rows from other batches are kept, and only partitions containing the batch are rewritten. The fact
    table is updated first, so an interrupted rollback can be completed by rerunning it. The next build removes
    the lines from the other models, except for customer versions already recorded. The load log still marks the
    batch as loaded, which prevents the same files from being ingested again.
    """
    raw = RawTable(warehouse)
    fact = warehouse.table(DAILY_SALES)
    raw.create()
    # Collect one row per partition and order date.
    grouped = raw.read().where(batch.contains_row()).groupBy("part", "order_date")
    stats = grouped.agg(
        count("*").alias("rows"), bool_or(is_completed()).alias("sold")
    ).collect()
    result = RollbackResult(
        sum(row.rows for row in stats),
        frozenset(row.order_date for row in stats if row.sold),
    )

    remaining_df = raw.read().where(~batch.contains_row())
    if result.days and fact.exists():
        sales_df = remaining_df.where(
            is_completed() & is_in_days(col("order_date"), result.days)
        )
        replace_days(fact, result.days, sales_df)
    for partition in sorted({row.part for row in stats}):
        raw.table.put_partition(
            remaining_df.where(col("part") == partition).drop("part"), part=partition
        )
    logger.info(
        "Withdrew %d rows of %s, with sales on %d days",
        result.rows,
        batch,
        len(result.days),
    )
    return result
