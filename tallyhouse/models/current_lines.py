"""A table with one row per order line, maintained by upserting each load."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count_if, when

from tallyhouse.functions.nulls import any_null
from tallyhouse.functions.times import is_in_days, week_of
from tallyhouse.models.lines import get_latest_versions
from tallyhouse.operators.dedup import Portions
from tallyhouse.operators.joins import Lookup
from tallyhouse.operators.skew import HotKeys
from tallyhouse.schema import LINE_KEY, VERSION_KEY
from tallyhouse.sources.warehouse import Table

logger = logging.getLogger(__name__)

# The table and a deduplicated batch both have one row per line key, so neither is skewed.
_NO_HOT_KEYS = HotKeys(LINE_KEY)


@dataclass(frozen=True)
class MergeReport:
    """Row counts for a merged batch, by outcome."""

    inserted: int
    replaced: int
    ignored: int
    set_aside: int


def merge_lines(table: Table, batch: DataFrame) -> MergeReport:
    """Upsert a batch: insert new lines and replace existing lines that have an earlier ``updated_at``.

    Rows with a null in the line key or ``updated_at`` are skipped and counted as ``set_aside``. The table is
    partitioned by ``order_week``, which is fixed for each line, and only changed partitions are rewritten.
    Small batches are broadcast to avoid shuffling the existing rows. The merge is idempotent, and rerunning
    it completes an interrupted merge.
    """
    is_valid = ~any_null(VERSION_KEY)
    week = col("order_week")
    rows_per_week = dict(
        batch.groupBy(when(is_valid, week_of("order_ts"))).count().collect()
    )
    invalid_count = rows_per_week.pop(None, 0)

    valid_lines = batch.where(is_valid)
    valid_count = sum(rows_per_week.values())
    latest = get_latest_versions(
        valid_lines, Portions.fit(valid_lines, LINE_KEY, valid_count)
    )
    incoming = Lookup.of(latest.withColumn("order_week", week_of("order_ts")), LINE_KEY)
    table.create_partitioned(incoming.rows.schema, "order_week")
    matched = _match_existing_lines(
        incoming, table.read().where(is_in_days(week, rows_per_week))
    )

    changes = _count_changes_per_week(incoming, matched)
    if changes:
        affected_partitions = table.read().where(
            is_in_days(week, [change.order_week for change in changes])
        )
        upserts = matched.where(~col("is_later")).join_to(
            incoming.rows, "left_anti", _NO_HOT_KEYS
        )
        retained = matched.where(col("is_later")).join_to(
            affected_partitions, "left_anti", _NO_HOT_KEYS
        )
        table.replace_partitions(
            upserts, "order_week", retained=retained, retained_from=affected_partitions
        )

    upsert_count = sum(change.won for change in changes)
    update_count = sum(change.replaced for change in changes)
    report = MergeReport(
        upsert_count - update_count,
        update_count,
        valid_count - upsert_count,
        invalid_count,
    )
    logger.info("Merged into %s: %s", table.name, report)
    return report


def _match_existing_lines(incoming: Lookup, existing: DataFrame) -> Lookup:
    """Return the key and week of incoming lines that already exist, flagging newer versions with ``is_later``."""
    keys = (*LINE_KEY, "order_week")
    joined = incoming.select(col("updated_at").alias("incoming_at")).join_to(
        existing, "inner", _NO_HOT_KEYS
    )
    matched = joined.select(
        *keys, (col("incoming_at") > col("updated_at")).alias("is_later")
    )
    if existing.isEmpty():
        return Lookup(matched.limit(0), keys, size_in_bytes=0)
    # Key and cluster by week so that writing a single week skips the other weeks' files.
    return Lookup.of(matched.hint("rebalance", "order_week"), keys)


def _count_changes_per_week(incoming: Lookup, matched: Lookup) -> list[Row]:
    """Count each changed week's upserts (``won``) and how many of them are updates (``replaced``).

    An incoming line is upserted unless it matches an existing line and is not newer.
    """
    is_later = col("is_later")
    combined = incoming.rows.select("order_week").unionByName(
        matched.rows, allowMissingColumns=True
    )
    total = count_if(is_later.isNull())
    stale = count_if(~is_later)
    counts = combined.groupBy("order_week").agg(
        (total - stale).alias("won"), count_if(is_later).alias("replaced")
    )
    return counts.where(col("won") > 0).collect()
