"""Audit, repair, compact and backfill the SCD Type 2 customer history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lead,
    lit,
    when,
)

from tallyhouse.functions.nulls import any_null
from tallyhouse.models.customers import ATTRIBUTES, customer_dimension
from tallyhouse.operators.dedup import get_max_row_per_key
from tallyhouse.operators.periods import (
    build_contiguous_periods,
    is_valid_period,
    merge_periods,
)
from tallyhouse.operators.windows import SlicedWindow, frame_preceding_rows
from tallyhouse.sources.warehouse import Relation

REPAIRED_HISTORY = Relation(
    "snapshots", "customers_repaired", "Customer versions in unbroken chains"
)
REJECTED_VERSIONS = Relation(
    "snapshots", "customers_unplaceable", "Versions without a customer or a start"
)


def audit_history(history_df: DataFrame) -> DataFrame:
    """Count each customer's versions, open versions, invalid periods, gaps and overlaps.

    A ``sound`` history has exactly one open version and no invalid periods, gaps or overlaps. Valid
    periods are ordered by start, then end, and each is compared only with the next.
    """
    is_open = col("valid_to").isNull()
    is_valid = is_valid_period()
    counts_by_start_df = history_df.groupBy("customer_id", "valid_from").agg(
        count("*").alias("versions"),
        count_if(is_open).alias("open"),
        count_if(is_valid).alias("proper"),
        when(~bool_or(is_open), F.max("valid_to")).alias("valid_to"),
    )
    valid_period_start = when(col("proper") > 0, col("valid_from"))
    window = SlicedWindow.fit(history_df, ["customer_id"], "valid_from")
    with_next_start_df = window.following(
        counts_by_start_df, next_start=(F.min, valid_period_start)
    )

    # N periods with the same start count as N - 1 overlaps; the longest is compared with the next start.
    same_start_overlaps = greatest(col("proper") - 1, lit(0))
    valid_to = col("valid_to")
    next_start = col("next_start")
    has_next = valid_period_start.isNotNull() & next_start.isNotNull()
    overlaps_next = has_next & (is_open | (valid_to > next_start))
    audit_df = with_next_start_df.groupBy("customer_id").agg(
        F.sum("versions").alias("versions"),
        F.sum("open").alias("open_versions"),
        (F.sum("versions") - F.sum("proper")).alias("bad_periods"),
        count_if(has_next & (valid_to < next_start)).alias("gaps"),
        (F.sum(same_start_overlaps) + count_if(overlaps_next)).alias("overlapping"),
    )
    has_no_issues = greatest("bad_periods", "gaps", "overlapping") == 0
    return audit_df.withColumn("sound", (col("open_versions") == 1) & has_no_issues)


def repair_history(history_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rebuild validity periods from ``valid_from`` alone and return the repaired and rejected rows.

    Rows with a null ``customer_id`` or ``valid_from`` are rejected. Each customer in the repaired
    history has exactly one open version and no gaps or overlaps.
    """
    has_null_key = any_null(["customer_id", "valid_from"])
    versions_df = history_df.where(~has_null_key).select(
        "customer_id", *ATTRIBUTES, "valid_from"
    )
    return customer_dimension(
        build_contiguous_periods(versions_df, ["customer_id"])
    ), history_df.where(has_null_key)


def compact_history(history_df: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping versions with equal attributes, counting them in ``merged_versions``."""
    valid_df = history_df.where(col("customer_id").isNotNull() & is_valid_period())
    keys = ["customer_id", *ATTRIBUTES]
    return merge_periods(valid_df, keys).select(
        *keys,
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        col("members").alias("merged_versions"),
    )


def backfill_history(order_lines_df: DataFrame) -> DataFrame:
    """Backfill the customer dimension in a single pass, as if a snapshot had run after every nightly load.

    A load opens a version, with its load date as ``opened_on``, if its latest order line for the customer
    is newer than any loaded before. Each customer's window partition has at most one row per load date.
    """
    updates_df = order_lines_df.dropna(subset=["customer_id", "updated_at"]).select(
        "customer_id",
        *ATTRIBUTES,
        col("updated_at").alias("valid_from"),
        col("load_date").alias("opened_on"),
    )
    window = Window.partitionBy("customer_id").orderBy("opened_on")
    high_watermark = col("known_until")
    return (
        get_max_row_per_key(updates_df, ["customer_id", "opened_on"], ["valid_from"])
        .withColumn(
            "known_until", F.max("valid_from").over(frame_preceding_rows(window))
        )
        .where(high_watermark.isNull() | (col("valid_from") > high_watermark))
        .withColumn("valid_to", lead("valid_from").over(window))
        .withColumn("is_current", col("valid_to").isNull())
        .select(
            "customer_id",
            *ATTRIBUTES,
            "valid_from",
            "valid_to",
            "is_current",
            "opened_on",
        )
    )
