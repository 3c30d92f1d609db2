"""Reports on order line history: net sales, order states, status transitions and the pending backlog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    struct,
    when,
)

from tallyhouse.functions.lines import is_completed
from tallyhouse.functions.money import amount, sum_money
from tallyhouse.functions.nulls import null_to_zero
from tallyhouse.functions.times import day_of, seconds_between
from tallyhouse.models.lines import get_latest_versions
from tallyhouse.operators.windows import SlicedWindow, frame_preceding_rows
from tallyhouse.schema import (
    LINE_COLUMNS,
    LINE_KEY,
    STATUSES,
    VERSION_KEY,
    VERSION_ORDER,
)

_SECONDS_PER_HOUR = 3600


def compute_net_daily_sales(lines: DataFrame) -> DataFrame:
    """Compute daily sales from the latest line versions, and the overstatement from summing all loaded rows.

    The latest version is selected before filtering on status, so a cancellation removes a sale.
    """
    is_sale = is_completed()
    latest_versions = get_latest_versions(
        lines.dropna(subset="order_ts").select(*LINE_COLUMNS),
        ever_sold=bool_or(is_sale),
        loaded_revenue=F.sum(when(is_sale, amount())),
    )
    return (
        latest_versions.where("ever_sold")
        .groupBy(day_of("order_ts").alias("sales_date"))
        .agg(
            count_distinct(when(is_sale, col("order_id"))).alias("net_orders"),
            null_to_zero(F.sum(when(is_sale, col("quantity")))).alias("net_units"),
            null_to_zero(sum_money(when(is_sale, amount()))).alias("net_revenue"),
            null_to_zero(sum_money("loaded_revenue")).alias("loaded_revenue"),
        )
        .withColumn("overstated", col("loaded_revenue") - col("net_revenue"))
    )


def compute_order_states(lines: DataFrame) -> DataFrame:
    """Aggregate the latest line versions into each order's status, currency and completed amount.

    The status is ``mixed`` unless all lines have the same valid status. The amount is null unless
    all lines have the same non-null currency.
    """
    status = _single_value_or_null("status")
    currency = _single_value_or_null("currency")
    completed_amount = null_to_zero(sum_money(when(is_completed(), amount())))
    latest_versions = get_latest_versions(
        lines.dropna(subset="order_id").select(*LINE_COLUMNS)
    )
    return latest_versions.groupBy("order_id").agg(
        count("*").alias("lines"),
        F.min("order_ts").alias("first_order_ts"),
        when(status.isin(*STATUSES), status).otherwise("mixed").alias("order_status"),
        currency.alias("currency"),
        when(currency.isNotNull(), completed_amount).alias("completed_amount"),
    )


def compute_status_transitions(lines: DataFrame) -> DataFrame:
    """Compute the count and mean duration of status transitions between consecutive line versions.

    Rows of a line with the same ``updated_at`` are deduplicated, keeping the alphabetically last status.
    """
    valid_lines = lines.where(col("status").isin(*STATUSES)).dropna(
        subset=list(VERSION_KEY)
    )
    versions = valid_lines.groupBy(*VERSION_KEY).agg(F.max("status").alias("status"))
    transitions = SlicedWindow.fit(valid_lines, LINE_KEY, "updated_at").preceding(
        versions, previous=(F.max, struct("updated_at", "status"))
    )
    total_seconds = F.sum(
        seconds_between(col("previous.updated_at"), col("updated_at"))
    )
    return (
        transitions.where(col("previous").isNotNull())
        .groupBy(
            col("previous.status").alias("from_status"),
            col("status").alias("to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            (total_seconds.cast("double") / count("*") / _SECONDS_PER_HOUR).alias(
                "mean_hours"
            ),
        )
    )


def count_column_corrections(lines: DataFrame) -> DataFrame:
    """Count, per column, the lines whose value differs between their first and latest versions.

    ``repriced_lines`` counts the subset whose amount also changed.
    """
    version = struct(*VERSION_ORDER, amount().alias("amount"))
    first_and_latest = (
        lines.dropna(subset=list(VERSION_KEY))
        .groupBy(*LINE_KEY)
        .agg(F.min(version).alias("first"), F.max(version).alias("current"))
    )

    def has_changed(name: str) -> Column:
        return ~col("first")[name].eqNullSafe(col("current")[name])

    changed_columns = array(
        *(
            when(has_changed(name), name)
            for name in LINE_COLUMNS
            if name not in VERSION_KEY
        )
    )
    return (
        first_and_latest.select(
            explode(changed_columns).alias("column_name"),
            has_changed("amount").alias("repriced"),
        )
        .dropna()
        .groupBy("column_name")
        .agg(
            count("*").alias("changed_lines"),
            count_if("repriced").alias("repriced_lines"),
        )
    )


def compute_pending_backlog(lines: DataFrame) -> DataFrame:
    """Compute the pending lines and units as of each load date.

    Uses a running sum instead of replaying every load: each line contributes a delta on the dates
    that loaded a newer version of it. Every window partition holds at most one row per load date.
    """
    latest_per_load = (
        lines.dropna(subset=list(VERSION_KEY))
        .groupBy(*LINE_KEY, "load_date")
        .agg(F.max(struct(*VERSION_ORDER)).alias("arrived"))
    )
    previous_version = F.max("arrived").over(
        frame_preceding_rows(Window.partitionBy(*LINE_KEY).orderBy("load_date"))
    )
    is_pending = col("arrived.status") == "pending"
    was_pending = col("known.status") == "pending"
    added_units = null_to_zero(F.sum(when(is_pending, col("arrived.quantity"))))
    removed_units = null_to_zero(F.sum(when(was_pending, col("known.quantity"))))
    deltas = (
        latest_per_load.withColumn("known", previous_version)
        .where(col("known").isNull() | (col("arrived") > col("known")))
        .groupBy("load_date")
        .agg(
            (count_if(is_pending) - count_if(was_pending)).alias("lines"),
            (added_units - removed_units).alias("units"),
        )
    )
    running_window = Window.orderBy("load_date")
    return (
        lines.select("load_date")
        .distinct()
        .join(deltas, "load_date", "left")
        .select(
            "load_date",
            null_to_zero(F.sum("lines").over(running_window)).alias("pending_lines"),
            null_to_zero(F.sum("units").over(running_window)).alias("pending_units"),
        )
    )


def _single_value_or_null(column: str) -> Column:
    """Return the value shared by all rows in the group, or null if values differ or any is null."""
    has_single_value = (F.min(column) == F.max(column)) & (count(column) == count("*"))
    return when(has_single_value, F.min(column))
