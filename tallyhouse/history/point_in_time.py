"""Point-in-time queries over the customer history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tallyhouse.functions.money import amount, sum_money
from tallyhouse.functions.nulls import null_to_zero
from tallyhouse.functions.times import ceil_to_day, month_of
from tallyhouse.models.customers import ATTRIBUTES
from tallyhouse.operators.coverage import compute_distinct_count_deltas
from tallyhouse.operators.dedup import get_max_row_per_key
from tallyhouse.operators.periods import build_as_of_window, with_version_as_of


def sales_by_country_at_order_time(
    sales_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Aggregate monthly line counts and revenue by the customer's country as of order time.

    A sale is ``matched`` if the latest customer version starting at or before the order had not
    expired. Each sale is counted exactly once, even if validity periods overlap.
    """
    versions_df = get_max_row_per_key(
        history_df.select("customer_id", "valid_from", "valid_to", "country"),
        ["customer_id", "valid_from"],
        [col("valid_to").isNull(), "valid_to", "country"],
    )
    purchases_df = sales_df.groupBy("customer_id", "order_ts", "currency").agg(
        count("*").alias("lines"), sum_money(amount()).alias("revenue")
    )
    window = build_as_of_window(sales_df, history_df, ["customer_id"], "order_ts")
    valid_to = col("version.valid_to")
    is_matched = col("version").isNotNull() & (
        valid_to.isNull() | (valid_to > col("order_ts"))
    )
    return (
        with_version_as_of(purchases_df, versions_df, window)
        .groupBy(
            month_of("order_ts").alias("sales_month"),
            is_matched.alias("matched"),
            when(is_matched, col("version.country")).alias("customer_country"),
            "currency",
        )
        .agg(
            F.sum("lines").alias("lines"),
            null_to_zero(sum_money("revenue")).alias("revenue"),
        )
    )


def customers_on_run_dates(history_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Count distinct customers by country and status as of 00:00:00 on each ``run_date``.

    Uses a running sum of daily count deltas to avoid a range join between versions and runs.
    """
    min_run_date, max_run_date = (
        lit(day).cast("date")
        for day in runs_df.agg(F.min("run_date"), F.max("run_date")).first()
    )
    intervals_df = history_df.dropna(subset=["customer_id", "valid_from"]).select(
        "customer_id",
        *ATTRIBUTES,
        greatest(ceil_to_day("valid_from"), min_run_date).alias("start"),
        least(ceil_to_day("valid_to"), date_add(max_run_date, 1)).alias("end"),
    )
    window = Window.partitionBy(*ATTRIBUTES).orderBy("day")
    return (
        compute_distinct_count_deltas(intervals_df, ATTRIBUTES, "customer_id")
        .withColumns(
            {
                "customers": F.sum("change").over(window),
                "until": lead("day").over(window),
            }
        )
        .where(col("customers") > 0)
        .withColumn("run_date", explode(sequence("day", date_sub("until", 1))))
        .join(runs_df.select("run_date"), "run_date", "left_semi")
        .select("run_date", *ATTRIBUTES, "customers")
    )
