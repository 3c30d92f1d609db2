"""Customer value and cohort retention reports."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, lit

from tallyhouse.functions.money import amount, sum_money
from tallyhouse.functions.nulls import null_to_zero
from tallyhouse.functions.times import week_of
from tallyhouse.operators.ranking import with_descending_rank
from tallyhouse.scratch import materialize


def compute_customer_value(sales: DataFrame, as_of_date: date) -> DataFrame:
    """Compute recency, order count, revenue and revenue rank per customer and currency."""
    customers = (
        sales.dropna(subset=["customer_id", "currency"])
        .groupBy("customer_id", "currency")
        .agg(
            F.min("sales_date").alias("first_sales_date"),
            datediff(lit(as_of_date), F.max("sales_date")).alias("recency_days"),
            count_distinct("order_id").alias("orders"),
            null_to_zero(sum_money(amount())).alias("revenue"),
        )
    )
    return with_descending_rank(
        materialize(customers), ["currency"], "revenue", "revenue_rank"
    )


def compute_weekly_retention(sales: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by week of first purchase.

    Each partition of both windows holds at most one row per calendar week.
    """
    activity = sales.dropna(subset="customer_id").select(
        "customer_id", week_of("sales_date").alias("week")
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    # The whole cohort is active in its first week, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return (
        activity.distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )
