"""Approximate aggregations that shuffle small, mergeable sketches instead of individual IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    create_map,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
)

from tallyhouse.functions.money import MONEY, amount, sum_money
from tallyhouse.functions.times import month_of, week_of
from tallyhouse.operators.ranking import percentiles
from tallyhouse.sources.warehouse import Relation

DAILY_SKETCHES = Relation(
    "marts",
    "daily_sales_sketches",
    "Revenue and mergeable sketches of orders and customers per day",
)

# 2 ** 14 HyperLogLog buckets: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_BUCKET_BITS = 14
_PERCENTILES = {"p50": 50, "p90": 90, "p99": 99}
# A frequent-items sketch of this size estimates counts to within 0.1% of the total row count.
_TRACKED_ITEMS = 3_000
_TASKS_PER_MERGE = 1_000


def build_daily_sketches(sales: DataFrame) -> DataFrame:
    """Aggregate sales per day into exact revenue and bounded-size HLL sketches of orders and customers."""
    return sales.groupBy("sales_date").agg(
        hll_sketch_agg("order_id", _HLL_BUCKET_BITS).alias("orders"),
        hll_sketch_agg("customer_id", _HLL_BUCKET_BITS).alias("customers"),
        sum_money(amount()).alias("gross_revenue"),
    )


def estimate_daily_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers per day from the daily sketches."""
    return sketches.select(
        "sales_date",
        hll_sketch_estimate("orders").alias("approx_orders"),
        hll_sketch_estimate("customers").alias("approx_customers"),
        "gross_revenue",
    )


def estimate_period_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct orders and customers per week, per month and overall."""
    periods = create_map(
        *(lit("week"), week_of("sales_date")),
        *(lit("month"), month_of("sales_date")),
        *(lit("all"), lit(None).cast("date")),
    )
    return (
        sketches.select("*", explode(periods).alias("period_kind", "start"))
        .groupBy("period_kind", "start")
        .agg(
            coalesce("start", F.min("sales_date")).alias("period_start"),
            count("*").cast("int").alias("sales_days"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
        .drop("start")
    )


def compute_amount_quantiles(sales: DataFrame) -> DataFrame:
    """Compute the median, 90th and 99th percentiles of the line amount per month and currency.

    Spark's quantile sketch rounds amounts to doubles, so this uses a histogram instead. Amounts have low
    cardinality, so the histogram is also a small, mergeable summary, and it returns exact values at any magnitude.
    """
    amounts = sales.select(
        month_of("sales_date").alias("sales_month"),
        "currency",
        amount().alias("amount"),
    )
    quantiles = percentiles(
        amounts, ["sales_month", "currency"], "amount", **_PERCENTILES
    )
    money_casts = {name: col(name).cast(MONEY) for name in _PERCENTILES}
    return quantiles.withColumnRenamed("group_size", "lines").withColumns(money_casts)


def find_heavy_hitters(df: DataFrame, column: str, share: float = 0.01) -> DataFrame:
    """Find values that account for at least ``share`` of a column's non-null rows, with estimated counts.

    The threshold is lowered to 75% of ``share`` so that sketch error cannot cause false negatives.
    """
    if share < 0.004:
        raise ValueError(f"The sketch is too coarse for a share of {share}.")
    sketch_size = lit(_TRACKED_ITEMS)
    # Merge in two stages so that no single task receives every sketch from a very large scan.
    partial_sketches = (
        df.dropna(subset=column)
        .withColumn("tasks", floor(spark_partition_id() / _TASKS_PER_MERGE))
        .groupBy("tasks")
        .agg(
            call_function("approx_top_k_accumulate", column, sketch_size).alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
    )
    merged_sketch = partial_sketches.groupBy(lit(column).alias("column_name")).agg(
        call_function("approx_top_k_combine", "sketch", sketch_size).alias("sketch"),
        F.sum("total").alias("total"),
    )
    threshold = 0.75 * share
    top_items = call_function(
        "approx_top_k_estimate", "sketch", lit(int(2 / threshold))
    )
    return (
        merged_sketch.select("column_name", "total", inline(top_items))
        .where(col("count") >= threshold * col("total"))
        .select(
            "column_name",
            col("item").alias("key_value"),
            col("count").alias("approx_lines"),
        )
    )
