"""Reports on late-arriving order lines and their effect on the daily fact table.

The windows and broadcasts here hold one row per load, run or day, so the date range bounds their size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    greatest,
    lag,
    lit,
    when,
)

from tallyhouse.functions.money import amount, sum_money
from tallyhouse.functions.nulls import null_to_zero
from tallyhouse.models.daily_sales import LOOKBACK_DAYS, MEASURES, aggregate_daily_sales
from tallyhouse.operators.windows import frame_preceding_rows
from tallyhouse.scratch import materialize


def compute_load_watermarks(sales: DataFrame) -> DataFrame:
    """Return each ``load_date`` with its watermark (``mark``), the latest sales date in earlier loads."""
    loads = sales.groupBy("load_date").agg(F.max("sales_date").alias("newest"))
    watermark = F.max("newest").over(frame_preceding_rows(Window.orderBy("load_date")))
    return loads.select("load_date", watermark.alias("mark"))


def compute_lookback_coverage(sales: DataFrame) -> DataFrame:
    """Count lines by required lookback length, with the cumulative share that each length covers."""
    load_counts = materialize(
        sales.groupBy("load_date", "sales_date").agg(
            count("*").alias("lines"), F.sum("quantity").alias("units")
        )
    )
    required_lookback = greatest(datediff("mark", "sales_date"), lit(0))
    running_window = Window.orderBy("lookback_days")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        load_counts.join(broadcast(compute_load_watermarks(load_counts)), "load_date")
        .groupBy(required_lookback.alias("lookback_days"))
        .agg(F.sum("lines").alias("lines"), null_to_zero(F.sum("units")).alias("units"))
        .withColumn(
            "covered_share",
            F.sum("lines").over(running_window) / F.sum("lines").over(total_window),
        )
    )


def compute_restatements(sales: DataFrame) -> DataFrame:
    """Compute each sales date's cumulative totals after every load that added lines to it."""
    group_keys = ["sales_date", "load_date"]
    deltas = sales.groupBy(*group_keys).agg(
        null_to_zero(F.sum("quantity")).alias("units"),
        null_to_zero(sum_money(amount())).alias("revenue_change"),
    )
    new_orders = (
        sales.dropna(subset="order_id")
        .groupBy("sales_date", "order_id")
        .agg(F.min("load_date").alias("load_date"))
        .groupBy(*group_keys)
        .agg(count("*").alias("new_orders"))
    )
    running_window = Window.partitionBy("sales_date").orderBy("load_date")
    return deltas.join(new_orders, group_keys, "left").select(
        *group_keys,
        null_to_zero(F.sum("new_orders").over(running_window)).alias("orders"),
        F.sum("units").over(running_window).alias("units_sold"),
        F.sum("revenue_change").over(running_window).alias("gross_revenue"),
        "revenue_change",
    )


def replay_schedule(sales: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the fact table that results from a schedule of incremental runs and full refreshes.

    Each date keeps the totals from the last run whose window covered it (``computed_on``). That run
    can be derived from dates alone, so the lines are aggregated once rather than once per run.
    """
    loaded_dates = materialize(sales.select("load_date", "sales_date").distinct())
    run_cutoffs = _compute_run_cutoffs(loaded_dates, runs).withColumnRenamed(
        "cutoff", "sales_date"
    )
    sales_dates = loaded_dates.select("sales_date").distinct()
    # Cutoffs are sorted together with sales dates, nulls first, and the range frame includes equal dates.
    last_run_date = F.max("run_date").over(
        Window.orderBy(asc_nulls_first("sales_date"))
    )
    computed_dates = (
        sales_dates.unionByName(run_cutoffs, allowMissingColumns=True)
        .withColumn("computed_on", last_run_date)
        .where(col("run_date").isNull())
        .drop("run_date")
    )
    processed_sales = sales.join(broadcast(computed_dates), "sales_date").where(
        col("load_date") <= col("computed_on")
    )
    return aggregate_daily_sales(processed_sales, "computed_on").select(
        "sales_date", *MEASURES, "computed_on"
    )


def find_stale_days(fact: DataFrame, sales: DataFrame) -> DataFrame:
    """Find dates where the fact table differs from a full rebuild, with the amounts a refresh would add."""
    signed_measures = aggregate_daily_sales(sales).unionByName(
        fact.select("sales_date", *((-col(name)).alias(name) for name in MEASURES))
    )
    deltas = {f"missing_{name}": null_to_zero(F.sum(name)) for name in MEASURES}
    return (
        signed_measures.groupBy("sales_date")
        .agg(*(delta.alias(name) for name, delta in deltas.items()))
        .where(greatest(*(col(name) != 0 for name in deltas)))
    )


def _compute_run_cutoffs(loaded_dates: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each ``run_date`` with the earliest date it recomputes (``cutoff``), or null for a full rebuild.

    Every run processes the latest available sales date, so the fact table's watermark before a run
    is the latest sales date loaded as of the previous run.
    """
    loads = loaded_dates.groupBy(col("load_date").alias("night")).agg(
        F.max("sales_date").alias("newest")
    )
    timeline = runs.withColumn("night", col("run_date")).unionByName(
        loads, allowMissingColumns=True
    )
    date_window = Window.orderBy("night")
    lookback = greatest(coalesce("lookback_days", lit(LOOKBACK_DAYS)), lit(0))
    cutoff = date_sub(lag("newest").over(date_window), lookback)
    return (
        timeline.withColumn("newest", F.max("newest").over(date_window))
        .where(col("run_date").isNotNull())
        .select(
            "run_date",
            when(~col("full_refresh").eqNullSafe(True), cutoff).alias("cutoff"),
        )
    )
