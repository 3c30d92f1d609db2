"""Report entry points that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.lines import is_completed
from tallyhouse.models.daily_sales import aggregate_daily_sales
from tallyhouse.models.lines import get_dated_sales
from tallyhouse.reports import baskets, customers, estimates, late_data, orders, sales
from tallyhouse.sources.tables import get_last_load_date, read_input
from tallyhouse.sources.warehouse import Warehouse


def daily_sales_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales by country and currency."""
    return aggregate_daily_sales(_read_sales(spark, data_dir), "country", "currency")


def monthly_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and subtotals per currency by month and country."""
    return sales.compute_monthly_rollup(_read_sales(spark, data_dir))


def rolling_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, trailing 7-day and week-ago revenue with 28-day active customers, per currency."""
    return sales.compute_rolling_trend(_read_sales(spark, data_dir))


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each month and currency."""
    return sales.get_top_products(_read_sales(spark, data_dir))


def daily_sales_net_of_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales net of duplicates, corrections and cancellations, alongside the loaded revenue."""
    return orders.compute_net_daily_sales(_read_lines(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status and completed amount."""
    return orders.compute_order_states(_read_lines(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean duration of order line status transitions."""
    return orders.compute_status_transitions(_read_lines(spark, data_dir))


def line_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrected lines per column, and how many of them also changed amount."""
    return orders.count_column_corrections(_read_lines(spark, data_dir))


def pending_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending lines and units as of each load date."""
    return orders.compute_pending_backlog(_read_lines(spark, data_dir))


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency, revenue and rank as of the last load."""
    lines = _read_lines(spark, data_dir)
    return customers.compute_customer_value(
        get_dated_sales(lines), get_last_load_date(lines)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly customer retention by week of first purchase."""
    return customers.compute_weekly_retention(_read_sales(spark, data_dir))


def lookback_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of incoming lines that each lookback length would cover."""
    return late_data.compute_lookback_coverage(_read_sales(spark, data_dir))


def daily_sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales date's restated totals after every load that added lines to it."""
    return late_data.compute_restatements(_read_sales(spark, data_dir))


def daily_sales_schedule_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily fact table that results from the nightly run schedule."""
    runs = read_input(spark, data_dir, "load_runs")
    return late_data.replay_schedule(_read_sales(spark, data_dir), runs)


def stale_fact_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that nightly runs missed on each date, to show whether a full refresh is needed."""
    return late_data.find_stale_days(
        daily_sales_schedule_replay(spark, data_dir), _read_sales(spark, data_dir)
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sets of products that are frequently bought in the same order."""
    return baskets.find_frequent_itemsets(
        _read_lines(spark, data_dir).where(is_completed())
    )


def approx_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with approximate distinct orders and customers, without shuffling IDs."""
    return estimates.estimate_daily_distinct_counts(
        estimates.build_daily_sketches(_read_sales(spark, data_dir))
    )


def approx_period_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches, then estimate distinct counts for longer periods from the sketches alone."""
    table = Warehouse.sandbox(spark).table(estimates.DAILY_SKETCHES)
    table.replace(estimates.build_daily_sketches(_read_sales(spark, data_dir)))
    return estimates.estimate_period_distinct_counts(table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the p50, p90 and p99 line amounts per month and currency."""
    return estimates.compute_amount_quantiles(_read_sales(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers and products that each account for roughly 1% or more of the lines."""
    lines = _read_lines(spark, data_dir)
    customer_heavy_hitters = estimates.find_heavy_hitters(lines, "customer_id")
    return customer_heavy_hitters.unionByName(
        estimates.find_heavy_hitters(lines, "product_id")
    )


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_orders")


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_dated_sales(_read_lines(spark, data_dir))
