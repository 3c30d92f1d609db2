"""Predefined model queries over a directory of input tables. Later rows are held out from training."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.learning.demand import forecast_units
from tallyhouse.learning.load_anomalies import detect_load_anomalies
from tallyhouse.learning.propensities import (
    predict_cancellation_risk,
    predict_repeat_propensity,
)
from tallyhouse.learning.recommendations import recommend
from tallyhouse.learning.segments import segment_customers
from tallyhouse.models.lines import get_dated_sales
from tallyhouse.sources.tables import read_input


def product_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 3, 4)
) -> DataFrame:
    """Forecast each product's daily units for the fourteen days from ``start``."""
    return forecast_units(
        get_dated_sales(read_input(spark, data_dir, "raw_orders")), start
    )


def cancellation_risk(
    spark: SparkSession, data_dir: str, start: date = date(2024, 3, 1)
) -> DataFrame:
    """Return the cancellation risk and actual outcome of orders placed on or after ``start``."""
    return predict_cancellation_risk(read_input(spark, data_dir, "raw_orders"), start)


def repeat_purchase_propensity(
    spark: SparkSession, data_dir: str, start: date = date(2024, 3, 1)
) -> DataFrame:
    """Return each customer's purchase probability and actual outcome for the four weeks from ``start``."""
    return predict_repeat_propensity(
        get_dated_sales(read_input(spark, data_dir, "raw_orders")), start
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and volume."""
    return segment_customers(get_dated_sales(read_input(spark, data_dir, "raw_orders")))


def product_recommendations(
    spark: SparkSession, data_dir: str, start: date = date(2024, 3, 1)
) -> DataFrame:
    """Recommend ten products each customer has not bought, based on purchases before ``start``."""
    sales = get_dated_sales(read_input(spark, data_dir, "raw_orders"))
    return recommend(sales.where(col("sales_date") < lit(start)))


def unusual_load_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each nightly load for anomalies against a baseline computed from all loads."""
    return detect_load_anomalies(
        read_input(spark, data_dir, "raw_orders"),
        read_input(spark, data_dir, "load_runs"),
    )
