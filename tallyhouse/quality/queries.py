"""Predefined quality checks over a folder of input tables. The latest load date is used as the current date."""

import logging
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import MONEY
from tallyhouse.models import relations
from tallyhouse.models.daily_sales import aggregate_daily_sales, refresh_daily_sales
from tallyhouse.models.lines import get_dated_sales, enrich_lines, stage_lines
from tallyhouse.quality import line_checks, profile
from tallyhouse.quality.audit import audit_and_publish
from tallyhouse.schema import LINE_COLUMNS, LINE_KEY, VERSION_KEY
from tallyhouse.sources.tables import (
    get_last_load_date,
    filter_loaded_through,
    read_input,
)
from tallyhouse.sources.warehouse import Relation, Warehouse

logger = logging.getLogger(__name__)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statuses, countries and currencies in ``raw_orders`` that are not accepted values."""
    return line_checks.find_unaccepted_values(read_input(spark, data_dir, "raw_orders"))


def check_currency_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the currencies in ``raw_orders`` against each country's expected currency."""
    return line_checks.check_currency_consistency(
        read_input(spark, data_dir, "raw_orders")
    )


def check_customer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers and lines per load date that have no match in the legacy customer history."""
    return line_checks.check_dimension_coverage(
        read_input(spark, data_dir, "raw_orders"),
        read_input(spark, data_dir, "customer_versions"),
    )


def check_line_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether any of three increasingly granular keys uniquely identifies a row in ``raw_orders``."""
    candidate_keys = {
        "order_line": ("order_id", "order_line_id"),
        "line_key": LINE_KEY,
        "line_version": VERSION_KEY,
    }
    return profile.check_keys(read_input(spark, data_dir, "raw_orders"), candidate_keys)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, distinct and negative values in each order line column of ``raw_orders``."""
    return profile.profile_columns(
        read_input(spark, data_dir, "raw_orders"), LINE_COLUMNS
    )


def market_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report freshness and missing days per country, so other countries' data cannot mask a stalled export."""
    lines_df = read_input(spark, data_dir, "raw_orders")
    return line_checks.check_freshness_by_country(
        get_dated_sales(lines_df), get_last_load_date(lines_df)
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines whose price is far from the median for their product and currency."""
    return line_checks.find_price_outliers(read_input(spark, data_dir, "raw_orders"))
