"""Customer history jobs that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.history import point_in_time, upkeep
from tallyhouse.models.lines import get_dated_sales
from tallyhouse.sources.tables import read_input
from tallyhouse.sources.warehouse import Warehouse


def customer_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report integrity issues in each customer's stored history."""
    return upkeep.audit_history(read_input(spark, data_dir, "customer_versions"))


def customer_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history with contiguous validity periods, saving rejected rows to a separate table."""
    repaired_df, rejected_df = upkeep.repair_history(
        read_input(spark, data_dir, "customer_versions")
    )
    warehouse = Warehouse.sandbox(spark)
    warehouse.table(upkeep.REJECTED_VERSIONS).replace(rejected_df)
    table = warehouse.table(upkeep.REPAIRED_HISTORY)
    table.replace(repaired_df)
    return table.read()


def customer_history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored history merged into periods with unchanged attributes."""
    return upkeep.compact_history(read_input(spark, data_dir, "customer_versions"))


def customer_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the customer dimension as if a snapshot had run after every load."""
    return upkeep.backfill_history(read_input(spark, data_dir, "raw_orders"))


def sales_by_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by the customer's country as of order time."""
    return point_in_time.sales_by_country_at_order_time(
        get_dated_sales(read_input(spark, data_dir, "raw_orders")),
        read_input(spark, data_dir, "customer_versions"),
    )


def customers_as_of_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by country and status as of each run date."""
    return point_in_time.customers_on_run_dates(
        read_input(spark, data_dir, "customer_versions"),
        read_input(spark, data_dir, "load_runs"),
    )
