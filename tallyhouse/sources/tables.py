"""Input tables, stored as Parquet datasets named ``<table>.parquet`` in a single directory."""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.schema import LINE_COLUMNS, LOADED_LINE_SCHEMA

_TEXT_FIELDS = ", ".join(f"{name} string" for name in LINE_COLUMNS)

SCHEMAS = {
    "raw_orders": LOADED_LINE_SCHEMA,
    "order_feed": f"record_id bigint, {_TEXT_FIELDS}, load_date date",
    "order_files": "file_id bigint, file_name string, load_date date, content string",
    "customer_versions": (
        "customer_id bigint, country string, status string, updated_at timestamp_ntz, "
        "scd_id string, valid_from timestamp_ntz, valid_to timestamp_ntz"
    ),
    "inherited_fact": (
        "sales_date date, orders bigint, units_sold bigint, gross_revenue decimal(38,2)"
    ),
    "load_runs": "run_date date, full_refresh boolean, lookback_days int",
    "exchange_rates": "currency string, valid_from timestamp_ntz, rate decimal(14,8), updated_at timestamp_ntz",
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def filter_loaded_through(df: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the rows loaded on or before ``cutoff_date``."""
    return df.where(col("load_date") <= lit(cutoff_date))


def filter_loaded_after(df: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the rows loaded after ``cutoff_date``."""
    return df.where(col("load_date") > lit(cutoff_date))


def split_loads(df: DataFrame, cutoff_dates: Sequence[date]) -> Iterator[DataFrame]:
    """Split ``df`` into consecutive batches ending on the ascending ``cutoff_dates``, plus the remaining rows."""
    for cutoff_date in cutoff_dates:
        yield filter_loaded_through(df, cutoff_date)
        df = filter_loaded_after(df, cutoff_date)
    yield df


def get_last_load_date(df: DataFrame) -> date:
    """Return the latest ``load_date`` in ``df``, or today if it is empty."""
    return df.agg(F.max("load_date")).first()[0] or date.today()
