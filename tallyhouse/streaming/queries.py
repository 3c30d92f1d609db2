"""Entry points that replay a directory of input tables through the streaming jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.tables import read_input, split_loads
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.customers import CustomerHistoryStream
from tallyhouse.streaming.ingest import IngestStream, LoadMonitorStream
from tallyhouse.streaming.jobs import StreamJob
from tallyhouse.streaming.landing import CsvLanding, LineLanding
from tallyhouse.streaming.sales import DailySalesStream, LateLineStream, NetSalesStream


def stream_ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order feed as a stream of CSV files and return the raw table."""
    landing = CsvLanding(spark, new_scratch_path(spark, "landing"))
    job = IngestStream(Warehouse.sandbox(spark))
    return replay_as_stream(read_input(spark, data_dir, "order_feed"), landing, job)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw order lines and return the daily sales fact table."""
    return _replay_lines(spark, data_dir, DailySalesStream)


def stream_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all order line versions and return net sales per day and currency."""
    return _replay_lines(spark, data_dir, NetSalesStream)


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw order lines and return the customer dimension."""
    return _replay_lines(spark, data_dir, CustomerHistoryStream)


def stream_late_line_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw order lines and return on-time and late sales per day."""
    return _replay_lines(spark, data_dir, LateLineStream)


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw order lines and return the monitoring result for each load."""
    return _replay_lines(spark, data_dir, LoadMonitorStream)


def replay_as_stream(
    df: DataFrame, landing: LineLanding, job: StreamJob, num_splits: int = 3
) -> DataFrame:
    """Stream ``df`` through the job, split into equal load date ranges, and return the job's result.

    The job stops after each split and restarts from its checkpoint for the next.
    """
    min_date, max_date = (
        day or date.today()
        for day in df.agg(F.min("load_date"), F.max("load_date")).first()
    )
    cutoff_dates = [
        min_date + (max_date - min_date) * i // num_splits for i in range(1, num_splits)
    ]
    for split_df in split_loads(df, cutoff_dates):
        landing.deliver(split_df)
        job.catch_up(landing.stream())
    return job.result()


def _replay_lines(
    spark: SparkSession, data_dir: str, job_type: type[StreamJob]
) -> DataFrame:
    landing = LineLanding(spark, new_scratch_path(spark, "landing"))
    job = job_type(Warehouse.sandbox(spark))
    return replay_as_stream(read_input(spark, data_dir, "raw_orders"), landing, job)
