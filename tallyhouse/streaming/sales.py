"""Streaming jobs that incrementally update daily sales from loaded order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    create_map,
    datediff,
    explode,
    lit,
    raise_error,
    struct,
    when,
)

from tallyhouse.functions.lines import is_completed
from tallyhouse.functions.money import amount, sum_money
from tallyhouse.functions.nulls import null_to_zero
from tallyhouse.functions.times import day_of
from tallyhouse.models.daily_sales import LOOKBACK_DAYS, MEASURES
from tallyhouse.models.lines import get_dated_sales
from tallyhouse.reports.late_data import compute_load_watermarks
from tallyhouse.schema import LINE_KEY, VERSION_KEY, VERSION_ORDER
from tallyhouse.sources.warehouse import Relation, Warehouse
from tallyhouse.streaming.jobs import BatchLedger, RunningTotals, StreamJob

LIVE_DAILY_SALES = Relation(
    "marts", "live_daily_sales", "Completed sales per day, from the stream"
)
COUNTED_ORDERS = Relation(
    "intermediate",
    "counted_orders",
    "Each order and day, under the batch that first counted it",
)
LIVE_NET_SALES = Relation(
    "marts",
    "live_net_sales",
    "Sales per day and currency from the current version of each line",
)
LEADING_VERSIONS = Relation(
    "intermediate",
    "leading_versions",
    "Each line version that was the best so far when it arrived",
)
TIMELINESS = Relation(
    "marts", "sales_timeliness", "Lines and revenue per day, on time and late"
)
LATE_LINES = Relation(
    "intermediate", "late_lines", "Lines that missed the late-data window"
)
LOAD_WATERMARKS = Relation(
    "intermediate", "load_marks", "The newest sales day of every load"
)


class DailySalesStream(StreamJob):
    """Maintains the daily sales fact table, with exact order counts even when an order spans batches."""

    name = "daily_sales"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_dated_sales(stream).select(
            "sales_date", "order_id", "quantity", "unit_price"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        totals = RunningTotals(self.warehouse.table(LIVE_DAILY_SALES), ["sales_date"])
        if totals.includes(batch_id):
            return
        increments = (
            batch.drop("order_id")
            .unionByName(
                self._record_new_orders(batch, batch_id), allowMissingColumns=True
            )
            .groupBy("sales_date")
            .agg(
                count("order_id").alias("orders"),
                F.sum("quantity").alias("units_sold"),
                sum_money(amount()).alias("gross_revenue"),
            )
        )
        totals.add(increments, batch_id)

    def result(self) -> DataFrame:
        return (
            self.warehouse.table(LIVE_DAILY_SALES)
            .read()
            .select("sales_date", *MEASURES)
        )

    def _record_new_orders(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the distinct ``(sales_date, order_id)`` pairs not seen in previous batches."""
        ledger = BatchLedger(self.warehouse.table(COUNTED_ORDERS), batch_id)
        orders = batch.select("sales_date", "order_id").dropna()
        seen_orders = ledger.earlier_on_days_of(orders, col("sales_date"))
        return ledger.record(
            orders.distinct().join(seen_orders, orders.columns, "left_anti")
        )


class NetSalesStream(StreamJob):
    """Maintains net sales per day and currency, retracting the amounts of superseded line versions.

    The log of latest versions is append-only, so no stored line is written twice.
    """

    name = "net_sales"

    def prepare(self, stream: DataFrame) -> DataFrame:
        version = struct(*VERSION_ORDER).alias("version")
        return stream.dropna(subset=list(VERSION_KEY)).select(*LINE_KEY, version)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        totals = RunningTotals(
            self.warehouse.table(LIVE_NET_SALES), ["sales_date", "currency"]
        )
        if totals.includes(batch_id):
            return
        versions_by_sign = create_map(lit(1), "version", lit(-1), "displaced")
        sign = col("sign")
        increments = (
            self._record_leading_versions(batch, batch_id)
            .select("sales_date", explode(versions_by_sign).alias("sign", "line"))
            .select("sales_date", "sign", "line.*")
            .where(is_completed())
            .groupBy(*totals.keys)
            .agg(
                F.sum(sign).alias("lines"),
                null_to_zero(F.sum(sign * col("quantity").cast("bigint"))).alias(
                    "units_sold"
                ),
                null_to_zero(sum_money(sign * amount())).alias("net_revenue"),
            )
        )
        totals.add(increments, batch_id)

    def result(self) -> DataFrame:
        return (
            self.warehouse.table(LIVE_NET_SALES)
            .read()
            .where(col("lines") > 0)
            .drop("batch_id")
        )

    def _record_leading_versions(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store and return each new latest ``version``, with the version it supersedes as ``displaced``."""
        ledger = BatchLedger(self.warehouse.table(LEADING_VERSIONS), batch_id)
        latest_in_batch = batch.groupBy(*LINE_KEY).agg(
            F.max("version").alias("version")
        )
        previous_versions = ledger.earlier_on_days_of(
            batch, day_of("order_ts")
        ).withColumnRenamed("version", "rival")
        superseded = col("displaced")
        return ledger.record(
            latest_in_batch.join(previous_versions, list(LINE_KEY), "left")
            .groupBy(*LINE_KEY)
            .agg(F.max("version").alias("version"), F.max("rival").alias("displaced"))
            .where(superseded.isNull() | (col("version") > superseded))
            .withColumn("sales_date", day_of("order_ts"))
        )


class LateLineStream(StreamJob):
    """Routes late-arriving lines that an incremental load with this lookback would miss to a separate table.

    A line is late if it is more than ``lookback_days`` behind the watermark, the latest sales date of earlier
    loads. Loads must arrive in order, but a load may span several batches and a batch may contain several loads.
    """

    name = "late_lines"

    def __init__(
        self, warehouse: Warehouse, lookback_days: int = LOOKBACK_DAYS
    ) -> None:
        super().__init__(warehouse)
        self.lookback_days = lookback_days

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_dated_sales(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        totals = RunningTotals(self.warehouse.table(TIMELINESS), ["sales_date"])
        if totals.includes(batch_id):
            return
        # Small enough to broadcast: one row per nightly load.
        watermarks = broadcast(
            compute_load_watermarks(self._record_loads(batch, batch_id))
        )
        is_late = (datediff("mark", "sales_date") > self.lookback_days).eqNullSafe(True)
        lines_with_watermark = batch.join(watermarks, "load_date")
        increments = lines_with_watermark.groupBy("sales_date").agg(
            count_if(~is_late).alias("on_time_lines"),
            null_to_zero(sum_money(when(~is_late, amount()))).alias("on_time_revenue"),
            count_if(is_late).alias("late_lines"),
            null_to_zero(sum_money(when(is_late, amount()))).alias("late_revenue"),
        )
        BatchLedger(self.warehouse.table(LATE_LINES), batch_id).record(
            lines_with_watermark.where(is_late)
        )
        totals.add(increments, batch_id)

    def result(self) -> DataFrame:
        return self.warehouse.table(TIMELINESS).read().drop("batch_id")

    def _record_loads(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Upsert each load's latest sales date and first batch ID, and return all loads."""
        table = self.warehouse.table(LOAD_WATERMARKS)
        loads = batch.select(
            "load_date", "sales_date", lit(batch_id).cast("bigint").alias("begun_in")
        )
        if table.exists():
            previous_loads = table.read().where(col("begun_in") < batch_id)
            max_load_date = previous_loads.agg(F.max("load_date")).first()[0]
            is_out_of_order = col("load_date") < lit(max_load_date)
            error = raise_error(
                f"A load arrived out of order, after the one of {max_load_date}."
            )
            validated = loads.withColumn(
                "load_date", when(is_out_of_order, error).otherwise(col("load_date"))
            )
            loads = table.read().unionByName(validated)
        table.replace(
            loads.groupBy("load_date").agg(
                F.max("sales_date").alias("sales_date"),
                F.min("begun_in").alias("begun_in"),
            )
        )
        return table.read()
