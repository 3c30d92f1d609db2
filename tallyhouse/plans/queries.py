"""Predefined end-to-end jobs over a folder of input tables, each run in its own sandbox warehouse."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallyhouse.functions.lines import is_completed
from tallyhouse.functions.money import MONEY, amount
from tallyhouse.functions.nulls import null_to_zero
from tallyhouse.functions.times import is_in_days
from tallyhouse.models.daily_sales import refresh_daily_sales
from tallyhouse.models.relations import DAILY_SALES
from tallyhouse.operators.dedup import (
    Portions,
    deduplicate_with_counts,
    expand_duplicates,
)
from tallyhouse.plans.drills import simulate_write_crash
from tallyhouse.plans.withdrawal import Batch, roll_back_batch
from tallyhouse.schema import LINE_COLUMNS, LOADED_LINE_SCHEMA
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.sources.compaction import TARGET_FILE_BYTES, compact, data_files
from tallyhouse.sources.raw_table import RAW_ORDERS, RawTable
from tallyhouse.sources.tables import (
    get_last_load_date,
    filter_loaded_after,
    filter_loaded_through,
    read_input,
)
from tallyhouse.sources.warehouse import Warehouse


def withdraw_loaded_batch(
    spark: SparkSession,
    data_dir: str,
    duplicated_load_date: date = date(2024, 1, 10),
    batches: Sequence[Batch] = (
        Batch(date(2024, 1, 10), "resent"),
        Batch(date(2024, 4, 1), "nightly"),
    ),
) -> DataFrame:
    """Load the raw and fact tables, roll back ``batches`` and return the fact table with daily raw row counts.

    Each load date is one batch from the ``nightly`` source, except that every second copy of a row
    loaded on ``duplicated_load_date`` is assigned to the ``resent`` source.
    """
    lines_df = read_input(spark, data_dir, "raw_orders")
    is_duplicated_load = col("load_date") == lit(duplicated_load_date)
    copies_df = expand_duplicates(
        deduplicate_with_counts(lines_df.where(is_duplicated_load), lines_df.columns),
        "copy",
    )
    indexed_df = (
        lines_df.where(~is_duplicated_load)
        .withColumn("copy", lit(0))
        .unionByName(copies_df)
    )
    warehouse = Warehouse.sandbox(spark)
    raw = RawTable(warehouse)
    fact = warehouse.table(DAILY_SALES)
    raw.append_nights(
        indexed_df.withColumn(
            "source", when(col("copy") % 2 == 1, "resent").otherwise("nightly")
        )
    )
    refresh_daily_sales(fact, raw.read().where(is_completed()))

    refreshed_dates = {
        day for batch in batches for day in roll_back_batch(warehouse, batch).days
    }
    raw_counts_df = raw.read().groupBy("order_date").agg(count("*").alias("raw_rows"))
    fact_df = fact.read().withColumn(
        "refreshed", is_in_days(col("sales_date"), refreshed_dates)
    )
    return fact_df.join(
        raw_counts_df, col("sales_date").eqNullSafe(col("order_date"))
    ).drop("order_date")


def compact_raw_table(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Load order lines in nightly batches, interrupt a compaction mid-write and rerun it twice.

    Returns the table's control totals and file count at each stage.
    """
    warehouse = Warehouse.sandbox(spark)
    raw = RawTable(warehouse)

    def compute_totals(stage: str) -> DataFrame:
        copies = col("copies")
        totals_df = deduplicate_with_counts(
            raw.read(), LOADED_LINE_SCHEMA.names, splits, amount=F.sum(amount())
        ).agg(
            lit(stage).alias("stage"),
            null_to_zero(F.sum(copies)).alias("row_count"),
            count(copies).alias("distinct_rows"),
            null_to_zero(F.sum("amount")).cast(MONEY).alias("amount"),
            lit(data_files(raw).count()).cast("bigint").alias("data_files"),
        )
        return materialize(totals_df)

    raw.append_nights(read_input(spark, data_dir, "raw_orders"))
    # Every stage rereads the table; only the splits used for deduplication are shared.
    splits = Portions.fit_copies(raw.read(), LOADED_LINE_SCHEMA.names)
    stage_totals = [compute_totals("before")]
    with simulate_write_crash(warehouse, RAW_ORDERS) as crashing_warehouse:
        compact(RawTable(crashing_warehouse), target_bytes)
    stage_totals.append(compute_totals("stopped"))
    for stage in ("compacted", "repeated"):
        compact(raw, target_bytes)
        stage_totals.append(compute_totals(stage))
    return reduce(DataFrame.union, stage_totals)
