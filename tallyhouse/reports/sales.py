"""Sales aggregates for dashboards. Revenue is never summed across currencies here."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    desc,
    explode,
    flatten,
    inline,
    lag,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.functions.money import amount, sum_money
from tallyhouse.functions.nulls import null_to_zero
from tallyhouse.functions.times import month_of
from tallyhouse.operators.coverage import compute_distinct_count_deltas
from tallyhouse.operators.ranking import first_per_group

_ROLLUP_DIMENSIONS = ("sales_month", "country")
_ROLLUP_LEVELS = {
    "month_country": _ROLLUP_DIMENSIONS,
    "month": ("sales_month",),
    "country": ("country",),
    "total": (),
}
_WEEK_DAYS = 7
_ACTIVE_DAYS = 28


def compute_monthly_rollup(sales: DataFrame) -> DataFrame:
    """Aggregate orders, customers and revenue per currency by month and country, with all subtotals.

    Distinct order and customer counts are exact at every ``rollup_level``. Grouping sets would
    shuffle each ID once per level. Instead, each ID is shuffled once to collect the (month, country)
    cube cells it occurs in, and only the few distinct sets of cells are expanded into levels.
    """
    cell = struct(month_of("sales_date").alias("sales_month"), "country")
    sales_with_cell = sales.withColumn("cell", cell)

    def count_ids_by_cell_set(id_column: str, count_column: str) -> DataFrame:
        return (
            sales_with_cell.dropna(subset=id_column)
            .groupBy(id_column, "currency")
            .agg(sort_array(collect_set("cell")).alias("cells"))
            .groupBy("currency", "cells")
            .agg(count("*").alias(count_column))
        )

    def expand_rollup_levels(cell: Column) -> Column:
        return array(
            *(
                struct(
                    lit(level).alias("rollup_level"),
                    *(
                        when(lit(name in dimensions), cell[name]).alias(name)
                        for name in _ROLLUP_DIMENSIONS
                    ),
                )
                for level, dimensions in _ROLLUP_LEVELS.items()
            )
        )

    return (
        sales_with_cell.groupBy("currency", "cell.sales_month", "country")
        .agg(sum_money(amount()).alias("revenue"))
        .select(
            "currency", array(struct(*_ROLLUP_DIMENSIONS)).alias("cells"), "revenue"
        )
        .unionByName(
            count_ids_by_cell_set("order_id", "orders"), allowMissingColumns=True
        )
        .unionByName(
            count_ids_by_cell_set("customer_id", "customers"), allowMissingColumns=True
        )
        .select(
            "*",
            inline(array_distinct(flatten(transform("cells", expand_rollup_levels)))),
        )
        .groupBy("currency", "rollup_level", *_ROLLUP_DIMENSIONS)
        .agg(
            *(
                null_to_zero(F.sum(name)).alias(name)
                for name in ("orders", "customers", "revenue")
            )
        )
    )


def compute_rolling_trend(sales: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per currency with trailing revenue and exact active customer counts.

    Each window partition holds at most one row per calendar day.
    """
    daily_revenue = sales.groupBy("currency", "sales_date").agg(
        sum_money(amount()).alias("revenue")
    )
    date_window = Window.partitionBy("currency").orderBy("sales_date")
    gap_end_date = coalesce(
        date_sub(lead("sales_date").over(date_window), 1), "sales_date"
    )
    gap_filled_revenue = (
        daily_revenue.withColumn("until", gap_end_date)
        .withColumn("day", explode(sequence("sales_date", "until")))
        .select(
            "currency",
            "day",
            null_to_zero(when(col("day") == col("sales_date"), col("revenue"))).alias(
                "revenue"
            ),
        )
    )
    active_intervals = sales.dropna(subset="customer_id").select(
        "currency",
        "customer_id",
        col("sales_date").alias("start"),
        date_add("sales_date", _ACTIVE_DAYS).alias("end"),
    )
    customer_deltas = compute_distinct_count_deltas(
        active_intervals, ["currency"], "customer_id"
    )
    return (
        gap_filled_revenue.unionByName(customer_deltas, allowMissingColumns=True)
        .groupBy("currency", col("day").alias("sales_date"))
        .agg(
            sum_money("revenue").alias("revenue"),
            null_to_zero(F.sum("change")).alias("change"),
        )
        .where(col("revenue").isNotNull())
        .select(
            "currency",
            "sales_date",
            "revenue",
            F.sum("revenue")
            .over(date_window.rowsBetween(1 - _WEEK_DAYS, 0))
            .alias("revenue_7d"),
            lag("revenue", _WEEK_DAYS).over(date_window).alias("revenue_week_before"),
            F.sum("change").over(date_window).alias("customers_28d"),
        )
    )


def get_top_products(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by revenue per month and currency, breaking ties by lowest product ID."""
    products = (
        sales.dropna(subset=["product_id", "currency"])
        .groupBy(month_of("sales_date").alias("sales_month"), "currency", "product_id")
        .agg(
            null_to_zero(F.sum("quantity")).alias("units_sold"),
            null_to_zero(sum_money(amount())).alias("revenue"),
        )
    )
    group_keys = ["sales_month", "currency"]
    ranked = first_per_group(
        products, group_keys, [desc("revenue"), "product_id"], top_n, "product_rank"
    )
    return ranked.select(
        *group_keys, "product_rank", "product_id", "units_sold", "revenue"
    )
