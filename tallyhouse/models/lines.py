"""Order line transformations between the raw table and the marts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType, StructField

from tallyhouse.functions.lines import is_completed
from tallyhouse.functions.money import amount, strict_cast
from tallyhouse.functions.times import day_of
from tallyhouse.operators.dedup import (
    Portions,
    get_max_row_per_key,
    aggregate_in_buckets,
)
from tallyhouse.schema import (
    LINE_COLUMNS,
    LINE_KEY,
    ORDER_LINE_SCHEMA,
    TEXT_LENGTHS,
    VERSION_ORDER,
)
from tallyhouse.sources.warehouse import Table

LINE_AMOUNT_TYPE = DecimalType(14, 2)


def stage_lines(raw_lines: DataFrame) -> DataFrame:
    """Cast raw lines to the order line schema and truncate strings to their maximum lengths."""
    return raw_lines.selectExpr(*map(_build_staging_expr, ORDER_LINE_SCHEMA))


def publish_staging_view(view: Table, raw_table: Table) -> None:
    """Publish ``view`` as the staging view over ``raw_table``. It also reflects later loads."""
    view.publish_view(
        f"SELECT {', '.join(map(_build_staging_expr, ORDER_LINE_SCHEMA))} FROM {raw_table.name}"
    )


def enrich_lines(
    staged_lines: DataFrame, amount_type: DecimalType = LINE_AMOUNT_TYPE
) -> DataFrame:
    """Return completed lines with ``line_amount`` added. The job fails if an amount overflows ``amount_type``."""
    line_amount = strict_cast(amount(), amount_type, "line_amount").alias("line_amount")
    return staged_lines.where(is_completed()).select(*LINE_COLUMNS, line_amount)


def write_partitioned_by_order_date(table: Table, lines: DataFrame) -> None:
    """Overwrite ``table`` with ``lines``, partitioned by a derived, nullable ``order_date``."""
    table.replace(lines.withColumn("order_date", day_of("order_ts")), "order_date")


def filter_ordered_since(lines: DataFrame, start_date: date) -> DataFrame:
    """Return lines ordered on or after ``start_date``, using ``order_date`` for partition pruning if present."""
    order_date = (
        col("order_date") if "order_date" in lines.columns else day_of("order_ts")
    )
    return lines.where(order_date >= lit(start_date))


def get_dated_sales(lines: DataFrame) -> DataFrame:
    """Return completed lines with a non-null ``order_ts``, adding its date as ``sales_date``."""
    dated_lines = lines.where(is_completed() & col("order_ts").isNotNull())
    return dated_lines.withColumn("sales_date", day_of("order_ts"))


def get_latest_versions(
    lines: DataFrame, partitioning: Portions | None = None, **aggregates: Column
) -> DataFrame:
    """Return the latest version of each line, regardless of status, with ``aggregates`` over all versions.

    Without ``partitioning``, ``lines`` is scanned several times, so pass a materialized table.
    """
    return aggregate_in_buckets(
        lines,
        LINE_KEY,
        lambda df: get_max_row_per_key(df, LINE_KEY, VERSION_ORDER, **aggregates),
        partitioning,
    )


def _build_staging_expr(column: StructField) -> str:
    expr = f"CAST({column.name} AS {column.dataType.simpleString()})"
    if column.name in TEXT_LENGTHS:
        expr = f"left({expr}, {TEXT_LENGTHS[column.name]})"
    return f"{expr} AS {column.name}"
