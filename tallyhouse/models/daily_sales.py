"""The daily sales fact table and its refresh strategies.

Distinct order counts are not additive, so each day is always recomputed from all of its lines.
"""

import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc_nulls_first, lit

from tallyhouse.functions.money import amount, sum_money
from tallyhouse.functions.times import day_of, is_in_days
from tallyhouse.models.lines import filter_ordered_since
from tallyhouse.operators.incremental import (
    SchemaChange,
    delete_and_insert,
    late_data_cutoff,
)
from tallyhouse.operators.joins import filter_to_matching_days
from tallyhouse.sources.warehouse import Table

logger = logging.getLogger(__name__)

LOOKBACK_DAYS = 2
MEASURES = ("orders", "units_sold", "gross_revenue")


def aggregate_daily_sales(
    completed_lines: DataFrame, *group_cols: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Aggregate ``measures`` by ``sales_date`` and ``group_cols``. A ``lines`` count is also available.

    Revenue sums unconverted currencies unless ``group_cols`` includes ``currency``. Spark distributes
    the distinct count by day and order, so a high-volume day is not processed by a single task.
    """
    measure_exprs = {
        "orders": count_distinct("order_id"),
        "units_sold": F.sum("quantity"),
        "gross_revenue": sum_money(amount()),
        "lines": count("*"),
    }
    return completed_lines.groupBy(
        day_of("order_ts").alias("sales_date"), *group_cols
    ).agg(*(measure_exprs[name].alias(name) for name in measures))


def refresh_daily_sales(
    fact: Table,
    completed_lines: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    full_refresh: bool = False,
    measures: Sequence[str] = MEASURES,
) -> None:
    """Incrementally refresh the fact table, starting ``lookback_days`` before its latest date.

    Late-arriving lines outside the lookback window are missed until a full refresh. The first run is
    always a full refresh. If the existing columns differ from ``measures``, the schema is updated to match.
    """
    if full_refresh or not fact.exists():
        fact.replace(aggregate_daily_sales(completed_lines, measures=measures))
        return
    existing = fact.read()
    cutoff = late_data_cutoff(existing, "sales_date", lookback_days)
    recomputed = aggregate_daily_sales(
        filter_ordered_since(completed_lines, cutoff), measures=measures
    )
    logger.info("Recomputing %s from %s", fact.name, cutoff)
    if schema_change := SchemaChange.between(existing.schema, recomputed.schema):
        logger.info("The definition of %s has changed: %s", fact.name, schema_change)
    fact.replace(delete_and_insert(existing, recomputed, ["sales_date"]))


def refresh_affected_days(
    fact: Table, completed_lines: DataFrame, arrivals: DataFrame
) -> None:
    """Recompute only the days present in ``arrivals``, regardless of age, and flag them as ``refreshed``.

    ``completed_lines`` must contain all completed lines, including ``arrivals``.
    """
    affected_lines = filter_to_matching_days(completed_lines, arrivals, "order_ts")
    recomputed = aggregate_daily_sales(affected_lines).withColumn(
        "refreshed", lit(True)
    )
    existing = fact.read().withColumn("refreshed", lit(False))
    fact.replace(delete_and_insert(existing, recomputed, ["sales_date"]))


def replace_days(
    fact: Table, days: Collection[date | None], completed_lines: DataFrame
) -> None:
    """Recompute ``days``, deleting any that have no lines.

    ``completed_lines`` must contain all completed lines for those days and no others.
    """
    existing = fact.read()
    recomputed = aggregate_daily_sales(
        completed_lines, measures=existing.drop("sales_date").columns
    )
    fact.replace(
        existing.where(~is_in_days(col("sales_date"), days)).unionByName(recomputed)
    )


def get_latest_days(fact: DataFrame, days: int = 10) -> DataFrame:
    """Return the most recent rows of a daily fact table. A null date sorts first so that it is noticed."""
    return fact.orderBy(desc_nulls_first("sales_date")).limit(days)
