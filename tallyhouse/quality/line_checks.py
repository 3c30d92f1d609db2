"""Data quality checks for the values in stored order lines."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.functions.lines import market_currency
from tallyhouse.functions.nulls import null_to_zero
from tallyhouse.operators.joins import Lookup
from tallyhouse.operators.ranking import lower_medians
from tallyhouse.quality.fact_gate import RECENT_DAYS
from tallyhouse.schema import LINE_KEY, MARKET_CURRENCIES, STATUSES

ACCEPTED_VALUES = {
    "status": STATUSES,
    "country": tuple(MARKET_CURRENCIES),
    "currency": tuple(dict.fromkeys(MARKET_CURRENCIES.values())),
}


def find_unaccepted_values(
    lines_df: DataFrame, accepted_values: Mapping[str, Sequence[str]] = ACCEPTED_VALUES
) -> DataFrame:
    """Return each value not in its column's accepted values, with its row count and first and last load dates."""
    violations = (
        struct(
            lit(name).alias("column_name"),
            when(~col(name).isin(*values), col(name)).alias("bad_value"),
        )
        for name, values in accepted_values.items()
    )
    return (
        lines_df.select(inline(array(*violations)), "load_date")
        .where(col("bad_value").isNotNull())
        .groupBy("column_name", "bad_value")
        .agg(
            count("*").alias("failures"),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
        )
    )


def check_currency_consistency(lines_df: DataFrame) -> DataFrame:
    """Count lines per country and currency, and check each pair against the country's expected currency."""
    expected = market_currency(col("country"))
    match_status = (
        when(expected.isNull(), "unknown_country")
        .when(col("currency").isNull(), "missing_currency")
        .when(col("currency") == expected, "match")
        .otherwise("mismatch")
    )
    return lines_df.groupBy("country", "currency").agg(
        expected.alias("expected_currency"),
        match_status.alias("verdict"),
        count("*").alias("lines"),
    )


def check_freshness_by_country(
    sales_df: DataFrame, today: date, max_age_days: int = RECENT_DAYS
) -> DataFrame:
    """Return each country's sales date range, number of missing days and freshness status."""
    min_date = F.min("sales_date")
    max_date = F.max("sales_date")
    age_days = datediff(lit(today), max_date)
    return sales_df.groupBy("country").agg(
        min_date.alias("first_sales_date"),
        max_date.alias("last_sales_date"),
        (datediff(max_date, min_date) + 1 - count_distinct("sales_date"))
        .cast("int")
        .alias("missing_days"),
        age_days.alias("age_days"),
        (age_days <= max_age_days).alias("fresh"),
    )


def check_dimension_coverage(lines_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Count the customers and lines per load date that an inner join with the dimension would drop."""
    dimension_keys_df = dimension_df.select(
        "customer_id", lit(True).alias("known")
    ).distinct()
    is_unmatched = col("known").isNull()
    return (
        lines_df.groupBy("customer_id", "load_date")
        .agg(count("*").alias("lines"))
        .join(dimension_keys_df, "customer_id", "left")
        .groupBy("load_date")
        .agg(
            count("customer_id").alias("customers"),
            count(when(is_unmatched, col("customer_id"))).alias("unknown_customers"),
            F.sum("lines").alias("lines"),
            null_to_zero(F.sum(when(is_unmatched, col("lines")))).alias(
                "unmatched_lines"
            ),
        )
    )


def find_price_outliers(
    lines_df: DataFrame, factor: int = 5, min_group_size: int = 10
) -> DataFrame:
    """Return lines priced more than ``factor`` times above or below the median for their product and currency."""
    group_keys = ["product_id", "currency"]
    price = col("unit_price")
    median = col("median")
    valid_df = lines_df.dropna(subset=group_keys).where(price > 0)
    medians_df = lower_medians(valid_df, group_keys, "unit_price").where(
        col("group_size") >= min_group_size
    )
    return (
        Lookup.of(medians_df.drop("group_size"), group_keys)
        .join_to(valid_df)
        .where((price > median * factor) | (price * factor < median))
        .select(*LINE_KEY, *group_keys, "unit_price", median.alias("median_price"))
    )
