"""Daily sales in a single currency, with each line converted at the rate in effect at order time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from tallyhouse.functions.money import amount, sum_money
from tallyhouse.functions.times import day_of
from tallyhouse.operators.dedup import get_max_row_per_key
from tallyhouse.operators.joins import Lookup
from tallyhouse.operators.windows import frame_preceding_rows

BASE_CURRENCY = "USD"

_CURRENCY_DATE_KEY = ["currency", "sales_date"]


def with_exchange_rates(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate`` to each dated line: its currency's latest rate as of ``order_ts``, with no age limit.

    Non-positive rates are ignored, and the latest correction of each rate is used. The base currency always
    has rate 1, and lines without a matching rate get null. Rates are collected per currency and day to avoid
    sorting the lines by currency, which is heavily skewed.
    """
    valid_rates = rates.where(col("rate") > 0).dropna(subset=["currency", "valid_from"])
    corrected_rates = get_max_row_per_key(
        valid_rates, ["currency", "valid_from"], ["updated_at", "rate"]
    )
    quotes = corrected_rates.groupBy(
        "currency", day_of("valid_from").alias("sales_date")
    ).agg(collect_list(struct("valid_from", "rate")).alias("quotes"))
    currency_days = (
        sales.select(*_CURRENCY_DATE_KEY)
        .distinct()
        .join(quotes, _CURRENCY_DATE_KEY, "full")
    )
    prior_quote = F.max(array_max("quotes")).over(
        frame_preceding_rows(Window.partitionBy("currency").orderBy("sales_date"))
    )
    rate_lookup = Lookup.of(
        currency_days.withColumn("overnight", prior_quote), _CURRENCY_DATE_KEY
    )

    intraday_quote = array_max(
        F.filter("quotes", lambda quote: quote["valid_from"] <= col("order_ts"))
    )
    as_of_rate = coalesce(intraday_quote, "overnight")["rate"]
    rate = when(
        col("currency") == BASE_CURRENCY, lit(1).cast(rates.schema["rate"].dataType)
    ).otherwise(as_of_rate)
    return rate_lookup.join_to(sales, "left").select(*sales.columns, rate.alias("rate"))


def aggregate_daily_sales_usd(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Aggregate orders, units, USD revenue (rounded to cents per line) and lines without a rate by day."""
    return (
        with_exchange_rates(sales, rates)
        .groupBy("sales_date")
        .agg(
            count_distinct("order_id").alias("orders"),
            F.sum("quantity").alias("units_sold"),
            sum_money(F.round(amount() * col("rate"), 2)).alias("revenue_usd"),
            count_if(col("rate").isNull()).alias("unrated_lines"),
        )
    )
