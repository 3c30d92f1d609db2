"""Synthetic order lines for testing the warehouse at any scale."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col, greatest, lit

from tallyhouse.functions.draws import RowRandomGenerator
from tallyhouse.functions.lines import market_currency
from tallyhouse.functions.times import add_seconds, timestamp_ntz_literal
from tallyhouse.schema import MARKET_CURRENCIES, ORDER_LINE_SCHEMA

# Distributions of the generated values. Ranges are inclusive.
INTEGER_RANGES = {
    "order_id": (10_000_000, 99_999_998),
    "order_line_id": (1, 4),
    "customer_id": (1_000, 9_998),
    "product_id": (100, 998),
    "quantity": (1, 7),
}
PRICE_MEAN = 40
PRICE_DEVIATION = 15
LOWEST_PRICE = 1
STATUS_PROBABILITIES = {"completed": 0.85, "cancelled": 0.05, "pending": 0.10}


def generate_synthetic_lines(
    spark: SparkSession, end: datetime, rows: int = 5000, days: int = 60, seed: int = 42
) -> DataFrame:
    """Generate valid order lines dated within ``days`` before ``end``, with ``updated_at`` set to ``end``.

    The output is deterministic for a given seed, regardless of partitioning.
    """
    rng = RowRandomGenerator(seed, [col("id")])
    age_seconds = rng.integer("order_ts", 1, int(timedelta(days=days).total_seconds()))
    price = greatest(
        rng.normal("unit_price", PRICE_MEAN, PRICE_DEVIATION), lit(LOWEST_PRICE)
    )
    country = rng.choice("country", list(MARKET_CURRENCIES))
    column_exprs = {
        **{name: rng.integer(name, *bounds) for name, bounds in INTEGER_RANGES.items()},
        "order_ts": add_seconds(
            timestamp_ntz_literal(end.replace(microsecond=0)), -age_seconds
        ),
        "unit_price": bround(price, 2),
        "currency": market_currency(country),
        "country": country,
        "status": rng.weighted_choice("status", STATUS_PROBABILITIES),
        "updated_at": timestamp_ntz_literal(end),
    }
    return spark.range(rows).select(
        *(
            column_exprs[field.name].cast(field.dataType).alias(field.name)
            for field in ORDER_LINE_SCHEMA
        )
    )
