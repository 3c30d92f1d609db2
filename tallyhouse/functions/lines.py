"""Column expressions for order lines."""

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, lit, try_element_at

from tallyhouse.schema import MARKET_CURRENCIES


def is_completed() -> Column:
    """Return whether the order line is a completed sale. The match is case- and whitespace-sensitive."""
    return col("status") == "completed"


def market_currency(country: Column) -> Column:
    """Look up a country's currency, returning null if the country is not a supported market."""
    map_literals = (
        lit(value) for entry in MARKET_CURRENCIES.items() for value in entry
    )
    return try_element_at(create_map(*map_literals), country)
