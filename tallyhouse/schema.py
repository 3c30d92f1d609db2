"""Order line schema, keys and accepted values."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ORDER_LINE_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("order_line_id", LongType()),
        StructField("order_ts", TimestampNTZType()),
        StructField("customer_id", LongType()),
        StructField("product_id", LongType()),
        StructField("quantity", IntegerType()),
        StructField("unit_price", DecimalType(12, 2)),
        StructField("currency", StringType()),
        StructField("country", StringType()),
        StructField("status", StringType()),
        StructField("updated_at", TimestampNTZType()),
    ]
)
LOADED_LINE_SCHEMA = StructType(
    [*ORDER_LINE_SCHEMA, StructField("load_date", DateType())]
)

LINE_COLUMNS = tuple(ORDER_LINE_SCHEMA.names)
ID_COLUMNS = ("order_id", "order_line_id", "customer_id", "product_id")
MEASURE_COLUMNS = ("quantity", "unit_price")
TIME_COLUMNS = ("order_ts", "updated_at")

# Maximum length of each string column, in code points.
TEXT_LENGTHS = {"currency": 3, "country": 64, "status": 16}

# Rows with the same LINE_KEY are versions of one order line. The latest version is the one that
# sorts last by VERSION_ORDER; the columns after updated_at are only tie-breakers.
LINE_KEY = ("order_id", "order_line_id", "order_ts")
VERSION_KEY = (*LINE_KEY, "updated_at")
VERSION_ORDER = (
    "updated_at",
    *(name for name in LINE_COLUMNS if name not in VERSION_KEY),
)

# Valid order line statuses, and the currency of each market.
STATUSES = ("completed", "cancelled", "pending")
MARKET_CURRENCIES = {
    "US": "USD",
    "CA": "CAD",
    "GB": "GBP",
    "DE": "EUR",
    "FR": "EUR",
    "IN": "INR",
    "AU": "AUD",
}
