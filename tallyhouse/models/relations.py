"""Warehouse model definitions: each model's layer, name, and table and column descriptions."""

from tallyhouse.sources.warehouse import Relation

STAGED_LINES = Relation(
    "staging", "src_orders", "Every raw order line, in the agreed types"
)
ENRICHED_LINES = Relation(
    "intermediate",
    "orders_enriched",
    "Completed lines with their amount",
    {"line_amount": "Quantity times unit price"},
)
CURRENT_LINES = Relation(
    "intermediate", "current_lines", "The latest version of every order line"
)
CUSTOMER_HISTORY = Relation(
    "snapshots",
    "customers_snapshot",
    "Every version of a customer that a run has seen",
    {
        "status": "The status of the customer's latest order line",
        "valid_to": "End of the version, excluded; null while it is open",
        "closed_by": "The snapshot that closed the version, or open",
    },
)
SNAPSHOT_PARTS = Relation(
    "snapshots",
    "seen_parts",
    "The parts of the raw table that the customer history covers",
)
DAILY_SALES = Relation(
    "marts",
    "fct_daily_sales",
    "Completed sales per calendar day",
    {
        "orders": "Distinct orders with a line on the day; does not add up over days",
        "gross_revenue": "Sum of line amounts, with currencies unconverted",
    },
)
CONVERTED_DAILY_SALES = Relation(
    "marts",
    "fct_daily_sales_usd",
    "Completed sales per calendar day, converted at order time",
    {"unrated_lines": "Lines left out of the revenue because no rate was in force"},
)
CUSTOMER_DIMENSION = Relation(
    "marts",
    "dim_customer",
    "Every version of every customer with its period",
    {"is_current": "Whether the version is still open"},
)

# Models published by a build, in dependency order.
MODELS = (
    STAGED_LINES,
    ENRICHED_LINES,
    CUSTOMER_HISTORY,
    DAILY_SALES,
    CUSTOMER_DIMENSION,
)
