"""DuckDB reference SQL that gives the tests the expected results of this package's queries."""

from tallyhouse.sources.crosscheck import LINE_FIELDS

COMPLETED = "(SELECT *, order_ts::DATE AS sales_date FROM raw_orders WHERE status = 'completed')"
SALES = f"(SELECT * FROM {COMPLETED} WHERE order_ts IS NOT NULL)"
REVENUE = "sum(quantity::DECIMAL(20, 0) * unit_price)"
FACT_MEASURES = f"""count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units_sold,
    {REVENUE} AS gross_revenue"""
LATEST_VERSION_FIRST = """updated_at DESC NULLS LAST, customer_id DESC NULLS LAST,
    product_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
    currency DESC NULLS LAST, country DESC NULLS LAST, status DESC NULLS LAST, load_date DESC"""
CUSTOMER_ATTRIBUTES_DESC = "country DESC NULLS LAST, status DESC NULLS LAST"
HAS_VERSION_KEY = """order_id IS NOT NULL AND order_line_id IS NOT NULL AND order_ts IS NOT NULL
    AND updated_at IS NOT NULL"""


def build_cutoff_sql(fact_table: str) -> str:
    """Build SQL for the first date that an incremental run on ``fact_table`` recomputes."""
    return (
        f"(SELECT coalesce(max(sales_date), DATE '1900-01-01') - 2 FROM {fact_table})"
    )


def build_incremental_run_sql(fact_table: str, completed_lines: str) -> str:
    """Build SQL for the rows of ``fact_table`` after one incremental run over ``completed_lines``."""
    return f"""(
    WITH fresh AS (
        SELECT sales_date, {FACT_MEASURES} FROM {completed_lines}
        WHERE sales_date >= {build_cutoff_sql(fact_table)} GROUP BY ALL)
    SELECT * FROM fresh UNION ALL SELECT * FROM {fact_table} ANTI JOIN fresh USING (sales_date))"""


STAGED_LINES = f"""
SELECT * REPLACE (currency[:3] AS currency, country[:64] AS country, status[:16] AS status)
FROM (SELECT {LINE_FIELDS} FROM raw_orders)
"""

ENRICHED_LINES = f"""
SELECT {LINE_FIELDS}, (quantity * unit_price)::DECIMAL(14, 2) AS line_amount FROM {COMPLETED}
"""

ENRICHED_COLUMN_DOCUMENTATION = f"""
WITH filled AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM ({ENRICHED_LINES})) ON COLUMNS(*))
SELECT name AS column_name,
    list_position(regexp_split_to_array('{LINE_FIELDS}, line_amount', ',\\s+'), name) AS column_position,
    CASE name WHEN 'line_amount' THEN 'Quantity times unit price' END AS column_description,
    'Completed lines with their amount' AS table_description, value AS filled_rows
FROM filled
"""

DISTINCT_LINES = f"""
SELECT {LINE_FIELDS}, count(*) AS copies, min(load_date) AS first_load_date
FROM raw_orders GROUP BY ALL
"""

LATEST_VERSIONS = f"""
SELECT *, count(*) OVER (PARTITION BY order_id, order_line_id, order_ts) AS versions
FROM raw_orders
QUALIFY row_number() OVER (
    PARTITION BY order_id, order_line_id, order_ts ORDER BY {LATEST_VERSION_FIRST}) = 1
"""

# When versions tie on updated_at, keep the one from the earliest batch.
MERGED_LINES = f"""
SELECT * FROM raw_orders
WHERE {HAS_VERSION_KEY}
QUALIFY row_number() OVER (
    PARTITION BY order_id, order_line_id, order_ts
    ORDER BY updated_at DESC, load_date > '2024-03-01', load_date > '2024-03-25', {LATEST_VERSION_FIRST}
) = 1
"""

DAILY_SALES = f"SELECT sales_date, {FACT_MEASURES} FROM {COMPLETED} GROUP BY ALL"

LATEST_DAYS = f"{DAILY_SALES} ORDER BY sales_date DESC NULLS FIRST LIMIT 10"

DAILY_SALES_AFTER_THREE_RUNS = f"""
WITH first_run AS (
    SELECT sales_date, {FACT_MEASURES} FROM {COMPLETED} WHERE load_date <= '2024-03-18' GROUP BY ALL),
seen_next AS (SELECT * FROM {COMPLETED} WHERE load_date <= '2024-03-25'),
second_run AS {build_incremental_run_sql("first_run", "seen_next")}
SELECT * FROM {build_incremental_run_sql("second_run", COMPLETED)}
"""

INHERITED_FACT_AFTER_REFRESH = (
    f"SELECT * FROM {build_incremental_run_sql('inherited_fact', COMPLETED)}"
)

DAILY_SALES_WITH_TOUCHED_DAYS = f"""
SELECT sales_date, {FACT_MEASURES}, max(load_date) > '2024-03-25' AS refreshed FROM {SALES} GROUP BY ALL
"""

FIRST_CUSTOMER_VERSIONS = f"""
SELECT customer_id, country, status, updated_at, md5(customer_id || '|' || updated_at) AS scd_id,
    updated_at AS valid_from, NULL::TIMESTAMP AS valid_to
FROM raw_orders
WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY updated_at DESC, {CUSTOMER_ATTRIBUTES_DESC}) = 1
"""

MERGED_CUSTOMER_HISTORY = f"""
WITH latest AS ({FIRST_CUSTOMER_VERSIONS}),
compared AS (
    SELECT stored.*, CASE WHEN stored.valid_to IS NULL AND stored.valid_from < latest.updated_at
        THEN latest.updated_at END AS closed_at
    FROM customer_versions AS stored LEFT JOIN latest USING (customer_id))
SELECT * EXCLUDE (closed_at) REPLACE (coalesce(valid_to, closed_at) AS valid_to) FROM compared
UNION ALL
SELECT * FROM latest
WHERE EXISTS (FROM compared WHERE customer_id = latest.customer_id AND closed_at IS NOT NULL)
    OR NOT EXISTS (FROM compared WHERE customer_id = latest.customer_id AND valid_to IS NULL)
"""

CUSTOMER_DIMENSION = """
SELECT customer_id, country, status, valid_from, valid_to, valid_to IS NULL AS is_current
FROM customer_versions
ORDER BY customer_id NULLS LAST, valid_from NULLS LAST
"""

CURRENT_CUSTOMERS = f"""
SELECT customer_id, country, status, valid_from FROM customer_versions
WHERE valid_to IS NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY valid_from DESC NULLS FIRST, {CUSTOMER_ATTRIBUTES_DESC}) = 1
"""

DAILY_SALES_USD = f"""
WITH rates AS (
    SELECT currency, valid_from, rate FROM exchange_rates WHERE rate > 0 AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY currency, valid_from ORDER BY updated_at DESC NULLS LAST, rate DESC) = 1),
rated AS (
    SELECT sales.*, if(sales.currency = 'USD', 1, rate)::DECIMAL(14, 8) AS rate
    FROM {SALES} AS sales ASOF LEFT JOIN rates ON sales.currency = rates.currency AND order_ts >= valid_from)
SELECT sales_date, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units_sold,
    sum(round(quantity::DECIMAL(20, 0) * unit_price * rate, 2)) AS revenue_usd,
    count(*) FILTER (rate IS NULL) AS unrated_lines
FROM rated GROUP BY ALL
"""
