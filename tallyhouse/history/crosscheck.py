"""Reference DuckDB SQL that tests use to verify this package's query results."""

from tallyhouse.models.crosscheck import CUSTOMER_ATTRIBUTES_DESC, REVENUE, SALES

_VALID_PERIOD = "valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to > valid_from)"


def build_scd2_sql(source_table: str) -> str:
    """Build SQL for an SCD Type 2 dimension with one version per customer and ``valid_from`` in ``source_table``."""
    return f"""
SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT customer_id, country, status, valid_from FROM {source_table}
    WHERE customer_id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, valid_from ORDER BY {CUSTOMER_ATTRIBUTES_DESC}) = 1)
"""


REPAIRED_HISTORY = build_scd2_sql("customer_versions")

HISTORY_AUDIT = f"""
WITH followed AS (
    SELECT *, {_VALID_PERIOD} AS proper, CASE WHEN proper THEN lead(valid_from) OVER (
        PARTITION BY customer_id, {_VALID_PERIOD} ORDER BY valid_from, valid_to NULLS LAST) END AS next_start
    FROM customer_versions)
SELECT customer_id, count(*) AS versions, count(*) FILTER (valid_to IS NULL) AS open_versions,
    count(*) FILTER (NOT proper) AS bad_periods, count(*) FILTER (valid_to < next_start) AS gaps,
    count(next_start) FILTER (valid_to IS NULL OR valid_to > next_start) AS overlapping,
    open_versions = 1 AND bad_periods + gaps + overlapping = 0 AS sound
FROM followed
GROUP BY customer_id
"""

COMPACTED_HISTORY = f"""
WITH periods AS (
    SELECT customer_id, country, status, valid_from, coalesce(valid_to, 'infinity') AS valid_to
    FROM customer_versions WHERE customer_id IS NOT NULL AND {_VALID_PERIOD}),
reached AS (
    SELECT *, max(valid_to) OVER (
        PARTITION BY customer_id, country, status ORDER BY valid_from
        RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS reach
    FROM periods),
numbered AS (
    SELECT *, count(*) FILTER (reach IS NULL OR reach < valid_from) OVER (
        PARTITION BY customer_id, country, status ORDER BY valid_from) AS island
    FROM reached)
SELECT customer_id, country, status, min(valid_from) AS valid_from,
    nullif(max(valid_to), 'infinity') AS valid_to, max(valid_to) = 'infinity' AS is_current,
    count(*) AS merged_versions
FROM numbered
GROUP BY customer_id, country, status, island
"""

NIGHTLY_SNAPSHOT_HISTORY = f"""
WITH seen AS (
    SELECT night, customer_id, country, status, updated_at
    FROM (SELECT DISTINCT load_date AS night FROM raw_orders) JOIN raw_orders ON load_date <= night
    WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY night, customer_id ORDER BY updated_at DESC, {CUSTOMER_ATTRIBUTES_DESC}) = 1),
opened AS (
    SELECT * FROM seen
    QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY night) = 1)
SELECT customer_id, country, status, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
    valid_to IS NULL AS is_current, night AS opened_on
FROM opened
"""

SALES_BY_COUNTRY_AT_ORDER_TIME = f"""
WITH versions AS (
    SELECT customer_id, valid_from, valid_to, country AS home FROM customer_versions
    WHERE customer_id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, valid_from
        ORDER BY valid_to DESC NULLS FIRST, country DESC NULLS LAST) = 1),
attributed AS (
    SELECT *, valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to > order_ts) AS matched
    FROM {SALES} AS sales ASOF LEFT JOIN versions
        ON sales.customer_id = versions.customer_id AND order_ts >= valid_from)
SELECT date_trunc('month', order_ts)::DATE AS sales_month, matched,
    CASE WHEN matched THEN home END AS customer_country, currency, count(*) AS lines,
    coalesce({REVENUE}, 0) AS revenue
FROM attributed
GROUP BY ALL
"""

CUSTOMERS_ON_RUN_DATES = """
SELECT run_date, country, status, count(DISTINCT customer_id) AS customers
FROM load_runs JOIN customer_versions
    ON valid_from <= run_date::TIMESTAMP AND coalesce(valid_to, 'infinity') > run_date::TIMESTAMP
WHERE customer_id IS NOT NULL
GROUP BY ALL
"""
