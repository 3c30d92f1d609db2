"""DuckDB reference SQL that tests use to compute the expected results of this package's queries."""

from tallyhouse.models.crosscheck import (
    ENRICHED_LINES,
    FACT_MEASURES,
    REVENUE,
    SALES,
    build_incremental_run_sql,
)
from tallyhouse.schema import ID_COLUMNS, LINE_COLUMNS, MEASURE_COLUMNS

TODAY = "(SELECT max(load_date) FROM raw_orders)"

_NOT_NULL = {
    ("src_orders", "raw_orders"): ("order_id", "order_line_id", "order_ts", "quantity"),
    ("orders_enriched", f"({ENRICHED_LINES})"): ("line_amount",),
    ("fct_daily_sales", "inherited_fact"): ("sales_date", "orders", "gross_revenue"),
    ("dim_customer", "customer_versions"): ("customer_id",),
}
_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{relation}', 'not_null', '{column}', count(*) FROM {source_sql} WHERE {column} IS NULL"
    for (relation, source_sql), columns in _NOT_NULL.items()
    for column in columns
)

DECLARED_TEST_RESULTS = f"""
SELECT *, failures = 0 AS passed
FROM (
    {_NULL_COUNTS}
    UNION ALL
    SELECT 'fct_daily_sales', 'unique', 'sales_date', count(sales_date)
    FROM (SELECT sales_date FROM inherited_fact GROUP BY sales_date HAVING count(*) > 1)
) AS results(relation, check_name, column_name, failures)
"""

QUALITY_GATE_RESULTS = f"""
WITH facts AS (
    SELECT 'rebuilt' AS relation, 1 AS one, sales_date, {FACT_MEASURES} FROM {SALES} GROUP BY ALL
    UNION ALL SELECT 'inherited', 1, * FROM inherited_fact),
counted AS (
    SELECT relation, [
        0, (count(one) = 0)::BIGINT, count(one) - count(DISTINCT sales_date),
        if(max(sales_date) >= {TODAY} - 2, 0, 1),
        count(*) FILTER (orders < 0) + count(*) FILTER (units_sold < 0)
            + count(*) FILTER (gross_revenue < 0),
        4 * count(one) - count(sales_date) - count(orders) - count(units_sold) - count(gross_revenue)
    ] AS found
    FROM (VALUES ('rebuilt'), ('inherited')) AS stored(relation) LEFT JOIN facts USING (relation)
    GROUP BY relation
    UNION ALL SELECT 'absent', [1])
SELECT relation, place::INT AS check_order,
    ['exists', 'not_empty', 'grain', 'freshness', 'non_negative', 'no_nulls'][place] AS check_name,
    found[place] AS failures, failures = 0 AS passed, list_sum(found[:place]) = failures AS reached
FROM (SELECT *, generate_subscripts(found, 1) AS place FROM counted)
"""

RECONCILED_REVENUE = f"""
WITH built AS (
    SELECT sales_date, {FACT_MEASURES} FROM {SALES} WHERE load_date <= {TODAY} - 2 GROUP BY ALL),
of_fact AS (
    SELECT sales_date, coalesce(gross_revenue, 0) AS fact_revenue FROM {build_incremental_run_sql("built", SALES)}),
of_lines AS (SELECT sales_date, coalesce({REVENUE}, 0) AS line_revenue FROM {SALES} GROUP BY ALL)
SELECT *, fact_revenue - line_revenue AS difference, (abs(difference) <= 0.01) IS TRUE AS passed
FROM of_fact FULL JOIN of_lines USING (sales_date)
WHERE sales_date >= {TODAY} - 7
"""

UNACCEPTED_VALUES = """
SELECT column_name, bad_value, count(*) AS failures, min(load_date) AS first_load_date,
    max(load_date) AS last_load_date
FROM (
    SELECT 'status', status, load_date FROM raw_orders
    WHERE status NOT IN ('completed', 'cancelled', 'pending')
    UNION ALL SELECT 'country', country, load_date FROM raw_orders
    WHERE country NOT IN ('US', 'CA', 'GB', 'DE', 'FR', 'IN', 'AU')
    UNION ALL SELECT 'currency', currency, load_date FROM raw_orders
    WHERE currency NOT IN ('USD', 'CAD', 'GBP', 'EUR', 'INR', 'AUD')
) AS findings(column_name, bad_value, load_date)
GROUP BY ALL
"""

CURRENCY_CONSISTENCY = """
SELECT country, currency, expected_currency, CASE
    WHEN expected_currency IS NULL THEN 'unknown_country' WHEN currency IS NULL THEN 'missing_currency'
    WHEN currency = expected_currency THEN 'match' ELSE 'mismatch' END AS verdict, count(*) AS lines
FROM raw_orders LEFT JOIN (
    VALUES ('US', 'USD'), ('CA', 'CAD'), ('GB', 'GBP'), ('DE', 'EUR'), ('FR', 'EUR'), ('IN', 'INR'),
        ('AU', 'AUD')
) AS markets(country, expected_currency) USING (country)
GROUP BY ALL
"""

CUSTOMER_COVERAGE = """
SELECT load_date, count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (NOT known) AS unknown_customers, count(*) AS lines,
    count(*) FILTER (NOT known) AS unmatched_lines
FROM (
    SELECT *, EXISTS (FROM customer_versions WHERE customer_id = raw_orders.customer_id) AS known
    FROM raw_orders)
GROUP BY load_date
"""

KEY_UNIQUENESS = " UNION ALL ".join(
    f"""
SELECT '{key_name}' AS key_name,
    ((SELECT count(*) FROM raw_orders) - coalesce(sum(copies), 0))::BIGINT AS null_key_rows,
    count(*) AS distinct_keys, count(*) FILTER (copies > 1) AS repeated_keys,
    coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows, repeated_keys = 0 AS is_unique,
    repeated_keys = 0 AND count(*) = (SELECT count(*) FROM raw_orders) AS is_grain
FROM (
    SELECT count(*) AS copies FROM (SELECT {key} FROM raw_orders)
    WHERE COLUMNS(*) IS NOT NULL GROUP BY {key})
"""
    for key_name, key in {
        "order_line": "order_id, order_line_id",
        "line_key": "order_id, order_line_id, order_ts",
        "line_version": "order_id, order_line_id, order_ts, updated_at",
    }.items()
)

_NEGATIVE_COUNTS = {
    name: f"count(*) FILTER ({name} < 0)" for name in (*ID_COLUMNS, *MEASURE_COLUMNS)
}

COLUMN_PROFILE = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_rows,
    count(DISTINCT {name}) AS distinct_values, {_NEGATIVE_COUNTS.get(name, "NULL")} AS negative_rows
FROM raw_orders
""" for name in LINE_COLUMNS)

FRESHNESS_BY_COUNTRY = f"""
SELECT *, age_days <= 2 AS fresh
FROM (
    SELECT country, min(sales_date) AS first_sales_date, max(sales_date) AS last_sales_date,
        (last_sales_date - first_sales_date + 1 - count(DISTINCT sales_date))::INT AS missing_days,
        ({TODAY} - last_sales_date)::INT AS age_days
    FROM {SALES} GROUP BY country)
"""

PRICE_OUTLIERS = """
SELECT order_id, order_line_id, order_ts, product_id, currency, unit_price, median_price
FROM raw_orders JOIN (
    SELECT product_id, currency, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM raw_orders WHERE unit_price > 0 GROUP BY ALL HAVING count(*) >= 10
) USING (product_id, currency)
WHERE unit_price > 0 AND (unit_price > 5 * median_price OR 5 * unit_price < median_price)
"""

# Message text is excluded from the comparison.
AUDIT_RESULTS = f"""
WITH facts AS (
    SELECT 'rebuilt' AS candidate, 1 AS one, sales_date, {FACT_MEASURES} FROM {SALES} GROUP BY ALL
    UNION ALL SELECT 'inherited', 1, * FROM inherited_fact),
counted AS (
    SELECT candidate, turn, count(one) AS size, max(sales_date) AS latest_date, [
        (size = 0)::BIGINT, size - count(DISTINCT sales_date), if(latest_date >= {TODAY} - 2, 0, 1),
        count(*) FILTER (orders < 0), count(*) FILTER (units_sold < 0), count(*) FILTER (gross_revenue < 0),
        size - count(sales_date), size - count(orders), size - count(units_sold), size - count(gross_revenue)
    ] AS found
    FROM (VALUES ('rebuilt', 1), ('inherited', 2)) AS offered(candidate, turn) LEFT JOIN facts USING (candidate)
    GROUP BY candidate, turn),
published AS (
    SELECT *, coalesce(arg_max(size, turn) FILTER (list_sum(found) = 0) OVER (ORDER BY turn), 0) AS published_rows
    FROM counted)
SELECT candidate,
    unnest(['not_empty', 'grain', 'freshness'] || repeat(['non_negative'], 3) || repeat(['no_nulls'], 4)) AS check_name,
    unnest(['sales_date', 'sales_date'] || repeat(['sales_date', 'orders', 'units_sold', 'gross_revenue'], 2))
        AS column_name,
    unnest(found) AS failures, latest_date, published_rows
FROM published
"""
