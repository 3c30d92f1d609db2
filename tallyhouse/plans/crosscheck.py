"""DuckDB reference SQL that tests use to compute the expected results of this package's queries."""

from tallyhouse.ingest.crosscheck import (
    NIGHTLY_CLEANING,
    RAW_TABLE_AFTER_NIGHTLY_LOADS,
    STORED_FIELDS,
)
from tallyhouse.models.crosscheck import (
    COMPLETED,
    DAILY_SALES,
    FACT_MEASURES,
    REVENUE,
    build_incremental_run_sql,
)
from tallyhouse.sources.crosscheck import LINE_FIELDS

# Control totals. The enclosing query must define the "fact" and "versions" CTEs.
_CONTROL_TOTALS = f"""
SELECT 'src_orders' AS relation, count(*) AS row_count, NULL::BIGINT AS open_versions,
    NULL::DECIMAL(38, 2) AS revenue
FROM raw_orders
UNION ALL SELECT 'orders_enriched', count(*), NULL, {REVENUE} FROM {COMPLETED}
UNION ALL SELECT 'fct_daily_sales', count(*), NULL, sum(gross_revenue) FROM fact
UNION ALL SELECT 'customers_snapshot', count(*), count(DISTINCT customer_id), NULL FROM versions
UNION ALL SELECT 'dim_customer', count(*), count(DISTINCT customer_id), NULL FROM versions
"""
_LATEST_UPDATES = """
    SELECT customer_id, max(updated_at) FROM raw_orders
    WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL"""

TOTALS_AFTER_ONE_BUILD = f"""
WITH fact AS ({DAILY_SALES}), versions AS ({_LATEST_UPDATES} GROUP BY ALL)
{_CONTROL_TOTALS}
"""

TOTALS_AFTER_TWO_BUILDS = f"""
WITH first_fact AS (
    SELECT sales_date, {FACT_MEASURES} FROM {COMPLETED} WHERE load_date <= '2024-03-01' GROUP BY ALL),
fact AS {build_incremental_run_sql("first_fact", COMPLETED)},
versions AS (
    {_LATEST_UPDATES} AND load_date <= '2024-03-01' GROUP BY ALL UNION {_LATEST_UPDATES} GROUP BY ALL)
{_CONTROL_TOTALS}
"""

FACT_OF_FIRST_RUN = f"""
WITH {NIGHTLY_CLEANING}
SELECT order_ts::DATE AS sales_date, {FACT_MEASURES}
FROM (SELECT {STORED_FIELDS} FROM loaded) WHERE status = 'completed' GROUP BY ALL
"""

FACT_OF_SECOND_RUN = f"""
WITH first_fact AS ({DAILY_SALES}),
all_completed AS (
    SELECT *, order_ts::DATE AS sales_date FROM ({RAW_TABLE_AFTER_NIGHTLY_LOADS})
    WHERE status = 'completed')
SELECT * FROM {build_incremental_run_sql("first_fact", "all_completed")}
"""

NIGHTLY_OUTCOMES = f"""
WITH {NIGHTLY_CLEANING}
SELECT batch AS load_date,
    if(batch IN (SELECT batch FROM kept WHERE NOT valid), 'refused', 'loaded') AS outcome, source_rows,
    coalesce(lines, 0) AS stored_rows, coalesce(units, 0)::BIGINT AS stored_units
FROM (SELECT batch, count(*) AS source_rows FROM parsed GROUP BY batch)
LEFT JOIN (SELECT batch, count(*) AS lines, sum(quantity) AS units FROM loaded GROUP BY batch) USING (batch)
"""

FACT_AFTER_ROLLBACKS = f"""
WITH marked AS (
    SELECT *, order_ts::DATE AS sales_date, load_date = '2024-04-01' OR (load_date = '2024-01-10'
        AND 2 * row_number() OVER copies <= count(*) OVER copies) AS withdrawn
    FROM raw_orders WINDOW copies AS (PARTITION BY {LINE_FIELDS}, load_date)),
fact AS (SELECT sales_date, {FACT_MEASURES} FROM marked WHERE status = 'completed' AND NOT withdrawn GROUP BY ALL),
days AS (
    SELECT sales_date AS day, count(*) FILTER (withdrawn AND status = 'completed') > 0 AS refreshed,
        count(*) FILTER (NOT withdrawn) AS raw_rows
    FROM marked GROUP BY ALL)
SELECT fact.*, refreshed, raw_rows FROM fact JOIN days ON sales_date IS NOT DISTINCT FROM day
"""

# File counts are excluded from the comparison.
TOTALS_DURING_COMPACTION = f"""
SELECT unnest(['before', 'stopped', 'compacted', 'repeated']) AS stage, count(*) AS row_count,
    count(DISTINCT ({LINE_FIELDS}, load_date)) AS distinct_rows, coalesce({REVENUE}, 0) AS amount
FROM raw_orders
"""
