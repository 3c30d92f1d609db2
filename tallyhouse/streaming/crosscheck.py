"""DuckDB reference SQL that the tests use to verify this package's queries."""

from tallyhouse.history.crosscheck import build_scd2_sql
from tallyhouse.ingest.crosscheck import NIGHTLY_CLEANING, STORED_FIELDS
from tallyhouse.models.crosscheck import (
    FACT_MEASURES,
    HAS_VERSION_KEY,
    LATEST_VERSIONS,
    REVENUE,
    SALES,
)
from tallyhouse.reports.crosscheck import SALES_WITH_WATERMARK

DISTINCT_VALID_LINES = f"""
WITH {NIGHTLY_CLEANING}, valid_lines AS MATERIALIZED (SELECT * FROM passing WHERE valid)
SELECT DISTINCT {STORED_FIELDS} FROM valid_lines
"""

DATED_DAILY_SALES = f"SELECT sales_date, {FACT_MEASURES} FROM {SALES} GROUP BY ALL"

NET_SALES_BY_CURRENCY = f"""
SELECT order_ts::DATE AS sales_date, currency, count(*) AS lines,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold, coalesce({REVENUE}, 0) AS net_revenue
FROM ({LATEST_VERSIONS})
WHERE status = 'completed' AND {HAS_VERSION_KEY}
GROUP BY ALL
"""

VERSION_PER_UPDATE = build_scd2_sql(
    "(SELECT *, updated_at AS valid_from FROM raw_orders)"
)

SALES_BY_TIMELINESS = f"""
SELECT sales_date, count(*) FILTER (NOT late) AS on_time_lines,
    coalesce({REVENUE} FILTER (NOT late), 0) AS on_time_revenue, count(*) FILTER (late) AS late_lines,
    coalesce({REVENUE} FILTER (late), 0) AS late_revenue
FROM (SELECT *, (sales_date < mark - 2) IS TRUE AS late FROM {SALES_WITH_WATERMARK})
GROUP BY sales_date
"""

LOAD_VERDICTS = """
SELECT load_date, count(*) AS row_count,
    count(*) FILTER (
        order_id IS NULL OR order_line_id IS NULL OR order_ts IS NULL OR quantity IS NULL) AS null_rows,
    count(*) FILTER (status NOT IN ('completed', 'cancelled', 'pending')) AS bad_status_rows,
    count(*) FILTER (quantity < 0 OR unit_price < 0) AS negative_rows,
    null_rows + bad_status_rows + negative_rows = 0 AS passed
FROM raw_orders
GROUP BY load_date
"""
