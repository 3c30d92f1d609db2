"""DuckDB reference SQL that tests use to verify this package's queries."""

LINE_FIELDS = """order_id, order_line_id, order_ts, customer_id, product_id, quantity, unit_price,
    currency, country, status, updated_at"""

LINES_UPDATED_IN_RANGE = """
SELECT * FROM raw_orders
WHERE updated_at >= TIMESTAMP '2024-02-26 12:00:00' AND updated_at < TIMESTAMP '2024-03-11 12:00:00'
"""


def _build_export_sql(run: int, load_filter: str) -> str:
    """Build the CTE that appends export ``run`` to earlier ones; ``load_filter`` selects the rows loaded by then."""
    return f"""
through_{run} AS MATERIALIZED (
    SELECT * FROM through_{run - 1}
    UNION ALL SELECT {run}, * FROM (
        SELECT {LINE_FIELDS} FROM raw_orders
        WHERE {load_filter}
            AND updated_at >= coalesce((SELECT max(updated_at) FROM through_{run - 1}) - INTERVAL 48 HOUR, updated_at)
        EXCEPT SELECT {LINE_FIELDS} FROM through_{run - 1}))"""


LINES_OF_THREE_EXPORTS = f"""
WITH through_0 AS (SELECT 0 AS export_run, {LINE_FIELDS} FROM raw_orders LIMIT 0),
{_build_export_sql(1, "load_date <= '2024-03-18'")},
{_build_export_sql(2, "load_date <= '2024-03-25'")},
{_build_export_sql(3, "true")}
SELECT * FROM through_3
"""
