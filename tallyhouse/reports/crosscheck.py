"""DuckDB reference SQL that tests use to verify this package's exact queries."""

from tallyhouse.models.crosscheck import (
    LATEST_VERSION_FIRST,
    COMPLETED,
    FACT_MEASURES,
    HAS_VERSION_KEY,
    LATEST_VERSIONS,
    REVENUE,
    SALES,
)
from tallyhouse.quality.crosscheck import TODAY

_MONTHLY_SALES = (
    f"(SELECT *, date_trunc('month', sales_date)::DATE AS sales_month FROM {SALES})"
)

DAILY_SALES_BY_MARKET = (
    f"SELECT sales_date, country, currency, {FACT_MEASURES} FROM {SALES} GROUP BY ALL"
)

MONTHLY_ROLLUP = f"""
SELECT currency,
    ['month_country', 'month', 'country', 'total'][grouping(sales_month, country) + 1] AS rollup_level,
    sales_month, country, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
    coalesce({REVENUE}, 0) AS revenue
FROM {_MONTHLY_SALES}
GROUP BY currency, CUBE (sales_month, country)
"""

ROLLING_TREND = f"""
WITH calendar AS (
    SELECT currency, min(sales_date) AS first_day,
        unnest(generate_series(min(sales_date), max(sales_date), INTERVAL 1 DAY))::DATE AS day
    FROM {SALES} GROUP BY currency)
SELECT calendar.currency, day AS sales_date,
    coalesce({REVENUE} FILTER (sales.sales_date = day), 0) AS revenue,
    coalesce({REVENUE} FILTER (sales.sales_date > day - 7), 0) AS revenue_7d,
    CASE WHEN day - 7 >= first_day THEN coalesce({REVENUE} FILTER (sales.sales_date = day - 7), 0)
        END AS revenue_week_before,
    count(DISTINCT customer_id) AS customers_28d
FROM calendar LEFT JOIN {SALES} AS sales
    ON sales.currency IS NOT DISTINCT FROM calendar.currency AND sales.sales_date BETWEEN day - 27 AND day
GROUP BY calendar.currency, day, first_day
"""

TOP_PRODUCTS = f"""
SELECT sales_month, currency, row_number() OVER (
        PARTITION BY sales_month, currency ORDER BY revenue DESC, product_id)::INT AS product_rank,
    product_id, units_sold, revenue
FROM (
    SELECT sales_month, currency, product_id, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
        coalesce({REVENUE}, 0) AS revenue
    FROM {_MONTHLY_SALES} WHERE product_id IS NOT NULL AND currency IS NOT NULL GROUP BY ALL)
QUALIFY product_rank <= 10
"""

NET_DAILY_SALES = f"""
WITH loaded AS (SELECT sales_date, coalesce({REVENUE}, 0) AS loaded_revenue FROM {SALES} GROUP BY ALL),
net AS (
    SELECT order_ts::DATE AS sales_date, {FACT_MEASURES} FROM ({LATEST_VERSIONS})
    WHERE status = 'completed' GROUP BY ALL)
SELECT sales_date, coalesce(orders, 0) AS net_orders, coalesce(units_sold, 0) AS net_units,
    coalesce(gross_revenue, 0) AS net_revenue, loaded_revenue, loaded_revenue - net_revenue AS overstated
FROM loaded LEFT JOIN net USING (sales_date)
"""

ORDER_STATES = f"""
SELECT order_id, lines, first_order_ts,
    if(statuses IN (['completed'], ['cancelled'], ['pending']), statuses[1], 'mixed') AS order_status,
    CASE WHEN len(currencies) = 1 THEN currencies[1] END AS currency,
    CASE WHEN currency IS NOT NULL THEN amount END AS completed_amount
FROM (
    SELECT order_id, count(*) AS lines, min(order_ts) AS first_order_ts,
        list(DISTINCT status) AS statuses, list(DISTINCT currency) AS currencies,
        coalesce({REVENUE} FILTER (status = 'completed'), 0) AS amount
    FROM ({LATEST_VERSIONS}) WHERE order_id IS NOT NULL GROUP BY order_id)
"""

STATUS_TRANSITIONS = f"""
WITH versions AS (
    SELECT order_id, order_line_id, order_ts, updated_at, max(status) AS status FROM raw_orders
    WHERE status IN ('completed', 'cancelled', 'pending') AND {HAS_VERSION_KEY} GROUP BY ALL),
moves AS (
    SELECT lag(status) OVER line AS from_status, status AS to_status,
        epoch_us(updated_at) - epoch_us(lag(updated_at) OVER line) AS microseconds
    FROM versions WINDOW line AS (PARTITION BY order_id, order_line_id, order_ts ORDER BY updated_at))
SELECT from_status, to_status, count(*) AS transitions, avg(microseconds) / 3600e6 AS mean_hours
FROM moves WHERE from_status IS NOT NULL GROUP BY ALL
"""

_FIRST_AND_CURRENT = f"""
    SELECT list(raw_orders ORDER BY {LATEST_VERSION_FIRST}) AS versions, versions[-1] AS old, versions[1] AS new
    FROM raw_orders WHERE {HAS_VERSION_KEY} GROUP BY order_id, order_line_id, order_ts"""

CORRECTED_COLUMNS = f"WITH ends AS ({_FIRST_AND_CURRENT})" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, count(*) AS changed_lines, count(*) FILTER (
    old.quantity * old.unit_price IS DISTINCT FROM new.quantity * new.unit_price) AS repriced_lines
FROM ends WHERE old.{name} IS DISTINCT FROM new.{name} HAVING count(*) > 0
"""
    for name in (
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        "currency",
        "country",
        "status",
    )
)

PENDING_AFTER_EACH_LOAD = f"""
WITH nights AS (SELECT DISTINCT load_date AS night FROM raw_orders),
known AS (
    SELECT night, status, quantity FROM nights JOIN raw_orders ON load_date <= night
    WHERE {HAS_VERSION_KEY}
    QUALIFY row_number() OVER (
        PARTITION BY night, order_id, order_line_id, order_ts ORDER BY {LATEST_VERSION_FIRST}) = 1)
SELECT night AS load_date, count(*) FILTER (status = 'pending') AS pending_lines,
    coalesce(sum(quantity) FILTER (status = 'pending'), 0)::BIGINT AS pending_units
FROM nights LEFT JOIN known USING (night)
GROUP BY night
"""

VALUE_BY_CUSTOMER = f"""
SELECT *, rank() OVER (PARTITION BY currency ORDER BY revenue DESC) AS revenue_rank
FROM (
    SELECT customer_id, currency, min(sales_date) AS first_sales_date,
        ({TODAY} - max(sales_date))::INT AS recency_days, count(DISTINCT order_id) AS orders,
        coalesce({REVENUE}, 0) AS revenue
    FROM {SALES} WHERE customer_id IS NOT NULL AND currency IS NOT NULL GROUP BY customer_id, currency)
"""

WEEKLY_RETENTION = f"""
WITH visits AS (
    SELECT DISTINCT customer_id, date_trunc('week', sales_date)::DATE AS week
    FROM {SALES} WHERE customer_id IS NOT NULL),
cohorts AS (
    SELECT customer_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM visits GROUP BY customer_id)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(*) AS active_customers,
    cohort_size, count(*) / cohort_size AS retention
FROM visits JOIN cohorts USING (customer_id)
GROUP BY cohort_week, week, cohort_size
"""

SALES_WITH_WATERMARK = f"""(
    SELECT *, (SELECT max(sales_date) FROM {SALES} WHERE load_date < sale.load_date) AS mark
    FROM {SALES} AS sale)"""

LOOKBACK_COVERAGE = f"""
SELECT *, sum(lines) OVER (ORDER BY lookback_days) / sum(lines) OVER () AS covered_share
FROM (
    SELECT greatest(coalesce(mark - sales_date, 0), 0)::INT AS lookback_days, count(*) AS lines,
        coalesce(sum(quantity), 0)::BIGINT AS units
    FROM {SALES_WITH_WATERMARK} GROUP BY ALL)
"""

RESTATEMENTS = f"""
SELECT *, gross_revenue - coalesce(
    lag(gross_revenue) OVER (PARTITION BY sales_date ORDER BY load_date), 0) AS revenue_change
FROM (
    SELECT steps.sales_date, steps.load_date, count(DISTINCT order_id) AS orders,
        coalesce(sum(quantity), 0)::BIGINT AS units_sold, coalesce({REVENUE}, 0) AS gross_revenue
    FROM (SELECT DISTINCT sales_date, load_date FROM {SALES}) AS steps JOIN {SALES} AS sales
        ON sales.sales_date = steps.sales_date AND sales.load_date <= steps.load_date
    GROUP BY ALL)
"""

# Each recursive step represents the fact table as a list of sales dates and the run that last computed each.
FACT_AFTER_SCHEDULE = f"""
WITH RECURSIVE runs AS (
    SELECT *, row_number() OVER (ORDER BY run_date) AS step,
        coalesce((SELECT list(DISTINCT sales_date) FROM {SALES} WHERE load_date <= run_date), []) AS seen
    FROM load_runs),
replay(step, fact) AS (
    SELECT 0::BIGINT, []::STRUCT(sales_date DATE, computed_on DATE)[]
    UNION ALL
    SELECT step, list_concat(
        list_filter(fact, lambda stored: stored.sales_date < cutoff),
        [{{'sales_date': day, 'computed_on': run_date}} FOR day IN seen IF day >= cutoff])
    FROM (
        SELECT runs.*, fact, CASE WHEN full_refresh OR len(fact) = 0 THEN DATE '-infinity'
            ELSE list_max(fact).sales_date - greatest(coalesce(lookback_days, 2), 0) END AS cutoff
        FROM replay JOIN runs ON runs.step = replay.step + 1)),
days AS (SELECT unnest(arg_max(fact, step), recursive := true) FROM replay)
SELECT sales_date, {FACT_MEASURES}, computed_on
FROM days JOIN {SALES} USING (sales_date)
WHERE load_date <= computed_on
GROUP BY ALL
"""

STALE_DAYS = f"""
SELECT sales_date, rebuilt.orders - coalesce(fact.orders, 0) AS missing_orders,
    coalesce(rebuilt.units_sold, 0) - coalesce(fact.units_sold, 0) AS missing_units_sold,
    coalesce(rebuilt.gross_revenue, 0) - coalesce(fact.gross_revenue, 0) AS missing_gross_revenue
FROM (SELECT sales_date, {FACT_MEASURES} FROM {SALES} GROUP BY ALL) AS rebuilt
LEFT JOIN ({FACT_AFTER_SCHEDULE}) AS fact USING (sales_date)
WHERE missing_orders <> 0 OR missing_units_sold <> 0 OR missing_gross_revenue <> 0
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE items AS (
    SELECT DISTINCT order_id, product_id FROM {COMPLETED}
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
total AS (SELECT count(DISTINCT order_id) AS all_baskets FROM items),
found(order_id, products) AS (
    SELECT DISTINCT order_id, []::BIGINT[] FROM items
    UNION ALL
    SELECT order_id, list_append(products, product_id)
    FROM found JOIN items USING (order_id)
    WHERE len(products) = 0 OR product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) * 1000 >= greatest(3000, (FROM total)))
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size,
    count(*) AS baskets, count(*) / (FROM total) AS support
FROM found WHERE len(products) >= 2 GROUP BY products
"""
