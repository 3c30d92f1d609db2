"""Test that approximate aggregates stay within their error bounds of the exact values."""

import bisect

import pytest

from tallyhouse.models.crosscheck import REVENUE, SALES
from tallyhouse.reports import queries
from tests.support import connect_duckdb

DISTINCT_ID_COUNTS_SQL = "count(DISTINCT order_id), count(DISTINCT customer_id)"


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, data_root, awkward_dir, empty_dir):
    return {
        "large": str(data_root / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def approx_counts(*counts):
    return (pytest.approx(count, rel=0.05, abs=3) for count in counts)


def test_daily_distinct_counts(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"SELECT sales_date, {DISTINCT_ID_COUNTS_SQL}, {REVENUE} FROM {SALES} GROUP BY ALL"
    )
    assert sorted(queries.approx_daily_orders(spark, data_dir).collect()) == [
        (day, *approx_counts(*counts), revenue)
        for day, *counts, revenue in sorted(exact.fetchall())
    ]


def test_period_distinct_counts(spark, data_dir):
    period_starts = {
        "week": "date_trunc('week', sales_date)",
        "month": "date_trunc('month', sales_date)",
        "all": f"(SELECT min(sales_date) FROM {SALES})",
    }
    exact_sql = " UNION ALL ".join(
        f"SELECT '{grain}', {start}::DATE, count(DISTINCT sales_date), {DISTINCT_ID_COUNTS_SQL} FROM {SALES} GROUP BY 2"
        for grain, start in period_starts.items()
    )
    assert sorted(queries.approx_period_distincts(spark, data_dir).collect()) == [
        (grain, start, days, *approx_counts(*counts))
        for grain, start, days, *counts in sorted(
            connect_duckdb(data_dir).sql(exact_sql).fetchall()
        )
    ]


def test_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(f"""
        SELECT date_trunc('month', sales_date)::DATE, currency, list_sort(list(quantity * unit_price))
        FROM {SALES} WHERE quantity * unit_price IS NOT NULL GROUP BY ALL""")
    exact = {
        (month, currency): amounts for month, currency, amounts in groups.fetchall()
    }
    for month, currency, count, *quantiles in queries.approx_amount_quantiles(
        spark, data_dir
    ).collect():
        amounts = exact.pop((month, currency))
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect.bisect_left(amounts, value) + 1
            max_rank = bisect.bisect_right(amounts, value)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )
    assert not exact


def test_finds_all_heavy_hitters_and_excludes_infrequent_keys(spark, data_dir):
    heavy_hitters = queries.approx_heavy_keys(spark, data_dir).collect()
    for column in ("customer_id", "product_id"):
        counts_sql = f"SELECT {column}, count(*) FROM raw_orders WHERE {column} IS NOT NULL GROUP BY ALL"
        exact = dict(connect_duckdb(data_dir).sql(counts_sql).fetchall())
        total = sum(exact.values())
        estimates = {
            key: line_count for name, key, line_count in heavy_hitters if name == column
        }
        assert estimates.keys() >= {
            key for key, line_count in exact.items() if line_count >= 0.01 * total
        }
        for key, line_count in estimates.items():
            assert (
                exact[key] >= 0.005 * total
                and abs(line_count - exact[key]) <= 0.002 * total + 1
            )
