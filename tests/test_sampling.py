"""Exact samples and synthetic order lines are deterministic and follow the expected distributions."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, when

from tallyhouse.operators.sampling import sample_exactly
from tallyhouse.schema import MARKET_CURRENCIES
from tallyhouse.sources import queries, synthetic
from tallyhouse.sources.tables import read_input
from tests.support import to_multiset, march


@pytest.mark.parametrize(
    ("rows", "size"), [(0, 0), (50, 0), (150, 2), (250, 2), (251, 3)]
)
def test_sample_size_rounds_half_to_even(spark, rows, size):
    assert sample_exactly(spark.range(rows), 0.01, seed=7).count() == size


def test_sample_depends_on_seed_but_not_partitioning(spark, awkward_dir, as_if_large):
    raw_df = read_input(spark, awkward_dir, "raw_orders")
    sample = to_multiset(sample_exactly(raw_df, 0.2, seed=7))
    assert sample.total() == raw_df.count() // 5 and sample <= to_multiset(raw_df)
    assert sample == to_multiset(sample_exactly(raw_df.repartition(7), 0.2, seed=7))
    assert sample != to_multiset(sample_exactly(raw_df, 0.2, seed=8))


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(90_000).select(when(col("id") >= 30_000, col("id")).alias("value"))
    sample = to_multiset(sample_exactly(df, 0.01, seed=7))
    assert sample.total() == 900
    assert abs(sample[(None,)] - 300) <= 5 * math.sqrt(300)
    assert to_multiset(sample_exactly(df, 1, seed=7)) == to_multiset(df)


def test_injected_duplicates_match_sample(spark, medium_dir):
    raw_df = read_input(spark, medium_dir, "raw_orders")
    injected_df = queries.inject_duplicates(spark, medium_dir)
    sample_df = queries.sample_lines_exact(spark, medium_dir)
    assert to_multiset(injected_df.where("NOT is_copy").drop("is_copy")) == to_multiset(
        raw_df
    )
    assert to_multiset(injected_df.where("is_copy").drop("is_copy")) == to_multiset(
        sample_df
    )
    sample_counts = to_multiset(sample_df.select("status"))
    for status, row_count in to_multiset(raw_df.select("status")).items():
        assert (
            abs(sample_counts[status] - row_count / 100)
            <= 5 * math.sqrt(row_count / 100) + 3
        )


def test_synthetic_lines_follow_expected_distributions(spark, medium_dir):
    end = datetime(2024, 4, 1)
    lines = queries.synthetic_order_lines(spark, medium_dir, end).toArrow().to_pandas()
    error_scale = 1 / math.sqrt(len(lines))
    assert len(lines) == read_input(spark, medium_dir, "raw_orders").count()
    assert lines.notna().all(axis=None)
    assert (
        lines.order_id.between(10_000_000, 99_999_998).all()
        and lines.customer_id.between(1_000, 9_998).all()
    )
    for column, bounds in {
        "order_line_id": (1, 4),
        "product_id": (100, 998),
        "quantity": (1, 7),
    }.items():
        assert (lines[column].min(), lines[column].max()) == bounds
    assert lines.order_ts.between(end - timedelta(days=60), end, inclusive="left").all()
    assert (lines.updated_at == end).all()
    assert (lines.currency == lines.country.map(MARKET_CURRENCIES)).all()
    assert lines.unit_price.min() == 1
    assert lines.unit_price.astype(float).mean() == pytest.approx(
        40, abs=0.1 + 75 * error_scale
    )
    assert lines.unit_price.astype(float).std() == pytest.approx(15, abs=0.5)
    for column, proportions in {
        "status": {"completed": 0.85, "cancelled": 0.05, "pending": 0.10},
        "country": dict.fromkeys(MARKET_CURRENCIES, 1 / 7),
        "quantity": dict.fromkeys(range(1, 8), 1 / 7),
    }.items():
        assert lines[column].value_counts(normalize=True).to_dict() == pytest.approx(
            proportions, abs=2 * error_scale
        )


def test_synthetic_lines_are_independent_of_partitioning(spark):
    small_df, large_df = (
        synthetic.generate_synthetic_lines(spark, march(1), row_count)
        for row_count in (100, 300)
    )
    assert to_multiset(small_df) <= to_multiset(large_df)
    assert not to_multiset(small_df) & to_multiset(
        synthetic.generate_synthetic_lines(spark, march(1), 100, seed=1)
    )
