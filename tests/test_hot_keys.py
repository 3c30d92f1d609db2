"""Test that skew handling splits hot keys into small slices without changing results."""

from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, pmod, when

from tallyhouse.functions.times import from_epoch_seconds
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.periods import build_as_of_window, merge_periods
from tallyhouse.operators.skew import SLICE_ROWS_SETTING, find_hot_keys
from tallyhouse.operators.windows import SlicedWindow, frame_preceding_rows
from tests.support import to_multiset, make_df, march, override_spark_conf

hypothesis_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def create_skewed_df(spark, num_rows):
    """Create a DataFrame where a third of the rows have key 0, a third a null key and the rest unique keys."""
    bucket = pmod("id", lit(3))
    key = when(bucket == 0, 0).when(bucket == 1, col("id"))
    return spark.range(num_rows).select(
        key.alias("key"), (col("id") * col("id")).alias("at")
    )


def test_hot_key_slices_stay_below_twice_target_size(spark):
    df = create_skewed_df(spark, 300_000)
    with override_spark_conf(spark, {SLICE_ROWS_SETTING: "2000"}):
        hot_keys = find_hot_keys(df, ["key"], col("at").cast("double"))
    slice_sizes_df = df.groupBy("key", hot_keys.slice_at(col("at"))).count()
    assert len(hot_keys.hashes) == 2
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 4000


def test_uniformly_distributed_keys_are_not_hot(spark):
    assert not find_hot_keys(spark.range(100_000), ["id"])


def test_sliced_window_matches_standard_window(spark, as_if_large):
    df = create_skewed_df(spark, 900)
    sliced_window = SlicedWindow.fit(df, ["key"], "at")
    standard_window = Window.partitionBy("key").orderBy("at")
    assert len(sliced_window.hot.cuts) > 20
    assert to_multiset(
        sliced_window.preceding(df, total=(F.sum, col("at")))
    ) == to_multiset(
        df.withColumn("total", F.sum("at").over(frame_preceding_rows(standard_window)))
    )
    assert to_multiset(
        sliced_window.following(df, next=(F.min, col("at")))
    ) == to_multiset(df.withColumn("next", lead("at").over(standard_window)))


def test_skew_join_matches_standard_join(spark, as_if_large):
    df = create_skewed_df(spark, 300)
    lookup_df = make_df(
        spark,
        "key bigint, name string",
        [(0, "hot"), (4, "cold"), (5, "unused"), (None, "null")],
    )
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert to_multiset(skew_join(df, lookup_df, ["key"], how)) == to_multiset(
            df.join(lookup_df, "key", how)
        )


@hypothesis_settings
@given(
    spans=st.lists(
        st.tuples(st.integers(1, 30), st.integers(1, 4)), min_size=8, max_size=20
    )
)
def test_merged_periods_match_contiguous_date_ranges(spark, spans):
    def to_timestamp(day):
        return march(1) + timedelta(days=day)

    covered_days = {
        day for start, length in spans for day in range(start, start + length)
    }
    starts = sorted(day for day in covered_days if day - 1 not in covered_days)
    ends = sorted(day + 1 for day in covered_days if day + 1 not in covered_days)
    schema = "key int, valid_from timestamp_ntz, valid_to timestamp_ntz"
    periods_df = make_df(
        spark,
        schema,
        [
            (1, to_timestamp(start), to_timestamp(start + length))
            for start, length in spans
        ],
    )
    with override_spark_conf(spark, {SLICE_ROWS_SETTING: "2"}):
        merged_df = merge_periods(periods_df, ["key"])
    assert to_multiset(merged_df) == to_multiset(
        [
            (
                1,
                to_timestamp(start),
                to_timestamp(end),
                sum(start <= day < end for day, _ in spans),
            )
            for start, end in zip(starts, ends)
        ]
    )


def test_as_of_window_slices_key_with_many_versions_and_few_sales(spark, as_if_large):
    versions_df = spark.range(30_000).select(
        "id", lit(1).alias("key"), from_epoch_seconds("id").alias("valid_from")
    )
    sales_df = versions_df.where("id > 29996").withColumnRenamed(
        "valid_from", "ordered"
    )
    hot_keys = build_as_of_window(sales_df, versions_df, ["key"], "ordered").hot
    assert (
        max(to_multiset(versions_df.select(hot_keys.slice_at(col("id")))).values())
        < 1_000
    )
