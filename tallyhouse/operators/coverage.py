"""Exact distinct counts over time, without exploding intervals into one row per member and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lit, struct

from tallyhouse.operators.windows import frame_preceding_rows


def compute_distinct_count_deltas(
    intervals: DataFrame, group_cols: Sequence[str], member_col: str
) -> DataFrame:
    """Compute the ``change`` in each group's distinct member count per ``day``.

    A member is counted from an interval's ``start`` (inclusive) to its ``end`` (exclusive), and only
    once where its intervals overlap. The running sum of the changes is the distinct count. Each
    window partition holds at most one row per calendar day.
    """
    longest_intervals = (
        intervals.where(col("start") < col("end"))
        .groupBy(member_col, *group_cols, "start")
        .agg(F.max("end").alias("end"))
    )
    preceding_window = frame_preceding_rows(
        Window.partitionBy(member_col, *group_cols).orderBy("start")
    )
    disjoint_intervals = longest_intervals.withColumn(
        "start", greatest("start", F.max("end").over(preceding_window))
    )
    deltas = array(
        struct(col("start").alias("day"), lit(1).alias("change")),
        struct(col("end").alias("day"), lit(-1).alias("change")),
    )
    return (
        disjoint_intervals.where(col("start") < col("end"))
        .select(*group_cols, inline(deltas))
        .groupBy(*group_cols, "day")
        .agg(F.sum("change").alias("change"))
    )
