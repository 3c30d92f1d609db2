"""Skew-safe running aggregates that avoid sending all rows of a hot key to one task.

A standard window sorts each key in a single task. Here, hot keys are range-partitioned into slices
on the order column. Partial aggregates are computed per slice and accumulated across slices, and
each slice gets a carry-in row with the aggregate of all preceding slices. A standard window over
each slice then gives exactly the same result as a window over the whole key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import asc, col, desc, lit
from pyspark.sql.types import TimestampNTZType

from tallyhouse.functions.times import to_epoch_seconds
from tallyhouse.operators.skew import HotKeys, find_hot_keys

# An aggregate function that can merge its own partial results (F.sum, F.min or F.max), and its input column.
RunningAggregate = tuple[Callable[[str], Column], Column]


def frame_preceding_rows(window: WindowSpec) -> WindowSpec:
    """Restrict the frame of ``window`` to the rows strictly before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class SlicedWindow:
    """A skew-safe window partitioned by key and ordered by one time or numeric column, with nulls lowest."""

    hot: HotKeys
    order: str

    @classmethod
    def fit(cls, df: DataFrame, keys: Sequence[str], order_col: str) -> "SlicedWindow":
        """Compute slice boundaries from ``df``, which only needs to be representative of the data to process.

        Rows of a key that tie on ``order_col`` share a slice, so pre-aggregate ties before applying the window.
        """
        return cls(
            find_hot_keys(df, keys, _to_numeric_position(df, order_col)), order_col
        )

    def preceding(
        self,
        df: DataFrame,
        then_by: Sequence[Column] = (),
        **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add aggregates over the key's rows strictly before each row; null if there are none."""
        return self._accumulate(df, asc, then_by, aggregates)

    def following(
        self,
        df: DataFrame,
        then_by: Sequence[Column] = (),
        **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add aggregates over the key's rows strictly after each row; null if there are none."""
        return self._accumulate(df, desc, then_by, aggregates)

    def _accumulate(
        self,
        df: DataFrame,
        direction: Callable[[Column | str], Column],
        then_by: Sequence[Column],
        aggregates: Mapping[str, RunningAggregate],
    ) -> DataFrame:
        keys = self.hot.keys
        sort_cols = [direction(column) for column in (self.order, *then_by)]
        input_df = df.withColumns(
            {name: value for name, (_, value) in aggregates.items()}
        )

        def build_running_aggs(window: WindowSpec) -> dict[str, Column]:
            frame = frame_preceding_rows(window)
            return {
                name: agg_func(name).over(frame)
                for name, (agg_func, _) in aggregates.items()
            }

        if not self.hot:
            return input_df.withColumns(
                build_running_aggs(Window.partitionBy(*keys).orderBy(*sort_cols))
            )

        sliced_df = input_df.withColumn(
            "_slice", self.hot.slice_at(_to_numeric_position(df, self.order))
        )
        carry_in_df = (
            sliced_df.where(self.hot.contains_row())
            .groupBy(*keys, "_slice")
            .agg(
                *(
                    agg_func(name).alias(name)
                    for name, (agg_func, _) in aggregates.items()
                )
            )
            .withColumns(
                build_running_aggs(
                    Window.partitionBy(*keys).orderBy(direction("_slice"))
                )
            )
            .withColumn("_carried", lit(True))
        )
        slice_window = Window.partitionBy(*keys, "_slice").orderBy(
            desc("_carried"), *sort_cols
        )
        return (
            sliced_df.unionByName(carry_in_df, allowMissingColumns=True)
            .withColumns(build_running_aggs(slice_window))
            .where(col("_carried").isNull())
            .drop("_slice", "_carried")
        )


def _to_numeric_position(df: DataFrame, order_col: str) -> Column:
    is_timestamp_ntz = df.schema[order_col].dataType == TimestampNTZType()
    return (
        to_epoch_seconds(col(order_col)) if is_timestamp_ntz else col(order_col)
    ).cast("double")
