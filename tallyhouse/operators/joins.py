"""Skew-tolerant joins against lookup tables with one row per join key."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct

from tallyhouse.functions.times import day_of
from tallyhouse.operators.skew import HotKeys, find_hot_keys
from tallyhouse.scratch import materialize_with_metrics

BROADCAST_BYTES_SETTING = "spark.tallyhouse.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 16 * 1024 * 1024

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


def filter_to_matching_days(
    df: DataFrame, other_df: DataFrame, time_col: str
) -> DataFrame:
    """Return the rows of ``df`` whose ``time_col`` date also occurs in ``other_df``."""
    # Safe to broadcast: one row per calendar day, regardless of the size of other_df.
    days = broadcast(other_df.select(day_of(time_col).alias("_day")).distinct())
    return df.join(days, day_of(time_col) == col("_day"), "left_semi")


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join using a broadcast join for hot keys and a shuffle join for the rest.

    ``lookup_df`` must have one row per key. Only its rows for hot keys are broadcast, and the number
    of hot keys is bounded. If ``hot_keys`` is omitted, ``df`` is scanned first to detect them.
    """
    join_keys = list(keys)
    if hot_keys is None:
        hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return df.join(lookup_df, join_keys, how)
    for name in keys:
        if df.schema[name].dataType != lookup_df.schema[name].dataType:
            raise TypeError(f"Key column {name} must have the same type on both sides.")
    is_hot = hot_keys.contains_row()
    hot_joined = df.where(is_hot).join(
        broadcast(lookup_df.where(is_hot)), join_keys, how
    )
    return df.where(~is_hot).join(lookup_df, join_keys, how).unionByName(hot_joined)


@dataclass(frozen=True)
class Lookup:
    """A materialized table with one row per key, whose measured size determines the join strategy."""

    rows: DataFrame
    keys: tuple[str, ...]
    size_in_bytes: int

    @classmethod
    def of(cls, lookup_df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Materialize ``lookup_df`` in the shared directory, measuring its uncompressed size during the write."""
        size = F.sum(octet_length(struct(*lookup_df.columns).cast("string")))
        materialized, metrics = materialize_with_metrics(lookup_df, size=size)
        return cls(materialized, tuple(keys), metrics["size"] or 0)

    def select(self, *columns: Column | str) -> "Lookup":
        """Return a lookup with only the keys and the given ``columns``."""
        return replace(self, rows=self.rows.select(*self.keys, *columns))

    def where(self, condition: Column) -> "Lookup":
        """Return a lookup filtered by ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def join_to(
        self, df: DataFrame, how: JoinType = "inner", hot_keys: HotKeys | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup, using a broadcast join if the lookup is small enough and a skew join otherwise.

        Passing the ``hot_keys`` of ``df``, even if empty, avoids the scans needed to detect them.
        """
        broadcast_threshold = df.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
        )
        if self.size_in_bytes <= int(broadcast_threshold):
            return df.join(broadcast(self.rows), list(self.keys), how)
        return skew_join(df, self.rows, self.keys, how, hot_keys)
