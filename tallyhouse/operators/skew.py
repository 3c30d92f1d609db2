"""Skew detection: finding hot keys that have too many rows for one task.

Hot keys affect only how work is partitioned. Results are the same whichever keys are treated
as hot, so an estimate from a sample is sufficient.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, expr, lit, split, try_element_at, when

from tallyhouse.concurrency import default_task_count

SLICE_ROWS_SETTING = "spark.tallyhouse.sliceRows"
_DEFAULT_SLICE_ROWS = 1_000

# Sample size scales with the cluster, not the table: at most about 160,000 (key hash, position) pairs.
_SLICES_PER_TASK = 20
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 10


@dataclass(frozen=True)
class HotKeys:
    """Keys with more rows than fit in one slice, and the range boundaries that split them into slices."""

    keys: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    cuts: tuple[float, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def contains_row(self) -> Column:
        """Return whether a row's key is hot. Null is treated as a regular key value."""
        hashes = ", ".join(f"{value}L" for value in self.hashes)
        return expr(f"{_key_hash(self.keys)} IN ({hashes})") if self else lit(False)

    def slice_at(self, position: Column) -> Column:
        """Return a slice index that is non-decreasing in ``position``, or 0 for non-hot keys."""
        if not self.cuts:
            return lit(0)
        boundaries = split(lit(" ".join(map(repr, self.cuts))), " ").cast(
            "array<double>"
        )
        strides = [2**power for power in reversed(range(len(self.cuts).bit_length()))]

        def bisect_step(index: Column, stride: Column) -> Column:
            next_index = index + stride
            return when(
                try_element_at(boundaries, next_index) <= position, next_index
            ).otherwise(index)

        slice_index = aggregate(lit(strides), lit(0), bisect_step)
        return when(self.contains_row(), slice_index).otherwise(0)


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    position: Column | None = None,
    row_count: int | None = None,
) -> HotKeys:
    """Estimate the hot keys of ``df`` and, given a numeric ``position``, their slice boundaries.

    This scans the key columns twice, or once if ``row_count`` is given, so pass a materialized table,
    not a shuffle result.
    """
    spark = df.sparkSession
    total_rows = df.count() if row_count is None else row_count
    num_slices = min(_SLICES_PER_TASK * default_task_count(spark), _MAX_SLICES)
    min_rows_per_slice = int(
        spark.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS))
    )
    rows_per_slice = max(min_rows_per_slice, total_rows // num_slices)
    if total_rows <= rows_per_slice:
        return HotKeys(tuple(keys))

    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    key_positions = df.select(
        expr(_key_hash(keys)), lit(None) if position is None else position
    )
    sample = key_positions.sample(samples_per_slice / rows_per_slice, seed=0).collect()
    hot_hashes = {
        key
        for key, count in Counter(key for key, _ in sample).items()
        if count >= samples_per_slice
    }
    positions = sorted(
        pos for key, pos in sample if key in hot_hashes and pos is not None
    )
    boundaries = sorted(set(positions[samples_per_slice::samples_per_slice]))
    return HotKeys(tuple(keys), tuple(sorted(hot_hashes)), tuple(boundaries))


def _key_hash(keys: Sequence[str]) -> str:
    return "xxhash64({})".format(", ".join(["0", *(f"`{name}`" for name in keys)]))
