"""Operators on validity periods: ``valid_from`` is inclusive; ``valid_to`` is exclusive, or null if open."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, struct, when

from tallyhouse.operators.dedup import get_max_row_per_key
from tallyhouse.operators.windows import SlicedWindow


def is_valid_period() -> Column:
    """Return whether a period has a start and is either open or ends after it. Never null."""
    start = col("valid_from")
    end = col("valid_to")
    return start.isNotNull() & (end.isNull() | (end > start))


def build_contiguous_periods(
    versions: DataFrame, keys: Sequence[str], existing_periods: DataFrame | None = None
) -> DataFrame:
    """Build contiguous validity periods per key from rows with a ``valid_from``.

    Ties on ``valid_from`` keep the maximum row. Each period ends where the key's next one starts.
    ``existing_periods`` holds earlier results to include, which skip the deduplication shuffle.
    """
    deduplicated = get_max_row_per_key(versions, [*keys, "valid_from"], order=())
    if existing_periods is not None:
        existing = existing_periods.select(*versions.columns)
        versions, deduplicated = existing.unionByName(versions), existing.unionByName(
            deduplicated
        )
    attribute_cols = [
        col(name) for name in versions.columns if name not in {*keys, "valid_from"}
    ]
    window = SlicedWindow.fit(versions, keys, "valid_from")
    periods = window.following(
        deduplicated, attribute_cols, valid_to=(F.min, col("valid_from"))
    )
    return periods.where(is_valid_period())


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent periods per key, counting them in ``members``. Input periods must be valid."""
    window = SlicedWindow.fit(periods, keys, "valid_from")
    periods_by_start = periods.groupBy(*keys, "valid_from").agg(
        F.max("valid_to").alias("closes_at"),
        bool_or(col("valid_to").isNull()).alias("endless"),
        count("*").alias("members"),
    )
    with_coverage = window.preceding(
        periods_by_start,
        covered_until=(F.max, col("closes_at")),
        covered_forever=(F.max, col("endless")),
    )
    is_continuation = col("covered_forever") | (
        col("covered_until") >= col("valid_from")
    )
    island_start = when(~is_continuation.eqNullSafe(True), col("valid_from"))
    return (
        window.preceding(with_coverage, earlier_start=(F.max, island_start))
        .groupBy(*keys, coalesce(island_start, "earlier_start").alias("valid_from"))
        .agg(
            when(~bool_or("endless"), F.max("closes_at")).alias("valid_to"),
            F.sum("members").alias("members"),
        )
    )


def build_as_of_window(
    events: DataFrame, versions: DataFrame, keys: Sequence[str], time_col: str
) -> SlicedWindow:
    """Build a sliced window over the union of events and versions, since a key may be hot on either side."""
    timestamps = events.select(*keys, time_col).union(
        versions.select(*keys, "valid_from")
    )
    return SlicedWindow.fit(timestamps, keys, time_col)


def with_version_as_of(
    events: DataFrame, versions: DataFrame, window: SlicedWindow
) -> DataFrame:
    """Add a ``version`` struct by as-of join: the key's latest version starting at or before the event.

    ``window`` comes from :func:`build_as_of_window` and defines the key and time columns. ``versions`` must
    have one row per key and ``valid_from``. Both sides are unioned and sorted by time, so each event matches
    at most one version. Null keys and null ``valid_from`` values never match.
    """
    keys = window.hot.keys
    attribute_cols = [
        name for name in versions.columns if name not in {*keys, "valid_from"}
    ]
    version_starts = versions.dropna(subset=[*keys, "valid_from"]).select(
        *keys,
        col("valid_from").alias(window.order),
        struct("valid_from", *attribute_cols).alias("_starting"),
    )
    timeline = events.unionByName(version_starts, allowMissingColumns=True)
    is_event = col("_starting").isNull()
    return (
        window.preceding(
            timeline, then_by=[is_event], version=(F.max, col("_starting"))
        )
        .where(is_event)
        .drop("_starting")
    )
