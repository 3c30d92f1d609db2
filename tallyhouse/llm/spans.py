"""Column expressions for spans: arrays of (kind, start, end) structs with end-exclusive code point offsets."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    concat_ws,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

_CONTEXT_CHARACTERS = 48


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array by stride doubling, in O(n log n) operations."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), length(F.bin(size(values))) - 1), values, scan_step
        )

    return let(numbers, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as (start, end, value, before, after). Matches must be non-empty.

    Offsets are cumulative sums of match and gap lengths, which avoids rescanning the text for each match.
    ``before`` and ``after`` hold the surrounding context, taken from the adjacent gaps.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        lengths = transform(
            values, lambda value, i: (length(gaps[i]) + length(value)).cast("bigint")
        )
        return transform(
            prefix_scan(lengths, lambda acc, x: acc + x),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARACTERS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        return let(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: build_matches(values, gaps),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Keep only the spans of the given kinds."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
