"""Parse numbers and timestamps from raw strings. Malformed input returns null instead of raising.

Spark's casts are too permissive (``1e3``, ``2024``, ``2024-1-2``), so a regex validates the input
and the cast only converts it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_extract, regexp_replace, when
from pyspark.sql.types import DecimalType

from tallyhouse.functions.nulls import empty_to_null
from tallyhouse.functions.times import from_epoch_seconds

# The minimum precision that fits every parseable number. With one more digit, Spark would round off
# the last decimal place when comparing a value with its floor.
EXACT_NUMBER = DecimalType(37, 18)

_NUMBER = r"[+-]?\d{1,19}(?:\.\d{1,18})?"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_ISO_TIME = rf"({_DATE}(?:[ T]{_TIME_OF_DAY}|(?!{_ZONE}))){_ZONE}?"


def _anchor_pattern(pattern: str) -> str:
    return rf"\A *{pattern} *\z"


def parse_number(text: Column) -> Column:
    """Parse a plain decimal string exactly. ``3``, ``+3``, ``03`` and ``3.0`` give the same value."""
    return when(text.rlike(_anchor_pattern(_NUMBER)), text.try_cast(EXACT_NUMBER))


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp as ``timestamp_ntz``. Any UTC offset is dropped, not applied."""
    without_offset = regexp_extract(text, _anchor_pattern(_ISO_TIME), 1)
    return empty_to_null(without_offset).try_cast("timestamp_ntz")


@dataclass(frozen=True)
class TimeFormat:
    """A timestamp format other than ISO 8601, defined by a regex and a conversion function."""

    name: str
    pattern: str
    convert: Callable[[Column], Column]

    @classmethod
    def rearranging(cls, name: str, pattern: str, iso_template: str) -> "TimeFormat":
        """Create a format that builds an ISO timestamp by substituting capture groups into ``iso_template``."""

        def convert(text: Column) -> Column:
            return parse_time(regexp_replace(text, pattern, iso_template))

        return cls(name, pattern, convert)

    def covers(self, text: Column) -> Column:
        """Return whether ``text`` matches this format's pattern, even if it is not a valid timestamp."""
        return text.rlike(_anchor_pattern(self.pattern))


DAY_FIRST = TimeFormat.rearranging(
    "day_first", r"(\d\d)\.(\d\d)\.(\d{4}) (\d\d:\d\d:\d\d)", "$3-$2-$1 $4"
)
MONTH_FIRST = TimeFormat.rearranging(
    "month_first", r"(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)", "$3-$1-$2 $4:00"
)
EPOCH = TimeFormat(
    "epoch", r"\d{10}", lambda text: from_epoch_seconds(text.try_cast("bigint"))
)
TIME_FORMATS = (DAY_FIRST, MONTH_FIRST, EPOCH)


def parse_time_with_formats(text: Column, formats: Sequence[TimeFormat]) -> Column:
    """Parse a timestamp as ISO 8601, falling back to each of ``formats`` in order."""
    fallbacks = (when(fmt.covers(text), fmt.convert(text)) for fmt in formats)
    return coalesce(parse_time(text), *fallbacks)


def detect_time_format(
    text: Column, parsed: Column, formats: Sequence[TimeFormat]
) -> Column:
    """Classify ``text`` as ``missing``, ``unreadable``, the matching format's name or ``iso``."""
    format_name = when(empty_to_null(text).isNull(), "missing").when(
        parsed.isNull(), "unreadable"
    )
    for fmt in formats:
        format_name = format_name.when(fmt.covers(text), fmt.name)
    return format_name.otherwise("iso")
