"""Data contract for order lines: required columns and validation rules."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    floor,
    inline_outer,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from tallyhouse.functions.caching import cached_expression
from tallyhouse.functions.nulls import empty_to_null
from tallyhouse.functions.parsing import EXACT_NUMBER, parse_number, parse_time
from tallyhouse.schema import (
    LINE_COLUMNS,
    MEASURE_COLUMNS,
    ORDER_LINE_SCHEMA,
    TEXT_LENGTHS,
    TIME_COLUMNS,
)


class MissingColumnsError(ValueError):
    """Raised when the input is missing required order line columns."""

    def __init__(self, missing: Iterable[str]) -> None:
        self.missing = tuple(missing)
        super().__init__(f"The input has no column {', '.join(self.missing)}.")


def require_line_columns(df: DataFrame) -> None:
    """Raise ``MissingColumnsError`` listing any missing order line columns. Extra columns are allowed."""
    missing = [name for name in LINE_COLUMNS if name not in df.columns]
    if missing:
        raise MissingColumnsError(missing)


def missing_columns(header_names: Column) -> Column:
    """Return the required columns missing from a header, or all of them if the header is null."""
    required = lit(list(LINE_COLUMNS))
    return coalesce(array_except(required, header_names), required)


def parse_records(df: DataFrame) -> DataFrame:
    """Parse order line columns into exact values, using null for empty or malformed input.

    Numbers are not yet rounded or downcast. Columns that are already typed skip string parsing.
    """
    require_line_columns(df)
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {name: _parse_column(name, dtypes[name] == "string") for name in LINE_COLUMNS}
    )


def to_stored_types(parsed_df: DataFrame) -> DataFrame:
    """Cast valid parsed values to the storage schema, rounding prices half up to cents."""
    return parsed_df.withColumns(
        {
            field.name: col(field.name).try_cast(field.dataType)
            for field in ORDER_LINE_SCHEMA
        }
    )


@cached_expression
def has_invalid_fields(*names: str) -> Column:
    """Return whether any of the given parsed columns (default: all) fails validation. Never null."""
    return ~reduce(and_, map(_is_storable, names or LINE_COLUMNS)).eqNullSafe(True)


@cached_expression
def line_errors() -> Column:
    """A parsed line's broken rules as text, such as ``quantity not_whole``; null if it is valid."""
    null_rule = lit("missing or unreadable")
    errors = (
        concat(lit(f"{name} "), _violated_rule(name, null_rule))
        for name in LINE_COLUMNS
    )
    # Spark evaluates array_compact in interpreted mode, which keeps this rare branch out of codegen.
    # Otherwise, the generated code would exceed the JVM's size limit for compilation.
    return when(has_invalid_fields(), array_join(array_compact(array(*errors)), ", "))


def contract_violations(df: DataFrame) -> DataFrame:
    """Return one row per ``record_id`` and invalid ``column_name``, with the first ``rule`` violated."""
    require_line_columns(df)

    def validate_column(name: str) -> Column:
        is_blank = empty_to_null(col(f"delivered.{name}").cast("string")).isNull()
        rule = _violated_rule(name, when(is_blank, "missing").otherwise("unreadable"))
        return struct(lit(name).alias("column_name"), rule.alias("rule"))

    violations = F.filter(
        array(*map(validate_column, LINE_COLUMNS)),
        lambda result: result["rule"].isNotNull(),
    )
    return (
        parse_records(df.withColumn("delivered", struct(*LINE_COLUMNS)))
        .select("record_id", when(has_invalid_fields(), violations).alias("broken"))
        .select("record_id", inline_outer("broken"))
        .where(col("rule").isNotNull())
    )


@cached_expression
def _parse_column(name: str, is_text: bool) -> Column:
    value = col(name)
    if name in TEXT_LENGTHS:
        return empty_to_null(value.cast("string"))
    if name in TIME_COLUMNS:
        return parse_time(value) if is_text else value.cast("timestamp_ntz")
    return parse_number(value) if is_text else value.try_cast(EXACT_NUMBER)


def _is_storable(name: str) -> Column:
    """Return true if the parsed value satisfies the contract, otherwise false or null."""
    value = col(name)
    target_type = ORDER_LINE_SCHEMA[name].dataType
    if name in TEXT_LENGTHS:
        return length(value) <= TEXT_LENGTHS[name]
    cast_value = value.try_cast(target_type)
    fits_type = (
        cast_value == value
        if isinstance(target_type, IntegralType)
        else cast_value.isNotNull()
    )
    return fits_type & (value > 0) if name in MEASURE_COLUMNS else fits_type


def _violated_rule(name: str, null_rule: Column) -> Column:
    """Return the first rule that the parsed value violates, or null if it is valid."""
    value = col(name)
    rule = when(value.isNull(), null_rule)
    if isinstance(ORDER_LINE_SCHEMA[name].dataType, IntegralType):
        rule = rule.when(value != floor(value), "not_whole")
    if name in MEASURE_COLUMNS:
        rule = rule.when(value <= 0, "not_positive")
    return rule.when(
        has_invalid_fields(name), "too_long" if name in TEXT_LENGTHS else "out_of_range"
    )
