"""Exact monetary arithmetic. Amounts use decimal types throughout, from unit prices to totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import DataType, DecimalType

MONEY = DecimalType(38, 2)


def amount() -> Column:
    """Return quantity times unit price, in the order line's currency."""
    return col("quantity") * col("unit_price")


def sum_money(value: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(value).cast(MONEY)


def strict_cast(value: Column, data_type: DataType, name: str) -> Column:
    """Cast to ``data_type`` and fail the job on overflow, even when ANSI mode is disabled."""
    error_message = concat(
        lit(f"{name} does not fit {data_type.simpleString()}: "), value.cast("string")
    )
    return coalesce(
        value.try_cast(data_type), when(value.isNotNull(), raise_error(error_message))
    )
