"""Column expressions for null handling."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, nullif


def null_to_zero(total: Column) -> Column:
    """Replace null, such as the result of an empty sum, with zero."""
    return coalesce(total, lit(0))


def any_null(col_names: Iterable[str]) -> Column:
    """Return whether any of the given columns is null."""
    return reduce(or_, (col(col_name).isNull() for col_name in col_names))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. All other strings, including ``NA``, are preserved."""
    return nullif(text, lit(""))
