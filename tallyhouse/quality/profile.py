"""Data profiling: column metadata, column statistics and candidate key checks."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import DataType, NumericType

from tallyhouse.functions.nulls import any_null, null_to_zero
from tallyhouse.operators.dedup import deduplicate_with_counts
from tallyhouse.sources.warehouse import Table


def describe_columns(table: Table) -> DataFrame:
    """Return a table's columns with their catalog descriptions and non-null row counts."""
    table_description = lit(table.description()).cast("string")
    entries = (
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_position"),
            lit(description).cast("string").alias("column_description"),
            table_description.alias("table_description"),
            count(name).alias("filled_rows"),
        )
        for position, (name, description) in enumerate(
            table.column_descriptions().items(), start=1
        )
    )
    return table.read().agg(array(*entries).alias("entries")).select(inline("entries"))


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact row, null and distinct counts per column, plus negative value counts for numeric columns.

    Columns of the same type are unpivoted and aggregated together, so only one value per row is shuffled.
    """
    columns_by_type: dict[DataType, list[str]] = {}
    for name in columns:
        columns_by_type.setdefault(df.schema[name].dataType, []).append(name)
    profiles = (
        _profile_same_type_columns(df, names, isinstance(data_type, NumericType))
        for data_type, names in columns_by_type.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def check_keys(df: DataFrame, candidate_keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Check each named candidate key for duplicates and nulls.

    ``is_unique`` means no fully non-null key is duplicated. ``is_grain`` also requires no nulls in any key column.
    """
    results = (
        _check_key(df, name, key_cols) for name, key_cols in candidate_keys.items()
    )
    return (
        reduce(DataFrame.unionByName, results)
        .withColumn("is_unique", col("repeated_keys") == 0)
        .withColumn("is_grain", col("is_unique") & (col("null_key_rows") == 0))
    )


def _check_key(df: DataFrame, name: str, key_cols: Sequence[str]) -> DataFrame:
    copies = col("copies")
    is_non_null = ~any_null(key_cols)
    return deduplicate_with_counts(df, key_cols).agg(
        lit(name).alias("key_name"),
        null_to_zero(F.sum(when(~is_non_null, copies))).alias("null_key_rows"),
        count_if(is_non_null).alias("distinct_keys"),
        count_if(is_non_null & (copies > 1)).alias("repeated_keys"),
        null_to_zero(F.sum(when(is_non_null, copies - 1))).alias("surplus_rows"),
    )


def _profile_same_type_columns(
    df: DataFrame, columns: Sequence[str], is_numeric: bool
) -> DataFrame:
    unpivoted_df = df.select(
        posexplode(array(*columns)).alias("column_number", "value")
    )
    value = col("value")
    copies = col("copies")
    column_stats = []
    for index, name in enumerate(columns):
        in_column = col("column_number") == index
        negative_count = (
            null_to_zero(F.sum(when(in_column & (value < 0), copies)))
            if is_numeric
            else lit(None)
        )
        column_stats.append(
            struct(
                lit(name).alias("column_name"),
                null_to_zero(F.sum(when(in_column, copies))).alias("row_count"),
                null_to_zero(F.sum(when(in_column & value.isNull(), copies))).alias(
                    "null_rows"
                ),
                count_if(in_column & value.isNotNull()).alias("distinct_values"),
                negative_count.cast("bigint").alias("negative_rows"),
            )
        )
    value_counts_df = deduplicate_with_counts(unpivoted_df, unpivoted_df.columns)
    return value_counts_df.agg(array(*column_stats).alias("findings")).select(
        inline("findings")
    )
