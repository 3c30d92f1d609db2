"""Helpers for building small inputs and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import BROADCAST_BYTES_SETTING
from tallyhouse.operators.skew import SLICE_ROWS_SETTING
from tallyhouse.schema import LINE_COLUMNS, LOADED_LINE_SCHEMA

# Force the large-data code paths on small inputs: keys count as hot and no lookup is broadcast.
LARGE_DATA_CONF = {SLICE_ROWS_SETTING: "10", BROADCAST_BYTES_SETTING: "0"}

HEADER = ",".join(LINE_COLUMNS)
DEFAULT_LINE = {
    "order_id": 1,
    "order_line_id": 1,
    "order_ts": datetime(2024, 3, 1, 10),
    "customer_id": 10,
    "product_id": 100,
    "quantity": 1,
    "unit_price": Decimal("10.00"),
    "currency": "USD",
    "country": "US",
    "status": "completed",
    "updated_at": datetime(2024, 3, 1, 10),
    "load_date": date(2024, 3, 2),
}


def march(day: int, hour: int = 0) -> datetime:
    """Return a datetime in March 2024."""
    return datetime(2024, 3, day, hour)


def make_df(
    spark: SparkSession, schema: str | StructType, rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame from literal rows."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_lines(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create a DataFrame of loaded order lines, one per dict of ``DEFAULT_LINE`` overrides."""
    return make_df(
        spark,
        LOADED_LINE_SCHEMA,
        [tuple({**DEFAULT_LINE, **line}.values()) for line in overrides],
    )


def make_csv_record(**overrides: str) -> str:
    """Build a CSV record from ``DEFAULT_LINE`` with the given overrides."""
    return ",".join(
        str(overrides.get(name, DEFAULT_LINE[name])) for name in LINE_COLUMNS
    )


def to_multiset(rows: DataFrame | list[tuple]) -> Counter:
    """Convert rows to a multiset of tuples, with floats rounded."""
    if isinstance(rows, DataFrame):
        rows = list(zip(*(column.to_pylist() for column in rows.toArrow().columns)))
    return Counter(
        tuple(round(v, 7) if isinstance(v, float) else v for v in row) for row in rows
    )


def with_failing_partition(df: DataFrame) -> DataFrame:
    """Append a partition whose task fails, to simulate a killed job."""
    failing_df = df.sparkSession.range(1).where(
        assert_true(col("id") < 0, "lost").isNull()
    )
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in df.schema
    )
    return df.unionByName(failing_df.select(*null_columns))


def corrupt_files(uris: Iterable[str]) -> None:
    """Deliberately corrupt files created by a test so that any attempt to read them fails."""
    files = [Path(uri.removeprefix("file://")) for uri in uris]
    assert files and all(file.is_file() for file in files)
    for file in files:
        file.write_text("not parquet")


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(table / "*.parquet" if table.is_dir() else table)
        ).create_view(table.stem)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as ``sql`` returns in DuckDB."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    actual = connection.from_arrow(result.toArrow())
    assert (actual.columns, actual.types) == (expected.columns, expected.types)
    expected_rows = to_multiset(expected.fetchall())
    actual_rows = to_multiset(actual.fetchall())
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"surplus {extra[:3]}, missing {missing[:3]}"


@contextmanager
def override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
