"""A date-partitioned table layout that lets time range reads skip most files.

Spark does not use Parquet statistics for ``timestamp_ntz`` filters. Rows are therefore partitioned by
week and sorted by time within each file, with a derived date column whose statistics Spark does use.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc
from pyspark.sql.types import StructType

from tallyhouse.functions.times import day_of, timestamp_ntz_literal, week_of


@dataclass(frozen=True)
class DateLayout:
    """A Parquet dataset with ``schema`` in ``folder``, partitioned and sorted by the ``timestamp_ntz`` ``column``."""

    folder: str
    schema: StructType
    column: str

    def append(self, df: DataFrame) -> None:
        """Append rows, including those with a null timestamp. Skewed weeks are split across tasks."""
        (
            df.select(*self.schema.names)
            .withColumns(
                {"layout_day": day_of(self.column), "layout_week": week_of(self.column)}
            )
            .hint("rebalance", "layout_week")
            .sortWithinPartitions("layout_week", self.column)
            .write.mode("append")
            .partitionBy("layout_week")
            .parquet(self.folder)
        )

    def read_range(
        self, spark: SparkSession, start: datetime, end: datetime
    ) -> DataFrame:
        """Read the rows from ``start`` (inclusive) to ``end`` (exclusive)."""
        storage_schema = (
            StructType(list(self.schema))
            .add("layout_day", "date")
            .add("layout_week", "date")
        )
        start_date = lit(start.date())
        end_date = lit(end.date())
        timestamp = col(self.column)
        return (
            spark.read.schema(storage_schema)
            .parquet(self.folder)
            .where(col("layout_week").between(trunc(start_date, "week"), end_date))
            .where(col("layout_day").between(start_date, end_date))
            .where(
                (timestamp >= timestamp_ntz_literal(start))
                & (timestamp < timestamp_ntz_literal(end))
            )
            .select(*self.schema.names)
        )
