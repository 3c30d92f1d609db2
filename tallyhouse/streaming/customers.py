"""An SCD Type 2 customer dimension maintained from a stream of loaded order lines."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.functions.times import is_in_days, week_of
from tallyhouse.models.customers import customer_attributes, customer_dimension
from tallyhouse.operators.joins import Lookup
from tallyhouse.operators.periods import build_contiguous_periods
from tallyhouse.scratch import materialize
from tallyhouse.sources.warehouse import Relation
from tallyhouse.streaming.jobs import StreamJob

LIVE_CUSTOMERS = Relation(
    "marts",
    "live_customers",
    "A version for every time at which a customer's lines were updated",
    {"closing_week": "The week of valid_to; 9999-12-31 for open versions"},
)


class CustomerHistoryStream(StreamJob):
    """Creates a version for every change, so a late-arriving change splits an existing validity period.

    Only versions that are open, or end at or after the customer's earliest change in the batch, are rebuilt.
    The table is partitioned by closing week, and only changed partitions are rewritten. A version only ever
    moves to an earlier partition, which is published before its old one, so an interruption loses no data.
    """

    name = "customer_history"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        changes_df = customer_attributes(stream_df).dropna(
            subset=["customer_id", "updated_at"]
        )
        return changes_df.withColumnRenamed("updated_at", "valid_from")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.warehouse.table(LIVE_CUSTOMERS)
        closing_week = col("closing_week")
        if not table.exists():
            table.replace_partitions(_build_version_history(batch_df), "closing_week")
            return
        earliest_changes = Lookup.of(
            batch_df.groupBy("customer_id").agg(F.min("valid_from").alias("since")),
            ["customer_id"],
        )
        first_week = earliest_changes.rows.agg(F.min(week_of("since"))).first()[0]
        candidates_df = earliest_changes.join_to(
            table.read().where(closing_week >= lit(first_week)), "left"
        )
        is_affected = (coalesce("valid_to", "since") >= col("since")).eqNullSafe(True)

        existing_df = materialize(candidates_df.where(is_affected).drop("since"))
        rebuilt_df = materialize(_build_version_history(batch_df, existing_df))
        diff_df = (
            existing_df.unionByName(rebuilt_df)
            .groupBy(*rebuilt_df.columns)
            .count()
            .where(col("count") == 1)
        )
        is_changed_week = is_in_days(
            closing_week,
            [value for (value,) in diff_df.select(closing_week).distinct().collect()],
        )
        retained_df = candidates_df.where(is_changed_week & ~is_affected).drop("since")
        table.replace_partitions(
            rebuilt_df.where(is_changed_week), "closing_week", retained=retained_df
        )

    def result(self) -> DataFrame:
        return customer_dimension(self.warehouse.table(LIVE_CUSTOMERS).read())


def _build_version_history(
    changes_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    closing_week = coalesce(week_of("valid_to"), lit(date.max))
    return build_contiguous_periods(
        changes_df, ["customer_id"], existing_df
    ).withColumn("closing_week", closing_week)
