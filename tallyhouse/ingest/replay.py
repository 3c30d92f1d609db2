"""Reprocess quarantined records once ingest supports additional timestamp formats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.parsing import TimeFormat
from tallyhouse.ingest.cleaning import QUARANTINE, rejection_reason, screen_records
from tallyhouse.ingest.contract import parse_records, to_stored_types
from tallyhouse.ingest.deliveries import Deliveries
from tallyhouse.ingest.loading import ingest
from tallyhouse.schema import LINE_COLUMNS, LINE_KEY
from tallyhouse.scratch import materialize_with_metrics
from tallyhouse.sources.warehouse import Warehouse


def quarantine_invalid(warehouse: Warehouse, records: DataFrame) -> None:
    """Overwrite the quarantine table with the raw ``records`` that fail a filter or the data contract."""
    warehouse.table(QUARANTINE).replace(
        _select_invalid_records(_assess(records, formats=()))
    )


def replay_quarantine(warehouse: Warehouse, formats: Sequence[TimeFormat]) -> DataFrame:
    """Load the quarantined records that are valid under ``formats`` as one batch; the rest stay quarantined.

    Returns each record_id with its ``outcome``: ``loaded`` (with the line key), ``superseded`` by another
    version, or ``still_invalid``. The batch name is a hash of its records, so retrying is idempotent if a
    replay fails between loading them and updating the quarantine table.
    """
    quarantine = warehouse.table(QUARANTINE)
    is_valid = col("reason").isNull()
    assessed, metrics = materialize_with_metrics(
        _assess(quarantine.read().drop("reason"), formats),
        digest=F.sum(when(is_valid, xxhash64("delivered").cast("decimal(20,0)"))).cast(
            "string"
        ),
        night=F.max("load_date").cast("string"),
    )
    recovered = assessed.where(is_valid).select("record_id", *LINE_COLUMNS)
    replay_batch = recovered.withColumn("load_date", lit(metrics["night"]).cast("date"))
    ingest(
        warehouse,
        Deliveries.from_records(replay_batch, f"quarantine {metrics['digest']}"),
    )
    quarantine.replace(_select_invalid_records(assessed))

    screened = to_stored_types(screen_records(recovered, batch=[])).select(
        "record_id", *LINE_KEY, "kept"
    )
    outcome = (
        when(col("kept"), "loaded")
        .when(is_valid, "superseded")
        .otherwise("still_invalid")
    )
    joined = assessed.select("record_id", "reason").join(screened, "record_id", "left")
    return joined.select("record_id", outcome.alias("outcome"), *LINE_KEY)


def _assess(records: DataFrame, formats: Sequence[TimeFormat]) -> DataFrame:
    """Parse records, adding a ``delivered`` struct of raw columns and a rejection ``reason`` (null if valid)."""
    normalized = Deliveries(
        records.withColumn("delivered", struct(*records.columns))
    ).with_spellings(formats)
    return parse_records(normalized.records).withColumn("reason", rejection_reason())


def _select_invalid_records(assessed: DataFrame) -> DataFrame:
    # Drop valid records with explode, because a filter would be pushed down and re-parse every field.
    return assessed.select(
        "delivered.*", explode(array_compact(array("reason"))).alias("reason")
    )
