"""Pre-load checks on incoming files and records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    count,
    datediff,
    lit,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from tallyhouse.functions import csv_text
from tallyhouse.functions.nulls import any_null
from tallyhouse.functions.parsing import (
    TimeFormat,
    parse_time_with_formats,
    detect_time_format,
)
from tallyhouse.ingest.contract import (
    has_invalid_fields,
    missing_columns,
    parse_records,
    to_stored_types,
)
from tallyhouse.operators.joins import skew_join, filter_to_matching_days
from tallyhouse.schema import LINE_COLUMNS, LINE_KEY, TIME_COLUMNS, VERSION_KEY
from tallyhouse.scratch import materialize


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report missing and extra columns in each file's header. Only missing columns block the load."""
    headers = files.select(
        "file_id", csv_text.first_record(col("content")).alias("header")
    )
    parsed_headers = headers.select(
        "file_id", csv_text.header_names(col("header")).alias("names")
    )
    missing = missing_columns(col("names"))
    extra = array_except("names", lit([*LINE_COLUMNS, ""]))
    return parsed_headers.select(
        "file_id",
        array_join(missing, ",").alias("missing_columns"),
        array_join(extra, ",").alias("extra_columns"),
        (size(missing) == 0).alias("accepted"),
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return non-empty files whose ``content`` duplicates an earlier file, with the original's ID.

    Files are compared by their SHA-256 digest, so their text is read once and never shuffled.
    """
    digests = materialize(
        files.where(col("content") != "").select(
            "file_id", "load_date", unhex(sha2("content", 256)).alias("digest")
        )
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min(struct("load_date", "file_id")).alias("original"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    return (
        skew_join(digests, originals, ["digest"])
        .where(col("file_id") != col("original.file_id"))
        .select(
            "file_id",
            "load_date",
            col("original.file_id").alias("original_file_id"),
            datediff("load_date", "original.load_date").alias("days_after"),
        )
    )


def coerce_times(records: DataFrame, formats: Sequence[TimeFormat]) -> DataFrame:
    """Parse both timestamps as ISO 8601 or any of ``formats``, adding the detected format as ``<column>_form``."""
    parsed = records.withColumns(
        {
            f"{name}_parsed": parse_time_with_formats(col(name), formats)
            for name in TIME_COLUMNS
        }
    )
    output_columns = {}
    for name in TIME_COLUMNS:
        output_columns[name] = col(f"{name}_parsed")
        output_columns[f"{name}_form"] = detect_time_format(
            col(name), output_columns[name], formats
        )
    return parsed.withColumns(output_columns).drop(
        *(f"{name}_parsed" for name in TIME_COLUMNS)
    )


def compare_with_stored(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare each record with the latest stored version of its order line.

    ``verdict`` is ``new``, ``newer``, ``same`` or ``older``, or ``unreadable`` if any column of the
    record's version key is missing or invalid.
    """
    validated_key_columns = {
        name: when(~has_invalid_fields(name), col(name)) for name in VERSION_KEY
    }
    versions = materialize(
        to_stored_types(
            parse_records(records).withColumns(validated_key_columns)
        ).select("record_id", *VERSION_KEY)
    )
    stored_candidates = filter_to_matching_days(stored, versions, "order_ts")
    latest_stored = stored_candidates.groupBy(*LINE_KEY).agg(
        F.max("updated_at").alias("latest")
    )
    has_invalid_key = any_null(VERSION_KEY)
    verdict = (
        when(has_invalid_key, "unreadable")
        .when(col("latest").isNull(), "new")
        .when(col("updated_at") > col("latest"), "newer")
        .when(col("updated_at") == col("latest"), "same")
        .otherwise("older")
    )
    return skew_join(versions, latest_stored, LINE_KEY, "left").select(
        "record_id",
        verdict.alias("verdict"),
        when(~has_invalid_key, col("latest")).alias("stored_updated_at"),
    )
