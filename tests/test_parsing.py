"""Tests for supported number and timestamp formats and their parsed values."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import col, struct

from tallyhouse.functions import parsing
from tests.support import make_df

# This local time does not exist in the session time zone because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


def apply_parser(spark, parser, inputs):
    df = make_df(spark, "text string", [(text,) for text in inputs])
    return dict(df.select("text", parser(col("text"))).collect())


def test_valid_numbers_parse_without_precision_loss(spark):
    max_value = "9" * 19 + "." + "9" * 18
    expected = {
        "3": 3,
        "+3": 3,
        "03": 3,
        " 3.0 ": 3,
        "-0.003": Decimal("-0.003"),
        max_value: Decimal(max_value),
    }
    assert apply_parser(spark, parsing.parse_number, expected) == expected


def test_invalid_numbers_parse_to_null(spark):
    inputs = [
        "",
        " ",
        "NaN",
        "Infinity",
        "1e3",
        "12,50",
        "3 pcs",
        ".5",
        "5.",
        "3\n",
        "\t3",
        "٣",
        "1" * 20,
        None,
    ]
    assert apply_parser(spark, parsing.parse_number, inputs) == dict.fromkeys(inputs)


def test_valid_timestamps_preserve_wall_clock_time(spark):
    expected = {
        "2024-03-10": datetime(2024, 3, 10),
        " 2024-03-10 02:30:00 ": DST_GAP_TIMESTAMP,
        "2024-03-10T02:30:00Z": DST_GAP_TIMESTAMP,
        "2024-03-10 02:30:00.25-08:00": DST_GAP_TIMESTAMP.replace(microsecond=250000),
    }
    assert apply_parser(spark, parsing.parse_time, expected) == expected


def test_invalid_timestamps_parse_to_null(spark):
    inputs = [
        "",
        "2024",
        "2024-3-1",
        "2023-02-29",
        "0000-01-01",
        "2024-03-01Z",
        "2024-03-01 24:00:00",
        "now",
    ]
    assert apply_parser(spark, parsing.parse_time, inputs) == dict.fromkeys(inputs)


def test_explicit_timestamp_formats_are_parsed_and_detected(spark):
    def parse_and_detect_format(text):
        value = parsing.parse_time_with_formats(text, parsing.TIME_FORMATS)
        return struct(
            value, parsing.detect_time_format(text, value, parsing.TIME_FORMATS)
        )

    expected = {
        "2024-03-10 02:30:00": (DST_GAP_TIMESTAMP, "iso"),
        "10.03.2024 02:30:00": (DST_GAP_TIMESTAMP, "day_first"),
        " 03/10/2024 02:30": (DST_GAP_TIMESTAMP, "month_first"),
        "1710037800": (DST_GAP_TIMESTAMP, "epoch"),
        "30.02.2024 10:00:00": (None, "unreadable"),
        " ": (None, "unreadable"),
        "": (None, "missing"),
    }
    assert apply_parser(spark, parse_and_detect_format, expected) == expected
