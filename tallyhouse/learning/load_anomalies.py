"""Detect anomalies in nightly loads that rule-based checks miss.

Each load is profiled in a single pass over the lines. Baselines are the medians of those profiles,
which are robust to outliers. After profiling, the data size is bounded by the number of dates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    lag,
    lit,
    log,
    log1p,
    median,
    sequence,
    sqrt,
    struct,
    try_divide,
    weekday,
    when,
    xxhash64,
)

from tallyhouse.functions.nulls import any_null, null_to_zero
from tallyhouse.schema import LINE_COLUMNS, MARKET_CURRENCIES, STATUSES
from tallyhouse.scratch import materialize

# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_DEVIATIONS_PER_MAD = 1.4826
# Lower bounds on a signal's deviation: a fixed minimum, and the change a few noisy rows would cause.
_MIN_DEVIATION = 0.01
_NOISE_ROWS = 3


def detect_load_anomalies(
    lines: DataFrame, runs: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Return a ``finding`` for each date that had a run or a load.

    ``signal`` is the most anomalous metric and ``score`` is its absolute robust z-score.
    Above ``threshold`` the load is ``doubled``, ``partial``, a ``surge`` or ``drifting``. A run
    that loaded nothing is ``missing``.
    """
    metrics = _content_metrics()
    profiles = lines.groupBy("load_date").agg(
        count("*").alias("row_count"),
        *(value.alias(name) for name, value in metrics.items()),
    )
    loads = profiles.join(
        runs.select(col("run_date").alias("load_date")), "load_date", "full"
    )
    loads = _with_expected_rows(
        materialize(loads.withColumn("row_count", null_to_zero(col("row_count"))))
    )
    signals = loads.withColumn(
        "volume", log1p("row_count") - log1p("expected_rows")
    ).unpivot(
        ["load_date", "row_count", "expected_rows"],
        ["volume", *metrics],
        "signal",
        "value",
    )

    def exceeds_threshold(signal: str, sign: int) -> Column:
        return bool_or((col("signal") == signal) & (sign * col("score") > threshold))

    top_signal = F.max(struct(F.abs("score").alias("score"), "signal"))
    finding = (
        when(col("row_count") == 0, "missing")
        .when(exceeds_threshold("repeated_share", 1), "doubled")
        .when(exceeds_threshold("volume", -1), "partial")
        .when(exceeds_threshold("volume", 1), "surge")
        .when(top_signal["score"] > threshold, "drifting")
        .otherwise("normal")
    )
    return (
        _with_anomaly_scores(signals)
        .groupBy("load_date", "row_count", "expected_rows")
        .agg(
            top_signal["signal"].alias("signal"),
            F.round(top_signal["score"], 2).alias("score"),
            finding.alias("finding"),
            (finding != "normal").alias("unusual"),
        )
    )


def _content_metrics() -> dict[str, Column]:
    """Return aggregate expressions that profile a load's content independently of its size."""

    def fraction_where(condition: Column) -> Column:
        return count_if(condition) / count("*")

    distinct_lines = hll_sketch_estimate(hll_sketch_agg(xxhash64(*LINE_COLUMNS), 14))
    return {
        "repeated_share": 1 - distinct_lines / count("*"),
        "incomplete_share": fraction_where(any_null(LINE_COLUMNS)),
        "quantity_level": avg(log("quantity")),
        "price_level": avg(log("unit_price")),
        **{
            f"{status}_share": fraction_where(col("status") == status)
            for status in STATUSES
        },
        **{
            f"{country}_share": fraction_where(col("country") == country)
            for country in MARKET_CURRENCIES
        },
    }


def _with_expected_rows(loads: DataFrame) -> DataFrame:
    """Add ``expected_rows``, the sum of weekday medians over the days a load covers (several after a gap)."""
    period_start = date_add(lag("load_date").over(Window.orderBy("load_date")), 1)
    covered_days = loads.withColumn(
        "since", coalesce(period_start, "load_date")
    ).withColumn("night", explode(sequence("since", "load_date")))
    is_single_day_load = (col("since") == col("load_date")) & (col("row_count") > 0)
    weekday_median = median(when(is_single_day_load, col("row_count"))).over(
        Window.partitionBy(weekday("night"))
    )
    expected = (
        covered_days.withColumn("usual", weekday_median)
        .groupBy("load_date")
        .agg(F.round(F.sum("usual")).cast("bigint").alias("expected_rows"))
    )
    return loads.join(expected, "load_date")


def _with_anomaly_scores(signals: DataFrame) -> DataFrame:
    """Add a robust z-score for each value, based on its signal's median and MAD.

    Small loads have higher sampling variance, so their content scores are scaled down accordingly.
    """
    signal_window = Window.partitionBy("signal")
    variance_ratio = try_divide(median("row_count").over(signal_window), "row_count")
    noise_scale = when(col("signal") == "volume", 1).otherwise(
        sqrt(greatest(variance_ratio, lit(1)))
    )
    offset = (col("value") - median("value").over(signal_window)) / noise_scale
    robust_stddev = greatest(
        _DEVIATIONS_PER_MAD * median(F.abs("offset")).over(signal_window),
        lit(_MIN_DEVIATION),
        try_divide(lit(_NOISE_ROWS), "row_count"),
    )
    return signals.withColumn("offset", offset).withColumn(
        "score", col("offset") / robust_stddev
    )
