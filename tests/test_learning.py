"""Models beat simple baselines on holdout data, avoid data leakage and handle edge cases."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit, when

from tallyhouse.learning import queries
from tallyhouse.learning.demand import HalfLives, forecast_units
from tallyhouse.learning.load_anomalies import detect_load_anomalies
from tallyhouse.learning.logistic import fit_logistic_regression
from tallyhouse.learning.propensities import (
    predict_cancellation_risk,
    predict_repeat_propensity,
)
from tallyhouse.learning.segments import segment_customers
from tallyhouse.models.crosscheck import SALES
from tallyhouse.models.lines import get_dated_sales
from tallyhouse.sources.synthetic import generate_synthetic_lines
from tallyhouse.sources.tables import read_input
from tests.support import to_multiset, connect_duckdb, make_df, make_lines, march

SPLIT_DATE = date(2024, 3, 1)
PURCHASES_SQL = f"""
CREATE VIEW bought AS SELECT customer_id, product_id, min(sales_date) < '{SPLIT_DATE}' AS earlier FROM {SALES}
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL;
CREATE VIEW owned AS SELECT customer_id, product_id FROM bought WHERE earlier;
CREATE VIEW eligible AS
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY buyers DESC, product_id) AS place
    FROM (SELECT DISTINCT customer_id FROM owned)
    JOIN (SELECT product_id, count(*) AS buyers FROM owned GROUP BY ALL) ON true
    ANTI JOIN owned USING (customer_id, product_id);
CREATE VIEW popular AS SELECT customer_id, place, product_id FROM eligible WHERE place <= 10;
"""


def compute_roc_auc(labels, scores) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_cancellation_risk_meets_auc_threshold_and_is_calibrated(spark, medium_dir):
    scored = queries.cancellation_risk(spark, medium_dir).toPandas()
    assert compute_roc_auc(scored.cancelled, scored.risk) >= 0.62
    assert scored.risk.mean() == pytest.approx(scored.cancelled.mean(), abs=0.02)


def test_cancellation_risk_has_no_target_leakage(spark, small_dir):
    raw_df = read_input(spark, small_dir, "raw_orders")
    scored_df = predict_cancellation_risk(raw_df, SPLIT_DATE)
    cancelled_df = raw_df.join(scored_df, "order_id", "left_semi").withColumns(
        {
            "status": lit("cancelled"),
            "updated_at": col("order_ts"),
            "load_date": lit(SPLIT_DATE),
        }
    )
    rescored_df = predict_cancellation_risk(
        raw_df.unionByName(cancelled_df), SPLIT_DATE
    )
    assert to_multiset(rescored_df.drop("cancelled")) == to_multiset(
        scored_df.drop("cancelled")
    )


def test_repeat_propensity_meets_auc_threshold_and_is_calibrated_without_leakage(
    spark, medium_dir
):
    result_df = queries.repeat_purchase_propensity(spark, medium_dir)
    scored = result_df.toPandas()
    assert compute_roc_auc(scored.bought_again, scored.propensity) >= 0.68
    assert scored.propensity.mean() == pytest.approx(
        scored.bought_again.mean(), abs=0.12
    )
    train_df = get_dated_sales(read_input(spark, medium_dir, "raw_orders")).where(
        col("sales_date") < SPLIT_DATE
    )
    assert to_multiset(
        predict_repeat_propensity(train_df, SPLIT_DATE).drop("bought_again")
    ) == to_multiset(result_df.drop("bought_again"))


@pytest.mark.parametrize(
    ("query", "outcomes"),
    [
        (
            queries.cancellation_risk,
            f"""SELECT order_id, bool_or(status IS NOT DISTINCT FROM 'cancelled') FROM raw_orders
            WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
            GROUP BY ALL HAVING min(order_ts) >= '{SPLIT_DATE}'""",
        ),
        (
            queries.repeat_purchase_propensity,
            f"""SELECT customer_id, bool_or(sales_date BETWEEN '{SPLIT_DATE}' AND '2024-03-28') FROM {SALES}
            WHERE customer_id IS NOT NULL GROUP BY ALL HAVING min(order_ts) < '{SPLIT_DATE}'""",
        ),
    ],
    ids=["orders", "customers"],
)
def test_edge_case_rows_get_correct_labels_and_valid_probabilities(
    spark, awkward_dir, query, outcomes
):
    scored = query(spark, awkward_dir).collect()
    assert to_multiset([row[:2] for row in scored]) == to_multiset(
        connect_duckdb(awkward_dir).sql(outcomes).fetchall()
    )
    assert scored and all(0 <= probability <= 1 for _, _, probability in scored)


@pytest.mark.parametrize(
    "examples",
    [
        [(0, False), (1, True)],
        [(0, False)] * 5000 + [(1, True)] * 5000,
        [(0, False), (0, True), (1, False), (1, True)],
        [(0, False), (None, False), (1, False)],
    ],
    ids=["two rows", "separable", "no signal", "one outcome"],
)
def test_logistic_regression_handles_degenerate_training_data(spark, examples):
    train_df = make_df(spark, "x int, hit boolean", examples)
    probability = fit_logistic_regression(
        train_df, {"x": col("x"), "same_x": col("x"), "constant": lit(1)}, "hit"
    )
    min_probability, max_probability = train_df.agg(
        F.min(probability), F.max(probability)
    ).first()
    assert 0 < min_probability <= max_probability < 1


def test_forecast_beats_seasonal_naive_and_mean_baselines(spark, medium_dir):
    conn = connect_duckdb(medium_dir)
    conn.register(
        "forecast", queries.product_demand_forecast(spark, medium_dir).toArrow()
    )
    ((product_error_ratio, daily_error_ratio),) = conn.sql(f"""
        WITH sold AS (
            SELECT product_id, sales_date, sum(quantity) AS units FROM {SALES}
            WHERE product_id IS NOT NULL AND quantity > 0 GROUP BY ALL),
        days AS (
            SELECT sum((forecast_units - coalesce(actual.units, 0)) ^ 2) AS error,
                sum((coalesce(last_week.units, 0) - coalesce(actual.units, 0)) ^ 2) AS naive_error,
                sum(forecast_units) AS expected, sum(actual.units) AS total,
                (SELECT sum(units) / 28 FROM sold WHERE DATE '2024-03-04' - sales_date BETWEEN 1 AND 28) AS flat
            FROM forecast
            LEFT JOIN sold AS actual
                ON actual.product_id = forecast.product_id AND actual.sales_date = forecast_date
            LEFT JOIN sold AS last_week ON last_week.product_id = forecast.product_id
                AND last_week.sales_date = DATE '2024-02-25' + isodow(forecast_date)::INT
            GROUP BY forecast_date)
        SELECT sum(error) / sum(naive_error), sum(abs(expected - total)) / sum(abs(flat - total))
        FROM days""").fetchall()
    assert product_error_ratio <= 1 and daily_error_ratio <= 0.85


def test_weekly_seasonality_decays_with_half_life(spark):
    rows = [
        (1, SPLIT_DATE - timedelta(age), 90 if age > 100 and age % 7 == 0 else 10)
        for age in range(1, 200)
    ]
    sales_df = make_df(spark, "product_id bigint, sales_date date, quantity int", rows)

    def compute_peak_ratio(half_life):
        forecast = sorted(
            forecast_units(
                sales_df, SPLIT_DATE, 2, HalfLives(pattern=half_life)
            ).collect()
        )
        return forecast[0].forecast_units / forecast[1].forecast_units

    assert compute_peak_ratio(90) > 2 and compute_peak_ratio(5) == pytest.approx(
        1, abs=0.01
    )


def test_forecast_covers_all_training_products_without_leakage(spark, awkward_dir):
    sales_df = get_dated_sales(read_input(spark, awkward_dir, "raw_orders"))
    forecast = to_multiset(forecast_units(sales_df, SPLIT_DATE))
    assert len(forecast) == 5 * 14 and all(units >= 0 for _, _, units in forecast)
    assert forecast == to_multiset(
        forecast_units(sales_df.where(col("sales_date") < SPLIT_DATE), SPLIT_DATE)
    )


def test_segments_are_compact_and_customers_are_assigned_to_nearest_centroid(
    spark, medium_dir
):
    customers = queries.customer_segments(spark, medium_dir).toPandas()
    features_sql = f"""
        SELECT customer_id, max(max(sales_date)) OVER () - max(sales_date), count(DISTINCT order_id), sum(quantity)
        FROM {SALES} WHERE customer_id IS NOT NULL AND quantity > 0 GROUP BY customer_id"""
    assert to_multiset(customers.iloc[:, :4].values.tolist()) == to_multiset(
        connect_duckdb(medium_dir).sql(features_sql).fetchall()
    )
    log_features = np.log1p(
        customers[["recency_days", "orders", "units"]].to_numpy(float)
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    segments = customers.segment.to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.35 * (points**2).sum()


@pytest.mark.parametrize("quantities", [[1, 1, 2], [1] * 20 + [2, 3, 4, 100_000]])
def test_low_cardinality_input_gets_one_segment_per_feature_vector(spark, quantities):
    sales_df = make_lines(
        spark,
        *({"customer_id": i, "quantity": units} for i, units in enumerate(quantities)),
    )
    pairs = set(
        to_multiset(
            segment_customers(get_dated_sales(sales_df)).select("units", "segment")
        )
    )
    assert len(pairs) == len({segment for _, segment in pairs}) == len(set(quantities))


def test_recommendation_hit_rate_beats_popularity_baseline(spark, medium_dir):
    conn = connect_duckdb(medium_dir).execute(PURCHASES_SQL)
    conn.register(
        "recommended", queries.product_recommendations(spark, medium_dir).toArrow()
    )

    def count_customers_with_hits(view_name: str) -> int:
        hits_sql = f"SELECT count(DISTINCT customer_id) FROM {view_name} NATURAL JOIN bought WHERE NOT earlier"
        return conn.sql(hits_sql).fetchall()[0][0]

    assert count_customers_with_hits("recommended") >= 1.25 * count_customers_with_hits(
        "popular"
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_each_customer_gets_ten_unpurchased_products_or_all_eligible(
    spark, request, as_if_large, tables
):
    data_dir = request.getfixturevalue(tables)
    conn = connect_duckdb(data_dir).execute(PURCHASES_SQL)
    recommendations_df = queries.product_recommendations(spark, data_dir)
    expected_ranks = conn.sql("SELECT customer_id, place FROM popular").fetchall()
    eligible_pairs = conn.sql("SELECT customer_id, product_id FROM eligible").fetchall()
    assert to_multiset(recommendations_df.drop("product_id")) == to_multiset(
        expected_ranks
    )
    assert to_multiset(recommendations_df.drop("product_rank")) <= to_multiset(
        eligible_pairs
    )


def test_detects_duplicate_load(spark, medium_dir):
    duplicates_sql = "SELECT load_date FROM raw_orders GROUP BY ALL HAVING count(*) > 1.5 * count(DISTINCT raw_orders)"
    loads = queries.unusual_load_detection(spark, medium_dir).collect()
    detected = [(load.load_date,) for load in loads if load.finding == "doubled"]
    assert detected and to_multiset(detected) == to_multiset(
        connect_duckdb(medium_dir).sql(duplicates_sql).fetchall()
    )
    assert sum(load.unusual for load in loads) < len(loads) / 10


def test_detects_injected_load_anomalies_without_false_positives(spark):
    def loaded_on(day: int):
        return col("load_date") == date(2024, 3, day)

    baseline_df = generate_synthetic_lines(spark, march(30), rows=60_000).withColumn(
        "load_date", col("order_ts").cast("date")
    )
    runs_df = baseline_df.select(col("load_date").alias("run_date")).distinct()
    injected_df = (
        baseline_df.unionByName(baseline_df.where(loaded_on(5)))
        .where(~loaded_on(8) & ~(loaded_on(12) & (hour("order_ts") > 5)))
        .withColumn(
            "unit_price", col("unit_price") * when(loaded_on(20), 100).otherwise(1)
        )
        .withColumn(
            "load_date",
            when(loaded_on(24), date(2024, 3, 25)).otherwise(col("load_date")),
        )
    )
    result_df = detect_load_anomalies(
        injected_df, runs_df.where(col("run_date") != date(2024, 3, 24))
    )
    assert {
        load.load_date: load.finding for load in result_df.where("unusual").collect()
    } == {
        date(2024, 3, 5): "doubled",
        date(2024, 3, 8): "missing",
        date(2024, 3, 12): "partial",
        date(2024, 3, 20): "drifting",
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.product_demand_forecast,
        queries.cancellation_risk,
        queries.repeat_purchase_propensity,
        queries.customer_segments,
        queries.product_recommendations,
        queries.unusual_load_detection,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
