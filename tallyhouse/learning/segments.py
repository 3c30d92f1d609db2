"""Customer segmentation by recency, frequency and volume."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
    struct,
    unix_date,
)

from tallyhouse.operators.dedup import deduplicate_with_counts
from tallyhouse.scratch import materialize, materialize_with_metrics

_FEATURES = ("recency_days", "orders", "units")
_SEEDS = range(5)


def segment_customers(sales: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each customer a k-means ``segment`` based on log-transformed recency, orders and units.

    Many customers share the same feature values, so k-means is fitted on distinct rows weighted by count.
    """
    totals, metrics = materialize_with_metrics(
        sales.where(col("customer_id").isNotNull() & (col("quantity") > 0))
        .groupBy("customer_id")
        .agg(
            F.max("sales_date").alias("last_day"),
            count_distinct("order_id").alias("orders"),
            F.sum("quantity").alias("units"),
        ),
        newest=F.max(unix_date("last_day")),
    )
    recency = (lit(metrics["newest"]) - unix_date("last_day")).alias("recency_days")
    customers = totals.select("customer_id", recency, "orders", "units")
    profiles = materialize(
        deduplicate_with_counts(customers, _FEATURES).sortWithinPartitions(*_FEATURES)
    )
    if profiles.isEmpty():
        return customers.withColumn("segment", lit(0))

    feature_vector = _standardize_features(customers)
    training_data = profiles.withColumn("features", feature_vector)
    # Only the row solver handles fewer distinct points than clusters.
    k_means = KMeans(
        k=num_segments, solver="row", initSteps=num_segments, maxIter=100, tol=0.01
    )
    k_means.setParams(weightCol="copies", predictionCol="segment")
    # Fitting can leave a cluster empty; if so, retry with a different seed.
    for seed in _SEEDS:
        model = k_means.setSeed(seed).fit(training_data)
        if sum(size > 0 for size in model.summary.clusterSizes) == len(
            model.clusterCenters()
        ):
            break
    return model.transform(customers.withColumn("features", feature_vector)).drop(
        "features"
    )


def _standardize_features(customers: DataFrame) -> Column:
    """Return a vector of log features scaled to zero mean and unit variance. Constant features become 0."""
    log_features = [log1p(name) for name in _FEATURES]
    stats = customers.agg(
        *(
            struct(avg(value), stddev_pop(value), F.min(value) < F.max(value))
            for value in log_features
        )
    ).first()
    scaled = (
        (value - mean) / stddev if has_variance else lit(0.0)
        for value, (mean, stddev, has_variance) in zip(log_features, stats)
    )
    return array_to_vector(array(*scaled))
