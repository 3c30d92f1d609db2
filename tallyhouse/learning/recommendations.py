"""Product recommendations based on the purchases of similar customers.

Clusters come from label propagation on the customer-product graph: each best seller seeds a
cluster, each customer takes the most common label among their products, and each product takes the
most common label among its buyers. Cost scales with the number of purchases. No step computes
product pairs or scores every product for every customer.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    mode,
    row_number,
    sequence,
    when,
)

from tallyhouse.functions.draws import RowRandomGenerator
from tallyhouse.functions.nulls import null_to_zero
from tallyhouse.operators.joins import Lookup
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.operators.windows import SlicedWindow
from tallyhouse.scratch import materialize

# The cluster that contains all customers. Learned clusters are numbered from 1.
_GLOBAL_CLUSTER_ID = 0


def recommend(
    purchases: DataFrame,
    top_k: int = 10,
    num_clusters: int = 64,
    num_iterations: int = 2,
) -> DataFrame:
    """Recommend the ``top_k`` highest-ranked products that each customer has not yet bought.

    Products are ranked by buyer count in the customer's cluster, with global popularity as a fallback.
    """
    interactions = materialize(
        purchases.select("customer_id", "product_id").dropna().distinct()
    )
    customers = _cluster_customers(interactions, num_clusters, num_iterations)
    rankings = _rank_products_by_cluster(customers.join_to(interactions))

    # Fetch one extra candidate per purchased product, since those are excluded later. The global
    # ranking is needed only when the cluster's ranking is missing or shorter than that.
    max_rank = col("products") + top_k
    ranking_lengths = rankings.rows.groupBy(col("chart").alias("taste")).agg(
        F.max("place").alias("length")
    )
    global_fallback = when(
        ~(col("length") >= max_rank).eqNullSafe(True), _GLOBAL_CLUSTER_ID
    )
    candidate_ranks = (
        customers.rows.join(broadcast(ranking_lengths), "taste", "left")
        .withColumn("chart", explode(array_compact(array("taste", global_fallback))))
        .select(
            "customer_id", "chart", explode(sequence(lit(1), max_rank)).alias("place")
        )
    )
    candidates = (
        rankings.join_to(candidate_ranks)
        .join(interactions, ["customer_id", "product_id"], "left_anti")
        .groupBy("customer_id", "product_id")
        .agg(
            F.min(when(col("chart") != _GLOBAL_CLUSTER_ID, col("place"))).alias(
                "place_in_group"
            ),
            F.min("place").alias("place"),
        )
    )
    sort_order = [asc_nulls_last("place_in_group"), "place"]
    ranked = first_per_group(
        candidates, ["customer_id"], sort_order, top_k, "product_rank"
    )
    return ranked.select("customer_id", "product_rank", "product_id")


def _cluster_customers(
    interactions: DataFrame, num_clusters: int, num_iterations: int
) -> Lookup:
    """Return each customer's cluster label (``taste``, null if unassigned) and number of ``products``."""
    most_common_label = mode("taste", deterministic=True).alias("taste")

    def propagate_to_customers(product_labels: DataFrame) -> Lookup:
        votes = (
            Lookup.of(product_labels, ["product_id"])
            .join_to(interactions, "left")
            .groupBy("customer_id")
        )
        return Lookup.of(
            votes.agg(most_common_label, count("*").alias("products")), ["customer_id"]
        )

    buyer_counts = interactions.groupBy("product_id").count()
    best_sellers = buyer_counts.orderBy(desc("count"), "product_id").limit(num_clusters)
    # Ties go to the lowest label, so give lower labels to rarer products, which are more informative.
    seed_label = row_number().over(Window.orderBy("count", "product_id"))
    customers = propagate_to_customers(
        best_sellers.select("product_id", seed_label.alias("taste"))
    )
    for _ in range(num_iterations - 1):
        customers = propagate_to_customers(
            customers.join_to(interactions).groupBy("product_id").agg(most_common_label)
        )
    return customers


def _rank_products_by_cluster(labeled_interactions: DataFrame) -> Lookup:
    """Rank products by buyer count within each cluster (``chart``), with a seeded random tie-breaker."""
    tie_break = RowRandomGenerator(0, [col("product_id")]).uniform("tie")
    scores = materialize(
        labeled_interactions.select(
            "product_id",
            explode(array("taste", lit(_GLOBAL_CLUSTER_ID))).alias("chart"),
        )
        .dropna()
        .groupBy("chart", "product_id")
        .agg((count("*") + tie_break).alias("score"))
    )
    ranked = SlicedWindow.fit(scores, ["chart"], "score").following(
        scores, ahead=(F.sum, lit(1))
    )
    rank = (null_to_zero(col("ahead")) + 1).alias("place")
    return Lookup.of(ranked.select("chart", rank, "product_id"), ["chart", "place"])
