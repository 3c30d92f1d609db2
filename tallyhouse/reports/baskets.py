"""Market basket analysis: find products that are frequently bought together.

Itemsets grow by one product per iteration. Each level is a table of projections: a frequent prefix, the suffix
of higher product IDs in a basket containing it, and the number of such baskets (based on Zaki, "Scalable
Algorithms for Association Mining", 2000). MLlib's FP-growth is not used because a single basket with a few
hundred frequent products causes a stack overflow.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    array_join,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from tallyhouse.operators.joins import Lookup
from tallyhouse.scratch import materialize_with_metrics


def find_frequent_itemsets(
    completed_df: DataFrame, min_support: float = 0.001, min_baskets: int = 3
) -> DataFrame:
    """Return all itemsets of two or more products that meet both ``min_baskets`` and ``min_support``.

    A product whose line count is below the threshold cannot be in a frequent itemset and is pruned up front.
    At most (mean lines per order) / ``min_support`` products remain, regardless of the number of orders.
    """
    items_df = completed_df.select("order_id", "product_id").dropna()
    total_baskets = items_df.select("order_id").distinct().count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets))

    freq_items = Lookup.of(
        items_df.groupBy("product_id").count().where(col("count") >= min_count),
        ["product_id"],
    )
    projections = (
        freq_items.join_to(items_df, "left_semi")
        .groupBy("order_id")
        .agg(sort_array(collect_set("product_id")).alias("left"))
        .select(F.slice("left", 1, 0).alias("products"), "left", lit(1).alias("weight"))
    )

    itemsets, has_candidates = [], True
    while has_candidates:
        projections, metrics = materialize_with_metrics(
            _extend_projections(projections), longest=F.max(size("left"))
        )
        extensions = Lookup.of(
            _find_frequent_extensions(projections, min_count), ["products"]
        )
        exploded_df = extensions.rows.select("products", inline("added"))
        itemsets.append(
            exploded_df.select(
                array_append("products", col("product")).alias("products"), "baskets"
            )
        )
        # Apriori pruning: an infrequent extension of an itemset is also infrequent for its supersets.
        pruned_suffix = sort_array(array_intersect("left", "added.product"))
        projections = extensions.join_to(projections).select(
            "products", pruned_suffix.alias("left"), "weight"
        )
        has_candidates = extensions.size_in_bytes > 0 and metrics["longest"] > 1

    return reduce(DataFrame.unionByName, itemsets).select(
        array_join(col("products").cast("array<string>"), ",").alias("product_ids"),
        size("products").alias("set_size"),
        "baskets",
        (col("baskets") / total_baskets).alias("support"),
    )


def _extend_projections(projections: DataFrame) -> DataFrame:
    """Extend each prefix with each product in its suffix (``left``) but the last, merging identical projections."""
    exploded_df = projections.select(
        "*", posexplode("left").alias("position", "product")
    )
    prefix = array_append("products", col("product")).alias("products")
    suffix = F.slice("left", col("position") + 2, size("left")).alias("left")
    extended_df = exploded_df.where(col("position") + 1 < size("left")).select(
        prefix, suffix, "weight"
    )
    return extended_df.groupBy("products", "left").agg(F.sum("weight").alias("weight"))


def _find_frequent_extensions(projections: DataFrame, min_count: int) -> DataFrame:
    """Return each itemset's frequent single-product extensions and their basket counts in the ``added`` column."""
    candidates_df = projections.select(
        "products", "weight", explode("left").alias("product")
    )
    counts_df = candidates_df.groupBy("products", "product").agg(
        F.sum("weight").alias("baskets")
    )
    frequent_df = counts_df.where(col("baskets") >= min_count)
    return frequent_df.groupBy("products").agg(
        collect_list(struct("product", "baskets")).alias("added")
    )
