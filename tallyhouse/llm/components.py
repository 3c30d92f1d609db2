"""Distributed computation of a graph's connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    greatest,
    least,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import Lookup
from tallyhouse.scratch import materialize_with_metrics


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node with an edge, where root is the smallest node in its component.

    ``edge_list`` has two columns of node ids. Large-star and small-star steps alternate until every component
    is a star. The iteration count is logarithmic in the component size, and the edge count never increases
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Each iteration is materialized.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("root"),
    )
    previous_metrics = None
    while True:
        edges, metrics = materialize_with_metrics(
            edges.where(col("node") != col("root")).distinct(),
            count=count("*"),
            checksum=bit_xor(xxhash64("node", "root")),
        )
        if metrics == previous_metrics or not metrics["count"]:
            return edges
        previous_metrics = metrics
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's smallest neighbour, if the neighbour is smaller."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min(edges["root"]).alias("lowest")
    )
    joined = Lookup.of(min_neighbours, ["root"]).join_to(edges, "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its smallest neighbour."""
    joined = Lookup.of(
        edges.groupBy("node").agg(F.min("root").alias("lowest")), ["node"]
    ).join_to(edges)
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("lowest").alias("root"))
