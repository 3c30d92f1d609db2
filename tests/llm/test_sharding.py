"""Test that rows are distributed by shard weight and that rebalancing minimizes data movement."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm.sharding import Node, assign_shards
from tests.llm.support import EDGE_CASE_TEXTS, make_edge_case_documents, make_documents
from tests.support import LARGE_DATA_CONF, to_multiset, override_spark_conf

TREE = Node.regular(regions=2, racks=3, shards=4)
NUM_KEYS = 48_000


def count_shard_moves(spark, new_tree: Node) -> Counter:
    assignments_df = spark.range(NUM_KEYS).select(
        TREE.shard_of(col("id")).alias("old"), new_tree.shard_of(col("id")).alias("new")
    )
    return to_multiset(assignments_df.where("old != new"))


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = TREE.with_weight((0,), 36).with_weight((1, 3, 12), 3)
    shares = [3 / 4 / 12] * 12 + [1 / 12 / 2] + [1 / 12 / 6] * 3 + [1 / 48] * 8
    counts = to_multiset(spark.range(NUM_KEYS).select(tree.shard_of(col("id"))))
    for shard, share in enumerate(shares):
        assert abs(counts[shard,] - NUM_KEYS * share) < 4 * (NUM_KEYS * share) ** 0.5


@pytest.mark.parametrize(
    ("region", "rack", "givers", "share"),
    [
        (2, 6, range(24), 1 / 25),
        (1, 6, range(12, 24), 1 / 2 / 13),
        (0, 1, range(4, 8), 1 / 6 / 5),
    ],
)
def test_adding_shard_moves_rows_only_to_new_shard(spark, region, rack, givers, share):
    moves = count_shard_moves(spark, TREE.with_shard(region, rack))
    assert set(moves) == {(source_shard, 24) for source_shard in givers}
    assert moves.total() == pytest.approx(NUM_KEYS * share, rel=0.1)


def test_draining_rack_rebalances_within_region(spark):
    assert set(count_shard_moves(spark, TREE.with_weight((0, 0), 0))) == {
        (old, new) for old in range(4) for new in range(4, 12)
    }


def test_rejects_node_without_positive_weight_child():
    with pytest.raises(ValueError, match="positive weight"):
        Node.regular(1, 1, 1).with_weight((0, 0, 0), 0).shard_of(None)


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    docs = make_documents(spark, [*EDGE_CASE_TEXTS, *[""] * 2_000])
    assignments = to_multiset(
        assign_shards(docs, TREE).select("doc_id", "shard", "slot")
    )
    shard_sizes = Counter(shard for _, shard, _ in assignments)
    expected_slots = [
        (shard, slot) for shard in range(24) for slot in range(shard_sizes[shard])
    ]
    assert sorted(assignment[1:] for assignment in assignments) == expected_slots
    with override_spark_conf(
        spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "37"}
    ):
        assert (
            to_multiset(
                assign_shards(docs.repartition(5), TREE).select(
                    "doc_id", "shard", "slot"
                )
            )
            == assignments
        )


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    sharded_df = assign_shards(docs.withColumn("Shard", lit("old")), TREE)
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(docs)
    assert len(to_multiset(sharded_df.select("shard", "slot"))) == 6
    assert len(to_multiset(sharded_df.select("doc_id", "shard"))) == 4
    assert assign_shards(docs.limit(0), TREE).collect() == []
