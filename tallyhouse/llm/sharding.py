"""Shard assignment using weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored by a hash of the document id and the child's name, scaled by its
weight, and the document goes to the highest-scoring child. Children are selected in proportion to their
weights and scored independently. Changing a node's weight therefore moves documents only into or out of
that node, and only within its parent (see straw buckets in Weil et al., "CRUSH", 2006).
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    from_json,
    lit,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from tallyhouse.concurrency import default_task_count
from tallyhouse.llm.corpus import unique_column_name
from tallyhouse.operators.joins import Lookup

_LEVELS = 3


@dataclass(frozen=True)
class Node:
    """A node in the storage topology: the root, a region, a rack or a shard. A shard's name is its shard id."""

    name: int
    weight: float
    children: tuple["Node", ...] = ()

    @classmethod
    def regular(cls, regions: int, racks: int, shards: int) -> "Node":
        """Build a tree of ``regions`` x ``racks`` x ``shards`` equal-weight shards, numbering each level from 0."""
        id_counters = [count() for _ in range(_LEVELS + 1)]

        def build(fan_outs: Sequence[int]) -> Node:
            children = (
                tuple(build(fan_outs[1:]) for _ in range(fan_outs[0]))
                if fan_outs
                else ()
            )
            return cls(
                next(id_counters[len(fan_outs)]),
                sum(child.weight for child in children) or 1.0,
                children,
            )

        return build((regions, racks, shards))

    def with_shard(self, region: int, rack: int, weight: float = 1.0) -> "Node":
        """Return a copy of the tree with one more shard. Documents move only to the new shard.

        A new region or rack gets the shard's weight. Existing ones keep theirs, so adding a shard to an
        existing rack rebalances only that rack until its weight is raised with :meth:`with_weight`.
        """
        shard_id = max(leaf.name for leaf in self._at_depth(_LEVELS)) + 1
        return self.with_weight((region, rack, shard_id), weight)

    def with_weight(self, path: Sequence[int], weight: float) -> "Node":
        """Return a copy with ``weight`` set on the node at ``path``, a sequence of names. Zero drains the node."""
        if not path:
            return replace(self, weight=weight)
        children = {child.name: child for child in self.children}
        children[path[0]] = children.get(path[0], Node(path[0], weight)).with_weight(
            path[1:], weight
        )
        return replace(self, children=tuple(children.values()))

    def shard_of(self, key: Column) -> Column:
        """Return the shard id for ``key``. Null is treated like any other key."""
        for depth in range(_LEVELS):
            if not all(
                any(child.weight > 0 for child in node.children)
                for node in self._at_depth(depth)
            ):
                raise ValueError(
                    "The store, each region and each rack need a child of positive weight."
                )
        schema = "struct<name: int, weight: double>"
        for _ in range(_LEVELS):
            schema = f"struct<name: int, weight: double, children: array<{schema}>>"

        node = from_json(lit(json.dumps(asdict(self))), schema)
        for level in range(_LEVELS):
            node = _select_weighted_child(node["children"], key, level)
        return node["name"]

    def _at_depth(self, depth: int) -> Iterator["Node"]:
        if not depth:
            yield self
            return
        for child in self.children:
            yield from child._at_depth(depth - 1)


def assign_shards(docs: DataFrame, tree: Node) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous 0-based index within the shard in pseudorandom order.

    Placement depends only on doc_id, so texts may be null, empty or of any length. Rows with the same doc_id,
    including null, share a shard and get slots in unspecified order. Existing shard and slot columns are replaced.
    Each shard is split into hash buckets that are numbered in parallel, offset by the preceding buckets' row count.
    """
    df = docs.drop("shard", "slot")
    bucket_col = unique_column_name(df, "stretch")
    offset_col = unique_column_name(df, "first_slot")
    sort_key = xxhash64(col("doc_id").cast("bigint"))
    bucket_bits = default_task_count(df.sparkSession).bit_length()
    sharded = df.withColumns(
        {
            "shard": tree.shard_of(col("doc_id").cast("bigint")),
            bucket_col: shiftright(sort_key, 64 - bucket_bits),
        }
    )

    preceding = (
        Window.partitionBy("shard")
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_counts = sharded.groupBy("shard", bucket_col).count()
    offsets = bucket_counts.select(
        "shard",
        bucket_col,
        zeroifnull(F.sum("count").over(preceding)).alias(offset_col),
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("shard", bucket_col).orderBy(sort_key)) - 1
    )
    with_offsets = Lookup.of(offsets, ["shard", bucket_col]).join_to(sharded)
    input_cols = (col("`{}`".format(name.replace("`", "``"))) for name in df.columns)
    return with_offsets.select(
        *input_cols, "shard", (col(offset_col) + index_in_bucket).alias("slot")
    )


def _select_weighted_child(children: Column, key: Column, level: int) -> Column:
    def score_child(child: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key, lit(level), child["name"]), 12) + 0.5
        ) / 2**52
        return struct(
            (log(uniform) / child["weight"]).alias("length"), child.alias("child")
        )

    return array_max(
        transform(F.filter(children, lambda child: child["weight"] > 0), score_child)
    )["child"]
