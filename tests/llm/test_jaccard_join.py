"""Tests for the tiled Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pyarrow as pa
import pytest

from tallyhouse.concurrency import run_concurrently
from tallyhouse.llm import jaccard_join
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from tallyhouse.llm.overlaps import overlap_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    split_words,
    generate_text,
)
from tests.support import LARGE_DATA_CONF, to_multiset, make_df, override_spark_conf


def find_groups_brute_force(
    texts: list[str | None], width: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(split_words, texts)
    ]
    neighbours = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if j != i and a & b and 100 * len(a & b) >= threshold_pct * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    component_ids: dict[int, int] = {}
    for root in range(len(shingle_sets)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return [
        (i, len(shingles), component_ids[i], len(neighbours[i]))
        for i, shingles in enumerate(shingle_sets)
    ]


def generate_near_duplicates() -> list[str]:
    """Generate chain- and star-shaped clusters of edited texts, many near the threshold or sharing a passage."""
    rng, texts = random.Random(0), []
    for cluster in range(12):
        variants = [
            (
                generate_text(cluster, rng.choice([4, 25, 60, 150]))
                + " "
                + generate_text(50, 30) * (cluster % 2)
            ).split()
        ]
        for edit in range(80 if cluster == 3 else 12):
            words = list(rng.choice(variants))
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(2)] = [
                f"edit{edit % 5}"
            ] * rng.randrange(2)
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [generate_text(seed, 40, vocabulary=2) for seed in range(30)]
    return rng.sample(texts, len(texts))


def test_overlap_counts_with_sparse_and_dense_columns():
    rng = random.Random(0)
    sets = [
        {*rng.sample(range(700), 300), *rng.sample(range(700, 5_000), 60)}
        for _ in range(150)
    ]
    left = pa.array(map(sorted, sets[:70]))
    right = pa.array(map(sorted, sets[70:]))
    assert overlap_counts(left, right).tolist() == [
        [len(a & b) for b in sets[70:]] for a in sets[:70]
    ]


@pytest.mark.parametrize(
    ("width", "percent", "block_entries", "settings"),
    [
        (3, 90, 1 << 19, {}),
        (5, 80, 5_000, LARGE_DATA_CONF),
        (1, 30, 20_000, {}),
        (2, 100, 1, {}),
    ],
)
def test_groups_and_link_counts_match_brute_force(
    spark, width, percent, block_entries, settings
):
    texts = [
        *generate_near_duplicates(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " more",
    ]
    docs = make_documents(spark, texts)
    expected = find_groups_brute_force(texts, width, percent)

    def collect_groups(count_links):
        return to_multiset(
            group_near_duplicates(docs, width, percent, block_entries, count_links)
        )

    with override_spark_conf(spark, settings):
        without_counts, with_counts = run_concurrently(
            spark, lambda: collect_groups(False), lambda: collect_groups(True)
        )
    assert without_counts == to_multiset([row[:3] for row in expected])
    assert with_counts == to_multiset(expected)


def test_prunes_most_tiles_for_large_near_duplicate_cluster(spark, monkeypatch):
    def multiply_spy(matrix, placements, tiles, percent):
        tile_counts.append(tiles.count())
        return original_multiply(matrix, placements, tiles, percent)

    tile_counts = []
    original_multiply = jaccard_join._multiply
    words = generate_text(1, 90).split()
    monkeypatch.setattr(jaccard_join, "_multiply", multiply_spy)
    texts = [
        " ".join([*words[: n % 90], f"edit{n}", *words[n % 90 + 1 :]])
        for n in range(3_000)
    ]
    groups = group_near_duplicates(
        make_documents(spark, texts), width=3, percent=80, block_entries=30_000
    )
    assert to_multiset(groups.select("component_id")) == {(0,): 3_000}
    # Comparing all pairs of the 60 blocks would require 1,830 tiles.
    assert sum(tile_counts) < 300


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(1, 100).split()
    texts = [
        " ".join(part) for part in (words[:12], words[:11], words[50:61], words[50:60])
    ]
    groups = group_near_duplicates(
        make_documents(spark, texts), width=3, percent=90, count_links=True
    )
    assert to_multiset(groups) == to_multiset(
        [(0, 10, 0, 1), (1, 9, 0, 1), (2, 9, 2, 0), (3, 8, 3, 0)]
    )


def test_connected_components_on_long_shuffled_chains(spark):
    nodes = random.Random(0).sample(range(-50, 250), 300)
    chains = nodes[:200], nodes[200:]
    edges = make_df(
        spark,
        "a bigint, b bigint",
        [edge for chain in chains for edge in zip(chain, chain[1:])],
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert to_multiset(connected_components(edges)) == to_multiset(expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    assert to_multiset(group_near_duplicates(docs)) == to_multiset(
        [(1, 36, 1), (2, 36, 1), (3, 0, 3)]
    )
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        docs.where("doc_id IS DISTINCT FROM 2")
    )
    assert drop_near_duplicates(docs.limit(0)).collect() == []
