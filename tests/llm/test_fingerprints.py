"""Tests that weighted MinHash collision rates match the generalised Jaccard similarity."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, lit, sequence, struct, xxhash64

from tallyhouse.llm.fingerprints import (
    fingerprint_texts,
    fingerprint_weights,
    fingerprint_similarity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    uses_python_udf,
)
from tests.support import make_df

WEIGHTS = [
    ((1, 1, 1, 0), (0, 1, 1, 1)),
    ((1,), (2,)),
    ((1, 1, 9), (1, 9, 1)),
    ((100, 3), (70, 3)),
    ((0.01, 0.5, 2.5), (0.2, 1, 0.25)),
    ((4, 0), (0, 4)),
]


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    vectors = [
        (case, side, weights)
        for case, pair in enumerate(WEIGHTS)
        for side, weights in enumerate(pair)
    ]
    rows = [
        (case, side, term, float(weight))
        for case, side, weights in vectors
        for term, weight in enumerate(weights)
    ]
    weighted = make_df(spark, "case int, side int, term int, weight double", rows)
    trials = weighted.withColumn("trial", explode(sequence(lit(1), lit(2_000))))
    fingerprints = fingerprint_weights(
        trials.withColumn("term", struct("trial", "term")),
        ["case", "trial", "side"],
        16,
    )
    pairs = fingerprints.groupBy("case", "trial").agg(
        F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")
    )
    rates = dict(
        pairs.groupBy("case")
        .agg(avg(fingerprint_similarity(col("a"), col("b"))))
        .collect()
    )
    for case, (a, b) in enumerate(WEIGHTS):
        assert rates[case] == pytest.approx(
            sum(map(min, a, b)) / sum(map(max, a, b)), abs=0.01
        )


def test_texts_are_weighted_by_term_frequency(spark):
    texts = [
        "a",
        "b A\ta\n",
        generate_text(1, 500, 100),
        "again " * 5_000 + "end",
        generate_text(2, 60_000),
    ]
    counts = [
        (i, word, count)
        for i, text in enumerate(texts)
        for word, count in Counter(text.lower().split()).items()
    ]
    weighted = make_df(
        spark, "doc_id bigint, term string, weight int", counts
    ).withColumn("term", xxhash64("term"))
    fingerprints = fingerprint_texts(make_documents(spark, texts))
    assert collect_sorted_by_id(fingerprints) == collect_sorted_by_id(
        fingerprint_weights(weighted, ["doc_id"])
    )
    assert not uses_python_udf(fingerprints)


def test_only_null_and_blank_texts_share_a_fingerprint(spark):
    fingerprints = [
        bytes(row.fingerprint)
        for row in collect_sorted_by_id(
            fingerprint_texts(make_documents(spark, EDGE_CASE_TEXTS), samples=8)
        )
    ]
    assert (
        len(set(fingerprints[:3])) == 1
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 2
    )
    assert set(map(len, fingerprints)) == {16}


def test_similarity_counts_only_fully_matching_samples(spark):
    rows = [
        (b"aabbccdd", b"aabXccdd", b"Xaabbccd"),
        (b"aa", None, b"aa"),
        (None, b"aa", None),
    ]
    fingerprints = make_df(spark, "a binary, b binary, c binary", rows).repartition(1)
    similarities = fingerprints.select(
        fingerprint_similarity(col("a"), col("b")),
        fingerprint_similarity(col("a"), col("c")),
    )
    assert set(map(tuple, similarities.collect())) == {
        (0.75, 0.0),
        (None, 1.0),
        (None, None),
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    fingerprints = collect_sorted_by_id(fingerprint_texts(docs, samples=8))
    assert [row.doc_id for row in fingerprints] == [None, 1, 2, 2, 3]
    assert sorted(Counter(bytes(row.fingerprint) for row in fingerprints).values()) == [
        1,
        1,
        3,
    ]
    assert fingerprint_texts(docs.limit(0), samples=8).collect() == []
