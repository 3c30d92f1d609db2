"""Test boosted trees and the quality classifier on held-out data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tallyhouse.llm.boosted_trees import BoostedTrees
from tallyhouse.llm.corpus import in_fold, read_corpus
from tallyhouse.llm.quality import (
    drop_low_quality,
    fit_quality_classifier,
    quality_score,
)
from tallyhouse.llm.queries import quality_scores
from tallyhouse.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    make_edge_case_documents,
    collect_sorted_by_id,
    make_documents,
)
from tests.support import to_multiset, make_df


def test_trees_learn_ring_boundary_and_match_recursive_traversal():
    points = np.random.default_rng(0).normal(size=(4_000, 3))
    labels = (np.abs(np.hypot(points[:, 0], points[:, 1]) - 1.2) < 0.45).astype(int)
    model = BoostedTrees.fit(points[:3_000], labels[:3_000])
    assert ((model.probability(points[3_000:]) > 0.5) == labels[3_000:]).mean() > 0.94

    def traverse(point: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= model.feature.shape[1]:
            return model.leaf_value[tree, node - model.feature.shape[1]]
        goes_right = point[model.feature[tree, node]] > model.threshold[tree, node]
        return traverse(point, tree, 2 * node + (2 if goes_right else 1))

    trees = range(len(model.feature))
    margins = np.array(
        [
            model.prior + sum(traverse(point, tree) for tree in trees)
            for point in points[:30]
        ]
    )
    assert model.probability(points[:30]) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_text_statistics_match_expected_values():
    stats = compute_text_statistics(
        pa.array([b"go go", b"Go on now 12!\ngo on now 12!", b""])
    )
    expected = {
        "bytes": 27,
        "words": 8,
        "word_length": 2.5,
        "line_length": 13.5,
        "upper_case_share": 1 / 27,
        "digit_share": 4 / 27,
        "top_word_share": 0.25,
        "repeated_word_share": 0.5,
        "repeated_phrase_share": 1 / 8,
        "repeated_line_share": 0.5,
    }
    assert {
        name: stats[1, STATISTICS.index(name)] for name in expected
    } == pytest.approx(expected)
    assert not stats[2].any()


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels = read_corpus(spark, medium_dir, "labels")
    scores = quality_scores(spark, medium_dir)
    confusion_matrix = to_multiset(
        scores.where("held_out").join(labels, "doc_id").select("quality", "predicted")
    )
    assert confusion_matrix[1, 1] >= 30 * confusion_matrix[1, 0] and confusion_matrix[
        0, 0
    ] >= max(5, 4 * confusion_matrix[0, 1])

    flipped_labels = labels.withColumn(
        "quality", when(in_fold(0, of=5), 1 - col("quality")).otherwise(col("quality"))
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = read_corpus(spark, medium_dir).select("doc_id", "text")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert to_multiset(quality_scores(spark, str(tmp_path))) == to_multiset(scores)


def test_edge_case_texts_score_between_zero_and_one(spark, small_dir):
    model = fit_quality_classifier(
        read_corpus(spark, small_dir),
        read_corpus(spark, small_dir, "labels"),
        max_examples=60,
    )
    scored_df = make_documents(spark, EDGE_CASE_TEXTS * 2).withColumn(
        "score", quality_score(spark, model)
    )
    scores = [row.score for row in collect_sorted_by_id(scored_df)]
    assert all(0 < score < 1 for score in scores)
    assert (
        scores[0] == scores[1]
        and scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    label_rows = [
        (1, 0, 0),
        (1, 1, 0),
        (2, 0, None),
        (3, None, 0),
        (None, 1, 0),
        (9, 1, 0),
    ]
    labels = make_df(spark, SCHEMAS["labels"], label_rows)
    assert drop_low_quality(docs, fit_quality_classifier(docs, labels)).collect() == []
    untrained_model = fit_quality_classifier(docs.limit(0), labels.limit(0))
    assert to_multiset(docs.select(quality_score(spark, untrained_model))) == {
        (0.5,): 6
    }
    assert to_multiset(drop_low_quality(docs, untrained_model)) == to_multiset(docs)
    assert drop_low_quality(docs.limit(0), untrained_model).collect() == []
