"""Test the attention network against a per-token reference, and trained models on held-out texts."""

import random
from collections import Counter
from math import isfinite, log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import attention
from tallyhouse.llm.attention import NUM_OUTPUTS, STRIDE, Blocks
from tallyhouse.llm.language_model import SubwordModel, score_texts
from tallyhouse.llm.subwords import tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    collect_sorted_by_id,
    make_documents,
    split_words,
    generate_text,
)


@pytest.fixture(scope="module")
def ranks() -> str:
    return tokenizer_file("byte_bpe_multi_50k.tiktoken")


def random_network(
    lengths: list[int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.4, len(attention.initial_weights(np.ones(NUM_OUTPUTS))))
    inputs = rng.integers(0, 20, sum(lengths))
    targets = rng.integers(0, NUM_OUTPUTS, sum(lengths))
    return weights, inputs, targets, np.cumsum([0, *lengths])


def test_batched_windows_match_per_token_causal_attention():
    weights, inputs, targets, bounds = random_network([1, 15, 16, 17, 4_200, 33])
    layers = attention._layer_views(weights)
    expected = []
    for start, end in zip(bounds, bounds[1:]):
        for pos in range(end - start):
            context = layers["embedding"][
                inputs[start + max(0, pos // STRIDE - 1) * STRIDE : start + pos + 1]
            ][::-1]
            attn_weights = np.exp(
                context @ (context[0] @ layers["query_key"])
                + layers["distance_bias"][: len(context)]
            )
            hidden = (
                context[0]
                + attn_weights / attn_weights.sum() @ context @ layers["value"]
            )
            exp_logits = np.exp(layers["output"] @ hidden + layers["output_bias"][:, 0])
            expected.append(np.log(exp_logits[targets[start + pos]] / exp_logits.sum()))
    assert attention.log_probabilities(
        weights, Blocks.of(inputs, targets, bounds)
    ) == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    weights, *batch = random_network([5, 40, 16])
    blocks = Blocks.of(*batch)
    gradient = attention.gradient(weights, blocks)
    for indices in attention._layer_views(np.arange(len(weights))).values():
        for i in indices.ravel()[:32:3]:
            delta = 1e-5 * (np.arange(len(weights)) == i)
            log_prob_minus, log_prob_plus = (
                attention.log_probabilities(weights + sign * delta, blocks).mean()
                for sign in (-1, 1)
            )
            assert gradient[i] == pytest.approx(
                (log_prob_minus - log_prob_plus) / 2e-5, abs=1e-7
            )


def test_single_precision_matches_double_precision():
    weights, *batch = random_network([5, 4_200, 16])
    weights_fp32 = weights.astype(np.float32)
    blocks = Blocks.of(*batch)
    for compute in (attention.log_probabilities, attention.gradient):
        assert compute(weights_fp32, blocks) == pytest.approx(
            compute(weights, blocks), abs=1e-3
        )


def test_large_logits_give_finite_results():
    weights, *batch = random_network([40])
    weights = (30 * weights).astype(np.float32)
    blocks = Blocks.of(*batch)
    assert np.isfinite(attention.log_probabilities(weights, blocks)).all()
    assert np.isfinite(attention.gradient(weights, blocks)).all()


def test_next_subword_probabilities_sum_to_one():
    model = SubwordModel.untrained(np.arange(200.0) ** 2, np.arange(200) % 3 > 0)
    continuations = [[7, 8, 9, subword] for subword in range(199)] + [[7, 8, 9]]
    blocks, subwords, bounds = model._lay_out(
        pa.array([np.array(ids, np.uint16).tobytes() for ids in continuations])
    )
    log_probs = (
        attention.log_probabilities(model.weights, blocks) + model.log_share[subwords]
    )
    assert np.exp(log_probs[bounds[:-1] + 3]).sum() == pytest.approx(1, abs=1e-4)


def test_attention_learns_dependency_across_multiple_words(spark, ranks):
    rng = random.Random(0)
    pairs = {"red": "one", "blue": "two", "green": "three", "black": "four"}

    def make_text(is_aligned: bool) -> str:
        colours = rng.choices(list(pairs), k=100)
        numbers = [
            pairs[colour]
            for colour in (colours if is_aligned else rng.sample(colours, len(colours)))
        ]
        return " ".join(
            f"{colour} is the {number}" for colour, number in zip(colours, numbers)
        )

    docs = make_documents(spark, [make_text(n >= 10) for n in range(3_000)])
    scores = collect_sorted_by_id(
        score_texts(docs, col("doc_id") < 20, ranks).where("held_out")
    )
    shuffled, aligned = scores[:10], scores[10:]
    assert min(row.score for row in aligned) > max(row.score for row in shuffled) + 50
    assert all(row.base_score / 4 < row.score < -100 * log10(4) + 5 for row in aligned)


@pytest.mark.parametrize("frequent_words", [3, 100_000])
def test_word_scores_match_unigram_reference(spark, ranks, frequent_words):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:7],
        *(generate_text(seed, 30, 9_000) for seed in range(20)),
    ]
    tokens = [[*split_words(text), ""] for text in texts]
    counts = Counter(
        token for n, doc_tokens in enumerate(tokens) if n % 4 for token in doc_tokens
    )
    total = counts.total()
    scores = collect_sorted_by_id(
        score_texts(
            make_documents(spark, texts), col("doc_id") % 4 == 0, ranks, frequent_words
        )
    )
    for row, doc_tokens in zip(scores, tokens, strict=True):
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
        )
        probs = (
            (counts[token] + 1) / (total + len(counts) + 1) for token in doc_tokens
        )
        assert row.base_score == pytest.approx(sum(map(log10, probs)))
        assert isfinite(row.score) and row.score < 0


def test_handles_edge_cases_no_training_data_and_empty_input(spark, ranks):
    docs = make_edge_case_documents(spark)
    scores = collect_sorted_by_id(score_texts(docs, lit(True), ranks))
    assert [(row.doc_id, row.n_known, row.base_score) for row in scores] == [
        (n, 0, 0) for n in (None, 1, 1, 2, 2, 3)
    ]
    assert all(
        row.score / row.n_subwords == pytest.approx(-log10(50_000), abs=0.1)
        for row in scores
    )
    assert score_texts(docs.limit(0), lit(None), ranks).collect() == []
