"""Score texts with a self-attention language model trained on the corpus itself.

The model uses a class-based softmax. A subword's probability is the probability of its class, predicted from the
preceding subwords, times its smoothed relative frequency within that class in the training texts. The softmax
therefore covers 32 classes instead of the full vocabulary, and subword probabilities still sum to one.

Training runs for a single epoch. Texts are split by hash into a few phases. In each phase, all tasks start from
the same weights and train on their own partition, and the resulting weights are averaged.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tallyhouse.llm import attention, subwords
from tallyhouse.llm.arrays import (
    to_struct_array,
    pack_binary_array,
    row_sums,
    unpack_binary_array,
)
from tallyhouse.llm.tasks import map_batches, map_blobs, slice_batches, text_bytes
from tallyhouse.llm.word_counts import (
    MAX_FREQUENT_WORDS,
    PARTIAL_SCORE_SCHEMA,
    WordCounts,
)
from tallyhouse.llm.words import Words
from tallyhouse.scratch import materialize

# The hash buckets (out of 16) and learning rate for each training phase. Early phases are short, because
# weights that diverge for long from a random initialization do not average well.
_TRAINING_PHASES = ((range(0, 1), 0.03), (range(1, 4), 0.02), (range(4, 16), 0.01))
_NUM_REDUCERS = 16

_TaskVectorFn = Callable[[Iterator[pa.RecordBatch]], np.ndarray]


def score_texts(
    docs: DataFrame,
    held_out: Column,
    ranks_path: str,
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score every row with base-10 log probabilities.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score and n_subwords. score comes from
    the network, over the subwords of the ``tiktoken`` rank file; compare texts by score / n_subwords. The other
    metrics describe the baseline word unigram model in :mod:`tallyhouse.llm.word_counts`.

    A null or empty text consists of just the end token, and texts are never truncated. A null ``held_out``
    is treated as false. Duplicate rows are trained on and scored once per occurrence, null doc_ids pass through
    and other columns are ignored. Without training rows, subword probabilities are roughly uniform.
    The weights, and therefore score, vary slightly with the input partitioning.
    """
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), "text"
    )
    word_start_mask = _load_word_start_mask(ranks_path)
    word_counts = WordCounts.of(texts.where(~col("held_out")))
    frequent_words_bc = spark.sparkContext.broadcast(
        word_counts.most_frequent(frequent_words)
    )

    def encode(values: pa.Array) -> pa.Array:
        words = Words.of(values)
        ids, offsets = subwords.load_tiktoken_encoder(ranks_path).spell(words)
        return to_struct_array(
            ids=pack_binary_array(ids.astype(np.uint16), offsets),
            **frequent_words_bc.value.partial_score(words),
        )

    encoded = texts.withColumn(
        "encoded",
        map_blobs(spark, text_bytes(), encode, f"ids binary, {PARTIAL_SCORE_SCHEMA}"),
    )
    row_id = monotonically_increasing_id().alias("row")
    materialized = materialize(
        encoded.select(row_id, "doc_id", "held_out", "encoded.*")
    )
    model = SubwordModel.fit(materialized.where(~col("held_out")), word_start_mask)

    scored = materialized.select(
        "row",
        "doc_id",
        "held_out",
        map_blobs(spark, col("ids"), model.score, "double").alias("score"),
        (length("ids") / 2 + 1).cast("bigint").alias("n_subwords"),
    )
    return scored.join(word_counts.complete_scores(materialized, "row"), "row").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(word_counts.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "n_subwords",
    )


@dataclass(frozen=True)
class SubwordModel:
    """Network weights plus each subword's embedding row, output class and within-class log probability.

    The id following the last vocabulary id is the text boundary token: it precedes the first subword
    and is predicted after the last.
    """

    weights: np.ndarray
    input_row: np.ndarray
    output_class: np.ndarray
    log_share: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, word_start_mask: np.ndarray
    ) -> "SubwordModel":
        """Initialize a model using only subword counts and the word-start mask."""
        smoothed = counts + 0.5
        by_frequency = np.argsort(-smoothed, kind="stable")
        output_class = np.zeros(len(counts), np.int16)
        classes_per_group = attention.NUM_OUTPUTS // 2
        # Word-initial and continuation subwords each get half the classes, with roughly equal mass per class.
        for starts_word in (False, True):
            unassigned = by_frequency[word_start_mask[by_frequency] == starts_word]
            for class_index in range(classes_per_group):
                cumulative_mass = np.cumsum(smoothed[unassigned])
                cutoff = (
                    np.searchsorted(
                        cumulative_mass,
                        cumulative_mass.max(initial=0)
                        / (classes_per_group - class_index),
                    )
                    + 1
                )
                output_class[unassigned[:cutoff]], unassigned = (
                    classes_per_group * starts_word + class_index,
                    unassigned[cutoff:],
                )

        # The most frequent subwords get their own embedding; the rest share their class's embedding.
        input_row = output_class.copy()
        frequent_ids = by_frequency[: attention.NUM_INPUTS - attention.NUM_OUTPUTS]
        input_row[frequent_ids] = attention.NUM_OUTPUTS + np.arange(len(frequent_ids))
        class_mass = np.bincount(output_class, smoothed, attention.NUM_OUTPUTS)
        weights = attention.initial_weights(
            np.maximum(class_mass / class_mass.sum(), 1e-12)
        )
        return cls(
            weights,
            input_row,
            output_class,
            np.log(smoothed / class_mass[output_class]),
        )

    @classmethod
    def fit(cls, texts: DataFrame, word_start_mask: np.ndarray) -> "SubwordModel":
        """Train on every row of a materialized DataFrame whose binary ``ids`` column holds 16-bit subword ids."""
        counts = _sum_task_vectors(
            texts,
            partial(_count_subwords, size=len(word_start_mask)),
            len(word_start_mask),
        )
        model = cls.untrained(counts, word_start_mask)
        for hash_buckets, learning_rate in _TRAINING_PHASES:
            phase_texts = texts.where(
                pmod(xxhash64("ids"), lit(16)).isin(*hash_buckets)
            )
            weighted_sum = _sum_task_vectors(
                phase_texts,
                partial(model._learn, learning_rate=learning_rate),
                len(model.weights) + 1,
            )
            if weighted_sum[-1]:
                model = replace(
                    model,
                    weights=(weighted_sum[:-1] / weighted_sum[-1]).astype(np.float32),
                )
        return model

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the base-10 log probability of each text of 16-bit ids, including its end token."""
        blocks, tokens, offsets = self._lay_out(texts)
        log_probs = (
            attention.log_probabilities(self.weights, blocks) + self.log_share[tokens]
        )
        return pa.array(row_sums(log_probs, offsets) / np.log(10))

    def _lay_out(
        self, texts: pa.Array
    ) -> tuple[attention.Blocks, np.ndarray, np.ndarray]:
        ids, offsets = unpack_binary_array(texts, np.uint16)
        tokens = np.insert(ids.astype(np.intp), offsets[1:], len(self.log_share) - 1)
        offsets = offsets + np.arange(len(offsets))
        # Every text ends with the boundary token, so rotating right by one also puts one at the start of each.
        inputs = np.roll(self.input_row[tokens], 1)
        return (
            attention.Blocks.of(inputs, self.output_class[tokens], offsets),
            tokens,
            offsets,
        )

    def _learn(
        self, batches: Iterator[pa.RecordBatch], learning_rate: float
    ) -> np.ndarray:
        """Train on one partition and return ``[*weights, 1]`` scaled by its token count, for weighted averaging."""
        optimiser = attention.Adam(self.weights, learning_rate)
        num_tokens = 0
        for batch in slice_batches(batches, "ids"):
            blocks, tokens, _ = self._lay_out(batch["ids"])
            optimiser.learn(blocks)
            num_tokens += len(tokens)
        return num_tokens * np.append(optimiser.weights, 1)


def _load_word_start_mask(ranks_path: str) -> np.ndarray:
    """Load a mask of the subwords that start a word, with a final entry for the boundary token."""
    mask = subwords.word_start_mask(subwords.read_ranks(ranks_path))
    if len(mask) > 1 << 16:
        raise ValueError(f"The ids in {ranks_path} do not fit 16 bits.")
    return np.append(mask, True)


def _count_subwords(batches: Iterator[pa.RecordBatch], size: int) -> np.ndarray:
    counts = np.zeros(size)
    for batch in slice_batches(batches, "ids"):
        counts += np.bincount(
            unpack_binary_array(batch["ids"], np.uint16)[0], minlength=size
        )
        counts[-1] += len(batch)
    return counts


def _sum_task_vectors(
    texts: DataFrame, task_fn: _TaskVectorFn, size: int
) -> np.ndarray:
    """Compute one vector per task and return their sum. A fixed number of reducers pre-aggregate before the collect."""

    def sum_vectors(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        vectors = (
            unpack_binary_array(batch["vector"], np.float64)[0]
            .reshape(-1, size)
            .sum(axis=0)
            for batch in batches
        )
        return sum(vectors, np.zeros(size))

    def emit_vector(
        vector_fn: _TaskVectorFn, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if (vector := vector_fn(batches)).any():
            yield pa.record_batch({"vector": [vector.astype(np.float64).tobytes()]})

    task_vectors = map_batches(
        texts.select("ids"), partial(emit_vector, task_fn), "vector binary"
    )
    return sum_vectors(
        map_batches(
            task_vectors.repartition(_NUM_REDUCERS),
            partial(emit_vector, sum_vectors),
            "vector binary",
        )
        .toArrow()
        .to_batches()
    )
