"""Exact corpus word counts and unigram scoring with add-one smoothing.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended to each text.
The vocabulary is unbounded, so it stays in a DataFrame. A limited number of the most frequent words are
sent to every task, which removes the hot keys from the join that looks up the remaining words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, length, lit, when

from tallyhouse.llm.arrays import to_list_array, row_sums
from tallyhouse.llm.tasks import map_batches, slice_batches, text_bytes
from tallyhouse.llm.words import WordIndex, Words
from tallyhouse.scratch import materialize_with_metrics

MAX_FREQUENT_WORDS = 250_000
_MAX_FREQUENT_WORD_LENGTH = 64
_SLICES_PER_MERGE = 16
# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = b""

PARTIAL_SCORE_SCHEMA = (
    "n_tokens bigint, n_frequent bigint, frequent_logs double, rare_words array<binary>"
)


@dataclass(frozen=True)
class FrequentWords:
    """Lookup table held by every task, mapping frequent words to ``log10(count + 1)``."""

    words: WordIndex
    logs: np.ndarray

    def partial_score(self, words: Words) -> dict[str, np.ndarray | pa.Array]:
        """Compute the ``PARTIAL_SCORE_SCHEMA`` fields for each text."""
        log_counts = np.append(self.logs, 0)[self.words.find(words)][words.codes]
        rare_indices = np.flatnonzero(log_counts == 0)
        rare_offsets = np.searchsorted(rare_indices, words.bounds)
        return {
            "n_tokens": words.counts + 1,
            "n_frequent": words.counts - np.diff(rare_offsets),
            "frequent_logs": row_sums(log_counts, words.bounds),
            "rare_words": to_list_array(
                words.vocabulary.take(words.codes[rare_indices]), rare_offsets
            ),
        }


@dataclass(frozen=True)
class WordCounts:
    """A materialized (word, count) table and its totals. All three totals include end tokens."""

    table: DataFrame
    tokens: int
    distinct: int
    texts: int

    @classmethod
    def of(cls, docs: DataFrame) -> "WordCounts":
        """Count the tokens in the ``text`` column."""
        partial_counts = map_batches(
            docs.select(text_bytes().alias("text")),
            _count_words,
            "word binary, count bigint",
        )
        table, totals = materialize_with_metrics(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            tokens=F.sum("count"),
            distinct=count("*"),
            texts=F.sum(when(col("word") == _END_TOKEN, col("count"))),
        )
        return cls(table, **{name: total or 0 for name, total in totals.items()})

    def most_frequent(self, limit: int) -> FrequentWords:
        """Collect up to ``limit`` of the most frequent words of at most 64 bytes. The choice does not affect scores."""
        candidates = self.table.where(
            length("word").between(1, _MAX_FREQUENT_WORD_LENGTH)
        )
        # The histogram is small enough to collect: there are fewer than sqrt(2 * tokens) distinct counts.
        words_per_count = candidates.groupBy("count").agg(count("*").alias("words"))
        histogram = words_per_count.orderBy(desc("count")).limit(limit).toArrow()
        top_counts = histogram["count"].to_numpy()[
            np.cumsum(histogram["words"].to_numpy()) <= limit
        ]
        top_words = candidates.where(
            col("count") >= int(top_counts.min(initial=self.tokens + 1))
        ).toArrow()
        return FrequentWords(
            WordIndex(top_words["word"].combine_chunks()),
            np.log10(top_words["count"].to_numpy() + 1),
        )

    def complete_scores(self, partial_scores: DataFrame, key: str) -> DataFrame:
        """Join in the rare word counts and return ``key``, n_tokens, n_known and base_score.

        ``partial_scores`` must be materialized, be unique on ``key`` and have the ``PARTIAL_SCORE_SCHEMA`` fields.
        """
        rare = partial_scores.select(key, explode("rare_words").alias("word")).join(
            self.table, "word"
        )
        rare_scores = rare.select(
            key,
            lit(0).alias("n_tokens"),
            lit(1).alias("known"),
            F.log10(col("count") + 1),
        )
        frequent_scores = partial_scores.select(
            key,
            "n_tokens",
            (col("n_frequent") + int(self.texts > 0)).alias("known"),
            (col("frequent_logs") + log10(self.texts + 1)).alias("logs"),
        )
        n_tokens = F.sum("n_tokens")
        return (
            frequent_scores.union(rare_scores)
            .groupBy(key)
            .agg(
                n_tokens.alias("n_tokens"),
                F.sum("known").alias("n_known"),
                (
                    F.sum("logs") - n_tokens * log10(self.tokens + self.distinct + 1)
                ).alias("base_score"),
            )
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tables in _batch_tables(
        map(_count_slice, slice_batches(batches, "text")), _SLICES_PER_MERGE
    ):
        totals = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from totals.rename_columns({"count_sum": "count"}).to_batches()


def _count_slice(docs: pa.RecordBatch) -> pa.Table:
    words = Words.of(docs["text"])
    return pa.table(
        {
            "word": pa.concat_arrays([words.vocabulary, pa.array([_END_TOKEN])]),
            "count": np.append(np.bincount(words.codes), len(docs)),
        }
    )


def _batch_tables(tables: Iterator[pa.Table], size: int) -> Iterator[list[pa.Table]]:
    while batch := list(islice(tables, size)):
        yield batch
