"""Detect documents that share n-grams with a benchmark, to keep evaluation data out of the training set.

The benchmark is compiled into word-level Wu-Manber tables and broadcast, so the documents are not shuffled.
A large benchmark is split into blocks based on its size in bytes, with one pass over the corpus per block.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_union,
    col,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    distinct,
    concat_ranges,
)
from tallyhouse.llm.corpus import unique_column_name
from tallyhouse.llm.tasks import map_blobs, text_bytes
from tallyhouse.llm.words import ASCII_NON_ALPHANUMERIC, Words
from tallyhouse.llm.wu_manber import PatternTable
from tallyhouse.scratch import materialize

# A block's pattern tables use about 30 times as much memory as its text.
BLOCK_BYTES = 2 * 1024 * 1024


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return doc_id, n_words, hit_words, item_ids and contaminated for each row of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Every n-gram of
    ``ngram_size`` words in a benchmark item is searched for; a shorter item must match in full. hit_words holds
    the zero-based positions of matched words, and item_ids the ids of matched items as sorted strings.
    A document is contaminated if it has at least one match and the matches cover at least 5% of its words.

    A null or empty text has no words: such a document is clean and such an item never matches. Texts are
    never truncated. Item ids are deduplicated, and a null id is omitted, though its matched words still
    count. Null and duplicate doc_ids pass through; other columns are ignored.
    """
    annotated = _with_benchmark_matches(
        docs.select("doc_id", "text"), "quotes", benchmark, ngram_size, block_bytes
    )
    matches = col("quotes")
    return annotated.select(
        "doc_id",
        matches["n_words"].alias("n_words"),
        sort_array(matches["hit_words"]).alias("hit_words"),
        sort_array(array_compact(matches["item_ids"])).alias("item_ids"),
        _is_contaminated(matches).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 13
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, preserving all columns."""
    matches_col = unique_column_name(docs, "quotes")
    annotated = _with_benchmark_matches(
        docs, matches_col, benchmark, ngram_size, BLOCK_BYTES
    )
    return annotated.where(~_is_contaminated(col(matches_col))).drop(matches_col)


def _is_contaminated(matches: Column) -> Column:
    n_hits = size(matches["hit_words"]).cast("bigint")
    return (n_hits > 0) & (20 * n_hits >= matches["n_words"])


def _with_benchmark_matches(
    docs: DataFrame,
    output_col: str,
    benchmark: DataFrame,
    ngram_size: int,
    block_bytes: int,
) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    total_bytes = items.agg(
        F.sum(F.length("text") + zeroifnull(octet_length("item_id")))
    ).first()[0]
    n_blocks = max(1, ceil((total_bytes or 0) / block_bytes))
    for block in range(n_blocks):
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        )
        matches = _search_index(
            docs.sparkSession, _ItemIndex.of(block_items.toArrow(), ngram_size)
        )
        if block:
            docs = materialize(docs)
            for field in ("hit_words", "item_ids"):
                matches = matches.withField(
                    field, array_union(matches[field], col(output_col)[field])
                )
        docs = docs.withColumn(output_col, matches)
    return docs


def _search_index(spark: SparkSession, index: "_ItemIndex") -> Column:
    broadcast_index = spark.sparkContext.broadcast(index)
    schema = "n_words bigint, hit_words array<bigint>, item_ids array<string>"
    return map_blobs(
        spark, text_bytes(), lambda texts: broadcast_index.value.search(texts), schema
    )


@dataclass(frozen=True)
class _Windows:
    """The distinct n-grams of one length. N-gram i occurs in the items ``items[bounds[i]:bounds[i + 1]]``."""

    table: PatternTable
    items: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, words: Words, text_idx: np.ndarray, text_to_item: np.ndarray, length: int
    ) -> "_Windows":
        ngram_counts = words.counts[text_idx] - length + 1
        ngrams = np.lib.stride_tricks.sliding_window_view(words.codes, length)[
            concat_ranges(words.bounds[text_idx], ngram_counts)
        ]
        patterns, inverse = np.unique(ngrams, axis=0, return_inverse=True)
        pattern_idx, item_idx = _distinct_pairs(
            inverse, np.repeat(text_to_item[text_idx], ngram_counts)
        )
        return cls(
            PatternTable.of(patterns),
            item_idx,
            lengths_to_offsets(np.bincount(pattern_idx)),
        )


@dataclass(frozen=True)
class _ItemIndex:
    """Index of one benchmark block. Each n-gram length has its own table, so short items don't limit every shift."""

    vocabulary: pa.Array
    item_ids: pa.Array
    windows: tuple[_Windows, ...]

    @classmethod
    def of(cls, items: pa.Table, ngram_size: int) -> "_ItemIndex":
        words = Words.of(items["text"].combine_chunks(), ASCII_NON_ALPHANUMERIC)
        ids = pc.dictionary_encode(
            items["item_id"].combine_chunks(), null_encoding="encode"
        )
        lengths = np.minimum(words.counts, ngram_size)
        windows = (
            _Windows.of(
                words,
                np.flatnonzero(lengths == length),
                ids.indices.to_numpy(),
                int(length),
            )
            for length in distinct(lengths[lengths > 0])
        )
        return cls(words.vocabulary, ids.dictionary, tuple(windows))

    def search(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts, ASCII_NON_ALPHANUMERIC)
        token_ids = words.positions_in(self.vocabulary)[words.codes]
        is_hit = np.zeros(len(token_ids), bool)
        matched_docs = [np.zeros(0, np.int64)]
        matched_items = [np.zeros(0, np.int64)]
        for windows in self.windows:
            for starts, pattern_idx in windows.table.occurrences(token_ids):
                doc_idx = np.searchsorted(words.bounds, starts, "right") - 1
                within_doc = starts + windows.table.length <= words.bounds[doc_idx + 1]
                for offset in range(windows.table.length):
                    is_hit[starts[within_doc] + offset] = True
                doc_idx, pattern_idx = _distinct_pairs(
                    doc_idx[within_doc], pattern_idx[within_doc]
                )
                item_counts = (
                    windows.bounds[pattern_idx + 1] - windows.bounds[pattern_idx]
                )
                matched_docs.append(np.repeat(doc_idx, item_counts))
                matched_items.append(
                    windows.items[
                        concat_ranges(windows.bounds[pattern_idx], item_counts)
                    ]
                )

        doc_idx, item_idx = _distinct_pairs(
            np.concatenate(matched_docs), np.concatenate(matched_items)
        )
        hits = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hits, words.bounds)
        return to_struct_array(
            n_words=words.counts,
            hit_words=to_list_array(
                hits - np.repeat(words.bounds[:-1], np.diff(hit_offsets)), hit_offsets
            ),
            item_ids=to_list_array(
                self.item_ids.take(item_idx),
                np.searchsorted(doc_idx, np.arange(len(texts) + 1)),
            ),
        )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs from two parallel index arrays, in ascending order."""
    return np.divmod(distinct(first.astype(np.int64) << 32 | second), 1 << 32)
