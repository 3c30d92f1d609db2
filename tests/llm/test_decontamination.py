"""Tests for benchmark n-gram matching against a brute-force reference implementation."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.corpus import read_corpus
from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tallyhouse.llm.wu_manber import PatternTable
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    ascii_lower,
    make_edge_case_documents,
    collect_sorted_by_id,
    make_documents,
    generate_text,
)
from tests.support import to_multiset, make_df


def find_quotes_brute_force(texts: list[str | None], items: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index: dict[tuple, set] = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    lengths, results = set(map(len, ngram_index)), []
    for words in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[words[start : start + length]]
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            words
        )
        results.append(
            (
                len(words),
                sorted(matched_positions),
                sorted(map(str, matched_ids - {None})),
                contaminated,
            )
        )
    return results


@settings(deadline=None)
@given(st.integers(0, 1_000), st.integers(1, 8), st.integers(1, 5), st.integers(0, 900))
def test_wu_manber_finds_all_occurrences(seed, pattern_len, alphabet_size, text_len):
    rng = np.random.default_rng(seed)
    patterns = rng.integers(0, alphabet_size, (12, pattern_len))
    symbols = rng.integers(-1, alphabet_size, text_len)
    actual = [
        pair
        for starts, rows in PatternTable.of(patterns).occurrences(symbols)
        for pair in zip(starts, rows)
    ]
    text = symbols.tolist()
    pattern_list = patterns.tolist()
    expected = [
        (i, row)
        for i in range(text_len)
        for row in range(12)
        if text[i : i + pattern_len] == pattern_list[row]
    ]
    assert sorted(actual) == expected


def test_shift_table_skips_most_unrelated_text():
    table = PatternTable.of(
        np.lib.stride_tricks.sliding_window_view(np.arange(500), 13).copy()
    )
    assert table.shifts.mean() > 10


@pytest.mark.parametrize("block_bytes", [200, 1 << 20])
def test_matches_brute_force_on_edge_cases(spark, block_bytes):
    long_item = generate_text(5, 30).split()
    items = [
        (10, " ".join(long_item)),
        (9, " ".join(long_item[:14])),
        (9, "Again, AGAIN!"),
        (9, "Again, AGAIN!"),
        (None, "six seven"),
        (3, None),
        (4, "..."),
        (5, "école"),
        (6, "😀😀"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(long_item[:7]),
        " ".join(long_item[7:19]),
        "-".join(long_item[:13]).upper() + " filler" * 247,
        " ".join(long_item[17:]) + " filler" * 248,
    ]
    benchmark = make_df(spark, SCHEMAS["benchmark"], items)
    actual = collect_sorted_by_id(
        find_contamination(
            make_documents(spark, texts), benchmark, block_bytes=block_bytes
        )
    )
    assert [tuple(row)[1:] for row in actual] == find_quotes_brute_force(texts, items)
    boundary_results = [(row.item_ids, row.contaminated) for row in actual[-4:]]
    assert boundary_results == [
        ([], False),
        ([], False),
        (["10", "9"], True),
        (["10"], False),
    ]


def test_matches_brute_force_on_sample_corpus(spark, medium_dir):
    docs = read_corpus(spark, medium_dir)
    benchmark = read_corpus(spark, medium_dir, "benchmark")
    expected = find_quotes_brute_force(
        [row.text for row in collect_sorted_by_id(docs)], benchmark.collect()
    )
    assert [
        tuple(row)[1:]
        for row in collect_sorted_by_id(find_contamination(docs, benchmark))
    ] == expected
    assert any(contaminated for *_, contaminated in expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    benchmark = make_df(spark, SCHEMAS["benchmark"], [(1, "another")])
    assert to_multiset(drop_contaminated(docs, benchmark)) == to_multiset(
        docs.where("text IS DISTINCT FROM 'another text'")
    )
    assert to_multiset(drop_contaminated(docs, benchmark.limit(0))) == to_multiset(docs)
    assert len(find_contamination(docs, benchmark).collect()) == 6
    assert find_contamination(docs.limit(0), benchmark).collect() == []
