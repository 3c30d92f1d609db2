"""Test word and subword tokenization against reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import subwords
from tallyhouse.llm.arrays import iter_chunk_slices
from tallyhouse.llm.words import Words
from tests.llm.support import split_words

TEXTS = st.lists(
    st.text("aAbJé̌́ 😀.'s1 \t\n\x00", max_size=30), min_size=1, max_size=6
)


def make_sliced_utf8_array(texts: list[str]) -> pa.Array:
    """Return the texts as a slice of a larger Arrow array, matching what tasks receive."""
    return pa.array([b"before", *(text.encode() for text in texts), b"after"])[1:-1]


def rows(values: np.ndarray, bounds: np.ndarray) -> list[list]:
    return [row.tolist() for row in np.split(values, bounds[1:-1])]


@settings(deadline=None)
@given(TEXTS)
def test_words_do_not_cross_document_boundaries(texts):
    words = Words.of(make_sliced_utf8_array(texts))
    decoded = [
        [words.vocabulary[code].as_py().decode() for code in row]
        for row in rows(words.codes, words.bounds)
    ]
    assert decoded == [split_words(text) for text in texts]


@settings(deadline=None)
@given(
    st.lists(st.text("ab  ", max_size=20), min_size=1, max_size=6), st.integers(1, 5)
)
def test_shingle_hashes_match_iff_words_match(texts, width):
    expected = [
        tuple(words[start : start + width])
        for words in map(split_words, texts)
        for start in range(max(bool(words), len(words) - width + 1))
    ]
    hashes = Words.of(make_sliced_utf8_array(texts)).shingles(width)[0].tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@pytest.mark.parametrize("memory", [64, 1 << 20])
def test_cached_encoding_matches_tokenizer_ids(monkeypatch, memory):
    monkeypatch.setattr(subwords, "REMEMBERED_BYTES", memory)
    path = subwords.tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    encoder = subwords.load_tokenizer_encoder(path)

    @settings(deadline=None)
    @given(TEXTS)
    def assert_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            rows(
                *encoder.spell(
                    Words.of(make_sliced_utf8_array(texts), keep_case=True, marks=b".,")
                )
            )
            == expected
        )

    assert_ids_match()


def test_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        subwords.load_tokenizer_encoder(subwords.tokenizer_file("byte_bpe_50k.json"))


def test_chunk_slices_cover_all_rows_and_isolate_oversized_row():
    assert list(iter_chunk_slices(np.array([2, 3, 9, 0, 4, 1, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
        slice(6, 7),
    ]
