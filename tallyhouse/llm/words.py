"""Vectorized word tokenization for a batch of texts, without creating a Python object per word."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    mix_hash,
    pack_binary_array,
    concat_ranges,
    unpack_binary_array,
)

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts. Text i is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        separators: bytes = WHITE_SPACE,
        keep_case: bool = False,
        marks: bytes = b"",
    ) -> "Words":
        """Split UTF-8 ``texts`` on the ASCII ``separators``, lowercasing A-Z unless ``keep_case`` is set.

        A byte in ``marks`` starts a new word when it follows a letter in a-z.
        """
        data, text_offsets = unpack_binary_array(texts)
        raw = data.tobytes()
        in_word = np.frombuffer(
            raw.translate(bytes(code not in separators for code in range(256))), bool
        )
        continues_word = np.zeros(len(raw) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
        continues_word[text_offsets] = False
        for mark in marks:
            positions = np.flatnonzero(data == mark)
            continues_word[
                positions[
                    (data[positions - 1] >= ord("a"))
                    & (data[positions - 1] <= ord("z"))
                ]
            ] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:])

        word_bytes = np.frombuffer(
            raw.translate(None if keep_case else _LOWER_CASE, separators), np.uint8
        )
        encoded = pack_binary_array(
            word_bytes, lengths_to_offsets(ends + 1 - starts)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each vocabulary word."""
        return _hash_words(self.vocabulary)

    def positions_in(self, known_words: pa.Array) -> np.ndarray:
        """Return each vocabulary word's index in ``known_words``, which must be distinct, or -1 if absent."""
        # Arrow rehashes the second argument on every call, so pass the vocabulary, which is smaller.
        codes = pc.index_in(known_words, self.vocabulary).fill_null(-1).to_numpy()
        matched_indices = np.flatnonzero(codes >= 0)
        positions = np.full(len(self.vocabulary), -1)
        positions[codes[matched_indices]] = matched_indices
        return positions

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all ``width``-word shingles, and each text's offsets into them.

        A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
        """
        hashes = self.hashes[self.codes]
        shingle_counts = np.maximum(self.counts - width + 1, self.counts > 0)
        short_texts = np.flatnonzero((self.counts > 0) & (self.counts < width))
        state = np.zeros(len(hashes), np.uint64)
        for step in range(min(width, len(hashes))):
            completed_starts = self.bounds[
                short_texts[self.counts[short_texts] <= step]
            ]
            completed_hashes = state[completed_starts]
            state[: len(hashes) - step] = mix_hash(
                state[: len(hashes) - step], hashes[step:]
            )
            state[completed_starts] = completed_hashes
        return state[
            concat_ranges(self.bounds[:-1], shingle_counts)
        ], lengths_to_offsets(shingle_counts)


class WordIndex:
    """A hash index for repeated lookups in a large word list without rehashing the list.

    Lookups never return the wrong word, but if two words have the same 64-bit hash, only one can be found.
    """

    def __init__(self, words: pa.Array) -> None:
        hashes = _hash_words(words)
        self._words = words
        self._positions = np.argsort(hashes).astype(np.int32)
        self._hashes = hashes[self._positions]

    def __len__(self) -> int:
        return len(self._words)

    @property
    def nbytes(self) -> int:
        return self._words.nbytes + self._hashes.nbytes + self._positions.nbytes

    def find(self, words: Words) -> np.ndarray:
        """Return the position of each word of ``words.vocabulary`` in the indexed list, or -1 if absent."""
        positions = np.full(len(words.vocabulary), -1)
        if not len(self):
            return positions
        order = np.argsort(words.hashes)
        positions[order] = self._positions.take(
            np.searchsorted(self._hashes, words.hashes[order]), mode="clip"
        )
        is_match = pc.equal(self._words.take(positions), words.vocabulary).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_match, positions, -1)

    def extend(self, words: pa.Array) -> None:
        """Append words to the indexed list."""
        new_index = WordIndex(words)
        insertion_points = np.searchsorted(self._hashes, new_index._hashes)
        self._hashes = np.insert(self._hashes, insertion_points, new_index._hashes)
        self._positions = np.insert(
            self._positions, insertion_points, new_index._positions + len(self)
        )
        self._words = pa.concat_arrays([self._words, words])

    def truncate(self, length: int) -> None:
        """Keep only the first ``length`` words."""
        mask = self._positions < length
        self._words, self._hashes, self._positions = (
            self._words[:length],
            self._hashes[mask],
            self._positions[mask],
        )


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )
