"""Subword tokenization from a vocabulary file, with token ids cached per distinct word."""

import base64
import os
from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges
from tallyhouse.llm.words import WordIndex, Words

REMEMBERED_BYTES = 48 * 1024 * 1024
_WORDS_PER_CALL = 2_000

# Maps UTF-8 words to their concatenated token ids and the token count of each word.
Encoder = Callable[[Sequence[bytes]], tuple[np.ndarray, Sequence[int]]]


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class CachedWordEncoder:
    """Encodes words as token ids, caching up to ``REMEMBERED_BYTES`` of results."""

    def __init__(self, encode: Encoder) -> None:
        self._encode = encode
        self._words = WordIndex(pa.array([], pa.binary()))
        self._ids = np.zeros(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def spell(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all words in order, and each text's offsets into them."""
        self._forget_some()
        positions = self._words.find(words)
        cache_misses = np.flatnonzero(positions < 0)
        positions[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(words.vocabulary.take(cache_misses))

        starts = self._bounds[positions]
        lengths = (self._bounds[positions + 1] - starts)[words.codes]
        return (
            self._ids[concat_ranges(starts[words.codes], lengths)],
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _learn(self, words: pa.Array) -> None:
        ids, offsets = [self._ids], [self._bounds]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch_ids, lengths = self._encode(
                words[start : start + _WORDS_PER_CALL].to_numpy(zero_copy_only=False)
            )
            ids.append(batch_ids)
            offsets.append(offsets[-1][-1] + np.cumsum(lengths))
        self._words.extend(words)
        self._ids, self._bounds = np.concatenate(ids), np.concatenate(offsets)

    def _forget_some(self) -> None:
        """Evict the newer half of the cache until it fits, since frequent words tend to be cached first."""
        while (
            self._words.nbytes + self._ids.nbytes + self._bounds.nbytes
            > REMEMBERED_BYTES
        ):
            self._words.truncate(len(self._words) // 2)
            self._bounds = self._bounds[: len(self._words) + 1]
            self._ids = self._ids[: self._bounds[-1]]


@lru_cache(maxsize=1)
def load_tokenizer_encoder(path: str) -> CachedWordEncoder:
    """Load a cached word encoder from a ``tokenizers`` file.

    Raises ValueError if the tokenizer encodes whitespace, since words must be encoded independently.
    """
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)

    def encode(words: Sequence[bytes]) -> tuple[np.ndarray, list[int]]:
        texts = [word.decode(errors="replace") for word in words]
        ids_per_word = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        return np.fromiter(chain.from_iterable(ids_per_word), np.uint32), list(
            map(len, ids_per_word)
        )

    probe = b"Two words,  then\na line\t7."
    if not np.array_equal(encode([probe])[0], encode(probe.split())[0]):
        raise ValueError(
            f"The tokenizer in {path} encodes white space, so words cannot be encoded apart."
        )
    return CachedWordEncoder(encode)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``tiktoken`` rank file into a mapping from subword to token id."""
    with open(path, "rb") as rank_file:
        return {
            base64.b64decode(subword): int(rank)
            for subword, rank in map(bytes.split, rank_file)
        }


def word_start_mask(ranks: Mapping[bytes, int]) -> np.ndarray:
    """Return a boolean mask, indexed by token id, of the subwords that start a word."""
    mask = np.zeros(max(ranks.values()) + 1, bool)
    mask[[rank for subword, rank in ranks.items() if subword.startswith(b" ")]] = True
    return mask


@lru_cache(maxsize=1)
def load_tiktoken_encoder(path: str) -> CachedWordEncoder:
    """Load a cached word encoder from a ``tiktoken`` rank file. Each word is one pre-token with a leading space."""
    ranks = read_ranks(path)
    encoding = tiktoken.Encoding(
        path, pat_str=" [^ ]+", mergeable_ranks=ranks, special_tokens={}
    )
    is_word_start = word_start_mask(ranks)

    def encode(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(
            encoding.encode_ordinary(" " + b" ".join(words).decode(errors="replace")),
            np.uint32,
        )
        return ids, np.diff(np.flatnonzero(is_word_start[ids]), append=len(ids))

    return CachedWordEncoder(encode)
