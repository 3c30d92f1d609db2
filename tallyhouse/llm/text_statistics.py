"""Language-agnostic text quality features based on composition and repetition."""

import string

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    unpack_binary_array,
)
from tallyhouse.llm.words import WHITE_SPACE, Words

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "non_ascii": bytes(range(128, 256)),
    "digit": string.digits.encode(),
    "white_space": WHITE_SPACE,
    "prose_mark": _PROSE_PUNCTUATION.encode(),
    "exclamation": b"!?",
    "symbol": "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION + "!?"
    ).encode(),
}
STATISTICS = (
    "bytes",
    "words",
    "word_length",
    "line_length",
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "short_word_share",
    "long_word_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_phrase_share",
    "repeated_line_share",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per UTF-8 text and one column per ``STATISTICS`` entry. Ratios of 0/0 are 0."""
    data, offsets = unpack_binary_array(texts)
    sizes = np.diff(offsets)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    words = Words.of(texts)
    lines = Words.of(texts, b"\n")
    word_lengths = np.diff(unpack_binary_array(words.vocabulary)[1])[words.codes]
    repeated_word_counts, top_word_counts = _repeats(words.codes, words.bounds)

    def safe_div(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    columns = {
        "bytes": sizes,
        "words": words.counts,
        "word_length": safe_div(row_sums(word_lengths, words.bounds), words.counts),
        "line_length": safe_div(sizes, lines.counts),
        **{
            f"{name}_share": safe_div(byte_counts[:, list(codes)].sum(1), sizes)
            for name, codes in _BYTE_CLASSES.items()
        },
        "short_word_share": safe_div(
            row_sums(word_lengths <= 3, words.bounds), words.counts
        ),
        "long_word_share": safe_div(
            row_sums(word_lengths >= 20, words.bounds), words.counts
        ),
        "top_word_share": safe_div(top_word_counts, words.counts),
        "repeated_word_share": safe_div(repeated_word_counts, words.counts),
        "repeated_phrase_share": safe_div(
            _repeats(*words.shingles(4))[0], words.counts
        ),
        "repeated_line_share": safe_div(
            _repeats(lines.codes, lines.bounds)[0], lines.counts
        ),
    }
    return np.column_stack([columns[name] for name in STATISTICS]).astype(np.float32)


def _repeats(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's duplicate count (excluding first occurrences) and the count of its most frequent value."""
    sorted_keys = np.sort(
        offsets_to_row_indices(offsets) << 40 | values.astype(np.int64) & (1 << 40) - 1
    )
    is_run_start = run_start_mask(sorted_keys)
    run_starts = np.flatnonzero(is_run_start)
    max_counts = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(
        max_counts,
        sorted_keys[run_starts] >> 40,
        np.diff(run_starts, append=len(sorted_keys)),
    )
    return row_sums(~is_run_start, offsets), max_counts
