"""Wu-Manber multi-pattern search for equal-length patterns in an integer sequence."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    mix_hash,
    iter_chunk_slices,
    concat_ranges,
)

_BLOCK_SIZE = 3
# Each cursor scans one segment. Cursors advance in lockstep, so each step is a single vectorized operation.
_SEGMENT_LENGTH = 256
_MAX_COMPARISONS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class PatternTable:
    """Patterns indexed by block hash, where a block is up to three consecutive symbols.

    ``shifts`` gives how far a window ending in a block can advance without skipping a match. When the
    shift is zero, ``members[buckets[h]:buckets[h + 1]]`` lists the patterns whose last block hashes to h.
    """

    patterns: np.ndarray
    shifts: np.ndarray
    buckets: np.ndarray
    members: np.ndarray

    @classmethod
    def of(cls, patterns: np.ndarray) -> "PatternTable":
        """Build the table from a matrix with one pattern per row."""
        n_patterns, length = patterns.shape
        block_size = min(_BLOCK_SIZE, length)
        table_size = 1 << (16 * n_patterns).bit_length()
        shifts = np.full(
            table_size, length - block_size + 1, np.min_scalar_type(length)
        )
        for block_end in range(block_size - 1, length):
            hashes = _block_hashes(
                patterns.ravel(),
                np.arange(n_patterns) * length + block_end,
                block_size,
                table_size,
            )
            shifts[hashes] = length - 1 - block_end
        bucket_offsets = lengths_to_offsets(
            np.bincount(hashes, minlength=table_size)
        ).astype(np.int32)
        return cls(patterns, shifts, bucket_offsets, np.argsort(hashes, kind="stable"))

    @property
    def length(self) -> int:
        return self.patterns.shape[1]

    def occurrences(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of (start positions, pattern row indices) for all matches, including overlapping ones."""
        candidate_ends = self._stops(symbols)
        hashes = self._hashes(symbols, candidate_ends)
        bucket_starts = self.buckets[hashes]
        bucket_sizes = self.buckets[hashes + 1] - self.buckets[hashes]
        for chunk in iter_chunk_slices(bucket_sizes, _MAX_COMPARISONS_PER_CHUNK):
            starts = np.repeat(
                candidate_ends[chunk] - self.length + 1, bucket_sizes[chunk]
            )
            pattern_ids = self.members[
                concat_ranges(bucket_starts[chunk], bucket_sizes[chunk])
            ]
            for offset in range(self.length):
                is_match = (
                    symbols[starts + offset] == self.patterns[pattern_ids, offset]
                )
                starts = starts[is_match]
                pattern_ids = pattern_ids[is_match]
            yield starts, pattern_ids

    def _stops(self, symbols: np.ndarray) -> np.ndarray:
        """Return the inclusive end positions of candidate windows that the shift table cannot rule out."""
        cursors = np.arange(self.length - 1, len(symbols), _SEGMENT_LENGTH)
        limits = np.minimum(cursors + _SEGMENT_LENGTH, len(symbols))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._hashes(symbols, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)

    def _hashes(self, symbols: np.ndarray, block_ends: np.ndarray) -> np.ndarray:
        return _block_hashes(
            symbols, block_ends, min(_BLOCK_SIZE, self.length), len(self.shifts)
        )


def _block_hashes(
    symbols: np.ndarray, block_ends: np.ndarray, block_size: int, table_size: int
) -> np.ndarray:
    state = np.zeros(len(block_ends), np.uint64)
    for offset in range(block_size):
        state = mix_hash(state, symbols[block_ends - offset])
    return state.view(np.int64) & (table_size - 1)
