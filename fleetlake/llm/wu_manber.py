"""The multi-pattern search of Wu and Manber (1994), with words as its alphabet."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc

from fleetlake.llm.arrays import enumerate_lists, hash_windows

_BLOCK_WORDS = 3
_LANE_WORDS = 128
_MAX_TABLE_BITS = 24
_HALF_HASH_BITS = np.uint64(32)


@dataclass(frozen=True)
class WuManber:
    """Finds all matches, including overlapping ones, of patterns that are ``length`` words long."""

    length: int
    words: pa.Array
    starts: np.ndarray
    """Start offset of each pattern in ``words``."""
    shifts: np.ndarray
    """Shift table, indexed by block hash: how far a window ending in that block can safely move."""
    bucket_keys: np.ndarray
    bucket_patterns: np.ndarray
    """Pattern indices, bucketed by suffix (last block) hash and then sorted by prefix hash."""

    @classmethod
    def of(
        cls, words: pa.Array, hashes: np.ndarray, starts: np.ndarray, length: int
    ) -> "WuManber":
        block_size = min(length, _BLOCK_WORDS)
        table_bits = min(_MAX_TABLE_BITS, (len(starts) * length).bit_length() + 4)
        shifts = np.full(
            1 << table_bits, length - block_size + 1, np.min_scalar_type(length)
        )
        # Later blocks overwrite earlier ones, so every entry ends up with its minimum shift.
        for offset in range(length - block_size + 1):
            indices = _table_indices(hashes, starts + offset, block_size, len(shifts))
            shifts[indices] = length - block_size - offset
        keys = _bucket_keys(hashes, starts, length)
        order = np.argsort(keys)
        return cls(length, words, starts, shifts, keys[order], order)

    def search(
        self, words: pa.Array, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets (ascending) and pattern indices of all matches in ``words``."""
        starts = self.stops(hashes)
        keys = _bucket_keys(hashes, starts, self.length)
        bucket_starts = self.bucket_keys.searchsorted(keys)
        candidates, positions = enumerate_lists(
            self.bucket_keys.searchsorted(keys, "right") - bucket_starts
        )
        starts = starts[candidates]
        patterns = self.bucket_patterns[bucket_starts[candidates] + positions]
        for offset in range(self.length):
            expected = self.words.take(self.starts[patterns] + offset)
            is_match = pc.equal(words.take(starts + offset), expected).to_numpy(
                zero_copy_only=False
            )
            starts = starts[is_match]
            patterns = patterns[is_match]
        return starts, patterns

    def stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the start offsets of candidate windows that the shift table cannot rule out.

        The text is split into lanes, whose windows advance together in vectorized steps.
        """
        block_size = min(self.length, _BLOCK_WORDS)
        num_windows = len(hashes) - self.length + 1
        cursors = np.arange(0, num_windows, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, num_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            suffix_starts = cursors + self.length - block_size
            shift = self.shifts[
                _table_indices(hashes, suffix_starts, block_size, len(self.shifts))
            ]
            candidates.append(cursors[shift == 0])
            cursors = cursors + np.maximum(shift, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.sort(np.concatenate(candidates))


def _table_indices(
    hashes: np.ndarray, starts: np.ndarray, block_size: int, table_size: int
) -> np.ndarray:
    return hash_windows(hashes, starts, block_size).view(np.int64) & (table_size - 1)


def _bucket_keys(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    prefix_length = max(0, length - _BLOCK_WORDS)
    suffix_hash = hash_windows(hashes, starts + prefix_length, length - prefix_length)
    return (
        suffix_hash << _HALF_HASH_BITS
        | hash_windows(hashes, starts, prefix_length) >> _HALF_HASH_BITS
    )
