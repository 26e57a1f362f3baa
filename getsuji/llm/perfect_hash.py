"""A minimal perfect hash function over 128-bit keys, using about five bits per key.

The construction is from Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017). Each
level is a bit array with a bit set wherever exactly one key hashes; colliding keys move to the next level. A key's
slot is the rank of its bit, i.e. the number of set bits before it.
"""

from dataclasses import dataclass

import numpy as np

from getsuji.llm.arrays import mix64, lengths_to_offsets

_BITS_PER_KEY = 2


def _bit_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (mix64(mix64(keys[:, 0] + level) ^ keys[:, 1]) % num_bits).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """The concatenated bit arrays, the word offset of each level, and the cumulative popcount before each word."""

    words: np.ndarray
    levels: np.ndarray
    ranks: np.ndarray

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Map each of the n original keys to a unique slot in [0, n). Unknown keys get an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, num_words in enumerate(np.diff(self.levels).tolist()):
            positions = _bit_positions(keys[pending], level, 64 * num_words)
            word_idx = self.levels[level] + (positions >> 6)
            mask = np.uint64(1) << (positions & 63).astype(np.uint64)
            is_set = self.words[word_idx] & mask != 0
            slots[pending[is_set]] = (
                self.ranks[word_idx]
                + np.bitwise_count(self.words[word_idx] & (mask - 1))
            )[is_set]
            pending = pending[~is_set]
        return slots


def build_perfect_hash(keys: np.ndarray) -> PerfectHash:
    """Build a minimal perfect hash for distinct keys, given as rows of two uint64 values."""
    levels = []
    while len(keys) or not levels:
        num_bits = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
        positions = _bit_positions(keys, len(levels), num_bits)
        is_singleton = np.bincount(positions, minlength=num_bits) == 1
        if not is_singleton.any() and len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        levels.append(np.packbits(is_singleton, bitorder="little").view("<u8"))
        keys = keys[~is_singleton[positions]]
    words = np.concatenate(levels)
    ranks = lengths_to_offsets(np.bitwise_count(words)).astype(np.uint32)
    return PerfectHash(
        words, lengths_to_offsets([len(level) for level in levels]), ranks
    )
