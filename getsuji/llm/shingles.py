"""Compute word shingle sets, as 64-bit hashes, and their MinHash signatures."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from getsuji.llm.arrays import mix64, lengths_to_offsets, run_indices
from getsuji.llm.words import split_words


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets.

    ASCII letters are lowercased. A text with fewer than `width` words yields one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    # Zero-pad between texts so that a short text still fills one shingle.
    starts, (text_idx, word_idx) = lengths_to_offsets(word_counts + width), run_indices(
        word_counts
    )
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[starts[text_idx] + word_idx] = words.hashes()
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        hashes = mix64(hashes + padded[shift : shift + len(hashes)])
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    sets = [
        _deduplicate_sorted(hashes[start : start + size])
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]
    return np.concatenate(sets), lengths_to_offsets(
        [len(shingles) for shingles in sets]
    )


def minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_perm: int
) -> np.ndarray:
    """Return the low 16 bits of each set's minimum hash under each of `num_perm` permutations. Empty sets get zeros."""
    multipliers = (
        mix64(np.arange(1, num_perm + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    values = (shingles >> 32).astype(np.uint32)
    non_empty = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((len(offsets) - 1, num_perm), np.uint32)
    permuted = np.empty_like(values)
    for i, multiplier in enumerate(multipliers):
        signatures[non_empty, i] = np.minimum.reduceat(
            np.multiply(values, multiplier, permuted), offsets[non_empty]
        )
    return signatures.astype(np.uint16)
