"""Latent semantic analysis: hashed term counts, weighted by IDF and projected onto the top singular vectors.

Each word yields two terms: the word itself and its shape. The shape encodes its length, the classes of its first and
last byte, and whether it repeats one of the previous two words, so similarity reflects both content and style.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from getsuji.llm.arrays import run_indices
from getsuji.llm.words import split_words

# Byte classes other than the default class, which covers lower-case and non-ASCII letters.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"#$%&'()*+-/<=>@[\\]^_`{|}~",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_CLASS_BY_BYTE = np.array(
    [
        sum(n for n, chars in enumerate(_BYTE_CLASSES, 1) if chr(byte) in chars)
        for byte in range(256)
    ]
)
# Length bucket indexed by word length in bytes; longer words fall into the last bucket.
_BUCKET_BY_LENGTH = np.array([0, 0, 1, 1, 2, 2, 2, 3, 3, 3, 3, 3, 3, 3, 3, 3, 4])
_NUM_LENGTH_BUCKETS = int(_BUCKET_BY_LENGTH[-1]) + 1
_NUM_WORD_TERMS = 664
NUM_TERMS = (
    _NUM_WORD_TERMS + 2 * _NUM_LENGTH_BUCKETS * _NUM_BYTE_CLASSES * _NUM_BYTE_CLASSES
)


def count_terms(texts: pa.Array) -> np.ndarray:
    """Return the document-term count matrix, computed over the full texts."""
    words = split_words(texts)
    (text_idx, word_idx), hashes = run_indices(np.diff(words.offsets)), words.hashes()
    is_repeat = (hashes == np.roll(hashes, 1)) & (word_idx > 0) | (
        hashes == np.roll(hashes, 2)
    ) & (word_idx > 1)
    first_class = _CLASS_BY_BYTE[words.data[words.starts]]
    last_class = _CLASS_BY_BYTE[words.data[words.starts + words.lengths - 1]]
    shape_ids = (
        (
            is_repeat * _NUM_LENGTH_BUCKETS
            + _BUCKET_BY_LENGTH.take(words.lengths, mode="clip")
        )
        * _NUM_BYTE_CLASSES
        + first_class
    ) * _NUM_BYTE_CLASSES + last_class
    row_offsets = text_idx * NUM_TERMS
    num_cells = len(texts) * NUM_TERMS
    counts = np.bincount(
        row_offsets + (hashes % _NUM_WORD_TERMS).view(np.int64), minlength=num_cells
    )
    counts += np.bincount(
        row_offsets + _NUM_WORD_TERMS + shape_ids, minlength=num_cells
    )
    return counts.reshape(-1, NUM_TERMS).astype(np.float32)


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LatentSpace:
    """The leading right singular vectors of a TF-IDF matrix, premultiplied by the IDF weights."""

    projection: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Embed rows of term counts as unit vectors. A text without words maps to the zero vector."""
        return _normalise_rows(np.sqrt(counts) @ self.projection)


def fit_latent_space(counts: np.ndarray, dimensions: int) -> LatentSpace:
    """Fit a latent space with at most `dimensions` components by truncated SVD of the TF-IDF matrix."""
    idf = (
        1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    ).astype(np.float32)
    tfidf = _normalise_rows(np.sqrt(counts) * idf)
    _, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    return LatentSpace(idf[:, None] * eigenvectors[:, -dimensions:])
