"""Split a batch of texts into words on ASCII whitespace (space, tab, LF, VT, FF and CR)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from getsuji.llm.arrays import mix64, pack_binary, take_runs, unpack_binary

_VECTORISED_BYTES = 32
_PREFIX_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word spans in the byte buffer `data`. Text `i` contains the words from `offsets[i]` to `offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, vectorised across words in eight-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        hashes = self.lengths.astype(np.uint64) * 0x9E3779B97F4A7C15
        active = slice(None)
        for pos in range(0, _VECTORISED_BYTES, 8):
            chunk = (
                uint64_view[self.starts[active] + pos]
                & _PREFIX_MASKS[np.minimum(self.lengths[active] - pos, 8)]
            )
            hashes[active] = mix64(hashes[active] ^ chunk)
            active = np.flatnonzero(self.lengths > pos + 8)
        for index, start, length in zip(
            active, self.starts[active], self.lengths[active]
        ):
            hashes[index] = xxhash.xxh3_64_intdigest(self.data[start : start + length])
        return hashes

    def spell(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the selected words."""
        return pack_binary(
            *take_runs(self.data, self.starts[indices], self.lengths[indices])
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts into words. The input must not contain nulls."""
    data, offsets = unpack_binary(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    is_in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(is_in_word, prepend=False))
    starts = boundaries[::2].copy()
    return Words(
        data, starts, boundaries[1::2] - starts, np.searchsorted(starts, offsets)
    )
