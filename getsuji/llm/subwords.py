"""Subword tokenization with a public vocabulary and a bounded cache of previously encoded words."""

import base64
import os
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from getsuji.llm.arrays import lengths_to_offsets, take_runs
from getsuji.llm.words import Words, split_words

_TEXTS_PER_CALL = 32
# Runs of letters, digits or other characters, with an optional leading space. The length cap keeps merging linear-time.
_CHUNK_PATTERN = r" ?\p{L}{1,64}| ?\p{N}{1,64}| ?[^ \p{L}\p{N}]{1,64}"
_SPACING_PROBE = "It's one\ttwo,  3\n\nfour\r\n\x0b\x0c five. "


class _WordCache:
    """A cache from a word's 64-bit hash to its token ids, stored in a flat pool. Each word has two candidate slots."""

    def __init__(self, num_slots: int):
        self.entries = np.zeros(
            num_slots, [("hash", np.uint64), ("start", np.int32), ("length", np.int32)]
        )
        self.pool = np.empty(3 * num_slots, np.uint32)
        self.used = 0

    def make_room(self) -> None:
        """Clear the cache if the pool is nearly full."""
        if self.used > 2 * len(self.entries):
            self.entries["hash"], self.used = 0, 0

    def recall(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the entry for each hash. On a cache miss, the returned entry has a different hash."""
        entries = self.entries.take((hashes % len(self.entries)).view(np.int64))
        misses = np.flatnonzero(entries["hash"] != hashes)
        entries[misses] = self.entries[(hashes[misses] >> 32) % len(self.entries)]
        return entries

    def remember(
        self, hashes: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Cache the token ids of distinct words and return their entries."""
        end = self.used + len(ids)
        if end > len(self.pool):
            self.pool = np.resize(self.pool, end)
        entries = np.empty(len(hashes), self.entries.dtype)
        entries["hash"], entries["start"], entries["length"] = (
            hashes,
            self.used + offsets[:-1],
            np.diff(offsets),
        )
        self.pool[self.used : end], self.used = ids, end
        primary_slots = hashes % len(self.entries)
        secondary_slots = (hashes >> 32) % len(self.entries)
        self.entries[
            np.where(
                self.entries["hash"][primary_slots] == 0, primary_slots, secondary_slots
            )
        ] = entries
        return entries


class Encoder(ABC):
    """Base class for text encoders. If spacing is irrelevant, only words not in the worker's cache are tokenized."""

    vocabulary_size: int
    remembered_words: int
    drops_spacing: bool

    @cached_property
    def _memory(self) -> _WordCache:
        return _WordCache(self.remembered_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into a flat array of token ids with per-text offsets."""
        return (
            self._encode_words(split_words(texts))
            if self.drops_spacing
            else self._tokenize(texts)
        )

    @abstractmethod
    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize single words or whole texts without the cache, returning the same format as `encode`."""

    def _encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        self._memory.make_room()
        hashes = words.hashes()
        entries = self._memory.recall(hashes)
        misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        entries[misses] = self._memory.remember(
            new_hashes, *self._tokenize(words.spell(misses[first_idx]))
        )[inverse]
        ids, offsets = take_runs(self._memory.pool, entries["start"], entries["length"])
        return ids, offsets[words.offsets]


class SubwordEncoder(Encoder):
    """Encodes with a `tokenizers` file, exactly matching its output on the full text without added special tokens."""

    def __init__(self, tokenizer_path: str | Path, remembered_words: int = 1 << 22):
        self.definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self.remembered_words = remembered_words
        tokenizer = Tokenizer.from_str(self.definition)
        probes = [_SPACING_PROBE, *_SPACING_PROBE.split()]
        text_encoding, *word_encodings = (
            tokenizer.encode(probe, add_special_tokens=False) for probe in probes
        )
        self.drops_spacing = text_encoding.ids == [
            token for encoding in word_encodings for token in encoding.ids
        ]
        self.vocabulary_size = tokenizer.get_vocab_size()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, so the library's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts, ids = [
            text.decode(errors="replace")
            for text in texts.cast(pa.binary()).to_pylist()
        ], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            encoded = self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encoded]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            list(map(len, ids))
        )


class SpacedWordEncoder(Encoder):
    """Encodes each word with one leading space using a `tiktoken` rank file, which is several times faster."""

    drops_spacing = True

    def __init__(self, ranks_path: str | Path, remembered_words: int = 1 << 21):
        lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.vocabulary_size = max(self.ranks.values()) + 1
        self.remembered_words = remembered_words
        self.starts_word = np.zeros(self.vocabulary_size, bool)
        self.starts_word[
            [rank for token, rank in self.ranks.items() if token.startswith(b" ")]
        ] = True

    @cached_property
    def _tokenizer(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "words",
            pat_str=_CHUNK_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = self._tokenizer.encode_to_numpy(
            b" ".join([b"", *texts.to_pylist()]).decode(errors="replace")
        )
        return ids, np.append(np.flatnonzero(self.starts_word[ids]), len(ids))
