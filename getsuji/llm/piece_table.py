"""Load a SentencePiece model as a table of pieces that can be joined to a lattice.

A unigram model needs only each piece's score. A BPE model does not pick the best-scoring path: its encoding is the
unique path on which no adjacent pair of pieces is ruled out by an earlier merge across their boundary
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). The table encodes that constraint as ranges.

Every merged piece has a left and a right part. Pieces get a `tail` index such that all pieces ending in the same
part are numbered consecutively, starting with those that merge it latest; `head` does the same for the leading
part. A merge then forbids exactly the adjacent pairs whose tail and head indices fall in two ranges.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

SPACE_MARKER = "▁"
EDGE_COLUMNS = (
    "head",
    "tail",
    "joint",
    "tail_low",
    "tail_high",
    "head_low",
    "head_high",
)
_UNKNOWN_PENALTY = 10.0
_PieceType = ModelProto.SentencePiece


@dataclass(frozen=True)
class PieceModel:
    """Model data needed for encoding and decoding. Its size is bounded by the vocabulary.

    `pieces` has `piece` (with plain spaces), `id`, `score` and the edge columns. `surfaces` maps each id to its
    decoded bytes. `is_joinable` indicates whether a pair of bytes can be adjacent within a piece.
    """

    pieces: pa.Table
    surfaces: list[bytes]
    is_joinable: np.ndarray
    longest: int
    unknown_score: float
    first_byte_id: int
    adds_space: bool


def _last_merge(piece: str, scores: Mapping[str, float]) -> tuple[str, ...] | None:
    """Return the two parts of a piece's final BPE merge, () for a single character, or None if it is unreachable."""
    symbols, prev_score = list(piece), float("inf")
    while len(symbols) > 1:
        pair_scores = [
            scores.get(left + right, -float("inf"))
            for left, right in zip(symbols, symbols[1:])
        ]
        if (best_score := max(pair_scores)) == -float("inf"):
            return None
        if best_score > prev_score:
            raise ValueError(
                f"the merges that make {piece!r} are not in the order of their scores"
            )
        if len(symbols) == 2:
            return tuple(symbols)
        idx = pair_scores.index(best_score)
        prev_score = best_score
        symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
    return ()


class _PreorderNumbering:
    """Preorder numbering of the tree in which a piece's parent is its left (`side` 0) or right (`side` 1) part."""

    def __init__(
        self,
        merges: Mapping[str, tuple[str, ...]],
        scores: Mapping[str, float],
        side: int,
    ):
        self.scores = scores
        self.made_from = defaultdict(list)
        self.first = {}
        self.last = {}
        for piece in sorted(merges, key=scores.get):
            self.made_from[merges[piece][side] if merges[piece] else ""].append(piece)
        self._visit("")

    def _visit(self, piece: str) -> None:
        self.first[piece] = len(self.first)
        for child in self.made_from[piece]:
            self._visit(child)
        self.last[piece] = len(self.first) - 1

    def exposing(self, part: str, score: float, bisect: Callable) -> tuple[int, int]:
        """Return the index range of pieces whose boundary `part` is still unmerged when a merge of `score` applies."""
        num_later = bisect(self.made_from[part], score, key=self.scores.get)
        return self.first[part], (
            self.last[self.made_from[part][num_later - 1]]
            if num_later
            else self.first[part]
        )


def _edge_rows(
    merges: Mapping[str, tuple[str, ...]], scores: Mapping[str, float]
) -> Iterator[tuple[int, ...]]:
    """Yield each piece's `EDGE_COLUMNS` values. `joint` is the length of its left part, or 0 if it is not a merge."""
    heads = _PreorderNumbering(merges, scores, 0)
    tails = _PreorderNumbering(merges, scores, 1)
    for piece, parts in merges.items():
        constraint = (0,) * 5
        if parts:
            # Merges with equal scores are applied left to right.
            (left, right), score = parts, scores[piece]
            constraint = (
                len(left),
                *tails.exposing(left, score, bisect_left),
                *heads.exposing(right, score, bisect_right),
            )
        yield heads.first[piece], tails.first[piece], *constraint


def load_piece_model(path: str | Path) -> PieceModel:
    """Load a lossless unigram or BPE model, i.e. one with byte fallback and no text normalisation."""
    model = ModelProto.FromString(Path(path).read_bytes())
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    piece_types = [piece.type for piece in model.pieces]
    if (
        trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or trainer.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "only unigram and BPE models that put the space before a word are supported"
        )
    if (
        normaliser.precompiled_charsmap
        or normaliser.remove_extra_whitespaces
        or not trainer.byte_fallback
    ):
        raise ValueError(
            "only models without normalisation and with byte fallback are supported"
        )
    if _PieceType.USER_DEFINED in piece_types:
        raise ValueError("user-defined pieces are not supported")

    texts = [piece.piece.replace(SPACE_MARKER, " ") for piece in model.pieces]
    ids = {
        text: piece_id
        for piece_id, text in enumerate(texts)
        if piece_types[piece_id] == _PieceType.NORMAL
    }
    scores = {text: model.pieces[piece_id].score for text, piece_id in ids.items()}
    merges = {
        text: _last_merge(text, scores) if trainer.model_type == TrainerSpec.BPE else ()
        for text in ids
    }
    merges = {text: parts for text, parts in merges.items() if parts is not None}
    columns = {
        "piece": list(merges),
        "id": np.int32([ids[x] for x in merges]),
        "score": [scores[x] for x in merges],
    }
    columns |= dict(zip(EDGE_COLUMNS, np.int32(list(_edge_rows(merges, scores))).T))

    is_joinable = np.zeros((256, 256), bool)
    # Never split before a UTF-8 continuation byte.
    is_joinable[:, 0x80:0xC0] = True
    for piece_bytes in (list(text.encode()) for text in merges):
        is_joinable[piece_bytes[:-1], piece_bytes[1:]] = True
    special = {_PieceType.CONTROL: "", _PieceType.UNKNOWN: trainer.unk_surface}
    return PieceModel(
        pieces=pa.table(columns),
        surfaces=[
            (
                bytes.fromhex(text[3:5])
                if piece_type == _PieceType.BYTE
                else special.get(piece_type, text).encode()
            )
            for text, piece_type in zip(texts, piece_types)
        ],
        is_joinable=is_joinable,
        longest=max(map(len, merges)),
        unknown_score=min(scores.values()) - _UNKNOWN_PENALTY,
        first_byte_id=piece_types.index(_PieceType.BYTE),
        adds_space=normaliser.add_dummy_prefix,
    )
