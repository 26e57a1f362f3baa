"""Fallback Viterbi segmentation for the rare words that are too long to group all their lattice edges in one row."""

from array import array
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from getsuji.llm.piece_table import PieceModel


@dataclass
class RunSegmenter:
    """Viterbi segmenter that stores one backpointer per character, so time and memory are linear in word length."""

    model: PieceModel

    @cached_property
    def _pieces(self) -> dict[str, tuple]:
        return {
            row.piece: row
            for row in self.model.pieces.to_pandas().itertuples(index=False)
        }

    def _last_pieces(self, word: str) -> list[tuple | None]:
        """Return the last piece on the best path to each position, or None if the path ends in an unknown character."""
        scores = array("d", [0])
        backpointers = [None]
        merges = defaultdict(list)
        for end in range(1, len(word) + 1):
            paths = []
            for start in range(max(end - self.model.longest, 0), end):
                if piece := self._pieces.get(word[start:end]):
                    if not any(
                        merge.head_low <= piece.head <= merge.head_high
                        for merge in merges[start]
                    ):
                        paths.append((scores[start] + piece.score, piece))
                    left_piece = backpointers[start + piece.joint]
                    if (
                        piece.joint
                        and left_piece
                        and piece.tail_low <= left_piece.tail <= piece.tail_high
                    ):
                        merges[start + piece.joint].append(piece)
                elif end - start == 1:
                    paths.append((scores[start] + self.model.unknown_score, None))
            best_score, best_piece = max(paths, key=lambda path: path[0])
            scores.append(best_score)
            backpointers.append(best_piece)
            merges.pop(end - self.model.longest, None)
        return backpointers

    def segment(self, word: str) -> np.ndarray:
        """Return the token ids for `word`, matching the lattice segmentation."""
        backpointers, reversed_ids, end = self._last_pieces(word), [], len(word)
        while end:
            if piece := backpointers[end]:
                reversed_ids.append(piece.id)
                end -= len(piece.piece)
            else:
                end -= 1
                reversed_ids += (
                    self.model.first_byte_id + byte
                    for byte in reversed(word[end].encode())
                )
        return np.array(reversed_ids[::-1], np.int32)
