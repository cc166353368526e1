"""Unigram and BPE path selection over a SentencePiece lattice.

Both segmenters relax edges in position order and return backpointers: the chosen incoming edge at each position.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np

from cohort_release.llm.arrays import run_starts
from cohort_release.llm.lattice import Lattice

# SentencePiece scores an unknown character this far below the rarest piece.
UNKNOWN_PENALTY = 10.0

_NEG_INF = np.float32("-inf")
_CACHE_SLOTS = 2**20 - 3


class UnigramSegmenter:
    """Viterbi segmentation for unigram models: selects the highest-scoring path. Ties go to the longer last piece.

    Sums use double precision. The ``sentencepiece`` package rounds them to single, so it may miss the best path.
    """

    def __init__(
        self, pieces: Mapping[int, str], scores: Sequence[float], unknown_id: int
    ):
        self.pieces = pieces
        self._scores = np.array(scores)
        self._scores[unknown_id] = self._scores[list(pieces)].min() - UNKNOWN_PENALTY

    def relax(self, lattice: Lattice) -> np.ndarray:
        best_scores = np.zeros(lattice.places)
        backpointers = np.zeros(lattice.places, np.int64)
        for level in lattice.levels():
            end = lattice.end[level]
            scores = (
                best_scores[lattice.source[level]] + self._scores[lattice.piece[level]]
            )
            group_starts = run_starts(end)
            best_scores[end[group_starts]] = np.maximum.reduceat(scores, group_starts)
            best_edges = np.flatnonzero(scores == best_scores[end])
            backpointers[end[group_starts]] = (
                level.start + best_edges[run_starts(end[best_edges])]
            )
        return backpointers


class BpeSegmenter:
    """Segmentation for BPE models: selects the path produced by repeatedly merging the highest-scoring pair.

    Summing scores cannot find this path. However, a path is the BPE result if and only if each adjacent pair,
    tokenized on its own, yields the same two pieces (Berglund and van der Merwe, "Formalizing BPE Tokenization",
    2023). So at each position, only one incoming edge is compatible with the piece that precedes it.
    """

    def __init__(
        self, pieces: Mapping[int, str], scores: Sequence[float], unknown_id: int
    ):
        ids = {piece: piece_id for piece_id, piece in pieces.items()}
        self._unknown = unknown_id
        self._size = len(scores)
        merges = sorted(
            (ids[piece[:split]] * self._size + ids[piece[split:]], scores[piece_id])
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        self._join_keys = np.array([*(key for key, _ in merges), self._size**2])
        self._join_scores = np.array(
            [*(score for _, score in merges), _NEG_INF], np.float32
        )

        # Merge history per piece: its first and last parts after each step, and the score of the next merge.
        shape = (self._size, max(map(len, ids)))
        self._first_part = np.full(shape, unknown_id, np.int32)
        self._last_part = np.full(shape, unknown_id, np.int32)
        self._next_score = np.full(shape, _NEG_INF)
        self.pieces = {
            piece_id: piece
            for piece, piece_id in ids.items()
            if self._record_merges(piece, ids, scores)
        }
        self._memo = None

    def _record_merges(
        self, piece: str, ids: Mapping[str, int], scores: Sequence[float]
    ) -> bool:
        """Record the piece's merge history. Return False if merging its characters never produces it."""
        if not all(character in ids for character in piece):
            raise ValueError(
                "the model has a piece with a character that is no piece itself"
            )
        parts, piece_id = list(piece), ids[piece]
        for step in range(len(piece)):
            self._first_part[piece_id, step], self._last_part[piece_id, step] = (
                ids[parts[0]],
                ids[parts[-1]],
            )
            pairs = enumerate(map("".join, pairwise(parts)))
            candidates = [
                (-scores[ids[pair]], index) for index, pair in pairs if pair in ids
            ]
            if not candidates:
                break
            cost, index = min(candidates)
            self._next_score[piece_id, step] = -cost
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return len(parts) == 1

    def relax(self, lattice: Lattice) -> np.ndarray:
        last_piece = np.full(lattice.places, self._unknown)
        backpointers = np.zeros(lattice.places, np.int64)
        for level in lattice.levels():
            pairs = (
                last_piece[lattice.source[level]] * self._size + lattice.piece[level]
            )
            valid_edges = level.start + np.flatnonzero(self._can_follow(pairs))
            ends = lattice.end[valid_edges]
            last_piece[ends], backpointers[ends] = (
                lattice.piece[valid_edges],
                valid_edges,
            )
        return backpointers

    def _can_follow(self, pairs: np.ndarray) -> np.ndarray:
        """Check which pairs are compatible, memoizing each result in a fixed-size cache as ``2 * pair + result``."""
        if self._memo is None:
            self._memo = np.full(_CACHE_SLOTS, -1)
        entries = self._memo[pairs % _CACHE_SLOTS]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            keys, inverse = np.unique(pairs[misses], return_inverse=True)
            self._memo[keys % _CACHE_SLOTS] = new_entries = (
                keys << 1 | self._stay_apart(*np.divmod(keys, self._size))
            )
            entries[misses] = new_entries[inverse]
        return entries & 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges together and return True where no merge across their boundary takes priority."""
        compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        left_step = np.zeros_like(left)
        right_step = np.zeros_like(right)
        while len(active):
            boundary_key = (
                self._last_part[left, left_step] * np.int64(self._size)
                + self._first_part[right, right_step]
            )
            index = np.searchsorted(self._join_keys, boundary_key)
            boundary_score = np.where(
                self._join_keys[index] == boundary_key,
                self._join_scores[index],
                _NEG_INF,
            )
            left_score = self._next_score[left, left_step]
            right_score = self._next_score[right, right_step]
            # Break score ties in favour of the leftmost merge.
            merged = (boundary_score > left_score) & (boundary_score >= right_score)
            compatible[active[merged]] = False
            pending = ~merged & (np.maximum(left_score, right_score) > _NEG_INF)
            left_first = left_score >= right_score
            left_step = (left_step + left_first)[pending]
            right_step = (right_step + ~left_first)[pending]
            active = active[pending]
            left = left[pending]
            right = right[pending]
        return compatible
