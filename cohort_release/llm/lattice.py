"""Build segmentation lattices for batches of words, using a suffix array to match vocabulary pieces."""

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohort_release.llm.arrays import (
    chunk_slices,
    to_code_points,
    concat_ranges,
    run_starts,
)

# Chunk size in bytes for indexing words. Limits each lattice to tens of megabytes.
INDEX_BYTES = 256 * 1024

_PIECE_BITS = 22
_LENGTH_BITS = 9


class Vocabulary:
    """Piece ids and a matrix of their code points. Out-of-vocabulary characters map to the ``unknown`` id."""

    def __init__(self, pieces: Mapping[int, str], unknown_id: int):
        self.unknown = unknown_id
        self.ids = np.array(list(pieces), np.int64)
        self.lengths = np.array([len(piece) for piece in pieces.values()])
        self.points = (
            np.array(list(pieces.values()), f"<U{self.lengths.max()}")
            .view("<u4")
            .reshape(len(pieces), -1)
        )


def find_pieces(
    text: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and id of every piece occurrence in an array of code points.

    Suffixes are sorted up to the length of the longest piece, several characters per pass. After each pass,
    two binary searches on those characters narrow each piece's range in the suffix array.
    """
    codes = np.zeros(max(text.max(), vocabulary.points.max()) + 1, np.int64)
    codes[text] = 1
    alphabet = np.flatnonzero(codes)
    codes[alphabet] = np.arange(1, len(alphabet) + 1)
    encoded = np.where(
        np.arange(vocabulary.points.shape[1]) < vocabulary.lengths[:, None],
        codes[vocabulary.points],
        0,
    )
    in_alphabet = np.count_nonzero(encoded, axis=1) == vocabulary.lengths
    encoded = encoded[in_alphabet]
    lengths = vocabulary.lengths[in_alphabet]
    ids = vocabulary.ids[in_alphabet]

    # Each sort key packs the suffix's current rank, followed by as many characters as fit into 63 bits.
    bits = len(alphabet).bit_length()
    max_length = int(lengths.max(initial=0))
    stride = (63 - len(text).bit_length()) // bits
    padded = np.pad(codes[text], (0, max_length + stride))
    windows = np.zeros(len(text) + max_length, np.int64)
    for offset in range(stride):
        windows = windows << bits | padded[offset : offset + len(windows)]
    encoded = np.pad(encoded, ((0, 0), (0, stride)))
    place_values = 1 << bits * np.arange(stride - 1, -1, -1)

    suffixes = np.arange(len(text))
    ranks = np.zeros(len(text), np.int64)
    low = np.zeros(len(ids), np.int64)
    high = np.full(len(ids), len(text))
    for depth in range(0, max_length, stride):
        active = np.flatnonzero((lengths > depth) & (low < high))
        if not len(active):
            break
        keys = ranks << bits * stride | windows[suffixes + depth]
        order = np.argsort(keys)
        suffixes, keys = suffixes[order], keys[order]
        group_starts = run_starts(keys)
        ranks = np.repeat(group_starts, np.diff(group_starts, append=len(keys)))

        min_key = (
            low[active] << bits * stride
            | encoded[active, depth : depth + stride] @ place_values
        )
        wildcard_mask = (
            1 << bits * np.maximum(depth + stride - lengths[active], 0)
        ) - 1
        low[active] = np.searchsorted(keys, min_key, "left")
        high[active] = np.searchsorted(keys, min_key | wildcard_mask, "right")
    counts = high - low
    return (
        suffixes[concat_ranges(low, counts)],
        np.repeat(lengths, counts),
        np.repeat(ids, counts),
    )


class Lattice:
    """A DAG over character boundaries of concatenated words, with a ``start -> end`` edge per ``piece`` occurrence.

    ``cuts`` are the positions that no edge spans. Every path passes through them, so the segments between them
    are independent. Edges are sorted by end offset within their segment, then by end and start. Each of the
    ``levels`` therefore advances all segments by one character and depends only on earlier levels. ``source``
    is the edge's start, or the sentinel 0 (where no edge ends) if the edge starts at a cut.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        self.text, self.word_offsets = to_code_points(words)
        self.places = len(self.text) + 1
        start, length, piece = self._edges(vocabulary)

        deltas = np.bincount(start + 1, minlength=self.places) - np.bincount(
            start + length, minlength=self.places
        )
        is_cut = np.cumsum(deltas) == 0
        self.cuts = np.flatnonzero(is_cut)
        depth = np.append(
            0, concat_ranges(np.ones(len(self.cuts) - 1, np.int64), np.diff(self.cuts))
        )
        by_depth = np.argsort(
            depth.astype(np.min_scalar_type(depth.max())), kind="stable"
        )
        depth_rank = np.empty_like(by_depth)
        depth_rank[by_depth] = np.arange(self.places)

        max_length = (1 << _LENGTH_BITS) - 1
        packed = np.sort(
            (depth_rank[start + length] << _LENGTH_BITS | max_length - length)
            << _PIECE_BITS
            | piece
        )
        self.piece = packed & (1 << _PIECE_BITS) - 1
        self.end = by_depth[packed >> _PIECE_BITS + _LENGTH_BITS]
        self.start = self.end - max_length + (packed >> _PIECE_BITS & max_length)
        self.source = np.where(is_cut[self.start], 0, self.start)
        self._level_bounds = np.append(run_starts(depth[self.end]), len(packed))

    def _edges(
        self, vocabulary: Vocabulary
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        start, length, piece = find_pieces(self.text, vocabulary)
        word_end = np.repeat(self.word_offsets[1:], np.diff(self.word_offsets))
        within_word = start + length <= word_end[start]
        unknown_positions = np.flatnonzero(
            np.bincount(start[length == 1], minlength=len(self.text)) == 0
        )
        return (
            np.concatenate([start[within_word], unknown_positions]),
            np.concatenate([length[within_word], np.ones_like(unknown_positions)]),
            np.concatenate(
                [
                    piece[within_word],
                    np.full_like(unknown_positions, vocabulary.unknown),
                ]
            ),
        )

    def levels(self) -> Iterator[slice]:
        return (slice(start, stop) for start, stop in pairwise(self._level_bounds))

    def levels_backwards(self) -> Iterator[slice]:
        return (
            slice(start, stop) for stop, start in pairwise(self._level_bounds[::-1])
        )

    def path(self, backpointers: np.ndarray) -> np.ndarray:
        """Backtrack along each position's chosen incoming edge and return the path's edges in text order."""
        visited = np.zeros(self.places, bool)
        positions = self.cuts[1:]
        while len(positions):
            visited[positions] = True
            positions = self.source[backpointers[positions]]
            positions = positions[positions > 0]
        return backpointers[visited]


def build_lattices(
    words: pa.Array, vocabulary: Vocabulary
) -> Iterator[tuple[slice, Lattice]]:
    """Split the words into chunks and yield each chunk's slice and lattice. Words must be non-empty."""
    for chunk in chunk_slices(pc.binary_length(words).to_numpy(), INDEX_BYTES):
        yield chunk, Lattice(words[chunk], vocabulary)
