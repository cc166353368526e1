"""NumPy views of Arrow batches, for the work that happens inside a task.

A ragged array is held as flat ``values`` and ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task works on about this much text at a time. A longer document is never cut.
BATCH_BYTES = 8 * 1024**2

RaggedArray = tuple[np.ndarray, np.ndarray]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers ``start, ..., start + length - 1`` of all pairs, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """The places at which a run of equal values begins."""
    begins = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=begins[1:])
    return np.flatnonzero(begins)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into even runs whose sizes add up to at most ``limit`` plus the size of the last row."""
    offsets = lengths_to_offsets(sizes)
    even_share = offsets[-1] // (offsets[-1] // limit + 1) + 1
    for start, stop in pairwise(
        [*run_starts(offsets[:-1] // even_share).tolist(), len(sizes)]
    ):
        yield slice(start, stop)


def text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches whose last column is text, so that memory follows bytes rather than rows."""
    _release_unused_memory()
    for batch in batches:
        sizes = pc.binary_length(batch.columns[-1]).fill_null(0).to_numpy()
        yield from (batch[rows] for rows in chunk_slices(sizes, BATCH_BYTES))
    _release_unused_memory()


def _release_unused_memory() -> None:
    """A worker outlives its tasks, and its allocators would otherwise each keep the most that any task needed."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def to_ragged_bytes(texts: pa.Array) -> RaggedArray:
    """Text or binary values as a ragged array of bytes. A null is empty."""
    _, offsets, data = (texts := texts.cast(pa.large_binary()).fill_null(b"")).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> RaggedArray:
    """Texts without nulls as a ragged array of code points."""
    data, _ = to_ragged_bytes(texts)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def to_strings(texts: pa.Array) -> list[str]:
    """Texts as Python strings. A null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return [
        text.decode(errors="replace") if text else ""
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each row of a ragged array as one binary value, without copying."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def take_rows(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> RaggedArray:
    """The ragged array of the given rows, which may repeat."""
    data, byte_offsets = to_ragged_bytes(to_binary_array(values, offsets).take(rows))
    return data.view(values.dtype), byte_offsets // values.itemsize


class WordBatch:
    """The texts of a batch cut into words, so that work is done once for each distinct word.

    ``begins`` marks the bytes at which a word begins. The start of a text always does.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, begins: np.ndarray):
        begins = np.append(begins, True)
        begins[offsets] = True
        bounds = np.flatnonzero(begins)
        words = to_binary_array(data, bounds).dictionary_encode()
        self.distinct: pa.Array = words.dictionary
        self._occurrences = words.indices.to_numpy()
        self._text_offsets = np.searchsorted(bounds, offsets)

    def concatenate(self, values: np.ndarray, offsets: np.ndarray) -> RaggedArray:
        """From a ragged array with a row per distinct word, the one with a row per text."""
        values, offsets = take_rows(values, offsets, self._occurrences)
        return values, offsets[self._text_offsets]

    def add_up(self, values: np.ndarray) -> np.ndarray:
        """From a number per distinct word, its sum over each text."""
        sums = np.zeros(len(self._text_offsets) - 1)
        filled = np.diff(self._text_offsets) > 0
        sums[filled] = np.add.reduceat(
            values[self._occurrences], self._text_offsets[:-1][filled]
        )
        return sums
