"""Re-Pair compression of one shard of token ids (Larsson and Moffat, "Off-line Dictionary-Based Compression").

A shard file consists of a header and five arrays of little-endian unsigned integers:

    header     "RPAIR1", bytes per symbol (16 bits), then four 64-bit counts: ids, terminals, rules, symbols
    terminals  32 bits each: the token id of symbol 0, 1, ...; rule symbols are numbered after the terminals
    lengths    32 bits per terminal and rule: its expanded length in tokens
    marks      32 bits per block of 256 sequence symbols: the token offset at which the block starts
    rules      two symbols each
    sequence   the symbols that expand to the shard's token ids
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohort_release.llm.arrays import lengths_to_offsets, run_starts

# A rule takes as much space as four symbols, so replacing rarer pairs is not worthwhile.
MIN_PAIR_COUNT = 6
# Each pass replaces all pairs whose count is at least this fraction of the highest pair count.
PASS_SHARE = 1 / 8
CHECKPOINT_INTERVAL = 256

_HEADER_FORMAT = "<6sH4Q"
_MAGIC = b"RPAIR1"
# Use two-byte symbols as long as that leaves room for this many rules.
_MIN_RULES = 8192
_SLOT_BITS = 19
_PAIRS_IN_CACHE = 2**15


@dataclass(frozen=True)
class Grammar:
    size: int
    terminals: np.ndarray
    lengths: np.ndarray
    marks: np.ndarray
    rules: np.ndarray
    sequence: np.ndarray

    @staticmethod
    def compress(ids: np.ndarray) -> Grammar:
        """Replace frequent adjacent pairs with new symbols until none remain or the symbol space is exhausted."""
        terminals = np.flatnonzero(np.bincount(ids))
        symbol_dtype = np.dtype("<u2" if len(terminals) + _MIN_RULES < 2**16 else "<u4")
        id_to_symbol = np.zeros(terminals.max(initial=0) + 1, symbol_dtype)
        id_to_symbol[terminals] = np.arange(len(terminals))
        sequence = id_to_symbol[ids]
        rules = np.empty((0, 2), symbol_dtype)
        lengths = np.ones(len(terminals), "<u4")
        active_positions = None
        while len(sequence) > MIN_PAIR_COUNT:
            # An overlapping strided view reads each adjacent pair as a single integer.
            pairs = np.ndarray(
                len(sequence) - 1,
                f"<u{2 * symbol_dtype.itemsize}",
                sequence,
                strides=sequence.strides,
            )
            pairs = (
                pairs.copy() if active_positions is None else pairs[active_positions]
            )
            selected_pairs, all_selected = _select_frequent_pairs(
                pairs, np.iinfo(symbol_dtype).max - len(lengths)
            )
            if not len(selected_pairs):
                break
            positions, ranks = _occurrences(pairs, selected_pairs)
            positions, ranks = _drop_overlaps(
                positions if active_positions is None else active_positions[positions],
                ranks,
            )
            is_used = np.bincount(ranks, minlength=len(selected_pairs)) > 0
            sequence[positions] = (len(lengths) + np.cumsum(is_used) - 1)[ranks]
            sequence = np.delete(sequence, positions + 1)
            new_rules = selected_pairs[is_used].view(symbol_dtype).reshape(-1, 2)
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate(
                [lengths, lengths[new_rules].sum(axis=1, dtype=np.uint32)]
            )
            if all_selected:
                # Pairs of old symbols can never become frequent again, so only scan pairs that contain a new symbol.
                new_positions = positions - np.arange(len(positions))
                active_positions = (
                    np.column_stack([new_positions - 1, new_positions])
                    .ravel()
                    .clip(0, len(sequence) - 2)
                )
                active_positions = active_positions[run_starts(active_positions)]
        checkpoints = lengths_to_offsets(lengths[sequence])[:-1:CHECKPOINT_INTERVAL]
        return Grammar(
            len(ids),
            terminals.astype("<u4"),
            lengths,
            checkpoints.astype("<u4"),
            rules,
            sequence,
        )

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the token ids in ``[start, stop)``, expanding only the symbols that overlap that range."""
        stop = self.size if stop is None else min(stop, self.size)
        ids = np.empty(max(stop - start, 0), "<u4")
        if not len(ids):
            return ids
        first_block, last_block = (
            np.searchsorted(self.marks, [start, stop - 1], "right") - 1
        )
        symbols = self.sequence[
            first_block * CHECKPOINT_INTERVAL : (last_block + 1) * CHECKPOINT_INTERVAL
        ]
        offsets = lengths_to_offsets(self.lengths[symbols])[:-1] + (
            int(self.marks[first_block]) - start
        )
        while len(symbols):
            if len(ids) < self.size:
                in_range = (offsets < len(ids)) & (offsets + self.lengths[symbols] > 0)
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            is_terminal = symbols < len(self.terminals)
            resolved = np.flatnonzero(is_terminal)
            pending = np.flatnonzero(~is_terminal)
            ids[offsets[resolved]] = self.terminals[symbols[resolved]]
            (left, right), offsets = (
                self.rules.take(symbols[pending] - len(self.terminals), axis=0).T,
                offsets[pending],
            )
            symbols = np.concatenate([left, right])
            offsets = np.concatenate([offsets, offsets + self.lengths[left]])
        return ids

    def to_bytes(self) -> bytes:
        counts = (self.size, len(self.terminals), len(self.rules), len(self.sequence))
        arrays = (self.terminals, self.lengths, self.marks, self.rules, self.sequence)
        return struct.pack(
            _HEADER_FORMAT, _MAGIC, self.sequence.itemsize, *counts
        ) + b"".join(map(np.ndarray.tobytes, arrays))

    @staticmethod
    def from_bytes(buffer: bytes) -> Grammar:
        """Deserialize a grammar as a zero-copy view of ``buffer``, which may be a memory-mapped file."""
        magic, symbol_bytes, size, num_terminals, num_rules, num_symbols = (
            struct.unpack_from(_HEADER_FORMAT, buffer)
        )
        if magic != _MAGIC:
            raise ValueError("not a shard of token ids")
        arrays = []
        offset = struct.calcsize(_HEADER_FORMAT)
        counts = (
            num_terminals,
            num_terminals + num_rules,
            -(-num_symbols // CHECKPOINT_INTERVAL),
            2 * num_rules,
            num_symbols,
        )
        for item_bytes, count in zip((4, 4, 4, symbol_bytes, symbol_bytes), counts):
            arrays.append(np.frombuffer(buffer, f"<u{item_bytes}", count, offset))
            offset += item_bytes * count
        return Grammar(size, *arrays[:3], arrays[3].reshape(-1, 2), arrays[4])


def _select_frequent_pairs(
    pairs: np.ndarray, max_pairs: int
) -> tuple[np.ndarray, bool]:
    """Return the pairs to replace in this pass, most frequent first, and whether all frequent pairs were selected."""
    sorted_pairs = np.sort(pairs)
    lag = MIN_PAIR_COUNT - 1
    repeated = sorted_pairs[lag:][sorted_pairs[lag:] == sorted_pairs[:-lag]]
    starts = run_starts(repeated)
    counts = np.diff(starts, append=len(repeated)) + lag
    candidates = np.flatnonzero(counts >= counts.max(initial=0) * PASS_SHARE)
    selected = candidates[np.argsort(-counts[candidates], kind="stable")[:max_pairs]]
    return repeated[starts[selected]], len(selected) == len(counts)


def _occurrences(
    pairs: np.ndarray, selected_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and ranks of the selected pairs. A hash prefilter rules out most positions cheaply."""

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        bits = 8 * values.itemsize
        return (
            values * values.dtype.type(0x9E3779B97F4A7C15 >> 64 - bits)
            >> bits - _SLOT_BITS
        )

    is_occupied = np.zeros(2**_SLOT_BITS, bool)
    is_occupied[hash_to_slots(selected_pairs)] = True
    blocks = np.array_split(pairs, len(pairs) // _PAIRS_IN_CACHE + 1)
    positions = np.flatnonzero(
        np.concatenate([is_occupied.take(hash_to_slots(block)) for block in blocks])
    )
    ranks = (
        pc.index_in(pairs.take(positions), pa.array(selected_pairs))
        .fill_null(-1)
        .to_numpy()
    )
    return positions[ranks >= 0], ranks[ranks >= 0]


def _drop_overlaps(
    positions: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Resolve overlaps in favor of the more frequent pair. In a run of one symbol, keep every other occurrence."""
    priority = 2 * ranks + (positions & 1).astype(np.int32)
    pending = np.arange(len(positions))
    accepted = np.zeros(len(positions), bool)
    pending_positions = positions
    while len(pending):
        overlaps_next = np.diff(pending_positions) == 1
        prefer_next = priority[1:] < priority[:-1]
        selected = ~(
            np.append(overlaps_next & prefer_next, False)
            | np.append(False, overlaps_next & ~prefer_next)
        )
        accepted[pending] = selected
        rejected = np.append(overlaps_next & selected[1:], False) | np.append(
            False, overlaps_next & selected[:-1]
        )
        undecided = np.flatnonzero(~(selected | rejected))
        pending = pending[undecided]
        pending_positions = pending_positions[undecided]
        priority = priority[undecided]
    return positions[accepted], ranks[accepted]
