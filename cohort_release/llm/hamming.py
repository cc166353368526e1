"""Multi-index hashing (Norouzi, Punjani and Fleet, 2012) as a self-join on Spark.

A binary code is split into segments, each used as the key of a separate table. Two codes are candidates if
their keys are within a small Hamming radius in any table. Shuffling every probe of every Hamming ball would
cost hundreds of rows per code. Instead, the ball is partitioned into a few *routes*, each of which holds
some bits of the key fixed. Codes are shuffled once per route on those bits, and each task probes that
route's part of the ball against its local partition of the table.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from cohort_release.llm.arrays import chunk_slices, concat_ranges, run_starts
from cohort_release.operators.joins import join_lookup
from cohort_release.session import stored

# Target number of codes per tile. A tile never holds much more than four times this many.
TILE_ROWS = 16_384
# Batch size for verifying candidate pairs.
PAIRS_AT_ONCE = 131_072

# Grouping columns that identify a tile, the unit of work of the search.
TILE_KEYS = ("route", "cell", "low_slice", "high_slice")


@dataclass(frozen=True)
class ProbeRoute:
    """The XOR ``masks`` to probe in one table, among keys that share the same ``fixed`` bits."""

    table: int
    fixed: int
    masks: np.ndarray


class MultiIndex:
    """A multi-index with ``width``-bit keys and one table per search radius in ``radii``, sized for ``rows`` codes."""

    def __init__(self, width: int, radii: Sequence[int], rows: int):
        self._radii = np.array(radii)
        self.cells = max(math.ceil(rows / TILE_ROWS), 1)
        self.routes = [
            ProbeRoute(table, fixed_mask, masks)
            for table, radius in enumerate(radii)
            for fixed_mask, masks in _partition_hamming_ball(width, radius, self.cells)
        ]

    def matches(
        self, tile: pa.Table, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of the tile's candidate pairs whose full codes are within ``max_distance``.

        Each pair is emitted exactly once across all tiles, by the first table that finds it.
        """
        route = self.routes[tile["route"][0].as_py()]
        keys = (
            tile["keys"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(tile), -1)
            .T.copy()
        )
        slice_ids = (
            tile["slice"].to_numpy()
            if tile["low_slice"][0] != tile["high_slice"][0]
            else None
        )
        for left, right in _probe(keys[route.table], route.masks):
            is_match = (
                np.ones(len(left), bool)
                if slice_ids is None
                else slice_ids[left] != slice_ids[right]
            )
            total_distance = np.zeros(len(left), np.int16)
            for table, table_keys in enumerate(keys):
                total_distance += (
                    distance := np.bitwise_count(table_keys[left] ^ table_keys[right])
                )
                if table < route.table:
                    is_match &= distance > self._radii[table]
            is_match &= total_distance <= max_distance
            if is_match.any():
                yield left[is_match], right[is_match]


def replicate_to_tiles(codes: DataFrame, index: MultiIndex) -> DataFrame:
    """Replicate materialized rows, each with a unique ``node`` and a ``keys`` array, to the tiles that search them.

    Skewed cells are split into slices, and each pair of slices forms a tile. Every candidate is still found,
    no matter how many codes share a key, and no tile holds more than two slices.
    """
    routes = array(
        *(
            struct(lit(route.table), lit(route.fixed).cast("long"))
            for route in index.routes
        )
    )
    routed = codes.select("*", posexplode(routes).alias("route", "way"))
    fixed_bits = get("keys", col("way.col1")).bitwiseAND(col("way.col2"))
    routed = routed.withColumn(
        "cell", pmod(xxhash64(fixed_bits), lit(index.cells))
    ).drop("way")

    num_slices = ceil(F.count("*") / (2 * TILE_ROWS)).cast("int").alias("slices")
    skewed_cells = stored(
        routed.groupBy("route", "cell").agg(num_slices).filter("slices > 1"),
        "crowded-cells",
    )
    sliced = join_lookup(routed, skewed_cells, ["route", "cell"], "left").fillna(
        {"slices": 1}
    )
    sliced = sliced.withColumn("slice", pmod(F.hash("node"), col("slices")))
    replicated = sliced.withColumn(
        "partner", explode(sequence(lit(0), col("slices") - 1))
    )
    bounds = {
        "low_slice": least("slice", "partner"),
        "high_slice": greatest("slice", "partner"),
    }
    return replicated.withColumns(bounds).drop("slices", "partner")


def _partition_hamming_ball(
    width: int, radius: int, num_cells: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set of fixed bits with the not yet assigned masks of the ball that leave those bits unchanged.

    A mask leaves at least ``num_fixed`` of ``radius + num_fixed`` bit blocks unchanged. More fixed blocks mean more
    routes, so only as many are fixed as are needed to distinguish the cells.
    """
    flips = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    )
    ball = np.array([sum(1 << bit for bit in bits) for bits in flips])
    num_fixed = next(
        (
            count
            for count in (1, 2, 3)
            if 2 ** (width * count // (radius + count)) >= num_cells
        ),
        4,
    )
    blocks = [
        sum(1 << bit for bit in range(start, width, radius + num_fixed))
        for start in range(radius + num_fixed)
    ]
    for fixed_mask in map(sum, combinations(blocks, num_fixed)):
        if (in_route := ball & fixed_mask == 0).any():
            yield fixed_mask, ball[in_route]
            ball = ball[~in_route]


def _probe(
    keys: np.ndarray, masks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every unordered pair of rows whose keys differ by one of the masks, in bounded batches."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    unique_keys = keys[order[starts]]
    counts = np.diff(starts, append=len(keys))
    for mask in masks:
        query_indices = np.flatnonzero(unique_keys ^ mask <= unique_keys)
        match_indices = np.searchsorted(
            unique_keys, probes := unique_keys[query_indices] ^ mask
        )
        is_hit = unique_keys[match_indices] == probes
        query_indices = query_indices[is_hit]
        match_indices = match_indices[is_hit]
        rows = concat_ranges(starts[query_indices], counts[query_indices])
        hit_starts = np.repeat(starts[match_indices], counts[query_indices])
        num_hits = (
            np.repeat(counts[match_indices], counts[query_indices])
            if mask
            else rows - hit_starts
        )
        for chunk in chunk_slices(num_hits, PAIRS_AT_ONCE):
            yield order[np.repeat(rows[chunk], num_hits[chunk])], order[
                concat_ranges(hit_starts[chunk], num_hits[chunk])
            ]
