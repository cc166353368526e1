"""Best-fit bin packing of documents into training sequences, with one bulk step per piece length.

Best-fit decreasing wastes almost no space and splits only documents that are longer than a sequence
(Ding et al., "Fewer Truncations Improve Language Modeling", 2024). Each step assigns all pieces of one
length:

1. Find the open bins with the least free space that still fits the piece. If there are none, open new bins.
2. When pieces compete for the same bins, assign them in rank order.
3. Update the free space, and repeat for the next length with all open bins.

Pieces of equal length are interchangeable, so the driver collects only a length histogram of at most ``capacity``
entries. Tasks then rank the pieces, which are shuffled once, and look up the assignment for each rank.
The result matches single-process best-fit decreasing for any input size.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from cohort_release.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    text_batches,
)
from cohort_release.llm.frames import (
    limit_arrow_batch_size,
    unique_column_name,
    build_output_schema,
)
from cohort_release.llm.token_ids import TextTokenizer
from cohort_release.session import stored

# Maximum number of pieces per bucket when ranking pieces and looking up their assignments.
RANGE_ROWS = 32_768


def chunk_documents(
    documents: DataFrame,
    tokenizer: TextTokenizer,
    capacity: int,
    end_id: int,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of ``capacity``; only the first may be shorter.

    Returns one row per piece: the ``keep`` columns, ``piece`` (0-based), ``start``, ``length``, and ``ids`` as
    little-endian 32-bit integers. Null or empty text yields only the end id. Duplicate rows are separate documents.
    """
    schema = build_output_schema(
        documents, keep, "piece int, start long, length long, ids binary"
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            ids, offsets = tokenizer.encode(batch.columns[-1], end_id)
            counts = -(-np.diff(offsets) // capacity)
            row, piece = np.repeat(np.arange(len(counts)), counts), concat_ranges(
                np.zeros_like(counts), counts
            )
            end = np.diff(offsets)[row] - (counts[row] - 1 - piece) * capacity
            length = np.minimum(end, capacity)
            id_bytes = to_binary_array(ids, lengths_to_offsets(length)).cast(
                pa.binary()
            )
            passthrough = [column.take(row) for column in batch.columns[:-1]]
            yield pa.record_batch(
                [*passthrough, piece.astype(np.int32), end - length, length, id_bytes],
                schema.names,
            )

    texts = documents.select(
        *keep, col(text_col).alias(unique_column_name(documents, "text"))
    )
    return limit_arrow_batch_size(texts).mapInArrow(chunk_batches, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int, length_col: str = "length"
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, replacing any columns of those names.

    Each sequence is filled contiguously from offset 0. Sequence ids are arbitrary, and pieces of equal length
    are assigned in input order. Rows whose length is null, below 1 or above the capacity are left unassigned,
    with null in both columns.
    """
    pieces = pieces.drop("sequence_id", "offset")
    numbered = pieces.select(
        monotonically_increasing_id().alias("number"),
        col(length_col).cast("long").alias("size"),
        struct("*").alias("piece"),
    )
    materialized = stored(numbered, "pieces")
    size = col("size")
    fits = coalesce(size.between(1, capacity), lit(False))
    length_counts = dict(materialized.filter(fits).groupBy("size").count().collect())

    # Replicate each assignment to every rank bucket it overlaps, to limit join fan-out for common lengths.
    assignment_rows = [
        {"range": bucket, **assignment._asdict()}
        for assignment in _best_fit_decreasing(length_counts, capacity)
        for bucket in range(
            assignment.first_rank // RANGE_ROWS, assignment.last_rank // RANGE_ROWS + 1
        )
    ]
    schema = pa.schema(
        (name, pa.int64()) for name in ("range", *_BinAssignment._fields)
    )
    assignments = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist(assignment_rows, schema)
    )
    ranked = _rank_within_size(materialized.filter(fits)).withColumn(
        "range", expr(f"rank DIV {RANGE_ROWS}")
    )
    matched = ranked.join(broadcast(assignments), ["size", "range"]).filter(
        "rank BETWEEN first_rank AND last_rank"
    )
    assigned = matched.selectExpr(
        "piece",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * size AS offset",
    )
    combined = assigned.unionByName(
        materialized.filter(~fits).select("piece"), allowMissingColumns=True
    )
    return combined.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's ``ids`` in order and its piece ``lengths``, from which attention masks can be built."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    sequences = (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.length").alias("lengths")
    )


class _BinAssignment(NamedTuple):
    """An assignment of a rank range of equal-sized pieces to consecutive sequences, ``per_sequence`` to each."""

    size: int
    first_rank: int
    last_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def _best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[_BinAssignment]:
    """Run best-fit decreasing on a length histogram, tracking open bins as sequence ranges with equal free space."""
    open_bins, total_bins = [], 0
    for length, count in sorted(length_counts.items(), reverse=True):
        rank = 0
        while remaining := count - rank:
            if (best_fit := bisect_left(open_bins, (length,))) < len(open_bins):
                free_space, first_bin, num_bins = open_bins.pop(best_fit)
            else:
                free_space = capacity
                first_bin = total_bins
                num_bins = -(-remaining // (capacity // length))
                total_bins += num_bins
            # The best-fit bin remains the best fit until it has no space for another piece.
            per_bin = min(free_space // length, remaining)
            num_used = min(num_bins, remaining // per_bin)
            yield _BinAssignment(
                length,
                rank,
                rank + num_used * per_bin - 1,
                first_bin,
                per_bin,
                capacity - free_space,
            )
            rank += num_used * per_bin
            if leftover_space := free_space - per_bin * length:
                insort(open_bins, (leftover_space, first_bin, num_used))
            if num_used < num_bins:
                insort(
                    open_bins, (free_space, first_bin + num_used, num_bins - num_used)
                )


def _rank_within_size(pieces: DataFrame) -> DataFrame:
    """Add a 0-based ``rank`` within each size, without moving all pieces of one size to a single partition."""
    pieces = pieces.withColumn("block", expr(f"number DIV {RANGE_ROWS}"))
    block_offset = F.sum("count").over(
        Window.partitionBy("size").orderBy("block")
    ) - col("count")
    blocks = (
        pieces.groupBy("size", "block")
        .count()
        .select("size", "block", block_offset.alias("earlier"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("size", "block").orderBy("number")
    )
    return pieces.join(blocks.hint("merge"), ["size", "block"]).withColumn(
        "rank", col("earlier") + row_number - 1
    )
