import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import pytest

from cohort_release.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from cohort_release.llm.queries import packed_documents
from cohort_release.llm.token_ids import TextTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    packed_ids,
    generate_text,
    token_ids,
    with_conflicting_columns,
)
from tests.support.tables import (
    assert_same_rows,
    make_df,
    collect_records,
    collect_tuples,
)


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(remaining_capacities, length)
        insort(
            remaining_capacities,
            (
                remaining_capacities.pop(bin_index)
                if bin_index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


def gapless_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous_row.length for previous_row in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


def split_into_chunks(doc_id, text, capacity):
    ids = [*token_ids(text), 0]
    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
    bounds = [(max(end - capacity, 0), end) for end in ends]
    return [
        (doc_id, n, start, end - start, packed_ids(ids[start:end]))
        for n, (start, end) in enumerate(bounds)
    ]


def test_assigns_each_chunk_to_best_fit_sequence(spark):
    rows = collect_records(
        pack_pieces(
            make_df(spark, "length bigint", [(n,) for n in (7, 6, 4, 3, 10, 5, 5)]), 10
        )
    )
    packed_lengths = [
        [row.length for row in sequence]
        for sequence in gapless_sequences(rows, 10).values()
    ]
    assert sorted(packed_lengths) == [[5, 5], [6, 4], [7, 3], [10]]


@pytest.mark.parametrize("hot_length", [1, 90])
def test_sequence_count_is_close_to_serial_best_fit_with_skewed_lengths(
    spark, any_split, hot_length
):
    rng = random.Random(3)
    lengths = [min(int(rng.lognormvariate(4.2, 1)) + 1, 256) for _ in range(2000)] + [
        hot_length
    ] * 1000
    rows = collect_records(
        pack_pieces(
            with_conflicting_columns(
                make_df(spark, "row bigint, length int", enumerate(lengths))
            ),
            256,
        )
    )
    assert sorted((row.row, row.length, row.size) for row in rows) == [
        (*pair, "extra") for pair in enumerate(lengths)
    ]
    assert len(gapless_sequences(rows, 256)) <= 1.01 * best_fit_decreasing(lengths, 256)


@pytest.mark.parametrize(
    "lengths",
    [
        [420] * 800 + [360] * 200,
        [*range(257, 513)] * 8,
        random.Random(5).choices(range(1, 2049), k=3000),
    ],
    ids=["two lengths", "close lengths", "all lengths"],
)
def test_sequence_count_matches_serial_best_fit_with_many_tasks(
    spark, many_tasks, lengths
):
    rows = collect_records(
        pack_pieces(make_df(spark, "row bigint, length int", enumerate(lengths)), 2048)
    )
    assert sorted((row.row, row.length) for row in rows) == list(enumerate(lengths))
    assert len(gapless_sequences(rows, 2048)) == best_fit_decreasing(lengths, 2048)


def test_chunks_with_invalid_lengths_are_unassigned(spark):
    packed_df = pack_pieces(
        make_df(spark, "length bigint", [(None,), (0,), (11,), (-1,)]), 10
    )
    assert_same_rows(packed_df, [(length, None, None) for length in (None, 0, 11, -1)])
    assert (
        collect_tuples(
            pack_pieces(
                chunk_documents(make_corpus(spark, []), TextTokenizer(spark), 10, 0), 10
            )
        )
        == []
    )


def test_edge_case_documents_are_chunked_packed_and_assembled(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 3000)),
        (40, " a" * 31),
        (41, " a" * 32),
        (41, " a" * 32),
    ]
    packed_df = pack_pieces(
        chunk_documents(make_corpus(spark, rows), TextTokenizer(spark), 32, 0), 32
    )
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        [chunk for row in rows for chunk in split_into_chunks(*row, 32)],
    )
    sequences = gapless_sequences(collect_records(packed_df), 32).items()
    expected = [
        (
            sequence_id,
            b"".join(row.ids for row in chunks),
            [row.length for row in chunks],
        )
        for sequence_id, chunks in sequences
    ]
    assert_same_rows(assemble_sequences(packed_df), expected)


def test_matches_reference_on_medium_dataset(spark, medium):
    rows = collect_records(packed_documents(spark, medium.folder))
    expected = [
        chunk
        for row in medium.rows("documents")
        for chunk in split_into_chunks(row.doc_id, row.text, 2048)
    ]
    actual = [
        (row.doc_id, row.piece, row.start, row.length, row.ids_crc32) for row in rows
    ]
    assert_same_rows(actual, [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected])
    assert len(gapless_sequences(rows, 2048)) <= best_fit_decreasing(
        [row.length for row in rows], 2048
    )
