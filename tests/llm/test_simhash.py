import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from cohort_release.llm import hamming
from cohort_release.llm.hamming import TILE_KEYS, MultiIndex, replicate_to_tiles
from cohort_release.llm.queries import near_copies
from cohort_release.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    reference_component_labels,
    generate_text,
)
from tests.support.tables import assert_same_rows, collect_tuples


def compute_simhash(text):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def cluster_by_brute_force(rows, max_distance=4):
    doc_ids = [doc_id for doc_id, _ in rows]
    fingerprints = np.array([compute_simhash(text) for _, text in rows], np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    return list(
        zip(
            doc_ids,
            fingerprints.view(np.int64).tolist(),
            reference_component_labels(doc_ids, adjacency),
        )
    )


def perturb_text(text, seed):
    words, rng = text.split(), random.Random(seed)
    words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("max_distance", [4, 7])
def test_connected_components_match_brute_force(spark, any_split, max_distance):
    edit_chain = [generate_text(1, 400)]
    for step in range(60):
        edit_chain.append(perturb_text(edit_chain[-1], step))
    near_duplicates = [perturb_text(generate_text(2, 500), seed) for seed in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *near_duplicates,
        *["the same"] * 60,
        *(generate_text(n, 30) for n in range(9, 60)),
        generate_text(3, 70_000),
    ]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    expected = cluster_by_brute_force(rows, max_distance)
    assert (
        len({component for *_, component in expected})
        < len({fingerprint for _, fingerprint, _ in expected}) - 100
    )
    assert_same_rows(
        find_near_duplicates(make_corpus(spark, rows), max_distance=max_distance),
        expected,
    )


def test_skewed_key_is_tiled_and_each_pair_is_emitted_once(spark, many_tasks):
    keys = np.random.default_rng(0).integers(0, 2**10, (600, 2))
    keys[:300, 0] = 5
    index = MultiIndex(10, [2, 1], len(keys))
    tiles = replicate_to_tiles(
        spark.createDataFrame(pa.table({"node": range(600), "keys": keys.tolist()})),
        index,
    ).toPandas()
    pairs = []
    for _, tile in tiles.groupby(list(TILE_KEYS)):
        assert len(tile) <= 5 * hamming.TILE_ROWS
        for row_indices in index.matches(pa.Table.from_pandas(tile), 4):
            pairs += map(
                sorted, tile["node"].to_numpy()[np.array(row_indices)].T.tolist()
            )
    distances = np.bitwise_count(keys[:, None] ^ keys).sum(axis=2)
    assert sorted(pairs) == np.argwhere(np.triu(distances <= 4, 1)).tolist()


def test_handles_null_and_duplicate_keys(spark):
    rows = [
        (None, "a b"),
        (7, "A  B"),
        (7, "a b"),
        (None, "alone"),
        (9, None),
        (8, " \n"),
    ]
    result_df = find_near_duplicates(make_corpus(spark, rows)).drop("fingerprint")
    assert_same_rows(
        result_df, [(None, 7), (7, 7), (7, 7), (None, None), (9, 8), (8, 8)]
    )


def test_deduplication_keeps_smallest_key_and_all_columns(spark):
    documents_df = make_corpus(
        spark,
        [
            (3, generate_text(1, 3000)),
            (2, perturb_text(generate_text(1, 3000), 0)),
            (5, generate_text(2, 50)),
        ],
    )
    assert_same_rows(
        drop_near_duplicates(documents_df),
        collect_tuples(documents_df.where("doc_id != 3")),
    )
    assert collect_tuples(drop_near_duplicates(make_corpus(spark, []))) == []


def test_deduplication_keeps_one_row_per_component_with_null_or_duplicate_keys(spark):
    long_text = generate_text(1, 3000)
    short_text = generate_text(2, 50)
    null_key_text = generate_text(3, 50)
    rows = [
        (2, long_text),
        (2, long_text),
        (3, perturb_text(long_text, 0)),
        (3, short_text),
        (None, long_text),
        (None, null_key_text),
        (None, null_key_text),
    ]
    deduplicated_df = drop_near_duplicates(make_corpus(spark, rows))
    assert_same_rows(
        deduplicated_df,
        collect_tuples(
            make_corpus(spark, [(2, long_text), (3, short_text), (None, null_key_text)])
        ),
    )


def test_matches_reference_on_medium_dataset(spark, medium):
    expected = cluster_by_brute_force(
        [(row.doc_id, row.text) for row in medium.rows("documents")]
    )
    expected_hex = [
        (doc_id, f"{fingerprint % 2**64:016x}", component)
        for doc_id, fingerprint, component in expected
    ]
    assert_same_rows(near_copies(spark, medium.folder), expected_hex)
