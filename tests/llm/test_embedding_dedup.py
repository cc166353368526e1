import numpy as np
import pyarrow as pa
import pytest

from cohort_release.llm.embedding_dedup import find_similar_vectors
from cohort_release.llm.quantizer import fit_quantizer, learn_rotation, unit_vectors
from cohort_release.llm.queries import similar_embeddings
from tests.llm.support import reference_component_labels, with_conflicting_columns
from tests.support.tables import assert_same_rows, collect_records, collect_tuples


def table(spark, rows):
    keys, vectors = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(keys, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return with_conflicting_columns(spark.createDataFrame(pa.table(columns)))


def rotate_vectors(unit_vecs, cosine, rng):
    orthogonal = rng.standard_normal(unit_vecs.shape)
    orthogonal = unit_vectors(
        orthogonal - unit_vecs * (unit_vecs * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vecs + np.sqrt(1 - cosine**2) * orthogonal


def reference_embedding_dedup(keys, vectors):
    unit_vecs = unit_vectors(np.array(vectors, np.float32))
    adjacency = unit_vecs @ unit_vecs.T >= 0.9
    labels = reference_component_labels(keys, adjacency)
    return [
        (key, int(n_links), label, key == label)
        for key, n_links, label in zip(keys, adjacency.sum(axis=1) - 1, labels)
    ]


def test_learned_rotation_reduces_quantization_error_and_balances_bits():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((2000, 16)) * np.geomspace(3, 0.1, 16)
    rotation = learn_rotation(points, rng)
    assert rotation @ rotation.T == pytest.approx(np.eye(16), abs=1e-9)
    assert (
        np.abs(points @ rotation).sum()
        > np.abs(points @ np.linalg.qr(rng.standard_normal((16, 16)))[0]).sum()
    )
    keys = fit_quantizer(points + 2, 2000, 0.9, 0.9).keys(unit_vectors(points + 2))
    assert (keys & 1).mean(axis=0) == pytest.approx(0.5, abs=0.1)


@pytest.mark.parametrize(
    ("length", "lean"), [(64, 0), (200, 1)], ids=["isotropic", "long_and_leaning"]
)
def test_high_recall_and_no_false_positives_near_threshold(spark, length, lean):
    rng = np.random.default_rng(1)
    unit_vecs = unit_vectors(rng.standard_normal((1000, length)) + lean)
    vectors = np.concatenate(
        [
            unit_vecs,
            rotate_vectors(unit_vecs[:600], 0.901, rng),
            rotate_vectors(unit_vecs[600:], 0.899, rng),
        ]
    )
    expected_links = {
        key: n_links
        for key, n_links, *_ in reference_embedding_dedup(range(2000), vectors)
    }
    rows = collect_records(
        find_similar_vectors(
            table(spark, list(enumerate(vectors.tolist()))), sample_rows=500
        )
    )
    assert len(rows) == 2000 and all(
        row.n_links <= expected_links[row.vec_id] for row in rows
    )
    assert sum(row.n_links for row in rows) >= 0.97 * sum(expected_links.values()) > 0


def test_clusters_near_duplicates_exact_duplicates_and_chains(spark, any_split):
    rng = np.random.default_rng(2)
    unit_vecs = unit_vectors(rng.standard_normal((100, 32)))
    chain = [unit_vecs[:1]]
    for _ in range(15):
        chain.append(rotate_vectors(chain[-1], 0.99, rng))
    vectors = np.concatenate(
        [
            unit_vecs,
            rotate_vectors(unit_vecs[[1] * 110], 0.995, rng),
            unit_vecs[[1] * 40],
            *chain[:6],
        ]
    )
    keys = rng.permutation(len(vectors)).tolist()
    result_df = find_similar_vectors(table(spark, list(zip(keys, vectors.tolist()))))
    assert_same_rows(result_df, reference_embedding_dedup(keys, vectors))


def test_invalid_and_dissimilar_vectors_have_no_links(spark):
    nan, inf = float("nan"), float("inf")
    unlinked = [
        None,
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, None],
        [1, nan],
        [1, nan],
        [inf, 1],
        [1, 0, 0],
        [-1, 0],
    ]
    linked = [
        (20, [1, 0]),
        (21, [3e38, 1e37]),
        (22, [1e-44, 0]),
        (22, [1, -0.0]),
        (None, [2, 0.1]),
    ]
    result_df = find_similar_vectors(
        table(spark, [*enumerate(unlinked), *linked, (30, [2]), (31, [5])])
    )
    expected = [(key, 0, key, True) for key in range(len(unlinked))] + [
        (key, 4, 20, key == 20) for key, _ in linked
    ]
    assert_same_rows(result_df, [*expected, (30, 1, 30, True), (31, 1, 30, False)])


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(find_similar_vectors(table(spark, []))) == []


def test_provided_embeddings_match_reference(spark, medium):
    rows = medium.rows("embeddings")
    expected = reference_embedding_dedup(
        [row.vec_id for row in rows], [row.embedding for row in rows]
    )
    assert_same_rows(similar_embeddings(spark, medium.folder), expected)
