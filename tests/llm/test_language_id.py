import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cohort_release.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    keep_identified,
)
from cohort_release.llm.lattice import Vocabulary
from cohort_release.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import make_df, collect_records, collect_tuples

# Syllables for two synthetic languages.
NORTH = "sch ung ein keit zu ber".split()
SOUTH = "ción ado ue lla os mi".split()
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, [NORTH, SOUTH][n % 2]), ["north", "south"][n % 2])
        for n in range(20)
    ]
    rows += [
        (20, None, "north"),
        (21, "unlabelled", None),
        (22, "123", "digits"),
        (None, "no key", "other"),
        rows[0],
    ]
    return fit_language_model(
        with_conflicting_columns(make_df(spark, LABELLED_SCHEMA, rows)),
        documents_per_language=6,
    )


def test_likelihood_sums_over_all_segmentations():
    pieces = {0: "▁", 1: "a", 2: "b", 3: "ab", 4: "▁a", 5: "ba"}
    probabilities = np.array([0.3, 0.2, 0.15, 0.1, 0.12, 0.08, 0.05])

    def compute_likelihood(word: str) -> float:
        if not word:
            return 1.0
        terms = [
            probabilities[n] * compute_likelihood(word[len(piece) :])
            for n, piece in pieces.items()
            if word.startswith(piece)
        ]
        return sum(terms) or probabilities[6] * compute_likelihood(word[1:])

    model = LanguageModel(
        ["only"], Vocabulary(pieces, 6), np.log(probabilities)[:, None]
    )
    scores = model.log_likelihoods(pa.array(["ABab, b7axb abab", "", "b"]))[:, 0]
    expected = (
        compute_likelihood("▁abab") ** 2
        * compute_likelihood("▁b")
        * compute_likelihood("▁axb")
    )
    assert scores == pytest.approx([math.log(expected), 0, math.log(0.3 * 0.15)])


def test_fits_only_languages_with_alphabetic_text(model):
    assert model.languages == ["north", "south"]
    assert np.exp(model.log_probabilities).sum(axis=0) == pytest.approx([1, 1])


def test_handles_edge_cases_and_scores_long_text_without_truncation(
    spark, model, any_split
):
    mostly_south = generate_text(1, 3000, NORTH) + " " + generate_text(2, 9000, SOUTH)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, mostly_south),
        (50, generate_text(3, 9, NORTH).upper()),
        (50, generate_text(3, 9, NORTH)),
    ]
    predictions = collect_records(identify_languages(make_corpus(spark, rows), model))
    assert {
        row.doc_id for row in predictions if (row.lang_pred, row.score) == ("und", 0)
    } == {0, 1, 2, 11}
    assert [row.lang_pred for row in predictions if row.doc_id in (None, 50)] == [
        "south",
        "north",
        "north",
    ]
    assert all(0 <= row.score <= 1 for row in predictions)


def test_tie_resolves_to_first_language(model):
    tied_model = LanguageModel(
        ["a", "b"], model.vocabulary, model.log_probabilities[:, [0, 0]]
    )
    assert [
        column.to_pylist() for column in tied_model.predict(pa.array(["word"]))
    ] == [["a"], [0.5]]


def test_language_filter_preserves_all_columns(spark, model):
    documents_df = make_corpus(
        spark,
        [
            (1, generate_text(1, 9, NORTH)),
            (2, "42"),
            (3, None),
            (4, generate_text(1, 9, SOUTH)),
        ],
    )
    assert collect_tuples(keep_identified(documents_df, model)) == collect_tuples(
        documents_df.filter("doc_id IN (1, 4)")
    )
    assert collect_tuples(
        keep_identified(documents_df, model, languages=["south"])
    ) == collect_tuples(documents_df.filter("doc_id = 4"))


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(make_df(spark, LABELLED_SCHEMA, []))
    assert collect_tuples(
        identify_languages(make_corpus(spark, [(1, "text")]), model)
    ) == [(1, "und", 0)]
    assert collect_tuples(identify_languages(make_corpus(spark, []), model)) == []


def test_held_out_accuracy_meets_threshold(spark, medium):
    true_labels = {row.doc_id: row.lang for row in medium.rows("documents")}
    rows = collect_records(document_languages(spark, medium.folder))
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )
