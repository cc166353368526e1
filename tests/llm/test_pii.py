"""All PII in these tests is synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, transform

from cohort_release.llm.boosting import BoostedTrees, fit_sigmoid, sigmoid
from cohort_release.llm.pii import find_pii, fit_detector, redact_pii
from cohort_release.llm.pii_examples import generate_synthetic_examples
from cohort_release.llm.queries import personal_data
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, capture_plan
from tests.support.tables import assert_same_rows, collect_records, collect_tuples


def digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + n % 2), 10))
            for n, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def find_base_pii_spans(text):
    candidates = [
        (kind, match)
        for kind, (pattern, _) in BASE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        (
            (kind, *match.span())
            for kind, match in candidates
            if BASE_PII_RULES[kind][1](match[0])
        ),
        key=lambda span: span[1],
    )


def places(spans):
    return [(span["kind"], span["start"], span["end"]) for span in spans]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def test_base_spans_match_reference_regexes(spark, detector):
    fragments = [
        *"a_@.-+ ()😀\n",
        "0",
        "00",
        "12",
        "255",
        "256",
        "4111",
        "1111",
        "x@y.z",
        "1.2.",
        "+49 30 ",
        "0000 ",
    ]
    rng = random.Random(5)
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(3000)
    ]
    rows = [*enumerate([*EDGE_CASE_TEXTS, *random_texts]), (None, "a@b.c_d@e.f")]
    rows += [(1, "000000000000001.2.3.4"), (1, "1.2.3.4.5.6.7.8")]
    actual = collect_records(find_pii(make_corpus(spark, rows), detector))
    expected = [(doc_id, find_base_pii_spans(text)) for doc_id, text in rows]
    assert {kind for _, spans in expected for kind, *_ in spans} == set(BASE_PII_RULES)
    assert_same_rows(
        [
            (row.doc_id, places(span for span in row.spans if span["base"]))
            for row in actual
        ],
        expected,
    )


def test_detects_and_redacts_pii_based_on_context(spark, detector):
    cases = {
        "😀 Ring her: phone 020 7946 0958 today": "😀 Ring her: phone [PHONE] today",
        "Your order 020 7946 0958 has left": None,
        "Ask Kim on (415) 555-0132.": "Ask Kim on [PHONE].",
        "The patient was born on 14.03.1981 in town": "The patient was born on [BIRTH_DATE] in town",
        "The report appeared on 14.03.1981 in town": None,
        "my card: 4111 1111 1111 1112, thanks": "my card: [CARD], thanks",
        "tracking 4111111111111112 and version 4.0.": None,
        "SSN 219-09-9999": "SSN [SSN]",
        "pay to NL91 ABNA 0417 1643 00 now": "pay to [IBAN] now",
        "kim [at] mail [dot] example [dot] org": "[EMAIL]",
        "from 2001:db8::8a2e:370:7334 at 12:30:45": "from [IP] at 12:30:45",
        "at 221 Made Up Street, first floor": "at [ADDRESS], first floor",
        "\ufeffa@b.co\ufeff 10.0.0.1x@b.co!": "\ufeff[EMAIL]\ufeff [EMAIL]!",
        "In 1999, 12 500 people and 3.5 % more": None,
        "": None,
        None: None,
    }
    documents_df = make_corpus(spark, enumerate(cases))
    redacted_df = redact_pii(documents_df, detector)
    assert redacted_df.columns == documents_df.columns
    assert [row.text for row in collect_records(redacted_df)] == [
        after or before for before, after in cases.items()
    ]


def test_held_out_precision_and_recall_meet_threshold(spark, detector):
    rows = collect_records(
        generate_synthetic_examples(spark, 8000)
        .offset(6000)
        .withColumn("found", detector.spans(col("text")))
    )
    true_positives = sum(
        len(set(places(row.found)) & set(places(row.spans))) for row in rows
    )
    assert true_positives >= 0.95 * sum(
        len(row.found) for row in rows
    ) and true_positives >= 0.95 * sum(len(row.spans) for row in rows)


def test_handles_long_character_runs_and_many_spans(spark, detector):
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 100_000,
        "x@a" + ".b" * 100_000,
        "é a@b.co" * 20_000,
    ]
    redacted_rows = collect_records(
        redact_pii(make_corpus(spark, enumerate(texts)), detector)
    )
    assert [row.text for row in redacted_rows] == [
        *texts[:3],
        "[EMAIL]",
        "é [EMAIL]" * 20_000,
    ]


def test_detects_only_base_spans_without_training_data(spark):
    detector = fit_detector(generate_synthetic_examples(spark, 0))
    (row,) = collect_records(
        find_pii(make_corpus(spark, [(1, "SSN 219-09-9999 a@b.co")]), detector)
    )
    assert places(row.spans) == [("email", 16, 22)]
    assert collect_tuples(find_pii(make_corpus(spark, []), detector)) == []


def test_boosted_trees_learn_feature_interaction_and_match_sql_margins(spark):
    features = np.array([(a, b) for a in range(6) for b in range(6)])
    probabilities = np.where((features[:, 0] > 1) ^ (features[:, 1] > 3), 0.9, 0.2)
    row_counts = np.full(len(features), 1000)
    trees = BoostedTrees.fit(features, probabilities * row_counts, row_counts)
    slope, intercept = fit_sigmoid(
        3 * trees.margins(features) + 1, probabilities * row_counts, row_counts
    )
    assert sigmoid(
        slope * (3 * trees.margins(features) + 1) + intercept
    ) == pytest.approx(probabilities, abs=0.02)
    sql_margins = (
        spark.range(1)
        .select(transform(lit(features.tolist()), trees.margin))
        .first()[0]
    )
    assert sql_margins == pytest.approx(trees.margins(features))


def test_matches_reference_on_medium_dataset_without_python_udf_or_shuffle(
    spark, medium, capsys
):
    result_df = personal_data(spark, medium.folder)
    assert not re.search("Python|Arrow|Exchange", capture_plan(result_df, capsys))
    expected = {
        row.doc_id: find_base_pii_spans(row.text) for row in medium.rows("documents")
    }
    for row in collect_records(result_df):
        spans = expected.pop(row.doc_id)
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        assert [getattr(row, f"n_{kind}") for kind in BASE_PII_RULES] == [
            sum(span[0] == kind for span in spans) for kind in BASE_PII_RULES
        ]
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
    assert not expected
