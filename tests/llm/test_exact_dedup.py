import hashlib
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from cohort_release.llm import exact_dedup, golomb
from cohort_release.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from cohort_release.llm.queries import exact_copies
from cohort_release.llm.queries_sql import EXACT_COPIES_SQL
from cohort_release.session import stored
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, generate_text
from tests.support.tables import assert_same_rows, make_df, collect_tuples


def reference_exact_dedup(rows):
    keys_by_text = defaultdict(list)
    for key, text in rows:
        keys_by_text[(text or "").encode().lower()].append(key)
    for text, keys in keys_by_text.items():
        canonical_key = max((key for key in keys if key is not None), default=None)
        yield from (
            (
                key,
                canonical_key,
                len(keys),
                key == canonical_key,
                hashlib.sha256(text).hexdigest(),
            )
            for key in keys
        )


@given(st.lists(st.integers(0, 2**62 - 1) | st.integers(0, 9)))
def test_golomb_encoding_round_trips(values):
    assert golomb.decode(
        golomb.encode(np.array(sorted(values), np.int64))
    ).tolist() == sorted(values)


def test_golomb_encoding_uses_under_12_bits_per_fingerprint():
    values = np.sort(np.random.default_rng(0).integers(0, 2**24, 2**14))
    assert 8 * len(golomb.encode(values)) / len(values) < 12


def test_handles_edge_cases_hot_keys_and_fingerprint_collisions(spark, any_split):
    long_text = generate_text(0, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "École",
        "ÉCOLE",
        "école",
        "école ",
        long_text,
        long_text.upper(),
        long_text + ".",
        *["Hot"] * 150,
    ]
    rows = [
        *enumerate(texts + [generate_text(n % 280, 6) for n in range(300)]),
        (None, "hot"),
        (None, "alone"),
        (3, "a"),
    ]
    assert_same_rows(
        find_exact_duplicates(make_corpus(spark, rows)), reference_exact_dedup(rows)
    )


def test_handles_nondeterministic_partitioning_between_passes(spark):
    rows = [(n, generate_text(n % 150, 5)) for n in range(200)]
    nondeterministic_df = make_corpus(spark, rows).repartition(
        4, expr("reflect('java.util.UUID', 'randomUUID')")
    )
    assert_same_rows(
        find_exact_duplicates(nondeterministic_df), reference_exact_dedup(rows)
    )


def test_only_duplicate_candidates_retain_text(spark, monkeypatch):
    tables = {}
    monkeypatch.setattr(
        exact_dedup,
        "stored",
        lambda df, label: tables.setdefault(label, stored(df, label)),
    )
    find_exact_duplicates(
        make_corpus(
            spark,
            enumerate(["Copy", *(generate_text(n, 9) for n in range(100)), "copy"]),
        )
    )
    assert {row.suspect for row in tables["suspects"].collect()} == {None, b"copy"}


def test_digest_collisions_are_resolved_by_byte_comparison(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda text: b"\x00")
    result_df = find_exact_duplicates(
        make_corpus(spark, enumerate(["a", "b", "A", "B", "c"]))
    )
    expected = [
        (0, 2, 2, False),
        (1, 3, 2, False),
        (2, 2, 2, True),
        (3, 3, 2, True),
        (4, 4, 1, True),
    ]
    assert_same_rows(result_df, [(*row, "00") for row in expected])


def test_dedup_keeps_largest_key_and_all_columns(spark):
    docs = make_corpus(
        spark, [(1, "a"), (2, "A"), (3, None), (4, ""), (5, "b"), (None, "c")]
    )
    assert_same_rows(
        drop_exact_duplicates(docs),
        collect_tuples(docs.filter("doc_id IS NULL OR doc_id IN (2, 4, 5)")),
    )
    assert collect_tuples(drop_exact_duplicates(make_corpus(spark, []))) == []


def test_dedup_keeps_one_row_per_text_with_null_or_duplicate_keys(spark, any_split):
    rows = [
        *[(1, "a")] * 40,
        (2, "b"),
        (2, "c"),
        (3, "B"),
        (None, "d"),
        (None, "d"),
        (None, "C"),
        (4, None),
        (4, None),
    ]
    docs = make_corpus(spark, rows).withColumns({"identity": lit(0), "row": lit(1)})
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, "a"), (2, "c"), (3, "B"), (None, "d"), (4, None)],
    )


def test_tie_breaking_is_independent_of_row_order(spark):
    rows = [(1, text, source) for text in ("a", "A") for source in ("x", "y", None)]
    forward_df, reversed_df = (
        make_df(spark, "id bigint, body string, source string", data)
        for data in (rows, rows[::-1])
    )
    [retained_row] = collect_tuples(drop_exact_duplicates(forward_df, "id", "body"))
    assert retained_row in rows and collect_tuples(
        drop_exact_duplicates(reversed_df, "id", "body")
    ) == [retained_row]


def test_provided_documents_match_reference_sql(spark, medium):
    medium.assert_matches_sql(exact_copies(spark, medium.folder), EXACT_COPIES_SQL)
