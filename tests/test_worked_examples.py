"""Test jobs on small synthetic datasets against hand-calculated results."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cohort_release.errors import AuditError, NotConvergedWarning
from cohort_release.jobs import (
    audits,
    comparison,
    delivery,
    eligibility,
    registry,
    streams,
)
from cohort_release.operators.clustering import (
    build_activity_profiles,
    fit_activity_clusters,
)
from cohort_release.operators.reconciliation import reconcile_deliveries
from cohort_release.plans import reissue
from cohort_release.sources.keyed import fetch_keyed
from cohort_release.sources.tables import SCHEMAS, Tables
from tests.support.brute_force import UUID_4
from tests.support.tables import (
    PlatformTables,
    assert_same_rows,
    make_df,
    collect_records,
)

COHORT = "2020-01-01"


def january_date(day: int) -> date:
    return date(2023, 1, day)


def make_event(
    professional, on, hour=12, organization="A", cohort=COHORT, loaded=None, detail=None
) -> tuple:
    return (
        organization,
        professional,
        cohort,
        datetime(2023, 1, on, hour),
        "message_sent",
        detail,
        january_date(loaded or on),
    )


def make_delivered_event(run_id, *args, **kwargs) -> tuple:
    return run_id, *make_event(*args, **kwargs)[:-1]


def run(run_id, start_day, end_day, study=1, on=28, cumulative=False) -> tuple:
    return (
        run_id,
        study,
        january_date(on),
        1,
        january_date(start_day),
        january_date(end_day),
        cumulative,
    )


def make_draw(run_id, professional, organization="A") -> tuple:
    return run_id, organization, professional, COHORT


@pytest.fixture
def tables(tmp_path):
    def write_tables(**rows_by_table) -> str:
        platform = PlatformTables(tmp_path / "tables")
        for table, rows in rows_by_table.items():
            platform.add_file(table, rows)
        return platform.folder

    return write_tables


# From Jan 1 through 00:00 on Jan 10, history lengths are 3, 1 and 2 in organization A, and 4 in B. From Jan 11 to
# Jan 20, only q is active. From Jan 1 to Jan 25, p has five events and q has two.
EVENTS = [
    *(make_event("p", day) for day in (2, 3, 10, 22)),
    make_event("p", 10, hour=0),
    *(make_event("q", day) for day in (5, 15)),
    *[make_event("r", 4)] * 2,
    *[make_event("s", 6, organization="B")] * 4,
    make_event(None, 6),
]
RUNS = [run(1, 1, 10), run(2, 11, 20), run(3, 1, 25), run(4, 9, 2)]


def test_compare_within_period(spark, tables):
    sample = [
        *[make_delivered_event(1, "x", 2)] * 3,
        *[make_delivered_event(1, "y", 2)] * 4,
        make_delivered_event(2, "x", 2),
        make_delivered_event(4, "x", 2),
    ]
    result_df = comparison.compare_within_period(
        spark, tables(care_events=EVENTS, past_runs=RUNS, delivered_events=sample)
    )
    expected = [
        (1, 4, 2, 2.5, 3.5, 0.5),
        (2, 1, 1, 1.0, 1.0, 0.0),
        (3, 4, 0, 3.25, None, None),
    ]
    assert_same_rows(result_df, [*expected, (4, 0, 1, None, 1.0, None)])


def test_weighted_history_estimates(spark, tables):
    rosters = [
        make_draw(1, "p"),
        make_draw(1, "p"),
        make_draw(1, "s", "B"),
        make_draw(2, "p"),
        make_draw(3, "p"),
        make_draw(3, "q"),
        make_draw(4, "p"),
    ]
    result_df = comparison.weighted_history_estimates(
        spark, tables(care_events=EVENTS, past_runs=RUNS, past_rosters=rosters)
    )
    expected = [
        (1, 2, 3.5, (3 * 3 + 4) / 4, 1.0),
        (2, 0, None, None, 0.0),
        (3, 2, 3.5, 3.5, 0.75),
    ]
    assert_same_rows(result_df, [*expected, (4, 0, None, None, None)])


def test_eligibility_funnel(spark, tables):
    input_dir = tables(
        care_events=EVENTS,
        wave_settings=[("study", 1, 3, january_date(1), january_date(10))],
        exclusions=[("p", None, None)],
        id_registry=[("professional", "p", "P"), ("professional", "r", "R")],
    )
    columns = [
        "outside_period",
        "null_key",
        "excluded",
        "registered",
        "eligible",
        "histories",
        "strata",
        "shortfall",
    ]
    assert_same_rows(
        eligibility.eligibility_funnel(spark, input_dir).select(columns),
        [(3, 1, 3, 2, 5, 2, 2, 1)],
    )


def test_reconcile_missing_surplus_late_and_duplicate_rows(spark, tables, any_size):
    input_dir = tables(
        care_events=[
            make_event("p", 2),
            make_event("p", 3),
            make_event("p", 4, loaded=15),
            *[make_event("q", 5)] * 2,
            make_event("r", 6),
        ],
        past_runs=[
            run(1, 1, 10, on=11),
            run(2, 1, 10, on=20, cumulative=True),
            run(3, 3, 10, on=20, cumulative=True),
        ],
        past_rosters=[make_draw(1, "p"), make_draw(2, "q"), make_draw(3, "r")],
        id_registry=[
            ("professional", professional_id, professional_id.upper())
            for professional_id in "pqr"
        ],
        delivered_events=[
            # The Jan 2 row is duplicated, the Jan 3 row is missing, and the Jan 4 row was loaded after the run date.
            *(make_delivered_event(1, "P", day) for day in (2, 2, 4)),
            # All of p's rows, one of q's two identical rows, a row for r (not yet sampled), and a row after the period.
            *(
                make_delivered_event(2, *row)
                for row in [("P", 2), ("P", 3), ("P", 4), ("Q", 5), ("R", 6), ("P", 12)]
            ),
        ],
    )
    expected = [(1, 2, 3, 1, 2, 0), (2, 5, 6, 1, 2, 1), (3, 5, 0, 5, 0, 0)]
    assert_same_rows(audits.reconcile_deliveries(spark, input_dir), expected)


def test_reconcile_scales_to_200_million_potential_run_member_pairs(spark):
    # Run n samples professional n, whose only event is n % 50 days after Jan 1. Its period ends n % 100 days after Jan 1.
    ids_df = spark.range(20_000)
    runs_df = ids_df.selectExpr(
        "id AS run_id",
        "1L AS study_id",
        "DATE '2024-01-01' AS run_date",
        "DATE '2023-01-01' AS start_period",
        "DATE '2023-01-01' + int(id % 100) AS end_period",
        "true AS include_all_in_output",
    )
    events_df = ids_df.selectExpr(
        "string(id) AS professional_id",
        "'2020' AS professional_cohort",
        "cast(DATE '2023-01-01' + int(id % 50) AS TIMESTAMP_NTZ) AS ts",
        "'message_sent' AS event_type",
        "DATE '2023-06-01' AS loaded_on",
    )
    rosters_df = ids_df.selectExpr("id AS run_id", "string(id) AS professional_id")
    empty_dfs = (
        make_df(spark, SCHEMAS[table], [])
        for table in ("id_registry", "delivered_events")
    )
    result_df = reconcile_deliveries(runs_df, rosters_df, events_df, *empty_dfs).select(
        "run_id", "expected_rows"
    )
    covered_days_by_run = [min(n % 100 + 1, 50) for n in range(20_000)]
    assert_same_rows(
        result_df,
        [
            (n, (n + 1) // 50 * covered_days + min((n + 1) % 50, covered_days))
            for n, covered_days in enumerate(covered_days_by_run)
        ],
    )


def test_mask_ids_in_free_text(spark, tables):
    expected_by_text = {
        "P-1 told p-1's team (Org)": ("[id] told [id]'s team ([id])", 3),
        "xp-1, p-12 and orgé": ("xp-1, p-12 and orgé", 0),
        "p-1 " * 20_000: ("[id] " * 20_000, 20_000),
        None: (None, 0),
    }
    input_dir = tables(
        care_events=[
            make_event("p-1", 2, organization="org"),
            make_event(" ", 2, organization=None),
        ],
        delivered_events=[
            make_delivered_event(1, "token", 2, detail=text)
            for text in expected_by_text
        ],
    )
    assert_same_rows(
        delivery.mask_ids_in_free_text(spark, input_dir).select("detail", "masked"),
        expected_by_text.values(),
    )


def test_trace_tokens(spark, tables):
    registry_rows = [
        ("professional", "p", "tp"),
        ("professional", "idle", "ti"),
        ("organization", "B", "tb"),
    ]
    requested_tokens = [" TP\n", "ti", "tb", "shared", "t", None]
    input_dir = tables(
        care_events=EVENTS,
        id_registry=[
            *registry_rows,
            ("professional", "q", "shared"),
            ("organization", "A", "shared"),
        ],
        trace_requests=[
            (request_id, datetime(2024, 1, 1), token)
            for request_id, token in enumerate(requested_tokens)
        ],
    )
    assert_same_rows(
        registry.trace_tokens(spark, input_dir),
        [
            (0, "found", "professional", "p", 5, datetime(2023, 1, 22, 12)),
            (1, "found", "professional", "idle", 0, None),
            (2, "found", "organization", "B", 4, datetime(2023, 1, 6, 12)),
            (3, "ambiguous", None, None, None, None),
            (4, "unknown", None, None, None, None),
            (5, "unknown", None, None, None, None),
        ],
    )


def test_generalize_small_strata(spark, tables):
    cohorts = [
        "2020-01-01",
        "2020-01-01",
        "2020-02-01",
        "2020-03-01",
        "2021-01-01",
        "2022-01-01",
    ]
    events = [
        *(make_event(f"p{n}", 2, cohort=cohort) for n, cohort in enumerate(cohorts)),
        make_event("alone", 2, organization="B"),
    ]
    assert_same_rows(
        delivery.generalize_small_strata(
            spark, tables(care_events=events), safe_size=2
        ),
        [
            ("A", "2020-01-01", "month", 2, "A", "2020-01-01", True),
            ("A", "2020-02-01", "year", 2, "A", "2020", True),
            ("A", "2020-03-01", "year", 2, "A", "2020", True),
            ("A", "2021-01-01", "organization", 2, "A", "*", True),
            ("A", "2022-01-01", "organization", 2, "A", "*", True),
            ("B", "2020-01-01", "nothing", 1, "*", "*", False),
        ],
    )


def test_rebuild_past_releases(spark, tables, any_size, tmp_path):
    def make_registry_json(**professionals: str) -> str:
        return json.dumps(
            {"organizations": {"A": "OA"}, "professionals": professionals}
        )

    events = [
        make_event("p", 2),
        make_event("p", 2),
        make_event("p", 3, loaded=15),
        make_event("p", 12),
        make_event("gone", 2),
    ]
    input_dir = tables(
        care_events=[
            *events,
            make_event("q", 4, organization=None),
            make_event("q", 5, organization="B"),
        ],
        past_runs=[
            run(1, 1, 10, on=11),
            run(2, 3, 10, on=20, cumulative=True),
            *(run(run_id, 1, 10) for run_id in (3, 4, 5)),
        ],
        past_rosters=[
            make_draw(1, "p"),
            make_draw(1, "p"),
            make_draw(1, "gone"),
            make_draw(2, "q"),
            *(make_draw(run_id, "p") for run_id in (3, 4, 5)),
        ],
        # The last two files are deliberately corrupted.
        registry_files=[
            (1, make_registry_json(p="P1", gone="G")),
            (2, make_registry_json(p="P2", q="Q2")),
            (3, "{"),
            (4, make_registry_json(p="X", q="X")),
        ],
        exclusions=[("gone", date(2030, 1, 1), None)],
    )
    rebuilt_df = delivery.rebuild_past_releases(spark, input_dir, f"{tmp_path}/out")
    expected_run_2 = [
        make_delivered_event(2, "P2", 3, organization="OA"),
        make_delivered_event(2, "Q2", 4, organization=None),
    ]
    assert_same_rows(
        rebuilt_df,
        [*[make_delivered_event(1, "P1", 2, organization="OA")] * 2, *expected_run_2],
    )
    assert_same_rows(
        fetch_keyed(spark, f"{tmp_path}/out/shared/datasets", "run_id", 2),
        expected_run_2,
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/private/held_back"),
        [make_delivered_event(2, "q", 5, organization="B")],
    )
    expected_reasons = [(3, "not_json"), (4, "colliding_tokens"), (5, "no_file")]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/private/not_rebuilt"), expected_reasons
    )


def test_rotate_study_tokens(spark, tables, any_size, tmp_path, monkeypatch):
    valid_rows = [
        make_delivered_event(1, "P", 2),
        make_delivered_event(1, "P", 2),
        make_delivered_event(2, "P", 3, organization=None),
        make_delivered_event(3, "P", 4),
    ]
    quarantined_rows = [
        make_delivered_event(9, "P", 2),
        make_delivered_event(1, "twice", 2),
        make_delivered_event(1, "Q", 2, organization="unknown"),
    ]
    token_by_professional = {"p": "P", "q": "Q", "r": "twice", "s": "twice"}
    input_dir = tables(
        delivered_events=valid_rows + quarantined_rows,
        past_runs=[run(1, 1, 10), run(2, 1, 10), run(3, 1, 10, study=2)],
        id_registry=[
            ("organization", "a", "A"),
            *(("professional", *entry) for entry in token_by_professional.items()),
        ],
    )
    rows = collect_records(
        delivery.rotate_study_tokens(spark, input_dir, f"{tmp_path}/out")
    )
    assert_same_rows(
        [
            (row.study_id, row.old_token, row.original_id, row.row_count, row.runs)
            for row in rows
        ],
        [
            (1, "A", "a", 2, 1),
            (1, "P", "p", 3, 2),
            (2, "A", "a", 1, 1),
            (2, "P", "p", 1, 1),
        ],
    )
    new_tokens = {(row.study_id, row.old_token): row.new_token for row in rows}
    assert len(set(new_tokens.values())) == 4 and all(
        map(UUID_4.fullmatch, new_tokens.values())
    )
    expected_rows = [
        (
            row[0],
            *(
                new_tokens.get((2 if row[0] == 3 else 1, old_token))
                for old_token in row[1:3]
            ),
            *row[3:],
        )
        for row in valid_rows
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/shared/datasets").drop("key_block"),
        expected_rows,
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/private/held_back"), quarantined_rows
    )

    monkeypatch.setattr(reissue, "random_token", lambda: col("old_token"))
    with pytest.raises(AuditError, match="collide"):
        delivery.rotate_study_tokens(spark, input_dir, f"{tmp_path}/failed")
    assert not (tmp_path / "failed/shared").exists()


def test_history_is_counted_once_when_micro_batches_share_a_timestamp(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(F, "current_timestamp", lambda: lit(datetime(2024, 1, 1)))
    for batch in ([make_event("p", 2)], [make_event("p", 3), make_event("q", 3)]):
        stats_df = streams.stream_stratum_stats(
            spark, tables(care_events=batch, exclusions=[]), f"{tmp_path}/out"
        )
    assert_same_rows(stats_df, [("A", COHORT, 2, 3, 1.5)])


def test_fit_activity_clusters_warns_when_not_converged(spark, odd):
    with pytest.warns(NotConvergedWarning):
        fit_activity_clusters(
            build_activity_profiles(Tables(spark, odd.folder).read("care_events")),
            max_iterations=1,
        )
