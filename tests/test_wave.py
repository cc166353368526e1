"""Wave extraction tests on ten synthetic professionals, few enough to verify every result by hand."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from cohort_release import (
    EventLayout,
    Period,
    Release,
    Wave,
    WaveSettings,
    extract_cumulative,
    extract_next_wave,
    extract_wave,
    run_studies,
)
from cohort_release.errors import ArgumentsChangedError, AuditError, MissingColumnsError
from cohort_release.model import REGISTRY_SCHEMA
from cohort_release.operators import pseudonyms
from cohort_release.plans import studies
from cohort_release.plans import wave as wave_module
from cohort_release.sources.tables import SCHEMAS
from tests.support.tables import (
    NOON,
    assert_same_rows,
    make_events_df,
    make_df,
    collect_records,
    snapshot_files,
)

HISTORY_LENGTHS = {
    **{("org-a", f"p0{n}", "2020-01-01"): 3 for n in range(1, 7)},
    **{("org-b", f"p0{n}", "2020-01-01"): 9 for n in range(7, 10)},
    ("org-b", "p10", "2021-06-01"): 50,
}
# Dummy value for tests only.
SECRET = "not-a-real-secret"


@pytest.fixture(scope="module")
def events(spark):
    return make_events_df(spark, HISTORY_LENGTHS)


@pytest.fixture(scope="module")
def first(events, tmp_path_factory) -> Release:
    return extract_wave(
        events, WaveSettings(5), str(tmp_path_factory.mktemp("first")), compare=True
    )


def size(release: Release) -> tuple[int, int, int]:
    """Return the number of roster entries, released professionals and released rows."""
    rows = collect_records(release.dataset)
    return release.roster.count(), len({row.professional_id for row in rows}), len(rows)


def test_first_wave_size_and_comparison_stats(first):
    assert size(first) == (5, 5, 27)
    assert (first.arguments["start_period"], first.arguments["end_period"]) == (
        "2022-01-01",
        str(date.today()),
    )
    comparison = first.comparison
    means = [
        comparison[name] for name in ("original_mean", "sampled_mean", "difference")
    ]
    assert means == pytest.approx([9.5, 5.4, -4.1])
    assert [decile["difference"] for decile in comparison["deciles"]] == [
        0,
        0,
        0,
        0,
        0,
        0,
        1.2,
        0,
        4.1,
    ]


def test_next_wave(events, first, tmp_path):
    second = extract_next_wave(events, WaveSettings(3), str(tmp_path), first.registry)
    assert size(second) == (3, 3, 56)
    assert (
        second.dataset.select("professional_id")
        .intersect(first.dataset.select("professional_id"))
        .isEmpty()
    )
    assert (
        second.dataset.select("organization_id")
        .subtract(first.dataset.select("organization_id"))
        .isEmpty()
    )


def test_cumulative_wave(events, first, tmp_path):
    second = extract_cumulative(events, WaveSettings(3), str(tmp_path), first.registry)
    assert size(second) == (3, 8, 83)
    assert first.dataset.exceptAll(second.dataset).isEmpty()


def test_cumulative_wave_withholds_excluded_professionals_but_keeps_registry_entries(
    events, first, tmp_path
):
    previous_ids = [row.professional_id for row in collect_records(first.roster)]
    second = extract_cumulative(
        events, WaveSettings(3), str(tmp_path), first.registry, exclusions=previous_ids
    )
    assert size(second) == (3, 3, 56)
    assert second.registry.filter("entity = 'professional'").count() == 8


@pytest.mark.parametrize(
    ("budget", "expected"), [(0, (0, 0, 0)), (10**18, (10, 10, 95))]
)
def test_sample_size_of_zero_or_larger_than_population(
    events, tmp_path, budget, expected
):
    assert (
        size(
            extract_wave(
                events,
                WaveSettings(budget),
                str(tmp_path),
                file_format="csv",
                compare=True,
            )
        )
        == expected
    )


def test_planned_wave_supports_full_date_range(spark, events, tmp_path):
    plan = make_df(
        spark, SCHEMAS["wave_settings"], [("study", 1, 5, date.min, date.max)]
    )
    assert size(run_studies(events, plan, str(tmp_path))["study", 1]) == (5, 5, 27)


def test_studies_are_processed_in_batches(spark, events, tmp_path, monkeypatch):
    monkeypatch.setattr(studies, "STUDIES_AT_ONCE", 1)
    period = (date(2023, 1, 1), date(2024, 1, 1))
    plan = make_df(
        spark, SCHEMAS["wave_settings"], [("b", 1, 2, *period), ("a", 1, 5, *period)]
    )
    releases = run_studies(events, plan, str(tmp_path))
    assert {key: release.roster.count() for key, release in releases.items()} == {
        ("a", 1): 5,
        ("b", 1): 2,
    }


def test_supports_custom_event_layout(spark, tmp_path):
    schema = "buyer bigint, shop int, tier string, at timestamp_ntz, clerk string"
    sales = make_df(
        spark,
        schema,
        [(n % 6, n % 2, "gold", NOON, f"clerk-{n % 5}") for n in range(30)],
    )
    layout = EventLayout(
        "buyer", ("shop", "tier"), "at", {"buyer": "customer", "clerk": "staff"}
    )
    release = extract_wave(
        sales, WaveSettings(4), str(tmp_path), layout=layout, exclusions=["0"]
    )
    assert {row.buyer for row in collect_records(release.roster)} < {
        "1",
        "2",
        "3",
        "4",
        "5",
    }
    rows = collect_records(release.dataset)
    assert len(rows) == 20 and {row.shop for row in rows} == {0, 1}
    assert_same_rows(
        release.registry.groupBy("entity").count(), [("customer", 4), ("staff", 5)]
    )


def test_interrupted_wave_publishes_nothing_and_resumes_with_same_sample_and_tokens(
    events, tmp_path
):
    interrupted = Wave(events, WaveSettings(5), str(tmp_path)).prepare()
    assert not interrupted.is_finished and not (tmp_path / "shared").exists()
    prepared_files = snapshot_files(tmp_path)

    resumed = extract_wave(events, WaveSettings(5), str(tmp_path))
    final_files = snapshot_files(tmp_path)
    assert resumed.is_finished and size(resumed) == (5, 5, 27)
    assert prepared_files.items() < final_files.items()

    extract_wave(events, WaveSettings(5), str(tmp_path))
    assert snapshot_files(tmp_path) == final_files


def test_restart_rejects_changed_arguments(events, first, tmp_path):
    arguments = dict(
        settings=WaveSettings(2),
        folder=str(tmp_path),
        seed=1,
        secret=SECRET,
        exclusions=["p01"],
    )
    Wave(events, **arguments).prepare()
    assert not any(
        SECRET.encode() in content for _, content in snapshot_files(tmp_path).values()
    )
    changes = [
        {"settings": WaveSettings(3)},
        {"settings": WaveSettings(2, Period(end=date(2023, 12, 1)))},
        {"seed": 2},
        {"secret": SECRET.upper()},
        {"secret": None},
        {"exclusions": ["p02"]},
        {"registry": first.registry},
        {"cumulative": True},
    ]
    for change in changes:
        with pytest.raises(ArgumentsChangedError):
            Wave(events, **{**arguments, **change}).run()
    assert not (tmp_path / "shared").exists()


def assert_wave_rejected(
    wave: Wave, error_pattern: str, output_dir, shortlist=None
) -> None:
    with pytest.raises(AuditError, match=error_pattern) as exc_info:
        wave.run(shortlist)
    assert "p0" not in str(exc_info.value)
    assert not (output_dir / "shared").exists() and not list(
        output_dir.rglob("_draft*")
    )


def test_token_equal_to_original_id_blocks_release(spark, events, tmp_path):
    registry = make_df(spark, REGISTRY_SCHEMA, [("professional", "p01", "p01")])
    wave = Wave(
        events, WaveSettings(1), str(tmp_path), registry=registry, cumulative=True
    )
    assert_wave_rejected(wave, "original ids left", tmp_path)


def test_token_collision_blocks_release(events, tmp_path, monkeypatch):
    monkeypatch.setattr(pseudonyms, "random_token", lambda: lit("always-the-same"))
    assert_wave_rejected(
        Wave(events, WaveSettings(2), str(tmp_path)), "collide", tmp_path
    )
    assert not (tmp_path / "private/registry").exists()


def test_undersized_sample_blocks_release(events, tmp_path, monkeypatch):
    original_draw = wave_module.draw_stratified
    monkeypatch.setattr(
        wave_module,
        "draw_stratified",
        lambda *args: original_draw(*args).filter("slot > 1"),
    )
    assert_wave_rejected(
        Wave(events, WaveSettings(5), str(tmp_path)), "miss their grant", tmp_path
    )


def test_sampling_excluded_professional_blocks_release(events, tmp_path, monkeypatch):
    monkeypatch.setattr(wave_module, "exclude_units", lambda histories, *_: histories)
    assert_wave_rejected(
        Wave(events, WaveSettings(10), str(tmp_path), exclusions=["p01"]),
        "ineligible",
        tmp_path,
    )


def test_log_change_between_scans_blocks_release(events, tmp_path):
    wave = Wave(events, WaveSettings(5), str(tmp_path))
    assert_wave_rejected(
        wave, "lost or doubled", tmp_path, shortlist=events.union(events)
    )


def test_interrupted_and_finished_waves_reject_changed_log(events, tmp_path):
    def make_wave(log, name="log"):
        return Wave(log, WaveSettings(5), str(tmp_path), input_name=name)

    log = events.withColumn("note", lit("one"))
    changed_waves = [
        make_wave(log.union(log)),
        make_wave(log.replace("p01", "p11")),
        make_wave(events),
        make_wave(log, name="other"),
    ]
    for run_step in (Wave.prepare, Wave.run):
        run_step(make_wave(log))
        files_before = snapshot_files(tmp_path)
        for changed_wave in changed_waves:
            with pytest.raises(ArgumentsChangedError):
                changed_wave.run()
        assert snapshot_files(tmp_path) == files_before
    with pytest.raises(ArgumentsChangedError, match="other rows"):
        make_wave(log.replace("one", "two")).run()


def test_invalid_arguments_fail_fast(events, tmp_path):
    with pytest.raises(ValueError, match="negative"):
        WaveSettings(-1)
    with pytest.raises(ValueError, match="pseudonymized"):
        EventLayout(unit="someone")
    with pytest.raises(TypeError, match="list of ids"):
        Wave(events, WaveSettings(1), str(tmp_path), exclusions="p01")
    with pytest.raises(MissingColumnsError):
        Wave(events.drop("ts"), WaveSettings(1), str(tmp_path))
    assert SECRET not in repr(
        Wave(events, WaveSettings(1), str(tmp_path), secret=SECRET)
    )


@pytest.mark.parametrize(
    ("end", "kept"),
    [
        (date(2023, 4, 6), [1, 2]),
        (datetime(2023, 4, 6, 23, 59), [1, 2, 3]),
        (date(2023, 4, 1), []),
    ],
)
def test_period_bounds_are_inclusive_at_midnight(spark, end, kept):
    start_ts = datetime(2023, 4, 3)
    end_ts = datetime(2023, 4, 6)
    one_second = timedelta(seconds=1)
    timestamps = [start_ts - one_second, start_ts, end_ts, end_ts + one_second, None]
    df = make_df(spark, "n int, ts timestamp_ntz", enumerate(timestamps))
    assert (
        sorted(
            row.n
            for row in collect_records(
                df.filter(Period(date(2023, 4, 3), end).contains(df.ts))
            )
        )
        == kept
    )
