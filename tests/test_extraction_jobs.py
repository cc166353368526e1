"""Test extraction jobs that have no SQL equivalent against a pure-Python reference implementation."""

import csv
import json
from collections import Counter
from itertools import groupby

import pytest

from cohort_release import Release, Wave
from cohort_release.jobs import extraction
from tests.support import brute_force
from tests.support.tables import (
    assert_same_rows,
    collect_records,
    snapshot_files,
    collect_tuples,
)


def get_excluded_ids(platform) -> set:
    return {row.professional_id for row in platform.rows("exclusions")}


def get_token_map(platform, entity: str) -> dict:
    return {
        row.original_id: row.token
        for row in platform.rows("id_registry")
        if row.entity == entity
    }


def assert_valid_draw(draws: list, events: list, budget: int) -> None:
    members = brute_force.strata(events)
    quotas = brute_force.allocate_quotas(members, budget)
    slots = [
        (*stratum, slot, quota)
        for stratum, quota in quotas.items()
        for slot in range(1, quota + 1)
    ]
    assert len(slots) == budget
    assert_same_rows(
        [
            (d.organization_id, d.professional_cohort, d.slot, d.expected_samples)
            for d in draws
        ],
        slots,
    )
    assert (
        len(
            {
                (d.organization_id, d.professional_cohort, d.professional_id)
                for d in draws
            }
        )
        == budget
    )
    event_counts = Counter(event.professional_id for event in events)
    for draw in draws:
        assert (
            draw.professional_id
            in members[draw.organization_id, draw.professional_cohort]
        )
        assert draw.released_events == event_counts[draw.professional_id]


def test_first_wave_releases_exactly_the_events_of_sampled_professionals(
    spark, odd, tmp_path
):
    draws = collect_records(
        extraction.extract_first_wave(spark, odd.folder, str(tmp_path))
    )
    all_events = odd.rows("care_events")
    eligible = brute_force.filter_eligible_events(
        all_events, without=get_excluded_ids(odd)
    )
    assert_valid_draw(draws, eligible, 300)

    release = Release(spark, str(tmp_path))
    sampled = [
        event
        for event in eligible
        if event.professional_id in {draw.professional_id for draw in draws}
    ]
    id_by_token = {
        entry.token: entry.original_id for entry in collect_records(release.registry)
    }
    assert all(brute_force.UUID_4.fullmatch(token) for token in id_by_token)
    dataset = collect_tuples(release.dataset)
    assert {token for row in dataset for token in row[:2]} - {None} == set(id_by_token)
    detokenized = [
        (id_by_token.get(row[0]), id_by_token[row[1]], *row[2:]) for row in dataset
    ]
    assert_same_rows(detokenized, [tuple(vars(event).values()) for event in sampled])

    for metric, rows in (("original_mean", all_events), ("sampled_mean", sampled)):
        lengths = brute_force.history_lengths(rows)
        assert release.comparison[metric] == pytest.approx(
            lengths.total() / len(lengths)
        )
    assert [decile["percentile"] for decile in release.comparison["deciles"]] == list(
        range(10, 100, 10)
    )
    assert {
        row[0]
        for row in collect_tuples(spark.read.parquet(f"{tmp_path}/private/exclusions"))
    } == get_excluded_ids(odd) - {None}


def test_next_wave_samples_only_new_professionals_and_preserves_tokens(
    spark, odd, tmp_path
):
    draws = collect_records(
        extraction.extract_next_wave(spark, odd.folder, str(tmp_path))
    )
    ineligible = get_excluded_ids(odd) | set(get_token_map(odd, "professional"))
    assert_valid_draw(
        draws,
        brute_force.filter_eligible_events(odd.rows("care_events"), without=ineligible),
        150,
    )
    token_map = get_token_map(odd, "organization")
    assert [draw.kept_token for draw in draws] == [
        token_map.get(draw.organization_id) for draw in draws
    ]

    release = Release(spark, str(tmp_path))
    existing_entries = [
        (*vars(entry).values(), False) for entry in odd.rows("id_registry")
    ]
    assert_same_rows(release.registry.filter("NOT is_new"), existing_entries)
    assert release.arguments["input_registry"].endswith("id_registry.parquet")


def test_cumulative_wave_includes_registered_professionals(spark, odd, tmp_path):
    result = extraction.extract_cumulative_wave(spark, odd.folder, str(tmp_path))
    release = Release(spark, str(tmp_path))
    token_map = get_token_map(odd, "professional")
    sampled_ids = {draw.professional_id for draw in collect_records(release.roster)}
    events = brute_force.filter_eligible_events(
        odd.rows("care_events"), without=get_excluded_ids(odd)
    )
    quotas = brute_force.allocate_quotas(
        brute_force.strata(
            brute_force.filter_eligible_events(events, without=token_map)
        ),
        150,
    )

    expected = []
    for stratum, members in brute_force.strata(events).items():
        existing_lengths = [
            length
            for professional_id, length in members.items()
            if professional_id in token_map
        ]
        new_event_count = sum(
            length
            for professional_id, length in members.items()
            if professional_id in sampled_ids
        )
        if existing_lengths or stratum in quotas:
            expected.append(
                (
                    *stratum,
                    quotas.get(stratum, 0),
                    len(existing_lengths),
                    sum(existing_lengths),
                    new_event_count,
                )
            )
    assert_same_rows(result, expected)
    assert (
        not sampled_ids & set(token_map) and release.arguments["include_all_in_output"]
    )
    existing_counts = Counter(
        token_map[event.professional_id]
        for event in events
        if event.professional_id in token_map
    )
    assert existing_counts <= Counter(
        row.professional_id for row in collect_records(release.dataset)
    )


def test_extraction_from_exports_writes_csv_and_json(spark, odd, tmp_path, caplog):
    draws = collect_records(
        extraction.extract_from_csv_files(spark, odd.folder, str(tmp_path))
    )
    assert_valid_draw(
        draws,
        brute_force.filter_eligible_events(
            brute_force.load_exports(odd.rows("export_files"))[1]
        ),
        300,
    )
    assert "bad_header" in caplog.text

    def read_csv(folder: str) -> list[dict]:
        texts = [
            path.read_bytes().decode() for path in (tmp_path / folder).glob("*.csv")
        ]
        return [
            row
            for text in texts
            for row in csv.DictReader(text.splitlines(keepends=True))
        ]

    sampled_ids = sorted(draw.professional_id for draw in draws)
    assert (
        sorted(row["professional_id"] for row in read_csv("private/roster_csv"))
        == sampled_ids
    )
    (registry_file,) = (tmp_path / "private/registry_json").glob("part-*.json")
    token_map = json.loads(registry_file.read_text())["professionals"]
    assert set(token_map) == set(sampled_ids)
    dataset = read_csv("shared/dataset")
    assert {row["professional_id"] for row in dataset} == set(token_map.values())
    assert {"detail", "Note", "note_", "a.b"} < set(dataset[0])


def test_study_waves_resume_after_interruption_and_sample_without_replacement(
    spark, odd, tmp_path, monkeypatch
):
    original_run = Wave.run

    def interrupt_second_wave(wave: Wave, shortlist) -> Release:
        if wave.folder.endswith("wave-2"):
            raise InterruptedError
        return original_run(wave, shortlist)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Wave, "run", interrupt_second_wave)
        extraction.extract_study_waves(spark, odd.folder, str(tmp_path))
    before_resume = snapshot_files(tmp_path)
    result = extraction.extract_study_waves(spark, odd.folder, str(tmp_path))
    assert before_resume.items() <= snapshot_files(tmp_path).items()

    expected, all_events = [], odd.rows("care_events")
    wave_settings = sorted(
        odd.rows("wave_settings"), key=lambda wave: (wave.study, wave.wave)
    )
    for study, waves in groupby(wave_settings, key=lambda wave: wave.study):
        ineligible = get_excluded_ids(odd)
        for wave in waves:
            events = brute_force.filter_eligible_events(
                all_events, wave.start_period, wave.end_period, ineligible
            )
            event_counts = Counter(event.professional_id for event in events)
            sample = brute_force.draw_seeded_sample(events, wave.number_of_samples)
            expected += [
                (study, wave.wave, *history, event_counts[history[1]])
                for history in sample
            ]
            ineligible |= {history[1] for history in sample}
    assert_same_rows(result, expected)
    first_df, last_df = (
        Release(spark, f"{tmp_path}/study-a%2Fb/wave-{n}").registry.drop("is_new")
        for n in (1, 10)
    )
    assert set() < set(collect_tuples(first_df)) < set(collect_tuples(last_df))
