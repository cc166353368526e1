"""Test release rebuilds and token rotation against row-by-row reference implementations."""

from collections import Counter, defaultdict

import pytest

from cohort_release.jobs import delivery
from tests.support import brute_force
from tests.support.tables import assert_same_rows, collect_records

ENTITIES = ("organization", "professional")


@pytest.fixture(params=["odd", "medium"])
def platform(request):
    return request.getfixturevalue(request.param)


def get_entity_ids(row) -> list[tuple[str, str]]:
    entity_ids = zip(ENTITIES, (row.organization_id, row.professional_id))
    return [(entity, value) for entity, value in entity_ids if value is not None]


def test_every_run_is_rebuilt_from_its_own_registry(spark, platform):
    runs, rosters, events = map(
        platform.rows, ("past_runs", "past_rosters", "care_events")
    )
    registries = {
        file.run_id: brute_force.read_registry(file.file_text)[1]
        for file in platform.rows("registry_files")
    }
    excluded_ids = [row.professional_id for row in platform.rows("exclusions")]
    expected = []
    for run in runs:
        token_maps = registries.get(run.run_id)
        if not token_maps or any(
            len({*tokens, *tokens.values()}) < 2 * len(tokens)
            for tokens in token_maps.values()
        ):
            continue
        source_run_ids = {run.run_id}
        if run.include_all_in_output:
            study_runs = (other for other in runs if other.study_id == run.study_id)
            source_run_ids |= {
                other.run_id
                for other in study_runs
                if (other.run_date, other.run_id) < (run.run_date, run.run_id)
            }
        roster_ids = {
            draw.professional_id for draw in rosters if draw.run_id in source_run_ids
        }
        for row in brute_force.filter_eligible_events(
            events, run.start_period, run.end_period, excluded_ids
        ):
            in_scope = (
                row.professional_id in roster_ids and row.loaded_on <= run.run_date
            )
            if in_scope and all(
                value in token_maps[entity] for entity, value in get_entity_ids(row)
            ):
                pseudonyms = (
                    token_maps["organization"].get(row.organization_id),
                    token_maps["professional"][row.professional_id],
                )
                expected.append(
                    (
                        run.run_id,
                        *pseudonyms,
                        row.professional_cohort,
                        row.ts,
                        row.event_type,
                        row.detail,
                    )
                )
    assert_same_rows(delivery.rebuild_past_releases(spark, platform.folder), expected)


def test_registered_tokens_are_rotated_per_study(spark, platform):
    entries = platform.rows("id_registry")
    study_by_run = {run.run_id: run.study_id for run in platform.rows("past_runs")}
    ids_by_token = defaultdict(list)
    token_usage = defaultdict(Counter)
    for entry in entries:
        ids_by_token[entry.entity, entry.token].append(entry.original_id)
    for row in platform.rows("delivered_events"):
        if row.run_id in study_by_run and all(
            len(ids_by_token[token_key]) == 1 for token_key in get_entity_ids(row)
        ):
            for token_key in get_entity_ids(row):
                token_usage[
                    study_by_run[row.run_id], *token_key, *ids_by_token[token_key]
                ][row.run_id] += 1

    result = delivery.rotate_study_tokens(spark, platform.folder)
    assert_same_rows(
        result.drop("new_token"),
        [(*key, counts.total(), len(counts)) for key, counts in token_usage.items()],
    )
    existing_values = {
        value for entry in entries for value in (entry.token, entry.original_id)
    }
    assert (
        len({row.new_token for row in collect_records(result)} - existing_values)
        == len(token_usage)
        > 0
    )
