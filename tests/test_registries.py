"""Registries and their files. All ids and tokens are made up for the tests."""

import json

import pytest
from pyspark.errors import PySparkException

from cohort_release.errors import DamagedRegistryError
from cohort_release.jobs import audits, delivery, registry
from cohort_release.jobs.sql_parts import EXAMPLE_SECRET
from cohort_release.model import REGISTRY_SCHEMA
from cohort_release.operators.pseudonyms import (
    generate_keyed_pseudonyms,
    pseudonymize_events,
)
from cohort_release.sources.registry_json import read_id_registry, write_id_registry
from cohort_release.sources.store import BatchStore
from tests.support import brute_force
from tests.support.odd_tables import EDGE_CASE_IDS
from tests.support.tables import (
    NOON,
    assert_same_rows,
    make_events_df,
    make_df,
    collect_records,
    snapshot_files,
    collect_tuples,
)


@pytest.fixture(scope="module")
def files(odd) -> dict[int, tuple[str, dict]]:
    return {
        file.run_id: brute_force.read_registry(file.file_text)
        for file in odd.rows("registry_files")
    }


@pytest.fixture(scope="module")
def entries(files) -> list[tuple]:
    run_token_maps = [
        (run_id, entity, tokens)
        for run_id, (_, token_maps) in files.items()
        for entity, tokens in token_maps.items()
    ]
    return sorted(
        (run_id, entity, *entry)
        for run_id, entity, tokens in run_token_maps
        for entry in tokens.items()
    )


def test_unreadable_registry_files_are_skipped_or_raise_in_strict_mode(
    spark, odd, files, entries, tmp_path
):
    assert_same_rows(
        registry.read_registry_files(spark, odd.folder, str(tmp_path)), entries
    )
    report_df = BatchStore(spark, f"{tmp_path}/private/reports").latest(
        "unreadable_files"
    )
    assert_same_rows(
        report_df,
        [(run_id, status) for run_id, (status, _) in files.items() if status != "ok"],
    )
    with pytest.raises(DamagedRegistryError):
        registry.read_registry_files(spark, odd.folder, strict=True)


def test_registry_file_status_is_reported_for_every_run(spark, odd, files):
    expected = []
    for run in odd.rows("past_runs"):
        status, token_maps = files.get(run.run_id, ("no_file", {}))
        expected.append(
            (
                run.run_id,
                status,
                *(map(len, token_maps.values()) if token_maps else (None, None)),
            )
        )
    assert {row[1] for row in expected} == {
        "no_file",
        "not_json",
        "missing_member",
        "bad_member",
        "ok",
    }
    assert_same_rows(registry.check_registry_files(spark, odd.folder), expected)


def test_merge_preserves_existing_entries_and_is_idempotent(
    spark, odd, entries, tmp_path
):
    merged = {
        (entry.entity, entry.original_id): (entry.token, None)
        for entry in odd.rows("id_registry")
    }
    for run_id, entity, original_id, token in entries:
        merged.setdefault((entity, original_id), (token, run_id))
    expected = [
        (
            *key,
            token,
            run_id,
            len({entry[3] for entry in entries if entry[1:3] == key} - {token}),
        )
        for key, (token, run_id) in merged.items()
    ]
    assert_same_rows(
        registry.merge_registry_files(spark, odd.folder, str(tmp_path)), expected
    )
    before = snapshot_files(tmp_path / "private/registry")
    assert_same_rows(
        registry.merge_registry_files(spark, odd.folder, str(tmp_path)), expected
    )
    assert snapshot_files(tmp_path / "private/registry") == before


def test_token_collisions(spark, odd, files):
    expected = []
    for run_id, (_, token_maps) in files.items():
        for entity, tokens in token_maps.items():
            for token in set(tokens.values()):
                original_ids = [
                    original_id
                    for original_id in tokens
                    if tokens[original_id] == token
                ]
                if len(original_ids) > 1 or token in tokens:
                    expected.append(
                        (
                            run_id,
                            entity,
                            token,
                            len(original_ids),
                            token in tokens,
                            min(original_ids),
                            max(original_ids),
                        )
                    )
    assert expected
    assert_same_rows(audits.audit_token_collisions(spark, odd.folder), expected)


def test_token_stability(spark, odd, files, any_size):
    readable_runs = [
        run for run in odd.rows("past_runs") if files.get(run.run_id, [None])[0] == "ok"
    ]
    readable_runs.sort(key=lambda run: (run.study_id, run.run_date, run.run_id))
    expected = []
    for previous, run in zip(readable_runs, readable_runs[1:]):
        for entity, new_map in (
            files[run.run_id][1].items() if previous.study_id == run.study_id else ()
        ):
            old_map = files[previous.run_id][1][entity]
            num_unchanged = len(old_map.items() & new_map.items())
            num_common = len(old_map.keys() & new_map.keys())
            counts = (
                num_unchanged,
                num_common - num_unchanged,
                len(old_map) - num_common,
                len(new_map) - num_common,
            )
            expected.append(
                (
                    run.run_id,
                    entity,
                    previous.run_id,
                    *counts,
                    num_unchanged == len(old_map),
                )
            )
    assert_same_rows(audits.audit_token_stability(spark, odd.folder), expected)


def test_missing_tokens_are_random_unique_and_generated_once(spark, odd, tmp_path):
    saved_rows = collect_records(
        registry.mint_missing_tokens(spark, odd.folder, str(tmp_path))
    )
    old_tokens = {
        (entry.entity, entry.original_id): entry.token
        for entry in odd.rows("id_registry")
    }
    events = odd.rows("care_events")
    entities = ("organization", "professional")
    required_keys = {
        (entity, getattr(event, f"{entity}_id"))
        for event in events
        for entity in entities
    }
    expected = [
        (*key, key not in old_tokens, old_tokens.get(key))
        for key in required_keys | set(old_tokens)
        if key[1] is not None
    ]
    assert_same_rows(
        [
            (row.entity, row.original_id, row.is_new, row.old_token)
            for row in saved_rows
        ],
        expected,
    )
    assert all(row.token == row.old_token for row in saved_rows if not row.is_new)
    new_tokens = [row.token for row in saved_rows if row.is_new]
    assert len(set(new_tokens)) == len(new_tokens) > 0 and all(
        map(brute_force.UUID_4.fullmatch, new_tokens)
    )

    before = snapshot_files(tmp_path)
    rerun_df = registry.mint_missing_tokens(spark, odd.folder, str(tmp_path))
    assert_same_rows(rerun_df, [tuple(vars(row).values()) for row in saved_rows])
    assert snapshot_files(tmp_path) == before
    assert not set(new_tokens) & {
        row.token
        for row in collect_records(registry.mint_missing_tokens(spark, odd.folder))
    }


def test_keyed_tokens_depend_on_secret_entity_and_id(spark):
    ids_df = make_df(
        spark,
        "entity string, original_id string",
        [("professional", "pro-0"), ("organization", "pro-0")],
    )
    tokens = dict(
        collect_tuples(
            generate_keyed_pseudonyms(ids_df, EXAMPLE_SECRET).drop("original_id")
        )
    )
    assert (
        tokens["professional"]
        == "108ce72f-d1e8-43c7-866b-1cd01bd7fda2"
        != tokens["organization"]
    )
    assert not set(tokens.values()) & {
        row.token
        for row in collect_records(generate_keyed_pseudonyms(ids_df, "another"))
    }
    with pytest.raises(ValueError, match="secret"):
        generate_keyed_pseudonyms(ids_df, "")


def test_pseudonymization_does_not_follow_chained_mappings(spark):
    chained_df = make_df(
        spark, REGISTRY_SCHEMA, [("professional", "a", "b"), ("professional", "b", "c")]
    )
    events_df = make_events_df(spark, {(None, "a", "2020"): 2, (None, None, "2020"): 1})
    assert_same_rows(
        pseudonymize_events(events_df, chained_df),
        [(None, token, "2020", NOON) for token in ("b", "b", None)],
    )


def test_unmapped_id_is_quarantined_or_raises_without_leaking_the_id(
    spark, odd, tmp_path
):
    registry_keys = {
        (entry.entity, entry.original_id) for entry in odd.rows("id_registry")
    }
    selected = [
        event
        for event in odd.rows("care_events")
        if ("professional", event.professional_id) in registry_keys
    ]
    quarantined = [
        e
        for e in selected
        if e.organization_id is not None
        and ("organization", e.organization_id) not in registry_keys
    ]
    assert delivery.pseudonymize_events(
        spark, odd.folder, str(tmp_path)
    ).count() == len(selected) - len(quarantined)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/private/quarantine"),
        [tuple(vars(e).values()) for e in quarantined],
    )
    with pytest.raises(
        PySparkException, match="organization_id has no token"
    ) as exc_info:
        delivery.pseudonymize_events(spark, odd.folder, strict=True).collect()
    assert "org-" not in str(exc_info.value)


def test_large_registry_is_split_into_valid_json_documents(spark, tmp_path):
    rows = [
        ("professional", original_id, f"{original_id}\n\\token")
        for original_id in EDGE_CASE_IDS
    ]
    folder = tmp_path / "registry"
    registry_df = make_df(spark, REGISTRY_SCHEMA, [*rows, ("device", "left", "out")])
    assert_same_rows(
        write_id_registry(registry_df, str(folder), entries_per_document=2), rows
    )
    part_files = sorted(folder.glob("part-*"))
    documents = [json.loads(part_file.read_text()) for part_file in part_files]
    assert [list(document) for document in documents] == [
        ["organizations", "professionals"]
    ] * 6
    assert [document["organizations"] for document in documents] == [{}] * 6
    assert sum(len(document["professionals"]) for document in documents) == len(rows)

    part_files[0].unlink()
    with pytest.raises(DamagedRegistryError):
        read_id_registry(spark, str(folder))


def test_conflicting_registry_documents_are_rejected(spark, tmp_path):
    for token in ("one", "two"):
        document = {"organizations": {"a": token}, "professionals": {}}
        (tmp_path / f"{token}.json").write_text(json.dumps(document, indent=4))
    assert_same_rows(
        read_id_registry(spark, f"{tmp_path}/one.json"), [("organization", "a", "one")]
    )
    with pytest.raises(DamagedRegistryError):
        read_id_registry(spark, str(tmp_path))
