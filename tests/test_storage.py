"""Tests that writes are atomic and never overwrite existing data."""

import csv
import io
import json
from dataclasses import replace
from datetime import date, datetime
from fractions import Fraction
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from cohort_release import Period, WaveSettings
from cohort_release.errors import ArgumentsChangedError
from cohort_release.jobs import delivery
from cohort_release.model import REGISTRY_SCHEMA
from cohort_release.operators.validation import cast_valid_events
from cohort_release.plans import publish
from cohort_release.plans.archive import DeliveryArchive
from cohort_release.plans.history_table import HistoryTable
from cohort_release.sources import store as store_module
from cohort_release.sources.csv_files import (
    INPUT_TIME_FORMAT,
    read_dataset,
    scan_events_csv,
    write_dataset,
    write_roster,
)
from cohort_release.sources.files import Location
from cohort_release.sources.keyed import fetch_keyed
from cohort_release.sources.settings import read_settings, write_settings
from cohort_release.sources.store import BatchStore
from cohort_release.sources.tables import Tables
from tests.support.tables import (
    EVENT_SCHEMA,
    assert_same_rows,
    make_events_df,
    make_df,
    collect_records,
    snapshot_files,
    collect_tuples,
)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    characters = [" ", ",", '"', "\\", "\r", "\n", "#", "\0", "é"]
    cells = [
        "".join(parts) for n in range(4) for parts in product(characters, repeat=n)
    ]
    rows = [
        (cell, cell) for cell in [*cells, "NULL", "007", "\N{BOM}", "\t", "x" * 100_000]
    ]
    folder = tmp_path / "dataset"
    write_dataset(
        make_df(spark, "one string, two string", rows).repartition(3), str(folder)
    )

    files = [
        list(csv.reader(io.StringIO(part.read_bytes().decode(), newline="")))
        for part in folder.glob("*.csv")
    ]
    assert [file[0] for file in files] == [["one", "two"]] * 3
    assert_same_rows([row for file in files for row in file[1:]], rows)
    assert_same_rows(read_dataset(spark, str(folder)).fillna(""), rows)
    with pytest.raises(FileExistsError):
        write_dataset(make_df(spark, "one string", []), str(folder))


def test_roster_preserves_empty_and_padded_ids(spark, tmp_path):
    ids = [("",), (" ",), ("007",), ("professional_id",)]
    write_roster(make_df(spark, "professional_id string", ids), f"{tmp_path}/roster")
    assert_same_rows(read_dataset(spark, f"{tmp_path}/roster").fillna(""), ids)


def test_dataset_written_with_input_time_format_is_valid_input(spark, tmp_path):
    events = make_events_df(spark, {("org", "007", "2020-01-01"): 2}).withColumn(
        "event_type", lit("two\nlines")
    )
    write_dataset(events, f"{tmp_path}/log", INPUT_TIME_FORMAT)
    assert_same_rows(
        cast_valid_events(scan_events_csv(spark, f"{tmp_path}/log")),
        collect_tuples(events),
    )


@pytest.mark.parametrize("budget", [300, Fraction(1, 10), Fraction(1)])
def test_settings_round_trip(spark, tmp_path, budget):
    settings = WaveSettings(budget, Period(date(2022, 1, 1), datetime(2024, 4, 1, 18)))
    saved = read_settings(
        spark, write_settings(spark, settings, f"{tmp_path}/settings.json")
    )
    assert saved == settings and type(saved.number_of_samples) is type(budget)


@pytest.mark.parametrize(
    "change",
    [{"number_of_samples": 2.5}, {"number_of_samples": -1}, {"end_period": None}],
)
def test_invalid_settings_are_rejected(spark, tmp_path, change):
    valid_settings = {
        "number_of_samples": 3,
        "start_period": "2022-01-01",
        "end_period": "2024-04-01",
    }
    (tmp_path / "settings.json").write_text(json.dumps(valid_settings | change))
    with pytest.raises(ValueError, match="settings"):
        read_settings(spark, f"{tmp_path}/settings.json")


def test_failed_commit_leaves_store_unchanged(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    df = spark.range(3)
    assert store.commit("first", left=df, right=df)
    files_before = snapshot_files(tmp_path)
    with pytest.raises(PySparkException):
        store.commit(
            "second",
            left=df,
            right=df.select(raise_error("stop").cast("long").alias("id")),
        )
    assert not store.commit("first", left=df, right=df)
    assert snapshot_files(tmp_path) == files_before
    assert store.commit("second", left=df, right=df) and store.read("left").count() == 6


def test_compaction_limits_directories_read_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    monkeypatch.setattr(store_module, "MERGE_PARTS", 3)
    for batch_id in range(1, 31):
        store, df = BatchStore(spark, str(tmp_path), compacted=["ids"]), spark.range(
            batch_id, batch_id + 1, 1, 1
        )
        if batch_id == 27:
            with monkeypatch.context() as patch, pytest.raises(InterruptedError):
                patch.setattr(Location, "write_json", interrupt)
                store.commit(f"load-{batch_id}", ids=df)
        assert store.commit(f"load-{batch_id}", ids=df) and not store.commit(
            "load-1", ids=df
        )
        assert (
            len({file.rpartition("/")[0] for file in store.read("ids").inputFiles()})
            <= 6
        )
    for reader in (store, BatchStore(spark, str(tmp_path))):
        assert_same_rows(reader.read("ids"), [(batch_id,) for batch_id in range(1, 31)])


def test_discard_rejects_path_not_created_by_current_run(spark, tmp_path):
    with pytest.raises(PermissionError):
        Location(spark, str(tmp_path)).discard()
    assert tmp_path.exists()


@pytest.mark.parametrize("rewrite_every", [1, 2])
def test_history_table_merges_each_load_once(spark, tmp_path, rewrite_every):
    def make_row(
        professional_id: str | None, event_day: int | None, load_day: int
    ) -> tuple:
        return (
            "org",
            professional_id,
            "2020",
            event_day and datetime(2023, 1, event_day),
            date(2023, 2, load_day),
        )

    loads = {
        "one": [
            make_row("a", 5, 1),
            make_row("a", 5, 1),
            make_row("b", None, 1),
            make_row(None, 5, 1),
        ],
        "two": [make_row("a", 2, 2), make_row("c", 9, 2)],
        "three": [],
        "four": [make_row("a", 7, 4)],
    }
    table = HistoryTable(spark, str(tmp_path), rewrite_every)
    schema = f"{EVENT_SCHEMA}, loaded_on date"
    merged = [
        table.merge(name, make_df(spark, schema, loads[name]))
        for name in ("one", "two", "one", "three", "four")
    ]
    assert merged == [True, True, False, True, True]
    assert_same_rows(
        table.read(),
        [
            (
                "org",
                "a",
                "2020",
                4,
                datetime(2023, 1, 2),
                datetime(2023, 1, 7),
                date(2023, 2, 4),
            ),
            ("org", "b", "2020", 1, None, None, date(2023, 2, 1)),
            (
                "org",
                "c",
                "2020",
                1,
                datetime(2023, 1, 9),
                datetime(2023, 1, 9),
                date(2023, 2, 2),
            ),
        ],
    )


def test_interrupted_publish_writes_no_shared_output_and_can_resume(
    spark, odd, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(publish.Location, "write_json", interrupt)
        delivery.publish_audited_releases(spark, odd.folder, str(tmp_path))
    assert not (tmp_path / "shared").exists()

    audit_results = collect_records(
        delivery.publish_audited_releases(spark, odd.folder, str(tmp_path))
    )
    published_ids = {run.run_id for run in audit_results if run.published}
    assert json.loads((tmp_path / "shared/manifest.json").read_text()) == {
        "published_runs": len(published_ids)
    }
    rows = [
        tuple(vars(row).values())
        for row in odd.rows("delivered_events")
        if row.run_id in published_ids
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shared/datasets").drop("key_block"), rows
    )
    run_df = fetch_keyed(spark, f"{tmp_path}/shared/datasets", "run_id", rows[0][0])
    assert_same_rows(run_df, [row for row in rows if row[0] == rows[0][0]])
    lines = [
        line
        for part in (tmp_path / "private/arguments").glob("*.json")
        for line in part.read_text().splitlines()
    ]
    run_dates = {
        run.run_id: run.run_date.isoformat()
        for run in odd.rows("past_runs")
        if run.run_id in published_ids
    }
    assert {
        record["run_id"]: record["run_date"] for record in map(json.loads, lines)
    } == run_dates


def test_republish_rejects_changed_runs_or_rows(spark, odd, tmp_path):
    def publish_runs(runs: publish.PastRuns) -> int:
        exclusions = tables.read("exclusions")
        events = tables.read("care_events")
        return publish.publish_valid_runs(
            runs, exclusions, events, str(tmp_path)
        ).count()

    tables = Tables(spark, odd.folder)
    past_runs = publish.PastRuns(
        *map(
            tables.read,
            ("past_runs", "past_quotas", "past_rosters", "delivered_events"),
        )
    )
    assert publish_runs(past_runs) == publish_runs(past_runs) == past_runs.runs.count()
    extended_runs = past_runs.runs.union(
        past_runs.runs.withColumn("run_id", col("run_id") + 10**9)
    )
    for change in (
        {"runs": extended_runs},
        {"deliveries": past_runs.deliveries.withColumn("detail", lit("edited"))},
    ):
        with pytest.raises(ArgumentsChangedError):
            publish_runs(replace(past_runs, **change))


def test_updates_can_be_fetched_by_study_and_withheld_rows_stay_private(
    spark, odd, tmp_path
):
    updates = collect_tuples(
        delivery.deliver_study_updates(spark, odd.folder, str(tmp_path))
    )
    study_df = fetch_keyed(spark, f"{tmp_path}/shared/updates", "study_id", 1)
    assert_same_rows(study_df, [row for row in updates if row[0] == 1])
    registered_ids = {
        (entry.entity, entry.original_id) for entry in odd.rows("id_registry")
    } | {("organization", None)}
    withheld_rows = collect_records(spark.read.parquet(f"{tmp_path}/private/held_back"))
    id_pairs = [
        {("organization", row.organization_id), ("professional", row.professional_id)}
        for row in withheld_rows
    ]
    assert withheld_rows and not any(pair <= registered_ids for pair in id_pairs)


def test_withdrawal_deletes_rows_from_disk_and_is_idempotent(spark, odd, tmp_path):
    report = collect_records(
        delivery.withdraw_excluded_professionals(spark, odd.folder, str(tmp_path))
    )
    on_disk_df = spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    assert (
        on_disk_df.count()
        == sum(run.rows_after for run in report)
        < sum(run.rows_before for run in report)
    )
    files_before = snapshot_files(tmp_path)
    rerun_report = collect_records(
        delivery.withdraw_excluded_professionals(spark, odd.folder, str(tmp_path))
    )
    assert (
        not any(run.rows_removed for run in rerun_report)
        and snapshot_files(tmp_path) == files_before
    )


def test_withdrawal_rewrites_only_affected_partitions_and_reports_superseded_ones(
    spark, tmp_path, caplog
):
    rows = [(1, "stays"), (2000, "stays"), (2000, "goes"), (4000, "goes")]
    DeliveryArchive(
        spark,
        str(tmp_path),
        initial=make_df(spark, "run_id bigint, professional_id string", rows),
    )
    files_before = snapshot_files(tmp_path)
    archive = DeliveryArchive(spark, str(tmp_path))
    empty_registry = make_df(spark, REGISTRY_SCHEMA, [])
    archive.withdraw(
        make_df(spark, "professional_id string", [("goes",)]), empty_registry
    )
    assert_same_rows(archive.read(), rows[:2])
    assert [
        partition.name for partition in (tmp_path / "00000002").glob("key_block=*")
    ] == ["key_block=1"]
    assert archive.superseded_blocks() == [
        f"{tmp_path}/00000001/key_block={block_id}" for block_id in (1, 3)
    ]
    assert (
        str(archive.superseded_blocks()) in caplog.text
        and files_before.items() < snapshot_files(tmp_path).items()
    )

    archive.withdraw(
        make_df(spark, "professional_id string", [("stays",)]), empty_registry
    )
    assert collect_tuples(archive.read()) == []
