"""Tests for how many times a wave scans the event log and its own output, using a small synthetic dataset."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cohort_release import Release, Wave, WaveSettings, extract_wave
from cohort_release.errors import ArgumentsChangedError
from cohort_release.jobs import extraction
from cohort_release.model import EVERYONE
from cohort_release.operators import joins
from tests.support.tables import (
    EVENT_SCHEMA,
    NOON,
    PlatformTables,
    assert_same_rows,
    make_df,
    snapshot_files,
    collect_tuples,
)

LATER = NOON + timedelta(days=1)
EVENTS = [
    *[("org-a", "busy", "2020-01-01", NOON)] * 50,
    *[("org-a", "mover", "2020-01-01", NOON)] * 2,
    ("org-a", "mover", "2021-01-01", NOON),
    ("org-b", "mover", None, NOON),
    (None, "mover", "2020-01-01", LATER),
    ("org-c", "mover", "2020-01-01", None),
    ("org-c", "mover", "2020-01-01", datetime(2019, 1, 1)),
    ("", "", "", LATER),
    (None, "no-stratum", "2020-01-01", NOON),
    ("org-a", None, "2020-01-01", NOON),
]


class ScanCountingLog:
    """An event log that counts how many times it is scanned."""

    def __init__(self, spark):
        self._rows_read = rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        self.events = make_df(spark, EVENT_SCHEMA, EVENTS).mapInArrow(
            count_rows, EVENT_SCHEMA
        )

    @property
    def passes(self) -> float:
        return self._rows_read.value / len(EVENTS)


@pytest.fixture
def log(spark) -> ScanCountingLog:
    return ScanCountingLog(spark)


def test_full_extraction_is_summarized_without_rescanning_dataset(spark, tmp_path):
    platform = PlatformTables(tmp_path / "tables")
    output_dir = str(tmp_path / "release")
    platform.add_file(
        "care_events", [(*event, "message_sent", None, NOON.date()) for event in EVENTS]
    )
    platform.add_file(
        "exclusions",
        [(professional_id, None, None) for professional_id in ("busy", "busy", None)],
    )
    expected = [("mover", 5, 2, NOON, LATER), ("", 1, 1, LATER, LATER)]

    summary_df = extraction.extract_everyone(spark, platform.folder, output_dir)
    assert_same_rows(summary_df, expected)
    assert not any("/shared/dataset/" in file for file in summary_df.inputFiles())
    assert_same_rows(
        extraction.extract_everyone(spark, platform.folder, output_dir), expected
    )

    reloaded_df = Release(spark, output_dir).summarize_units(
        rows=F.count("*"), cohorts=F.count("professional_cohort")
    )
    assert_same_rows(reloaded_df, [("mover", 5, 4), ("", 1, 1)])


def test_large_wave_detects_hot_keys_without_third_scan(
    log, as_if_huge, tmp_path, monkeypatch
):
    salt_counts = set()
    original_with_salts = joins._with_salts

    def record_salt_counts(df, key_hash, hot_keys):
        if "ts" in df.columns:
            salt_counts.update(count for _, count in collect_tuples(hot_keys))
        return original_with_salts(df, key_hash, hot_keys)

    monkeypatch.setattr(joins, "_with_salts", record_salt_counts)
    release = extract_wave(
        log.events, WaveSettings(EVERYONE), str(tmp_path), exclusions=["busy"]
    )
    assert release.dataset.count() == 6
    # The "busy" professional is excluded from the release, but their rows are still shuffled.
    assert salt_counts == {3}
    assert log.passes == 2


@pytest.mark.parametrize("compare", [False, True])
def test_each_restart_scans_log_once_and_rejects_changed_log(
    spark, log, tmp_path, compare
):
    def make_wave(events) -> Wave:
        return Wave(
            events,
            WaveSettings(EVERYONE),
            str(tmp_path),
            exclusions=["busy"],
            compare=compare,
        )

    def assert_restart_rejected(*extra_events: tuple) -> None:
        files_before = snapshot_files(tmp_path)
        for event in extra_events:
            with pytest.raises(ArgumentsChangedError, match="activity_checksum"):
                make_wave(make_df(spark, EVENT_SCHEMA, [*EVENTS, event])).run()
        assert snapshot_files(tmp_path) == files_before

    # Rows outside the period are counted only when compare=True.
    unreleased_event = (None, None, None, None if compare else NOON)
    event_without_token = ("org-new", "mover", "2020-01-01", NOON)
    make_wave(log.events).prepare()
    assert_restart_rejected(unreleased_event, event_without_token)
    assert make_wave(log.events).run().dataset.count() == 6
    assert log.passes == 2
    assert_restart_rejected(unreleased_event)
    make_wave(log.events).run()
    assert log.passes == 3


def test_restart_recounts_log_when_saved_checksum_is_missing_or_mismatched(
    log, tmp_path
):
    extract_wave(log.events, WaveSettings(1), str(tmp_path))
    args_path = tmp_path / "private/arguments.json"
    arguments = {
        name: value
        for name, value in json.loads(args_path.read_text()).items()
        if name != "log_checksum"
    }
    args_path.with_name(".arguments.json.crc").unlink()
    for expected_scans, saved_args in [
        (4, arguments),
        (6, {**arguments, "log_checksum": "1"}),
    ]:
        args_path.write_text(json.dumps(saved_args))
        assert extract_wave(log.events, WaveSettings(1), str(tmp_path)).is_finished
        assert log.passes == expected_scans


def test_zero_sample_wave_restarts_and_rejects_empty_log(log, tmp_path):
    Wave(log.events, WaveSettings(0), str(tmp_path)).prepare()
    with pytest.raises(ArgumentsChangedError):
        extract_wave(log.events.limit(0), WaveSettings(0), str(tmp_path))
    assert extract_wave(log.events, WaveSettings(0), str(tmp_path)).dataset.isEmpty()
