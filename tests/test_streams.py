"""Tests that streaming jobs produce correct results with incremental input and a mid-batch failure."""

from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cohort_release.jobs import streams, streams_sql
from cohort_release.plans.registries import StoredRegistry
from cohort_release.sources.store import BatchStore
from cohort_release.streaming import strata
from cohort_release.streaming.feeds import Feed
from cohort_release.streaming.ingest import event_store
from tests.support import brute_force
from tests.support.tables import PlatformTables, assert_same_rows, collect_records


@pytest.fixture
def run_in_parts(spark, odd, tmp_path, monkeypatch):
    """Run a job over three input batches. The second fails after its first write, before Spark checkpoints it."""
    original_commit = BatchStore.commit

    def commit_then_fail(store, *args, **tables):
        original_commit(store, *args, **tables)
        raise InterruptedError

    def run(job, table: str):
        platform = PlatformTables(tmp_path / "tables")
        output_dir = str(tmp_path / "output")
        rows = [tuple(vars(row).values()) for row in odd.rows(table)]
        platform.add_file(table, rows[0::3])
        for table_path in Path(odd.folder).iterdir():
            if table_path.stem != table:
                Path(platform.folder, table_path.name).symlink_to(table_path)
        job(spark, platform.folder, output_dir)

        platform.add_file(table, rows[1::3])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(BatchStore, "commit", commit_then_fail)
            job(spark, platform.folder, output_dir)

        platform.add_file(table, rows[2::3])
        return job(spark, platform.folder, output_dir)

    monkeypatch.setattr(strata, "REWRITE_EVERY", 2)
    return run


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            streams.stream_validate_events,
            "raw_events",
            streams_sql.STREAM_VALIDATE_EVENTS_SQL,
        ),
        (
            streams.stream_stratum_stats,
            "care_events",
            streams_sql.STREAM_STRATUM_STATS_SQL,
        ),
        (
            streams.stream_stratum_sample,
            "care_events",
            streams_sql.STREAM_STRATUM_SAMPLE_SQL,
        ),
        (
            streams.stream_pseudonymized_feed,
            "care_events",
            streams_sql.STREAM_PSEUDONYMIZED_FEED_SQL,
        ),
        (
            streams.stream_release_guard,
            "delivered_events",
            streams_sql.STREAM_RELEASE_GUARD_SQL,
        ),
    ],
    ids=["validation", "stratum statistics", "stratum sample", "feed", "guard"],
)
def test_restarted_stream_matches_batch_result(odd, run_in_parts, job, table, sql):
    odd.assert_matches_sql(run_in_parts(job, table), sql)


def test_tokens_are_stable_across_restart(spark, odd, tmp_path, run_in_parts):
    result = run_in_parts(streams.stream_register_ids, "care_events")
    odd.assert_matches_sql(result, streams_sql.STREAM_REGISTER_IDS_SQL)
    feed = Feed(spark, f"{tmp_path}/output")
    entries = collect_records(StoredRegistry(spark, feed.registry_folder).read())
    tokens = {(entry.entity, entry.original_id): entry.token for entry in entries}
    rows = [tuple(vars(event).values()) for event in odd.rows("care_events")]
    expected = [
        (
            tokens.get(("organization", row[0])),
            tokens.get(("professional", row[1])),
            *row[2:],
        )
        for row in rows
    ]
    assert_same_rows(feed.shared_rows(), expected)


def test_each_valid_export_is_loaded_exactly_once(spark, odd, tmp_path, run_in_parts):
    result = run_in_parts(streams.stream_export_files, "export_files")
    load_log, events = brute_force.load_exports(odd.rows("export_files"))
    ids_by_day_and_type = defaultdict(list)
    for event in events:
        ids_by_day_and_type[event.ts.date(), event.event_type].append(
            event.professional_id
        )
    assert_same_rows(
        result,
        [(*key, len(ids), len(set(ids))) for key, ids in ids_by_day_and_type.items()],
    )
    quarantine = event_store(spark, f"{tmp_path}/output").read("quarantine")
    assert quarantine.count() == sum(status != "loaded" for _, status, _ in load_log)
