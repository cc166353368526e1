"""Tests for the operators that distribute large and skewed data across tasks, and for their query plans."""

import random
import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, repeat, spark_partition_id

from cohort_release.errors import AuditError
from cohort_release.functions.hashing import checksum
from cohort_release.jobs import eligibility, strata
from cohort_release.operators import joins
from cohort_release.operators.audits import checksums, require_audits_pass
from cohort_release.operators.components import connected_components
from cohort_release.operators.deliveries import get_study_updates
from cohort_release.operators.draw import draw_roster
from cohort_release.operators.histories import history_length
from cohort_release.operators.ordering import running_totals
from cohort_release.operators.pseudonyms import PseudonymizedEvents
from cohort_release.operators.timeline import Timeline
from cohort_release.session import checkpoint, empty_table
from cohort_release.sources.tables import Tables
from tests.support.tables import (
    assert_same_rows,
    make_events_df,
    make_df,
    collect_tuples,
)


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def no_help_from_spark(spark):
    """Disable automatic broadcast joins and AQE so that only the library handles skew."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, any_size, how):
    rows = [(n % 2, key) for n in range(50) for key in ("hot", None, "absent", f"k{n}")]
    df = make_df(spark, "n int, key string", rows)
    lookup_df = make_df(
        spark,
        "key string, value int",
        [("hot", 1), ("hot", 2), ("k3", 3), (None, 4), ("unused", 5)],
    )
    joined_df = joins.join_lookup(df.repartition(5), lookup_df, "key", how)
    assert joined_df.columns[:2] == ["n", "key"]
    assert_same_rows(
        joined_df,
        collect_tuples(df.join(lookup_df, "key", how).select(joined_df.columns)),
    )


@pytest.mark.parametrize("hot_key", ["'0'", "string(NULL)"])
def test_duplicate_hot_key_rows_are_spread_across_partitions(
    spark, as_if_huge, no_help_from_spark, hot_key
):
    df = spark.range(0, 6400, numPartitions=64).selectExpr(
        f"if(id % 2 = 0, {hot_key}, string(id)) AS key"
    )
    lookup_df = spark.range(6400).selectExpr("string(id) AS key", "id")
    row_counts = collect_tuples(
        joins.join_lookup(df, lookup_df, "key", "left")
        .groupBy(spark_partition_id())
        .count()
    )
    assert sum(count for _, count in row_counts) == 6400
    assert max(count for _, count in row_counts) < 6400 / 4


def test_lookup_is_broadcast_only_when_measured_size_is_small(
    spark, no_help_from_spark, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    df = spark.range(10)
    narrow_df, wide_df = (
        df.withColumn("text", repeat(lit("x"), width)) for width in (10, 2000)
    )
    assert "BroadcastHashJoin Inner" in get_query_plan(
        joins.join_lookup(df, narrow_df, "id"), capsys
    )
    assert "SortMergeJoin Inner" in get_query_plan(
        joins.join_lookup(df, wide_df, "id"), capsys
    )


def test_lookup_is_not_broadcast_when_uncompressed_size_is_large(
    spark, monkeypatch, tmp_path, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000_000)
    spark.range(20_000).withColumn("text", repeat(lit("x"), 500)).write.parquet(
        f"{tmp_path}/table"
    )
    joined_df = joins.join_lookup(
        spark.range(10), spark.read.parquet(f"{tmp_path}/table"), "id", "left"
    )
    assert "Broadcast" not in get_query_plan(joined_df, capsys)


def test_prefilter_applies_only_when_keys_can_be_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "ONE_TASK_BYTES", -1)
    df = spark.range(100)
    keys_df = spark.range(50, 150)
    assert_same_rows(
        joins.prefilter_by_keys(df, keys_df), [(n,) for n in range(50, 100)]
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    assert joins.prefilter_by_keys(df, keys_df) is df


def test_split_by_large_registry_scans_log_three_times(
    spark, odd, as_if_huge, no_help_from_spark
):
    tables = Tables(spark, odd.folder)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    log = tables.read("care_events")
    split = PseudonymizedEvents(
        log.mapInArrow(count_rows, log.schema), tables.read("id_registry")
    )
    assert (
        len(collect_tuples(split.releasable())) + len(collect_tuples(split.held_back()))
        == log.count()
        == rows_read.value / 3
    )


def test_large_registry_join_shuffles_log_once_for_both_ids(
    spark, odd, as_if_huge, no_help_from_spark, capsys
):
    tables = Tables(spark, odd.folder)
    released_df = PseudonymizedEvents(
        tables.read("care_events"), tables.read("id_registry")
    ).releasable()
    assert (
        len(
            re.findall(
                r"^\(\d+\) SortMergeJoin",
                get_query_plan(released_df, capsys),
                re.MULTILINE,
            )
        )
        == 1
    )


def test_open_ended_periods_cost_no_more_than_short_ones(spark):
    bounds = [
        (date(1, 1, 1), date(9999, 12, 31)),
        (date(2023, 4, 4), date(9999, 12, 31)),
        (date.min, date(2023, 4, 4)),
    ]
    timeline = Timeline(make_df(spark, "start_period date, end_period date", bounds))
    spells = timeline.spells(
        make_events_df(spark, {("org", "p", "2020"): 3}), ["professional_id"]
    )
    assert_same_rows(
        timeline.by_period(spells), [("p", *period, 3) for period in bounds[:2]]
    )


def test_study_updates_avoid_join_explosion_on_hot_key(spark):
    # Sized so that pairing every event with every study would yield ten billion rows; only one study is due updates.
    num_rows, num_studies = 500_000, 20_000
    events = spark.range(num_rows).selectExpr(
        "'busy' AS professional_id",
        "TIMESTAMP_NTZ '2023-06-01 12:00' AS ts",
        "DATE '2023-06-02' AS loaded_on",
    )
    runs = spark.range(num_studies).selectExpr(
        "id AS run_id",
        "id AS study_id",
        "DATE '2024-02-01' AS run_date",
        "DATE '2022-01-01' AS start_period",
        "if(id = 7, DATE '2023-01-01', DATE '2024-01-01') AS end_period",
    )
    rosters = runs.selectExpr("run_id", "'busy' AS professional_id")
    updates = get_study_updates(
        events, runs, rosters, rosters.limit(0), date(2024, 7, 1)
    )
    assert_same_rows(
        updates.groupBy("study_id", "reason").count(), [(7, "newer", num_rows)]
    )


def test_running_totals_span_partition_boundaries(spark, no_help_from_spark):
    totals = running_totals(
        spark.range(1000), [desc("id")], {"place": lit(1), "total": col("id")}
    )
    assert_same_rows(totals, [(n, 1000 - n, sum(range(n, 1000))) for n in range(1000)])


def test_connected_components_labels_chains_and_stars_with_min_node(spark):
    chain = random.Random(4).sample(range(100, 300), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((90, leaf) for leaf in range(10, 90)),
        (1, 2),
        (2, 3),
        (1, 3),
    ]
    labels = connected_components(
        make_df(spark, "high int, low int", [(max(edge), min(edge)) for edge in edges])
    )
    components = [range(100, 300), range(10, 91), range(1, 4)]
    assert_same_rows(
        labels,
        [(node, component[0]) for component in components for node in component[1:]],
    )


def test_connected_components_converges_on_very_long_chain(spark):
    chain = spark.range(1, 3000).selectExpr("id AS high", "id - 1 AS low")
    assert_same_rows(connected_components(chain).groupBy("low").count(), [(0, 2999)])


def test_lookup_join_handles_inflated_size_estimate(spark):
    lookup_df = spark.range(3, numPartitions=1)
    for _ in range(13):
        lookup_df = checkpoint(lookup_df.join(lookup_df, "id"))
    assert_same_rows(joins.join_lookup(spark.range(2), lookup_df, "id"), [(0,), (1,)])


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd, capsys):
    filter_plan = get_query_plan(
        eligibility.filter_eligible_events(spark, odd.folder), capsys
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts,.*LessThanOrEqual\(ts,", filter_plan
    )
    count_plan = get_query_plan(strata.history_lengths(spark, odd.folder), capsys)
    assert (
        "ReadSchema: struct<organization_id:string,professional_id:string,professional_cohort:string>"
        in count_plan
    )
    assert "partial_count" in count_plan and "Python" not in count_plan


def test_spark_job_count_does_not_grow_with_strata(spark, no_help_from_spark):
    def count_jobs(strata_count: int) -> int:
        events = make_events_df(
            spark, {(f"org-{n % strata_count}", f"p{n}", "2020"): 1 for n in range(400)}
        )
        spark.sparkContext.setJobGroup(f"draw-{strata_count}", "a stratified draw")
        assert draw_roster(history_length(events), 300).count() == 300
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"draw-{strata_count}")
        )

    assert count_jobs(200) <= count_jobs(2) + 1


def test_batched_audits_are_reported_separately(spark):
    key_counts = spark.range(100, numPartitions=5).groupBy(col("id") % 97).count()
    passing_audits = {
        "triples": key_counts.filter("count > 2"),
        "nothing": empty_table(spark, "id long"),
    }
    require_audits_pass(passing_audits)
    require_audits_pass({"nothing": passing_audits["nothing"]})
    with pytest.raises(AuditError) as exc_info:
        require_audits_pass({**passing_audits, "pairs": key_counts.filter("count > 1")})
    assert str(exc_info.value) == str(AuditError({"pairs": 3}))


def test_batched_checksums_match_individual_checksums(spark):
    tables = [
        spark.range(9),
        empty_table(spark, "id long"),
        make_df(spark, "table string, digest int", [(None, 1)]),
    ]
    assert checksums(*tables) == [df.agg(checksum(df)).first()[0] for df in tables]
    assert checksums(tables[1]) == ["0"]
