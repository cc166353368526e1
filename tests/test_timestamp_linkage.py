"""Tests for linkage risk from exact timestamps, using a small synthetic dataset with edge cases."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import length

from cohort_release.operators import exposure, joins
from cohort_release.session import stored
from tests.support.tables import NOON, assert_same_rows, make_df

SCHEMA = "professional_id string, professional_cohort string, ts timestamp_ntz, event_type string"
ONE, TWO, THREE = (NOON + timedelta(hours=hours) for hours in (1, 2, 3))
NULL_JOIN_KEYS = [(None, ONE, "call"), ("2020", None, "call"), ("2020", ONE, None)]
LOGGED_EVENTS = [
    *[("p1", "2020", NOON, "call")] * 2,
    (None, "2020", NOON, "call"),
    ("p1", "2020", ONE, "call"),
    ("p2", "2020", ONE, "call"),
    ("p2", "2020", TWO, "note"),
    (None, "2020", THREE, "call"),
    ("", "", THREE, ""),
    *[("p3", *join_key) for join_key in NULL_JOIN_KEYS],
]
DELIVERED_EVENTS = [
    *[(1, "t1", "2020", NOON, "call")] * 2,
    (1, "t1", "2020", ONE, "call"),
    (1, "t1", "2020", THREE, "call"),
    (2, "t1", "2020", NOON, "call"),
    (2, "t1", "2020", TWO, "note"),
    (2, "t2", "202", NOON, "0call"),
    (2, "", "", THREE, ""),
    (2, None, "2020", NOON, "call"),
    *[(2, "t3", *join_key) for join_key in NULL_JOIN_KEYS],
]
EXPECTED_RISKS = [
    (1, "t1", 3, 1, 1, 1, True),
    (2, "t1", 2, 0, 2, 2, False),
    (2, "t2", 1, 1, 0, 0, False),
    (2, "", 1, 0, 1, 1, True),
    (2, "t3", 0, 0, 0, 0, False),
]


@pytest.fixture
def tables(spark):
    return make_df(spark, f"run_id bigint, {SCHEMA}", DELIVERED_EVENTS), stored(
        make_df(spark, SCHEMA, LOGGED_EVENTS), "log"
    )


def test_handles_nulls_duplicates_and_empty_strings(tables, any_size):
    assert_same_rows(exposure.timestamp_linkage_risk(*tables), EXPECTED_RISKS)


def test_log_ids_are_hashed_before_shuffle(tables, capsys):
    exposure.timestamp_linkage_risk(*tables).explain()
    _, _, pre_shuffle_plan = capsys.readouterr().out.partition(
        "partial_min(professional_id"
    )
    assert "xxhash64(professional_id" in pre_shuffle_plan


def test_log_prefiltered_by_small_delivery_is_scanned_once(tables, monkeypatch):
    monkeypatch.setattr(joins, "ONE_TASK_BYTES", -1)
    monkeypatch.setattr(
        exposure,
        "_digests_differ",
        lambda *_: pytest.fail("the log was read a second time"),
    )
    assert_same_rows(exposure.timestamp_linkage_risk(*tables), EXPECTED_RISKS)


def test_distinguishes_professionals_on_hash_collision(tables, monkeypatch):
    monkeypatch.setattr(exposure, "_digest", length)
    assert_same_rows(exposure.timestamp_linkage_risk(*tables), EXPECTED_RISKS)
