"""Tests for replacement draws and token recovery, using synthetic rows whose results can be verified by hand."""

from datetime import timedelta

from cohort_release.model import REGISTRY_SCHEMA
from cohort_release.operators.histories import history_length
from cohort_release.operators.repairs import draw_replacements, recover_tokens
from cohort_release.sources.tables import SCHEMAS
from tests.support.tables import (
    EVENT_SCHEMA,
    NOON,
    assert_same_rows,
    make_events_df,
    make_df,
)


def test_replacements_are_sampled_from_same_stratum_until_exhausted(spark, any_size):
    stratum_members = [
        "left-first",
        "left-later",
        "stayed",
        "registered",
        "excluded",
        "free",
    ]
    lengths = {
        **{("org", professional_id, "2020"): 2 for professional_id in stratum_members},
        ("other-org", "stranger", "2020"): 1,
    }
    draws = [(1, "left-first"), (1, "left-first"), (1, "stayed"), (2, "left-later")]
    result = draw_replacements(
        history_length(make_events_df(spark, lengths)),
        make_df(
            spark,
            SCHEMAS["past_rosters"],
            [
                (run_id, "org", professional_id, "2020")
                for run_id, professional_id in draws
            ],
        ),
        make_df(
            spark,
            "professional_id string",
            [("left-first",), ("left-later",), ("excluded",), (None,)],
        ),
        make_df(
            spark,
            REGISTRY_SCHEMA,
            [("professional", "registered", "t"), ("organization", "free", "u")],
        ),
    )
    expected = [
        (1, "org", "2020", "left-first", "free", 2),
        (2, "org", "2020", "left-later", None, None),
    ]
    assert_same_rows(result, expected)


def test_token_is_recovered_only_if_timestamps_match_one_unregistered_professional(
    spark, any_size
):
    def make_event_log(offsets_by_id: dict[str | None, list[int]]):
        event_times = [
            (professional_id, NOON + timedelta(seconds=offset))
            for professional_id in offsets_by_id
            for offset in offsets_by_id[professional_id]
        ]
        rows = [
            ("org", professional_id, "2020", ts, "message_sent")
            for professional_id, ts in event_times
        ]
        return make_df(spark, f"{EVENT_SCHEMA}, event_type string", rows)

    events_df = make_event_log({"a": [1, 1, 2, 9], "b": [3, 9], "c": [4], None: [1]})
    deliveries_df = make_event_log(
        {
            "t1": [1, 1, 2, 9],
            "t2": [2, 3],
            "t3": [8, 9],
            "t4": [4],
            "b": [3],
            "known": [4],
            None: [1],
        }
    )
    registry_df = make_df(
        spark,
        REGISTRY_SCHEMA,
        [("professional", "c", "known"), ("organization", "org", "t1")],
    )
    assert_same_rows(
        recover_tokens(deliveries_df, events_df, registry_df),
        [
            ("t1", "recovered", "a", 2),
            ("t2", "ambiguous", None, 2),
            ("t3", "no_evidence", None, 0),
            ("t4", "has_other_token", "c", 1),
            ("b", "original_id", "b", 1),
        ],
    )
