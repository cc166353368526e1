import hashlib
import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohort_release.jobs import draws
from cohort_release.model import EVENT_TYPES
from cohort_release.operators import balance, draw
from cohort_release.operators.allocation import allocate_budget, allocate_systematic
from cohort_release.operators.histories import history_length, stratum_stats
from cohort_release.sources.files import Location
from tests.support import brute_force
from tests.support.tables import (
    assert_same_rows,
    make_events_df,
    make_df,
    collect_records,
    collect_tuples,
)

STRATA_SCHEMA = "organization_id string, professional_cohort string, bucket_size bigint, avg_history_length double"


@pytest.mark.parametrize(
    ("strata", "budget", "grants"),
    [
        pytest.param(
            {"a": (6, 3), "b": (3, 9), "c": (1, 50)},
            5,
            {"a": 3, "b": 2},
            id="last stratum dropped",
        ),
        pytest.param(
            {"a": (5, 2), "b": (5, 7)},
            3,
            {"b": 2, "a": 1},
            id="more active first, last trimmed",
        ),
        pytest.param(
            {"a": (14, 9), "b": (12, 3), "c": (12, 2), "d": (12, 1)},
            25,
            {"a": 8, "b": 6, "c": 6, "d": 5},
            id="in doubles",
        ),
        pytest.param(
            {"a": (1, 4), "b": (1, 4), "c": (2, 4)},
            2,
            {"c": 1, "a": 1},
            id="larger first, then by name",
        ),
        pytest.param({"a": (6, 3), "b": (3, 9)}, 20, {"a": 6, "b": 3}, id="everyone"),
        pytest.param({"a": (21, 1)}, Fraction(1, 10), {"a": 3}, id="a share"),
        pytest.param({"a": (6, 3)}, 0, {}, id="nobody"),
    ],
)
def test_allocation(spark, any_size, strata, budget, grants):
    df = make_df(
        spark,
        STRATA_SCHEMA,
        [(name, "2020", size, float(mean)) for name, (size, mean) in strata.items()],
    )
    allocation = allocate_budget(df, budget).select(
        "priority", "organization_id", "expected_samples"
    )
    assert_same_rows(
        allocation,
        [(priority, *quota) for priority, quota in enumerate(grants.items(), start=1)],
    )


def test_negative_budget_raises(spark):
    with pytest.raises(ValueError, match="negative"):
        allocate_budget(make_df(spark, STRATA_SCHEMA, []), -1)


def test_systematic_allocation_is_proportional_on_average(spark):
    sizes = {"a": 1, "b": 3, "c": 1}
    strata = make_df(
        spark,
        STRATA_SCHEMA,
        [(name, "2020", size, 1.0) for name, size in sizes.items()],
    )
    # Find one seed for each of the five possible start offsets.
    seeds = {
        int(hashlib.sha256(f"start|{seed}".encode()).hexdigest()[:15], 16) % 5: seed
        for seed in range(50)
    }
    total_quotas = Counter()
    for seed in seeds.values():
        quotas = dict(
            collect_tuples(
                allocate_systematic(strata, 2, seed).select(
                    "organization_id", "expected_samples"
                )
            )
        )
        assert sum(quotas.values()) == 2
        total_quotas.update(quotas)
    assert total_quotas == {name: 2 * size for name, size in sizes.items()}


names = st.sampled_from([None, "", "a", "A", "b|c", "ｚ", "𝒜"])
history_lengths_strategy = st.dictionaries(
    st.tuples(names, names, names), st.integers(1, 3), min_size=15
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(history_lengths_strategy, st.integers(1, 20), st.integers(0, 99))
def test_seeded_draw_matches_brute_force_for_any_partitioning(
    spark, lengths, budget, seed
):
    events = make_events_df(spark, lengths)
    roster = draw.draw_roster(
        history_length(events.repartition(seed % 5 + 1)), budget, seed
    )
    expected = brute_force.draw_seeded_sample(collect_records(events), budget, seed)
    assert_same_rows(
        roster.select("organization_id", "professional_id", "professional_cohort"),
        expected,
    )


def test_every_pair_in_stratum_is_equally_likely(spark, any_size):
    histories = history_length(
        make_events_df(spark, {("org", f"p{n}", "2020"): 1 + 9 * n for n in range(5)})
    )
    rosters = draw.draw_per_seed(
        histories, allocate_budget(stratum_stats(histories), 2), range(1000)
    )
    sampled = sorted(collect_tuples(rosters.select("seed", "professional_id")))
    pair_counts = Counter(
        (first[1], second[1])
        for first, second in zip(sampled[::2], sampled[1::2], strict=True)
    )
    # 27.9 is the 99.9th percentile of chi-squared with nine degrees of freedom.
    assert (
        len(pair_counts) == 10
        and sum((count - 100) ** 2 / 100 for count in pair_counts.values()) < 27.9
    )


def test_draw_stratum_filters_pool_by_arbitrary_columns(spark, any_size):
    lengths = {(f"org-{n % 3}", f"p{n}", f"202{n % 2}"): 1 + n % 4 for n in range(40)}
    histories = history_length(make_events_df(spark, lengths))
    pool_filter = {"professional_cohort": "2020", "history_length": 3}
    sample = collect_records(draw.draw_stratum(histories, pool_filter, 7))
    assert sorted(row.slot for row in sample) == list(range(1, 8))
    assert {int(row.professional_id[1:]) % 4 for row in sample} == {2}
    with pytest.raises(ValueError, match="pool of 10"):
        draw.draw_stratum(histories, pool_filter, 11)


def test_draw_defaults_to_largest_stratum(spark, odd):
    sample = collect_records(draws.draw_from_stratum(spark, odd.folder))
    stratum, pool = max(
        brute_force.strata(odd.rows("care_events")).items(),
        key=lambda item: len(item[1]),
    )
    assert sorted(row.slot for row in sample) == list(
        range(1, math.ceil(len(pool) / 10) + 1)
    )
    assert len({row.professional_id for row in sample}) == len(sample)
    for row in sample:
        assert (row.organization_id, row.professional_cohort, row.pool_size) == (
            *stratum,
            len(pool),
        )
        assert row.history_length == pool[row.professional_id]


def assert_quotas_filled(sample: list, strata: dict, budget: int) -> None:
    quotas = brute_force.allocate_quotas(strata, budget)
    slots = [
        (*stratum, slot + 1)
        for stratum, quota in quotas.items()
        for slot in range(quota)
    ]
    assert_same_rows(
        [(row.organization_id, row.professional_cohort, row.slot) for row in sample],
        slots,
    )
    assert (
        len(
            {
                (row.organization_id, row.professional_cohort, row.professional_id)
                for row in sample
            }
        )
        == budget
    )
    for row in sample:
        assert (
            row.history_length
            == strata[row.organization_id, row.professional_cohort][row.professional_id]
        )


def test_unseeded_draws_fill_every_quota_and_differ(spark, odd):
    strata = brute_force.strata(
        brute_force.filter_eligible_events(odd.rows("care_events"))
    )
    first, second = (
        collect_records(draws.draw_stratified(spark, odd.folder)) for _ in range(2)
    )
    assert_quotas_filled(first, strata, math.ceil(sum(map(len, strata.values())) / 10))
    assert {row.professional_id for row in first} != {
        row.professional_id for row in second
    }


def test_sampled_fraction_of_professionals_is_saved_with_complete_histories(
    spark, odd, tmp_path
):
    result = collect_records(
        draws.draw_share_of_professionals(spark, odd.folder, str(tmp_path), seed=5)
    )
    events = brute_force.filter_eligible_events(
        odd.rows("care_events"),
        without=[row.professional_id for row in odd.rows("exclusions")],
    )
    counts = Counter(
        event.professional_id for event in events if event.professional_id is not None
    )
    assert {row.professional_id: row.event_count for row in result} == counts
    assert all(row.saved_events == row.event_count * row.drawn for row in result)
    sampled_ids = {row.professional_id for row in result if row.drawn}
    assert abs(len(sampled_ids) - len(counts) / 10) <= 1.5 * math.sqrt(len(counts))
    expected = [
        tuple(vars(event).values())
        for event in events
        if event.professional_id in sampled_ids
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/private/sample"), expected)


def test_accepted_roster_is_saved_with_its_seed(spark, small, tmp_path):
    (trial,) = collect_records(
        draws.redraw_until_close(spark, small.folder, str(tmp_path)).filter("accepted")
    )
    roster = collect_records(spark.read.parquet(f"{tmp_path}/private/roster"))
    assert {row.seed for row in roster} == {trial.seed}
    assert np.mean([row.history_length for row in roster]) == pytest.approx(
        trial.sampled_mean
    )
    assert Location(spark, f"{tmp_path}/private/outcome.json").read_json() == {
        "accepted": True,
        "seed": trial.seed,
    }


def test_no_seed_is_accepted_when_no_draw_is_within_tolerance(spark):
    histories = history_length(
        make_events_df(spark, {("org", "idle", "2020"): 1, ("org", "busy", "2020"): 99})
    )
    trials, seed = balance.search_seeds(
        histories, allocate_budget(stratum_stats(histories), 1)
    )
    assert seed is None
    assert_same_rows(
        trials.select("seed", "accepted"),
        [(trial_seed, False) for trial_seed in range(1, 21)],
    )


def test_balanced_draw_preserves_quotas_and_reduces_imbalance(spark, odd):
    roster = collect_records(draws.draw_balanced_sample(spark, odd.folder))
    events = brute_force.filter_eligible_events(
        odd.rows("care_events"),
        without=[row.professional_id for row in odd.rows("exclusions")],
    )
    assert_quotas_filled(roster, brute_force.strata(events), 300)

    lengths = brute_force.history_lengths(events)
    deciles = np.percentile(list(lengths.values()), range(10, 100, 10))

    def compute_proportions(histories: set) -> np.ndarray:
        decile_counts = np.bincount(
            [(lengths[history] > deciles).sum() for history in histories], minlength=10
        )
        selected = (
            e
            for e in events
            if (e.organization_id, e.professional_id, e.professional_cohort)
            in histories
        )
        type_counts = np.bincount(
            [
                [*EVENT_TYPES, event.event_type].index(event.event_type)
                for event in selected
            ],
            minlength=6,
        )
        return np.concatenate(
            [decile_counts / decile_counts.sum(), type_counts / type_counts.sum()]
        )

    def compute_imbalance(histories) -> float:
        return (
            (compute_proportions(set(histories)) - compute_proportions(set(lengths)))
            ** 2
        ).sum()

    before = compute_imbalance(brute_force.draw_seeded_sample(events, 300))
    after = compute_imbalance(
        (row.organization_id, row.professional_id, row.professional_cohort)
        for row in roster
    )
    assert (roster[0].imbalance_before, roster[0].imbalance_after) == pytest.approx(
        (before, after)
    )
    assert after < before / 5
    expected_outcome = (
        (True, "tolerance") if after <= 1e-4 else (False, "no_helpful_swap")
    )
    assert (roster[0].balanced, roster[0].stopped_by) == expected_outcome
