"""Test sketches, weights and fitted models against their error bounds, brute-force results or held-out rows."""

import json
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit, upper

from cohort_release.jobs import comparison, learning
from cohort_release.model import EVENT_TYPES, REGISTRY_SCHEMA
from cohort_release.operators import clustering, estimates, linkage, weighting
from tests.support import brute_force
from tests.support.tables import (
    EVENT_SCHEMA,
    assert_same_rows,
    make_df,
    collect_records,
    collect_tuples,
)


def get_delivered_history_lengths(platform) -> dict[int, list[int]]:
    rows_by_run = defaultdict(list)
    for row in platform.rows("delivered_events"):
        rows_by_run[row.run_id].append(row)
    lengths = {
        run: sorted(brute_force.history_lengths(events).values())
        for run, events in rows_by_run.items()
    }
    return {run: values for run, values in lengths.items() if values}


def test_approximate_deciles_are_within_one_percent_rank_error(spark, odd):
    lengths_by_side = {
        "log": np.array(
            list(brute_force.history_lengths(odd.rows("care_events")).values())
        ),
        "delivered": np.concatenate(list(get_delivered_history_lengths(odd).values())),
    }
    result = collect_records(comparison.approx_history_percentiles(spark, odd.folder))
    assert sorted((row.side, row.percentile) for row in result) == sorted(
        product(lengths_by_side, range(10, 100, 10))
    )
    for row in result:
        lengths = lengths_by_side[row.side]
        assert row.histories == len(lengths) and row.history_length in lengths
        assert 100 * (lengths < row.history_length).mean() <= row.percentile + 1
        assert 100 * (lengths <= row.history_length).mean() >= row.percentile - 1


def test_small_strata_are_counted_exactly(spark, odd):
    strata = brute_force.strata(
        brute_force.filter_eligible_events(odd.rows("care_events"))
    )
    expected = [
        (*stratum, sum(pool.values()), len(pool)) for stratum, pool in strata.items()
    ]
    assert_same_rows(comparison.approx_stratum_sizes(spark, odd.folder), expected)


def test_large_stratum_estimate_is_accurate_and_ignores_duplicates(spark):
    events = spark.range(200_000).selectExpr(
        "'org' AS organization_id",
        "'2020' AS professional_cohort",
        "string(id) AS professional_id",
    )
    approx_size = estimates.approx_stratum_sizes(events).first().approx_size
    assert approx_size == pytest.approx(200_000, rel=0.05)
    assert (
        estimates.approx_stratum_sizes(events.union(events).repartition(3))
        .first()
        .approx_size
        == approx_size
    )


def test_median_confidence_interval_contains_exact_median(spark, odd):
    lengths = get_delivered_history_lengths(odd)
    result = collect_records(comparison.bootstrap_median_history(spark, odd.folder))
    expected = [
        (run, len(values), float(np.median(values))) for run, values in lengths.items()
    ]
    assert_same_rows(
        [(row.run_id, row.histories, row.median_length) for row in result], expected
    )
    for row in result:
        run_lengths = lengths[row.run_id]
        assert (
            min(run_lengths)
            <= row.lower_bound
            <= row.median_length
            <= row.upper_bound
            <= max(run_lengths)
        )


def test_median_confidence_interval_matches_bootstrap_resampling(spark):
    sizes = [1, 2, 3, 4, 7, 20, 101, 400]
    histories = make_df(
        spark,
        "run_id int, history_length bigint",
        [(n, rank + 1) for n in sizes for rank in range(n)],
    )
    rng = np.random.default_rng(3)
    for row in collect_records(estimates.bootstrap_median(histories, ["run_id"])):
        medians = np.median(
            rng.integers(1, row.run_id + 1, (20_000, row.run_id)), axis=1
        )
        assert [row.lower_bound, row.upper_bound] == pytest.approx(
            np.percentile(medians, [2.5, 97.5]), abs=1
        )


def rake(cells: dict[tuple, tuple], sample: set) -> dict[tuple, float]:
    sampled_levels = [{cells[history][axis] for history in sample} for axis in (0, 1)]
    population = [
        cell
        for cell in cells.values()
        if cell[0] in sampled_levels[0] and cell[1] in sampled_levels[1]
    ]
    weights = dict.fromkeys(sample, 1.0)
    for axis in (0, 1) * 20:
        target_totals = Counter(cell[axis] for cell in population)
        weighted_totals = Counter()
        for history, weight in weights.items():
            weighted_totals[cells[history][axis]] += weight
        for history in weights:
            weights[history] *= (
                target_totals[cells[history][axis]]
                / weighted_totals[cells[history][axis]]
            )
    return weights


def test_raked_weights_match_brute_force(spark, odd):
    lengths = brute_force.history_lengths(
        brute_force.filter_eligible_events(odd.rows("care_events"))
    )
    cells = {
        history: (history[2][:4], 1 + (length >= 10) + (length >= 100))
        for history, length in lengths.items()
    }
    roster_ids = {row.professional_id for row in odd.rows("past_rosters")}
    weights = rake(cells, {history for history in cells if history[1] in roster_ids})
    expected = [
        (*history, *cells[history], weight) for history, weight in weights.items()
    ]
    assert_same_rows(comparison.rake_roster_weights(spark, odd.folder), expected)


def test_raking_excludes_levels_missing_from_sample(spark):
    rows = [
        ("a", 1, True),
        ("a", 1, False),
        ("a", 500, False),
        ("b", 20, True),
        ("b", 20, False),
        ("c", 1, False),
    ]
    histories = make_df(
        spark, "year string, history_length bigint, drawn boolean", rows
    )
    raked = weighting.rake_weights(histories, "year", sweeps=2)
    assert_same_rows(raked.select("year", "weight"), [("a", 2.0), ("b", 2.0)])


def test_propensities_match_newton_raphson_fit(spark, odd, tmp_path):
    result = collect_records(
        learning.learn_selection_propensity(spark, odd.folder, str(tmp_path))
    )
    strata = brute_force.strata(
        brute_force.filter_eligible_events(odd.rows("care_events"))
    )
    roster_ids = {row.professional_id for row in odd.rows("past_rosters")}
    expected = [
        (
            organization,
            professional,
            cohort,
            length,
            len(pool),
            professional in roster_ids,
        )
        for (organization, cohort), pool in strata.items()
        for professional, length in pool.items()
    ]
    assert_same_rows([tuple(vars(row).values())[:-1] for row in result], expected)

    features = np.array(
        [[1, math.log(row.history_length), math.log(row.bucket_size)] for row in result]
    )
    labels = np.array([row.drawn for row in result])
    coefficients = np.zeros(3)
    for _ in range(30):
        fitted = 1 / (1 + np.exp(-features @ coefficients))
        coefficients += np.linalg.solve(
            features.T * (fitted * (1 - fitted)) @ features,
            features.T @ (labels - fitted),
        )
    assert [row.propensity for row in result] == pytest.approx(fitted, abs=1e-6)
    saved_coefficients = json.loads((tmp_path / "coefficients.json").read_text())
    assert list(saved_coefficients.values()) == pytest.approx(coefficients, abs=1e-5)


@pytest.mark.parametrize(
    ("outcomes", "expected"),
    [
        ([True, True, True], [1, 1, 1]),
        ([False, False, True], [0, 0, 1]),
        ([True, False, False], [0.5, 0.5, 0]),
    ],
)
def test_propensities_approach_observed_rates_under_separation(
    spark, outcomes, expected
):
    rows = zip([1, 1, 9], [3] * 3, outcomes)
    histories = make_df(
        spark, "history_length bigint, bucket_size bigint, drawn boolean", rows
    )
    propensities = histories.select(weighting.fit_propensity(histories).propensity())
    assert [value for (value,) in collect_tuples(propensities)] == pytest.approx(
        expected, abs=1e-3
    )


@pytest.mark.parametrize("tables", ["odd", "medium"])
def test_activity_clusters_converge_and_fit_no_worse_than_count_buckets(
    spark, request, tmp_path, tables
):
    platform = request.getfixturevalue(tables)
    result = collect_records(
        learning.learn_activity_strata(spark, platform.folder, str(tmp_path))
    )
    type_counts = defaultdict(Counter)
    for event in brute_force.filter_eligible_events(platform.rows("care_events")):
        type_counts[event.professional_id][event.event_type] += 1
    expected = [
        (professional, counts.total())
        for professional, counts in type_counts.items()
        if professional is not None
    ]
    assert_same_rows(
        [(row.professional_id, row.event_count) for row in result], expected
    )

    features = np.log1p(
        [
            [type_counts[row.professional_id][event_type] for event_type in EVENT_TYPES]
            for row in result
        ]
    )

    def compute_centroid_distances(
        clusters: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        labels, assignments = np.unique(clusters, return_inverse=True)
        centroids = [features[clusters == label].mean(axis=0) for label in labels]
        distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        return distances[np.arange(len(assignments)), assignments], distances.min(
            axis=1
        )

    clusters = np.array([row.activity_group for row in result])
    assigned_dist, nearest_dist = compute_centroid_distances(clusters)
    baseline_dist, _ = compute_centroid_distances(
        np.array([min(7, row.event_count.bit_length() - 1) for row in result])
    )
    assert (
        set(clusters) <= set(range(8))
        and (assigned_dist <= nearest_dist + 1e-9).mean() >= 0.95
        and assigned_dist.sum() <= baseline_dist.sum()
    )

    saved_centroids = json.loads((tmp_path / "centres.json").read_text())["centres"]
    predicted_cluster = clustering.nearest_centre(
        lit(features[0].tolist()), saved_centroids
    )
    assert spark.range(1).select(predicted_cluster).first()[0] == clusters[0]


def test_linkage_model_reidentifies_held_out_professionals(spark, medium):
    result = collect_records(learning.learn_linkage_risk(spark, medium.folder))
    held_out = [row for row in result if row.held_out and row.reidentified is not None]
    assert len(held_out) >= 20 and np.mean([row.reidentified for row in held_out]) > 0.7
    assert (
        np.mean([(row.match_probability > 0.5) == row.reidentified for row in held_out])
        > 0.9
    )


def test_linkage_model_reports_each_delivered_professional_once_per_run(spark, odd):
    result = collect_records(learning.learn_linkage_risk(spark, odd.folder))
    rows = odd.rows("delivered_events")
    delivered = {
        (row.run_id, row.professional_id)
        for row in rows
        if row.professional_id is not None
    }
    assert sorted((row.run_id, row.professional_id) for row in result) == sorted(
        delivered
    )
    tokens = {
        entry.token
        for entry in odd.rows("id_registry")
        if entry.entity == "professional"
    }
    assert all(
        (row.reidentified is not None) == (row.professional_id in tokens)
        for row in result
    )
    assert all(0 <= row.match_probability <= 1 for row in result)


@pytest.mark.parametrize(
    ("resolution", "crowd", "found"), [("week", 1, True), ("year", 30, False)]
)
def test_coarser_time_resolution_increases_anonymity_set_size(
    spark, resolution, crowd, found
):
    # Synthetic professionals who differ only in the weeks in which they are active.
    rng = random.Random(2)
    start = datetime(2023, 1, 2)
    rows = [
        ("org", f"p{n}", "2020-01-01", start + timedelta(weeks=week), "message_sent")
        for n in range(30)
        for week in rng.sample(range(50), 12)
    ]
    events = make_df(spark, f"{EVENT_SCHEMA}, event_type string", rows)
    deliveries = events.withColumns(
        {"run_id": lit(1), "professional_id": upper("professional_id")}
    )
    registry = make_df(
        spark, REGISTRY_SCHEMA, [("professional", f"p{n}", f"P{n}") for n in range(30)]
    )
    result = linkage.estimate_linkage_risk(deliveries, events, registry, resolution)
    assert_same_rows(
        result.select("smallest_crowd", "reidentified"), [(crowd, found)] * 30
    )
