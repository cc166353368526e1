"""Balanced sampling: draw samples that match the population more closely than a plain stratified sample.

Both methods preserve each stratum's allocation. The trade-off is that units within a stratum no longer
have equal inclusion probabilities.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    avg,
    col,
    concat,
    expr,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cohort_release.model import (
    CARE_LOG,
    EVENT_TYPES,
    STRATUM_KEYS,
    Budget,
    EventLayout,
)
from cohort_release.operators.allocation import allocate_budget
from cohort_release.operators.audits import audit_draw_counts, require_audits_pass
from cohort_release.operators.compare import DECILES, length_deciles
from cohort_release.operators.draw import draw_per_seed, draw_stratified
from cohort_release.operators.histories import stratum_stats
from cohort_release.operators.joins import join_lookup
from cohort_release.operators.planning import weighted_mean_length
from cohort_release.session import checkpoint

SEEDS_PER_PASS = 10

_NUM_DECILE_CLASSES = len(DECILES) + 1
_NUM_EVENT_TYPES = len(EVENT_TYPES) + 1
# Swaps between the same two decile classes are split into this many batches, each accepted or rejected as a whole.
_NUM_SWAP_BATCHES = 16
_SLOT_KEYS = (*STRATUM_KEYS, "slot")


def search_seeds(
    histories: DataFrame,
    allocation: DataFrame,
    tolerance: float = 0.01,
    last_seed: int = 20,
    layout: EventLayout = CARE_LOG,
) -> tuple[DataFrame, int | None]:
    """Try seeds from 1 until a sample's mean history length is within relative ``tolerance`` of the expected mean.

    Returns one row per seed tried, and the accepted seed or ``None``.
    """
    if last_seed < 1:
        raise ValueError("at least one seed must be tried")
    expected = lit(
        allocation.agg(weighted_mean_length("expected_samples")).first()[0]
    ).cast("double")
    trials = None
    for first_seed in range(1, last_seed + 1, SEEDS_PER_PASS):
        seeds = range(first_seed, min(first_seed + SEEDS_PER_PASS, last_seed + 1))
        results = checkpoint(
            draw_per_seed(histories, allocation, seeds, layout)
            .groupBy("seed")
            .agg(
                avg("history_length").alias("sampled_mean"),
                expected.alias("expected_mean"),
            )
            .withColumn(
                "accepted",
                F.abs(col("sampled_mean") - expected) <= tolerance * expected,
            )
        )
        trials = results if trials is None else trials.union(results)
        accepted = results.filter("accepted").orderBy("seed").first()
        if accepted:
            return trials.filter(col("seed") <= accepted.seed), accepted.seed
    return trials, None


@dataclass(frozen=True)
class _TargetDistribution:
    """Population proportions of histories per decile class, followed by those of events per type.

    The proportions are derived from a count vector (the ``tally`` column). Count vectors are additive,
    so the effect of any set of swaps is the sum of their deltas.
    """

    shares: np.ndarray

    @staticmethod
    def shares_of(counts: np.ndarray) -> np.ndarray:
        parts = np.split(counts, [_NUM_DECILE_CLASSES], axis=-1)
        return np.concatenate(
            [part / np.maximum(part.sum(axis=-1, keepdims=True), 1) for part in parts],
            axis=-1,
        )

    def imbalance(self, counts: np.ndarray) -> np.ndarray:
        """Return the sum of squared differences from the population proportions."""
        return ((self.shares_of(counts) - self.shares) ** 2).sum(axis=-1)

    def imbalance_after(
        self, counts: np.ndarray, delta: Column, added_events: Column
    ) -> Column:
        """Build a column expression for ``imbalance(counts + delta)``, where ``delta`` is the effect of one swap."""
        entries = arrays_zip(
            lit(counts.tolist()).alias("count"),
            lit(self.shares.tolist()).alias("share"),
        )
        num_histories = lit(float(counts[:_NUM_DECILE_CLASSES].sum()))
        num_events = float(counts[_NUM_DECILE_CLASSES:].sum()) + added_events

        def compute_deviation(entry: Column, index: Column) -> Column:
            total = when(index < _NUM_DECILE_CLASSES, num_histories).otherwise(
                num_events
            )
            return (entry["count"] + delta[index]) / total - entry["share"]

        return aggregate(
            transform(entries, compute_deviation), lit(0.0), lambda acc, x: acc + x * x
        )


def draw_balanced(
    histories: DataFrame, budget: Budget, seed: int, tolerance: float = 1e-4
) -> DataFrame:
    """Draw a stratified sample, then swap units to match the population's history length deciles and event mix.

    ``histories`` must have a ``type_counts`` column, aggregated by ``event_type_counts``.

    Each iteration randomly assigns a stratum's unsampled units to its slots and picks the best replacement
    for each slot. Each candidate is thus compared with only one sampled unit, and no stratum is collected
    into a single task. The proposed swaps are aggregated into a fixed number of batches, and those that reduce
    the imbalance are applied. Iteration stops at ``tolerance``, or when no batch reduces the imbalance.

    Returns one row per slot, with the iteration in which its unit was added (0 for the initial sample) and the
    overall imbalance before and after. The allocation may make a match infeasible, so ``balanced`` indicates
    whether the tolerance was met, and ``stopped_by`` is ``tolerance`` or ``no_helpful_swap``.
    """
    histories = _with_count_vectors(checkpoint(histories))
    target = _TargetDistribution(
        _TargetDistribution.shares_of(_sum_count_vectors(histories))
    )
    allocation = allocate_budget(stratum_stats(histories), budget)
    sampling_frame = checkpoint(
        join_lookup(
            histories,
            allocation.select(*STRATUM_KEYS, "expected_samples"),
            STRATUM_KEYS,
        )
    )
    initial_sample = draw_stratified(
        sampling_frame.drop("expected_samples"), allocation, seed
    )
    sample = checkpoint(
        initial_sample.select(*_SLOT_KEYS, _member_struct(0).alias("member"))
    )
    counts = initial_counts = _sum_count_vectors(sample.select("member.tally"))

    for iteration in count(1):
        if target.imbalance(counts) <= tolerance:
            break
        swaps = checkpoint(
            _propose_swaps(sampling_frame, sample, target, counts, seed, iteration)
        )
        batch_ids, counts = _select_swap_batches(swaps, target, counts)
        if not batch_ids:
            break
        updated_member = when(col("lot").isin(batch_ids), col("entrant")).otherwise(
            col("member")
        )
        sample = swaps.select(*_SLOT_KEYS, updated_member.alias("member"))

    sample = sample.select(*_SLOT_KEYS, "member.*").drop("tally")
    require_audits_pass(
        {"strata that miss their grant": audit_draw_counts(allocation, sample)}
    )
    before, after = (
        float(target.imbalance(vector)) for vector in (initial_counts, counts)
    )
    diagnostics = {
        "imbalance_before": before,
        "imbalance_after": after,
        "balanced": after <= tolerance,
        "stopped_by": "tolerance" if after <= tolerance else "no_helpful_swap",
    }
    return sample.withColumns({name: lit(value) for name, value in diagnostics.items()})


def _with_count_vectors(histories: DataFrame) -> DataFrame:
    """Add each history's ``decile`` class (1 to 10; equal lengths share a class) and its ``tally`` count vector."""
    length = col("history_length")
    boundaries = length_deciles(histories).first().deciles or []
    decile = sum(((length > boundary).cast("int") for boundary in boundaries), lit(1))
    decile_one_hot = array(
        *(
            (col("decile") == index + 1).cast("long")
            for index in range(_NUM_DECILE_CLASSES)
        )
    )
    other_events = length - sum(
        col("type_counts")[index] for index in range(len(EVENT_TYPES))
    )
    count_vector = concat(decile_one_hot, "type_counts", array(other_events))
    return (
        histories.withColumn("decile", decile)
        .withColumn("tally", count_vector)
        .drop("type_counts")
    )


def _member_struct(iteration: int) -> Column:
    joined_in_pass = lit(iteration).alias("joined_in_pass")
    return struct(
        "professional_id", "history_length", "decile", joined_in_pass, "tally"
    )


def _vector_sum(column: str) -> Column:
    return array(
        *(
            expr(f"coalesce(sum({column}[{index}]), 0)")
            for index in range(_NUM_DECILE_CLASSES + _NUM_EVENT_TYPES)
        )
    )


def _sum_count_vectors(df: DataFrame) -> np.ndarray:
    return np.array(df.agg(_vector_sum("tally")).first()[0], dtype=float)


def _propose_swaps(
    sampling_frame: DataFrame,
    sample: DataFrame,
    target: _TargetDistribution,
    counts: np.ndarray,
    seed: int,
    iteration: int,
) -> DataFrame:
    """Add each slot's best candidate (``entrant``), if any, with its count delta (``change``) and batch id (``lot``)."""
    sampled_keys = sample.select(*STRATUM_KEYS, "member.professional_id")
    assigned_slot = (
        pmod(
            xxhash64(lit(f"{seed}|{iteration}"), *sampled_keys.columns),
            "expected_samples",
        )
        + 1
    )
    candidates = sampling_frame.join(
        sampled_keys, sampled_keys.columns, "left_anti"
    ).select(
        *STRATUM_KEYS,
        assigned_slot.alias("slot"),
        _member_struct(iteration).alias("entrant"),
    )
    added_events = col("entrant.history_length") - col("member.history_length")
    decile_pair = col("member.decile") * _NUM_DECILE_CLASSES + col("entrant.decile")
    swap = struct(
        target.imbalance_after(counts, col("change"), added_events).alias("imbalance"),
        "entrant",
        "change",
        (
            decile_pair * _NUM_SWAP_BATCHES
            + pmod(xxhash64("entrant.professional_id"), lit(_NUM_SWAP_BATCHES))
        ).alias("lot"),
    )
    return (
        join_lookup(candidates, sample, _SLOT_KEYS)
        .withColumn(
            "change",
            zip_with(
                "entrant.tally", "member.tally", lambda added, removed: added - removed
            ),
        )
        .select(*_SLOT_KEYS, swap.alias("swap"))
        .unionByName(sample, allowMissingColumns=True)
        .groupBy(*_SLOT_KEYS)
        .agg(F.min("member").alias("member"), F.min("swap").alias("swap"))
        .select(*_SLOT_KEYS, "member", "swap.*")
    )


def _select_swap_batches(
    swaps: DataFrame, target: _TargetDistribution, counts: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Greedily select the batches (of at most 1,600) that reduce the imbalance; return their ids and the new counts."""
    deltas = dict(
        sorted(
            swaps.filter(col("lot").isNotNull())
            .groupBy("lot")
            .agg(_vector_sum("change"))
            .collect()
        )
    )
    selected = []
    while deltas:
        imbalances = target.imbalance(counts + np.array(list(deltas.values())))
        if imbalances.min() >= target.imbalance(counts):
            break
        selected.append(list(deltas)[imbalances.argmin()])
        counts = counts + deltas.pop(selected[-1])
    return selected, counts
