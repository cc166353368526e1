"""Draw random samples of individuals.

Uses bottom-k sampling: each history gets a pseudo-random key derived from the seed, and a sample of
size k takes the k smallest keys. This is uniform sampling without replacement. If no seed is given,
a new cryptographically random one is generated.
"""

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, floor, lit, row_number

from cohort_release.functions.hashing import (
    draw_key,
    key_to_fraction,
    fast_hash_fraction,
)
from cohort_release.model import CARE_LOG, Budget, EventLayout
from cohort_release.operators.allocation import allocate_budget
from cohort_release.operators.audits import audit_draw_counts, require_audits_pass
from cohort_release.operators.histories import stratum_stats
from cohort_release.operators.joins import join_lookup
from cohort_release.session import checkpoint

# Target number of histories sorted per task. Larger groups are split into slices by key range.
SLICE_ROWS = 500_000


def generate_seed() -> int:
    return secrets.randbits(63)


def draw_roster(
    histories: DataFrame,
    budget: Budget,
    seed: int | None = None,
    layout: EventLayout = CARE_LOG,
) -> DataFrame:
    """Allocate the budget across strata and draw a stratified sample."""
    histories = checkpoint(histories)
    return draw_and_audit(
        histories,
        allocate_budget(stratum_stats(histories, layout), budget, layout),
        seed,
        layout,
    )


def draw_and_audit(
    histories: DataFrame,
    allocation: DataFrame,
    seed: int | None = None,
    layout: EventLayout = CARE_LOG,
) -> DataFrame:
    """Checkpoint the result of ``draw_stratified``, and fail unless every stratum has its allocated sample size."""
    sample = checkpoint(draw_stratified(histories, allocation, seed, layout))
    require_audits_pass(
        {"strata that miss their grant": audit_draw_counts(allocation, sample, layout)}
    )
    return sample


def draw_stratified(
    histories: DataFrame,
    allocation: DataFrame,
    seed: int | None = None,
    layout: EventLayout = CARE_LOG,
    extremes: tuple[int, int] | None = None,
) -> DataFrame:
    """Sample exactly ``expected_samples`` histories from each stratum of the allocation.

    Adds the stratum's ``bucket_size`` and ``expected_samples``, and ``slot``, the 1-based rank within
    its sample. A unit with histories in two strata can be sampled in both.
    Pass the maximum sizes from ``allocate_with_max_sizes`` as ``extremes`` to avoid a scan of the allocation.
    """
    return draw_per_seed(
        histories,
        allocation,
        [generate_seed() if seed is None else seed],
        layout,
        extremes,
    ).drop("seed")


def draw_per_seed(
    histories: DataFrame,
    allocation: DataFrame,
    seeds: Sequence[int],
    layout: EventLayout = CARE_LOG,
    extremes: tuple[int, int] | None = None,
) -> DataFrame:
    """Draw multiple independent stratified samples in one pass, identified by the ``seed`` column."""
    quotas = allocation.select(*layout.strata, "bucket_size", "expected_samples")
    max_group_size, max_quota = (
        extremes or quotas.agg(F.max("bucket_size"), F.max("expected_samples")).first()
    )
    candidates = join_lookup(histories, quotas, layout.strata).withColumn(
        "seed", explode(lit(list(seeds)))
    )
    return _take_bottom_k(
        candidates,
        ["seed", *layout.strata],
        max_group_size or 0,
        max_quota or 0,
        layout,
    )


def draw_stratum(
    histories: DataFrame,
    stratum: Mapping[str, object],
    count: int,
    seed: int | None = None,
    layout: EventLayout = CARE_LOG,
) -> DataFrame:
    """Sample exactly ``count`` of the histories that match every column-value pair in ``stratum``.

    Adds the same columns as ``draw_stratified``. Raises ``ValueError`` if fewer histories match.
    """
    candidates = histories
    for column, value in stratum.items():
        candidates = candidates.filter(col(column).eqNullSafe(value))
    size = candidates.count()
    if not 0 <= count <= size:
        raise ValueError(f"cannot draw {count} from a pool of {size}")
    constants = {
        "bucket_size": size,
        "expected_samples": count,
        "seed": generate_seed() if seed is None else seed,
    }
    candidates = candidates.withColumns(
        {name: lit(value).cast("long") for name, value in constants.items()}
    )
    return _take_bottom_k(candidates, ["seed"], size, count, layout).drop("seed")


def is_drawn_with_probability(
    probability: float, seed: int, layout: EventLayout = CARE_LOG
) -> Column:
    """Return whether the row's unit is in a Bernoulli sample. Consistent across a unit's rows without a join."""
    if not 0 <= probability <= 1:
        raise ValueError(f"a probability lies from 0 to 1, got {probability}")
    return fast_hash_fraction(seed, layout.unit) < probability


def _take_bottom_k(
    candidates: DataFrame,
    group_keys: list[str],
    max_group_size: int,
    max_quota: int,
    layout: EventLayout,
) -> DataFrame:
    """Keep and rank the ``expected_samples`` rows with the smallest random keys in each group."""
    num_slices = ceil(col("bucket_size") / SLICE_ROWS)
    keyed = candidates.withColumn("_key", draw_key(col("seed"), layout.history_keys))
    keyed = keyed.withColumn("_slice", floor(key_to_fraction(col("_key")) * num_slices))
    slice_keys = [*group_keys, "_slice"]
    if max_group_size > SLICE_ROWS:
        keyed = join_lookup(
            keyed, _select_sampled_slices(keyed, group_keys), slice_keys
        )
    else:
        keyed = keyed.withColumn("_before", lit(0).cast("long"))
    slice_window = Window.partitionBy(*slice_keys).orderBy("_key", layout.unit)
    return (
        keyed.withColumn("_rank", row_number().over(slice_window))
        # Spark can only apply the rank limit before the shuffle if the bound is a literal.
        .filter(col("_rank") <= max_quota)
        .withColumn("slot", col("_before") + col("_rank"))
        .filter(col("slot") <= col("expected_samples"))
        .drop("_key", "_slice", "_before", "_rank")
    )


def _select_sampled_slices(keyed: DataFrame, group_keys: list[str]) -> DataFrame:
    """Return the slices that contain sampled rows, each with its row offset within the group (``_before``)."""
    counts = keyed.groupBy(*group_keys, "expected_samples", "_slice").count()
    offset = F.sum("count").over(
        Window.partitionBy(*group_keys).orderBy("_slice")
    ) - col("count")
    sampled_slices = counts.withColumn("_before", offset).filter(
        col("_before") < col("expected_samples")
    )
    return checkpoint(sampled_slices.select(*group_keys, "_slice", "_before"))
