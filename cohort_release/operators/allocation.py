"""Allocate a sample budget across strata.

Each stratum's quota is its proportional share, rounded *up*. The quotas can therefore exceed the budget,
and are allocated in priority order until it is exhausted. The lowest-priority strata get no samples and
ties favour active strata, so the sample is biased by design; ``planning`` quantifies the bias.
"""

import hashlib
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    ceil,
    col,
    desc,
    least,
    lit,
    try_divide,
)

from cohort_release.errors import AuditError
from cohort_release.model import CARE_LOG, Budget, EventLayout
from cohort_release.operators.ordering import running_totals
from cohort_release.session import checkpoint, checkpoint_with_metrics

# Every allocated stratum gets at least one sample. Up to this sample size, the highest-priority
# strata are therefore found with a top-k selection instead of a full sort.
TOP_K_DRAWS = 10_000


def population_size(strata: DataFrame) -> int:
    return strata.agg(F.sum("bucket_size")).first()[0] or 0


def resolve_sample_size(budget: Budget, population: int) -> int:
    """Convert a budget to a sample size, capped at the population size."""
    if budget < 0:
        raise ValueError(f"the budget must not be negative, got {budget}")
    return min(
        math.ceil(budget * population) if isinstance(budget, Fraction) else budget,
        population,
    )


def add_proportional_quota(
    strata: DataFrame, sample_size: int, population: int
) -> DataFrame:
    """Add ``quota``: the stratum's share of the sample, rounded up and capped at the stratum size.

    The rule is defined in double precision, dividing first: 14 of 50 with a sample size of 25 gives 8, not 7.
    """
    share = try_divide(col("bucket_size").cast("double"), lit(float(population)))
    return strata.withColumn(
        "quota", least(ceil(share * float(sample_size)), "bucket_size")
    )


def rank_strata(
    strata: DataFrame, budget: Budget, layout: EventLayout = CARE_LOG
) -> DataFrame:
    """Return all strata with their ``quota``, 1-based ``priority`` and ``cumulative_quota``."""
    strata, population = _with_population(strata)
    quotas = add_proportional_quota(
        strata, resolve_sample_size(budget, population), population
    )
    return running_totals(quotas, _allocation_order(layout), _running_total_columns())


def allocate_quotas(
    strata: DataFrame, sample_size: int, population: int, layout: EventLayout = CARE_LOG
) -> DataFrame:
    """Return the allocated strata with ``priority`` and ``expected_samples``, trimming the last to fit the budget."""
    quotas = add_proportional_quota(strata, sample_size, population)
    order = _allocation_order(layout)
    if sample_size <= TOP_K_DRAWS:
        window = Window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        top_strata = quotas.orderBy(*order).limit(sample_size)
        ranked = top_strata.withColumns(
            {
                name: F.sum(value).over(window)
                for name, value in _running_total_columns().items()
            }
        )
    else:
        ranked = running_totals(quotas, order, _running_total_columns())
    remaining = sample_size - (col("cumulative_quota") - col("quota"))
    allocation = ranked.filter(remaining > 0).withColumn(
        "expected_samples", least("quota", remaining)
    )
    return allocation.drop("quota", "cumulative_quota")


def allocate_budget(
    strata: DataFrame, budget: Budget, layout: EventLayout = CARE_LOG
) -> DataFrame:
    """Allocate the budget over the output of ``stratum_stats`` using ``allocate_quotas``.

    The result is checkpointed. Raises if the budget is negative or the allocations do not sum to the sample size.
    """
    return allocate_with_max_sizes(strata, budget, layout)[0]


def allocate_with_max_sizes(
    strata: DataFrame, budget: Budget, layout: EventLayout
) -> tuple[DataFrame, tuple[int, int]]:
    """Like ``allocate_budget``, but also return the largest allocated stratum's size and the largest allocation.

    This saves the sampling step from querying for them.
    """
    strata, population = _with_population(strata)
    sample_size = resolve_sample_size(budget, population)
    quotas = allocate_quotas(strata, sample_size, population, layout)
    allocation, metrics = checkpoint_with_metrics(
        quotas,
        granted=F.sum("expected_samples"),
        pool=F.max("bucket_size"),
        grant=F.max("expected_samples"),
    )
    if (total_allocated := metrics["granted"] or 0) != sample_size:
        raise AuditError(
            {
                "draws by which the grants miss the budget": abs(
                    total_allocated - sample_size
                )
            }
        )
    return allocation, (metrics["pool"], metrics["grant"])


def allocate_systematic(
    strata: DataFrame, budget: Budget, seed: int, layout: EventLayout = CARE_LOG
) -> DataFrame:
    """Allocate the budget by systematic sampling, an unbiased alternative to ``allocate_budget``.

    All histories have equal inclusion probability. Sampling points are evenly spaced over the cumulative
    stratum sizes from a random start. Each stratum is allocated the points in its range: its exact share in
    expectation, and always that share rounded up or down. ``design_weight`` is the number of histories
    that each sample represents.
    """
    strata, population = _with_population(strata)
    sample_size = resolve_sample_size(budget, population)
    start = int(hashlib.sha256(f"start|{seed}".encode()).hexdigest()[:15], 16) % max(
        population, 1
    )

    def count_samples_up_to(position: Column) -> Column:
        return call_function(
            "div",
            position.cast("decimal(19, 0)") * sample_size + start,
            lit(max(population, 1)),
        )

    end = col("_end")
    with_offsets = running_totals(strata, layout.strata, {"_end": col("bucket_size")})
    quotas = with_offsets.withColumn(
        "expected_samples",
        count_samples_up_to(end) - count_samples_up_to(end - col("bucket_size")),
    )
    allocation = quotas.filter(col("expected_samples") > 0).drop("_end")
    return checkpoint(
        allocation.withColumn("design_weight", lit(population / max(sample_size, 1)))
    )


def _with_population(strata: DataFrame) -> tuple[DataFrame, int]:
    strata, metrics = checkpoint_with_metrics(strata, population=F.sum("bucket_size"))
    return strata, metrics["population"] or 0


def _allocation_order(layout: EventLayout) -> list[Column]:
    return [
        desc("quota"),
        desc("avg_history_length"),
        desc("bucket_size"),
        *map(asc, layout.strata),
    ]


def _running_total_columns() -> dict[str, Column]:
    return {"priority": lit(1), "cumulative_quota": col("quota")}
