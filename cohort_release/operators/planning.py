"""Sample planning: remaining population, eligibility, coverage and expected bias."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    product,
    try_divide,
    when,
)

from cohort_release.model import CARE_LOG, PERIOD_KEYS, Budget, EventLayout
from cohort_release.operators.allocation import (
    allocate_budget,
    allocate_quotas,
    resolve_sample_size,
)
from cohort_release.operators.histories import all_not_null, stratum_stats
from cohort_release.operators.joins import join_lookup
from cohort_release.operators.timeline import Timeline
from cohort_release.session import checkpoint, run_concurrently


def weighted_mean_length(weight_column: str) -> Column:
    """Aggregate strata to a weighted mean history length. Weighting by quota gives the expected sample mean."""
    return F.sum(col("avg_history_length") * col(weight_column)) / F.sum(weight_column)


def remaining_by_stratum(
    histories: DataFrame, ineligible: DataFrame, layout: EventLayout = CARE_LOG
) -> DataFrame:
    """Count each stratum's histories as ``excluded``, ``registered`` or ``remaining``, in that order of precedence.

    ``ineligible`` is the output of ``ineligible_units``.
    """
    is_excluded = col("excluded")
    is_remaining = is_excluded.isNull()
    return (
        join_lookup(
            checkpoint(histories),
            ineligible.select(layout.unit, "excluded"),
            layout.unit,
            "left",
        )
        .groupBy(*layout.strata)
        .agg(
            count("*").alias("bucket_size"),
            count_if(is_excluded).alias("excluded"),
            count_if(~is_excluded).alias("registered"),
            count_if(is_remaining).alias("remaining"),
            avg(when(is_remaining, col("history_length"))).alias(
                "remaining_mean_length"
            ),
        )
    )


def eligibility_funnel(
    events: DataFrame,
    ineligible: DataFrame,
    waves: DataFrame,
    layout: EventLayout = CARE_LOG,
) -> DataFrame:
    """For each planned wave, count the events that each rule filters out and those that remain eligible.

    Each event is counted under its first matching status: ``outside_period``, ``null_key``, ``excluded``,
    ``registered`` or ``eligible``. ``shortfall`` is how far the eligible ``histories`` fall below the budget.
    """
    statuses = ("null_key", "excluded", "registered", "eligible")
    status = (
        when(~all_not_null(layout.history_keys), "null_key")
        .when(col("excluded"), "excluded")
        .when(col("registered"), "registered")
        .otherwise("eligible")
    )
    timeline = Timeline(waves)
    activity = checkpoint(timeline.spells(events, layout.history_keys, layout.time))
    classified = join_lookup(activity, ineligible, layout.unit, "left").select(
        *layout.strata, "spells", status.alias("fate")
    )
    per_stratum = (
        timeline.by_period(classified)
        .groupBy(*PERIOD_KEYS, *layout.strata)
        .agg(
            *(
                F.sum(when(col("fate") == name, col("history_length"))).alias(name)
                for name in statuses
            ),
            count_if(col("fate") == "eligible").alias("histories"),
        )
    )
    per_period = per_stratum.groupBy(*PERIOD_KEYS).agg(
        *(F.sum(name).alias(name) for name in (*statuses, "histories")),
        count_if(col("histories") > 0).alias("strata"),
    )
    return (
        waves.join(per_period, list(PERIOD_KEYS), "left")
        .fillna(0, [*statuses, "histories", "strata"])
        .select(
            *waves.columns,
            (events.agg(count("*")).scalar() - sum(map(col, statuses))).alias(
                "outside_period"
            ),
            *statuses,
            "histories",
            "strata",
            (greatest("number_of_samples", "histories") - col("histories")).alias(
                "shortfall"
            ),
        )
    )


def inclusion_probabilities(
    histories: DataFrame, budget: Budget, layout: EventLayout = CARE_LOG
) -> DataFrame:
    """Return each unit's ``probability`` of selection in at least one stratum, and its inverse, ``design_weight``."""
    histories = checkpoint(histories)
    allocation = allocate_budget(stratum_stats(histories, layout), budget, layout)
    miss_probs = allocation.select(
        *layout.strata, (1 - col("expected_samples") / col("bucket_size")).alias("miss")
    )
    return (
        join_lookup(histories, miss_probs, layout.strata, "left")
        .groupBy(layout.unit)
        .agg(
            count("*").alias("strata"),
            count("miss").alias("funded_strata"),
            coalesce(1 - product("miss"), lit(0.0)).alias("probability"),
        )
        .withColumn("design_weight", try_divide(lit(1.0), "probability"))
    )


def compare_budgets(
    strata: DataFrame, budgets: Sequence[int], layout: EventLayout = CARE_LOG
) -> DataFrame:
    """Compare budgets by strata allocated a quota, ``unreachable`` histories and bias in mean history length."""
    strata = checkpoint(strata)
    population, population_mean = strata.agg(
        F.sum("bucket_size"), weighted_mean_length("bucket_size")
    ).first()
    population = population or 0

    def evaluate_budget(budget: int) -> DataFrame:
        return allocate_quotas(
            strata, resolve_sample_size(budget, population), population, layout
        ).agg(
            lit(budget).cast("long").alias("budget"),
            coalesce(F.sum("expected_samples"), lit(0)).alias("draws"),
            count("*").alias("funded_strata"),
            (population - coalesce(F.sum("bucket_size"), lit(0))).alias("unreachable"),
            weighted_mean_length("expected_samples").alias("expected_mean"),
            lit(population_mean).cast("double").alias("population_mean"),
        )

    results = run_concurrently(
        strata.sparkSession, [partial(evaluate_budget, budget) for budget in budgets]
    )
    return reduce(DataFrame.union, results)
