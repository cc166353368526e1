"""Jobs for population stratification and sample budget allocation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohort_release.functions.cells import cohort_year
from cohort_release.jobs.defaults import FIRST_WAVE, LARGE_WAVE, STUDY_PERIOD
from cohort_release.model import (
    HISTORY_KEYS,
    STRATUM_KEYS,
    EventLayout,
    Period,
    WaveSettings,
)
from cohort_release.operators import allocation, components, histories, planning
from cohort_release.session import checkpoint
from cohort_release.sources.tables import Tables

CANDIDATE_BUDGETS = (150, 300, 3_000, 30_000, 300_000)


def history_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per professional, organization and cohort."""
    return histories.history_length(Tables(spark, data_dir).read("care_events")).select(
        *HISTORY_KEYS, "history_length"
    )


def stratum_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and mean history length of each (organization, cohort) stratum."""
    return histories.stratum_stats(history_lengths(spark, data_dir))


def rank_strata(
    spark: SparkSession, data_dir: str, settings: WaveSettings = FIRST_WAVE
) -> DataFrame:
    """Compute each stratum's proportional quota, allocation priority and cumulative quota."""
    return allocation.rank_strata(
        _load_stratum_stats(spark, data_dir, settings.period),
        settings.number_of_samples,
    )


def allocate_budget(
    spark: SparkSession, data_dir: str, settings: WaveSettings = FIRST_WAVE
) -> DataFrame:
    """Allocate the exact sample budget across strata, prioritizing larger and more active ones."""
    allocations = allocation.allocate_budget(
        _load_stratum_stats(spark, data_dir, settings.period),
        settings.number_of_samples,
    )
    return allocations.select(*STRATUM_KEYS, "priority", "expected_samples")


def allocate_by_cohort_year(
    spark: SparkSession, data_dir: str, settings: WaveSettings = LARGE_WAVE
) -> DataFrame:
    """Allocate the sample budget by organization and cohort year, including strata that get 0 samples."""
    layout = EventLayout(strata=("organization_id", "cohort_year"))
    events = Tables(spark, data_dir).events_in(settings.period)
    events = events.withColumn("cohort_year", cohort_year(col("professional_cohort")))
    strata = checkpoint(
        histories.stratum_stats(histories.history_length(events, layout), layout)
    )
    allocations = allocation.allocate_budget(strata, settings.number_of_samples, layout)
    strata_allocations = strata.join(
        allocations.select(*layout.strata, "expected_samples"),
        list(layout.strata),
        "left",
    )
    return strata_allocations.fillna(0, ["expected_samples"]).drop("avg_history_length")


def compare_budgets(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    budgets: Sequence[int] = CANDIDATE_BUDGETS,
) -> DataFrame:
    """Compare the stratum coverage and bias of candidate budgets before sampling."""
    return planning.compare_budgets(
        _load_stratum_stats(spark, data_dir, period), budgets
    )


def inclusion_probabilities(
    spark: SparkSession, data_dir: str, settings: WaveSettings = FIRST_WAVE
) -> DataFrame:
    """Compute each professional's probability of inclusion in a release, including zero probabilities."""
    population = histories.history_length(
        Tables(spark, data_dir).events_in(settings.period)
    )
    return planning.inclusion_probabilities(population, settings.number_of_samples)


def multi_stratum_professionals(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Find professionals in multiple strata, who are counted and can be sampled more than once."""
    return histories.multi_stratum_histories(Tables(spark, data_dir).events_in(period))


def linked_organizations(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Group organizations that share professionals, since a release for one can include events from the others."""
    groups = components.linked_organizations(Tables(spark, data_dir).events_in(period))
    return groups.select(
        "organization_id", "group_id", "group_size", "group_professionals"
    )


def _load_stratum_stats(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    return histories.stratum_stats(
        histories.history_length(Tables(spark, data_dir).events_in(period))
    )
