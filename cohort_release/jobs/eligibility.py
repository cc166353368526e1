"""Eligibility jobs that determine which professionals and events an extraction may include."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohort_release.jobs.defaults import STUDY_PERIOD
from cohort_release.model import Period
from cohort_release.operators import planning, selection
from cohort_release.operators.histories import history_length
from cohort_release.operators.runs import mark_excluded, run_members
from cohort_release.sources.tables import Tables


def filter_eligible_events(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Filter events to the period and drop those of excluded professionals."""
    tables = Tables(spark, data_dir)
    return selection.exclude_units(tables.events_in(period), tables.read("exclusions"))


def ineligible_professionals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List professionals who are ineligible because they are explicitly excluded or were already sampled."""
    tables = Tables(spark, data_dir)
    return selection.ineligible_units(
        tables.read("exclusions"), tables.read("id_registry")
    )


def release_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each past run's release roster: its sample, plus earlier samples if cumulative, minus exclusions."""
    runs, rosters, exclusions = map(
        Tables(spark, data_dir).read, ("past_runs", "past_rosters", "exclusions")
    )
    members = mark_excluded(run_members(runs, rosters), exclusions)
    return members.filter(~col("excluded")).select(
        "run_id", "professional_id", "newly_drawn"
    )


def select_roster_events(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return all events in the period for professionals on any past roster."""
    tables = Tables(spark, data_dir)
    return selection.select_unit_events(
        tables.events_in(period), tables.read("past_rosters")
    )


def eligibility_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for every planned wave how many events each rule removes and whether enough professionals remain."""
    events, waves = map(Tables(spark, data_dir).read, ("care_events", "wave_settings"))
    funnel = planning.eligibility_funnel(
        events, ineligible_professionals(spark, data_dir), waves
    )
    return funnel.drop("number_of_samples", "start_period", "end_period")


def remaining_by_stratum(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Report the eligible population left in each stratum after earlier waves and exclusions."""
    histories = history_length(Tables(spark, data_dir).events_in(period))
    return planning.remaining_by_stratum(
        histories, ineligible_professionals(spark, data_dir)
    )
