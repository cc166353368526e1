"""Measure how representative the delivered extracts are of the log, and compute weights to correct for bias."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohort_release.functions.cells import cohort_year
from cohort_release.jobs.defaults import STUDY_PERIOD
from cohort_release.model import HISTORY_KEYS, Period
from cohort_release.operators import compare, estimates, weighting
from cohort_release.operators.histories import history_length
from cohort_release.operators.selection import mark_drawn
from cohort_release.session import checkpoint
from cohort_release.sources.tables import Tables

_RUN_KEYS = ["run_id"]


def compare_mean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean history length of every past run's extract with that of the whole log."""
    tables = Tables(spark, data_dir)
    runs = tables.read("past_runs").select(*_RUN_KEYS)
    return compare.compare_mean_history(
        _logged_history_lengths(tables),
        _delivered_history_lengths(tables),
        extracts=runs,
    )


def compare_history_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deciles of history length in every delivered extract with those of the whole log."""
    tables = Tables(spark, data_dir)
    return compare.compare_history_percentiles(
        _logged_history_lengths(tables), _delivered_history_lengths(tables), _RUN_KEYS
    )


def compare_within_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean and distribution of each extract's history lengths with the log for the same period."""
    events, deliveries, runs = map(
        Tables(spark, data_dir).read, ("care_events", "delivered_events", "past_runs")
    )
    return compare.compare_within_period(events, deliveries, runs)


def compare_event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each extract's event type distribution with the log for the same period."""
    events, deliveries, runs = map(
        Tables(spark, data_dir).read, ("care_events", "delivered_events", "past_runs")
    )
    return compare.compare_event_mix(events, deliveries, runs)


def weighted_history_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's post-stratified mean history length and the share of the population it covers."""
    events, runs, rosters = map(
        Tables(spark, data_dir).read, ("care_events", "past_runs", "past_rosters")
    )
    return weighting.post_stratified_means(events, runs, rosters)


def rake_roster_weights(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute raking weights so the sampled professionals match the population by cohort year and activity."""
    tables = Tables(spark, data_dir)
    histories = mark_drawn(
        checkpoint(history_length(tables.events_in(period))),
        tables.read("past_rosters"),
    )
    histories = histories.withColumn(
        "cohort_year", cohort_year(col("professional_cohort"))
    )
    return weighting.rake_weights(histories, "cohort_year").select(
        *HISTORY_KEYS, "cohort_year", "band", "weight"
    )


def approx_history_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate deciles of history length for the whole log and for all deliveries combined."""
    tables = Tables(spark, data_dir)
    logged = _logged_history_lengths(tables).select(
        lit("log").alias("side"), "history_length"
    )
    delivered = _delivered_history_lengths(tables).select(
        lit("delivered").alias("side"), "history_length"
    )
    return estimates.approx_length_deciles(logged.union(delivered), ["side"])


def approx_stratum_sizes(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Approximate the number of professionals per stratum, for budget planning on a very large log."""
    return estimates.approx_stratum_sizes(Tables(spark, data_dir).events_in(period))


def bootstrap_median_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each extract's median history length, to separate noise from bias."""
    return estimates.bootstrap_median(
        _delivered_history_lengths(Tables(spark, data_dir)), _RUN_KEYS
    )


def _logged_history_lengths(tables: Tables) -> DataFrame:
    return history_length(tables.read("care_events"))


def _delivered_history_lengths(tables: Tables) -> DataFrame:
    return history_length(tables.read("delivered_events"), by=_RUN_KEYS)
