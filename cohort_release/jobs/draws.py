"""Sampling jobs that select rosters of professionals."""

import logging
import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from cohort_release.jobs.defaults import (
    AUDIT_SEED,
    FIRST_WAVE,
    LARGE_WAVE,
    STUDY_PERIOD,
)
from cohort_release.model import HISTORY_KEYS, STRATUM_KEYS, Period, WaveSettings
from cohort_release.operators import balance, draw, repairs
from cohort_release.operators.allocation import allocate_budget, allocate_systematic
from cohort_release.operators.histories import (
    event_type_counts,
    history_length,
    stratum_stats,
)
from cohort_release.operators.selection import exclude_units
from cohort_release.session import checkpoint, resolve_output_folder
from cohort_release.sources.files import Location, write_table
from cohort_release.sources.tables import Tables

logger = logging.getLogger(__name__)


def draw_from_stratum(
    spark: SparkSession,
    data_dir: str,
    share: Fraction = Fraction(1, 10),
    seed: int | None = None,
) -> DataFrame:
    """Sample a fraction of the largest stratum, uniformly and without replacement."""
    histories = checkpoint(history_length(Tables(spark, data_dir).read("care_events")))
    largest = (
        stratum_stats(histories).orderBy(desc("bucket_size"), *STRATUM_KEYS).first()
    )
    stratum = {key: largest[key] for key in STRATUM_KEYS} if largest else {}
    draws = draw.draw_stratum(
        histories,
        stratum,
        math.ceil(share * largest.bucket_size) if largest else 0,
        seed,
    )
    pool_size = col("bucket_size").alias("pool_size")
    return draws.select(
        "slot", *STRATUM_KEYS, pool_size, "professional_id", "history_length"
    )


def draw_stratified(
    spark: SparkSession,
    data_dir: str,
    settings: WaveSettings = LARGE_WAVE,
    seed: int | None = None,
) -> DataFrame:
    """Draw a large stratified random sample with exactly the allocated sample size per stratum."""
    draws = _draw_period_roster(Tables(spark, data_dir), settings, seed)
    return draws.select(
        *STRATUM_KEYS,
        "slot",
        "expected_samples",
        "bucket_size",
        "professional_id",
        "history_length",
    )


def draw_repeatable(
    spark: SparkSession,
    data_dir: str,
    settings: WaveSettings = FIRST_WAVE,
    seed: int = AUDIT_SEED,
) -> DataFrame:
    """Draw a stratified sample from a published seed, so that an auditor can reproduce it on any system."""
    return _draw_period_roster(Tables(spark, data_dir), settings, seed).select(
        *HISTORY_KEYS, "slot", "history_length"
    )


def draw_self_weighting_sample(
    spark: SparkSession,
    data_dir: str,
    settings: WaveSettings = LARGE_WAVE,
    seed: int = AUDIT_SEED,
) -> DataFrame:
    """Draw a fixed-size stratified sample with equal inclusion probabilities, so unweighted means are unbiased."""
    histories = checkpoint(
        history_length(Tables(spark, data_dir).events_in(settings.period))
    )
    allocation = allocate_systematic(
        stratum_stats(histories), settings.number_of_samples, seed
    )
    weight = allocation.agg(F.max("design_weight")).scalar().alias("design_weight")
    return draw.draw_and_audit(histories, allocation, seed).select(
        *HISTORY_KEYS, "slot", "history_length", weight
    )


def draw_share_of_professionals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    probability: float = 0.1,
    seed: int | None = None,
) -> DataFrame:
    """Write the complete histories of a Bernoulli sample of professionals as an unbiased baseline.

    Returns every eligible professional, sampled or not, with their event counts in the source and in the sample.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "baseline-sample")
    events = tables.events_in(period).filter(col("professional_id").isNotNull())
    exclusions = tables.read("exclusions")
    seed = draw.generate_seed() if seed is None else seed
    is_drawn = draw.is_drawn_with_probability(probability, seed)
    sample = write_table(
        exclude_units(events.filter(is_drawn), exclusions), f"{folder}/private/sample"
    )
    Location(spark, f"{folder}/private/arguments.json").write_json(
        {"probability": probability, "seed": seed}
    )

    source_counts = events.groupBy("professional_id").agg(
        count("*").alias("event_count")
    )
    source_counts = source_counts.join(
        exclusions.select("professional_id").distinct(), "professional_id", "left_anti"
    )
    sample_counts = sample.groupBy("professional_id").agg(
        count("*").alias("saved_events")
    )
    return (
        source_counts.withColumn("drawn", is_drawn)
        .join(sample_counts, "professional_id", "left")
        .fillna(0)
    )


def redraw_until_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: WaveSettings = FIRST_WAVE,
) -> DataFrame:
    """Try seeds until the sample's mean history length is within tolerance of the expected mean; return all trials.

    The accepted roster is saved with its seed. ``outcome.json`` records that seed, or that no seed was accepted.
    """
    folder = resolve_output_folder(spark, output_dir, "redraw")
    histories = checkpoint(
        history_length(Tables(spark, data_dir).events_in(settings.period))
    )
    allocation = allocate_budget(stratum_stats(histories), settings.number_of_samples)
    trials, seed = balance.search_seeds(histories, allocation)
    if seed is None:
        logger.warning(
            "No seed gave a mean history length close enough to the expected one; no roster is saved."
        )
    else:
        write_table(
            draw.draw_per_seed(histories, allocation, [seed]),
            f"{folder}/private/roster",
        )
    Location(spark, f"{folder}/private/outcome.json").write_json(
        {"accepted": seed is not None, "seed": seed}
    )
    return trials


def draw_balanced_sample(
    spark: SparkSession,
    data_dir: str,
    settings: WaveSettings = FIRST_WAVE,
    seed: int = AUDIT_SEED,
) -> DataFrame:
    """Sample each stratum's allocation, balanced to the population's history length deciles and event type mix."""
    tables = Tables(spark, data_dir)
    histories = history_length(
        tables.events_in(settings.period),
        also=[event_type_counts().alias("type_counts")],
    )
    eligible = exclude_units(checkpoint(histories), tables.read("exclusions"))
    return balance.draw_balanced(eligible, settings.number_of_samples, seed)


def draw_replacements(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    seed: int = AUDIT_SEED,
) -> DataFrame:
    """Draw replacements from the same stratum for sampled professionals who are now excluded."""
    tables = Tables(spark, data_dir)
    rosters, exclusions, registry = map(
        tables.read, ("past_rosters", "exclusions", "id_registry")
    )
    return repairs.draw_replacements(
        history_length(tables.events_in(period)), rosters, exclusions, registry, seed
    )


def _draw_period_roster(
    tables: Tables, settings: WaveSettings, seed: int | None
) -> DataFrame:
    return draw.draw_roster(
        history_length(tables.events_in(settings.period)),
        settings.number_of_samples,
        seed,
    )
