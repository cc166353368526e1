"""End-to-end extraction jobs: each samples a roster, writes a release, and returns its summary or rows."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from cohort_release.jobs.defaults import (
    AS_OF,
    AUDIT_SEED,
    FIRST_WAVE,
    LARGE_WAVE,
    NEXT_WAVE,
)
from cohort_release.model import (
    EVERYONE,
    HISTORY_KEYS,
    PROFESSIONAL,
    STRATUM_KEYS,
    Period,
    WaveSettings,
)
from cohort_release.operators.histories import all_not_null
from cohort_release.operators.selection import mark_drawn
from cohort_release.plans import wave
from cohort_release.plans.from_files import extract_from_files
from cohort_release.plans.generalized import GeneralizedWave
from cohort_release.plans.release import Release
from cohort_release.plans.studies import run_studies
from cohort_release.session import checkpoint, empty_table, resolve_output_folder
from cohort_release.sources.settings import write_settings
from cohort_release.sources.tables import Tables

_SLOT_COLUMNS = (*STRATUM_KEYS, "slot", "expected_samples")


def extract_first_wave(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: WaveSettings = FIRST_WAVE,
) -> DataFrame:
    """Run a study's first wave and compare it with the source events; return one row per draw."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "first-wave")
    release = wave.extract_wave(
        tables.read("care_events"),
        settings,
        folder,
        exclusions=tables.read("exclusions"),
        compare=True,
    )
    return release.draws_with_released_events().select(
        *_SLOT_COLUMNS, "professional_id", "released_events"
    )


def extract_from_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: WaveSettings = FIRST_WAVE,
) -> DataFrame:
    """Run a wave as the CLI does, reading CSV exports and writing a CSV release; return one row per draw."""
    folder = resolve_output_folder(spark, output_dir, "csv-wave")
    settings_file = write_settings(spark, settings, f"{folder}/settings.json")
    release = extract_from_files(
        spark, Tables(spark, data_dir).path("export_files"), settings_file, folder
    )
    return release.draws_with_released_events().select(
        *_SLOT_COLUMNS, "professional_id", "released_events"
    )


def extract_next_wave(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: WaveSettings = NEXT_WAVE,
) -> DataFrame:
    """Run a later wave on professionals not yet sampled; return its draws and any reused organization tokens."""
    release = _build_next_wave(
        Tables(spark, data_dir),
        settings,
        resolve_output_folder(spark, output_dir, "next-wave"),
    ).run()
    draws = release.with_kept_token(
        release.draws_with_released_events(), "organization_id"
    )
    return draws.select(
        *_SLOT_COLUMNS, "kept_token", "professional_id", "released_events"
    )


def extract_cumulative_wave(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: WaveSettings = NEXT_WAVE,
) -> DataFrame:
    """Release a new sample together with all previously sampled professionals; return counts per stratum."""
    folder = resolve_output_folder(spark, output_dir, "cumulative-wave")
    release = _build_next_wave(
        Tables(spark, data_dir), settings, folder, cumulative=True
    ).run()
    roster = release.roster
    is_new = col("drawn")
    row_count = col("period_rows")
    released = mark_drawn(release.ledger.filter(all_not_null(STRATUM_KEYS)), roster)
    return (
        released.unionByName(
            roster.select(*STRATUM_KEYS, "slot"), allowMissingColumns=True
        )
        .groupBy(*STRATUM_KEYS)
        .agg(
            count("slot").alias("new_draws"),
            count_if(~is_new).alias("known_professionals"),
            F.sum(when(~is_new, row_count).otherwise(0)).alias("known_events"),
            F.sum(when(is_new, row_count).otherwise(0)).alias("new_events"),
        )
        .filter(col("new_draws") + col("known_professionals") > 0)
    )


def extract_two_waves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = AUDIT_SEED,
) -> DataFrame:
    """Run two reproducible waves, passing the first wave's JSON registry to the second; return one row per draw."""
    events_path = Tables(spark, data_dir).path("care_events")
    root = resolve_output_folder(spark, output_dir, "two-waves")
    draws, registry_file = [], None
    for wave_num, settings in enumerate((FIRST_WAVE, NEXT_WAVE), start=1):
        folder = f"{root}/wave-{wave_num}"
        settings_file = write_settings(spark, settings, f"{folder}/settings.json")
        release = extract_from_files(
            spark,
            events_path,
            settings_file,
            folder,
            registry_file,
            seed=seed,
            compare=False,
        )
        registry_file = release.registry_json_path
        draws.append(_labelled_draws(release, wave=wave_num))
    return reduce(DataFrame.union, draws)


def extract_everyone(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Pseudonymize all eligible events in the default period; summarize the released rows per professional."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "everyone")
    settings = WaveSettings(EVERYONE, Period(end=as_of))
    ts_range_aggs = [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")]
    release = wave.extract_wave(
        tables.read("care_events"),
        settings,
        folder,
        exclusions=tables.read("exclusions"),
        also_tally=ts_range_aggs,
    )
    # release.tally is already aggregated to one row per professional and organization.
    return release.summarize_units(
        release.tally,
        released_events=F.sum("count"),
        organizations=count("organization_id"),
        first_ts=F.min("first_ts"),
        last_ts=F.max("last_ts"),
    )


def extract_repeatable(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: WaveSettings = LARGE_WAVE,
    seed: int = AUDIT_SEED,
    *,
    secret: str,
) -> DataFrame:
    """Create an extract that is exactly reproducible from the seed and the secret; return its rows."""
    events = Tables(spark, data_dir).read("care_events")
    folder = resolve_output_folder(spark, output_dir, "repeatable")
    return wave.extract_wave(events, settings, folder, seed=seed, secret=secret).dataset


def extract_generalized_wave(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: WaveSettings = FIRST_WAVE,
    seed: int = AUDIT_SEED,
    *,
    secret: str,
) -> DataFrame:
    """Sample generalized strata and release only their labels, so no stratum identifies a person; return the rows."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "generalized-wave")
    options = {
        "exclusions": tables.read("exclusions"),
        "seed": seed,
        "secret": secret,
        "compare": True,
    }
    return (
        GeneralizedWave(tables.read("care_events"), settings, folder, **options)
        .run()
        .dataset
    )


def extract_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: WaveSettings = NEXT_WAVE,
    seed: int = AUDIT_SEED,
) -> DataFrame:
    """Simulate failure recovery: stop a wave after its registry is saved, resume it, then rerun it.

    Returns each sampled professional's released row count and whether their token was preserved across restarts.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "resumed-wave")
    tokens_at_stop = checkpoint(
        _build_next_wave(tables, settings, folder, seed=seed).prepare().registry
    )
    _build_next_wave(tables, settings, folder, seed=seed).run()
    release = _build_next_wave(tables, settings, folder, seed=seed).run()

    preserved = release.registry.intersect(tokens_at_stop).filter(
        col("entity") == PROFESSIONAL
    )
    preserved = preserved.select(
        col("original_id").alias("professional_id"), lit(True).alias("token_kept")
    )
    return (
        release.summarize_units(released_events=count("*"))
        .join(preserved, "professional_id", "left")
        .fillna(False)
    )


def extract_study_waves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = AUDIT_SEED,
) -> DataFrame:
    """Run each study's planned waves in order with reproducible sampling; return one row per draw."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "studies")
    events, plan, exclusions = map(
        tables.read, ("care_events", "wave_settings", "exclusions")
    )
    releases = run_studies(events, plan, folder, exclusions, seed)
    draws = [
        _labelled_draws(release, study=study, wave=wave_num)
        for (study, wave_num), release in releases.items()
    ]
    key_schema = ", ".join(f"{key} string" for key in HISTORY_KEYS)
    empty_draws = empty_table(
        spark, f"study string, wave int, {key_schema}, released_events long"
    )
    return reduce(DataFrame.union, draws, empty_draws)


def _build_next_wave(
    tables: Tables, settings: WaveSettings, folder: str, **options
) -> wave.Wave:
    return wave.Wave(
        tables.read("care_events"),
        settings,
        folder,
        exclusions=tables.read("exclusions"),
        registry=tables.read("id_registry"),
        registry_name=tables.path("id_registry"),
        **options,
    )


def _labelled_draws(release: Release, **labels: object) -> DataFrame:
    label_columns = (lit(value).alias(name) for name, value in labels.items())
    return release.draws_with_released_events().select(
        *label_columns, *HISTORY_KEYS, "released_events"
    )
