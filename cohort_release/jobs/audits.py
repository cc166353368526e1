"""Audit past runs for record consistency, registry integrity and disclosure risk."""

from pyspark.sql import DataFrame, SparkSession

from cohort_release.model import STRATUM_KEYS
from cohort_release.operators import audits, exposure, reconciliation
from cohort_release.operators.free_text import find_free_text_leaks
from cohort_release.operators.pseudonyms import distinct_ids
from cohort_release.operators.registry_files import (
    parse_registry_files,
    explode_registry_entries,
    token_stability,
)
from cohort_release.operators.runs import find_ineligible_draws
from cohort_release.sources.tables import Tables

_RUN_KEYS = ["run_id"]


def audit_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose recorded quotas do not add up to their budget."""
    tables = Tables(spark, data_dir)
    return audits.audit_budget(tables.read("past_runs"), tables.read("past_quotas"))


def audit_draw_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strata where a run's sample size differs from its quota or a professional was sampled twice."""
    tables = Tables(spark, data_dir)
    findings = audits.audit_draw_counts(
        tables.read("past_quotas"), tables.read("past_rosters"), by=_RUN_KEYS
    )
    return findings.withColumnRenamed("drawn_units", "drawn_professionals")


def audit_wave_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sampled professionals who were excluded or had already been sampled in the same study."""
    runs, rosters, exclusions = map(
        Tables(spark, data_dir).read, ("past_runs", "past_rosters", "exclusions")
    )
    return find_ineligible_draws(runs, rosters, exclusions)


def audit_token_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens in saved registries that map to multiple ids or equal an original id."""
    registries = parse_registry_files(Tables(spark, data_dir).read("registry_files"))
    return audits.audit_token_collisions(
        explode_registry_entries(registries), _RUN_KEYS
    )


def audit_token_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each wave's registry preserves every entry from the study's previous registry."""
    tables = Tables(spark, data_dir)
    return token_stability(
        tables.read("past_runs"), parse_registry_files(tables.read("registry_files"))
    )


def audit_id_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find original ids left in the id columns of delivered datasets."""
    tables = Tables(spark, data_dir)
    return audits.audit_id_leaks(
        tables.read("delivered_events"), tables.read("care_events"), by=_RUN_KEYS
    )


def audit_free_text_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find original ids in the free-text column, which extractions pass through unchanged."""
    tables = Tables(spark, data_dir)
    return find_free_text_leaks(
        tables.read("delivered_events"),
        distinct_ids(tables.read("care_events")),
        _RUN_KEYS,
    )


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivered dataset contains all of its professionals' events and no extra rows."""
    table_names = (
        "past_runs",
        "past_rosters",
        "care_events",
        "id_registry",
        "delivered_events",
    )
    runs, rosters, events, registry, deliveries = map(
        Tables(spark, data_dir).read, table_names
    )
    return reconciliation.reconcile_deliveries(
        runs, rosters, events, registry, deliveries
    )


def small_stratum_exposure(
    spark: SparkSession, data_dir: str, safe_size: int = 5
) -> DataFrame:
    """Flag samples from strata small enough that organization and cohort could re-identify a professional."""
    tables = Tables(spark, data_dir)
    at_risk = exposure.small_stratum_exposure(
        tables.read("past_rosters"), tables.read("care_events"), safe_size
    )
    return at_risk.select(
        "run_id", *STRATUM_KEYS, "drawn", "population", "organization_population"
    )


def timestamp_linkage_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the re-identification risk of linking a delivery's unchanged cohorts and timestamps to the log."""
    tables = Tables(spark, data_dir)
    return exposure.timestamp_linkage_risk(
        tables.read("delivered_events"), tables.read("care_events")
    )
