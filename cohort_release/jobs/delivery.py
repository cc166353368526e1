"""Jobs that deliver data to researchers: pseudonymization, file exports, incremental updates and withdrawals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohort_release.jobs.defaults import AS_OF
from cohort_release.operators.deliveries import get_study_updates
from cohort_release.operators.exposure import generalize_strata
from cohort_release.operators.free_text import mask_ids
from cohort_release.operators.pseudonyms import PseudonymizedEvents, distinct_ids
from cohort_release.plans.archive import DeliveryArchive
from cohort_release.plans.publish import PastRuns, publish_valid_runs
from cohort_release.plans.reissue import rebuild_releases, rotate_tokens
from cohort_release.session import checkpoint, resolve_output_folder
from cohort_release.sources.csv_files import read_dataset, write_dataset
from cohort_release.sources.files import repartition_for_write, write_table
from cohort_release.sources.keyed import write_keyed
from cohort_release.sources.tables import Tables


def pseudonymize_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Replace the organization and professional ids in registered professionals' events with tokens.

    Rows whose organization has no token are quarantined; in strict mode they fail the job instead.
    """
    tables = Tables(spark, data_dir)
    events = PseudonymizedEvents(
        tables.read("care_events"), tables.read("id_registry"), registered_only=True
    )
    if strict:
        return events.strictly()
    folder = resolve_output_folder(spark, output_dir, "pseudonymized")
    write_table(
        repartition_for_write(events.held_back()), f"{folder}/private/quarantine"
    )
    return events.releasable()


def write_shared_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write events with tokens for both ids to the CSV dataset for researchers, then read it back and return it."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "shared-dataset")
    events = tables.read("care_events").filter(col("organization_id").isNotNull())
    dataset = PseudonymizedEvents(
        events, tables.read("id_registry"), registered_only=True
    ).releasable()
    write_dataset(dataset, f"{folder}/shared/dataset")
    return read_dataset(spark, f"{folder}/shared/dataset").fillna("")


def mask_ids_in_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask original ids that leaked into the free-text column of delivered datasets."""
    tables = Tables(spark, data_dir)
    return mask_ids(
        tables.read("delivered_events"), distinct_ids(tables.read("care_events"))
    )


def generalize_small_strata(
    spark: SparkSession, data_dir: str, safe_size: int = 5
) -> DataFrame:
    """Determine how far each stratum's cohort and organization must be generalized for k-anonymity."""
    return generalize_strata(Tables(spark, data_dir).read("care_events"), safe_size)


def publish_audited_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit all past runs and publish those that pass, keeping shared and private outputs separate."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "publication")
    past_runs = PastRuns(
        *map(
            tables.read,
            ("past_runs", "past_quotas", "past_rosters", "delivered_events"),
        )
    )
    return publish_valid_runs(
        past_runs, tables.read("exclusions"), tables.read("care_events"), folder
    )


def deliver_study_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Deliver the new and late-arriving events since each study's latest release."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "study-updates")
    events, runs, rosters, exclusions = map(
        tables.read, ("care_events", "past_runs", "past_rosters", "exclusions")
    )
    pending_events = checkpoint(
        get_study_updates(events, runs, rosters, exclusions, as_of).drop("loaded_on")
    )
    updates = PseudonymizedEvents(pending_events, tables.read("id_registry"))
    write_table(
        repartition_for_write(updates.held_back()), f"{folder}/private/held_back"
    )
    return write_keyed(updates.releasable(), f"{folder}/shared/updates", "study_id")


def withdraw_excluded_professionals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete currently excluded professionals' rows from the stored deliveries and report counts per run."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "delivery-archive")
    archive = DeliveryArchive(spark, folder, initial=tables.read("delivered_events"))
    return archive.withdraw(tables.read("exclusions"), tables.read("id_registry"))


def rebuild_past_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild every past run's dataset from the log and its saved roster and registry; return the combined rows."""
    table_names = (
        "care_events",
        "past_runs",
        "past_rosters",
        "registry_files",
        "exclusions",
    )
    return rebuild_releases(
        *map(Tables(spark, data_dir).read, table_names),
        resolve_output_folder(spark, output_dir, "rebuilt"),
    )


def rotate_study_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reissue all deliveries with new random tokens per study; return the old-to-new token mapping."""
    deliveries, runs, registry = map(
        Tables(spark, data_dir).read, ("delivered_events", "past_runs", "id_registry")
    )
    return rotate_tokens(
        deliveries, runs, registry, resolve_output_folder(spark, output_dir, "rotated")
    )
