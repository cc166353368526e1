"""Pseudonym registry jobs: registry file I/O, token generation and reverse lookup from token to id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, explode, lit, max_by, min_by

from cohort_release.jobs.defaults import STUDY_PERIOD
from cohort_release.model import REGISTRY_COLUMNS, REGISTRY_KEYS, Period
from cohort_release.operators import pseudonyms, registry_files, repairs
from cohort_release.operators.audits import require_audits_pass
from cohort_release.plans.registries import StoredRegistry
from cohort_release.session import checkpoint, resolve_output_folder
from cohort_release.sources.registry_json import write_id_registry
from cohort_release.sources.store import BatchStore
from cohort_release.sources.tables import Tables


def read_registry_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load saved JSON registries as rows. Corrupt files are skipped and reported, or raise in strict mode."""
    return _load_registry_entries(
        Tables(spark, data_dir),
        resolve_output_folder(spark, output_dir, "registry-read"),
        strict,
    )


def check_registry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each past run's saved registry is valid input for a later wave."""
    tables = Tables(spark, data_dir)
    parsed = registry_files.parse_registry_files(tables.read("registry_files"))
    return registry_files.registry_file_report(tables.read("past_runs"), parsed)


def write_registry_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the registry in the JSON format that later waves load; read it back and summarize it per entity."""
    folder = resolve_output_folder(spark, output_dir, "registry-json")
    saved_registry = write_id_registry(
        Tables(spark, data_dir).read("id_registry"), f"{folder}/private/registry_json"
    )
    entities = spark.range(1).select(
        explode(lit(list(registry_files.MEMBERS))).alias("entity")
    )
    summaries = saved_registry.groupBy("entity").agg(
        count("*").alias("entries"),
        count_distinct("token").alias("distinct_tokens"),
        F.min("original_id").alias("first_id"),
        F.max("original_id").alias("last_id"),
        min_by("token", "original_id").alias("first_token"),
        max_by("token", "original_id").alias("last_token"),
    )
    return entities.join(summaries, "entity", "left").fillna(0)


def merge_registry_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all readable registry files into a stored copy of the registry; existing entries take precedence."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "registry-merge")
    entries = _load_registry_entries(tables, folder)
    store = StoredRegistry(
        spark, f"{folder}/private/registry", initial=tables.read("id_registry")
    )
    store.merge(entries)
    return registry_files.count_conflicting_tokens(
        store.read().select(*REGISTRY_COLUMNS, "source_run_id"), entries
    )


def unmapped_ids(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Find the ids that still need a token before the rostered professionals' events can be released."""
    tables = Tables(spark, data_dir)
    return pseudonyms.unmapped_ids(
        tables.events_in(period),
        tables.read("past_rosters"),
        tables.read("id_registry"),
    )


def mint_missing_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate a random token for each unregistered id in the event log; return the updated registry as saved."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "minted-tokens")
    registry = tables.read("id_registry")
    store = StoredRegistry(spark, f"{folder}/private/registry", initial=registry)
    store.register(checkpoint(pseudonyms.distinct_ids(tables.read("care_events"))))
    comparison = store.read().join(
        registry.withColumnRenamed("token", "old_token"), list(REGISTRY_KEYS), "left"
    )
    return comparison.select(*REGISTRY_KEYS, "is_new", "old_token", "token")


def mint_keyed_tokens(spark: SparkSession, data_dir: str, *, secret: str) -> DataFrame:
    """Derive a keyed token for each id in the event log, reproducible on any system with the same secret."""
    ids = pseudonyms.distinct_ids(Tables(spark, data_dir).read("care_events"))
    tokens = checkpoint(pseudonyms.generate_keyed_pseudonyms(ids, secret))
    require_audits_pass(
        {
            "tokens shared by several ids": tokens.groupBy("token")
            .count()
            .filter("count > 1")
        }
    )
    return tokens


def trace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the original ids and activity for the tokens that researchers pasted into trace requests."""
    requests, registry, events = map(
        Tables(spark, data_dir).read, ("trace_requests", "id_registry", "care_events")
    )
    return pseudonyms.trace_tokens(requests, registry, events)


def recover_lost_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the ids of professionals whose delivered tokens are missing from the registry, to avoid resampling them."""
    deliveries, events, registry = map(
        Tables(spark, data_dir).read, ("delivered_events", "care_events", "id_registry")
    )
    return repairs.recover_tokens(deliveries, events, registry)


def _load_registry_entries(
    tables: Tables, folder: str, strict: bool = False
) -> DataFrame:
    parsed = registry_files.parse_registry_files(tables.read("registry_files"), strict)
    reports = BatchStore(tables.spark, f"{folder}/private/reports")
    reports.commit(unreadable_files=registry_files.unreadable_files(parsed))
    return registry_files.explode_registry_entries(parsed)
