"""Streaming jobs over the platform's tables. Each processes all available data and reports on its persisted output.

Rerunning a job with the same ``output_dir`` processes only the files added since the previous run.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from cohort_release.jobs.defaults import AS_OF, AUDIT_SEED, STUDY_PERIOD
from cohort_release.model import REGISTRY_KEYS, STRATUM_KEYS, Period
from cohort_release.operators.audits import audit_row_counts, require_audits_pass
from cohort_release.operators.pseudonyms import stack_ids
from cohort_release.operators.selection import exclude_units, filter_period
from cohort_release.plans.registries import StoredRegistry
from cohort_release.session import resolve_output_folder
from cohort_release.sources.tables import Tables
from cohort_release.streaming import feeds, ingest
from cohort_release.streaming.strata import StratumSample, StratumStats


def stream_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each valid CSV export once as it arrives, then count the loaded events by day and type."""
    folder = resolve_output_folder(spark, output_dir, "export-stream")
    ingest.load_arriving_exports(
        Tables(spark, data_dir).stream("export_files"), folder
    ).awaitTermination()
    return (
        ingest.event_store(spark, folder)
        .read("events")
        .groupBy(col("ts").cast("date").alias("event_day"), "event_type")
        .agg(
            count("*").alias("event_count"),
            count_distinct("professional_id").alias("professionals"),
        )
    )


def stream_validate_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route incoming raw rows to the typed table or to quarantine, then report both row counts per batch."""
    folder = resolve_output_folder(spark, output_dir, "validation-stream")
    ingest.validate_arriving_rows(
        Tables(spark, data_dir).stream("raw_events"), folder
    ).awaitTermination()
    store = ingest.event_store(spark, folder)
    valid = store.read("events").select("batch_id", "ts")
    quarantined = store.read("quarantine").select("batch_id")
    return (
        valid.unionByName(quarantined, allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            count("ts").alias("valid_rows"),
            count_if(col("ts").isNull()).alias("quarantined_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def stream_stratum_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Incrementally update each eligible stratum's size and mean history length for the next allocation."""
    tables = Tables(spark, data_dir)
    stats = StratumStats(
        spark, resolve_output_folder(spark, output_dir, "stratum-stream")
    )
    eligible_events = exclude_units(
        filter_period(tables.stream("care_events"), period), tables.read("exclusions")
    )
    stats.follow(eligible_events).awaitTermination()
    return stats.read()


def stream_stratum_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    size: int = 3,
    seed: int = AUDIT_SEED,
) -> DataFrame:
    """Maintain a uniform sample of up to ``size`` professionals per stratum, matching the seeded batch sample."""
    sample = StratumSample(
        spark, resolve_output_folder(spark, output_dir, "sample-stream"), size, seed
    )
    sample.follow(
        filter_period(Tables(spark, data_dir).stream("care_events"), period)
    ).awaitTermination()
    return sample.read().select(*STRATUM_KEYS, "slot", "professional_id")


def stream_register_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a stable random token to each new ID, then report event counts per registry entry."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "registration-stream")
    feeds.register_and_pseudonymize(
        tables.stream("care_events"), tables.read("id_registry"), folder
    ).awaitTermination()
    feed = feeds.Feed(spark, folder)
    # Existing entries may share a token, so per-entry counts need the ledger. Reconcile it with the feed first.
    ledger = feed.ledger.read("tokens")
    feed_counts = (
        stack_ids(feed.shared_rows())
        .groupBy("entity", col("original_id").alias("token"))
        .count()
    )
    require_audits_pass(
        {
            "tokens with rows lost or doubled": audit_row_counts(
                ledger, feed_counts, ["entity", "token"]
            )
        }
    )

    token_usage = ledger.groupBy(*REGISTRY_KEYS).agg(
        F.sum("count").alias("event_count"),
        count_distinct("token").alias("tokens_used"),
    )
    entries = StoredRegistry(spark, feed.registry_folder).read()
    entries = entries.select(
        *REGISTRY_KEYS, "is_new", when(~col("is_new"), col("token")).alias("kept_token")
    )
    return entries.join(token_usage, list(REGISTRY_KEYS), "left").fillna(0)


def stream_pseudonymized_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Stream events of previously sampled professionals to researchers, pseudonymized with existing tokens."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "feed")
    events = filter_period(tables.stream("care_events"), Period(end=as_of))
    registry = tables.read("id_registry")
    exclusions = tables.read("exclusions")
    feeds.stream_registered_units(
        events, registry, exclusions, folder
    ).awaitTermination()
    return feeds.Feed(spark, folder).shared_rows()


def stream_release_guard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine outgoing rows with an unknown token or out-of-period timestamp, then count rows per verdict."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "guarded-feed")
    outgoing_events = tables.stream("delivered_events")
    feeds.validate_deliveries(
        outgoing_events, tables.read("past_runs"), tables.read("id_registry"), folder
    ).awaitTermination()
    feed = feeds.Feed(spark, folder)
    output_rows = (
        feed.shared_rows()
        .withColumn("verdict", lit("passed"))
        .unionByName(feed.quarantined_rows())
    )
    return output_rows.groupBy("run_id", "verdict").agg(count("*").alias("row_count"))
