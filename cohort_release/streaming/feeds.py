"""Streaming feeds for researchers. Shareable and private outputs are written to separate directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from cohort_release.functions.ticks import period_bounds_as_timestamps, in_row_period
from cohort_release.model import (
    CARE_LOG,
    ORGANIZATION,
    PROFESSIONAL,
    REGISTRY_KEYS,
    EventLayout,
)
from cohort_release.operators.joins import Lookup, LookupChain
from cohort_release.operators.pseudonyms import (
    PseudonymizedEvents,
    entity_tokens,
    stack_ids,
)
from cohort_release.operators.selection import Units, unit_table
from cohort_release.plans.registries import StoredRegistry
from cohort_release.session import checkpoint
from cohort_release.sources.files import repartition_for_write
from cohort_release.sources.store import BatchStore
from cohort_release.streaming.runner import start


class Feed:
    """The outputs of a stream: rows under ``shared``; quarantine, registry and ledger under ``private``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.registry_folder = f"{folder}/private/registry"
        self.ledger = BatchStore(spark, f"{folder}/private/ledger")
        self._shared = BatchStore(spark, f"{folder}/shared")
        self._quarantine = BatchStore(spark, f"{folder}/private/quarantine")

    def append(
        self,
        batch_name: str,
        shared_df: DataFrame,
        quarantined_df: DataFrame | None = None,
    ) -> None:
        """Append a batch. Both commits are idempotent, so a replay recovers from a failure between them."""
        if quarantined_df is not None:
            self._quarantine.commit(
                batch_name, rows=repartition_for_write(quarantined_df)
            )
        self._shared.commit(batch_name, rows=shared_df)

    def shared_rows(self) -> DataFrame:
        return self._shared.read("rows")

    def quarantined_rows(self) -> DataFrame:
        return self._quarantine.read("rows")


def stream_registered_units(
    events: DataFrame,
    registry: DataFrame,
    exclusions: Units,
    folder: str,
    trigger_interval: str | None = None,
    layout: EventLayout = CARE_LOG,
) -> StreamingQuery:
    """Share pseudonymized events for registered, non-excluded units, and quarantine rows with unmapped ids."""
    spark = events.sparkSession
    excluded_df = unit_table(spark, exclusions, layout).select(
        lit(layout.unit_entity).alias("entity"), col(layout.unit).alias("original_id")
    )
    # Filter excluded units out of the registry up front to avoid a join in every micro-batch.
    allowed_df = checkpoint(
        registry.join(excluded_df.distinct(), excluded_df.columns, "left_anti")
    )
    feed = Feed(spark, folder)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        pseudonymized = PseudonymizedEvents(
            batch_df, allowed_df, layout, registered_only=True
        )
        feed.append(batch_name, pseudonymized.releasable(), pseudonymized.held_back())

    return start(events, folder, write_batch, trigger_interval)


def register_and_pseudonymize(
    events: DataFrame,
    registry: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    layout: EventLayout = CARE_LOG,
) -> StreamingQuery:
    """Pseudonymize every row, assigning each new id a random token that is persisted before use.

    The ``tokens`` table in the feed's ledger records the number of rows written per id and token.
    """
    feed = Feed(events.sparkSession, folder)
    stored_registry = StoredRegistry(
        events.sparkSession, feed.registry_folder, initial=registry
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        counts_df = checkpoint(batch_df.groupBy(*layout.entities).count())
        id_counts = stack_ids(counts_df, layout, keep=["count"]).groupBy(*REGISTRY_KEYS)
        id_counts = checkpoint(id_counts.agg(F.sum("count").alias("count")))
        # The tokens of one micro-batch can often be broadcast even when the whole registry cannot.
        tokens_df = checkpoint(
            stored_registry.register(id_counts).join(id_counts, list(REGISTRY_KEYS))
        )
        feed.ledger.commit(batch_name, tokens=tokens_df)
        feed.append(
            batch_name,
            PseudonymizedEvents(
                batch_df, tokens_df, layout, counts=counts_df
            ).strictly(),
        )

    return start(events, folder, write_batch, trigger_interval)


def validate_deliveries(
    deliveries: DataFrame,
    runs: DataFrame,
    registry: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Share the outgoing rows that pass all checks, and quarantine the others with a ``verdict``.

    The verdict is the first failed check: ``unknown_run``, ``bad_professional`` (null or not a professional
    token), ``bad_organization`` (non-null and not an organization token) or ``outside_period``.
    """

    def build_token_lookup(entity: str, join_key: str) -> Lookup:
        tokens_df = (
            entity_tokens(registry, entity)
            .select(col("token").alias(join_key))
            .distinct()
        )
        return Lookup(
            checkpoint(tokens_df.withColumn(f"is_{entity}", lit(True))), join_key
        )

    lookups = [
        Lookup(runs.select("run_id", *period_bounds_as_timestamps()), "run_id"),
        build_token_lookup(PROFESSIONAL, "professional_id"),
        build_token_lookup(ORGANIZATION, "organization_id"),
    ]
    verdict = (
        when(col("start_period").isNull(), "unknown_run")
        .when(col("is_professional").isNull(), "bad_professional")
        .when(
            col("organization_id").isNotNull() & col("is_organization").isNull(),
            "bad_organization",
        )
        .when(~in_row_period(col("ts")), "outside_period")
    )
    feed = Feed(deliveries.sparkSession, folder)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        joined_df = LookupChain(batch_df, dict.fromkeys(lookups, "left")).rows()
        validated_df = joined_df.select(*deliveries.columns, verdict.alias("verdict"))
        is_valid = col("verdict").isNull()
        feed.append(
            batch_name,
            validated_df.filter(is_valid).drop("verdict"),
            validated_df.filter(~is_valid),
        )

    return start(deliveries, folder, write_batch, trigger_interval)
