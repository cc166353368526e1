"""Streaming ingestion of export files and raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohort_release.operators.validation import (
    get_invalid_rows,
    require_event_columns,
    cast_valid_events,
)
from cohort_release.plans import ingest
from cohort_release.sources.files import repartition_for_write
from cohort_release.sources.store import BatchStore
from cohort_release.streaming.runner import start


def event_store(spark: SparkSession, folder: str) -> BatchStore:
    """Return the store for the ``events`` and ``quarantine`` tables written by this module's streams."""
    return ingest.event_store(spark, f"{folder}/private/ingest")


def load_arriving_exports(
    files_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Load each valid file exactly once. The persisted ledger detects duplicates however late they arrive."""
    store = event_store(files_df.sparkSession, folder)
    return start(
        files_df,
        folder,
        lambda batch_df, _: ingest.load_exports(batch_df, store),
        trigger_interval,
    )


def validate_arriving_rows(
    raw_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Write valid raw rows as typed events, and quarantine the others with their failing columns."""
    require_event_columns(raw_df)
    store = event_store(raw_df.sparkSession, folder)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        store.commit(
            batch_name,
            events=cast_valid_events(batch_df),
            quarantine=repartition_for_write(get_invalid_rows(batch_df)),
        )

    return start(raw_df, folder, write_batch, trigger_interval)
