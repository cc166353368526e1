"""Ingest raw text into the typed event table. Each load commits one ``BatchStore`` batch with these tables:

* ``events``: the typed rows;
* ``quarantine``: the rejected input, unchanged, with the rejection reason;
* ``files`` or ``batches``: a ledger of received input, used to detect resubmissions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from cohort_release.operators.exports import (
    validate_export_files,
    header_error,
    exclude_rejected_files,
    split_exports,
)
from cohort_release.operators.joins import join_lookup
from cohort_release.operators.validation import (
    get_invalid_rows,
    require_event_columns,
    cast_valid_events,
    with_event_types,
)
from cohort_release.session import checkpoint, checkpoint_with_metrics, stored
from cohort_release.sources.files import repartition_for_write
from cohort_release.sources.store import BatchStore

# Records of exports above this size are repartitioned across tasks. Smaller exports are parsed without a shuffle.
LARGE_EXPORT_BYTES = 16 * 1024**2
# A load of up to this size may be read by a single task, so all its records are repartitioned.
SMALL_LOAD_BYTES = 512 * 1024**2


def event_store(spark: SparkSession, folder: str) -> BatchStore:
    """Return the ingestion store. Its ledger tables are compacted because every load reads them."""
    return BatchStore(spark, folder, compacted=["files", "batches"])


def load_raw_events(raw_df: DataFrame, store: BatchStore) -> None:
    """Cast and load valid rows and quarantine invalid ones, skipping ``(batch_id, line_no)`` keys already loaded.

    A batch can therefore span several loads. Existing rows are scanned only if an incoming batch is in the ledger.
    """
    require_event_columns(raw_df)
    if not store.is_empty():
        known_batches = checkpoint(
            raw_df.select("batch_id").intersect(store.read("batches"))
        )
        if not known_batches.isEmpty():
            join_keys = ["batch_id", "line_no"]
            loaded_keys = (
                store.read("events")
                .select(join_keys)
                .union(store.read("quarantine").select(join_keys))
            )
            loaded_keys = checkpoint(
                join_lookup(loaded_keys, known_batches, "batch_id", "left_semi")
            )
            raw_df = checkpoint(
                join_lookup(raw_df, loaded_keys, join_keys, "left_anti")
            )
        if raw_df.isEmpty():
            return
    batches = raw_df.select("batch_id").distinct()
    store.commit(
        events=cast_valid_events(raw_df),
        quarantine=repartition_for_write(get_invalid_rows(raw_df)),
        batches=batches,
    )


def export_digest() -> Column:
    """Return the hash of file name and text that identifies an export in the ledger."""
    return sha2(
        concat_ws("|", sha2("file_name", 256), sha2("file_text", 256)), 256
    ).alias("content")


def load_exports(files: DataFrame, store: BatchStore) -> None:
    """Load CSV exports, accepting or rejecting each file as a whole.

    The ledger records each file's ``rows_loaded`` and ``status``: ``hidden`` (see ``read_whole_files``),
    ``empty``, ``repeat`` (same name and text as an earlier file in this or a previous load), another error from
    ``validate_export_files``, or ``loaded``. Files already in the ledger with the same id, name and text are skipped.

    Checks on the file name, digest and header run first. Only files that pass them are parsed.
    """
    text = col("file_text")
    is_hidden = col("hidden") if "hidden" in files.columns else lit(False)
    error = when(is_hidden, "hidden").otherwise(header_error(text))
    size = octet_length(text)
    metadata_cols = ("file_id", "file_name", "received_at")
    incoming = files.select(
        *metadata_cols, export_digest(), error.alias("fault"), size.alias("bytes")
    )
    incoming, sizes = checkpoint_with_metrics(
        incoming, total=F.sum("bytes"), largest=F.max("bytes")
    )
    files = files.select(*metadata_cols, text)
    existing = incoming.limit(0)
    if not store.is_empty():
        # Scan the ledger only once. It is not shuffled as long as there are few incoming files.
        known_files = store.read("files").select("file_id", "content")
        existing = checkpoint(
            join_lookup(known_files, incoming.select("content"), "content", "left_semi")
        )
        incoming = checkpoint(
            incoming.join(existing, ["file_id", "content"], "left_anti")
        )
        if incoming.isEmpty():
            return
        files = join_lookup(files, incoming.select("file_id"), "file_id", "left_semi")

    statuses = stored(_assign_initial_status(incoming, existing), "arrivals")
    pending = join_lookup(
        files,
        statuses.filter(col("status").isNotNull()).select("file_id"),
        "file_id",
        "left_anti",
    )
    records = checkpoint(
        _split_records(pending, sizes["total"] or 0, sizes["largest"] or 0)
    )
    ledger = stored(
        _build_ledger(validate_export_files(statuses, records, check_cells=True)),
        "export-ledger",
    )
    rejected = ledger.filter(col("status") != "loaded").select("file_id", "status")
    store.commit(
        events=with_event_types(exclude_rejected_files(records, rejected)),
        quarantine=repartition_for_write(join_lookup(files, rejected, "file_id")),
        files=ledger,
    )


def _assign_initial_status(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Add a ``status`` to each file, leaving it null if the file's records still need to be validated.

    Deduplication uses an aggregation to find the earliest copy, so a heavily duplicated file does not cause skew.
    """
    originals = (
        incoming.groupBy("content")
        .agg(F.min(struct("received_at", "file_id"))["file_id"].alias("file_id"))
        .join(existing.select("content").distinct(), "content", "left_anti")
        .select("file_id", lit(True).alias("is_original"))
    )
    error = col("fault")
    status = when(error.isin("hidden", "empty") | col("is_original"), error).otherwise(
        "repeat"
    )
    flagged = incoming.join(originals, "file_id", "left")
    return flagged.withColumn("status", status).drop("fault", "bytes", "is_original")


def _split_records(files: DataFrame, total_bytes: int, largest_bytes: int) -> DataFrame:
    if total_bytes <= SMALL_LOAD_BYTES:
        return split_exports(files)
    if largest_bytes <= LARGE_EXPORT_BYTES:
        return split_exports(files, spread=False)
    is_large = octet_length("file_text") > LARGE_EXPORT_BYTES
    return split_exports(files.filter(is_large)).union(
        split_exports(files.filter(~is_large), spread=False)
    )


def _build_ledger(validation_results: DataFrame) -> DataFrame:
    return (
        validation_results.withColumn(
            "status", coalesce("status", "fault", lit("loaded"))
        )
        .withColumn(
            "rows_loaded", when(col("status") == "loaded", col("records")).otherwise(0)
        )
        .drop("records", "fault")
    )
