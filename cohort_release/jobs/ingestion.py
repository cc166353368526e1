"""Ingestion jobs that validate and load events from CSV exports and raw text rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, try_element_at

from cohort_release.model import EVENT_COLUMNS
from cohort_release.operators import exports, validation
from cohort_release.plans.ingest import event_store, load_exports, load_raw_events
from cohort_release.session import checkpoint, resolve_output_folder
from cohort_release.sources.files import write_table
from cohort_release.sources.tables import Tables
from cohort_release.sources.whole_files import read_whole_files


def ingest_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each CSV export atomically into the typed event table; return each file's status and loaded row count."""
    store = event_store(
        spark, resolve_output_folder(spark, output_dir, "export-ingest")
    )
    load_exports(Tables(spark, data_dir).read("export_files"), store)
    loaded_counts = (
        store.read("events").groupBy("file_id").agg(count("*").alias("rows_loaded"))
    )
    return (
        store.read("files")
        .select("file_id", "status")
        .join(loaded_counts, "file_id", "left")
        .fillna(0)
    )


def ingest_raw_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw rows and quarantine those with an invalid cohort or timestamp; return the typed table."""
    store = event_store(spark, resolve_output_folder(spark, output_dir, "raw-ingest"))
    load_raw_events(Tables(spark, data_dir).read_as_stored("raw_events"), store)
    return store.read("events").select("batch_id", "line_no", *EVENT_COLUMNS)


def scan_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse readable exports into one table of unvalidated strings, and write a report of the unreadable files."""
    files = Tables(spark, data_dir).read("export_files")
    folder = resolve_output_folder(spark, output_dir, "export-scan")
    records = checkpoint(exports.split_exports(files))
    errors = exports.validate_export_files(files, records, check_cells=False).filter(
        col("fault").isNotNull()
    )
    unreadable = write_table(errors.drop("records"), f"{folder}/unreadable_files")
    detail = try_element_at("extras", lit("detail")).alias("detail")
    return exports.exclude_rejected_files(records, unreadable).select(
        "file_id", "record_no", *EVENT_COLUMNS, detail
    )


def check_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing and extra columns in each export's header before loading."""
    return exports.check_headers(Tables(spark, data_dir).read("export_files"))


def locate_export_faults(
    spark: SparkSession,
    data_dir: str,
    exports_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report the file, line, record and column of every error in the exports, without exposing cell values.

    Reads from ``exports_dir`` if set, otherwise from the ``export_files`` table. Strict mode fails on any error.
    """
    files = (
        read_whole_files(spark, exports_dir)
        if exports_dir
        else Tables(spark, data_dir).read("export_files")
    )
    return exports.locate_export_errors(files, strict)


def validate_event_cells(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report every invalid cohort and timestamp value; in strict mode, fail if any is found."""
    raw_events = Tables(spark, data_dir).read_as_stored("raw_events")
    return validation.validate_events(raw_events, ["batch_id", "line_no"], strict)


def reject_invalid_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each export batch as a whole, as a strict read would, and report its first invalid cell."""
    return validation.validate_batches(
        Tables(spark, data_dir).read_as_stored("raw_events")
    )


def report_undocumented_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count event log values that pass validation but deviate from the documentation and can distort strata."""
    return validation.count_undocumented_values(
        Tables(spark, data_dir).read("care_events")
    )
