"""Run an end-to-end extraction: read events and settings from files, and write a release with a comparison report."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cohort_release.errors import (
    ArgumentsChangedError,
    DamagedRegistryError,
    MissingColumnsError,
)
from cohort_release.model import CARE_LOG, REGISTRY_COLUMNS
from cohort_release.operators.audits import have_same_rows
from cohort_release.operators.exports import expand_extra_columns
from cohort_release.operators.validation import with_event_types
from cohort_release.plans.ingest import event_store, export_digest, load_exports
from cohort_release.plans.release import Release
from cohort_release.plans.wave import Wave
from cohort_release.sources.csv_files import read_csv, scan_events_csv
from cohort_release.sources.files import Location
from cohort_release.sources.registry_json import read_id_registry
from cohort_release.sources.settings import read_settings
from cohort_release.sources.whole_files import read_whole_files

logger = logging.getLogger(__name__)

INPUT_FORMATS = ("csv", "exports", "parquet")


def extract_from_files(
    spark: SparkSession,
    input_path: str,
    settings_file: str,
    folder: str,
    registry_file: str | None = None,
    cumulative: bool = False,
    input_format: str | None = None,
    **options,
) -> Release:
    """Run one wave on the events at ``input_path``; a missing path fails before anything is written.

    If omitted, ``input_format`` is inferred: ``parquet`` for Parquet input, ``exports`` for any other
    folder and ``csv`` for any other file. The supported formats are:

    * ``csv``: a single event log of any size, read in strict mode, so any invalid value fails the run;
    * ``exports``: all files under a folder, accepted or rejected individually and recorded in ``private/ingest``;
    * ``parquet``: typed events, or exports stored as rows with a ``file_text`` column.

    ``options`` are passed to ``Wave``. By default, the release is written as CSV with a comparison report.
    """
    source = Location(spark, input_path).require()
    settings = read_settings(spark, settings_file)
    registry = (
        _read_registry(Location(spark, registry_file).require())
        if registry_file
        else None
    )
    input_format = input_format or _infer_format(source)
    input_name = f"{source.uri.rstrip('/')} ({input_format})"
    Release(spark, folder).refuse_other_arguments({"input": input_name})
    events = _read_events(source, input_format, folder)
    options = {
        "file_format": "csv",
        "compare": True,
        "cumulative": cumulative,
        "input_name": input_name,
        **options,
    }
    return Wave(
        events,
        settings,
        folder,
        registry=registry,
        registry_name=registry_file,
        **options,
    ).run()


def read_exclusions(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table, or a CSV with a header, that has the column ``professional_id``."""
    source = Location(spark, path).require()
    exclusions = (
        spark.read.parquet(path) if _is_parquet(source) else read_csv(spark, path)
    )
    if CARE_LOG.unit not in exclusions.columns:
        raise MissingColumnsError([CARE_LOG.unit], [])
    return exclusions


def _is_parquet(source: Location) -> bool:
    names = [source.path.rstrip("/"), *(source.names() if source.is_folder() else [])]
    return any(name.endswith(".parquet") for name in names)


def _infer_format(source: Location) -> str:
    if _is_parquet(source):
        return "parquet"
    return "exports" if source.is_folder() else "csv"


def _read_registry(source: Location) -> DataFrame:
    if not _is_parquet(source):
        return read_id_registry(source.spark, source.path)
    registry = source.spark.read.parquet(source.path)
    if not set(REGISTRY_COLUMNS) <= set(registry.columns):
        raise DamagedRegistryError(
            f"{source.path} lacks one of the columns {REGISTRY_COLUMNS}"
        )
    return registry


def _read_events(source: Location, input_format: str, folder: str) -> DataFrame:
    spark = source.spark
    if input_format == "csv":
        return with_event_types(scan_events_csv(spark, source.path, strict=True))
    if input_format == "exports":
        return _ingest(read_whole_files(spark, source.path, with_hidden=True), folder)
    if input_format == "parquet":
        df = spark.read.parquet(source.path)
        return _ingest(df, folder) if "file_text" in df.columns else df
    raise ValueError(f"the input format must be one of {INPUT_FORMATS}")


def _ingest(files: DataFrame, folder: str) -> DataFrame:
    """Load the exports and return their events. On a rerun, the exports must match those already loaded."""
    store = event_store(files.sparkSession, f"{folder}/private/ingest")
    if store.is_empty():
        load_exports(files, store)
    elif not have_same_rows(
        files.select(export_digest()), store.read("files").select("content")
    ):
        raise ArgumentsChangedError(f"the run in {folder} began with other exports")
    rejected_counts = dict(
        store.read("files")
        .filter("status != 'loaded'")
        .groupBy("status")
        .count()
        .collect()
    )
    if rejected_counts:
        logger.warning(
            "Rejected files by reason: %s. They are quarantined in %s.",
            rejected_counts,
            store.root.path,
        )
    return expand_extra_columns(store.read("events").drop("file_id", "record_no"))
