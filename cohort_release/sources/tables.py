"""The care platform's tables: one Parquet file or directory each, named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohort_release.model import REGISTRY_SCHEMA, Period
from cohort_release.sources.files import Location

_HISTORY = "organization_id string, professional_id string, professional_cohort string"
_EVENT = f"{_HISTORY}, ts timestamp_ntz, event_type string, detail string"
_SETTINGS = "number_of_samples bigint, start_period date, end_period date"

SCHEMAS = {
    "care_events": f"{_EVENT}, loaded_on date",
    "raw_events": f"batch_id bigint, line_no bigint, {_HISTORY}, ts string, event_type string",
    "export_files": "file_id bigint, file_name string, received_at timestamp_ntz, file_text string",
    "id_registry": REGISTRY_SCHEMA,
    "registry_files": "run_id bigint, file_text string",
    "exclusions": "professional_id string, listed_on date, reason string",
    "wave_settings": f"study string, wave int, {_SETTINGS}",
    "past_runs": f"run_id bigint, study_id bigint, run_date date, {_SETTINGS}, include_all_in_output boolean",
    "past_quotas": "run_id bigint, organization_id string, professional_cohort string, expected_samples bigint",
    "past_rosters": f"run_id bigint, {_HISTORY}",
    "delivered_events": f"run_id bigint, {_EVENT}",
    "trace_requests": "request_id bigint, asked_at timestamp_ntz, token string",
}

# Approximate micro-batch size when a stream processes a backlog.
MICRO_BATCH_BYTES = 256 * 1024**3
# A Parquet file of up to this size usually has a single row group, which only one task can read.
ROW_GROUP_BYTES = 128 * 1024**2


@dataclass(frozen=True)
class Tables:
    """Reader for the tables in one data directory."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def events_in(self, period: Period) -> DataFrame:
        return self.read("care_events").filter(period.contains(col("ts")))

    def read_as_stored(self, table_name: str) -> DataFrame:
        """Read the table with its schema inferred from the files, for input that is not yet validated."""
        return self.spark.read.parquet(self.path(table_name))

    def read_spread(self, table_name: str) -> DataFrame:
        """Like ``read_as_stored``, but repartition a single small file across all cores for costly per-row work."""
        df = self.read_as_stored(table_name)
        source = Location(self.spark, self.path(table_name))
        is_small_file = not source.is_folder() and source.size() <= ROW_GROUP_BYTES
        return (
            df.repartition(self.spark.sparkContext.defaultParallelism)
            if is_small_file
            else df
        )

    def stream(self, table_name: str) -> DataFrame:
        """Stream the table's existing and new files, using the schema of the existing ones."""
        reader = self.spark.readStream.schema(self.read_as_stored(table_name).schema)
        reader = reader.option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
        # The file source accepts a single file only through a glob pattern.
        return reader.parquet(f"{self.folder}/{{{table_name}}}.parquet")
