"""CSV readers and writers for event logs, datasets and rosters."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, inline, lit, struct

from cohort_release.errors import MissingColumnsError
from cohort_release.functions.csv_text import split_cells
from cohort_release.model import CARE_LOG, EVENT_COLUMNS, EventLayout
from cohort_release.operators.exports import (
    bind_cells,
    to_release_error,
    record_errors,
    expand_extra_columns,
    with_header,
)
from cohort_release.operators.joins import join_lookup
from cohort_release.session import checkpoint, stored
from cohort_release.sources.csv_records import assemble_records, read_lines
from cohort_release.sources.files import Location

# RFC 4180 with a header: quotes are escaped by doubling, and whitespace in cells is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# By default, the reader treats a NUL next to a quote as an escape character and drops it.
_READ_OPTIONS = {**_DIALECT, "charToEscapeQuoteEscaping": '"', "enforceSchema": False}

RELEASE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# The format that validation accepts, for datasets that will be read back as input.
INPUT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
# Most readers cannot split a multiline CSV file across tasks, so cap the file size.
RECORDS_PER_FILE = 2_000_000


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a directory of files with identical headers, as strings. Expects one record per line."""
    Location(spark, path).require()
    return spark.read.csv(path, mode="FAILFAST", **_READ_OPTIONS)


def scan_events_csv(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read a plain or compressed CSV event log of any size, with all columns as strings.

    ``path`` is a file or a directory that is read recursively; each file is parsed against its own header. Extra
    columns are kept and missing cells are empty. Raises on a missing path, a missing required column, an unclosed
    quote or too many cells, and in ``strict`` mode on an invalid cohort or time. Record errors give file and line.

    All logs use the same parser, which runs once: the parsed cells are materialized for downstream reads.
    """
    Location(spark, path).require()
    lines = read_lines(spark, path)
    records = assemble_records(lines)
    first_records = records.groupBy("file").agg(
        F.min(struct("block", "place", "record")).alias("first")
    )
    headers = checkpoint(with_header(first_records, col("first.record")))
    worst_header = (
        headers.orderBy(array_min("header.required"), "file")
        .select(split_cells(col("first.record")))
        .first()
    )
    if missing_cols := set(EVENT_COLUMNS) - (
        header_cols := set(worst_header[0] if worst_header else ())
    ):
        raise MissingColumnsError(missing_cols, header_cols - set(EVENT_COLUMNS))

    joined_df = join_lookup(
        records,
        headers.select("file", "header", col("first.place").alias("header_place")),
        "file",
    )
    parsed_df = stored(bind_cells(joined_df), "csv-cells")
    is_data_row = col("place") != col("header_place")
    errors_df = parsed_df.select(
        "file", "block", "place", inline(record_errors(is_data_row & lit(strict)))
    )
    if first_error := errors_df.orderBy(errors_df.columns).first():
        raise to_release_error(
            first_error, f"{first_error.file}, line {_line_number(lines, first_error)}"
        )
    return expand_extra_columns(
        parsed_df.filter(is_data_row).select(*EVENT_COLUMNS, "extras"), headers
    )


def _line_number(lines: DataFrame, record: Row) -> int:
    is_earlier = (col("block") < record.block) | (col("block") == record.block) & (
        col("place") < record.place
    )
    return lines.filter((col("file") == record.file) & is_earlier).count() + 1


def write_dataset(
    df: DataFrame, path: str, time_format: str = RELEASE_TIME_FORMAT
) -> None:
    """Write UTF-8 CSV files, each with a header, to a new directory. Nulls become empty cells."""
    writer = df.write.options(
        timestampFormat=time_format,
        timestampNTZFormat=time_format,
        lineSep="\n",
        maxRecordsPerFile=RECORDS_PER_FILE,
        **_DIALECT,
    )
    with Location(df.sparkSession, path).staged() as staging:
        writer.csv(staging.path)


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_dataset``, with all columns as strings and empty cells as null."""
    return spark.read.csv(
        path, multiLine=True, lineSep="\n", mode="FAILFAST", **_READ_OPTIONS
    )


def write_roster(
    sample_df: DataFrame, path: str, layout: EventLayout = CARE_LOG
) -> None:
    """Write the original unit id of each sampled row as a single-column CSV. The output must not be shared."""
    write_dataset(sample_df.select(layout.unit), path)
