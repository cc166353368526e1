"""Parse and validate CSV exports from a table of ``file_id``, ``file_name``, ``received_at`` and ``file_text``.

Each file has its own header and is accepted or rejected as a whole.
"""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_min,
    array_position,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    inline,
    lit,
    map_from_arrays,
    map_keys,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
)

from cohort_release.errors import InvalidCellError, MalformedFileError, ReleaseError
from cohort_release.functions.cells import null_to_empty
from cohort_release.functions.csv_text import (
    count_line_feeds,
    first_line,
    first_record,
    has_unclosed_quote,
    split_cells,
    split_records,
    split_with_line_ends,
)
from cohort_release.model import EVENT_COLUMNS
from cohort_release.operators.joins import join_lookup
from cohort_release.operators.validation import cell_errors, first_failing_column
from cohort_release.session import checkpoint

# Number of consecutive records of a file kept in one partition, so typical files stay whole and compress well.
RECORDS_TOGETHER = 5000


def check_headers(files: DataFrame) -> DataFrame:
    """Check that each file's first line has all required columns, and list the missing and extra ones."""
    column_names = coalesce(split_cells(col("header")), array().cast("array<string>"))
    missing = sort_array(array_except(_required_names(), "names"))
    extra = sort_array(array_except("names", _required_names()))
    return (
        files.withColumn("header", first_line(col("file_text")))
        .withColumn("names", column_names)
        .select(
            "file_id",
            (size(missing) == 0).alias("accepted"),
            array_join(missing, ", ").alias("missing_columns"),
            array_join(extra, ", ").alias("extra_columns"),
        )
    )


def header_error(text: Column) -> Column:
    """Return the error detectable from an export's first record alone: ``empty``, ``bad_header`` or null."""
    missing_count = array_size(
        array_except(_required_names(), split_cells(first_record(text)))
    )
    return when(first_record(text).isNull(), "empty").when(
        missing_count > 0, "bad_header"
    )


def split_exports(files: DataFrame, spread: bool = True) -> DataFrame:
    """Split files into one row per record, with ``file_id``, ``record_no`` and the columns from ``bind_cells``.

    The header is record 0, and a file without one produces no rows. With ``spread``, records are
    repartitioned before they are split into cells, so that a very large file is parsed in parallel.
    """
    split_files = files.select(
        "file_id", split_records(col("file_text")).alias("records")
    )
    # With a non-outer explode, Spark would infer a filter on empty arrays and split every text again to evaluate it.
    records = (
        with_header(split_files, get("records", 0))
        .select(
            "file_id",
            "header",
            posexplode_outer("records").alias("record_no", "record"),
        )
        .filter(col("record_no").isNotNull())
        .withColumn("record_no", col("record_no").cast("long"))
    )
    if spread:
        records = records.repartition(
            "file_id", floor(col("record_no") / RECORDS_TOGETHER)
        )
    return bind_cells(records)


def with_header(files: DataFrame, header_record: Column) -> DataFrame:
    """Add the ``header`` struct for ``bind_cells``: the column count and each name's first index (-1 if missing)."""

    def index_of(name: Column) -> Column:
        return (array_position("names", name) - 1).cast("int")

    extra_names = array_except("names", _required_names())
    header = struct(
        size("names").alias("width"),
        transform(_required_names(), index_of).alias("required"),
        map_from_arrays(extra_names, transform(extra_names, index_of)).alias("extras"),
    )
    return (
        files.withColumn("names", split_cells(header_record))
        .withColumn("header", header)
        .drop("names")
    )


def bind_cells(records: DataFrame) -> DataFrame:
    """Parse the raw ``record`` into named columns, which replace ``record`` and ``header``.

    Adds the five required columns as strings and an ``extras`` map of all others. ``header_ok`` is true
    if no required column is missing. ``record_fault`` is ``unclosed_quote``, ``surplus_cells`` or null.
    """

    def cell_at(position: Column) -> Column:
        return null_to_empty(get("cells", position))

    record = col("record")
    required_positions = col("header.required")
    has_extra_cells = size("cells") > col("header.width")
    return records.withColumn("cells", split_cells(record)).select(
        *(column for column in records.columns if column not in ("record", "header")),
        *(
            cell_at(required_positions[index]).alias(name)
            for index, name in enumerate(EVENT_COLUMNS)
        ),
        transform_values("header.extras", lambda _, position: cell_at(position)).alias(
            "extras"
        ),
        (array_min(required_positions) >= 0).alias("header_ok"),
        when(has_unclosed_quote(record), "unclosed_quote")
        .when(has_extra_cells, "surplus_cells")
        .alias("record_fault"),
    )


def record_errors(check_cells: Column) -> Column:
    """Return a ``(column_name, reason)`` array for a ``bind_cells`` row: its parse error, or else its cell errors."""
    parse_error = col("record_fault")
    return when(
        parse_error.isNotNull(), array(_error_struct(lit(""), parse_error))
    ).when(check_cells, cell_errors())


def to_release_error(error: Row, location: str) -> ReleaseError:
    """Convert an error row to the exception raised in strict mode."""
    if error.reason in ("format", "impossible"):
        return InvalidCellError(error.column_name, error.reason, location)
    return MalformedFileError(
        f"{error.reason.replace('_', ' ')} {error.column_name}".rstrip()
        + f" in {location}"
    )


def locate_export_errors(files: DataFrame, strict: bool = False) -> DataFrame:
    """List every export error with its ``record_no``, ``line_no``, ``column_name`` and ``reason``, but no raw text.

    The header is record 0. A file that is ``empty``, or whose header has an ``unclosed_quote`` or a
    ``missing_column``, is not validated further. In strict mode, the first error is raised.
    """
    split_files = files.select(
        "file_id", "file_name", split_with_line_ends(col("file_text")).alias("parts")
    )
    numbered = with_header(split_files, get("parts", 0)["record"]).select(
        "file_id",
        "file_name",
        "header",
        posexplode_outer("parts").alias("record_no", "part"),
    )
    is_header = col("record_no") == 0
    is_empty = col("record_no").isNull()
    missing_columns = F.filter(
        _required_names(), lambda _, index: col("header.required")[index] < 0
    )
    records = numbered.filter(
        is_header | is_empty | (array_min("header.required") >= 0)
    ).select(
        "file_id",
        "file_name",
        "record_no",
        "header",
        "part.*",
        when(is_header, missing_columns).alias("absent"),
    )
    records = records.repartition("file_id", floor(col("record_no") / RECORDS_TOGETHER))

    # A record normally adds one line, so computing line numbers only requires those that don't and those with errors.
    extra_lines = (
        count_line_feeds(col("lead")) + col("inner_lines") - (~is_header).cast("int")
    )
    header_errors = transform(
        "absent", lambda name: _error_struct(name, lit("missing_column"))
    )
    errors = when(is_empty, array(_error_struct(lit(""), lit("empty"))))
    errors = errors.otherwise(
        coalesce(record_errors(check_cells=~is_header), header_errors)
    )
    parsed = bind_cells(
        records.withColumn("inner_lines", count_line_feeds(col("record")))
    )
    # The explode blocks predicate pushdown, so cells are split once instead of in each filter condition.
    result_cols = inline(
        array(struct(extra_lines.alias("extra_lines"), errors.alias("faults")))
    )
    flagged = parsed.select(
        "file_id", "file_name", "record_no", "inner_lines", result_cols
    )
    flagged = flagged.filter((col("extra_lines") != 0) | (size("faults") > 0)).fillna(0)

    cumulative_extra_lines = F.sum("extra_lines").over(
        Window.partitionBy("file_id").orderBy("record_no")
    )
    line_no = 1 + col("record_no") + cumulative_extra_lines - col("inner_lines")
    report = flagged.withColumn("line_no", line_no).select(
        "file_id",
        "file_name",
        col("record_no").cast("long"),
        "line_no",
        inline("faults"),
    )
    if strict and (
        first_error := (report := checkpoint(report))
        .orderBy(report.columns[1:])
        .first()
    ):
        raise to_release_error(
            first_error, f"{first_error.file_name}, line {first_error.line_no}"
        )
    return report


def validate_export_files(
    files: DataFrame, records: DataFrame, check_cells: bool
) -> DataFrame:
    """Return ``files`` without ``file_text``, adding the first applicable error as ``fault`` (null if valid).

    ``records`` is the output of ``split_exports``. The errors are ``empty``, ``bad_header`` (a required
    column is missing), ``bad_record`` (an unclosed quote or too many cells) and, with ``check_cells``,
    ``bad_cell`` (an invalid cohort or timestamp).
    """
    error = when(~bool_and("header_ok"), "bad_header").when(
        count("record_fault") > 0, "bad_record"
    )
    if check_cells:
        error = error.when(
            bool_or((col("record_no") > 0) & first_failing_column().isNotNull()),
            "bad_cell",
        )
    file_results = records.groupBy("file_id").agg(
        F.max("record_no").alias("records"), error.alias("fault")
    )
    return (
        files.drop("file_text")
        .join(file_results, "file_id", "left")
        .withColumn(
            "fault", when(col("records").isNull(), "empty").otherwise(col("fault"))
        )
    )


def exclude_rejected_files(records: DataFrame, rejected_files: DataFrame) -> DataFrame:
    """Return the data records from ``split_exports``, excluding those from rejected files."""
    data_records = records.filter(col("record_no") > 0).drop(
        "header_ok", "record_fault"
    )
    return join_lookup(
        data_records, rejected_files.select("file_id"), "file_id", "left_anti"
    )


def expand_extra_columns(
    events: DataFrame, headers: DataFrame | None = None
) -> DataFrame:
    """Flatten the ``extras`` map into one column per key, with nulls where a row's file lacked the column.

    Spark does not support names that are empty or differ only in case, so those get trailing underscores.
    Pass the output of ``with_header`` as ``headers`` to avoid scanning the events for the column names.
    """
    extras_source = events if headers is None else headers.select("header.extras")
    name_rows = extras_source.select(explode(map_keys("extras"))).distinct().collect()
    base_columns = [column for column in events.columns if column != "extras"]
    used_names = {"", *(column.lower() for column in base_columns)}
    extra_columns = []
    for (name,) in sorted(name_rows):
        column = name
        while column.lower() in used_names:
            column += "_"
        used_names.add(column.lower())
        extra_columns.append(try_element_at("extras", lit(name)).alias(column))
    return events.select(*base_columns, *extra_columns)


def _error_struct(column: Column, reason: Column) -> Column:
    return struct(column.alias("column_name"), reason.alias("reason"))


def _required_names() -> Column:
    return lit(list(EVENT_COLUMNS))
