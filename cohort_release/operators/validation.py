"""Check text rows against the input rules and give them their types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType

from cohort_release.errors import InvalidCellError, MissingColumnsError
from cohort_release.functions.cells import (
    MONTH_START_PATTERN,
    null_to_empty,
    parse_timestamp,
    cohort_fault,
    timestamp_fault,
)
from cohort_release.model import EVENT_COLUMNS, EVENT_TYPES

# The columns that have a rule, in the order in which faults are reported.
_RULES = {"professional_cohort": cohort_fault, "ts": timestamp_fault}


def require_event_columns(raw: DataFrame) -> None:
    """Fail unless the five required columns are there, under exactly their names, and hold text."""
    present = set(raw.columns)
    required = set(EVENT_COLUMNS)
    if not required <= present:
        raise MissingColumnsError(required - present, present - required)
    for column in EVENT_COLUMNS:
        if not isinstance(raw.schema[column].dataType, StringType):
            raise InvalidCellError(column, "not text")


def first_failing_column() -> Column:
    """The name of the row's first invalid column; null for a valid row."""
    return coalesce(*_failing_column_names())


def cell_errors() -> Column:
    """An array with the ``column_name`` and ``reason`` of each of the row's invalid cells."""
    judged = [
        struct(lit(column).alias("column_name"), fault(col(column)).alias("reason"))
        for column, fault in _RULES.items()
    ]
    return F.filter(array(*judged), lambda cell: cell["reason"].isNotNull())


def validate_events(
    raw: DataFrame, place: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """One row per invalid cell: the ``place`` columns, ``column_name``, ``cell_text`` and ``reason``.

    In strict mode any invalid cell is an error that names its column and its place.
    """
    require_event_columns(raw)
    cells = [
        struct(
            lit(column).alias("column_name"),
            null_to_empty(col(column)).alias("cell_text"),
            fault(col(column)).alias("reason"),
        )
        for column, fault in _RULES.items()
    ]
    violations = raw.select(*place, inline(array(*cells))).filter(
        col("reason").isNotNull()
    )
    if strict and (violation := violations.first()):
        where = ", ".join(f"{column} {violation[column]}" for column in place)
        raise InvalidCellError(violation.column_name, violation.reason, where)
    return violations


def cast_valid_events(raw: DataFrame) -> DataFrame:
    """The valid rows, typed as by ``with_event_types``."""
    require_event_columns(raw)
    return with_event_types(raw.filter(first_failing_column().isNull()))


def with_event_types(valid: DataFrame) -> DataFrame:
    """Rows known to be valid, with ``ts`` as a timestamp and null text as empty. Ids stay text, untrimmed."""
    texts = {column: null_to_empty(col(column)) for column in EVENT_COLUMNS}
    return valid.withColumns(texts | {"ts": parse_timestamp(col("ts"))})


def get_invalid_rows(raw: DataFrame) -> DataFrame:
    """The rows that ``type_events`` leaves out, unchanged, with the array ``failing_columns``."""
    require_event_columns(raw)
    failing = array_compact(array(*_failing_column_names()))
    return raw.filter(first_failing_column().isNotNull()).withColumn(
        "failing_columns", failing
    )


def validate_batches(raw: DataFrame) -> DataFrame:
    """Accept or reject each ``batch_id`` as a whole, naming the first bad cell by ``line_no``."""
    require_event_columns(raw)
    is_bad = col("failing").isNotNull()
    # First lines are compared as numbers, per column, which keeps this a hash aggregation.
    first_lines = {
        column: F.min(when(col("failing") == column, col("line_no")))
        for column in _RULES
    }
    first_line = least(*first_lines.values())
    first_column = coalesce(
        *(when(line == first_line, column) for column, line in first_lines.items())
    )
    return (
        raw.withColumn("failing", first_failing_column())
        .groupBy("batch_id")
        .agg(
            count("*").alias("row_count"),
            count_if(is_bad).alias("bad_rows"),
            (count_if(is_bad) == 0).alias("accepted"),
            first_line.alias("first_bad_line"),
            first_column.alias("first_bad_column"),
        )
    )


def count_undocumented_values(events: DataFrame) -> DataFrame:
    """Count, per ``column_name`` and ``issue``, typed values that are valid but not as documented."""
    issues = [
        struct(lit(column).alias("column_name"), _classify_issue(column).alias("issue"))
        for column in EVENT_COLUMNS
    ]
    return (
        events.filter(coalesce(*map(_classify_issue, EVENT_COLUMNS)).isNotNull())
        .select("professional_id", inline(array(*issues)))
        .filter(col("issue").isNotNull())
        .groupBy("column_name", "issue")
        .agg(
            count("*").alias("row_count"),
            count_distinct("professional_id").alias("professionals"),
        )
    )


def _failing_column_names() -> list[Column]:
    return [
        when(fault(col(column)).isNotNull(), column) for column, fault in _RULES.items()
    ]


def _classify_issue(column: str) -> Column:
    """What is odd about the cell, or null. The issues of one column exclude each other."""
    cell = col(column)
    issue = when(cell.isNull(), "null")
    if column == "ts":
        return issue
    issue = issue.when(cell == "", "empty")
    if column == "professional_cohort":
        return issue.when(~cell.rlike(MONTH_START_PATTERN), "not_month_start")
    if column == "event_type":
        return issue.when(~cell.isin(*EVENT_TYPES), "unknown_type")
    return issue.when(cell.startswith(" ") | cell.endswith(" "), "padded")
