"""Validation and parsing for cohort and timestamp, the only two input columns with validation rules."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring, when

# A cohort only needs a date-like prefix. A timestamp must match in full, without even a trailing newline.
COHORT_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# The documented cohort format, which validation does not enforce.
MONTH_START_PATTERN = r"\A[0-9]{4}-(0[1-9]|1[0-2])-01\z"


def null_to_empty(cell: Column) -> Column:
    """Replace null with an empty string, since CSV does not distinguish the two."""
    return coalesce(cell, lit(""))


def parse_timestamp(cell: Column) -> Column:
    """Parse a cell as a timestamp without time zone, returning null on failure."""
    return cell.try_cast("timestamp_ntz")


def cohort_fault(cell: Column) -> Column:
    """Return ``'format'`` for an invalid cohort, or null for a valid one."""
    return when(~null_to_empty(cell).rlike(COHORT_PATTERN), "format")


def timestamp_fault(cell: Column) -> Column:
    """Return ``'format'`` for a malformed timestamp, ``'impossible'`` for a nonexistent one, or null if valid."""
    is_impossible = cell.startswith("0000") | parse_timestamp(cell).isNull()
    return when(~null_to_empty(cell).rlike(TIMESTAMP_PATTERN), "format").when(
        is_impossible, "impossible"
    )


def cohort_year(cohort: Column) -> Column:
    """Return the cohort's year as a string, since a cohort may not be a valid date."""
    return substring(cohort, 1, 4)
