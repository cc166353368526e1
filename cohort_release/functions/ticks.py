"""Bucket timestamps at the coarsest granularity that still determines whether an event is in a period.

Periods run from midnight to midnight, both inclusive, so a day has two buckets that can fall on
different sides of a boundary: exactly midnight, and the rest of the day. Each bucket is one *tick*. Aggregating
by tick keeps period counts exact, and the number of ticks is bounded by the date range, not the data volume.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    lit,
    shiftright,
    unix_date,
)

from cohort_release.model import PERIOD_KEYS


def midnight_tick(day: Column) -> Column:
    return unix_date(day) * 2


def tick_to_midnight(tick: Column) -> Column:
    """Return the timestamp at the start of the tick's day."""
    return date_from_unix_date(shiftright(tick, 1)).cast("timestamp_ntz")


def to_tick(timestamp: Column) -> Column:
    day = timestamp.cast("date")
    return midnight_tick(day) + (timestamp > day.cast("timestamp_ntz")).cast("int")


def in_row_period(timestamp: Column) -> Column:
    """Check whether the timestamp is between ``start_period`` and ``end_period``, inclusive; false for null."""
    return coalesce(timestamp.between(*period_bounds_as_timestamps()), lit(False))


def period_bounds_as_timestamps() -> list[Column]:
    """Cast the row's period bounds to midnight timestamps. Select them before a join to cast once per period."""
    return [col(bound).cast("timestamp_ntz") for bound in PERIOD_KEYS]
