"""History and stratum aggregates, from which everything else is computed.

Both are plain counts, which Spark partially aggregates within each input partition before the shuffle.
A skewed account with a third of the log therefore costs only one shuffled row per partition.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, count_if

from cohort_release.model import (
    CARE_LOG,
    EVENT_TYPES,
    HISTORY_KEYS,
    EventLayout,
    Period,
)
from cohort_release.operators.joins import join_lookup
from cohort_release.session import checkpoint


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down to Parquet scans."""
    return reduce(operator.and_, (col(column).isNotNull() for column in columns))


def event_type_counts() -> Column:
    """Return an aggregate expression for the array of row counts per event type, in ``EVENT_TYPES`` order."""
    return array(
        *(count_if(col("event_type") == event_type) for event_type in EVENT_TYPES)
    )


def history_length(
    events: DataFrame,
    layout: EventLayout = CARE_LOG,
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Count the events per unit and stratum as ``history_length``, including duplicates.

    Rows with a null unit or stratum column are dropped. ``by`` adds grouping columns, and ``also``
    adds aggregate expressions.
    """
    return (
        events.filter(all_not_null(layout.history_keys))
        .groupBy(*by, *layout.history_keys)
        .agg(count("*").alias("history_length"), *also)
    )


def count_activity(
    events: DataFrame, period: Period, layout: EventLayout, whole_log: bool = False
) -> DataFrame:
    """Count the events in the period as ``period_rows``, grouped by stratum and id columns, including null keys.

    With ``whole_log``, the same pass also counts ``all_rows``. Otherwise the period filter is pushed down to the scan.
    """
    in_period = period.contains(col(layout.time))
    if not whole_log:
        return (
            events.filter(in_period)
            .groupBy(*layout.activity_keys)
            .agg(count("*").alias("period_rows"))
        )
    counts = count_if(in_period).alias("period_rows"), count("*").alias("all_rows")
    return events.groupBy(*layout.activity_keys).agg(*counts)


def histories_from_activity(
    activity: DataFrame, count_column: str, layout: EventLayout
) -> DataFrame:
    """Compute the same result as ``history_length`` from the pre-aggregated activity counts in ``count_column``."""
    valid_activity = activity.filter(
        all_not_null(layout.history_keys) & (col(count_column) > 0)
    )
    if layout.activity_keys == layout.history_keys:
        return valid_activity.select(
            *layout.history_keys, col(count_column).alias("history_length")
        )
    return valid_activity.groupBy(*layout.history_keys).agg(
        F.sum(count_column).alias("history_length")
    )


def stratum_stats(histories: DataFrame, layout: EventLayout = CARE_LOG) -> DataFrame:
    """Return the history count (``bucket_size``) and mean length (``avg_history_length``) of each stratum."""
    return histories.groupBy(*layout.strata).agg(
        count("*").alias("bucket_size"),
        (F.sum("history_length") / count("*")).alias("avg_history_length"),
    )


def multi_stratum_histories(events: DataFrame) -> DataFrame:
    """Return the histories of professionals in multiple strata, with their stratum and organization counts."""
    time_bounds = [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")]
    histories = checkpoint(history_length(events, also=time_bounds))
    multi_stratum_professionals = checkpoint(
        histories.groupBy("professional_id")
        .agg(
            count("*").alias("strata"),
            count_distinct("organization_id").alias("organizations"),
        )
        .filter(col("strata") > 1)
    )
    return join_lookup(
        histories, multi_stratum_professionals, "professional_id"
    ).select(
        *HISTORY_KEYS,
        "history_length",
        "first_ts",
        "last_ts",
        "strata",
        "organizations"
    )
