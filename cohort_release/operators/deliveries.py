"""Reproduce datasets delivered to researchers, and compute their incremental updates and withdrawals."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cohort_release.functions.ticks import (
    period_bounds_as_timestamps,
    in_row_period,
    to_tick,
)
from cohort_release.model import PERIOD_KEYS, PROFESSIONAL
from cohort_release.operators.joins import Lookup, join_lookup
from cohort_release.operators.pseudonyms import entity_tokens
from cohort_release.operators.runs import latest_runs
from cohort_release.operators.selection import exclude_units, unit_table
from cohort_release.session import checkpoint


def is_in_run_view() -> Column:
    """Return whether an event is in the run's view: within its period and loaded on or before its run date."""
    return in_row_period(col("ts")) & (col("loaded_on") <= col("run_date"))


def view_bounds_aggregates() -> list[Column]:
    """Return aggregate expressions for the bounds that cover every run view in a group."""
    agg_funcs = {"start_period": F.min, "end_period": F.max, "run_date": F.max}
    return [agg_func(bound).alias(bound) for bound, agg_func in agg_funcs.items()]


def select_run_events(
    events: DataFrame, runs: DataFrame, members: DataFrame
) -> DataFrame:
    """For each ``run_id`` and ``professional_id`` of ``members``, the events in that run's view."""
    views = runs.select("run_id", *period_bounds_as_timestamps(), "run_date")
    subscriptions = checkpoint(
        join_lookup(members.select("run_id", "professional_id"), views, "run_id")
    )
    bounds = subscriptions.groupBy("professional_id").agg(*view_bounds_aggregates())
    return _fan_out_events(
        events, subscriptions, bounds, is_in_run_view(), col("run_id")
    )


def get_study_updates(
    events: DataFrame,
    runs: DataFrame,
    rosters: DataFrame,
    exclusions: DataFrame,
    until: date,
) -> DataFrame:
    """Return the new and late-arriving events since each study's latest release, still with original ids.

    Adds ``study_id`` and ``reason``: ``newer`` for events after the release's period, up to 00:00 on
    ``until``, or ``late`` for events within the period but loaded after the run date. Excluded
    professionals are filtered out.
    """
    sampled = join_lookup(
        rosters.select("run_id", "professional_id"),
        runs.select("run_id", "study_id"),
        "run_id",
    )
    members = exclude_units(
        sampled.select("study_id", "professional_id").distinct(), exclusions
    )
    latest_views = latest_runs(runs).select(
        "study_id", *period_bounds_as_timestamps(), "run_date"
    )
    subscriptions = checkpoint(join_lookup(members, latest_views, "study_id"))

    min_bounds = [F.min(bound).alias(bound) for bound in (*PERIOD_KEYS, "run_date")]
    eligible = events.filter(col("ts") <= lit(until).cast("timestamp_ntz"))
    bounds = subscriptions.groupBy("professional_id").agg(*min_bounds)
    reason = _update_reason()
    return _fan_out_events(
        eligible,
        subscriptions,
        bounds,
        reason.isNotNull(),
        col("study_id"),
        reason.alias("reason"),
    )


def _fan_out_events(
    events: DataFrame,
    subscriptions: DataFrame,
    bounds: DataFrame,
    predicate: Column,
    *labels: Column
) -> DataFrame:
    """Emit each event once per subscription to its professional that satisfies ``predicate``, with ``labels`` first.

    ``bounds`` is a prefilter with one row per professional, and must accept every event that any of their
    subscriptions accepts. An active professional can have many subscriptions, so these are joined to the days
    that have events rather than to individual events.
    """
    candidates = join_lookup(events, bounds, "professional_id").filter(predicate)
    candidates = checkpoint(
        candidates.select(*events.columns, to_tick(col("ts")).alias("tick"))
    )
    keys = ["professional_id", "tick", "loaded_on"]
    event_days = candidates.groupBy(*keys).agg(F.min("ts").alias("ts"))
    matches = checkpoint(
        join_lookup(event_days, subscriptions, "professional_id")
        .filter(predicate)
        .select(*keys, *labels)
    )
    return (
        Lookup(matches, keys, null_safe=True)
        .join(candidates)
        .select(*matches.columns[len(keys) :], *events.columns)
    )


def _update_reason() -> Column:
    """Classify an event as ``newer`` or ``late`` against the row's release bounds, or null if it is not an update."""
    event_time = col("ts")
    reason = when(event_time > col("end_period"), "newer").when(
        col("loaded_on") > col("run_date"), "late"
    )
    return when(event_time >= col("start_period"), reason)


def get_withdrawn_ids(exclusions: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the ids that excluded professionals can have in a delivery: tokens, or leaked original ids."""
    excluded_ids = unit_table(registry.sparkSession, exclusions).distinct()
    token_mapping = entity_tokens(registry, PROFESSIONAL).toDF(
        "professional_id", "token"
    )
    tokens = token_mapping.join(excluded_ids, "professional_id", "left_semi").select(
        "token"
    )
    return excluded_ids.union(tokens).distinct()
