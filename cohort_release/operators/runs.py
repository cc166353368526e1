"""Queries over a study's run history, ordered by ``run_date``, then ``run_id``.

Runs are numbered globally to avoid shuffling a whole study into a single task, and joins between runs
produce only the pairs needed in the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from cohort_release.operators.joins import join_lookup
from cohort_release.operators.ordering import running_totals
from cohort_release.session import checkpoint

_RUN_ORDER = ("study_id", "run_date", "run_id")


def previous_runs(runs: DataFrame) -> DataFrame:
    """Return ``run_id`` and ``previous_run_id`` for every run except each study's first."""
    numbered = running_totals(
        runs.select(*_RUN_ORDER), _RUN_ORDER, {"position": lit(1)}
    )
    lagged = numbered.select(
        "study_id",
        (col("position") + 1).alias("position"),
        col("run_id").alias("previous_run_id"),
    )
    return numbered.join(lagged, ["study_id", "position"]).select(
        "run_id", "previous_run_id"
    )


def latest_runs(runs: DataFrame) -> DataFrame:
    """Return the ``run_date``, ``run_id``, ``start_period`` and ``end_period`` of each study's latest run."""
    run = struct("run_date", "run_id", "start_period", "end_period")
    return (
        runs.groupBy("study_id")
        .agg(F.max(run).alias("run"))
        .select("study_id", "run.*")
    )


def run_members(runs: DataFrame, rosters: DataFrame) -> DataFrame:
    """One row per run and member: ``run_id``, ``run_date``, ``professional_id`` and ``newly_drawn``.

    A run's members are its own roster and, if it is cumulative, the rosters of the study's earlier runs.
    """
    # The position counts only cumulative runs, so those after a draw form a contiguous range.
    is_cumulative = col("include_all_in_output")
    numbered = checkpoint(
        running_totals(
            runs.select(*_RUN_ORDER, is_cumulative),
            _RUN_ORDER,
            {"position": is_cumulative.cast("int")},
        )
    )
    last_positions = numbered.groupBy("study_id").agg(
        F.max("position").alias("last_position")
    )
    draws = join_lookup(rosters.select("run_id", "professional_id"), numbered, "run_id")
    first_draws = draws.groupBy("study_id", "professional_id").agg(
        F.min("position").alias("drawn_at")
    )
    later_positions = (
        join_lookup(first_draws, last_positions, "study_id")
        .filter(col("drawn_at") < col("last_position"))
        .select(
            "professional_id",
            explode(sequence(col("drawn_at") + 1, "last_position")).alias("position"),
        )
    )
    carried_forward = join_lookup(
        later_positions, numbered.filter(is_cumulative), "position"
    )

    member_keys = ("run_id", "run_date", "professional_id")
    return (
        draws.select(*member_keys, lit(True).alias("newly_drawn"))
        .unionByName(
            carried_forward.select(*member_keys, lit(False).alias("newly_drawn"))
        )
        .groupBy(*member_keys)
        .agg(bool_or("newly_drawn").alias("newly_drawn"))
    )


def mark_excluded(df: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Add ``excluded``: whether the professional has an undated exclusion or one on or before ``run_date``."""
    exclusion_dates = exclusions.groupBy("professional_id").agg(
        F.min("listed_on").alias("first_listed"),
        bool_or(col("listed_on").isNull()).alias("undated"),
    )
    is_excluded = coalesce(
        col("undated") | (col("first_listed") <= col("run_date")), lit(False)
    )
    flagged = join_lookup(df, exclusion_dates, "professional_id", "left").withColumn(
        "excluded", is_excluded
    )
    return flagged.drop("first_listed", "undated")


def find_ineligible_draws(
    runs: DataFrame, rosters: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Return draws of professionals who were ``excluded`` or already drawn in an earlier run (``first_run_id``)."""
    draws = checkpoint(
        join_lookup(
            rosters.select("run_id", "professional_id").distinct(),
            runs.select(*_RUN_ORDER),
            "run_id",
        )
    )
    duplicate_draws = (
        draws.groupBy("study_id", "professional_id")
        .agg(
            count("*").alias("draws"),
            F.min(struct("run_date", "run_id"))["run_id"].alias("first_run_id"),
        )
        .filter(col("draws") > 1)
    )
    earlier_run = when(col("first_run_id") != col("run_id"), col("first_run_id"))
    return (
        mark_excluded(
            join_lookup(
                draws, duplicate_draws, ["study_id", "professional_id"], "left"
            ),
            exclusions,
        )
        .select(
            "run_id",
            "professional_id",
            "study_id",
            earlier_run.alias("first_run_id"),
            "excluded",
        )
        .filter(col("first_run_id").isNotNull() | col("excluded"))
    )
