"""Reconcile delivered datasets against the log without materializing each run's membership.

Runs that share members form a membership scope (``circle``): all cumulative runs of a study, or one non-cumulative
run. A professional has one row per scope, with the ``position`` of the run that first sampled them, and is a member
of the scope's runs from that position onward. A position is the sort key ``(run_date, run_id)``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from cohort_release.functions.ticks import (
    period_bounds_as_timestamps,
    in_row_period,
    midnight_tick,
    to_tick,
)
from cohort_release.model import PROFESSIONAL
from cohort_release.operators.deliveries import is_in_run_view, view_bounds_aggregates
from cohort_release.operators.joins import (
    Lookup,
    join_lookup,
    join_salted,
    prefilter_by_keys,
)
from cohort_release.operators.ordering import running_totals
from cohort_release.operators.pseudonyms import entity_tokens
from cohort_release.session import checkpoint, checkpoint_all

# Scopes with at most this many periods count events per period. Other scopes count them per aligned interval
# of 1, 16, 256, ... ticks; any period decomposes into a few dozen of these. Both strategies give the same results.
FEW_PERIODS = 6

_LEVELS = 6
# Join keys for matching delivered rows to logged rows. The timestamp comes first, as that makes sorting cheapest.
_CONTENT_COLUMNS = ("ts", "token", "labels")


def reconcile_deliveries(
    runs: DataFrame,
    rosters: DataFrame,
    events: DataFrame,
    registry: DataFrame,
    deliveries: DataFrame,
) -> DataFrame:
    """Compare the expected and delivered rows of each run.

    Rows are matched one-to-one on token, cohort, timestamp and event type. ``missing_rows`` and ``surplus_rows``
    count unmatched rows, and ``outside_period`` counts delivered rows without a timestamp in the period.

    Expected counts come from running totals of daily counts, and matches are looked up from the delivered side.
    """
    scope = _membership_scope(col("include_all_in_output")).alias("circle")
    views = runs.select(
        "run_id",
        scope,
        _position().alias("position"),
        *period_bounds_as_timestamps(),
        "run_date"
    )
    by_content = deliveries.groupBy(
        "run_id", "ts", col("professional_id").alias("token"), _labels_struct()
    )
    scopes, delivered = checkpoint_all(
        _aggregate_scope_bounds(views), by_content.agg(count("*").alias("delivered"))
    )
    scopes = Lookup(scopes, "circle")
    members = checkpoint(scopes.join(_first_draws(runs, rosters)))
    logged = _events_in_any_view(events, members, registry)

    delivered = join_lookup(delivered, views, "run_id")
    in_period = in_row_period(col("ts"))
    totals = delivered.groupBy("run_id").agg(
        F.sum("delivered").alias("delivered_rows"),
        F.sum(when(~in_period, col("delivered"))).alias("outside_period"),
    )
    return (
        runs.select("run_id")
        .join(_expected_rows(views, scopes, members, logged), "run_id", "left")
        .join(totals, "run_id", "left")
        .join(
            _match_delivered_rows(members, logged, delivered.filter(in_period)),
            "run_id",
            "left",
        )
        .fillna(0)
        .select(
            "run_id",
            "expected_rows",
            "delivered_rows",
            (col("expected_rows") - col("paired")).alias("missing_rows"),
            (col("delivered_rows") - col("paired")).alias("surplus_rows"),
            "outside_period",
        )
    )


def _membership_scope(is_cumulative: Column) -> Column:
    scope_id = when(is_cumulative, col("study_id")).otherwise(col("run_id"))
    return struct(is_cumulative.alias("is_study"), scope_id.alias("id"))


def _position() -> Column:
    return struct("run_date", "run_id")


def _interval(first: Column, last: Column) -> Column:
    return struct(first.alias("first"), last.alias("last"))


def _period_interval() -> Column:
    return _interval(
        *(
            midnight_tick(col(bound).cast("date"))
            for bound in ("start_period", "end_period")
        )
    )


def _aggregate_scope_bounds(views: DataFrame) -> DataFrame:
    """Return each scope's widest run bounds, and its distinct ``periods`` if there are at most ``FEW_PERIODS``."""
    periods = collect_set(_period_interval())
    periods_or_null = when(size(periods) <= FEW_PERIODS, periods)
    return views.groupBy("circle").agg(
        *view_bounds_aggregates(), periods_or_null.alias("periods")
    )


def _first_draws(runs: DataFrame, rosters: DataFrame) -> DataFrame:
    """Find each professional's first draw per scope. A draw counts for its study and run scopes, if they exist."""
    draws = join_lookup(
        rosters, runs.select("run_id", "study_id", "run_date"), "run_id"
    )
    scoped = draws.withColumn(
        "circle",
        explode(array(_membership_scope(lit(True)), _membership_scope(lit(False)))),
    )
    return scoped.groupBy("circle", "professional_id").agg(
        F.min(_position()).alias("drawn_at")
    )


def _labels_struct() -> Column:
    """Wrap cohort and event type in a struct, which makes joining on them null-safe."""
    return struct("professional_cohort", "event_type").alias("labels")


def _events_in_any_view(
    events: DataFrame, members: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the members' events within the widest bounds of their runs, with their ``token`` (null if unmapped)."""
    member_bounds = members.groupBy("professional_id").agg(*view_bounds_aggregates())
    tokens = entity_tokens(registry, PROFESSIONAL).toDF("professional_id", "token")
    lookup = Lookup(
        checkpoint(member_bounds.join(tokens, "professional_id", "left")),
        "professional_id",
    )
    logged = (
        lookup.join(events)
        .filter(is_in_run_view())
        .select("professional_id", "ts", "token", _labels_struct(), "loaded_on")
    )
    # The result is read several times. Rescanning the log is cheaper than a checkpoint, but reshuffling it is not.
    return logged if lookup.is_small else checkpoint(logged)


def _aligned_interval(index: Column, level: int) -> Column:
    return _interval(index * 16**level, (index + 1) * 16**level - 1)


def _split_into_aligned_intervals(period: Column) -> Column:
    """Split the period into maximal aligned intervals: those within it whose parent interval is not."""

    def is_within_period(interval: Column) -> Column:
        return (interval["first"] >= period["first"]) & (
            interval["last"] <= period["last"]
        )

    def get_level_intervals(level: int) -> Column:
        starts = (
            shiftright(period[bound], 4 * level + 4) * 16 for bound in ("first", "last")
        )
        indices = array_union(*(sequence(start, start + 15) for start in starts))
        maximal = F.filter(
            indices,
            lambda i: ~is_within_period(_aligned_interval(shiftright(i, 4), level + 1)),
        )
        return F.filter(
            transform(maximal, lambda i: _aligned_interval(i, level)), is_within_period
        )

    return concat(*map(get_level_intervals, range(_LEVELS)))


def _expected_rows(
    views: DataFrame, scopes: Lookup, members: DataFrame, logged: DataFrame
) -> DataFrame:
    """Count each run's expected rows. An event is visible to a scope once it is loaded and its professional is drawn.

    Counts and runs are sorted by scope, interval and position. For each interval of its period, a run takes the
    running total at its own position minus the running total at the start of that interval's rows.
    """
    daily_counts = logged.groupBy(
        "professional_id", to_tick(col("ts")).alias("tick"), "loaded_on"
    ).agg(F.min("ts").alias("ts"), count("*").alias("count"))
    event_tick = col("tick")
    containing_intervals = coalesce(
        F.filter(
            "periods",
            lambda period: event_tick.between(period["first"], period["last"]),
        ),
        array(
            *(
                _aligned_interval(shiftright(event_tick, 4 * level), level)
                for level in range(_LEVELS)
            )
        ),
    )
    loaded_at = struct(
        col("loaded_on").alias("run_date"), lit(None).cast("long").alias("run_id")
    )
    visible_counts = checkpoint(
        join_lookup(daily_counts, members, "professional_id")
        .filter(is_in_run_view())
        .withColumn("stretch", explode(containing_intervals))
        .groupBy("circle", "stretch", greatest("drawn_at", loaded_at).alias("position"))
        .agg(F.sum("count").alias("count"))
    )

    period = col("period")
    intervals = when(
        col("periods").isNull(), _split_into_aligned_intervals(period)
    ).otherwise(array(period))
    queries = scopes.join(
        views.select("run_id", "circle", "position", _period_interval().alias("period"))
    )
    queries = queries.select(
        "run_id", "circle", "position", explode(intervals).alias("stretch")
    )
    queries = queries.withColumn("sign", explode(lit([-1, 1])))
    queries = queries.withColumn("position", when(col("sign") > 0, col("position")))
    combined = visible_counts.unionByName(queries, allowMissingColumns=True)
    totals = running_totals(
        combined,
        ["circle", "stretch", "position", "run_id"],
        {"total": zeroifnull("count")},
    )
    return totals.groupBy("run_id").agg(
        F.sum(col("sign") * col("total")).alias("expected_rows")
    )


def _match_delivered_rows(
    members: DataFrame, logged: DataFrame, delivered: DataFrame
) -> DataFrame:
    """Count the matched rows per run. Both sides are pre-aggregated, so duplicates cause no join fan-out."""
    logged_counts = (
        prefilter_by_keys(logged, delivered.select(*_CONTENT_COLUMNS))
        .groupBy(*logged.columns)
        .count()
    )
    matches = join_salted(delivered, logged_counts, _CONTENT_COLUMNS).filter(
        col("loaded_on") <= col("run_date")
    )
    # Several members can share a token, and a token's owner need not be a member of the run.
    membership_keys = ["circle", "professional_id"]
    matches = checkpoint(
        matches.select(
            *membership_keys, "position", *_CONTENT_COLUMNS, "delivered", "count"
        )
    )
    return (
        join_lookup(
            matches, members.select(*membership_keys, "drawn_at"), membership_keys
        )
        .filter(col("drawn_at") <= col("position"))
        .groupBy(*_CONTENT_COLUMNS, "position.run_id", "delivered")
        .agg(least(F.sum("count"), "delivered").alias("paired"))
        .groupBy("run_id")
        .agg(F.sum("paired").alias("paired"))
    )
