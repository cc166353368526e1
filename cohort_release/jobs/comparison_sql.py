"""DuckDB reference queries for the exact comparisons between extracts and the log."""

from cohort_release.jobs.sql_parts import (
    EVENT_TYPES,
    HISTORY_COLUMNS,
    IN_ROW_PERIOD,
    STRATUM_COLUMNS,
    histories,
)

_LOGGED_HISTORIES = histories("care_events")
_DELIVERED_HISTORIES = histories("delivered_events", by="run_id")
_EVENTS_PER_RUN = f"past_runs JOIN care_events ON {IN_ROW_PERIOD}"
_LOGGED_HISTORIES_PER_RUN = histories(_EVENTS_PER_RUN, by="run_id")
_DECILES = "quantile_cont(history_length::DOUBLE, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])"
_EVENT_CATEGORY = f"if(event_type IN ({EVENT_TYPES}), event_type, 'other')"

COMPARE_MEAN_HISTORY_SQL = f"""
SELECT *, sampled_mean - original_mean AS difference FROM (
    SELECT run_id, (SELECT avg(history_length) FROM {_LOGGED_HISTORIES}) AS original_mean, avg(history_length) AS sampled_mean
    FROM past_runs LEFT JOIN {_DELIVERED_HISTORIES} USING (run_id) GROUP BY run_id)
"""

COMPARE_HISTORY_PERCENTILES_SQL = f"""
SELECT run_id, (10 * n)::INTEGER AS percentile, round(whole[n], 6) AS full_data, round(own[n], 6) AS sampled,
    round(abs(own[n] - whole[n]), 6) AS difference
FROM (
    SELECT *, (SELECT {_DECILES} FROM {_LOGGED_HISTORIES}) AS whole, unnest(range(1, 10)) AS n
    FROM (SELECT run_id, {_DECILES} AS own FROM {_DELIVERED_HISTORIES} GROUP BY run_id))
"""

COMPARE_WITHIN_PERIOD_SQL = f"""
WITH lengths AS (
    SELECT run_id, history_length, sum(logged) AS logged, sum(1 - logged) AS delivered
    FROM (
        SELECT run_id, history_length, 1 AS logged FROM {_LOGGED_HISTORIES_PER_RUN}
        UNION ALL SELECT run_id, history_length, 0 FROM {_DELIVERED_HISTORIES})
    GROUP BY ALL),
gaps AS (
    SELECT *, abs(sum(logged) OVER up_to / nullif(sum(logged) OVER run, 0)
        - sum(delivered) OVER up_to / nullif(sum(delivered) OVER run, 0)) AS gap
    FROM lengths WINDOW run AS (PARTITION BY run_id), up_to AS (run ORDER BY history_length))
SELECT run_id, coalesce(sum(logged), 0)::BIGINT AS population_histories,
    coalesce(sum(delivered), 0)::BIGINT AS sampled_histories,
    sum(history_length * logged) / nullif(sum(logged), 0) AS population_mean,
    sum(history_length * delivered) / nullif(sum(delivered), 0) AS sampled_mean, max(gap) AS largest_gap
FROM past_runs LEFT JOIN gaps USING (run_id) GROUP BY run_id
"""

COMPARE_EVENT_MIX_SQL = f"""
WITH counts AS (
    SELECT run_id, kind, coalesce(delivered.n, 0) AS delivered_rows, coalesce(logged.n, 0) AS log_rows
    FROM (SELECT run_id, unnest([{EVENT_TYPES}, 'other']) AS kind FROM past_runs)
    LEFT JOIN (SELECT run_id, {_EVENT_CATEGORY} AS kind, count(*) AS n FROM delivered_events GROUP BY ALL) delivered
        USING (run_id, kind)
    LEFT JOIN (SELECT run_id, {_EVENT_CATEGORY} AS kind, count(*) AS n FROM {_EVENTS_PER_RUN} GROUP BY ALL) logged
        USING (run_id, kind))
SELECT *, delivered_rows / nullif(sum(delivered_rows) OVER run, 0) AS delivered_share,
    log_rows / nullif(sum(log_rows) OVER run, 0) AS log_share
FROM counts WINDOW run AS (PARTITION BY run_id)
"""

WEIGHTED_HISTORY_ESTIMATES_SQL = f"""
WITH population AS (
    SELECT *, count(*) OVER stratum / nullif(count(drawn) OVER stratum, 0) AS weight
    FROM {_LOGGED_HISTORIES_PER_RUN}
    LEFT JOIN (SELECT DISTINCT run_id, {HISTORY_COLUMNS}, true AS drawn FROM past_rosters) USING (run_id, {HISTORY_COLUMNS})
    WINDOW stratum AS (PARTITION BY run_id, {STRATUM_COLUMNS}))
SELECT run_id, count(drawn) AS sampled_histories, avg(history_length) FILTER (drawn) AS plain_mean,
    sum(history_length * weight) FILTER (drawn) / sum(weight) FILTER (drawn) AS weighted_mean,
    count(weight) / nullif(count(history_length), 0) AS covered_share
FROM past_runs LEFT JOIN population USING (run_id) GROUP BY run_id
"""
