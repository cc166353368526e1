"""DuckDB SQL for the sampling jobs that are deterministic given a seed."""

from cohort_release.jobs.sql_parts import (
    TEN_PERCENT_BUDGET,
    HISTORY_COLUMNS,
    IS_EXCLUDED,
    IS_REGISTERED,
    IS_ROSTERED,
    STRATUM_COLUMNS,
    STUDY_EVENTS,
    allocation,
    draw_order,
    draws,
    histories,
)

DRAW_REPEATABLE_SQL = (
    f"SELECT {HISTORY_COLUMNS}, slot, history_length FROM {draws(STUDY_EVENTS, 300)}"
)

DRAW_SELF_WEIGHTING_SAMPLE_SQL = f"""
WITH lined_up AS (
    SELECT *, count(*) OVER () AS total, count(*) OVER (ORDER BY {STRATUM_COLUMNS}) AS up_to,
        rank() OVER (ORDER BY {STRATUM_COLUMNS}) - 1 AS earlier,
        row_number() OVER (PARTITION BY {STRATUM_COLUMNS} ORDER BY {draw_order(42)}) AS slot
    FROM {histories(STUDY_EVENTS)}),
marked AS (SELECT *, {TEN_PERCENT_BUDGET} AS budget, ('0x' || sha256('start|42')[1:15])::BIGINT % total AS start FROM lined_up)
SELECT {HISTORY_COLUMNS}, slot, history_length, total / budget AS design_weight
FROM marked WHERE slot <= (up_to * budget + start) // total - (earlier * budget + start) // total
"""

DRAW_REPLACEMENTS_SQL = f"""
WITH places AS (
    SELECT *, row_number() OVER (PARTITION BY {STRATUM_COLUMNS} ORDER BY run_id, withdrawn_id) AS slot
    FROM (SELECT DISTINCT run_id, {STRATUM_COLUMNS}, professional_id AS withdrawn_id FROM past_rosters WHERE {IS_EXCLUDED})),
pool AS (
    SELECT *, row_number() OVER (PARTITION BY {STRATUM_COLUMNS} ORDER BY {draw_order(42)}) AS slot
    FROM {histories(STUDY_EVENTS)} WHERE NOT ({IS_EXCLUDED} OR {IS_REGISTERED} OR {IS_ROSTERED}))
SELECT run_id, {STRATUM_COLUMNS}, withdrawn_id, professional_id AS replacement_id, history_length
FROM places LEFT JOIN pool USING ({STRATUM_COLUMNS}, slot)
"""

REDRAW_UNTIL_CLOSE_SQL = f"""
WITH population AS {histories(STUDY_EVENTS)},
rosters AS (
    SELECT * FROM (
        SELECT *, unnest(range(1, 21))::INTEGER AS seed
        FROM population JOIN {allocation("population", 300)} USING ({STRATUM_COLUMNS}))
    QUALIFY row_number() OVER (PARTITION BY seed, {STRATUM_COLUMNS} ORDER BY {draw_order("seed")}) <= expected_samples),
trials AS (
    SELECT seed, avg(history_length) AS sampled_mean, avg(avg_history_length) AS expected_mean,
        abs(sampled_mean - expected_mean) <= 0.01 * expected_mean AS accepted
    FROM rosters GROUP BY seed)
SELECT * FROM trials WHERE seed <= (SELECT coalesce(min(seed), 20) FROM trials WHERE accepted)
"""
