"""DuckDB SQL for the eligibility jobs."""

from cohort_release.jobs.sql_parts import (
    HAS_HISTORY_KEYS,
    HISTORY_COLUMNS,
    IN_ROW_PERIOD,
    IS_EXCLUDED,
    IS_REGISTERED,
    IS_ROSTERED,
    RUN_MEMBERS,
    STRATUM_COLUMNS,
    STUDY_EVENTS,
    histories,
)

FILTER_ELIGIBLE_EVENTS_SQL = f"SELECT * FROM {STUDY_EVENTS} WHERE NOT {IS_EXCLUDED}"

SELECT_ROSTER_EVENTS_SQL = f"SELECT * FROM {STUDY_EVENTS} WHERE {IS_ROSTERED}"

INELIGIBLE_PROFESSIONALS_SQL = f"""
SELECT professional_id, {IS_EXCLUDED} AS excluded, {IS_REGISTERED} AS registered
FROM (SELECT professional_id FROM exclusions UNION SELECT original_id FROM id_registry WHERE entity = 'professional')
WHERE professional_id IS NOT NULL
"""

RELEASE_ROSTERS_SQL = f"""
SELECT run_id, professional_id, newly_drawn FROM {RUN_MEMBERS} member
WHERE NOT EXISTS (
    FROM exclusions listing
    WHERE listing.professional_id = member.professional_id AND coalesce(listed_on <= run_date, true))
"""

ELIGIBILITY_FUNNEL_SQL = f"""
WITH fated AS (
    SELECT *, CASE WHEN NOT ({HAS_HISTORY_KEYS}) THEN 'null_key' WHEN {IS_EXCLUDED} THEN 'excluded'
        WHEN {IS_REGISTERED} THEN 'registered' ELSE 'eligible' END AS fate
    FROM care_events)
SELECT study, wave, (SELECT count(*) FROM care_events) - count(fate) AS outside_period,
    count(*) FILTER (fate = 'null_key') AS null_key,
    count(*) FILTER (fate = 'excluded') AS excluded,
    count(*) FILTER (fate = 'registered') AS registered,
    count(*) FILTER (fate = 'eligible') AS eligible,
    count(DISTINCT ({HISTORY_COLUMNS})) FILTER (fate = 'eligible') AS histories,
    count(DISTINCT ({STRATUM_COLUMNS})) FILTER (fate = 'eligible') AS strata,
    greatest(0, number_of_samples - histories) AS shortfall
FROM wave_settings LEFT JOIN fated ON {IN_ROW_PERIOD}
GROUP BY study, wave, number_of_samples
"""

REMAINING_BY_STRATUM_SQL = f"""
SELECT {STRATUM_COLUMNS}, count(*) AS bucket_size,
    count(*) FILTER (fate = 'excluded') AS excluded,
    count(*) FILTER (fate = 'registered') AS registered,
    count(*) FILTER (fate IS NULL) AS remaining,
    avg(history_length) FILTER (fate IS NULL) AS remaining_mean_length
FROM (
    SELECT *, CASE WHEN {IS_EXCLUDED} THEN 'excluded' WHEN {IS_REGISTERED} THEN 'registered' END AS fate
    FROM {histories(STUDY_EVENTS)})
GROUP BY ALL
"""
