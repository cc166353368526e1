"""DuckDB SQL for the extraction jobs that use a seeded sample or the full population."""

from cohort_release.jobs.delivery_sql import GENERALIZE_SMALL_STRATA_SQL
from cohort_release.jobs.sql_parts import (
    TEN_PERCENT_BUDGET,
    CURRENT_EVENTS,
    HAS_HISTORY_KEYS,
    HISTORY_COLUMNS,
    IS_EXCLUDED,
    IS_REGISTERED,
    STRATUM_COLUMNS,
    STUDY_EVENTS,
    draws,
    keyed_token,
)

EXTRACT_TWO_WAVES_SQL = f"""
WITH first_wave AS {draws(STUDY_EVENTS, 300)},
remaining AS (SELECT * FROM {STUDY_EVENTS} ANTI JOIN first_wave USING (professional_id)),
both_waves AS (SELECT 1 AS wave, {HISTORY_COLUMNS} FROM first_wave UNION ALL SELECT 2, {HISTORY_COLUMNS} FROM {draws("remaining", 150)})
SELECT * FROM both_waves
JOIN (SELECT professional_id, count(*) AS released_events FROM {STUDY_EVENTS} GROUP BY ALL) USING (professional_id)
"""

EXTRACT_EVERYONE_SQL = f"""
SELECT professional_id, count(*) AS released_events, count(DISTINCT organization_id) AS organizations,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM {CURRENT_EVENTS} WHERE NOT {IS_EXCLUDED}
GROUP BY professional_id HAVING bool_or({HAS_HISTORY_KEYS})
"""

EXTRACT_REPEATABLE_SQL = f"""
SELECT * REPLACE (
    {keyed_token("'organization'", "organization_id")} AS organization_id,
    {keyed_token("'professional'", "professional_id")} AS professional_id)
FROM {STUDY_EVENTS} SEMI JOIN {draws(STUDY_EVENTS, TEN_PERCENT_BUDGET)} USING (professional_id)
"""

EXTRACT_GENERALIZED_WAVE_SQL = f"""
WITH used AS (
    SELECT event.* REPLACE (organization_label AS organization_id, cohort_label AS professional_cohort)
    FROM {STUDY_EVENTS} event JOIN ({GENERALIZE_SMALL_STRATA_SQL}) USING ({STRATUM_COLUMNS})
    WHERE hidden AND professional_id IS NOT NULL AND NOT {IS_EXCLUDED})
SELECT * REPLACE (
    if(organization_id = '*', '*', {keyed_token("'organization'", "organization_id")}) AS organization_id,
    {keyed_token("'professional'", "professional_id")} AS professional_id)
FROM used SEMI JOIN {draws("used", 300)} USING (professional_id)
"""

EXTRACT_RESUME_AFTER_STOP_SQL = f"""
WITH eligible AS (SELECT * FROM {STUDY_EVENTS} WHERE NOT {IS_EXCLUDED} AND NOT {IS_REGISTERED})
SELECT professional_id, count(*) AS released_events, true AS token_kept
FROM eligible SEMI JOIN {draws("eligible", 150)} USING (professional_id)
GROUP BY professional_id
"""
