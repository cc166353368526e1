"""DuckDB SQL for the registry jobs that do not parse JSON or generate random tokens."""

from cohort_release.jobs.sql_parts import (
    IS_ROSTERED,
    STUDY_EVENTS,
    ascii_lower,
    keyed_token,
    unpivot_ids,
)

WRITE_REGISTRY_JSON_SQL = """
SELECT entity, count(original_id) AS entries, count(DISTINCT token) AS distinct_tokens,
    min(original_id) AS first_id, max(original_id) AS last_id,
    arg_min(token, original_id) AS first_token, arg_max(token, original_id) AS last_token
FROM (VALUES ('organization'), ('professional')) entities(entity) LEFT JOIN id_registry USING (entity)
GROUP BY entity
"""

UNMAPPED_IDS_SQL = f"""
WITH selected AS (SELECT * FROM {STUDY_EVENTS} WHERE {IS_ROSTERED})
SELECT entity, original_id, count(ts) AS event_count
FROM (FROM {unpivot_ids("selected")} UNION ALL SELECT 'professional', professional_id, NULL FROM past_rosters)
ANTI JOIN id_registry USING (entity, original_id)
GROUP BY ALL
"""

MINT_KEYED_TOKENS_SQL = f"""
SELECT *, {keyed_token("entity", "original_id")} AS token
FROM (SELECT DISTINCT entity, original_id FROM {unpivot_ids("care_events")})
"""

TRACE_TOKENS_SQL = f"""
WITH answers AS (
    SELECT request_id,
        CASE count(entry.token) WHEN 0 THEN 'unknown' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS status,
        if(status = 'found', min(entry.entity), NULL) AS entity,
        if(status = 'found', min(entry.original_id), NULL) AS original_id
    FROM trace_requests request LEFT JOIN id_registry entry
        ON {ascii_lower("trim(request.token, ' ' || chr(9) || chr(10) || chr(13))")} = {ascii_lower("entry.token")}
    GROUP BY request_id),
activity AS (
    SELECT entity, original_id, count(*) AS n, max(ts) AS last_ts FROM {unpivot_ids("care_events")} GROUP BY ALL)
SELECT answers.*, if(status = 'found', coalesce(n, 0), NULL) AS event_count, last_ts
FROM answers LEFT JOIN activity USING (entity, original_id)
"""

RECOVER_LOST_TOKENS_SQL = """
WITH entries AS (SELECT * FROM id_registry WHERE entity = 'professional'),
orphans AS (
    SELECT DISTINCT professional_id AS token, professional_cohort, ts, event_type FROM delivered_events
    WHERE professional_id IS NOT NULL AND professional_id NOT IN (SELECT token FROM entries)),
unique_moments AS (
    SELECT professional_cohort, ts, event_type, min(professional_id) AS suspect FROM care_events
    GROUP BY ALL HAVING count(DISTINCT professional_id) = 1),
owners AS (
    SELECT token, if(count(DISTINCT suspect) = 1, min(suspect), NULL) AS original_id, count(suspect) AS evidence
    FROM orphans LEFT JOIN unique_moments USING (professional_cohort, ts, event_type) GROUP BY token)
SELECT token,
    CASE WHEN evidence = 0 THEN 'no_evidence' WHEN original_id IS NULL THEN 'ambiguous'
        WHEN original_id = token THEN 'original_id'
        WHEN original_id IN (SELECT original_id FROM entries) THEN 'has_other_token' ELSE 'recovered' END AS status,
    original_id, evidence
FROM owners
"""
