"""DuckDB SQL for raw row validation and event log data quality checks."""

from cohort_release.jobs.sql_parts import EVENT_TYPES

# A timestamp is valid if it round-trips through parsing and formatting unchanged.
VALIDATED_RAW_EVENTS = """(
    SELECT *,
        coalesce(regexp_matches(professional_cohort, '^[0-9]{4}-[0-9]{2}-[0-9]{2}'), false) AS cohort_ok,
        coalesce(regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}'), false) AS ts_shaped,
        try_cast(ts AS TIMESTAMP) AS typed_ts,
        coalesce(ts_shaped AND year(typed_ts) >= 1 AND strftime(typed_ts, '%Y-%m-%dT%H:%M:%S') = ts, false) AS ts_ok,
        cohort_ok AND ts_ok AS row_ok
    FROM raw_events)"""

INGEST_RAW_EVENTS_SQL = f"""
SELECT batch_id, line_no, coalesce(organization_id, '') AS organization_id,
    coalesce(professional_id, '') AS professional_id, professional_cohort, typed_ts AS ts,
    coalesce(event_type, '') AS event_type
FROM {VALIDATED_RAW_EVENTS} WHERE row_ok
"""

VALIDATE_EVENT_CELLS_SQL = f"""
SELECT batch_id, line_no, 'professional_cohort' AS column_name, coalesce(professional_cohort, '') AS cell_text,
    'format' AS reason
FROM {VALIDATED_RAW_EVENTS} WHERE NOT cohort_ok
UNION ALL
SELECT batch_id, line_no, 'ts', coalesce(ts, ''), if(ts_shaped, 'impossible', 'format')
FROM {VALIDATED_RAW_EVENTS} WHERE NOT ts_ok
"""

REJECT_INVALID_BATCHES_SQL = f"""
SELECT batch_id, count(*) AS row_count, count(*) FILTER (NOT row_ok) AS bad_rows, bool_and(row_ok) AS accepted,
    min(line_no) FILTER (NOT row_ok) AS first_bad_line,
    arg_min(if(cohort_ok, 'ts', 'professional_cohort'), line_no) FILTER (NOT row_ok) AS first_bad_column
FROM {VALIDATED_RAW_EVENTS} GROUP BY batch_id
"""

REPORT_UNDOCUMENTED_VALUES_SQL = f"""
WITH cells AS (
    SELECT professional_id,
        unnest(['organization_id', 'professional_id', 'professional_cohort', 'ts', 'event_type']) AS column_name,
        unnest([organization_id, professional_id, professional_cohort, ts::VARCHAR, event_type]) AS cell
    FROM care_events),
issues AS (
    SELECT *, 'null' AS issue FROM cells WHERE cell IS NULL
    UNION ALL SELECT *, 'empty' FROM cells WHERE cell = ''
    UNION ALL SELECT *, 'padded' FROM cells WHERE suffix(column_name, '_id') AND (cell LIKE ' %' OR cell LIKE '% ')
    UNION ALL SELECT *, 'not_month_start' FROM cells WHERE column_name = 'professional_cohort' AND cell <> ''
        AND NOT regexp_full_match(cell, '[0-9]{{4}}-(0[1-9]|1[0-2])-01')
    UNION ALL SELECT *, 'unknown_type' FROM cells WHERE column_name = 'event_type' AND cell NOT IN ('', {EVENT_TYPES}))
SELECT column_name, issue, count(*) AS row_count, count(DISTINCT professional_id) AS professionals
FROM issues GROUP BY ALL
"""
