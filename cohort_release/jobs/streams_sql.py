"""DuckDB SQL for the expected output of the streaming jobs after all input has been processed."""

from cohort_release.jobs.ingestion_sql import VALIDATED_RAW_EVENTS
from cohort_release.jobs.sql_parts import (
    CURRENT_EVENTS,
    IN_ROW_PERIOD,
    IS_EXCLUDED,
    STRATUM_COLUMNS,
    STUDY_EVENTS,
    draw_order,
    histories,
    unpivot_ids,
    join_tokens,
)

STREAM_VALIDATE_EVENTS_SQL = f"""
SELECT batch_id, count(*) FILTER (row_ok) AS valid_rows, count(*) FILTER (NOT row_ok) AS quarantined_rows,
    min(typed_ts) FILTER (row_ok) AS first_ts, max(typed_ts) FILTER (row_ok) AS last_ts
FROM {VALIDATED_RAW_EVENTS} GROUP BY batch_id
"""

STREAM_STRATUM_STATS_SQL = f"""
SELECT {STRATUM_COLUMNS}, count(*) AS bucket_size, sum(history_length)::BIGINT AS event_count,
    event_count / bucket_size AS avg_history_length
FROM {histories(STUDY_EVENTS)} WHERE NOT {IS_EXCLUDED} GROUP BY {STRATUM_COLUMNS}
"""

STREAM_STRATUM_SAMPLE_SQL = f"""
SELECT {STRATUM_COLUMNS}, (row_number() OVER (PARTITION BY {STRATUM_COLUMNS} ORDER BY {draw_order(42)}))::INTEGER AS slot,
    professional_id
FROM {histories(STUDY_EVENTS)} QUALIFY slot <= 3
"""

STREAM_REGISTER_IDS_SQL = f"""
SELECT entity, original_id, token IS NULL AS is_new, token AS kept_token, coalesce(n, 0) AS event_count,
    least(event_count, 1) AS tokens_used
FROM id_registry
FULL JOIN (SELECT entity, original_id, count(*) AS n FROM {unpivot_ids("care_events")} GROUP BY ALL)
    USING (entity, original_id)
"""

STREAM_PSEUDONYMIZED_FEED_SQL = f"""
WITH eligible AS (SELECT * FROM {CURRENT_EVENTS} WHERE NOT {IS_EXCLUDED})
SELECT * FROM {join_tokens("eligible")}
"""

STREAM_RELEASE_GUARD_SQL = f"""
SELECT run_id, verdict, count(*) AS row_count FROM (
    SELECT run_id, CASE
        WHEN study_id IS NULL THEN 'unknown_run'
        WHEN professional_id IS NULL
            OR professional_id NOT IN (SELECT token FROM id_registry WHERE entity = 'professional')
            THEN 'bad_professional'
        WHEN organization_id IS NOT NULL
            AND organization_id NOT IN (SELECT token FROM id_registry WHERE entity = 'organization')
            THEN 'bad_organization'
        WHEN NOT {IN_ROW_PERIOD} THEN 'outside_period'
        ELSE 'passed' END AS verdict
    FROM delivered_events LEFT JOIN past_runs USING (run_id))
GROUP BY ALL
"""
