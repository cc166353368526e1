"""DuckDB reference queries for the delivery jobs."""

from cohort_release.jobs.audits_sql import (
    AUDIT_BUDGETS_SQL,
    AUDIT_DRAW_COUNTS_SQL,
    AUDIT_ID_LEAKS_SQL,
    AUDIT_WAVE_OVERLAP_SQL,
)
from cohort_release.jobs.sql_parts import (
    HISTORY_COLUMNS,
    IS_EXCLUDED,
    STRATUM_COLUMNS,
    ascii_lower,
    histories,
    unpivot_ids,
    join_tokens,
)

PSEUDONYMIZE_EVENTS_SQL = f"SELECT * FROM {join_tokens('care_events')}"

WRITE_SHARED_DATASET_SQL = f"""
SELECT organization_id, professional_id, coalesce(professional_cohort, '') AS professional_cohort,
    coalesce(strftime(ts, '%Y-%m-%d %H:%M:%S'), '') AS ts, coalesce(event_type, '') AS event_type,
    coalesce(detail, '') AS detail, strftime(loaded_on, '%Y-%m-%d') AS loaded_on
FROM {join_tokens("care_events")} WHERE organization_id IS NOT NULL
"""

MASK_IDS_IN_FREE_TEXT_SQL = rf"""
WITH pieces AS (
    SELECT detail, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT DISTINCT detail, regexp_extract_all(detail, '[\p{{L}}0-9-]+|[^\p{{L}}0-9-]+') AS parts
        FROM delivered_events)),
judged AS (
    SELECT *, regexp_matches(piece, '[\p{{L}}0-9-]')
        AND {ascii_lower("piece")} IN (SELECT {ascii_lower("original_id")} FROM {unpivot_ids("care_events")}) AS leaks
    FROM pieces),
rewritten AS (
    SELECT detail, string_agg(if(leaks, '[id]', piece), '' ORDER BY place) AS clean, count(*) FILTER (leaks) AS n
    FROM judged GROUP BY detail)
SELECT run_id, {HISTORY_COLUMNS}, ts, event_type, coalesce(clean, detail) AS detail, coalesce(n, 0) AS masked
FROM delivered_events LEFT JOIN rewritten USING (detail)
"""

GENERALIZE_SMALL_STRATA_SQL = f"""
WITH by_month AS (SELECT *, count(*) OVER (PARTITION BY {STRATUM_COLUMNS}) AS crowd FROM {histories("care_events")}),
by_year AS (
    SELECT * REPLACE (
        count(DISTINCT professional_id) OVER (PARTITION BY organization_id, left(professional_cohort, 4)) AS crowd)
    FROM by_month WHERE crowd < 5),
by_organization AS (
    SELECT * REPLACE (count(DISTINCT professional_id) OVER (PARTITION BY organization_id) AS crowd)
    FROM by_year WHERE crowd < 5),
settled AS (
    SELECT {STRATUM_COLUMNS}, 'month' AS "show", crowd FROM by_month WHERE crowd >= 5
    UNION SELECT {STRATUM_COLUMNS}, 'year', crowd FROM by_year WHERE crowd >= 5
    UNION SELECT {STRATUM_COLUMNS}, 'organization', crowd FROM by_organization WHERE crowd >= 5
    UNION SELECT {STRATUM_COLUMNS}, 'nothing', count(DISTINCT professional_id) OVER () FROM by_organization WHERE crowd < 5)
SELECT *, if("show" = 'nothing', '*', organization_id) AS organization_label,
    CASE "show" WHEN 'month' THEN professional_cohort WHEN 'year' THEN left(professional_cohort, 4) ELSE '*' END
        AS cohort_label,
    crowd >= 5 AS hidden
FROM settled
"""

PUBLISH_AUDITED_RELEASES_SQL = f"""
WITH verdicts AS (
    SELECT run_id,
        run_id NOT IN (SELECT run_id FROM ({AUDIT_BUDGETS_SQL})) AS budget_ok,
        run_id NOT IN (SELECT run_id FROM ({AUDIT_DRAW_COUNTS_SQL}) WHERE drawn_rows <> expected_samples) AS draw_ok,
        run_id NOT IN (SELECT run_id FROM ({AUDIT_WAVE_OVERLAP_SQL})) AS overlap_ok,
        run_id NOT IN (SELECT run_id FROM ({AUDIT_ID_LEAKS_SQL})) AS leak_ok
    FROM past_runs)
SELECT verdicts.*, budget_ok AND draw_ok AND overlap_ok AND leak_ok AS published,
    if(published, coalesce(dataset.n, 0), 0) AS dataset_rows, if(published, coalesce(roster.n, 0), 0) AS roster_rows
FROM verdicts
LEFT JOIN (SELECT run_id, count(*) AS n FROM delivered_events GROUP BY ALL) dataset USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS n FROM past_rosters GROUP BY ALL) roster USING (run_id)
"""

DELIVER_STUDY_UPDATES_SQL = f"""
WITH latest AS (
    FROM past_runs QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY run_date DESC, run_id DESC) = 1),
members AS (
    SELECT DISTINCT study_id, professional_id FROM past_rosters JOIN past_runs USING (run_id) WHERE NOT {IS_EXCLUDED}),
due AS (
    SELECT study_id,
        CASE WHEN ts > end_period::TIMESTAMP THEN 'newer' WHEN loaded_on > run_date THEN 'late' END AS reason,
        {HISTORY_COLUMNS}, ts, event_type, detail
    FROM latest JOIN members USING (study_id) JOIN care_events USING (professional_id)
    WHERE ts BETWEEN start_period::TIMESTAMP AND TIMESTAMP '2024-07-01' AND reason IS NOT NULL)
SELECT * FROM {join_tokens("due")}
"""

WITHDRAW_EXCLUDED_PROFESSIONALS_SQL = f"""
WITH excluded_tokens AS (
    SELECT token FROM id_registry
    WHERE entity = 'professional' AND original_id IN (SELECT professional_id FROM exclusions)),
judged AS (
    SELECT *, {IS_EXCLUDED} OR coalesce(professional_id IN (FROM excluded_tokens), false) AS gone FROM delivered_events)
SELECT run_id, count(*) AS rows_before, count(*) FILTER (gone) AS rows_removed,
    count(*) FILTER (NOT gone) AS rows_after, count(DISTINCT professional_id) FILTER (gone) AS professionals_removed
FROM judged GROUP BY run_id
"""
