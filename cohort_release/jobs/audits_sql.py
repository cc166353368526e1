"""DuckDB reference queries for the audits that do not parse JSON."""

from cohort_release.jobs.sql_parts import (
    IN_ROW_PERIOD,
    RUN_MEMBERS,
    STRATUM_COLUMNS,
    ascii_lower,
    unpivot_ids,
)

_EVENT_MATCH_COLUMNS = "professional_cohort, ts, event_type"

AUDIT_BUDGETS_SQL = """
SELECT run_id, number_of_samples, coalesce(sum(expected_samples), 0)::BIGINT AS allocated,
    count(expected_samples) AS strata, allocated - number_of_samples AS surplus
FROM past_runs LEFT JOIN past_quotas USING (run_id)
GROUP BY run_id, number_of_samples HAVING surplus <> 0
"""

AUDIT_DRAW_COUNTS_SQL = f"""
SELECT * FROM (
    SELECT run_id, {STRATUM_COLUMNS}, coalesce(max(expected_samples), 0) AS expected_samples,
        count(professional_id) AS drawn_rows, count(DISTINCT professional_id) AS drawn_professionals
    FROM past_quotas FULL JOIN past_rosters USING (run_id, {STRATUM_COLUMNS}) GROUP BY ALL)
WHERE drawn_rows <> expected_samples OR drawn_professionals <> expected_samples
"""

AUDIT_WAVE_OVERLAP_SQL = """
SELECT * FROM (
    SELECT run_id, professional_id, study_id,
        nullif(first(run_id) OVER (PARTITION BY study_id, professional_id ORDER BY run_date, run_id), run_id)
            AS first_run_id,
        EXISTS (
            FROM exclusions listing
            WHERE listing.professional_id = drawn.professional_id AND coalesce(listed_on <= run_date, true)
        ) AS excluded
    FROM (SELECT DISTINCT run_id, professional_id FROM past_rosters) drawn JOIN past_runs USING (run_id))
WHERE first_run_id IS NOT NULL OR excluded
"""

AUDIT_ID_LEAKS_SQL = " UNION ALL ".join(f"""
    SELECT run_id, '{column}' AS column_name, {column} AS leaked_id, count(*) AS row_count
    FROM delivered_events WHERE {column} IN (SELECT {column} FROM care_events) GROUP BY run_id, {column}
    """ for column in ("organization_id", "professional_id"))

AUDIT_FREE_TEXT_LEAKS_SQL = rf"""
WITH words AS (
    SELECT run_id, row_no, unnest(regexp_extract_all({ascii_lower("detail")}, '[\p{{L}}0-9-]+')) AS leaked_id
    FROM (SELECT *, row_number() OVER () AS row_no FROM delivered_events)),
ids AS (SELECT DISTINCT entity, {ascii_lower("original_id")} AS leaked_id FROM {unpivot_ids("care_events")})
SELECT run_id, entity, leaked_id, count(*) AS mentions, count(DISTINCT row_no) AS row_count
FROM words JOIN ids USING (leaked_id) GROUP BY ALL
"""

RECONCILE_DELIVERIES_SQL = f"""
WITH sides AS (
    SELECT run_id, token, {_EVENT_MATCH_COLUMNS}, 1 AS expected, 0 AS delivered
    FROM {RUN_MEMBERS} JOIN past_runs USING (run_id, run_date) JOIN care_events USING (professional_id)
    LEFT JOIN id_registry ON entity = 'professional' AND original_id = professional_id
    WHERE {IN_ROW_PERIOD} AND loaded_on <= run_date
    UNION ALL SELECT run_id, professional_id, {_EVENT_MATCH_COLUMNS}, 0, 1 FROM delivered_events),
contents AS (
    SELECT run_id, ts, sum(expected) AS due, sum(delivered) AS sent, if(token IS NULL, 0, least(due, sent)) AS paired
    FROM sides GROUP BY run_id, token, {_EVENT_MATCH_COLUMNS})
SELECT run_id, coalesce(sum(due), 0)::BIGINT AS expected_rows, coalesce(sum(sent), 0)::BIGINT AS delivered_rows,
    coalesce(sum(due - paired), 0)::BIGINT AS missing_rows, coalesce(sum(sent - paired), 0)::BIGINT AS surplus_rows,
    coalesce(sum(sent) FILTER (NOT {IN_ROW_PERIOD}), 0)::BIGINT AS outside_period
FROM past_runs LEFT JOIN contents USING (run_id) GROUP BY run_id
"""

SMALL_STRATUM_EXPOSURE_SQL = f"""
SELECT run_id, {STRATUM_COLUMNS}, drawn, coalesce(stratum.n, 0) AS population,
    coalesce(organization.n, 0) AS organization_population
FROM (SELECT run_id, {STRATUM_COLUMNS}, count(DISTINCT professional_id) AS drawn FROM past_rosters GROUP BY ALL)
LEFT JOIN (SELECT {STRATUM_COLUMNS}, count(DISTINCT professional_id) AS n FROM care_events GROUP BY ALL) stratum
    USING ({STRATUM_COLUMNS})
LEFT JOIN (SELECT organization_id, count(DISTINCT professional_id) AS n FROM care_events GROUP BY ALL) organization
    USING (organization_id)
WHERE population < 5
"""

TIMESTAMP_LINKAGE_RISK_SQL = f"""
WITH delivered AS (
    SELECT DISTINCT run_id, professional_id, {_EVENT_MATCH_COLUMNS},
        professional_cohort IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL AS is_moment
    FROM delivered_events WHERE professional_id IS NOT NULL),
logged AS (
    SELECT {_EVENT_MATCH_COLUMNS}, count(DISTINCT professional_id) AS candidates, min(professional_id) AS candidate
    FROM care_events GROUP BY ALL)
SELECT run_id, professional_id, count(*) FILTER (is_moment) AS moments,
    count(*) FILTER (is_moment AND coalesce(candidates, 0) = 0) AS unmatched_moments,
    count(*) FILTER (candidates = 1) AS unique_moments,
    count(DISTINCT candidate) FILTER (candidates = 1) AS suspects, suspects = 1 AS singled_out
FROM delivered LEFT JOIN logged USING ({_EVENT_MATCH_COLUMNS}) GROUP BY run_id, professional_id
"""
