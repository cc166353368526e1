"""DuckDB SQL for the stratification and allocation jobs."""

from cohort_release.jobs.sql_parts import (
    TEN_PERCENT_BUDGET,
    HAS_HISTORY_KEYS,
    HISTORY_COLUMNS,
    STRATUM_COLUMNS,
    STUDY_EVENTS,
    allocation,
    histories,
    strata,
)

_POPULATION = histories(STUDY_EVENTS)

HISTORY_LENGTHS_SQL = f"SELECT * FROM {histories('care_events')}"

STRATUM_STATS_SQL = f"SELECT * FROM {strata(histories('care_events'))}"

RANK_STRATA_SQL = f"""
SELECT {STRATUM_COLUMNS}, bucket_size, avg_history_length, quota, priority, cumulative_quota FROM {allocation(_POPULATION, 300)}
"""

ALLOCATE_BUDGET_SQL = f"""
SELECT {STRATUM_COLUMNS}, priority, expected_samples FROM {allocation(_POPULATION, 300)} WHERE expected_samples > 0
"""

ALLOCATE_BY_COHORT_YEAR_SQL = f"""
WITH by_year AS (SELECT * REPLACE (left(professional_cohort, 4) AS professional_cohort) FROM {STUDY_EVENTS})
SELECT organization_id, professional_cohort AS cohort_year, bucket_size, expected_samples
FROM {allocation(histories("by_year"), TEN_PERCENT_BUDGET)}
"""

COMPARE_BUDGETS_SQL = " UNION ALL ".join(f"""
    SELECT {budget}::BIGINT AS budget, coalesce(sum(expected_samples), 0)::BIGINT AS draws,
        count(*) FILTER (expected_samples > 0) AS funded_strata,
        coalesce(sum(bucket_size) FILTER (expected_samples = 0), 0)::BIGINT AS unreachable,
        sum(avg_history_length * expected_samples) / sum(expected_samples) AS expected_mean,
        sum(avg_history_length * bucket_size) / sum(bucket_size) AS population_mean
    FROM {allocation(_POPULATION, budget)}
    """ for budget in (150, 300, 3_000, 30_000, 300_000))

INCLUSION_PROBABILITIES_SQL = f"""
SELECT professional_id, count(*) AS strata, count(*) FILTER (expected_samples > 0) AS funded_strata,
    1 - product(1 - expected_samples / bucket_size) AS probability, 1 / nullif(probability, 0) AS design_weight
FROM {_POPULATION} JOIN {allocation(_POPULATION, 300)} USING ({STRATUM_COLUMNS})
GROUP BY professional_id
"""

MULTI_STRATUM_PROFESSIONALS_SQL = f"""
SELECT *, count(*) OVER person AS strata, count(DISTINCT organization_id) OVER person AS organizations
FROM (
    SELECT {HISTORY_COLUMNS}, count(*) AS history_length, min(ts) AS first_ts, max(ts) AS last_ts
    FROM {STUDY_EVENTS} WHERE {HAS_HISTORY_KEYS} GROUP BY ALL)
WINDOW person AS (PARTITION BY professional_id)
QUALIFY strata > 1
"""

LINKED_ORGANIZATIONS_SQL = f"""
WITH RECURSIVE memberships AS (
    SELECT DISTINCT organization_id, nullif(professional_id, '') AS professional_id
    FROM {STUDY_EVENTS} WHERE organization_id <> ''),
links AS (
    SELECT DISTINCT one.organization_id AS here, other.organization_id AS there
    FROM memberships one JOIN memberships other USING (professional_id)),
reach(organization_id, reached) AS (
    SELECT organization_id, organization_id FROM memberships
    UNION SELECT organization_id, there FROM reach JOIN links ON reached = here),
labels AS (SELECT organization_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL)
SELECT * FROM labels JOIN (
    SELECT group_id, count(DISTINCT professional_id) AS group_professionals
    FROM labels JOIN memberships USING (organization_id) GROUP BY ALL) USING (group_id)
"""
