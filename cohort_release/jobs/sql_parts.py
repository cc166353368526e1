"""DuckDB SQL fragments shared by the ``*_sql`` modules, written for clarity rather than scalability."""

# Dummy secret for the keyed tokens in the SQL queries. No job uses it unless the caller passes it explicitly.
EXAMPLE_SECRET = "test-secret"

STRATUM_COLUMNS = "organization_id, professional_cohort"
HISTORY_COLUMNS = "organization_id, professional_id, professional_cohort"
HAS_HISTORY_KEYS = "organization_id IS NOT NULL AND professional_id IS NOT NULL AND professional_cohort IS NOT NULL"
EVENT_TYPES = "'feedback_sent', 'client_account_created', 'message_sent', 'intervention_added', 'videocall_started'"

IS_EXCLUDED = (
    "coalesce(professional_id IN (SELECT professional_id FROM exclusions), false)"
)
IS_REGISTERED = """coalesce(
    professional_id IN (SELECT original_id FROM id_registry WHERE entity = 'professional'), false)"""
IS_ROSTERED = (
    "coalesce(professional_id IN (SELECT professional_id FROM past_rosters), false)"
)
IN_ROW_PERIOD = (
    "coalesce(ts BETWEEN start_period::TIMESTAMP AND end_period::TIMESTAMP, false)"
)
STUDY_EVENTS = "(SELECT * FROM care_events WHERE ts BETWEEN TIMESTAMP '2022-01-01' AND TIMESTAMP '2024-04-01')"
CURRENT_EVENTS = "(SELECT * FROM care_events WHERE ts BETWEEN TIMESTAMP '2022-01-01' AND TIMESTAMP '2024-07-01')"
TEN_PERCENT_BUDGET = "(total + 9) // 10"

# Join each run to its own roster and, for cumulative runs, to the rosters of the study's earlier runs.
RUN_MEMBERS = """(
    SELECT run.run_id, run.run_date, professional_id, bool_or(source.run_id = run.run_id) AS newly_drawn
    FROM past_runs run
    JOIN past_runs source ON source.study_id = run.study_id AND (source.run_id = run.run_id
        OR run.include_all_in_output AND (source.run_date, source.run_id) < (run.run_date, run.run_id))
    JOIN past_rosters roster ON roster.run_id = source.run_id
    GROUP BY ALL)"""


def histories(events_sql: str, by: str = "") -> str:
    keys = f"{by}, {HISTORY_COLUMNS}" if by else HISTORY_COLUMNS
    return f"(SELECT {keys}, count(*) AS history_length FROM {events_sql} WHERE {HAS_HISTORY_KEYS} GROUP BY ALL)"


def strata(histories_sql: str) -> str:
    return f"""(
        SELECT {STRATUM_COLUMNS}, count(*) AS bucket_size, sum(history_length)::DOUBLE / count(*) AS avg_history_length
        FROM {histories_sql} GROUP BY ALL)"""


def allocation(histories_sql: str, budget: str | int) -> str:
    """Build SQL for each stratum's quota, priority and sample size. ``budget`` may use ``total`` (population size)."""
    return f"""(
        SELECT *, greatest(0, least(quota, budget - cumulative_quota + quota))::BIGINT AS expected_samples
        FROM (
            SELECT *, row_number() OVER funding AS priority, (sum(quota) OVER funding)::BIGINT AS cumulative_quota
            FROM (
                SELECT *, {budget} AS budget,
                    least(bucket_size, ceil(bucket_size::DOUBLE / total * budget::DOUBLE))::BIGINT AS quota
                FROM (SELECT *, (sum(bucket_size) OVER ())::BIGINT AS total FROM {strata(histories_sql)}))
            WINDOW funding AS (ORDER BY quota DESC, avg_history_length DESC, bucket_size DESC, {STRATUM_COLUMNS})))"""


def draw_order(seed: str | int) -> str:
    return f"sha256(concat_ws('|', 'draw', {seed}, {STRATUM_COLUMNS}, professional_id))"


def draws(events_sql: str, budget: str | int, seed: int = 42) -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {STRATUM_COLUMNS} ORDER BY {draw_order(seed)}) AS slot
        FROM {histories(events_sql)} JOIN {allocation(histories(events_sql), budget)} USING ({STRATUM_COLUMNS})
        QUALIFY slot <= expected_samples)"""


def keyed_token(entity: str, original_id: str) -> str:
    digest = f"sha256('token|{EXAMPLE_SECRET}|' || {entity} || '|' || {original_id})"
    return (
        f"{digest}[1:8] || '-' || {digest}[9:12] || '-4' || {digest}[14:16]"
        f" || '-8' || {digest}[18:20] || '-' || {digest}[21:32]"
    )


def unpivot_ids(events_sql: str) -> str:
    return f"""(
        SELECT 'organization' AS entity, organization_id AS original_id, ts FROM {events_sql} WHERE original_id IS NOT NULL
        UNION ALL SELECT 'professional', professional_id, ts FROM {events_sql} WHERE professional_id IS NOT NULL)"""


def join_tokens(events_sql: str) -> str:
    """Build SQL to pseudonymize events, keeping registered professionals whose organization is null or registered."""
    return f"""(
        SELECT event.* REPLACE (organization.token AS organization_id, professional.token AS professional_id)
        FROM {events_sql} event
        JOIN id_registry professional
            ON professional.entity = 'professional' AND professional.original_id = event.professional_id
        LEFT JOIN id_registry organization
            ON organization.entity = 'organization' AND organization.original_id = event.organization_id
        WHERE event.organization_id IS NULL OR organization.token IS NOT NULL)"""


def ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
