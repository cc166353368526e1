"""Test that every job with a SQL equivalent returns the same rows as that query does in DuckDB."""

import inspect

import pytest

from cohort_release.jobs import (
    audits_sql,
    comparison_sql,
    delivery_sql,
    draws_sql,
    eligibility_sql,
    extraction_sql,
    ingestion_sql,
    registry_sql,
    strata_sql,
    streams_sql,
)
from cohort_release.jobs.catalog import JOBS
from cohort_release.jobs.sql_parts import EXAMPLE_SECRET
from cohort_release.sources.tables import SCHEMAS
from tests.support.tables import PlatformTables

SQL_BY_JOB = {
    "extract_two_waves": extraction_sql.EXTRACT_TWO_WAVES_SQL,
    "extract_everyone": extraction_sql.EXTRACT_EVERYONE_SQL,
    "extract_repeatable": extraction_sql.EXTRACT_REPEATABLE_SQL,
    "extract_generalized_wave": extraction_sql.EXTRACT_GENERALIZED_WAVE_SQL,
    "extract_resume_after_stop": extraction_sql.EXTRACT_RESUME_AFTER_STOP_SQL,
    "ingest_raw_events": ingestion_sql.INGEST_RAW_EVENTS_SQL,
    "validate_event_cells": ingestion_sql.VALIDATE_EVENT_CELLS_SQL,
    "reject_invalid_batches": ingestion_sql.REJECT_INVALID_BATCHES_SQL,
    "report_undocumented_values": ingestion_sql.REPORT_UNDOCUMENTED_VALUES_SQL,
    "write_registry_json": registry_sql.WRITE_REGISTRY_JSON_SQL,
    "unmapped_ids": registry_sql.UNMAPPED_IDS_SQL,
    "mint_keyed_tokens": registry_sql.MINT_KEYED_TOKENS_SQL,
    "trace_tokens": registry_sql.TRACE_TOKENS_SQL,
    "recover_lost_tokens": registry_sql.RECOVER_LOST_TOKENS_SQL,
    "filter_eligible_events": eligibility_sql.FILTER_ELIGIBLE_EVENTS_SQL,
    "ineligible_professionals": eligibility_sql.INELIGIBLE_PROFESSIONALS_SQL,
    "release_rosters": eligibility_sql.RELEASE_ROSTERS_SQL,
    "select_roster_events": eligibility_sql.SELECT_ROSTER_EVENTS_SQL,
    "eligibility_funnel": eligibility_sql.ELIGIBILITY_FUNNEL_SQL,
    "remaining_by_stratum": eligibility_sql.REMAINING_BY_STRATUM_SQL,
    "history_lengths": strata_sql.HISTORY_LENGTHS_SQL,
    "stratum_stats": strata_sql.STRATUM_STATS_SQL,
    "rank_strata": strata_sql.RANK_STRATA_SQL,
    "allocate_budget": strata_sql.ALLOCATE_BUDGET_SQL,
    "allocate_by_cohort_year": strata_sql.ALLOCATE_BY_COHORT_YEAR_SQL,
    "compare_budgets": strata_sql.COMPARE_BUDGETS_SQL,
    "inclusion_probabilities": strata_sql.INCLUSION_PROBABILITIES_SQL,
    "multi_stratum_professionals": strata_sql.MULTI_STRATUM_PROFESSIONALS_SQL,
    "linked_organizations": strata_sql.LINKED_ORGANIZATIONS_SQL,
    "draw_repeatable": draws_sql.DRAW_REPEATABLE_SQL,
    "draw_self_weighting_sample": draws_sql.DRAW_SELF_WEIGHTING_SAMPLE_SQL,
    "redraw_until_close": draws_sql.REDRAW_UNTIL_CLOSE_SQL,
    "draw_replacements": draws_sql.DRAW_REPLACEMENTS_SQL,
    "compare_mean_history": comparison_sql.COMPARE_MEAN_HISTORY_SQL,
    "compare_history_percentiles": comparison_sql.COMPARE_HISTORY_PERCENTILES_SQL,
    "compare_within_period": comparison_sql.COMPARE_WITHIN_PERIOD_SQL,
    "compare_event_mix": comparison_sql.COMPARE_EVENT_MIX_SQL,
    "weighted_history_estimates": comparison_sql.WEIGHTED_HISTORY_ESTIMATES_SQL,
    "audit_budgets": audits_sql.AUDIT_BUDGETS_SQL,
    "audit_draw_counts": audits_sql.AUDIT_DRAW_COUNTS_SQL,
    "audit_wave_overlap": audits_sql.AUDIT_WAVE_OVERLAP_SQL,
    "audit_id_leaks": audits_sql.AUDIT_ID_LEAKS_SQL,
    "audit_free_text_leaks": audits_sql.AUDIT_FREE_TEXT_LEAKS_SQL,
    "reconcile_deliveries": audits_sql.RECONCILE_DELIVERIES_SQL,
    "small_stratum_exposure": audits_sql.SMALL_STRATUM_EXPOSURE_SQL,
    "timestamp_linkage_risk": audits_sql.TIMESTAMP_LINKAGE_RISK_SQL,
    "pseudonymize_events": delivery_sql.PSEUDONYMIZE_EVENTS_SQL,
    "write_shared_dataset": delivery_sql.WRITE_SHARED_DATASET_SQL,
    "mask_ids_in_free_text": delivery_sql.MASK_IDS_IN_FREE_TEXT_SQL,
    "generalize_small_strata": delivery_sql.GENERALIZE_SMALL_STRATA_SQL,
    "publish_audited_releases": delivery_sql.PUBLISH_AUDITED_RELEASES_SQL,
    "deliver_study_updates": delivery_sql.DELIVER_STUDY_UPDATES_SQL,
    "withdraw_excluded_professionals": delivery_sql.WITHDRAW_EXCLUDED_PROFESSIONALS_SQL,
    "stream_validate_events": streams_sql.STREAM_VALIDATE_EVENTS_SQL,
    "stream_stratum_stats": streams_sql.STREAM_STRATUM_STATS_SQL,
    "stream_stratum_sample": streams_sql.STREAM_STRATUM_SAMPLE_SQL,
    "stream_register_ids": streams_sql.STREAM_REGISTER_IDS_SQL,
    "stream_pseudonymized_feed": streams_sql.STREAM_PSEUDONYMIZED_FEED_SQL,
    "stream_release_guard": streams_sql.STREAM_RELEASE_GUARD_SQL,
}


def run(name: str, spark, platform: PlatformTables):
    options = (
        {"secret": EXAMPLE_SECRET}
        if "secret" in inspect.signature(JOBS[name]).parameters
        else {}
    )
    return JOBS[name](spark, platform.folder, **options)


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_sql_on_provided_tables(spark, small, name):
    small.assert_matches_sql(run(name, spark, small), SQL_BY_JOB[name])


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_large_data_code_path_matches_sql_on_edge_case_tables(
    spark, odd, as_if_huge, name
):
    assert odd.sql(SQL_BY_JOB[name]).num_rows > 0
    odd.assert_matches_sql(run(name, spark, odd), SQL_BY_JOB[name])


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> PlatformTables:
    platform = PlatformTables(tmp_path_factory.mktemp("empty"))
    for table in SCHEMAS:
        platform.add_file(table, [])
    return platform


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty, name):
    result = run(name, spark, empty)
    if name in SQL_BY_JOB:
        empty.assert_matches_sql(result, SQL_BY_JOB[name])
    else:
        assert result.collect() == []
