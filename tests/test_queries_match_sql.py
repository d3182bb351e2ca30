"""Compare each query that has an exact SQL equivalent against that reference SQL run in DuckDB."""

import pytest

from pitwall.queries import (
    deliveries,
    findings,
    geography,
    layers,
    maintenance,
    quality,
    releases,
    seasons,
    steps,
    streams,
)
from tests.comparison import assert_matches_sql
from tests.running import NON_DEFAULT_SETTINGS, run_queries_concurrently

SQL_BY_QUERY = {
    layers.prepare_landing_zone: layers.LANDED_FILES_SQL,
    layers.ingest_circuits: layers.BRONZE_CIRCUITS_SQL,
    layers.ingest_races: layers.BRONZE_RACES_SQL,
    layers.transform_silver: layers.SILVER_ROWS_SQL,
    layers.load_gold: layers.SEASON_SUMMARY_SQL,
    layers.clean_and_band_circuits: layers.BANDED_CIRCUITS_SQL,
    layers.silver_sorted_export: layers.NUMBERED_SILVER_SQL,
    layers.workflow_csv_to_gold: layers.DELIVERED_SEASON_SUMMARY_SQL,
    layers.workflow_restart: layers.DRILL_OUTCOME_SQL,
    layers.workflow_daily_refresh: layers.SEASONS_BEFORE_AND_AFTER_SQL,
    findings.findings_over_threshold: findings.BLOCKING_FINDINGS_SQL,
    findings.findings_gate: findings.GATE_VERDICT_SQL,
    findings.findings_gate_notices: findings.GATE_NOTICES_SQL,
    findings.findings_preview: findings.FIRST_BLOCKING_FINDINGS_SQL,
    findings.findings_unreadable_files: findings.UNREADABLE_FILES_SQL,
    findings.findings_gate_named_files: findings.VERDICT_PER_FILE_SQL,
    findings.findings_flatten: findings.FLAT_FINDINGS_SQL,
    findings.findings_gate_per_build: findings.VERDICT_PER_BUILD_SQL,
    findings.findings_threshold_sweep: findings.THRESHOLD_SWEEP_SQL,
    findings.findings_by_rule: findings.FINDINGS_BY_RULE_SQL,
    findings.findings_ignored_severities: findings.IGNORED_SEVERITIES_SQL,
    findings.findings_new_and_fixed: findings.NEW_AND_FIXED_ISSUES_SQL,
    findings.findings_time_to_fix: findings.DAYS_TO_FIX_SQL,
    findings.findings_register: findings.ISSUE_REGISTER_SQL,
    deliveries.landed_race_lines: deliveries.NUMBERED_RACE_LINES_SQL,
    deliveries.infer_circuit_schema: deliveries.INFERRED_CIRCUIT_COLUMNS_SQL,
    deliveries.discover_landed_tables: deliveries.DISCOVERED_COLUMNS_SQL,
    deliveries.csv_quarantine: deliveries.FAULTY_LINES_SQL,
    deliveries.csv_header_audit: deliveries.HEADER_AUDIT_SQL,
    deliveries.ingest_races_by_header: deliveries.RACES_BY_HEADER_SQL,
    quality.key_violations: quality.KEY_VIOLATIONS_SQL,
    quality.silver_rejected_races: quality.REJECTED_RACES_SQL,
    quality.layer_reconciliation: quality.LAYER_ROW_COUNTS_SQL,
    quality.circuit_coverage: quality.CIRCUIT_COVERAGE_SQL,
    quality.column_profile: quality.COLUMN_PROFILE_SQL,
    quality.circuit_value_checks: quality.FAILED_CIRCUIT_CHECKS_SQL,
    quality.venue_date_clashes: quality.DOUBLE_BOOKINGS_SQL,
    quality.calendar_gaps: quality.INCOMPLETE_CALENDARS_SQL,
    quality.race_start_times: quality.START_TIMES_SQL,
    maintenance.races_deduplicate: maintenance.CURRENT_RACES_SQL,
    maintenance.races_upsert: maintenance.MERGED_RACES_SQL,
    maintenance.circuits_upsert: maintenance.MERGED_CIRCUITS_SQL,
    maintenance.races_change_report: maintenance.PENDING_RACE_CHANGES_SQL,
    maintenance.circuits_history: maintenance.CIRCUIT_VERSIONS_SQL,
    maintenance.race_updates_as_of_circuit: maintenance.CIRCUIT_AS_OF_UPDATE_SQL,
    maintenance.races_season_replace: maintenance.RELOADED_RACES_SQL,
    maintenance.silver_incremental_refresh: maintenance.SILVER_AFTER_UPDATES_SQL,
    maintenance.gold_incremental_refresh: maintenance.MONTHLY_GOLD_SNAPSHOTS_SQL,
    maintenance.gold_restatements: maintenance.RESTATED_SEASONS_SQL,
    maintenance.gold_season_backfill: maintenance.BACKFILLED_GOLD_SQL,
    releases.compare_environments: releases.CHANGED_SILVER_ROWS_SQL,
    releases.gold_publish: releases.GOLD_PER_RELEASE_STAGE_SQL,
    seasons.races_per_circuit: seasons.RACES_PER_CIRCUIT_SQL,
    seasons.season_highest_circuit: seasons.HIGHEST_CIRCUITS_SQL,
    seasons.country_season_cube: seasons.COUNTRY_SEASON_CUBE_SQL,
    seasons.label_mix_by_season: seasons.LABEL_MIX_SQL,
    seasons.top_circuits_per_country: seasons.TOP_CIRCUITS_SQL,
    seasons.country_growth: seasons.COUNTRY_GROWTH_SQL,
    seasons.hosting_streaks: seasons.HOSTING_STREAKS_SQL,
    seasons.season_turnover: seasons.SEASON_TURNOVER_SQL,
    geography.calendar_legs: geography.CALENDAR_LEGS_SQL,
    geography.circuit_identity_groups: geography.IDENTITY_GROUPS_SQL,
    geography.venue_race_mart: geography.RACES_AND_VENUES_SQL,
    streams.stream_ingest_races: streams.RACES_WITH_FILE_SQL,
    streams.stream_silver: streams.STREAMED_SILVER_SQL,
    streams.stream_gold: streams.STREAMED_GOLD_SQL,
    streams.stream_race_state: streams.LATEST_RACE_STATES_SQL,
    streams.stream_update_counts: streams.DAILY_UPDATE_COUNTS_SQL,
    streams.stream_stale_enrichment: streams.STALE_ENRICHMENTS_SQL,
    streams.stream_repo_gate: streams.NEWEST_BUILD_VERDICTS_SQL,
    steps.typed_race_files: steps.TYPED_RACE_FILES_SQL,
    steps.unparsed_race_cells: steps.UNPARSED_RACE_CELLS_SQL,
    steps.positions_by_file: steps.POSITIONS_BY_FILE_SQL,
    steps.scanned_reports: steps.SCANNED_REPORTS_SQL,
    steps.skipped_reports: steps.SKIPPED_REPORTS_SQL,
    steps.stored_reports_verdict: steps.CRITICAL_VERDICT_SQL,
    steps.kept_circuit_columns: steps.KEPT_CIRCUIT_COLUMNS_SQL,
    steps.stored_circuits: steps.KEPT_CIRCUIT_COLUMNS_SQL,
    steps.stored_races: steps.KEPT_RACE_COLUMNS_SQL,
    steps.renamed_race_files: steps.RENAMED_RACE_FILES_SQL,
    steps.renamed_circuit_files: steps.RENAMED_CIRCUIT_FILES_SQL,
    steps.restamped_races: steps.RESTAMPED_RACES_SQL,
    steps.bronze_circuit_rows: steps.BRONZE_CIRCUIT_ROWS_SQL,
    steps.bronze_race_rows: steps.BRONZE_RACE_ROWS_SQL,
    steps.non_empty_races: steps.NON_EMPTY_RACES_SQL,
    steps.keyed_races: steps.KEYED_RACES_SQL,
    steps.races_after_cutoff: steps.RACES_AFTER_CUTOFF_SQL,
    steps.race_countries: steps.RACE_COUNTRIES_SQL,
    steps.races_with_circuits: steps.RACES_WITH_CIRCUITS_SQL,
    steps.races_by_id: steps.RACES_BY_ID_SQL,
    steps.altitude_bands: steps.ALTITUDE_BANDS_SQL,
    steps.altitude_bands_by_rule: steps.ALTITUDE_BANDS_SQL,
    steps.race_types: steps.RACE_TYPES_SQL,
    steps.equator_labels: steps.EQUATOR_LABELS_SQL,
    steps.labelled_circuits: steps.LABELLED_CIRCUITS_SQL,
    steps.race_ages: steps.RACE_AGES_SQL,
    steps.degrees_from_equator: steps.DEGREES_FROM_EQUATOR_SQL,
    steps.silver_rows: steps.UNSORTED_SILVER_SQL,
    steps.season_summary: steps.LATEST_SEASONS_FIRST_SQL,
    steps.located_races_per_season: steps.LOCATED_RACES_SQL,
    steps.altitude_range_per_season: steps.ALTITUDE_RANGES_SQL,
    steps.text_maxima_per_season: steps.TEXT_MAXIMA_SQL,
    steps.races_latest_first: steps.RACES_LATEST_FIRST_SQL,
}

# Queries with a guaranteed sort order, mapped to (sort column, descending). Nulls sort as the smallest value.
SORT_ORDERS = {
    steps.races_by_id: ("race_id", False),
    steps.races_latest_first: ("race_year", True),
    steps.season_summary: ("race_year", True),
    layers.load_gold: ("race_year", True),
    layers.workflow_csv_to_gold: ("race_year", True),
}

# Jobs that run daily in production are also tested on realistic sample tables.
DAILY_JOBS = [
    layers.ingest_circuits,
    layers.ingest_races,
    layers.transform_silver,
    layers.workflow_csv_to_gold,
    deliveries.csv_quarantine,
    maintenance.races_upsert,
    findings.findings_over_threshold,
    steps.season_summary,
]


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    yield from run_queries_concurrently(
        request, spark, awkward_dir, NON_DEFAULT_SETTINGS
    )


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    yield from run_queries_concurrently(request, spark, sample_dir, {})


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_edge_case_tables(awkward_results, awkward_dir, query):
    assert_matches_sql(
        awkward_results[query].result(), SQL_BY_QUERY[query], awkward_dir
    )


@pytest.mark.parametrize("query", SORT_ORDERS)
def test_returns_rows_in_expected_sort_order(sample_results, query):
    column, descending = SORT_ORDERS[query]
    values = sample_results[query].result()[column].to_pylist()
    assert values == sorted(
        values, key=lambda value: (value is not None, value), reverse=descending
    )
    assert len(set(values)) > 20


@pytest.mark.parametrize("query", DAILY_JOBS)
def test_matches_sql_on_sample_tables(sample_results, sample_dir, query):
    assert_matches_sql(sample_results[query].result(), SQL_BY_QUERY[query], sample_dir)
