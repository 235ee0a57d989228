"""Check that queries with a SQL equivalent return the same rows, column names and types as that SQL."""

import json
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from decimal import Decimal

import pytest

from mergelens.plans import (
    changes,
    dashboard,
    ingestion,
    live,
    people,
    velocity,
    warehouse,
)
from tests.comparison import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    rows_of,
)

QUERIES = [
    (warehouse.stg_pull_requests, warehouse.STG_PULL_REQUESTS_SQL),
    (warehouse.staging_summary, warehouse.STAGING_SUMMARY_SQL),
    (warehouse.union_sources, warehouse.UNION_SOURCES_SQL),
    (warehouse.dim_repositories, warehouse.DIM_REPOSITORIES_SQL),
    (warehouse.dim_authors, warehouse.DIM_AUTHORS_SQL),
    (warehouse.fact_pull_requests, warehouse.FACT_PULL_REQUESTS_SQL),
    (warehouse.mart_row_counts, warehouse.MART_ROW_COUNTS_SQL),
    (warehouse.cycle_time_percentiles, warehouse.CYCLE_TIME_PERCENTILES_SQL),
    (warehouse.author_merge_counts, warehouse.AUTHOR_MERGE_COUNTS_SQL),
    (warehouse.top_contributors, warehouse.TOP_CONTRIBUTORS_SQL),
    (warehouse.weekday_velocity, warehouse.WEEKDAY_VELOCITY_SQL),
    (warehouse.mart_quality_checks, warehouse.MART_QUALITY_CHECKS_SQL),
    (warehouse.build_star_schema, warehouse.MART_ROW_COUNTS_SQL),
    (warehouse.run_reports, warehouse.REPORT_FIGURES_SQL),
    (dashboard.pr_detail, dashboard.PR_DETAIL_SQL),
    (dashboard.pr_detail_from_export, dashboard.PR_DETAIL_SQL),
    (dashboard.available_repositories, dashboard.AVAILABLE_REPOSITORIES_SQL),
    (dashboard.cycle_cap_bounds, dashboard.CYCLE_CAP_BOUNDS_SQL),
    (dashboard.kpi_summary, dashboard.KPI_SUMMARY_SQL),
    (dashboard.top_contributor_share, dashboard.TOP_CONTRIBUTOR_SHARE_SQL),
    (dashboard.audit_records, dashboard.AUDIT_RECORDS_SQL),
    (dashboard.cycle_time_points, dashboard.CYCLE_TIME_POINTS_SQL),
    (dashboard.cycle_time_box, dashboard.CYCLE_TIME_BOX_SQL),
    (dashboard.pareto_curve, dashboard.PARETO_CURVE_SQL),
    (dashboard.pareto_threshold, dashboard.PARETO_THRESHOLD_SQL),
    (dashboard.weekday_intake, dashboard.WEEKDAY_INTAKE_SQL),
    (dashboard.cap_sensitivity, dashboard.CAP_SENSITIVITY_SQL),
    (dashboard.dashboard_refresh, dashboard.HEADLINE_FIGURES_SQL),
    (ingestion.fetch_outcomes, ingestion.FETCH_OUTCOMES_SQL),
    (ingestion.newest_pages, ingestion.NEWEST_PAGES_SQL),
    (ingestion.land_and_stage, ingestion.STAGED_LANDING_SQL),
    (ingestion.failed_requests, ingestion.FAILED_REQUESTS_SQL),
    (ingestion.parse_landing_zone, ingestion.PARSED_LANDING_SQL),
    (ingestion.snapshot_change_feed, ingestion.CHANGED_VERSIONS_SQL),
    (ingestion.full_refresh, ingestion.LANDED_PERCENTILES_SQL),
    (ingestion.refresh_keep_last_good, ingestion.SNAPSHOT_FRESHNESS_SQL),
    (ingestion.resume_backfill, ingestion.BACKFILLED_PAGES_SQL),
    (ingestion.stage_snapshots, ingestion.STAGED_SNAPSHOTS_SQL),
    (ingestion.snapshot_validation, ingestion.SNAPSHOT_VERDICTS_SQL),
    (ingestion.payload_field_profile, ingestion.PAYLOAD_FIELD_PROFILE_SQL),
    (changes.deduplicate_pull_requests, changes.LATEST_VERSIONS_SQL),
    (changes.fact_upsert, changes.UPSERTED_FACT_SQL),
    (changes.dim_authors_upsert, changes.UPSERTED_AUTHORS_SQL),
    (changes.dim_repositories_upsert, changes.UPSERTED_REPOSITORIES_SQL),
    (changes.apply_registry_changes, changes.REKEYED_REPOSITORIES_SQL),
    (changes.reconcile_fact, changes.FACT_FINDINGS_SQL),
    (changes.incremental_report_refresh, changes.REFRESHED_PERCENTILES_SQL),
    (changes.pr_state_history, changes.PR_STATE_HISTORY_SQL),
    (velocity.repository_scorecard, velocity.REPOSITORY_SCORECARD_SQL),
    (velocity.weekend_stall, velocity.WEEKEND_STALL_SQL),
    (velocity.owner_rollup, velocity.OWNER_ROLLUP_SQL),
    (velocity.monthly_velocity, velocity.MONTHLY_VELOCITY_SQL),
    (velocity.rolling_cycle_time, velocity.ROLLING_CYCLE_TIME_SQL),
    (velocity.cycle_time_outliers, velocity.CYCLE_TIME_OUTLIERS_SQL),
    (velocity.label_velocity, velocity.LABEL_VELOCITY_SQL),
    (velocity.newcomer_velocity, velocity.NEWCOMER_VELOCITY_SQL),
    (velocity.open_backlog, velocity.OPEN_BACKLOG_SQL),
    (velocity.open_pr_aging, velocity.OPEN_PR_AGING_SQL),
    (velocity.merge_survival, velocity.MERGE_SURVIVAL_SQL),
    (velocity.author_work_in_progress, velocity.AUTHOR_WORK_IN_PROGRESS_SQL),
    (people.author_login_history, people.AUTHOR_LOGIN_HISTORY_SQL),
    (people.top_contributors_by_id, people.TOP_CONTRIBUTORS_BY_ID_SQL),
    (people.concentration_indices, people.CONCENTRATION_INDICES_SQL),
    (people.contributor_retention, people.CONTRIBUTOR_RETENTION_SQL),
    (people.shared_contributors, people.SHARED_CONTRIBUTORS_SQL),
    (people.author_alias_groups, people.AUTHOR_ALIAS_GROUPS_SQL),
    (people.repository_communities, people.REPOSITORY_COMMUNITIES_SQL),
    (people.contributor_influence, people.CONTRIBUTOR_INFLUENCE_SQL),
    (live.stream_stage_pages, live.STAGED_PAGES_SQL),
    (live.stream_fetch_health, live.FETCH_HEALTH_SQL),
    (live.stream_current_state, live.CURRENT_STATE_SQL),
    (live.stream_repository_kpis, live.REPOSITORY_KPIS_SQL),
    (live.stream_stalled_prs, live.STALLED_PULL_REQUESTS_SQL),
    (live.stream_daily_throughput, live.DAILY_THROUGHPUT_SQL),
    (live.stream_top_contributors, live.LEADERBOARD_SQL),
    (live.stream_slow_merge_alerts, live.SLOW_MERGE_ALERTS_SQL),
]

DATASETS = ["sample", "awkward", "empty"]


@pytest.fixture(params=DATASETS)
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle.

    The edge-case ("awkward") dataset uses the large-data settings: partitioned and never broadcast.
    """
    large_data_session = spark.newSession()
    for name, value in LARGE_DATA_CONF.items():
        large_data_session.conf.set(name, value)
    data_dirs = {}
    for dataset in DATASETS:
        with suppress(pytest.skip.Exception):
            data_dirs[dataset] = request.getfixturevalue(f"{dataset}_dir")

    def compare(dataset, query, sql):
        session = large_data_session if dataset == "awkward" else spark
        assert_matches_sql(query(session, data_dirs[dataset]), sql, data_dirs[dataset])

    selected_tests = [
        item
        for item in request.session.items
        if item.originalname == "test_query_matches_sql"
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    cases = [
        item.callspec.params
        for item in selected_tests
        if item.callspec.params["dataset"] in data_dirs
    ]
    yield {
        (case["dataset"], case["query"], case["sql"]): pool.submit(compare, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_query_matches_sql(request, comparisons, dataset, query, sql):
    request.getfixturevalue(f"{dataset}_dir")
    comparisons[dataset, query, sql].result()


def test_landed_payloads_match_fetched_json_values(spark, data_dir):
    def normalize_payloads(rows):
        payloads = (json.loads(row[-1], parse_float=Decimal) for row in rows)
        return [
            (*row[:-1], json.dumps(payload, sort_keys=True, default=repr))
            for row, payload in zip(rows, payloads)
        ]

    landed = rows_of(ingestion.extract_and_land(spark, data_dir))
    expected = connect_duckdb(data_dir).sql(ingestion.LANDED_RECORDS_SQL).fetchall()
    assert_same_rows(normalize_payloads(landed), normalize_payloads(expected))


def test_exports_match_mart_row_counts_and_have_nonzero_size(spark, data_dir):
    report_df = warehouse.export_marts(spark, data_dir)
    assert_matches_sql(
        report_df.drop("size_kb"), warehouse.MART_ROW_COUNTS_SQL, data_dir
    )
    assert all(row.size_kb > 0 for row in report_df.collect())
