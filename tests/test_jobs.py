"""Test batch job outputs across reruns, incremental runs and interruptions."""

import json
from contextlib import contextmanager
from datetime import timedelta
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from mergelens.jobs import extract, feed, incremental, marts, refresh, stage
from mergelens.operators import dashboard
from mergelens.operators.star import MART_COLUMNS
from mergelens.plans import changes, warehouse
from mergelens.sources.inputs import read_input
from mergelens.sources.landing import LandingZone
from mergelens.sources.tables import Table
from tests.comparison import assert_matches_sql, rows_of
from tests.made_up import (
    BASE_TIME,
    api_object,
    make_input_df,
    make_pr_update,
    make_pull_request,
    registry,
    make_api_response,
)
from tests.shuffles import count_shuffle_records

pytestmark = pytest.mark.usefixtures("few_tasks")


@pytest.fixture
def site(spark, tmp_path):
    """Provide temporary pipeline directories and a registry of three repositories."""
    directories = {
        name: str(tmp_path / name) for name in ("landing", "warehouse", "export")
    }

    def get_landed_ids():
        ids_by_repository = {}
        for row in (
            LandingZone(spark, directories["landing"])
            .read()
            .orderBy("page", "slot")
            .collect()
        ):
            ids_by_repository.setdefault(row.repository_name, []).append(
                json.loads(row.payload)["id"]
            )
        return ids_by_repository

    return SimpleNamespace(
        **directories,
        registry=make_input_df(
            spark, "repo_registry", registry("alpha", "beta", "gamma")
        ),
        pages=lambda *rows: make_input_df(spark, "api_pages", rows),
        stored=lambda name: Table(spark, directories["warehouse"], name).read(),
        landed_ids=get_landed_ids,
    )


@contextmanager
def stopped_before_writing(table_name):
    """Inject and expect an ``InterruptedError`` just before a job writes to ``table_name``."""
    original_write = Table._write

    def write_or_fail(table, *args):
        if table.path.endswith(f"/{table_name}"):
            raise InterruptedError
        return original_write(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_write", write_or_fail)
        yield


def test_later_run_overwrites_only_fetched_snapshots_even_when_empty(site):
    first_run_df = site.pages(
        make_api_response("alpha", 1, [1, 2]),
        make_api_response("beta", 1, [3]),
        make_api_response("gamma", 1, [4]),
    )
    extract.extract_and_land(first_run_df, site.registry, site.landing)
    second_run_df = site.pages(
        *(
            make_api_response("alpha", page, [10 + page], run_no=2)
            for page in (1, 2, 3, 4)
        ),
        make_api_response("beta", 1, status=500, run_no=2),
    )
    summary_df = extract.extract_and_land(second_run_df, site.registry, site.landing)
    assert sorted(rows_of(summary_df)) == [
        ("alpha", 2, 4, "page_limit", 3),
        ("beta", 2, 1, "http_error", 0),
    ]
    assert site.landed_ids() == {"alpha": [11, 12, 13], "gamma": [4]}


def test_delivery_is_superseded_when_no_snapshot_references_it(spark, site):
    def land_and_get_superseded(*rows):
        extract.extract_and_land(site.pages(*rows), site.registry, site.landing)
        return LandingZone(spark, site.landing).superseded()

    assert (
        land_and_get_superseded(
            make_api_response("alpha", 1, [1]), make_api_response("beta", 1, [2])
        )
        == []
    )
    assert land_and_get_superseded(make_api_response("alpha", 1, [3], run_no=2)) == []
    [superseded_path] = land_and_get_superseded(
        make_api_response("beta", 1, [4], run_no=2)
    )
    assert sorted(
        row.id
        for row in spark.read.json(superseded_path).select("payload.id").collect()
    ) == [1, 2]


def test_snapshot_is_written_to_separate_json_file_with_all_fields(site, tmp_path):
    responses_df = site.pages(
        make_api_response("alpha", 1, [1, 2]), make_api_response("beta", 1, [3])
    )
    extract.extract_and_land(responses_df, site.registry, site.landing)
    [snapshot_file] = tmp_path.glob("landing/deliveries/*/*/snapshot=alpha/part-*")
    payloads = [
        json.loads(line)["payload"] for line in snapshot_file.read_text().splitlines()
    ]
    assert payloads == [
        api_object(make_pull_request(pr_id, hours=pr_id)) for pr_id in (1, 2)
    ]


def test_full_refresh_is_idempotent_from_any_start_stage(site):
    responses_df = site.pages(
        make_api_response("alpha", 1, [1, 2]),
        make_api_response("alpha", 2, [6]),
        make_api_response("alpha", 3, [99]),
    )
    directories = site.landing, site.warehouse, site.export
    expected = [("alpha", 3, 1.5, 2.0, 4.0, 5.2)]

    reports = refresh.full_refresh(responses_df, site.registry, *directories)
    assert rows_of(reports["cycle_time_percentiles"]) == expected
    assert rows_of(reports["staging_summary"]) == [("alpha", 3, 3, 3.0, 2.0)]
    assert rows_of(reports["top_contributors"]) == [("alpha", "ann", 3, 100.0, 100.0)]
    assert rows_of(reports["weekday_velocity"]) == [("alpha", "Monday", 3, 3, 2.0)]
    expected_counts = {"dim_repositories": 1, "dim_authors": 1, "fact_pull_requests": 3}
    assert dict(rows_of(reports["mart_row_counts"])) == expected_counts
    assert dict(rows_of(reports["export_sizes"].drop("size_kb"))) == expected_counts

    for start_at in refresh.STAGES:
        input_df = responses_df if start_at == "extract" else None
        rerun_reports = refresh.full_refresh(
            input_df, site.registry, *directories, start_at=start_at
        )
        assert rows_of(rerun_reports["cycle_time_percentiles"]) == expected


def test_refresh_with_new_data_resumed_at_any_stage_matches_uninterrupted_run(site):
    directories = site.landing, site.warehouse, site.export
    jobs = [
        "extract_and_land",
        "stage_landed",
        "build_star_schema",
        "export_marts",
        "run_reports",
    ]
    refresh.full_refresh(
        site.pages(make_api_response("alpha", 1, [1])), site.registry, *directories
    )
    for size, (start_at, job) in enumerate(zip(refresh.STAGES, jobs), 2):
        responses_df = site.pages(
            make_api_response("alpha", 1, [2] * size, run_no=size),
            make_api_response("alpha", 2, run_no=size),
        )
        with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(refresh, job, Mock(side_effect=InterruptedError))
            refresh.full_refresh(responses_df, site.registry, *directories)
        input_df = responses_df if start_at == "extract" else None
        reports = refresh.full_refresh(
            input_df, site.registry, *directories, start_at=start_at
        )

        expected_counts = [
            ("dim_authors", 1),
            ("dim_repositories", 1),
            ("fact_pull_requests", size),
        ]
        expected_reports = {
            "saved_records": [("alpha", size, 2, "end", size)],
            "staging_summary": [("alpha", size, size, 2.0, 2.0)],
            "mart_row_counts": expected_counts,
            "export_sizes": expected_counts,
            "cycle_time_percentiles": [("alpha", size, 2.0, 2.0, 2.0, 2.0)],
            "top_contributors": [("alpha", "ann", size, 100.0, 100.0)],
            "weekday_velocity": [("alpha", "Monday", size, size, 2.0)],
        }
        for name, expected_rows in expected_reports.items():
            for report_df in (reports[name], site.stored(name)):
                assert sorted(rows_of(report_df.drop("size_kb"))) == expected_rows, (
                    start_at,
                    name,
                )


def test_reading_one_repository_opens_only_its_files(spark, site, tmp_path):
    responses_df = site.pages(
        make_api_response("alpha", 1, [1]), make_api_response("beta", 1, [2])
    )
    extract.extract_and_land(responses_df, site.registry, site.landing)
    [beta_file] = tmp_path.glob("landing/deliveries/*/*/snapshot=beta/part-*")
    # Corrupt the file so that any read fails checksum validation.
    beta_file.write_bytes(beta_file.read_bytes().upper())
    landing = LandingZone(spark, site.landing)
    alpha_registry_df = site.registry.filter("repository_id = 1")
    assert [
        row.repository_name for row in landing.read(alpha_registry_df).collect()
    ] == ["alpha"]
    with pytest.raises(Exception, match="snapshot=beta"):
        landing.read().collect()


def test_responses_are_deduplicated_before_landing(site):
    duplicates_df = site.pages(
        *[make_api_response("alpha", 1, [1, 1])] * 40,
        *[make_api_response("alpha", 2, [2])] * 2,
    )
    extract.extract_and_land(duplicates_df, site.registry, site.landing)
    assert site.landed_ids() == {"alpha": [1, 1, 2]}


@pytest.mark.parametrize("job", [extract.extract_and_land, extract.resume_backfill])
def test_failed_requests_persist_across_runs_without_duplicates(spark, site, job):
    errors_df = site.pages(
        make_api_response("alpha", 1, status=401, body="Bad credentials"),
        make_api_response("alpha", 2, status=500),
    )
    for responses_df in (
        errors_df,
        errors_df,
        site.pages(make_api_response("alpha", 1, [], run_no=2)),
    ):
        job(responses_df, site.registry, site.landing)
    failures_df = extract.failed_requests(spark, site.landing).drop("fetched_at")
    assert rows_of(failures_df) == [
        ("alpha", 1, 1, "http_error", 401, 999, "Bad credentials")
    ]


def test_failed_requests_preserve_null_and_empty_bodies_and_deduplicate_responses(
    spark, site
):
    # These synthetic responses are intentionally invalid.
    invalid = [
        make_api_response("alpha", 1, body=None),
        make_api_response("alpha", 1, run_no=2, body=""),
        make_api_response("beta", 2, [1]),
    ]
    unregistered = [
        make_api_response("other", 1, status=500),
        make_api_response("alpha", 1, status=500, full_name=None),
    ]
    responses_df = site.pages(
        *invalid, *invalid, *unregistered, make_api_response("gamma", 1, [])
    )
    extract.extract_and_land(responses_df, site.registry, site.landing, max_pages=None)
    failures_df = extract.failed_requests(spark, site.landing).drop(
        "fetched_at", "rate_remaining"
    )
    assert sorted(rows_of(failures_df)) == [
        ("alpha", 1, 1, "unreadable", 200, None),
        ("alpha", 2, 1, "unreadable", 200, ""),
        ("beta", 1, 1, "missing", None, None),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_snapshots_and_failed_requests_share_single_registry_shuffle(spark, site):
    registry_df = make_input_df(
        spark, "repo_registry", registry(*map(str, range(2000)))
    )
    responses_df = site.pages(
        make_api_response("7", 1, [1]), make_api_response("7", 2, status=500)
    )
    records_written, _ = count_shuffle_records(
        spark, lambda: extract.extract_and_land(responses_df, registry_df, site.landing)
    )
    assert 2000 < records_written < 3000


@pytest.mark.parametrize("fatal_table", ["change_log", "last_seen"])
def test_feed_logs_each_version_exactly_once_across_batches_failures_and_replays(
    spark, site, fatal_table
):
    def make_run_df(run_no, titles):
        objects = [
            api_object(make_pull_request(pr_id, title=title))
            for pr_id, title in titles.items()
        ]
        return site.pages(
            make_api_response("alpha", 1, run_no=run_no, body=json.dumps(objects))
        )

    runs = (
        make_run_df(1, {1: "a", 2: "a"}),
        make_run_df(2, {1: "b"}),
        make_run_df(3, {1: "a", 2: "a", 3: None}),
    )
    feed.extend_feed(runs[0], site.registry, site.warehouse)
    with stopped_before_writing(fatal_table):
        feed.extend_feed(runs[1], site.registry, site.warehouse)
    change_log_df = feed.extend_feed(
        runs[0].union(runs[1]).union(runs[2]), site.registry, site.warehouse
    )["change_log"]

    actual_df = change_log_df.orderBy("record_id").select(
        "run_no", "id", "change_kind", "previous_run_no"
    )
    new = ("new", None)
    changed = [(2, 1, "changed", 1), (3, 1, "changed", 2)]
    assert rows_of(actual_df) == [(1, 1, *new), (1, 2, *new), *changed, (3, 3, *new)]
    updates_df = read_input(spark, site.warehouse, "pr_updates").orderBy("record_id")
    assert rows_of(updates_df.select("id", "title")) == [
        (1, "a"),
        (2, "a"),
        (1, "b"),
        (1, "a"),
        (3, None),
    ]


def test_failed_late_or_interrupted_fetch_keeps_last_good_snapshot(spark, site):
    def run_refresh(*rows):
        return refresh.refresh_keep_last_good(
            site.pages(*rows), site.registry, site.landing, site.warehouse
        )

    run_refresh(
        *(
            make_api_response(name, 1, [pr_id], run_no=2)
            for pr_id, name in enumerate(["alpha", "beta", "gamma"], 1)
        )
    )
    third_run = [
        make_api_response("alpha", 1, status=403, run_no=3),
        make_api_response("beta", 1, [], run_no=3),
        make_api_response("gamma", 1, [4, 5], run_no=3),
    ]
    with stopped_before_writing("snapshots"):
        run_refresh(*third_run)
    assert site.landed_ids() == {"alpha": [1], "beta": [2], "gamma": [3]}

    with stopped_before_writing("stg_pull_requests"):
        run_refresh(*third_run)
    freshness_df = run_refresh(make_api_response("gamma", 1, [9], run_no=1))
    assert sorted(rows_of(freshness_df)) == [
        ("alpha", 2, True, 1),
        ("beta", 3, False, 0),
        ("gamma", 3, False, 2),
    ]
    assert site.landed_ids() == {"alpha": [1], "gamma": [4, 5]}
    assert sorted(row.pr_id for row in site.stored("stg_pull_requests").collect()) == [
        1,
        4,
        5,
    ]
    failures_df = refresh.failed_fetches(spark, site.warehouse).select(
        "repository_name", "run_no", "stop_reason"
    )
    assert rows_of(failures_df) == [("alpha", 3, "rate_limited")]


def test_backfill_resumes_from_stored_cursors_and_lands_each_page_once(site):
    def get_pending_cursors():
        return dict(rows_of(extract.get_pending_backfills(site.registry, site.landing)))

    first_run_df = site.pages(
        make_api_response("alpha", 1, [1]),
        make_api_response("alpha", 2, status=429),
        make_api_response("beta", 1, []),
    )
    extract.resume_backfill(first_run_df, site.registry, site.landing)
    assert get_pending_cursors() == {"acme/alpha": 2, "acme/gamma": 1}

    second_run_df = site.pages(
        make_api_response("alpha", 1, [91], run_no=2),
        make_api_response("alpha", 2, [2, 3], run_no=2),
        make_api_response("beta", 1, [92], run_no=2),
    )
    with stopped_before_writing("snapshots"):
        extract.resume_backfill(second_run_df, site.registry, site.landing)
    for _ in range(2):
        summary_df = extract.resume_backfill(
            first_run_df.union(second_run_df), site.registry, site.landing
        )
    assert rows_of(summary_df) == [("alpha", 2, 3, "missing", 3)]
    assert site.landed_ids() == {"alpha": [1, 2, 3]}
    assert get_pending_cursors() == {"acme/alpha": 3, "acme/gamma": 1}


def test_rejected_files_are_reported_and_quarantined_unchanged(spark, site):
    # The last two files are intentionally malformed.
    contents = {
        "good": '[{"id": 1}]',
        "none": "[]",
        "cut": '[{"id": 2}, {',
        "odd": '[{"id": 3}, {"id": "x"}]',
    }
    rows = [
        {"repository_name": name, "saved_at": BASE_TIME, "content": text}
        for name, text in contents.items()
    ]
    files_df = make_input_df(spark, "raw_snapshots", rows)

    for _ in range(2):
        reports = stage.stage_snapshot_files(files_df, site.warehouse)
    assert rows_of(reports["staging_summary"]) == [("good", 1, 0, None, None)]
    rejected = sorted(rows_of(reports["rejected_files"]))
    assert rejected == [("cut", "unreadable", None, None), ("odd", "bad_value", 2, 1)]

    stage.validate_snapshot_files(files_df, site.warehouse)
    quarantined_df = site.stored("quarantined_files").select("content", "verdict")
    assert dict(rows_of(quarantined_df)) == {
        contents["cut"]: "unreadable",
        contents["odd"]: "bad_value",
    }


def test_marts_recover_from_interrupted_build_and_export_unchanged(
    spark, site, awkward_dir
):
    registry_df = read_input(spark, awkward_dir, "repo_registry")
    stage.stage_parsed(
        read_input(spark, awkward_dir, "raw_pull_requests"), site.warehouse
    )
    with stopped_before_writing("dim_authors"):
        marts.build_star_schema(registry_df, site.warehouse)
    marts.build_star_schema(registry_df, site.warehouse)
    marts.export_marts(spark, site.warehouse, site.export)

    exported = marts.read_exported_marts(spark, site.export)
    assert_matches_sql(
        exported.dim_repositories, warehouse.DIM_REPOSITORIES_SQL, awkward_dir
    )
    assert_matches_sql(exported.dim_authors, warehouse.DIM_AUTHORS_SQL, awkward_dir)
    assert_matches_sql(
        exported.fact_pull_requests, warehouse.FACT_PULL_REQUESTS_SQL, awkward_dir
    )


def test_upserts_are_idempotent_and_independent_of_batch_order(
    spark, site, awkward_dir
):
    raw_df, updates_df, registry_df = (
        read_input(spark, awkward_dir, name)
        for name in ("raw_pull_requests", "pr_updates", "repo_registry")
    )
    incremental.seed_warehouse(raw_df, registry_df, site.warehouse)
    is_later_batch = F.col("record_id") >= 150
    for batch_filter in (is_later_batch, ~is_later_batch, is_later_batch):
        report_df = incremental.apply_updates(
            updates_df.filter(batch_filter), registry_df, site.warehouse
        )

    star = marts.read_stored_marts(spark, site.warehouse)
    assert_matches_sql(
        star.fact_pull_requests.drop("record_id"),
        changes.UPSERTED_FACT_SQL,
        awkward_dir,
    )
    assert_matches_sql(star.dim_authors, changes.UPSERTED_AUTHORS_SQL, awkward_dir)
    assert_matches_sql(
        star.dim_repositories, changes.UPSERTED_REPOSITORIES_SQL, awkward_dir
    )
    assert_matches_sql(report_df, changes.REFRESHED_PERCENTILES_SQL, awkward_dir)


def test_report_drops_repository_when_its_only_merged_pr_moves(spark, site):
    raw_rows = [
        make_pull_request(1, "alpha", hours=1),
        make_pull_request(2, "gamma", hours=2),
    ]
    incremental.seed_warehouse(
        make_input_df(spark, "raw_pull_requests", raw_rows),
        site.registry,
        site.warehouse,
    )
    moved_pr_df = make_input_df(
        spark,
        "pr_updates",
        [
            make_pr_update(
                1, 1, "beta", hours=1, updated_at=BASE_TIME + timedelta(days=1)
            )
        ],
    )
    report_df = incremental.apply_updates(moved_pr_df, site.registry, site.warehouse)
    assert dict(rows_of(report_df.select("repository_name", "refreshed"))) == {
        "beta": True,
        "gamma": False,
    }


def test_star_schema_and_reports_match_rebuild_after_late_registration_and_interruption(
    spark, site, tmp_path
):
    def collect_outputs(warehouse_dir, report_df):
        marts.export_marts(spark, warehouse_dir, site.export)
        star = marts.read_exported_marts(spark, site.export)
        assert {
            name: tuple(df.columns) for name, df in star.tables().items()
        } == MART_COLUMNS
        results = [
            *star.tables().values(),
            dashboard.pr_detail(star),
            report_df.drop("refreshed"),
        ]
        results += marts.run_reports(spark, warehouse_dir).values()
        return [sorted(rows_of(df), key=repr) for df in results]

    seed_rows = [
        make_pull_request(pr_id, name, hours=pr_id)
        for pr_id, name in enumerate(["beta", "gamma", "gone"], 1)
    ]
    update = make_pr_update(1, 4, "beta", hours=4)
    old_registry_df = make_input_df(spark, "repo_registry", registry("gone"))
    incremental.seed_warehouse(
        make_input_df(spark, "raw_pull_requests", seed_rows),
        old_registry_df,
        site.warehouse,
    )
    with stopped_before_writing("dim_repositories"):
        incremental.sync_repository_keys(site.registry, site.warehouse)
    incremental_report_df = incremental.apply_updates(
        make_input_df(spark, "pr_updates", [update]), site.registry, site.warehouse
    )

    rebuild_dir = str(tmp_path / "rebuilt")
    rebuilt_report_df = incremental.seed_warehouse(
        make_input_df(spark, "raw_pull_requests", [*seed_rows, update]),
        site.registry,
        rebuild_dir,
    )
    assert collect_outputs(site.warehouse, incremental_report_df) == collect_outputs(
        rebuild_dir, rebuilt_report_df
    )


def test_unseeded_warehouse_rejects_updates_with_actionable_error(spark, site):
    updates_df = make_input_df(spark, "pr_updates", [make_pr_update(1, 1, hours=1)])
    stage.stage_parsed(updates_df, site.warehouse)
    marts.build_star_schema(site.registry, site.warehouse)
    for warehouse_dir in (site.warehouse, site.export):
        with pytest.raises(ValueError, match="Run seed first"):
            incremental.apply_updates(updates_df, site.registry, warehouse_dir)
