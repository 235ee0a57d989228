"""End-to-end CLI tests that chain commands through their output directories."""

import json

import pytest

from mergelens.cli import main
from mergelens.sources import api
from mergelens.sources.tables import Table
from tests.comparison import rows_of
from tests.made_up import (
    api_object,
    make_pr_update,
    make_pull_request,
    registry,
    make_api_response,
    write_tables,
)


@pytest.fixture
def run(few_tasks, tmp_path, capsys):
    """Run a CLI command and return its stdout. ``@name`` expands to ``tmp_path/name``."""

    def run_command(command_line):
        main(command_line.replace("@", f"{tmp_path}/").split())
        return capsys.readouterr().out

    return run_command


def test_pipeline_runs_stage_by_stage_from_extract_to_dashboard(spark, tmp_path, run):
    pages = [
        make_api_response("alpha", 1, [2, 4, 200]),
        make_api_response("beta", 1, [1]),
    ]
    write_tables(tmp_path, api_pages=pages, repo_registry=registry("alpha", "beta"))

    output = run(
        "extract --responses @api_pages.parquet --repository acme/alpha acme/beta --landing @raw"
    )
    assert "|alpha " in output
    assert "|68.67 " in run("stage --landing @raw --warehouse @warehouse")
    assert "|fact_pull_requests|4 " in run(
        "model --registry @repo_registry.parquet --warehouse @warehouse"
    )
    assert "size_kb" in run("export --warehouse @warehouse --export @export")
    assert "|Monday " in run("report --warehouse @warehouse")
    assert "first_seen_at" in run("inspect --warehouse @warehouse --show 3")

    run("dashboard --export @export --panels @panels --select alpha --cap-hours 3")

    def read_panel(name):
        return sorted(rows_of(Table(spark, str(tmp_path / "panels"), name).read()))

    assert read_panel("available_repositories") == [("alpha",), ("beta",)]
    assert read_panel("cycle_cap_bounds") == [(12.0, 200.0, 120.0)]
    assert read_panel("headline_figures") == [(3, 100.0, 2.0, 100.0)]
    assert read_panel("cycle_time_points") == [("alpha", 2, "ann", 2.0)]
    assert read_panel("pareto_curve") == [("alpha", "ann", 1, 100.0, 1)]
    assert read_panel("weekday_intake") == [("alpha", "Monday", 1, 3)]
    assert len(read_panel("audit_records")) == 3


def test_validates_and_stages_directory_of_json_array_files(tmp_path, run):
    (tmp_path / "raw").mkdir()
    text = json.dumps([api_object(make_pull_request(1, hours=1.25))], indent=2)
    (tmp_path / "raw" / "raw_alpha_prs.json").write_text(text)
    # This file is intentionally truncated.
    (tmp_path / "raw" / "raw_beta_prs.json").write_text(text[:40])

    assert "unreadable" in run("validate --files @raw --quarantine @quarantine")
    assert "|1.25 " in run("stage-files --files @raw --warehouse @warehouse")


def test_applies_updates_to_seeded_warehouse(tmp_path, run):
    write_tables(
        tmp_path,
        raw_pull_requests=[make_pull_request(1, hours=1)],
        pr_updates=[make_pr_update(1, 2, hours=2)],
    )
    run(
        "seed --raw @raw_pull_requests.parquet --repository acme/alpha --warehouse @warehouse"
    )
    report = run(
        "update --updates @pr_updates.parquet --repository acme/alpha --warehouse @warehouse"
    )
    assert "|1.5 " in report


def test_audit_reports_stale_and_missing_records_and_unreadable_files(tmp_path, run):
    write_tables(tmp_path, raw_pull_requests=[make_pull_request(1)])
    run(
        "seed --raw @raw_pull_requests.parquet --repository acme/alpha --warehouse @warehouse"
    )
    (tmp_path / "raw").mkdir()
    text = json.dumps(
        [api_object(make_pull_request(pr_id, hours=1)) for pr_id in (1, 2)]
    )
    (tmp_path / "raw" / "alpha.json").write_text(text)
    (tmp_path / "raw" / "beta.json").write_text("")
    output = run("audit --files @raw --warehouse @warehouse")
    assert all(word in output for word in ("stale", "missing", "unreadable"))


def test_single_fetch_feeds_validation_metrics_seed_and_updates(spark, tmp_path, run):
    # The last object is intentionally malformed.
    objects = [
        api_object(make_pull_request(1, hours=3, labels=[{"name": "bug"}])),
        {"id": "x", "number": 2},
    ]
    stub_responses = {
        1: api.Response(200, json.dumps(objects)),
        2: api.Response(502, "made-up outage"),
    }
    registry_df = spark.createDataFrame([("acme/alpha",)], "full_name string")
    responses_df = api.fetch_responses(
        registry_df,
        1,
        transport=lambda _, page: stub_responses[page],
        pacing=api.RateLimitPolicy(1, 0),
    )
    responses_df.write.parquet(str(tmp_path / "responses"))

    assert "made-up outage" in run(
        "extract --responses @responses --repository acme/alpha --landing @raw"
    )
    assert "|bad_value|2      |1 " in run(
        "validate --landing @raw --quarantine @quarantine"
    )
    assert "|labels    |array    |1 " in run("profile --landing @raw")
    for _ in range(2):
        assert '{"id":"x","number":2}' in run(
            "parse --repository acme/alpha --landing @raw --tables @tables"
        )
    run("query label_velocity --tables @tables --output @by_label")
    assert rows_of(spark.read.parquet(str(tmp_path / "by_label"))) == [
        ("alpha", "bug", 1, 1, 3.0)
    ]
    assert "|3.0 " in run(
        "seed --raw @tables/raw_pull_requests.parquet --repository acme/alpha --warehouse @kept"
    )

    write_tables(tmp_path, api_pages=[make_api_response("alpha", 1, [5], run_no=2)])
    run("poll --responses @api_pages.parquet --repository acme/alpha --tables @tables")
    assert "|4.0 " in run(
        "update --updates @tables/pr_updates.parquet --repository acme/alpha --warehouse @kept"
    )


def test_runs_predefined_query_by_name_and_writes_output(spark, tmp_path, run):
    write_tables(
        tmp_path,
        raw_pull_requests=[make_pull_request(1, hours=1), make_pull_request(2)],
    )
    assert "|alpha " in run("query staging_summary --tables @ --output @summary")
    assert rows_of(spark.read.parquet(str(tmp_path / "summary"))) == [
        ("alpha", 2, 1, 1.0, 1.0)
    ]


def test_streaming_jobs_share_output_directory(spark, tmp_path, run):
    write_tables(
        tmp_path,
        pr_updates=[make_pr_update(1, 2, hours=2)],
        api_pages=[make_api_response("alpha", 1, [1, 2])],
        repo_registry=registry("alpha"),
    )
    run("stream updates --tables @ --folder @live")
    run("stream responses --tables @ --folder @live")
    assert rows_of(Table(spark, str(tmp_path / "live"), "leaderboard").read()) == [
        ("alpha", 1, 1, 100.0, 1)
    ]
    assert spark.read.parquet(str(tmp_path / "live" / "stg_page_records")).count() == 2


def test_page_limit_must_be_positive(run):
    with pytest.raises(SystemExit):
        run(
            "extract --responses @api_pages.parquet --repository acme/alpha --landing @raw --pages 0"
        )
