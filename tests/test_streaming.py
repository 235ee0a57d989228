"""Check that streaming jobs produce the same tables regardless of batching, arrival order and restarts."""

import itertools
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from mergelens.plans import live
from mergelens.sources.inputs import read_input, stream_input
from mergelens.sources.tables import Table
from mergelens.streaming import activity, current, responses
from mergelens.streaming.runner import await_all
from tests.comparison import assert_matches_sql, rows_of
from tests.made_up import (
    BASE_TIME,
    make_arrow_table,
    make_edge_case_tables,
    make_pr_update,
    make_api_response,
)

pytestmark = pytest.mark.usefixtures("few_tasks")


class FileStreamSource:
    """An input table appended to one file at a time, with a working directory for the jobs that consume it."""

    def __init__(self, spark, root, name):
        self.spark = spark
        self.name = name
        self.data_dir = root
        self.folder = str(root / "job")
        self.files = root / f"{name}.parquet"
        self.files.mkdir()
        self.numbers = itertools.count()

    def deliver(self, rows):
        pq.write_table(
            make_arrow_table(self.name, rows),
            self.files / f"{next(self.numbers)}.parquet",
        )

    def stream(self):
        return stream_input(
            self.spark, str(self.data_dir), self.name, bytes_per_batch=1
        )

    def table(self, name):
        return Table(self.spark, self.folder, name).read()

    def appended(self, name):
        return self.spark.read.parquet(f"{self.folder}/{name}")


@pytest.fixture
def updates(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "pr_updates")


@pytest.fixture
def pages(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "api_pages")


def run_with_restart(source, start_queries):
    """Process three overlapping files in two runs, so rows are duplicated across batches and restarts."""
    rows = make_edge_case_tables()[source.name]
    for batches in ([rows[0::3]], [rows[1::3] + rows[:20], rows[2::3] + rows[:20]]):
        for batch in batches:
            source.deliver(batch)
        await_all(*start_queries(source.stream(), source.folder))


def assert_all_match_sql(data_dir, *cases):
    with ThreadPoolExecutor() as pool:
        list(pool.map(lambda case: assert_matches_sql(*case, data_dir), cases))


def test_pr_update_jobs_match_sql_after_restart(spark, updates, awkward_dir):
    history_df = read_input(spark, awkward_dir, "raw_pull_requests")
    run_with_restart(
        updates,
        lambda stream, job_dir: [
            current.start_current_state(stream, job_dir),
            current.start_repository_kpis(stream, job_dir),
            current.start_stalled_prs(stream, job_dir),
            activity.start_daily_throughput(stream, job_dir),
            activity.start_leaderboard(stream, job_dir),
            activity.start_slow_merge_alerts(stream, history_df, job_dir),
        ],
    )
    assert_all_match_sql(
        awkward_dir,
        (updates.table(current.CURRENT_STATE), live.CURRENT_STATE_SQL),
        (
            current.repository_kpis(updates.table(current.REPOSITORY_KPIS)),
            live.REPOSITORY_KPIS_SQL,
        ),
        (updates.table(current.STALLED), live.STALLED_PULL_REQUESTS_SQL),
        (updates.table(activity.DAILY_THROUGHPUT), live.DAILY_THROUGHPUT_SQL),
        (updates.table(activity.LEADERBOARD), live.LEADERBOARD_SQL),
        (updates.appended(activity.SLOW_MERGE_ALERTS), live.SLOW_MERGE_ALERTS_SQL),
    )


def test_api_response_jobs_match_sql_after_restart(spark, pages, awkward_dir):
    registry_df = read_input(spark, awkward_dir, "repo_registry")
    run_with_restart(
        pages,
        lambda stream, job_dir: [
            responses.start_staging(stream, registry_df, job_dir),
            responses.start_fetch_health(stream, job_dir),
        ],
    )
    assert_all_match_sql(
        awkward_dir,
        (pages.appended(responses.STAGED_PAGES), live.STAGED_PAGES_SQL),
        (pages.table(responses.FETCH_HEALTH), live.FETCH_HEALTH_SQL),
    )


def test_bad_responses_are_quarantined_once_and_unchanged(pages):
    # The second body is deliberately truncated.
    bad = [
        make_api_response("alpha", 2, status=429, body="slow down"),
        make_api_response("unknown", 1, body='[{"id"'),
    ]
    pages.deliver(
        [make_api_response("alpha", 1, [1]), make_api_response("beta", 1, []), *bad]
    )
    pages.deliver(bad)
    await_all(responses.start_quarantine(pages.stream(), pages.folder))
    quarantined_df = pages.appended(responses.QUARANTINED_RESPONSES).select(
        "verdict", "body"
    )
    assert sorted(rows_of(quarantined_df)) == [
        ("rate_limited", "slow down"),
        ("unreadable", '[{"id"'),
    ]


def test_pr_stalls_as_event_time_advances_and_recovers_on_update(updates):
    def ingest_and_get_stalled(*rows):
        updates.deliver(rows)
        await_all(current.start_stalled_prs(updates.stream(), updates.folder))
        return sorted(row.pr_id for row in updates.table(current.STALLED).collect())

    cutoff = BASE_TIME + timedelta(hours=120)
    assert (
        ingest_and_get_stalled(
            make_pr_update(1, 1),
            make_pr_update(2, 2),
            make_pr_update(3, 3, created=cutoff),
        )
        == []
    )
    assert ingest_and_get_stalled(
        make_pr_update(4, 4, created=cutoff + timedelta(seconds=1))
    ) == [1, 2]
    assert ingest_and_get_stalled(
        make_pr_update(5, 1, updated_at=cutoff),
        make_pr_update(6, 2, hours=2),
        make_pr_update(7, 5),
    ) == [5]


@pytest.mark.parametrize(
    ("start", "writes", "read", "sql"),
    [
        pytest.param(
            current.start_repository_kpis,
            2,
            lambda source: current.repository_kpis(
                source.table(current.REPOSITORY_KPIS)
            ),
            live.REPOSITORY_KPIS_SQL,
            id="kpis",
        ),
        pytest.param(
            current.start_stalled_prs,
            3,
            lambda source: source.table(current.STALLED),
            live.STALLED_PULL_REQUESTS_SQL,
            id="stalled",
        ),
        pytest.param(
            activity.start_leaderboard,
            1,
            lambda source: source.table(activity.LEADERBOARD),
            live.LEADERBOARD_SQL,
            id="leaderboard",
        ),
    ],
)
def test_batch_replay_is_idempotent_on_failure_after_any_write(
    updates, start, writes, read, sql
):
    rows = make_edge_case_tables()["pr_updates"]
    updates.deliver(rows[:200])
    await_all(start(updates.stream(), updates.folder))
    updates.deliver(rows[180:])

    original_write = Table._write
    for failure_index in range(writes):
        remaining_writes = iter(range(failure_index, -1, -1))

        def write_then_fail(*args):
            path = original_write(*args)
            if next(remaining_writes) == 0:
                raise RuntimeError("made-up failure")
            return path

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up"
        ):
            patch.setattr(Table, "_write", write_then_fail)
            await_all(start(updates.stream(), updates.folder))

    await_all(start(updates.stream(), updates.folder))
    assert_matches_sql(read(updates), sql, updates.data_dir)


def test_starting_job_leaves_session_config_unchanged(spark, updates):
    original_conf = spark.conf.getAll
    await_all(current.start_current_state(updates.stream(), updates.folder))
    assert spark.conf.getAll == original_conf
