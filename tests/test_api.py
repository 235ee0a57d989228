"""Test the live API extractor with stub transports. No network connections are opened."""

import io
import time
from collections import Counter
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pytest
from pyspark import TaskContext

from mergelens.operators.paging import fetch_outcomes
from mergelens.sources import api
from mergelens.sources.api import RateLimitPolicy, Response
from tests.comparison import rows_of
from tests.made_up import make_input_df, registry

FULL = Response(200, "[{}, {}, {}]")
SHORT = Response(200, "[{}]")
END = Response(200, "[]")


def run_pagination(responses, pages=range(1, 10), connections=4):
    """Paginate over stub responses and return the requested page numbers and sleep durations."""
    delays = []
    policy = RateLimitPolicy(connections, sleep=delays.append)
    fetched_pages = api.paginate(
        lambda _, page: responses[page - 1], "a/b", pages, policy
    )
    return [page for page, _ in fetched_pages], delays


def test_page_request_sets_state_sort_and_pagination_params(monkeypatch):
    monkeypatch.delenv(api.TOKEN_VARIABLE, raising=False)
    request = api.build_page_request("acme/alpha", 3)
    url = urlsplit(request.full_url)
    assert url.path == "/repos/acme/alpha/pulls"
    assert dict(parse_qsl(url.query)) == {
        "state": "all",
        "sort": "created",
        "direction": "desc",
        "per_page": "50",
        "page": "3",
    }
    assert not request.has_header("Authorization")


def test_token_is_sent_but_not_forwarded_on_redirect(monkeypatch):
    # Dummy token, not a real credential.
    monkeypatch.setenv(api.TOKEN_VARIABLE, "not-a-token")
    request = api.build_page_request("acme/alpha", 1)
    assert request.unredirected_hdrs == {"Authorization": "Bearer not-a-token"}
    assert "Authorization" not in request.headers


def test_transport_returns_response_on_success_http_error_and_network_error():
    rate_limit_headers = {
        "X-RateLimit-Remaining": "0",
        "X-RateLimit-Reset": "1700000000",
    }

    def return_success(request, timeout):
        return addinfourl(io.BytesIO(b"[]"), {}, request.full_url, 200)

    def raise_http_error(request, timeout):
        raise HTTPError(
            request.full_url,
            403,
            "Forbidden",
            rate_limit_headers,
            io.BytesIO(b"quota used up"),
        )

    def raise_network_error(request, timeout):
        raise URLError("no route")

    assert api.create_http_transport(send=return_success)("a/b", 1) == Response(
        200, "[]"
    )
    assert api.create_http_transport(send=raise_http_error)("a/b", 1) == Response(
        403, "quota used up", 0, 1_700_000_000
    )
    assert (
        api.create_http_transport(send=raise_network_error)("a/b", 1).status
        == api.NO_RESPONSE
    )


def test_pagination_continues_after_partial_page_and_sleeps_after_each_request():
    assert run_pagination([FULL, SHORT, END, FULL]) == ([1, 2, 3], [0.5, 0.5, 0.5])


def test_pagination_stops_at_page_limit():
    assert run_pagination([FULL, FULL, FULL], pages=range(1, 3))[0] == [1, 2]


@pytest.mark.parametrize(
    ("status", "body"),
    [(403, "[{}]"), (429, None), (500, ""), (200, "[{"), (200, "[1]")],
)
def test_pagination_stops_without_retry_on_error_or_malformed_response(status, body):
    assert run_pagination([FULL, Response(status, body), FULL])[0] == [1, 2]


def test_waits_for_rate_limit_reset_when_shared_quota_is_low():
    reset_at = int(time.time()) + 600
    _, delays = run_pagination(
        [Response(200, "[{}]", 4, reset_at), Response(200, "[{}]", 3, reset_at), END]
    )
    assert delays == [0.5, pytest.approx(600, abs=5), 0.5]


@pytest.mark.parametrize(
    ("headers", "seconds"),
    [
        ({"Retry-After": "90", "X-RateLimit-Remaining": "4000"}, 90),
        ({"Retry-After": "Thu, 01 Jan 1970 00:05:00 GMT"}, 200),
        ({}, 60),
    ],
)
def test_rate_limited_request_honors_retry_after_without_retrying(
    monkeypatch, headers, seconds
):
    def raise_rate_limit_error(request, timeout):
        raise HTTPError(
            request.full_url,
            429,
            "Too Many Requests",
            headers,
            io.BytesIO(b"slow down"),
        )

    monkeypatch.setattr(time, "time", lambda: 100)
    assert run_pagination(
        [api.create_http_transport(send=raise_rate_limit_error)("a/b", 1)]
    ) == ([1], [seconds])


def test_http_transport_runs_on_executors_and_records_unreachable_api(spark, tmp_path):
    failing_transport = api.create_http_transport(api_url=tmp_path.as_uri())
    repos_df = spark.createDataFrame(
        [("acme/alpha", 5)], "full_name string, first_page int"
    )
    responses_df = api.fetch_responses(
        repos_df, 1, transport=failing_transport, pacing=RateLimitPolicy(1, 0)
    )
    assert rows_of(responses_df.select("full_name", "page", "status")) == [
        ("acme/alpha", 5, api.NO_RESPONSE)
    ]


def test_repositories_are_fetched_once_across_multiple_actions(spark, tmp_path):
    log_path = tmp_path / "requests"

    def transport(full_name, page):
        with log_path.open("a") as log_file:
            log_file.write(f"{full_name} {page}\n")
        if full_name == "acme/gone":
            return Response(404, "not found")
        return Response(
            200,
            "[{}, {}]" if full_name == "acme/large" or page == 1 else "[]",
            90 - page,
        )

    registry_df = make_input_df(
        spark, "repo_registry", registry("large", "small", "gone")
    )
    responses_df = api.fetch_responses(
        registry_df,
        7,
        max_pages=70,
        transport=transport,
        pacing=RateLimitPolicy(2, 0),
        repositories_per_task=1,
    )
    assert responses_df.count() == 73
    assert sorted(rows_of(fetch_outcomes(responses_df, max_pages=70))) == [
        ("acme/gone", 7, 1, "http_error", 0, None),
        ("acme/large", 7, 71, "page_limit", 140, 20),
        ("acme/small", 7, 2, "end", 2, 89),
    ]
    assert len(log_path.read_text().splitlines()) == 73


def count_tasks_per_wave(spark, repo_names, **options):
    """Fetch over two connections, assert each repository is requested once, and return the task count per batch."""

    def transport(full_name, page):
        task_context = TaskContext.get()
        return Response(404, f"{task_context.stageId()} {task_context.partitionId()}")

    registry_df = make_input_df(
        spark, "repo_registry", [{"full_name": name} for name in repo_names]
    )
    responses = api.fetch_responses(
        registry_df, 1, transport=transport, pacing=RateLimitPolicy(2, 0), **options
    ).collect()
    assert Counter(row.full_name for row in responses) == Counter(set(repo_names))
    return list(
        Counter(
            task_key.split()[0] for task_key in {row.body for row in responses}
        ).values()
    )


def test_fast_api_is_fetched_in_few_batches_within_connection_limit(spark):
    repo_names = [None, "", "acme/größe", *(f"acme/{i}" for i in range(317))] * 2
    assert count_tasks_per_wave(spark, repo_names, repositories_per_task=10) == [
        2,
        2,
        2,
    ]


def test_batch_size_does_not_grow_when_time_budget_is_exceeded(spark):
    repo_names = [f"acme/{i}" for i in range(100)]
    assert (
        count_tasks_per_wave(
            spark, repo_names, repositories_per_task=10, wave_seconds=0.001
        )
        == [2] * 5
    )


def test_batches_adapt_to_api_latency_and_cover_full_hash_range(monkeypatch):
    clock, batches, min_size = [0], [], 2**32 // 100
    monkeypatch.setattr(time, "monotonic", lambda: clock[0])
    for batch, seconds in zip(
        api._iter_hash_batches(min_size, 300), [1, 600, 9000, 150, 1, 1, 1], strict=True
    ):
        batches.append(batch)
        clock[0] += seconds
    assert [len(batch) // min_size for batch in batches] == [1, 8, 4, 1, 2, 16, 68]
    assert [0, *(batch.stop for batch in batches)] == [
        *(batch.start for batch in batches),
        2**32,
    ]
