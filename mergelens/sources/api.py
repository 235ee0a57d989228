"""Fetch pull request pages from the GitHub API on the executors.

The result uses the ``api_pages`` schema and records every response, including failures. Filtering
happens downstream in ``operators.paging``, which treats live and recorded responses identically.
"""

from __future__ import annotations

import json
import math
import os
import sys
import time
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from email.utils import mktime_tz, parsedate_tz
from http.client import HTTPException
from itertools import batched, count
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mergelens.operators.paging import HTTP_OK, RATE_LIMIT_STATUSES
from mergelens.schemas import API_PAGES
from mergelens.session import new_scratch_dir, materialize_as_parquet

# List endpoint settings: base URL, media type and query (all states, 50 per page, newest first).
API_URL = "https://api.github.com"
MEDIA_TYPE = "application/vnd.github.v3+json"
LIST_QUERY = {"state": "all", "per_page": 50, "sort": "created", "direction": "desc"}
TOKEN_VARIABLE = "GITHUB_TOKEN"

# Sentinel status for requests that received no HTTP response.
NO_RESPONSE = 0

_RESPONSES_PER_BATCH = 64
_HASH_SPACE_SIZE = 2**32
_MAX_BATCH_GROWTH_FACTOR = 8


class Response(NamedTuple):
    """The response to a single page request.

    ``reset_at`` is the rate limit reset time in Unix seconds. ``retry_after`` is the delay in seconds
    that the API requires before the next request.
    """

    status: int
    body: str | None
    rate_remaining: int | None = None
    reset_at: int | None = None
    retry_after: float | None = None


Transport = Callable[[str, int], Response]


def build_page_request(full_name: str, page: int, api_url: str = API_URL) -> Request:
    """Build the HTTP request for one page of pull requests.

    The optional token is read from the executor's environment so it never appears in a query
    plan or event log. It is not forwarded on redirects.
    """
    query = urlencode({**LIST_QUERY, "page": page})
    request = Request(f"{api_url}/repos/{quote(full_name)}/pulls?{query}")
    request.add_header("Accept", MEDIA_TYPE)
    if token := os.environ.get(TOKEN_VARIABLE):
        request.add_unredirected_header("Authorization", f"Bearer {token}")
    return request


def create_http_transport(
    api_url: str = API_URL, timeout_seconds: float = 30, send=urlopen
) -> Transport:
    """Create a live API transport that returns HTTP and network errors as responses instead of raising."""

    def parse_int_header(http_response, name: str) -> int | None:
        value = http_response.headers.get(name, "")
        return int(value) if value.isdigit() else None

    def parse_retry_after(http_response) -> float | None:
        retry_at = parsedate_tz(http_response.headers.get("Retry-After", ""))
        return (
            mktime_tz(retry_at) - time.time()
            if retry_at
            else parse_int_header(http_response, "Retry-After")
        )

    def transport(full_name: str, page: int) -> Response:
        try:
            try:
                http_response = send(
                    build_page_request(full_name, page, api_url),
                    timeout=timeout_seconds,
                )
            except HTTPError as http_error:
                http_response = http_error
            with http_response:
                return Response(
                    http_response.status,
                    http_response.read().decode("utf-8", errors="replace"),
                    parse_int_header(http_response, "X-RateLimit-Remaining"),
                    parse_int_header(http_response, "X-RateLimit-Reset"),
                    parse_retry_after(http_response),
                )
        except (OSError, HTTPException) as error:
            return Response(NO_RESPONSE, str(error))

    return transport


def _has_pull_requests(response: Response) -> bool:
    try:
        payload = (
            json.loads(response.body)
            if response.status == HTTP_OK and response.body
            else None
        )
    except ValueError:
        return False
    return (
        isinstance(payload, list)
        and bool(payload)
        and all(isinstance(item, dict) for item in payload)
    )


class RateLimitPolicy(NamedTuple):
    """Concurrency, throttling and backoff settings for API requests.

    All ``connections`` share one quota, and each response reports how much remains. When fewer requests
    remain than there are connections, a connection waits for the reset to avoid hitting the limit.
    If it is rate limited anyway, it pauses requests for all repositories for the time specified in
    the response, falling back to ``refusal_seconds``.
    """

    connections: int = 4
    pause_seconds: float = 0.5
    sleep: Callable[[float], None] = time.sleep
    refusal_seconds: float = 60

    def wait_after(self, response: Response) -> None:
        """Sleep for ``pause_seconds``, or longer if ``Retry-After`` or the rate limit requires it."""
        delays = [] if response.retry_after is None else [response.retry_after]
        is_quota_low = (
            response.rate_remaining is not None
            and response.rate_remaining < self.connections
        )
        if is_quota_low and response.reset_at is not None:
            delays.append(response.reset_at - time.time())
        if response.status in RATE_LIMIT_STATUSES and not delays:
            delays.append(self.refusal_seconds)
        if (seconds := max([self.pause_seconds, *delays])) > 0:
            self.sleep(seconds)


def paginate(
    transport: Transport, full_name: str, pages: Iterable[int], pacing: RateLimitPolicy
) -> Iterator[tuple[int, Response]]:
    """Fetch ``pages`` in order without retries, up to and including the first with no pull requests."""
    for page in pages:
        response = transport(full_name, page)
        yield page, response
        pacing.wait_after(response)
        if not _has_pull_requests(response):
            return


def _fetch_response_rows(
    repos: Iterable[dict],
    run_no: int,
    max_pages: int | None,
    transport: Transport,
    pacing: RateLimitPolicy,
) -> Iterator[dict]:
    """Paginate through repositories sequentially and yield each response as an ``api_pages`` row."""
    for repo in repos:
        first_page = repo["first_page"]
        pages = (
            count(first_page)
            if max_pages is None
            else range(first_page, first_page + max_pages)
        )
        for page, response in paginate(transport, repo["full_name"], pages, pacing):
            now = datetime.now(UTC).replace(tzinfo=None)
            yield {
                **repo,
                **response._asdict(),
                "run_no": run_no,
                "page": page,
                "fetched_at": now,
            }


def fetch_order_hash(full_name: Column) -> Column:
    """Return the repository name's CRC-32 as the fetch sort key, which avoids skew from large owners."""
    return F.coalesce(F.crc32(full_name), F.lit(0))


def _iter_hash_batches(min_size: int, wave_seconds: float) -> Iterator[range]:
    """Split the hash space into ranges sized to take ``wave_seconds`` at the previous batch's throughput."""
    batch = range(min(min_size, _HASH_SPACE_SIZE))
    while batch:
        start_time = time.monotonic()
        yield batch
        growth = min(
            wave_seconds / (time.monotonic() - start_time), _MAX_BATCH_GROWTH_FACTOR
        )
        batch = range(
            batch.stop,
            min(batch.stop + max(min_size, int(len(batch) * growth)), _HASH_SPACE_SIZE),
        )


def fetch_responses(
    repos_df: DataFrame,
    run_no: int,
    max_pages: int | None = 3,
    transport: Transport | None = None,
    pacing: RateLimitPolicy = RateLimitPolicy(),
    repositories_per_task: int = 1000,
    wave_seconds: float = 300,
) -> DataFrame:
    """Fetch up to ``max_pages`` pages for each ``full_name`` in ``repos_df``.

    An optional ``first_page`` column sets each repository's starting page. Throughput is bound by the
    rate limit rather than the cluster, so work runs in batches of ``pacing.connections`` tasks. Each batch
    is written to the shared directory, so reading the result makes no API requests and losing an executor
    repeats only its running tasks' requests.

    Each task handles about ``repositories_per_task`` repositories. If a batch takes less than
    ``wave_seconds``, later batches grow to avoid the startup and commit overhead of many small jobs.
    """
    spark, transport = repos_df.sparkSession, transport or create_http_transport()
    arrow_schema = to_arrow_schema(StructType.fromDDL(API_PAGES))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repos = (row for batch in batches for row in batch.to_pylist())
        response_rows = _fetch_response_rows(
            repos, run_no, max_pages, transport, pacing
        )
        for rows in batched(response_rows, _RESPONSES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), schema=arrow_schema)

    # Pickle this module by value so the executors do not need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    first_page = F.col("first_page") if "first_page" in repos_df.columns else F.lit(1)
    deduped_df = repos_df.groupBy("full_name").agg(
        F.min(first_page).alias("first_page")
    )
    sorted_df = deduped_df.withColumn(
        "turn", fetch_order_hash(F.col("full_name"))
    ).orderBy("turn")
    queue_df = materialize_as_parquet(sorted_df, "waves")
    output_dir = new_scratch_dir(spark, "responses")
    min_range_size = math.ceil(
        _HASH_SPACE_SIZE
        / max(1, queue_df.count() / (pacing.connections * repositories_per_task))
    )
    for hash_range in _iter_hash_batches(min_range_size, wave_seconds):
        batch_df = queue_df.where(F.col("turn").between(hash_range[0], hash_range[-1]))
        partition_id = F.floor(
            (F.col("turn") - hash_range[0]) * pacing.connections / len(hash_range)
        ).cast("int")
        partitioned_df = batch_df.repartitionById(
            pacing.connections, partition_id
        ).sortWithinPartitions("turn", "full_name")
        partitioned_df.mapInArrow(fetch_partition, API_PAGES).write.mode(
            "append"
        ).parquet(output_dir)
    return spark.read.schema(API_PAGES).parquet(output_dir)
