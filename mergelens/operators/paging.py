"""Pagination rules, applied in batch to all recorded API responses.

A fetch is one run over one repository. It reads pages in order and stops at the first missing,
failed, unreadable or empty page, keeping the earlier pages. A partial page does not stop it, and
pages are not retried. Responses are classified independently and the stop page is found with a min
aggregation, so a repository with many pages is never scanned sequentially in a single task.

Arguments named ``pages`` take the output of ``classify_responses``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergelens.functions.payloads import (
    block_filter_pushdown,
    object_count,
    parse_object,
    split_objects,
)
from mergelens.operators.joins import broadcast_if_small, lookup
from mergelens.operators.ranking import with_running_totals
from mergelens.operators.versions import max_row_per_key
from mergelens.session import checkpoint, materialize_as_parquet

# HTTP status codes the API returns on success and when the rate limit is exceeded.
HTTP_OK = 200
RATE_LIMIT_STATUSES = (403, 429)

FETCH_KEY = ["full_name", "run_no"]
RESPONSE_KEY = [*FETCH_KEY, "page"]
FAILURE_VERDICTS = ("missing", "rate_limited", "http_error", "unreadable")

_MAX_DUPLICATES_PER_TASK = 16


def with_verdict(responses: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Add each response's record count (``records``) and ``verdict``.

    The verdict is ``ok`` for a page with pull requests, otherwise the stop reason:
    ``page_limit``, ``rate_limited``, ``http_error``, ``unreadable`` or ``end``.
    """
    is_within_limit = F.lit(True) if max_pages is None else F.col("page") <= max_pages
    status = F.col("status")
    records = F.col("records")
    verdict = (
        F.when(~is_within_limit, "page_limit")
        .when(status.isin(*RATE_LIMIT_STATUSES), "rate_limited")
        .when(status != HTTP_OK, "http_error")
        .when(records.isNull(), "unreadable")
        .when(records == 0, "end")
        .otherwise("ok")
    )
    record_count = F.when(
        is_within_limit & (status == HTTP_OK), object_count(F.col("body"))
    )
    return responses.withColumn(
        "records", block_filter_pushdown(record_count)
    ).withColumn("verdict", verdict)


def _find_stop_pages(
    pages: DataFrame, keys: Sequence[str], first_page: Column
) -> DataFrame:
    """Find the page where each fetch stops, starting from ``first_page``.

    Returns ``stop_page``, ``stop_reason`` and the ``rate_remaining`` of the preceding page.
    The first page and each page after an ``ok`` page are expected, and are ``missing`` if they have no
    response. The stop page is the lowest non-``ok`` page. Duplicate responses do not affect the result.
    """

    def build_candidate(
        page: Column,
        verdict: Column | None = None,
        rate_remaining: Column | None = None,
    ) -> Column:
        return F.struct(
            page.alias("stop_page"),
            F.lit(verdict).cast("string").alias("stop_reason"),
            F.lit(rate_remaining).cast("int").alias("rate_remaining"),
        )

    next_page = F.when(F.col("verdict") == "ok", F.try_add("page", F.lit(1)))
    candidates = F.array(
        build_candidate(first_page),
        build_candidate(F.col("page"), verdict=F.col("verdict")),
        build_candidate(next_page, rate_remaining=F.col("rate_remaining")),
    )
    return (
        pages.select(
            *keys,
            F.inline(F.filter(candidates, lambda x: x["stop_page"] >= first_page)),
        )
        .groupBy(*keys, "stop_page")
        .agg(
            F.coalesce(F.max("stop_reason"), F.lit("missing")).alias("stop_reason"),
            F.max("rate_remaining").alias("rate_remaining"),
        )
        .filter(F.col("stop_reason") != "ok")
        .groupBy(*keys)
        .agg(
            F.min(F.struct("stop_page", "stop_reason", "rate_remaining")).alias("stop")
        )
        .select(*keys, "stop.*")
    )


def classify_responses(responses: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Classify and deduplicate responses, counting occurrences in ``copies``. Only failures keep their body."""
    failure_text = F.when(
        F.col("verdict").isin(*FAILURE_VERDICTS), F.col("body")
    ).alias("response_text")
    group_cols = [
        *RESPONSE_KEY,
        "verdict",
        "records",
        "status",
        "fetched_at",
        "rate_remaining",
        failure_text,
    ]
    return checkpoint(
        with_verdict(responses, max_pages)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("copies"))
    )


def _compute_outcomes(
    pages: DataFrame, keys: Sequence[str], first_page: Column
) -> DataFrame:
    """Return the output of ``_find_stop_pages`` with the total ``records`` fetched before the stop page."""
    stop_pages = _find_stop_pages(pages, keys, first_page)
    fetched_count = F.when(
        F.col("page").between(first_page, F.col("stop_page") - 1), F.col("records")
    )
    return (
        lookup(pages.select(*keys, "page", "records"), stop_pages, keys)
        .groupBy(*stop_pages.columns)
        .agg(F.sum(fetched_count.otherwise(0)).alias("records"))
        .select(*keys, "stop_page", "stop_reason", "records", "rate_remaining")
    )


def _compute_fresh_outcomes(pages: DataFrame, max_pages: int | None) -> DataFrame:
    outcomes = _compute_outcomes(pages, FETCH_KEY, F.lit(1))
    if max_pages is None:
        return outcomes
    stop_reason = F.when(F.col("stop_page") > max_pages, "page_limit").otherwise(
        F.col("stop_reason")
    )
    return outcomes.withColumn("stop_reason", stop_reason)


def fetch_outcomes(responses: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Return each fetch's stop page, stop reason, record count and remaining rate limit."""
    return _compute_fresh_outcomes(classify_responses(responses, max_pages), max_pages)


def _with_repository_name(df: DataFrame, registry: DataFrame) -> DataFrame:
    return lookup(df, registry.select("repository_name", "full_name"), ["full_name"])


def get_fresh_fetches(
    pages: DataFrame, registry: DataFrame, max_pages: int | None = None
) -> DataFrame:
    """Return ``fetch_outcomes`` for registered repositories, with ``repository_name`` and ``first_page``."""
    outcomes = _compute_fresh_outcomes(pages, max_pages).withColumn(
        "first_page", F.lit(1)
    )
    return _with_repository_name(outcomes, registry)


def get_resumed_fetches(
    pages: DataFrame, registry: DataFrame, cursors: DataFrame
) -> DataFrame:
    """Like ``get_fresh_fetches``, but resume each run from the previous run's stop page.

    ``cursors`` holds each repository's latest ``run_no``, ``stop_page`` and ``stop_reason``. A repository
    is complete once it stops with ``end``. Pending pages are written once, partitioned by their run's sequence
    number within the repository (``turn``). Each iteration reads one partition and passes on only the cursors.
    """
    resume_state = cursors.select(
        "repository_name",
        F.col("run_no").alias("last_run"),
        F.col("stop_page").alias("first_page"),
        (F.col("stop_reason") == "end").alias("finished"),
    )
    is_pending = ~F.col("finished") & (F.col("run_no") >= F.col("last_run"))
    registered = _with_repository_name(
        pages.select(*RESPONSE_KEY, "verdict", "records", "rate_remaining"), registry
    )
    pending = lookup(registered, resume_state, ["repository_name"], "left").filter(
        F.col("last_run").isNull() | is_pending
    )
    run_keys = ["repository_name", "run_no"]
    run_rank = F.row_number().over(
        Window.partitionBy("repository_name").orderBy("run_no")
    )
    staged = materialize_as_parquet(
        lookup(
            pending,
            pending.select(run_keys).distinct().withColumn("turn", run_rank),
            run_keys,
        ),
        "runs",
        "turn",
    )

    fetches = []
    keys = ["repository_name", *FETCH_KEY, "first_page"]
    for iteration in range(1, (staged.agg(F.max("turn")).first()[0] or 1) + 1):
        batch = staged.filter(F.col("turn") == iteration).fillna(1, "first_page")
        if fetches:
            unfinished = fetches[-1].filter(F.col("stop_reason") != "end")
            resume_pages = unfinished.select(
                "repository_name", F.col("stop_page").alias("first_page")
            )
            batch = lookup(batch.drop("first_page"), resume_pages, ["repository_name"])
        fetches.append(checkpoint(_compute_outcomes(batch, keys, F.col("first_page"))))
    return reduce(DataFrame.unionByName, fetches)


def failed_requests(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the request that ended each failed fetch, with its status and full body (null for a missing page)."""
    response_cols = ["status", "fetched_at", "rate_remaining", "response_text"]
    failed_pages = pages.filter(
        F.col("verdict").isin(*FAILURE_VERDICTS)
    ).withColumnRenamed("page", "stop_page")
    return (
        fetches.filter(F.col("stop_reason").isin(*FAILURE_VERDICTS))
        .drop(*response_cols)
        .join(failed_pages, [*FETCH_KEY, "stop_page"], "left")
        .select("repository_name", "run_no", "stop_page", "stop_reason", *response_cols)
    )


def is_successful_fetch() -> Column:
    """Return whether a fresh fetch received a readable first page, even an empty one."""
    return (F.col("stop_page") > 1) | (F.col("stop_reason") == "end")


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the fetch with the highest ``run_no`` for each repository."""
    other_cols = [
        name for name in fetches.columns if name not in ("repository_name", "run_no")
    ]
    return max_row_per_key(fetches, ["repository_name"], ["run_no", *other_cols])


def deduplicate_if_skewed(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Deduplicate responses early, but only if one has too many duplicates for a single task."""
    is_balanced = pages.filter(F.col("copies") > _MAX_DUPLICATES_PER_TASK).isEmpty()
    return responses if is_balanced else responses.distinct()


def get_fetched_pages(responses: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the responses, with ``body``, of checkpointed ``fetches`` in ``[first_page, stop_page)``.

    Duplicates are kept so the caller can drop them in a shuffle it already needs.
    """
    page_ranges = broadcast_if_small(
        fetches.select("repository_name", *FETCH_KEY, "first_page", "stop_page")
    )
    return (
        lookup(responses.filter(F.col("status") == HTTP_OK), page_ranges, FETCH_KEY)
        .filter(F.col("page").between(F.col("first_page"), F.col("stop_page") - 1))
        .select("repository_name", "run_no", "page", "fetched_at", "body")
    )


def explode_page_objects(fetched_pages: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per object, with its 1-based index (``slot``) and JSON ``payload``."""
    objects = F.posexplode(split_objects(F.col("body"))).alias("slot", "payload")
    return (
        fetched_pages.select("*", objects)
        .withColumn("slot", F.col("slot") + 1)
        .drop("body")
    )


def with_record_positions(landed_objects: DataFrame) -> DataFrame:
    """Return landed objects with their ``pr_id`` and 1-based ``position`` in the snapshot."""
    page_keys = ["repository_name", "page"]
    page_sizes = landed_objects.groupBy(*page_keys).agg(F.count("*").alias("records"))
    offsets = with_running_totals(
        page_sizes, ["repository_name"], ["page"], through=F.col("records")
    ).select(*page_keys, (F.col("through") - F.col("records")).alias("offset"))
    return landed_objects.join(offsets, page_keys).select(
        "repository_name",
        (F.col("offset") + F.col("slot")).alias("position"),
        "run_no",
        "page",
        parse_object(F.col("payload"))["id"].alias("pr_id"),
        "payload",
    )
