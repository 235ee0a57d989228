"""Pagination, landing, validation and refresh plans for recorded API responses and snapshot files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergelens.jobs import extract, feed, refresh, stage
from mergelens.operators import paging, snapshots, staging
from mergelens.operators.joins import lookup
from mergelens.operators.versions import COMPARED_FIELDS
from mergelens.plans.common import (
    HUNDREDTHS_SQL,
    PERCENTILE_REPORT_COLUMNS_SQL,
    read_registry,
)
from mergelens.schemas import STAGING_COLUMNS, TIME_COLUMNS
from mergelens.session import checkpoint, new_scratch_dir
from mergelens.sources.inputs import read_input
from mergelens.sources.landing import LandingZone


def _objects_sql(text: str) -> str:
    """Build SQL that parses a JSON array of objects into a list, or yields null for any other text."""
    array = f"CASE WHEN json_valid({text}) THEN {text} END"
    elements = f"json_extract({array}, '$[*]')"
    non_objects = f"list_filter({elements}, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')"
    return f"CASE WHEN json_type({array}) = 'ARRAY' AND len({non_objects}) = 0 THEN {elements} END"


def _integer_sql(path: str) -> str:
    return f"""CASE WHEN json_type(payload, '{path}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(payload ->> '{path}' AS BIGINT) END"""


def _time_sql(path: str) -> str:
    timestamp = f"try_strptime(payload ->> '{path}', '%Y-%m-%dT%H:%M:%SZ')"
    return f"CASE WHEN strftime({timestamp}, '%Y-%m-%dT%H:%M:%SZ') = (payload ->> '{path}') THEN {timestamp} END"


def _text_sql(path: str, json_expr: str = "payload") -> str:
    return f"CASE WHEN json_type({json_expr}, '{path}') = 'VARCHAR' THEN {json_expr} ->> '{path}' END"


_CHECKED_FIELDS_SQL = {
    **{path: _integer_sql(path) for path in ("$.id", "$.number", "$.user.id")},
    **{f"$.{name}": _time_sql(f"$.{name}") for name in TIME_COLUMNS},
    "$.user": "nullif(json_type(payload, '$.user') = 'OBJECT', false)",
}

_IS_BAD_SQL = " OR ".join(
    f"(coalesce(json_type(payload, '{path}'), 'NULL') <> 'NULL' AND {value} IS NULL)"
    for path, value in _CHECKED_FIELDS_SQL.items()
)

PAYLOAD_COLUMNS_SQL = f"""
    {_integer_sql("$.id")} AS pr_id, {_integer_sql("$.number")} AS pr_number,
    payload ->> '$.state' AS pr_state, payload ->> '$.title' AS pr_title,
    payload ->> '$.user.login' AS author_username, {_integer_sql("$.user.id")} AS author_user_id,
    {", ".join(_time_sql("$." + name) + " AS " + name for name in TIME_COLUMNS)},
    merged_at IS NOT NULL AS is_merged, {HUNDREDTHS_SQL} AS hundredths,
    hundredths / 100 AS cycle_time_hours
"""

_ALL_FIELDS_SQL = f"""
    {_integer_sql("$.id")} AS id, {_integer_sql("$.number")} AS number, repository_name,
    {_text_sql("$.state")} AS state, {_text_sql("$.title")} AS title, {_integer_sql("$.user.id")} AS user_id,
    {_text_sql("$.user.login")} AS user_login, {_text_sql("$.user.type")} AS user_type,
    CASE WHEN json_type(payload, '$.labels') = 'ARRAY' THEN
        list_transform(json_extract(payload, '$.labels[*]'), lambda item: {_text_sql("$.name", "item")})
    END AS label_names,
    {_text_sql("$.body")} AS body, {", ".join(_time_sql("$." + name) + " AS " + name for name in TIME_COLUMNS)}
"""

_IS_ACCEPTED_SQL = (
    "COLUMNS(['id', 'number', 'state', 'created_at', 'updated_at']) IS NOT NULL"
)

RESPONSES_CTE = f"""responses AS (
    SELECT *, CASE WHEN status = 200 THEN {_objects_sql("body")} END AS objects, len(objects) AS size
    FROM (SELECT DISTINCT * FROM api_pages)
)"""

_VALID_PAGES_CTES = f"""{RESPONSES_CTE},
kept AS (
    FROM responses WHERE size > 0 AND page >= 1
    QUALIFY page = row_number() OVER (PARTITION BY full_name, run_no ORDER BY page)
)"""

_LANDED_CTES = f"""{_VALID_PAGES_CTES},
landed AS (
    SELECT repository_name, run_no, page, generate_subscripts(objects, 1) AS slot,
        unnest(objects) AS payload
    FROM kept JOIN repo_registry USING (full_name)
    WHERE run_no = (SELECT max(run_no) FROM api_pages WHERE full_name = kept.full_name)
)"""

FILES_CTES = f"""
files AS (SELECT repository_name, {_objects_sql("content")} AS objects FROM raw_snapshots),
file_objects AS (
    SELECT repository_name, generate_subscripts(objects, 1) AS slot, unnest(objects) AS payload FROM files
),
bad_objects AS (FROM file_objects WHERE {_IS_BAD_SQL})
"""


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "api_pages")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_snapshots")


def _create_landing_zone(
    spark: SparkSession, data_dir: str, max_pages: int | None = None
) -> str:
    landing_dir = new_scratch_dir(spark, "landing")
    extract.extract_and_land(
        _read_responses(spark, data_dir),
        read_registry(spark, data_dir),
        landing_dir,
        max_pages,
    )
    return landing_dir


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch's record count, stop page, stop reason and remaining API quota."""
    return paging.fetch_outcomes(_read_responses(spark, data_dir))


FETCH_OUTCOMES_SQL = f"""
WITH {_VALID_PAGES_CTES},
fetches AS (
    SELECT full_name, run_no, count(page)::INTEGER + 1 AS page, coalesce(sum(size), 0) AS records,
        arg_max_null(rate_remaining, page) AS quota
    FROM (SELECT DISTINCT full_name, run_no FROM api_pages) LEFT JOIN kept USING (full_name, run_no)
    GROUP BY full_name, run_no
)
SELECT full_name, run_no, page AS stop_page,
    CASE WHEN status IS NULL THEN 'missing' WHEN status IN (403, 429) THEN 'rate_limited'
        WHEN status <> 200 THEN 'http_error' WHEN size IS NULL THEN 'unreadable' ELSE 'end'
    END AS stop_reason,
    records::BIGINT AS records, quota AS rate_remaining
FROM fetches LEFT JOIN responses USING (full_name, run_no, page)
"""


def failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract without a page limit and return the status and response body of each request that aborted a fetch."""
    return extract.failed_requests(spark, _create_landing_zone(spark, data_dir))


FAILED_REQUESTS_SQL = f"""
SELECT repository_name, fetches.run_no, stop_page, stop_reason,
    status, fetched_at, answers.rate_remaining, body AS response_text
FROM ({FETCH_OUTCOMES_SQL}) fetches JOIN repo_registry USING (full_name)
LEFT JOIN (SELECT DISTINCT *, page AS stop_page FROM api_pages) answers USING (full_name, run_no, stop_page)
WHERE stop_reason <> 'end'
"""


def newest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the default refresh and return the pull request ids on the two pages it would land per repository."""
    responses = _read_responses(spark, data_dir)
    fetches = paging.get_fresh_fetches(
        paging.classify_responses(responses, 2),
        read_registry(spark, data_dir),
        max_pages=2,
    )
    objects = paging.explode_page_objects(
        paging.get_fetched_pages(
            responses, checkpoint(paging.get_latest_fetches(fetches))
        )
    )
    ids = staging.parse_payloads(objects).select(
        "repository_name", "page", "slot", F.col("id").alias("pr_id")
    )
    return ids.distinct().drop("slot")


NEWEST_PAGES_SQL = f"""
WITH {_LANDED_CTES}
SELECT repository_name, page, {_integer_sql("$.id")} AS pr_id FROM landed WHERE page <= 2
"""


def extract_and_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each repository's three most recent pages unchanged and return the landed records."""
    return paging.with_record_positions(
        LandingZone(spark, _create_landing_zone(spark, data_dir, max_pages=3)).read()
    )


LANDED_RECORDS_SQL = f"""
WITH {_LANDED_CTES}
SELECT repository_name, row_number() OVER (PARTITION BY repository_name ORDER BY page, slot) AS position,
    run_no, page, {_integer_sql("$.id")} AS pr_id, payload::VARCHAR AS payload
FROM landed WHERE page <= 3
"""


def land_and_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all recorded pages, overwrite the staging table from the landed files and return it."""
    landing_dir = _create_landing_zone(spark, data_dir)
    warehouse_dir = new_scratch_dir(spark, "warehouse")
    stage.stage_landed(spark, landing_dir, warehouse_dir)
    return stage.staging_table(spark, warehouse_dir).read()


STAGED_LANDING_SQL = f"""
WITH {_LANDED_CTES}
SELECT {", ".join(STAGING_COLUMNS)} FROM (SELECT repository_name, {PAYLOAD_COLUMNS_SQL} FROM landed)
"""


def parse_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all recorded pages, parse them into the pull request table and return it flattened."""
    dirs = _create_landing_zone(spark, data_dir), new_scratch_dir(spark, "tables")
    raw = stage.parse_landed(read_registry(spark, data_dir), *dirs)["raw_pull_requests"]
    with_label_names = raw.withColumn("labels", F.col("labels.name")).withColumnRenamed(
        "labels", "label_names"
    )
    return staging.with_user_columns(with_label_names)


PARSED_LANDING_SQL = f"""
WITH {_LANDED_CTES}
FROM (SELECT {_ALL_FIELDS_SQL} FROM landed) WHERE {_IS_ACCEPTED_SQL}
"""


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of pull request versions that are new or changed between fetches."""
    feed_dir = new_scratch_dir(spark, "feed")
    change_log = feed.extend_feed(
        _read_responses(spark, data_dir), read_registry(spark, data_dir), feed_dir
    )["change_log"]
    metadata_columns = [
        "repository_name",
        "run_no",
        "id",
        "change_kind",
        "previous_run_no",
        "fetched_at",
    ]
    return staging.with_user_columns(
        change_log.select(*metadata_columns, *COMPARED_FIELDS)
    )


_COMPARED_COLUMNS_SQL = (
    f"number, title, state, user_id, user_login, user_type, {', '.join(TIME_COLUMNS)}"
)

CHANGED_VERSIONS_SQL = f"""
WITH {_VALID_PAGES_CTES},
fetched AS (
    SELECT repository_name, run_no, page, fetched_at, generate_subscripts(objects, 1) AS slot,
        unnest(objects) AS payload
    FROM kept JOIN repo_registry USING (full_name)
),
counted AS (
    FROM (SELECT run_no, page, slot, fetched_at, {_ALL_FIELDS_SQL} FROM fetched) WHERE {_IS_ACCEPTED_SQL}
    QUALIFY row_number() OVER (PARTITION BY repository_name, run_no, id ORDER BY page DESC, slot DESC) = 1
)
SELECT repository_name, run_no, id, if(lag(run_no) OVER runs IS NULL, 'new', 'changed') AS change_kind,
    lag(run_no) OVER runs AS previous_run_no, fetched_at, {_COMPARED_COLUMNS_SQL}
FROM counted WINDOW runs AS (PARTITION BY repository_name, id ORDER BY run_no)
QUALIFY lag(json_array({_COMPARED_COLUMNS_SQL})) OVER runs IS DISTINCT FROM json_array({_COMPARED_COLUMNS_SQL})
"""


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run landing, staging, modelling, export and reporting on all recorded pages; return the cycle-time report."""
    refresh_dir = new_scratch_dir(spark, "refresh")
    outputs = refresh.full_refresh(
        _read_responses(spark, data_dir),
        read_registry(spark, data_dir),
        landing_dir=f"{refresh_dir}/landing",
        warehouse_dir=f"{refresh_dir}/warehouse",
        export_dir=f"{refresh_dir}/export",
        max_pages=None,
    )
    return outputs["cycle_time_percentiles"]


LANDED_PERCENTILES_SQL = f"""
WITH {_LANDED_CTES}
SELECT repository_name, {PERCENTILE_REPORT_COLUMNS_SQL}
FROM (SELECT repository_name, {PAYLOAD_COLUMNS_SQL} FROM landed)
WHERE is_merged GROUP BY repository_name
"""


def refresh_keep_last_good(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh landing and staging, keeping the last known good snapshot when a fetch fails."""
    refresh_dir = new_scratch_dir(spark, "refresh")
    return refresh.refresh_keep_last_good(
        _read_responses(spark, data_dir),
        read_registry(spark, data_dir),
        landing_dir=f"{refresh_dir}/landing",
        warehouse_dir=f"{refresh_dir}/warehouse",
    )


SNAPSHOT_FRESHNESS_SQL = f"""
WITH {_VALID_PAGES_CTES},
runs AS (
    SELECT full_name, max(run_no) AS last_run,
        max(run_no) FILTER (page = 1 AND size IS NOT NULL) AS snapshot_run
    FROM responses GROUP BY full_name
)
SELECT repository_name, snapshot_run, snapshot_run IS DISTINCT FROM last_run AS is_stale,
    (SELECT coalesce(sum(size), 0)::BIGINT FROM kept
     WHERE kept.full_name = runs.full_name AND run_no = snapshot_run) AS total_prs
FROM runs JOIN repo_registry USING (full_name)
"""


def resume_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill full histories over several runs, each resuming from the last cursor; return the landed pages."""
    landing_dir = new_scratch_dir(spark, "landing")
    cursors = extract.resume_backfill(
        _read_responses(spark, data_dir), read_registry(spark, data_dir), landing_dir
    )
    landed = LandingZone(spark, landing_dir).read()
    pages = landed.groupBy("repository_name", "page", "run_no").agg(
        F.count("*").alias("records")
    )
    progress = cursors.select(
        "repository_name", (F.col("stop_reason") == "end").alias("is_complete")
    )
    return lookup(pages, progress, ["repository_name"])


BACKFILLED_PAGES_SQL = f"""
WITH RECURSIVE {RESPONSES_CTE},
walk(full_name, page, run_no, size) AS (
    SELECT full_name, 0, min(run_no), 1::BIGINT FROM responses GROUP BY full_name
    UNION ALL
    SELECT next.full_name, next.page, min(next.run_no), arg_min(next.size, next.run_no)
    FROM walk JOIN responses next ON next.full_name = walk.full_name AND next.page = walk.page + 1
    WHERE walk.size > 0 AND next.run_no >= walk.run_no AND next.size IS NOT NULL
    GROUP BY next.full_name, next.page
)
SELECT repository_name, page, run_no, size AS records,
    full_name IN (SELECT full_name FROM walk WHERE size = 0) AS is_complete
FROM walk JOIN repo_registry USING (full_name) WHERE page >= 1 AND size > 0
"""


def stage_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staging table from the snapshot files that pass validation, and return it."""
    warehouse_dir = new_scratch_dir(spark, "warehouse")
    stage.stage_snapshot_files(_files(spark, data_dir), warehouse_dir)
    return stage.staging_table(spark, warehouse_dir).read()


STAGED_SNAPSHOTS_SQL = f"""
WITH {FILES_CTES}
SELECT {", ".join(STAGING_COLUMNS)} FROM (SELECT repository_name, {PAYLOAD_COLUMNS_SQL} FROM file_objects)
WHERE repository_name NOT IN (SELECT repository_name FROM bad_objects)
"""


def snapshot_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every snapshot file before staging, and quarantine those that cannot be read."""
    return stage.validate_snapshot_files(
        _files(spark, data_dir), new_scratch_dir(spark, "quarantine")
    )


SNAPSHOT_VERDICTS_SQL = f"""
WITH {FILES_CTES},
counts AS (
    SELECT repository_name, len(objects) AS records, CASE WHEN objects IS NOT NULL THEN
        (SELECT count(*) FROM bad_objects WHERE repository_name = files.repository_name)
    END AS bad_records
    FROM files
)
SELECT repository_name,
    CASE WHEN records IS NULL THEN 'unreadable' WHEN bad_records > 0 THEN 'bad_value'
        WHEN records = 0 THEN 'empty' ELSE 'ok'
    END AS verdict,
    records, bad_records
FROM counts
"""


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in the snapshot files to detect schema drift."""
    return snapshots.payload_field_profile(_files(spark, data_dir))


PAYLOAD_FIELD_PROFILE_SQL = f"""
WITH {FILES_CTES},
fields AS (
    SELECT repository_name, unnest(json_keys(payload)) AS field_name,
        unnest(json_type(payload, '$.*')) AS kind
    FROM file_objects
)
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS objects, count(DISTINCT repository_name) AS files
FROM fields GROUP BY ALL
"""
