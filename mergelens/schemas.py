"""Explicit schemas for input tables and column order for warehouse tables.

All timestamps are ``timestamp_ntz`` values in UTC.
"""

_TIMESTAMP_FIELDS = """
    created_at timestamp_ntz, updated_at timestamp_ntz,
    closed_at timestamp_ntz, merged_at timestamp_ntz
"""

RAW_PULL_REQUESTS = f"""
    id bigint, number bigint, repository_name string, state string, title string,
    user struct<id: bigint, login: string, type: string>,
    labels array<struct<name: string>>, body string, {_TIMESTAMP_FIELDS}
"""

PR_UPDATES = f"""
    record_id bigint, fetched_at timestamp_ntz, repository_name string,
    id bigint, number bigint, title string, state string,
    user struct<login: string, id: bigint, type: string>, {_TIMESTAMP_FIELDS}
"""

API_PAGES = """
    full_name string, run_no int, page int, status int,
    fetched_at timestamp_ntz, rate_remaining int, body string
"""

RAW_SNAPSHOTS = "repository_name string, saved_at timestamp_ntz, content string"

REPO_REGISTRY = "repository_id bigint, repository_name string, full_name string"

REGISTRY_CHANGES = f"change_id bigint, changed_at timestamp_ntz, {REPO_REGISTRY}"

DASHBOARD_VIEWS = "view_id bigint, repos array<string>, cap_hours double"

TIME_COLUMNS = ("created_at", "updated_at", "closed_at", "merged_at")

STAGING_COLUMNS = (
    "pr_id",
    "pr_number",
    "repository_name",
    "pr_state",
    "pr_title",
    "author_username",
    "author_user_id",
    *TIME_COLUMNS,
    "is_merged",
    "cycle_time_hours",
)

FACT_COLUMNS = (
    "pr_id",
    "pr_number",
    "repository_id",
    "repository_name",
    "author_id",
    "pr_state",
    "pr_title",
    *TIME_COLUMNS,
    "is_merged",
    "cycle_time_hours",
)
