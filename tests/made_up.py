"""Test data builders. All names, text and malformed payloads are synthetic."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mergelens.sources.inputs import INPUT_SCHEMAS

BASE_TIME = datetime(2024, 1, 1, 9)


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using the named input schema. Missing fields are null; extras are ignored."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    )


def make_input_df(spark, table_name, rows):
    """Return the result of ``make_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def registry(*names):
    return [
        {
            "repository_id": repository_id,
            "repository_name": name,
            "full_name": f"acme/{name}",
        }
        for repository_id, name in enumerate(names, 1)
    ]


def make_registry_change(change_id, name, repository_id, days=0):
    """Build a ``registry_changes`` row."""
    entry = {
        "repository_id": repository_id,
        "repository_name": name,
        "full_name": f"owner{repository_id}/{name}",
    }
    return {
        "change_id": change_id,
        "changed_at": BASE_TIME + timedelta(days=days),
        **entry,
    }


def make_pull_request(
    pr_id,
    repository="alpha",
    author=(1, "ann"),
    created=BASE_TIME,
    hours=None,
    **fields,
):
    """Build a raw pull request merged ``hours`` after creation, or still open if ``hours`` is None."""
    merged_at = None if hours is None else created + timedelta(hours=hours)
    return {
        "id": pr_id,
        "number": pr_id % 100,
        "repository_name": repository,
        "state": "closed" if merged_at else "open",
        "title": f"PR {pr_id}",
        "user": author and {"id": author[0], "login": author[1], "type": "User"},
        "created_at": created,
        "updated_at": merged_at or created,
        "closed_at": merged_at,
        "merged_at": merged_at,
        **fields,
    }


def make_pr_update(record_id, pr_id, *args, fetched=None, **fields):
    """Build a ``pr_updates`` row, forwarding the pull request arguments to ``make_pull_request``."""
    version = make_pull_request(pr_id, *args, **fields)
    return {
        **version,
        "record_id": record_id,
        "fetched_at": fetched or version["updated_at"],
    }


def api_object(row):
    """Convert a raw pull request to an API payload, adding fields that are not in the staging schema."""
    fields = {
        name: (
            value.strftime("%Y-%m-%dT%H:%M:%SZ")
            if isinstance(value, datetime)
            else value
        )
        for name, value in row.items()
        if name != "repository_name"
    }
    return {
        **fields,
        "draft": False,
        "score": 0.25,
        "base": {"ref": "main", "tags": [1, None]},
    }


def make_api_response(repository, page, pr_ids=(), status=200, run_no=1, **fields):
    """Build a recorded API response in which each pull request's cycle time in hours equals its ID."""
    return {
        "full_name": f"acme/{repository}",
        "run_no": run_no,
        "page": page,
        "status": status,
        "fetched_at": BASE_TIME + timedelta(days=run_no, seconds=page),
        "rate_remaining": 1000 - page,
        "body": json.dumps(
            [api_object(make_pull_request(pr_id, hours=pr_id)) for pr_id in pr_ids]
        ),
        **fields,
    }


_REPOSITORY_NAMES = [
    "alpha",
    "Alpha",
    "alpha ",
    "beta",
    "007",
    "",
    "a/b=c%2F",
    "größe",
    "\U0001f680",
    "～",
]
_LOGINS = ["ann", "Ann", "bob", "cy", "dee", "eve", "", "\U0001f680", "～", None]
_TITLES = [None, "", "fix: a", "fix: a ", 'say "hi"\t\\', "größe \U0001f680\nnext line"]
_LABELS = [
    None,
    [],
    [None],
    [{"name": None}],
    [{"name": "bug"}] * 2,
    [{"name": "Bug"}, {"name": ""}],
]
# Cycle times in seconds: rounding ties, boundary values around the caps, and non-positive durations.
_DURATIONS = [
    0,
    0.2,
    17.2,
    18,
    -18,
    -3618,
    3618,
    54,
    43_200,
    43_219,
    432_000,
    432_017,
    432_019,
]
# A daylight-saving gap, a week boundary (end of Saturday), a leap day and a year boundary.
_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 9, 23, 59, 59, 900_000),
    datetime(2024, 2, 29),
    datetime(2023, 12, 31, 12),
]
_MALFORMED_BODIES = [
    "",
    "[",
    '[{"id": 1}',
    '{"id": 1}',
    "null",
    "[1]",
    "[null]",
    '["{}"]',
    "[] []",
    "[{'id': 1}]",
]
_BAD_VALUES = [
    {"id": "7"},
    {"id": 7.0},
    {"number": [1]},
    {"user": "ann"},
    {"user": {"id": "x", "login": "ann"}},
    {"created_at": "last week"},
    {"merged_at": "2024-02-30T00:00:00Z"},
    {"closed_at": "2024-01-31 09:00:00"},
    {"updated_at": 1706691600},
]


def _make_edge_case_pr_version(rng, pr_id):
    created_at = rng.choice(_TIMESTAMPS)
    if rng.random() < 0.7:
        created_at += timedelta(
            days=rng.randrange(-60, 60), seconds=rng.random() * 86_400
        )
    ended_at = created_at + timedelta(
        seconds=rng.choice([rng.choice(_DURATIONS), rng.expovariate(1e-5)])
    )
    author_id = rng.choice([None, 1, 1, 1, -2, *range(2, 40)])
    login = rng.choice(_LOGINS) if rng.random() < 0.04 else f"user{author_id}"
    user = {
        "id": author_id,
        "login": login,
        "type": rng.choice(["User", "User", "Bot", "bot", None]),
    }
    return {
        "id": pr_id,
        "number": rng.randrange(3),
        "repository_name": rng.choice(
            ["alpha"] * 6 + _REPOSITORY_NAMES + [f"rare{rng.randrange(30)}"] * 2
        ),
        "state": rng.choice(["open", "open", "closed", "closed", "Open", "merged"]),
        "title": rng.choice(_TITLES),
        "user": None if rng.random() < 0.05 else user,
        "labels": rng.choice(_LABELS),
        "body": rng.choice([None, "", "text"]),
        "created_at": created_at,
        "updated_at": _TIMESTAMPS[0]
        + timedelta(minutes=rng.choice([0, 5, 10, 15, 20, 70, 80, 9000])),
        "closed_at": rng.choice([None, ended_at, ended_at]),
        "merged_at": rng.choice([None, ended_at, ended_at]),
    }


def _make_edge_case_response_body(rng):
    if rng.random() < 0.15:
        return rng.choice(_MALFORMED_BODIES)
    payloads = [
        api_object(_make_edge_case_pr_version(rng, rng.randrange(50)))
        for _ in range(rng.randrange(8))
    ]
    if payloads and rng.random() < 0.3:
        rng.choice(payloads).update(rng.choice(_BAD_VALUES))
    if payloads and rng.random() < 0.3:
        del rng.choice(payloads)[rng.choice(["id", "title", "user", "created_at"])]
    return json.dumps(
        payloads, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )


def _shuffle_with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 8)
    return rng.sample(rows, len(rows))


def make_edge_case_tables(seed=7):
    """Generate small tables with ties, nulls, duplicates, unusual names, fractional seconds and malformed JSON."""
    rng = random.Random(seed)
    raw_prs = [_make_edge_case_pr_version(rng, rng.randrange(400)) for _ in range(400)]
    for row in rng.sample(raw_prs, 150):
        field = rng.choice(sorted(set(row) - {"id"}))
        raw_prs.append({**row, field: _make_edge_case_pr_version(rng, 0)[field]})

    updates = [
        {
            **_make_edge_case_pr_version(rng, rng.choice([5, rng.randrange(360, 440)])),
            "record_id": record_id,
            "fetched_at": _TIMESTAMPS[0]
            + timedelta(hours=120, minutes=rng.choice([-600, 0, 15])),
        }
        for record_id in range(300)
    ]
    updates.append(make_pr_update(300, 900, "brand-new", (900, None), hours=1))

    registry_rows = registry(
        *(name for name in _REPOSITORY_NAMES if name != "Alpha"),
        "rare1",
        "rare2",
        "unused",
    )
    registry_rows[2]["full_name"] = "ownerless"
    registry_rows[3]["full_name"] = "other/nested/007"
    registry_rows[-1]["full_name"] = "acme/alpha"

    pages = [
        {
            "full_name": full_name,
            "run_no": run_no,
            "page": page,
            "status": rng.choice([200] * 24 + [403, 429, 404, 500]),
            "fetched_at": _TIMESTAMPS[0] + timedelta(minutes=rng.randrange(-200, 200)),
            "rate_remaining": rng.choice([None, rng.randrange(60)]),
            "body": None if rng.random() < 0.02 else _make_edge_case_response_body(rng),
        }
        for full_name in sorted(
            {row["full_name"] for row in registry_rows} | {"acme/Alpha"}
        )
        for run_no in rng.sample(range(12), rng.randrange(2, 5))
        for page in range(1, 7)
        if rng.random() < 0.93
    ]
    snapshot_contents = (
        [_make_edge_case_response_body(rng) for _ in range(30)]
        + _MALFORMED_BODIES
        + ["[]", " [{}]\n"]
    )
    snapshot_contents += [
        json.dumps([{"id": 1}, invalid_record]) for invalid_record in _BAD_VALUES
    ]
    snapshot_names = _REPOSITORY_NAMES + [
        f"file{i}" for i in range(len(snapshot_contents))
    ]
    repo_filters = [
        None,
        [],
        ["alpha", "alpha", "nobody"],
        [None],
        ["", None, "beta"],
        ["Alpha"],
    ]
    return {
        "raw_pull_requests": _shuffle_with_duplicates(rng, raw_prs),
        "pr_updates": _shuffle_with_duplicates(rng, updates),
        "api_pages": _shuffle_with_duplicates(rng, pages),
        "repo_registry": registry_rows,
        "registry_changes": [
            make_registry_change(3, "Alpha", 50, days=1),
            make_registry_change(1, "beta", 51, days=2),
            make_registry_change(2, "beta", 52, days=2),
            make_registry_change(4, "beta", 53, days=1),
            make_registry_change(4, "beta", 53, days=1),
        ],
        "raw_snapshots": [
            {"repository_name": name, "saved_at": BASE_TIME, "content": content}
            for name, content in zip(snapshot_names, snapshot_contents)
        ],
        "dashboard_views": [
            {"view_id": 10 * filter_index + cap_index, "repos": repos, "cap_hours": cap}
            for filter_index, repos in enumerate(repo_filters)
            for cap_index, cap in enumerate([None, 12.0, 1.005, -5.0])
        ],
    }
