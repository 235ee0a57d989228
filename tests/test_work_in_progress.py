"""Test the sweep-line count of work in progress per author, using synthetic pull requests."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from mergelens.operators.backlog import author_work_in_progress
from mergelens.operators.versions import get_latest_versions
from mergelens.session import get_parallelism
from tests.comparison import assert_same_rows, rows_of
from tests.made_up import BASE_TIME, make_input_df, make_pull_request
from tests.shuffles import count_shuffle_records

pytestmark = pytest.mark.usefixtures("many_partitions")


def run_work_in_progress(spark, rows):
    return author_work_in_progress(
        get_latest_versions(make_input_df(spark, "raw_pull_requests", rows))
    )


def make_pull_requests_for_authors(author_ids):
    """Build one pull request per entry, with many tied timestamps and some end times at or before creation."""
    rng = random.Random(0)
    timestamps = [BASE_TIME + timedelta(hours=hour) for hour in range(4)]
    return [
        make_pull_request(
            pr_id, author=(author_id, "someone"), created=rng.choice(timestamps)
        )
        | {
            column: rng.choice([None, None, *timestamps])
            for column in ("merged_at", "closed_at")
        }
        for pr_id, author_id in enumerate(author_ids)
    ]


def reference_work_in_progress(rows):
    def is_open_at(row, timestamp):
        end = row["merged_at"] or row["closed_at"]
        return row["created_at"] <= timestamp and (end is None or end > timestamp)

    def count_other_open_prs(pr):
        return sum(
            row is not pr
            and row["user"] == pr["user"]
            and is_open_at(row, pr["created_at"])
            for row in rows
        )

    return [
        (row["id"], row["user"]["id"], row["created_at"], count_other_open_prs(row))
        for row in rows
    ]


def test_short_and_long_timelines_handle_ties_nulls_and_duplicates_consistently(spark):
    pr_count = 40 * get_parallelism(spark)
    valid_rows = make_pull_requests_for_authors(
        [0] * pr_count + [1 + i // 5 for i in range(pr_count)]
    )
    valid_rows.append(make_pull_request(0, author=(1, "someone"), id=None))
    stale_rows = [
        row | {"updated_at": BASE_TIME - timedelta(days=1), "merged_at": None}
        for row in valid_rows[::7]
    ]
    null_author_rows = [
        make_pull_request(-1, author=None),
        make_pull_request(-2, author=(None, "someone")),
    ]
    undated_rows = [
        make_pull_request(
            -3 - i, author=(author_id, "someone"), hours=hours, created_at=None
        )
        for i, (author_id, hours) in enumerate([(0, None), (0, 1), (1, None), (1, 1)])
    ]
    rows = valid_rows + valid_rows[::3] + stale_rows + null_author_rows + undated_rows
    assert_same_rows(
        rows_of(run_work_in_progress(spark, rows)),
        reference_work_in_progress(valid_rows),
    )
    assert (
        rows_of(run_work_in_progress(spark, null_author_rows))
        == rows_of(run_work_in_progress(spark, []))
        == []
    )


def test_unskewed_prs_are_shuffled_once_by_id_and_once_by_author(spark):
    pr_count = 400 * get_parallelism(spark)
    rows = make_pull_requests_for_authors(i // 40 for i in range(pr_count))
    records_written, records_read = count_shuffle_records(
        spark, lambda: run_work_in_progress(spark, rows).collect()
    )
    assert pr_count < records_written <= records_read < 2.5 * pr_count


def test_skewed_author_is_split_across_partitions_even_with_identical_timestamps(spark):
    result_df = run_work_in_progress(
        spark, [make_pull_request(pr_id) for pr_id in range(4000)]
    ).filter("open_others = 3999")
    partition_sizes = [
        row["count"]
        for row in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1500
