"""Test the repository-to-owner rollup on synthetic pull requests."""

import pytest

from mergelens.operators.velocity import owner_rollup
from mergelens.operators.versions import get_latest_versions
from tests.comparison import assert_same_rows, rows_of
from tests.made_up import make_input_df, registry
from tests.made_up import make_pull_request as pr
from tests.shuffles import count_shuffle_records

pytestmark = pytest.mark.usefixtures("many_partitions")


def run_owner_rollup(spark, raw_rows, registry_rows):
    return owner_rollup(
        get_latest_versions(make_input_df(spark, "raw_pull_requests", raw_rows)),
        make_input_df(spark, "repo_registry", registry_rows),
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_null_and_empty_names_are_distinct_and_duplicate_registration_counts_twice(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    registry_rows = registry(None, "", "twice", "twice", "ownerless")
    registry_rows[4]["full_name"] = None
    raw_rows = [
        pr(1, None, hours=1),
        pr(1, None, hours=1),
        pr(2, None, (2, "b"), hours=2),
        pr(3, ""),
        pr(3, "", hours=9),
    ]
    raw_rows += [
        pr(4, "twice", hours=4),
        pr(5, "ownerless", None, hours=1, created_at=None),
        pr(6, "other", hours=99),
    ]
    expected = [
        ("repository", "acme", None, 2, 2, 2, 1.5),
        ("repository", "acme", "", 1, 1, 1, 9.0),
        ("repository", "acme", "twice", 2, 2, 1, 4.0),
        ("repository", None, "ownerless", 1, 1, 0, None),
        ("owner", "acme", None, 5, 5, 2, 4.0),
        ("owner", None, None, 1, 1, 0, None),
        ("all", None, None, 6, 6, 2, 4.0),
    ]
    assert_same_rows(
        rows_of(run_owner_rollup(spark, raw_rows, registry_rows)), expected
    )
    assert (
        rows_of(run_owner_rollup(spark, [], registry_rows))
        == rows_of(run_owner_rollup(spark, raw_rows, []))
        == []
    )


def test_latest_versions_shuffle_is_read_once(spark):
    raw_rows = [pr(pr_id, hours=1) for pr_id in range(4000)]
    _, records_read = count_shuffle_records(
        spark, lambda: run_owner_rollup(spark, raw_rows, registry("alpha")).collect()
    )
    assert len(raw_rows) < records_read < 1.5 * len(raw_rows)


def test_repository_histogram_bins_are_not_shuffled_after_registry_join(spark):
    names = [f"repository{index}" for index in range(200)]
    raw_rows = [
        pr(pr_id, names[pr_id % 200], hours=pr_id // 200) for pr_id in range(20_000)
    ]
    records_written, _ = count_shuffle_records(
        spark, lambda: run_owner_rollup(spark, raw_rows, registry(*names)).collect()
    )
    assert len(raw_rows) < records_written < 3.5 * len(raw_rows)
