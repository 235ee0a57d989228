"""Test rolling windows against a brute-force reference and check memory usage for a high-volume repository."""

import random
from datetime import timedelta

import numpy as np
import pytest

from mergelens.operators.velocity import rolling_cycle_time
from tests.comparison import assert_same_rows, rows_of
from tests.made_up import BASE_TIME

pytestmark = pytest.mark.usefixtures("few_tasks")


def get_peak_sort_memory(plan):
    """Sum the peak memory, in bytes, of all Sort nodes in an executed physical plan."""
    node_bytes = (
        plan.metrics().apply("peakMemory").value() if plan.nodeName() == "Sort" else 0
    )
    children = plan.children()
    return node_bytes + sum(
        get_peak_sort_memory(children.apply(i)) for i in range(children.size())
    )


def test_merges_are_not_buffered_per_overlapping_window(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    merge_count = 112_000
    latest_df = spark.range(merge_count).selectExpr(
        "'alpha' AS repository_name",
        "true AS is_merged",
        "timestamp_ntz'2024-01-01 09:00:00' + make_dt_interval(int(id % 56)) AS merged_at",
        "id / 100 AS cycle_time_hours",
    )
    rolling_df = rolling_cycle_time(latest_df)
    assert sorted(row.merges_28d for row in rolling_df.collect()) == [
        2000 * min(day, 28) for day in range(1, 57)
    ]
    assert (
        0
        < get_peak_sort_memory(rolling_df._jdf.queryExecution().executedPlan())
        < 200 * merge_count
    )


@pytest.mark.parametrize("days", [1, 7, 28, 90])
def test_windows_match_brute_force_with_ties_gaps_and_null_cycle_times(spark, days):
    rng = random.Random(days)
    start = BASE_TIME.replace(year=1970)
    merges = [("untimed", start, None, True)]
    for name in rng.choices(["alpha", "beta", None], [10, 1, 1], k=400):
        hours = rng.choice(
            [None, 0.0, 1.5, rng.randrange(-500, 9000) / 100, rng.randrange(90) / 100]
        )
        merges.append(
            (name, start + timedelta(days=rng.randrange(-100, 100)), hours, True)
        )

    expected = []
    for name, end in {merge[:2] for merge in merges}:
        window = [
            hours
            for repo, merged_at, hours, _ in merges
            if repo == name and 0 <= (end - merged_at).days < days
        ]
        scaled_hours = [round(hours * 100) for hours in window if hours is not None]
        percentiles = (
            (np.percentile(scaled_hours, [50, 90]) / 100).round(4).tolist()
            if scaled_hours
            else [None, None]
        )
        expected.append((name, end.date(), len(window), *percentiles))

    schema = "repository_name string, merged_at timestamp_ntz, cycle_time_hours double, is_merged boolean"
    assert_same_rows(
        rows_of(rolling_cycle_time(spark.createDataFrame(merges, schema), days)),
        expected,
    )
