"""Check reports and dashboard metrics against hand-calculated values for sixteen synthetic pull requests."""

from datetime import datetime, timedelta

import pytest

from mergelens.operators import dashboard, reports, staging
from mergelens.operators.star import StarSchema, row_counts
from tests.comparison import assert_same_rows, rows_of
from tests.made_up import BASE_TIME, make_input_df, make_pull_request, registry


def january(day, hour, minute=0, second=0):
    return datetime(2024, 1, day, hour, minute, second)


EXAMPLE_PULL_REQUESTS = [
    make_pull_request(101, "alpha", (1, "ann"), january(1, 9), hours=1),
    make_pull_request(102, "alpha", (1, "ann"), january(1, 10), hours=2.5),
    make_pull_request(103, "alpha", (2, "bob"), january(2, 0), hours=3618 / 3600),
    make_pull_request(104, "alpha", (3, "cy"), january(5, 18), hours=66),
    make_pull_request(105, "alpha", (4, "dee"), january(5, 20), hours=120),
    make_pull_request(106, "alpha", (5, "eve"), january(6, 23, 59, 59), hours=300),
    make_pull_request(107, "alpha", (6, "fay"), january(7, 0), hours=4),
    make_pull_request(108, "alpha", None, january(3, 12), hours=8),
    make_pull_request(109, "alpha", (2, "bob"), january(4, 8)),
    make_pull_request(
        110, "alpha", (3, "cy"), january(4, 9), state="closed", closed_at=january(4, 10)
    ),
    make_pull_request(201, "beta", (1, "ann"), january(8, 9), hours=0.5),
    make_pull_request(202, "beta", (7, "gus"), january(9, 9), hours=5.5),
    make_pull_request(203, "beta", (7, "gus2"), january(10, 9), hours=0),
    make_pull_request(204, "beta", (8, "hal"), january(13, 9), hours=2),
    make_pull_request(204, "beta", (8, "hal"), january(13, 9), hours=2),
    make_pull_request(205, "beta", (8, "hal"), january(14, 9)),
]


def build_star_schema(spark, rows, build=StarSchema.build):
    staged_df = staging.stage_pull_requests(
        make_input_df(spark, "raw_pull_requests", rows)
    )
    return build(
        staged_df, make_input_df(spark, "repo_registry", registry("alpha", "beta"))
    )


@pytest.fixture(scope="module")
def star(spark):
    return build_star_schema(spark, EXAMPLE_PULL_REQUESTS)


def test_row_counts(star):
    counts = dict(rows_of(row_counts(star.tables())))
    assert counts == {"dim_repositories": 2, "dim_authors": 9, "fact_pull_requests": 16}


def test_pr_detail_drops_null_authors_and_duplicates_prs_of_renamed_authors(star):
    ids = sorted(row.pr_id for row in dashboard.pr_detail(star).collect())
    assert ids == [*range(101, 108), 109, 110, 201, 202, 202, 203, 203, 204, 204, 205]


def test_staging_summary(spark):
    summary_df = staging.staging_summary(
        staging.stage_pull_requests(
            make_input_df(spark, "raw_pull_requests", EXAMPLE_PULL_REQUESTS)
        )
    )
    assert sorted(rows_of(summary_df)) == [
        ("alpha", 10, 8, 62.81, 6.0),
        ("beta", 6, 5, 2.0, 2.0),
    ]


def test_cycle_time_percentiles(star):
    assert sorted(
        rows_of(reports.build_standard_reports(star)["cycle_time_percentiles"])
    ) == [
        ("alpha", 8, 2.13, 6.0, 79.5, 174.0),
        ("beta", 5, 0.5, 2.0, 2.0, 4.1),
    ]


def test_top_contributors(star):
    assert sorted(rows_of(reports.top_contributors(star))) == [
        ("alpha", "ann", 2, 28.57, 28.57),
        ("alpha", "bob", 1, 14.29, 42.86),
        ("alpha", "cy", 1, 14.29, 57.14),
        ("alpha", "dee", 1, 14.29, 71.43),
        ("alpha", "eve", 1, 14.29, 85.71),
        ("beta", "ann", 1, 14.29, 100.0),
        ("beta", "gus", 2, 28.57, 28.57),
        ("beta", "gus2", 2, 28.57, 57.14),
        ("beta", "hal", 2, 28.57, 85.71),
    ]


def test_weekday_velocity_values_and_sort_order(star):
    assert rows_of(reports.weekday_velocity(star)) == [
        ("alpha", "Sunday", 1, 1, 4.0),
        ("alpha", "Monday", 2, 2, 1.75),
        ("alpha", "Tuesday", 1, 1, 1.0),
        ("alpha", "Wednesday", 1, 1, 8.0),
        ("alpha", "Thursday", 2, 0, None),
        ("alpha", "Friday", 2, 2, 93.0),
        ("alpha", "Saturday", 1, 1, 300.0),
        ("beta", "Sunday", 1, 0, None),
        ("beta", "Monday", 1, 1, 0.5),
        ("beta", "Tuesday", 1, 1, 5.5),
        ("beta", "Wednesday", 1, 1, 0.0),
        ("beta", "Saturday", 2, 2, 2.0),
    ]


def test_weekday_intake_values_and_sort_order(star):
    assert rows_of(dashboard.weekday_intake(star)) == [
        ("alpha", "Sunday", 0, 1),
        ("beta", "Sunday", 0, 1),
        ("alpha", "Monday", 1, 2),
        ("beta", "Monday", 1, 1),
        ("alpha", "Tuesday", 2, 1),
        ("beta", "Tuesday", 2, 2),
        ("beta", "Wednesday", 3, 2),
        ("alpha", "Thursday", 4, 2),
        ("alpha", "Friday", 5, 2),
        ("alpha", "Saturday", 6, 1),
        ("beta", "Saturday", 6, 2),
    ]


def test_cap_bounds(star):
    assert rows_of(dashboard.cycle_cap_bounds(star)) == [(12.0, 300.0, 120.0)]


@pytest.mark.parametrize(
    ("repositories", "cap", "expected"),
    [
        (None, 120, (17, 82.35, 2.0, 53.85)),
        (["alpha"], 120, (9, 77.78, 3.25, 66.67)),
        (["alpha"], 12, (9, 77.78, 1.75, 100.0)),
        ([], 120, (0, 0.0, 0.0, 0.0)),
    ],
)
def test_headline_figures(star, repositories, cap, expected):
    [metrics] = rows_of(
        dashboard.headline_figures(star.restricted_to(repositories), cap)
    )
    assert metrics == pytest.approx(expected, abs=0.005)


def test_pareto_curve_and_threshold(star):
    alpha = [("ann", 2, 2), ("bob", 1, 3), ("cy", 1, 4), ("dee", 1, 5), ("fay", 1, 6)]
    beta = [("gus", 2, 2), ("gus2", 2, 4), ("hal", 2, 6), ("ann", 1, 7)]
    expected = [
        (name, login, merges, 100 * cumulative_merges / curve[-1][2], rank)
        for name, curve in (("alpha", alpha), ("beta", beta))
        for rank, (login, merges, cumulative_merges) in enumerate(curve, 1)
    ]
    assert_same_rows(rows_of(dashboard.pareto_curve(star)), expected)
    assert dict(rows_of(dashboard.pareto_threshold(star))) == {"alpha": 4, "beta": 3}


def test_box_plot_statistics(star):
    assert sorted(rows_of(dashboard.cycle_time_box(star, cap_hours=300))) == [
        ("alpha", 7, 1.0, 1.75, 4.0, 93.0, 120.0, 1),
        ("beta", 7, 0.0, 0.25, 2.0, 3.75, 5.5, 0),
    ]


@pytest.mark.parametrize(
    ("hours", "bounds"),
    [(None, (12.0, 200.0, 120.0)), (0, (12.0, 200.0, 120.0)), (3, (12.0, 3.0, 3.0))],
)
def test_cap_bounds_use_defaults_when_max_is_null_or_zero(spark, hours, bounds):
    assert rows_of(
        dashboard.cycle_cap_bounds(
            build_star_schema(spark, [make_pull_request(1, hours=hours)])
        )
    ) == [bounds]


@pytest.mark.parametrize("build", [StarSchema.build, StarSchema.ad_hoc])
def test_unregistered_repository_is_kept_in_fact_table_but_excluded_from_reports(
    spark, build
):
    star = build_star_schema(spark, [make_pull_request(1, "gamma", hours=1)], build)
    assert star.fact_pull_requests.count() == 1
    assert dashboard.pr_detail(star).isEmpty()
    assert all(
        report_df.isEmpty()
        for report_df in reports.build_standard_reports(star).values()
    )


def test_null_login_is_grouped_in_report_but_only_counts_in_dashboard_denominator(
    spark,
):
    star = build_star_schema(
        spark,
        [
            make_pull_request(1, author=(9, None), hours=1),
            make_pull_request(2, hours=-1),
        ],
    )
    assert_same_rows(
        rows_of(reports.top_contributors(star)),
        [("alpha", "ann", 1, 50.0, 50.0), ("alpha", None, 1, 50.0, 100.0)],
    )
    assert rows_of(dashboard.pareto_curve(star)) == [("alpha", "ann", 1, 100.0, 1)]
    assert rows_of(dashboard.headline_figures(star)) == [(2, 100.0, 0.0, 50.0)]


def test_null_weekday_sorts_last_in_report_and_is_excluded_from_intake(spark):
    undated_pr = make_pull_request(1, hours=1, created_at=None)
    star = build_star_schema(
        spark, [undated_pr, make_pull_request(2, created=BASE_TIME + timedelta(days=5))]
    )
    assert rows_of(reports.weekday_velocity(star)) == [
        ("alpha", "Saturday", 1, 0, None),
        ("alpha", None, 1, 1, None),
    ]
    assert rows_of(dashboard.weekday_intake(star)) == [("alpha", "Saturday", 6, 1)]


def test_union_sources_aligns_columns_by_name_and_tags_repository(spark):
    alpha_df = spark.sql(
        "SELECT 1 AS id, 'a' AS title, named_struct('id', 7, 'login', 'ann') AS author"
    )
    beta_df = spark.sql("SELECT named_struct('login', 'bob') AS author, 2 AS id")
    combined_df = staging.union_sources(
        {"alpha": alpha_df, "beta": beta_df}, tag="repository_name"
    )
    assert sorted(
        rows_of(combined_df.select("repository_name", "id", "title", "author.login"))
    ) == [
        ("alpha", 1, "a", "ann"),
        ("beta", 2, None, "bob"),
    ]
