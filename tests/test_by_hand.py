"""Test how queries handle ties, nulls and boundaries, using small inputs with hand-computed results."""

import json
from datetime import date, timedelta

import pytest

from mergelens.plans import changes, dashboard, people, velocity, warehouse
from tests.comparison import assert_same_rows, rows_of
from tests.made_up import BASE_TIME, api_object, make_pr_update, registry, write_tables
from tests.made_up import make_pull_request as pr


def timestamp_at(days=0, hours=0):
    """Return a timestamp offset from ``BASE_TIME`` (Monday, 2024-01-01 09:00)."""
    return BASE_TIME + timedelta(days=days, hours=hours)


def make_user(author_id, user_type):
    return {"id": author_id, "login": "someone", "type": user_type}


@pytest.fixture
def check(spark, few_tasks, tmp_path):
    def assert_query_result(query, raw, expected, columns="*", **tables):
        tables = {
            "repo_registry": registry("alpha", "beta", "gamma", "delta"),
            **tables,
        }
        result_df = query(
            spark, write_tables(tmp_path, raw_pull_requests=raw, **tables)
        )
        assert_same_rows(rows_of(result_df.select(columns)), expected)

    return assert_query_result


def test_scorecard_gives_ties_equal_rank_and_excludes_unregistered_repositories(check):
    raw = [
        pr(1),
        pr(1, hours=1),
        pr(2, hours=2),
        pr(3, author=(2, "b"), hours=3),
        pr(4, author=(3, "c"), hours=10),
    ]
    raw += [
        pr(5, author=None, hours=2),
        pr(6),
        pr(7, "beta", None, hours=1),
        pr(8, "beta", None, hours=3),
    ]
    raw += [pr(9, "gamma", hours=5), pr(10, "delta"), pr(11, "other", hours=0)]
    expected = [
        ("alpha", 6, 500 / 6, 2.0, 2.0, 75.0, 1),
        ("beta", 2, 100.0, 1.5, 2.0, None, 1),
        ("gamma", 1, 100.0, 5.0, 5.0, 100.0, 3),
        ("delta", 1, 0.0, None, None, None, None),
    ]
    check(velocity.repository_scorecard, raw, expected)


def test_weekend_stall_splits_at_midnight_and_avoids_division_by_zero(check):
    friday_prs = [
        pr(1, created=timestamp_at(4, -9), hours=20),
        pr(2, created=timestamp_at(4, 14.99), hours=10),
        pr(3, created=timestamp_at(4)),
    ]
    other_prs = [
        pr(4, hours=2),
        pr(5, created=timestamp_at(4, -9.01), hours=4),
        pr(6, created=timestamp_at(4, 15), hours=99),
    ]
    other_prs += [
        pr(7, "beta", created=timestamp_at(4), hours=5),
        pr(8, "beta", hours=0),
        pr(9, "x", created=timestamp_at(6), hours=1),
    ]
    expected = [
        ("alpha", 2, 2, 15.0, 3.0, 5.0),
        ("beta", 1, 1, 5.0, 0.0, None),
        ("x", 0, 0, None, None, None),
    ]
    check(velocity.weekend_stall, friday_prs + other_prs, expected)


def test_owner_rollup_counts_distinct_authors_per_level(check):
    registry_rows = registry("alpha", "beta", "gamma")
    registry_rows[1]["full_name"], registry_rows[2]["full_name"] = (
        "acme/nested/beta",
        "solo",
    )
    raw = [
        pr(1, hours=1),
        pr(2, author=(2, "b"), hours=2),
        pr(3, "beta", hours=9),
        pr(4, "beta", None),
    ]
    expected = [
        ("repository", "acme", "alpha", 2, 2, 2, 1.5),
        ("repository", "acme", "beta", 2, 1, 1, 9.0),
        ("repository", "solo", "gamma", 1, 0, 0, None),
        ("owner", "acme", None, 4, 3, 2, 2.0),
        ("owner", "solo", None, 1, 0, 0, None),
        ("all", None, None, 5, 3, 2, 2.0),
    ]
    check(
        velocity.owner_rollup,
        [*raw, pr(5, "gamma", None), pr(6, "other")],
        expected,
        repo_registry=registry_rows,
    )


def test_monthly_velocity_groups_by_creation_month_and_lags_one_calendar_month(check):
    raw = [
        pr(1, hours=2),
        pr(2, created=timestamp_at(30, 14.99), hours=48),
        pr(3, created=timestamp_at(30, 15)),
    ]
    raw += [
        pr(4, created=timestamp_at(65), hours=1),
        pr(5, created=timestamp_at(125), hours=3),
    ]
    expected_by_month = {
        1: (2, 2, 25.0, None),
        2: (1, 0, None, 25.0),
        3: (1, 1, 1.0, None),
        5: (1, 1, 3.0, None),
    }
    check(
        velocity.monthly_velocity,
        raw,
        [
            ("alpha", date(2024, month, 1), *row)
            for month, row in expected_by_month.items()
        ],
    )


def test_rolling_window_covers_current_and_27_preceding_days(check):
    raw = [
        pr(1, hours=1),
        pr(2, hours=3),
        pr(3, created=timestamp_at(27), hours=5),
        pr(4, created=timestamp_at(28), hours=-7),
        pr(5),
    ]
    expected_by_day = {1: (2, 2.0, 2.8), 28: (3, 3.0, 4.6), 29: (2, -1.0, 3.8)}
    check(
        velocity.rolling_cycle_time,
        raw,
        [("alpha", date(2024, 1, day), *row) for day, row in expected_by_day.items()],
    )


def test_cycle_time_equal_to_upper_fence_is_not_an_outlier(check):
    raw = [pr(pr_id, hours=hours) for pr_id, hours in enumerate([1, 2, 3, 4, 7])]
    raw += [
        pr(pr_id, "beta", None, hours=hours)
        for pr_id, hours in enumerate([1, 2, 3, 4, 7.01], 10)
    ]
    check(velocity.cycle_time_outliers, raw, [(14, "beta", None, 7.01, 7.0)])


def test_label_velocity_counts_rows_once_per_label_and_groups_unlabelled_under_null(
    check,
):
    lowercase_label = {"name": "bug"}
    capitalized_label = {"name": "Bug"}
    raw = [
        pr(1, hours=2, labels=[lowercase_label, lowercase_label, capitalized_label])
    ] * 2 + [pr(2, hours=8, labels=[lowercase_label, {"name": None}])]
    raw += [pr(3, labels=[]), pr(4, hours=1), pr(5, labels=[{"name": None}])]
    expected = [
        ("alpha", "bug", 3, 3, 2.0),
        ("alpha", "Bug", 2, 2, 2.0),
        ("alpha", None, 3, 1, 1.0),
    ]
    check(velocity.label_velocity, raw, expected)


def test_newcomer_velocity_picks_first_pr_per_repository_and_breaks_ties_by_lowest_id(
    check,
):
    raw = [
        pr(2, hours=3),
        pr(1, hours=1),
        pr(3, created=timestamp_at(1)),
        pr(4, "beta", created=timestamp_at(2)),
    ]
    raw += [
        pr(5, hours=5, user=make_user(7, "Bot")),
        pr(6, user=make_user(None, "Bot")),
        pr(7, hours=2, user=make_user(8, "bot")),
    ]
    expected = [
        ("alpha", "first", 2, 100.0, 1.5),
        ("alpha", "returning", 2, 50.0, 3.0),
        ("alpha", "bot", 1, 100.0, 5.0),
        ("alpha", "unknown", 1, 0.0, None),
        ("beta", "first", 1, 0.0, None),
    ]
    check(velocity.newcomer_velocity, raw, expected)


def test_backlog_weeks_start_on_sunday_and_gaps_are_filled(check):
    raw = [
        pr(1, hours=135),
        pr(2, state="closed"),
        pr(3, created=timestamp_at(21), closed_at=BASE_TIME),
    ]
    weekly_counts = enumerate([(2, 0, 2), (0, 1, 1), (0, 0, 1), (1, 1, 1)])
    check(
        velocity.open_backlog,
        raw,
        [
            ("alpha", date(2023, 12, 31) + timedelta(weeks=n), *row)
            for n, row in weekly_counts
        ],
    )


def test_open_pr_aging_compares_against_strictly_faster_merges(check):
    raw = [
        pr(1, hours=10),
        pr(2, hours=4, state="open"),
        pr(3, created=timestamp_at(0, 6), updated_at=timestamp_at(0, 7)),
    ]
    raw += [pr(4), pr(5, "beta"), pr(6, state="Open")]
    expected = [
        (3, "alpha", 4.0, 3.0, 0.0),
        (4, "alpha", 10.0, 10.0, 50.0),
        (5, "beta", 10.0, 10.0, None),
    ]
    check(velocity.open_pr_aging, raw, expected)


def test_survival_counts_whole_days_and_censors_open_prs(check):
    raw = [
        pr(1, hours=23.99),
        pr(2, hours=-5),
        pr(3, hours=24),
        pr(4, closed_at=timestamp_at(0, 47)),
    ]
    raw += [pr(5), pr(6, hours=72), pr(7, created=timestamp_at(0, 60))]
    expected = [
        (0, 7, 2, 0, 5 / 7, 2 / 7),
        (1, 4, 1, 1, 5 / 14, 13 / 28),
        (3, 2, 1, 0, 5 / 28, 18 / 28),
    ]
    check(velocity.merge_survival, raw, [("alpha", *row) for row in expected])


def test_work_in_progress_uses_inclusive_start_and_exclusive_end(check):
    raw = [
        pr(1, hours=5),
        pr(2, "beta"),
        pr(3, hours=0),
        pr(4, created=timestamp_at(0, 5)),
        pr(5, author=None),
    ]
    expected = [(1, 1), (2, 1), (3, 2), (4, 1), (6, 0)]
    check(
        velocity.author_work_in_progress,
        [*raw, pr(6, author=(2, "b"))],
        expected,
        ["pr_id", "open_others"],
    )


def test_current_login_breaks_timestamp_ties_by_greatest_login(check):
    raw = [
        pr(1),
        pr(1),
        pr(2, created=timestamp_at(2)),
        pr(3, author=(1, None), created=timestamp_at(9)),
        pr(4, author=(2, "bob")),
    ]
    expected = [
        (1, "ann", timestamp_at(0), timestamp_at(2), 2, True),
        (1, "Ann", timestamp_at(2), timestamp_at(2), 1, False),
        (2, "bob", timestamp_at(0), timestamp_at(0), 1, True),
    ]
    check(
        people.author_login_history,
        raw,
        expected,
        pr_updates=[make_pr_update(1, 1, "alpha", (1, "Ann"), timestamp_at(2))],
    )


def test_top_contributors_breaks_ties_by_id_and_uses_latest_login(check):
    raw = [pr(i, author=(i, None if i == 2 else f"u{i}"), hours=1) for i in range(1, 7)]
    raw += [pr(7, author=(6, "u6"), hours=1)] * 2 + [
        pr(8, author=None, hours=1),
        pr(9, "other", (6, "new"), timestamp_at(5)),
    ]
    expected = [
        (6, "new", 2, 200 / 7, 1),
        (1, "u1", 1, 100 / 7, 2),
        (2, None, 1, 100 / 7, 3),
    ]
    expected += [(3, "u3", 1, 100 / 7, 4), (4, "u4", 1, 100 / 7, 5)]
    check(people.top_contributors_by_id, raw, [("alpha", *row) for row in expected])


def test_bus_factor_threshold_is_met_at_exactly_half_of_merges(check):
    merges = [
        *(("alpha", author_id) for author_id in (1, 1, 2, 3)),
        *(("beta", author_id) for author_id in (1, 2, 3)),
        ("gamma", None),
    ]
    raw = [
        pr(pr_id, name, (author_id, "x"), hours=1)
        for pr_id, (name, author_id) in enumerate(merges)
    ]
    check(
        people.concentration_indices,
        raw * 2,
        [("alpha", 4, 3, 0.375, 1 / 6, 1), ("beta", 3, 3, 1 / 3, 0.0, 2)],
    )


def test_retention_counts_calendar_months_across_year_boundary(check):
    creation_events = [(1, -1), (1, 0), (1, 9), (2, -20), (2, 70), (3, 0), (None, -50)]
    raw = [
        pr(pr_id, author=(author_id, "x"), created=timestamp_at(day))
        for pr_id, (author_id, day) in enumerate(creation_events)
    ]
    december_cohort = [
        (date(2023, 12, 1), *row)
        for row in [(0, 2, 2, 100.0), (1, 1, 2, 50.0), (3, 1, 2, 50.0)]
    ]
    check(
        people.contributor_retention,
        raw,
        [*december_cohort, (date(2024, 1, 1), 0, 1, 1, 100.0)],
    )


def test_aliases_are_linked_transitively_by_non_null_logins(check):
    authors = [
        (3, "x"),
        (2, "x"),
        (2, "y"),
        (1, "y"),
        (4, "X"),
        (5, None),
        (6, None),
        (None, "X"),
    ]
    expected = [
        (1, 1, 3, 2),
        (2, 1, 3, 2),
        (3, 1, 3, 2),
        (4, 4, 1, 1),
        (5, 5, 1, 0),
        (6, 6, 1, 0),
    ]
    check(
        people.author_alias_groups,
        [pr(1, author=author) for author in authors],
        expected,
    )


def test_repository_communities_ignore_links_from_bots_and_unmerged_prs(check):
    raw = [pr(1, "beta", hours=1), pr(2, "Zeta", hours=1), pr(3, "alpha")]
    raw += [pr(4, name, hours=1, user=make_user(2, None)) for name in ("beta", "gamma")]
    raw += [
        pr(5, name, hours=1, user=make_user(3, "Bot")) for name in ("alpha", "gamma")
    ]
    expected = [
        ("alpha", "alpha", 1, 0),
        *((name, "Zeta", 3, 2) for name in ("Zeta", "beta", "gamma")),
    ]
    check(people.repository_communities, raw, expected)


def test_influence_on_star_graph_matches_closed_form(check):
    def compute_hub_score(iterations):
        limit = (0.15 + 0.85 * 3) / 1.85
        return limit + (1 - limit) * (-0.85) ** iterations

    raw = [pr(pr_id, hours=1) for pr_id in (1, 2, 3, 3)] + [
        pr(4, author=(2, "b"), hours=1),
        pr(5, author=(3, "c")),
    ]
    expected = [
        ("author", name, (0.15 + 0.85 * share * compute_hub_score(19)) / 3)
        for name, share in (("1", 0.75), ("2", 0.25))
    ]
    check(
        people.contributor_influence,
        raw,
        [*expected, ("repository", "alpha", compute_hub_score(20) / 3)],
    )


def test_state_history_breaks_timestamp_ties_by_latest_record_and_tracks_reopening(
    check,
):
    states = [(0, "open"), (1, "open"), (2, "open"), (2, "closed"), (3, "open")]
    updates = [
        make_pr_update(record_id, 1, updated_at=timestamp_at(day), state=state)
        for record_id, (day, state) in enumerate(states)
    ]
    updates += [make_pr_update(9, 1, hours=96, state="open")] * 2
    expected = [
        (timestamp_at(0), timestamp_at(2), "open", 2),
        (timestamp_at(2), timestamp_at(3), "closed", 1),
        (timestamp_at(3), timestamp_at(4), "open", 1),
    ]
    expected += [(timestamp_at(4), None, "merged", 1)]
    check(
        changes.pr_state_history,
        [],
        [(1, *row) for row in expected],
        pr_updates=updates[::-1],
    )


def test_deduplication_keeps_whole_rows_and_applies_tiebreakers_in_order(check):
    raw = [
        pr(1, hours=1),
        pr(1, title=None, updated_at=timestamp_at(1)),
        pr(2, "zulu"),
        pr(2, hours=0),
    ]
    raw += [
        pr(3, "Zeta", (9, "z")),
        pr(3),
        pr(3),
        pr(4, author=None, title="z"),
        pr(4, author=(-5, None)),
    ]
    expected = [
        (1, None, 1, None, 2),
        (2, "PR 2", 1, BASE_TIME, 2),
        (3, "PR 3", 1, None, 3),
        (4, "PR 4", -5, None, 2),
    ]
    check(
        changes.deduplicate_pull_requests,
        raw,
        expected,
        ["pr_id", "pr_title", "author_id", "merged_at", "copies"],
    )


def test_cap_is_inclusive_and_null_logins_count_only_in_share_denominator(check):
    raw = [
        pr(i, author=(i, f"u{i}"), hours=hours)
        for i, hours in enumerate([12, 12.01, 18, 120, 120.01], 1)
    ]
    raw += [pr(6, author=None, hours=1), pr(7, "other", (1, None), hours=1)]
    expected = [
        (12, 2, 12.0, 50.0),
        *((cap, 4, 12.005, 75.0) for cap in range(18, 120, 6)),
        (120, 5, 12.01, 60.0),
    ]
    check(dashboard.cap_sensitivity, raw, expected)


def test_quality_checks_count_rows_per_issue_type(check):
    raw = [pr(1, hours=0)] * 2 + [
        pr(2, author=None, hours=-1),
        pr(5, "Alpha", (1, None)),
    ]
    raw += [
        pr(3, author=(2, "b"), closed_at=BASE_TIME),
        pr(4, author=(2, "b"), state="closed"),
    ]
    check(
        warehouse.mart_quality_checks,
        raw,
        [("alpha", True, 5, 1, 1, 2, 1, 2), ("Alpha", False, 1, 0, 0, 1, 0, 0)],
    )


def test_reconciliation_skips_null_fields_and_flags_extras_only_within_snapshot_time_range(
    check,
):
    def make_snapshot(name, *prs):
        return {
            "repository_name": name,
            "saved_at": timestamp_at(5),
            "content": json.dumps(list(map(api_object, prs))),
        }

    fact_rows = [
        pr(1),
        pr(2, title=None),
        pr(3),
        pr(4, hours=2),
        pr(6),
        pr(7, created=timestamp_at(5)),
        pr(8, created=timestamp_at(5, 1)),
    ]
    fact_rows += [
        pr(9, "beta", created=timestamp_at(1)),
        pr(10, "gamma", created=timestamp_at(1)),
    ]
    snapshots = [
        make_snapshot(
            "alpha",
            pr(1, hours=1),
            pr(2),
            pr(3, title="earlier"),
            pr(3, title=None),
            pr(4, hours=1),
            pr(5),
        ),
        make_snapshot("beta", pr(11), pr(12, number="unreadable on purpose")),
        make_snapshot("gamma"),
    ]
    discrepancies = [
        (1, "stale", BASE_TIME, timestamp_at(0, 1)),
        (2, "conflict", BASE_TIME, BASE_TIME),
        (5, "missing", None, BASE_TIME),
    ]
    discrepancies += [(7, "extra", timestamp_at(5), None)]
    check(
        changes.reconcile_fact,
        fact_rows,
        [("alpha", *row) for row in discrepancies],
        raw_snapshots=snapshots,
    )
