"""Contributor metrics. Authors are identified by id, regardless of login changes.

Arguments named ``latest`` take the result of ``versions.get_latest_authorship`` or ``get_latest_versions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mergelens.functions.numbers import percentage
from mergelens.functions.times import month_start
from mergelens.operators.joins import lookup, filter_registered
from mergelens.operators.ranking import (
    min_members_for_share,
    group_by_amount,
    top_k_with_total,
)
from mergelens.operators.staging import flatten
from mergelens.operators.versions import max_row_per_key
from mergelens.session import checkpoint

_REPOSITORY_KEY = ["repository_name"]


def merges_by_author(latest: DataFrame) -> DataFrame:
    """Count ``merged_prs`` per repository and author, excluding null authors."""
    merged = latest.filter(F.col("is_merged") & F.col("author_id").isNotNull())
    return merged.groupBy("repository_name", "author_id").agg(
        F.count("*").alias("merged_prs")
    )


def _filter_known_authors(raw: DataFrame) -> DataFrame:
    has_author = F.col("author_id").isNotNull() & F.col("author_username").isNotNull()
    return flatten(raw).filter(has_author)


def author_login_history(raw: DataFrame) -> DataFrame:
    """Return each author's logins with first and last update times, flagging the most recent as current."""
    history = checkpoint(
        _filter_known_authors(raw)
        .groupBy("author_id", "author_username")
        .agg(
            F.min("updated_at").alias("first_update_at"),
            F.max("updated_at").alias("last_update_at"),
            F.count_distinct("pr_id").alias("prs"),
        )
    )
    current_logins = max_row_per_key(
        history, ["author_id"], ["last_update_at", "author_username"]
    ).select("author_id", F.col("author_username").alias("current_login"))
    is_current = (F.col("author_username") == F.col("current_login")).alias(
        "is_current"
    )
    return lookup(history, current_logins, ["author_id"]).select(
        *history.columns, is_current
    )


def get_current_logins(raw: DataFrame) -> DataFrame:
    """Return each author's most recent login, breaking ties by the login that sorts last."""
    latest_records = max_row_per_key(
        _filter_known_authors(raw), ["author_id"], ["updated_at", "author_username"]
    )
    return latest_records.select("author_id", "author_username")


def top_contributors_by_id(
    latest: DataFrame, logins: DataFrame, repositories: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` authors by merge count per registered repository, counting each merge once.

    ``logins`` maps each author to a display name, as returned by ``get_current_logins``.
    """
    top_authors = top_k_with_total(
        merges_by_author(latest), _REPOSITORY_KEY, "merged_prs", F.asc("author_id"), k
    )
    return lookup(
        filter_registered(top_authors, repositories), logins, ["author_id"], "left"
    ).select(
        "repository_name",
        "author_id",
        "author_username",
        "merged_prs",
        percentage(F.col("merged_prs"), F.col("total")).alias("pct_of_repo_merges"),
        F.col("rank").alias("author_rank"),
    )


def concentration_indices(latest: DataFrame) -> DataFrame:
    """Compute contributor concentration per repository: Herfindahl index, Gini index and bus factor.

    The Gini index sums pairwise differences without a self-join: each author's count is added once
    per lower-ranked author and subtracted once per higher-ranked author.
    """
    members = F.col("members")
    amount = F.col("amount").cast("double")
    members_below = F.col("group_members") - F.col("members_ahead") - members
    pairwise_diff_sum = F.sum(
        members * amount * (members_below - F.col("members_ahead"))
    )
    merge_count = F.max("group_amount")
    author_count = F.max("group_members")
    return (
        group_by_amount(merges_by_author(latest), _REPOSITORY_KEY, "merged_prs")
        .groupBy(*_REPOSITORY_KEY)
        .agg(
            merge_count.alias("merged_prs"),
            author_count.alias("authors"),
            (F.sum(members * amount * amount) / merge_count / merge_count).alias(
                "herfindahl"
            ),
            (pairwise_diff_sum / author_count / merge_count).alias("gini"),
            min_members_for_share(50).alias("bus_factor"),
        )
    )


def contributor_retention(raw: DataFrame) -> DataFrame:
    """Compute the share of each monthly cohort of first-time authors that opens pull requests in later months.

    The per-author and per-cohort windows hold at most one row per month, so their size is bounded.
    """
    active_months = (
        flatten(raw)
        .filter(F.col("author_id").isNotNull())
        .select("author_id", month_start(F.col("created_at")).alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("author_id"))
        )
    )
    year_diff = F.year("month") - F.year("cohort_month")
    months_since = 12 * year_diff + F.month("month") - F.month("cohort_month")
    return (
        active_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_authors"))
        .withColumn(
            "cohort_size",
            F.max("active_authors").over(Window.partitionBy("cohort_month")),
        )
        .withColumn(
            "retention_pct", percentage(F.col("active_authors"), F.col("cohort_size"))
        )
    )
