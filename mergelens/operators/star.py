"""The star schema: a pull request fact table with repository and author dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergelens.operators.joins import lookup, filter_registered
from mergelens.schemas import FACT_COLUMNS

MART_COLUMNS = {
    "dim_repositories": (
        "repository_id",
        "repository_name",
        "full_name",
        "tracked_since",
    ),
    "dim_authors": ("author_id", "author_username", "first_seen_at"),
    "fact_pull_requests": FACT_COLUMNS,
}


def dim_repositories(staged_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Return each staged repository's earliest pull request time, plus its key and full name if registered."""
    return (
        staged_df.groupBy("repository_name")
        .agg(F.min("created_at").alias("tracked_since"))
        .join(registry_df, "repository_name", "left")
        .select(*MART_COLUMNS["dim_repositories"])
    )


def dim_authors(staged_df: DataFrame) -> DataFrame:
    """Build the author dimension with the earliest pull request time per author id and login.

    The grain is (id, login), so a renamed author has one row per login, including a null login.
    """
    return (
        staged_df.filter(F.col("author_user_id").isNotNull())
        .groupBy(F.col("author_user_id").alias("author_id"), "author_username")
        .agg(F.min("created_at").alias("first_seen_at"))
    )


def with_repository_key(df: DataFrame, repositories_df: DataFrame) -> DataFrame:
    """Add ``repository_id``, which is null for unregistered repositories. No rows are dropped or duplicated."""
    keys_df = repositories_df.select("repository_name", "repository_id")
    return lookup(df, keys_df, ["repository_name"], "left")


def fact_pull_requests(staged_df: DataFrame, repositories_df: DataFrame) -> DataFrame:
    """Build one fact row per staged row, with the repository key from the registry or repository dimension."""
    fact_df = staged_df.withColumnRenamed("author_user_id", "author_id")
    return with_repository_key(fact_df, repositories_df).select(*FACT_COLUMNS)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for a small set of tables, including empty ones."""
    count_dfs = (
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, count_dfs)


@dataclass(frozen=True)
class StarSchema:
    """The three marts, with the joins and aggregations used by reports.

    Facts join to authors on the id only, so rows without an author are dropped and a renamed
    author's rows fan out to one per login. ``contributors.top_contributors_by_id`` avoids this
    double counting, and ``quality.mart_quality_checks`` measures it.
    """

    dim_repositories: DataFrame
    dim_authors: DataFrame
    fact_pull_requests: DataFrame

    @classmethod
    def build(cls, staged_df: DataFrame, registry_df: DataFrame) -> StarSchema:
        """Build the marts with their stored schemas."""
        return cls(
            dim_repositories(staged_df, registry_df),
            dim_authors(staged_df),
            fact_pull_requests(staged_df, registry_df),
        )

    @classmethod
    def ad_hoc(cls, staged_df: DataFrame, registry_df: DataFrame) -> StarSchema:
        """Build unmaterialized marts for reporting directly from staging rows.

        Reports aggregate by repository name before joining the dimension, so the fact table omits
        the repository key to avoid a row-level join.
        """
        fact_df = staged_df.withColumnRenamed("author_user_id", "author_id").drop(
            "author_username"
        )
        return cls(registry_df, dim_authors(staged_df), fact_df)

    def tables(self) -> dict[str, DataFrame]:
        """Return the marts keyed by table name."""
        return {name: getattr(self, name) for name in MART_COLUMNS}

    def restricted_to(self, repository_names: Sequence[str] | None) -> StarSchema:
        """Filter the fact table to the given repositories. ``None`` keeps all rows; an empty list keeps none."""
        if repository_names is None:
            return self
        is_selected = F.col("repository_name").isin(list(repository_names))
        return replace(
            self, fact_pull_requests=self.fact_pull_requests.filter(is_selected)
        )

    def registered(self, df: DataFrame) -> DataFrame:
        """Return the rows whose repository has a key in the dimension."""
        return filter_registered(df, self.dim_repositories)

    def registered_facts(self) -> DataFrame:
        """Return fact rows for registered repositories, skipping the join if ``repository_id`` is present."""
        fact_df = self.fact_pull_requests
        if "repository_id" in fact_df.columns:
            return fact_df.filter(F.col("repository_id").isNotNull())
        return self.registered(fact_df)

    def registered_sums(
        self, df: DataFrame, keys: Sequence[str], amount: Column, alias: str
    ) -> DataFrame:
        """Sum ``amount`` by ``keys`` over the given fact rows, for registered repositories only.

        Facts without ``repository_id`` are pre-aggregated per repository before joining the dimension.
        """
        if "repository_id" in df.columns:
            return (
                df.filter(F.col("repository_id").isNotNull())
                .groupBy(*keys)
                .agg(F.sum(amount).alias(alias))
            )
        pre_agg_keys = list(dict.fromkeys(["repository_name", *keys]))
        sums_df = self.registered(
            df.groupBy(pre_agg_keys).agg(F.sum(amount).alias(alias))
        )
        return (
            sums_df
            if "repository_name" in keys
            else sums_df.groupBy(*keys).agg(F.sum(alias).alias(alias))
        )

    def under_each_login(self, df: DataFrame) -> DataFrame:
        """Join on ``author_id`` to add ``author_username``, repeating each row for every login of its author."""
        return df.join(
            self.dim_authors.select("author_id", "author_username"), "author_id"
        )

    def renamed_authors(self) -> DataFrame:
        """Return the author ids with more than one login, with the count in ``logins``."""
        login_counts_df = self.dim_authors.groupBy("author_id").agg(
            F.count("*").alias("logins")
        )
        return login_counts_df.filter(F.col("logins") > 1)

    def with_login_weight(self, df: DataFrame) -> DataFrame:
        """Add a ``logins`` weight equal to the ``under_each_login`` fan-out, for metrics that ignore the login.

        The lookup side contains only renamed authors, a small fraction of all authors.
        """
        authored_df = df.filter(F.col("author_id").isNotNull())
        return lookup(
            authored_df, self.renamed_authors(), ["author_id"], "left"
        ).fillna(1, "logins")

    def count_by_login(
        self, df: DataFrame, keys: Sequence[str], alias: str
    ) -> DataFrame:
        """Count ``under_each_login`` rows by ``keys`` and login, pre-aggregating before the join."""
        return self.sum_by_login(
            df.groupBy(*keys, "author_id").agg(F.count("*").alias(alias)), keys, alias
        )

    def sum_by_login(
        self, df: DataFrame, keys: Sequence[str], column: str
    ) -> DataFrame:
        """Re-aggregate totals by ``keys`` and ``author_id`` into totals by ``keys`` and login."""
        return (
            self.under_each_login(df)
            .groupBy(*keys, "author_username")
            .agg(F.sum(column).alias(column))
        )
