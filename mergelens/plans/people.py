"""Contributor analytics: login history, concentration, retention and network analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mergelens.operators import contributors, networks
from mergelens.operators.versions import get_latest_authorship
from mergelens.plans.changes import ALL_VERSIONS_CTES
from mergelens.plans.common import (
    FLAT_CTE,
    IS_REGISTERED_SQL,
    LATEST_CTES,
    read_raw,
    read_registry,
)
from mergelens.sources.inputs import read_input

_MERGES_BY_AUTHOR_CTES = f"""{LATEST_CTES},
merges AS (
    SELECT repository_name, author_id, count(*) AS merged_prs
    FROM latest WHERE is_merged AND author_id IS NOT NULL GROUP BY ALL
)"""

_CONTRIBUTIONS_CTES = f"""{FLAT_CTE},
contributions AS (
    SELECT repository_name, author_id, count(DISTINCT pr_id) AS weight FROM flat
    WHERE is_merged AND author_id IS NOT NULL AND author_type IS DISTINCT FROM 'Bot' GROUP BY ALL
)"""

# Find the connected components of ``memberships``, label each by its smallest member and count its members and links.
_CONNECTED_GROUPS_CTES = """
reach(member, other) AS (
    SELECT member, member FROM memberships
    UNION
    SELECT b.member, reach.other
    FROM reach JOIN memberships a USING (member) JOIN memberships b USING (link)
    WHERE reach.other < b.member
),
labels AS (SELECT member, min(other) AS smallest FROM reach GROUP BY member),
sizes AS (
    SELECT smallest, count(DISTINCT member) AS members, count(DISTINCT link) AS links
    FROM labels JOIN memberships USING (member) GROUP BY smallest
)"""


def author_login_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the logins each author id has used and flag the current one."""
    updates = read_input(spark, data_dir, "pr_updates")
    all_versions = read_raw(spark, data_dir).unionByName(
        updates, allowMissingColumns=True
    )
    return contributors.author_login_history(all_versions)


AUTHOR_LOGIN_HISTORY_SQL = f"""
WITH {ALL_VERSIONS_CTES}
SELECT author_id, author_username, min(updated_at) AS first_update_at, max(updated_at) AS last_update_at,
    count(DISTINCT pr_id) AS prs,
    row_number() OVER (PARTITION BY author_id ORDER BY max(updated_at) DESC, author_username DESC) = 1
        AS is_current
FROM seen WHERE author_id IS NOT NULL AND author_username IS NOT NULL GROUP BY author_id, author_username
"""


def top_contributors_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's top five authors, deduplicating renamed authors and refetched records."""
    return contributors.top_contributors_by_id(
        get_latest_authorship(read_raw(spark, data_dir)),
        contributors.get_current_logins(read_raw(spark, data_dir)),
        read_registry(spark, data_dir),
    )


TOP_CONTRIBUTORS_BY_ID_SQL = f"""
WITH {_MERGES_BY_AUTHOR_CTES},
logins AS (
    SELECT author_id, last(author_username ORDER BY updated_at, author_username) AS author_username
    FROM flat WHERE author_username IS NOT NULL GROUP BY author_id
)
SELECT repository_name, author_id, author_username, merged_prs,
    merged_prs / sum(merged_prs) OVER (PARTITION BY repository_name) * 100 AS pct_of_repo_merges,
    row_number() OVER (PARTITION BY repository_name ORDER BY merged_prs DESC, author_id) AS author_rank
FROM merges LEFT JOIN logins USING (author_id) WHERE {IS_REGISTERED_SQL} QUALIFY author_rank <= 5
"""


def concentration_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contributor concentration per repository: Herfindahl index, Gini index and bus factor."""
    return contributors.concentration_indices(
        get_latest_authorship(read_raw(spark, data_dir))
    )


CONCENTRATION_INDICES_SQL = f"""
WITH {_MERGES_BY_AUTHOR_CTES},
compared AS (
    SELECT repository_name, own.merged_prs AS x, sum(other.merged_prs)::BIGINT AS total,
        sum(abs(own.merged_prs - other.merged_prs)) AS differences,
        coalesce(sum(other.merged_prs) FILTER (
            (other.merged_prs, other.author_id) > (own.merged_prs, own.author_id)), 0) AS ahead
    FROM merges own JOIN merges other USING (repository_name)
    GROUP BY repository_name, own.author_id, own.merged_prs
)
SELECT repository_name, total AS merged_prs, count(*) AS authors, sum(x * x) / total / total AS herfindahl,
    sum(differences) / 2 / count(*) / total AS gini, count(*) FILTER (2 * ahead < total) AS bus_factor
FROM compared GROUP BY repository_name, total
"""


def contributor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for monthly cohorts of first-time authors, based on pull requests opened."""
    return contributors.contributor_retention(read_raw(spark, data_dir))


CONTRIBUTOR_RETENTION_SQL = f"""
WITH {FLAT_CTE},
cohorts AS (
    SELECT author_id, date_trunc('month', min(created_at))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM flat WHERE author_id IS NOT NULL GROUP BY author_id
)
SELECT cohort_month, date_diff('month', cohort_month, created_at::DATE)::INTEGER AS months_since,
    count(DISTINCT author_id) AS active_authors, cohort_size,
    active_authors / cohort_size * 100 AS retention_pct
FROM flat JOIN cohorts USING (author_id) GROUP BY cohort_month, months_since, cohort_size
"""


def shared_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repository pairs that share human contributors, with their Jaccard similarity."""
    return networks.shared_contributors(read_raw(spark, data_dir))


SHARED_CONTRIBUTORS_SQL = f"""
WITH {_CONTRIBUTIONS_CTES},
teams AS (SELECT *, count(*) OVER (PARTITION BY repository_name) AS team FROM contributions)
SELECT a.repository_name AS repository_a, b.repository_name AS repository_b, count(*) AS shared_authors,
    count(*) / (a.team + b.team - count(*)) AS jaccard
FROM teams a JOIN teams b USING (author_id) WHERE a.repository_name < b.repository_name
GROUP BY a.repository_name, b.repository_name, a.team, b.team
"""


def author_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of author ids linked by renames and reused logins."""
    return networks.author_alias_groups(read_raw(spark, data_dir))


AUTHOR_ALIAS_GROUPS_SQL = f"""
WITH RECURSIVE {FLAT_CTE},
memberships AS (
    SELECT DISTINCT author_id AS member, author_username AS link FROM flat WHERE author_id IS NOT NULL
),
{_CONNECTED_GROUPS_CTES}
SELECT member AS author_id, smallest AS group_id, members AS group_authors, links AS group_logins
FROM labels JOIN sizes USING (smallest)
"""


def repository_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of repositories linked by shared human contributors."""
    return networks.repository_communities(read_raw(spark, data_dir))


REPOSITORY_COMMUNITIES_SQL = f"""
WITH RECURSIVE {_CONTRIBUTIONS_CTES},
memberships AS (
    SELECT repository_name AS member, author_id AS link FROM contributions
    UNION SELECT repository_name, NULL FROM flat
),
{_CONNECTED_GROUPS_CTES}
SELECT member AS repository_name, smallest AS community, members AS community_size,
    links AS community_authors
FROM labels JOIN sizes USING (smallest)
"""


def contributor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for authors and repositories in the graph of merged contributions."""
    return networks.contributor_influence(read_raw(spark, data_dir))


CONTRIBUTOR_INFLUENCE_SQL = f"""
WITH RECURSIVE {_CONTRIBUTIONS_CTES},
links AS (
    SELECT ['author', author_id::VARCHAR] AS author, ['repository', repository_name] AS repository, weight
    FROM contributions
),
edges AS (
    SELECT node, neighbour, weight / sum(weight) OVER (PARTITION BY node) AS share
    FROM (SELECT author AS node, repository AS neighbour, weight FROM links
          UNION ALL SELECT repository, author, weight FROM links)
),
nodes AS (SELECT node, 1 / count(*) OVER () AS even_share FROM edges GROUP BY node),
scores(iteration, node, score) AS (
    SELECT 0, node, even_share FROM nodes
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15 * any_value(even_share) + 0.85 * sum(score * share)
    FROM scores JOIN edges USING (node) JOIN nodes USING (node)
    WHERE iteration < 20 GROUP BY iteration, neighbour
)
SELECT node[1] AS node_type, node[2] AS node_name, score FROM scores WHERE iteration = 20
"""
