"""Author-repository graph analysis: aliases, contributor overlap, communities and PageRank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergelens.functions.numbers import quotient_up
from mergelens.operators.components import with_component
from mergelens.operators.joins import lookup
from mergelens.operators.staging import flatten
from mergelens.session import checkpoint, get_parallelism, materialize_as_parquet

_ITERATIONS_PER_CHECKPOINT = 5


def _with_contributor(raw_df: DataFrame) -> DataFrame:
    """Flatten raw records and add ``contributor``: the author id for non-bot merges, otherwise null."""
    is_contribution = F.col("is_merged") & ~F.col("user.type").eqNullSafe("Bot")
    return flatten(raw_df).withColumn(
        "contributor", F.when(is_contribution, F.col("author_id"))
    )


def _get_contributions(raw_df: DataFrame) -> DataFrame:
    return _with_contributor(raw_df).filter(
        F.col("is_merged") & F.col("contributor").isNotNull()
    )


def _find_connected_groups(df: DataFrame, member_col: str, link_col: str) -> DataFrame:
    """Return each member with its connected component's ``smallest`` member and ``members`` and ``links`` counts.

    Members that share a non-null link are connected to the smallest of them, the link's hub. This star
    topology needs one edge per member instead of one per pair. Each link is counted once, at its hub.
    """
    memberships = materialize_as_parquet(
        df.select(F.col(member_col).alias("a"), link_col).distinct(), "memberships"
    )
    linked = memberships.filter(F.col(link_col).isNotNull())
    hubs = linked.groupBy(link_col).agg(
        F.min("a").alias("b"), F.count("*").alias("size")
    )
    edges = lookup(linked, hubs.filter(F.col("size") > 1), [link_col])

    members = (
        memberships.select("a", F.lit(0).alias("links"))
        .union(hubs.select("b", F.lit(1)))
        .groupBy("a")
        .agg(F.sum("links").alias("links"))
    )
    labelled = checkpoint(with_component(members, "a", edges))
    component_stats = labelled.groupBy("component").agg(
        F.min("a").alias("smallest"),
        F.count("*").alias("members"),
        F.sum("links").alias("links"),
    )
    return lookup(labelled.drop("links"), component_stats, ["component"]).drop(
        "component"
    )


def author_alias_groups(raw_df: DataFrame) -> DataFrame:
    """Group the author ids that login-based reports conflate because of renamed or reused logins."""
    authored_prs = flatten(raw_df).filter(F.col("author_id").isNotNull())
    groups = _find_connected_groups(authored_prs, "author_id", "author_username")
    return groups.toDF("author_id", "group_id", "group_authors", "group_logins")


def repository_communities(raw_df: DataFrame) -> DataFrame:
    """Group repositories into connected components linked by shared human contributors."""
    groups = _find_connected_groups(
        _with_contributor(raw_df), "repository_name", "contributor"
    )
    return groups.toDF(
        "repository_name", "community", "community_size", "community_authors"
    )


def _group_by_repository_set(memberships: DataFrame) -> DataFrame:
    """Return one representative ``contributor`` per distinct set of two or more ``repositories``.

    ``authors`` counts the contributors with that set; mirrors and forks make duplicates common. Sets are
    compared by a 128-bit fingerprint to avoid collecting any of them in a single task.
    """
    fingerprint_cols = (
        F.bit_xor(F.xxhash64(F.lit(half), "repository_name")).alias(half)
        for half in ("high", "low")
    )
    return (
        memberships.groupBy("contributor")
        .agg(F.count("*").alias("repositories"), *fingerprint_cols)
        .filter(F.col("repositories") > 1)
        .groupBy("repositories", "high", "low")
        .agg(F.min("contributor").alias("contributor"), F.count("*").alias("authors"))
    )


def shared_contributors(raw_df: DataFrame, tile_size: int = 256) -> DataFrame:
    """Return repository pairs that share human contributors, with the shared count and Jaccard similarity.

    This is a sparse matrix product: the self-join is on contributor, so it only generates pairs that
    count toward the result. To limit skew, a highly active contributor's repositories are hashed into
    tiles of about ``tile_size``. Each pair of tiles is a separate join key, which spreads that
    contributor across tasks.
    """
    memberships = materialize_as_parquet(
        _get_contributions(raw_df).select("repository_name", "contributor").distinct(),
        "memberships",
    )
    team_sizes = memberships.groupBy("repository_name").agg(F.count("*").alias("team"))
    num_tiles = quotient_up(F.col("repositories"), tile_size).alias("tiles")
    tile_counts = _group_by_repository_set(memberships).select(
        "contributor", "authors", num_tiles
    )
    tiled = lookup(
        lookup(memberships, tile_counts, ["contributor"]),
        team_sizes,
        ["repository_name"],
    )

    repository = F.struct("repository_name", "team")
    tile_id = F.pmod(F.xxhash64("repository_name"), F.col("tiles"))
    row_tiles = tiled.select(
        "contributor",
        "authors",
        tile_id.alias("row"),
        F.explode(F.sequence(tile_id, F.col("tiles") - 1)).alias("column"),
        repository.alias("one"),
    )
    column_tiles = tiled.select(
        "contributor",
        F.explode(F.sequence(F.lit(0), tile_id)).alias("row"),
        tile_id.alias("column"),
        repository.alias("other"),
    )
    union_size = F.col("a.team") + F.col("b.team") - F.col("shared_authors")
    # Set the partition count explicitly: the join fans out too much to size its tasks by their input.
    join_keys = ["contributor", "row", "column"]
    num_partitions = get_parallelism(raw_df.sparkSession)
    return (
        row_tiles.repartition(num_partitions, *join_keys)
        .join(
            column_tiles.repartition(num_partitions, *join_keys).hint("merge"),
            join_keys,
        )
        .filter((F.col("row") < F.col("column")) | (F.col("one") < F.col("other")))
        .groupBy(
            F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")
        )
        .agg(F.sum("authors").alias("shared_authors"))
        .select(
            F.col("a.repository_name").alias("repository_a"),
            F.col("b.repository_name").alias("repository_b"),
            "shared_authors",
            (F.col("shared_authors") / union_size).alias("jaccard"),
        )
    )


def _build_indexed_graph(
    raw_df: DataFrame, edges_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes, each with a numeric id and salt count (``salts``), and the edges in both directions."""
    weights = materialize_as_parquet(
        _get_contributions(raw_df)
        .groupBy(
            F.col("repository_name").alias("repository"),
            F.col("contributor").cast("string").alias("author"),
        )
        .agg(F.count_distinct("pr_id").alias("weight")),
        "weights",
    )
    node_types = ("author", "repository")
    nodes = materialize_as_parquet(
        weights.unpivot("weight", node_types, "node_type", "node_name")
        .groupBy("node_type", "node_name")
        .agg(
            F.sum("weight").alias("total"),
            F.ceil(F.count("*") / edges_per_task).alias("salts"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    for node_type in node_types:
        node_struct = F.struct("node", "total", "salts").alias(f"{node_type}_node")
        node_lookup = nodes.filter(F.col("node_type") == node_type).select(
            F.col("node_name").alias(node_type), node_struct
        )
        weights = lookup(weights, node_lookup, [node_type])

    def build_edge(source: Column, target: Column) -> Column:
        return F.struct(
            source["node"].alias("node"),
            F.pmod(F.xxhash64(target["node"]), source["salts"]).alias("salt"),
            target["node"].alias("neighbour"),
            target["salts"].alias("neighbour_salts"),
            (F.col("weight") / source["total"]).alias("share"),
        )

    author, repository = (F.col(f"{node_type}_node") for node_type in node_types)
    return nodes, weights.select(
        F.inline(
            F.array(build_edge(author, repository), build_edge(repository, author))
        )
    )


def run_pagerank_iteration(
    edges: DataFrame, scores: DataFrame, damping: float
) -> DataFrame:
    """Run one PageRank iteration, shuffling only the partial sums and, if ``edges`` is salted, the scores."""
    if "salt" in edges.columns:
        scores = scores.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
        )
    return (
        edges.join(
            scores.hint("shuffle_hash"),
            [name for name in ("node", "salt") if name in edges.columns],
        )
        .groupBy(F.col("neighbour").alias("node"))
        .agg(
            (1 - damping + damping * F.sum(F.col("score") * F.col("share"))).alias(
                "score"
            ),
            F.max("neighbour_salts").alias("salts"),
        )
    )


def contributor_influence(
    raw_df: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_task: int = 500_000,
) -> DataFrame:
    """Compute PageRank for contributors and repositories, with edges weighted by merged pull requests.

    Edges are partitioned once and cached. They are backed by Parquet, so losing an executor recomputes
    only its partitions. Nodes with more than ``edges_per_task`` edges are salted across partitions.
    Scores are scaled by the node count N while iterating, so N is needed only for the final normalization.
    """
    nodes, edges = _build_indexed_graph(raw_df, edges_per_task)
    num_nodes, is_skewed = nodes.agg(F.count("*"), F.max("salts") > 1).first()
    edges = materialize_as_parquet(edges if is_skewed else edges.drop("salt"), "edges")
    num_partitions = int(raw_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = edges.repartition(
        num_partitions, *(["node", "salt"] if is_skewed else ["node"])
    ).persist()
    try:
        # Spark only knows a cached table's partitioning once the cache is materialized.
        edges.count()
        scores = nodes.select("node", F.lit(1.0).alias("score"), "salts")
        for iteration in range(1, iterations + 1):
            scores = run_pagerank_iteration(edges, scores, damping)
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize_as_parquet(scores, "scores")
    finally:
        edges.unpersist()
    return nodes.join(scores, "node").select(
        "node_type", "node_name", (F.col("score") / num_nodes).alias("score")
    )
