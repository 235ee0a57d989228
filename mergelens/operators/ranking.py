"""Skew-resistant ranks and running totals that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergelens.functions.numbers import quotient_up
from mergelens.operators.joins import lookup
from mergelens.session import checkpoint, get_parallelism


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so each upstream partition sends at most ``k``
    rows per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top_rows.withColumn("rank", F.col("rank").cast("long"))


def top_k_with_total(
    df: DataFrame, keys: Sequence[str], amount_col: str, tiebreaker: Column, k: int
) -> DataFrame:
    """Return ``top_k`` by descending ``amount_col``, with that column's ``total`` over the whole group."""
    totals = df.groupBy(*keys).agg(F.sum(amount_col).alias("total"))
    return top_k(df, keys, [F.desc(amount_col), tiebreaker], k).join(totals, list(keys))


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """Add each amount's per-group running total as ``<name>`` and its group total as ``<name>_total``.

    Rows are range-partitioned evenly, regardless of group size, and summed within each partition.
    Groups that span partitions then get their subtotals from the other partitions added as offsets.
    Only a partition's first and last group can span, so there are at most two offset rows per partition
    and they are safe to broadcast. The checkpoint ensures both sums see the same partition boundaries.
    Amounts must not be null.
    """
    partitioned_df = checkpoint(
        df.withColumns(amounts)
        .repartitionByRange(*keys, *order_by)
        .withColumn("_slice", F.spark_partition_id())
    )
    group_window = Window.partitionBy(*keys)
    partition_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    offset_exprs, total_exprs = {}, {}
    for name in amounts:
        running_offset_col = f"_before_{name}"
        total_offset_col = f"_elsewhere_{name}"
        offset_exprs[running_offset_col] = F.sum(name).over(
            group_window.orderBy("_slice")
        ) - F.col(name)
        offset_exprs[total_offset_col] = F.sum(name).over(group_window) - F.col(name)
        total_exprs[name] = F.sum(name).over(running_window) + F.zeroifnull(
            running_offset_col
        )
        total_exprs[f"{name}_total"] = F.sum(name).over(full_window) + F.zeroifnull(
            total_offset_col
        )

    offsets_df = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .withColumns({**offset_exprs, "_slices": F.count("*").over(group_window)})
        .filter(F.col("_slices") > 1)
        .select(*keys, "_slice", *offset_exprs)
    )
    repartitioned_df = partitioned_df.repartitionById(
        get_parallelism(df.sparkSession), "_slice"
    )
    joined_df = lookup(
        repartitioned_df, F.broadcast(offsets_df), [*keys, "_slice"], "left"
    )
    return joined_df.withColumns(total_exprs).drop("_slice", *offset_exprs)


def group_by_amount(
    members: DataFrame, keys: Sequence[str], amount_col: str
) -> DataFrame:
    """Bucket each group's members by their positive ``amount_col`` value, accumulating in descending order.

    A group whose amounts sum to N has fewer than sqrt(2N) buckets, so concentration metrics can be
    computed without ranking individual members. Each bucket has ``amount``, ``members``,
    ``members_ahead``, ``amount_ahead``, ``group_members`` and ``group_amount``.
    """
    window = Window.partitionBy(*keys).orderBy(F.desc("amount"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_total = F.col("amount") * F.col("members")
    return (
        members.groupBy(*keys, F.col(amount_col).alias("amount"))
        .agg(F.count("*").alias("members"))
        .withColumns(
            {
                "members_ahead": F.coalesce(
                    F.sum("members").over(preceding_window), F.lit(0)
                ),
                "amount_ahead": F.coalesce(
                    F.sum(bucket_total).over(preceding_window), F.lit(0)
                ),
                "group_members": F.sum("members").over(full_window),
                "group_amount": F.sum(bucket_total).over(full_window),
            }
        )
    )


def top_k_amount(k: int) -> Column:
    """Return the amount in each ``group_by_amount`` bucket that belongs to the group's top ``k`` members."""
    members_in_top_k = F.greatest(
        F.least(F.col("members"), k - F.col("members_ahead")), F.lit(0)
    )
    return members_in_top_k * F.col("amount")


def min_members_for_share(percent: int) -> Column:
    """Aggregate ``group_by_amount`` output to the fewest members needed to reach ``percent`` of the total."""
    shortfall = F.col("group_amount") * percent - F.col("amount_ahead") * 100
    members_needed = F.least(
        F.col("members"), quotient_up(shortfall, F.col("amount") * 100)
    )
    return F.sum(F.when(shortfall > 0, members_needed).otherwise(0))
