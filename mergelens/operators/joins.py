"""Skew-tolerant joins for data where one repository or author accounts for a large share of the rows.

The registry and both dimensions grow with the data, so nothing is broadcast unconditionally: either
Spark applies its own broadcast threshold, or the size is estimated here first.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergelens.session import checkpoint, materialize_as_parquet

BROADCAST_BYTES = 128 * 1024**2
ROWS_PER_SALT = 1_000_000
MAX_SALTED_KEYS = 100_000
_OVERHEAD_BYTES_PER_ROW = 64


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` using null-safe equality on the join keys.

    Adaptive query execution (AQE) splits a hot key only if the join's shuffles are not reused. If an
    aggregation or window on the same key reuses them, the key stays in one task. A null-safe comparison
    hashes differently from both, so the skew join optimization still applies. Two consecutive lookups
    on the same key do share a shuffle; combine their tables with a regular join first.
    """
    aliases = {key: f"_lookup_{key}" for key in on}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def lookup_nullable_key(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Run a left ``lookup``, salting null-key rows by ``spread_by``. ``table`` must not contain null keys."""
    salted_rows = rows.withColumn(
        "_salt", F.when(F.col(key).isNull(), F.hash(spread_by)).otherwise(F.hash(key))
    )
    return lookup(
        salted_rows, table.withColumn("_salt", F.hash(key)), [key, "_salt"], "left"
    ).drop("_salt")


class KeySalter:
    """Salts the hot keys of ``rows`` based on their row counts, with or without AQE.

    A key with more than ``rows_per_salt`` rows gets one salt per ``rows_per_salt`` rows, rounded up. The hot
    key list is broadcast, so it is limited to the top ``max_salted_keys``; other keys are joined unsalted.
    An instance can be reused across joins, since results do not depend on which keys are salted.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        rows_per_salt: int = ROWS_PER_SALT,
        max_salted_keys: int = MAX_SALTED_KEYS,
    ):
        salt_counts = rows.groupBy(F.xxhash64(key).alias("_hot")).agg(
            F.ceil(F.count("*") / rows_per_salt).alias("_salts")
        )
        top_keys = (
            salt_counts.filter(F.col("_salts") > 1)
            .orderBy(F.desc("_salts"), "_hot")
            .limit(max_salted_keys)
        )
        hot_keys = materialize_as_parquet(top_keys, "hot-keys")
        self._hot = None if hot_keys.isEmpty() else F.broadcast(hot_keys)

    def lookup(
        self,
        rows: DataFrame,
        table: DataFrame,
        key: str,
        spread_by: str,
        how: str = "inner",
    ) -> DataFrame:
        """Run an inner or left ``lookup``, salting hot keys by ``spread_by`` and replicating their ``table`` rows."""
        if self._hot is None:
            return lookup(rows, table, [key], how)

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined = df.join(self._hot, F.xxhash64(key) == F.col("_hot"), "left")
            return joined.withColumn("_salt", salt).drop("_hot", "_salts")

        num_salts = F.coalesce("_salts", F.lit(1))
        salted_rows = add_salt(rows, F.pmod(F.xxhash64(spread_by), num_salts))
        replicated_table = add_salt(
            table, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return lookup(salted_rows, replicated_table, [key, "_salt"], how).drop("_salt")


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: str,
    rows_per_salt: int = ROWS_PER_SALT,
    max_salted_keys: int = MAX_SALTED_KEYS,
) -> DataFrame:
    """Run an inner ``lookup`` with a new ``KeySalter``. This reads ``rows`` twice."""
    return KeySalter(rows, key, rows_per_salt, max_salted_keys).lookup(
        rows, table, key, spread_by
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of a hash table built from ``rows``."""
    row_text = F.concat_ws("", *(F.col(name).cast("string") for name in rows.columns))
    return (
        rows.agg(F.sum(F.octet_length(row_text) + _OVERHEAD_BYTES_PER_ROW)).first()[0]
        or 0
    )


def broadcast_if_small(
    table: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``table`` fits in ``broadcast_bytes``. The table should be cheap to read twice.

    Without the hint, Spark would detect that it is small only after shuffling both sides of the join.
    Larger tables use a regular shuffle join.
    """
    return (
        F.broadcast(table) if _estimate_size_bytes(table) <= broadcast_bytes else table
    )


def skew_safe_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: str,
    broadcast_bytes: int = BROADCAST_BYTES,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner ``lookup`` against a materialized ``table`` of any size, avoiding skew from hot keys.

    The table is broadcast if it is small enough. Otherwise ``rows`` are materialized, counted and salted.
    """
    if _estimate_size_bytes(table) <= broadcast_bytes:
        return lookup(rows, F.broadcast(table), [key])
    return salted_lookup(
        materialize_as_parquet(rows, "looked-up"), table, key, spread_by, rows_per_salt
    )


def build_semi_join_keys(
    keys: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Deduplicate ``keys`` for use in a semi-join that filters a much larger table."""
    return broadcast_if_small(checkpoint(keys.distinct()), broadcast_bytes)


def build_key_range_filter(
    keys: DataFrame, key_name: str, num_buckets: int = 64
) -> Column:
    """Build a pushdown predicate that matches a superset of ``keys``, which must be numeric or strings.

    The key range is split into equal-width buckets, and consecutive non-empty buckets are merged into one
    range. A batch of recent ids with a few old ones therefore does not scan everything in between.
    """
    key = F.col(key_name)
    leading_bytes = F.conv(F.rpad(F.hex(key), 14, "0"), 16, 10)
    numeric_key = (
        leading_bytes if dict(keys.dtypes)[key_name] == "string" else key
    ).cast("double")
    low, high = keys.agg(F.min(numeric_key), F.max(numeric_key)).first()
    bucket = (
        F.lit(0)
        if low == high
        else F.floor((numeric_key - low) / (high - low) * num_buckets)
    )
    bucket_bounds = (
        keys.filter(key.isNotNull())
        .groupBy(bucket.alias("slot"))
        .agg(F.min(key), F.max(key))
    )
    key_ranges = {}
    for index, (bucket_id, min_key, max_key) in enumerate(
        sorted(bucket_bounds.collect())
    ):
        key_ranges.setdefault(bucket_id - index, [min_key, max_key])[1] = max_key
    return reduce(
        or_, (key.between(*bounds) for bounds in key_ranges.values()), key.isNull()
    )


def stream_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: str,
    num_salts: int = 16,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Inner join a stateful stream, for which AQE is disabled, to a static ``table``.

    The table is broadcast if it is small enough. Otherwise it is replicated ``num_salts`` times, and
    each key's rows are salted by ``spread_by`` to distribute them across that many tasks.
    """
    if _estimate_size_bytes(table) <= broadcast_bytes:
        return rows.join(F.broadcast(table), list(on))
    salted_rows = rows.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(num_salts)))
    replicated_table = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted_rows.join(replicated_table.hint("merge"), [*on, "_salt"]).drop(
        "_salt"
    )


def get_registered_names(repositories: DataFrame) -> DataFrame:
    """Return the names with a non-null ``repository_id`` in the registry or repository dimension."""
    return repositories.filter(F.col("repository_id").isNotNull()).select(
        "repository_name"
    )


def filter_registered(rows: DataFrame, repositories: DataFrame) -> DataFrame:
    """Filter ``rows`` to the repositories returned by ``get_registered_names``."""
    return lookup(rows, get_registered_names(repositories), ["repository_name"])
