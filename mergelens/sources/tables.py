"""Versioned Parquet tables with atomic writes.

Overwriting a Parquet folder deletes its contents before the new rows exist. Instead, each write goes
to a new, numbered folder and is committed once Spark writes its ``_SUCCESS`` marker there::

    fact_pull_requests/000001-full     all rows
    fact_pull_requests/000002-patch    upserted rows, which replace earlier rows with the same key

Readers merge the latest full write with the patches after it. Concurrent writers are not supported.
Files are never deleted; ``superseded`` lists the folders that a retention policy may remove.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergelens.operators.joins import (
    build_key_range_filter,
    build_semi_join_keys,
    lookup,
)
from mergelens.session import create_empty_df, run_concurrently
from mergelens.sources.folders import Folder

_WRITE_NAME_PATTERN = re.compile(r"(\d+)-(full|patch)")
_PATCHES_BETWEEN_SIZE_CHECKS = 8
_MAX_PATCHES = 512


def _parse_write_number(write: str) -> int:
    return int(write.partition("-")[0])


class Table:
    """A versioned table stored as ``name`` in ``folder``. ``key`` lists the columns ``upsert`` matches on.

    Full writes are sorted by ``order``, so that selective reads on the first sort column can skip data
    using Parquet statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        key: Sequence[str] = (),
        order: Sequence[str] = (),
    ):
        self.path = f"{folder}/{name}"
        self._spark = spark
        self._folder = Folder(spark, self.path)
        self._key, self._order = list(key), list(order)

    def _writes(self) -> list[str]:
        return sorted(
            filter(_WRITE_NAME_PATTERN.fullmatch, self._folder.names()),
            key=_parse_write_number,
        )

    def _current_writes(self) -> list[str]:
        """Return the latest committed full write, followed by the committed patches after it."""
        current = []
        for write in reversed(self._writes()):
            if self._folder.has(f"{write}/_SUCCESS"):
                current.insert(0, write)
                if write.endswith("full"):
                    break
        return current

    def _path(self, write: str) -> str:
        return f"{self.path}/{write}"

    def _next_number(self) -> int:
        return max(map(_parse_write_number, self._writes()), default=0) + 1

    def _write(self, df: DataFrame, write_number: int, write_type: str) -> str:
        path = self._path(f"{write_number:06d}-{write_type}")
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(path)
        return path

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return bool(self._current_writes())

    def superseded(self) -> list[str]:
        """Return the folders older than the latest full write, which new readers no longer open."""
        current = self._current_writes()
        older = [
            write
            for write in self._writes()
            if current and _parse_write_number(write) < _parse_write_number(current[0])
        ]
        return [self._path(write) for write in older]

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame.

        ``only`` holds key column values to filter by. For a small key set the table is not shuffled,
        and if it is sorted by one of those columns, only the matching key ranges are read.
        """
        writes = self._current_writes()
        if not writes:
            raise FileNotFoundError(f"No table has been stored in {self.path}")
        keys_df = None if only is None else build_semi_join_keys(only)
        can_prune = (
            keys_df is not None and self._order and self._order[0] in keys_df.columns
        )
        range_filter = (
            build_key_range_filter(keys_df, self._order[0])
            if can_prune
            else F.lit(True)
        )

        def scan(write_names: list[str]) -> DataFrame:
            df = self._spark.read.parquet(*map(self._path, write_names))
            return (
                df
                if keys_df is None
                else lookup(
                    df.filter(range_filter), keys_df, keys_df.columns, "left_semi"
                )
            )

        base_df = scan(writes[:1])
        if len(writes) == 1:
            return base_df
        patches_df = scan(writes[1:])
        key_cols = patches_df.schema["_patch"].metadata["key"]
        latest_patch_df = patches_df.groupBy(*key_cols).agg(
            F.max("_patch").alias("_patch")
        )
        upserts_df = lookup(
            patches_df.filter(~F.col("_removal")),
            latest_patch_df,
            [*key_cols, "_patch"],
            "left_semi",
        )
        return lookup(base_df, latest_patch_df, key_cols, "left_anti").unionByName(
            upserts_df.select(*base_df.columns)
        )

    def rows_of(self, keys_df: DataFrame, like: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df`` with the columns of ``like``; empty before the first write."""
        if not self.exists():
            return create_empty_df(self._spark, like.schema.toNullable().toDDL())
        return self.read(only=keys_df.select(*self._key)).select(*like.columns)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame over the written files."""
        path = self._write(
            df.orderBy(self._order) if self._order else df, self._next_number(), "full"
        )
        return self._spark.read.schema(df.schema).parquet(path)

    def upsert(self, df: DataFrame, replacing: DataFrame | None = None) -> None:
        """Upsert ``df`` by key, and delete the keys that appear only in ``replacing``.

        Only the changes are written, and the operation is idempotent. To keep reads cheap, the table
        is compacted when its patches reach half the size of the full write or there are too many.
        """
        if not self._key:
            raise ValueError(f"{self.path} has no key to upsert by")
        writes = self._current_writes()
        if not writes:
            self.replace(df)
            return
        patch_df = df.withColumn("_removal", F.lit(False))
        if replacing is not None:
            tombstones_df = replacing.select(*self._key, F.lit(True).alias("_removal"))
            patch_df = patch_df.unionByName(tombstones_df, allowMissingColumns=True)
        write_number = self._next_number()
        patch_col = F.lit(write_number).alias("_patch", metadata={"key": self._key})
        self._write(patch_df.select("*", patch_col), write_number, "patch")

        if len(writes) % _PATCHES_BETWEEN_SIZE_CHECKS == 0:
            full_size, *patch_sizes = map(self._folder.bytes_in, self._current_writes())
            if 2 * sum(patch_sizes) >= full_size or len(patch_sizes) >= _MAX_PATCHES:
                self.replace(
                    self.read() if self._order else self.read().hint("rebalance")
                )


def replace_tables(
    folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite independent tables concurrently and return DataFrames over the written files."""
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    written_dfs = run_concurrently(
        spark, lambda name: Table(spark, folder, name).replace(tables[name]), tables
    )
    return dict(zip(tables, written_dfs))
