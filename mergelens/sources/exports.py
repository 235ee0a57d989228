"""Export tables as plain Snappy Parquet at fixed paths, for consumers outside the warehouse.

All tables in an export are first staged in ``incoming-<id>``. Renaming that directory to ``switching``
commits them together. The tables are then moved to their final paths, and the directory, which now holds
the replaced tables, is renamed to ``previous-<id>``.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergelens.functions.numbers import nearest_quotient
from mergelens.session import run_concurrently
from mergelens.sources.folders import Folder

_PENDING_COMMIT_DIR = "switching"


def write_export(tables: Mapping[str, DataFrame], export_dir: str) -> None:
    """Overwrite ``<export_dir>/<name>.parquet`` for each table in a single all-or-nothing commit."""
    spark = next(iter(tables.values())).sparkSession
    folder = Folder(spark, export_dir)
    staging_dir = f"incoming-{uuid.uuid4().hex}"

    def write_table(name: str) -> None:
        tables[name].write.parquet(
            f"{folder.path}/{staging_dir}/{name}.parquet", compression="snappy"
        )

    commit_export(spark, export_dir)
    run_concurrently(spark, write_table, tables)
    folder.rename(staging_dir, _PENDING_COMMIT_DIR)
    commit_export(spark, export_dir)


def commit_export(spark: SparkSession, export_dir: str) -> None:
    """Move a fully written export to its final paths. Idempotent and safe to retry if interrupted."""
    folder = Folder(spark, export_dir)
    if not folder.has(_PENDING_COMMIT_DIR):
        return
    for name in Folder(spark, f"{export_dir}/{_PENDING_COMMIT_DIR}").names():
        if name.endswith(".parquet"):
            if folder.has(name):
                folder.rename(
                    name, f"{_PENDING_COMMIT_DIR}/{name.removesuffix('.parquet')}"
                )
            folder.rename(f"{_PENDING_COMMIT_DIR}/{name}", name)
    folder.rename(_PENDING_COMMIT_DIR, f"previous-{uuid.uuid4().hex}")


def read_export(spark: SparkSession, export_dir: str, name: str) -> DataFrame:
    """Read a table from the latest complete export, even if the move to its final path was interrupted."""
    pending_path = f"{_PENDING_COMMIT_DIR}/{name}.parquet"
    is_pending = Folder(spark, export_dir).has(pending_path)
    return spark.read.parquet(
        f"{export_dir}/{pending_path}" if is_pending else f"{export_dir}/{name}.parquet"
    )


def describe_export(spark: SparkSession, export_dir: str, name: str) -> DataFrame:
    """Return one row with the export's ``table_name``, ``row_count`` and total data file ``size_kb``."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
    size_df = reader.load(f"{export_dir}/{name}.parquet").agg(
        F.sum("length").alias("bytes")
    )
    size_kb = size_df.select(
        nearest_quotient(F.col("bytes") * 100, 1024) / 100
    ).scalar()
    count_df = read_export(spark, export_dir, name).agg(F.count("*").alias("row_count"))
    return count_df.select(
        F.lit(name).alias("table_name"), "row_count", size_kb.alias("size_kb")
    )
