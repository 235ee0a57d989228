"""Readers for input tables and snapshot files. Schemas are explicit, never inferred."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mergelens import schemas

INPUT_SCHEMAS = {
    "raw_pull_requests": schemas.RAW_PULL_REQUESTS,
    "pr_updates": schemas.PR_UPDATES,
    "api_pages": schemas.API_PAGES,
    "raw_snapshots": schemas.RAW_SNAPSHOTS,
    "repo_registry": schemas.REPO_REGISTRY,
    "registry_changes": schemas.REGISTRY_CHANGES,
    "dashboard_views": schemas.DASHBOARD_VIEWS,
}

# Snapshot files are named raw_<repository>_prs.json or <repository>.json.
_SNAPSHOT_FILE_PATTERN = r"^(?:raw_(.*)_prs|(.+))\.json$"


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file or directory using the input schema for ``table_name``."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(path)


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the input table at ``<data_dir>/<table_name>.parquet``."""
    return read_with_schema(spark, f"{data_dir}/{table_name}.parquet", table_name)


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select and reorder columns and nested fields to match the input schema for ``table_name``."""
    return df.to(StructType.fromDDL(INPUT_SCHEMAS[table_name]))


def create_registry(spark: SparkSession, full_names: Sequence[str]) -> DataFrame:
    """Create a small registry from ``owner/name`` strings, assigning IDs from 1 in input order."""
    names = [full_name.rpartition("/")[2] for full_name in full_names]
    if len(set(names)) < len(names):
        raise ValueError(
            "Two repositories have the same name; tell them apart in a registry table."
        )
    rows = [
        (repository_id, *pair)
        for repository_id, pair in enumerate(zip(names, full_names), 1)
    ]
    return spark.createDataFrame(rows, schemas.REPO_REGISTRY)


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    bytes_per_batch: int = 16 * 1024**3,
) -> DataFrame:
    """Read an input table as a file stream with size-limited micro-batches."""
    # The file stream source requires a directory or a glob; the braces turn the path into a glob.
    return (
        spark.readStream.schema(INPUT_SCHEMAS[table_name])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(f"{data_dir}/{{{table_name}.parquet}}")
    )


def _percent_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _list_scan_files(scan_df: DataFrame) -> DataFrame:
    """Return a scan's input file names in a ``file`` column, without copying the list out of the JVM."""
    spark = scan_df.sparkSession
    paths = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    paths_df = DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )
    return paths_df.select(
        _percent_decode(F.substring_index("value", "/", -1)).alias("file")
    )


def read_snapshot_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read a directory of JSON array files into the ``raw_snapshots`` schema, one row per file.

    The repository name is parsed from the file name, which may be percent-encoded, rather than the content.
    Spark skips zero-byte files, such as those left by a crashed writer, so they are added from the file listing.
    """
    scan_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.json")
        .load(snapshot_dir)
    )
    loaded_df = scan_df.withColumn("file", F.substring_index("path", "/", -1))
    skipped_df = _list_scan_files(scan_df).join(
        loaded_df.select("file"), "file", "left_anti"
    )
    files_df = loaded_df.unionByName(
        skipped_df.withColumn("content", F.lit(b"")), allowMissingColumns=True
    )
    return files_df.select(
        _percent_decode(F.regexp_replace("file", _SNAPSHOT_FILE_PATTERN, "$1$2")).alias(
            "repository_name"
        ),
        F.convert_timezone(None, F.lit("UTC"), "modificationTime").alias("saved_at"),
        F.col("content").cast("string").alias("content"),
    )
