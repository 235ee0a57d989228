"""Validate and parse snapshot files, each a JSON array of one repository's pull requests.

Arguments named ``files_df`` have one row per file, with ``repository_name`` and ``content``. Each file is
validated and parsed in the task that reads it, so its content is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergelens.functions import payloads

REJECTED_VERDICTS = ("unreadable", "bad_value")


def _file_verdict() -> Column:
    return (
        F.when(F.col("records").isNull(), "unreadable")
        .when(F.col("bad_records") > 0, "bad_value")
        .when(F.col("records") == 0, "empty")
        .otherwise("ok")
    )


def to_single_object_files(landing_df: DataFrame) -> DataFrame:
    """Wrap each landing zone object as a single-object file, so no task has to load a whole snapshot."""
    return landing_df.withColumn("content", F.concat(F.lit("["), "payload", F.lit("]")))


def snapshot_verdicts(
    snapshots_df: DataFrame, invalid_objects_df: DataFrame
) -> DataFrame:
    """Return ``file_verdicts`` for landing zone snapshots, given their objects with invalid values."""
    invalid_counts_df = invalid_objects_df.groupBy("repository_name").agg(
        F.count("*").alias("bad_records")
    )
    counts_df = snapshots_df.join(invalid_counts_df, "repository_name", "left").fillna(
        0, "bad_records"
    )
    return file_verdicts(counts_df.withColumn("verdict", _file_verdict()))


def inspect_files(files_df: DataFrame) -> DataFrame:
    """Parse and validate each file, adding ``objects``, ``records``, ``bad_records`` and ``verdict``.

    The verdict is ``unreadable`` if the content is not one complete JSON array of objects,
    ``bad_value`` if any declared field has the wrong type or format, and otherwise ``empty`` or ``ok``.
    """
    return (
        files_df.withColumn(
            "objects",
            payloads.block_filter_pushdown(payloads.parse_objects(F.col("content"))),
        )
        .withColumn("records", F.array_size("objects").cast("long"))
        .withColumn(
            "bad_records",
            F.array_size(F.filter("objects", payloads.has_bad_value)).cast("long"),
        )
        .withColumn("verdict", _file_verdict())
    )


def file_verdicts(inspected_df: DataFrame) -> DataFrame:
    """Select the validation results of ``inspect_files``, without the file content and parsed objects."""
    return inspected_df.select("repository_name", "verdict", "records", "bad_records")


def get_accepted_pull_requests(inspected_df: DataFrame) -> DataFrame:
    """Return raw pull requests from valid files, with their ``slot``. One invalid value rejects the whole file."""
    accepted_df = inspected_df.filter(F.col("verdict") == "ok")
    return accepted_df.select(
        "repository_name", F.posexplode("objects").alias("slot", "object")
    ).select("repository_name", "slot", *payloads.typed_fields(F.col("object")))


def rejected_files(inspected_df: DataFrame) -> DataFrame:
    """Return ``file_verdicts`` for the files that failed validation."""
    return file_verdicts(inspected_df.filter(F.col("verdict").isin(*REJECTED_VERDICTS)))


def payload_field_profile(files_df: DataFrame) -> DataFrame:
    """Profile the top-level fields and JSON types in readable files to detect schema drift."""
    objects = F.explode(payloads.parse_tagged_objects(F.col("content"))).alias("fields")
    field_name = payloads.field_name(F.col("key"))
    json_type = payloads.json_type(F.col("value"))
    return (
        files_df.select("repository_name", objects)
        .select("repository_name", F.explode("fields"))
        .groupBy(field_name.alias("field_name"), json_type.alias("json_type"))
        .agg(
            F.count("*").alias("objects"),
            F.count_distinct("repository_name").alias("files"),
        )
    )
