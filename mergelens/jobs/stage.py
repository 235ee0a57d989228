"""Validate, parse and stage raw data from the landing zone, snapshot files or parsed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergelens.operators import snapshots, staging
from mergelens.session import materialize_as_parquet
from mergelens.sources.exports import read_export, write_export
from mergelens.sources.inputs import conform_to_schema
from mergelens.sources.landing import LandingZone
from mergelens.sources.tables import Table, replace_tables


def staging_table(spark: SparkSession, warehouse_dir: str) -> Table:
    """Return the ``stg_pull_requests`` table, keyed so that rows can be replaced per repository."""
    return Table(spark, warehouse_dir, "stg_pull_requests", key=["repository_name"])


def stage_parsed(raw: DataFrame, warehouse_dir: str) -> DataFrame:
    """Stage rows that have the ``raw_pull_requests`` schema and return the staging table."""
    return staging_table(raw.sparkSession, warehouse_dir).replace(
        staging.stage_pull_requests(raw)
    )


def stage_landed(
    spark: SparkSession, landing_dir: str, warehouse_dir: str
) -> DataFrame:
    """Stage all landed objects and return the staging summary. Unparseable values become null."""
    raw = staging.parse_payloads(LandingZone(spark, landing_dir).read())
    return staging.staging_summary(stage_parsed(raw, warehouse_dir))


def parse_landed(
    registry: DataFrame, landing_dir: str, tables_dir: str
) -> dict[str, DataFrame]:
    """Overwrite ``raw_pull_requests`` in the input tables directory, so all queries can share one fetch.

    Objects without a parseable id, number, state, creation time or update time are written unchanged to
    ``rejected_objects`` instead, with the names of the invalid fields. The registry is written to the
    same directory, and all three tables are returned.
    """
    spark = registry.sparkSession
    parsed = staging.with_all_fields(LandingZone(spark, landing_dir).read())
    parsed = materialize_as_parquet(
        parsed.withColumn("payload", F.when(~staging.is_accepted(), F.col("payload"))),
        "parsed",
    )
    rejected = parsed.filter(~staging.is_accepted())
    tables = {
        "raw_pull_requests": conform_to_schema(
            parsed.filter(staging.is_accepted()), "raw_pull_requests"
        ),
        "rejected_objects": rejected.select(
            "repository_name", "run_no", "page", "slot", "unreadable", "payload"
        ),
        "repo_registry": registry,
    }
    write_export(tables, tables_dir)
    return {name: read_export(spark, tables_dir, name) for name in tables}


def stage_changed_snapshots(
    spark: SparkSession, landing_dir: str, warehouse_dir: str
) -> None:
    """Replace staging rows only for repositories whose snapshot is new or has changed since staging.

    The ``staged_snapshots`` table tracks what has been staged. It is written last so that the next
    call completes any interrupted work.
    """
    landing = LandingZone(spark, landing_dir)
    staged_snapshots = Table(
        spark, warehouse_dir, "staged_snapshots", key=["repository_name"]
    )
    changed = landing.snapshots().select("repository_name", "deliveries")
    if staged_snapshots.exists():
        changed = materialize_as_parquet(
            changed.join(staged_snapshots.read(), changed.columns, "left_anti"),
            "changed",
        )
    staged_rows = staging.stage_pull_requests(
        staging.parse_payloads(landing.read(changed))
    )
    staging_table(spark, warehouse_dir).upsert(staged_rows, replacing=changed)
    staged_snapshots.upsert(changed)


def stage_snapshot_files(files: DataFrame, warehouse_dir: str) -> dict[str, DataFrame]:
    """Stage only the JSON array files that pass validation.

    Writes and returns two reports, ``staging_summary`` and ``rejected_files``.
    """
    inspected = materialize_as_parquet(
        snapshots.inspect_files(files).drop("content"), "inspected"
    )
    staged = stage_parsed(
        snapshots.get_accepted_pull_requests(inspected), warehouse_dir
    )
    reports = {
        "staging_summary": staging.staging_summary(staged),
        "rejected_files": snapshots.rejected_files(inspected),
    }
    return replace_tables(warehouse_dir, reports)


def validate_snapshot_files(files: DataFrame, quarantine_dir: str) -> DataFrame:
    """Validate every file and write rejected files unchanged to ``quarantined_files``."""
    is_rejected = F.col("verdict").isin(*snapshots.REJECTED_VERDICTS)
    inspected = materialize_as_parquet(
        snapshots.inspect_files(files)
        .withColumn("content", F.when(is_rejected, F.col("content")))
        .drop("objects"),
        "inspected",
    )
    quarantine = Table(files.sparkSession, quarantine_dir, "quarantined_files")
    quarantine.replace(inspected.filter(is_rejected))
    return snapshots.file_verdicts(inspected)


def validate_landed(
    spark: SparkSession, landing_dir: str, quarantine_dir: str
) -> DataFrame:
    """Validate every landing zone snapshot and write invalid objects to ``quarantined_objects``."""
    landing = LandingZone(spark, landing_dir)
    landed = landing.read()
    invalid = snapshots.inspect_files(snapshots.to_single_object_files(landed)).filter(
        F.col("verdict") != "ok"
    )
    quarantined = Table(spark, quarantine_dir, "quarantined_objects").replace(
        invalid.select(*landed.columns, "verdict")
    )
    return snapshots.snapshot_verdicts(landing.snapshots(), quarantined)
