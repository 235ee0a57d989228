"""Landing zone that stores each repository's raw pull requests as JSON, with all fields intact.

::

    deliveries/delivery=<id>/shard=<n>/snapshot=<repository>/    JSON Lines, one fetched object per line
    snapshots/                                                   which deliveries make up each snapshot
    failed_requests/                                             the response that aborted each fetch

Data files are written first, then committed to a snapshot with a single write to the ``snapshots``
table. A failure between the two steps leaves every previous snapshot readable and complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mergelens.operators.paging import get_fetched_pages, explode_page_objects
from mergelens.operators.versions import max_row_per_key
from mergelens.session import create_empty_df, get_parallelism
from mergelens.sources.folders import Folder
from mergelens.sources.tables import Table

_FILES_SCHEMA = "value string, delivery string, shard int, snapshot string"
_ORIGIN_SCHEMA = "repository_name string, run_no int, page int, slot int"
_PAYLOAD_KEY = ',"payload":'
_SNAPSHOTS_SCHEMA = """
    repository_name string, run_no int, stop_page int, stop_reason string,
    records bigint, deliveries array<string>
"""
_MAX_FOLDER_NAME_LENGTH = 200
_PAGES_PER_SHARD = 512
_MAX_BROADCAST_PARTITIONS = 400_000


def _folder_name() -> Column:
    """Return the repository name, or its hash if the name is not path-safe."""
    name = F.col("repository_name")
    is_path_safe = name.rlike(rf"\A(?!__)[\w.-]{{1,{_MAX_FOLDER_NAME_LENGTH}}}\z")
    return F.when(is_path_safe, name).otherwise(F.concat(F.lit("~"), F.sha1(name)))


def _get_partitions(snapshots_df: DataFrame) -> DataFrame:
    non_empty_df = snapshots_df.filter(F.col("records") > 0)
    return non_empty_df.select(
        _folder_name().alias("snapshot"), F.explode("deliveries").alias("delivery")
    )


def _count_partitions_by_delivery(partitions_df: DataFrame) -> dict[str, int]:
    """Count partitions per delivery. Collects at most one row per ``land`` call, regardless of data volume."""
    return {
        f"delivery={name}": count
        for name, count in partitions_df.groupBy("delivery").count().collect()
    }


def build_landing_lines(pages_df: DataFrame, shards: int) -> DataFrame:
    """Build a JSON ``line`` for each fetched object, with ``shard`` and ``snapshot`` partition columns.

    A small repository gets one file, while a large one's pages are distributed across shards. Each shard
    is written by one task. The shard count is fixed rather than adaptive because the cost depends on file
    count, not data size. The shuffle and sort that partition the pages also deduplicate them.
    """
    partition_cols = {
        "shard": F.pmod(
            F.hash("repository_name", F.floor(F.col("page") / _PAGES_PER_SHARD)),
            F.lit(shards),
        ),
        "snapshot": _folder_name(),
    }
    sharded_df = pages_df.withColumns(partition_cols).repartitionById(shards, "shard")
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols, "page").orderBy("run_no")
    )
    objects_df = explode_page_objects(
        sharded_df.withColumn("copy", row_number).filter(F.col("copy") == 1)
    )
    origin_json = F.to_json(F.struct("repository_name", "run_no", "page", "slot"))
    line = F.concat(
        F.rtrim(origin_json, F.lit("}")), F.lit(_PAYLOAD_KEY), "payload", F.lit("}")
    )
    return objects_df.select(*partition_cols, line.alias("line"))


class LandingZone:
    """Raw snapshots stored in ``folder``, overwritten or appended to per repository."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._deliveries = f"{folder}/deliveries"
        self._snapshots = Table(spark, folder, "snapshots", key=["repository_name"])
        self.failed_requests = Table(
            spark, folder, "failed_requests", key=["repository_name", "run_no"]
        )

    def snapshots(self) -> DataFrame:
        """Return one row per snapshot with its latest run, stop page, stop reason and record count."""
        return (
            self._snapshots.read()
            if self._snapshots.exists()
            else create_empty_df(self._spark, _SNAPSHOTS_SCHEMA)
        )

    def land(self, responses_df: DataFrame, fetches_df: DataFrame) -> None:
        """Write and commit the objects retrieved by ``fetches_df``, leaving other repositories unchanged.

        A repository's snapshot is overwritten if its fetches start at page 1, and appended to otherwise.
        ``fetches_df`` is read twice and should be checkpointed.
        """
        delivery_id = uuid.uuid4().hex
        lines_df = build_landing_lines(
            get_fetched_pages(responses_df, fetches_df), get_parallelism(self._spark)
        )
        lines_df.write.partitionBy("shard", "snapshot").text(
            f"{self._deliveries}/delivery={delivery_id}"
        )

        fetch_summary_df = max_row_per_key(
            fetches_df,
            ["repository_name"],
            ["run_no", "stop_page", "stop_reason"],
            F.sum("records").alias("added"),
            (F.min("first_page") > 1).alias("extends"),
        )
        existing_df = self.snapshots().select(
            "repository_name", F.lit(True).alias("extends"), "records", "deliveries"
        )
        new_deliveries = F.array_compact(
            F.array(F.when(F.col("added") > 0, delivery_id))
        )
        self._snapshots.upsert(
            fetch_summary_df.join(
                existing_df, ["repository_name", "extends"], "left"
            ).select(
                "repository_name",
                "run_no",
                "stop_page",
                "stop_reason",
                (F.zeroifnull("records") + F.col("added")).alias("records"),
                F.coalesce(
                    F.concat("deliveries", new_deliveries), new_deliveries
                ).alias("deliveries"),
            )
        )

    def read(self, repositories_df: DataFrame | None = None) -> DataFrame:
        """Read the objects in the current snapshots, optionally filtered to ``repositories_df``.

        Returns ``repository_name``, ``run_no``, ``page``, ``slot`` and ``payload``, a JSON string that is
        extracted from each line without parsing. When the partition list is small enough to broadcast,
        Spark uses it for partition pruning and opens no other files.
        """
        snapshots_df = self.snapshots()
        if repositories_df is not None:
            snapshots_df = snapshots_df.join(
                repositories_df, "repository_name", "left_semi"
            )
        partitions_df = _get_partitions(snapshots_df)
        counts = _count_partitions_by_delivery(partitions_df)
        paths = [f"{self._deliveries}/{delivery}" for delivery in sorted(counts)]
        reader = self._spark.read.schema(_FILES_SCHEMA).option(
            "basePath", self._deliveries
        )
        lines_df = (
            reader.text(paths) if paths else create_empty_df(self._spark, _FILES_SCHEMA)
        )
        filter_df = (
            F.broadcast(partitions_df)
            if sum(counts.values()) <= _MAX_BROADCAST_PARTITIONS
            else partitions_df
        )

        prefix = F.substring_index("value", _PAYLOAD_KEY, 1)
        offset = F.octet_length(prefix) + len(_PAYLOAD_KEY)
        payload = (
            F.col("value")
            .cast("binary")
            .substr(offset + 1, F.octet_length("value") - offset - 1)
        )
        origin = F.from_json(
            F.concat(prefix, F.lit("}")), _ORIGIN_SCHEMA, {"mode": "FAILFAST"}
        )
        return (
            lines_df.join(filter_df, partitions_df.columns, "left_semi")
            .select(origin.alias("origin"), payload.cast("string").alias("payload"))
            .select("origin.*", "payload")
        )

    def superseded(self) -> list[str]:
        """Return the delivery paths that no snapshot references. Do not call while ``land`` is running."""
        referenced = _count_partitions_by_delivery(_get_partitions(self.snapshots()))
        deliveries = Folder(self._spark, self._deliveries).names()
        return [
            f"{self._deliveries}/{delivery}"
            for delivery in deliveries
            if delivery not in referenced
        ]
