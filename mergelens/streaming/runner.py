"""Helpers for starting streaming queries.

Rows may arrive weeks late and must not be dropped, so no job sets a watermark and state is kept for
every key. State is stored on disk in RocksDB unless the session configures another state store.

Each job stores its tables and its checkpoint in one folder, and resumes from that checkpoint when
restarted on the same folder. With ``every=None`` it processes the available data and stops; with a
trigger interval such as ``"1 minute"`` it keeps running.
"""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mergelens.sources.tables import Table

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


def _start_query(
    stream_df: DataFrame,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query. It copies the session config on start, so the state defaults are set only temporarily."""
    conf = stream_df.sparkSession.conf
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _QUERY_START_LOCK:
        missing_keys = [key for key in _STATE_DEFAULTS if conf.get(key, None) is None]
        try:
            for key in missing_keys:
                conf.set(key, _STATE_DEFAULTS[key])
            return (
                writer.option("checkpointLocation", checkpoint_dir)
                .trigger(**trigger)
                .start()
            )
        finally:
            for key in missing_keys:
                conf.unset(key)


def start_publishing(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch of updated rows and its batch ID.

    The last batch can be replayed after a restart, so ``process_batch`` must be idempotent.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        process_cached_batch
    )
    return _start_query(stream_df, writer, f"{folder}/progress/{name}", every)


def start_upserting(
    stream_df: DataFrame, folder: str, name: str, key_cols: list[str], every: str | None
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into the table ``name``."""
    table = Table(stream_df.sparkSession, folder, name, key_cols)
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return _start_query(stream_df, writer, f"{folder}/progress/{name}", every)


def start_appending(
    stream_df: DataFrame, folder: str, name: str, every: str | None
) -> StreamingQuery:
    """Append to the Parquet folder ``name`` using Spark's built-in, exactly-once file sink."""
    writer = stream_df.writeStream.format("parquet").option("path", f"{folder}/{name}")
    return _start_query(stream_df, writer, f"{folder}/progress/{name}", every)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        while any(query.isActive for query in queries):
            for query in queries:
                query.awaitTermination(1)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
