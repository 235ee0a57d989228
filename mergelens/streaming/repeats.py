"""Deduplication for streams with heavily duplicated keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_batches(
    stream_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Keep one row per key within each Arrow batch, without a shuffle or streaming state.

    This acts as a map-side partial aggregation, which Spark does not offer as a separate streaming step.
    """
    key_cols = list(key_cols)

    def take_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_cols)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(
                key_cols, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream_df.mapInArrow(take_first_per_key, stream_df.schema)


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``key_cols``, emitting one row the first time each key is seen.

    Deduplicating map-side first limits skew: ``dropDuplicates`` alone shuffles every copy of a key to one task.
    """
    return deduplicate_within_batches(stream_df, key_cols).dropDuplicates(
        list(key_cols)
    )
