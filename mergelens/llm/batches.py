"""Run vectorized functions over size-bounded batches of text, and convert arrays to and from Arrow."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mergelens.session import ship_package

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1024**2
SLICE_BYTES = 256 * 1024
_OVERHEAD_BYTES_PER_ROW = 64


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and set the Arrow batch byte limit, unless one is already configured.

    By default, Spark allows text batches of up to 64 MiB, and each task holds several copies in
    off-heap memory, which cannot spill to disk.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        "text"
    )


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a DDL string such as ``"doc_id long, score double"`` to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about ``target_bytes``. A text is never split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy() + _OVERHEAD_BYTES_PER_ROW, dtype=np.int64
    )
    slice_starts = np.flatnonzero(
        np.diff(end_offsets // target_bytes, prepend=-1)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*slice_starts, len(texts)]))


def annotate(
    docs: DataFrame, annotator: Callable[[list[str]], Columns], schema_ddl: str
) -> DataFrame:
    """Add the ``schema_ddl`` columns that ``annotator`` computes for each text. Only the text leaves the JVM."""
    prepare_workers(docs.sparkSession)
    schema = arrow_schema(schema_ddl)

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts):
                yield pa.RecordBatch.from_pydict(
                    annotator(texts[row_slice].to_pylist()), schema
                ).to_struct_array()

    # Spark would inline a deterministic UDF into every filter on its result and evaluate it twice.
    annotate_udf = F.arrow_udf(annotate_batches, schema_ddl).asNondeterministic()
    result_col = f"_result_{uuid.uuid4().hex}"
    return (
        docs.withColumn(result_col, annotate_udf(sanitize_text()))
        .withColumns({name: F.col(result_col)[name] for name in schema.names})
        .drop(result_col)
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields column mappings instead of record batches."""
    prepare_workers(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(columns, schema) for columns in func(batches)
        )

    return df.mapInArrow(map_batches, schema_ddl)


def rebatch_by_text_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each contains about ``SLICE_BYTES`` of ``text``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    )


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    """Iterate over rows without copying, for tables whose values are entire blocks of data."""
    return (row for batch in batches for row in batch.to_struct_array())


def to_list_array(
    offsets: Sequence[int] | np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build a list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
