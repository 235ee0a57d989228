"""Filter documents by a composite key of id and text hash, which handles null and duplicate ids."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergelens.operators.joins import broadcast_if_small

IDENTITY_COLUMNS = ["doc_id", "text_hash"]
IDENTITY_BROADCAST_BYTES = 32 * 1024**2


def select_identity_and_text(docs: DataFrame) -> DataFrame:
    """Return the ``IDENTITY_COLUMNS`` and ``text`` of each document."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")


def _join_on_identity(docs: DataFrame, identities: DataFrame, how: str) -> DataFrame:
    right_id_col, right_hash_col = (
        f"_{name}_{uuid.uuid4().hex}" for name in IDENTITY_COLUMNS
    )
    keys_df = identities.select(IDENTITY_COLUMNS).toDF(right_id_col, right_hash_col)
    join_condition = F.col("doc_id").eqNullSafe(F.col(right_id_col)) & (
        F.xxhash64("text") == F.col(right_hash_col)
    )
    return docs.join(
        broadcast_if_small(keys_df, IDENTITY_BROADCAST_BYTES), join_condition, how
    )


def keep_documents(docs: DataFrame, identities: DataFrame) -> DataFrame:
    """Keep the documents that match the materialized ``identities`` table on ``IDENTITY_COLUMNS``."""
    return _join_on_identity(docs, identities, "left_semi")


def exclude_documents(docs: DataFrame, identities: DataFrame) -> DataFrame:
    """Drop the documents that match the materialized ``identities`` table on ``IDENTITY_COLUMNS``."""
    return _join_on_identity(docs, identities, "left_anti")
