"""Helpers for the document schema that the operators expect: an integer ``doc_id`` and a ``text``.

Both columns may contain nulls or duplicates, and additional columns may have any names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

DOCUMENT_KEY = ["id_key", "text_key"]


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def id_key() -> Column:
    """Return the document id as a non-null join key."""
    return coalesce(doc_id(), lit(-(1 << 63))).alias("id_key")


def document_key_columns() -> list[Column]:
    """Return join keys that also distinguish different texts with the same id."""
    return [id_key(), xxhash64(text()).alias("text_key")]


def wrap_in_struct(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with working columns."""
    return docs.select(struct("*").alias("row"), *extra_columns)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the decimal id's CRC-32 modulo ``n_folds`` is ``fold``; false for a null id."""
    return (crc32(doc_id().cast("string")) % n_folds).eqNullSafe(fold)
