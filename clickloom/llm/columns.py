"""Column expressions shared by the operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def doc_id() -> Column:
    """Return the document id cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def doc_key(*extra_cols: Column) -> Column:
    """Build a non-null join key that hashes the text and `extra_cols` to distinguish documents with duplicate ids."""
    key = F.struct(doc_id(), F.xxhash64(text_or_empty(), *extra_cols))
    # Match the type of a materialized key. Otherwise a join casts the key and loses its partitioning.
    return key.cast(KEY_TYPE).alias("doc_key")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the id's checksum assigns a document to `fold` out of `n_folds`; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
