"""Salting for skewed document ids that have too many rows for one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.partitions import repartition_by_keys
from clickloom.llm.prefix_sums import hash_bucket, with_exclusive_prefix_sum
from clickloom.operators.lookups import broadcast_if_small
from clickloom.sinks.scratch import materialize, staged

ROW_OVERHEAD_BYTES = 64


def salt_skewed_ids(texts: DataFrame, max_bytes_per_id: int) -> tuple[DataFrame, int]:
    """Add a `copy` salt column to rows `(doc_id, text)`, and return them with their total size in bytes.

    Sizes include `ROW_OVERHEAD_BYTES` per row. When several rows share an id and together exceed `max_bytes_per_id`,
    `copy` numbers them from 0, independently of partitioning. It is null for all other rows. A null id is treated like
    any other id.
    """
    id_stats = texts.groupBy(_id_key()).agg(
        F.count("*").alias("rows"), F.sum(_row_bytes()).alias("bytes")
    )
    with staged(id_stats) as id_stats:
        is_skewed = (F.col("rows") > 1) & (F.col("bytes") > max_bytes_per_id)
        total_bytes, num_skewed_ids = id_stats.agg(
            F.sum("bytes"), F.count_if(is_skewed)
        ).first()
        if not num_skewed_ids:
            return texts.withColumn("copy", F.lit(None).cast("long")), total_bytes or 0
        skewed_ids = broadcast_if_small(
            materialize(id_stats.filter(is_skewed).select("id_key"))
        )
    keyed = texts.select("*", _id_key())
    salted = _assign_copy_numbers(
        keyed.join(skewed_ids, "id_key", "left_semi"), max_bytes_per_id
    )
    rows = keyed.join(skewed_ids, "id_key", "left_anti").unionByName(
        salted, allowMissingColumns=True
    )
    return rows.select("doc_id", "text", "copy"), total_bytes


def _assign_copy_numbers(rows: DataFrame, chunk_bytes: int) -> DataFrame:
    """Number the rows of each id. Duplicates are aggregated before the shuffle, given a range, and exploded in chunks."""
    text_counts = materialize(
        rows.groupBy("id_key", "text").agg(F.count("*").alias("copies"))
    )
    text_hash = F.xxhash64("text")
    ranges = with_exclusive_prefix_sum(
        text_counts,
        "first",
        "copies",
        ["id_key"],
        hash_bucket(text_hash),
        [text_hash, "text"],
    )
    ranges = ranges.withColumn("step", F.ceil(chunk_bytes / _row_bytes()))
    chunks = ranges.selectExpr(
        "*", "explode(sequence(first, first + copies - 1, step)) AS chunk"
    )
    copy_expr = (
        "explode(sequence(chunk, least(chunk + step, first + copies) - 1)) AS copy"
    )
    return repartition_by_keys(chunks, "id_key", "chunk").selectExpr(
        "id_key.doc_id", "text", copy_expr
    )


def _id_key() -> Column:
    return F.struct("doc_id").alias("id_key")


def _row_bytes() -> Column:
    return F.octet_length("text").cast("long") + ROW_OVERHEAD_BYTES
