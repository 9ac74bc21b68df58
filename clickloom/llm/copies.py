"""Handle skew from rows with too many duplicates for one task, using only Spark's built-in functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.partitions import repartition_by_keys
from clickloom.sinks.scratch import Scratch

COPIES_PER_CHUNK = 256


def number_duplicates(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Materialize narrow rows and add `copy`, a zero-based index within each group of identical rows.

    Duplicates are aggregated to a count before the shuffle, and large counts are exploded in chunks across many tasks.
    """
    counts_df = scratch.save(
        rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    )
    chunk_index = F.expr(f"explode(sequence(1, (copies - 1) DIV {COPIES_PER_CHUNK}))")
    overflow_df = counts_df.filter(F.col("copies") > COPIES_PER_CHUNK).withColumn(
        "chunk", chunk_index
    )
    overflow_df = scratch.save(
        _explode_chunks(repartition_by_keys(overflow_df, *overflow_df.columns))
    )
    return _explode_chunks(counts_df.withColumn("chunk", F.lit(0))).unionByName(
        overflow_df
    )


def join_to_duplicates(wide_df: DataFrame, copies: DataFrame, key: str) -> DataFrame:
    """Deduplicate `wide_df` on `key` and join it to `copies`, which must be materialized and have a `copy` index.

    The first chunk of duplicates joins on the key alone. For later chunks, the join key is salted with the chunk index
    and the wide row is replicated once per chunk.
    """
    deduped_df = wide_df.dropDuplicates([key])
    first_chunk_df = deduped_df.join(
        copies.filter(F.col("copy") < COPIES_PER_CHUNK), key
    )
    overflow_df = copies.filter(F.col("copy") >= COPIES_PER_CHUNK).selectExpr(
        "*", f"copy DIV {COPIES_PER_CHUNK} AS chunk"
    )
    if overflow_df.isEmpty():
        return first_chunk_df
    overflow_df = repartition_by_keys(overflow_df, key, "chunk")
    replicated_df = deduped_df.join(overflow_df.select(key, "chunk").distinct(), key)
    return first_chunk_df.unionByName(
        replicated_df.hint("merge").join(overflow_df, [key, "chunk"]).drop("chunk")
    )


def _explode_chunks(chunks: DataFrame) -> DataFrame:
    copy_indices = f"sequence(chunk * {COPIES_PER_CHUNK}, least((chunk + 1) * {COPIES_PER_CHUNK}, copies) - 1)"
    return chunks.withColumn("copy", F.expr(f"explode({copy_indices})")).drop(
        "copies", "chunk"
    )
