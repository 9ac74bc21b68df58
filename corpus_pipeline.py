"""Build training sequences from raw documents: filtering, near and substring deduplication, mixing and packing.

Each stage consumes the previous stage's output, and all but the last preserve the columns of `documents`.
This module belongs to `clickloom.llm`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.mixing import mix_sources, build_mixed_documents
from clickloom.llm.packing import pack_documents
from clickloom.llm.queries import (
    cycling_weights,
    read_table,
    training_labels,
    with_checksums,
)
from clickloom.llm.simhash import drop_near_duplicates
from clickloom.llm.suffix_dedup import remove_duplicate_substrings
from clickloom.llm.toxicity import drop_toxic
from clickloom.sinks.scratch import Scratch, materialize


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest labeled neighbors."""
    return drop_toxic(docs, training_labels(spark, sf_dir), threshold=0.5)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster of SimHash near-duplicates. Documents with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def strip_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of over 50 words or at least 400 bytes. This may leave a document empty."""
    nested_df = docs.select("doc_id", "text", F.struct("*").alias("document"))
    deduplicated_df = remove_duplicate_substrings(
        nested_df, window_bytes=400, window_words=51, whole_characters=True
    )
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    return _update_char_counts(
        deduplicated_df.select(
            F.col("document").withField("text", text).alias("document")
        ).select("document.*")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights.

    A document may appear up to three times under its original ID, be truncated, or be dropped.
    """
    return _update_char_counts(
        build_mixed_documents(
            docs, mix_sources(docs, cycling_weights(), total_share=1.0, max_epochs=3)
        )
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 1,024-token sequences; `copy` distinguishes repeats of a document."""
    return with_checksums(pack_documents(docs, sequence_tokens=1024))


STAGES = [
    ("toxicity", filter_toxic),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", strip_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from the updated text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))
