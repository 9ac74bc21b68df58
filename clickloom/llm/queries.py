"""Predefined queries that run the operators on a directory with the `documents`, `labels` and `embeddings` tables.

Each returns a compact per-row report, with checksums in place of texts and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.columns import doc_id, in_fold, text_or_empty
from clickloom.llm.kd_sharding import assign_shards
from clickloom.llm.lm_scoring import score_documents
from clickloom.llm.mixing import mix_sources
from clickloom.llm.packing import pack_documents
from clickloom.llm.pivot_dedup import group_similar_embeddings
from clickloom.llm.posting_lists import build_index, find_nearest_neighbours
from clickloom.llm.simhash import group_by_simhash
from clickloom.llm.suffix_dedup import remove_duplicate_substrings
from clickloom.llm.token_files import read_token_files, write_token_files
from clickloom.llm.toxicity import score_toxicity
from clickloom.sinks.scratch import scratch_folder


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `sf_dir`."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the labels, excluding the 20% held out for evaluating the toxicity scores."""
    return read_table(spark, sf_dir, "labels").filter(~in_fold(0, 5))


def cycling_weights() -> Column:
    """Return weights that cycle through 1, 2, 3 by source rank."""
    return F.col("source_rank") % 3 + 1


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group embeddings linked by a cosine similarity of at least 0.9, and mark one per group as `kept`."""
    return group_similar_embeddings(
        read_table(spark, sf_dir, "embeddings"), threshold=0.9
    )


def context_tree_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a context tree model and a word baseline, trained on six of seven folds."""
    return score_documents(
        read_table(spark, sf_dir, "documents"), held_out=in_fold(2, 7)
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100, excluding self-matches."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 100 = 0"), k=10
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, and report the words and labelled neighbours that explain the score."""
    scores = score_toxicity(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        "score",
        predicted,
        "words",
        "evidence",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix the sources using `cycling_weights` for at most three epochs, and count the words sampled per document."""
    mix = mix_sources(
        read_table(spark, sf_dir, "documents"),
        cycling_weights(),
        total_share=1.0,
        max_epochs=3,
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def metadata_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partition the documents by language, source and length into 40 shards of nearly equal byte size."""
    dimensions = ["lang", "source", F.log1p(F.octet_length(text_or_empty()))]
    checksum = {"text_crc32": F.crc32(text_or_empty())}
    sharded = assign_shards(
        read_table(spark, sf_dir, "documents"), dimensions, shards=40, carry=checksum
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of 4-word shingles are within a Hamming distance of 4."""
    groups = group_by_simhash(
        read_table(spark, sf_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files to the shared scratch directory, then read them back and summarize them."""
    output_dir = scratch_folder(spark).path
    write_token_files(read_table(spark, sf_dir, "documents"), output_dir, end_id=0)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all duplicated passages of at least 400 bytes, and summarize the remaining text of each document.

    A duplicated passage of more than 50 words can be shorter than 400 bytes. `n_repeated_passages` and
    `n_repeated_bytes` cover all duplicated passages of more than 50 words, whether or not they are removed.
    """
    docs = read_table(spark, sf_dir, "documents").select(doc_id(), text_or_empty())
    cleaned = remove_duplicate_substrings(
        docs, window_bytes=400, window_words=51, keep_words=True
    )
    return cleaned.selectExpr(
        "doc_id",
        "bigint(octet_length(text)) AS n_bytes",
        "bigint(octet_length(text) - octet_length(kept)) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "bigint(size(word_spans)) AS n_repeated_passages",
        "aggregate(word_spans, 0L, (total, span) -> total + span.end - span.start) AS n_repeated_bytes",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, and report the position of each document chunk."""
    return with_checksums(
        pack_documents(read_table(spark, sf_dir, "documents"), sequence_tokens=1024)
    ).drop("ids")


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add a CRC32 checksum of the token ids to each packed chunk."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "ids",
    )
