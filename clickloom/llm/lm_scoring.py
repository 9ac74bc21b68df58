"""Document scoring with a context-tree model of the corpus and a unigram baseline.

Both scores are sums over a text's *keys*: its byte n-grams (see `context_tree`), which are non-negative, and its 63-bit
word hashes, which are negative. The first pass counts the keys, and the second sums their log probabilities.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.batches import (
    Batches,
    split_lowercase_words,
    map_batches,
    lengths_to_offsets,
    slice_text_batches,
)
from clickloom.llm.columns import doc_id, text_or_empty
from clickloom.llm.context_tree import extract_byte_ngrams, compute_ngram_probabilities
from clickloom.sinks.scratch import Scratch, materialize

END_KEY = -1
COUNTED_KEYS_PER_TASK = 2**21


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    depth: int = 4,
    max_broadcast_keys: int = 2**20,
) -> DataFrame:
    """Train on the documents that are not `held_out` and score every document, after ASCII lowercasing.

    Returns one row per input row:
        doc_id, held_out.
        score, bits_per_byte: The log10 probability of the text's bytes and end marker under context-tree weighting with
            `depth` bytes of context, and the equivalent code length. Fluent text has the shortest codes.
        n_tokens, n_known, train_tokens: The number of tokens (words plus the end marker), how many of them were seen in
            training, and the total number of training tokens.
        base_score: The log10 probability of the text's tokens under a unigram model with add-one smoothing.

    Up to `max_broadcast_keys` of the most frequent keys are broadcast and the rest are joined. This avoids shuffling
    hot keys and lets the model grow with the corpus. The limit does not affect the result.

    Null or empty text is scored as just the end marker, and long texts are never truncated. Duplicate rows and rows
    with a null id are all counted and scored. A null `held_out` is treated as false. Without training text, every byte
    costs eight bits. Other columns are ignored, and empty input gives an empty result.
    """
    if not 2 <= depth <= 6:
        raise ValueError("The context must be from 2 to 6 bytes deep")
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    texts = docs.select(doc_id(), is_held_out.alias("held_out"), text_or_empty())
    with Scratch(docs.sparkSession) as scratch:
        counts = scratch.save(_count_keys(texts, depth))
        words = counts.where("key < 0")
        train_tokens, vocab_size = words.selectExpr(
            "coalesce(sum(count), 0)", "count_if(count > 0)"
        ).first()
        baseline = words.withColumn(
            "log10_p", F.log10((F.col("count") + 1) / (train_tokens + vocab_size + 1))
        )
        model = scratch.save(
            compute_ngram_probabilities(counts.where("key >= 0"), depth).unionByName(
                baseline
            )
        )
        partial_scores = _score_frequent_keys(
            texts, _collect_frequent_keys(model, max_broadcast_keys), depth
        )
        scored = _score_rare_keys(
            scratch.save(
                partial_scores.withColumn("row", F.monotonically_increasing_id())
            ),
            model,
        )
        result = scored.selectExpr(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            f"{train_tokens}L AS train_tokens",
            "base_score",
            "score",
            "-score * log2(10) / n_grams AS bits_per_byte",
        )
        return materialize(result)


def _extract_keys(
    texts: pa.Array, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flattened keys and per-text key counts, first for byte n-grams and then for words."""
    yield extract_byte_ngrams(pc.ascii_lower(texts), depth)
    words, word_counts = split_lowercase_words(texts)
    encoded = words.cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    keys = (hashes | 2**63).view(np.int64)[encoded.indices.to_numpy()]
    yield np.insert(keys, np.cumsum(word_counts), END_KEY), word_counts + 1


def _count_keys(texts: DataFrame, depth: int) -> DataFrame:
    """Count each `key` in training texts (`count`) and in all texts (`uses`), pre-aggregating before the shuffle."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("key", use_threads=False)
        return grouped.aggregate([("count", "sum"), ("uses", "sum")]).rename_columns(
            ["key", "count", "uses"]
        )

    def count_keys(batches: Batches) -> Batches:
        tables = []
        for batch in slice_text_batches(batches):
            for is_training, mask in (
                (1, pc.invert(batch["held_out"])),
                (0, batch["held_out"]),
            ):
                for keys, _ in _extract_keys(batch["text"].filter(mask), depth):
                    unique_keys, counts = np.unique(keys, return_counts=True)
                    tables.append(
                        pa.table(
                            {
                                "key": unique_keys,
                                "count": counts * is_training,
                                "uses": counts,
                            }
                        )
                    )
            if sum(map(len, tables)) > COUNTED_KEYS_PER_TASK:
                tables = [merge_counts(tables)]
                if len(tables[0]) > COUNTED_KEYS_PER_TASK // 2:
                    yield from tables.pop().to_batches()
        if tables:
            yield from merge_counts(tables).to_batches()

    partial_counts = map_batches(
        texts.select("held_out", "text"), count_keys, "key long, count long, uses long"
    )
    return partial_counts.groupBy("key").agg(
        F.sum("count").alias("count"), F.sum("uses").alias("uses")
    )


def _collect_frequent_keys(model: DataFrame, limit: int) -> pa.Table:
    """Collect the most frequent keys, taking as many whole frequency buckets as fit within `limit`."""
    frequency_bucket = F.floor(F.log2("uses") * 4)
    min_bucket, num_keys = float("inf"), 0
    for bucket, size in sorted(
        model.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (num_keys := num_keys + size) <= limit:
            min_bucket = bucket
    return (
        model.where(frequency_bucket >= min_bucket)
        .selectExpr("key", "log10_p", "count > 0 AS known")
        .toArrow()
    )


def _score_frequent_keys(
    texts: DataFrame, frequent_keys: pa.Table, depth: int
) -> DataFrame:
    """Compute partial scores from the frequent keys, returning the other keys in `rare_grams` and `rare_words`."""
    # Missing keys get index -1, which selects the defaults appended here.
    values = [
        np.append(frequent_keys[name].to_numpy(), default)
        for name, default in (("log10_p", 0.0), ("known", False))
    ]
    lookup = texts.sparkSession.sparkContext.broadcast(
        (pd.Index(frequent_keys["key"].to_numpy()), *values)
    )

    def score_keys(keys: np.ndarray, lengths: np.ndarray) -> tuple:
        index, log10_p, known = lookup.value
        positions = index.get_indexer(keys)
        offsets = lengths_to_offsets(lengths)
        rare_indices = np.flatnonzero(positions < 0)
        rare_keys = pa.ListArray.from_arrays(
            np.searchsorted(rare_indices, offsets), keys[rare_indices]
        )
        return (
            lengths,
            np.add.reduceat(log10_p[positions], offsets[:-1]),
            known[positions],
            rare_keys,
        )

    def score_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            ngram_stats, word_stats = (
                score_keys(*keys) for keys in _extract_keys(batch["text"], depth)
            )
            n_grams, score, _, rare_grams = ngram_stats
            n_tokens, base_score, known, rare_words = word_stats
            n_known = np.add.reduceat(
                known, lengths_to_offsets(n_tokens)[:-1], dtype=np.int64
            )
            columns = {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_grams": n_grams,
            }
            columns |= {
                "n_tokens": n_tokens,
                "n_known": n_known,
                "score": score,
                "base_score": base_score,
            }
            yield pa.record_batch(
                columns | {"rare_grams": rare_grams, "rare_words": rare_words}
            )

    schema = (
        "doc_id long, held_out boolean, n_grams long, n_tokens long, n_known long, score double, base_score double, "
        "rare_grams array<long>, rare_words array<long>"
    )
    return map_batches(texts, score_batches, schema)


def _score_rare_keys(partial_scores: DataFrame, model: DataFrame) -> DataFrame:
    rare_keys = partial_scores.select(
        "row", F.explode(F.concat("rare_grams", "rare_words")).alias("key")
    ).join(model, "key")
    agg_exprs = {
        "score": "sum(log10_p) FILTER (WHERE key >= 0)",
        "base_score": "sum(log10_p) FILTER (WHERE key < 0)",
        "n_known": "count_if(key < 0 AND count > 0)",
    }
    rare_scores = rare_keys.groupBy("row").agg(
        *(F.expr(expr).alias(f"rare_{name}") for name, expr in agg_exprs.items())
    )
    totals = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0)) for name in agg_exprs
    }
    return partial_scores.join(rare_scores, "row", "left").withColumns(totals)
