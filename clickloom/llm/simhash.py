"""Near-duplicate text detection using SimHash and covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive hashing without false negatives": if two fingerprints differ in at most
`max_distance` bits, some mask clears all of those bits, so the pair collides in one of its buckets and is never missed.
"""

from itertools import repeat

import numpy as np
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
    lengths_to_indices,
    slice_text_batches,
)
from clickloom.llm.columns import KEY_TYPE, doc_key, text_or_empty
from clickloom.llm.components import UnionFind, find_connected_components
from clickloom.sinks.scratch import Scratch, materialize

HASH_SEED = 42
SHINGLES_PER_STEP = 2**18
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_rows: int = 4096,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns one row per input row: `doc_id`, `fingerprint` (64 bits as a long), `component_id` (the smallest id in the
    component) and `doc_key`.

    Fingerprints are deduplicated before the search. A bucket with more than `bucket_rows` fingerprints is split by a
    second level of covering masks over the bits that its mask cleared. That leaves about 16 bits free, so no bucket can
    exceed about 65,536 fingerprints.

    Texts that are null or have no words get fingerprint zero and are matched like any other. Long texts are not
    truncated, and duplicate rows are preserved. Rows with a null id are included but never supply the `component_id`,
    which is null if all ids in the component are null. Other columns are ignored, and empty input gives an empty result.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 7:
        raise ValueError(
            "Shingles need at least one word, and the distance must be from 0 to 7 bits"
        )
    with Scratch(docs.sparkSession) as scratch:
        fingerprints = scratch.save(compute_fingerprints(docs, shingle_words))
        nodes = fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min("doc_key.doc_id").alias("first_id")
        )
        nodes = scratch.save(nodes)
        edges = _links(
            _build_candidate_buckets(nodes, max_distance, bucket_rows, scratch),
            max_distance,
        )
        components = find_connected_components(nodes, edges, scratch).withColumnRenamed(
            "node", "fingerprint"
        )
        grouped = fingerprints.join(components, "fingerprint")
        return materialize(
            grouped.select("doc_key.doc_id", "fingerprint", "component_id", "doc_key")
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row for the document with the smallest id in each `group_by_simhash` component, with all its columns.

    A component in which all ids are null keeps one row per distinct text.
    """
    canonical_keys = (
        group_by_simhash(docs, shingle_words, max_distance)
        .filter("doc_id <=> component_id")
        .select("doc_key")
    )
    # Deduplicate both sides before the shuffle so that duplicate rows do not all land in one task.
    keyed = docs.select(doc_key(), F.struct("*").alias("document")).dropDuplicates(
        ["doc_key"]
    )
    return keyed.join(canonical_keys.distinct(), "doc_key").select("document.*")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's `doc_key` and SimHash `fingerprint`.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are word n-grams,
    ASCII-lowercased and joined by spaces, including duplicates. A text shorter than `shingle_words` is one shingle.
    """

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                {
                    "doc_key": batch["doc_key"],
                    "fingerprint": _simhash(batch["text"], shingle_words),
                }
            )

    return map_batches(
        docs.select(doc_key(), text_or_empty()),
        fingerprint_batches,
        f"doc_key {KEY_TYPE}, fingerprint long",
    )


def build_covering_masks(max_distance: int, fixed_mask: int = 0) -> list[int]:
    """Build masks such that any `max_distance` bits outside `fixed_mask` are all cleared by at least one mask.

    Each mask keeps the bits in `fixed_mask` and about half of the free bits. Every free bit is labelled with a non-zero
    vector of `max_distance + 1` bits, and the mask for a vector v keeps the bits whose labels have an odd dot product
    with v. With fewer labels than dimensions, some v is always orthogonal to all of them over GF(2).
    """
    vectors = range(1, 2 ** (max_distance + 1))
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    labels = np.resize(
        np.random.default_rng(0).permutation(vectors), len(free_bits)
    ).tolist()
    return [
        fixed_mask
        | sum(
            ((label & v).bit_count() % 2) << bit
            for bit, label in zip(free_bits, labels)
        )
        for v in vectors
    ]


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, word_counts = split_lowercase_words(texts)
    word_offsets = lengths_to_offsets(word_counts)
    shingle_counts = np.minimum(
        word_counts, np.maximum(word_counts - shingle_words + 1, 1)
    )
    text_indices, positions = lengths_to_indices(shingle_counts)
    bit_counts = np.zeros((len(texts), 8, 8))
    for chunk_start in range(0, len(text_indices), SHINGLES_PER_STEP):
        chunk_text_indices = text_indices[chunk_start : chunk_start + SHINGLES_PER_STEP]
        chunk_positions = positions[chunk_start : chunk_start + SHINGLES_PER_STEP]
        starts, text_ends = (
            word_offsets[chunk_text_indices] + chunk_positions,
            word_offsets[chunk_text_indices + 1],
        )
        parts = [
            words.take(pa.array(starts + i, mask=starts + i >= text_ends))
            for i in range(shingle_words)
        ]
        shingles = pc.binary_join_element_wise(
            *parts, pa.scalar(" ", words.type), null_handling="skip"
        )
        shingle_bytes = shingles.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingle_bytes, repeat(HASH_SEED)),
            "<u8",
            len(chunk_text_indices),
        )
        # Building a histogram per byte position is several times faster than unpacking every hash into bits.
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            histogram = np.bincount(
                chunk_text_indices * 256 + byte_values, minlength=len(texts) * 256
            )
            bit_counts[:, byte_index] += histogram.reshape(-1, 256) @ _BITS_OF_BYTE
    majority = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return np.packbits(majority, bitorder="little").view("<i8")


def _build_candidate_buckets(
    nodes: DataFrame, max_distance: int, bucket_rows: int, scratch: Scratch
) -> DataFrame:
    """Return the `members` of every LSH bucket that holds at least two fingerprints."""
    masks = build_covering_masks(max_distance)
    second_level_masks = F.array(
        *(
            _long_array_literal(build_covering_masks(max_distance, mask))
            for mask in masks
        )
    )
    bucket_key = F.col("node").bitwiseAND(F.col("mask")).alias("key")
    hashed = nodes.select(
        "node", F.posexplode(_long_array_literal(masks)).alias("table", "mask")
    ).select("node", "table", bucket_key)
    collisions = scratch.save(
        hashed.groupBy("table", "key").count().filter("count > 1")
    )
    bucket_masks = F.when(
        F.col("count") > bucket_rows, second_level_masks[F.col("table")]
    )
    bucket_masks = bucket_masks.otherwise(
        F.array(_long_array_literal(masks)[F.col("table")])
    )
    candidates = hashed.join(collisions, ["table", "key"]).select(
        "node", F.explode(bucket_masks).alias("mask")
    )
    buckets = candidates.groupBy("mask", bucket_key).agg(
        F.collect_set("node").alias("members")
    )
    return buckets.filter("size(members) > 1").select("members")


def _links(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Compare fingerprints in each bucket and return a spanning forest `(a, b)` of the pairs within `max_distance`."""

    def compare_fingerprints(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = batch["members"].flatten().to_numpy()
            bucket_sizes = batch["members"].value_lengths().to_numpy()
            bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
            nodes, node_indices = np.unique(fingerprints, return_inverse=True)
            forest = UnionFind(len(nodes))
            left = np.arange(len(fingerprints))
            for offset in range(1, bucket_sizes.max(initial=0)):
                left = left[left + offset < bucket_ends[left]]
                matches = left[
                    np.bitwise_count(
                        (fingerprints[left] ^ fingerprints[left + offset]).view(
                            np.uint64
                        )
                    )
                    <= max_distance
                ]
                forest.link(node_indices[matches], node_indices[matches + offset])
            roots = nodes[forest.roots]
            yield pa.record_batch({"a": nodes, "b": roots}).filter(nodes != roots)

    return map_batches(buckets, compare_fingerprints, "a long, b long")


def _long_array_literal(masks: list[int]) -> Column:
    return F.expr(
        f"array({', '.join(f'{mask}L' for mask in np.array(masks, np.uint64).view(np.int64))})"
    )
