"""Near-duplicate clustering for a bounded set of texts, using MinHash over 3-word shingles.

Unlike SimHash with a small Hamming distance threshold, this still matches texts in which every twentieth word differs.
"""

import numpy as np
import pyarrow as pa

from clickloom.llm.batches import lengths_to_offsets, lengths_to_indices, hash_words
from clickloom.llm.components import UnionFind

SHINGLE_WORDS = 3
BANDS, HASHES_PER_BAND = 32, 3
NUM_HASHES = BANDS * HASHES_PER_BAND
# Minimum Jaccard similarity between the shingle sets of near-duplicates.
JACCARD_THRESHOLD = 0.5
_MULTIPLIERS = np.random.default_rng(0).integers(
    2**64, size=NUM_HASHES, dtype=np.uint64
) | np.uint64(1)


def compute_minhash_signatures(texts: pa.Array) -> np.ndarray:
    """Return `NUM_HASHES` MinHash values per text. Every word starts a shingle, so trailing shingles are shorter."""
    word_hashes, counts = hash_words(texts)
    text_indices, positions = lengths_to_indices(counts)
    shingles = np.zeros(len(word_hashes), np.uint64)
    for shift in range(SHINGLE_WORDS):
        shingles += (
            np.roll(word_hashes, -shift)
            * _MULTIPLIERS[shift]
            * (positions + shift < counts[text_indices])
        )
    signatures = np.zeros((len(texts), NUM_HASHES), np.uint64)
    offsets = lengths_to_offsets(counts)[:-1][counts > 0]
    for i, multiplier in enumerate(_MULTIPLIERS):
        signatures[counts > 0, i] = np.minimum.reduceat(shingles * multiplier, offsets)
    return signatures.astype(np.uint32)


def find_near_duplicate_representatives(signatures: np.ndarray) -> np.ndarray:
    """Return the first row index of each connected component of similar MinHash signatures.

    Within each LSH band, a row is compared with the first row and the previous row in its bucket.
    """
    row_indices = np.arange(len(signatures))
    union_find = UnionFind(len(signatures))
    for band in np.hsplit(signatures, BANDS):
        _, first_indices, buckets = np.unique(
            band @ _MULTIPLIERS[:HASHES_PER_BAND],
            return_index=True,
            return_inverse=True,
        )
        order = np.argsort(buckets, kind="stable")
        for left, right in (
            (first_indices[buckets], row_indices),
            (order[:-1], order[1:]),
        ):
            is_candidate = (buckets[left] == buckets[right]) & (
                union_find.roots[left] != union_find.roots[right]
            )
            left = left[is_candidate]
            right = right[is_candidate]
            is_similar = (signatures[left] == signatures[right]).mean(
                axis=1
            ) >= JACCARD_THRESHOLD
            union_find.link(left[is_similar], right[is_similar])
    return row_indices[union_find.roots == row_indices]
