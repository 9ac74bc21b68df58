"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens), fitted from corpus-wide counts.

A byte is predicted as eight binary decisions. Each decision, identified by the bits before it, has a tree over the
preceding bytes. Every node averages its Krichevsky-Trofimov (KT) estimate with the product of its children's
probabilities, which mixes all depths. Both depend only on counts, so the order of the training text is irrelevant.

An n-gram is `depth` context bytes and the next byte, packed into one little-endian integer. Subtrees below the last two
context bytes are independent and are weighted in tasks. Only the top two levels, at most 65,536 nodes, are broadcast.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.batches import get_bytes_and_offsets, map_groups

# This byte never occurs in UTF-8, so it serves as both start padding and the end-of-text marker.
BOUNDARY = 0xFF
GRAMS_PER_TASK = 2**16
TOP_NODES = 2**16


class _NodeWeights(NamedTuple):
    """Per-node counts of observed zero and one bits, and the weighted log probability of those bits."""

    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray | None


def extract_byte_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram for every byte and end-of-text marker, and the n-gram count per text."""
    data, offsets = get_bytes_and_offsets(texts)
    # The boundary bytes after a text mark its end and provide the initial context for the next text.
    padded = np.insert(
        data, np.r_[np.repeat(offsets, depth), [len(data)] * 8], BOUNDARY
    )
    ngrams = np.ndarray(len(data) + depth * len(texts), "<i8", padded, strides=(1,))
    ends = offsets[1:] + depth * np.arange(len(texts))
    padding_indices = (ends[:, None] + np.arange(1, depth)).ravel()
    return (
        np.delete(ngrams & (2 ** (8 * depth + 8) - 1), padding_indices),
        np.diff(offsets) + 1,
    )


def compute_ngram_probabilities(ngrams: DataFrame, depth: int) -> DataFrame:
    """Add `log10_p`, the log10 probability of each n-gram's last byte given its context.

    `ngrams` must be materialized `(key, count, uses)` rows. `count` is the training frequency, and may be zero.
    """

    def aggregate_subtree_weights(group: pa.Table) -> pa.Table:
        root_tables = [
            pa.table({"node": nodes >> 8, **weights._asdict()})
            for nodes, weights, _ in _compute_subtree_weights(group, depth)
        ]
        by_node = pa.concat_tables(root_tables).group_by("node", use_threads=False)
        return by_node.aggregate(
            [(name, "sum") for name in _NodeWeights._fields]
        ).rename_columns(["node", *_NodeWeights._fields])

    def predict(group: pa.Table) -> pa.Table:
        top_probs, residual_weights = top_levels_bc.value
        log10_p = np.zeros(len(group))
        for nodes, _, (node_indices, bits, subtree_probs) in _compute_subtree_weights(
            group, depth
        ):
            parents = nodes[node_indices] >> 8
            log10_p += np.log10(
                top_probs[bits, parents] + residual_weights[parents] * subtree_probs
            )
        return group.select(["key", "count", "uses"]).append_column(
            "log10_p", pa.array(log10_p)
        )

    last_two_bytes = F.shiftright("key", 8 * (depth - 2)).bitwiseAND(0xFFFF)
    bucketed_df = ngrams.withColumn(
        "task",
        F.pmod(F.xxhash64(last_two_bytes), F.lit(ngrams.count() // GRAMS_PER_TASK + 1)),
    )
    subtrees = map_groups(
        bucketed_df,
        ["task"],
        aggregate_subtree_weights,
        "node long, zeros double, ones double, log_weighted double",
    )
    first_level = subtrees.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in _NodeWeights._fields)
    )
    top_levels_bc = ngrams.sparkSession.sparkContext.broadcast(
        _compute_top_level_probabilities(first_level.toArrow())
    )
    return map_groups(
        bucketed_df,
        ["task"],
        predict,
        "key long, count long, uses long, log10_p double",
    )


def _compute_subtree_weights(group: pa.Table, depth: int) -> Iterator[tuple]:
    """For each of the eight binary decisions, compute node weights from the leaves up to depth two.

    Yields the depth-two nodes, their weights, and a tuple of per-n-gram arrays: the node index, the observed bit and
    the probability that the subtree assigns to that bit.
    """
    keys = group["key"].to_numpy()
    counts = group["count"].to_numpy()
    prefixed_bytes = keys >> (8 * depth) | 256
    contexts = keys & (2 ** (8 * depth) - 1)
    for bit_index in range(8):
        bits = prefixed_bytes >> (7 - bit_index) & 1
        paths = prefixed_bytes >> (8 - bit_index) << (8 * depth) | contexts
        weights = _NodeWeights(counts * (1 - bits), counts * bits, None)
        node_indices, probs = np.arange(len(keys)), 0.0
        for _ in range(depth - 1):
            nodes, parents = np.unique(paths, return_inverse=True)
            weights, posterior, estimates = _compute_node_weights(
                _sum_child_weights(weights, parents, len(nodes))
            )
            node_indices = parents[node_indices]
            paths = nodes >> 8
            probs = (
                posterior[node_indices] * estimates[bits, node_indices]
                + (1 - posterior[node_indices]) * probs
            )
        yield nodes, weights, (node_indices, bits, probs)


def _compute_top_level_probabilities(
    first_level: pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probability each depth-one node and its root contribute per bit, and the weight left for subtrees."""
    sums = _NodeWeights(
        *(first_level[name].to_numpy() for name in _NodeWeights._fields)
    )
    weights, posterior, estimates = _compute_node_weights(
        _sum_child_weights(sums, first_level["node"].to_numpy(), TOP_NODES)
    )
    roots = np.arange(TOP_NODES) >> 8
    _, root_posterior, root_estimates = _compute_node_weights(
        _sum_child_weights(weights, roots, 256)
    )
    root_residual = 1 - root_posterior[roots]
    return (root_posterior * root_estimates)[
        :, roots
    ] + root_residual * posterior * estimates, root_residual * (1 - posterior)


def _sum_child_weights(
    children: _NodeWeights, parents: np.ndarray, count: int
) -> _NodeWeights:
    return _NodeWeights(
        *(
            None if values is None else np.bincount(parents, values, count)
            for values in children
        )
    )


def _compute_node_weights(
    child_sums: _NodeWeights,
) -> tuple[_NodeWeights, np.ndarray, np.ndarray]:
    """Given sums over children, return the node weights, each KT estimate's posterior weight, and the estimates."""
    zeros, ones, log_children = child_sums
    log_kt = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )
    estimates = (np.stack([zeros, ones]) + 0.5) / (zeros + ones + 1)
    if log_children is None:
        return _NodeWeights(zeros, ones, log_kt), np.ones(len(log_kt)), estimates
    log_total = np.logaddexp(log_kt, log_children)
    return (
        _NodeWeights(zeros, ones, log_total - math.log(2)),
        np.exp(log_kt - log_total),
        estimates,
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    encoded = pa.array(values, pa.float64()).dictionary_encode()
    return np.array([math.lgamma(value) for value in encoded.dictionary.to_pylist()])[
        encoded.indices.to_numpy()
    ]
