"""Near-duplicate detection for embeddings using a pivot-permutation index.

Each vector is represented by its nearest pivots, in rank order, and added to their posting lists. Vectors in the same
list that share enough pivots become candidate pairs, which are verified by exact cosine similarity.

The pivots are random directions. Pivots sampled from the data would concentrate in large duplicate clusters and split
them. With random pivots, the probability of finding a pair depends only on its angle and can be estimated up front.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.batches import Batches, map_batches, map_groups
from clickloom.llm.cliques import NO_CLIQUE, count_clique_edges, with_cliques
from clickloom.llm.components import UnionFind, find_connected_components
from clickloom.llm.prefix_sums import exclusive_prefix_sum
from clickloom.llm.vectors import (
    PRODUCTS_PER_STEP,
    as_matrix,
    top_k_points,
    assign_block,
    validate_vectors,
    explode_blocks,
    l2_normalize,
)
from clickloom.operators.lookups import broadcast_if_small
from clickloom.sinks.scratch import Scratch, materialize

MAX_PIVOT_VALUES = 2**23
TRIAL_PAIRS = 1000


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    nearest_pivots: int = 10,
    shared_pivots: int = 2,
    recall: float = 0.98,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with cosine similarity of at least `threshold` and group them into connected components.

    Links are verified in double precision, so there are no false positives. A pair exactly at the threshold is found
    with probability of about `recall`, and more similar pairs with higher probability. Identical vectors are indexed
    once, and posting lists longer than `block_rows` are compared block by block, so task size does not grow with group
    size. Large, dense clusters are verified against their centre (see `cliques`) at linear cost. Links are counted and
    reduced to a spanning forest within each task; the full set of pairs is never emitted.

    Returns one row per input row: `vec_id`, `n_links` (number of other rows linked directly), `component_id` (the
    smallest id in the component) and `kept` (whether `vec_id` equals `component_id`).

    A vector gets no links if it is null or zero, has a null or non-finite element, or differs from the most common
    length. Duplicate rows link to each other. Rows with a null id are included but never supply the `component_id`, and
    are kept only if all ids in the component are null. Other columns are ignored, and empty input gives an empty result.
    """
    if not -1 <= threshold <= 1 or not 1 <= shared_pivots <= nearest_pivots:
        raise ValueError(
            "The threshold must be a cosine, and from one to all of the nearest pivots must be shared"
        )
    rows, dimensions, num_vectors = validate_vectors(vectors)
    pivots = choose_pivots(
        num_vectors, dimensions, threshold, nearest_pivots, shared_pivots, recall, seed
    )
    digest = F.struct(
        F.xxhash64("embedding").alias("high"),
        F.xxhash64(F.lit(1), "embedding").alias("low"),
    )
    valid_rows = rows.dropna(subset="embedding").withColumn("digest", digest)
    with Scratch(vectors.sparkSession) as scratch:
        distinct = valid_rows.groupBy("digest", "embedding").agg(
            F.min("vec_id").alias("first_id"), F.count("*")
        )
        indexed = _with_nearest_pivots(
            distinct.toDF("digest", "embedding", "first_id", "copies"),
            pivots,
            nearest_pivots,
        )
        nodes = scratch.save(
            indexed.withColumn("node", F.monotonically_increasing_id())
        )
        nodes = with_cliques(nodes, dimensions, threshold, scratch)
        tile_matches = _search_posting_lists(
            nodes, dimensions, threshold, shared_pivots, block_rows
        )
        matches = scratch.save(tile_matches.unionByName(count_clique_edges(nodes)))
        edges = matches.filter("node != root").selectExpr("node AS a", "root AS b")
        components = find_connected_components(
            nodes.drop("embedding", "pivots", "clique"), edges, scratch
        )
        components = components.join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        components = scratch.save(
            components.selectExpr(
                "digest", "coalesce(links, 0) + copies - 1 AS n_links", "component_id"
            )
        )
        valid_results = valid_rows.join(components, "digest").select(
            "vec_id", "n_links", "component_id"
        )
        invalid_results = rows.filter("embedding IS NULL").selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id"
        )
        return materialize(
            valid_results.unionByName(invalid_results).withColumn(
                "kept", F.expr("vec_id <=> component_id")
            )
        )


def choose_pivots(
    num_vectors: int,
    dimensions: int,
    threshold: float,
    nearest_pivots: int,
    shared_pivots: int,
    recall: float,
    seed: int,
) -> np.ndarray:
    """Generate random pivots, halving their number until the estimated recall reaches `recall`.

    The initial count balances the cost of assigning pivots against the cost of searching posting lists. Recall is
    estimated on random pairs exactly at the threshold. The result holds at most `MAX_PIVOT_VALUES` values.
    """
    rng = np.random.default_rng(seed)
    trial_left = l2_normalize(rng.normal(size=(TRIAL_PAIRS, dimensions)))
    orthogonal = rng.normal(size=trial_left.shape)
    orthogonal -= trial_left * np.sum(trial_left * orthogonal, axis=1, keepdims=True)
    num_pivots = (
        min(nearest_pivots * math.isqrt(num_vectors), MAX_PIVOT_VALUES // dimensions)
        if dimensions > 1
        else 0
    )
    pivots = l2_normalize(
        rng.normal(size=(max(num_pivots, nearest_pivots), dimensions))
    )
    while len(pivots) > nearest_pivots:
        trial_right = threshold * trial_left + math.sqrt(
            1 - threshold**2
        ) * l2_normalize(orthogonal)
        matches = (
            top_k_points(trial_left, pivots, nearest_pivots)[:, :, None]
            == top_k_points(trial_right, pivots, nearest_pivots)[:, None, :]
        )
        if np.mean(matches.sum(axis=(1, 2)) >= shared_pivots) >= recall:
            break
        pivots = pivots[: max(len(pivots) // 2, nearest_pivots)]
    return pivots


def _with_nearest_pivots(
    vectors: DataFrame, pivots: np.ndarray, nearest_pivots: int
) -> DataFrame:
    """Add a `pivots` column with the indices of each vector's nearest pivots, nearest first."""
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)

    def assign_pivots(batches: Batches) -> Batches:
        for batch in batches:
            unit_vectors = l2_normalize(
                as_matrix(batch["embedding"], broadcast_pivots.value.shape[1])
            )
            top_pivots = top_k_points(
                unit_vectors, broadcast_pivots.value, nearest_pivots
            )
            pivot_lists = pa.ListArray.from_arrays(
                np.arange(len(top_pivots) + 1) * nearest_pivots, top_pivots.ravel()
            )
            yield batch.append_column("pivots", pivot_lists)

    return map_batches(
        vectors,
        assign_pivots,
        f"{vectors.schema.toNullable().toDDL()}, pivots array<int>",
    )


def _search_posting_lists(
    nodes: DataFrame,
    dimensions: int,
    threshold: float,
    shared_pivots: int,
    block_rows: int,
) -> DataFrame:
    """Return each linked `node` with its `links` count and union-find `root`, per tile (block pair of a posting list)."""

    def search_tile(tile: pa.Table) -> pa.Table:
        pivot, low, high = (tile[name][0].as_py() for name in ("pivot", "low", "high"))
        unit_vectors = l2_normalize(as_matrix(tile["embedding"], dimensions))
        ranked_pivots = (
            tile["pivots"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        blocks, copies, node_ids, cliques = (
            tile[name].to_numpy() for name in ("block", "copies", "node", "clique")
        )
        forest = UnionFind(len(tile))
        link_counts = np.zeros(len(tile), np.int64)
        for query_block, member_block in {(low, high), (high, low)}:
            query_indices = np.flatnonzero(blocks == query_block)
            member_indices = np.flatnonzero(blocks == member_block)
            left, right = _find_candidate_pairs(
                ranked_pivots, query_indices, member_indices, pivot, shared_pivots
            )
            needs_check = (left != right) & (
                (cliques[left] != cliques[right]) | (cliques[left] == NO_CLIQUE)
            )
            left = left[needs_check]
            right = right[needs_check]
            chunk_size = max(1, PRODUCTS_PER_STEP // dimensions // 4)
            for start in range(0, len(left), chunk_size):
                a = left[start : start + chunk_size]
                b = right[start : start + chunk_size]
                is_match = (
                    np.einsum("ij,ij->i", unit_vectors[a], unit_vectors[b]) >= threshold
                )
                np.add.at(link_counts, a[is_match], copies[b[is_match]])
                forest.link(a[is_match], b[is_match])
        roots = node_ids[forest.roots]
        return pa.table({"node": node_ids, "links": link_counts, "root": roots}).filter(
            (link_counts > 0) | (node_ids != roots)
        )

    return map_groups(
        _replicate_to_tiles(nodes, block_rows),
        ["pivot", "low", "high"],
        search_tile,
        "node long, links long, root long",
    )


def _replicate_to_tiles(nodes: DataFrame, block_rows: int) -> DataFrame:
    """Replicate postings to each block pair `(low, high)` of their list, skipping pairs owned by a single clique."""
    postings = nodes.withColumn("pivot", F.explode("pivots"))
    with_ranges = postings.join(
        broadcast_if_small(_assign_block_ranges(postings, block_rows)),
        ["pivot", "clique"],
    )
    block = F.col("first_block") + assign_block("digest", "blocks")
    partner_block = F.expr("partner + if(partner < first_block, 0, settled_blocks)")
    paired = with_ranges.withColumn("partner", explode_blocks("partners"))
    tiles = paired.withColumns(
        {
            "block": block,
            "low": F.least(block, partner_block),
            "high": F.greatest(block, partner_block),
        }
    )
    return tiles.select(
        "pivot",
        "low",
        "high",
        "block",
        "node",
        "copies",
        "clique",
        "embedding",
        "pivots",
    )


def _assign_block_ranges(postings: DataFrame, block_rows: int) -> DataFrame:
    """Assign a block range to each `(pivot, clique)` and count the blocks to compare it against (`partners`).

    A clique with at least `block_rows` rows in a posting list gets dedicated blocks in that list. All other rows share
    the remaining blocks.
    """
    owner = F.when(
        (F.col("clique") != NO_CLIQUE) & (F.col("count") >= block_rows), F.col("clique")
    ).alias("owner")
    block_groups = postings.groupBy("pivot", "clique").count().groupBy("pivot", owner)
    block_groups = block_groups.agg(
        F.ceil(F.sum("count") / block_rows).alias("blocks"),
        F.collect_list("clique").alias("cliques"),
    )
    dedicated_blocks = F.expr("if(owner IS NULL, 0, blocks)")
    ranges = block_groups.withColumns(
        {
            "first_block": exclusive_prefix_sum("blocks", ["pivot"], ["owner"]),
            "settled_blocks": dedicated_blocks,
            "partners": F.sum("blocks").over(Window.partitionBy("pivot"))
            - dedicated_blocks,
        }
    )
    return (
        ranges.filter("partners > 0")
        .withColumn("clique", F.explode("cliques"))
        .drop("owner", "cliques")
    )


def _find_candidate_pairs(
    ranked_pivots: np.ndarray,
    query_indices: np.ndarray,
    member_indices: np.ndarray,
    pivot: int,
    shared_pivots: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, member) index pairs that share at least `shared_pivots` pivots.

    To avoid double counting across lists, a pair is returned only if `pivot` is the query's top-ranked shared pivot.
    """
    pivots, pivot_indices = np.unique(ranked_pivots, return_inverse=True)
    has_pivot = np.zeros((len(pivots), len(member_indices)), bool)
    has_pivot[
        pivot_indices[member_indices], np.arange(len(member_indices))[:, None]
    ] = True
    pivot_rank = np.argmax(ranked_pivots[query_indices] == pivot, axis=1)
    shared_counts = np.zeros((len(query_indices), len(member_indices)), np.int16)
    shares_earlier_pivot = np.zeros(shared_counts.shape, bool)
    for rank in range(ranked_pivots.shape[1]):
        shares_pivot = has_pivot[pivot_indices[query_indices, rank]]
        shared_counts += shares_pivot
        shares_earlier_pivot |= shares_pivot & (rank < pivot_rank)[:, None]
    left, right = np.nonzero((shared_counts >= shared_pivots) & ~shares_earlier_pivot)
    return query_indices[left], member_indices[right]
