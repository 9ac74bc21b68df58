"""Approximate nearest neighbour search over balanced posting lists, based on Chen et al., "SPANN".

Only the centroids are held in memory. The posting lists are stored as a table, and vectors near a cluster boundary are
replicated to several lists. Each query searches the centroid graph, prunes lists that are much farther away than the
nearest one, and is routed to the rest.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.batches import Batches, map_batches, map_groups, lengths_to_offsets
from clickloom.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    find_nearest_centroids,
)
from clickloom.llm.vectors import (
    as_matrix,
    assign_block,
    validate_vectors,
    explode_blocks,
)
from clickloom.sinks.scratch import materialize

SAMPLED_VECTORS_PER_LIST = 8


@dataclass(frozen=True)
class PostingIndex:
    """An inverted index for approximate nearest neighbour search.

    Attributes:
        vectors: The materialized vectors `(vec_id, embedding)`, with their posting list ids in `lists`.
        list_ids: Ids of the lists whose centroid is the nearest for at least one vector, in graph node order.
        graph: The graph of those lists' centroids, or None if there were no valid vectors.
        dimensions: The dimensionality of the vectors.
    """

    vectors: DataFrame
    list_ids: np.ndarray
    graph: CentroidGraph | None
    dimensions: int


def build_index(
    vectors: DataFrame,
    rows_per_list: int = 32,
    max_replicas: int = 8,
    boundary_ratio: float = 1.5,
    max_sample_values: int = 2**23,
    seed: int = 0,
) -> PostingIndex:
    """Build a posting list index over all valid vectors.

    Fits one centroid per `rows_per_list` vectors, as far as the sample size allows. The sample is deterministic and
    holds at most `max_sample_values` values, which also bounds the broadcast size. Each vector is assigned to up to
    `max_replicas` centroids within `boundary_ratio` times the distance to its nearest centroid.

    A row is skipped if its id is null, or its vector is null or zero, has a null or non-finite element, or differs from
    the most common length. Rows are deduplicated. Other columns are ignored, and empty input gives an empty index.
    """
    rows, dimensions, count = validate_vectors(vectors)
    rows = rows.dropna().distinct()
    sample = _sample_vectors(
        rows, count, max(max_sample_values // dimensions, 1), dimensions
    )
    if not len(sample):
        return PostingIndex(
            rows.withColumn("lists", F.array().cast("array<int>")),
            np.empty(0),
            None,
            dimensions,
        )
    num_lists = max(
        1, min(count // rows_per_list, len(sample) // SAMPLED_VECTORS_PER_LIST)
    )
    centroids = fit_balanced_centroids(sample, num_lists, np.random.default_rng(seed))
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign_lists(batches: Batches) -> Batches:
        for batch in batches:
            matrix = as_matrix(batch["embedding"], dimensions)
            nearest = find_nearest_centroids(
                matrix, broadcast_centroids.value, max_replicas
            )
            distances = np.column_stack(
                [
                    np.linalg.norm(matrix - broadcast_centroids.value[ids], axis=1)
                    for ids in nearest.T
                ]
            )
            is_assigned = distances <= boundary_ratio * distances[:, :1]
            assigned_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(is_assigned.sum(axis=1)), nearest[is_assigned]
            )
            yield batch.append_column("lists", assigned_lists)

    indexed = materialize(
        map_batches(
            rows, assign_lists, f"{rows.schema.toNullable().toDDL()}, lists array<int>"
        )
    )
    list_ids = np.sort(
        indexed.selectExpr("lists[0] AS list_id")
        .distinct()
        .toArrow()["list_id"]
        .to_numpy()
    )
    return PostingIndex(
        indexed, list_ids, CentroidGraph(centroids[list_ids]), dimensions
    )


def find_nearest_neighbours(
    index: PostingIndex,
    queries: DataFrame,
    k: int = 10,
    max_lists: int | None = None,
    pruning_ratio: float = 1.5,
    block_rows: int = 2048,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query `(vec_id, embedding)`, excluding its own id.

    A query probes the lists whose centroids are within `pruning_ratio` times the distance to the nearest centroid. It
    probes at least `k + 1` lists, to ensure enough candidates, and at most `max_lists`, which defaults to four times the
    square root of the list count, with a minimum of 64. Long lists, and the queries routed to hot lists, are split into
    blocks of `block_rows`. Ties are broken by smaller id, so only the first `k + 1` of a set of identical vectors can
    appear in a result, and the others are not scored.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`, the exact Euclidean distance in double precision. Queries
    that `build_index` would skip produce no rows, and duplicate queries count once.
    """
    rows, _, _ = validate_vectors(
        queries.filter(F.array_size("embedding") == index.dimensions)
    )
    rows = rows.dropna().filter(F.lit(index.graph is not None))
    search_width = max(k + 1, max_lists or max(64, 4 * math.isqrt(len(index.list_ids))))
    broadcast_index = queries.sparkSession.sparkContext.broadcast(
        (index.graph, index.list_ids)
    )
    dimensions = index.dimensions

    def route_queries(batches: Batches) -> Batches:
        graph, list_ids = broadcast_index.value
        for batch in batches:
            probe_lists = []
            for query in as_matrix(batch["embedding"], dimensions):
                nodes, distances = graph.search(query, search_width)
                probe_lists.append(
                    list_ids[
                        nodes[
                            : max(
                                k + 1, np.sum(distances <= pruning_ratio * distances[0])
                            )
                        ]
                    ]
                )
            yield batch.append_column(
                "lists", pa.array(probe_lists, pa.list_(pa.int32()))
            )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _find_nearest_in_tile(tile, dimensions, k)

    routed = materialize(
        map_batches(
            rows, route_queries, f"{rows.schema.toNullable().toDDL()}, lists array<int>"
        )
    )
    tiles = _replicate_to_tiles(
        routed, materialize(_limit_duplicate_vectors(index.vectors, k + 1)), block_rows
    )
    candidates = map_groups(
        tiles,
        ["list_id", "query_block", "block"],
        search_tile,
        "query_id long, vec_id long, score double",
    )
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = candidates.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    ranked = ranked.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)


def _sample_vectors(
    rows: DataFrame, count: int, limit: int, dimensions: int
) -> np.ndarray:
    sample_key = F.pmod(F.xxhash64("vec_id"), F.lit(max(count, 1)))
    sample = (
        rows.filter(sample_key < limit)
        .orderBy(sample_key, "vec_id", "embedding")
        .limit(limit)
    )
    return as_matrix(sample.toArrow()["embedding"], dimensions)


def _limit_duplicate_vectors(vectors: DataFrame, count: int) -> DataFrame:
    """Keep the `count` lowest ids per distinct vector. Spark also applies this window group limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("vec_id")
    )
    return (
        vectors.withColumn("place", row_number)
        .filter(F.col("place") <= count)
        .drop("place")
    )


def _replicate_to_tiles(
    queries: DataFrame, vectors: DataFrame, block_rows: int
) -> DataFrame:
    """Replicate queries and vectors so that each block of a posting list is paired with each block of its queries."""
    probes = queries.selectExpr(
        "vec_id", "embedding", "explode(lists) AS list_id", "true AS is_query"
    )
    postings = vectors.selectExpr(
        "vec_id", "embedding", "explode(lists) AS list_id", "false AS is_query"
    )
    # Safe to broadcast: one row per list, so the size is bounded by the number of centroids.
    block_counts = probes.unionByName(postings).groupBy("list_id")
    block_counts = block_counts.agg(
        F.ceil(F.count_if("is_query") / block_rows).alias("query_blocks"),
        F.ceil(F.count_if(~F.col("is_query")) / block_rows).alias("blocks"),
    )
    block_counts = F.broadcast(block_counts.filter("query_blocks > 0 AND blocks > 0"))
    probes = probes.join(block_counts, "list_id").withColumn(
        "query_block", assign_block("vec_id", "query_blocks")
    )
    postings = postings.join(block_counts, "list_id").withColumn(
        "block", assign_block("vec_id", "blocks")
    )
    probes = probes.withColumn("block", explode_blocks("blocks"))
    postings = postings.withColumn("query_block", explode_blocks("query_blocks"))
    return probes.unionByName(postings).drop("blocks", "query_blocks")


def _find_nearest_in_tile(tile: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Select each query's candidates by matrix product, allowing for rounding error, then rerank by exact distance."""
    matrix = as_matrix(tile["embedding"], dimensions)
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    members = matrix[~is_query]
    member_ids = ids[~is_query]
    results = [(ids[:0], ids[:0], np.empty(0))]
    if len(members):
        approx_scores = np.sum(members**2, axis=1) - 2 * matrix[is_query] @ members.T
        approx_scores[ids[is_query][:, None] == member_ids] = np.nan
        kth = min(k, len(members)) - 1
        cutoffs = (
            np.partition(approx_scores, kth, axis=1)[:, kth]
            + 1e-9 * np.sum(matrix**2, axis=1).max()
        )
        for query, query_id, scores, cutoff in zip(
            matrix[is_query], ids[is_query], approx_scores, cutoffs
        ):
            candidates = np.flatnonzero(~(scores > cutoff) & (member_ids != query_id))
            distances = np.linalg.norm(members[candidates] - query, axis=1)
            top_k = np.lexsort((member_ids[candidates], distances))[:k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    member_ids[candidates[top_k]],
                    distances[top_k],
                )
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )
