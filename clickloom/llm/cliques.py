"""Detect large cliques of near-duplicate vectors without pairwise comparisons.

Two vectors within half the threshold angle of the same centre are within the threshold angle of each other, so one
cosine per vector verifies every edge among them. Centres are chosen where many vectors share their nearest pivots.
This is only an optimization: a vector that is not near any centre is compared through its posting lists as usual.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.batches import Batches, map_batches
from clickloom.llm.vectors import PRODUCTS_PER_STEP, as_matrix, l2_normalize
from clickloom.sinks.scratch import Scratch

NO_CLIQUE = -1
CELL_PIVOTS = 3
VECTORS_PER_CENTRE = 32
MAX_SAMPLED_VALUES = 2**23
ROUNDING_MARGIN = 1e-9


def with_cliques(
    nodes: DataFrame, dimensions: int, threshold: float, scratch: Scratch
) -> DataFrame:
    """Add a `clique` column with the index of the first centre close enough to each vector, or `NO_CLIQUE`.

    `nodes` must be materialized vectors with `digest` and `pivots` columns.
    """
    centres = _find_dense_centres(nodes, dimensions)
    if not len(centres):
        return nodes.withColumn("clique", F.lit(NO_CLIQUE))
    centres_bc = nodes.sparkSession.sparkContext.broadcast(centres)
    min_cosine = math.sqrt((1 + threshold) / 2) + ROUNDING_MARGIN
    chunk_size = max(1, PRODUCTS_PER_STEP // len(centres))

    def assign_cliques(batches: Batches) -> Batches:
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            is_close = (
                l2_normalize(as_matrix(chunk["embedding"], dimensions))
                @ centres_bc.value.T
                >= min_cosine
            )
            clique_ids = np.where(
                is_close.any(axis=1), is_close.argmax(axis=1), NO_CLIQUE
            )
            yield chunk.append_column("clique", pa.array(clique_ids, pa.int32()))

    return scratch.save(
        map_batches(
            nodes, assign_cliques, f"{nodes.schema.toNullable().toDDL()}, clique int"
        )
    )


def count_clique_edges(nodes: DataFrame) -> DataFrame:
    """Return each clique `node` with its edge count (`links`) to other members' `copies` and the clique's `root`."""
    members = nodes.filter(F.col("clique") != NO_CLIQUE)
    # Safe to broadcast: there is one row per centre, and the number of centres is bounded.
    totals = members.groupBy("clique").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("root")
    )
    return members.join(F.broadcast(totals), "clique").selectExpr(
        "node", "rows - copies AS links", "root"
    )


def _find_dense_centres(nodes: DataFrame, dimensions: int) -> np.ndarray:
    """Return the mean directions of the densest cells, densest first, sampling at most `MAX_SAMPLED_VALUES` values."""
    bucketed_df = nodes.withColumn(
        "cell", F.sort_array(F.slice("pivots", 1, CELL_PIVOTS))
    )
    dense_cells = (
        bucketed_df.groupBy("cell").count().filter(F.col("count") >= VECTORS_PER_CENTRE)
    )
    top_cells = dense_cells.orderBy(F.desc("count"), "cell").limit(
        MAX_SAMPLED_VALUES // VECTORS_PER_CENTRE // dimensions
    )
    row_number = F.row_number().over(Window.partitionBy("cell").orderBy("digest"))
    ranked_df = bucketed_df.join(F.broadcast(top_cells), "cell").withColumn(
        "place", row_number
    )
    sample = ranked_df.filter(F.col("place") <= VECTORS_PER_CENTRE).selectExpr(
        "count", "string(cell) AS cell", "embedding"
    )
    sorted_sample = sample.toArrow().sort_by(
        [("count", "descending"), ("cell", "ascending")]
    )
    unit_vectors = l2_normalize(as_matrix(sorted_sample["embedding"], dimensions))
    cell_sums = unit_vectors.reshape(-1, VECTORS_PER_CENTRE, dimensions).sum(axis=1)
    return l2_normalize(cell_sums[cell_sums.any(axis=1)])
