"""Embedding validation and matrix helpers for the vector operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRODUCTS_PER_STEP = 2**22
_IS_VALID_VECTOR = (
    "array_size(array_compact(embedding)) = array_size(embedding) "
    "AND greatest(abs(array_max(embedding)), abs(array_min(embedding))) BETWEEN 4.9E-324D AND 1.7976931348623157E308D"
)


def validate_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Return all `(vec_id, embedding)` rows with invalid vectors set to null, the dimension, and the valid count.

    A vector is invalid if it is null or zero, has a null or non-finite component, or lacks the most common dimension.
    """
    valid_embedding = F.when(F.expr(_IS_VALID_VECTOR), F.col("embedding")).alias(
        "embedding"
    )
    df = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), valid_embedding)
    length_counts = (
        df.groupBy(F.array_size("embedding").alias("length")).count().dropna()
    )
    dimensions, count = length_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    matching_embedding = F.when(
        F.array_size("embedding") == dimensions, F.col("embedding")
    )
    return df.withColumn("embedding", matching_embedding), dimensions, count


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert valid embeddings to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dimensions)
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize each row to unit L2 norm. Scaling first avoids overflow and underflow when squaring components."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def top_k_points(
    vectors: np.ndarray, points: np.ndarray, k: int, penalties: np.ndarray | float = 0.0
) -> np.ndarray:
    """Return the indices of each vector's top `k` points by dot product minus penalty, highest score first."""
    top_indices = np.empty((len(vectors), k), np.int32)
    batch_size = max(1, PRODUCTS_PER_STEP // len(points))
    for start in range(0, len(vectors), batch_size):
        costs = penalties - vectors[start : start + batch_size] @ points.T
        candidates = np.argpartition(costs, k - 1, axis=1)[:, :k]
        order = np.argsort(
            np.take_along_axis(costs, candidates, axis=1), axis=1, kind="stable"
        )
        top_indices[start : start + batch_size] = np.take_along_axis(
            candidates, order, axis=1
        )
    return top_indices


def assign_block(key_column: str, block_count_column: str) -> Column:
    """Assign a row to one of its list's blocks by hashing its key."""
    return F.pmod(F.xxhash64(key_column), F.col(block_count_column))


def explode_blocks(block_count_column: str) -> Column:
    """Replicate a row once for each block in its list."""
    return F.explode(F.sequence(F.lit(0), F.col(block_count_column) - 1))
