"""Lookup join helpers that avoid shuffling events when the lookup is measured to be small enough to broadcast."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.functions.expressions import quoted

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Compute a lookup once and mark it for broadcast if it is within the size limits.

    A larger lookup is returned unchanged. Joins with it then shuffle, and adaptive query execution splits their
    skewed partitions.
    """
    arrow_table = rows.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if (
        arrow_table.num_rows > MAX_BROADCAST_ROWS
        or arrow_table.nbytes > MAX_BROADCAST_BYTES
    ):
        return rows
    return F.broadcast(rows.sparkSession.createDataFrame(arrow_table, rows.schema))


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the plan and needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def null_safe_join_condition(left_alias: str, right_alias: str, *keys: str) -> Column:
    """Build a null-safe equality condition for joining two aliased DataFrames on the given keys."""
    return F.expr(
        " AND ".join(
            f"{left_alias}.{quoted(key)} <=> {right_alias}.{quoted(key)}"
            for key in keys
        )
    )
