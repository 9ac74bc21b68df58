"""Read and write Spark-bucketed Parquet directories, so joins on the bucket column avoid a shuffle.

Spark stores bucketing metadata only in its catalog, so each directory is temporarily registered as a table. The table
is external, so dropping it does not delete any files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.functions.expressions import literal, to_aliased_columns, quoted

COMPRESSION = "zstd"


def write_bucketed(rows: DataFrame, column: str, buckets: int, path: str) -> None:
    """Write the rows to a new directory, one file per bucket."""
    with _temp_table_name(rows.sparkSession) as table_name:
        writer = rows.repartition(buckets, column).write.bucketBy(buckets, column)
        writer.saveAsTable(table_name, "parquet", path=path, compression=COMPRESSION)


def read_bucketed(
    spark: SparkSession,
    schema: StructType,
    column: str,
    buckets: int,
    parent_dir: str,
    subdirs: Sequence[str],
) -> DataFrame:
    """Read several bucketed directories as one table. They must all have the same bucket count."""
    path_glob = f"{parent_dir}/{{{','.join(subdirs)}}}"
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({quoted(column)}) INTO {buckets} BUCKETS LOCATION {literal(path_glob)}"
        )
        return spark.table(table_name)


@contextmanager
def numbered_buckets(
    rows: DataFrame, column: str, buckets: int, path: str, partition_by: Sequence[str]
) -> Iterator[DataFrame]:
    """Write rows to a new directory using the bucket IDs in `column`, and yield it as a table for use in the block.

    Spark assigns buckets by hash, so different IDs could collide. Each ID is replaced by a key that hashes to it.
    """
    spark = rows.sparkSession
    keys_by_bucket = spark.range(32 * buckets).groupBy(
        *to_aliased_columns(**{column: f"pmod(hash(id), {buckets})"})
    )
    keyed_df = rows.join(
        F.broadcast(keys_by_bucket.agg(*to_aliased_columns(bucket_label="min(id)"))),
        column,
        "left",
    )
    keyed_df = keyed_df.drop(column).withColumnRenamed("bucket_label", column)
    with _temp_table_name(spark) as table_name:
        writer = keyed_df.repartition(buckets, column).write.bucketBy(buckets, column)
        writer.saveAsTable(
            table_name,
            "parquet",
            partitionBy=list(partition_by),
            path=path,
            compression=COMPRESSION,
        )
        yield spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"clickloom_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
