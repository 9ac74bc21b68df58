"""Repartitioning for rows that are small but expensive to process."""

from pyspark.sql import Column, DataFrame


def repartition_by_keys(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by `keys` across all shuffle partitions. The explicit count prevents AQE from coalescing them."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
