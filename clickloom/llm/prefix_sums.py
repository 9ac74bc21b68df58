"""Running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_BITS = 12


def exclusive_prefix_sum(
    value: str | Column, partition_by: Sequence[str], order_by: Sequence[str | Column]
) -> Column:
    """Sum `value` over the preceding rows of each group. Use only for groups that are known to be small."""
    preceding_rows = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: str | Column,
    partition_by: Sequence[str],
    bucket: Column,
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Add `output_col`, the sum of `value` over the preceding rows of each group. Group keys must not be null.

    Rows are ordered by `bucket` and then by `order_by`. One window runs within each bucket and another over the bucket
    totals, so no task has to process a whole group.
    """
    keys = [*partition_by, "sum_bucket"]
    bucketed = df.withColumn("sum_bucket", bucket)
    totals = bucketed.groupBy(*keys).agg(F.sum(value).alias("bucket_total"))
    offsets = totals.select(
        *keys,
        exclusive_prefix_sum("bucket_total", partition_by, ["sum_bucket"]).alias(
            "bucket_base"
        )
    )
    summed = bucketed.join(offsets, keys).withColumn(
        output_col, F.col("bucket_base") + exclusive_prefix_sum(value, keys, order_by)
    )
    return summed.drop("sum_bucket", "bucket_base")


def hash_bucket(hash_col: Column) -> Column:
    """Return the leading bits of a 64-bit hash, which split a group into evenly sized buckets in hash order."""
    return F.shiftright(hash_col, 64 - HASH_BUCKET_BITS)
