"""Detect hot keys with too many rows for one task, such as crawler traffic, and salt them to mitigate skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickloom.functions.expressions import to_aliased_columns
from clickloom.operators.lookups import broadcast_if_small

CROWDED_ROWS = 100_000


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with more than `CROWDED_ROWS` rows, with the number of `shards` of that size each needs."""
    shard_counts = rows.groupBy(*keys).agg(
        *to_aliased_columns(shards=f"ceil(count(*) / {CROWDED_ROWS})")
    )
    return broadcast_if_small(shard_counts.filter("shards > 1"))


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Perform a many-to-one inner join, salting hot keys with a hash of `spread_by`.

    Use this for joins that follow or feed an aggregation on the same key, which adaptive query execution
    cannot split. `skewed_df` is scanned twice, so it should be a materialized table.
    """
    hot_keys = find_hot_keys(skewed_df, keys)

    def add_salt(rows: DataFrame, salt_expr: str) -> DataFrame:
        return rows.join(hot_keys, list(keys), "left").selectExpr(
            "* EXCEPT (shards)", f"{salt_expr} AS shard"
        )

    salted_df = add_salt(skewed_df, f"pmod(xxhash64({spread_by}), coalesce(shards, 1))")
    replicated_df = add_salt(lookup_df, "explode(sequence(0, coalesce(shards, 1) - 1))")
    return salted_df.join(replicated_df, [*keys, "shard"]).drop("shard")
