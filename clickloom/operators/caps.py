"""Reproducible sampling and row limits on the base rows, for trial runs and development."""

import math

from pyspark.sql import DataFrame

from clickloom.functions.expressions import to_aliased_columns
from clickloom.functions.text import is_non_empty
from clickloom.operators.lookups import broadcast_if_small

SAMPLE_BUCKETS = 1_000_000


def sample_visitors(base: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Return all rows for a fraction of visitors. Sampling uses only the id's hash, so other rows don't affect it."""
    bucket = f"pmod(xxhash64({seed}, domain_userid), {SAMPLE_BUCKETS})"
    return base.filter(
        f"{is_non_empty('domain_userid')} AND {bucket} < {round(fraction * SAMPLE_BUCKETS)}"
    )


def cap_rows_per_relation(
    base: DataFrame, row_counts: DataFrame, cap: int
) -> DataFrame:
    """Return up to `cap` arbitrary rows per relation. `row_counts` provides each relation's `raw_rows`.

    Large relations are downsampled with a fixed seed during the scan, so each window partition holds only slightly
    more than `cap` rows. The margin is over ten standard deviations, so the sample is never too small in practice.
    """
    if cap < 1:
        raise ValueError(f"A row cap must be at least 1, not {cap}")
    sampled = base.join(row_counts, "source_relation").filter(
        f"rand(0) * raw_rows < {cap + 10 * math.isqrt(cap) + 100}"
    )
    ranked = sampled.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY source_relation ORDER BY load_id) AS row_place",
    )
    return ranked.filter(f"row_place <= {cap}").drop("raw_rows", "row_place")


def first_rows_per_relation(base: DataFrame, cap: int) -> DataFrame:
    """Return the `cap` rows with the lowest `load_id` per relation, numbered from 1 in `row_place`.

    Rows with equal `load_id` are duplicates and each counts toward the cap. They are ranked as one row with a count
    and then exploded, so a window partition holds about 1.4 times `cap` rows regardless of size or duplication.
    """
    if cap < 1:
        raise ValueError(f"A row cap must be at least 1, not {cap}")
    running_total = "sum(copies) OVER (PARTITION BY source_relation ORDER BY load_id ROWS UNBOUNDED PRECEDING)"
    return (
        base.selectExpr("source_relation", "load_id", "struct(*) AS row")
        .join(broadcast_if_small(_load_id_bounds(base, cap)), "source_relation", "left")
        .filter("last_candidate IS NULL OR load_id <= last_candidate")
        .groupBy("source_relation", "load_id", "row")
        .agg(*to_aliased_columns(copies="count(*)"))
        .selectExpr("*", f"{running_total} AS last_place")
        .filter(f"last_place - copies < {cap}")
        .selectExpr(
            "row.*",
            f"explode(sequence(last_place - copies + 1, least(last_place, {cap}))) AS row_place",
        )
    )


def _load_id_bounds(base: DataFrame, cap: int) -> DataFrame:
    """Compute a tight upper bound on the `load_id` of the first `cap` rows of each large relation.

    Ids are hashed into `2 * cap` buckets and each bucket keeps its minimum. The lowest `cap` minimums come from
    distinct rows, so the largest of them is a valid bound. A relation that fills fewer buckets needs no bound.
    """
    return (
        base.groupBy(
            "source_relation",
            *to_aliased_columns(bucket=f"pmod(xxhash64(load_id), {2 * cap})"),
        )
        .agg(*to_aliased_columns(last_candidate="min(load_id)"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY source_relation ORDER BY last_candidate) AS place",
        )
        .filter(f"place = {cap}")
        .select("source_relation", "last_candidate")
    )
