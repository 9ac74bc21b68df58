"""Approximate metrics from mergeable sketches. Each report scans the base table once and shuffles only sketches."""

from collections.abc import Sequence
from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame

from clickloom.functions.expressions import literal, to_aliased_columns, quoted
from clickloom.functions.text import SOURCE, is_non_empty
from clickloom.functions.times import floor_time_diff

# HyperLogLog sketches with 2**14 registers take 8 KB and have a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 20_000
# With this many counters, the error of a frequent-items sketch is below 0.1% of the row count.
HEAVY_KEY_COUNTERS = 4096

DELAY_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99, "p999_ms": 0.999}
KEY_FIELDS = ("event_id", "domain_userid", "user_id", "page_urlpath")


def rolling_visitors(
    base_df: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct visitors per source over rolling windows by merging daily HyperLogLog sketches."""
    daily_sketches_df = (
        base_df.filter(is_non_empty("domain_userid"))
        .groupBy(
            *to_aliased_columns(
                source_schema=SOURCE, visit_date="to_date(collector_tstamp)"
            )
        )
        .agg(
            *to_aliased_columns(
                visitors=f"hll_sketch_agg(domain_userid, {SKETCH_BITS})"
            )
        )
    )

    def build_estimate_expr(days: int) -> str:
        window_spec = f"PARTITION BY source_schema ORDER BY visit_date RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW"
        return f"hll_sketch_estimate(hll_union_agg(visitors) OVER ({window_spec})) AS visitors_{days}d"

    return daily_sketches_df.selectExpr(
        "source_schema", "visit_date", *map(build_estimate_expr, window_days)
    )


def field_cardinality(base_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return non-null and approximate distinct counts per field and source, with totals under a null source."""

    def build_summary_expr(name: str) -> str:
        column = quoted(name)
        sketch_expr = f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})"
        return f"struct({literal(name)} AS field_name, count({column}) AS filled, {sketch_expr} AS sketch)"

    return (
        base_df.groupBy(*to_aliased_columns(source_schema=SOURCE))
        .agg(
            *to_aliased_columns(
                summaries=f"array({', '.join(map(build_summary_expr, fields))})"
            )
        )
        .selectExpr("source_schema", "inline(summaries)")
        .groupingSets(
            [["source_schema", "field_name"], ["field_name"]],
            "source_schema",
            "field_name",
        )
        .agg(
            *to_aliased_columns(
                filled_rows="sum(filled)",
                distinct_values="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
    )


def arrival_delays(base_df: DataFrame) -> DataFrame:
    """Return approximate quantiles and the maximum of event-to-arrival latency per source, in milliseconds."""
    delay_expr = floor_time_diff(
        "derived_tstamp", "collector_tstamp", timedelta(milliseconds=1)
    )
    quantiles_expr = f"percentile_approx(delay, array({', '.join(map(str, DELAY_QUANTILES.values()))}), {QUANTILE_ACCURACY})"
    return (
        base_df.filter("derived_tstamp IS NOT NULL AND collector_tstamp IS NOT NULL")
        .selectExpr(f"{SOURCE} AS source_schema", f"{delay_expr} AS delay")
        .groupBy("source_schema")
        .agg(
            *to_aliased_columns(
                row_count="count(*)", quantiles=quantiles_expr, max_ms="max(delay)"
            )
        )
        .selectExpr(
            "source_schema",
            "row_count",
            *(
                f"quantiles[{index}] AS {name}"
                for index, name in enumerate(DELAY_QUANTILES)
            ),
            "max_ms",
        )
    )


def heavy_hitters(
    base_df: DataFrame, fields: Sequence[str] = KEY_FIELDS, min_share: float = 0.01
) -> DataFrame:
    """Find the values of each field that account for at least `min_share` of all rows.

    The threshold is 75% of `min_share`, so sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_share

    def build_top_k_expr(name: str) -> str:
        sketch_expr = f"approx_top_k({quoted(name)}, {ceil(1 / threshold) + 1}, {max(HEAVY_KEY_COUNTERS, ceil(40 / min_share))})"
        return f"struct({literal(name)} AS field_name, {sketch_expr} AS items)"

    return (
        base_df.selectExpr(
            "count(*) AS total_rows",
            f"array({', '.join(map(build_top_k_expr, fields))}) AS sketches",
        )
        .selectExpr("total_rows", "inline(sketches)")
        .selectExpr(
            "field_name", "inline(items) AS (field_value, estimated_rows)", "total_rows"
        )
        .filter(
            f"field_value IS NOT NULL AND estimated_rows >= {threshold}D * total_rows"
        )
    )
