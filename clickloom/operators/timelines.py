"""Skew-resistant sessionization and forward fill that avoid sending all of a visitor's events to one task."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from clickloom.functions.expressions import to_aliased_columns
from clickloom.functions.times import interval, time_bucket
from clickloom.operators.skew import find_hot_keys

FILL_SLOT = timedelta(minutes=1)


def summarize_spans(
    events: DataFrame, key: str, time_col: str, gap: timedelta, /, **aggregations: str
) -> DataFrame:
    """Aggregate events into spans (`span_start` to `span_end`) that never cross a session boundary.

    A span covers a key's events in one fixed time bucket of width `gap`. The number of spans per key is therefore
    bounded by the time range regardless of event volume: 48 per day for a 30-minute gap.
    """
    return (
        events.groupBy(key, *to_aliased_columns(slot=time_bucket(time_col, gap)))
        .agg(
            *to_aliased_columns(
                span_start=f"min({time_col})",
                span_end=f"max({time_col})",
                **aggregations,
            )
        )
        .drop("slot")
    )


def number_sessions(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Add a 1-based `session_index` that increments after inactivity longer than `gap`. Spans may overlap."""
    window_spec = f"PARTITION BY {key} ORDER BY span_start"
    max_prior_end = f"max(span_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = spans.selectExpr(
        "*",
        f"if(span_start - {max_prior_end} <= {interval(gap)}, 0, 1) AS opens_session",
    )
    return flagged.selectExpr(
        "* EXCEPT (opens_session)",
        f"sum(opens_session) OVER ({window_spec}) AS session_index",
    )


def fill_forward(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Forward-fill nulls in `value_col` with the latest value for the same keys as of each row's timestamp.

    Timestamp ties resolve to the smallest value. Rows with a null key or timestamp are unchanged. Regular keys
    use a single window, while hot keys are filled per time bucket. `df` is scanned several times, so it should
    be a materialized table.
    """
    keys = list(keys)
    is_fillable = " AND ".join(f"{column} IS NOT NULL" for column in [*keys, time_col])
    fillable_df = df.filter(is_fillable)
    hot_keys = find_hot_keys(fillable_df, keys)
    return (
        df.filter(f"NOT ({is_fillable})")
        .unionByName(
            _fill_in_order(
                fillable_df.join(hot_keys, keys, "left_anti"), keys, time_col, value_col
            )
        )
        .unionByName(
            _fill_by_slot(
                fillable_df.join(hot_keys, keys, "left_semi"), keys, time_col, value_col
            )
        )
    )


def _fill_in_order(
    df: DataFrame, keys: list[str], time_col: str, value_col: str
) -> DataFrame:
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {time_col} NULLS FIRST, {value_col} DESC NULLS LAST"
    last_non_null = (
        f"last({value_col}) IGNORE NULLS OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    )
    return df.selectExpr(f"* EXCEPT ({value_col})", f"{last_non_null} AS {value_col}")


def _fill_by_slot(
    df: DataFrame, keys: list[str], time_col: str, value_col: str
) -> DataFrame:
    """Forward-fill each time bucket's distinct timestamps, seeded with the last value from earlier buckets."""
    per_timestamp = (
        df.groupBy(*keys, time_col)
        .agg(*to_aliased_columns(latest=f"min({value_col})"))
        .selectExpr("*", f"{time_bucket(time_col, FILL_SLOT)} AS slot")
    )
    prior_buckets = f"PARTITION BY {', '.join(keys)} ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    seeds = (
        per_timestamp.groupBy(*keys, "slot")
        .agg(
            *to_aliased_columns(
                closing=f"max_by(latest, {time_col}) FILTER (WHERE latest IS NOT NULL)"
            )
        )
        .selectExpr(
            *keys,
            "slot",
            f"last(closing) IGNORE NULLS OVER ({prior_buckets}) AS latest",
        )
    )
    # Seed rows have a null timestamp, so they sort first in their bucket and never match in the join below.
    filled = _fill_in_order(
        per_timestamp.unionByName(seeds, allowMissingColumns=True),
        [*keys, "slot"],
        time_col,
        "latest",
    )
    return df.join(filled, [*keys, time_col]).selectExpr(
        f"* EXCEPT (slot, latest, {value_col})",
        f"coalesce({value_col}, latest) AS {value_col}",
    )
