"""Behaviour-based bot scoring for visitors. The user agent isn't used, since a crawler can spoof it."""

from datetime import timedelta

from pyspark.sql import DataFrame

from clickloom.analytics.visitors import HAS_VISITOR
from clickloom.functions.expressions import to_aliased_columns
from clickloom.functions.times import time_bucket
from clickloom.sinks.scratch import materialize

# Volume and breadth are scored against a baseline: this quantile of all visitors or the floor, whichever is higher.
# Scores rise from 0 at the baseline to 1 at the baseline times the multiplier.
HIGH_ACTIVITY_QUANTILE = 0.95
HIGH_ACTIVITY_FLOOR = 10
BOT_ACTIVITY_MULTIPLIER = 10
# Minimum number of active seconds needed to measure timing regularity reliably.
MIN_ACTIVE_SECONDS = 30


def score_visitors(final_df: DataFrame, threshold: float = 0.55) -> DataFrame:
    """Return each visitor's features, timing, breadth and volume scores from 0 to 1, and their weighted mean.

    Humans browse in sessions separated by long idle periods. Timing is bot-like if it is evenly spaced, sparse with
    no sessions, active all day, or extremely bursty. Timing makes up half of the score, so a highly active human
    isn't flagged for volume and breadth alone.
    """
    features_df = materialize(_build_behaviour_features(final_df))
    quantiles = features_df.approxQuantile(
        ["event_count", "distinct_pages"], [HIGH_ACTIVITY_QUANTILE], 1e-4
    )
    event_baseline, page_baseline = (
        max([HIGH_ACTIVITY_FLOOR, *values]) for values in quantiles
    )
    regularity = _linear_score("pause_variation", 0.6, 0.2)
    sparsity = _linear_score("moments / active_hours", 1.5, 1.1)
    cadence = (
        f"if(moments >= {MIN_ACTIVE_SECONDS}, greatest({regularity}, {sparsity}), 0)"
    )
    all_day = _linear_score("active_hours / active_days", 8, 16)
    bursts = _linear_score("peak_hourly_events", 300, 1000)
    scores = to_aliased_columns(
        timing_score=f"greatest({cadence}, {all_day}, {bursts})",
        breadth_score=_excess_activity_score("distinct_pages", page_baseline),
        volume_score=_excess_activity_score("event_count", event_baseline),
    )
    return (
        features_df.select("*", *scores)
        .selectExpr(
            "* EXCEPT (moments)",
            "(2 * timing_score + breadth_score + volume_score) / 4 AS score",
        )
        .selectExpr("*", f"score >= {threshold} AS is_automated")
    )


def _build_behaviour_features(final_df: DataFrame) -> DataFrame:
    """Build one feature row per visitor, aggregating by second and then hour to cap window partitions at 3,600 rows.

    Page pings are timer-driven even for humans, so they count towards volume but not cadence.
    """
    second_expr = time_bucket(
        "coalesce(derived_tstamp, collector_tstamp)", timedelta(seconds=1)
    )
    events = materialize(
        final_df.filter(HAS_VISITOR).selectExpr(
            "domain_userid",
            f"{second_expr} AS second",
            "page_urlpath",
            "event != 'page_ping' AS is_action",
        )
    )
    prev_action = "lag(if(acted, second, NULL)) IGNORE NULLS OVER (PARTITION BY domain_userid, hour ORDER BY second)"
    hourly_df = (
        events.groupBy("domain_userid", "second")
        .agg(*to_aliased_columns(events="count(*)", acted="any(is_action)"))
        .selectExpr("*", "floor(second / 3600) AS hour")
        .selectExpr("*", f"if(acted, second - {prev_action}, NULL) AS pause")
        .groupBy("domain_userid", "hour")
        .agg(
            *to_aliased_columns(
                events="sum(events)",
                moments="count_if(acted)",
                pauses="count(pause)",
                total="sum(pause)",
                squares="sum(pause * pause)",
            )
        )
    )
    timing_df = hourly_df.groupBy("domain_userid").agg(
        *to_aliased_columns(
            event_count="sum(events)",
            moments="sum(moments)",
            active_days="bigint(size(collect_set(floor(hour / 24))))",
            active_hours="count(*)",
            peak_hourly_events="max(events)",
            pause_variation="sqrt(abs(double(sum(squares)) * sum(pauses) / pow(sum(total), 2) - 1))",
        )
    )
    breadth_df = events.groupBy("domain_userid").agg(
        *to_aliased_columns(distinct_pages="count(DISTINCT page_urlpath)")
    )
    return timing_df.join(breadth_df, "domain_userid")


def _linear_score(value_expr: str, human_bound: float, bot_bound: float) -> str:
    """Build a SQL score that is linear from 0 at `human_bound` to 1 at `bot_bound`, clamped, and 0 for null."""
    return f"least(1D, greatest(0D, ({value_expr} - {human_bound}) / ({bot_bound}D - {human_bound}D)))"


def _excess_activity_score(count_column: str, baseline: float) -> str:
    return _linear_score(
        f"log({BOT_ACTIVITY_MULTIPLIER}, {count_column} / double({baseline}))", 0, 1
    )
