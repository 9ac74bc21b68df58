"""Reports on ingestion gaps, late-arriving events and clock skew."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from clickloom.functions.expressions import literal, to_aliased_columns
from clickloom.functions.text import SOURCE
from clickloom.functions.times import interval, floor_time_diff
from clickloom.operators.timelines import summarize_spans


def find_ingestion_gaps(
    base_df: DataFrame, now: datetime, gap_threshold: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find periods over `gap_threshold` in which a relation received no events; `ongoing` flags gaps still open."""
    arrivals_df = base_df.filter("collector_tstamp IS NOT NULL")
    spans_df = summarize_spans(
        arrivals_df, "source_relation", "collector_tstamp", gap_threshold
    )
    gap_end = f"coalesce(resumed, {literal(now)})"
    return (
        spans_df.selectExpr(
            "*",
            "lead(span_start) OVER (PARTITION BY source_relation ORDER BY span_start) AS resumed",
        )
        .filter(f"{gap_end} - span_end > {interval(gap_threshold)}")
        .selectExpr(
            "source_relation",
            "span_end AS silent_from",
            f"{gap_end} AS silent_until",
            f"{floor_time_diff('span_end', gap_end, timedelta(hours=1))} AS silent_hours",
            "resumed IS NULL AS ongoing",
        )
    )


def arrival_audit(final_df: DataFrame) -> DataFrame:
    """Count each source's events by arrival delay, along with those sent from a device with clock skew."""
    delays_df = final_df.selectExpr(
        f"{SOURCE} AS source_schema",
        "collector_tstamp - derived_tstamp AS delay",
        "abs(collector_tstamp - dvce_sent_tstamp) AS clock_error",
    )
    return delays_df.groupBy("source_schema").agg(
        *to_aliased_columns(
            total_events="count(*)",
            no_time="count_if(delay IS NULL)",
            in_future="count_if(delay < INTERVAL 0 HOUR)",
            on_time="count_if(delay >= INTERVAL 0 HOUR AND delay <= INTERVAL 1 HOUR)",
            late_hours="count_if(delay > INTERVAL 1 HOUR AND delay <= INTERVAL 1 DAY)",
            late_days="count_if(delay > INTERVAL 1 DAY AND delay <= INTERVAL 30 DAY)",
            too_old="count_if(delay > INTERVAL 30 DAY)",
            wrong_clock="count_if(clock_error > INTERVAL 5 MINUTE)",
        )
    )
