"""Event volume reports by type, source and date."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.envelopes import has_context
from clickloom.functions.expressions import literal, to_aliased_columns, quoted
from clickloom.functions.text import SOURCE
from clickloom.settings import Settings

_TIME_SPAN = {
    "earliest_event": "min(derived_tstamp)",
    "latest_event": "max(derived_tstamp)",
}


def classification_counts(
    final_df: DataFrame, largest_first: bool = False
) -> DataFrame:
    """Count events per relation, original name and type, sorted by relation and name or by descending count."""
    counts_df = final_df.groupBy("source_relation", "original_event_name", "event").agg(
        *to_aliased_columns(event_count="count(*)")
    )
    sort_columns = ["source_relation", F.asc_nulls_last("original_event_name"), "event"]
    return counts_df.orderBy(
        [F.desc("event_count"), *sort_columns] if largest_first else sort_columns
    )


def source_volumes(final_df: DataFrame) -> DataFrame:
    """Return the event count and the earliest and latest event time per source, largest source first."""
    volumes_df = final_df.groupBy(*to_aliased_columns(source_schema=SOURCE)).agg(
        *to_aliased_columns(row_count="count(*)", **_TIME_SPAN)
    )
    return volumes_df.orderBy(F.desc("row_count"), "source_schema")


def scale_snapshot(final_df: DataFrame, label: str, now: datetime) -> DataFrame:
    """Return one row with the table's event and relation counts, for comparison across rollout stages."""
    return final_df.selectExpr(
        f"{literal(label)} AS scale_level",
        "count(*) AS total_rows",
        "count(DISTINCT source_relation) AS unique_sources",
        f"{literal(now)} AS measured_at",
    )


def daily_quality(final_df: DataFrame, today: date, days: int = 30) -> DataFrame:
    """Count events, relations and null IDs for the latest `days` dates since `today - days`, including future dates."""
    start_time = datetime.combine(today - timedelta(days=days), time.min)
    return (
        final_df.filter(f"derived_tstamp >= {literal(start_time)}")
        .groupBy(*to_aliased_columns(event_date="to_date(derived_tstamp)"))
        .agg(
            *to_aliased_columns(
                daily_events="count(*)",
                unique_sources_per_day="count(DISTINCT source_relation)",
                null_event_ids="count_if(event_id IS NULL)",
            )
        )
        .orderBy(F.desc("event_date"))
        .limit(days)
    )


def health_check(final_df: DataFrame, label: str, now: datetime) -> DataFrame:
    """Return one row with the table's event, day and relation counts and its event time range."""
    # Two distinct counts would expand every row threefold, so pre-aggregate by day and relation.
    daily_counts_df = final_df.groupBy(
        "source_relation", *to_aliased_columns(event_date="to_date(derived_tstamp)")
    ).agg(*to_aliased_columns(events="count(*)", **_TIME_SPAN))
    return daily_counts_df.selectExpr(
        f"{literal(label)} AS status",
        "coalesce(sum(events), 0) AS total_events",
        "count(DISTINCT event_date) AS days_of_data",
        "min(earliest_event) AS earliest_event",
        "max(latest_event) AS latest_event",
        "count(DISTINCT source_relation) AS total_sources",
        f"{literal(now)} AS check_time",
    )


def partition_volumes(final_df: DataFrame, *partition_by: str) -> DataFrame:
    """Return the event count, relation count and event time range for each partition of a saved table."""
    return final_df.groupBy(*partition_by).agg(
        *to_aliased_columns(
            event_count="count(*)",
            relations="count(DISTINCT source_relation)",
            **_TIME_SPAN,
        )
    )


def relation_counts(df: DataFrame, count_column: str) -> DataFrame:
    """Return the row count per relation in a column named by `count_column`."""
    return df.groupBy("source_relation").agg(
        *to_aliased_columns(**{count_column: "count(*)"})
    )


def migration_summary(
    base_df: DataFrame, final_df: DataFrame, settings: Settings
) -> DataFrame:
    """Count each relation's base rows, final events, events by type and events with a context."""
    has_any_context = (
        " OR ".join(
            has_context(quoted(context.column)) for context in settings.contexts
        )
        or "false"
    )
    final_counts_df = final_df.groupBy("source_relation").agg(
        *to_aliased_columns(
            final_rows="count(*)",
            page_views="count_if(event = 'page_view')",
            page_pings="count_if(event = 'page_ping')",
            unstruct_events="count_if(event = 'unstruct')",
            events_with_context=f"count_if({has_any_context})",
        )
    )
    return (
        relation_counts(base_df, "base_rows")
        .join(final_counts_df, "source_relation", "left")
        .fillna(0)
    )


def daily_outliers(
    final_df: DataFrame, first_day: date, last_day: date, factor: int = 2
) -> DataFrame:
    """Count daily events per source, flagging a 'spike' or 'drop' beyond `factor` of its median for the period."""
    event_date = "to_date(derived_tstamp)"
    date_bounds = f"{literal(first_day)}, {literal(last_day)}"
    date_in_range = f"if({event_date} BETWEEN {literal(first_day)} AND {literal(last_day)}, {event_date}, NULL)"
    daily_counts_df = (
        final_df.groupBy(*to_aliased_columns(source_schema=SOURCE, day=date_in_range))
        .agg(*to_aliased_columns(events="count(*)"))
        .groupBy("source_schema")
        .agg(
            *to_aliased_columns(
                by_day="map_from_entries(collect_list(struct(day, events)) FILTER (WHERE day IS NOT NULL))"
            )
        )
    )
    outlier_label = f"""CASE WHEN event_count > {factor} * median_count THEN 'spike'
        WHEN {factor} * event_count < median_count THEN 'drop' ELSE 'normal' END"""
    return (
        daily_counts_df.selectExpr(
            "*", f"explode(sequence({date_bounds})) AS event_date"
        )
        .selectExpr(
            "source_schema",
            "event_date",
            "coalesce(by_day[event_date], 0) AS event_count",
        )
        .selectExpr(
            "*", "median(event_count) OVER (PARTITION BY source_schema) AS median_count"
        )
        .selectExpr("*", f"{outlier_label} AS verdict")
    )
