"""Derive sessions and time on page, neither of which the trackers recorded."""

from datetime import timedelta

from pyspark.sql import DataFrame

from clickloom.analytics.visitors import ID_ORDER, filter_timestamped_visitor_events
from clickloom.functions.expressions import to_aliased_columns
from clickloom.functions.times import interval, floor_time_diff
from clickloom.operators.timelines import fill_forward, number_sessions, summarize_spans
from clickloom.sinks.scratch import materialize

SESSION_GAP = timedelta(minutes=30)


def sessionize(final_events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session. A session ends when the visitor is inactive for longer than `gap`."""
    spans = summarize_spans(
        filter_timestamped_visitor_events(final_events),
        "domain_userid",
        "derived_tstamp",
        gap,
        events="count(*)",
        views="count_if(event = 'page_view')",
        first_path=f"min(struct(derived_tstamp, {ID_ORDER}, page_urlpath)).page_urlpath",
    )
    return (
        number_sessions(spans, "domain_userid", gap)
        .groupBy("domain_userid", "session_index")
        .agg(
            *to_aliased_columns(
                session_start="min(span_start)",
                session_end="max(span_end)",
                event_count="sum(events)",
                page_views="sum(views)",
                landing_path="min_by(first_path, span_start)",
            )
        )
    )


def compute_page_engagement(
    final_events: DataFrame, lookback: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each page view with its ping count and the seconds from the view to its last ping.

    Each ping is matched to the visitor's latest view of the same page within `lookback`.
    """
    page_events = materialize(
        filter_timestamped_visitor_events(final_events)
        .filter("page_urlpath IS NOT NULL AND event IN ('page_view', 'page_ping')")
        .selectExpr(
            "domain_userid",
            "page_urlpath",
            "derived_tstamp",
            "event = 'page_ping' AS is_ping",
            f"if(event = 'page_view', struct({ID_ORDER}, derived_tstamp AS viewed), NULL) AS view",
        )
    )
    return (
        fill_forward(
            page_events, ["domain_userid", "page_urlpath"], "derived_tstamp", "view"
        )
        .filter(f"derived_tstamp - view.viewed <= {interval(lookback)}")
        .groupBy("view.event_id", "domain_userid", "page_urlpath", "view.viewed")
        .agg(
            *to_aliased_columns(
                pings="count_if(is_ping)", last_seen="max(derived_tstamp)"
            )
        )
        .selectExpr(
            "event_id",
            "domain_userid",
            "page_urlpath",
            "viewed AS derived_tstamp",
            "pings",
            f"{floor_time_diff('viewed', 'last_seen', timedelta(seconds=1))} AS engaged_seconds",
        )
    )
