"""Incremental sessionization of page views into web visits, with support for out-of-order events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickloom.analytics.sessions import SESSION_GAP
from clickloom.analytics.visitors import filter_timestamped_visitor_events
from clickloom.functions.expressions import is_one_of, to_aliased_columns
from clickloom.functions.times import interval
from clickloom.operators.timelines import number_sessions, summarize_spans
from clickloom.settings import Settings
from clickloom.sinks.scratch import staged
from clickloom.sinks.tables import KEY, FileLayout, SavedTable
from clickloom.streaming.control import is_new_batch, start_stream

# Visits are partitioned by start date. The few that last longer than this go to the null partition.
SHORT_VISIT = timedelta(hours=12)
BY_VISIT_DAY = FileLayout(
    ["visit_day"], key="concat(visit_start, '/', domain_userid)", hidden=["visit_day"]
)


def start_visit_stream(
    page_views_df: DataFrame,
    table: SavedTable,
    settings: Settings,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain one row per visit in the table, from a stream of page views in the base schema."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(table, batch_id):
            merge_views(table, batch_df, gap, batch=batch_id)

    return start_stream(
        filter_timestamped_visitor_events(page_views_df).select(
            "domain_userid", "derived_tstamp"
        ),
        table,
        write_batch,
        settings,
    )


def merge_views(
    table: SavedTable,
    page_views_df: DataFrame,
    gap: timedelta = SESSION_GAP,
    **notes: object,
) -> None:
    """Upsert visits from new page views, each of which starts a visit, extends one, or merges two.

    Stored visits are treated as time spans, so no page view is read twice. Only date partitions near the new views
    are scanned, and unaffected visits are not rewritten.
    """
    new_spans_df = summarize_spans(
        page_views_df, "domain_userid", "derived_tstamp", gap, page_rows="count(*)"
    )
    if not table.exists:
        table.append(
            _aggregate_visits(number_sessions(new_spans_df, "domain_userid", gap)),
            **notes,
        )
        return
    with staged(new_spans_df) as incoming_df:
        existing_df = find_candidate_visits(table, incoming_df, gap).withColumnsRenamed(
            {"visit_start": "span_start", "visit_end": "span_end"}
        )
        spans_df = number_sessions(
            existing_df.unionByName(incoming_df, allowMissingColumns=True),
            "domain_userid",
            gap,
        )
        has_new_span = (
            f"any({KEY} IS NULL) OVER (PARTITION BY domain_userid, session_index)"
        )
        with staged(
            spans_df.selectExpr("*", f"{has_new_span} AS changed").filter("changed")
        ) as changed_df:
            table.append(
                _aggregate_visits(changed_df),
                changed_df.filter(f"{KEY} IS NOT NULL"),
                **notes,
            )


def find_candidate_visits(
    table: SavedTable, spans_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return stored visits for the visitors in `spans_df`, pruned to partitions that could hold a mergeable visit."""
    start_dates = f"sequence(to_date(span_start - {interval(gap + SHORT_VISIT)}), to_date(span_end + {interval(gap)}))"
    days_df = (
        spans_df.selectExpr(f"explode({start_dates}) AS day")
        .distinct()
        .selectExpr("string(day)")
    )
    partition_filter = f"visit_day IS NULL OR {is_one_of('string(visit_day)', (day for (day,) in days_df.collect()))}"
    return (
        table.read_stored()
        .filter(partition_filter)
        .join(spans_df, "domain_userid", "left_semi")
    )


def _aggregate_visits(spans_df: DataFrame) -> DataFrame:
    day_expr = f"if(visit_end - visit_start <= {interval(SHORT_VISIT)}, to_date(visit_start), NULL)"
    return (
        spans_df.groupBy("domain_userid", "session_index")
        .agg(
            *to_aliased_columns(
                visit_start="min(span_start)",
                visit_end="max(span_end)",
                page_rows="sum(page_rows)",
            )
        )
        .selectExpr("* EXCEPT (session_index)", f"{day_expr} AS visit_day")
    )
