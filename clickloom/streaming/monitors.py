"""Streaming aggregations that monitor incoming data. State is one row per source and hour, or per relation."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.expressions import to_aliased_columns
from clickloom.functions.text import SOURCE
from clickloom.functions.times import hour_start
from clickloom.operators.classify import route
from clickloom.operators.conform import union_raw_tables
from clickloom.plans.migration import Migration
from clickloom.sinks.tables import SavedTable
from clickloom.sources.manifest import is_selected
from clickloom.streaming.control import start_totals


def start_quality_monitor(migration: Migration, table: SavedTable) -> StreamingQuery:
    """Count null IDs, null timestamps and rows over an hour late, per source and arrival hour."""
    hourly_metrics_df = (
        migration.build_base(streaming=True)
        .groupBy(
            *to_aliased_columns(
                source_schema=SOURCE, hour_start=hour_start("collector_tstamp")
            )
        )
        .agg(
            *to_aliased_columns(
                row_count="count(*)",
                null_ids="count_if(event_id IS NULL)",
                null_times="count_if(derived_tstamp IS NULL)",
                late_rows="count_if(collector_tstamp - derived_tstamp > INTERVAL 1 HOUR)",
            )
        )
    )
    return start_totals(hourly_metrics_df, table, migration.settings)


def start_relation_monitor(migration: Migration, table: SavedTable) -> StreamingQuery:
    """Maintain one alert per incoming relation that is 'undeclared', or is selected for migration but has 'no_rule'.

    Relations are validated after aggregation, so restarting with a corrected manifest or rule clears the alert.
    """
    settings = migration.settings
    received_field = settings.field("collector_tstamp")
    relation_stats_df = (
        union_raw_tables(
            migration.raw_tables(streaming=True),
            lambda raw: [f"{raw.field(received_field)} AS received"],
        )
        .groupBy("source_relation")
        .agg(
            *to_aliased_columns(
                row_count="count(*)",
                first_received="min(received)",
                last_received="max(received)",
            )
        )
    )
    problem_expr = f"""CASE WHEN source_name IS NULL THEN 'undeclared'
        WHEN {is_selected(settings.sources)} AND rename_rule_id IS NULL THEN 'no_rule' END"""

    def build_alerts(totals_df: DataFrame) -> DataFrame:
        return (
            route(
                totals_df.join(migration.declared, "source_relation", "left"),
                migration.routes,
            )
            .selectExpr(
                "source_relation",
                f"{problem_expr} AS problem",
                "row_count",
                "first_received",
                "last_received",
            )
            .filter("problem IS NOT NULL")
        )

    return start_totals(relation_stats_df, table, settings, build_alerts)
