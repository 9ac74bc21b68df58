"""Jobs that read the raw tables as file streams.

Each job processes the files added since its last run in `settings.output_dir` and returns its output table. If
`settings.stream_interval` is set, it runs continuously instead.
"""

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs.maintain import summary_columns
from clickloom.operators.conform import conform
from clickloom.plans.migration import Migration
from clickloom.presets import DEFAULTS
from clickloom.settings import Settings
from clickloom.sinks.tables import SavedTable
from clickloom.streaming import events, monitors, visits
from clickloom.streaming.control import create_totals_session


def stream_base_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Conform raw rows to the base schema as their files arrive."""
    migration = Migration(spark, data_dir, settings)
    table = migration.table("streamed_base_events")
    events.start_base_stream(migration, table).awaitTermination()
    return table.read()


def stream_append_new_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append incoming events to the final table, deduplicating by ID and quarantining rows without one."""
    migration = Migration(spark, data_dir, settings).prepare()
    table = migration.final_table()
    events.start_append_stream(
        migration, table, migration.table("streamed_rows_without_id")
    ).awaitTermination()
    return table.read().select(*summary_columns(settings))


def stream_merge_final_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert incoming events into the final table, replacing an event when a higher-ranked duplicate arrives."""
    migration = Migration(spark, data_dir, settings).prepare()
    table = migration.final_table()
    events.start_merge_stream(migration, table).awaitTermination()
    return table.read()


def stream_hourly_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Monitor the incoming feed by hour and source for missing IDs, missing timestamps and late-arriving rows."""
    migration = Migration(create_totals_session(spark), data_dir, settings)
    table = migration.table("hourly_quality")
    monitors.start_quality_monitor(migration, table).awaitTermination()
    return SavedTable(spark, table.path).read()


def stream_unmapped_relations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Alert on incoming relations that are missing from the manifest or match no rename rule."""
    migration = Migration(create_totals_session(spark), data_dir, settings).prepare(
        contexts=False
    )
    table = migration.table("relation_alerts")
    monitors.start_relation_monitor(migration, table).awaitTermination()
    return SavedTable(spark, table.path).read()


def stream_visit_sessions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    page_views: str = "web_pages",
) -> DataFrame:
    """Sessionize streaming page views into web visits, merging visits when a late page view bridges the gap."""
    migration = Migration(spark, data_dir, settings)
    table = migration.table("web_visits", visits.BY_VISIT_DAY)
    views_df = conform(
        [
            migration.warehouse.stream(
                page_views, files_per_batch=settings.files_per_batch
            )
        ],
        settings,
    )
    visits.start_visit_stream(views_df, table, settings).awaitTermination()
    return table.read()
