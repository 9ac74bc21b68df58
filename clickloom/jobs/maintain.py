"""Maintenance jobs for incremental loads, late-arriving rows, rule changes and export file ingestion.

Loads and backfills update the same final table that the migration writes and reports read, creating it if needed.
"""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.times import in_time_range
from clickloom.operators.gather import outlined
from clickloom.plans import incremental
from clickloom.plans.migration import Migration
from clickloom.plans.runner import get_or_rebuild_base, run_migration
from clickloom.plans.summary import LOG_TABLE, refresh_summary
from clickloom.presets import DEFAULTS
from clickloom.settings import Settings, TimeRange
from clickloom.sources.exports import ingest_lines, read_export_folders

# Maps each load number to its collector timestamp range.
LOADS = {
    1: TimeRange(end=datetime(2025, 1, 1)),
    2: TimeRange(datetime(2025, 1, 1), datetime(2025, 1, 16)),
    3: TimeRange(start=datetime(2025, 1, 16)),
}
BACKFILL_WINDOW = TimeRange(datetime(2024, 12, 18), datetime(2025, 1, 1))

Load = tuple[int, DataFrame]


def append_new_events(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    loads: Mapping[int, TimeRange] = LOADS,
) -> DataFrame:
    """Migrate loads incrementally, appending only events whose ID isn't already stored."""
    migration = Migration(spark, data_dir, settings).prepare()
    return append_loads(migration, split_into_loads(migration.build_base(), loads))


def merge_late_copies(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    loads: Mapping[int, TimeRange] = LOADS,
) -> DataFrame:
    """Upsert loads incrementally, replacing a stored event when a higher-ranked duplicate arrives."""
    migration = Migration(spark, data_dir, settings).prepare()
    return merge_loads(migration, split_into_loads(migration.build_base(), loads))


def monitor_ongoing_migration(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    loads: Mapping[int, TimeRange] = LOADS,
) -> DataFrame:
    """Merge loads in order, refreshing the final table's daily summary and logging the changes after each load."""
    migration = Migration(spark, data_dir, settings).prepare()
    final_table = migration.final_table()
    refresh_summary(migration, final_table)
    for load_number, load_df in split_into_loads(migration.build_base(), loads):
        with outlined(load_df) as outline:
            incremental.merge_load(
                migration, final_table, load_df, load_number, outline
            )
        refresh_summary(migration, final_table)
    return migration.table(LOG_TABLE).read()


def backfill_event_days(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    window: TimeRange = BACKFILL_WINDOW,
) -> DataFrame:
    """Backfill the final table's days in `window` to include late-arriving rows, leaving other days unchanged.

    If the table doesn't exist, it is initialized from the rows received before the end of the window.
    """
    migration = Migration(spark, data_dir, settings).prepare()
    base_df = migration.build_base()
    table = migration.final_table()
    if not table.exists:
        on_time_df = base_df.filter(
            in_time_range("collector_tstamp", TimeRange(end=window.end))
        )
        incremental.append_load(migration, table, on_time_df, 0)
    incremental.backfill(migration, table, base_df, window)
    return table.read_stored().select(*summary_columns(settings), "backfilled")


def reapply_changed_rules(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    promote_drafts: bool = True,
) -> DataFrame:
    """Update the final table from the saved base table using the current rename rules, and return changed events.

    With `promote_drafts`, draft rules are also applied. If the final table doesn't exist, a migration runs first. If
    the base table is stale relative to the final table, it is rebuilt first.
    """
    migration = Migration(spark, data_dir, settings)
    if not migration.final_table().exists:
        run_migration(migration)
    revised = Migration(
        spark,
        data_dir,
        settings.changed(use_draft_rules=promote_drafts or settings.use_draft_rules),
    )
    final_table = migration.final_table()
    return incremental.reapply_rules(
        revised, final_table, get_or_rebuild_base(migration, final_table)
    )


def ingest_export_files(
    spark: SparkSession, export_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load JSON Lines export folders into the base schema, quarantine invalid lines, and return each line's status."""
    migration = Migration(spark, export_dir, settings)
    accepted = migration.table("exported_base_events")
    quarantine = migration.table("export_quarantine")
    ingest_lines(read_export_folders(spark, export_dir), accepted, quarantine, settings)
    fields = [
        "event_id",
        "domain_userid",
        "user_id",
        "event_name",
        "page_url",
        "collector_tstamp",
        "derived_tstamp",
    ]
    accepted_df = accepted.read().selectExpr(
        "source_relation", "'ok' AS status", *fields
    )
    return accepted_df.unionByName(
        quarantine.read().drop("line_text"), allowMissingColumns=True
    )


def split_into_loads(base: DataFrame, loads: Mapping[int, TimeRange]) -> list[Load]:
    """Split base rows by collector timestamp into (load number, DataFrame) pairs."""
    return [
        (number, base.filter(in_time_range("collector_tstamp", period)))
        for number, period in loads.items()
    ]


def append_loads(migration: Migration, loads: Iterable[Load]) -> DataFrame:
    """Append loads to the final table in order and return the summary columns of its events."""
    table = migration.final_table()
    for load_number, load_df in loads:
        with outlined(load_df) as outline:
            incremental.append_load(migration, table, load_df, load_number, outline)
    return table.read_stored().selectExpr(
        *summary_columns(migration.settings), "first_load AS load_number"
    )


def merge_loads(migration: Migration, loads: Iterable[Load]) -> DataFrame:
    """Merge loads into the final table in order and return the summary columns of its events."""
    table = migration.final_table()
    for load_number, load_df in loads:
        with outlined(load_df) as outline:
            incremental.merge_load(migration, table, load_df, load_number, outline)
    return table.read_stored().select(
        *summary_columns(migration.settings), "first_load", "last_load"
    )


def summary_columns(settings: Settings) -> list[str]:
    """Return the final table columns that summarize an event's lineage, classification and UI context."""
    ui_context_columns = [
        context.column for context in settings.contexts if context.name == "ui_element"
    ]
    lineage_columns = [
        "event_id",
        "source_relation",
        "collector_tstamp",
        "derived_tstamp",
    ]
    return [*lineage_columns, "app_id", "event_name", "event", *ui_context_columns]
