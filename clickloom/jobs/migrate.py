"""Jobs that build and save the base and final tables."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import astuple, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.text import SOURCE
from clickloom.operators.lookups import create_local_df
from clickloom.plans.migration import Migration
from clickloom.plans.release import (
    base_by_source,
    release_source,
    initialize_live_table,
)
from clickloom.plans.runner import STAGES, run_migration, save_base, save_final
from clickloom.presets import DEFAULTS
from clickloom.reports import reconciliation, volumes
from clickloom.settings import Settings, SourceSelection, TimeRange
from clickloom.sinks.documents import publish_lines, to_documents
from clickloom.sinks.tables import FileLayout

YEAR_2024 = TimeRange(datetime(2024, 1, 1), datetime(2025, 1, 1))
PILOT_SOURCES = ("site_web", "radio_android")
ADDITIONAL_APPS = (
    "radio_ios",
    "reader_android",
    "reader_ios",
    "tips_android",
    "tips_ios",
)
ROLLOUT_STAGES = {
    "pilot": SourceSelection(include=PILOT_SOURCES),
    "apps": SourceSelection(include=PILOT_SOURCES + ADDITIONAL_APPS),
    "no_billing": SourceSelection(exclude=("billing",)),
    "full": SourceSelection(),
}


def build_base_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union the selected raw tables and save the base table, with standard fields, context objects and lineage."""
    return save_base(Migration(spark, data_dir, settings))


def build_base_all_columns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save a wide base table that also retains all unmapped raw columns."""
    return save_base(
        Migration(spark, data_dir, settings.changed(keep_unmapped=True)),
        "base_events_all_columns",
    )


def build_final_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and save the final table from the base table: one classified event per ID, with app ID and contexts.

    The base table is built first, unless `settings.read_saved` is set to reuse the existing one.
    """
    return run_migration(
        Migration(spark, data_dir, settings),
        ["final"] if settings.read_saved else STAGES,
    ).final


def build_final_as_documented(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save a final table that retains events with null IDs and evaluates every conditional rule and operator."""
    permissive_settings = settings.changed(keep_null_ids=True, try_all_conditions=True)
    return save_final(
        Migration(spark, data_dir, permissive_settings), "final_events_as_documented"
    )


def run_full_migration(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    stages: Collection[str] = STAGES,
    views: Collection[str] = (),
    resume: bool = True,
) -> DataFrame:
    """Migrate all declared sources, or those selected in the settings, and return row counts per relation.

    See `run_migration` for running a single stage, using views and resuming an interrupted run.
    """
    migration = Migration(
        spark, data_dir, settings.changed(sources=settings.sources or SourceSelection())
    )
    result = run_migration(migration, stages, views, resume)
    if result.final is None:
        return volumes.relation_counts(result.base, "base_rows")
    return volumes.migration_summary(result.base, result.final, settings)


def migrate_relation_tables(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    database: str = "ARCHIVE",
    rules_location: str | None = None,
) -> DataFrame:
    """Migrate a warehouse with one `schema__name` table per relation, as declared in its relation manifest.

    Only the included tables of `database` are read; missing tables are listed in a warning. A database, relation
    manifest or rules location set in `settings.layout` takes precedence.
    """
    layout = replace(
        settings.layout,
        raw_tables=(),
        relation_table="{schema}__{table}",
        relation_manifest=settings.layout.relation_manifest or "relation_manifest",
        database=settings.layout.database or database,
        rules_location=settings.layout.rules_location or rules_location,
    )
    return run_migration(
        Migration(spark, data_dir, settings.changed(layout=layout))
    ).final


def switch_to_views(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    back: bool = False,
) -> DataFrame:
    """Register base and final as persistent views, so they reflect the raw tables without a rebuild.

    With `back`, both are materialized as tables again under the same names. Returns row counts per relation.
    """
    db_settings = settings.changed(
        output_database=settings.output_database or spark.catalog.currentDatabase()
    )
    result = run_migration(
        Migration(spark, data_dir, db_settings),
        views=() if back else STAGES,
        resume=False,
    )
    return volumes.migration_summary(result.base, result.final, settings)


def run_dev_migration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Migrate a limited number of rows per relation into the dev target, to test mappings cheaply."""
    migration = Migration(spark, data_dir, settings.changed(target="dev"))
    result = run_migration(migration)
    summary_df = volumes.migration_summary(result.base, result.final, settings)
    return summary_df.join(migration.relation_sizes, "source_relation").selectExpr(
        "source_relation",
        "raw_rows",
        "base_rows",
        "base_rows < raw_rows AS capped",
        "final_rows",
    )


def migrate_time_range(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    period: TimeRange = YEAR_2024,
) -> DataFrame:
    """Save a final table filtered by event time to `settings.time_range`, or to `period` if no range is set."""
    if settings.time_range == TimeRange():
        settings = settings.changed(time_range=period)
    return save_final(Migration(spark, data_dir, settings), "final_events_in_range")


def rollout_sources_in_stages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    stages: Mapping[str, SourceSelection] = ROLLOUT_STAGES,
) -> DataFrame:
    """Rebuild the final table with each rollout stage's sources, and record its size after each stage."""
    migration = Migration(spark, data_dir, settings).prepare()
    table, snapshots = migration.final_table(), []
    with base_by_source(migration, stages.values()) as get_base:
        for label, sources in stages.items():
            events = migration.stored_events(get_base(sources))
            saved_df = table.replace(
                events, grouped=True, sources=migration.source_names(sources)
            )
            snapshots.append(
                volumes.scale_snapshot(saved_df, label, settings.now()).first()
            )
    schema = "scale_level string, total_rows long, unique_sources long, measured_at timestamp_ntz"
    return create_local_df(spark, snapshots, schema)


def ramp_row_caps(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    caps: Sequence[int] = (1000, 10_000, 100_000),
) -> DataFrame:
    """Dry-run the migration at increasing, deterministic row limits per relation and report growth per source."""
    migration = Migration(spark, data_dir, settings).prepare(contexts=False)
    return reconciliation.growth_by_cap(migration.build_base(), migration.routes, caps)


def release_with_rollback(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    first_sources: Sequence[str] = ("radio_ios",),
    added_sources: Sequence[str] = ("radio_android", "site_web", "shop_web"),
) -> DataFrame:
    """Add sources to the live table one at a time, keeping the previous version if a candidate fails validation."""
    migration = Migration(spark, data_dir, settings).prepare()
    live_table = migration.table("live_events")
    selection = SourceSelection(
        include=(*live_table.notes.get("sources", first_sources), *added_sources)
    )
    with base_by_source(migration, [selection]) as get_base:
        if not live_table.exists:
            initialize_live_table(migration, get_base, live_table, first_sources)
        steps = [
            (
                step,
                source,
                *astuple(release_source(migration, get_base, live_table, source)),
                live_table.read().count(),
            )
            for step, source in enumerate(added_sources, start=1)
        ]
    outcome_schema = (
        "candidate_events long, unclassified_events long, published boolean"
    )
    return create_local_df(
        spark,
        steps,
        f"step int, added_source string, {outcome_schema}, live_events long",
    )


def write_clustered_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save the final events partitioned by date and source for partition pruning, and return counts per partition."""
    migration = Migration(spark, data_dir, settings)
    partition_columns = ("event_date", "source_schema")
    layout = FileLayout(
        partition_by=partition_columns, sort_by=["source_relation", "derived_tstamp"]
    )
    day = "to_date(derived_tstamp) AS event_date"
    source = f"{SOURCE} AS source_schema"
    with migration.events_to_write() as (events, by_day):
        saved_df = migration.table("clustered_events", layout).replace(
            events.selectExpr("*", day, source), by_day
        )
    return volumes.partition_volumes(saved_df, *partition_columns)


def export_event_documents(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    compression: str = "gzip",
) -> DataFrame:
    """Export the final events as JSON Lines files to the fixed `event_documents` directory, and return the lines."""
    migration = Migration(spark, data_dir, settings)
    with migration.events_to_write() as (events, _):
        lines = publish_lines(
            to_documents(events, settings),
            migration.output_dir,
            "event_documents",
            compression,
        )
    return lines.selectExpr(
        "get_json_object(document, '$.event_id') AS event_id", "document"
    )
