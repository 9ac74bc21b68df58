"""Jobs that run individual steps of the final stage: rule resolution, classification and context enrichment."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickloom.concurrency import run_concurrently
from clickloom.operators.conform import union_all
from clickloom.operators.contexts import context_elements, origin_column
from clickloom.operators.nested import nest_contexts, payload_members
from clickloom.plans.migration import Migration
from clickloom.plans.runner import run_migration
from clickloom.presets import DEFAULTS, PRODUCT_CONTEXT
from clickloom.reports import rule_audits
from clickloom.settings import Context, Settings
from clickloom.sinks.scratch import staged


def resolve_rename_rules(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve the rename rule for each relation by exact or wildcard match and priority."""
    migration = Migration(spark, data_dir, settings).prepare(contexts=False)
    return rule_audits.relation_winners(migration.base_events(), migration.routes)


def classify_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate events by ID and assign each its standard name, event type and app ID."""
    events = Migration(spark, data_dir, settings).classified_events()
    return events.select(
        "event_id",
        "source_relation",
        "load_id",
        "app_id",
        "original_event_name",
        "event_name",
        "event",
    )


def attach_mobile_contexts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the two standard mobile contexts from each event's device and app columns."""
    mobile_settings = settings.only_contexts("mobile_context", "mobile_application")
    return _attach_contexts(spark, data_dir, mobile_settings, "event_id")


def attach_rule_contexts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attach UI element and email list contexts from the static and conditional rules."""
    return _attach_contexts(
        spark,
        data_dir,
        settings.only_contexts("ui_element", "email_list"),
        "event_id",
        "source_relation",
    )


def attach_inline_contexts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attach UI element and email list contexts from the inline entries, for users without context rule tables."""
    return attach_rule_contexts(
        spark, data_dir, settings.changed(use_inline_contexts=True)
    )


def attach_resource_context(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attach the resource context from a static override, falling back to the resource ID and brand-stripped title."""
    origin_expr = f"{origin_column(settings.context('resource'))} AS origin"
    return _attach_contexts(
        spark,
        data_dir,
        settings.only_contexts("resource"),
        "event_id",
        "page_title",
        origin_expr,
    )


def add_product_context(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    context: Context = PRODUCT_CONTEXT,
) -> DataFrame:
    """Preview an additional custom context, which requires only its definition and any static rules of its type."""
    # Read from the raw tables, since a base table saved without the new context lacks its object column.
    preview_settings = settings.changed(contexts=(context,), read_saved=False)
    return _attach_contexts(
        spark, data_dir, preview_settings, "event_id", "source_relation"
    )


def split_context_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Unnest each context of the final events into its own child table, with the event ID as the join key.

    Each table is saved as `context_<name>`, even if it is empty. The events are migrated once, and each child table
    then reads only its own context column.
    """
    migration = Migration(spark, data_dir, settings)
    columns = [context.column for context in settings.contexts]

    def save_child_table(events: DataFrame, context: Context) -> DataFrame:
        elements = context_elements(events, settings.only_contexts(context.name))
        return migration.table(f"context_{context.name}").replace(elements)

    with staged(
        migration.final_events().select("event_id", "collector_tstamp", *columns)
    ) as events:
        return union_all(
            run_concurrently(
                spark,
                (partial(save_child_table, events, ctx) for ctx in settings.contexts),
            )
        )


def publish_nested_contexts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the final events as `nested_events` with SQL-indexable contexts, and select payload fields by path.

    The migration runs first, unless `settings.read_saved` is set to reuse the existing final table.
    """
    migration = Migration(spark, data_dir, settings)
    final_df = (
        migration.final_events()
        if settings.read_saved
        else run_migration(migration).final
    )
    return payload_members(
        migration.table("nested_events").replace(nest_contexts(final_df, settings)),
        settings,
    )


def _attach_contexts(
    spark: SparkSession, data_dir: str, settings: Settings, *columns: str
) -> DataFrame:
    migration = Migration(spark, data_dir, settings).prepare()
    events = migration.enrich(migration.base_events())
    return events.selectExpr(
        *columns, *(context.column for context in settings.contexts)
    )
