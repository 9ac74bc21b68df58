"""Audit jobs for row count reconciliation, deduplication and rule diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.plans.migration import Migration
from clickloom.presets import DEFAULTS
from clickloom.reports import reconciliation, rule_audits
from clickloom.settings import Settings, SourceSelection


def row_count_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile raw row counts with migrated, skipped and duplicate rows; report undeclared and empty relations.

    Event counts come from the saved final table if it exists.
    """
    migration = Migration(spark, data_dir, settings).as_saved().prepare(contexts=False)
    raw_ids = reconciliation.raw_ids(migration.raw_tables(SourceSelection()), settings)
    selected_ids = raw_ids.join(migration.selected(), "source_relation", "left_semi")
    dedup_outcomes = reconciliation.deduplication_outcomes(
        selected_ids, migration.routes, settings, migration.saved_events()
    )
    return reconciliation.reconcile_row_counts(
        raw_ids, dedup_outcomes, migration.declared, migration.settings
    )


def duplicate_id_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which relations share event IDs, to explain the rows dropped by deduplication."""
    return reconciliation.shared_ids(Migration(spark, data_dir, settings).base_events())


def conflicting_copies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List event IDs with conflicting duplicates, where deduplication loses distinct events or values."""
    return reconciliation.conflicting_duplicates(
        Migration(spark, data_dir, settings).base_events()
    )


def values_lost_with_copies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count events whose retained row lacks a value found in a dropped duplicate, to check deduplication priority."""
    migration = Migration(spark, data_dir, settings).prepare(contexts=False)
    field_names = [field.name for field in settings.fields]
    return reconciliation.lost_values(
        migration.base_events(), migration.routes, field_names
    )


def app_id_origins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report where each source's app IDs come from, to find sources that need an app ID in the manifest."""
    migration = Migration(spark, data_dir, settings).prepare(contexts=False)
    return rule_audits.app_id_origins(migration.survivors(migration.base_events()))


def rule_conflict_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find relations that match multiple rename rules or none, with the number of rows affected."""
    migration = Migration(spark, data_dir, settings)
    return rule_audits.rename_conflicts(migration.base_events(), migration.rename_rules)


def rename_rule_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how often each rename rule matches and is applied, to find unused and shadowed rules."""
    migration = Migration(spark, data_dir, settings).prepare(contexts=False)
    base_events = migration.base_events()
    return rule_audits.rename_usage(
        base_events, migration.survivors(base_events), migration.rename_rules
    )


def context_rule_fanout(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find relations where joining every event to every context rule would cause fan-out."""
    migration = Migration(spark, data_dir, settings)
    return rule_audits.context_fanout(migration.plain_events(), migration.context_rules)


def missing_context_diagnosis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explain why events lack a UI or email context: no rule, an inactive or ignored rule, or a failed condition."""
    migration = Migration(spark, data_dir, settings).prepare()
    events = migration.classified_events()
    return rule_audits.missing_contexts(
        events, migration.context_rules, migration.relation_rules, settings
    )


def conditional_rule_hits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the events that match each conditional rule and the events that receive its payload."""
    migration = Migration(spark, data_dir, settings).prepare()
    events = migration.classified_events()
    return rule_audits.conditional_hits(
        events, migration.context_rules, migration.relation_rules, settings
    )
