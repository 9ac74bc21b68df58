"""Jobs that validate the final table: volumes, contexts, timestamps and acceptance criteria."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from clickloom.concurrency import run_concurrently
from clickloom.operators.context_rules import inline_rules
from clickloom.plans.migration import Migration
from clickloom.plans.runner import save_final
from clickloom.presets import DEFAULTS
from clickloom.reports import contexts, reconciliation, timeliness, validation, volumes
from clickloom.settings import Settings


def validate_migration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run all expectations against a saved final table, save the results, then raise if the schema is invalid.

    With `settings.read_saved`, the migration's final table is validated; otherwise a candidate is built and saved.
    """
    migration = Migration(spark, data_dir, settings)
    final_df = (
        migration.final_events()
        if settings.read_saved
        else save_final(migration, "candidate_events")
    )
    results_df = validation.check_expectations(
        final_df, migration.routes_in, migration.context_rules, settings
    )
    saved_df = migration.table("validation_verdicts").replace(results_df)
    validation.validate_final_schema(final_df, settings)
    return saved_df


def compare_migration_runs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    proposed: Settings | None = None,
) -> DataFrame:
    """Save final tables for the current and proposed settings, and list every value that differs.

    By default, the proposed settings retain events with null IDs and evaluate all conditional rules.
    """
    proposed = proposed or settings.changed(keep_null_ids=True, try_all_conditions=True)
    old = Migration(spark, data_dir, settings)
    new = Migration(spark, data_dir, proposed.changed(output_dir=settings.output_dir))
    dfs = run_concurrently(
        spark,
        [
            lambda: save_final(old, "compared_old"),
            lambda: save_final(new, "compared_new"),
        ],
    )
    return validation.compare_tables(*dfs)


def classification_counts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    largest_first: bool = False,
) -> DataFrame:
    """Count events by relation, original name and classification, sorted by name or by descending count."""
    return volumes.classification_counts(
        Migration(spark, data_dir, settings).plain_events(), largest_first
    )


def largest_classifications(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return classification counts in descending order, to review the highest-volume classifications first."""
    return classification_counts(spark, data_dir, settings, largest_first=True)


def context_presence(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    relation_prefix: str = "site_web",
) -> DataFrame:
    """Report whether each event from one site has a UI context and an email context."""
    return contexts.presence(
        Migration(spark, data_dir, settings).final_events(), settings, relation_prefix
    )


def context_schema_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the schema URIs in UI and email contexts, to confirm that only the configured ones are used."""
    return contexts.schema_pairs(
        Migration(spark, data_dir, settings).final_events(), settings
    )


def completeness_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count IDs, lineage, reclassified events and contexts across the final table."""
    return contexts.completeness(
        Migration(spark, data_dir, settings).final_events(), settings
    )


def ui_context_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first ten events with a UI context, extracting the action and name from the payload."""
    return contexts.sample(
        Migration(spark, data_dir, settings).final_events(), settings, "ui_element"
    )


def email_context_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first ten events with an email list context, extracting the list ID and name from the payload."""
    return contexts.sample(
        Migration(spark, data_dir, settings).final_events(), settings, "email_list"
    )


def context_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how many events per source have UI and email contexts."""
    return contexts.coverage(
        Migration(spark, data_dir, settings).final_events(), settings
    )


def context_payload_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate the structure of every custom context in the final table."""
    return contexts.payload_validation_counts(
        Migration(spark, data_dir, settings).final_events(), settings
    )


def context_accuracy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the UI and email contexts produced by the rule tables with the inline entries that document them."""
    migration = Migration(spark, data_dir, settings)
    expected_rules = inline_rules(
        migration.rule_tables.table(settings.layout.inline_contexts)
    )
    return contexts.accuracy(
        migration.final_events(), expected_rules, migration.context_rules, settings
    )


def scale_snapshot(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    label: str = "Current Scale",
) -> DataFrame:
    """Report the size of the final table, to track its growth as sources are added."""
    return volumes.scale_snapshot(
        Migration(spark, data_dir, settings).plain_events(), label, settings.now()
    )


def source_volumes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count migrated events per source, with the first and last event timestamps."""
    return volumes.source_volumes(Migration(spark, data_dir, settings).plain_events())


def daily_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, days: int = 30
) -> DataFrame:
    """Report daily volume, active relations and missing IDs for the last `days` days."""
    today = settings.now().date()
    recent_events = Migration(spark, data_dir, settings).plain_events(
        since=today - timedelta(days)
    )
    return volumes.daily_quality(recent_events, today, days)


def health_check(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    label: str = "Production Migration",
) -> DataFrame:
    """Return a single-row health summary of the final table: size, days, time span and relations."""
    return volumes.health_check(
        Migration(spark, data_dir, settings).plain_events(), label, settings.now()
    )


def daily_volume_outliers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    first_day: date = date(2024, 12, 1),
    last_day: date = date(2025, 1, 31),
) -> DataFrame:
    """Flag days with unusually high or low event volume per source, including days with no events."""
    return volumes.daily_outliers(
        Migration(spark, data_dir, settings).plain_events(), first_day, last_day
    )


def relation_silences(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find ingestion gaps: periods longer than a day in which a relation received no rows."""
    return timeliness.find_ingestion_gaps(
        Migration(spark, data_dir, settings).base_events(), settings.now()
    )


def clock_and_arrival_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count events with late arrival, missing timestamps or device clock skew per source."""
    return timeliness.arrival_audit(Migration(spark, data_dir, settings).plain_events())


def acceptance_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate each source against the acceptance criteria for completeness, classification and conversion errors.

    Events are counted in the saved final table if it exists.
    """
    migration = Migration(spark, data_dir, settings).as_saved().prepare(contexts=False)
    raw_ids_df = reconciliation.raw_ids(migration.raw_tables(), settings)
    selected_df = raw_ids_df.join(migration.selected(), "source_relation", "left_semi")
    outcomes = reconciliation.deduplication_outcomes(
        selected_df, migration.routes, settings, migration.saved_events()
    )
    return reconciliation.check_acceptance(outcomes)
