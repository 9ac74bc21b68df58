"""Jobs for name suggestion, prediction, clustering and bot detection."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from clickloom.learning import automation, event_names, families, returning
from clickloom.plans.migration import Migration
from clickloom.presets import DEFAULTS
from clickloom.reports.profiling import column_profile
from clickloom.settings import Settings


def suggest_event_names(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    cut: datetime = datetime(2025, 1, 16),
) -> DataFrame:
    """Suggest standard names for events received at or after `cut`, training on earlier events that match a rule."""
    migration = Migration(spark, data_dir, settings).prepare(contexts=False)
    return event_names.suggest_names_after_cutoff(
        migration.survivors(migration.base_events()), cut, settings
    )


def predict_returning_visitors(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    cut: date = date(2025, 1, 11),
) -> DataFrame:
    """Predict how likely each visitor seen before `cut` is to return within three weeks."""
    return returning.predict_returns(
        Migration(spark, data_dir, settings).plain_events(), cut
    )


def group_similar_relations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster relations by name, populated columns and pages, so that one rule can cover a whole cluster."""
    migration = Migration(spark, data_dir, settings)
    return families.cluster_relations(
        migration.base_events(), column_profile(migration.raw_tables(), settings)
    )


def detect_automated_visitors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score visitors for bot-like timing, page breadth and volume, so crawlers can be excluded from reports."""
    return automation.score_visitors(
        Migration(spark, data_dir, settings).plain_events()
    )
