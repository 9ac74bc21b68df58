"""Analytics jobs on the migrated event history."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.analytics import campaigns, cohorts, identity, sessions, usage
from clickloom.plans.migration import Migration
from clickloom.presets import DEFAULTS
from clickloom.settings import Settings
from clickloom.sources.warehouse import Warehouse


def recover_campaign_fields(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fill missing campaign fields from the UTM parameters in the page's query string."""
    return campaigns.recover_utm_fields(
        Migration(spark, data_dir, settings).classified_events()
    )


def sessionize_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group each visitor's events into sessions using a 30-minute inactivity timeout."""
    return sessions.sessionize(Migration(spark, data_dir, settings).plain_events())


def page_view_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match page pings to page views to compute time on page."""
    return sessions.compute_page_engagement(
        Migration(spark, data_dir, settings).plain_events()
    )


def signup_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count visitors at each step of the page view, click and sign-up funnel, by acquisition medium."""
    return campaigns.compute_funnel(
        Migration(spark, data_dir, settings).plain_events(),
        campaigns.SIGN_UP_STEPS,
        "mkt_medium",
    )


def signup_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute each sign-up to the visitor's last campaign touch within a 30-day lookback window."""
    return campaigns.attribute_last_touch(
        Migration(spark, data_dir, settings).plain_events()
    )


def weekly_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute weekly cohort retention for each app."""
    return cohorts.compute_weekly_retention(
        Migration(spark, data_dir, settings).plain_events()
    )


def app_version_adoption(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the weekly count and share of devices on each app version."""
    final_events = Migration(
        spark, data_dir, settings.only_contexts("mobile_application")
    ).final_events()
    return cohorts.compute_version_adoption(final_events, settings)


def top_resources(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, places: int = 10
) -> DataFrame:
    """Rank the most used resources of each app."""
    final_events = Migration(
        spark, data_dir, settings.only_contexts("resource")
    ).final_events()
    return usage.rank_top_resources(final_events, settings, places)


def ui_element_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count events and visitors per UI element across the merged source relations."""
    return usage.compute_ui_element_usage(
        Migration(spark, data_dir, settings).final_events(), settings
    )


def email_list_signups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count daily and cumulative sign-ups per mailing list."""
    return usage.count_email_list_signups(
        Migration(spark, data_dir, settings).final_events(), settings
    )


def backfill_user_ids(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill anonymous events with the device's last signed-in user, falling back to the next one."""
    return identity.backfill_users(Migration(spark, data_dir, settings).plain_events())


def stitch_identities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save an identity map linking devices and accounts across all sources, so each person is counted once."""
    migration = Migration(spark, data_dir, settings)
    edges = identity.build_identity_edges(migration.raw_tables(), settings)
    return migration.table("identity_map").replace(identity.resolve_identities(edges))


def resolve_alias_chains(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    table: str = "identity_calls",
) -> DataFrame:
    """Resolve each previous device or account ID to its final account ID by following alias calls."""
    return identity.resolve_aliases(
        Warehouse(spark, data_dir, settings.layout).table(table)
    )
