"""Jobs that profile the raw data before and during mapping."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.expressions import to_aliased_columns
from clickloom.operators.caps import sample_visitors
from clickloom.operators.conform import RAW_RELATION, objects_as_json
from clickloom.plans.migration import Migration
from clickloom.presets import DEFAULTS
from clickloom.reports import estimates, profiling
from clickloom.settings import Settings
from clickloom.sources.exports import discover_schema
from clickloom.sources.warehouse import Warehouse


def raw_column_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile schema drift: which columns each relation populates, since when, and whether they are migrated."""
    return profiling.column_profile(
        Migration(spark, data_dir, settings).raw_tables(), settings
    )


def alias_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which raw column supplies each field, and how often a lower-priority alias has a conflicting value."""
    migration = Migration(spark, data_dir, settings)
    return profiling.alias_usage(migration.raw_tables(), migration.selected(), settings)


def cast_failure_quarantine(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quarantine raw values that fail to cast to their field's type, so that they are not silently lost."""
    migration = Migration(spark, data_dir, settings)
    failures = profiling.cast_failures(
        migration.raw_tables(), migration.selected(), settings
    )
    return migration.table("cast_failures").replace(failures)


def suggest_column_aliases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find unmapped raw columns that are misspellings of mapped ones, and count the values an alias would recover."""
    migration = Migration(spark, data_dir, settings)
    return profiling.alias_suggestions(
        migration.raw_tables(), migration.selected(), settings
    )


def match_columns_by_content(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest target fields for unmapped string columns by value overlap, when column names are uninformative."""
    migration = Migration(spark, data_dir, settings)
    return profiling.content_matches(
        migration.raw_tables(), migration.selected(), settings
    )


def export_schema_discovery(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    table: str = "export_lines",
) -> DataFrame:
    """Infer the keys and value types in a table of exported JSON lines, to detect schema drift before loading."""
    lines = Warehouse(spark, data_dir, settings.layout).table(table)
    return discover_schema(
        lines.selectExpr(f"{RAW_RELATION} AS source_relation", "line_text")
    )


def approx_rolling_visitors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate daily, 7-day and 28-day distinct visitors per source, to compare audiences across the migration."""
    return estimates.rolling_visitors(
        Migration(spark, data_dir, settings).base_events()
    )


def approx_field_cardinality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the cardinality of each field per source, to size the final table and choose clustering keys."""
    fields = [field.name for field in settings.fields]
    return estimates.field_cardinality(
        Migration(spark, data_dir, settings).base_events(), fields
    )


def approx_arrival_delays(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate arrival delays per source, to choose the lookback window for incremental loads."""
    return estimates.arrival_delays(Migration(spark, data_dir, settings).base_events())


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find heavy hitters among IDs and pages, such as crawlers, shared accounts and placeholder IDs."""
    return estimates.heavy_hitters(Migration(spark, data_dir, settings).base_events())


def sample_visitor_histories(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    share: float = 0.1,
) -> DataFrame:
    """Save all base rows for a deterministic sample of visitors as a dev dataset, and return counts per visitor."""
    migration = Migration(spark, data_dir, settings)
    sample_df = objects_as_json(
        sample_visitors(migration.base_events(), share), settings
    )
    saved_df = migration.table("visitor_sample").replace(sample_df)
    return saved_df.groupBy("domain_userid").agg(
        *to_aliased_columns(
            base_rows="count(*)", relations="count(DISTINCT source_relation)"
        )
    )
