"""Expose the two stages as persistent views, which store no events and reflect the current raw tables.

Views must be defined in SQL, so the queries are built from the same expressions as the DataFrames. The manifest and
rules are resolved per relation when a view is created; recreate the view after they change.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from clickloom.functions.expressions import is_one_of, quoted
from clickloom.functions.times import in_time_range
from clickloom.operators import classify, conform, contexts
from clickloom.plans.migration import BASE_TABLE, FINAL_TABLE, Migration


def create_base_view(migration: Migration) -> DataFrame:
    """Create or replace the base view over the raw tables and return its rows."""
    settings = migration.settings
    relations = migration.relation_names()
    table_refs = migration.warehouse.raw_tables_in_sql(relations)
    tables = [migration.spark.sql(_select(["*"], ref)) for ref in table_refs]
    project = conform.base_columns(tables, settings)
    subqueries = [
        _select([conform.LINEAGE, *project(conform.RawColumns(df))], ref)
        for df, ref in zip(tables, table_refs)
    ]
    condition = f"{is_one_of('source_relation', relations)} AND {in_time_range('derived_tstamp', settings.time_range)}"
    columns = conform.saved_columns(conform.conform(tables, settings), settings)
    return _create_view(
        migration,
        BASE_TABLE,
        _select(columns, f"({' UNION ALL '.join(subqueries)})", condition),
    )


def create_final_view(
    migration: Migration, base_sql: str, routes: DataFrame
) -> DataFrame:
    """Create or replace the final view over `base_sql`, a table name or subquery, and return its rows."""
    settings = migration.settings
    rules = migration.relation_rules
    base_df = migration.spark.sql(_select(["*"], base_sql))
    routed = f"{base_sql} LEFT JOIN {_save_lookup(migration, 'relation_routes', routes)} USING (source_relation)"
    dedup_filter = "event_id IS NOT NULL" if settings.keep_null_ids else "true"
    ranked = _select(
        ["*", f"{classify.duplicate_rank_expr()} AS copy_place"], routed, dedup_filter
    )
    deduplicated = _select(["* EXCEPT (copy_place)"], ranked, "copy_place = 1")
    if settings.keep_null_ids:
        deduplicated = (
            f"({deduplicated} UNION ALL {_select(['*'], routed, 'event_id IS NULL')})"
        )
    events = _select(
        ["*", *contexts.member_columns(base_df, settings)],
        _select(classify.NAMED_COLUMNS, deduplicated),
    )
    if rules is not None:
        events += f" LEFT JOIN {_save_lookup(migration, 'relation_rules', rules)} USING (source_relation)"
    enriched = _select(
        ["*", *contexts.context_columns(base_df, rules is not None, settings)], events
    )
    return _create_view(
        migration, FINAL_TABLE, _select(map(quoted, migration.column_names), enriched)
    )


def _select(columns: Iterable[str], from_clause: str, condition: str = "true") -> str:
    return f"(SELECT {', '.join(columns)} FROM {from_clause} WHERE {condition})"


def _save_lookup(migration: Migration, name: str, lookup: DataFrame) -> str:
    table = migration.table(name)
    table.replace(lookup)
    return f"({table.as_sql()})"


def _create_view(migration: Migration, name: str, query: str) -> DataFrame:
    migration.spark.sql(f"CREATE OR REPLACE VIEW {migration.sql_name(name)} AS {query}")
    return migration.spark.table(migration.sql_name(name))
