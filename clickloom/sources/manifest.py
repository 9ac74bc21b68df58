"""The source manifest, which declares the relations of each site, app and server."""

from pyspark.sql import DataFrame

from clickloom.functions.expressions import is_one_of, to_aliased_columns
from clickloom.functions.text import SOURCE
from clickloom.settings import SourceSelection


def declared_relations(manifest_df: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Return one row per declared `source_relation`, with its source's name, `included` flag and app ID.

    Relation names keep their case unless `ignore_case` is set, which lowercases them to match the raw rows.
    """
    relation = "concat(source_name, '.', name)"
    relations = f"transform(array_compact(table_names), name -> {f'lower({relation})' if ignore_case else relation})"
    return manifest_df.selectExpr(
        f"explode(array_distinct({relations})) AS source_relation",
        "source_name",
        "included",
        "app_id AS source_app_id",
    )


def declared_tables(
    relation_manifest_df: DataFrame, manifest_df: DataFrame, database: str | None
) -> DataFrame:
    """Like `declared_relations`, for a manifest listing tables by database, schema and name, in any letter case.

    Filters to `database` if given. The source manifest supplies each schema's app ID.
    """
    filtered_df = relation_manifest_df.filter(
        is_one_of("database_name", [database]) if database else "true"
    )
    by_relation = filtered_df.selectExpr(
        "*", "explode(array_compact(table_names)) AS table_name"
    ).groupBy(
        *to_aliased_columns(
            source_relation="lower(concat(schema_name, '.', table_name))",
            schema="lower(schema_name)",
        )
    )
    deduplicated_df = by_relation.agg(
        *to_aliased_columns(
            source_name="max(struct(included, source_name)).source_name",
            included="any(included)",
        )
    )
    app_ids_df = manifest_df.selectExpr(
        "source_name AS schema", "app_id AS source_app_id"
    )
    return deduplicated_df.join(app_ids_df, "schema", "left").drop("schema")


def relations_in(
    base_df: DataFrame, manifest_df: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Return the distinct relations in `base_df`, declared or not, with their source's app ID."""
    relations_df = (
        base_df.select("source_relation")
        .distinct()
        .selectExpr("*", f"{SOURCE} AS source_name")
    )
    name_expr = "lower(source_name)" if ignore_case else "source_name"
    app_ids_df = manifest_df.selectExpr(
        f"{name_expr} AS source_name", "app_id AS source_app_id"
    )
    return relations_df.join(app_ids_df, "source_name", "left")


def is_selected(sources: SourceSelection | None) -> str:
    """Build a SQL predicate for the declared relations to migrate. Source names are case-insensitive."""
    if sources is None:
        return "included"
    if sources.include:
        return is_one_of("lower(source_name)", map(str.lower, sources.include))
    return f"NOT {is_one_of('lower(source_name)', map(str.lower, sources.exclude))}"
