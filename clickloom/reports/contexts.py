"""Coverage and payload validation reports for custom contexts in the final events table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions import envelopes
from clickloom.functions.envelopes import (
    has_context,
    int_member,
    member_text,
    get_field_type,
    get_string_field,
)
from clickloom.functions.expressions import literal, to_aliased_columns
from clickloom.functions.text import SOURCE, is_non_empty
from clickloom.settings import Settings

# Sample columns per context: output column -> (extractor function, field of the payload element).
SAMPLED_MEMBERS = {
    "ui_element": {"action": (member_text, "action"), "name": (member_text, "name")},
    "email_list": {"list_id": (int_member, "id"), "list_name": (member_text, "name")},
}


def with_short_names(
    final_df: DataFrame, settings: Settings, *context_names: str
) -> DataFrame:
    """Rename each given context's column to its context name."""
    return final_df.withColumnsRenamed(
        {settings.context(name).column: name for name in context_names}
    )


def presence(
    final_df: DataFrame, settings: Settings, relation_prefix: str
) -> DataFrame:
    """Flag UI and email context presence for each event whose relation starts with `relation_prefix`."""
    return (
        with_short_names(final_df, settings, "ui_element", "email_list")
        .filter(f"startswith(source_relation, {literal(relation_prefix)})")
        .selectExpr(
            "source_relation",
            "original_event_name",
            f"if({has_context('ui_element')}, 'Has UI Context', 'No UI Context') AS ui_status",
            f"if({has_context('email_list')}, 'Has Email Context', 'No Email Context') AS email_status",
            "hash(event_id, collector_tstamp) AS spread",
        )
        # Salt the sort with a second key so a large relation can span multiple partitions.
        .orderBy("source_relation", "spread")
        .drop("spread")
    )


def schema_pairs(final_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the distinct pairs of UI and email schema URIs for events with either context."""
    return (
        with_short_names(final_df, settings, "ui_element", "email_list")
        .select("ui_element", "email_list")
        .distinct()
        .filter(f"{has_context('ui_element')} OR {has_context('email_list')}")
        .select(
            *to_aliased_columns(
                ui_schema=envelopes.extract_schema_uri("ui_element"),
                email_schema=envelopes.extract_schema_uri("email_list"),
            )
        )
        .distinct()
    )


def completeness(final_df: DataFrame, settings: Settings) -> DataFrame:
    """Return a summary row counting events with an ID, lineage, a reclassified type, and UI or email contexts."""
    return with_short_names(final_df, settings, "ui_element", "email_list").selectExpr(
        "count(*) AS total_rows",
        "count(event_id) AS has_event_id",
        "count(source_relation) AS has_source_relation",
        "count_if(event != original_event_name) AS reclassified_events",
        f"count_if({has_context('ui_element')}) AS ui_context_events",
        f"count_if({has_context('email_list')}) AS email_context_events",
    )


def coverage(final_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute UI and email context coverage per source, ordered by descending event count."""
    return (
        with_short_names(final_df, settings, "ui_element", "email_list")
        .groupBy(*to_aliased_columns(source=SOURCE))
        .agg(
            *to_aliased_columns(
                total_events="count(*)",
                ui_contexts=f"count_if({has_context('ui_element')})",
                email_contexts=f"count_if({has_context('email_list')})",
            )
        )
        .selectExpr(
            "*",
            "CAST(100BD * ui_contexts / total_events AS decimal(5, 2)) AS ui_context_pct",
        )
        .orderBy(F.desc("total_events"), "source")
    )


def sample(
    final_df: DataFrame, settings: Settings, context_name: str, size: int = 10
) -> DataFrame:
    """Return the first events by relation and ID that have the context, with `full_data` and first-element fields."""
    first_element = envelopes.extract_first_element(context_name)
    field_exprs = {
        column: extract(first_element, field_name)
        for column, (extract, field_name) in SAMPLED_MEMBERS[context_name].items()
    }
    return (
        with_short_names(final_df, settings, context_name)
        .filter(has_context(context_name))
        .orderBy("source_relation", F.asc_nulls_last("event_id"))
        .limit(size)
        # Keep this to a single projection; otherwise Spark runs a full sort instead of a per-partition top-N.
        .select(
            "event_id",
            "source_relation",
            *to_aliased_columns(
                **field_exprs, full_data=envelopes.extract_data_json(context_name)
            ),
        )
    )


def payload_validation_counts(final_df: DataFrame, settings: Settings) -> DataFrame:
    """Count events by relation, custom context and first payload validation error ('ok' if valid).

    Identical contexts are aggregated first, so each distinct payload is parsed once.
    """
    is_integer = rf"{get_field_type('element', 'id')} RLIKE r'^(BIGINT|DECIMAL\((19|[23]\d),0\))$'"
    validation_expr = f"""CASE
        WHEN context_type = 'resource' THEN CASE
            WHEN NOT {is_non_empty(get_string_field("data", "resource_id"))} THEN 'no_id'
            WHEN NOT {is_non_empty(get_string_field("data", "resource_title"))} THEN 'no_title'
            ELSE 'ok' END
        WHEN elements IS NULL THEN 'not_array'
        WHEN size(elements) = 0 THEN 'empty'
        WHEN exists(elements, element -> NOT {is_non_empty(get_string_field("element", "name"))}) THEN 'no_name'
        WHEN context_type = 'email_list' AND exists(elements, element -> ({is_integer}) IS NOT TRUE) THEN 'bad_id'
        ELSE 'ok' END"""
    return (
        _distinct_contexts(final_df, settings, ["ui_element", "email_list", "resource"])
        .filter(has_context("context"))
        .selectExpr("*", f"{envelopes.parse_data_variant('context')} AS data")
        .selectExpr("*", "try_cast(data AS array<variant>) AS elements")
        .groupBy(
            "source_relation",
            "context_type",
            *to_aliased_columns(verdict=validation_expr),
        )
        .agg(*to_aliased_columns(event_count="sum(events)"))
    )


def accuracy(
    final_df: DataFrame,
    documented_rules_df: DataFrame,
    context_rules_df: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compare each relation's UI and email contexts against a mapping document, given as static rules.

    Events are classified as matching, conditional (the payload matches an active conditional rule, which the document
    cannot express), differing, missing (documented but absent) or undocumented. A relation is accurate if all its
    events are matching or conditional. Relations with neither an actual nor an expected context are excluded.
    """
    context_names = ["ui_element", "email_list"]
    expected_df = documented_rules_df.groupBy("source_relation", "context_type").agg(
        *to_aliased_columns(wanted="min_by(payload, rule_id)")
    )
    conditional_df = context_rules_df.filter(
        "is_active AND condition IS NOT NULL"
    ).selectExpr(
        "source_relation", "context_type", "payload AS found", "true AS by_condition"
    )
    category_expr = """CASE WHEN found = wanted THEN 'matching' WHEN by_condition THEN 'conditional'
        WHEN found IS NULL THEN 'missing' WHEN wanted IS NULL THEN 'undocumented' ELSE 'differing' END"""
    categories = ("matching", "conditional", "differing", "missing", "undocumented")
    count_exprs = {
        f"{category}_events": f"sum(if(kind = '{category}', events, 0))"
        for category in categories
    }
    return (
        _distinct_contexts(final_df, settings, context_names)
        .selectExpr(
            "*",
            f"if({has_context('context')}, {envelopes.extract_data_json('context')}, NULL) AS found",
        )
        .join(expected_df, ["source_relation", "context_type"], "left")
        .join(
            conditional_df.distinct(),
            ["source_relation", "context_type", "found"],
            "left",
        )
        .filter("coalesce(found, wanted) IS NOT NULL")
        .selectExpr("*", f"{category_expr} AS kind")
        .groupBy("source_relation", "context_type")
        .agg(
            *to_aliased_columns(
                **count_exprs, accurate="every(kind IN ('matching', 'conditional'))"
            )
        )
    )


def _distinct_contexts(
    final_df: DataFrame, settings: Settings, context_names: list[str]
) -> DataFrame:
    """Unpivot the context columns and count `events` by relation, `context_type` and `context` string."""
    return (
        with_short_names(final_df, settings, *context_names)
        .unpivot("source_relation", context_names, "context_type", "context")
        .groupBy("source_relation", "context_type", "context")
        .agg(*to_aliased_columns(events="count(*)"))
    )
