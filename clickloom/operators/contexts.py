"""Attach self-describing contexts to events and explode them into elements."""

from pyspark.sql import DataFrame

from clickloom.functions import envelopes
from clickloom.functions.expressions import literal, quoted
from clickloom.operators.conform import object_struct, object_text
from clickloom.operators.context_rules import static_column, winning_rule_expr
from clickloom.settings import Context, Settings


def attach_contexts(
    events: DataFrame, relation_rules: DataFrame | None, settings: Settings
) -> DataFrame:
    """Add each context's column and its `origin_column`: 'conditional', 'static', 'columns' or 'none'.

    `relation_rules` comes from `rules_by_relation`. If it is None, contexts are built from columns only.
    """
    enriched = events.selectExpr("*", *member_columns(events, settings))
    if relation_rules is not None:
        enriched = enriched.join(relation_rules, "source_relation", "left")
    return enriched.selectExpr(
        "*", *context_columns(events, relation_rules is not None, settings)
    )


def member_columns(events: DataFrame, settings: Settings) -> list[str]:
    """Return struct expressions for objects whose members `context_columns` reads, so each is parsed at most once."""
    return [
        f"{object_struct(events, context)} AS {_members_column(context)}"
        for context in settings.contexts
        if _needs_cleaning(context)
    ]


def context_columns(
    events: DataFrame, has_rules: bool, settings: Settings
) -> list[str]:
    """Return the select expressions for the columns that `attach_contexts` adds."""
    exprs = []
    for context in settings.contexts:
        payloads = _rule_payloads(context, settings) if has_rules else {}
        if _needs_cleaning(context):
            payloads["columns"] = _cleaned_object(context, settings.brand)
        elif context.fields:
            payloads["columns"] = object_text(events, context)
        data = ", ".join([*payloads.values(), "NULL"])
        origins = ", ".join(
            [
                *(
                    f"nvl2({value}, '{origin}', NULL)"
                    for origin, value in payloads.items()
                ),
                "'none'",
            ]
        )
        exprs.append(
            f"{envelopes.wrap_in_envelope(f'coalesce({data})', context.schema_uri)} AS {quoted(context.column)}"
        )
        exprs.append(f"coalesce({origins}) AS {quoted(origin_column(context))}")
    return exprs


def origin_column(context: Context) -> str:
    """Return the name of the `attach_contexts` column that records the source of the context's data."""
    return f"{context.name}_origin"


def context_elements(final_events: DataFrame, settings: Settings) -> DataFrame:
    """Explode contexts to one row per event, context and element. Non-array data is treated as a single element."""
    columns = ", ".join(
        f"{literal(context.name)}, {quoted(context.column)}"
        for context in settings.contexts
    )
    uris = ", ".join(
        f"{literal(context.name)}, {literal(context.schema_uri)}"
        for context in settings.contexts
    )
    contexts = final_events.selectExpr(
        "event_id",
        "collector_tstamp",
        f"stack({len(settings.contexts)}, {columns}) AS (context_name, context)",
    ).filter(envelopes.has_context("context"))
    array_elements = f"transform({envelopes.extract_data_elements('context')}, element -> coalesce(to_json(element), 'null'))"
    elements = (
        f"coalesce(if(startswith(data, '{{'), NULL, {array_elements}), array(data))"
    )
    return (
        contexts.selectExpr("*", f"{envelopes.extract_data_json('context')} AS data")
        .selectExpr("*", f"posexplode({elements}) AS (element_index, element)")
        .selectExpr(
            "event_id",
            "context_name",
            "element_index",
            "collector_tstamp",
            f"map({uris})[context_name] AS schema_uri",
            "element",
        )
    )


def _rule_payloads(context: Context, settings: Settings) -> dict[str, str]:
    payloads = {}
    if context.condition_fields:
        payloads["conditional"] = f"{winning_rule_expr(context, settings)}.payload"
    # Inline entries apply only to contexts that have no columns of their own.
    if context.static_rules and not (settings.use_inline_contexts and context.fields):
        payloads["static"] = quoted(static_column(context))
    return payloads


def _needs_cleaning(context: Context) -> bool:
    return bool(context.required_field or context.title_field)


def _members_column(context: Context) -> str:
    return quoted(f"{context.name}_members")


def _cleaned_object(context: Context, brand: str) -> str:
    members = {
        field.name: f"{_members_column(context)}.{quoted(field.name)}"
        for field in context.fields
    }
    required = (
        members.get(context.required_field)
        or f"coalesce({', '.join(members.values())})"
    )
    if context.title_field:
        members[context.title_field] = (
            f"coalesce(trim(replace({members[context.title_field]}, {literal(brand)})), '')"
        )
    return f"if({required} IS NULL, NULL, {envelopes.json_object(members)})"
