"""Static and conditional context rules, aggregated to one row per relation to avoid fan-out when joined to events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from clickloom.functions.expressions import literal, to_aliased_columns, quoted
from clickloom.functions.text import matches_wildcards
from clickloom.settings import Context, Settings

# Null if either name is null, so that such a rule matches no relation.
_RULE_RELATION = "lower(concat(table_schema, '.', table_name))"
_NO_CONDITION = "CAST(NULL AS struct<field: string, operator: string, value: string>)"


def static_rules(table: DataFrame) -> DataFrame:
    """Normalize a static rule table to the common context rule schema, with a null `condition`."""
    return _normalize_rules(
        table, _RULE_RELATION, "context_type", "rule_id", "is_active", _NO_CONDITION
    )


def conditional_rules(table: DataFrame) -> DataFrame:
    """Normalize a conditional rule table to the common context rule schema."""
    condition = "named_struct('field', condition_field, 'operator', condition_operator, 'value', condition_value)"
    return _normalize_rules(
        table, _RULE_RELATION, "context_type", "rule_id", "is_active", condition
    )


def inline_rules(entries: DataFrame) -> DataFrame:
    """Convert inline entries to static rules. The key `ui_element_context` yields a rule of type `ui_element`."""
    context_type = r"regexp_extract(context_key, r'^(.+)_context\z', 1)"
    return _normalize_rules(
        entries, "lower(relation_name)", context_type, "entry_id", "true", _NO_CONDITION
    )


def rules_by_relation(rules: DataFrame, contexts: Sequence[Context]) -> DataFrame:
    """Aggregate active rules per relation into each context's first static payload and sorted conditional rules."""
    aggregations = {}
    for context in contexts:
        type_filter = f"context_type = {literal(context.name)}"
        aggregations[static_column(context)] = (
            f"min_by(payload, rule_id) FILTER (WHERE {type_filter} AND condition IS NULL)"
        )
        if context.condition_fields:
            rule = "struct(rule_id, condition.field, condition.operator, condition.value, payload)"
            rule_list = f"collect_list({rule}) FILTER (WHERE {type_filter} AND condition IS NOT NULL)"
            aggregations[conditions_column(context)] = f"sort_array({rule_list})"
    return (
        rules.filter("is_active")
        .groupBy("source_relation")
        .agg(*to_aliased_columns(active_context_rules="count(*)", **aggregations))
    )


def static_column(context: Context) -> str:
    """Return the name of the `rules_by_relation` column that holds the context's static payload."""
    return f"{context.name}_static_payload"


def conditions_column(context: Context) -> str:
    """Return the name of the `rules_by_relation` column that holds the context's conditional rules."""
    return f"{context.name}_conditional_rules"


def condition_matches(rule: str, settings: Settings) -> str:
    """Return SQL testing whether a rule matches an event. Supports `=`, `IS NULL` and `LIKE` on any condition field."""
    value = _condition_field_expr(rule, settings.condition_fields)
    is_null = _condition_field_expr(rule, settings.condition_fields, " IS NULL")
    return f"""CASE {rule}.operator
        WHEN '=' THEN {value} = {rule}.value
        WHEN 'IS NULL' THEN {is_null}
        WHEN 'LIKE' THEN {matches_wildcards(value, f"{rule}.value")} END"""


def winning_rule_expr(context: Context, settings: Settings) -> str:
    """Return SQL for the conditional rule that provides an event's payload, or null if none does.

    With `try_all_conditions`, this is the first matching rule with a payload. Otherwise only the relation's first rule
    is evaluated: as an equality regardless of its operator, plus a null check on `null_test_field` for `IS NULL` rules.
    """
    rules = quoted(conditions_column(context))
    if settings.try_all_conditions:
        return f"get(filter({rules}, rule -> rule.payload IS NOT NULL AND {condition_matches('rule', settings)}), 0)"
    first_rule = f"get({rules}, 0)"
    is_match = f"{_condition_field_expr(first_rule, context.condition_fields)} = {first_rule}.value"
    if context.null_test_field:
        is_match += f" OR ({first_rule}.operator = 'IS NULL' AND {quoted(context.null_test_field)} IS NULL)"
    return f"if({first_rule}.payload IS NOT NULL AND ({is_match}), {first_rule}, NULL)"


def _condition_field_expr(
    rule: str, fields: Sequence[str], predicate_suffix: str = ""
) -> str:
    """Return SQL for the event field named by the rule, or a predicate on it. Names outside `fields` give null."""
    branches = " ".join(
        f"WHEN {literal(field)} THEN {quoted(field)}{predicate_suffix}"
        for field in fields
    )
    return f"(CASE {rule}.field {branches} END)"


def _normalize_rules(
    table: DataFrame,
    relation: str,
    context_type: str,
    rule_id: str,
    is_active: str,
    condition: str,
) -> DataFrame:
    is_string = isinstance(table.select("context_data").schema[0].dataType, StringType)
    return table.selectExpr(
        f"{relation} AS source_relation",
        f"{context_type} AS context_type",
        f"{rule_id} AS rule_id",
        f"coalesce({is_active}, false) AS is_active",
        f"{condition} AS condition",
        f"{'context_data' if is_string else 'to_json(context_data)'} AS payload",
    )
