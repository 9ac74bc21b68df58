"""Audits of rename and context rules: conflicts, unused rules and causes of missing contexts.

Events are aggregated before they are joined to the rules, which avoids event-level join fan-out.
"""

from pyspark.sql import DataFrame

from clickloom.functions.expressions import (
    is_one_of,
    literal,
    to_aliased_columns,
    quoted,
)
from clickloom.functions.text import SOURCE
from clickloom.operators.classify import classify_events
from clickloom.operators.context_rules import (
    condition_matches,
    conditions_column,
    static_column,
    winning_rule_expr,
)
from clickloom.operators.rename_rules import RULE_ORDER, RULE_PRIORITY, match_rules
from clickloom.reports.volumes import relation_counts
from clickloom.settings import Settings
from clickloom.sinks.scratch import materialize

# Context rule categories whose counts would multiply if events were joined directly to all their rules.
FANOUT_KINDS = {
    "static_ui": "condition IS NULL AND context_type = 'ui_element'",
    "static_email": "condition IS NULL AND context_type = 'email_list'",
    "static_resource": "condition IS NULL AND context_type = 'resource'",
    "conditional_ui": "condition IS NOT NULL AND context_type = 'ui_element'",
    "conditional_email": "condition IS NOT NULL AND context_type = 'email_list'",
}


def relation_winners(base_df: DataFrame, routes_df: DataFrame) -> DataFrame:
    """Return each relation's base row count and winning rename rule; rule columns are null if no rule matches."""
    return (
        relation_counts(base_df, "base_rows")
        .join(routes_df, "source_relation", "left")
        .selectExpr(
            "source_relation",
            "base_rows",
            "rename_rule_id AS rule_id",
            "rename_pattern AS source_pattern",
            "rename_priority AS priority",
            "rename_target AS target_event",
        )
    )


def rename_conflicts(base_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Find relations with 'no_rule', a 'tie' between different targets at the top priority, or a harmless 'overlap'."""
    relations_df = materialize(relation_counts(base_df, "base_rows"))
    is_top_priority = (
        f"{RULE_PRIORITY} = min({RULE_PRIORITY}) OVER (PARTITION BY source_relation)"
    )
    matches_df = (
        match_rules(relations_df, rules_df.filter("is_active"))
        .selectExpr("*", f"{is_top_priority} AS contends")
        .groupBy("source_relation")
        .agg(
            *to_aliased_columns(
                rules="count(*)",
                winning_rule_id=f"min_by(rule_id, {RULE_ORDER})",
                contending_names="size(collect_set(struct(target_event)) FILTER (WHERE contends))",
            )
        )
    )
    problem_expr = "CASE WHEN rules IS NULL THEN 'no_rule' WHEN contending_names > 1 THEN 'tie' ELSE 'overlap' END"
    return (
        relations_df.join(matches_df, "source_relation", "left")
        .selectExpr(
            "source_relation",
            f"{problem_expr} AS problem",
            "coalesce(rules, 0) AS matching_rules",
            "winning_rule_id",
            "base_rows",
        )
        .filter("matching_rules != 1")
    )


def rename_usage(
    base_df: DataFrame, events_df: DataFrame, rules_df: DataFrame
) -> DataFrame:
    """For each rename rule, count the base relations it matches and the relations and events it is applied to."""
    rank_expr = f"row_number() OVER (PARTITION BY source_relation ORDER BY is_active DESC NULLS LAST, {RULE_ORDER})"
    usage_df = (
        match_rules(base_df.select("source_relation").distinct(), rules_df)
        .selectExpr(
            "source_relation", "rule_id", f"is_active AND {rank_expr} = 1 AS wins"
        )
        .join(relation_counts(events_df, "events"), "source_relation", "left")
        .groupBy("rule_id")
        .agg(
            *to_aliased_columns(
                matched_relations="count(*)",
                won_relations="count_if(wins)",
                final_events="sum(events) FILTER (WHERE wins)",
            )
        )
    )
    status_expr = """CASE WHEN is_active IS NOT TRUE THEN 'inactive' WHEN matched_relations = 0 THEN 'unmatched'
        WHEN won_relations = 0 THEN 'shadowed' ELSE 'used' END"""
    return (
        rules_df.select("rule_id", "is_active")
        .join(usage_df, "rule_id", "left")
        .fillna(0)
        .selectExpr(
            "rule_id",
            f"{status_expr} AS status",
            "matched_relations",
            "won_relations",
            "final_events",
        )
    )


def app_id_origins(deduplicated_df: DataFrame) -> DataFrame:
    """Count events by source, app ID and app ID origin ('manifest', 'event' or 'nowhere')."""
    origin_expr = """CASE WHEN source_app_id IS NOT NULL THEN 'manifest' WHEN app_id IS NOT NULL THEN 'event'
        ELSE 'nowhere' END"""
    events_df = classify_events(
        deduplicated_df.selectExpr("*", f"{origin_expr} AS app_id_origin")
    )
    return events_df.groupBy(
        *to_aliased_columns(source_schema=SOURCE), "app_id", "app_id_origin"
    ).agg(*to_aliased_columns(event_count="count(*)"))


def context_fanout(events_df: DataFrame, context_rules_df: DataFrame) -> DataFrame:
    """Find relations with multiple active rules in one category and count the rows a join to events would produce."""
    rule_counts_df = (
        context_rules_df.filter("is_active")
        .groupBy("source_relation")
        .agg(
            *to_aliased_columns(
                **{
                    name: f"count_if({condition})"
                    for name, condition in FANOUT_KINDS.items()
                }
            )
        )
        .filter(f"greatest({', '.join(FANOUT_KINDS)}) > 1")
    )
    fanout_expr = " * ".join(f"greatest({name}, 1)" for name in FANOUT_KINDS)
    return rule_counts_df.join(
        relation_counts(events_df, "final_events"), "source_relation"
    ).selectExpr("*", f"final_events * {fanout_expr} AS paired_rows")


def missing_contexts(
    events_df: DataFrame,
    context_rules_df: DataFrame,
    relation_rules_df: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Count events missing a rule-based context, by relation, context type and first applicable reason."""
    all_conditions_settings = settings.changed(try_all_conditions=True)
    outcome_exprs = [
        f"""named_struct(
            'context_type', {literal(context.name)},
            'lacking', {winning_rule_expr(context, settings)} IS NULL AND {quoted(static_column(context))} IS NULL,
            'suppliable', {winning_rule_expr(context, all_conditions_settings)} IS NOT NULL)"""
        for context in settings.conditional_contexts
    ]
    rule_flags_df = context_rules_df.groupBy("source_relation", "context_type").agg(
        *to_aliased_columns(
            any_active="any(is_active)",
            any_condition="any(is_active AND condition IS NOT NULL)",
        )
    )
    reason_expr = """CASE WHEN any_active IS NULL THEN 'no_rule' WHEN NOT any_active THEN 'inactive'
        WHEN suppliable THEN 'ignored_rule' WHEN any_condition THEN 'condition_failed' ELSE 'null_payload' END"""
    return (
        _condition_cases(events_df, relation_rules_df, settings)
        .selectExpr(
            "source_relation", "events", f"inline(array({', '.join(outcome_exprs)}))"
        )
        .filter("lacking")
        .groupBy("source_relation", "context_type", "suppliable")
        .agg(*to_aliased_columns(events="sum(events)"))
        .join(rule_flags_df, ["source_relation", "context_type"], "left")
        .groupBy(
            "source_relation", "context_type", *to_aliased_columns(reason=reason_expr)
        )
        .agg(*to_aliased_columns(event_count="sum(events)"))
    )


def conditional_hits(
    events_df: DataFrame,
    context_rules_df: DataFrame,
    relation_rules_df: DataFrame,
    settings: Settings,
) -> DataFrame:
    """For each active conditional rule, count its relation's events, those it matches and those it is applied to.

    `documented_events` assumes all conditions are evaluated; `applied_events` uses the given settings.
    """
    contexts = settings.conditional_contexts
    all_conditions_settings = settings.changed(try_all_conditions=True)

    def build_winning_ids_expr(rule_settings: Settings) -> str:
        return f"array({', '.join(f'{winning_rule_expr(context, rule_settings)}.rule_id' for context in contexts)})"

    condition_columns_sql = ", ".join(
        quoted(conditions_column(context)) for context in contexts
    )
    hits_df = (
        _condition_cases(events_df, relation_rules_df, settings)
        .select(
            "*",
            *to_aliased_columns(
                documented=build_winning_ids_expr(all_conditions_settings),
                applied=build_winning_ids_expr(settings),
            ),
        )
        .selectExpr("*", f"explode(concat({condition_columns_sql})) AS tested")
        .groupBy("tested.rule_id")
        .agg(
            *to_aliased_columns(
                relation_events="sum(events)",
                holding_events=f"sum(events) FILTER (WHERE {condition_matches('tested', settings)})",
                documented_events="sum(events) FILTER (WHERE array_contains(documented, tested.rule_id))",
                applied_events="sum(events) FILTER (WHERE array_contains(applied, tested.rule_id))",
            )
        )
    )
    is_known_type = is_one_of("context_type", (context.name for context in contexts))
    rules_df = context_rules_df.filter(
        f"is_active AND condition IS NOT NULL AND {is_known_type}"
    ).select("rule_id")
    return rules_df.join(hits_df, "rule_id", "left").fillna(0)


def _condition_cases(
    events_df: DataFrame, relation_rules_df: DataFrame, settings: Settings
) -> DataFrame:
    """Count events by relation and condition fields, then join each relation's rules."""
    counts_df = events_df.groupBy(
        "source_relation", *map(quoted, settings.condition_fields)
    ).agg(*to_aliased_columns(events="count(*)"))
    return counts_df.join(relation_rules_df, "source_relation", "left")
