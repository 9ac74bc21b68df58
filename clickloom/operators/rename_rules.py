"""Match rename rules to relations.

A rule depends only on the relation, so patterns are tested against the few hundred relations, never against
events. Events then look up their rule with an equi-join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.expressions import to_aliased_columns
from clickloom.functions.text import matches_wildcards

# Applies to rules with a null priority and to relations with no matching rule.
DEFAULT_PRIORITY = 999_999
RULE_PRIORITY = f"coalesce(priority, {DEFAULT_PRIORITY})"
RULE_ORDER = f"struct({RULE_PRIORITY}, source_pattern, rule_id)"


def match_rules(
    relations: DataFrame, rules: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each `source_relation` to the rules, active or not, whose pattern matches it case-insensitively.

    The join key is the pattern's literal prefix before its first wildcard, which allows a hash join.
    """
    prefixes = relations.selectExpr(
        "*", "explode(sequence(0, length(source_relation))) AS prefix_length"
    )
    same_prefix = "left(source_relation, prefix_length) = regexp_extract(lower(source_pattern), '^[^%_]*', 0)"
    is_exact = "pattern_type = 'EXACT' AND source_relation = lower(source_pattern)"
    is_like = f"pattern_type = 'LIKE' AND {matches_wildcards('source_relation', 'lower(source_pattern)')}"
    return prefixes.join(
        rules, F.expr(f"{same_prefix} AND (({is_exact}) OR ({is_like}))"), how
    ).drop("prefix_length")


def with_winning_rules(relations: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each relation's top-ranked active rule as `winner`, or null. Ranks by lowest priority, pattern, then id."""
    rule = "struct(rule_id, source_pattern, priority, target_event)"
    return (
        match_rules(relations, rules.filter("is_active"), "left")
        .groupBy(*relations.columns)
        .agg(
            *to_aliased_columns(
                winner=f"min_by({rule}, {RULE_ORDER}) FILTER (WHERE source_pattern IS NOT NULL)"
            )
        )
    )
