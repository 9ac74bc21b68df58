"""Schema validation, data quality checks and diffs for final tables."""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.envelopes import (
    extract_first_element,
    has_context,
    int_member,
    member_text,
    extract_schema_uri,
)
from clickloom.functions.expressions import (
    is_one_of,
    literal,
    to_aliased_columns,
    quoted,
)
from clickloom.operators.classify import route
from clickloom.operators.lookups import null_safe_join_condition, broadcast_if_small
from clickloom.plans.migration import final_columns
from clickloom.reports.contexts import with_short_names
from clickloom.settings import Settings


@dataclass(frozen=True)
class AcceptanceTargets:
    """Per-source thresholds in percent: a lower bound on completeness, upper bounds on unclassified and error rates."""

    completeness_pct: Decimal = Decimal("99")
    unclassified_pct: Decimal = Decimal("1")
    error_pct: Decimal = Decimal("0.1")


def find_schema_errors(final_df: DataFrame, settings: Settings) -> dict[str, str]:
    """Return an error message for each standard column that is missing or has the wrong type."""
    actual_types = dict(final_df.dtypes)
    return {
        name: f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
        for name, data_type in final_columns(settings).items()
        if actual_types.get(name) != data_type
    }


def validate_final_schema(final_df: DataFrame, settings: Settings) -> None:
    """Raise a ValueError listing any errors reported by `find_schema_errors`."""
    if errors := find_schema_errors(final_df, settings):
        raise ValueError("Not a final table: " + "; ".join(errors.values()))


def check_expectations(
    final_df: DataFrame,
    get_routes: Callable[[DataFrame], DataFrame],
    context_rules_df: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return one row per expectation with its count of violating events. A failure doesn't stop the other checks.

    An expectation that depends on a column with a schema error cannot run, so it fails with null `bad_events`.
    """
    schema_errors = find_schema_errors(final_df, settings)
    cannot_run = is_one_of(
        "check_name",
        (
            name
            for column in schema_errors
            for name in _expectations_by_column(settings).get(column, ())
        ),
    )
    final_df = final_df.withColumns(
        dict.fromkeys(schema_errors, F.expr("string(NULL)"))
    )
    routes_df = get_routes(final_df)
    conditions = _violation_conditions(settings)
    checks = ", ".join(
        f"'{name}', if({condition}, events, 0)"
        for name, condition in conditions.items()
    )
    violations_df = _group_events_for_checks(
        final_df, routes_df, context_rules_df, settings
    ).selectExpr(
        f"stack({len(conditions) + 1}, 'repeated_id', 0L, {checks}) AS (check_name, bad)",
        "events",
    )
    # A global aggregate returns a row even for an empty table, so emit zeros here to ensure every check is reported.
    zero_counts = ", ".join(f"'{name}', 0L" for name in conditions)
    duplicate_counts_df = (
        final_df.filter("event_id IS NOT NULL")
        .groupBy("event_id")
        .agg(*to_aliased_columns(copies="count(*)"))
        .selectExpr("coalesce(sum(copies) FILTER (WHERE copies > 1), 0) AS repeated")
        .selectExpr(
            f"stack({len(conditions) + 1}, 'repeated_id', repeated, {zero_counts})",
            "0L AS events",
        )
    )
    return (
        violations_df.union(duplicate_counts_df)
        .groupBy("check_name")
        .agg(
            *to_aliased_columns(
                bad_events=f"if({cannot_run}, NULL, sum(bad))",
                total_events="sum(events)",
            )
        )
        .selectExpr("*", "bad_events <=> 0 AS passed")
    )


def compare_tables(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two final tables using null-safe equality, returning one row per event and differing column.

    An ID present in only one table produces a single row, for the `event_id` column. Events with a null ID can't be
    matched and are excluded. Settings and rules apply to whole relations, so only relations whose checksums
    differ are shuffled and compared value by value.
    """
    if sorted(old_df.dtypes) != sorted(new_df.dtypes):
        raise ValueError(
            f"The tables differ in their columns: {sorted(set(old_df.dtypes) ^ set(new_df.dtypes))}"
        )
    old_df, new_df = (
        df.select(*map(quoted, old_df.columns)).filter("event_id IS NOT NULL")
        for df in (old_df, new_df)
    )
    changed_relations_df = broadcast_if_small(_changed_relations(old_df, new_df)).alias(
        "changed"
    )

    def prepare_join_side(df: DataFrame, side: str) -> DataFrame:
        filtered_df = df.alias("stored").join(
            changed_relations_df,
            null_safe_join_condition("stored", "changed", "source_relation"),
            "left_semi",
        )
        return filtered_df.selectExpr("event_id", f"struct(*) AS {side}")

    def build_diff_expr(name: str) -> str:
        old_value = f"old.{quoted(name)}"
        new_value = f"new.{quoted(name)}"
        is_comparable = (
            "true" if name == "event_id" else "old IS NOT NULL AND new IS NOT NULL"
        )
        diff_struct = f"struct({literal(name)} AS column_name, string({old_value}) AS old_value, string({new_value}) AS new_value)"
        return f"if({is_comparable} AND NOT {old_value} <=> {new_value}, {diff_struct}, NULL)"

    return (
        prepare_join_side(old_df, "old")
        .join(prepare_join_side(new_df, "new"), "event_id", "full")
        .filter("NOT old <=> new")
        .selectExpr(
            "event_id",
            "coalesce(old.source_relation, new.source_relation) AS source_relation",
            f"inline(array_compact(array({', '.join(map(build_diff_expr, old_df.columns))})))",
        )
        .select("event_id", "column_name", "source_relation", "old_value", "new_value")
    )


def _changed_relations(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the relations whose checksums (sums of row hashes) differ between the two tables."""
    # xxhash64 skips nulls, so null flags are needed to detect a value that moves to an adjacent column.
    hash_inputs = ", ".join(
        f"{quoted(name)} IS NULL, {quoted(name)}" for name in old_df.columns
    )
    row_hash = f"CAST(xxhash64({hash_inputs}) AS decimal(28, 0))"
    return (
        old_df.selectExpr("source_relation", f"{row_hash} AS signed_hash")
        .union(new_df.selectExpr("source_relation", f"-{row_hash}"))
        .groupBy("source_relation")
        .agg(*to_aliased_columns(balance="sum(signed_hash)"))
        .filter("balance != 0")
        .select("source_relation")
    )


def _violation_conditions(settings: Settings) -> dict[str, str]:
    """Map each row-level expectation to its SQL violation condition on the output of `_group_events_for_checks`."""
    has_ui = has_context("ui_element")
    has_email = has_context("email_list")
    first_email_list = extract_first_element("email_list")
    schema_mismatches = (
        f"{has_context(name)} AND NOT {extract_schema_uri(name)} <=> {literal(settings.context(name).schema_uri)}"
        for name in ("ui_element", "email_list")
    )
    invalid_email_list = f"{int_member(first_email_list, 'id')} IS NULL OR {member_text(first_email_list, 'name')} IS NULL"
    return {
        "null_id": "lacks_id",
        "null_relation": "source_relation IS NULL",
        "unclassified": "rename_rule_id IS NULL",
        "foreign_schema": " OR ".join(schema_mismatches),
        "missing_ui": f"array_contains(ruled_types, 'ui_element') AND NOT {has_ui}",
        "missing_email": f"array_contains(ruled_types, 'email_list') AND NOT {has_email}",
        "bad_ui": f"{has_ui} AND {member_text(extract_first_element('ui_element'), 'name')} IS NULL",
        "bad_email": f"{has_email} AND ({invalid_email_list})",
    }


def _expectations_by_column(settings: Settings) -> dict[str, tuple[str, ...]]:
    """Map each column to the expectations that depend on it."""
    return {
        "event_id": ("null_id", "repeated_id"),
        "source_relation": (
            "null_relation",
            "unclassified",
            "missing_ui",
            "missing_email",
        ),
        settings.context("ui_element").column: (
            "foreign_schema",
            "missing_ui",
            "bad_ui",
        ),
        settings.context("email_list").column: (
            "foreign_schema",
            "missing_email",
            "bad_email",
        ),
    }


def _group_events_for_checks(
    final_df: DataFrame,
    routes_df: DataFrame,
    context_rules_df: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Count events by the checked columns, so identical contexts are parsed once, and join the matching rules."""
    rules_by_relation = context_rules_df.filter("is_active").groupBy("source_relation")
    return (
        with_short_names(final_df, settings, "ui_element", "email_list")
        .groupBy(
            "source_relation",
            "ui_element",
            "email_list",
            *to_aliased_columns(lacks_id="event_id IS NULL"),
        )
        .agg(*to_aliased_columns(events="count(*)"))
        .transform(route, routes_df)
        .join(
            rules_by_relation.agg(
                *to_aliased_columns(ruled_types="collect_set(context_type)")
            ),
            "source_relation",
            "left",
        )
    )
