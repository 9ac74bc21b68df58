"""Schema drift reports that profile raw columns and their field mappings.

The counting reports reduce each row to a pattern with one flag per column, which is null if the column is null. There
are few distinct patterns, so counting rows per pattern and then exploding the patterns replaces hundreds of aggregates.

Arrays are exploded with `posexplode_outer`. With `posexplode`, Spark pushes a non-empty array filter down to the scan,
which builds every array twice.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession

from clickloom.functions.expressions import (
    is_one_of,
    literal,
    to_aliased_columns,
    string_array,
)
from clickloom.operators.conform import RawColumns, union_raw_tables, unmapped_columns
from clickloom.operators.lookups import create_local_df
from clickloom.settings import Field, Settings

_MASK_BITS = 64


def column_profile(tables: Sequence[DataFrame], settings: Settings) -> DataFrame:
    """Profile populated raw columns per relation: populated and empty counts, first and last seen, mapping status."""
    column_names = list(
        dict.fromkeys(name for table in tables for name in RawColumns(table).names)
    )

    def build_empty_flag(raw: RawColumns, name: str) -> str:
        return (
            f"{raw.value(name)} = ''"
            if raw.is_text(name)
            else f"if({raw.is_filled(name)}, false, NULL)"
        )

    def project(raw: RawColumns) -> list[str]:
        received_expr = raw.field(settings.field("collector_tstamp"))
        return [
            f"array({', '.join(build_empty_flag(raw, name) for name in column_names)}) AS pattern",
            f"{received_expr} AS received",
        ]

    return (
        union_raw_tables(tables, project)
        .groupBy("source_relation", "pattern")
        .agg(
            *to_aliased_columns(
                rows="count(*)", earliest="min(received)", latest="max(received)"
            )
        )
        .selectExpr("*", "posexplode_outer(pattern) AS (place, is_empty)")
        .groupBy(
            "source_relation",
            *to_aliased_columns(column_name=f"{string_array(column_names)}[place]"),
        )
        .agg(
            *to_aliased_columns(
                relation_rows="sum(rows)",
                filled_rows="sum(rows) FILTER (WHERE is_empty IS NOT NULL)",
                empty_rows="sum(if(is_empty, rows, 0))",
                first_seen="min(earliest) FILTER (WHERE is_empty IS NOT NULL)",
                last_seen="max(latest) FILTER (WHERE is_empty IS NOT NULL)",
            )
        )
        .filter("filled_rows > 0")
        .selectExpr(
            "*",
            f"{is_one_of('column_name', sorted(settings.mapped_columns))} AS mapped",
        )
    )


def alias_usage(
    tables: Sequence[DataFrame], relations_df: DataFrame, settings: Settings
) -> DataFrame:
    """For fields with multiple aliases, count rows where each is populated, selected or overridden by another value."""
    field_aliases = [
        (field, alias)
        for field in settings.fields
        if len(field.aliases) > 1
        for alias in field.aliases
    ]
    labels = [
        (index, field.name, alias, field.aliases.index(alias) + 1)
        for index, (field, alias) in enumerate(field_aliases)
    ]

    def build_match_flags(raw: RawColumns) -> list[str]:
        return [
            f"{raw.value(alias, field.data_type)} = {raw.field(_truncate_aliases(field, alias))}"
            for field, alias in field_aliases
        ]

    higher_precedence_flags = "slice(pattern, place - precedence + 2, precedence - 1)"
    return _count_flags(
        _count_flag_patterns(tables, relations_df, build_match_flags),
        create_local_df(
            relations_df.sparkSession,
            labels,
            "place int, field_name string, raw_column string, precedence int",
        ),
        filled_rows="flag IS NOT NULL",
        chosen_rows=f"flag AND size(array_compact({higher_precedence_flags})) = 0",
        overruled_rows="NOT flag",
    )


def cast_failures(
    tables: Sequence[DataFrame], relations_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return raw values that fail to cast to their field's type, with source row identifiers, deduplicated."""

    def project(raw: RawColumns) -> list[str]:
        cast_checks = raw.misfits(settings.fields)
        failures_sql = ", ".join(
            f"if({failure_condition}, array({literal(alias)}, {literal(field.name)}, {raw.value(alias)}), NULL)"
            for field, alias, failure_condition in cast_checks
        )
        return [
            f"{raw.load_id} AS load_id",
            f"{raw.field(settings.field('event_id'))} AS event_id",
            f"{' OR '.join(failure_condition for _, _, failure_condition in cast_checks) or 'false'} AS has_error",
            f"CAST(array({failures_sql}) AS array<array<string>>) AS failures",
        ]

    return (
        union_raw_tables(tables, project)
        .filter("has_error")
        .join(relations_df, "source_relation", "left_semi")
        .selectExpr("*", "explode(array_compact(failures)) AS failure")
        .selectExpr(
            "source_relation",
            "load_id",
            "failure[0] AS raw_column",
            "failure[1] AS field_name",
            "event_id",
            "failure[2] AS raw_value",
        )
        .distinct()
    )


def alias_suggestions(
    tables: Sequence[DataFrame],
    relations_df: DataFrame,
    settings: Settings,
    max_distance: int = 2,
) -> DataFrame:
    """Fuzzy-match each unmapped column name to a mapped one and count the rows that adding the alias would recover."""
    suggestions = _nearest_mapped(
        relations_df.sparkSession,
        list(unmapped_columns(tables, settings)),
        settings,
        max_distance,
    )
    # If a column maps to multiple fields, the last entry wins: standard fields take precedence over context fields,
    # and among standard fields the alphabetically first name is used.
    context_fields = [
        field for context in settings.contexts for field in context.fields
    ]
    ordered_fields = [
        *context_fields,
        *sorted(settings.fields, key=lambda field: field.name, reverse=True),
    ]
    field_by_alias = {
        alias.lower(): field for field in ordered_fields for alias in field.aliases
    }

    def build_recoverable_flag(raw: RawColumns, suggestion: Row) -> str:
        field_is_null = (
            f"{raw.field(field_by_alias[suggestion.nearest])} IS NULL"
            if suggestion.nearest
            else "false"
        )
        return f"if({raw.is_filled(suggestion.name)}, {field_is_null}, NULL)"

    labels = [
        (
            index,
            *suggestion,
            suggestion.nearest and field_by_alias[suggestion.nearest].name,
        )
        for index, suggestion in enumerate(suggestions)
    ]
    schema = "place int, raw_column string, distance int, nearest_column string, field_name string"
    counts_df = _count_flags(
        _count_flag_patterns(
            tables,
            relations_df,
            lambda raw: [
                build_recoverable_flag(raw, suggestion) for suggestion in suggestions
            ],
        ),
        create_local_df(relations_df.sparkSession, labels, schema),
        filled_rows="flag IS NOT NULL",
        recovered="flag",
    )
    return counts_df.selectExpr(
        "raw_column",
        "filled_rows",
        "nearest_column",
        "distance",
        "field_name",
        "if(field_name IS NULL, NULL, recovered) AS recoverable_rows",
    )


def content_matches(
    tables: Sequence[DataFrame],
    relations_df: DataFrame,
    settings: Settings,
    min_containment: float = 0.5,
) -> DataFrame:
    """Find unmapped string columns with at least `min_containment` of their distinct values in a string field.

    Instead of joining every column with every field, build a bitmask per distinct value of the columns and fields
    that contain it. This takes one shuffle, and all counts are then derived from the few distinct masks.
    """
    raw_columns_per_table = [RawColumns(table) for table in tables]
    columns = [
        name
        for name in unmapped_columns(tables, settings)
        if any(raw.is_text(name) for raw in raw_columns_per_table)
    ]
    string_fields = [field for field in settings.fields if field.data_type == "string"]
    names = [*columns, *(field.name for field in string_fields)]

    def project(raw: RawColumns) -> list[str]:
        value_exprs = [
            *(raw.value(name) if raw.is_text(name) else "NULL" for name in columns),
            *map(raw.field, string_fields),
        ]
        return [f"array({', '.join(value_exprs)}) AS texts"]

    mask_words_sql = ", ".join(
        f"bit_or(if(place DIV {_MASK_BITS} = {word_index}, shiftleft(1L, place % {_MASK_BITS}), 0))"
        for word_index in range(len(names) // _MASK_BITS + 1)
    )
    is_bit_set = f"getbit(mask[int(place DIV {_MASK_BITS})], place % {_MASK_BITS}) = 1"
    return (
        union_raw_tables(tables, project)
        .join(relations_df, "source_relation", "left_semi")
        .selectExpr("posexplode_outer(texts) AS (place, value)")
        .filter("value != ''")
        .groupBy("value")
        .agg(*to_aliased_columns(mask=f"array({mask_words_sql})"))
        .groupBy("mask")
        .agg(*to_aliased_columns(distinct_values="count(*)"))
        .selectExpr(
            "distinct_values",
            f"filter(sequence(0, {len(names) - 1}), place -> {is_bit_set}) AS places",
        )
        .selectExpr(
            "*", f"explode(filter(places, place -> place < {len(columns)})) AS own"
        )
        # Also pair each column with itself to get its total distinct count.
        .selectExpr(
            "*",
            f"explode(filter(places, place -> place >= {len(columns)} OR place = own)) AS other",
        )
        .groupBy("own", "other")
        .agg(*to_aliased_columns(shared_values="sum(distinct_values)"))
        .selectExpr("*", "max(shared_values) OVER (PARTITION BY own) AS column_values")
        .filter("own != other")
        .selectExpr(
            f"{string_array(names)}[own] AS raw_column",
            f"{string_array(names)}[other] AS field_name",
            "column_values",
            "shared_values",
            "shared_values / column_values AS containment",
        )
        .filter(f"containment >= {min_containment}")
    )


def _truncate_aliases(field: Field, alias: str) -> Field:
    """Return a copy of the field without the aliases that have lower precedence than `alias`."""
    return replace(field, aliases=field.aliases[: field.aliases.index(alias) + 1])


def _count_flag_patterns(
    tables: Sequence[DataFrame],
    relations_df: DataFrame,
    build_flags: Callable[[RawColumns], list[str]],
) -> DataFrame:
    """Count `rows` per flag `pattern` across the given relations."""
    return (
        union_raw_tables(
            tables,
            lambda raw: [
                f"CAST(array({', '.join(build_flags(raw))}) AS array<boolean>) AS pattern"
            ],
        )
        .join(relations_df, "source_relation", "left_semi")
        .groupBy("pattern")
        .agg(*to_aliased_columns(rows="count(*)"))
    )


def _count_flags(
    patterns_df: DataFrame, labels_df: DataFrame, **conditions: str
) -> DataFrame:
    """For each label, count the rows whose `flag` at index `place` satisfies each named condition."""
    return (
        labels_df.join(
            patterns_df.selectExpr("*", "posexplode_outer(pattern) AS (place, flag)"),
            "place",
            "left",
        )
        .groupBy(*labels_df.columns)
        .agg(
            *to_aliased_columns(
                **{
                    name: f"sum(if({condition}, rows, 0))"
                    for name, condition in conditions.items()
                }
            )
        )
        .drop("place")
    )


def _nearest_mapped(
    spark: SparkSession,
    column_names: Sequence[str],
    settings: Settings,
    max_distance: int,
) -> list[Row]:
    """Return each column's `nearest` mapped name and Levenshtein `distance`, or nulls if beyond `max_distance`."""
    distance_lambda = (
        "nearest -> struct(levenshtein(name, nearest) AS distance, nearest)"
    )
    candidates_expr = (
        f"transform({string_array(settings.mapped_columns)}, {distance_lambda})"
    )
    best_match_expr = f"array_min(filter({candidates_expr}, candidate -> candidate.distance <= {max_distance}))"
    columns_df = spark.sql(f"SELECT explode({string_array(column_names)}) AS name")
    return (
        columns_df.selectExpr("name", f"{best_match_expr} AS best")
        .select("name", "best.*")
        .collect()
    )
