"""Reconciliation reports between the raw tables and the deduplicated events."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame

from clickloom.functions.expressions import (
    literal,
    to_aliased_columns,
    quoted,
    string_array,
)
from clickloom.functions.text import SOURCE
from clickloom.functions.times import in_time_range
from clickloom.operators.caps import first_rows_per_relation
from clickloom.operators.classify import (
    COPY_ORDER,
    RELATION_ORDER,
    deduplicate_events,
    route,
)
from clickloom.operators.conform import RawColumns, union_raw_tables
from clickloom.reports.validation import AcceptanceTargets
from clickloom.reports.volumes import relation_counts
from clickloom.settings import Settings
from clickloom.sinks.scratch import materialize
from clickloom.sources.manifest import is_selected

CONFLICT_FIELDS = (
    "domain_userid",
    "event_name",
    "page_url",
    "user_id",
    "user_ipaddress",
)
_BITS_PER_WORD = 64


def raw_ids(tables: Sequence[DataFrame], settings: Settings) -> DataFrame:
    """Return each raw row's relation and `event_id`, with `in_range` (time range) and `has_error` (cast) flags."""

    def project(raw: RawColumns) -> list[str]:
        has_cast_failure = (
            " OR ".join(
                failure_condition
                for _, _, failure_condition in raw.misfits(settings.fields)
            )
            or "false"
        )
        return [
            f"{raw.field(settings.field('event_id'))} AS event_id",
            f"{in_time_range(raw.field(settings.field('derived_tstamp')), settings.time_range)} IS TRUE AS in_range",
            f"{has_cast_failure} AS has_error",
        ]

    return union_raw_tables(tables, project)


def deduplication_outcomes(
    raw_ids_df: DataFrame,
    routes_df: DataFrame,
    settings: Settings,
    final_df: DataFrame | None = None,
) -> DataFrame:
    """Count `copies`, `errors` and resulting `events` per ID and relation for the in-range rows from `raw_ids`.

    Event counts come from `final_df` if provided and are otherwise derived from the rules. `is_migrated` indicates
    whether the ID has an event in any relation. Rows are pre-aggregated, so even a skewed placeholder ID contributes
    at most one row per relation to a window partition.
    """
    flagged_df = raw_ids_df.filter("in_range").selectExpr(
        "event_id", "source_relation", "1 AS copy", "has_error", "0 AS event"
    )
    if final_df is not None:
        flagged_df = flagged_df.union(
            final_df.selectExpr("event_id", "source_relation", "0", "false", "1")
        )
    counts_df = flagged_df.groupBy("event_id", "source_relation").agg(
        *to_aliased_columns(
            copies="sum(copy)", errors="count_if(has_error)", stored="sum(event)"
        )
    )
    retained_flag = (
        f"int(row_number() OVER (PARTITION BY event_id ORDER BY {RELATION_ORDER}) = 1)"
    )
    derived_exprs = (
        f"if(event_id IS NULL AND {settings.keep_null_ids}, copies, {retained_flag}) AS events",
        "true AS is_migrated",
    )
    stored_exprs = (
        "stored AS events",
        "max(stored) OVER (PARTITION BY event_id) > 0 AS is_migrated",
    )
    return route(counts_df, routes_df).selectExpr(
        "*", *(derived_exprs if final_df is None else stored_exprs)
    )


def check_acceptance(
    outcomes_df: DataFrame, targets: AcceptanceTargets = AcceptanceTargets()
) -> DataFrame:
    """Check each source's `deduplication_outcomes` against the completeness, classification and error rate targets."""
    source_rank_expr = (
        f"row_number() OVER (PARTITION BY event_id, {SOURCE} ORDER BY copies DESC)"
    )
    return (
        outcomes_df.selectExpr(
            "*", f"{source_rank_expr} = 1 AND copies > 0 AS first_in_source"
        )
        .groupBy(*to_aliased_columns(source_schema=SOURCE))
        .agg(
            *to_aliased_columns(
                base_rows="sum(copies)",
                expected_events="sum(if(event_id IS NULL, copies, int(first_in_source)))",
                final_events="sum(events)",
                unclassified_events="sum(if(rename_rule_id IS NULL, events, 0))",
                error_rows="sum(errors)",
            )
        )
        .selectExpr(
            "*",
            f"100 * final_events > {targets.completeness_pct}BD * expected_events AS complete_ok",
            f"100 * unclassified_events < {targets.unclassified_pct}BD * final_events AS classified_ok",
            f"100 * error_rows < {targets.error_pct}BD * base_rows AS errors_ok",
        )
        .selectExpr("*", "complete_ok AND classified_ok AND errors_ok AS accepted")
    )


def reconcile_row_counts(
    raw_ids_df: DataFrame,
    outcomes_df: DataFrame,
    manifest_df: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Count migrated, dropped and skipped rows for each relation in `raw_ids_df` or the manifest.

    Skipped rows are those not accounted for by `deduplication_outcomes`: rows from other relations, outside the time
    range, or with an ID missing from a persisted table that is row-limited or stale.
    """
    status_expr = (
        f"if({is_selected(settings.sources)}, 'included', 'excluded') AS status"
    )
    outcome_aggs = {
        "final_rows": "sum(events)",
        "null_id_rows": f"sum(if(event_id IS NULL AND NOT {settings.keep_null_ids}, greatest(copies - events, 0), 0))",
        "same_relation_copies": "sum(if(event_id IS NOT NULL AND events > 0, greatest(copies - events, 0), 0))",
        "other_relation_copies": "sum(if(event_id IS NOT NULL AND events = 0, copies, 0))",
    }
    return (
        manifest_df.selectExpr("source_relation", status_expr)
        .join(relation_counts(raw_ids_df, "raw_rows"), "source_relation", "full")
        .join(
            outcomes_df.filter("is_migrated")
            .groupBy("source_relation")
            .agg(*to_aliased_columns(**outcome_aggs)),
            "source_relation",
            "left",
        )
        .fillna(0)
        .fillna({"status": "undeclared"})
        .selectExpr(
            "source_relation",
            "status",
            "raw_rows",
            f"raw_rows - {' - '.join(outcome_aggs)} AS skipped_rows",
            *outcome_aggs,
        )
    )


def shared_ids(base_df: DataFrame) -> DataFrame:
    """Count event IDs shared by each pair of relations; a self-pair counts the IDs redelivered to that relation.

    IDs are first counted by the set of relations they occur in. Only those few sets, each bounded by the size of the
    manifest, are exploded into pairs.
    """
    relation_sets_df = (
        base_df.filter("event_id IS NOT NULL")
        .groupBy("event_id", "source_relation")
        .agg(*to_aliased_columns(resent="min(load_id) != max(load_id)"))
        .groupBy("event_id")
        .agg(
            *to_aliased_columns(
                footprint="sort_array(collect_list(struct(source_relation, resent)))"
            )
        )
        .groupBy("footprint")
        .agg(*to_aliased_columns(ids="count(*)"))
    )
    paired_relations_expr = "slice(footprint.source_relation, place + if(member.resent, 1, 2), size(footprint))"
    return (
        relation_sets_df.selectExpr("*", "posexplode(footprint) AS (place, member)")
        .selectExpr(
            "member.source_relation AS relation_a",
            f"explode({paired_relations_expr}) AS relation_b",
            "ids",
        )
        .groupBy("relation_a", "relation_b")
        .agg(*to_aliased_columns(shared_ids="sum(ids)"))
    )


def conflicting_duplicates(
    base_df: DataFrame, fields: Sequence[str] = CONFLICT_FIELDS
) -> DataFrame:
    """Find event IDs whose duplicates have conflicting non-null values in any of the given fields."""
    conflicts_sql = ", ".join(
        f"if(min({quoted(name)}) != max({quoted(name)}), {literal(name)}, NULL)"
        for name in fields
    )
    return (
        base_df.filter("event_id IS NOT NULL")
        .select(
            "event_id",
            "source_relation",
            "load_id",
            "collector_tstamp",
            *map(quoted, fields),
        )
        .distinct()
        .groupBy("event_id")
        .agg(
            *to_aliased_columns(
                conflicting_fields=f"concat_ws(',', {conflicts_sql})",
                copies="count(*)",
                relations="bigint(size(collect_set(source_relation)))",
                first_received="min(collector_tstamp)",
                last_received="max(collector_tstamp)",
            )
        )
        .filter("conflicting_fields != ''")
    )


def lost_values(
    base_df: DataFrame, routes_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Count retained events, per relation and field, where the field is null but a dropped duplicate has a value.

    Instead of the values, only one non-null indicator bit per field is shuffled with each ID.
    """

    def build_non_null_mask(names: Sequence[str]) -> str:
        return " | ".join(
            f"if({quoted(name)} IS NULL, 0L, shiftleft(1L, {bit}))"
            for bit, name in enumerate(names)
        )

    non_null_masks = {
        f"filled_{word_index}": build_non_null_mask(names)
        for word_index, names in enumerate(batched(fields, _BITS_PER_WORD))
    }
    retained_row_expr = f"min(struct({COPY_ORDER}, {', '.join(non_null_masks)}))"
    lost_masks_expr = f"array({', '.join(f'bit_or({mask_column}) & ~{retained_row_expr}.{mask_column}' for mask_column in non_null_masks)})"
    return (
        route(base_df, routes_df)
        .select("*", *to_aliased_columns(**non_null_masks))
        .groupBy("event_id")
        .agg(
            *to_aliased_columns(
                source_relation=f"{retained_row_expr}.source_relation",
                lost=lost_masks_expr,
            )
        )
        .groupBy("source_relation", "lost")
        .agg(*to_aliased_columns(events="count(*)"))
        .selectExpr("*", f"posexplode({string_array(fields)}) AS (place, field_name)")
        .filter(
            f"getbit(lost[int(place DIV {_BITS_PER_WORD})], place % {_BITS_PER_WORD}) = 1"
        )
        .groupBy("source_relation", "field_name")
        .agg(*to_aliased_columns(event_count="sum(events)"))
    )


def growth_by_cap(
    base_df: DataFrame, routes_df: DataFrame, row_caps: Sequence[int]
) -> DataFrame:
    """Count base rows and deduplicated events per source for each per-relation row cap."""
    # Keep one row beyond the largest cap to detect whether that cap truncates a relation.
    first_rows_df = materialize(
        first_rows_per_relation(
            base_df.select("source_relation", "load_id", "event_id"), max(row_caps) + 1
        )
    )
    per_cap_df = first_rows_df.selectExpr(
        "*", f"explode(array({', '.join(map(str, sorted(set(row_caps))))})) AS row_cap"
    )
    row_counts_df = per_cap_df.groupBy(
        "row_cap", *to_aliased_columns(source_schema=SOURCE)
    ).agg(
        *to_aliased_columns(
            base_rows="count_if(row_place <= row_cap)",
            capped_relations="count_if(row_place = row_cap + 1)",
        )
    )
    event_counts_df = (
        deduplicate_events(
            route(per_cap_df.filter("row_place <= row_cap"), routes_df),
            within=["row_cap"],
        )
        .groupBy("row_cap", *to_aliased_columns(source_schema=SOURCE))
        .agg(*to_aliased_columns(events="count(*)"))
    )
    return row_counts_df.join(
        event_counts_df, ["row_cap", "source_schema"], "left"
    ).selectExpr(
        "row_cap",
        "source_schema",
        "base_rows",
        "coalesce(events, 0) AS final_rows",
        "capped_relations",
    )
