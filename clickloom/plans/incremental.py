"""Update the saved final table incrementally, without a full rebuild.

Each operation is idempotent and publishes one new table version, so an interruption leaves the previous version
readable. A load is joined to existing data on the table's bucketed keys, so only the load is shuffled and only its
events are written.
"""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame

from clickloom.functions.expressions import literal
from clickloom.functions.times import in_time_range
from clickloom.operators.classify import (
    COPY_ORDER,
    DATED_COPY_ORDER,
    classify_events,
    route,
)
from clickloom.operators.gather import (
    COPY_DAY,
    COPY_KEY,
    EVENT_DAY,
    NOTE,
    PROJECTION_SPLIT_BYTES,
    KeyProjection,
    is_colocated,
)
from clickloom.operators.lookups import null_safe_join_condition, broadcast_if_small
from clickloom.plans.migration import BASE_TABLE, Migration
from clickloom.session import splits_of_at_most
from clickloom.settings import TimeRange
from clickloom.sinks.scratch import Scratch, materialize, staged
from clickloom.sinks.tables import KEY, PART, SavedTable

_COPY_RANK = f"""CAST(struct({COPY_ORDER})
    AS struct<priority long, no_rule boolean, pattern string, relation string, load_id long>)"""


def append_load(
    migration: Migration,
    table: SavedTable,
    load: DataFrame,
    load_number: int,
    outline: KeyProjection | None = None,
) -> None:
    """Migrate a load of base rows and append the events whose id is not already in the table.

    If its key projection (`outline`) is provided, the load is scanned at most once.
    """
    if not table.exists:
        _write_initial_load(migration, table, load, load_number, outline)
        return
    with _stage_key_conflicts(
        migration, table, load, outline, KEY, COPY_DAY
    ) as conflicts:
        if outline and _all_keys_stored(table, outline, conflicts.select(KEY)):
            load, outline = load.limit(0), None
        with migration.gathered(
            load, _build_annotations(conflicts, "true"), outline
        ) as rows:
            events = (
                migration.stored_events(rows, load_number)
                .filter(f"{NOTE} IS NULL")
                .drop(NOTE)
            )
            _write_incremental_load(
                migration, table, load_number, events, grouped=is_colocated(rows)
            )


def merge_load(
    migration: Migration,
    table: SavedTable,
    load: DataFrame,
    load_number: int,
    outline: KeyProjection | None = None,
) -> None:
    """Migrate and upsert a load of base rows, replacing stored events only with higher-ranked duplicates.

    Each id resolves to the same event as in a full rebuild, regardless of how loads are split or ordered. If its
    key projection (`outline`) is provided, the load is scanned at most once.
    """
    if not table.exists:
        _write_initial_load(migration, table, load, load_number, outline)
        return
    with _stage_key_conflicts(migration, table, load, outline, "*") as conflicts:
        superseded = conflicts.filter("beaten")
        if (
            outline
            and superseded.isEmpty()
            and _all_keys_stored(table, outline, conflicts.select(KEY))
        ):
            load, outline = load.limit(0), None
        with migration.gathered(
            load, _build_annotations(conflicts, "struct(beaten, first_load)"), outline
        ) as rows:
            upserts = (
                migration.stored_events(rows, load_number)
                .filter(f"{NOTE}.beaten IS NOT FALSE")
                .selectExpr(
                    f"* EXCEPT ({NOTE}, first_load)",
                    f"least({NOTE}.first_load, first_load) AS first_load",
                )
            )
            _write_incremental_load(
                migration,
                table,
                load_number,
                upserts,
                superseded,
                grouped=is_colocated(rows),
            )


def find_key_conflicts(
    migration: Migration, table: SavedTable, load: DataFrame
) -> DataFrame:
    """Return stored events whose key is in the load, with the incoming event's date and `beaten` if it ranks higher."""
    incoming = migration.survivors(load, order=DATED_COPY_ORDER).selectExpr(
        f"{table.layout.key} AS {KEY}",
        f"{_COPY_RANK} AS arriving_rank",
        f"{EVENT_DAY} AS {COPY_DAY}",
    )
    if migration.settings.keep_null_ids:
        # Duplicates of a raw row with a null id are all retained, so deduplicate here to avoid join fan-out.
        conflicts = table.look_up(incoming.distinct()).distinct()
    else:
        conflicts = table.look_up(incoming)
    routed = route(conflicts, migration.routes)
    return routed.selectExpr(
        KEY,
        PART,
        *table.layout.indexed,
        f"arriving_rank < {_COPY_RANK} AS beaten",
        COPY_DAY,
    )


def backfill(
    migration: Migration, table: SavedTable, base: DataFrame, window: TimeRange
) -> None:
    """Rebuild an event-time window and mark its events as `backfilled`.

    Stored events outside the window are removed only if a rebuilt event has the same id. No other dates are written.
    """
    if not (window.start and window.end):
        raise ValueError("A backfill window needs a start and an end")
    in_window = in_time_range("derived_tstamp", window)
    date_filter = f"event_date BETWEEN to_date({literal(window.start)}) AND to_date({literal(window.end)})"
    with (
        staged(
            find_key_conflicts(migration, table, base.filter(in_window)).filter(
                f"{in_window} IS NOT TRUE"
            )
        ) as superseded,
        migration.gathered(base.filter(in_window)) as rows,
    ):
        events = migration.stored_events(rows, backfilled=True)
        _write_incremental_load(
            migration,
            table,
            0,
            events,
            superseded,
            f"{date_filter} AND {in_window}",
            is_colocated(rows),
        )


def reapply_rules(
    migration: Migration, table: SavedTable, base: DataFrame
) -> DataFrame:
    """Apply the migration's current rename rules to a final table built from `base` and return the changes.

    Deduplication is rerun on only the columns needed for ranking. Only changed events are fully rebuilt.
    """
    if migration.settings.keep_null_ids:
        raise ValueError(
            "Changes are listed by event id; with keep_null_ids, run the final stage again instead"
        )
    old_index_columns = ", ".join(
        f"old.{name}" for name in (KEY, PART, *table.layout.indexed)
    )
    changes = materialize(
        table.read_stored()
        .alias("old")
        .join(
            classify_events(migration.survivors(base)).alias("new"),
            null_safe_join_condition("old", "new", "event_id"),
        )
        .filter(
            ~null_safe_join_condition("old", "new", "source_relation", "event_name")
        )
        .selectExpr(
            "old.event_id",
            "old.source_relation AS old_relation",
            "new.source_relation AS new_relation",
            "old.event_name AS old_event_name",
            "new.event_name AS new_event_name",
            "old.event AS old_event",
            "new.event AS new_event",
            f"struct({old_index_columns}) AS outdated",
        )
    )
    if not changes.isEmpty():
        changed_keys = changes.selectExpr(
            "event_id", "new_relation AS source_relation"
        ).alias("wanted")
        affected = base.join(
            broadcast_if_small(changed_keys.select("source_relation").distinct()),
            "source_relation",
            "left_semi",
        )
        matched = affected.alias("copy").join(
            changed_keys,
            null_safe_join_condition("copy", "wanted", *changed_keys.columns),
            "left_semi",
        )
        with staged(matched) as changed_rows, migration.gathered(changed_rows) as rows:
            events = migration.stored_events(rows)
            table.append(
                events,
                changes.select("outdated.*"),
                grouped=is_colocated(rows),
                **table.notes,
            )
    return changes.drop("outdated")


@contextmanager
def _stage_key_conflicts(
    migration: Migration,
    table: SavedTable,
    load: DataFrame,
    outline: KeyProjection | None,
    *columns: str,
) -> Iterator[DataFrame]:
    """Yield `columns` of `find_key_conflicts`, staged temporarily. Use the load's key projection if available."""
    conflicts = find_key_conflicts(
        migration, table, outline.rows if outline else load
    ).select(*columns)
    with Scratch(migration.spark) as scratch:
        with (
            splits_of_at_most(migration.spark, PROJECTION_SPLIT_BYTES)
            if outline
            else nullcontext()
        ):
            staged_conflicts = scratch.save(conflicts)
        yield staged_conflicts


def _build_annotations(conflicts: DataFrame, annotation_expr: str) -> DataFrame:
    return conflicts.selectExpr(
        f"{KEY} AS {COPY_KEY}", COPY_DAY, f"{annotation_expr} AS {NOTE}"
    )


def _all_keys_stored(
    table: SavedTable, outline: KeyProjection, matched_keys: DataFrame
) -> bool:
    """Return True only if every key in the load is known to be in the table already, e.g. after a restart.

    Counting the load's keys requires a shuffle, so it is skipped unless the matched keys number at least half its rows.
    """
    match_count = matched_keys.distinct().count()
    return (
        2 * match_count >= outline.count
        and match_count == outline.rows.selectExpr(table.layout.key).distinct().count()
    )


def _write_initial_load(
    migration: Migration,
    table: SavedTable,
    load: DataFrame,
    load_number: int,
    outline: KeyProjection | None = None,
) -> None:
    with migration.gathered(load, outline=outline) as rows:
        _write_incremental_load(
            migration,
            table,
            load_number,
            migration.stored_events(rows, load_number),
            grouped=is_colocated(rows),
        )


def _write_incremental_load(
    migration: Migration,
    table: SavedTable,
    load_number: int,
    events: DataFrame,
    superseded: DataFrame | None = None,
    replace_where: str | None = None,
    grouped: bool = False,
) -> None:
    """Append events missing from the saved base, and mark that base as stale in the table metadata."""
    sources = sorted({*table.notes.get("sources", ()), *migration.source_names()})
    base_parts = migration.table(BASE_TABLE).part_names
    table.append(
        events,
        superseded,
        replace_where,
        grouped,
        sources=sources,
        load=load_number,
        outgrown_base=base_parts,
    )
