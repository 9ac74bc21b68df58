"""Run the migration stages and save their output."""

import hashlib
from collections.abc import Collection
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame

from clickloom.concurrency import run_concurrently
from clickloom.operators.caps import cap_rows_per_relation
from clickloom.operators.conform import objects_as_json
from clickloom.operators.gather import is_colocated
from clickloom.plans import views as lasting_views
from clickloom.plans.migration import BASE_TABLE, Migration
from clickloom.settings import SourceSelection
from clickloom.sinks.tables import SavedTable

STAGES = ("base", "final")


@dataclass(frozen=True)
class MigrationResult:
    """The output of both stages after a run; `final` is None if that stage was skipped."""

    base: DataFrame
    final: DataFrame | None


def run_migration(
    migration: Migration,
    stages: Collection[str] = STAGES,
    views: Collection[str] = (),
    resume: bool = True,
) -> MigrationResult:
    """Overwrite the saved base table, then rebuild and overwrite the final table from it.

    A failed stage leaves its existing table unchanged. On the dev target, base rows are capped per relation.

    Args:
        stages: The stages to run. Running only the final stage reads the base saved by an earlier run.
        views: Stages to expose as the persistent views `<target>_base_events` and `<target>_final_events` instead
            of materializing them.
        resume: Reuse the saved base if a run of both stages was interrupted after saving it, provided the
            settings, selected relations and raw files are all unchanged.
    """
    unknown_stages = {*stages, *views} - set(STAGES)
    if unknown_stages or not stages:
        raise ValueError(f"Choose stages from {STAGES}, not {sorted(unknown_stages)}")
    is_full_run = set(stages) == set(STAGES)
    attempt_id = None
    base_table = migration.table(BASE_TABLE)
    final_table = migration.final_table()
    get_base_rows = cache(lambda: _base_rows(migration))
    if "base" not in {*stages, *views} and migration.has_outgrown_base():
        raise ValueError(
            "The final table has taken in loads that the saved base lacks; run the base stage too"
        )
    if is_full_run and not views:
        setup_tasks = [
            lambda: _attempt_id(migration, final_table),
            migration.prepare,
            get_base_rows,
        ]
        attempt_id, *_ = run_concurrently(migration.spark, setup_tasks)

    if "base" in views:
        base = lasting_views.create_base_view(migration)
    elif "base" not in stages or (
        resume and attempt_id and base_table.notes.get("attempt") == attempt_id
    ):
        base = base_table.read()
    else:
        base = base_table.replace(
            get_base_rows(), attempt=attempt_id, sources=migration.source_names()
        )
    if "final" not in stages:
        return MigrationResult(base, None)

    # A base saved by an earlier run may contain relations that the manifest no longer declares.
    routes = migration.routes if is_full_run else migration.routes_in(base)
    if "final" in views:
        base_sql = (
            migration.sql_name(BASE_TABLE)
            if "base" in views
            else f"({base_table.as_sql()})"
        )
        return MigrationResult(
            base, lasting_views.create_final_view(migration, base_sql, routes)
        )
    if "base" in views:
        metadata = {"sources": migration.source_names()}
    else:
        metadata = {
            "sources": base_table.notes["sources"],
            "base": base_table.part_names,
        }
    with migration.gathered(base) as rows:
        final = final_table.replace(
            migration.stored_events(rows, routes=routes), is_colocated(rows), **metadata
        )
    return MigrationResult(base, final)


def save_base(migration: Migration, name: str = BASE_TABLE) -> DataFrame:
    """Overwrite the named table with the base rows and return the saved rows."""
    return migration.table(name).replace(
        _base_rows(migration), sources=migration.source_names()
    )


def save_final(migration: Migration, name: str) -> DataFrame:
    """Overwrite a separate table with final events, without saving a base, and return the saved rows."""
    return migration.table(name).replace(
        migration.build_final(migration.prepare().base_events())
    )


def get_or_rebuild_base(migration: Migration, final_table: SavedTable) -> DataFrame:
    """Return the final table's saved base, rebuilding it if missing or stale (after a rollout or later loads)."""
    base_table = migration.table(BASE_TABLE)
    if final_table.notes.get("base") == base_table.part_names:
        return base_table.read()
    settings = migration.settings.changed(
        sources=SourceSelection(include=tuple(final_table.notes["sources"]))
    )
    return save_base(Migration(migration.spark, migration.warehouse.location, settings))


def _base_rows(migration: Migration) -> DataFrame:
    base = migration.fresh_base
    settings = migration.settings
    if settings.target == "dev":
        base = cap_rows_per_relation(
            base, migration.relation_sizes, settings.dev_row_cap
        )
    return objects_as_json(base, settings)


def _attempt_id(migration: Migration, final_table: SavedTable) -> str:
    """Return a hash that is stable across runs with the same input and settings until the final table changes."""
    relations = migration.relation_names()
    file_fingerprint = migration.warehouse.fingerprint(relations)
    run_inputs = (
        relations,
        file_fingerprint,
        migration.settings,
        final_table.current.number if final_table.exists else 0,
    )
    return hashlib.sha256(repr(run_inputs).encode()).hexdigest()
