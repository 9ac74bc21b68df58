"""Streaming queries that update the base and final tables as raw files arrive."""

from collections.abc import Callable
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickloom.operators.conform import objects_as_json
from clickloom.plans.incremental import append_load, merge_load
from clickloom.plans.migration import Migration
from clickloom.sinks.scratch import staged
from clickloom.sinks.tables import SavedTable
from clickloom.streaming.control import append_once, start_stream


def start_base_stream(migration: Migration, table: SavedTable) -> StreamingQuery:
    """Append incoming raw rows from the selected relations to the base table, exactly once."""
    base_df = objects_as_json(migration.build_base(streaming=True), migration.settings)
    return start_stream(
        base_df,
        table,
        lambda batch_df, batch_id: append_once(table, batch_df, batch_id),
        migration.settings,
    )


def start_append_stream(
    migration: Migration, table: SavedTable, quarantine: SavedTable
) -> StreamingQuery:
    """Append one event per new event ID, and quarantine base rows with a null ID."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_once(
            quarantine,
            objects_as_json(batch_df.filter("event_id IS NULL"), migration.settings),
            batch_id,
        )
        append_load(migration, table, batch_df.filter("event_id IS NOT NULL"), batch_id)

    return _start_loading(migration, table, append_batch, "_append_progress")


def start_merge_stream(migration: Migration, table: SavedTable) -> StreamingQuery:
    """Upsert events: insert new IDs, and replace stored events when a higher-ranked duplicate arrives."""
    return _start_loading(
        migration, table, partial(merge_load, migration, table), "_merge_progress"
    )


def _start_loading(
    migration: Migration,
    table: SavedTable,
    load_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
) -> StreamingQuery:
    """Load each micro-batch incrementally. If the table exists, stage the batch so it is conformed only once."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) if table.exists else nullcontext(batch_df) as load_df:
            load_batch(load_df, batch_id)

    return start_stream(
        migration.build_base(streaming=True),
        table,
        write_batch,
        migration.settings,
        progress=checkpoint_dir,
    )
