"""Helpers for starting streaming queries that write to saved tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickloom.settings import Settings
from clickloom.sinks.tables import SavedTable

STATE_PARTITIONS = 4


def start_stream(
    stream_df: DataFrame,
    table: SavedTable,
    write_batch: Callable[[DataFrame, int], object],
    settings: Settings,
    output_mode: str = "append",
    progress: str = "_progress",
) -> StreamingQuery:
    """Start a `foreachBatch` query, checkpointing to the table's `progress` subdirectory.

    On restart, Spark replays the unfinished micro-batch with the same batch ID, so `write_batch` must be
    idempotent.
    """
    trigger = (
        {"processingTime": settings.stream_interval}
        if settings.stream_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{table.path}/{progress}").start()


def start_totals(
    totals_df: DataFrame,
    table: SavedTable,
    settings: Settings,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Overwrite the table on each micro-batch with a small streaming aggregate, after applying `transform`."""
    return start_stream(
        totals_df,
        table,
        lambda df, _: table.replace(transform(df)),
        settings,
        "complete",
    )


def create_totals_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration but few shuffle partitions.

    A streaming query keeps one state store per shuffle partition and takes the partition count from its session.
    Small aggregates need only a few, not the thousands used for event data.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", STATE_PARTITIONS)
    return session


def is_new_batch(table: SavedTable, batch_id: int) -> bool:
    """Return whether `batch_id` is newer than the `batch` recorded in the table's commit metadata."""
    return batch_id > table.notes.get("batch", -1)


def append_once(table: SavedTable, batch_df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch idempotently, skipping it if already committed."""
    if is_new_batch(table, batch_id):
        table.append(batch_df, batch=batch_id)
