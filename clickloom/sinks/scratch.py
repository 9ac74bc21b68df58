"""Intermediate tables written to the cluster's shared directory, so they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from clickloom.sinks.folders import ManagedFolder

# Stack of open `results_freed` scopes, each holding the tables materialized within it.
_active_scopes: list[list[ManagedFolder]] = []


def shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not runs_locally(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickloom-"))
    return sc.getCheckpointDir()


def runs_locally(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Return a new scratch directory under the shared directory."""
    return ManagedFolder(spark, shared_folder(spark), "clickloom-")


class Scratch:
    """Context manager that holds a computation's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = scratch_folder(spark)
        self._numbers = count()

    def save(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write the rows to a scratch table and read them back. The table is deleted on exit."""
        return _write_and_read(
            rows, f"{self._folder.path}/{next(self._numbers)}", partition_by
        )

    def new_path(self) -> str:
        """Return a fully qualified path for a table created by another writer. The table is deleted on exit."""
        return f"{self._folder.address}/{next(self._numbers)}"

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch table and read them back. The table is retained for downstream plans."""
    folder = scratch_folder(rows.sparkSession)
    if _active_scopes:
        _active_scopes[-1].append(folder)
    return _write_and_read(rows, folder.path)


@contextmanager
def results_freed() -> Iterator[None]:
    """On exit, delete all scratch tables this process materialized in the block. Consume the results before then."""
    _active_scopes.append([])
    try:
        yield
    finally:
        for folder in _active_scopes.pop():
            folder.remove()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the scratch table when the block exits."""
    with Scratch(rows.sparkSession) as scratch:
        yield scratch.save(rows)


def _write_and_read(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
