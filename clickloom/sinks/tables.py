"""Versioned tables with atomic commits, so a failed or interrupted run cannot corrupt them.

Spark's overwrite mode deletes the old rows before it writes the new ones. Instead, every write here goes to a new
directory (a *part*) and is then committed by a numbered metadata file that lists the table's parts:

    final_events/_versions/7.json
    final_events/data/stored_part=3f9c.../    data files from one write
    final_events/superseded/81d0.../          tombstones (keys of superseded rows), anti-joined on read
    final_events/keys/c47a.../                a part's key index, bucketed so that lookups don't shuffle it

A table supports one writer at a time; a concurrent writer fails on commit.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom.functions.expressions import is_one_of, literal, quoted
from clickloom.sinks.buckets import COMPRESSION, read_bucketed, write_bucketed
from clickloom.sinks.folders import Folder, ManagedFolder

KEY, PART = "stored_key", "stored_part"
MAX_PARTS = 8
# Parquet files can only be split at row group boundaries.
ROWS_PER_GROUP = 100_000


@dataclass(frozen=True)
class FileLayout:
    """Partitioning, sort order and key configuration for a table.

    Attributes:
        partition_by: Partition columns, which enable partition pruning. Rows are rebalanced on them before
            writing; adaptive query execution coalesces small partitions and splits skewed ones.
        sort_by: Columns to sort by within each file, which enables data skipping.
        key: A non-null string expression used to look up and supersede rows.
        indexed: Columns returned by a key lookup.
        hidden: Internal columns used by writers and hidden from readers.
    """

    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    key: str = "''"
    indexed: Sequence[str] = ()
    hidden: Sequence[str] = ()

    def write(self, rows: DataFrame, path: str, grouped: bool = False) -> None:
        """Write rows to a new directory. Set `grouped` to skip the shuffle if already clustered by `partition_by`."""
        if self.partition_by and not grouped:
            rows = rows.hint("rebalance", *self.partition_by)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = rows.write.option("parquet.block.row.count.limit", ROWS_PER_GROUP)
        writer.parquet(
            path, partitionBy=list(self.partition_by), compression=COMPRESSION
        )


@dataclass(frozen=True)
class Part:
    """Metadata for one write: its size in bytes and any tombstones or delete predicate applied to earlier parts."""

    name: str
    size: int
    superseded: str | None = None
    replaces: str | None = None


@dataclass(frozen=True)
class Version:
    """A table snapshot, with the writer's commit metadata in `notes`."""

    schema: dict
    layout: FileLayout
    key_buckets: int
    parts: list[Part]
    sql_name: str | None = None
    notes: dict = field(default_factory=dict)
    number: int = 0

    @property
    def columns(self) -> dict[str, str]:
        """Mapping of stored column names to data types."""
        return {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(self.schema)
        }

    @property
    def is_replaced(self) -> str:
        """SQL condition that is true for rows matching a later part's delete predicate."""
        part_names = [part.name for part in self.parts]
        predicates = [
            f"{is_one_of(PART, part_names[:i])} AND ({part.replaces}) IS TRUE"
            for i, part in enumerate(self.parts)
            if part.replaces
        ]
        return f"({' OR '.join(predicates) or 'false'})"


class SavedTable:
    """A versioned table, pinned to the snapshot that this instance opened or last committed.

    The previous version is always retained for rollback. Older directories are deleted only if this instance
    wrote them; `unused_folders` lists the rest. `layout` and `sql_name` default to the table's existing values.
    `sql_name` names a persistent view that is updated on every write and rollback.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: FileLayout | None = None,
        sql_name: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)
        self._written: dict[str, ManagedFolder] = {}
        self.current = self._load(self._latest_number())
        self.layout = layout or (self.current.layout if self.current else FileLayout())
        self._sql_name = sql_name or (self.current.sql_name if self.current else None)

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self.current is not None

    @property
    def notes(self) -> dict:
        """Commit metadata of the current version."""
        return self.current.notes if self.current else {}

    @property
    def part_names(self) -> list[str]:
        """Part names of the current version. The list changes whenever the data does."""
        return [part.name for part in self.current.parts] if self.current else []

    @property
    def location(self) -> str:
        """Parquet directory of a single-part table, for readers that use neither this library nor the catalog."""
        first, *remaining = self._require(self.current).parts
        if remaining:
            raise ValueError(
                f"{self.path} was written in several parts; compact it first"
            )
        return self._data_path(first)

    def read(self, version: Version | None = None, where: str = "true") -> DataFrame:
        """Read the current version or a staged one. The `where` predicate may reference hidden columns."""
        version = self._require(version or self.current)
        return (
            self.read_stored(version)
            .filter(where)
            .drop(KEY, PART, *version.layout.hidden)
        )

    def read_stored(self, version: Version | None = None) -> DataFrame:
        """Read the table including its hidden, `KEY` and `PART` columns."""
        version = self._require(version or self.current)
        return self._live(self._scan(version, version.parts), version)

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Join `keys_df` to the stored rows on `KEY`, adding `PART` and the indexed columns.

        Only `keys_df` is shuffled. Each part's bucketed key index is built once, on first use.
        """
        version = self._require(self.current)
        index_dirs = [
            self._key_folder(part) or self._index(part, version)
            for part in version.parts
        ]
        schema = StructType.fromJson(version.schema)
        schema = (
            StructType([schema[name] for name in version.layout.indexed])
            .add(KEY, "string")
            .add(PART, "string")
        )
        index_df = read_bucketed(
            self.spark,
            schema,
            KEY,
            version.key_buckets,
            f"{self._folder.address}/keys",
            index_dirs,
        )
        return self._live(index_df.join(keys_df.hint("shuffle_hash"), KEY), version)

    def touched_by(self, part_name: str, column: str) -> DataFrame:
        """Return the distinct values of an indexed column in the rows that a part added or replaced."""
        version = self.current
        position = self.part_names.index(part_name)
        part = version.parts[position]
        affected_df = self._scan(version, [part]).select(column)
        if part.superseded:
            affected_df = affected_df.union(
                self._superseded([part], version).select(column)
            )
        if part.replaces:
            affected_df = affected_df.union(
                self._scan(version, version.parts[:position])
                .filter(part.replaces)
                .select(column)
            )
        return affected_df.distinct()

    def replace(
        self, rows: DataFrame, grouped: bool = False, **notes: object
    ) -> DataFrame:
        """Overwrite the table and return the saved rows. See `FileLayout.write` for `grouped`."""
        self.publish(self.stage(rows, grouped), **notes)
        return self.read()

    def append(
        self,
        rows: DataFrame,
        superseded_df: DataFrame | None = None,
        replaces: str | None = None,
        grouped: bool = False,
        **notes: object,
    ) -> None:
        """Append rows and logically delete old ones in one commit, creating the table if needed.

        Deletes the rows in `superseded_df` (from `look_up` or `read_stored`) and those matching `replaces`, a
        predicate on indexed columns. Existing files are never modified. Once the table exceeds `MAX_PARTS`, the
        newest and smallest parts are compacted.
        """
        version = self.current
        if version is None:
            self.publish(self.stage(rows, grouped), **notes)
            return
        if (
            version.columns != dict(rows.dtypes)
            or version.layout.key != self.layout.key
        ):
            raise ValueError(
                f"The new rows don't have the columns and key of {self.path}; replace the table instead"
            )
        part = self._write(rows, version.layout, superseded_df, replaces, grouped)
        # Skip the commit for a no-op load so that it doesn't evict the rollback version.
        if not (part.superseded or replaces) and (
            not part.size or self._scan(version, [part]).isEmpty()
        ):
            self._remove_own_unused()
            return
        new_version = replace(version, parts=[*version.parts, part])
        if len(new_version.parts) > MAX_PARTS:
            sizes = [part.size for part in new_version.parts]
            compaction_starts = (
                i for i in range(MAX_PARTS) if sizes[i] <= 2 * sum(sizes[i + 1 :])
            )
            new_version = self._merged(
                new_version, next(compaction_starts, MAX_PARTS - 1)
            )
        self.publish(new_version, **notes)

    def stage(self, rows: DataFrame, grouped: bool = False) -> Version:
        """Write an uncommitted version, invisible to readers, to be validated and then published or discarded."""
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        part = self._write(rows, self.layout, grouped=grouped)
        return Version(
            rows.schema.toNullable().jsonValue(), self.layout, num_buckets, [part]
        )

    def publish(self, version: Version, **notes: object) -> None:
        """Commit a staged version as the current one."""
        number = self.current.number + 1 if self.current else 1
        version = replace(version, notes=notes, number=number, sql_name=self._sql_name)
        self._folder.create_text(
            f"_versions/{number}.json", json.dumps(asdict(version))
        )
        self.current = version
        if version.sql_name:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {version.sql_name} AS {self.as_sql()}"
            )
        self._remove_own_unused()

    def roll_back(self) -> None:
        """Undo the last write by recommitting the previous version with its commit metadata."""
        previous = self._load(self._require(self.current).number - 1)
        if previous is None:
            raise FileNotFoundError(f"{self.path} has no earlier version")
        self.publish(previous, **previous.notes)

    def compact(self) -> None:
        """Compact all parts into one Parquet directory. This is a no-op for a single-part table."""
        if len(self._require(self.current).parts) > 1:
            self.publish(self._merged(self.current, 0), **self.notes)

    def unused_folders(self) -> list[str]:
        """List directories unreferenced by the last two versions. Delete them only while no job is writing."""
        kinds = "data", "superseded", "keys"
        existing_dirs = {
            f"{kind}/{name}" for kind in kinds for name in self._folder.subfolders(kind)
        }
        return [
            f"{self.path}/{name}" for name in sorted(existing_dirs - self._in_use())
        ]

    def as_sql(self) -> str:
        """Build a query for the current version that references only file paths, so any session can run it."""
        version = self._require(self.current)
        visible_types = {
            quoted(name): dtype
            for name, dtype in version.columns.items()
            if name not in version.layout.hidden
        }
        partition_cols = [quoted(name) for name in version.layout.partition_by]
        scans = [
            f"SELECT *, {literal(part.name)} AS {PART} FROM parquet.{quoted(self._data_path(part))}"
            for part in version.parts
            if part.size
        ]
        if not scans:
            return f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS {name}' for name, dtype in visible_types.items())} WHERE false"
        from_clause = f"(SELECT *, {version.layout.key} AS {KEY} FROM ({' UNION ALL '.join(scans)}))"
        for path in self._superseded_paths(version.parts):
            from_clause += f" ANTI JOIN parquet.{quoted(path)} USING ({KEY}, {PART})"
        columns = (
            f"CAST({name} AS {dtype}) AS {name}" if name in partition_cols else name
            for name, dtype in visible_types.items()
        )
        return f"SELECT {', '.join(columns)} FROM {from_clause} WHERE NOT {version.is_replaced}"

    def _scan(self, version: Version, parts: list[Part]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(version.schema).add(PART, "string")
        )
        rows = reader.option("basePath", f"{self._folder.address}/data").parquet(
            *map(self._data_path, parts)
        )
        return rows.selectExpr(
            *map(quoted, version.columns), PART, f"{version.layout.key} AS {KEY}"
        )

    def _live(self, rows: DataFrame, version: Version) -> DataFrame:
        if self._superseded_paths(version.parts):
            rows = rows.join(
                self._superseded(version.parts, version), [KEY, PART], "left_anti"
            )
        return rows.filter(f"NOT {version.is_replaced}")

    def _superseded(self, parts: list[Part], version: Version) -> DataFrame:
        indexed_ddl = (
            f", {quoted(name)} {version.columns[name]}"
            for name in version.layout.indexed
        )
        reader = self.spark.read.schema(
            f"{KEY} string, {PART} string{''.join(indexed_ddl)}"
        )
        return reader.parquet(*self._superseded_paths(parts))

    def _merged(self, version: Version, first: int) -> Version:
        """Return an equivalent version with the parts from index `first` onward compacted into one."""
        retained = version.parts[:first]
        to_compact = version.parts[first:]
        in_retained = is_one_of(PART, [part.name for part in retained])
        rows = self._live(self._scan(version, to_compact), version).drop(KEY, PART)
        superseded_df = (
            self._superseded(to_compact, version).filter(in_retained)
            if self._superseded_paths(to_compact)
            else None
        )
        replaces = " OR ".join(
            f"({part.replaces})" for part in to_compact if part.replaces and retained
        )
        return replace(
            version,
            parts=[
                *retained,
                self._write(rows, version.layout, superseded_df, replaces or None),
            ],
        )

    def _write(
        self,
        rows: DataFrame,
        layout: FileLayout,
        superseded_df: DataFrame | None = None,
        replaces: str | None = None,
        grouped: bool = False,
    ) -> Part:
        data_dir = self._new_folder("data", f"{PART}=")
        tombstone_dir = None
        layout.write(rows, data_dir.path, grouped)
        if superseded_df is not None and not superseded_df.isEmpty():
            tombstone_dir = self._new_folder("superseded")
            superseded_df.select(KEY, PART, *layout.indexed).write.parquet(
                tombstone_dir.path
            )
        return Part(
            data_dir.name.removeprefix(f"{PART}="),
            data_dir.size(),
            tombstone_dir and tombstone_dir.name,
            replaces,
        )

    def _index(self, part: Part, version: Version) -> str:
        index_dir = self._new_folder("keys")
        keys_df = self._scan(version, [part]).select(*version.layout.indexed, KEY, PART)
        write_bucketed(keys_df, KEY, version.key_buckets, index_dir.address)
        self._folder.create_text(f"data/{PART}={part.name}/_keys", index_dir.name)
        return index_dir.name

    def _key_folder(self, part: Part) -> str | None:
        pointer_path = f"data/{PART}={part.name}/_keys"
        return (
            self._folder.read_text(pointer_path)
            if self._folder.has(pointer_path)
            else None
        )

    def _data_path(self, part: Part) -> str:
        return f"{self._folder.address}/data/{PART}={part.name}"

    def _superseded_paths(self, parts: list[Part]) -> list[str]:
        return [
            f"{self._folder.address}/superseded/{part.superseded}"
            for part in parts
            if part.superseded
        ]

    def _new_folder(self, kind: str, prefix: str = "") -> ManagedFolder:
        folder = ManagedFolder(self.spark, f"{self.path}/{kind}", prefix)
        self._written[f"{kind}/{folder.name}"] = folder
        return folder

    def _in_use(self) -> set[str]:
        versions = filter(
            None, [self.current, self.current and self._load(self.current.number - 1)]
        )
        return {
            name
            for part in {part for version in versions for part in version.parts}
            for name in (
                f"data/{PART}={part.name}",
                f"superseded/{part.superseded}",
                f"keys/{self._key_folder(part)}",
            )
        }

    def _remove_own_unused(self) -> None:
        for name in self._written.keys() - self._in_use():
            self._written.pop(name).remove()

    def _latest_number(self) -> int:
        """Find the latest version number by exponential search, which relies on versions having no gaps."""
        number, step = 0, 1
        while step:
            if self._folder.has(f"_versions/{number + step}.json"):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

    def _load(self, number: int) -> Version | None:
        if number == 0:
            return None
        metadata = json.loads(self._folder.read_text(f"_versions/{number}.json"))
        parts = [Part(**part) for part in metadata["parts"]]
        return Version(
            **metadata | {"layout": FileLayout(**metadata["layout"]), "parts": parts}
        )

    def _require(self, version: Version | None) -> Version:
        if version is None:
            raise FileNotFoundError(f"No table has been saved at {self.path}")
        return version
