"""Read raw tables and rule tables, each with its own schema, from a directory or a catalog."""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from clickloom.concurrency import run_concurrently
from clickloom.functions.expressions import literal, quoted
from clickloom.settings import Layout
from clickloom.sinks.folders import Folder

_NO_ROWS = "(SELECT '' AS table_schema, '' AS table_name, 0L AS load_id WHERE false)"
_log = logging.getLogger(__name__)


class Warehouse:
    """Reader for the input tables at one location.

    On a file system, table `name` is the file or directory `name.<format>`; in a catalog it is `location.name`. A name
    with a slash (the `Layout.relation_table` default) refers to a subdirectory or to another database in the catalog.
    """

    def __init__(self, spark: SparkSession, location: str, layout: Layout):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.layout = layout
        self._opened: dict[str, DataFrame] = {}
        self._presence: dict[str, bool] = {}
        self._presence_lock = Lock()

    def table(self, name: str) -> DataFrame:
        """Read a table by name. The DataFrame is memoized, so its files are listed once per instance."""
        if name not in self._opened:
            if self._is_catalog:
                self._opened[name] = self.spark.table(self._identifier(name))
            else:
                self._opened[name] = self.spark.read.load(
                    self._path(name), self.layout.storage, header=True
                )
        return self._opened[name]

    def rule_table(self, name: str) -> DataFrame:
        """Read a rule table. A missing `rule_id` column defaults to a row hash for deterministic tie-breaking."""
        rules_df = self.table(name)
        has_rule_id = "rule_id" in map(str.lower, rules_df.columns)
        return (
            rules_df
            if has_rule_id
            else rules_df.selectExpr("xxhash64(to_json(struct(*))) AS rule_id", "*")
        )

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table as a file stream, using its current schema."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if self._is_catalog:
            return reader.table(self._identifier(name))
        # The file stream source rejects a single-file path, but accepts a glob matching a file or a directory.
        parent_dir, _, basename = self._path(name).rpartition("/")
        return reader.load(
            f"{parent_dir}/{{{basename}}}",
            self.layout.storage,
            self.table(name).schema,
            header=True,
        )

    def raw_tables(
        self,
        get_relations: Callable[[], Sequence[str]],
        files_per_batch: int | None = None,
    ) -> list[DataFrame]:
        """Read the raw tables with `table_schema` and `table_name` columns, as streams if `files_per_batch` is set.

        `get_relations` is called only for layouts with one table per relation, where missing tables are skipped
        with a warning. Multi-relation tables are read in full.
        """

        def read_table(name: str, relation: str | None) -> DataFrame:
            df = (
                self.stream(name, files_per_batch)
                if files_per_batch
                else self.table(name)
            )
            return (
                df.selectExpr(*self._with_lineage(name, relation)) if relation else df
            )

        readers = (
            partial(read_table, *table)
            for table in self._raw_names(get_relations).items()
        )
        return run_concurrently(self.spark, readers) or [self.spark.sql(_NO_ROWS)]

    def raw_tables_in_sql(self, relations: Sequence[str]) -> list[str]:
        """Like `raw_tables`, but return SQL subqueries that any session can use in a FROM clause."""
        if self.layout.storage == "csv":
            raise ValueError(
                "SQL cannot read the header of CSV files; make them catalog tables first"
            )
        queries = []
        for name, relation in self._raw_names(lambda: relations).items():
            table_ref = (
                self._identifier(name) if self._is_catalog else self._files_in_sql(name)
            )
            queries.append(
                f"(SELECT {', '.join(self._with_lineage(name, relation))} FROM {table_ref})"
            )
        return queries or [_NO_ROWS]

    def fingerprint(self, relations: Sequence[str]) -> object:
        """Return a metadata-only fingerprint that changes whenever a raw file is added, removed or rewritten."""
        names = self._raw_names(lambda: relations)
        if self._is_catalog or not names:
            return [sorted(self.table(name).inputFiles()) for name in names]
        files_df = self.spark.read.load(
            list(map(self._path, names)), "binaryFile", recursiveFileLookup=True
        )
        return files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]

    @property
    def _is_catalog(self) -> bool:
        return self.layout.storage == "catalog"

    def _raw_names(
        self, get_relations: Callable[[], Sequence[str]]
    ) -> dict[str, str | None]:
        """Map each existing raw table to its relation, or to None for a multi-relation table."""
        if self.layout.raw_tables:
            return dict.fromkeys(self.layout.raw_tables)
        relation_by_table = {}
        for relation in get_relations():
            schema, _, table = relation.partition(".")
            name = self.layout.relation_table.format(schema=schema, table=table)
            if self._is_present(name):
                relation_by_table[name] = relation
        return relation_by_table

    def _with_lineage(self, name: str, relation: str | None) -> list[str]:
        if relation is None:
            return ["*"]
        lineage = dict(zip(("table_schema", "table_name"), relation.split(".", 1)))
        data_cols = [
            quoted(column)
            for column in self.table(name).columns
            if column.lower() not in lineage
        ]
        return [
            *data_cols,
            *(f"{literal(value)} AS {column}" for column, value in lineage.items()),
        ]

    def _is_present(self, name: str) -> bool:
        with self._presence_lock:
            if name not in self._presence:
                if self._is_catalog:
                    self._presence[name] = self.spark.catalog.tableExists(
                        self._identifier(name)
                    )
                else:
                    self._presence[name] = Folder(self.spark, self.location).has(
                        f"{name}.{self.layout.storage}"
                    )
                if not self._presence[name]:
                    _log.warning(
                        "The table %s is declared but absent from %s; it adds no rows",
                        name,
                        self.location,
                    )
            return self._presence[name]

    def _files_in_sql(self, name: str) -> str:
        return f"{self.layout.storage}.{quoted(Folder(self.spark, self._path(name)).address)}"

    def _path(self, name: str) -> str:
        return f"{self.location}/{name}.{self.layout.storage}"

    def _identifier(self, name: str) -> str:
        namespace = self.location.split(".")
        parts = name.split("/")
        return ".".join(
            map(quoted, [*(namespace if len(parts) == 1 else namespace[:-1]), *parts])
        )
