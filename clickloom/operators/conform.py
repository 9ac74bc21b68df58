"""Conform raw tables with schema drift to the common base schema."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StringType

from clickloom.functions.casts import safe_cast
from clickloom.functions.envelopes import json_object
from clickloom.functions.expressions import literal, quoted
from clickloom.functions.times import EPOCH, MICROSECOND, floor_time_diff
from clickloom.settings import Context, Field, Settings

LINEAGE_COLUMNS = ("load_id", "table_schema", "table_name")
RAW_RELATION = "lower(concat_ws('.', table_schema, table_name))"
RAW_SOURCE = "substring_index(lower(table_schema), '.', 1)"
LINEAGE = f"{RAW_RELATION} AS source_relation"


class RawColumns:
    """SQL expression builder for a raw table's columns, with case-insensitive name resolution."""

    def __init__(self, table: DataFrame):
        self._columns = {column.name.lower(): column for column in table.schema}

    def __contains__(self, name: str) -> bool:
        return name.lower() in self._columns

    @property
    def names(self) -> list[str]:
        """Lowercase column names, excluding lineage columns."""
        return [name for name in self._columns if name not in LINEAGE_COLUMNS]

    @property
    def load_id(self) -> str:
        """SQL sort key for duplicates: the loader's row number, falling back to `received_at`, then a row hash."""
        if "load_id" in self:
            return self.value("load_id", "bigint")
        if "received_at" in self:
            return floor_time_diff(
                EPOCH, self.value("received_at", "timestamp_ntz"), MICROSECOND
            )
        return (
            f"xxhash64({json_object({name: self.value(name) for name in self.names})})"
        )

    def type_of(self, name: str) -> DataType | None:
        """Return the column's data type, or None if the column is missing."""
        return self._columns[name.lower()].dataType if name in self else None

    def is_text(self, name: str) -> bool:
        """Return whether the column exists and has string type."""
        return isinstance(self.type_of(name), StringType)

    def is_filled(self, name: str) -> str:
        """Return a SQL predicate that is true where the column exists and is not null."""
        return (
            f"{quoted(self._columns[name.lower()].name)} IS NOT NULL"
            if name in self
            else "false"
        )

    def value(self, name: str, data_type: str = "string") -> str:
        """Return SQL that casts the column to `data_type`, giving null if the cast fails or the column is missing."""
        if name not in self:
            return f"CAST(NULL AS {data_type})"
        column = self._columns[name.lower()]
        return safe_cast(quoted(column.name), column.dataType, data_type)

    def field(self, field: Field) -> str:
        """Return SQL that casts the field's source columns and takes the first non-null value."""
        values = [
            self.value(alias, field.data_type)
            for alias in field.aliases
            if alias in self
        ]
        return (
            f"coalesce({', '.join(values)})"
            if values
            else f"CAST(NULL AS {field.data_type})"
        )

    def misfits(self, fields: Sequence[Field]) -> list[tuple[Field, str, str]]:
        """Return `(field, raw column, failure predicate)` for each cast that can fail in this table."""
        return [
            (
                field,
                alias,
                f"({self.is_filled(alias)} AND {self.value(alias, field.data_type)} IS NULL)",
            )
            for field in fields
            for alias in field.aliases
            if alias in self
            and field.data_type not in ("string", self.type_of(alias).simpleString())
        ]


def union_raw_tables(
    tables: Sequence[DataFrame], project: Callable[[RawColumns], list[str]]
) -> DataFrame:
    """Project every raw table to the same columns, with `source_relation` first, and union the results."""
    return union_all(
        [table.selectExpr(LINEAGE, *project(RawColumns(table))) for table in tables]
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union by position. A balanced tree keeps planning fast for hundreds of tables, where a chain is quadratic."""
    if not dfs:
        raise ValueError("No table is selected")
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).union(union_all(dfs[middle:])) if middle else dfs[0]


def conform(
    tables: Sequence[DataFrame], settings: Settings, *extra_exprs: str
) -> DataFrame:
    """Conform batch or streaming raw tables to base rows (lineage, fields and context objects) without a shuffle.

    Context objects stay structs, which are cheap to shuffle and prune, until `objects_as_json` is applied. Any
    `extra_exprs` are evaluated against the raw columns and appended last.
    """
    project = base_columns(tables, settings)
    return union_raw_tables(tables, lambda raw: [*project(raw), *extra_exprs])


def base_columns(
    tables: Sequence[DataFrame], settings: Settings
) -> Callable[[RawColumns], list[str]]:
    """Return a function that builds the base column expressions, except `source_relation`, for one of the tables."""
    passthrough = (
        _passthrough_columns(tables, settings) if settings.keep_unmapped else {}
    )

    def project(raw: RawColumns) -> list[str]:
        return [
            f"{raw.load_id} AS load_id",
            *(
                f"{raw.field(field)} AS {quoted(field.name)}"
                for field in settings.fields
            ),
            *(
                f"{_context_struct_expr(raw, context)} AS {quoted(context.data_column)}"
                for context in settings.column_contexts
            ),
            *(
                f"{raw.value(name, data_type) if name in raw else 'NULL'} AS {quoted(name)}"
                for name, data_type in passthrough.items()
            ),
        ]

    return project


def objects_as_json(base: DataFrame, settings: Settings) -> DataFrame:
    """Serialize each context object in the base rows to JSON for storage, using `{}` for empty objects."""
    return base.selectExpr(*saved_columns(base, settings))


def saved_columns(base: DataFrame, settings: Settings) -> list[str]:
    """Return the select expressions for `objects_as_json`."""
    json_exprs = {
        context.data_column: f"coalesce({object_text(base, context)}, '{{}}')"
        for context in settings.column_contexts
    }
    return [
        f"{json_exprs.get(name, quoted(name))} AS {quoted(name)}"
        for name in base.columns
    ]


def object_text(base: DataFrame, context: Context) -> str:
    """Return SQL that reads a context object, serialized or not, as a JSON string, or null if it is empty."""
    column = quoted(context.data_column)
    if _is_serialized(base, context):
        return f"nullif({column}, '{{}}')"
    members = {field.name: f"{column}.{quoted(field.name)}" for field in context.fields}
    return f"if(coalesce({', '.join(members.values())}) IS NULL, NULL, {json_object(members)})"


def object_struct(base: DataFrame, context: Context) -> str:
    """Return SQL that reads a context object, serialized or not, as a struct."""
    column = quoted(context.data_column)
    if not _is_serialized(base, context):
        return column
    schema_ddl = ", ".join(f"{quoted(field.name)} string" for field in context.fields)
    return f"from_json(nullif({column}, '{{}}'), {literal(schema_ddl)})"


def unmapped_columns(tables: Sequence[DataFrame], settings: Settings) -> dict[str, str]:
    """Return unmapped raw columns and their types in first-seen order. Conflicting types fall back to string."""
    mapped, types = settings.mapped_columns, {}
    for raw in map(RawColumns, tables):
        for name in raw.names:
            if name not in mapped:
                data_type = raw.type_of(name).simpleString()
                types[name] = (
                    data_type if types.get(name, data_type) == data_type else "string"
                )
    return types


def _passthrough_columns(
    tables: Sequence[DataFrame], settings: Settings
) -> dict[str, str]:
    reserved = {"source_relation"}
    reserved.update(field.name.lower() for field in settings.fields)
    reserved.update(context.data_column.lower() for context in settings.column_contexts)
    return {
        name: data_type
        for name, data_type in unmapped_columns(tables, settings).items()
        if name not in reserved
    }


def _context_struct_expr(raw: RawColumns, context: Context) -> str:
    members = (
        f"{literal(field.name)}, CAST({raw.field(field)} AS string)"
        for field in context.fields
    )
    return f"named_struct({', '.join(members)})"


def _is_serialized(base: DataFrame, context: Context) -> bool:
    return isinstance(base.schema[context.data_column].dataType, StringType)
