"""Migration settings: data locations, column mappings and the contexts to attach."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import UTC, datetime

TARGETS = ("prod", "dev")
# Fields required by the migration logic; all others are passed through.
CORE_FIELDS = (
    "event_id",
    "app_id",
    "event",
    "event_name",
    "collector_tstamp",
    "derived_tstamp",
)


@dataclass(frozen=True)
class Field:
    """A standard field and the raw columns that map to it, in order of precedence."""

    name: str
    aliases: tuple[str, ...]
    data_type: str = "string"


@dataclass(frozen=True)
class Context:
    """A self-describing context in the final table.

    Its data comes from the first available source: a conditional rule's payload, a static rule's payload,
    or the object built from the event's own columns.

    Attributes:
        fields: Fields of the column-derived object; empty for a context populated only by rules.
        static_rules: Whether static rules of this type apply.
        condition_fields: Base fields that its conditional rules may compare; empty disables those rules.
        null_test_field: The field that an `IS NULL` rule tests when only the first rule is evaluated.
        required_field: A field that must be present, or the column-derived object is omitted.
        title_field: A field that has the brand string removed and defaults to an empty string.
    """

    name: str
    schema_uri: str
    vendor: str
    fields: tuple[Field, ...] = ()
    static_rules: bool = True
    condition_fields: tuple[str, ...] = ()
    null_test_field: str | None = None
    required_field: str | None = None
    title_field: str | None = None

    def __post_init__(self) -> None:
        unknown_fields = (
            {self.required_field, self.title_field}
            - {None}
            - {field.name for field in self.fields}
        )
        if unknown_fields:
            raise ValueError(
                f"Context {self.name} has no field named {sorted(unknown_fields)}"
            )

    @property
    def data_column(self) -> str:
        """Name of the base table column that holds the column-derived object."""
        return f"{self.name}_data"

    @property
    def column(self) -> str:
        """Name of the final table column that holds the envelope."""
        return f"contexts_{self.vendor}_{self.name}_1".lower()


@dataclass(frozen=True)
class SourceSelection:
    """Sources to migrate: exactly those in `include` if it is non-empty, otherwise all except those in `exclude`."""

    include: tuple[str, ...] = ()
    exclude: tuple[str, ...] = ()


@dataclass(frozen=True)
class TimeRange:
    """A UTC time range from `start` (inclusive) to `end` (exclusive); None means unbounded."""

    start: datetime | None = None
    end: datetime | None = None


@dataclass(frozen=True)
class Layout:
    """Storage layout of the input tables.

    Attributes:
        storage: A Spark file format, or "catalog" for tables in the session's catalog.
        raw_tables: Tables that combine several relations, identified by `table_schema` and `table_name`.
            If empty, each declared relation is read from its own table.
        manifest_in_any_case: Lowercase the names in the source manifest instead of using them as is.
        relation_table: Template for a relation's table name, formatted with its lowercase `schema` and `table`.
        relation_manifest: A table that declares the relations by `database_name`, `schema_name` and `table_names`
            (case-insensitive). If set, the source manifest only supplies app IDs.
        database: The `database_name` to filter relations by; None includes all.
        rules_location: The directory or database of the rule tables, if different from the input location.
    """

    storage: str = "parquet"
    raw_tables: tuple[str, ...] = ()
    manifest: str = "source_manifest"
    rename_rules: str = "rename_rules"
    static_rules: str = "static_context_rules"
    conditional_rules: str = "conditional_context_rules"
    inline_contexts: str = "inline_contexts"
    manifest_in_any_case: bool = False
    relation_table: str = "{schema}/{table}"
    relation_manifest: str | None = None
    database: str | None = None
    rules_location: str | None = None


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a migration.

    Attributes:
        brand: Text to remove from titles in contexts.
        sources: Sources to migrate; None uses the manifest's `included` flags.
        time_range: Only migrate rows whose event time is in this range.
        keep_unmapped: Pass unmapped raw columns through to the base table.
        extra_columns: Base columns to add to the final table.
        keep_null_ids: Keep every row with a null ID; otherwise they are deduplicated to one event.
        try_all_conditions: Evaluate all of a relation's conditional rules with all operators, not just the first.
        use_draft_rules: Treat draft rename rules (null `is_active`) as active.
        use_inline_contexts: Read payloads from the inline entries instead of the context rule tables.
        target: "prod", or "dev" to save separately, with the saved base table capped at `dev_row_cap` rows per relation.
        output_dir: Directory for the saved tables; None uses a new one under the shared scratch directory.
        output_database: Catalog database in which to register the saved tables for SQL queries.
        read_saved: Run reports on the tables saved in `output_dir` instead of recomputing them from raw rows.
            Reports then cover the sources that were saved.
        clock: Overrides the current UTC time in reports; None uses the system clock.
        stream_interval: Streaming trigger interval, such as "5 minutes"; None processes available files and stops.
        files_per_batch: Maximum number of files read from each raw table per micro-batch.
    """

    fields: tuple[Field, ...]
    contexts: tuple[Context, ...] = ()
    brand: str = ""
    layout: Layout = Layout()
    sources: SourceSelection | None = None
    time_range: TimeRange = TimeRange()
    keep_unmapped: bool = False
    extra_columns: tuple[str, ...] = ()
    keep_null_ids: bool = False
    try_all_conditions: bool = False
    use_draft_rules: bool = False
    use_inline_contexts: bool = False
    target: str = "prod"
    dev_row_cap: int = 10_000
    output_dir: str | None = None
    output_database: str | None = None
    read_saved: bool = False
    clock: datetime | None = None
    stream_interval: str | None = None
    files_per_batch: int = 1000

    def __post_init__(self) -> None:
        if self.target not in TARGETS:
            raise ValueError(f"Unknown target {self.target!r}; choose from {TARGETS}")
        if self.read_saved and not self.output_dir:
            raise ValueError("read_saved needs the output_dir of an earlier migration")
        unmapped_fields = {*CORE_FIELDS, *self.condition_fields} - {
            field.name for field in self.fields
        }
        if unmapped_fields:
            raise ValueError(
                f"These fields are needed but not mapped: {sorted(unmapped_fields)}"
            )

    def changed(self, **changes: object) -> Settings:
        """Return a copy with the given settings replaced."""
        return replace(self, **changes)

    def with_fields(self, *fields: Field) -> Settings:
        """Return a copy with the given fields added, replacing any with the same name."""
        return self.changed(fields=_deduplicate_by_name((*self.fields, *fields)))

    def with_contexts(self, *contexts: Context) -> Settings:
        """Return a copy with the given contexts added, replacing any with the same name."""
        return self.changed(contexts=_deduplicate_by_name((*self.contexts, *contexts)))

    def only_contexts(self, *names: str) -> Settings:
        """Return a copy with only the named contexts. Rule tables for the others need not exist."""
        return self.changed(contexts=tuple(map(self.context, names)))

    def field(self, name: str) -> Field:
        """Look up a field by name."""
        return {field.name: field for field in self.fields}[name]

    def context(self, name: str) -> Context:
        """Look up a context by name."""
        return {context.name: context for context in self.contexts}[name]

    def now(self) -> datetime:
        """Return the reference time for reports: `clock` if set, otherwise the current UTC time."""
        return self.clock or datetime.now(UTC).replace(tzinfo=None)

    @property
    def column_contexts(self) -> list[Context]:
        """Contexts with an object built from raw columns."""
        return [context for context in self.contexts if context.fields]

    @property
    def conditional_contexts(self) -> list[Context]:
        """Contexts that conditional rules can populate."""
        return [context for context in self.contexts if context.condition_fields]

    @property
    def condition_fields(self) -> list[str]:
        """Base fields that the conditional rules of any context can test."""
        field_names = (
            name
            for context in self.contexts
            for name in (*context.condition_fields, context.null_test_field)
        )
        return [name for name in dict.fromkeys(field_names) if name]

    @property
    def mapped_columns(self) -> set[str]:
        """Lowercase names of the raw columns mapped to a field or a context."""
        fields = [
            *self.fields,
            *(field for context in self.contexts for field in context.fields),
        ]
        return {alias.lower() for field in fields for alias in field.aliases}


def _deduplicate_by_name(items: Iterable[Field | Context]) -> tuple:
    return tuple({item.name: item for item in items}.values())
