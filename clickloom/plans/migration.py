"""The two stages of the migration as lazy DataFrames.

raw tables -> select sources -> map columns, build context objects = base events
base events -> deduplicate by id -> rename, type, app id, contexts = final events
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickloom.concurrency import computed_once, run_concurrently
from clickloom.functions.expressions import (
    is_one_of,
    literal,
    to_aliased_columns,
    quoted,
)
from clickloom.functions.times import in_time_range
from clickloom.operators import classify
from clickloom.operators.conform import RAW_SOURCE, conform, union_all
from clickloom.operators.context_rules import (
    conditional_rules,
    inline_rules,
    rules_by_relation,
    static_rules,
)
from clickloom.operators.contexts import attach_contexts
from clickloom.operators.gather import (
    COPY_DAY,
    EVENT_DAY,
    NOTE,
    KeyProjection,
    gather_copies,
    is_colocated,
)
from clickloom.operators.lookups import broadcast_if_small
from clickloom.presets import DEFAULTS
from clickloom.settings import Settings, SourceSelection
from clickloom.sinks.scratch import runs_locally, scratch_folder
from clickloom.sinks.tables import FileLayout, SavedTable
from clickloom.sources.manifest import (
    declared_relations,
    declared_tables,
    is_selected,
    relations_in,
)
from clickloom.sources.warehouse import Warehouse

BASE_TABLE = "base_events"
FINAL_TABLE = "final_events"
# Stored with every final event: the source row's position in the load order, the first load containing its id, the
# load that wrote it (0 if not written by a load), whether it was backfilled, and its event date.
METADATA_COLUMNS = ("load_id", "first_load", "last_load", "backfilled", "event_date")

# Base fields passed through to the final table unchanged, in output column order.
COPIED_FIELDS = """
    event_id user_id domain_userid collector_tstamp derived_tstamp dvce_created_tstamp dvce_sent_tstamp
    user_ipaddress useragent page_url page_title page_referrer page_urlpath
    os_timezone br_lang br_cookies dvce_screenwidth dvce_screenheight event_vendor name_tracker v_tracker
    mkt_content mkt_medium mkt_name mkt_term mkt_source mkt_campaign
""".split()

_log = logging.getLogger(__name__)


def final_columns(settings: Settings) -> dict[str, str]:
    """Return the final table's standard columns and their types, in order."""
    types = {field.name: field.data_type for field in settings.fields}
    contexts = [context.column for context in settings.contexts]
    derived_columns = [
        "app_id",
        "original_event_name",
        "event_name",
        "event",
        *contexts,
        "source_relation",
    ]
    return {
        name: types[name] for name in COPIED_FIELDS if name in types
    } | dict.fromkeys(derived_columns, "string")


def final_layout(settings: Settings) -> FileLayout:
    """Return the final table's storage layout, including the key and index columns needed for incremental loads.

    The table is partitioned by date, except on the small dev target. If events with a null id are retained, they
    are keyed by their source row.
    """
    null_id_key = (
        "concat_ws('#', '', source_relation, load_id)"
        if settings.keep_null_ids
        else "'#'"
    )
    return FileLayout(
        partition_by=["event_date"] if settings.target == "prod" else [],
        key=f"coalesce(concat('=', event_id), {null_id_key})",
        indexed=[
            "source_relation",
            "load_id",
            "first_load",
            "derived_tstamp",
            "event_date",
        ],
        hidden=[
            name for name in METADATA_COLUMNS if name not in settings.extra_columns
        ],
    )


class Migration:
    """The migration of a single warehouse with a given configuration.

    The manifest and rules are resolved per relation on first use and then cached, so every stage,
    load and batch in a run sees the same rules.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ):
        self.spark = spark
        self.settings = settings
        self.warehouse = Warehouse(spark, data_dir, settings.layout)
        self.rule_tables = Warehouse(
            spark, settings.layout.rules_location or data_dir, settings.layout
        )
        self.column_names = list(
            dict.fromkeys([*final_columns(settings), *settings.extra_columns])
        )

    @computed_once
    def manifest(self) -> DataFrame:
        """The source manifest."""
        return self.warehouse.table(self.settings.layout.manifest)

    @computed_once
    def rename_rules(self) -> DataFrame:
        """All rename rules, including inactive ones."""
        rules = self.rule_tables.rule_table(self.settings.layout.rename_rules)
        return (
            rules.fillna({"is_active": True})
            if self.settings.use_draft_rules
            else rules
        )

    @computed_once
    def context_rules(self) -> DataFrame:
        """The configured context rules, including inactive ones, normalized to a common schema."""
        layout = self.settings.layout
        warehouse = self.rule_tables
        if self.settings.use_inline_contexts:
            return inline_rules(warehouse.table(layout.inline_contexts))
        readers = [lambda: static_rules(warehouse.rule_table(layout.static_rules))]
        if self.settings.conditional_contexts:
            readers.append(
                lambda: conditional_rules(
                    warehouse.rule_table(layout.conditional_rules)
                )
            )
        return union_all(run_concurrently(self.spark, readers))

    @computed_once
    def declared(self) -> DataFrame:
        """The relations declared in the manifest."""
        return broadcast_if_small(self._declarations)

    @computed_once
    def routes(self) -> DataFrame:
        """The highest-priority rename rule and the app id for each declared relation."""
        relations, rules = run_concurrently(
            self.spark, [lambda: self._declarations, lambda: self.rename_rules]
        )
        return broadcast_if_small(classify.build_relation_routes(relations, rules))

    @computed_once
    def fresh_base(self) -> DataFrame:
        """The base rows for the selected sources, built directly from the raw tables."""
        return self.build_base()

    @computed_once
    def relation_sizes(self) -> DataFrame:
        """The number of rows (`raw_rows`) each selected relation contributes to the base."""
        return broadcast_if_small(
            self.fresh_base.groupBy("source_relation").agg(
                *to_aliased_columns(raw_rows="count(*)")
            )
        )

    @computed_once
    def relation_rules(self) -> DataFrame | None:
        """The active context rules for each relation, or None if no context is rule-based."""
        rule_based = [
            context
            for context in self.settings.contexts
            if context.static_rules or context.condition_fields
        ]
        return (
            broadcast_if_small(rules_by_relation(self.context_rules, rule_based))
            if rule_based
            else None
        )

    @computed_once
    def output_dir(self) -> str:
        """The directory containing this target's saved tables."""
        if not self.settings.output_dir and not runs_locally(self.spark):
            _log.warning(
                "No output_dir is set, so tables are saved in the scratch folder, where they may expire"
            )
        return f"{self.settings.output_dir or scratch_folder(self.spark).path}/{self.settings.target}"

    def table(self, name: str, layout: FileLayout | None = None) -> SavedTable:
        """Return a handle to one of this target's saved tables, which may not exist yet."""
        sql_name = self.sql_name(name) if self.settings.output_database else None
        return SavedTable(self.spark, f"{self.output_dir}/{name}", layout, sql_name)

    def final_table(self) -> SavedTable:
        """Return the final table, which migrations overwrite, loads and streams update, and reports read."""
        return self.table(FINAL_TABLE, final_layout(self.settings))

    def sql_name(self, name: str) -> str:
        """Return a table's SQL identifier for this target, in `output_database` or else the session's database."""
        database = self.settings.output_database
        return ".".join(
            map(
                quoted,
                [
                    *(database.split(".") if database else ()),
                    f"{self.settings.target}_{name}",
                ],
            )
        )

    def as_saved(self) -> Migration:
        """Return this migration scoped to its saved final table's sources, if it exists and none are configured."""
        sources = self.settings.output_dir and self.final_table().notes.get("sources")
        if self.settings.sources or not sources:
            return self
        settings = self.settings.changed(
            sources=SourceSelection(include=tuple(sources))
        )
        return Migration(self.spark, self.warehouse.location, settings)

    def prepare(self, contexts: bool = True) -> Migration:
        """Open the input and resolve the rules concurrently to save time. Otherwise both happen on first use."""
        self._while_resolving_rules(
            lambda: self.settings.read_saved or self.raw_tables(), contexts
        )
        return self

    def routes_in(self, base: DataFrame) -> DataFrame:
        """Build `routes` for externally supplied base rows, whose relations may be missing from the manifest."""
        relations = relations_in(
            base, self.manifest, self.settings.layout.manifest_in_any_case
        )
        return broadcast_if_small(
            classify.build_relation_routes(relations, self.rename_rules)
        )

    def selected(self, sources: SourceSelection | None = None) -> DataFrame:
        """Return the relations to migrate for `sources`, defaulting to the configured selection."""
        return self.declared.filter(
            is_selected(sources or self.settings.sources)
        ).select("source_relation")

    def relation_names(self, sources: SourceSelection | None = None) -> list[str]:
        """Return the sorted names of the selected relations."""
        return sorted(name for (name,) in self.selected(sources).collect())

    def source_names(self, sources: SourceSelection | None = None) -> list[str]:
        """Return the source names of the selected relations, as listed in the manifest."""
        selected_relations = self.declared.filter(
            is_selected(sources or self.settings.sources)
        )
        return sorted(
            {name for (name,) in selected_relations.select("source_name").collect()}
        )

    def is_selected_source(
        self, source_col: str, sources: SourceSelection | None = None
    ) -> str:
        """Build a predicate for lowercase sources with selected relations. Unlike a join, it can prune partitions."""
        return is_one_of(
            source_col,
            sorted({name.partition(".")[0] for name in self.relation_names(sources)}),
        )

    def raw_tables(
        self, sources: SourceSelection | None = None, streaming: bool = False
    ) -> list[DataFrame]:
        """Return the raw tables, each with its own schema. Stacked tables still include unselected relations."""
        files_per_batch = self.settings.files_per_batch if streaming else None
        return self.warehouse.raw_tables(
            lambda: self.relation_names(sources), files_per_batch
        )

    def build_base(
        self, sources: SourceSelection | None = None, streaming: bool = False
    ) -> DataFrame:
        """Conform the selected relations to the base schema, with one output row per raw row."""
        conformed, source_filter = run_concurrently(
            self.spark,
            [
                lambda: conform(
                    self.raw_tables(sources, streaming),
                    self.settings,
                    f"{RAW_SOURCE} AS raw_source",
                ),
                lambda: self.is_selected_source("raw_source", sources),
            ],
        )
        filtered = conformed.filter(
            f"{source_filter} AND {in_time_range('derived_tstamp', self.settings.time_range)}"
        )
        return filtered.drop("raw_source").join(
            self.selected(sources), "source_relation", "left_semi"
        )

    def gathered(
        self,
        base: DataFrame,
        annotations_df: DataFrame | None = None,
        outline: KeyProjection | None = None,
    ) -> AbstractContextManager[DataFrame]:
        """Colocate duplicate base rows with `gather_copies` in preparation for building full events."""
        return gather_copies(
            base, final_layout(self.settings).key, annotations_df, outline
        )

    def survivors(
        self,
        base: DataFrame,
        routes: DataFrame | None = None,
        order: str = classify.COPY_ORDER,
    ) -> DataFrame:
        """Deduplicate base rows by id, returning each highest-ranked row with its route."""
        routed = classify.route(base, self.routes if routes is None else routes)
        return classify.deduplicate_events(
            routed, self.settings.keep_null_ids, order=order
        )

    def enrich(self, base: DataFrame, routes: DataFrame | None = None) -> DataFrame:
        """Deduplicate and classify base rows and attach contexts, keeping all intermediate columns."""
        return attach_contexts(
            classify.classify_events(self.survivors(base, routes)),
            self.relation_rules,
            self.settings,
        )

    def build_final(
        self, base: DataFrame, *extra_exprs: str, routes: DataFrame | None = None
    ) -> DataFrame:
        """Build final events from base rows, appending any `extra_exprs` over the intermediate columns."""
        return self.enrich(base, routes).selectExpr(
            *map(quoted, self.column_names), *extra_exprs
        )

    def stored_events(
        self,
        base: DataFrame,
        load_number: int = 0,
        backfilled: bool = False,
        routes: DataFrame | None = None,
    ) -> DataFrame:
        """Build final events in the final table's storage schema, including `METADATA_COLUMNS`.

        Colocated input produces events grouped by date. The `NOTE` column is appended if the input has one.
        """
        values = (
            "load_id",
            load_number,
            load_number,
            backfilled,
            COPY_DAY if is_colocated(base) else EVENT_DAY,
        )
        metadata_exprs = (
            f"{value} AS {name}"
            for name, value in zip(METADATA_COLUMNS, values)
            if name not in self.column_names
        )
        return self.build_final(
            base, *metadata_exprs, *({NOTE} & set(base.columns)), routes=routes
        )

    def base_events(self) -> DataFrame:
        """Return base rows for reports, from the saved table if `read_saved` is set, otherwise from the raw tables.

        Loads update only the final table. Once the saved base is stale, raw rows of the final table's sources are used.
        """
        if not self.settings.read_saved:
            return self.build_base()
        if self.has_outgrown_base():
            return self.build_base(
                SourceSelection(include=tuple(self.final_table().notes["sources"]))
            )
        return (
            self.table(BASE_TABLE)
            .read()
            .filter(in_time_range("derived_tstamp", self.settings.time_range))
        )

    def has_outgrown_base(self) -> bool:
        """Return whether loads have added events to the final table since the base was last saved."""
        return (
            self.final_table().notes.get("outgrown_base")
            == self.table(BASE_TABLE).part_names
        )

    def final_events(self) -> DataFrame:
        """Return final events for reports, from the saved table if `read_saved` is set, otherwise from raw tables."""
        if self.settings.read_saved:
            return self.final_table().read()
        return self.build_final(
            self._while_resolving_rules(self.build_base, contexts=True)
        )

    @contextmanager
    def events_to_write(self) -> Iterator[tuple[DataFrame, bool]]:
        """Yield `final_events` prepared for writing all columns, and whether they are grouped by date."""
        if self.settings.read_saved:
            yield self.final_events(), False
            return
        with self.gathered(
            self._while_resolving_rules(self.build_base, contexts=True)
        ) as rows:
            yield self.build_final(rows), is_colocated(rows)

    def saved_events(self) -> DataFrame | None:
        """Return the saved final events, or None if the table is missing and `read_saved` does not require it."""
        table_exists = self.settings.output_dir and self.final_table().exists
        return (
            self.final_table().read()
            if table_exists or self.settings.read_saved
            else None
        )

    def classified_events(self) -> DataFrame:
        """Deduplicate and classify `base_events` without attaching contexts, keeping the base and route columns."""
        return classify.classify_events(
            self.survivors(
                self._while_resolving_rules(self.base_events, contexts=False)
            )
        )

    def plain_events(self, since: date | None = None) -> DataFrame:
        """Return events for reports that need no contexts. When reading a saved table, skip dates before `since`."""
        if self.settings.read_saved:
            return self.final_table().read(
                where=f"event_date >= {literal(since)}" if since else "true"
            )
        return self.classified_events()

    @computed_once
    def _declarations(self) -> DataFrame:
        layout = self.settings.layout
        if layout.relation_manifest:
            return declared_tables(
                self.warehouse.table(layout.relation_manifest),
                self.manifest,
                layout.database,
            )
        return declared_relations(self.manifest, layout.manifest_in_any_case)

    def _while_resolving_rules(self, task: Callable, contexts: bool):
        lookups = (
            [lambda: self.routes, lambda: self.relation_rules]
            if contexts
            else [lambda: self.routes]
        )
        return run_concurrently(self.spark, [task, *lookups])[0]
