"""Roll out sources to a live table one at a time using the write-audit-publish pattern."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from clickloom.functions.text import SOURCE
from clickloom.operators.classify import route
from clickloom.operators.gather import (
    COPY_KEY,
    COPY_TASK,
    SPLIT_BYTES,
    estimate_bytes_per_day,
    colocate_duplicates,
)
from clickloom.plans.migration import Migration, final_layout
from clickloom.reports.validation import AcceptanceTargets
from clickloom.session import splits_of_at_most
from clickloom.settings import SourceSelection
from clickloom.sinks.buckets import numbered_buckets
from clickloom.sinks.scratch import Scratch
from clickloom.sinks.tables import SavedTable, Version

BaseLoader = Callable[[SourceSelection], DataFrame]


@dataclass(frozen=True)
class ReleaseOutcome:
    """Audit results for a candidate version, and whether it was published."""

    candidate_events: int
    unclassified_events: int
    published: bool


@contextmanager
def base_by_source(
    migration: Migration, selections: Iterable[SourceSelection]
) -> Iterator[BaseLoader]:
    """Read the raw tables once for all selections and yield a loader that scans only a selection's partitions.

    Rows are staged in the `colocate_duplicates` layout, so building a selection's events needs no further shuffle.
    """
    source_names = {
        name for sources in selections for name in migration.source_names(sources)
    }
    base = migration.build_base(SourceSelection(include=tuple(source_names))).filter(
        str(bool(source_names))
    )
    key = final_layout(migration.settings).key
    with Scratch(migration.spark) as scratch, splits_of_at_most(
        migration.spark, SPLIT_BYTES
    ):
        rows, num_tasks = colocate_duplicates(
            base, key, estimate_bytes_per_day(base), scratch
        )
        rows = rows.selectExpr(f"* EXCEPT ({COPY_KEY})", f"{SOURCE} AS source_folder")
        with numbered_buckets(
            rows,
            COPY_TASK,
            num_tasks,
            scratch.new_path(),
            partition_by=["source_folder"],
        ) as bucketed:

            def load_base(sources: SourceSelection) -> DataFrame:
                source_rows = bucketed.filter(
                    migration.is_selected_source("source_folder", sources)
                )
                keyed = source_rows.selectExpr(
                    "* EXCEPT (source_folder)", f"{key} AS {COPY_KEY}"
                )
                return keyed.join(
                    migration.selected(sources), "source_relation", "left_semi"
                )

            yield load_base


def initialize_live_table(
    migration: Migration,
    load_base: BaseLoader,
    live_table: SavedTable,
    sources: Sequence[str],
) -> None:
    """Migrate and publish the initial sources without an audit."""
    live_table.publish(
        _stage_candidate(migration, load_base, live_table, sources),
        sources=list(sources),
    )


def release_source(
    migration: Migration,
    load_base: BaseLoader,
    live_table: SavedTable,
    source: str,
    targets: AcceptanceTargets = AcceptanceTargets(),
) -> ReleaseOutcome:
    """Migrate the live sources plus `source`, and publish if the unclassified event rate is below the threshold.

    The source list is published together with the rows, so the two stay consistent after a failed audit, an
    interruption or a later `live_table.roll_back()`.
    """
    sources = list(dict.fromkeys([*live_table.notes.get("sources", ()), source]))
    candidate = _stage_candidate(migration, load_base, live_table, sources)
    routed = route(live_table.read(candidate), migration.routes)
    event_count, unclassified_count = routed.selectExpr(
        "count(*)", "count_if(rename_rule_id IS NULL)"
    ).first()
    audit_passed = 100 * unclassified_count < targets.unclassified_pct * event_count
    if audit_passed:
        live_table.publish(candidate, sources=sources)
    return ReleaseOutcome(event_count, unclassified_count, audit_passed)


def _stage_candidate(
    migration: Migration,
    load_base: BaseLoader,
    live_table: SavedTable,
    sources: Sequence[str],
) -> Version:
    return live_table.stage(
        migration.build_final(load_base(SourceSelection(include=tuple(sources))))
    )
