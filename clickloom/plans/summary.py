"""An incrementally maintained summary of the final table by date and relation, with a per-load change log.

The summary and the log each record the final table state they last processed, so after an interruption at any
point the next call does only the remaining work.
"""

from pyspark.sql import DataFrame

from clickloom.functions.envelopes import has_context
from clickloom.functions.expressions import is_one_of, to_aliased_columns, quoted
from clickloom.plans.migration import Migration
from clickloom.sinks.scratch import staged
from clickloom.sinks.tables import SavedTable

SUMMARY_TABLE = "daily_summary"
LOG_TABLE = "daily_summary_log"
_GROUP = ("event_date", "source_relation")
_COUNTS = ("event_count", "ui_contexts", "email_contexts")
_DAY = "coalesce(string(event_date), '')"


def refresh_summary(migration: Migration, final_table: SavedTable) -> None:
    """Recompute counts for event dates modified in the final table since the last call, and log changed groups."""
    summary = migration.table(SUMMARY_TABLE)
    change_log = migration.table(LOG_TABLE)
    processed = summary.notes.get("days", {})
    if list(processed) == final_table.part_names:
        return
    days_by_part = {
        part: (
            processed[part] if part in processed else _affected_days(final_table, part)
        )
        for part in final_table.part_names
    }
    changed_days = sorted(
        {
            day
            for part in processed.keys() ^ days_by_part.keys()
            for day in (processed | days_by_part)[part]
        }
    )
    is_changed = is_one_of(_DAY, changed_days)
    with staged(
        _count_events(migration, final_table.read_stored().filter(is_changed))
    ) as after:
        before = summary.read() if summary.exists else after.limit(0)
        if change_log.notes.get("final_version") != final_table.current.number:
            changes = _diff_summaries(
                before.filter(is_changed), after, final_table.notes.get("load", 0)
            )
            change_log.append(changes, final_version=final_table.current.number)
        summary.replace(
            before.filter(f"NOT {is_changed}").union(after), days=days_by_part
        )


def _affected_days(final_table: SavedTable, part: str) -> list[str]:
    return [
        day
        for (day,) in final_table.touched_by(part, "event_date")
        .selectExpr(_DAY)
        .collect()
    ]


def _count_events(migration: Migration, events: DataFrame) -> DataFrame:
    has_ui, has_email = (
        has_context(quoted(migration.settings.context(name).column))
        for name in ("ui_element", "email_list")
    )
    counts = to_aliased_columns(
        event_count="count(*)",
        ui_contexts=f"count_if({has_ui})",
        email_contexts=f"count_if({has_email})",
    )
    return events.groupBy(*_GROUP).agg(*counts)


def _diff_summaries(before: DataFrame, after: DataFrame, load_number: int) -> DataFrame:
    signed = before.selectExpr("*", "-1 AS sign").union(
        after.selectExpr("*", "1 AS sign")
    )
    totals = {name: f"sum(if(sign > 0, {name}, 0))" for name in _COUNTS}
    has_changes = " OR ".join(f"sum(sign * {name}) != 0" for name in _COUNTS)
    diff = signed.groupBy(*_GROUP).agg(
        *to_aliased_columns(
            **totals, event_change="sum(sign * event_count)", differs=has_changes
        )
    )
    return diff.filter("differs").selectExpr(
        f"{load_number} AS load_number", "* EXCEPT (differs)"
    )
