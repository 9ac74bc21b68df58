"""Convert base rows to events: deduplicate by id, rename, and assign an event type and app."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickloom.functions.expressions import is_one_of
from clickloom.operators.gather import DUPLICATE_WINDOW, EVENT_DAY, NOTE, is_colocated
from clickloom.operators.rename_rules import DEFAULT_PRIORITY, with_winning_rules

# Event names that are also event types; every other event has the type 'unstruct'.
TYPED_EVENT_NAMES = ("page_view", "page_ping")

# Deduplication precedence: rule priority, rule pattern (no rule last), relation, then load order.
RELATION_ORDER = f"coalesce(rename_priority, {DEFAULT_PRIORITY}), rename_pattern IS NULL, rename_pattern, source_relation"
COPY_ORDER = f"{RELATION_ORDER}, load_id"
# Adds the event day as a tiebreaker, for when the top-ranked row's day must be deterministic.
DATED_COPY_ORDER = f"{COPY_ORDER}, {EVENT_DAY}"

_NEW_NAME = "coalesce(rename_target, event_name)"
NAMED_COLUMNS = (
    "* EXCEPT (app_id, event_name, event)",
    "coalesce(source_app_id, app_id, 'unknown') AS app_id",
    "event_name AS original_event_name",
    f"{_NEW_NAME} AS event_name",
    f"if({is_one_of(_NEW_NAME, TYPED_EVENT_NAMES)}, {_NEW_NAME}, 'unstruct') AS event",
)


def build_relation_routes(relations: DataFrame, rules: DataFrame) -> DataFrame:
    """Build a lookup of each relation's rename rule and app. `relations` must include `source_app_id`."""
    return with_winning_rules(
        relations.select("source_relation", "source_app_id"), rules
    ).selectExpr(
        "source_relation",
        "winner.rule_id AS rename_rule_id",
        "winner.source_pattern AS rename_pattern",
        "winner.priority AS rename_priority",
        "winner.target_event AS rename_target",
        "source_app_id",
    )


def route(base: DataFrame, routes: DataFrame) -> DataFrame:
    """Add the columns from `build_relation_routes` to every base row."""
    return base.join(routes, "source_relation", "left")


def deduplicate_events(
    routed: DataFrame,
    keep_null_ids: bool = False,
    within: Sequence[str] = (),
    order: str = COPY_ORDER,
) -> DataFrame:
    """Keep the top-ranked row per event id in each group defined by the `within` columns.

    This is the migration's only shuffle of events. Spark runs `row_number() = 1` as a group limit before and after
    the shuffle, so each task sends one row per id, and even a sentinel id on a third of all rows causes no skew.
    Colocated rows are already shuffled and are ranked within their partitions, always by `DATED_COPY_ORDER`.
    """
    if is_colocated(routed):
        return _deduplicate_colocated(routed, keep_null_ids, within)
    candidates = routed.filter("event_id IS NOT NULL") if keep_null_ids else routed
    ranked = candidates.selectExpr(
        "*", f"{duplicate_rank_expr(within, order)} AS copy_place"
    )
    deduplicated = ranked.filter("copy_place = 1").drop("copy_place")
    return (
        deduplicated.union(routed.filter("event_id IS NULL"))
        if keep_null_ids
        else deduplicated
    )


def duplicate_rank_expr(within: Sequence[str] = (), order: str = COPY_ORDER) -> str:
    """Return SQL for a routed row's rank among rows with the same event id, where 1 is the row to keep."""
    return f"row_number() OVER (PARTITION BY {', '.join([*within, 'event_id'])} ORDER BY {order})"


def classify_events(routed: DataFrame) -> DataFrame:
    """Set `app_id`, `event_name` and the type in `event`, keeping the old name in `original_event_name`."""
    return routed.selectExpr(*NAMED_COLUMNS)


def _deduplicate_colocated(
    routed: DataFrame, keep_null_ids: bool, within: Sequence[str]
) -> DataFrame:
    """Deduplicate colocated rows in a single sort: note rows rank last and the same window propagates their `NOTE`."""
    window = f"{', '.join([DUPLICATE_WINDOW, *within])} ORDER BY is_copy IS NULL, {DATED_COPY_ORDER}"
    note_expr = f"max({NOTE}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS {NOTE}"
    columns = [f"* EXCEPT ({NOTE})", note_expr] if NOTE in routed.columns else ["*"]
    ranked = routed.selectExpr(*columns, f"row_number() OVER ({window}) AS copy_place")
    keep_condition = (
        "copy_place = 1 OR event_id IS NULL" if keep_null_ids else "copy_place = 1"
    )
    return ranked.filter(f"is_copy AND ({keep_condition})").drop("copy_place")
