"""Usage metrics for resources, UI elements and mailing lists, derived from event contexts."""

from pyspark.sql import DataFrame

from clickloom.analytics.visitors import VISITOR
from clickloom.functions.envelopes import (
    parse_data_variant,
    extract_data_elements,
    has_context,
    int_member,
    get_string_field,
)
from clickloom.functions.expressions import to_aliased_columns, quoted
from clickloom.operators.lookups import broadcast_if_small
from clickloom.settings import Settings
from clickloom.sinks.scratch import materialize


def rank_top_resources(
    final_events: DataFrame, settings: Settings, top_n: int = 10
) -> DataFrame:
    """Return each app's `top_n` most used resources with their most frequent title and event and visitor counts.

    Only distinct contexts are parsed, and visitors are counted only for the top resources.
    """
    resource_events = materialize(
        _select_events_with_context(
            final_events, settings, "resource", "app_id", f"{VISITOR} AS visitor"
        )
    )
    resources = materialize(
        resource_events.groupBy("app_id", "context")
        .agg(*to_aliased_columns(events="count(*)"))
        .selectExpr("*", f"{parse_data_variant('context')} AS data")
        .selectExpr(
            "* EXCEPT (data)",
            f"{get_string_field('data', 'resource_id')} AS resource_id",
            f"{get_string_field('data', 'resource_title')} AS title",
        )
    )
    top_resources = broadcast_if_small(
        resources.filter("resource_id != ''")
        .groupBy("app_id", "resource_id", "title")
        .agg(*to_aliased_columns(events="sum(events)"))
        .groupBy("app_id", "resource_id")
        .agg(
            *to_aliased_columns(
                resource_title="min_by(title, struct(-events, title)) FILTER (WHERE title != '')",
                event_count="sum(events)",
            )
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY app_id ORDER BY event_count DESC, resource_id) AS place",
        )
        .filter(f"place <= {top_n}")
    )
    top_contexts = resources.join(top_resources, ["app_id", "resource_id"]).drop(
        "title", "events"
    )
    return (
        resource_events.join(broadcast_if_small(top_contexts), ["app_id", "context"])
        .groupBy("app_id", "place", "resource_id", "resource_title", "event_count")
        .agg(*to_aliased_columns(visitors="count(DISTINCT visitor)"))
    )


def compute_ui_element_usage(final_events: DataFrame, settings: Settings) -> DataFrame:
    """Count events, distinct visitors and distinct source relations per app, named UI element and action."""
    element_struct = f"struct({get_string_field('element', 'name')} AS name, {get_string_field('element', 'action')} AS action)"
    return (
        _select_events_with_context(
            final_events,
            settings,
            "ui_element",
            "app_id",
            "source_relation",
            f"{VISITOR} AS visitor",
        )
        .selectExpr(
            "*",
            f"inline(array_distinct(transform({extract_data_elements('context')}, element -> {element_struct})))",
        )
        .filter("name IS NOT NULL")
        .groupBy("app_id", "name", "action")
        .agg(
            *to_aliased_columns(
                event_count="count(*)",
                visitors="count(DISTINCT visitor)",
                relations="count(DISTINCT source_relation)",
            )
        )
    )


def count_email_list_signups(final_events: DataFrame, settings: Settings) -> DataFrame:
    """Return daily and cumulative counts of the events that reference each mailing list."""
    list_ids = f"array_distinct(transform({extract_data_elements('context')}, element -> {int_member('element', 'id')}))"
    return (
        _select_events_with_context(
            final_events,
            settings,
            "email_list",
            "to_date(collector_tstamp) AS signup_date",
        )
        .groupBy("signup_date", "context")
        .agg(*to_aliased_columns(events="count(*)"))
        .selectExpr("*", f"explode({list_ids}) AS list_id")
        .filter("list_id IS NOT NULL")
        .groupBy("list_id", "signup_date")
        .agg(*to_aliased_columns(signups="sum(events)"))
        .selectExpr(
            "*",
            "sum(signups) OVER (PARTITION BY list_id ORDER BY signup_date) AS running_signups",
        )
    )


def _select_events_with_context(
    final_events: DataFrame, settings: Settings, context_name: str, *columns: str
) -> DataFrame:
    """Select `columns` from events that have the given context, plus its envelope aliased as `context`."""
    context_col = quoted(settings.context(context_name).column)
    return final_events.selectExpr(*columns, f"{context_col} AS context").filter(
        has_context("context")
    )
