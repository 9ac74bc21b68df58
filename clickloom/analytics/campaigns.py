"""Campaign analytics: UTM recovery, conversion funnels and last-touch attribution."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame

from clickloom.analytics.visitors import (
    ID_ORDER,
    VISITOR,
    filter_timestamped_visitor_events,
)
from clickloom.functions.expressions import to_aliased_columns, quoted
from clickloom.functions.text import is_non_empty, extract_query_parameter
from clickloom.functions.times import interval
from clickloom.operators.conform import union_all
from clickloom.operators.skew import salted_join
from clickloom.operators.timelines import fill_forward
from clickloom.sinks.scratch import materialize

# Maps each campaign column to its UTM query parameter.
UTM_PARAMS = {
    "mkt_source": "utm_source",
    "mkt_medium": "utm_medium",
    "mkt_campaign": "utm_campaign",
}

IS_SIGN_UP = "event_name = 'sign_up'"
SIGN_UP_STEPS = {
    "viewed": "event = 'page_view'",
    "clicked": "event_name IN ('link_click', 'button_click')",
    "signed_up": IS_SIGN_UP,
}


def recover_utm_fields(events: DataFrame) -> DataFrame:
    """Fill null campaign fields from the UTM parameters in `page_urlquery`.

    Returns only events with at least one recovered field, along with the number of fields recovered.
    """
    fill_exprs = {
        field: f"coalesce({field}, {extract_query_parameter('page_urlquery', param)})"
        for field, param in UTM_PARAMS.items()
    }
    null_count = " + ".join(f"int({field} IS NULL)" for field in UTM_PARAMS)
    return (
        events.filter("contains(page_urlquery, 'utm_')")
        .select("event_id", *to_aliased_columns(nulls_before=null_count, **fill_exprs))
        .selectExpr(
            "event_id", *UTM_PARAMS, f"nulls_before - ({null_count}) AS recovered"
        )
        .filter("recovered > 0")
    )


def compute_funnel(
    final_events: DataFrame, steps: Mapping[str, str], group_col: str
) -> DataFrame:
    """Count the visitors who reach each funnel step, grouped by `group_col` of their entry event.

    `steps` maps step names to SQL predicates. A visitor reaches a step at their earliest matching event
    strictly after reaching the previous step.
    """
    step_flags = {
        f"meets_{index}": condition for index, condition in enumerate(steps.values())
    }
    events = materialize(
        filter_timestamped_visitor_events(final_events)
        .select(
            "domain_userid",
            "derived_tstamp",
            "event_id",
            quoted(group_col),
            *to_aliased_columns(**step_flags),
        )
        .filter(" OR ".join(step_flags))
    )
    funnel_entries = (
        events.filter("meets_0")
        .groupBy("domain_userid")
        .agg(
            *to_aliased_columns(
                entry=f"min(struct(derived_tstamp, {ID_ORDER}, {quoted(group_col)} AS channel))"
            )
        )
        .selectExpr(
            "domain_userid", "entry.channel", "entry.derived_tstamp AS reached_at"
        )
    )
    visitors_by_step = [funnel_entries]
    for step_flag in list(step_flags)[1:]:
        visitors_by_step[-1] = materialize(visitors_by_step[-1])
        step_events = events.filter(step_flag).select(
            "domain_userid", "derived_tstamp", "event_id"
        )
        visitors_by_step.append(
            salted_join(
                step_events,
                visitors_by_step[-1],
                ["domain_userid"],
                spread_by="event_id",
            )
            .filter("derived_tstamp > reached_at")
            .groupBy("domain_userid", "channel")
            .agg(*to_aliased_columns(reached_at="min(derived_tstamp)"))
        )
    reached_steps = union_all(
        [
            visitors.selectExpr("channel", f"{index} AS step")
            for index, visitors in enumerate(visitors_by_step)
        ]
    )
    count_exprs = {
        name: f"count_if(step = {index})" for index, name in enumerate(steps)
    }
    return reached_steps.groupBy(*to_aliased_columns(**{group_col: "channel"})).agg(
        *to_aliased_columns(**count_exprs)
    )


def attribute_last_touch(
    final_events: DataFrame,
    goal: str = IS_SIGN_UP,
    lookback: timedelta = timedelta(days=30),
) -> DataFrame:
    """Attribute each event matching `goal` to the visitor's latest campaign page view within `lookback`, if any."""
    is_touch = f"event = 'page_view' AND {is_non_empty('mkt_source')}"
    touch_struct = f"struct({ID_ORDER}, derived_tstamp, {', '.join(UTM_PARAMS)})"
    events = materialize(
        final_events.filter(f"({goal}) OR ({is_touch})").selectExpr(
            f"{VISITOR} AS visitor",
            "derived_tstamp",
            f"if({goal}, struct(event_id), NULL) AS goal",
            f"if({is_touch}, {touch_struct}, NULL) AS touch",
        )
    )
    return (
        fill_forward(events, ["visitor"], "derived_tstamp", "touch")
        .filter("goal IS NOT NULL")
        .selectExpr(
            "goal",
            f"if(derived_tstamp - touch.derived_tstamp <= {interval(lookback)}, touch, NULL) AS touch",
        )
        .selectExpr(
            "goal.event_id",
            "touch.event_id AS touch_event_id",
            "touch.derived_tstamp AS touch_tstamp",
            *(f"touch.{field}" for field in UTM_PARAMS),
        )
    )
