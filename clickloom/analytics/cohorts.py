"""Weekly cohort retention and app version adoption. Weeks start on Monday and are based on `collector_tstamp`."""

from pyspark.sql import DataFrame

from clickloom.analytics.visitors import HAS_VISITOR
from clickloom.functions.expressions import to_aliased_columns, quoted
from clickloom.functions.times import week_start
from clickloom.settings import Settings

WEEK = week_start("collector_tstamp")


def compute_weekly_retention(final_events: DataFrame) -> DataFrame:
    """Compute weekly retention per app, with visitors grouped into cohorts by their first active week."""
    return (
        final_events.filter(HAS_VISITOR)
        .selectExpr("app_id", "domain_userid", f"{WEEK} AS week")
        .distinct()
        .selectExpr(
            "app_id",
            "week",
            "min(week) OVER (PARTITION BY app_id, domain_userid) AS cohort_week",
        )
        .groupBy(
            "app_id",
            "cohort_week",
            *to_aliased_columns(week_offset="int(datediff(week, cohort_week) DIV 7)"),
        )
        .agg(*to_aliased_columns(active_visitors="count(*)"))
        .selectExpr(
            "*",
            "max(active_visitors) OVER (PARTITION BY app_id, cohort_week) AS cohort_size",
        )
        .selectExpr("*", "active_visitors / cohort_size AS retention")
    )


def compute_version_adoption(final_events: DataFrame, settings: Settings) -> DataFrame:
    """Compute device count and share per app, week and version, using each device's last seen version that week."""
    context_col = quoted(settings.context("mobile_application").column)
    version_expr = f"get(from_json({context_col}, 'array<struct<data: struct<version: string>>>'), 0).data.version"
    return (
        final_events.filter(f"{HAS_VISITOR} AND {context_col} != '[]'")
        .selectExpr(
            "app_id",
            f"{WEEK} AS week_start",
            "domain_userid",
            "collector_tstamp",
            f"{version_expr} AS version",
        )
        .groupBy("app_id", "week_start", "domain_userid")
        .agg(
            *to_aliased_columns(
                latest="max(struct(collector_tstamp, version)) FILTER (WHERE version IS NOT NULL)"
            )
        )
        .filter("latest IS NOT NULL")
        .groupBy(
            "app_id", "week_start", *to_aliased_columns(app_version="latest.version")
        )
        .agg(*to_aliased_columns(devices="count(*)"))
        .selectExpr(
            "*",
            "devices / sum(devices) OVER (PARTITION BY app_id, week_start) AS device_share",
        )
    )
