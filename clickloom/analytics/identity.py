"""Identity resolution: link the devices and accounts that belong to the same person."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickloom.analytics.visitors import VISITOR
from clickloom.functions.expressions import to_aliased_columns
from clickloom.functions.text import is_non_empty
from clickloom.functions.times import MIN_TIMESTAMP
from clickloom.operators.conform import RawColumns, union_raw_tables
from clickloom.operators.graphs import connected_components, follow_pointers
from clickloom.operators.skew import salted_join
from clickloom.operators.timelines import fill_forward
from clickloom.settings import Settings
from clickloom.sinks.scratch import materialize

# Raw column holding the old device or account ID that an alias call maps to `user_id`.
PREVIOUS_ID = "previous_id"


def backfill_users(final_events: DataFrame) -> DataFrame:
    """Fill missing user IDs with the last user seen on the device, falling back to the first user seen later."""
    events = materialize(
        final_events.selectExpr(
            "event_id",
            f"{VISITOR} AS device",
            "derived_tstamp AS seen_at",
            "nullif(user_id, '') AS own_user",
        )
    )
    # Seed each device's first user at MIN_TIMESTAMP so the forward fill covers events before the first sign-in.
    first_users = (
        events.dropna(subset=["device", "seen_at", "own_user"])
        .groupBy("device")
        .agg(*to_aliased_columns(first_user="min(struct(seen_at, own_user)).own_user"))
        .selectExpr(
            "device",
            f"{MIN_TIMESTAMP} AS seen_at",
            "struct(first_user AS id, 'later' AS origin) AS known",
        )
    )
    timeline = events.selectExpr(
        "event_id",
        "device",
        "seen_at",
        "own_user IS NOT NULL AS signed_in",
        "if(own_user IS NULL, NULL, struct(own_user AS id, 'earlier' AS origin)) AS known",
    ).unionByName(first_users, allowMissingColumns=True)
    return (
        fill_forward(timeline, ["device"], "seen_at", "known")
        .filter("signed_in IS NOT NULL")
        .selectExpr(
            "event_id",
            "known.id AS stitched_user_id",
            "if(signed_in, 'own', coalesce(known.origin, 'none')) AS origin",
        )
    )


def build_identity_edges(tables: Sequence[DataFrame], settings: Settings) -> DataFrame:
    """Build identity graph edges `(a, b)` from each raw row's device ID and previous ID to its user ID."""

    def build_projection(raw_columns: RawColumns) -> list[str]:
        linked_ids = f"array({raw_columns.field(settings.field('domain_userid'))}, {raw_columns.value(PREVIOUS_ID)})"
        return [
            f"{linked_ids} AS others",
            f"{raw_columns.field(settings.field('user_id'))} AS b",
        ]

    identified_rows = union_raw_tables(tables, build_projection).filter(
        is_non_empty("b")
    )
    return identified_rows.selectExpr("explode_outer(others) AS a", "b").filter(
        is_non_empty("a")
    )


def resolve_identities(edges: DataFrame) -> DataFrame:
    """Map each identifier to a person ID (the smallest ID in its connected component) and the component size."""
    components = connected_components(edges)
    persons = components.groupBy("component").agg(
        *to_aliased_columns(person_id="min(node)", identifiers="count(*)")
    )
    return salted_join(components, persons, ["component"], spread_by="node").selectExpr(
        "node AS identifier", "person_id", "identifiers"
    )


def resolve_aliases(alias_calls: DataFrame) -> DataFrame:
    """Resolve each previous ID to its final account ID using the latest alias call per ID, and flag cycles."""
    raw_columns = RawColumns(alias_calls)
    latest_aliases = (
        alias_calls.selectExpr(
            f"{raw_columns.value(PREVIOUS_ID)} AS node",
            f"{raw_columns.value('user_id')} AS target",
            f"struct({raw_columns.value('received_at', 'timestamp_ntz')}, {raw_columns.load_id}) AS recency",
        )
        .filter("node != '' AND target != '' AND node != target")
        .groupBy("node")
        .agg(*to_aliased_columns(target="max_by(target, recency)"))
    )
    return follow_pointers(latest_aliases).selectExpr(
        "node AS previous_id",
        "if(ended, target, NULL) AS final_id",
        "if(ended, int(hops), NULL) AS hops",
        "NOT ended AS in_loop",
    )
