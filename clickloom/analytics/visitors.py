"""Shared expressions and filters for identifying visitors and ordering their events."""

from pyspark.sql import DataFrame

from clickloom.functions.text import is_non_empty

HAS_VISITOR = is_non_empty("domain_userid")
# The event's visitor ID, with empty strings treated as null.
VISITOR = "nullif(domain_userid, '')"
# Struct fields used as a tie-breaker when ordering events: event ID ascending, nulls last.
ID_ORDER = "event_id IS NULL AS lacks_id, event_id"


def filter_timestamped_visitor_events(final_events: DataFrame) -> DataFrame:
    """Return events that have both a visitor ID and a derived timestamp."""
    return final_events.filter(f"{HAS_VISITOR} AND derived_tstamp IS NOT NULL")
