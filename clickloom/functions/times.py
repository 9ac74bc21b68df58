"""Arithmetic on UTC `timestamp_ntz` values.

`date_trunc`, `unix_micros` and `timestampdiff` use the session time zone and shift timestamps that fall
in a daylight-saving gap. These expressions use intervals instead, so they work in any session time zone.
"""

from datetime import timedelta

from clickloom.functions.expressions import literal
from clickloom.settings import TimeRange

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MIN_TIMESTAMP = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
MICROSECOND = timedelta(microseconds=1)


def interval(duration: timedelta) -> str:
    """Format a duration as a SQL interval literal."""
    return f"INTERVAL '{duration.total_seconds():.6f}' SECOND"


def floor_time_diff(start: str, end: str, unit: timedelta) -> str:
    """Return `end - start` in whole units, rounded toward negative infinity."""
    diff_micros = f"(({end} - {start}) DIV {interval(MICROSECOND)})"
    unit_micros = unit // MICROSECOND
    return f"(({diff_micros} - pmod({diff_micros}, {unit_micros})) DIV {unit_micros})"


def time_bucket(timestamp: str, width: timedelta) -> str:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    return floor_time_diff(EPOCH, timestamp, width)


def hour_start(timestamp: str) -> str:
    """Truncate the timestamp to the hour."""
    return f"({EPOCH} + {time_bucket(timestamp, timedelta(hours=1))} * INTERVAL 1 HOUR)"


def week_start(timestamp: str) -> str:
    """Return the Monday on or before the timestamp's date."""
    return f"trunc(to_date({timestamp}), 'week')"


def in_time_range(timestamp: str, time_range: TimeRange) -> str:
    """Check whether the timestamp is in `[start, end)`. Nulls match only a fully unbounded range."""
    conditions = [
        f"{timestamp} {op} {literal(bound)}"
        for op, bound in ((">=", time_range.start), ("<", time_range.end))
        if bound
    ]
    return f"({' AND '.join(conditions) or 'true'})"
