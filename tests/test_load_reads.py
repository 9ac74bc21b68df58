"""Test that incremental loads minimize raw table scans and deduplicate events correctly."""

import pytest
from pyspark.sql import DataFrameWriter

from clickloom import Migration, TimeRange
from clickloom.jobs import maintain
from clickloom.operators import gather
from tests.support import at, row_multiset

EARLY = TimeRange(end=at(days=5))
LATE = TimeRange(start=at(days=5))
EMPTY = TimeRange(start=at(days=99))


@pytest.fixture
def arrivals(warehouse):
    """Add two loads with null and empty IDs, a null timestamp, exact duplicates, and cross-day duplicates of varying rank."""

    def make_rows(received_day, *events):
        return [
            warehouse.raw(
                f"web.{name}",
                event_id,
                timestamp=event_time,
                received_at=at(days=received_day),
            )
            for name, event_id, event_time in events
        ]

    warehouse.declare("web", "tracks", "click")
    warehouse.rename("web.click", "link_click", 1)
    early_rows = make_rows(
        0,
        ("tracks", "a", at()),
        ("tracks", "", at()),
        ("click", "", None),
        ("click", None, at()),
    )
    late_rows = make_rows(
        6,
        ("tracks", "a", at()),
        ("click", "a", at(days=1)),
        ("tracks", None, None),
        ("tracks", "", at()),
    )
    warehouse.add(
        "web_actions",
        *early_rows,
        early_rows[-1],
        *late_rows,
        *make_rows(6, ("tracks", "b", at(days=6))),
    )
    return warehouse


@pytest.fixture(params=["plain", "gathered"])
def either_plan(request, monkeypatch):
    if request.param == "gathered":
        monkeypatch.setattr(gather, "ROWS_PER_TASK", 4)


@pytest.fixture
def reads(spark, monkeypatch):
    """Track subsequent Spark actions and return a function counting those whose input paths contain a substring."""
    paths_per_action = []

    def track_input_files(action):
        def wrapper(target, *args, **kwargs):
            df = target._df if isinstance(target, DataFrameWriter) else target
            paths_per_action.append(" ".join(df.inputFiles()))
            return action(target, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    for cls, name in (
        (DataFrameWriter, "parquet"),
        *((df_class, name) for name in ("count", "collect", "isEmpty")),
    ):
        monkeypatch.setattr(cls, name, track_input_files(getattr(cls, name)))
    return lambda substring: sum(substring in paths for paths in paths_per_action)


def test_merge_scans_new_loads_twice_and_replayed_or_empty_loads_once(
    spark, arrivals, settings, either_plan, reads
):
    stored_df = maintain.merge_late_copies(
        spark, arrivals.path, settings, {1: EARLY, 2: LATE, 3: EARLY, 4: EMPTY}
    )
    assert row_multiset(
        stored_df,
        "event_id",
        "source_relation",
        "derived_tstamp",
        "first_load",
        "last_load",
    ) == {
        ("", "web.click", None, 1, 1): 1,
        ("a", "web.click", at(days=1), 1, 2): 1,
        ("b", "web.tracks", at(days=6), 2, 2): 1,
        (None, "web.click", at(), 1, 1): 1,
    }
    assert reads("web_actions") == 2 + 2 + 1 + 1


def test_merge_applies_higher_priority_duplicates_when_load_has_no_new_ids(
    spark, arrivals, settings
):
    migration = Migration(spark, arrivals.path, settings)
    loads = maintain.split_into_loads(
        migration.build_base().filter("event_id = 'a'"), {1: EARLY, 2: LATE}
    )
    assert row_multiset(
        maintain.merge_loads(migration, loads), "source_relation", "last_load"
    ) == {("web.click", 2): 1}


def test_append_scans_new_loads_twice_and_replayed_or_empty_loads_once(
    spark, arrivals, settings, either_plan, reads
):
    stored_df = maintain.append_new_events(
        spark, arrivals.path, settings, {1: EARLY, 2: LATE, 3: LATE, 4: EMPTY}
    )
    assert row_multiset(
        stored_df, "event_id", "source_relation", "derived_tstamp", "load_number"
    ) == {
        ("", "web.click", None, 1): 1,
        ("a", "web.tracks", at(), 1): 1,
        ("b", "web.tracks", at(days=6), 2): 1,
        (None, "web.click", at(), 1): 1,
    }
    assert reads("web_actions") == 2 + 2 + 1 + 1


def test_append_returns_empty_table_when_no_source_is_selected(
    spark, warehouse, settings
):
    warehouse.add("web_actions", warehouse.raw("web.tracks", "a"))
    assert maintain.append_new_events(
        spark, warehouse.path, settings, {1: EARLY, 2: LATE}
    ).isEmpty()


def test_monitoring_scans_new_loads_twice_and_replayed_loads_once(
    spark, arrivals, settings, either_plan, reads
):
    log_df = maintain.monitor_ongoing_migration(
        spark, arrivals.path, settings, {0: EMPTY, 1: EARLY, 2: LATE, 3: LATE}
    )
    assert row_multiset(log_df) == {
        (1, None, "web.click", 1, 0, 0, 1): 1,
        (1, at().date(), "web.click", 1, 0, 0, 1): 1,
        (1, at().date(), "web.tracks", 1, 0, 0, 1): 1,
        (2, at().date(), "web.tracks", 0, 0, 0, -1): 1,
        (2, at(days=1).date(), "web.click", 1, 0, 0, 1): 1,
        (2, at(days=6).date(), "web.tracks", 1, 0, 0, 1): 1,
    }
    assert reads("web_actions") == 2 + 2 + 2 + 1
