import pytest

from clickloom import Migration, SourceSelection, TimeRange, run_migration
from clickloom.jobs import audit, maintain, migrate, stream, validate
from clickloom.plans import incremental
from clickloom.plans.migration import FINAL_TABLE
from clickloom.plans.summary import SUMMARY_TABLE
from clickloom.sinks.tables import PART, SavedTable
from tests.support import NOON, at, row_multiset, collect_rows

TWO_LOADS = {1: TimeRange(end=at(days=1)), 2: TimeRange(start=at(days=1))}


def test_out_of_order_and_retried_merges_match_full_rebuild(
    spark, tiny_tables, settings, monkeypatch
):
    migration = Migration(spark, tiny_tables, settings)
    base_df = migration.build_base()

    def merge(load_number):
        incremental.merge_load(
            migration,
            migration.final_table(),
            base_df.filter(f"load_id % 3 = {load_number}"),
            load_number,
        )
        return row_multiset(migration.final_table().read())

    initial_rows = merge(2)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SavedTable, "publish", lambda *_, **__: 1 / 0)
        merge(0)
    assert row_multiset(migration.final_table().read()) == initial_rows
    merge(0)
    assert merge(1) == merge(2) == row_multiset(migration.final_events())
    assert migration.final_table().current.number == 3


def test_append_does_not_update_or_duplicate_existing_events(
    spark, warehouse, settings
):
    warehouse.declare("web", "tracks", "click")
    warehouse.rename("web.click", "link_click", 1)
    early_rows = [warehouse.raw("web.tracks", event_id) for event_id in ("a", None)]
    late_rows = [
        warehouse.raw("web.click", event_id, received_at=at(days=2))
        for event_id in ("a", None, "b")
    ]
    warehouse.add("web_actions", *early_rows, *late_rows)
    for _ in range(2):
        stored_df = maintain.append_new_events(
            spark, warehouse.path, settings, TWO_LOADS
        )
        assert sorted(
            collect_rows(stored_df, "event_id", "source_relation", "load_number"),
            key=str,
        ) == [
            ("a", "web.tracks", 1),
            ("b", "web.click", 2),
            (None, "web.tracks", 1),
        ]


def test_backfill_moves_ids_into_window_without_rewriting_other_days(
    spark, warehouse, settings
):
    def make_page_view(event_id, day, received_day=0):
        return warehouse.raw(
            "web.pages",
            event_id,
            timestamp=day and at(days=day),
            received_at=at(days=received_day),
        )

    warehouse.declare("web", "pages")
    warehouse.add(
        "web_pages",
        *(
            make_page_view("other day", -9),
            make_page_view("moves", -5),
            make_page_view("beside it", -5),
            make_page_view("timeless", None),
            make_page_view("inside", 1),
        ),
        *(
            make_page_view("moves", 1, 30),
            make_page_view("late", 1, 30),
            make_page_view("late elsewhere", -9, 30),
        ),
    )
    for _ in range(2):
        stored_df = maintain.backfill_event_days(
            spark, warehouse.path, settings, TimeRange(at(days=0.5), at(days=2.5))
        )
        assert sorted(collect_rows(stored_df, "backfilled", "event_id")) == [
            *((False, event_id) for event_id in ("beside it", "other day", "timeless")),
            *((True, event_id) for event_id in ("inside", "late", "moves")),
        ]
    table = Migration(spark, warehouse.path, settings).final_table()
    event_parts = collect_rows(table.read_stored(), "event_id", PART)
    untouched_ids = {
        event_id for event_id, part in event_parts if part == table.part_names[0]
    }
    assert untouched_ids == {"beside it", "other day", "timeless"}


def test_loads_streams_and_backfills_incrementally_update_migrated_table(
    spark, warehouse, settings
):
    def add_daily_load(day, *events):
        timestamps = {"received_at": at(days=day), "timestamp": at(days=day)}
        warehouse.add(
            "web_actions",
            *(
                warehouse.raw(f"web.{name}", event_id, **timestamps)
                for name, event_id in events
            ),
        )
        return TimeRange(at(days=day), at(days=day + 1))

    warehouse.declare("web", "tracks", "click")
    warehouse.rename("web.click", "link_click", 1)
    add_daily_load(0, *(("tracks", event_id) for event_id in "abcdefgh"))
    run_migration(Migration(spark, warehouse.path, settings))

    late_range = add_daily_load(1, ("click", "a"), ("tracks", "b"), ("click", "i"))
    maintain.merge_late_copies(spark, warehouse.path, settings, {1: late_range})
    table = Migration(spark, warehouse.path, settings).final_table()
    assert (
        spark.read.parquet(f"{table.path}/data/{PART}={table.part_names[-1]}").count()
        == 2
    )
    maintain.append_new_events(
        spark,
        warehouse.path,
        settings,
        {2: add_daily_load(2, ("tracks", "a"), ("tracks", "j"))},
    )
    maintain.backfill_event_days(
        spark,
        warehouse.path,
        settings,
        add_daily_load(3, ("click", "c"), ("click", "k")),
    )
    add_daily_load(4, ("tracks", "l"))
    stream.stream_append_new_events(spark, warehouse.path, settings)
    add_daily_load(5, ("click", "l"), ("click", "d"))
    final_df = stream.stream_merge_final_events(spark, warehouse.path, settings)

    assert (
        row_multiset(final_df)
        == row_multiset(Migration(spark, warehouse.path).final_events())
        and final_df.count() == 12
    )
    for report in (validate.health_check, audit.duplicate_id_overlap):
        report_df = report(spark, warehouse.path, settings.changed(read_saved=True))
        assert row_multiset(report_df) == row_multiset(report(spark, warehouse.path))
    with pytest.raises(ValueError, match="run the base stage too"):
        run_migration(Migration(spark, warehouse.path, settings), ["final"])


@pytest.mark.parametrize("stopped_table", ["daily_summary_log", "daily_summary"])
def test_summary_and_log_recover_after_interrupted_write(
    spark, warehouse, settings, monkeypatch, stopped_table
):
    def fail_on_second_write(
        table, version, original_publish=SavedTable.publish, **metadata
    ):
        if table.path.endswith(stopped_table) and table.exists:
            raise InterruptedError
        original_publish(table, version, **metadata)

    warehouse.declare("web", "tracks", "click")
    warehouse.rename("web.click", "link_click", 1)
    warehouse.static("web.click", "ui_element", "[]")
    late_row = warehouse.raw("web.click", "a", received_at=at(days=2), timestamp=None)
    warehouse.add(
        "web_actions",
        warehouse.raw("web.tracks", "a"),
        warehouse.raw("web.click", "b"),
        late_row,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SavedTable, "publish", fail_on_second_write)
        maintain.monitor_ongoing_migration(spark, warehouse.path, settings, TWO_LOADS)
    assert sorted(
        collect_rows(
            maintain.monitor_ongoing_migration(
                spark, warehouse.path, settings, TWO_LOADS
            )
        ),
        key=str,
    ) == [
        (1, NOON.date(), "web.click", 1, 1, 0, 1),
        (1, NOON.date(), "web.tracks", 1, 0, 0, 1),
        (2, None, "web.click", 1, 1, 0, 1),
        (2, NOON.date(), "web.tracks", 0, 0, 0, -1),
    ]
    summary_df = Migration(spark, warehouse.path, settings).table(SUMMARY_TABLE).read()
    assert sorted(collect_rows(summary_df), key=str) == [
        (day, "web.click", 1, 1, 0) for day in (None, NOON.date())
    ]


def test_rules_can_be_reapplied_after_a_rollout(spark, warehouse, settings):
    for source in ("live", "held"):
        warehouse.declare(source, "t", included=source == "held")
        warehouse.add(
            "server_events", warehouse.raw(f"{source}.t", "shared", event="old")
        )
    warehouse.rename("%", "new", 1, active=None)
    migrate.rollout_sources_in_stages(
        spark, warehouse.path, settings, {"only": SourceSelection(include=("live",))}
    )
    changes_df = maintain.reapply_changed_rules(spark, warehouse.path, settings)
    assert collect_rows(changes_df) == [
        ("shared", "live.t", "live.t", "old", "new", "unstruct", "unstruct")
    ]


def test_reapplying_rules_matches_full_rebuild_and_is_idempotent(
    spark, tiny_tables, settings
):
    assert not maintain.reapply_changed_rules(spark, tiny_tables, settings).isEmpty()
    assert maintain.reapply_changed_rules(spark, tiny_tables, settings).isEmpty()
    draft_migration = Migration(
        spark, tiny_tables, settings.changed(use_draft_rules=True)
    )
    assert row_multiset(draft_migration.table(FINAL_TABLE).read()) == row_multiset(
        draft_migration.final_events()
    )
    assert draft_migration.table(FINAL_TABLE).current.number == 2


def test_release_requires_unclassified_rate_below_one_percent(
    spark, warehouse, settings
):
    row_counts = {"first": 99, "unruly": 1, "second": 1}
    for source, row_count in row_counts.items():
        warehouse.declare(source, "t")
        warehouse.add(
            "server_events",
            *(warehouse.raw(f"{source}.t", f"{source}{n}") for n in range(row_count)),
        )
    warehouse.rename("%s%.t", "known", 1)
    steps_df = migrate.release_with_rollback(
        spark, warehouse.path, settings, ["first"], ["unruly", "second", "unruly"]
    )
    assert collect_rows(steps_df) == [
        (1, "unruly", 100, 1, False, 99),
        (2, "second", 100, 0, True, 100),
        (3, "unruly", 101, 1, True, 101),
    ]
    live_table = Migration(spark, warehouse.path, settings).table("live_events")
    live_table.roll_back()
    assert (live_table.read().count(), live_table.notes["sources"]) == (
        100,
        ["first", "second"],
    )


@pytest.mark.parametrize(
    ("job", "loads"),
    [
        (maintain.append_new_events, TWO_LOADS),
        (maintain.merge_late_copies, TWO_LOADS),
        (maintain.backfill_event_days, TimeRange(at(days=1), at(days=3))),
    ],
)
def test_keep_null_ids_does_not_drop_or_duplicate_events(
    spark, warehouse, settings, job, loads
):
    warehouse.declare("web", "pages")
    rows = [
        warehouse.raw(
            "web.pages", None, received_at=at(days=day), timestamp=at(days=day)
        )
        for day in (0, 0, 2)
    ]
    warehouse.add("web_pages", *rows, rows[-1])
    for _ in range(2):
        stored_df = job(
            spark, warehouse.path, settings.changed(keep_null_ids=True), loads
        )
        assert sorted(collect_rows(stored_df, "derived_tstamp")) == [
            (at(days=day),) for day in (0, 0, 2, 2)
        ]


def test_reapplying_rules_rejects_keep_null_ids(spark, warehouse, settings):
    with pytest.raises(ValueError, match="keep_null_ids"):
        maintain.reapply_changed_rules(
            spark, warehouse.path, settings.changed(keep_null_ids=True)
        )
