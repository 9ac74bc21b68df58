from collections import Counter

import pytest

from clickloom import DEFAULTS, Migration, SourceSelection
from clickloom.jobs import enrich, migrate
from clickloom.operators import lookups
from tests.support import at, row_multiset, collect_rows


def test_rules_are_ranked_by_priority_then_pattern_then_id(spark, warehouse):
    tables = ["pages", "pagexping", "form", "tie", "a\\b", "other", "late"]
    warehouse.declare("web", *tables, "pages", None)
    warehouse.add(
        "web_actions", *(warehouse.raw(f"WEB.{table}", table) for table in tables)
    )
    warehouse.rename("web.pages", "loses", 2, "EXACT")
    warehouse.rename("web.form", "loses", 1_000_000)
    warehouse.rename("web.t%", "loses", 5)
    warehouse.rename("web.other", "never", 1, "exact")
    warehouse.rename("web.othe_", "never", 1, "EXACT")
    warehouse.rename("web.other ", "never", 1)
    warehouse.rename(None, "never", 1)
    warehouse.rename("%", "never", 0, active=False)
    warehouse.rename("%", "never", 0, active=None)
    expected = {
        "web.pages": warehouse.rename("%.PAGES", "page_view", -1),
        "web.pagexping": warehouse.rename("%page_ping%", "page_ping", 1),
        "web.form": warehouse.rename("%form", None, None),
        "web.tie": warehouse.rename("WEB.TIE", "first", 5, "EXACT"),
        "web.a\\b": warehouse.rename("%a\\_", "backslash", 5),
        "web.late": warehouse.rename("web.late", "late", 2_000_000),
        "web.other": None,
    }
    warehouse.rename("WEB.TIE", "second", 5, "EXACT")
    assert (
        dict(
            collect_rows(
                enrich.resolve_rename_rules(spark, warehouse.path),
                "source_relation",
                "rule_id",
            )
        )
        == expected
    )


def test_deduplication_keeps_row_with_highest_priority_rule(spark, warehouse):
    warehouse.declare("web", "a", "b", "best", "unranked", "worst")
    warehouse.rename("web.best", "x", 1)
    warehouse.rename("web.unranked", "x", None)
    warehouse.rename("web.worst", "x", 1_000_000)
    tables_by_id = {
        "priority": ["unranked", "best"],
        "any rule": ["a", "unranked"],
        "no rule": ["worst", "b"],
        "": ["b", "a"],
    }
    rows = [
        warehouse.raw(f"web.{table}", event_id)
        for event_id, tables in tables_by_id.items()
        for table in tables
    ]
    warehouse.add(
        "web_actions",
        *rows,
        *rows,
        *(warehouse.raw("web.a", "resent", load_id=n) for n in (901, 900, 902)),
    )
    events = collect_rows(
        enrich.classify_events(spark, warehouse.path),
        "event_id",
        "source_relation",
        "load_id",
    )
    assert len(events) == 5
    assert ("resent", "web.a", 900) in events
    assert {event[:2] for event in events} > {
        (event_id, f"web.{tables[1]}") for event_id, tables in tables_by_id.items()
    }


def test_resolves_event_names_types_and_app_ids(spark, warehouse):
    warehouse.declare("radio", "screens", "kept", app_id="radio-ios")
    warehouse.declare("tips", "free")
    warehouse.rename("%.screens", "page_view", 1)
    warehouse.rename("%.kept", None, 1)
    warehouse.add(
        "ios_events",
        warehouse.raw("radio.screens", "1", name="Home", context_app_name="Radio"),
        warehouse.raw("radio.kept", "2", event="page_ping"),
        warehouse.raw("tips.free", "3", event="Page_View", context_app_name="Tips"),
        warehouse.raw("tips.free", "4"),
    )
    assert sorted(
        collect_rows(
            enrich.classify_events(spark, warehouse.path).drop(
                "source_relation", "load_id"
            )
        )
    ) == [
        ("1", "radio-ios", "Home", "page_view", "page_view"),
        ("2", "radio-ios", "page_ping", "page_ping", "page_ping"),
        ("3", "Tips", "Page_View", "Page_View", "unstruct"),
        ("4", "unknown", None, None, "unstruct"),
    ]


def test_null_ids_are_deduplicated_unless_keep_null_ids_is_set(spark, warehouse):
    warehouse.declare("web", "pages")
    duplicate_row = warehouse.raw("web.pages", None)
    warehouse.add(
        "web_pages",
        duplicate_row,
        duplicate_row,
        *(warehouse.raw("web.pages", event_id) for event_id in (None, "a", "a")),
    )
    assert row_multiset(
        enrich.classify_events(spark, warehouse.path), "event_id"
    ) == Counter({(None,): 1, ("a",): 1})
    with_null_ids_df = enrich.classify_events(
        spark, warehouse.path, DEFAULTS.changed(keep_null_ids=True)
    )
    assert row_multiset(with_null_ids_df, "event_id") == Counter(
        {(None,): 3, ("a",): 1}
    )


def test_source_selection_applies_include_and_exclude_lists(spark, warehouse):
    warehouse.declare("a", "t")
    warehouse.declare("b", "t")
    warehouse.declare("c", "t", included=False)
    migration = Migration(spark, warehouse.path)

    def get_selected_sources(selection):
        return "".join(
            sorted(
                relation[0]
                for (relation,) in collect_rows(migration.selected(selection))
            )
        )

    assert get_selected_sources(None) == "ab"
    assert get_selected_sources(SourceSelection()) == "abc"
    assert get_selected_sources(SourceSelection(exclude=("B", "unknown"))) == "ac"
    assert (
        get_selected_sources(SourceSelection(include=("c", "C"), exclude=("c",))) == "c"
    )
    assert get_selected_sources(SourceSelection(include=("unknown",))) == ""


@pytest.mark.parametrize("read_saved", [False, True])
def test_time_range_filter_applies_before_deduplication(
    spark, warehouse, settings, read_saved
):
    warehouse.declare("web", "a", "b")
    warehouse.add(
        "web_actions",
        warehouse.raw("web.a", "split", timestamp=at(days=60)),
        warehouse.raw("web.b", "split"),
        warehouse.raw("web.a", "timeless", timestamp=None),
    )
    migrate.build_base_events(spark, warehouse.path, settings)
    final_df = migrate.migrate_time_range(
        spark, warehouse.path, settings.changed(read_saved=read_saved)
    )
    assert collect_rows(final_df, "event_id", "source_relation") == [("split", "web.b")]


def test_events_are_unchanged_when_lookups_exceed_broadcast_limit(
    spark, tiny_tables, monkeypatch
):
    expected = row_multiset(Migration(spark, tiny_tables).final_events())
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 3)
    assert row_multiset(Migration(spark, tiny_tables).final_events()) == expected
