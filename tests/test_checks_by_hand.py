"""Test reports, audits, profiles and analyses on small inputs against hand-computed results."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from clickloom import SourceSelection
from clickloom.jobs import analyze, audit, enrich, migrate, profile, validate
from tests.support import NOON, SmallWarehouse, at, row_multiset, collect_rows

UI_URI, EMAIL_URI = (
    f"iglu:com.example/{name}/jsonschema/1-0-0" for name in ("ui_element", "email_list")
)
MENU = '[{"name":"menu"}]'
PLAYER = '[{"name":"player"}]'
NEWS = '[{"id":1,"name":"news"}]'
FIXED_NOW = datetime(2025, 2, 1)


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Write 11 raw rows that deduplicate to 9 events: `a` has a lower-ranked duplicate and two null ids count once."""
    warehouse = SmallWarehouse(tmp_path_factory.mktemp("site"))
    warehouse.declare("site_web", "pages", "click", "form", app_id="site")
    warehouse.declare("sitexweb", "pages")
    warehouse.declare("app", "screens")
    warehouse.rename("%.pages", "page_view", 1)
    warehouse.static("site_web.click", "ui_element", "[]")
    warehouse.static("SITE_WEB.FORM", "ui_element", MENU)
    warehouse.conditional(
        "site_web.form", "email_list", ("mailing_list", "=", "news"), NEWS
    )
    warehouse.add(
        "web_actions",
        warehouse.raw("site_web.pages", "a", event="page_view"),
        warehouse.raw("site_web.pages", "b", event=None, timestamp=None),
        warehouse.raw(
            "site_web.pages", "", event="Zoo", timestamp=datetime(2036, 1, 1)
        ),
        warehouse.raw("site_web.form", "c", event="sent", mailing_list="news"),
        warehouse.raw("site_web.form", "d", event="sent", mailing_list="News"),
        warehouse.raw("site_web.click", "a", event="tap", user_id="u"),
        warehouse.raw("site_web.click", "e", event="tap", timestamp=at(minutes=719)),
        warehouse.raw("sitexweb.pages", "f", event="home", timestamp=None),
    )
    warehouse.add(
        "ios_events",
        warehouse.raw(
            "app.screens",
            None,
            name="start",
            timestamp=at(minutes=720),
            context_app_name="Own",
        ),
        warehouse.raw("app.screens", None, name="lost"),
        warehouse.raw("app.screens", "g", name="start"),
    )
    return warehouse.path


def test_classifications_are_sorted_by_name_or_count(spark, site):
    by_name = [
        ("app.screens", "start", "unstruct", 2),
        ("site_web.click", "tap", "unstruct", 1),
        ("site_web.form", "sent", "unstruct", 2),
        ("site_web.pages", "Zoo", "page_view", 1),
        ("site_web.pages", "page_view", "page_view", 1),
        ("site_web.pages", None, "page_view", 1),
        ("sitexweb.pages", "home", "page_view", 1),
    ]
    assert collect_rows(validate.classification_counts(spark, site)) == by_name
    assert collect_rows(validate.largest_classifications(spark, site)) == [
        by_name[n] for n in (0, 2, 1, 3, 4, 5, 6)
    ]


def test_context_presence_is_sorted_matches_literal_prefix_and_counts_empty_payloads(
    spark, site
):
    actual = collect_rows(validate.context_presence(spark, site))
    assert [row[0] for row in actual] == [
        "site_web.click",
        *["site_web.form"] * 2,
        *["site_web.pages"] * 3,
    ]
    assert set(actual) == {
        ("site_web.click", "tap", "Has UI Context", "No Email Context"),
        ("site_web.form", "sent", "Has UI Context", "Has Email Context"),
        ("site_web.form", "sent", "Has UI Context", "No Email Context"),
        *(
            ("site_web.pages", name, "No UI Context", "No Email Context")
            for name in ("Zoo", "page_view", None)
        ),
    }


def test_sources_are_sorted_by_event_count_descending(spark, site):
    assert collect_rows(validate.source_volumes(spark, site)) == [
        ("site_web", 6, NOON, datetime(2036, 1, 1)),
        ("app", 2, NOON, at(minutes=720)),
        ("sitexweb", 1, None, None),
    ]
    assert collect_rows(validate.context_coverage(spark, site)) == [
        ("site_web", 6, 3, 1, Decimal("50.00")),
        ("app", 2, 0, 0, 0),
        ("sitexweb", 1, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (validate.context_schema_pairs, [(UI_URI, None), (UI_URI, EMAIL_URI)]),
        (validate.completeness_summary, [(9, 8, 9, 7, 3, 1)]),
        (
            validate.health_check,
            [("Production Migration", 9, 3, NOON, datetime(2036, 1, 1), 5, FIXED_NOW)],
        ),
        (validate.scale_snapshot, [("Current Scale", 9, 5, FIXED_NOW)]),
        (audit.values_lost_with_copies, [("site_web.pages", "user_id", 1)]),
    ],
)
def test_summary_jobs_return_expected_rows(spark, site, job, expected):
    assert row_multiset(job(spark, site)) == Counter(expected)


def test_app_ids_resolve_from_manifest_or_event_and_default_to_unknown(spark, site):
    assert row_multiset(audit.app_id_origins(spark, site)) == Counter(
        [
            ("site_web", "site", "manifest", 6),
            ("app", "Own", "event", 1),
            ("app", "unknown", "nowhere", 1),
        ]
        + [("sitexweb", "unknown", "nowhere", 1)]
    )


def test_include_list_takes_precedence_in_rollout_stage(spark, site, settings):
    stages = {
        "nothing": SourceSelection(include=("unheard_of",)),
        "twice": SourceSelection(include=("app", "APP"), exclude=("app",)),
        "rest": SourceSelection(exclude=("sitexweb",)),
    }
    counts_df = migrate.rollout_sources_in_stages(spark, site, settings, stages)
    assert collect_rows(counts_df) == [
        ("nothing", 0, 0, FIXED_NOW),
        ("twice", 2, 1, FIXED_NOW),
        ("rest", 8, 4, FIXED_NOW),
    ]


def test_acceptance_thresholds_are_exclusive(spark, warehouse):
    for source in ("at", "within"):
        warehouse.declare(source, "known", "other")
    warehouse.rename("%.known", "known", 1)
    for source, n_known, n_other, n_null_ids, n_duplicates in (
        ("at", 98, 1, 1, 900),
        ("within", 100, 1, 0, 900),
    ):
        rows = [
            warehouse.raw(f"{source}.known", f"{source}{n}") for n in range(n_known)
        ]
        rows += [
            warehouse.raw(f"{source}.other", f"{source}-other", screen_width="412px")
        ] * n_other
        rows += [warehouse.raw(f"{source}.other", None)] * n_null_ids + rows[
            :1
        ] * n_duplicates
        warehouse.add("web_pages", *rows)
    warehouse.add("web_pages", warehouse.raw("within.known", None))
    assert sorted(collect_rows(validate.acceptance_metrics(spark, warehouse.path))) == [
        ("at", 1000, 100, 99, 1, 1, False, False, False, False),
        ("within", 1002, 102, 102, 1, 1, True, True, True, True),
    ]


def test_audits_reconcile_row_counts_and_report_duplicate_ids(spark, warehouse):
    warehouse.declare("web", "a", "b", "c", "empty")
    warehouse.declare("off", "t", included=False)
    duplicate_row = warehouse.raw("web.b", "solo", user_id="1")
    warehouse.add(
        "web_actions",
        warehouse.raw("WEB.A", "x", user_id="1", page_url=""),
        warehouse.raw("web.a", "x", user_id="1 ", received_at=at(days=2)),
        warehouse.raw("web.b", "x", page_url="/p", context_ip="only once"),
        *(warehouse.raw("web.c", "x"), duplicate_row, duplicate_row),
        *(warehouse.raw(f"web.{name}", None, user_id=name) for name in "ac"),
        *(warehouse.raw("off.t", "x"), warehouse.raw("stray.t", "y")),
    )
    assert sorted(
        collect_rows(audit.row_count_reconciliation(spark, warehouse.path))
    ) == [
        ("off.t", "excluded", 1, 1, 0, 0, 0, 0),
        ("stray.t", "undeclared", 1, 1, 0, 0, 0, 0),
        ("web.a", "included", 3, 0, 2, 0, 1, 0),
        ("web.b", "included", 3, 0, 1, 0, 1, 1),
        ("web.c", "included", 2, 0, 0, 1, 0, 1),
        ("web.empty", "included", 0, 0, 0, 0, 0, 0),
    ]
    expected_pairs = [
        ("web.a", "web.a", 1),
        ("web.a", "web.b", 1),
        ("web.a", "web.c", 1),
        ("web.b", "web.c", 1),
    ]
    assert (
        sorted(collect_rows(audit.duplicate_id_overlap(spark, warehouse.path)))
        == expected_pairs
    )
    conflicts = collect_rows(audit.conflicting_copies(spark, warehouse.path))
    assert conflicts == [("x", "page_url,user_id", 4, 3, NOON, at(days=2))]


def test_rename_rule_audits_report_ties_overlaps_and_shadowing(spark, warehouse):
    names = ("tie", "same", "single", "none")
    warehouse.declare("web", *names)
    warehouse.add(
        "web_actions", *(warehouse.raw(f"web.{name}", name) for name in (*names, "tie"))
    )
    winner_id = warehouse.rename("web.t%", "a", None)
    null_target_id = warehouse.rename("web.tie", None, 999_999, "EXACT")
    original_id = warehouse.rename("web.same", "b", 2)
    duplicate_id = warehouse.rename("web.same", "b", 2)
    single_id = warehouse.rename("WEB.S_NGLE", "c", 1)
    unmatched_id = warehouse.rename("web.n_ne", "d", 1, "EXACT")
    inactive_id = warehouse.rename("%", "e", 0, active=None)
    assert sorted(collect_rows(audit.rule_conflict_audit(spark, warehouse.path))) == [
        ("web.none", "no_rule", 0, None, 1),
        ("web.same", "overlap", 2, original_id, 1),
        ("web.tie", "tie", 2, winner_id, 2),
    ]
    assert sorted(collect_rows(audit.rename_rule_usage(spark, warehouse.path))) == [
        (winner_id, "used", 1, 1, 1),
        (null_target_id, "shadowed", 1, 0, 0),
        (original_id, "used", 1, 1, 1),
        (duplicate_id, "shadowed", 1, 0, 0),
        (single_id, "used", 1, 1, 1),
        (unmatched_id, "unmatched", 0, 0, 0),
        (inactive_id, "inactive", 4, 0, 0),
    ]


def test_context_rule_audits_report_fanout_missing_contexts_and_hits(spark, warehouse):
    warehouse.declare("web", "many", "off", "blank")
    podcast_rows = (
        warehouse.raw("web.many", name, podcast_name=name)
        for name in ("Alpha", "Also", "Beta")
    )
    warehouse.add(
        "web_actions",
        *podcast_rows,
        warehouse.raw("web.off", "o"),
        warehouse.raw("web.blank", "b"),
    )
    exact_rule_id = warehouse.conditional(
        "web.many", "ui_element", ("podcast_name", "=", "Alpha"), MENU
    )
    like_rule_id = warehouse.conditional(
        "WEB.MANY", "ui_element", ("podcast_name", "LIKE", "Al%"), PLAYER
    )
    null_payload_rule_id = warehouse.conditional(
        "web.many", "ui_element", ("podcast_name", "=", "Beta"), None
    )
    warehouse.conditional(
        "web.off", "ui_element", ("podcast_name", "=", "x"), MENU, active=False
    )
    for _ in range(2):
        warehouse.static("web.many", "email_list", NEWS)
    warehouse.static("web.blank", "ui_element", None)
    assert collect_rows(audit.context_rule_fanout(spark, warehouse.path)) == [
        ("web.many", 0, 2, 0, 3, 0, 3, 18)
    ]
    assert sorted(
        collect_rows(audit.missing_context_diagnosis(spark, warehouse.path))
    ) == [
        ("web.blank", "email_list", "no_rule", 1),
        ("web.blank", "ui_element", "null_payload", 1),
        ("web.many", "ui_element", "condition_failed", 1),
        ("web.many", "ui_element", "ignored_rule", 1),
        ("web.off", "email_list", "no_rule", 1),
        ("web.off", "ui_element", "inactive", 1),
    ]
    hits = sorted(collect_rows(audit.conditional_rule_hits(spark, warehouse.path)))
    assert hits == [
        (exact_rule_id, 3, 1, 1, 1),
        (like_rule_id, 3, 2, 1, 0),
        (null_payload_rule_id, 3, 1, 0, 0),
    ]


def test_inline_contexts_enrich_events_and_validate_rule_accuracy(spark, warehouse):
    names = ("right", "wrong", "absent", "extra")
    warehouse.declare("web", *names)
    warehouse.add(
        "web_actions", *(warehouse.raw(f"web.{name}", name) for name in names)
    )
    warehouse.add(
        "web_actions", warehouse.raw("web.right", "played", podcast_name="Alpha")
    )
    for name, payload in (("right", MENU), ("wrong", PLAYER), ("extra", MENU)):
        warehouse.static(f"web.{name}", "ui_element", payload)
    warehouse.conditional(
        "web.right", "ui_element", ("podcast_name", "=", "Alpha"), PLAYER
    )
    entries = [("WEB.Right", MENU), ("web.right", PLAYER), ("web.wrong", MENU)]
    entries += [("web.absent", MENU), ("web.extra ", MENU)]
    for entry_id, (relation, payload) in enumerate(entries):
        entry = {
            "entry_id": entry_id,
            "relation_name": relation,
            "context_data": payload,
        }
        warehouse.add("inline_contexts", entry | {"context_key": "ui_element_context"})

    assert sorted(
        collect_rows(
            validate.context_accuracy(spark, warehouse.path).drop("context_type")
        )
    ) == [
        ("web.absent", 0, 0, 0, 1, 0, False),
        ("web.extra", 0, 0, 0, 0, 1, False),
        ("web.right", 1, 1, 0, 0, 0, True),
        ("web.wrong", 0, 0, 1, 0, 0, False),
    ]
    contexts_json = f'[{{"data":{MENU},"schema":"{UI_URI}"}}]'
    assert row_multiset(
        enrich.attach_inline_contexts(spark, warehouse.path).drop("source_relation")
    ) == Counter(
        (name, "[]" if name == "extra" else contexts_json, "[]")
        for name in (*names, "played")
    )


def test_column_profiling_detects_schema_drift(spark, warehouse, settings):
    warehouse.declare("web", "pages")
    first = warehouse.raw(
        "WEB.Pages", "a", user_id="", userid="7", screen_width=" 412 "
    )
    first |= {"context_campaign_sourse": "mail"}
    second = warehouse.raw(
        "web.pages",
        None,
        userid="7",
        user_id=None,
        screen_width="412.0",
        received_at=at(days=1),
    )
    second |= {
        "screen_height": "2147483648",
        "context_campaign_source": "mail",
        "context_campaign_sourse": "feed",
    }
    warehouse.add(
        "web_pages",
        first,
        second,
        second,
        warehouse.raw("stray.t", "s", screen_width="wide"),
    )

    profile_df = profile.raw_column_profile(spark, warehouse.path).filter(
        "column_name RLIKE 'user|sourse|width'"
    )
    assert sorted(collect_rows(profile_df)) == [
        ("stray.t", "screen_width", 1, 1, 0, NOON, NOON, True),
        ("web.pages", "context_campaign_sourse", 3, 3, 0, NOON, at(days=1), False),
        ("web.pages", "screen_width", 3, 3, 0, NOON, at(days=1), True),
        ("web.pages", "user_id", 3, 1, 1, NOON, NOON, True),
        ("web.pages", "userid", 3, 3, 0, NOON, at(days=1), True),
    ]
    assert sorted(
        collect_rows(
            profile.alias_usage(spark, warehouse.path).filter("field_name = 'user_id'")
        )
    ) == [
        ("user_id", "user_id", 1, 1, 1, 0),
        ("user_id", "user_testing", 3, 0, 0, 0),
        ("user_id", "userid", 2, 3, 2, 1),
    ]
    assert sorted(
        collect_rows(profile.cast_failure_quarantine(spark, warehouse.path, settings))
    ) == [
        (
            "web.pages",
            second["load_id"],
            "screen_height",
            "dvce_screenheight",
            None,
            "2147483648",
        ),
        (
            "web.pages",
            second["load_id"],
            "screen_width",
            "dvce_screenwidth",
            None,
            "412.0",
        ),
    ]
    suggestions_df = profile.suggest_column_aliases(spark, warehouse.path).filter(
        "raw_column RLIKE 'sourse|^slot'"
    )
    assert sorted(collect_rows(suggestions_df)) == [
        ("context_campaign_sourse", 3, "context_campaign_source", 1, "mkt_source", 1),
        ("slot", 0, None, None, None, None),
    ]
    matches_df = profile.match_columns_by_content(spark, warehouse.path)
    assert collect_rows(matches_df) == [
        ("context_campaign_sourse", "mkt_source", 2, 1, 0.5)
    ]


def test_retention_and_adoption_weeks_start_at_midnight_on_monday(spark, warehouse):
    warehouse.declare("app", "screens", app_id="app")
    sunday = datetime(2024, 12, 15, 23, 59, 59)
    monday = datetime(2024, 12, 16)
    events = [
        ("v", NOON, "9"),
        ("v", sunday, "10"),
        ("v", sunday, "2"),
        ("v", monday, ""),
        ("v", at(days=21), None),
    ]
    events += [("w", NOON, "9"), ("", NOON, "9"), (None, NOON, "9")]
    for i, (visitor_id, received_at, version) in enumerate(events):
        columns = {
            "anonymous_id": visitor_id,
            "received_at": received_at,
            "context_app_version": version,
        }
        warehouse.add("ios_events", warehouse.raw("app.screens", str(i), **columns))
    week = date(2024, 12, 9)
    retention = sorted(collect_rows(analyze.weekly_retention(spark, warehouse.path)))
    assert retention == [
        ("app", week, 0, 2, 2, 1),
        ("app", week, 1, 1, 2, 0.5),
        ("app", week, 3, 1, 2, 0.5),
    ]
    adoption = sorted(collect_rows(analyze.app_version_adoption(spark, warehouse.path)))
    assert adoption == [
        ("app", week, "2", 1, 0.5),
        ("app", week, "9", 1, 0.5),
        ("app", monday.date(), "", 1, 1),
    ]


def test_top_ten_resources_break_ties_by_id_and_title(spark, warehouse):
    warehouse.declare("web", "pages", app_id="web")
    views = [
        ("top", "B | Example", "v"),
        ("top", "A", "v"),
        ("top", None, ""),
        ("top", "| Example", "w"),
    ]
    views += [("", "x", "v"), *((f"r{n:02}", None, None) for n in range(11))]
    rows = (
        warehouse.raw(
            "web.pages",
            str(i),
            resource_id=resource_id,
            title=title,
            anonymous_id=visitor_id,
        )
        for i, (resource_id, title, visitor_id) in enumerate(views)
    )
    warehouse.add("web_pages", *rows)
    assert sorted(collect_rows(analyze.top_resources(spark, warehouse.path))) == [
        ("web", 1, "top", "A", 4, 2),
        *(("web", n + 2, f"r{n:02}", None, 1, 0) for n in range(9)),
    ]


def test_event_counts_once_per_distinct_ui_element_and_email_list(spark, warehouse):
    warehouse.declare("web", "form", "popup", "odd", app_id="web")
    payload_with_duplicates = (
        '[{"name":"menu"},{"name":"menu"},{"action":"tap","name":"menu"},{"name":5}]'
    )
    warehouse.static("web.form", "ui_element", payload_with_duplicates)
    warehouse.static("web.popup", "ui_element", '[{"action":7,"name":"menu"}]')
    warehouse.static("web.odd", "ui_element", '{"name":"menu"}')
    warehouse.static(
        "web.form",
        "email_list",
        '[{"id":1},{"id":"1"},{"id":2},{"id":2.5},{"id":2147483648},3]',
    )
    warehouse.static("web.popup", "email_list", NEWS)
    warehouse.add(
        "web_actions",
        warehouse.raw("web.form", "a", anonymous_id="v"),
        warehouse.raw("web.popup", "b", anonymous_id="v", received_at=at(days=3)),
        warehouse.raw("web.popup", "c", anonymous_id="", received_at=at(days=3)),
        warehouse.raw("web.odd", "d", anonymous_id="w"),
    )
    usage = row_multiset(analyze.ui_element_usage(spark, warehouse.path))
    assert usage == Counter(
        [("web", "menu", None, 3, 1, 2), ("web", "menu", "tap", 1, 1, 1)]
    )
    signups = sorted(collect_rows(analyze.email_list_signups(spark, warehouse.path)))
    assert signups == [
        (1, NOON.date(), 1, 1),
        (1, at(days=3).date(), 2, 3),
        (2, NOON.date(), 1, 1),
    ]
