"""Test reports on edge cases not covered by the example tables."""

from datetime import timedelta
from decimal import Decimal

import pytest

from clickloom import DEFAULTS, Migration
from clickloom.jobs import analyze, validate
from clickloom.reports import contexts, validation
from tests.support import at, make_df, collect_rows

UI, EMAIL, RESOURCE = (
    DEFAULTS.context(name).column for name in ("ui_element", "email_list", "resource")
)
TICK = timedelta(microseconds=1)


def test_payload_validation_returns_first_matching_status(spark):
    expected_statuses = {
        '{"id":1,"name":"a"}': "not_array",
        '"[]"': "not_array",
        "null": "not_array",
        "[]": "empty",
        '[{"id":1,"name":"a"},null]': "no_name",
        '[{"id":"x","name":""}]': "no_name",
        '[{"id":1,"name":5}]': "no_name",
        '[{"Name":"a","id":1}]': "no_name",
        '[{"id":"1","name":"a"}]': "bad_id",
        '[{"id":1.5,"name":"a"}]': "bad_id",
        '[{"id":1,"name":"a"},{"name":"a"}]': "bad_id",
        '[{"id":-1,"name":" "},{"id":12345678901234567890,"name":"a"}]': "ok",
    }
    rows = [
        (payload, "[]", f'[{{"data":{payload},"schema":"s"}}]', "[]")
        for payload in expected_statuses
    ]
    final_df = make_df(
        spark,
        f"source_relation string, {UI} string, {EMAIL} string, {RESOURCE} string",
        rows,
    )
    assert (
        dict(
            collect_rows(
                contexts.payload_validation_counts(final_df, DEFAULTS),
                "source_relation",
                "verdict",
            )
        )
        == expected_statuses
    )


def test_coverage_rounds_half_up(spark):
    final_df = spark.range(20_000).selectExpr(
        "'web.a' AS source_relation",
        f"if(id < 201, '[{{}}]', '[]') AS {UI}",
        f"'[]' AS {EMAIL}",
    )
    assert collect_rows(contexts.coverage(final_df, DEFAULTS)) == [
        ("web", 20_000, 201, 0, Decimal("1.01"))
    ]


def test_validation_detects_invalid_rows_and_schema_mismatches(spark, warehouse):
    warehouse.declare("web", "click")
    warehouse.rename("%", "link_click", 1)
    warehouse.static("web.click", "ui_element", '[{"name":"a"}]')
    warehouse.add("web_actions", warehouse.raw("web.click", "a"))
    migration = Migration(spark, warehouse.path)
    valid_row = migration.final_events().toArrow().to_pylist()[0]
    # Inject one type of data quality error per row.
    invalid_overrides = [
        {"event_id": "twice"},
        {"event_id": "twice"},
        {"event_id": None},
        {"event_id": "b", "source_relation": None},
        {"event_id": "c", UI: "[]"},
        {"event_id": "d", UI: '[{"schema":"iglu:other","data":[{"name":"a"}]}]'},
        {"event_id": "e", UI: valid_row[UI].replace("name", "label")},
    ]
    schema = migration.final_events().schema.toDDL().replace(" NOT NULL", "")
    final_df = make_df(
        spark,
        schema,
        [
            tuple((valid_row | override).values())
            for override in [{}, *invalid_overrides]
        ],
    )
    results_df = validation.check_expectations(
        final_df, migration.routes_in, migration.context_rules, DEFAULTS
    )
    expected = dict.fromkeys(
        [
            "null_id",
            "null_relation",
            "unclassified",
            "missing_ui",
            "foreign_schema",
            "bad_ui",
        ],
        1,
    )
    expected |= {"repeated_id": 2, "missing_email": 0, "bad_email": 0}
    assert sorted(collect_rows(results_df)) == sorted(
        (name, failure_count, 8, failure_count == 0)
        for name, failure_count in expected.items()
    )

    invalid_schema_df = final_df.selectExpr(
        "* EXCEPT (app_id, br_cookies)", "'yes' AS br_cookies"
    )
    with pytest.raises(
        ValueError,
        match="br_cookies should be boolean but is string; app_id .* missing",
    ):
        validation.validate_final_schema(invalid_schema_df, DEFAULTS)


def test_compare_tables_reports_changed_values_and_unmatched_ids(spark):
    schema = "event_id string, source_relation string, width int, title string"
    unchanged_row = ("same", "r", None, "t")
    old_df = make_df(
        spark,
        schema,
        [
            unchanged_row,
            ("changed", "r", 1, None),
            ("gone", "r", 1, "t"),
            (None, "r", 1, "t"),
        ],
    )
    new_df = make_df(
        spark, schema, [unchanged_row, ("changed", "r", 2, ""), ("added", "s", 1, "t")]
    )
    assert sorted(collect_rows(validation.compare_tables(old_df, new_df))) == [
        ("added", "event_id", "s", None, "added"),
        ("changed", "title", "r", None, ""),
        ("changed", "width", "r", "1", "2"),
        ("gone", "event_id", "r", "gone", None),
    ]


def test_arrival_delays_and_ingestion_gaps_at_threshold_boundaries(spark, warehouse):
    thresholds = [
        timedelta(0),
        timedelta(hours=1),
        timedelta(days=1),
        timedelta(days=30),
    ]
    event_times = [
        None,
        at() + TICK,
        *(at() - threshold for threshold in thresholds),
        *(at() - threshold - TICK for threshold in thresholds),
    ]
    arrival_times = [at(), at(days=1), at(days=2) + TICK]
    warehouse.declare("late", "t")
    warehouse.declare("silent", "t")
    warehouse.add(
        "ios_events",
        *(
            warehouse.raw("late.t", str(time), timestamp=time, sent_at=at(5))
            for time in event_times
        ),
    )
    warehouse.add(
        "ios_events",
        *(
            warehouse.raw("silent.t", "one id", received_at=time)
            for time in arrival_times
        ),
    )
    assert ("late", 10, 1, 1, 3, 2, 2, 1, 0) in collect_rows(
        validate.clock_and_arrival_audit(spark, warehouse.path)
    )
    assert sorted(
        collect_rows(
            validate.relation_silences(
                spark, warehouse.path, DEFAULTS.changed(clock=at(days=3))
            )
        )
    ) == [
        ("late.t", at(), at(days=3), 72, True),
        ("silent.t", at(days=1), at(days=2) + TICK, 24, False),
    ]


@pytest.fixture
def journey(warehouse):
    """Return a function that adds one visitor's events from (type, ID, minute, optional extra columns) tuples."""
    event_types = ("page_view", "page_ping", "link_click", "sign_up")
    warehouse.declare("web", *event_types)

    def add_events(*events, visitor="v"):
        default_columns = {"anonymous_id": visitor, "page_path": "/"}
        warehouse.add(
            "web_actions",
            *(
                warehouse.raw(
                    f"web.{event_type}",
                    event_id,
                    event=event_type,
                    timestamp=at(minute),
                    **(default_columns | dict(*extra_columns)),
                )
                for event_type, event_id, minute, *extra_columns in events
            ),
        )

    return add_events


def test_pings_are_attributed_to_latest_view_of_same_page(spark, warehouse, journey):
    journey(
        ("page_view", None, 0),
        ("page_view", "b", 0),
        ("page_view", "a", 0),
        ("page_view", "later", 40),
    )
    journey(("page_ping", "before", -1), ("page_ping", "at once", 0))
    journey(("page_ping", "just", 30), ("page_ping", "over", 31))
    journey(
        ("page_ping", "second view", 41.51),
        ("page_ping", "other page", 42, {"page_path": "/x"}),
    )
    engagement = collect_rows(
        analyze.page_view_engagement(spark, warehouse.path),
        "event_id",
        "pings",
        "engaged_seconds",
    )
    assert sorted(engagement, key=str) == [
        ("a", 2, 1800),
        ("b", 0, 0),
        ("later", 1, 90),
        (None, 0, 0),
    ]


def test_funnel_steps_are_strictly_ordered_and_attribution_window_is_enforced(
    spark, warehouse, journey
):
    email_campaign = {
        "context_campaign_source": "letter",
        "context_campaign_medium": "mail",
    }
    lookback_minutes = 30 * 1440
    journey(("page_view", "touch", 0, email_campaign), ("link_click", "c1", 1))
    journey(
        ("sign_up", "in time", lookback_minutes),
        ("sign_up", "late", lookback_minutes + 1),
    )
    journey(
        ("page_view", "v2", 0),
        ("link_click", "c2", 0),
        ("sign_up", "untouched", 1),
        visitor="hasty",
    )
    journey(
        ("page_view", "v3", 0, email_campaign), ("sign_up", "nobody", 1), visitor=""
    )
    assert set(collect_rows(analyze.signup_funnel(spark, warehouse.path))) == {
        ("mail", 1, 1, 1),
        (None, 1, 0, 0),
    }
    attributions = dict(
        collect_rows(
            analyze.signup_attribution(spark, warehouse.path),
            "event_id",
            "touch_event_id",
        )
    )
    assert attributions == {
        "in time": "touch",
        "late": None,
        "untouched": None,
        "nobody": None,
    }


def test_missing_user_ids_are_backfilled_from_same_device(spark, warehouse, journey):
    journey(("page_view", "before", 0), ("page_view", None, 3))
    journey(
        ("page_view", "z", 1, {"user_id": "z"}), ("page_view", "m", 1, {"user_id": "m"})
    )
    journey(
        ("page_view", "between", 1, {"user_id": ""}),
        ("page_view", "a", 2, {"user_id": "a"}),
    )
    journey(
        ("page_view", "no device", 3),
        ("page_view", "q", 3, {"user_id": "q"}),
        visitor="",
    )
    assert set(collect_rows(analyze.backfill_user_ids(spark, warehouse.path))) == {
        *((user, user, "own") for user in "zmaq"),
        ("before", "m", "later"),
        ("between", "m", "earlier"),
        (None, "a", "earlier"),
        ("no device", None, "none"),
    }
