import json
from datetime import datetime
from decimal import Decimal

import pytest

from clickloom import DEFAULTS, Migration
from clickloom.jobs import enrich, migrate
from clickloom.operators.context_rules import static_rules
from clickloom.presets import PRODUCT_CONTEXT
from tests.support import collect_rows


def data_by_id(df, context_name, settings=DEFAULTS):
    contexts = collect_rows(df, "event_id", settings.context(context_name).column)
    assert len(contexts) == len(dict(contexts))
    return {
        event_id: json.loads(text)[0]["data"] if text != "[]" else None
        for event_id, text in contexts
    }


@pytest.mark.parametrize(
    ("try_all", "expected"),
    [
        (
            False,
            {
                "first": 1,
                "second": 0,
                "neither": 0,
                "no series": 3,
                "no show": None,
                "pattern": None,
                "equal": 4,
            },
        ),
        (
            True,
            {
                "first": 1,
                "second": 2,
                "neither": 0,
                "no series": None,
                "no show": 3,
                "pattern": 4,
                "equal": 4,
            },
        ),
    ],
)
def test_conditional_rules(spark, warehouse, try_all, expected):
    warehouse.declare("web", "menu", "nulls", "like")
    warehouse.static("WEB.MENU", "ui_element", "0")
    warehouse.static("web.menu", "ui_element", "9")
    warehouse.conditional(
        "web.menu", "ui_element", ("podcast_name", "=", "a"), "9", active=False
    )
    warehouse.conditional("web.menu", "ui_element", ("podcast_name", "=", "a"), "1")
    warehouse.conditional("web.menu", "ui_element", ("podcast_name", "=", "b"), None)
    warehouse.conditional(
        "web.menu", "ui_element", ("unknown_field", "IS NULL", None), "9"
    )
    warehouse.conditional("web.menu", "ui_element", ("podcast_name", "=", "b"), "2")
    warehouse.conditional(
        "web.nulls", "ui_element", ("podcast_name", "IS NULL", None), "3"
    )
    warehouse.conditional("web.like", "ui_element", ("podcast_name", "LIKE", "a%"), "4")
    warehouse.add(
        "web_actions",
        warehouse.raw("web.menu", "first", podcast_name="a"),
        warehouse.raw("web.menu", "second", series_name="b"),
        warehouse.raw("web.menu", "neither", podcast_name="A"),
        warehouse.raw("web.nulls", "no series", podcast_name="a"),
        warehouse.raw("web.nulls", "no show", resource_series="s"),
        warehouse.raw("web.like", "pattern", podcast_name="abc"),
        warehouse.raw("web.like", "equal", podcast_name="a%"),
    )
    result_df = enrich.attach_rule_contexts(
        spark, warehouse.path, DEFAULTS.changed(try_all_conditions=try_all)
    )
    assert data_by_id(result_df, "ui_element") == expected


def test_resource_context_requires_id_and_strips_brand_from_title(spark, warehouse):
    warehouse.declare("web", "pages", "fixed", "blank")
    warehouse.static("web.fixed", "resource", '{"resource_title":" Kept | Example"}')
    warehouse.static("web.blank", "resource", None)
    warehouse.static("web.blank", "resource", '{"never":"tried"}')
    warehouse.conditional(
        "web.pages",
        "resource",
        ("resource_series", "IS NULL", None),
        '{"never":"tried"}',
    )
    warehouse.add(
        "web_pages",
        warehouse.raw(
            "web.pages",
            "twice",
            resource_id="r",
            title=" A | Example | example\t| Example ",
        ),
        warehouse.raw("web.pages", "no id", title="A"),
        warehouse.raw("web.blank", "no title", resource_id=""),
        warehouse.raw("web.fixed", "fixed", resource_id="r"),
    )
    assert data_by_id(
        enrich.attach_resource_context(spark, warehouse.path), "resource"
    ) == {
        "twice": {"resource_id": "r", "resource_title": "A  | example\t"},
        "no id": None,
        "no title": {"resource_id": "", "resource_title": ""},
        "fixed": {"resource_title": " Kept | Example"},
    }


def test_standard_contexts_ignore_rules(spark, warehouse):
    warehouse.declare("app", "screens")
    warehouse.static("app.screens", "mobile_context", '{"never":"used"}')
    warehouse.add("ios_events", warehouse.raw("app.screens", "bare"))
    warehouse.add("ios_events", warehouse.raw("app.screens", "os", context_os_name=""))
    final_df = Migration(spark, warehouse.path).final_events()
    assert data_by_id(final_df, "mobile_context") == {
        "bare": None,
        "os": {"osType": ""},
    }


def test_custom_context_is_written_to_final_table(spark, warehouse, settings):
    warehouse.declare("shop", "orders")
    warehouse.add(
        "server_events",
        warehouse.raw("shop.orders", "a", item_name="Hoe", price=Decimal("12.50")),
    )
    settings = settings.with_contexts(PRODUCT_CONTEXT).changed(
        extra_columns=("load_id",)
    )
    final_df = migrate.build_final_events(spark, warehouse.path, settings)
    assert final_df.columns[-3:] == [
        "contexts_com_example_product_1",
        "source_relation",
        "load_id",
    ]
    assert data_by_id(final_df, "product", settings) == {
        "a": {"product_name": "Hoe", "product_price": "12.50"}
    }


def test_static_rules_support_variant_payloads(spark):
    rules_df = spark.sql(
        """SELECT 1L AS rule_id, 'a' AS table_schema, 'b' AS table_name, 'ui_element' AS context_type,
            parse_json('[{"name": "x", "action": "y"}]') AS context_data, true AS is_active"""
    )
    assert collect_rows(static_rules(rules_df), "payload") == [
        ('[{"action":"y","name":"x"}]',)
    ]


def test_child_tables_include_all_elements_for_any_json_type(spark, warehouse):
    payloads = {
        "mixed": '[{"a":"é😀"},{"a":"é😀"},"text",null,[1]]',
        "empty": "[]",
        "object": '{"a":1}',
        "scalar": "7",
    }
    warehouse.declare("web", *payloads)
    for table, payload in payloads.items():
        warehouse.static(f"web.{table}", "ui_element", payload)
    warehouse.add(
        "web_actions", *(warehouse.raw(f"web.{table}", table) for table in payloads)
    )
    elements_df = enrich.split_context_tables(spark, warehouse.path)
    assert sorted(
        collect_rows(elements_df, "event_id", "element_index", "element")
    ) == [
        *(
            ("mixed", index, text)
            for index, text in enumerate(
                ['{"a":"é😀"}', '{"a":"é😀"}', '"text"', "null", "[1]"]
            )
        ),
        ("object", 0, '{"a":1}'),
        ("scalar", 0, "7"),
    ]


def test_exported_documents_match_final_table(spark, warehouse):
    warehouse.declare("web", "pages")
    # Synthetic text containing JSON delimiters, to exercise escaping.
    special_chars = '"}\n{\\ \u2028é😀}'
    warehouse.add(
        "web_pages",
        warehouse.raw(
            "web.pages",
            special_chars,
            title=special_chars,
            resource_id="r",
            context_library_version="}",
            screen_width="3",
        ),
        warehouse.raw(
            "web.pages",
            None,
            timestamp=datetime(2024, 3, 10, 2, 30),
            browser_cookie_enabled=False,
        ),
    )
    events_by_id = {
        row["event_id"]: row
        for row in Migration(spark, warehouse.path).final_events().toArrow().to_pylist()
    }
    documents = dict(
        collect_rows(migrate.export_event_documents(spark, warehouse.path))
    )
    assert documents.keys() == events_by_id.keys()
    for event_id, event in events_by_id.items():
        fields = {
            name: value
            for name, value in event.items()
            if value is not None and value != "[]"
        }
        fields |= {
            name: json.loads(value)
            for name, value in fields.items()
            if name.startswith("contexts_")
        }
        fields |= {
            name: f"{value:%Y-%m-%dT%H:%M:%S.%f}Z"
            for name, value in fields.items()
            if "tstamp" in name
        }
        assert documents[event_id] == json.dumps(
            fields, sort_keys=True, ensure_ascii=False, separators=(",", ":")
        )
