from datetime import UTC, datetime

import pytest

from clickloom import DEFAULTS, Field
from clickloom.operators.conform import conform, objects_as_json
from tests.support import make_df, collect_rows


def raw(spark, schema, *rows):
    return make_df(
        spark,
        f"table_schema string, table_name string, {schema}",
        [("Web", "PAGES", *row) for row in rows],
    )


def test_field_coalesces_source_columns_and_preserves_empty_strings(spark):
    raw_df = raw(
        spark,
        "userid string, user_id string",
        ("b", "a"),
        ("b", ""),
        ("b", None),
        (None, None),
    )
    base_df = conform([raw_df], DEFAULTS)
    assert collect_rows(base_df, "source_relation", "user_id", "page_url") == [
        ("web.pages", user_id, None) for user_id in ("a", "", "b", None)
    ]
    assert dict(base_df.dtypes).items() >= {
        (field.name, field.data_type) for field in DEFAULTS.fields
    }


def test_column_matching_ignores_case_and_supports_special_characters(spark):
    settings = DEFAULTS.with_fields(Field("page_title", ("Page.Title ",)))
    raw_df = raw(spark, "ID string, `page.title ` string", ("e1", "Home"))
    assert collect_rows(conform([raw_df], settings), "event_id", "page_title") == [
        ("e1", "Home")
    ]


def test_source_column_can_map_to_multiple_fields(spark):
    raw_df = raw(spark, "context_campaign_amp_medium string", ("mail",))
    assert collect_rows(conform([raw_df], DEFAULTS), "mkt_medium", "mkt_campaign") == [
        ("mail", "mail")
    ]


def test_invalid_int32_size_falls_back_to_next_column(spark):
    sizes = [
        (None, " 412 "),
        (2**31, "+412"),
        (None, "412.0"),
        (None, "412px"),
        (None, ""),
        (390, "412"),
    ]
    string_df = raw(spark, "context_screen_width long, screen_width string", *sizes)
    double_df = raw(spark, "screen_width double", (412.0,), (412.5,), (float("nan"),))
    widths = [
        width
        for (width,) in collect_rows(
            conform([string_df, double_df], DEFAULTS), "dvce_screenwidth"
        )
    ]
    assert widths == [412, 412, None, None, None, 390, 412, None, None]


def test_columns_with_type_drift_are_cast_to_field_type(spark):
    timestamp = datetime(2024, 3, 10, 2, 30)
    raw_dfs = [
        raw(
            spark,
            "user_id long, received_at timestamp",
            (5000002445, timestamp.replace(tzinfo=UTC)),
        ),
        raw(
            spark,
            "user_id double, received_at string",
            (5000002445.0, "2024-03-10 02:30:00"),
        ),
        raw(
            spark,
            "user_id string, received_at string",
            ("5000002445", "2024-03-10T04:30:00+02:00"),
        ),
    ]
    assert (
        collect_rows(conform(raw_dfs, DEFAULTS), "user_id", "collector_tstamp")
        == [("5000002445", timestamp)] * 3
    )


def test_objects_serialize_to_compact_sorted_json_without_nulls(spark):
    raw_df = raw(
        spark,
        "context_app_version string, context_app_build long",
        ('é"😀\\', 7),
        ("", None),
        (None, None),
    )
    assert collect_rows(
        objects_as_json(conform([raw_df], DEFAULTS), DEFAULTS),
        "mobile_application_data",
    ) == [
        (r'{"build":"7","version":"é\"😀\\"}',),
        ('{"version":""}',),
        ("{}",),
    ]


def test_unmapped_columns_are_kept_unless_they_collide_with_base_columns(spark):
    raw_dfs = [
        raw(spark, "slot long, app_id string, score double", (3, "store link", 0.5)),
        raw(spark, "SLOT string, tags struct<`a b`: int>", ("top", {"a b": 1})),
    ]
    wide_df = conform(raw_dfs, DEFAULTS.changed(keep_unmapped=True))
    assert wide_df.columns == [
        *conform(raw_dfs, DEFAULTS).columns,
        "slot",
        "score",
        "tags",
    ]
    assert collect_rows(wide_df, "app_id", "slot", "score", "tags") == [
        (None, "3", 0.5, None),
        (None, "top", None, {"a b": 1}),
    ]


def test_generated_load_id_is_shared_only_by_duplicate_rows(spark):
    raw_df = raw(spark, "id string, url string", ("a", None), ("a", None), (None, "a"))
    original, duplicate, distinct = collect_rows(conform([raw_df], DEFAULTS), "load_id")
    assert original == duplicate != distinct


def test_empty_table_list_raises_value_error():
    with pytest.raises(ValueError, match="No table"):
        conform([], DEFAULTS)
