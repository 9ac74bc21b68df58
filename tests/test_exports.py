from collections import Counter
from datetime import datetime

from clickloom import DEFAULTS, Migration
from clickloom.jobs import maintain
from clickloom.sources.exports import discover_schema, parse_lines, read_export_folders
from tests.support import row_multiset, make_df, collect_rows

VALID_LINE = '{"id":"a","received_at":"2024-12-01T08:30:00Z"}'

# Expected status for each synthetic input line. Most are intentionally invalid.
STATUSES = {
    VALID_LINE: "ok",
    f"  {VALID_LINE}\t": "ok",
    '{"ID":0,"Received_At":"2024-02-29T23:59:59.123456Z"}': "ok",
    '{"id":null,"ID":"b","id":"c","received_at":"2024-12-01T08:30:00Z"}': "ok",
    **dict.fromkeys(
        [
            "",
            "null",
            "[]",
            f"[{VALID_LINE}]",
            '"text"',
            VALID_LINE[:-1],
            VALID_LINE.replace('"', "'"),
        ],
        "not_json",
    ),
    **dict.fromkeys(
        [
            VALID_LINE + VALID_LINE,
            f"{VALID_LINE},{VALID_LINE}",
            f"{VALID_LINE},{VALID_LINE}]",
            f"{VALID_LINE} x",
            '{"id":NaN}',
        ],
        "not_json",
    ),
    **dict.fromkeys(
        ["{1:2}", '{"id":01}', '{"id":1.}', '{"id":--1}', '{"id":"a 1,}'], "not_json"
    ),
    **dict.fromkeys(
        ["{}", '{"id":""}', '{"id":null}', f'{{"nested":{VALID_LINE}}}'], "no_id"
    ),
    '{"id":"a"}': "bad_time",
    '{"id":"a","received_at":1733041800}': "bad_time",
    VALID_LINE.replace("12-01", "02-30"): "bad_time",
    VALID_LINE.replace("T08", "T24"): "bad_time",
    VALID_LINE.replace("Z", ""): "bad_time",
    VALID_LINE.replace("Z", ".1234567Z"): "bad_time",
}


def export_folder(tmp_path, lines):
    folder = tmp_path / "exports" / "Blog.Pages"
    folder.mkdir(parents=True)
    (folder / "part.jsonl").write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(folder.parent)


def test_ingestion_accepts_or_quarantines_each_line_idempotently(
    spark, tmp_path, settings
):
    export_dir = export_folder(tmp_path, [*STATUSES, VALID_LINE])
    for _ in range(2):
        result_df = maintain.ingest_export_files(spark, export_dir, settings)
    expected = Counter(("blog.pages", status) for status in [*STATUSES.values(), "ok"])
    assert row_multiset(result_df, "source_relation", "status") == expected
    quarantine_df = (
        Migration(spark, export_dir, settings).table("export_quarantine").read()
    )
    assert dict(collect_rows(quarantine_df, "line_text", "status")) == {
        line: status for line, status in STATUSES.items() if status != "ok"
    }


def test_accepted_lines_conform_to_base_schema(spark, tmp_path, settings):
    extra_fields = '"user_id":null,"USERID":50,"name":{"b": [1, true]},"timestamp":"soon","screen_width":"1366","title":"é\\n"'
    export_dir = export_folder(
        tmp_path,
        [
            f'{VALID_LINE[:-1]},{extra_fields},"screen_height":7.5,"browser_cookie_enabled":true}}'
        ],
    )
    maintain.ingest_export_files(spark, export_dir, settings)
    accepted_df = (
        Migration(spark, export_dir, settings).table("exported_base_events").read()
    )
    (row,) = accepted_df.drop("load_id").toArrow().to_pylist()
    assert {
        name: value for name, value in row.items() if value not in (None, "{}")
    } == {
        "source_relation": "blog.pages",
        "event_id": "a",
        "user_id": "50",
        "collector_tstamp": datetime(2024, 12, 1, 8, 30),
        "br_cookies": True,
        "dvce_screenwidth": 1366,
        "page_title": "é\n",
        "event_name": '{"b":[1,true]}',
        "resource_data": '{"resource_title":"é\\n"}',
    }


def test_schema_drift_is_flagged_only_between_non_null_types(spark):
    lines = [
        '{"a":1,"A":2.5,"b":null,"c":{"d":[]}}',
        '{"a":"1","b":[{}]}',
        "{}",
        '{"a":',
        "[]",
    ]
    lines_df = make_df(
        spark,
        "source_relation string, line_text string",
        [("r", line) for line in lines],
    )
    assert sorted(collect_rows(discover_schema(lines_df).drop("source_relation"))) == [
        ("a", "number", 1, 3, True),
        ("a", "string", 1, 3, True),
        ("b", "array", 1, 3, False),
        ("b", "null", 1, 3, False),
        ("c", "object", 1, 3, False),
    ]


def test_source_relation_is_read_from_spark_partition_directories(spark, tmp_path):
    lines = [("blog.a b+c%/d", VALID_LINE)]
    lines_df = make_df(spark, "source_relation string, line_text string", lines)
    lines_df.write.partitionBy("source_relation").text(str(tmp_path / "full"))
    lines_df.filter("false").write.partitionBy("source_relation").text(
        str(tmp_path / "empty")
    )
    assert collect_rows(read_export_folders(spark, str(tmp_path / "full"))) == lines
    assert collect_rows(read_export_folders(spark, str(tmp_path / "empty"))) == []


def test_numeric_literals_are_preserved_at_any_nesting_depth(spark):
    fields = '"id":12345678901234567890.5,"user_id":5000002445.0,"name":[-1E+400, {"a:":"\\"1,", "":0.10}],"url":":7:"'
    line = f'{{{fields},"received_at":"2024-12-01T08:30:00Z"}}'
    parsed_df = parse_lines(
        make_df(spark, "source_relation string, line_text string", [("r.t", line)]),
        DEFAULTS,
    )
    assert collect_rows(parsed_df, "id", "user_id", "name", "url") == [
        (
            "12345678901234567890.5",
            "5000002445.0",
            '[-1E+400,{"a:":"\\"1,","":0.10}]',
            ":7:",
        )
    ]


def test_schema_discovery_allows_duplicate_nested_keys_and_infers_quoted_values_as_strings(
    spark,
):
    line = '{"a":{"k":1,"k":2},"b":"true","c":false,"d":"[1]","e":"%s"}' % (
        "\\n" * 50_000
    )
    schema_df = discover_schema(
        make_df(spark, "source_relation string, line_text string", [("r", line)])
    )
    expected_types = {
        "a": "object",
        "b": "string",
        "c": "boolean",
        "d": "string",
        "e": "string",
    }
    assert dict(collect_rows(schema_df, "key_name", "json_type")) == expected_types
