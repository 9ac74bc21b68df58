"""Test outputs for downstream consumers: catalog tables, views, child tables, nested contexts and exported files."""

import json
from uuid import uuid4

import pytest

from clickloom import Migration, TimeRange, run_migration
from clickloom.jobs import audit, enrich, maintain, migrate, validate
from tests.support import NOON, at, row_multiset, make_df, collect_rows

UI = "contexts_com_example_ui_element_1"


@pytest.fixture
def named(spark, warehouse, settings):
    """Add two duplicated events, one with a null ID, and return settings that register tables in a new database."""
    warehouse.declare("web", "pages")
    warehouse.static("web.pages", "ui_element", '[{"name":"menu"},{"name":"é"}]')
    rows = [
        warehouse.raw("web.pages", event_id, resource_id="r")
        for event_id in ("a", "a", None, None)
    ]
    warehouse.add("web_pages", *rows)
    database = f"db_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    return settings.changed(output_database=database)


def read_table_by_name(spark, settings, table):
    return spark.newSession().sql(
        f"SELECT * FROM {settings.output_database}.prod_{table}"
    )


@pytest.mark.parametrize("generous", [False, True])
def test_views_reflect_raw_data_until_switched_back_to_tables(
    spark, warehouse, named, generous
):
    named = named.changed(keep_null_ids=generous, try_all_conditions=generous)
    for _ in range(2):
        migrate.switch_to_views(spark, warehouse.path, named)
    warehouse.add(
        "web_pages", warehouse.raw("web.pages", "b"), warehouse.raw("stray.pages", "c")
    )
    migration = Migration(spark, warehouse.path, named)
    assert not migration.final_table().exists
    view_results = [
        row_multiset(read_table_by_name(spark, named, table))
        for table in ("base_events", "final_events")
    ]

    migrate.switch_to_views(spark, warehouse.path, named, back=True)
    warehouse.add("web_pages", warehouse.raw("web.pages", "too late"))
    assert [
        row_multiset(read_table_by_name(spark, named, table))
        for table in ("base_events", "final_events")
    ] == view_results
    assert [rows.total() for rows in view_results] == [5, 3 + generous]


def test_sql_queries_reflect_rule_change_and_rollback(spark, warehouse, named):
    run_migration(Migration(spark, warehouse.path, named))
    warehouse.rename("%", "page_view", 1)
    assert maintain.reapply_changed_rules(spark, warehouse.path, named).count() == 2
    assert (
        collect_rows(read_table_by_name(spark, named, "final_events"), "event")
        == [("page_view",)] * 2
    )
    Migration(
        spark, warehouse.path, named.changed(output_database=None)
    ).final_table().roll_back()
    assert (
        collect_rows(read_table_by_name(spark, named, "final_events"), "event")
        == [("unstruct",)] * 2
    )


def test_every_context_has_a_child_table_even_if_it_is_empty(spark, warehouse, named):
    enrich.split_context_tables(spark, warehouse.path, named)
    row_counts = {
        context.name: read_table_by_name(
            spark, named, f"context_{context.name}"
        ).count()
        for context in named.contexts
    }
    assert row_counts == {
        "mobile_context": 0,
        "mobile_application": 0,
        "ui_element": 4,
        "email_list": 0,
        "resource": 2,
    }


def test_nested_context_fields_are_queryable_by_path(spark, warehouse, named):
    enrich.publish_nested_contexts(spark, warehouse.path, named)
    nested_df = read_table_by_name(spark, named, "nested_events")
    assert (
        collect_rows(nested_df, f"get({UI}, 0).data:[1].name::string") == [("é",)] * 2
    )
    final_df = read_table_by_name(spark, named, "final_events")
    assert nested_df.columns == final_df.columns
    for context in named.contexts:
        context_json = nested_df.selectExpr(f"to_json({context.column})").first()[0]
        assert json.loads(context_json) == json.loads(final_df.first()[context.column])


def test_repeated_exports_do_not_duplicate_events(spark, warehouse, named):
    for _ in range(3):
        migrate.export_event_documents(spark, warehouse.path, named)
    lines = collect_rows(
        spark.read.text(
            f"{named.output_dir}/prod/event_documents", recursiveFileLookup=True
        )
    )
    assert sorted(json.loads(line).get("event_id", "") for (line,) in lines) == [
        "",
        "a",
    ]


@pytest.mark.parametrize(
    ("changes", "events"),
    [
        ({"time_range": TimeRange(end=at(days=1))}, 2),
        ({"keep_null_ids": True}, 4),
        ({"target": "dev", "dev_row_cap": 2}, 1),
    ],
)
def test_release_check_counts_match_saved_table(
    spark, warehouse, named, changes, events
):
    def get_reported_counts():
        metrics_df = validate.acceptance_metrics(spark, warehouse.path, settings)
        ((raw_count, skipped_count, final_count, *dropped_counts),) = collect_rows(
            audit.row_count_reconciliation(spark, warehouse.path, settings).drop(
                "source_relation", "status"
            )
        )
        assert raw_count == 5 and min(skipped_count, *dropped_counts) >= 0
        return metrics_df.first().final_events, final_count

    warehouse.add(
        "web_pages", warehouse.raw("web.pages", "later", timestamp=at(days=2))
    )
    settings = named.changed(**changes)
    if settings.target == "prod":
        assert get_reported_counts() == (events, events)
    assert (
        run_migration(Migration(spark, warehouse.path, settings)).final.count()
        == events
    )
    assert get_reported_counts() == (events, events)


def test_validation_results_are_saved_before_schema_errors_are_raised(
    spark, warehouse, named
):
    migration = Migration(spark, warehouse.path, named)
    invalid_schema_df = migration.final_events().selectExpr(
        f"* EXCEPT (br_cookies, {UI})", "'yes' AS br_cookies"
    )
    migration.table("final_events").replace(invalid_schema_df)
    with pytest.raises(
        ValueError, match=f"br_cookies should be boolean but is string; {UI} .* missing"
    ):
        validate.validate_migration(
            spark, warehouse.path, named.changed(read_saved=True)
        )
    check_results = {
        name: result
        for name, *result in collect_rows(migration.table("validation_verdicts").read())
    }
    assert len(check_results) == 9
    assert (check_results["null_id"], check_results["bad_email"]) == (
        [1, 2, False],
        [0, 2, True],
    )
    assert check_results["bad_ui"] == [None, 2, False]


def test_relation_tables_are_discovered_from_manifest(
    spark, warehouse, settings, tmp_path, caplog
):
    def write_table(name, schema, rows):
        make_df(spark, schema, rows).write.parquet(f"{archive_path}/{name}.parquet")

    archive_path = str(tmp_path / "archive")
    warehouse.rename("site.pages", "page_view", 1)
    write_table(
        "source_manifest", "source_name string, app_id string", [("site", "web")]
    )
    manifest_rows = [
        ("label", "ARCHIVE", "SITE", True, ["PAGES", "pages", "Forms", "GONE", None]),
        ("other label", "ARCHIVE", "site", False, ["pages", "broken"]),
        ("elsewhere", "archive", "site", True, ["broken"]),
    ]
    name_columns_ddl = "source_name string, database_name string, schema_name string"
    write_table(
        "relation_manifest",
        f"{name_columns_ddl}, included boolean, table_names array<string>",
        manifest_rows,
    )
    page_rows = [
        (2, NOON, "a", "second"),
        (1, at(5), "a", "first"),
        (1, at(5), "a", "first"),
    ]
    write_table(
        "site__pages",
        "load_id long, received_at timestamp_ntz, ID string, NAME string",
        page_rows,
    )
    form_rows = [(at(minute), "b", f"minute {minute}") for minute in (7, 3, 9, 5)]
    write_table(
        "site__forms",
        "received_at timestamp_ntz, Id string, Event string",
        [*form_rows, (NOON, "a", "copy")],
    )
    # Write a corrupt Parquet file to verify that unselected tables are never read.
    (tmp_path / "archive" / "site__broken.parquet").write_text("not Parquet")

    final_df = migrate.migrate_relation_tables(
        spark, archive_path, settings, rules_location=warehouse.path
    )
    assert sorted(
        collect_rows(
            final_df,
            "event_id",
            "source_relation",
            "app_id",
            "original_event_name",
            "event",
        )
    ) == [
        ("a", "site.pages", "web", "first", "page_view"),
        ("b", "site.forms", "web", "minute 3", "unstruct"),
    ]
    assert caplog.text.count("site__gone is declared but absent") == 1
    assert (
        Migration(spark, archive_path, settings).table("base_events").read().count()
        == 8
    )
    assert migrate.migrate_relation_tables(
        spark, archive_path, settings, "NOWHERE", warehouse.path
    ).isEmpty()
