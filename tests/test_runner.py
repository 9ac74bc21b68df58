import shutil
from dataclasses import replace

import pytest

from clickloom import Layout, Migration, SourceSelection, run_migration
from clickloom.jobs import maintain, migrate, validate
from clickloom.plans.migration import BASE_TABLE, FINAL_TABLE
from tests.support import NOON, make_df, collect_rows


@pytest.fixture
def migration(spark, warehouse, settings):
    warehouse.declare("web", "pages")
    warehouse.add(
        "web_pages", *(warehouse.raw("web.pages", event_id) for event_id in "aab")
    )
    return lambda **overrides: Migration(
        spark, warehouse.path, settings.changed(**overrides)
    )


def ids(df):
    return "".join(sorted(event_id for (event_id,) in collect_rows(df, "event_id")))


def test_failed_run_preserves_final_table_and_resumes_after_base_stage(
    migration, warehouse, monkeypatch
):
    run_migration(migration())
    warehouse.add("web_pages", warehouse.raw("web.pages", "c"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Migration, "build_final", lambda *_, **__: 1 / 0)
        run_migration(migration())
    assert ids(migration().table(FINAL_TABLE).read()) == "ab"

    assert ids(run_migration(migration()).final) == "abc"
    assert migration().table(BASE_TABLE).current.number == 2

    rerun = run_migration(migration())
    assert (ids(rerun.base), ids(rerun.final)) == ("aabc", "abc")
    assert migration().table(BASE_TABLE).current.number == 3


@pytest.mark.parametrize("change", ["new file", "new source", "none, but no resuming"])
def test_failed_run_restarts_when_inputs_change_or_resume_is_disabled(
    migration, warehouse, monkeypatch, change
):
    warehouse.add("web_pages", warehouse.raw("shop.pages", "c"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Migration, "build_final", lambda *_, **__: 1 / 0)
        run_migration(migration())
    if change == "new file":
        warehouse.add("web_pages", warehouse.raw("web.pages", "c"))
    if change == "new source":
        warehouse.declare("shop", "pages")
    has_changed = change.startswith("new")
    assert ids(run_migration(migration(), resume=has_changed).final) == (
        "abc" if has_changed else "ab"
    )
    assert migration().table(BASE_TABLE).current.number == 2


def test_stages_run_separately_and_downstream_steps_do_not_need_raw_tables(
    spark, migration, warehouse, settings
):
    assert run_migration(migration(), ["base"]).final is None
    assert not migration().table(FINAL_TABLE).exists
    shutil.rmtree(f"{warehouse.path}/web_pages.parquet")
    assert ids(run_migration(migration(), ["final"]).final) == "ab"
    volumes_df = validate.source_volumes(
        spark, warehouse.path, settings.changed(read_saved=True)
    )
    assert collect_rows(volumes_df) == [("web", 2, NOON, NOON)]


def test_final_stage_can_be_view_over_saved_base_table(spark, migration):
    run_migration(migration(), views=["final"])
    assert ids(spark.newSession().table("prod_final_events")) == "ab"
    assert (
        migration().table(BASE_TABLE).exists
        and not migration().table(FINAL_TABLE).exists
    )


def test_dev_row_cap_does_not_apply_to_jobs_reading_raw_rows(
    spark, migration, warehouse
):
    ramp_df = migrate.ramp_row_caps(
        spark, warehouse.path, migration(target="dev", dev_row_cap=1).settings, [2, 5]
    )
    assert sorted(collect_rows(ramp_df)) == [(2, "web", 2, 1, 1), (5, "web", 3, 2, 0)]


def test_dev_target_applies_row_cap_and_writes_separate_tables(
    spark, migration, warehouse, settings
):
    result_df = migrate.run_dev_migration(
        spark, warehouse.path, settings.changed(dev_row_cap=2)
    )
    assert collect_rows(result_df) == [("web.pages", 3, 2, True, 1)]
    assert (
        migration(target="dev").table(FINAL_TABLE).exists
        and not migration().table(FINAL_TABLE).exists
    )


def test_rejects_unknown_stages(migration):
    with pytest.raises(ValueError, match="middle"):
        run_migration(migration(), ["middle"])


@pytest.mark.parametrize("storage", ["orc", "json", "catalog"])
def test_reads_relations_from_separate_tables(
    spark, warehouse, settings, tmp_path, storage
):
    warehouse.declare("site", "pages", app_id="web")
    warehouse.declare("server", "joined")
    warehouse.declare("never_opened", "missing")
    warehouse.rename("%.pages", "page_view", 1)
    rule_tables = ("source_manifest", "rename_rules")
    tables = {
        (name,): spark.read.parquet(f"{warehouse.path}/{name}.parquet")
        for name in rule_tables
    }
    tables["site", "pages"] = make_df(
        spark, "id string, name string", [("a", "Home"), ("a", "Home")]
    )
    tables["server", "joined"] = make_df(
        spark, "ID string, EVENT string, USER_ID long", [("b", "joined", 7)]
    )
    location = "rules" if storage == "catalog" else str(tmp_path / storage)
    for name, df in tables.items():
        if storage == "catalog":
            database, table = (location, *name)[-2:]
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
            df.write.saveAsTable(f"{database}.{table}")
        else:
            df.write.save(f"{location}/{'/'.join(name)}.{storage}", storage)
    sources = SourceSelection(exclude=("never_opened",))
    per_relation_settings = settings.changed(
        layout=Layout(storage), contexts=(), sources=sources
    )
    final_df = Migration(spark, location, per_relation_settings).final_events()
    assert sorted(
        collect_rows(
            final_df, "event_id", "source_relation", "app_id", "event_name", "user_id"
        )
    ) == [
        ("a", "site.pages", "web", "page_view", None),
        ("b", "server.joined", "unknown", "joined", "7"),
    ]


def test_catalog_name_resolves_to_latest_final_table_version(
    spark, migration, warehouse
):
    spark.sql("CREATE DATABASE IF NOT EXISTS migrated")
    run_migration(migration(output_database="migrated"))
    warehouse.add("web_pages", warehouse.raw("web.pages", "c"))
    assert ids(spark.table("migrated.prod_final_events")) == "ab"
    run_migration(migration(output_database="migrated"))
    assert ids(spark.table("migrated.prod_final_events")) == "abc"


def test_uppercase_manifest_entries_require_case_insensitive_layout(
    migration, warehouse, settings
):
    warehouse.declare("SHOP", "PAGES", "Pages", app_id="store")
    warehouse.add("web_pages", warehouse.raw("shop.pages", "c"))
    assert ids(migration().plain_events()) == "ab"
    events_df = migration(
        layout=replace(settings.layout, manifest_in_any_case=True)
    ).plain_events()
    assert collect_rows(events_df.filter("event_id = 'c'"), "app_id") == [("store",)]


def test_rule_ids_are_optional(spark, migration, warehouse, settings):
    schema = "target_event string, source_pattern string, pattern_type string, priority int, is_active boolean"
    make_df(spark, schema, [("page_view", "%", "LIKE", 1, True)]).write.parquet(
        f"{warehouse.path}/plain.parquet"
    )
    events_df = migration(
        layout=replace(settings.layout, rename_rules="plain")
    ).plain_events()
    assert collect_rows(events_df, "event") == [("page_view",)] * 2


def test_reapplying_rules_updates_catalog_and_does_not_trigger_resume(
    spark, migration, warehouse
):
    spark.sql("CREATE DATABASE IF NOT EXISTS revised")
    catalog_migration = migration(output_database="revised")
    run_migration(catalog_migration)
    warehouse.rename("%", "page_view", 1)
    assert (
        maintain.reapply_changed_rules(
            spark, warehouse.path, catalog_migration.settings
        ).count()
        == 2
    )
    assert (
        collect_rows(spark.table("revised.prod_final_events"), "event")
        == [("page_view",)] * 2
    )
    warehouse.add("web_pages", warehouse.raw("web.pages", "c"))
    assert ids(run_migration(migration(output_database="revised")).final) == "abc"
