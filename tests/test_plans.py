"""Test physical plan properties that affect scalability, such as shuffles, pruning and predicate pushdown."""

import re

import pytest

from clickloom import DEFAULTS, Layout, Migration, SourceSelection, TimeRange
from clickloom.jobs import analyze, migrate, validate
from clickloom.plans.incremental import merge_load, find_key_conflicts
from clickloom.plans.release import base_by_source
from tests.support import at, make_df, collect_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_build_base_does_not_shuffle(spark, tiny_tables, plan_of):
    assert not re.search(
        r"\bExchange", plan_of(Migration(spark, tiny_tables).build_base())
    )


@pytest.mark.parametrize("generous", [False, True])
def test_events_are_partially_deduplicated_before_single_shuffle(
    spark, tiny_tables, plan_of, generous
):
    settings = DEFAULTS.changed(keep_null_ids=generous, try_all_conditions=generous)
    plan = plan_of(Migration(spark, tiny_tables, settings).final_events())
    assert len(re.findall(r"\bExchange", plan)) == 1
    assert re.search(
        r"Exchange hashpartitioning\(event_id.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert not re.search("Python|NestedLoop|Cartesian|SortMergeJoin", plan)


def test_report_prunes_unused_raw_columns(spark, tiny_tables, plan_of):
    schemas = re.findall(
        r"ReadSchema: (.*)",
        plan_of(validate.source_volumes(spark, tiny_tables), "formatted"),
    )
    assert set(re.findall(r"(\w+):", " ".join(schemas))) == {
        "load_id",
        "table_schema",
        "table_name",
        "id",
        "timestamp",
    }


def test_time_range_filter_is_pushed_down_to_every_scan(spark, tiny_tables, plan_of):
    final_df = Migration(
        spark, tiny_tables, DEFAULTS.changed(time_range=TimeRange(end=at()))
    ).final_events()
    assert (
        len(
            re.findall(
                r"PushedFilters: .*LessThan\(timestamp", plan_of(final_df, "formatted")
            )
        )
        == 6
    )


def test_sessionization_preaggregates_events_before_shuffling_by_visitor(
    spark, tiny_tables, plan_of
):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)",
        plan_of(analyze.sessionize_events(spark, tiny_tables)),
    )
    assert [
        key.count("#") for key in shuffle_keys if key.startswith("domain_userid")
    ] == [1, 2]


def test_date_and_source_filter_prunes_partitions(spark, warehouse, settings, plan_of):
    warehouse.declare("web", "pages")
    times = (at(), at(days=1), None)
    warehouse.add(
        "web_pages",
        *(warehouse.raw("web.pages", str(time), timestamp=time) for time in times),
    )
    for _ in range(2):
        counts_df = migrate.write_clustered_events(spark, warehouse.path, settings)
    assert collect_rows(counts_df, "event_count") == [(1,)] * 3
    stored_df = (
        Migration(spark, warehouse.path, settings).table("clustered_events").read()
    )
    filtered_df = stored_df.filter(
        "event_date = DATE '2024-12-10' AND source_schema = 'web'"
    )
    plan = plan_of(filtered_df, "formatted")
    assert re.search(
        r"PartitionFilters: .*event_date.* = 2024-12-10.*source_schema.* = web", plan
    )
    assert (
        "/event_date=2024-12-10/source_schema=web/"
        in filtered_df.selectExpr("input_file_name()").first()[0]
    )


@pytest.mark.parametrize(
    "job",
    [validate.ui_context_sample, validate.email_context_sample, validate.daily_quality],
)
def test_top_n_queries_avoid_global_sort(spark, tiny_tables, plan_of, job):
    plan = plan_of(job(spark, tiny_tables))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_stored_ids_are_not_shuffled_and_old_partitions_are_pruned(
    spark, warehouse, settings, plan_of
):
    warehouse.declare("web", "pages")
    warehouse.add(
        "web_pages", *(warehouse.raw("web.pages", event_id) for event_id in "abcd")
    )
    migration = Migration(spark, warehouse.path, settings)
    base_df = migration.build_base()
    table = migration.final_table()
    for load_number in range(2):
        merge_load(
            migration,
            table,
            base_df.filter(f"load_id % 2 = {load_number}"),
            load_number,
        )
    plan = plan_of(find_key_conflicts(migration, table, base_df))
    stored_side_match = re.search(
        r"ShuffledHashJoin \[stored_key.*?Bucketed: true", plan, re.DOTALL
    )
    assert stored_side_match and "Exchange" not in stored_side_match[0]
    quality_df = validate.daily_quality(
        spark, warehouse.path, settings.changed(read_saved=True)
    )
    assert re.search(
        r"PartitionFilters: .*event_date.* >= 2025-01-02",
        plan_of(quality_df, "formatted"),
    )


def test_unselected_source_partitions_are_pruned(spark, warehouse, settings, plan_of):
    for source in ("web", "shop"):
        warehouse.declare(source, "pages", included=source == "web")
    rows = [("a", "WEB", "pages"), ("b", "shop", "pages")]
    raw_df = make_df(spark, "id string, table_schema string, table_name string", rows)
    raw_df.write.partitionBy("table_schema").parquet(
        f"{warehouse.path}/stacked.parquet"
    )
    migration = Migration(
        spark, warehouse.path, settings.changed(layout=Layout(raw_tables=("stacked",)))
    )
    assert re.search(
        r"PartitionFilters: .*lower\(table_schema.*web",
        plan_of(migration.build_base(), "formatted"),
    )
    assert collect_rows(migration.build_base(), "event_id") == [("a",)]
    with base_by_source(migration, [SourceSelection()]) as read_base:
        shop_df = read_base(SourceSelection(include=("shop",)))
        assert re.search(
            r"PartitionFilters: .*source_folder.* = shop", plan_of(shop_df, "formatted")
        )
        assert collect_rows(shop_df, "event_id") == [
            ("b",)
        ] and "stacked" not in " ".join(shop_df.inputFiles())
