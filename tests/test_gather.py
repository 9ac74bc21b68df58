"""Test that jobs writing full event rows shuffle them only once and still deduplicate correctly."""

import gzip
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from clickloom import Migration, SourceSelection
from clickloom.jobs import enrich, maintain, migrate
from clickloom.operators import gather
from clickloom.operators.nested import nest_contexts, payload_members
from clickloom.plans import incremental
from clickloom.session import splits_of_at_most
from clickloom.sinks.documents import to_documents
from clickloom.sinks.scratch import Scratch
from clickloom.sinks.tables import SavedTable
from tests.support import at, row_multiset, collect_rows


@pytest.fixture
def scattered(warehouse, monkeypatch):
    """Return a warehouse spanning several tasks, with duplicates on different or null dates and null-ID skew."""
    monkeypatch.setattr(gather, "ROWS_PER_TASK", 8)
    monkeypatch.setattr(gather, "CROWD", 4)
    for source in ("web", "shop"):
        warehouse.declare(source, "pages")
    warehouse.rename("web.pages", "page_view", 2)
    timestamps = [at(days=2), at(), None, at(days=1), at(5)]
    for offset, source in enumerate(("shop", "web")):
        rows = [
            warehouse.raw(
                f"{source}.pages",
                event_id,
                timestamp=timestamps[(index + offset) % 5],
                title=f"{source} {index}",
            )
            for index, event_id in enumerate([*"aabcd", source, source, *[None] * 6])
        ]
        warehouse.add("web_pages", *rows, rows[0], rows[-1])
    return warehouse


@pytest.fixture
def wide_shuffles(monkeypatch, capsys):
    """Record the full-row shuffles in the physical plans of all subsequent writes."""
    shuffles = []

    def track_shuffles(write):
        def explain_and_write(writer, *args, **kwargs):
            writer._df.explain("formatted")
            shuffles.extend(
                re.findall(r"\) Exchange\nInput.*useragent", capsys.readouterr().out)
            )
            return write(writer, *args, **kwargs)

        return explain_and_write

    for method_name in ("parquet", "text", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter,
            method_name,
            track_shuffles(getattr(DataFrameWriter, method_name)),
        )
    return shuffles


def test_rollout_shuffles_rows_once_across_all_stages(
    spark, scattered, settings, wide_shuffles
):
    stages = {"shop": SourceSelection(include=("shop",)), "all": SourceSelection()}
    counts_df = migrate.rollout_sources_in_stages(
        spark, scattered.path, settings, stages
    )
    assert collect_rows(counts_df, "total_rows", "unique_sources") == [(6, 1), (7, 2)]
    assert len(wide_shuffles) == 1
    migration = Migration(spark, scattered.path, settings)
    table = migration.final_table()
    assert row_multiset(table.read()) == row_multiset(migration.final_events())
    table.roll_back()
    assert row_multiset(table.read()) == row_multiset(
        migration.build_final(migration.build_base(stages["shop"]))
    )


def test_tasks_stay_within_row_limit_despite_date_and_id_skew(spark, monkeypatch):
    monkeypatch.setattr(gather, "ROWS_PER_TASK", 5000)
    event_id_expr = "if(id % 3 = 0, 'none', string(id)) AS event_id"
    timestamp_expr = "TIMESTAMP_NTZ '2024-12-10 12:00:00' AS derived_tstamp"
    base_df = spark.range(45_000).selectExpr(
        event_id_expr, "'web.pages' AS source_relation", "id AS load_id", timestamp_expr
    )
    with Scratch(spark) as scratch:
        colocated_df, num_tasks = gather.colocate_duplicates(
            base_df, "event_id", gather.estimate_bytes_per_day(base_df), scratch
        )
        rows_per_task = row_multiset(colocated_df, gather.COPY_TASK)
    assert (
        len(rows_per_task) == num_tasks == 9
        and rows_per_task.total() == 30_001
        and max(rows_per_task.values()) <= 5000
    )


def test_documents_are_exported_as_gzipped_json_lines(
    spark, scattered, settings, wide_shuffles
):
    result_df = migrate.export_event_documents(spark, scattered.path, settings)
    files = Path(settings.output_dir, "prod", "event_documents").glob("part-*")
    lines = [
        (line,)
        for file in files
        for line in gzip.decompress(file.read_bytes()).decode().splitlines()
    ]
    expected_df = to_documents(
        Migration(spark, scattered.path, settings).final_events(), settings
    )
    assert (
        sorted(lines)
        == sorted(collect_rows(expected_df))
        == sorted(collect_rows(result_df, "document"))
    )
    assert len(lines) == 7 and len(wide_shuffles) == 1


def test_clustered_events_are_shuffled_once(spark, scattered, settings, wide_shuffles):
    counts_df = migrate.write_clustered_events(spark, scattered.path, settings)
    assert (
        collect_rows(counts_df, "sum(event_count)") == [(7,)]
        and len(wide_shuffles) == 1
    )


@pytest.mark.parametrize("keep_null_ids", [False, True])
def test_merge_load_shuffles_once_per_load(
    spark, scattered, settings, wide_shuffles, keep_null_ids
):
    migration = Migration(
        spark, scattered.path, settings.changed(keep_null_ids=keep_null_ids)
    )
    base_df = migration.build_base()
    table = migration.final_table()
    for load_number, source in enumerate(("shop", "web", "web"), start=1):
        incremental.merge_load(
            migration,
            table,
            base_df.filter(f"source_relation = '{source}.pages'"),
            load_number,
        )
    assert len(wide_shuffles) == 3 and len(table.part_names) == 2
    assert row_multiset(table.read()) == row_multiset(migration.final_events())
    load_ranges = collect_rows(
        table.read_stored().filter("event_id IS NOT NULL"),
        "event_id",
        "first_load",
        "last_load",
    )
    assert sorted(load_ranges) == [
        *((event_id, 1, 2) for event_id in "abcd"),
        ("shop", 1, 1),
        ("web", 2, 2),
    ]


def test_append_load_shuffles_once_per_load(spark, scattered, settings, wide_shuffles):
    tied_rows = (
        scattered.raw("web.pages", "tied", load_id=None, timestamp=at(days=day))
        for day in (2, 0, 1)
    )
    scattered.add("web_pages", *tied_rows)
    migration = Migration(spark, scattered.path, settings)
    base_df = migration.build_base()
    table = migration.final_table()
    shop_df, web_df = (
        base_df.filter(f"source_relation = '{source}.pages'")
        for source in ("shop", "web")
    )
    for load_number, load_df in enumerate((shop_df, web_df, web_df), start=1):
        incremental.append_load(migration, table, load_df, load_number)
    assert len(wide_shuffles) == 3 and len(table.part_names) == 2
    appended_df = migration.build_final(web_df).filter("event_id = 'web'")
    assert row_multiset(table.read(where="NOT event_id <=> 'tied'")) == row_multiset(
        migration.build_final(shop_df)
    ) + row_multiset(appended_df)
    assert collect_rows(table.read(where="event_id = 'tied'"), "derived_tstamp") == [
        (at(),)
    ]


def test_reapplying_rules_shuffles_table_and_changes_once_each(
    spark, scattered, settings, wide_shuffles
):
    scattered.rename("shop.pages", "page_ping", 1, active=None)
    changes_df = maintain.reapply_changed_rules(spark, scattered.path, settings)
    assert row_multiset(changes_df, "event_id", "new_relation") == {
        (event_id, "shop.pages"): 1 for event_id in (*"abcd", "shop", None)
    }
    assert len(wide_shuffles) == 2
    draft_migration = Migration(
        spark, scattered.path, settings.changed(use_draft_rules=True)
    )
    assert row_multiset(draft_migration.final_table().read()) == row_multiset(
        draft_migration.final_events()
    )


def test_nested_events_are_shuffled_once_and_zstd_compressed(
    spark, scattered, settings, wide_shuffles
):
    scattered.static("web.pages", "ui_element", '[{"name":"menu"}]')
    payload_fields_df = enrich.publish_nested_contexts(spark, scattered.path, settings)
    assert (
        row_multiset(payload_fields_df, "ui_name") == {("menu",): 6, (None,): 1}
        and len(wide_shuffles) == 1
    )
    files = Path(settings.output_dir, "prod", "nested_events").rglob("part-*")
    assert {file.suffixes[-2] for file in files} == {".zstd"}


@pytest.mark.parametrize("keep_null_ids", [False, True])
def test_final_table_is_partitioned_by_date_with_one_shuffle(
    spark, scattered, settings, wide_shuffles, keep_null_ids
):
    settings = settings.changed(keep_null_ids=keep_null_ids)
    final_df = migrate.build_final_events(spark, scattered.path, settings)
    assert len(wide_shuffles) == 1
    assert row_multiset(final_df) == row_multiset(
        Migration(spark, scattered.path, settings).final_events()
    )
    date_file_pairs = collect_rows(
        final_df.filter("derived_tstamp IS NOT NULL"),
        "to_date(derived_tstamp)",
        "input_file_name()",
    )
    assert date_file_pairs and all(
        f"/event_date={day}/" in file for day, file in date_file_pairs
    )


@pytest.mark.parametrize(
    "payload", ["text", "named_struct('title', text)", "array(text)", "binary(text)"]
)
def test_task_bytes_stay_within_in_memory_sort_limit(spark, payload):
    width_expr = "if(id < 50000, 10000, 10) AS width"
    timestamp_expr = (
        "if(id < 50000, TIMESTAMP_NTZ '2024-12-10 12:00:00', NULL) AS derived_tstamp"
    )
    key_exprs = [
        "string(id) AS event_id",
        "'web.pages' AS source_relation",
        "id AS load_id",
    ]
    text_df = spark.range(100_000).selectExpr(
        *key_exprs, timestamp_expr, width_expr, "repeat('x', width) AS text"
    )
    base_df = text_df.selectExpr("* EXCEPT (text)", f"{payload} AS payload")
    with Scratch(spark) as scratch:
        colocated_df, _ = gather.colocate_duplicates(
            base_df, "event_id", gather.estimate_bytes_per_day(base_df), scratch
        )
        assert colocated_df.count() == 100_000
        bytes_per_task = [
            size
            for _, size in colocated_df.groupBy(gather.COPY_TASK).sum("width").collect()
        ]
    assert max(bytes_per_task) <= 64 * 2**20 and len(bytes_per_task) <= 9


def test_nested_events_are_independent_of_task_size(
    spark, scattered, settings, monkeypatch
):
    scattered.static("web.pages", "ui_element", '[{"name":"menu"}]')
    baseline_df = nest_contexts(
        Migration(spark, scattered.path, settings).final_events(), settings
    )
    monkeypatch.setattr(gather, "BYTES_PER_TASK", 1000)
    assert row_multiset(
        enrich.publish_nested_contexts(spark, scattered.path, settings)
    ) == row_multiset(payload_members(baseline_df, settings))


def test_large_input_file_is_split_across_multiple_map_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    key_exprs = [
        "sha2(string(id), 512) AS event_id",
        "'web.pages' AS source_relation",
        "id AS load_id",
    ]
    df = session.range(0, 800_000, 1, 1).selectExpr(
        *key_exprs, "TIMESTAMP_NTZ '2024-12-10 12:00:00' AS derived_tstamp"
    )
    base_df = SavedTable(session, str(tmp_path / "base")).replace(df)

    def count_rows_per_partition():
        partition_ids_df = base_df.selectExpr("spark_partition_id() AS split")
        return [
            count for _, count in partition_ids_df.groupBy("split").count().collect()
        ]

    with gather.gather_copies(base_df, "event_id"):
        row_counts = count_rows_per_partition()
    assert sum(row_counts) == 800_000 and max(row_counts) <= 300_000
    assert count_rows_per_partition() == [800_000]


@pytest.mark.parametrize(
    ("chosen", "inside"),
    [(None, "4096"), ("1G", "4096"), ("5000", "4096"), ("2kb", "2kb")],
)
def test_max_partition_bytes_is_only_lowered_and_is_restored_after_failure(
    spark, chosen, inside
):
    session = spark.newSession()
    config_key = "spark.sql.files.maxPartitionBytes"
    if chosen:
        session.conf.set(config_key, chosen)
    with pytest.raises(InterruptedError), splits_of_at_most(session, 4096):
        assert session.conf.get(config_key) == inside
        raise InterruptedError
    assert session.conf.get(config_key, None) == chosen
