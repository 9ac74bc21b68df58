"""Test that streaming output matches batch output regardless of file arrival order or mid-commit failures."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clickloom import Layout, Migration
from clickloom.jobs import stream
from clickloom.presets import RAW_TABLES
from clickloom.settings import CORE_FIELDS
from clickloom.sinks import tables
from clickloom.sinks.tables import SavedTable
from clickloom.streaming.events import start_base_stream
from tests.support import SETTING_TABLES, at, row_multiset, collect_rows


@pytest.fixture
def run_in_pieces(spark, warehouse, settings, tiny_tables, monkeypatch):
    """Run a job on three interleaved slices of the sample data, failing the second batch right after it publishes."""

    def write_input_slice(table_names, slice_index=0, num_slices=1):
        for name in table_names:
            warehouse.add(
                name,
                *pq.read_table(Path(tiny_tables, f"{name}.parquet")).to_pylist()[
                    slice_index::num_slices
                ],
            )

    def publish_then_fail(
        table, version, original_publish=SavedTable.publish, **metadata
    ):
        original_publish(table, version, **metadata)
        raise RuntimeError("stopped before Spark could record the batch")

    def run(job):
        write_input_slice(SETTING_TABLES)
        write_input_slice(RAW_TABLES, 0, 3)
        job(spark, warehouse.path, settings)
        write_input_slice(RAW_TABLES, 1, 3)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped before"
        ):
            patch.setattr(SavedTable, "publish", publish_then_fail)
            job(spark, warehouse.path, settings)
        write_input_slice(RAW_TABLES, 2, 3)
        return job(spark, warehouse.path, settings)

    return run


def test_append_stream_deduplicates_by_event_id(
    spark, run_in_pieces, warehouse, settings
):
    appended_df = run_in_pieces(stream.stream_append_new_events)
    migration = Migration(spark, warehouse.path, settings.changed(keep_null_ids=True))
    base_df = migration.build_base()
    assert row_multiset(appended_df, "event_id") == row_multiset(
        base_df.select("event_id").dropna().distinct()
    )

    masked_id_df = base_df.selectExpr(
        "* EXCEPT (event_id)", "event_id AS true_id", "string(NULL) AS event_id"
    )
    candidate_rows = row_multiset(
        migration.build_final(masked_id_df, "true_id"),
        "true_id",
        *appended_df.columns[1:],
    )
    assert row_multiset(appended_df) <= candidate_rows

    quarantined_df = migration.table("streamed_rows_without_id").read()
    assert row_multiset(quarantined_df, "load_id") == row_multiset(
        base_df.filter("event_id IS NULL"), "load_id"
    )
    assert not quarantined_df.isEmpty()


def test_late_page_view_merges_two_sessions(spark, warehouse, settings):
    def write_page_views(*timestamps):
        page_views = (
            warehouse.raw("any.pages", "e", anonymous_id="v", timestamp=ts)
            for ts in timestamps
        )
        warehouse.add("web_pages", *page_views)

    write_page_views(at(0), at(days=4000))
    write_page_views(at(60), at(91), None)
    write_page_views(at(30), at(30))
    sessions_df = stream.stream_visit_sessions(
        spark, warehouse.path, settings.changed(files_per_batch=1)
    )
    assert sorted(collect_rows(sessions_df)) == [
        ("v", at(0), at(60), 4),
        ("v", at(91), at(91), 1),
        ("v", at(days=4000), at(days=4000), 1),
    ]


def test_multi_day_session_is_extended_across_batches(spark, warehouse, settings):
    for timestamps in (
        [at(minutes=30 * step) for step in range(145)],
        [at(days=3, minutes=30)],
    ):
        page_views = (
            warehouse.raw("any.pages", "e", anonymous_id="v", timestamp=ts)
            for ts in timestamps
        )
        warehouse.add("web_pages", *page_views)
    sessions_df = stream.stream_visit_sessions(
        spark, warehouse.path, settings.changed(files_per_batch=1)
    )
    assert collect_rows(sessions_df) == [("v", at(0), at(days=3, minutes=30), 146)]


def test_directory_count_stays_bounded_across_many_batches(
    spark, warehouse, settings, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    warehouse.declare("web", "a", "b")
    for batch in range(20):
        warehouse.add(
            "server_events",
            warehouse.raw("web.b", str(batch + 1)),
            warehouse.raw("web.a", str(batch)),
        )
    fields = tuple(map(settings.field, CORE_FIELDS))
    minimal_settings = settings.changed(
        fields=fields,
        contexts=(),
        layout=Layout(raw_tables=("server_events",)),
        files_per_batch=1,
    )
    final_df = stream.stream_merge_final_events(spark, warehouse.path, minimal_settings)
    assert row_multiset(final_df) == row_multiset(
        Migration(spark, warehouse.path, minimal_settings).final_events()
    )
    table = Migration(spark, warehouse.path, minimal_settings).final_table()
    assert table.current.number >= 20 and not table.unused_folders()
    assert all(
        len(list(Path(table.path, subdir).iterdir())) <= 6
        for subdir in ("data", "keys", "superseded")
    )


def test_stream_with_trigger_interval_keeps_ingesting_files(spark, warehouse, settings):
    warehouse.declare("web", "pages")
    migration = Migration(
        spark, warehouse.path, settings.changed(stream_interval="1 second")
    )
    query = start_base_stream(migration, migration.table("feed"))
    try:
        for event_id in "ab":
            warehouse.add("web_pages", warehouse.raw("web.pages", event_id))
            query.processAllAvailable()
        # A file listing already in progress may have missed the last file.
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert sorted(collect_rows(migration.table("feed").read(), "event_id")) == [
        ("a",),
        ("b",),
    ]
