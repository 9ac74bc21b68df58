from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from clickloom.operators.graphs import connected_components
from clickloom.sinks import tables
from clickloom.sinks.scratch import results_freed, shared_folder, staged
from clickloom.sinks.tables import KEY, FileLayout, SavedTable
from tests.support import make_df, collect_rows


def make_numbers_df(spark, *values):
    return make_df(
        spark,
        "n int, kind string",
        [(n, None if n is None else f"k/{n % 2}") for n in values],
    )


def read_stored_numbers(table):
    reopened = SavedTable(table.spark, table.path)
    return sorted((n for (n,) in collect_rows(reopened.read(), "n")), key=str)


@pytest.fixture
def table(spark, tmp_path):
    layout = FileLayout(
        partition_by=["kind"], key="coalesce(string(n), '')", indexed=["kind"]
    )
    return SavedTable(spark, str(tmp_path / "odd name"), layout)


def test_reading_missing_table_raises(table):
    assert not table.exists
    with pytest.raises(FileNotFoundError, match="No table"):
        table.read()


def test_failed_write_preserves_existing_rows(spark, table):
    table.replace(make_numbers_df(spark, 1, 2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(4).selectExpr("int(1 / (id - 2)) AS n", "'k' AS kind")
        )
    table.stage(make_numbers_df(spark, 7))
    assert read_stored_numbers(table) == [1, 2]


def test_superseded_rows_stay_hidden_from_all_readers_after_parts_merge(
    spark, table, monkeypatch
):
    def look_up_keys(*keys):
        return table.look_up(make_df(spark, f"{KEY} string", [(key,) for key in keys]))

    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    table.replace(make_numbers_df(spark, None, *range(100, 20_000), 1, 2, 3))
    first_part = table.part_names[0]
    table.append(make_numbers_df(spark, 1, 5), look_up_keys("", "1"))
    table.append(make_numbers_df(spark, 4), replaces="kind = 'k/0'")
    table.append(make_numbers_df(spark, 6), look_up_keys("5", "404"))
    table.append(make_numbers_df(spark), look_up_keys("4"))
    expected = sorted([1, 3, 6, *range(101, 20_000, 2)], key=str)
    assert (
        read_stored_numbers(table)
        == expected
        == sorted((n for n, _ in collect_rows(spark.sql(table.as_sql()))), key=str)
    )
    assert sorted(collect_rows(look_up_keys(*"123456", ""), KEY)) == [
        ("1",),
        ("3",),
        ("6",),
    ]
    assert table.part_names[0] == first_part and len(table.part_names) <= 3


def test_rollback_restores_rows_and_metadata(spark, table):
    for n in range(1, 7):
        table.replace(make_numbers_df(spark, n), made=n)
    table.roll_back()
    assert read_stored_numbers(table) == [5]
    assert SavedTable(spark, table.path).notes == {"made": 5}


def test_writer_removes_only_its_own_superseded_directories(spark, table):
    table.replace(make_numbers_df(spark, 1))
    first_writer_dir = Path(table.location.removeprefix("file:"))
    second_writer = SavedTable(spark, table.path)
    for n in range(4):
        second_writer.replace(make_numbers_df(spark, n))
    assert first_writer_dir.exists()
    assert len(list(first_writer_dir.parent.iterdir())) == 3
    assert second_writer.unused_folders() == [str(first_writer_dir)]


def test_compaction_produces_single_parquet_directory(spark, table):
    table.append(make_numbers_df(spark))
    table.append(make_numbers_df(spark, 1), batch=1)
    with pytest.raises(ValueError, match="compact"):
        assert table.location
    table.compact()
    assert collect_rows(spark.read.parquet(table.location)) == [(1, "k/1")]
    assert table.notes == {"batch": 1}


def test_append_rejects_schema_mismatch_and_concurrent_writer(spark, table):
    table.append(make_numbers_df(spark, 1))
    concurrent_writer = SavedTable(spark, table.path)
    with pytest.raises(ValueError, match="columns"):
        table.append(make_numbers_df(spark, 2).selectExpr("string(n) AS n", "kind"))
    table.append(make_numbers_df(spark, 3))
    with pytest.raises(FileExistsError):
        concurrent_writer.append(make_numbers_df(spark, 4))
    assert read_stored_numbers(table) == [1, 3]


def test_staged_data_is_written_to_checkpoint_dir_and_removed_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    with staged(make_numbers_df(spark, 1)) as staged_df:
        assert str(checkpoint_dir) in staged_df.inputFiles()[0]
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_connected_components_retains_only_final_result_until_cleanup(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    with results_freed():
        components_df = connected_components(
            spark.range(20).selectExpr("id AS a", "id + 1 AS b")
        )
        assert (
            components_df.count() == 21
            and len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
        )
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
