import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickloom.llm import kd_sharding
from clickloom.llm.kd_sharding import assign_shards, write_shards
from tests.llm.samples import edge_case_rows, documents, generate_text
from tests.support import row_multiset, collect_rows

METADATA = "source string, quality double"


def test_shard_sizes_are_balanced_with_skewed_values_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(kd_sharding, "HISTOGRAM_BINS", 64)
    qualities = [None, math.nan, math.inf, 0.5, 0.5, 0.5, -1.7e308, 1.7e308]
    texts = [
        *(generate_text(i, 5 + i % 40) for i in range(1200)),
        *["heavy " * 20] * 600,
        *["light"] * 9,
    ]
    rows = [
        (i, text, ["hot", "hot", None, f"s{i % 7}"][i % 4], qualities[i % 8])
        for i, text in enumerate(texts)
    ]
    docs_df = documents(spark, rows, METADATA)
    sharded_df = assign_shards(
        docs_df, ["source", "quality"], shards=11, carry={"text": F.col("text")}
    )
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for _, size, shard, slot, _, text in collect_rows(sharded_df):
        assert size == len(text.encode()) + 16
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
        shards_by_text[text].add(shard)
    max_row_size = max(len(text.encode()) + 16 for text in texts)
    assert sorted(shard_sizes) == list(range(11))
    assert all(
        abs(size - shard_sizes.total() / 11) <= max_row_size
        for size in shard_sizes.values()
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len(shards_by_text["light"]) == 1 and len(shards_by_text["heavy " * 20]) > 2
    monkeypatch.undo()
    assert row_multiset(
        assign_shards(docs_df.repartition(3), ["source", "quality"], shards=11)
    ) == row_multiset(sharded_df.drop("text"))


def test_duplicates_exceeding_shard_size_are_split_across_shards(spark, tmp_path):
    rows = [
        *((i, f"{i:04}", "web") for i in range(600)),
        *[(None, "same", "web")] * 600,
    ]
    write_shards(
        documents(spark, rows, "source string"),
        str(tmp_path / "shards"),
        ["source"],
        target_bytes=300 * 20,
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert row_multiset(written_df, "doc_id", "text", "source") == Counter(rows)
    assert sorted(collect_rows(written_df, "shard", "slot")) == [
        divmod(i, 300) for i in range(1200)
    ]


def test_splits_widest_dimension_at_median(spark):
    grid_df = documents(
        spark,
        [(8 * x + y, f"{x}{y}", x, y) for x in range(8) for y in range(8)],
        "x int, y int",
    )
    sharded_df = assign_shards(grid_df, ["x", "y"], target_bytes=16 * 18)
    quadrants = {8 * x + y: x // 4 * 2 + y // 4 for x in range(8) for y in range(8)}
    assert dict(collect_rows(sharded_df, "doc_id", "shard")) == quadrants


def test_write_shards_preserves_edge_case_rows_and_columns(spark, tmp_path):
    docs_df = documents(
        spark, [(*row, None, None) for row in edge_case_rows()], METADATA
    )
    write_shards(
        docs_df,
        str(tmp_path / "shards"),
        ["source", "quality", F.length("text")],
        target_bytes=40_000,
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert row_multiset(written_df.drop("shard", "slot")) == row_multiset(
        docs_df.drop("shard", "slot")
    )
    assert written_df.select("shard", "slot").filter(
        "shard < 4"
    ).distinct().count() == len(edge_case_rows())


def test_empty_input_returns_no_shards_and_shard_count_or_size_is_required(spark):
    docs_df = documents(spark, [], METADATA)
    assert assign_shards(docs_df, ["source"], shards=4).isEmpty()
    with pytest.raises(ValueError, match="either"):
        assign_shards(docs_df, ["source"])
