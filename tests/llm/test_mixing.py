from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickloom.llm.mixing import mix_sources, build_mixed_documents, permute_index
from tests.llm.samples import edge_case_rows, documents, generate_text, split_words
from tests.support import row_multiset, collect_rows

WEIGHTS = {"hot": 1, "Zed": 2, "é": 3, "tiny": 3, "unwanted": 0, "wordless": 5, None: 2}
SMALL_BLOCKS = {"block_words": 16, "shard_blocks": 200}


def mixed_rows():
    sources = ["hot"] * 5 + ["Zed", "Zed", "é", None, "unwanted"]
    rows = [(i, generate_text(i, 5 + i % 90), sources[i % 10]) for i in range(300)]
    return [
        *rows,
        (400, "a b c", "tiny"),
        (401, None, "wordless"),
        *((*row, "hot") for row in edge_case_rows()),
    ]


def reference_targets(source_sizes, weights, total_words):
    targets, remaining_weights = {}, dict(weights)
    while remaining_weights:
        words_per_weight = (total_words - sum(targets.values())) / (
            sum(remaining_weights.values()) or 1
        )
        allocations = {
            source: words_per_weight * weight
            for source, weight in remaining_weights.items()
        }
        capped = {
            source: 3 * source_sizes[source]
            for source in remaining_weights
            if allocations[source] > 3 * source_sizes[source]
        }
        targets |= capped or allocations
        remaining_weights = {
            source: weight
            for source, weight in remaining_weights.items()
            if source not in targets
        }
    return targets


@pytest.mark.parametrize("share", [0.3, 1, 9])
def test_each_source_meets_target_and_completes_epoch_before_repeating(spark, share):
    rows = mixed_rows()
    source_sizes = Counter()
    sampled_counts = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = reference_targets(source_sizes, WEIGHTS, share * source_sizes.total())
    actual = collect_rows(
        mix_sources(
            documents(spark, rows, "source string"), WEIGHTS, share, **SMALL_BLOCKS
        ).documents
    )
    assert Counter(row[:3] for row in actual) == Counter(
        (row[0], row[2], len(split_words(row[1]))) for row in rows
    )
    for _, source, doc_size, source_size, target, num_sampled in actual:
        epochs = round(target) // max(source_size, 1)
        assert source_size == source_sizes[source] and target == pytest.approx(
            targets[source]
        )
        assert epochs * doc_size <= num_sampled <= min(epochs + 1, 3) * doc_size
        sampled_counts[source] += num_sampled
    assert dict(sampled_counts) == {
        source: round(target) for source, target in targets.items()
    }


def test_shards_are_full_evenly_mixed_and_deterministic_per_seed(spark):
    docs_df = documents(spark, mixed_rows(), "source string")
    pieces_df = mix_sources(docs_df, WEIGHTS, **SMALL_BLOCKS).pieces.drop("origin")
    block_sizes = Counter()
    hot_slots_by_shard = defaultdict(set)
    source_by_doc = {doc_id: source for doc_id, _, source in mixed_rows()}
    for shard, slot, offset, doc_id, _, _, length in sorted(
        collect_rows(pieces_df), key=lambda piece: piece[:3]
    ):
        assert offset == block_sizes[shard, slot]
        block_sizes[shard, slot] += length
        hot_slots_by_shard[shard] |= {slot} if source_by_doc[doc_id] == "hot" else set()
    assert sorted(block_sizes) == [divmod(i, 200) for i in range(len(block_sizes))]
    assert sum(size != 16 for size in block_sizes.values()) <= 4 * len(WEIGHTS)
    hot_fraction = sum(map(len, hot_slots_by_shard.values())) / len(block_sizes)
    assert all(
        abs(len(hot_slots_by_shard[shard]) / 200 - hot_fraction) < 0.15
        for shard in range(len(block_sizes) // 200)
    )
    assert row_multiset(
        mix_sources(docs_df.repartition(3), WEIGHTS, **SMALL_BLOCKS).pieces.drop(
            "origin"
        )
    ) == row_multiset(pieces_df)
    assert row_multiset(
        mix_sources(docs_df, WEIGHTS, seed=1, **SMALL_BLOCKS).pieces.drop("origin")
    ) != row_multiset(pieces_df)


def test_mixed_documents_contain_sampled_words_and_use_no_python_udfs(spark, capsys):
    docs_df = documents(spark, mixed_rows(), "source string")
    mix = mix_sources(docs_df, F.col("source_rank") % 3 + 1, **SMALL_BLOCKS)
    mixed_df = build_mixed_documents(docs_df, mix)
    output_words = defaultdict(Counter)
    sampled_counts = Counter()
    available_words = defaultdict(Counter)
    assert mixed_df.columns == docs_df.columns
    for doc_id, text in collect_rows(mixed_df, "doc_id", "text"):
        output_words[doc_id].update(split_words(text))
    for doc_id, count in collect_rows(mix.documents, "doc_id", "taken"):
        sampled_counts[doc_id] += count
    for doc_id, text, _ in mixed_rows():
        available_words[doc_id].update(split_words(text) * 3)
    assert all(
        output_words[doc_id].total() == sampled_counts[doc_id]
        and output_words[doc_id] <= available_words[doc_id]
        for doc_id in sampled_counts
    )
    assert collect_rows(mixed_df.filter("doc_id = 400"), "text") == [("a b c",)] * 3
    mixed_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_heavily_duplicated_row_is_distributed_across_blocks(spark):
    rows = [*((i, f"w{i}", "web") for i in range(600)), *[(None, "same", "web")] * 600]
    docs_df = documents(spark, rows, "source string")
    mix = mix_sources(docs_df, {"web": 1}, total_share=2, block_words=40)
    assert row_multiset(
        build_mixed_documents(docs_df, mix), "doc_id", "text", "source"
    ) == Counter(rows * 2)
    duplicates_per_block = row_multiset(
        mix.pieces.filter("doc_id IS NULL"), "shard", "slot"
    )
    assert len(duplicates_per_block) == 60 and max(duplicates_per_block.values()) < 35


def test_permute_index_produces_permutations_of_any_size(spark):
    indices_df = spark.range(1, 70).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS place"
    )
    permuted_df = indices_df.withColumn(
        "image", permute_index(F.col("place"), F.col("size"), F.lit(5))
    )
    assert row_multiset(permuted_df, "size", "image") == row_multiset(indices_df)
    assert permuted_df.filter("place = image").count() < 120


def test_empty_input_returns_empty_mix(spark):
    docs_df = documents(spark, [], "source string")
    mix = mix_sources(docs_df, {})
    assert mix.documents.isEmpty() and build_mixed_documents(docs_df, mix).isEmpty()
