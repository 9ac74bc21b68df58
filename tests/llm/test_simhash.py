import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from clickloom.llm import components
from clickloom.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    group_by_simhash,
)
from clickloom.sinks.scratch import Scratch
from tests.llm.samples import (
    edge_case_rows,
    documents,
    generate_text,
    min_reachable_ids,
    split_words,
)
from tests.support import row_multiset, make_df, collect_rows


def reference_fingerprint(text):
    words = split_words(text)
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def chained_near_duplicates():
    """Generate texts by successive one-word edits, so near-duplicate groups are connected transitively."""
    rng = random.Random(0)
    words = generate_text("drift", 260).split()
    rows = []
    for i in range(150):
        words[rng.randrange(len(words))] = f"edit{i}"
        rows.append((200 - i, " ".join(words)))
    return [*rows, *((300 + i, rows[70][1].upper()) for i in range(40))]


@pytest.mark.parametrize("bucket_rows", [1, 4096])
def test_groups_match_all_pairs_comparison(spark, bucket_rows):
    rows = [*chained_near_duplicates(), *edge_case_rows()]
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    expected_groups = min_reachable_ids(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    assert {4, 5} <= {(a ^ b).bit_count() for a, b in pairwise(fingerprints)}
    actual = collect_rows(
        group_by_simhash(documents(spark, rows), bucket_rows=bucket_rows)
    )
    actual_unsigned = (
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group, _ in actual
    )
    assert Counter(actual_unsigned) == Counter(zip(ids, fingerprints, expected_groups))


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_masks_cover_all_bit_differences_at_hamming_distance(distance):
    for fixed_mask in (0, build_covering_masks(4)[5]):
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        differences = np.array(
            [sum(bits) for bits in combinations(free_bits, distance)], np.uint64
        )
        assert np.any(
            [
                differences & mask == 0
                for mask in build_covering_masks(distance, fixed_mask)
            ],
            axis=0,
        ).all()


def test_second_level_masks_leave_at_most_17_free_bits():
    assert (
        min(
            refined_mask.bit_count()
            for mask in build_covering_masks(4)
            for refined_mask in build_covering_masks(4, mask)
        )
        >= 47
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 3000)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (8, None),
        (9, ""),
        (7, generate_text(2, 80)),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert row_multiset(deduped_df) == row_multiset(
        docs_df.filter("doc_id IN (3, 7, 8)").distinct()
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_contracts_graph_too_large_for_one_task(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 10)
    edges_df = make_df(
        spark,
        "a long, b long",
        [*pairwise(range(200)), *((300, leaf) for leaf in range(301, 400))],
    )
    nodes_df = spark.range(400).selectExpr("id AS node", "1000 - id AS first_id")
    with Scratch(spark) as scratch:
        actual = dict(
            collect_rows(
                components.find_connected_components(nodes_df, edges_df, scratch),
                "node",
                "component_id",
            )
        )
    assert actual == {
        node: 801 if node < 200 else 601 if node >= 300 else 1000 - node
        for node in range(400)
    }
