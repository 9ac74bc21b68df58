"""Test that the predefined queries report the expected checksums, folds and counts."""

from collections import Counter
from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest

from clickloom.llm import queries
from tests.llm.samples import (
    documents,
    make_embeddings_df,
    generate_text,
    token_ids,
    split_words,
)
from tests.llm.test_mixing import reference_targets
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_suffix_dedup import reference_dedup
from tests.support import make_df, collect_rows

TEXTS = [
    None,
    "",
    *(generate_text(i, 12 * i) for i in range(58)),
    f"again {generate_text(30, 200)}",
]
SOURCES = [["b", None, "Z", "é", "a"][i % 5] for i in range(len(TEXTS))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None, source)
        for doc_id, (text, source) in enumerate(zip(TEXTS, SOURCES))
    ]
    documents(spark, rows, "lang string, source string").write.parquet(
        f"{path}/documents.parquet"
    )
    # Only held-out documents are toxic, so any score above zero indicates label leakage.
    labels = [
        (doc_id, int(expected_fold(doc_id, 5) == 0)) for doc_id in range(len(TEXTS))
    ]
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    vectors = [(-100, [3.0, 4.0]), (1, [6.0, 8.0]), (2, [3.0, -4.0]), (200, None)]
    make_embeddings_df(spark, vectors, "float").write.parquet(
        f"{path}/embeddings.parquet"
    )
    return str(path)


def expected_fold(doc_id, num_folds):
    return crc32(str(doc_id).encode()) % num_folds


def checksum(ids):
    return crc32(np.array(ids, "<u4").tobytes())


def test_embedding_queries_report_duplicates_and_nearest_neighbors(spark, folder):
    expected_groups = [
        (-100, 1, -100, True),
        (1, 1, -100, False),
        (2, 0, 2, True),
        (200, 0, 200, True),
    ]
    assert (
        sorted(collect_rows(queries.embedding_duplicates(spark, folder)))
        == expected_groups
    )
    assert sorted(collect_rows(queries.nearest_embeddings(spark, folder))) == [
        (-100, 1, 1, 5.0),
        (-100, 2, 2, 8.0),
    ]


def test_held_out_folds_are_excluded_from_training(spark, folder):
    toxicity_rows = sorted(
        collect_rows(
            queries.toxicity_scores(spark, folder),
            "doc_id",
            "held_out",
            "score",
            "predicted",
        )
    )
    assert toxicity_rows == [
        (doc_id, expected_fold(doc_id, 5) == 0, 0, 0) for doc_id in range(len(TEXTS))
    ]
    train_tokens = sum(
        len(split_words(text)) + 1
        for doc_id, text in enumerate(TEXTS)
        if expected_fold(doc_id, 7) != 2
    )
    lm_rows = sorted(
        collect_rows(
            queries.context_tree_scores(spark, folder),
            "doc_id",
            "held_out",
            "train_tokens",
        )
    )
    assert lm_rows == [
        (doc_id, expected_fold(doc_id, 7) == 2, train_tokens)
        for doc_id in range(len(TEXTS))
    ]


def test_source_weights_cycle_from_one_to_three_in_code_point_order(spark, folder):
    source_sizes = Counter(
        source for text, source in zip(TEXTS, SOURCES) for _ in split_words(text)
    )
    targets = reference_targets(
        source_sizes, {"Z": 1, "a": 2, "b": 3, "é": 1, None: 2}, source_sizes.total()
    )
    assert dict(
        collect_rows(queries.source_mix(spark, folder), "source", "target")
    ) == pytest.approx(targets)


def test_shards_report_sizes_and_checksums(spark, folder):
    sharded_df = (
        queries.metadata_shards(spark, folder)
        .filter("shard BETWEEN 0 AND 39")
        .drop("shard", "slot")
    )
    encoded = [(text or "").encode() for text in TEXTS]
    expected = [
        (doc_id, len(text) + 16, crc32(text), "bytes", None)
        for doc_id, text in enumerate(encoded)
    ]
    assert sorted(collect_rows(sharded_df)) == expected


def test_dedup_queries_report_fingerprints_and_removal_stats(spark, folder):
    fingerprints = sorted(
        collect_rows(queries.simhash_duplicates(spark, folder), "doc_id", "fingerprint")
    )
    assert fingerprints == [
        (doc_id, f"{reference_fingerprint(text):016x}")
        for doc_id, text in enumerate(TEXTS)
    ]
    expected, rows = [], list(enumerate(TEXTS))
    for (doc_id, spans, deduped_text), (_, passages, _) in zip(
        reference_dedup(rows, 400), reference_dedup(rows, 2**30, 51)
    ):
        removed_bytes = sum(end - start for start, end in spans)
        passage_stats = len(passages), sum(end - start for start, end in passages)
        expected.append(
            (
                doc_id,
                len(deduped_text) + removed_bytes,
                removed_bytes,
                len(spans),
                sha256(deduped_text).hexdigest(),
                *passage_stats,
            )
        )
    assert (
        sorted(collect_rows(queries.repeated_passages(spark, folder))) == expected
        and expected[32][2] > 400
    )


def test_reports_duplicate_passages_over_50_words_even_below_removal_threshold(
    spark, tmp_path
):
    words = [f"w{i}" for i in range(101)]
    long_passage = " ".join(words[:51])
    short_passage = " ".join(words[51:])
    removable_passage = generate_text("wide", 120)
    rows = list(
        enumerate(
            [
                f"one {long_passage} two",
                f"three {long_passage}",
                f"a {short_passage} b",
                f"c {short_passage} d",
                removable_passage,
                removable_passage,
            ]
        )
    )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.repeated_passages(spark, str(tmp_path)).orderBy("doc_id")
    removed_bytes = len(removable_passage.encode())
    expected = (
        [(0, 1, len(long_passage))] * 2
        + [(0, 0, 0)] * 2
        + [(removed_bytes, 1, removed_bytes)] * 2
    )
    assert (
        collect_rows(report_df, "n_removed", "n_repeated_passages", "n_repeated_bytes")
        == expected
    )


def test_token_queries_report_token_id_checksums(spark, folder):
    ids = list(map(token_ids, TEXTS))
    expected = zip(
        range(len(ids)),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(checksum, ids),
    )
    assert sorted(collect_rows(queries.token_file_round_trip(spark, folder))) == list(
        expected
    )
    pieces = sorted(
        collect_rows(
            queries.packed_sequences(spark, folder), "doc_id", "start", "ids_crc32"
        )
    )
    starts = [
        (doc_id, start)
        for doc_id in range(len(ids))
        for start in range(0, len(ids[doc_id]), 1024)
    ]
    assert pieces == [
        (doc_id, start, checksum(ids[doc_id][start : start + 1024]))
        for doc_id, start in starts
    ]
