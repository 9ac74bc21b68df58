"""Test that tokenization, token files and sequence packing reproduce the tokenizer's IDs exactly."""

import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickloom.llm import direct_codes
from clickloom.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from clickloom.llm.token_files import TokenFile, read_token_files, write_token_files
from clickloom.llm.tokenizing import default_tokenizer, encoder_for
from tests.llm.samples import edge_case_rows, documents, generate_text, token_ids
from tests.support import row_multiset, collect_rows

EDGE_CASE_FRAGMENTS = [*"  \n\t\r\x1c\x85\xa0  　a7.,é", "'s", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map(
    "".join
) | st.text(max_size=20)


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def file_order(row):
    doc_id, text = row
    text_hash = int.from_bytes(
        xxhash.xxh64_digest((text or "").encode(), seed=42), signed=True
    )
    return doc_id is not None, doc_id or 0, text_hash


def crowded_rows(doc_id, num_texts):
    """Return rows where two thirds share `doc_id` and cycle through `num_texts` distinct texts."""
    hot_key_rows = [(doc_id, generate_text(i % num_texts, 20)) for i in range(600)]
    return [*hot_key_rows, *((i, generate_text(-i, 20)) for i in range(300))]


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
@example(["ends in blank lines\n\n", "next"])
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, offsets = encoder_for(default_tokenizer()).encode(pa.array(texts), end_id=0)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(token_ids, texts)
    )


def test_other_tokenizers_use_full_text_encoding():
    path = str(Path(default_tokenizer()).with_name("word_bpe_49k.json"))
    text = generate_text(0, 50)
    ids, _ = encoder_for(path).encode(pa.array([text]), end_id=7)
    assert ids.tolist() == [
        *Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids,
        7,
    ]


@pytest.mark.parametrize("widths", [None, (32,), (1, 7, 13, 11), (8, 8, 8, 8)])
def test_direct_codes_round_trip_with_random_access(widths):
    rng = np.random.default_rng(0)
    mixed_width_values = rng.integers(2**32, size=200_001) >> rng.integers(
        33, size=200_001
    )
    values = np.r_[0, 2**32 - 1, mixed_width_values].astype("<u4")
    indices = rng.permutation(len(values))
    assert np.array_equal(
        direct_codes.decode_at(direct_codes.encode(values, widths), indices),
        values[indices],
    )


def test_direct_codes_compress_small_values_and_reject_insufficient_widths():
    values = np.minimum(np.random.default_rng(0).zipf(1.3, 50_000), 50_000).astype(
        "<u4"
    )
    assert sum(
        array.nbytes for level in direct_codes.encode(values) for array in level
    ) < 1.1 * len(values)
    with pytest.raises(ValueError, match="cannot hold"):
        direct_codes.encode(values, (4, 4))


def test_token_files_contain_all_documents_in_doc_id_order(spark, tmp_path):
    rows = [
        *((i * 37 % 101, generate_text(i, i)) for i in range(101)),
        *edge_case_rows(),
    ]
    rows.append((40, generate_text("longer than a slice", 200) * 2000))
    output_dir = tmp_path / "token files"
    manifest_df = write_token_files(
        documents(spark, rows).repartition(3), str(output_dir), file_tokens=100
    )
    rows.sort(key=file_order)
    ids = [token_ids(text) for _, text in rows]
    actual = sorted(
        collect_rows(read_token_files(spark, str(output_dir))), key=lambda row: row[1]
    )
    assert [(*row[:3], unpack_token_ids(row[3])) for row in actual] == list(
        zip(
            [doc_id for doc_id, _ in rows],
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            ids,
        )
    )

    token_stream = np.concatenate(ids)
    files = collect_rows(manifest_df, "file", "start")
    assert len(files) > 2
    for filename, start in files:
        token_file = TokenFile((output_dir / "tokens" / filename).as_uri())
        indices = np.random.default_rng(0).integers(len(token_file), size=50)
        assert np.array_equal(token_file.take(indices), token_stream[start + indices])
        with pytest.raises(IndexError):
            token_file.take([len(token_file)])
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(output_dir))

    # Simulate a truncated file left behind by a failed task.
    truncated_path = output_dir / "tokens" / "leftover.dac"
    truncated_path.write_bytes((output_dir / "tokens" / filename).read_bytes()[:-16])
    assert read_token_files(spark, str(output_dir)).count() == len(rows)
    with pytest.raises(ValueError, match="length"):
        TokenFile(truncated_path.as_uri())


@pytest.mark.parametrize(("doc_id", "texts"), [(7, 1), (None, 600)])
def test_skewed_doc_id_is_written_by_multiple_tasks(spark, tmp_path, doc_id, texts):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    rows = crowded_rows(doc_id, texts)
    manifest_df = write_token_files(
        documents(no_coalesce_session, rows).repartition(12), str(tmp_path)
    )
    assert max(collect_rows(manifest_df, "n_docs")) <= (300,)
    actual = sorted(
        collect_rows(read_token_files(spark, str(tmp_path)), "start", "doc_id", "ids")
    )
    expected = [
        (row_doc_id, token_ids(text))
        for row_doc_id, text in sorted(rows, key=file_order)
    ]
    assert [
        (row_doc_id, unpack_token_ids(ids)) for _, row_doc_id, ids in actual
    ] == expected


def test_first_fit_decreasing_matches_linear_scan():
    lengths = np.array(random.Random(0).choices(range(1, 51), k=300))
    bin_loads, expected = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + lengths[item] <= 50
        )
        expected[item] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += lengths[item]
    assert dict(enumerate(zip(*first_fit_decreasing(lengths, 50)))) == expected


def test_every_token_is_packed_once_with_little_padding(spark):
    rows = [*((i, generate_text(i, i % 97)) for i in range(500)), *edge_case_rows()]
    pieces_df = pack_documents(
        documents(spark, rows), sequence_tokens=100, group_bytes=80_000
    )
    tokens_by_doc = defaultdict(list)
    sequences = defaultdict(list)
    for doc_id, copy, start, length, _, _, _, ids in sorted(
        collect_rows(pieces_df), key=lambda piece: piece[2]
    ):
        assert start == len(tokens_by_doc[doc_id, copy]) and length == len(
            unpack_token_ids(ids)
        )
        tokens_by_doc[doc_id, copy] += unpack_token_ids(ids)
    for doc_id, copy, _, _, doc_tokens, sequence_id, offset, ids in sorted(
        collect_rows(pieces_df), key=lambda piece: piece[6]
    ):
        assert offset == len(sequences[sequence_id]) and doc_tokens == len(
            tokens_by_doc[doc_id, copy]
        )
        sequences[sequence_id] += unpack_token_ids(ids)
    packed = Counter((doc_id, tuple(ids)) for (doc_id, _), ids in tokens_by_doc.items())
    assert packed == Counter((doc_id, tuple(token_ids(text))) for doc_id, text in rows)
    sequence_lengths = list(map(len, sequences.values()))
    assert max(sequence_lengths) == 100 and sum(sequence_lengths) > 0.98 * 100 * len(
        sequence_lengths
    )

    assembled = {
        sequence_id: unpack_token_ids(ids)
        for sequence_id, ids in collect_rows(
            assemble_sequences(pieces_df, 100, 9), "sequence_id", "ids"
        )
    }
    assert assembled == {
        sequence_id: ids if len(ids).bit_count() == 1 else ids + [9] * (100 - len(ids))
        for sequence_id, ids in sequences.items()
    }
    assert row_multiset(
        pack_documents(
            documents(spark, rows[::-1]).repartition(3), 100, group_bytes=80_000
        )
    ) == row_multiset(pieces_df)


@pytest.mark.parametrize(("doc_id", "texts"), [(7, 1), (None, 2), (None, 600)])
def test_skewed_doc_id_is_packed_across_groups_with_unique_copy_numbers(
    spark, doc_id, texts
):
    rows = crowded_rows(doc_id, texts)
    pieces_df = pack_documents(
        documents(spark, rows), sequence_tokens=500, group_bytes=20_000
    )
    actual = collect_rows(pieces_df, "doc_id", "copy", "sequence_id", "ids")
    packed = Counter(
        (row_doc_id, *unpack_token_ids(ids)) for row_doc_id, _, _, ids in actual
    )
    assert packed == Counter(
        (row_doc_id, *token_ids(text)) for row_doc_id, text in rows
    )
    copy_counts = Counter(row_doc_id for row_doc_id, _ in rows)
    assert {piece[:2] for piece in actual} == {
        (row_doc_id, copy)
        for row_doc_id in copy_counts
        for copy in range(copy_counts[row_doc_id])
    }
    assert (
        max(Counter(sequence_id >> 32 for _, _, sequence_id, _ in actual).values())
        < 160
    )
    assert row_multiset(
        pack_documents(
            documents(spark, rows[::-1]).repartition(3), 500, group_bytes=20_000
        )
    ) == row_multiset(pieces_df)


def test_empty_input_returns_no_tokens(spark, tmp_path):
    assert pack_documents(documents(spark, [])).isEmpty()
    assert write_token_files(documents(spark, []), str(tmp_path)).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
