"""Test that each pipeline stage transforms the output of the previous stage."""

import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from clickloom.sinks.scratch import materialize
from tests.llm.samples import (
    edge_case_rows,
    documents,
    generate_text,
    token_ids,
    split_words,
)
from tests.llm.test_toxicity import labelled_rows
from tests.support import make_df, collect_rows

PASSAGE = generate_text("shared passage", 120)


@pytest.fixture
def folder(spark, tmp_path):
    labels_df = make_df(
        spark,
        "doc_id long, toxic int",
        [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(300)],
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_transforms_previous_output(spark, folder):
    rows = [
        *labelled_rows(),
        *edge_case_rows(),
        (500, generate_text(500, 2000)),
        (501, generate_text(500, 2000) + " end"),
    ]
    rows += [
        (502, f"{generate_text(502, 300)}é{PASSAGE}é"),
        (503, f"ũ{PASSAGE}è{generate_text(503, 300)}"),
    ]
    rows_with_metadata = [
        (doc_id, text, f"s{i % 3}", text and len(text) or 0)
        for i, (doc_id, text) in enumerate(rows)
    ]
    results = [documents(spark, rows_with_metadata, "source string, n_chars long")]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == results[0].dtypes
        assert (
            results[-1]
            .filter("n_chars != length(text) OR NOT is_valid_utf8(text)")
            .isEmpty()
        )
        results.append(materialize(stage(spark, results[-1], folder)))
    raw, non_toxic, doc_deduped, substring_deduped, mixed = (
        collect_rows(df, "doc_id", "text") for df in results[:-1]
    )

    assert {doc_id for doc_id, _ in Counter(raw) - Counter(non_toxic)} == set(
        range(0, 400, 7)
    )
    assert {doc_id for doc_id, _ in Counter(non_toxic) - Counter(doc_deduped)} == {
        501,
        901,
        902,
        906,
    }
    assert Counter(substring_deduped) - Counter(doc_deduped) == Counter(
        [(502, generate_text(502, 300)), (503, generate_text(503, 300))]
    )
    words_before, words_after = (
        sum(len(split_words(text)) for _, text in stage_rows)
        for stage_rows in (substring_deduped, mixed)
    )
    assert abs(words_after - words_before) <= 2 and max(Counter(mixed).values()) > 1
    packed = Counter(
        collect_rows(results[-1].filter("start = 0"), "doc_id", "doc_tokens")
    )
    assert packed == Counter((doc_id, len(token_ids(text))) for doc_id, text in mixed)


@pytest.mark.parametrize("letters", [1, 5])
def test_removes_duplicate_passages_of_51_words_but_not_50(spark, folder, letters):
    rng = random.Random(letters)
    words = ["".join(rng.choices("abcdefgh", k=letters)) for _ in range(101)]
    long_passage = " ".join(words[:51])
    short_passage = " ".join(words[51:])
    long_rows = [
        (1, f"one {long_passage} two"),
        (2, f"three {long_passage}"),
        (3, "\n".join(words[:51]).upper() + " four"),
    ]
    short_rows = [(4, f"five {short_passage} six"), (5, f"nine {short_passage} seven")]
    deduped_df = dict(corpus_pipeline.STAGES)["suffix_array_dedup"](
        spark, documents(spark, long_rows + short_rows), folder
    )
    assert sorted(collect_rows(deduped_df, "doc_id", "text")) == [
        (1, "one  two"),
        (2, "three "),
        (3, " four"),
        *short_rows,
    ]


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.keep_one_of_near_copies, corpus_pipeline.mix_to_weights]
)
def test_document_text_is_shuffled_once(spark, folder, stage, capsys):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    stage(
        spark,
        documents(no_broadcast_session, [(1, "a b", "s")], "source string"),
        folder,
    ).explain("formatted")
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput.*\b(document|first|text)#", capsys.readouterr().out
            )
        )
        == 1
    )


def test_pipeline_handles_empty_corpus(spark, folder):
    documents(spark, [], "source string").write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
