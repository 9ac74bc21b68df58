import random
import re
from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from clickloom.llm.suffix_array import build_suffix_array
from clickloom.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.samples import edge_case_rows, documents, generate_text
from tests.support import collect_rows


def word_windows(text, window_words):
    words = list(re.finditer(rb"\S+", text.lower())) if window_words else []
    for first, last in zip(words, words[window_words - 1 :]):
        yield tuple(
            text[first.start() : last.end()].lower().split()
        ), first.start(), last.end()


def reference_dedup(rows, window_bytes, window_words=0):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[offset : offset + window_bytes]
        for text in texts
        for offset in range(len(text) - window_bytes + 1)
    )
    window_counts.update(
        words for text in texts for words, _, _ in word_windows(text, window_words)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - window_bytes + 1):
            if window_counts[text[offset : offset + window_bytes]] > 1:
                removal_mask[offset : offset + window_bytes] = b"x" * window_bytes
        for words, start, end in word_windows(text, window_words):
            if window_counts[words] > 1:
                removal_mask[start:end] = b"x" * (end - start)
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def run_dedup(spark, rows, window_bytes, **options):
    result_rows = collect_rows(
        remove_duplicate_substrings(documents(spark, rows), window_bytes, **options),
        "doc_id",
        "spans",
        "kept",
    )
    return Counter(
        (doc_id, tuple(tuple(span.values()) for span in spans), deduped_text)
        for doc_id, spans, deduped_text in result_rows
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.binary(max_size=60) | st.text("ab", max_size=200).map(str.encode))
@example(b"\x00\xff" * 40 + b"\x00" * 30)
@example(generate_text(0, 300).encode() * 2)
def test_suffix_array_matches_naive_sort(text):
    assert build_suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.mark.parametrize("anchor_segments", [2, 2048])
def test_byte_window_dedup_matches_reference(spark, anchor_segments):
    passage = generate_text("passage", 90)
    base_text = generate_text("edited", 900)
    boundary_text = "".join(random.Random(0).choices("abcdefgh", k=799))
    rows = [
        *(
            (i, f"{generate_text(i, 30)} {passage} {generate_text(-i, i)}")
            for i in range(1, 40)
        ),
        (50, base_text),
        (51, base_text[:1500] + "#" + base_text[1501:1800] + "##" + base_text[1800:]),
        *(
            (52, f"<{boundary_text[:400]}>"),
            (53, f"({boundary_text[:400]})"),
            (54, f"<{boundary_text[400:]}>"),
            (55, f"({boundary_text[400:]})"),
        ),
        *(
            (56, "=" * 400),
            (57, "-" * 401),
            (58, "ab" * 50_000),
            (59, f"{generate_text(59, 100)}|{generate_text(59, 100)}"),
        ),
        *(
            (60, generate_text(60, 90)[:250]),
            (61, generate_text(60, 90)[250:500]),
            (62, generate_text(60, 90)),
        ),
        (63, generate_text("long", 20_000)[60_000:75_000]),
        *[(64, f"{generate_text(64, 30)} {passage}")] * 100,
        *edge_case_rows(),
    ]
    assert run_dedup(spark, rows, 400, anchor_segments=anchor_segments) == Counter(
        reference_dedup(rows, 400)
    )


@pytest.mark.parametrize("width", [1, 13])
def test_short_window_dedup_matches_reference_on_small_alphabet(spark, width):
    rng = random.Random(width)
    rows = [(i, "".join(rng.choices("ab", k=rng.randrange(80)))) for i in range(60)] + [
        (99, "z")
    ]
    assert run_dedup(spark, rows, width, anchor_segments=20) == Counter(
        reference_dedup(rows, width)
    )


@pytest.mark.parametrize(("words", "anchor_segments"), [(3, 2048), (51, 2)])
def test_word_window_dedup_matches_reference(spark, words, anchor_segments):
    passage = generate_text("passage", 70).split()
    rows = [
        *(
            (
                size,
                f"{generate_text(size, 30)} {' '.join(passage[:size])} {generate_text(-size, 30)}",
            )
            for size in range(45, 70)
        ),
        *(
            (1, "a " * 51),
            (2, "b\t" * 52),
            (3, "=" * 401),
            (4, f"{generate_text(4, 51)} | {generate_text(4, 51)}"),
        ),
        *(
            (5, " ".join(passage[:30])),
            (6, " ".join(passage[30:])),
            (7, " \r\n".join(passage[5:56])),
        ),
        *(
            (8, generate_text(8, 70_000)),
            (9, " ".join(generate_text(8, 70_000).split()[65_570:65_625])),
        ),
        *edge_case_rows(),
    ]
    actual = run_dedup(
        spark, rows, 400, window_words=words, anchor_segments=anchor_segments
    )
    assert actual == Counter(reference_dedup(rows, 400, words))


@pytest.mark.parametrize("anchor_segments", [2, 2048])
def test_keep_words_reports_word_spans_without_affecting_removal(
    spark, anchor_segments
):
    passage = generate_text("passage", 90).split()
    rows = [
        *(
            (
                size,
                f"{generate_text(size, 30)} {' '.join(passage[:size])} {generate_text(-size, 30)}",
            )
            for size in range(45, 90)
        ),
        *(
            (1, "a " * 51),
            (2, "b\t" * 52),
            (3, "=" * 401),
            (4, f"{generate_text(4, 51)} | {generate_text(4, 51)}"),
        ),
        *edge_case_rows(),
    ]
    options = {
        "window_words": 51,
        "keep_words": True,
        "anchor_segments": anchor_segments,
    }
    deduped_df = remove_duplicate_substrings(
        documents(spark, rows).selectExpr("*", "'theirs' AS word_spans"), 400, **options
    )
    actual = Counter(
        (
            doc_id,
            deduped_text,
            *(tuple(tuple(span.values()) for span in spans) for spans in span_lists),
        )
        for doc_id, deduped_text, *span_lists in collect_rows(
            deduped_df, "doc_id", "kept", "spans", "word_spans"
        )
    )
    # A 2**30-byte window is longer than any text, so only word windows can match.
    expected = zip(reference_dedup(rows, 400), reference_dedup(rows, 2**30, 51))
    assert actual == Counter(
        (doc_id, deduped_text, spans, word_spans)
        for (doc_id, spans, deduped_text), (_, word_spans, _) in expected
    )


def test_whole_characters_preserves_valid_utf8_and_other_columns(spark):
    docs_df = documents(spark, [(1, "aé0123456789éb"), (2, "cũ0123456789èd")])
    deduped_df = remove_duplicate_substrings(docs_df, 10, whole_characters=True)
    assert sorted(deduped_df.columns) == sorted(docs_df.columns)
    assert sorted(collect_rows(deduped_df, "string(kept)", "doc_key")) == [
        ("ab", "theirs"),
        ("cd", "theirs"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_dedup(spark, [], 400) == Counter()
