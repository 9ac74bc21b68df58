import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickloom.llm import context_tree
from clickloom.llm.lm_scoring import score_documents
from tests.llm.samples import edge_case_rows, documents, generate_text, split_words
from tests.support import collect_rows


class ReferenceContextTree:
    """Naive context-tree weighting: P(bit) is the ratio of the root probabilities with and without that bit."""

    def __init__(self, texts, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.children = defaultdict(float)
        for (prefix, context, bit), count in Counter(
            decision for text in texts for decision in self.decisions(text)
        ).items():
            for length in range(depth + 1):
                self.counts[prefix, context[:length]][bit] += count
        for prefix, context in sorted(self.counts, key=lambda node: -len(node[1])):
            if context:
                self.children[prefix, context[:-1]] += self.weighted((prefix, context))

    def decisions(self, text):
        padded = b"\xff" * self.depth + (text or "").encode().lower() + b"\xff"
        for offset in range(self.depth, len(padded)):
            bits, context = (
                f"{padded[offset]:08b}",
                padded[offset - self.depth : offset][::-1],
            )
            yield from (
                (bits[:bit_index], context, int(bits[bit_index]))
                for bit_index in range(8)
            )

    def weighted(self, node, bit=None, child_delta=0.0):
        zeros, ones = (
            count + (bit == value) for value, count in enumerate(self.counts[node])
        )
        kt_log_prob = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if len(node[1]) == self.depth:
            return kt_log_prob
        low, high = sorted([kt_log_prob, self.children[node] + child_delta])
        return high + math.log((1 + math.exp(low - high)) / 2)

    def score(self, text):
        log_prob = 0.0
        for (prefix, context, bit), count in Counter(self.decisions(text)).items():
            delta = 0.0
            for length in range(self.depth, -1, -1):
                node = prefix, context[:length]
                delta = self.weighted(node, bit, delta) - self.weighted(node)
            log_prob += count * delta
        return log_prob / math.log(10)


@pytest.mark.parametrize(("depth", "frequent_keys"), [(2, 0), (3, 200), (4, 2**20)])
def test_scores_match_reference_implementation(
    spark, monkeypatch, depth, frequent_keys
):
    monkeypatch.setattr(context_tree, "GRAMS_PER_TASK", 300)
    rows = [
        *((i, generate_text(i, 60)) for i in range(20)),
        (21, "zq~ unseen"),
        *edge_case_rows(),
    ]
    held_out = [doc_id is not None and doc_id % 3 == 0 for doc_id, _ in rows]
    train_texts = [
        text for (_, text), is_held_out in zip(rows, held_out) if not is_held_out
    ]
    tree = ReferenceContextTree(train_texts, depth)
    train_counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    expected = []
    for (doc_id, text), is_held_out in zip(rows, held_out):
        frequencies = [train_counts[token] for token in [*split_words(text), None]]
        base_score = sum(math.log10(count + 1) for count in frequencies) - len(
            frequencies
        ) * math.log10(train_counts.total() + len(train_counts) + 1)
        expected.append(
            (
                doc_id,
                is_held_out,
                len(frequencies),
                sum(map(bool, frequencies)),
                train_counts.total(),
                base_score,
                tree.score(text),
            )
        )

    actual = collect_rows(
        score_documents(
            documents(spark, rows), F.col("doc_id") % 3 == 0, depth, frequent_keys
        )
    )
    sort_kwargs = {"key": lambda row: (str(row[0]), row[6])}
    for row, expected_row in zip(
        sorted(actual, **sort_kwargs), sorted(expected, **sort_kwargs), strict=True
    ):
        assert row[:5] == expected_row[:5] and row[5:7] == pytest.approx(
            expected_row[5:], rel=1e-7
        )


def test_held_out_text_has_fewer_bits_per_byte_than_reversed_text(spark):
    rows = [
        *((i, generate_text(i, 200)) for i in range(2, 40)),
        (0, generate_text(0, 200)),
        (1, generate_text(0, 200)[::-1]),
    ]
    scores_df = score_documents(documents(spark, rows), F.col("doc_id") < 2)
    bits_per_byte = dict(collect_rows(scores_df, "doc_id", "bits_per_byte"))
    assert bits_per_byte[0] < 2.5 and bits_per_byte[1] > 6


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores_df = score_documents(documents(spark, [(1, "a b"), (2, None)]), F.lit(True))
    assert (
        collect_rows(
            scores_df,
            "round(bits_per_byte, 9)",
            "train_tokens",
            "n_known",
            "base_score",
        )
        == [(8, 0, 0, 0)] * 2
    )


def test_empty_input_returns_no_scores(spark):
    assert score_documents(documents(spark, [])).isEmpty()
