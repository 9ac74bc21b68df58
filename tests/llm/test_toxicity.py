import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from clickloom.llm.block_max import DECIMALS, BlockMaxIndex
from clickloom.llm.toxicity import drop_toxic, score_toxicity
from tests.llm.samples import edge_case_rows, documents, generate_text
from tests.support import make_df, collect_rows

# Nonsense words, made up for the test, stand in for insults.
INSULTS = ("grobnik", "zwerfel", "plümpf", "vroksa")


def labelled_rows():
    rng = random.Random(0)
    for doc_id in range(400):
        words = generate_text(doc_id, rng.randint(10, 150)).split()
        words += [
            f"{rng.choice(INSULTS).title()}!"
            for _ in range(2 + len(words) // 40)
            if doc_id % 7 == 0
        ]
        rng.shuffle(words)
        yield doc_id, " ".join(words)


def random_words(rng, count):
    return ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=8)) for _ in range(count)]


def labels(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


@pytest.fixture
def known(spark):
    return labels(
        spark,
        [
            *((doc_id, int(doc_id % 7 == 0)) for doc_id in range(300)),
            (None, 1),
            (301, None),
            (7, 0),
        ],
    )


@pytest.mark.parametrize("block_rows", [1, 8, 1000])
def test_block_max_index_returns_exact_top_k_dot_products(block_rows):
    rng = np.random.default_rng(block_rows)
    vectors = rng.integers(1, 4, (300, 30)) * (rng.random((300, 30)) < 0.1) / 7
    index = BlockMaxIndex(
        *np.nonzero(vectors[50:]), vectors[50:][vectors[50:] > 0], 30, block_rows
    )
    for query in vectors[:100]:
        dot_products = (vectors[50:] @ query).round(DECIMALS)
        expected_rows = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:5]
            if dot_products[row]
        ]
        rows, scores = index.search(np.flatnonzero(query), query[query > 0], 5)
        assert rows.tolist() == expected_rows and scores == pytest.approx(
            dot_products[expected_rows]
        )


def test_unlabelled_documents_are_scored_by_exact_nearest_neighbours(spark, known):
    rows = [*labelled_rows(), *edge_case_rows()]
    scored = collect_rows(
        score_toxicity(documents(spark, rows), known),
        "doc_id",
        "score",
        "words",
        "evidence",
    )
    assert Counter(row[0] for row in scored) == Counter(doc_id for doc_id, _ in rows)
    assert {doc_id for doc_id, score, _, _ in scored if score >= 0.5} == set(
        range(0, 400, 7)
    )
    assert {word for _, _, words, _ in scored for word in words} == set(INSULTS)
    assert [
        score for doc_id, score, _, _ in scored if doc_id in (900, 901, 902)
    ] == pytest.approx([43 / 300] * 3)
    assert all(
        0 < score < 0.05 or 0.9 < score < 1
        for _, score, _, evidence in scored
        if evidence
    )

    terms = [
        Counter(
            word in INSULTS and word
            for word in re.findall(r"\w+", (text or "").lower())
        )
        for _, text in rows
    ]
    doc_freq = Counter(term for counts in terms for term in counts)

    def compute_tfidf(counts):
        idf = {
            term: math.log((1 + len(rows)) / (1 + doc_freq[term])) + 1
            for term in doc_freq
        }
        weights = np.array(
            [
                counts[term] and (1 + math.log(counts[term])) * idf[term]
                for term in doc_freq
            ]
        )
        return weights / np.linalg.norm(weights)

    example_vectors = np.array([compute_tfidf(counts) for counts in terms[:300]])
    for doc_id, _, _, evidence in scored:
        if doc_id in range(300, 400):
            cosines = example_vectors @ compute_tfidf(terms[doc_id])
            assert [match["similarity"] for match in evidence] == pytest.approx(
                sorted(cosines, reverse=True)[:7]
            )
            assert all(
                match["similarity"] == pytest.approx(cosines[match["doc_id"]])
                for match in evidence
            )


def test_drop_toxic_keeps_clean_documents_and_preserves_columns(spark, known):
    docs_df = documents(
        spark,
        [
            *labelled_rows(),
            (None, "grobnik vroksa an"),
            (None, "an er"),
            (303, "zwerfel on"),
        ],
    )
    clean_df = drop_toxic(docs_df, known)
    assert clean_df.columns == docs_df.columns
    assert Counter(collect_rows(clean_df, "doc_id")) == Counter(
        [(None,), *((i,) for i in range(400) if i % 7)]
    )


@pytest.mark.parametrize("edits", [1, 80])
def test_near_duplicates_of_long_toxic_document_count_as_one_example(
    spark, known, edits
):
    # The long document and its near duplicates are synthetic text built from random letters.
    rng = random.Random(edits)
    words = [*random_words(rng, 1600), *INSULTS * 10]
    near_duplicates = []
    for doc_id in range(1000, 1300):
        replacements = dict(
            zip(rng.sample(range(1600), edits), random_words(rng, edits))
        )
        near_duplicates.append(
            (
                doc_id,
                " ".join(replacements.get(i, word) for i, word in enumerate(words)),
            )
        )
    labels_df = known.union(
        labels(spark, [(doc_id, 1) for doc_id, _ in near_duplicates])
    )
    docs_df = documents(
        spark,
        [*labelled_rows(), *near_duplicates, *[near_duplicates[0]] * 20, (900, None)],
    )
    scored = collect_rows(
        score_toxicity(docs_df, labels_df), "doc_id", "score", "words", "evidence"
    )
    assert {doc_id for doc_id, score, _, _ in scored if score >= 0.5} == {
        *range(0, 400, 7),
        *range(1000, 1300),
    }
    assert {word for _, _, words, _ in scored for word in words} == set(INSULTS)
    assert {
        match["doc_id"]
        for *_, evidence in scored
        for match in evidence
        if match["doc_id"] >= 1000
    } == {1000}
    assert [score for doc_id, score, _, _ in scored if doc_id == 900] == pytest.approx(
        [44 / 301]
    )


def test_toxic_vocabulary_size_is_not_capped(spark, known):
    # Synthetic words built from random letters stand in for a long list of additional insults.
    rng = random.Random(0)
    extra_insults = random_words(rng, 2500)
    toxic_rows = [
        (doc_id, " ".join(rng.sample(extra_insults * 3, 7500)))
        for doc_id in range(1000, 1030)
    ]
    labels_df = known.union(labels(spark, [(doc_id, 1) for doc_id, _ in toxic_rows]))
    scored = collect_rows(
        score_toxicity(documents(spark, [*labelled_rows(), *toxic_rows]), labels_df),
        "doc_id",
        "score",
        "words",
    )
    assert {doc_id for doc_id, score, _ in scored if score >= 0.5} == {
        *range(0, 400, 7),
        *range(1000, 1030),
    }
    assert {word for _, _, words in scored for word in words} == {
        *INSULTS,
        *extra_insults,
    }


def test_max_examples_limits_sample_size(spark, known):
    scores_df = score_toxicity(
        documents(spark, list(labelled_rows())), known, max_examples=5
    )
    assert 0 < scores_df.selectExpr("explode(evidence.doc_id)").distinct().count() <= 5


@pytest.mark.parametrize(
    ("given", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, given, score):
    docs_df = documents(spark, [(1, "an er"), (2, None), (3, "on")])
    assert (
        collect_rows(score_toxicity(docs_df, labels(spark, given)), "score")
        == [(score,)] * 3
    )


def test_empty_input_returns_no_scores(spark, known):
    assert score_toxicity(documents(spark, []), known).isEmpty()
