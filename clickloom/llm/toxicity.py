"""Toxicity scoring using k-nearest neighbours (k-NN) over labelled documents.

With a full vocabulary, neighbours would match on topic rather than tone. The vocabulary is therefore limited to words
and stems that are significantly more common in toxic examples, plus one out-of-vocabulary term for all other words. A
document's TF-IDF vector then captures which toxic terms it contains and their weight relative to the rest of the text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.batches import (
    Batches,
    to_binary_array,
    get_bytes_and_offsets,
    map_batches,
    slice_text_batches,
)
from clickloom.llm.block_max import DECIMALS, BlockMaxIndex
from clickloom.llm.columns import KEY_TYPE, doc_id, doc_key, text_or_empty
from clickloom.llm.near_copies import (
    NUM_HASHES,
    find_near_duplicate_representatives,
    compute_minhash_signatures,
)
from clickloom.sinks.scratch import Scratch, materialize

MAX_TERM_LENGTH = 64
# Prefix lengths used as stems to match the inflected forms of a word.
STEM_LENGTHS = (4, 5, 6, 7)
# Caps a term's count per example during term selection. Also the minimum number of toxic examples it must occur in.
USES_PER_EXAMPLE = 3
# Keeps the inverse-distance weight of an identical example finite.
DISTANCE_FLOOR = 0.05
_EVIDENCE_TYPE = pa.list_(
    pa.struct(
        {"doc_id": pa.int64(), "similarity": pa.float64(), "toxic_share": pa.float64()}
    )
)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    n_neighbours: int = 7,
    max_examples: int = 50_000,
) -> DataFrame:
    """Score each document by a weighted vote of its nearest examples in `labels` (`doc_id`, `toxic` 0 or 1).

    The training examples are a deterministic sample of at most `max_examples` labelled documents. This bounds the size
    of the index, which is broadcast with all selected terms of the examples. Near-duplicates with the same label are
    deduplicated, keeping the smallest id. Document frequencies are computed over all documents. Neighbours are found by
    exact TF-IDF cosine similarity and weighted by inverse squared distance. Platt scaling, fitted on leave-one-out
    votes, converts votes to probabilities.

    Returns one row per input row: `doc_id`, `score` from 0 to 1, the neighbours as `evidence` (`doc_id`, `similarity`,
    and the `toxic_share` among examples with the same vector), the matched vocabulary `words`, and `doc_key`.

    Texts that are null or have no words get the prior (the fraction of toxic examples, or 0 if there are none). Texts
    are never truncated. Labels with a null id or value are ignored. Conflicting labels and identical texts are merged
    into one example, which is toxic if any of them is. Ties between neighbours are broken deterministically. Duplicate
    rows and rows with a null id are all scored. Other columns are ignored, and empty input returns an empty result.
    """
    texts = docs.select(doc_key(), text_or_empty())
    with Scratch(docs.sparkSession) as scratch:
        sampled_labels = F.broadcast(_sample_labels(labels, max_examples))
        labelled = scratch.save(
            texts.join(sampled_labels, F.col("doc_key.doc_id") == F.col("doc_id"))
        )
        examples = F.broadcast(scratch.save(_distinct_examples(labelled)))
        vocabulary = _select_toxic_terms(_example_texts(labelled, examples))
        counts = scratch.save(_term_counts(texts, vocabulary))
        vectors = (
            counts.join(examples, "doc_key")
            .selectExpr("doc_key.doc_id", "toxic", "terms", "counts")
            .distinct()
        )
        model = _Voters.fit(
            vectors.toArrow(), _compute_idf(counts, len(vocabulary) + 1), n_neighbours
        )
        scored = _knn_vote(counts, model, vocabulary)
        return materialize(
            scored.select("doc_key.doc_id", "score", "evidence", "words", "doc_key")
        )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return the documents whose `score_toxicity` score is below the threshold, preserving all columns."""
    toxic_keys = (
        score_toxicity(docs, labels)
        .filter(F.col("score") >= threshold)
        .select("doc_key")
    )
    keyed_docs = docs.select(doc_key(), F.struct("*").alias("document"))
    return keyed_docs.join(toxic_keys, "doc_key", "left_anti").select("document.*")


@dataclass(frozen=True)
class _Voters:
    """A k-NN model. Each index row has a document id and the total and toxic counts of examples sharing its vector."""

    index: BlockMaxIndex
    idf: np.ndarray
    neighbours: int
    doc_ids: np.ndarray
    examples: np.ndarray
    toxic: np.ndarray
    prior: float
    curve: tuple[float, float] = (0.0, 0.0)

    @classmethod
    def fit(cls, examples: pa.Table, idf: np.ndarray, n_neighbours: int) -> "_Voters":
        """Index the examples `(doc_id, toxic, terms, counts)` and calibrate their votes."""
        by_vector = {}
        for example in examples.sort_by("doc_id").to_pylist():
            if example["terms"]:
                weights = _tf_idf(idf, example["terms"], example["counts"]).round(
                    DECIMALS + 2
                )
                by_vector.setdefault(
                    (tuple(example["terms"]), weights.tobytes()), []
                ).append(example)
        # Sorting clusters similar vectors into blocks. Only the first few copies of a vector can ever be neighbours.
        vectors = [
            (np.array(terms), np.frombuffer(weights))
            for terms, weights in sorted(by_vector)
        ]
        groups = [by_vector[vector] for vector in sorted(by_vector)]
        sizes = np.array([len(group) for group in groups], np.int64)
        toxic_counts = np.array(
            [sum(example["toxic"] for example in group) for group in groups], np.int64
        )
        row_groups = np.repeat(
            np.arange(len(groups)), np.minimum(sizes, n_neighbours + 1)
        )
        doc_ids = np.array(
            [
                example["doc_id"]
                for group in groups
                for example in group[: n_neighbours + 1]
            ],
            np.int64,
        )
        index = _build_index([vectors[group_id] for group_id in row_groups], len(idf))
        prior = pc.mean(examples["toxic"]).as_py() or 0.0
        model = cls(
            index,
            idf,
            n_neighbours,
            doc_ids,
            sizes[row_groups],
            toxic_counts[row_groups],
            prior,
        )

        samples = []
        for group_id, vector in enumerate(vectors):
            rows, similarities = index.search(*vector, n_neighbours + 1)
            # Leave-one-out: drop the top match as the example itself, and exclude its label from its duplicates' votes.
            rows, similarities, same_group = (
                rows[1:],
                similarities[1:],
                row_groups[rows[1:]] == group_id,
            )
            for label, count in (
                (1, toxic_counts[group_id]),
                (0, sizes[group_id] - toxic_counts[group_id]),
            ):
                if count and len(rows):
                    toxic_shares = (model.toxic[rows] - same_group * label) / (
                        model.examples[rows] - same_group
                    )
                    samples.append(
                        (_weighted_vote(toxic_shares, similarities), label, count)
                    )
        return replace(
            model, curve=_fit_platt_scaling(np.array(samples).reshape(-1, 3), prior)
        )

    def judge(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[tuple]]:
        """Return a document's toxicity score and the neighbours that contributed to it."""
        rows, similarities = self.index.search(
            terms, _tf_idf(self.idf, terms, counts), self.neighbours
        )
        toxic_shares = self.toxic[rows] / self.examples[rows]
        evidence = list(
            zip(
                self.doc_ids[rows].tolist(),
                similarities.tolist(),
                toxic_shares.tolist(),
            )
        )
        if not evidence or self.prior in (0, 1):
            return self.prior, evidence
        slope, intercept = self.curve
        return (
            float(
                _logistic(
                    slope * _weighted_vote(toxic_shares, similarities) + intercept
                )
            ),
            evidence,
        )


def _sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    valid_labels = labels.select(
        doc_id(), (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    labels_by_id = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return labels_by_id.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def _distinct_examples(labelled: DataFrame) -> DataFrame:
    """Deduplicate examples, returning each representative's `doc_key`, `toxic` and count of `rows` with its exact text.

    Near-duplicates with different labels are kept separate, since the few words that differ are the discriminative ones.
    """

    def compute_signatures(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            signatures = to_binary_array(
                compute_minhash_signatures(batch["text"]).ravel(),
                np.arange(len(batch) + 1) * NUM_HASHES,
            )
            yield pa.record_batch(
                {
                    "doc_key": batch["doc_key"],
                    "toxic": batch["toxic"],
                    "signature": signatures,
                }
            )

    with_signatures = map_batches(
        labelled, compute_signatures, f"doc_key {KEY_TYPE}, toxic int, signature binary"
    )
    deduplicated = with_signatures.groupBy("doc_key.text_hash", "signature").agg(
        F.min("doc_key").alias("doc_key"),
        F.max("toxic").alias("toxic"),
        F.count("*").alias("rows"),
    )
    texts = deduplicated.select(
        "doc_key.*", "doc_key", "toxic", "rows", "signature"
    ).toArrow()
    texts = texts.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
    selected = []
    for label in (0, 1):
        subset = texts.filter(pc.equal(texts["toxic"], label))
        signatures = (
            get_bytes_and_offsets(subset["signature"].combine_chunks())[0]
            .view(np.uint32)
            .reshape(-1, NUM_HASHES)
        )
        selected.append(
            subset.select(["doc_key", "toxic", "rows"]).take(
                find_near_duplicate_representatives(signatures)
            )
        )
    examples = pa.concat_tables(selected).combine_chunks()
    return labelled.sparkSession.createDataFrame(
        examples, f"doc_key {KEY_TYPE}, toxic int, rows long"
    )


def _example_texts(labelled: DataFrame, examples: DataFrame) -> DataFrame:
    """Return one row per example, joined with its text. Only texts that occur in multiple rows are shuffled."""
    texts = labelled.drop("toxic")
    deduplicated = texts.join(examples.filter("rows > 1"), "doc_key").dropDuplicates(
        ["doc_key"]
    )
    return texts.join(examples.filter("rows = 1"), "doc_key").unionByName(deduplicated)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct lowercase alphanumeric words, plus the text index and word index of each occurrence.

    Texts are first split on whitespace, which is fast, so that the regex only runs on the distinct parts.
    """
    parts = pc.ascii_split_whitespace(texts)
    encoded_parts = parts.flatten().dictionary_encode()
    split_parts = pc.split_pattern_regex(
        pc.utf8_lower(encoded_parts.dictionary), r"[^\pL\pM\pN]+"
    )
    words = split_parts.flatten().dictionary_encode()
    word_ids_by_part = pa.ListArray.from_arrays(
        split_parts.offsets, words.indices
    ).take(encoded_parts.indices)
    text_ids = pc.list_parent_indices(parts).to_numpy()[
        pc.list_parent_indices(word_ids_by_part).to_numpy()
    ]
    word_ids = word_ids_by_part.flatten().to_numpy()
    is_nonempty = (pc.binary_length(words.dictionary).to_numpy() > 0)[word_ids]
    return words.dictionary, text_ids[is_nonempty], word_ids[is_nonempty]


def _word_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length (e.g. `abus*`), with nulls where a word is too short."""
    yield words
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)


def _select_toxic_terms(examples: DataFrame) -> list[str]:
    """Select words and stems that occur mostly in toxic examples, by likelihood-ratio test, most significant first."""

    def count_occurrences(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            words, text_ids, word_ids = _tokenize(batch["text"])
            for forms in map(pc.dictionary_encode, _word_forms(words)):
                form_ids = forms.indices.fill_null(-1).to_numpy()[word_ids]
                pairs, counts = np.unique(
                    (text_ids << 32 | form_ids)[form_ids >= 0], return_counts=True
                )
                counts = counts.clip(max=USES_PER_EXAMPLE)
                is_toxic = batch["toxic"].to_numpy()[pairs >> 32]
                stats = counts, counts * is_toxic, is_toxic
                sums = (
                    np.bincount(pairs % 2**32, stat, len(forms.dictionary)).astype(
                        np.int64
                    )
                    for stat in stats
                )
                yield pa.record_batch(
                    [forms.dictionary, *sums],
                    ["word", "uses", "toxic_uses", "toxic_texts"],
                )

    n_texts, n_toxic = examples.selectExpr("count(*)", "count_if(toxic = 1)").first()
    if not 0 < n_toxic < n_texts:
        return []
    prior = n_toxic / n_texts
    valid = examples.select(F.make_valid_utf8("text").alias("text"), "toxic")
    partial_counts = map_batches(
        valid,
        count_occurrences,
        "word string, uses long, toxic_uses long, toxic_texts long",
    )
    term_stats = partial_counts.groupBy("word").sum().toDF(*partial_counts.columns)
    toxic, total = F.col("toxic_uses"), F.col("uses")
    is_toxic_term = (F.col("toxic_texts") >= USES_PER_EXAMPLE) & (
        toxic > total * (1 + prior) / 2
    )
    clean_llr = F.when(
        total > toxic, (total - toxic) * F.log((total - toxic) / total / (1 - prior))
    ).otherwise(0)
    llr = toxic * F.log(toxic / total / prior) + clean_llr
    # Correct for multiple testing: a log-likelihood ratio (LLR) of x occurs by chance with probability about exp(-x),
    # and the number of terms grows with the number of examples.
    selected = term_stats.filter(
        is_toxic_term
        & (F.length("word") <= MAX_TERM_LENGTH)
        & (llr >= 2 * math.log(n_texts))
    )
    # Break ties in favour of the most specific term, so a stem is only used where it adds information.
    ranked = selected.orderBy(
        llr.desc(), F.col("word").endswith("*"), F.length("word").desc(), "word"
    )
    return [word for (word,) in ranked.select("word").collect()]


def _term_counts(texts: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Return each text's `terms`, in ascending id order, and their `counts`.

    Each word maps to its highest-ranked matching term, or to the out-of-vocabulary id `len(vocabulary)`.
    """

    def count_terms(batches: Batches) -> Batches:
        vocab_array = pa.array(vocabulary, pa.string())
        for batch in slice_text_batches(batches):
            words, text_ids, word_ids = _tokenize(batch["text"])
            matches = (
                pc.index_in(forms, value_set=vocab_array)
                for forms in _word_forms(words)
            )
            word_to_term = (
                pc.min_element_wise(*matches).fill_null(len(vocab_array)).to_numpy()
            )
            pairs, counts = np.unique(
                text_ids << 32 | word_to_term[word_ids], return_counts=True
            )
            offsets = np.searchsorted(pairs >> 32, np.arange(len(batch) + 1))
            terms, counts = (
                pa.ListArray.from_arrays(offsets, values.astype(np.int32))
                for values in (pairs, counts)
            )
            yield pa.record_batch(
                {"doc_key": batch["doc_key"], "terms": terms, "counts": counts}
            )

    valid = texts.withColumn("text", F.make_valid_utf8("text"))
    return map_batches(
        valid, count_terms, f"doc_key {KEY_TYPE}, terms array<int>, counts array<int>"
    )


def _compute_idf(counts: DataFrame, n_terms: int) -> np.ndarray:
    doc_frequencies = np.zeros(n_terms)
    for term, n_docs in (
        counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        doc_frequencies[term] = n_docs
    return np.log((1 + counts.count()) / (1 + doc_frequencies)) + 1


def _knn_vote(counts: DataFrame, model: _Voters, vocabulary: list[str]) -> DataFrame:
    broadcast_model = counts.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Batches) -> Batches:
        for batch in batches:
            vectors = list(
                zip(
                    map(tuple, batch["terms"].to_pylist()),
                    map(tuple, batch["counts"].to_pylist()),
                )
            )
            predictions = {
                vector: broadcast_model.value.judge(*np.array(vector, np.int64))
                for vector in set(vectors)
            }
            words = [
                [vocabulary[term] for term in terms if term < len(vocabulary)]
                for terms, _ in vectors
            ]
            columns = {
                "doc_key": batch["doc_key"],
                "score": pa.array(
                    [predictions[vector][0] for vector in vectors], pa.float64()
                ),
                "evidence": pa.array(
                    [predictions[vector][1] for vector in vectors], _EVIDENCE_TYPE
                ),
                "words": pa.array(words, pa.list_(pa.string())),
            }
            yield pa.record_batch(columns)

    evidence_ddl = (
        "evidence array<struct<doc_id: long, similarity: double, toxic_share: double>>"
    )
    return map_batches(
        counts,
        predict,
        f"doc_key {KEY_TYPE}, score double, {evidence_ddl}, words array<string>",
    )


def _tf_idf(idf: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    weights = (1 + np.log(counts)) * idf[terms]
    return weights / np.linalg.norm(weights)


def _build_index(
    vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int
) -> BlockMaxIndex:
    rows = np.repeat(np.arange(len(vectors)), [len(terms) for terms, _ in vectors])
    terms = np.concatenate([np.empty(0, np.int64), *(terms for terms, _ in vectors)])
    return BlockMaxIndex(
        rows, terms, np.concatenate([[], *(weights for _, weights in vectors)]), n_terms
    )


def _weighted_vote(toxic_shares: np.ndarray, similarities: np.ndarray) -> float:
    weights = (1 - similarities + DISTANCE_FLOOR) ** -2
    return toxic_shares @ weights / weights.sum()


def _fit_platt_scaling(samples: np.ndarray, prior: float) -> tuple[float, float]:
    """Fit Platt scaling to `(vote, label, weight)` samples and return the non-negative slope and the intercept."""
    votes, labels, weights = samples.T
    n_toxic = weights @ labels
    n_clean = weights @ (1 - labels)
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = _logistic(features @ coefficients)
        hessian = features.T * (
            weights * fitted * (1 - fitted)
        ) @ features + 0.01 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, features.T @ (weights * (targets - fitted))
        ).clip(-2, 2)
    if coefficients[0] <= 0 and 0 < prior < 1:
        return 0.0, math.log(prior / (1 - prior))
    return tuple(coefficients.tolist())


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
