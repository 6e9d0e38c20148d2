from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderwatch.llm import queries
from orderwatch.llm.language_model import compute_language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    read_column_by_id,
    split_words,
)

END_TOKEN = None


def extract_ngrams(text):
    """Return the unigram, bigram and trigram ending at each token."""
    tokens = ["", "", *split_words(text), END_TOKEN]
    return [
        [tuple(tokens[end - size : end]) for size in (1, 2, 3)]
        for end in range(3, len(tokens) + 1)
    ]


class ReferenceLanguageModel:
    """In-memory reference n-gram model with interpolation weights fitted on every tuning token."""

    def __init__(self, train_texts, tuning):
        self.vocabulary = {
            event[0] for text in train_texts + tuning for event in extract_ngrams(text)
        }
        self.weights = []
        self.count(train_texts)
        for order in range(3):
            buckets = defaultdict(list)
            for event in (event for text in tuning for event in extract_ngrams(text)):
                if context_count := self.contexts[event[order][:-1]]:
                    estimates = self.ngrams[
                        event[order]
                    ] / context_count, self.probability(event)
                    buckets[int(2 * math.log2(context_count))].append(estimates)
            self.weights.append(
                {
                    bucket: self.maximise(*np.array(buckets[bucket]).T)
                    for bucket in sorted(buckets)
                }
            )
        self.count(train_texts + tuning)

    def count(self, texts):
        self.ngrams = Counter(
            ngram for text in texts for event in extract_ngrams(text) for ngram in event
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.ngrams.elements())

    @staticmethod
    def maximise(mle_probs, below):
        weight = 0.5
        for _ in range(2000):
            weight = (
                (weight * mle_probs / (weight * mle_probs + (1 - weight) * below)).sum()
                + 0.5
            ) / (len(mle_probs) + 1)
        return weight

    def probability(self, event):
        interpolated = 1 / (len(self.vocabulary) + 1)
        for ngram, weights in zip(event, self.weights):
            if context_count := self.contexts[ngram[:-1]]:
                weight = np.interp(
                    int(2 * math.log2(context_count)),
                    list(weights),
                    list(weights.values()),
                )
                interpolated = (
                    weight * self.ngrams[ngram] / context_count
                    + (1 - weight) * interpolated
                )
        return interpolated


def phrases(seed):
    rng = random.Random(seed)
    return " ".join(
        prose(rng.randrange(60), 4) if rng.random() < 0.7 else prose(-seed, 2)
        for _ in range(8)
    )


def test_multi_block_scores_match_reference_model(spark):
    texts = [*EDGE_CASE_TEXTS[:10], *map(phrases, range(300))]
    docs = documents(spark, texts)
    tuning_ids = {
        row.doc_id for row in docs.filter("xxhash64(doc_id) % 10 = 0").collect()
    }
    training_ids = [doc_id for doc_id in range(len(texts)) if doc_id % 4]
    model = ReferenceLanguageModel(
        *(
            [
                texts[doc_id]
                for doc_id in training_ids
                if (doc_id in tuning_ids) == is_tuning
            ]
            for is_tuning in (False, True)
        )
    )
    result = collect_by_id(
        compute_language_model_scores(docs, F.col("doc_id") % 4 > 0, block_bytes=5000)
    )
    for doc_id, text in enumerate(texts):
        expected = sum(
            math.log10(model.probability(event)) for event in extract_ngrams(text)
        )
        assert result[doc_id].score == pytest.approx(expected, rel=2e-3)
    held_out_rows = [row for row in result.values() if not row.training]
    assert sum(row.score for row in held_out_rows) > 0.7 * sum(
        row.base_score for row in held_out_rows
    )

    first, second = split_words(texts[11])[:2]
    next_tokens = [token for (token,) in model.vocabulary] + ["unseen"]
    total = sum(
        model.probability([(token,), (second, token), (first, second, token)])
        for token in next_tokens
    )
    assert total == pytest.approx(1)

    for doc_id in range(30):
        model.count(
            [texts[other_id] for other_id in training_ids if other_id != doc_id]
        )
        expected = sum(
            math.log10(model.probability(event))
            for event in extract_ngrams(texts[doc_id])
        )
        assert result[doc_id].left_out_score == pytest.approx(expected, rel=2e-3)


def test_query_returns_exact_counts_and_beats_baseline_on_held_out_texts(
    spark, medium_dir
):
    tokens = {
        doc_id: [*split_words(text), END_TOKEN]
        for doc_id, text in read_column_by_id(medium_dir).items()
    }
    held_out_ids = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id, doc_tokens in tokens.items()
        if doc_id not in held_out_ids
        for token in doc_tokens
    )
    total = counts.total()
    result = collect_by_id(queries.text_likelihoods(spark, medium_dir))
    for doc_id, doc_tokens in tokens.items():
        base_score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in doc_tokens
        )
        in_vocab_count = sum(token in counts for token in doc_tokens)
        assert result[doc_id][:6] == (
            doc_id,
            doc_id in held_out_ids,
            len(doc_tokens),
            in_vocab_count,
            total,
            pytest.approx(base_score),
        )
    assert sum(result[doc_id].score for doc_id in held_out_ids) > sum(
        result[doc_id].base_score for doc_id in held_out_ids
    )

    def median_score_per_token(ids):
        return np.median(
            [result[doc_id].left_out_score / result[doc_id].n_tokens for doc_id in ids]
        )

    assert all(
        result[doc_id].left_out_score == result[doc_id].score for doc_id in held_out_ids
    )
    assert median_score_per_token(tokens.keys() - held_out_ids) == pytest.approx(
        median_score_per_token(held_out_ids), rel=0.05
    )


def test_edge_case_rows_are_counted_and_scored(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "x"), (None, "x unseen")]
    docs = documents(spark, rows).withColumns(
        {"tuning": F.lit("clash"), "score": F.lit("clash")}
    )
    result = (
        compute_language_model_scores(docs, F.col("doc_id") >= 0, order=2)
        .orderBy("doc_id")
        .collect()
    )
    lengths = [
        3,
        1,
        1,
        1,
        1,
        2,
        *(len(split_words(text)) + 1 for text in EDGE_CASE_TEXTS[4:]),
    ]
    assert [row.n_tokens for row in result] == lengths and result[0][:5] == (
        None,
        False,
        3,
        2,
        sum(lengths[1:]),
    )
    assert (
        all(-math.inf < row.score < 0 for row in result)
        and result[1].score == result[2].score
    )


def test_scores_are_zero_without_training_documents(spark):
    result = compute_language_model_scores(
        documents(spark, ["a b", None]), F.lit(False), order=1
    )
    assert sorted(result.collect()) == [
        (0, False, 3, 0, 0, 0.0, 0.0, 0.0),
        (1, False, 1, 0, 0, 0.0, 0.0, 0.0),
    ]
    assert (
        compute_language_model_scores(documents(spark, []), F.lit(True)).collect() == []
    )
