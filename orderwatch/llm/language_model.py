"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

The model starts from a uniform distribution over the vocabulary and one unknown token. Each order then interpolates
its maximum-likelihood estimate with the next lower order, using a weight that depends on the context's frequency.
The weights are fitted by expectation-maximisation (EM) on tuning documents whose counts are held out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.arrays import decode_varints, slice_by_size, encode_varints
from orderwatch.llm.ngram_counts import NgramCounter, NgramCounts
from orderwatch.llm.texts import limit_arrow_batch_size, sanitize_text
from orderwatch.storage.scratch import ScratchDir, materialize, freeing_shuffles

# Contexts are bucketed by count on a log2 scale, with two buckets per power of two.
_NUM_BUCKETS = 128
# The log2 ratio of two estimates is quantized in steps of 1/32. The lowest step represents a ratio of 0.
_STEPS_PER_DOUBLING, _STEPS = 32, 4096


@dataclass(frozen=True)
class InterpolationModel:
    """The vocabulary size and the interpolation weights per context bucket for each order, starting with unigrams."""

    vocabulary: int
    weights: Sequence[np.ndarray] = ()

    def probabilities(
        self, counts: np.ndarray, context_counts: np.ndarray
    ) -> np.ndarray:
        """Return each token's interpolated probability, given its n-gram and context counts for each order."""
        probs = np.full(counts.shape[1], 1 / (self.vocabulary + 1))
        for bucket_weights, count, context_count in zip(
            self.weights, counts, context_counts
        ):
            seen = context_count > 0
            context_count = np.maximum(context_count, 1)
            probs += (
                seen
                * bucket_weights[_bucket_context_counts(context_count)]
                * (count / context_count - probs)
            )
        return probs


def compute_language_model_scores(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    tuning_folds: int = 10,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Train on the rows where ``training`` is true, and score all rows.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    and two log10 probabilities of the text: ``score``, and ``base_score`` from a unigram model with add-0.5 smoothing.
    ``left_out_score`` is the leave-one-out ``score``: it excludes the document's own counts but uses the same weights
    and vocabulary. Use it for filtering, since a training document's own counts inflate ``score`` whatever its content.

    Text is split on ASCII whitespace, A to Z are lower-cased, and one end token is appended. One in ``tuning_folds``
    training documents, selected by a hash of its id, is used to tune the weights; scoring uses all training counts.

    Null or empty text yields only the end token. Duplicate rows and rows with a null id are counted like any others.
    With no tuning documents all weights are 0.5, and with no training documents all scores are 0. Other
    columns are dropped. N-grams are identified by 64-bit hashes.
    """
    if order < 1 or tuning_folds < 2:
        raise ValueError("order must be at least 1, and tuning_folds at least 2")
    training = F.coalesce(training, F.lit(False))
    is_tuning = training & (F.xxhash64("doc_id") % tuning_folds == 0)
    prepared_df = limit_arrow_batch_size(docs).select(
        F.col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        training.alias("training"),
        is_tuning.alias("tuning"),
    )
    with ScratchDir(docs.sparkSession) as scratch, freeing_shuffles(docs.sparkSession):
        counter = NgramCounter(prepared_df, order, block_bytes, scratch)
        totals = {
            "tokens": counter.tokens.training,
            "documents": counter.documents.training,
        }
        score_fn = partial(
            _score_documents,
            mixture=_tune_interpolation_weights(counter, order, scratch),
            **totals,
        )
        count_fields = "n_tokens long, n_known long, train_tokens long"
        schema = f"doc_id long, training boolean, {count_fields}, base_score double, score double, left_out_score double"
        return materialize(counter.map_documents(score_fn, schema))


def _bucket_context_counts(context_counts: np.ndarray) -> np.ndarray:
    return (2 * np.log2(context_counts)).astype(np.int64)


def _get_context_counts(
    counts: np.ndarray, doc_starts: np.ndarray, tokens: ArrayLike, documents: ArrayLike
) -> np.ndarray:
    """Derive context counts from the (n-1)-gram ending at the previous token. Start markers occur once per document."""
    context_counts = np.roll(counts, (1, 1), axis=(0, 1))
    context_counts[:, doc_starts] = documents
    context_counts[0] = tokens
    return context_counts


def _score_documents(
    counts: NgramCounts, mixture: InterpolationModel, tokens: int, documents: int
) -> pa.Table:
    ngram_counts = counts.counts
    doc_lengths = counts.documents["n_tokens"].to_numpy()
    base_probs = (ngram_counts[0] + 0.5) / (tokens + 0.5 * (mixture.vocabulary + 1))
    probs = mixture.probabilities(
        ngram_counts,
        _get_context_counts(ngram_counts, counts.starts, tokens, documents),
    )
    left_out_counts = ngram_counts - counts.own()
    is_training = counts.tokens_in("training")
    left_out_totals = (
        tokens - is_training * np.repeat(doc_lengths, doc_lengths),
        documents - is_training[counts.starts],
    )
    left_out_probs = mixture.probabilities(
        left_out_counts,
        _get_context_counts(left_out_counts, counts.starts, *left_out_totals),
    )
    return pa.table(
        {
            **{
                name: counts.documents[name]
                for name in ("doc_id", "training", "n_tokens")
            },
            "n_known": np.add.reduceat(
                ngram_counts[0] > 0, counts.starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(counts.documents), tokens),
            "base_score": np.add.reduceat(np.log10(base_probs), counts.starts),
            "score": np.add.reduceat(np.log10(probs), counts.starts),
            "left_out_score": np.add.reduceat(np.log10(left_out_probs), counts.starts),
        }
    )


def _tune_interpolation_weights(
    counter: NgramCounter, order: int, scratch: ScratchDir
) -> InterpolationModel:
    """Fit the interpolation weights one order at a time, starting with unigrams.

    With the lower orders fixed, a token affects a weight only through the ratio of two estimates. One pass per order
    therefore builds a histogram of tuning tokens by bucket and ratio, and EM iterates on that bounded-size table.
    """
    tokens, documents = (
        totals.training - totals.tuning
        for totals in (counter.tokens, counter.documents)
    )

    def encode_tuning_events(counts: NgramCounts) -> pa.Table:
        events = np.stack(
            [
                counts.counts,
                _get_context_counts(counts.counts, counts.starts, tokens, documents),
            ]
        )
        return pa.table(
            {"events": encode_varints(events.T.ravel(), np.array([0, events.size]))}
        )

    def build_histograms(
        batches: Iterator[pa.RecordBatch], lower_model: InterpolationModel
    ) -> Iterator[pa.RecordBatch]:
        for encoded in (
            batch["events"][chunk]
            for batch in batches
            for chunk in slice_by_size(batch["events"], 2**20)
        ):
            counts, context_counts = decode_varints(encoded).reshape(-1, order, 2).T
            count = counts[len(lower_model.weights)]
            context_count = context_counts[len(lower_model.weights)]
            seen = context_count > 0
            ratio = (
                count[seen]
                / context_count[seen]
                / lower_model.probabilities(counts, context_counts)[seen]
            )
            step = (
                np.rint(_STEPS_PER_DOUBLING * np.log2(np.maximum(ratio, 1e-300)))
                + _STEPS // 2
            )
            cells = _bucket_context_counts(context_count[seen]) * _STEPS + step.clip(
                0, _STEPS - 1
            ).astype(np.int64)
            yield pa.record_batch(
                list(np.unique(cells, return_counts=True)), ["cell", "tokens"]
            )

    events = scratch.keep(
        counter.map_tuning_documents(encode_tuning_events, "events binary")
    )
    mixture = InterpolationModel(counter.vocabulary)
    for _ in range(order):
        partial_histograms = events.mapInArrow(
            partial(build_histograms, lower_model=mixture), "cell long, tokens long"
        )
        histogram = (
            partial_histograms.groupBy("cell")
            .agg(F.sum("tokens").alias("tokens"))
            .toArrow()
            .sort_by("cell")
        )
        buckets, steps = np.divmod(histogram["cell"].to_numpy(), _STEPS)
        ratios = np.exp2((steps - _STEPS // 2) / _STEPS_PER_DOUBLING)
        weights = fit_bucket_weights(buckets, ratios, histogram["tokens"].to_numpy())
        mixture = replace(mixture, weights=[*mixture.weights, weights])
    return mixture


def fit_bucket_weights(
    buckets: np.ndarray, ratios: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    """Fit each bucket's weight by EM, given how many ``tokens`` had each ratio of this order's estimate to the lower's.

    Both mixture components get a pseudocount of 0.5, so no weight is 0 or 1. Weights for empty buckets are
    interpolated from their neighbours.
    """
    weights = np.full(_NUM_BUCKETS, 0.5)
    totals = np.bincount(buckets, tokens, _NUM_BUCKETS)
    for _ in range(2000):
        odds = (weights / (1 - weights))[buckets] * ratios
        expected_counts = np.bincount(buckets, tokens * odds / (1 + odds), _NUM_BUCKETS)
        prev_weights = weights
        weights = (expected_counts + 0.5) / (totals + 1)
        if np.abs(weights - prev_weights).max() < 1e-7:
            break
    nonempty_buckets = np.flatnonzero(totals)
    return (
        np.interp(np.arange(_NUM_BUCKETS), nonempty_buckets, weights[nonempty_buckets])
        if len(nonempty_buckets)
        else weights
    )
