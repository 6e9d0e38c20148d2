"""Draw a bounded sample of examples with Spark, and fit a small linear classifier to it."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(num_folds: int, key: str = "doc_id") -> Column:
    """Flag the holdout fold: rows where the CRC-32 of ``key``, cast to string, is 1 modulo ``num_folds``."""
    return (F.crc32(F.col(key).cast("string").cast("binary")) % num_folds).eqNullSafe(1)


def bounded_sample(df: DataFrame, max_rows: int, key: str = "doc_id") -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest key hashes, prefiltering to limit how many are collected."""
    key_hash = F.pmod(F.xxhash64(key), F.lit(2**48))
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(key_hash < fraction * 2**48).orderBy(key_hash).limit(max_rows)


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with ``shape`` (examples, features)."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Return (examples, classes) logits. Class 0 is fixed at 0; each other class has a weight row ending in its bias."""
        class_logits = [
            np.bincount(
                self.row, self.value * class_weights[self.column], self.shape[0]
            )
            + class_weights[-1]
            for class_weights in weights
        ]
        return np.column_stack([np.zeros(self.shape[0]), *class_logits])


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_logistic(
    examples: SparseMatrix,
    labels: np.ndarray,
    classes: int,
    penalty: float,
    least: np.ndarray | float = -np.inf,
    importance: np.ndarray | float = 1.0,
    steps: int = 120,
) -> np.ndarray:
    """Fit weights that minimise the total log loss plus an L2 ``penalty``, subject to the lower bound ``least``.

    ``importance`` is the sample weight applied to each example's loss.
    The penalty shrinks each weight towards 0, or towards ``least`` where it is positive and so acts as a prior.
    Resilient propagation (Rprop) adapts a step size per weight, which suits features with skewed frequencies like words.
    """
    num_features = examples.shape[1]
    weights = prior = np.maximum(np.zeros((classes - 1, num_features + 1)), least)
    step_sizes = np.full_like(weights, 0.1)
    prev_signs = np.zeros_like(weights)
    for _ in range(steps):
        errors = (softmax(examples.logits(weights)) - np.eye(classes)[labels]).T[
            1:
        ] * importance
        gradient = penalty * (weights - prior)
        for class_gradient, error in zip(gradient, errors):
            class_gradient[:-1] += np.bincount(
                examples.column, examples.value * error[examples.row], num_features
            )
            class_gradient[-1] += error.sum()
        sign_agreement = np.sign(gradient) * prev_signs
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0),
            0.5,
        )
        prev_signs = np.where(sign_agreement < 0, 0.0, np.sign(gradient))
        weights = np.maximum(weights - step_sizes * prev_signs, least)
    return weights
