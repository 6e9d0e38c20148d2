from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderwatch.llm.hard_negatives import mine_hard_negatives
from orderwatch.llm.sign_codes import QueryBitPlanes, SignCodes
from tests.llm.corpus import read_column_by_id

SCHEMA = "vec_id long, embedding array<double>, label int"


def mine_brute_force(rows, every, max_positives=5, max_negatives=10):
    quantized_by_id = {
        vec_id: (label, [math.floor(256 * value) for value in vector])
        for vec_id, vector, label in rows
        if None not in (label, vector)
        and all(value is not None and math.isfinite(value) for value in vector)
    }
    for anchor, (label, query) in quantized_by_id.items():
        if anchor % every == 0:
            candidates = [
                (key, *row)
                for key, row in quantized_by_id.items()
                if key != anchor and len(row[1]) == len(query)
            ]
            ranked = sorted(
                (-math.sumprod(query, vector), key, candidate_label == label)
                for key, candidate_label, vector in candidates
            )
            for positive_score, positive in [
                (-sort_score, key)
                for sort_score, key, same_label in ranked
                if same_label
            ][:max_positives]:
                negatives = [
                    (key, -sort_score)
                    for sort_score, key, same_label in ranked
                    if not same_label
                ]
                hard_negatives = [
                    (key, score)
                    for key, score in negatives
                    if 30 * positive_score <= 100 * score <= 90 * positive_score
                ]
                for rank, (negative, negative_score) in enumerate(
                    hard_negatives[:max_negatives], start=1
                ):
                    yield anchor, positive, rank, negative, positive_score, negative_score


def collect_hard_negatives(spark, rows, every, **options):
    df = spark.createDataFrame(rows, SCHEMA)
    return sorted(
        mine_hard_negatives(df, F.col("vec_id") % every == 0, **options).collect()
    )


@pytest.mark.parametrize("levels", [1, 4])
@pytest.mark.parametrize("size", [0, 1, 64, 200])
def test_inner_products_lie_within_bounds(size, levels):
    rng = np.random.default_rng(size)
    random_vectors = rng.normal(size=(200, size)) * 10.0 ** rng.integers(0, 8, (200, 1))
    vectors = np.vstack(
        [
            random_vectors,
            -random_vectors[:9],
            np.eye(3, size),
            np.ones((1, size)),
            np.zeros((1, size)),
        ]
    ).astype(np.int64)
    lower, upper = QueryBitPlanes(vectors, levels).intervals(
        SignCodes.of(vectors, levels)
    )
    assert ((lower <= vectors @ vectors.T) & (vectors @ vectors.T <= upper)).all()


def test_upper_bounds_prune_most_unrelated_rows():
    vectors = (np.random.default_rng(1).normal(size=(5000, 64)) * 32).astype(np.int64)
    tenth_best = np.sort(vectors[:50] @ vectors.T)[:, -10, None]
    _, upper = QueryBitPlanes(vectors[:50], 4).intervals(SignCodes.of(vectors, 4))
    assert (upper >= tenth_best).mean() < 0.1


@pytest.mark.parametrize(
    "options", [{}, {"block_rows": 40, "levels": 1}], ids=["one tile", "many tiles"]
)
def test_triplets_match_brute_force_on_sample(spark, sample_dir, options):
    labels = read_column_by_id(sample_dir, "embeddings", "label")
    rows = [
        (key, vector, labels[key])
        for key, vector in read_column_by_id(
            sample_dir, "embeddings", "embedding"
        ).items()
    ]
    expected = sorted(mine_brute_force(rows, every=5))
    assert (
        len(expected) > 4000
        and collect_hard_negatives(spark, rows, 5, **options) == expected
    )


def test_handles_ties_many_duplicates_and_edge_case_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.integers(-3, 4, (1200, 4)) / 256).tolist() + [
        [0.01, 0.01, 0.0, -0.004]
    ] * 600
    vectors += [
        None,
        [],
        [],
        [],
        [0.0] * 4,
        [1.0, None, 0.0, 0.0],
        [math.nan] * 4,
        [math.inf] * 4,
        [1e6] * 4,
    ] * 9
    vectors += rng.normal(size=(90, 70)).tolist()
    labels = rng.choice([0, 0, 1, 2, None], len(vectors)).tolist()
    rows = list(zip((rng.permutation(len(vectors)) - 500).tolist(), vectors, labels))
    assert collect_hard_negatives(spark, rows, 6) == sorted(
        mine_brute_force(rows, every=6)
    )


def test_score_range_is_inclusive(spark):
    scores = {1: 100, 2: 91, 3: 90, 4: 30, 5: 29}
    rows = [
        (0, [1 / 256], 0),
        *[(key, [score / 256], int(key > 1)) for key, score in scores.items()],
    ]
    assert collect_hard_negatives(spark, rows, 100) == [
        (0, 1, 1, 3, 100, 90),
        (0, 1, 2, 4, 100, 30),
    ]


def test_handles_duplicate_and_null_ids_huge_values_column_collisions_and_empty_input(
    spark,
):
    rows = [(0, [1.0], 0), (0, [1.0], 0), (1, [1.0], 0), (2, [0.4], 1), (2, [0.5], 1)]
    rows += [(None, [0.6], 1), (3, [1e30], 0)]
    colliding_columns = {
        name: F.lit(name)
        for name in (
            "vector",
            "row",
            "score",
            "bands",
            "is_anchor",
            "dimensions",
            "rank",
        )
    }
    df = spark.createDataFrame(rows, SCHEMA).withColumns(colliding_columns)
    assert mine_hard_negatives(df, F.col("vec_id") == 0).collect() == [
        (0, 1, 1, 2, 65536, 32768)
    ]
    assert (
        mine_hard_negatives(df, F.lit(None)).collect()
        == collect_hard_negatives(spark, [], 1)
        == []
    )
