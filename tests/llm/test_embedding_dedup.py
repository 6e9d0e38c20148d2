from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from orderwatch.llm import queries
from orderwatch.llm.embedding_dedup import find_embedding_duplicate_groups
from orderwatch.llm.projection_passes import RandomProjectionSearch
from orderwatch.storage.scratch import ScratchDir
from tests.llm.corpus import collect_by_id, find_connected_components, read_column_by_id


def make_embeddings_df(spark, rows):
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    return spark.createDataFrame(table).repartition(3)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(vectors, cosines, rng):
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def get_actual_and_expected_link_counts(spark, vectors, **options):
    """Return per-vector link counts from the search and from a brute-force comparison of all pairs."""
    result = find_embedding_duplicate_groups(
        make_embeddings_df(spark, list(enumerate(vectors))), **options
    ).orderBy("vec_id")
    adjacency = (
        normalize_vectors(vectors.astype(float))
        @ normalize_vectors(vectors.astype(float)).T
        >= 0.9
    )
    return (
        np.array([row.n_links for row in result.collect()]),
        adjacency.sum(axis=1) - 1,
    )


def test_clusters_larger_than_window_match_brute_force(spark):
    rng = np.random.default_rng(1)

    def make_cluster(count, spread):
        return normalize_vectors(rng.normal(size=32)) + spread * normalize_vectors(
            rng.normal(size=(count, 32))
        )

    variable_spread_cluster = make_cluster(500, rng.uniform(0.05, 0.36, size=(500, 1)))
    clusters = [
        variable_spread_cluster,
        make_cluster(300, 0),
        make_cluster(60, 0.33),
        make_cluster(3, 0.1),
        make_cluster(400, 100),
    ]
    vectors = rng.permutation(
        np.vstack(clusters) * rng.uniform(0.1, 10, size=(1263, 1))
    ).astype(np.float32)
    adjacency = (
        normalize_vectors(vectors.astype(float))
        @ normalize_vectors(vectors.astype(float)).T
        >= 0.9
    )
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (
            vec_id,
            adjacency[vec_id].sum() - 1,
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in component_ids
    ]
    result = find_embedding_duplicate_groups(
        make_embeddings_df(spark, list(enumerate(vectors))),
        window=32,
        block_vectors=100,
    )
    assert sorted(result.collect()) == expected


def test_neighbours_link_to_all_duplicates_beyond_total_window_capacity(spark):
    rng = np.random.default_rng(3)
    exact, near = (
        np.tile(centre, (1000, 1))
        for centre in normalize_vectors(rng.normal(size=(2, 64)))
    )
    neighbours = rotate_to_cosine(
        np.vstack([exact[:20], near[:20]]), rng.uniform(0.9001, 0.92, size=(40, 1)), rng
    )
    other_cluster = rotate_to_cosine(np.tile(neighbours[-1], (100, 1)), 0.9999, rng)
    parts = [
        exact,
        rotate_to_cosine(near, 0.9999, rng),
        neighbours,
        neighbours[::4],
        other_cluster,
    ]
    vectors = np.vstack(parts).astype(np.float32)
    assert 16 * RandomProjectionSearch(0.9, window=16).passes(len(vectors)) < 1000
    actual, expected = get_actual_and_expected_link_counts(spark, vectors, window=16)
    assert actual.sum() == expected.sum()
    assert actual.tolist() == expected.tolist()


def test_links_pairs_at_threshold_but_not_below(spark):
    rng = np.random.default_rng(2)
    originals, noise = normalize_vectors(rng.normal(size=(2, 3000, 64)))
    orthogonal = normalize_vectors(
        noise - originals * (noise * originals).sum(axis=1, keepdims=True)
    )
    cosines = np.where(np.arange(3000) < 2500, 0.90001, 0.89999)[:, None]
    rotated = cosines * originals + np.sqrt(1 - cosines**2) * orthogonal
    result = collect_by_id(
        find_embedding_duplicate_groups(
            make_embeddings_df(spark, list(enumerate(np.vstack([originals, rotated]))))
        ),
        "vec_id",
    )
    matched_ids = [
        vec_id
        for vec_id in range(3000)
        if result[vec_id + 3000][1:] == (1, vec_id, False)
    ]
    assert len(matched_ids) >= 0.99 * 2500 and max(matched_ids) < 2500
    assert sum(row.n_links for row in result.values()) == 2 * len(matched_ids)


def make_loose_cluster():
    """Return 4,000 vectors with pairwise cosine similarity of about 0.7, followed by 1,000 unrelated vectors.

    Within the cluster, vectors 2,000 rows apart are near-duplicates with a similarity of 0.901.
    """
    rng = np.random.default_rng(4)
    residuals = normalize_vectors(rng.normal(size=(2000, 255)))
    paired_residuals = np.vstack(
        [residuals, rotate_to_cosine(residuals, (0.901 - 0.7) / 0.3, rng)]
    )
    cluster = np.column_stack(
        [np.full(4000, math.sqrt(0.7)), math.sqrt(0.3) * paired_residuals]
    )
    return np.vstack([cluster, rng.normal(size=(1000, 256))]).astype(np.float32)


def test_projection_candidates_have_high_recall_and_few_false_positives(spark):
    vectors_df = make_embeddings_df(spark, list(enumerate(make_loose_cluster()))).toDF(
        "node", "vector"
    )
    with ScratchDir(spark) as scratch:
        pairs = (
            RandomProjectionSearch(0.9, window=8)
            .candidates(vectors_df, scratch)
            .collect()
        )
    assert sum(pair.neighbour == pair.node + 2000 for pair in pairs) >= 0.995 * 2000
    assert len(pairs) <= 2100 and not any(pair.crowd for pair in pairs)


def test_chain_connected_to_dense_cluster_keeps_all_links(spark):
    rng = np.random.default_rng(5)
    angles = math.acos(0.93) * np.arange(5)
    chain = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((5, 30))])
    vectors = np.vstack(
        [rotate_to_cosine(np.tile(chain[0], (200, 1)), 0.9999, rng), chain[1:]]
    ).astype(np.float32)
    actual, expected = get_actual_and_expected_link_counts(spark, vectors, window=32)
    assert actual.tolist() == expected.tolist() and actual[-4:].tolist() == [
        201,
        2,
        2,
        1,
    ]


def test_query_matches_brute_force_on_sample_with_near_duplicates(
    spark, medium_dir, tmp_path
):
    rng = np.random.default_rng(6)
    sample = normalize_vectors(
        np.array(
            list(read_column_by_id(medium_dir, "embeddings", "embedding").values())
        )
    )
    near_duplicates = rotate_to_cosine(
        np.repeat(sample[:20], np.arange(20), axis=0), 0.96, rng
    )
    vectors = np.vstack([sample, near_duplicates]).astype(np.float32)
    make_embeddings_df(spark, list(enumerate(vectors))).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    adjacency = (
        normalize_vectors(vectors.astype(float))
        @ normalize_vectors(vectors.astype(float)).T
        >= 0.9
    )
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (
            vec_id,
            adjacency[vec_id].sum() - 1,
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in component_ids
    ]
    assert sorted(queries.near_embeddings(spark, str(tmp_path)).collect()) == expected


def test_finds_pairs_inside_loose_cluster(spark):
    actual, expected = get_actual_and_expected_link_counts(
        spark, make_loose_cluster(), window=8
    )
    assert (actual <= expected).all() and expected.sum() == 4000
    assert actual.sum() >= 0.995 * 4000


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [3e38, 3e38]),
        (22, [1e-40, 1e-40]),
        (23, [1.0, 1.0, 0.0]),
    ]
    df = make_embeddings_df(
        spark, [*enumerate(invalid_vectors * 2), *valid_rows, (None, [1.0, 1.0])]
    )
    result = find_embedding_duplicate_groups(
        df.withColumns({"node": F.lit("clash"), "n_links": F.lit(9)})
    ).orderBy("vec_id")
    expected_valid = [
        (20, 2, 20, True),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (23, 0, 23, True),
    ]
    assert result.collect() == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(14)),
        *expected_valid,
    ]
    assert (
        find_embedding_duplicate_groups(make_embeddings_df(spark, [])).collect() == []
    )


def test_pass_count_grows_slower_than_cube_root_of_row_count():
    passes_1k, passes_1m, passes_1b = (
        RandomProjectionSearch(0.9).passes(10**power) for power in (3, 6, 9)
    )
    assert (
        passes_1k < passes_1m < 10 * passes_1k
        and passes_1m < passes_1b < 10 * passes_1m
    )
