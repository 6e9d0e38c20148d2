"""Group near-duplicate embeddings by cosine similarity and count each embedding's direct links."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.arrays import rebatch_by_group
from orderwatch.llm.graphs import (
    LINK_SCHEMA,
    assign_tiles,
    find_local_components,
    find_connected_components,
    with_component,
)
from orderwatch.llm.projection_passes import RandomProjectionSearch
from orderwatch.llm.texts import limit_arrow_batch_size
from orderwatch.operators.partitioning import skew_join
from orderwatch.storage.scratch import ScratchDir, materialize, freeing_shuffles


def find_embedding_duplicate_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.995,
    window: int = 256,
    block_vectors: int = 1024,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (smallest id in its connected component) and ``kept``.

    Two vectors are linked if their double-precision cosine similarity is at least ``min_cosine``. There are no false
    positives; see ``RandomProjectionSearch`` for ``recall`` and ``window``. The window doesn't cap ``n_links``:
    identical vectors are deduplicated before the search, and a vector linked to one member of a dense cluster is
    compared with all of its members.

    An ``embedding`` that is null, empty or zero, or has a null or non-finite element, has no links, and vectors of
    different dimensions are never linked. Rows that share an id are represented by their maximum vector. A row with
    a null id has no links and a null component, and is kept. Other columns are dropped.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    rows = limit_arrow_batch_size(embeddings).select(
        F.col("vec_id").cast("long"), "embedding"
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_vectors = rows.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    valid_vectors = valid_vectors.groupBy(F.col("vec_id").alias("node")).agg(
        F.max("embedding").alias("vector")
    )

    with ScratchDir(rows.sparkSession) as scratch, freeing_shuffles(rows.sparkSession):
        distinct_vectors = scratch.keep(
            valid_vectors.groupBy("vector").agg(
                F.min("node").alias("node"), F.count("*").alias("copies")
            )
        )
        candidates = RandomProjectionSearch(min_cosine, recall, window).candidates(
            distinct_vectors, scratch
        )
        candidate_nodes = candidates.select(
            F.explode(F.array("node", "neighbour")).alias("node")
        ).distinct()
        vectors = scratch.keep(
            distinct_vectors.join(candidate_nodes, "node").withColumn(
                "norm", _norm("vector")
            )
        )
        links = scratch.keep(
            _verify_pairs(candidates.filter(~F.col("crowd")), vectors, min_cosine)
        )
        dense_clusters = _expand_dense_clusters(
            candidates.filter("crowd"), links, scratch
        )

        cluster_counts = _count_dense_cluster_links(
            vectors.join(dense_clusters, "node"), min_cosine, block_vectors, scratch
        )
        partial_counts = scratch.keep(
            _count_pairwise_links(links, dense_clusters).unionByName(cluster_counts)
        )
        totals = partial_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        linked_nodes = totals.join(
            find_connected_components(partial_counts, scratch), "node", "left"
        )
        linked_nodes = scratch.keep(
            _propagate_to_duplicates(linked_nodes, distinct_vectors, valid_vectors)
        )
        totals = linked_nodes.select(F.col("node").alias("vec_id"), "n_links")
        link_counts = (
            rows.select("vec_id").join(totals, "vec_id", "left").fillna({"n_links": 0})
        )
        return materialize(
            with_component(
                link_counts, "vec_id", linked_nodes.select("node", "component")
            )
        )


def _expand_dense_clusters(
    cluster_edges: DataFrame, links: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Assign a ``group`` to each ``node`` in or linked to a dense cluster, where the search window misses neighbours."""
    members = cluster_edges.select(
        F.explode(F.array("node", "neighbour")).alias("member")
    ).distinct()
    endpoints = links.select(
        "node", "neighbour", F.explode(F.array("node", "neighbour")).alias("member")
    )
    expanded_edges = cluster_edges.select("node", "neighbour").unionByName(
        skew_join(endpoints, members, ["member"]).drop("member")
    )
    return find_connected_components(expanded_edges, scratch).withColumnRenamed(
        "component", "group"
    )


def _propagate_to_duplicates(
    linked_nodes: DataFrame, distinct_vectors: DataFrame, valid_vectors: DataFrame
) -> DataFrame:
    """Copy each representative's ``component`` and ``n_links`` to its exact duplicates, adding the links among them."""
    duplicates = skew_join(
        valid_vectors.withColumnRenamed("node", "copy"),
        distinct_vectors.filter("copies > 1"),
        ["vector"],
    )
    duplicate_nodes = skew_join(
        duplicates.drop("vector"), linked_nodes, ["node"], "left"
    ).select(
        F.col("copy").alias("node"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"),
    )
    return linked_nodes.join(
        distinct_vectors.filter("copies > 1"), "node", "anti"
    ).unionByName(duplicate_nodes)


def _dot(left_col: str, right_col: str) -> Column:
    products = F.zip_with(
        left_col, right_col, lambda left, right: left.cast("double") * right
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _norm(vector_col: str) -> Column:
    return F.sqrt(_dot(vector_col, vector_col))


def _verify_pairs(pairs: DataFrame, vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Return the candidate pairs that meet ``min_cosine``, with duplicate counts in ``copies`` and ``other_copies``."""
    node_vectors = vectors.select("node", "vector", "norm", "copies")
    joined = pairs.join(
        node_vectors.toDF("neighbour", "other", "other_norm", "other_copies"),
        "neighbour",
    ).join(node_vectors, "node")
    cosine = F.try_divide(_dot("vector", "other"), F.col("norm") * F.col("other_norm"))
    return joined.filter(cosine >= min_cosine).select(
        "node", "neighbour", "copies", "other_copies"
    )


def _count_pairwise_links(links: DataFrame, dense_clusters: DataFrame) -> DataFrame:
    """Emit a count for both endpoints of each link. Links within one dense cluster are counted separately."""
    links_with_groups = links.join(dense_clusters, "node", "left").join(
        dense_clusters.toDF("neighbour", "other_group"), "neighbour", "left"
    )
    endpoint_counts = F.explode(
        F.create_map("node", "other_copies", "neighbour", "copies")
    ).alias("node", "n_links")
    return links_with_groups.filter("(group = other_group) IS NOT TRUE").select(
        endpoint_counts, "neighbour"
    )


def _count_dense_cluster_links(
    members: DataFrame, min_cosine: float, block_vectors: int, scratch: ScratchDir
) -> DataFrame:
    """Return partial counts of each member's links within its dense cluster, each with a reachable ``neighbour``.

    Members within half the maximum angle of the cluster centroid form a fully linked core (flagged ``settled``), so
    their mutual links follow from the core's size. Only the remaining pairs are compared, in tiles.
    """
    elements = members.select(
        "group", "norm", F.posexplode("vector").alias("place", "value")
    )
    sums = elements.groupBy("group", "place").agg(
        F.sum(F.try_divide("value", "norm")).alias("value")
    )
    sorted_elements = F.sort_array(F.collect_list(F.struct("place", "value")))
    centroids = sums.groupBy("group").agg(sorted_elements["value"].alias("centre"))
    centroid_cosine = F.try_divide(
        _dot("vector", "centre"), F.col("norm") * _norm("centre")
    )
    is_core = F.coalesce(
        centroid_cosine > math.sqrt((1 + min_cosine) / 2) + 1e-9, F.lit(False)
    )
    members = scratch.keep(
        skew_join(members, centroids, ["group"])
        .withColumn("settled", is_core)
        .drop("centre")
    )

    core_members = members.filter("settled").select("group", "node", "copies")
    core_stats = core_members.groupBy("group").agg(
        F.min("node").alias("neighbour"), F.sum("copies").alias("size")
    )
    core_counts = skew_join(core_members, core_stats, ["group"]).selectExpr(
        "node", "neighbour", "size - copies AS n_links"
    )
    count_links = partial(_count_links_in_tiles, min_cosine=min_cosine)
    return (
        assign_tiles(members, F.lit(1), block_vectors)
        .mapInArrow(count_links, f"{LINK_SCHEMA}, n_links long")
        .unionByName(core_counts)
    )


def _count_links_in_tiles(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, "tile"):
        for start, end in pairwise(offsets):
            tile = batch[start:end]
            vectors = (
                tile["vector"]
                .flatten()
                .to_numpy()
                .astype(np.float64)
                .reshape(len(tile), -1)
            )
            norms = tile["norm"].to_numpy()
            blocks = tile["block"].to_numpy()
            left_block = np.flatnonzero(blocks == blocks.min())
            right_block = np.flatnonzero(blocks == blocks.max())
            is_linked = (
                vectors[left_block]
                @ vectors[right_block].T
                / np.outer(norms[left_block], norms[right_block])
                >= min_cosine
            )
            rows, columns = (
                np.triu(is_linked, 1) if blocks.min() == blocks.max() else is_linked
            ).nonzero()
            left = left_block[rows]
            right = right_block[columns]
            weights = tile["copies"].to_numpy()[np.concatenate([right, left])]
            counts = np.bincount(
                np.concatenate([left, right]), weights, len(tile)
            ).astype(np.int64)
            component_roots = tile["node"].take(
                find_local_components(left, right, len(tile))
            )
            yield pa.record_batch(
                {"node": tile["node"], "neighbour": component_roots, "n_links": counts}
            ).filter(counts > 0)
