"""Compute connected components from edges, and distribute a large group's pairwise comparisons across tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.operators.components import connected_components
from orderwatch.operators.partitioning import skew_join
from orderwatch.storage.scratch import ScratchDir

LINK_SCHEMA = "node long, neighbour long"
# Approximate number of edges a task buffers before contracting them (16 MB).
MAX_BUFFERED_LINKS = 1_000_000


def find_local_components(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges between nodes numbered from 0."""
    roots = np.arange(size)
    while len(src):
        low = np.minimum(src, dst).astype(np.int64)
        high = np.maximum(src, dst)
        np.minimum.at(roots, high, low)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[low], roots[high]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def find_connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each ``node`` that has an edge to another, with the smallest node connected to it as its ``component``.

    Each task contracts its local edges into stars rooted at their smallest nodes. A node that appears in several
    stars connects their roots, and that much smaller graph is then contracted across the cluster.
    """
    edges = edges.select("node", "neighbour").filter("node != neighbour")
    stars = scratch.keep(
        edges.mapInArrow(
            partial(_contract_to_stars, links_at_once=MAX_BUFFERED_LINKS),
            "node long, root long",
        )
    )
    node_roots = scratch.keep(
        stars.groupBy("node").agg(
            F.min("root").alias("home"), F.max("root").alias("last")
        )
    )
    boundary_nodes = skew_join(stars, node_roots.filter("home != last"), ["node"])
    root_groups = connected_components(
        boundary_nodes.selectExpr("root AS node", "home AS neighbour")
    ).toDF("home", "group")
    root_components = skew_join(
        root_groups,
        root_groups.groupBy("group").agg(F.min("home").alias("component")),
        ["group"],
    )
    labelled = skew_join(node_roots, root_components, ["home"], "left")
    return scratch.keep(
        labelled.select("node", F.coalesce("component", "home").alias("component"))
    )


def _contract_to_stars(
    batches: Iterator[pa.RecordBatch], links_at_once: int
) -> Iterator[pa.RecordBatch]:
    def contract_edges(edge_arrays: list[np.ndarray]) -> pa.RecordBatch:
        nodes, indices = np.unique(
            np.concatenate(edge_arrays).ravel(), return_inverse=True
        )
        return pa.record_batch(
            {
                "node": nodes,
                "root": nodes[
                    find_local_components(indices[0::2], indices[1::2], len(nodes))
                ],
            }
        )

    buffer = []
    for batch in filter(len, batches):
        buffer.append(np.column_stack([batch["node"], batch["neighbour"]]))
        if sum(map(len, buffer)) >= links_at_once:
            yield contract_edges(buffer)
            buffer = []
    if buffer:
        yield contract_edges(buffer)


def with_component(df: DataFrame, key: str, components: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``kept``. A row with no edges or a null key is its own component and is kept."""
    labelled = df.join(components, F.col(key) == F.col("node"), "left")
    component = F.coalesce("component", key)
    is_representative = component.eqNullSafe(F.col(key))
    return labelled.select(
        *df.columns, component.alias("component_id"), is_representative.alias("kept")
    )


def assign_tiles(members: DataFrame, weight: Column, block_weight: int) -> DataFrame:
    """Replicate rows so that every pair in a ``group`` shares a ``tile``, unless both members are ``settled``.

    Open and settled members are hashed separately by ``node`` into blocks of about ``block_weight``. A tile pairs
    an open block with itself or with another block, so task size is independent of group size, and a fully settled
    group needs no comparisons however large it is. The output includes each row's ``block`` and is sorted by tile
    within partitions.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / block_weight)

    is_settled = F.col("settled")
    node_hash = F.xxhash64("node")
    block_counts = members.groupBy("group").agg(
        count_blocks(~is_settled).alias("open"),
        count_blocks(is_settled).alias("closed"),
    )
    with_counts = skew_join(members, block_counts.filter("open > 0"), ["group"])
    block = F.when(is_settled, F.col("open") + F.pmod(node_hash, "closed")).otherwise(
        F.pmod(node_hash, "open")
    )
    partner_blocks = F.sequence(
        F.lit(0), F.col("open") + F.when(is_settled, 0).otherwise(F.col("closed")) - 1
    )
    replicated = with_counts.select(
        *members.columns,
        block.alias("block"),
        F.explode(partner_blocks).alias("partner"),
    )
    tile = F.xxhash64(
        "group", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return repartition_and_sort(
        replicated.withColumn("tile", tile).drop("partner"), "tile"
    )


def repartition_and_sort(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` and sort within partitions, as ``rebatch_by_group`` requires."""
    return df.repartition(key).sortWithinPartitions(key)
