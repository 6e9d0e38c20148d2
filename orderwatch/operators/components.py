"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.operators.partitioning import skew_join
from orderwatch.storage.scratch import ScratchDir, materialize


def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` with a ``component`` ID, which is one of the nodes in its component.

    ``edges`` holds undirected (``node``, ``neighbour``) pairs. Nodes with only self-loops are omitted.
    In each iteration, every node picks as its leader the lowest-hashing node among itself and its
    neighbours, using a new seed. Nodes that share a leader are contracted into one node of a smaller
    graph. This takes a logarithmic number of iterations even for long chains, and never collects a
    node's adjacency list in a single task.
    """
    node_keys = [*scope, "node"]
    with ScratchDir(edges.sparkSession) as scratch:
        edges = scratch.keep(_deduplicate_edges(edges, scope))
        leader_mappings: list[DataFrame] = []
        while not edges.isEmpty():
            leaders = materialize(
                _select_leaders(edges, scope, seed=len(leader_mappings))
            )
            leader_mappings.append(leaders)
            for _ in range(2):
                relabelled = skew_join(edges, leaders, node_keys)
                edges = relabelled.select(
                    *scope,
                    F.col("neighbour").alias("node"),
                    F.col("leader").alias("neighbour"),
                )
            edges = scratch.keep(_deduplicate_edges(edges, scope))

        components = edges.select(*node_keys, F.col("node").alias("component")).limit(0)
        for leaders in reversed(leader_mappings):
            resolved = skew_join(
                leaders,
                components.withColumnRenamed("node", "leader"),
                [*scope, "leader"],
                "left",
            )
            components = resolved.select(
                *node_keys, F.coalesce("component", "leader").alias("component")
            )
        return materialize(components)


def _deduplicate_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    endpoints = [
        F.least("node", "neighbour").alias("node"),
        F.greatest("node", "neighbour").alias("neighbour"),
    ]
    return edges.filter("node != neighbour").select(*scope, *endpoints).distinct()


def _select_leaders(edges: DataFrame, scope: Sequence[str], seed: int) -> DataFrame:
    def rank_by_hash(name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), name).alias("rank"), F.col(name).alias("leader")
        )

    candidate = F.least(rank_by_hash("node"), rank_by_hash("neighbour")).alias("first")
    endpoints = edges.select(
        *scope, candidate, F.explode(F.array("node", "neighbour")).alias("end")
    )
    return endpoints.groupBy(*scope, F.col("end").alias("node")).agg(
        F.min("first")["leader"].alias("leader")
    )
