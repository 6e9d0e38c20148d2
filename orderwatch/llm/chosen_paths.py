"""The chosen-path similarity join (Christiani, Pagh and Sivertsen, ICDE 2018) on MinHash signatures.

All sets start at the root of a tree. Each tree node samples, on average, 1 / similarity signature positions and
routes every member to the child keyed by its token at each position. A pair at the threshold is therefore expected
to share one node at every depth, while less similar pairs diverge quickly. Small nodes are compared pairwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.arrays import (
    GOLDEN,
    binary_to_matrix,
    mix64,
    concat_ranges,
    rebatch_by_group,
)
from orderwatch.llm.graphs import (
    LINK_SCHEMA,
    repartition_and_sort,
    find_local_components,
)
from orderwatch.llm.shingles import SIGNATURE_SIZE
from orderwatch.operators.partitioning import skew_join
from orderwatch.storage.scratch import ScratchDir

# Number of levels to descend between node size checks, since each check requires a shuffle.
_STRIDE = 4


@dataclass(frozen=True)
class ChosenPathForest:
    """Parameters for a forest of chosen-path trees.

    A pair at exactly ``similarity`` is found with probability ``recall`` if its nodes are small by level 8.
    Most nodes are small by level 4, and for the rest the per-tree probability decays only as 1 / depth.
    """

    similarity: float
    recall: float = 0.999
    small_node: int = 128

    @property
    def trees(self) -> int:
        frac_part, int_part = math.modf(1 / self.similarity)
        miss_prob = 0.0
        for _ in range(2 * _STRIDE):
            child_miss_prob = 1 - self.similarity * (1 - miss_prob)
            miss_prob = child_miss_prob**int_part * (
                1 - frac_part + frac_part * child_miss_prob
            )
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1


def generate_candidate_links(
    signatures: DataFrame, forest: ChosenPathForest, scratch: ScratchDir
) -> DataFrame:
    """Generate candidate links between potentially similar sets, given each set's ``node`` id and ``signature``.

    A tree node emits at most one link per member, never all pairs. Branching would never separate near-duplicates,
    so they are removed from any large node they dominate and linked to one sampled member for exact verification
    later. Remaining members that may be similar to a removed one are also linked to the sample.
    """
    min_agreement = _min_signature_agreement(forest.similarity, errors=4)
    min_link_agreement = _min_signature_agreement(
        max(min_agreement, 0) / SIGNATURE_SIZE * forest.similarity, errors=2
    )
    descend = partial(_descend_tree, similarity=forest.similarity)
    is_small = F.col("count") <= forest.small_node

    # Most nodes in the first pass are singletons, so count their members without shuffling the signatures.
    roots = signatures.withColumn(
        "path", F.explode(F.sequence(F.lit(1), F.lit(forest.trees).cast("long")))
    )
    members = roots.mapInArrow(
        partial(descend, carried=["node"]), "node long, path long"
    )
    non_singletons = skew_join(
        members, members.groupBy("path").count().filter("count > 1"), ["path"]
    )
    levels = [scratch.keep(non_singletons.join(signatures, "node"))]

    frontier, links = levels[0].filter(~is_small), []
    while not frontier.isEmpty():
        members = frontier.mapInArrow(descend, "node long, signature binary, path long")
        levels.append(
            scratch.keep(
                _compare_with_samples(members, forest.small_node, min_agreement)
            )
        )
        links.append(
            levels[-1]
            .filter(F.col("agreement") >= min_link_agreement)
            .select("node", "neighbour")
        )
        frontier = levels[-1].filter(
            ~is_small
            & (F.col("agreement").isNull() | (F.col("agreement") < min_agreement))
        )

    leaves = reduce(
        DataFrame.union,
        [
            level.filter(is_small).select("path", "node", "signature")
            for level in levels
        ],
    )
    leaf_links = repartition_and_sort(leaves, "path").mapInArrow(
        partial(_compare_node_members, least=min_agreement), LINK_SCHEMA
    )
    return reduce(DataFrame.union, links, leaf_links).distinct()


def _min_signature_agreement(similarity: float, errors: float) -> float:
    """Return the expected number of matching signature tokens at ``similarity``, minus ``errors`` standard errors."""
    return similarity * SIGNATURE_SIZE - errors * math.sqrt(
        similarity * (1 - similarity) * SIGNATURE_SIZE
    )


def _compare_with_samples(
    members: DataFrame, max_leaf_size: int, least: float
) -> DataFrame:
    """Return the members of non-singleton tree nodes, with their node's size as ``count``.

    If two randomly sampled members of a large node match in ``least`` or more tokens, one becomes the ``neighbour``
    of every member, and ``agreement`` holds the number of tokens each member has in common with it.
    """

    def count_matches(left: str, right: str) -> Column:
        positions = F.sequence(F.lit(1), F.lit(2 * SIGNATURE_SIZE), F.lit(2))
        return F.size(
            F.filter(
                positions,
                lambda pos: F.substring(left, pos, 2) == F.substring(right, pos, 2),
            )
        )

    sampling_key = F.struct(F.xxhash64("path", "node"), "node", "signature")
    samples = F.min(sampling_key).alias("one"), F.max(sampling_key).alias("other")
    nodes = members.groupBy("path").agg(F.count("*").alias("count"), *samples)
    is_dense = (F.col("count") > max_leaf_size) & (
        count_matches("one.signature", "other.signature") >= least
    )
    nodes = nodes.filter("count > 1").select(
        "path", "count", F.when(is_dense, F.col("one")).alias("sample")
    )
    agreement = F.when(
        F.col("sample").isNotNull(), count_matches("signature", "sample.signature")
    )
    with_sample = skew_join(members, nodes, ["path"])
    return with_sample.withColumns(
        {"neighbour": F.col("sample.node"), "agreement": agreement}
    ).drop("sample")


def _descend_tree(
    batches: Iterator[pa.RecordBatch],
    similarity: float,
    carried: Sequence[str] = ("node", "signature"),
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        tokens = binary_to_matrix(batch["signature"], np.uint16)
        rows = np.arange(len(batch))
        paths = mix64(batch["path"].to_numpy().view(np.uint64))
        for _ in range(_STRIDE):
            fanout = (1 / similarity + paths / 2.0**64).astype(np.int64)
            child_ids = concat_ranges(np.ones_like(fanout), fanout).view(np.uint64)
            rows = np.repeat(rows, fanout)
            child_hashes = mix64(np.repeat(paths, fanout) + child_ids * GOLDEN)
            paths = mix64(child_hashes + tokens[rows, child_hashes % SIGNATURE_SIZE])
        yield batch.select(carried).take(rows).append_column(
            "path", pa.array(paths.view(np.int64))
        )


def _compare_node_members(
    batches: Iterator[pa.RecordBatch], least: float
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each tree node and link each member to the root of its connected component."""
    for batch, offsets in rebatch_by_group(batches, "path"):
        tokens = binary_to_matrix(batch["signature"], np.uint16)
        nodes = batch["node"].to_numpy()
        rows = np.arange(len(batch))
        num_following = np.repeat(offsets[1:], np.diff(offsets)) - rows - 1
        pairs = [np.empty((2, 0), np.int64)]
        for step in range(1, num_following.max() + 1):
            rows = rows[num_following[rows] >= step]
            matched_rows = rows[
                (tokens[rows] == tokens[rows + step]).sum(axis=1, dtype=np.uint8)
                >= least
            ]
            pairs.append(np.stack([matched_rows, matched_rows + step]))
        roots = nodes[find_local_components(*np.hstack(pairs), len(batch))]
        yield pa.record_batch({"node": nodes, "neighbour": roots}).filter(
            nodes != roots
        )
