"""Verify candidate groups of any size using exact Jaccard similarity.

Most groups fit in one *block*, which a single task compares exhaustively. Larger groups are split into blocks, and
one member, the *pivot*, is replicated to each. Members that share a component with the pivot in their own block are
already connected. Cross-block comparisons are pruned using each member's *unique* shingles, those that no other
member has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.arrays import lengths_to_offsets, rebatch_by_group
from orderwatch.llm.graphs import LINK_SCHEMA, repartition_and_sort, assign_tiles
from orderwatch.llm.shingles import cluster_by_jaccard, compute_shingle_sets
from orderwatch.operators.partitioning import skew_join
from orderwatch.storage.scratch import ScratchDir

# Fixed overhead added to each document's shingle count, which limits the number of short documents per block.
_DOCUMENT_WEIGHT = 128
_MEMBER_KINDS = ("connected", "aloof", "apart")
_COMPARISON_SCHEMA = f"{LINK_SCHEMA}, member long, connected boolean"
_PIVOT_DISTANCE_SCHEMA = "group long, member long, size long, pivot_size long, from_pivot long, added array<long>"


@dataclass(frozen=True)
class JaccardComparator:
    """Links texts whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``min_percent``%."""

    shingle_words: int
    min_percent: int

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, "tile"):
            tiles = zip(offsets, self._sets_by_tile(batch, offsets))
            roots = np.concatenate(
                [
                    start + cluster_by_jaccard(sets, self.min_percent)
                    for start, sets in tiles
                ]
            )
            in_pivot_component = np.isin(
                roots, roots[batch["pivot"].to_numpy(zero_copy_only=False)]
            )
            is_connected = in_pivot_component | (batch["blocks"].to_numpy() == 1)
            links = {"node": batch["node"], "neighbour": batch["node"].take(roots)}
            yield pa.record_batch(
                {**links, "member": batch["member"], "connected": is_connected}
            )

    def measure(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute the size of each member's symmetric difference with the pivot, and its shingles not in the pivot."""
        for batch, offsets in rebatch_by_group(batches, "tile"):
            for start, sets in zip(offsets, self._sets_by_tile(batch, offsets)):
                block, shingles = batch.slice(start, len(sets)), np.concatenate(sets)
                is_pivot = block["pivot"].to_numpy(zero_copy_only=False)
                sizes = np.array(list(map(len, sets)))
                pivot_shingles = sets[is_pivot.argmax()]
                is_added = (
                    pivot_shingles.take(
                        np.searchsorted(pivot_shingles, shingles), mode="clip"
                    )
                    != shingles
                )
                added_offsets = lengths_to_offsets(is_added)[lengths_to_offsets(sizes)]
                columns = {
                    **{name: block[name] for name in ("group", "member")},
                    "size": sizes,
                    "pivot_size": np.full(len(sets), len(pivot_shingles)),
                    "from_pivot": len(pivot_shingles)
                    - sizes
                    + 2 * np.diff(added_offsets),
                    "added": pa.ListArray.from_arrays(
                        added_offsets, shingles[is_added].view(np.int64)
                    ),
                }
                yield pa.record_batch(columns).filter(~is_pivot)

    def _sets_by_tile(
        self, batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        sets = compute_shingle_sets(batch["text"], self.shingle_words)
        return (list(islice(sets, end - start)) for start, end in pairwise(offsets))


def verify_candidate_groups(
    groups: DataFrame,
    texts: DataFrame,
    comparator: JaccardComparator,
    block_shingles: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return links that produce the same connected components as an all-pairs comparison within each group.

    ``groups`` contains each candidate's ``group``, ``node``, ``n_shingles`` and number of ``copies``.
    """
    weighted = groups.select(
        "group",
        "node",
        "copies",
        (F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"),
    )
    group_stats = weighted.groupBy("group").agg(
        F.ceil(F.sum("weight") / block_shingles).alias("blocks"),
        F.max(F.struct("copies", "node"))["node"].alias("pivot"),
    )
    joined = (
        skew_join(weighted, group_stats, ["group"])
        .withColumn("pivot", F.col("node") == F.col("pivot"))
        .drop("copies")
    )
    members = scratch.keep(
        joined.join(texts, "node")
        .distinct()
        .withColumn("member", F.monotonically_increasing_id())
    )

    block_links = scratch.keep(
        _partition_into_blocks(members).mapInArrow(
            comparator.compare, _COMPARISON_SCHEMA
        )
    )
    if block_links.filter(~F.col("connected")).isEmpty():
        return block_links.select("node", "neighbour")
    multi_block = members.filter("blocks > 1")
    distances = scratch.keep(
        _partition_into_blocks(multi_block).mapInArrow(
            comparator.measure, _PIVOT_DISTANCE_SCHEMA
        )
    )
    remaining = multi_block.join(
        _prune_by_pivot_distance(
            distances, block_links, comparator.min_percent, scratch
        ),
        "member",
    )
    tiles = assign_tiles(scratch.keep(remaining), F.col("weight"), block_shingles)
    return block_links.union(
        tiles.mapInArrow(comparator.compare, _COMPARISON_SCHEMA)
    ).select("node", "neighbour")


def _partition_into_blocks(members: DataFrame) -> DataFrame:
    hash_block = F.array(F.pmod(F.xxhash64("node"), "blocks"))
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    blocks = members.withColumn(
        "block", F.explode(F.when(F.col("pivot"), all_blocks).otherwise(hash_block))
    )
    return repartition_and_sort(
        blocks.withColumn("tile", F.xxhash64("group", "block")), "tile"
    )


def _prune_by_pivot_distance(
    distances: DataFrame, block_links: DataFrame, min_percent: int, scratch: ScratchDir
) -> DataFrame:
    """Return the members that may still have a cross-block link. Pairs of ``settled`` members can be skipped.

    With c = (100 - min_percent) / (100 + min_percent), two sets are linked if the size of their symmetric difference
    is at most c times the sum of their sizes. That difference always includes the unique shingles of both, so:

    - A set that isn't linked to the pivot can only be linked to another set by sharing about half of that set's
      differences from the pivot. A member is flagged ``aloof`` if too many of its differences are unique shingles.
      If it is also ``connected``, it has no further links to find, and two ``aloof`` members never add a link.
    - A member is flagged ``apart`` if its unique shingle count exceeds c times its size, as with pages generated
      from one template. Two such members are never linked.

    Members that share a ``connected``, ``aloof`` or ``apart`` flag therefore don't need to be compared. Those with
    the most common flag in their group are marked ``settled``.
    """
    added = distances.select("group", "member", F.explode("added").alias("shingle"))
    doc_freq = added.groupBy("group", "shingle").agg(
        F.count("*").alias("holders"), F.min("member").alias("member")
    )
    stats = distances.join(
        doc_freq.filter("holders = 1").groupBy("member").count(), "member", "left"
    )
    n_unique = F.coalesce("count", F.lit(0))
    size = F.col("size")
    c_den = 100 + min_percent
    c_num = 100 - min_percent
    is_prunable = c_den * (F.col("from_pivot") - 2 * n_unique) <= c_num * (
        F.col("pivot_size") - size
    )
    members = stats.select(
        "group",
        "member",
        is_prunable.alias("aloof"),
        (c_den * n_unique > c_num * size).alias("apart"),
    )
    members = members.join(block_links.select("member", "connected"), "member").filter(
        "NOT (connected AND aloof)"
    )
    members = scratch.keep(members.withColumn("kinds", F.array(*_MEMBER_KINDS)))

    counts = F.array(*map(F.count_if, _MEMBER_KINDS))
    top_kind = members.groupBy("group").agg(
        F.array_position(counts, F.array_max(counts)).cast("int").alias("kind")
    )
    has_top_kind = F.element_at("kinds", F.col("kind")).alias("settled")
    return skew_join(members, top_kind, ["group"]).select("member", has_top_kind)
