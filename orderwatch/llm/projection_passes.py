"""Find candidate pairs of similar vectors by sorting on random projections (Charikar, STOC 2002).

Each pass sorts the vectors by a SimHash key from 64 new random hyperplanes, and compares them in a sliding window.
Passes shuffle int8-quantised vectors (*codes*), each with its quantisation error. A window can therefore reject a pair
or confirm it as a link at any density, and only pairs within that error of the threshold remain uncertain.

In a dense cluster more rows sort between a similar pair, so the passes also measure each vector's *depth*: the length
of the key prefix that another vector must share to fall within its windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.arrays import matrix_to_binary, binary_to_matrix, find_run_offsets
from orderwatch.llm.graphs import LINK_SCHEMA, find_local_components
from orderwatch.storage.scratch import ScratchDir

_KEY_BITS = 64
_CODE_SCHEMA = "node long, code binary, error float"
# Each row is either a candidate pair or a node's depth measurement from one pass.
_SCAN_RESULT_SCHEMA = f"{LINK_SCHEMA}, crowd boolean, depth long"
# A large table needs hundreds of passes. They run in rounds, so that shuffle files can be freed after each round.
_LEAST_PASSES, _PASSES_PER_ROUND = 4, 12
# A vector with at least this many confirmed links in its windows is dense: it has too many pairs to enumerate.
_DENSITY_THRESHOLD = 8
_ROWS_PER_MATMUL = 128
# Allows for float32 rounding error in arithmetic on codes.
_FLOAT_TOLERANCE = 1e-4


@dataclass(frozen=True)
class RandomProjectionSearch:
    """Finds a pair with similarity exactly ``cosine`` with probability ``recall``, based on the measured local density."""

    cosine: float
    recall: float = 0.995
    window: int = 256

    @property
    def _same_side(self) -> float:
        """Probability that a pair at the threshold falls on the same side of a random hyperplane."""
        return 1 - math.acos(self.cosine) / math.pi

    def passes(self, num_vectors: int) -> int:
        """Return the minimum number of passes, assuming uniformly distributed vectors so each key bit halves the rows."""
        collision_probability = self._same_side ** (
            1 + math.ceil(math.log2(max(num_vectors / self.window, 2)))
        )
        return max(
            _LEAST_PASSES,
            math.ceil(math.log1p(-self.recall) / math.log1p(-collision_probability)),
        )

    def candidates(self, vectors: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Return candidate pairs of ``node`` and ``neighbour`` to verify, given each ``node``'s ``vector``.

        Pairs within a dense cluster of linked vectors aren't enumerated. The cluster is connected by one confirmed
        link per member instead, flagged ``crowd``, and the full set of links within it still has to be counted.

        A pair meets the recall target once either endpoint has had the passes that its depth requires. Later rounds
        therefore process only the vectors that need more, plus the dense cluster members they may still have to match.
        """
        codes = scratch.keep(
            vectors.mapInArrow(_quantize_vectors, _CODE_SCHEMA).withColumn(
                "log_missed", F.lit(0.0)
            )
        )
        count = codes.count()
        completed_passes = 0
        pairs_by_round = []
        remaining_passes = self.passes(count)
        while remaining_passes:
            passes = range(
                completed_passes,
                completed_passes := completed_passes
                + min(max(remaining_passes, _LEAST_PASSES), _PASSES_PER_ROUND),
            )
            scan_results = scratch.keep(self._scanned(codes, count, passes))
            pairs_by_round.append(
                scan_results.filter("neighbour IS NOT NULL").select(
                    "node", "neighbour", "crowd"
                )
            )
            codes = scratch.keep(
                self._unfinished(
                    codes, scan_results.filter("neighbour IS NULL"), len(passes)
                )
            )
            count, remaining_passes = codes.agg(F.count("*"), F.max("owed")).first()
        return scratch.keep(reduce(DataFrame.union, pairs_by_round).distinct())

    def _scanned(
        self, codes: DataFrame, count: int, passes: Sequence[int]
    ) -> DataFrame:
        """Run ``passes`` and return the distinct pairs, plus rows with a null ``neighbour`` that sum each node's depths."""
        max_partitions = int(
            codes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sort_columns = [
            "pass",
            F.octet_length("code"),
            "key",
            F.xxhash64("pass", "node"),
        ]
        add_keys = partial(_compute_sort_keys, passes=passes)
        keyed = codes.select("node", "code", "error").mapInArrow(
            add_keys, f"{_CODE_SCHEMA}, pass int, key long"
        )
        # Windows can't cross partitions, so size each to hold many. Range partitioning can split a run of equal keys.
        num_partitions = min(
            max_partitions, count * len(passes) // (64 * self.window) + 1
        )
        sorted_codes = keyed.repartitionByRange(
            num_partitions, *sort_columns
        ).sortWithinPartitions(*sort_columns)
        grouped = sorted_codes.mapInArrow(self._scan, _SCAN_RESULT_SCHEMA).groupBy(
            "node", "neighbour", "crowd"
        )
        return grouped.agg(
            F.count("depth").alias("times"), F.sum("depth").alias("depth")
        )

    def _unfinished(
        self, codes: DataFrame, depth_stats: DataFrame, passes: int
    ) -> DataFrame:
        """Return the next round's codes, with the log probability of a missed link and the remaining passes (``owed``)."""
        mean_depth = F.coalesce(
            F.try_divide(F.sum("depth"), F.sum("times")), F.lit(0.0)
        )
        log_miss_per_pass = F.log(
            F.greatest(1 - F.pow(self._same_side, mean_depth), F.lit(1 - self.recall))
        )
        node_stats = depth_stats.groupBy("node").agg(
            log_miss_per_pass.alias("per_pass"), F.bool_or("crowd").alias("crowd")
        )
        updated = codes.join(node_stats, "node").withColumn(
            "log_missed", F.col("log_missed") + passes * F.col("per_pass")
        )
        remaining_passes = F.greatest(
            F.ceil(
                (math.log1p(-self.recall) - F.col("log_missed")) / F.col("per_pass")
            ),
            F.lit(0),
        )
        return (
            updated.withColumn("owed", remaining_passes)
            .filter("owed > 0 OR crowd")
            .drop("per_pass", "crowd")
        )

    def _scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in self._overlapping(batches):
            left, right, is_confirmed = self._near_pairs(
                _decode_unit_vectors(rows["code"]), rows["error"].to_numpy()
            )
            is_dense = (
                np.bincount(
                    np.concatenate([left[is_confirmed], right[is_confirmed]]),
                    minlength=len(rows),
                )
                >= _DENSITY_THRESHOLD
            )
            is_cluster_link = is_confirmed & is_dense[left] & is_dense[right]
            roots = find_local_components(
                left[is_cluster_link], right[is_cluster_link], len(rows)
            )
            is_cross_cluster = roots[left] != roots[right]
            nodes = rows["node"].to_numpy()
            yield _pairs(
                nodes[left[is_cross_cluster]],
                nodes[right[is_cross_cluster]],
                crowd=False,
            )
            yield _pairs(nodes, nodes[roots], crowd=True)
            yield _build_density_batch(
                nodes, np.bincount(roots)[roots] > 1, self._depths(rows, roots)
            )

    def _overlapping(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of equal-length codes, each prefixed with the previous batch's last window if the lengths match."""
        overlap_by_length = {}
        for batch in batches:
            lengths = pc.binary_length(batch["code"]).to_numpy()
            for start, end in pairwise(find_run_offsets(lengths)):
                rows = pa.concat_batches(
                    [*overlap_by_length.get(lengths[start], ()), batch[start:end]]
                )
                overlap_by_length = {lengths[start]: [rows[-self.window :]]}
                yield rows

    def _depths(self, rows: pa.RecordBatch, roots: np.ndarray) -> np.ndarray:
        """Return the key prefix length a vector must share with each row to be compared with it or its cluster.

        This is one bit more than the row shares with the first row outside the windows, taking the maximum over
        both sides, or -1 if unknown.
        """
        indices = np.arange(len(rows))
        keys = rows["key"].to_numpy().view(np.uint64)
        pass_ids = rows["pass"].to_numpy()
        last_indices = indices.copy()
        depths = np.full(len(rows), -1)
        np.maximum.at(last_indices, roots, indices)
        powers_of_two = np.uint64(1) << np.arange(_KEY_BITS, dtype=np.uint64)
        for first_outside in (
            roots - self.window - 1,
            last_indices[roots] + self.window + 1,
        ):
            in_bounds = np.flatnonzero(
                (first_outside >= 0) & (first_outside < len(rows))
            )
            prefix_lengths = _KEY_BITS - np.searchsorted(
                powers_of_two, keys[in_bounds] ^ keys[first_outside[in_bounds]], "right"
            )
            depths[in_bounds] = np.maximum(
                depths[in_bounds],
                np.where(
                    pass_ids[in_bounds] == pass_ids[first_outside[in_bounds]],
                    prefix_lengths + 1,
                    0,
                ),
            )
        return depths

    def _near_pairs(
        self, unit_vectors: np.ndarray, errors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices of the candidate pairs within a window, and whether each is a confirmed link.

        The cosine similarity of two codes differs from that of their vectors by at most the sum of their errors.
        """
        results = []
        for start in range(0, len(unit_vectors), _ROWS_PER_MATMUL):
            window_slice = slice(start, start + _ROWS_PER_MATMUL + self.window)
            cosines = (
                unit_vectors[start : start + _ROWS_PER_MATMUL]
                @ unit_vectors[window_slice].T
            )
            flat_indices = np.flatnonzero(
                cosines >= self.cosine - 2 * errors[window_slice].max()
            ).astype(np.int32)
            left, right = (
                indices + start for indices in np.divmod(flat_indices, cosines.shape[1])
            )
            margin = cosines.ravel()[flat_indices] - self.cosine
            error_bound = errors[left] + errors[right]
            is_candidate = (
                (left < right)
                & (right - left <= self.window)
                & (margin >= -error_bound)
            )
            results.append(
                (
                    left[is_candidate],
                    right[is_candidate],
                    (margin >= error_bound)[is_candidate],
                )
            )
        return tuple(map(np.concatenate, zip(*results)))


def _pairs(left: np.ndarray, right: np.ndarray, crowd: bool) -> pa.RecordBatch:
    endpoints = {"node": np.minimum(left, right), "neighbour": np.maximum(left, right)}
    attributes = {
        "crowd": np.full(len(left), crowd),
        "depth": pa.nulls(len(left), pa.int64()),
    }
    return pa.record_batch({**endpoints, **attributes}).filter(left != right)


def _build_density_batch(
    nodes: np.ndarray, in_cluster: np.ndarray, depths: np.ndarray
) -> pa.RecordBatch:
    endpoints = {"node": nodes, "neighbour": pa.nulls(len(nodes), pa.int64())}
    return pa.record_batch(
        {**endpoints, "crowd": in_cluster, "depth": pa.array(depths, mask=depths < 0)}
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _decode_unit_vectors(codes: pa.Array) -> np.ndarray:
    return _l2_normalize(binary_to_matrix(codes, np.int8).astype(np.float32))


def _split_by_length(
    batch: pa.RecordBatch, lengths: pa.Array
) -> Iterator[pa.RecordBatch]:
    return (batch.filter(pc.equal(lengths, length)) for length in lengths.unique())


def _quantize_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        group
        for batch in batches
        for group in _split_by_length(batch, batch["vector"].value_lengths())
    ):
        vectors = (
            rows["vector"]
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(rows), -1)
        )
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True) * 127
        codes = np.rint(scaled)
        errors = (
            np.linalg.norm(_l2_normalize(scaled) - _l2_normalize(codes), axis=1)
            + _FLOAT_TOLERANCE
        )
        columns = {
            "code": matrix_to_binary(codes.astype(np.int8)),
            "error": errors.astype(np.float32),
        }
        yield pa.record_batch({"node": rows["node"], **columns})


def _compute_sort_keys(
    batches: Iterator[pa.RecordBatch], passes: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        group
        for batch in batches
        for group in _split_by_length(batch, pc.binary_length(batch["code"]))
    ):
        unit_vectors = _decode_unit_vectors(rows["code"])
        for pass_id in passes:
            hyperplanes = np.random.default_rng(pass_id).standard_normal(
                (unit_vectors.shape[1], _KEY_BITS), np.float32
            )
            keys = (
                np.packbits(unit_vectors @ hyperplanes > 0).view(">i8").astype(np.int64)
            )
            rows_with_pass = rows.append_column(
                "pass", pa.array(np.full(len(rows), pass_id, np.int32))
            )
            yield rows_with_pass.append_column("key", pa.array(keys))
