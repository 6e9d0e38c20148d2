"""Mine training triplets for embedding models: an anchor, a same-label positive, and hard negatives from other labels.

Anchor blocks are paired with row blocks in tiles of bounded size. Within a tile, score bounds from ``sign_codes``
prune the rows that can't enter an anchor's current top k, and only the rest are scored. The result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.arrays import (
    matrix_to_binary,
    binary_to_matrix,
    concat_ranges,
    find_run_offsets,
)
from orderwatch.llm.sign_codes import QueryBitPlanes, SignCodes
from orderwatch.operators.running import top_n_per_group
from orderwatch.storage.scratch import ScratchDir, materialize

_TILE_KEY = ("dimensions", "anchor_block", "row_block")
_ANCHOR_COLUMNS = ("vec_id", "label", "dimensions", "vector")
_SEARCH_RESULT_SCHEMA = (
    "anchor_id long, band_id long, band_score long, vec_id long, score long"
)
# Inner products can't overflow as long as both squared norms are below this limit.
_SCORE_LIMIT = 2**62
_ANCHORS_AT_ONCE = 128
_ROWS_AT_ONCE = 512
_COMPONENTS_AT_ONCE = 2**20
_MAX_TASKS = 100_000


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 10,
    percent_range: tuple[int, int] = (30, 90),
    scale: int = 256,
    levels: int = 4,
    block_rows: int = 8192,
) -> DataFrame:
    """Return one row per (anchor, positive, negative) triplet, with both scores and the negative's 1-based ``rank``.

    Each component x of an ``embedding`` is quantized to floor(scale * x). A row's score is its integer inner product
    with the anchor; rows are ranked by descending score, then by ascending ``vec_id``. An anchor's positives are the
    top-ranked other rows with the same ``label``. A positive's negatives are the top-ranked rows with other labels
    that score within ``percent_range`` (inclusive) of its score. A positive with a negative score therefore has none.

    A row is dropped if its id, label, vector or any component is null, a component isn't finite, or the scaled
    vector's norm reaches about 2**31, where scores could overflow. Only vectors of equal dimension are compared; zero
    and empty vectors score 0. Rows are deduplicated by id, keeping the greatest label and vector. Other columns are
    dropped, and empty input returns no rows. ``levels`` and ``block_rows`` affect performance but never the result.
    """
    if (
        min(num_positives, num_negatives, levels, block_rows) < 1
        or not 0 <= percent_range[0] <= percent_range[1] <= 100
    ):
        raise ValueError(
            "counts must be positive, and the percentages in order between 0 and 100"
        )
    with ScratchDir(embeddings.sparkSession) as scratch:
        index = _EmbeddingIndex.of(
            _quantize_embeddings(embeddings, is_anchor, scale),
            levels,
            block_rows,
            scratch,
        )
        anchors = index.rows.filter("is_anchor").select(*_ANCHOR_COLUMNS)
        unbounded_band = _score_band(
            F.lit(0), F.lit(0), F.lit(-_SCORE_LIMIT), F.lit(_SCORE_LIMIT)
        )
        positives = index.best(
            anchors.withColumn("bands", F.array(unbounded_band)),
            num_positives,
            same_label=True,
        )

        low, high = (
            F.col("score").cast("decimal(19, 0)") * percent / 100
            for percent in percent_range
        )
        band = _score_band(F.col("vec_id"), F.col("score"), F.ceil(low), F.floor(high))
        bands = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
            F.collect_list(band).alias("bands")
        )
        triplets = index.best(
            anchors.join(bands, "vec_id"), num_negatives, same_label=False
        ).selectExpr(
            "anchor_id",
            "band_id AS positive_id",
            "place AS rank",
            "vec_id AS negative_id",
            "band_score AS positive_score",
            "score AS negative_score",
        )
        return materialize(triplets)


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    scaled = F.transform("embedding", lambda value: value.cast("double") * scale)
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, value: acc + (F.abs(value) + 1) ** 2
    )
    valid_df = embeddings.dropna(subset=["vec_id", "label"]).filter(
        squared_norm_bound < _SCORE_LIMIT
    )
    vector = F.transform(scaled, lambda value: F.floor(value))
    max_row = F.max(
        F.struct(
            "label",
            vector.alias("vector"),
            is_anchor.eqNullSafe(True).alias("is_anchor"),
        )
    )
    deduped_df = (
        valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(max_row.alias("row"))
        .select("vec_id", "row.*")
    )
    return deduped_df.withColumns(
        {"label": F.col("label").cast("string"), "dimensions": F.size("vector")}
    )


def _score_band(
    positive_id: Column, score: Column, low: Column, high: Column
) -> Column:
    """Build a struct holding a score range to search, and the id and score of the positive it was derived from."""
    return F.struct(positive_id, score, low, high).cast(
        "struct<id long, score long, low long, high long>"
    )


@dataclass(frozen=True)
class _EmbeddingIndex:
    """Materialized ``rows`` with their sign codes, and the block counts for all rows and for the anchors."""

    rows: DataFrame
    row_blocks: int
    anchor_blocks: int

    @classmethod
    def of(
        cls, rows: DataFrame, levels: int, block_rows: int, scratch: ScratchDir
    ) -> _EmbeddingIndex:
        schema = f"{rows.schema.toDDL()}, norm double, code binary, alignments binary"
        encoded_df = scratch.keep(
            rows.mapInArrow(partial(_add_sign_codes, levels=levels), schema)
        )
        counts = encoded_df.agg(F.count("*"), F.count_if("is_anchor")).first()
        return cls(
            encoded_df, *(max(1, math.ceil(count / block_rows)) for count in counts)
        )

    def best(self, anchors: DataFrame, top_k: int, same_label: bool) -> DataFrame:
        """Return the ``top_k`` rows in each of every anchor's ``bands``, with their ``score`` and rank (``place``)."""

        def replicate_to_tiles(
            df: DataFrame, block_col: str, other_block_col: str
        ) -> DataFrame:
            bucketed = df.withColumn(
                block_col,
                F.pmod(F.xxhash64("vec_id"), block_counts[block_col]).cast("int"),
            )
            replicated = bucketed.withColumn(
                other_block_col,
                F.explode(
                    F.sequence(F.lit(0), F.lit(block_counts[other_block_col] - 1))
                ),
            )
            # Set the partition count explicitly: AQE would size tasks by bytes, not by the number of pairs to compare.
            return replicated.repartition(
                min(2 * self.row_blocks * self.anchor_blocks, _MAX_TASKS), *_TILE_KEY
            )

        def search(anchor_block: pa.Table, row_block: pa.Table) -> pa.Table:
            return _search_tile(anchor_block, row_block, top_k, same_label)

        block_counts = {
            "anchor_block": self.anchor_blocks,
            "row_block": self.row_blocks,
        }
        # Both sides share lineage, so toDF assigns new attribute ids to avoid ambiguous column references.
        queries = replicate_to_tiles(
            anchors.toDF(*anchors.columns), "anchor_block", "row_block"
        ).groupBy(*_TILE_KEY)
        candidates = replicate_to_tiles(
            self.rows.drop("is_anchor"), "row_block", "anchor_block"
        ).groupBy(*_TILE_KEY)
        tile_results = queries.cogroup(candidates).applyInArrow(
            search, _SEARCH_RESULT_SCHEMA
        )
        return top_n_per_group(
            tile_results, ["anchor_id", "band_id"], [F.desc("score"), "vec_id"], top_k
        )


def _add_sign_codes(
    batches: Iterator[pa.RecordBatch], levels: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = batch["dimensions"].to_numpy()
        for dim in np.unique(dimensions):
            rows = batch.filter(dimensions == dim)
            codes = SignCodes.of(_vectors(rows), levels)
            rows = rows.append_column("norm", pa.array(codes.norms))
            rows = rows.append_column(
                "code", matrix_to_binary(codes.words.reshape(len(rows), -1))
            )
            yield rows.append_column("alignments", matrix_to_binary(codes.alignments))


def _vectors(rows: pa.RecordBatch) -> np.ndarray:
    return (
        rows["vector"]
        .flatten()
        .to_numpy()
        .reshape(len(rows), rows["dimensions"][0].as_py())
    )


def _search_tile(
    anchors: pa.Table, rows: pa.Table, top_k: int, same_label: bool
) -> pa.Table:
    results = [np.empty((5, 0), np.int64)]
    if len(anchors) and len(rows):
        block = _RowBlock(pa.concat_batches(rows.sort_by("vec_id").to_batches()))
        results += [
            block.best(batch, top_k, same_label)
            for batch in anchors.to_batches(_ANCHORS_AT_ONCE)
            if len(batch)
        ]
    return pa.table(
        list(np.hstack(results)),
        [column.split()[0] for column in _SEARCH_RESULT_SCHEMA.split(", ")],
    )


class _RowBlock:
    """The encoded rows of one tile, sorted by id."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = _vectors(rows)
        self._labels = rows["label"]
        alignments = binary_to_matrix(rows["alignments"], np.float64)
        words = binary_to_matrix(rows["code"], np.uint64).reshape(*alignments.shape, -1)
        self._codes = SignCodes(rows["norm"].to_numpy(), words, alignments)

    def best(self, anchors: pa.RecordBatch, top_k: int, same_label: bool) -> np.ndarray:
        """Return the block's ``top_k`` rows in each anchor band, as the columns of ``_SEARCH_RESULT_SCHEMA``."""
        anchor_ids = anchors["vec_id"].to_numpy()
        queries = _vectors(anchors)
        bands = anchors["bands"].flatten()
        planes = QueryBitPlanes(queries, levels=self._codes.alignments.shape[1])
        band_to_anchor = np.repeat(
            np.arange(len(anchors)), anchors["bands"].value_lengths().to_numpy()
        )
        band_ids, band_scores, low, high = (
            field.to_numpy().copy() for field in bands.flatten()
        )
        labels = (
            pa.concat_arrays([self._labels, anchors["label"]])
            .dictionary_encode()
            .indices.to_numpy()
        )
        labels, anchor_labels = np.split(labels, [len(self._ids)])

        top_matches = np.empty((3, 0), np.int64)
        for start in range(0, len(self._ids), _ROWS_AT_ONCE):
            chunk = slice(start, start + _ROWS_AT_ONCE)
            lower_bounds, upper_bounds = planes.intervals(self._codes[chunk])
            eligible = (anchor_labels[:, None] == labels[chunk]) == same_label
            eligible &= anchor_ids[:, None] != self._ids[chunk]
            band, row = np.nonzero(
                eligible[band_to_anchor]
                & (upper_bounds[band_to_anchor] >= low[:, None])
                & (lower_bounds[band_to_anchor] <= high[:, None])
            )
            score = self._scores(
                queries, self._vectors[chunk], band_to_anchor[band], row
            )
            new_matches = np.stack([band, score, start + row])[
                :, (low[band] <= score) & (score <= high[band])
            ]
            top_matches, rank = _rank_within_bands(
                np.hstack([top_matches, new_matches])
            )
            # Later rows have greater ids and lose ties, so they must exceed a full band's k-th score.
            full_bands, kth_score, _ = top_matches[:, rank == top_k - 1]
            low[full_bands], top_matches = kth_score + 1, top_matches[:, rank < top_k]
        band, score, row = top_matches
        return np.stack(
            [
                anchor_ids[band_to_anchor[band]],
                band_ids[band],
                band_scores[band],
                self._ids[row],
                score,
            ]
        )

    def _scores(
        self,
        queries: np.ndarray,
        vectors: np.ndarray,
        anchor_idx: np.ndarray,
        row_idx: np.ndarray,
    ) -> np.ndarray:
        """Compute the integer inner products of the given pairs. A pair shared by several bands is scored once."""
        scores = np.zeros((len(queries), len(vectors)), np.int64)
        scores[anchor_idx, row_idx] = 1
        pairs = np.argwhere(scores)
        for chunk in np.array_split(
            pairs, 1 + len(pairs) * queries.shape[1] // _COMPONENTS_AT_ONCE
        ):
            left, right = chunk.T
            scores[left, right] = np.einsum("ij,ij->i", queries[left], vectors[right])
        return scores[anchor_idx, row_idx]


def _rank_within_bands(matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort (band, score, row) matches by band, descending score and row; also return their 0-based ranks per band."""
    matches = matches[:, np.lexsort((matches[2], -matches[1], matches[0]))]
    counts = np.diff(find_run_offsets(matches[0]))
    return matches, concat_ranges(np.zeros_like(counts), counts)
