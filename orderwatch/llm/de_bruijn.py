"""Find repeated word windows across passages using a compacted de Bruijn graph.

Each k-word window is an *edge* from the node for its first k - 1 words to the node for its last k - 1, and a passage
is a walk along these edges. A node is non-branching if all walks through it share one incoming and one outgoing edge.
Repeated edges connected by such nodes form a *path*, which a walk traverses either fully or not at all. A path is
therefore identified by its first and last edges, and can be compacted in a fixed number of joins regardless of its
length (see Minkin, Pham and Medvedev, Bioinformatics 2017).

``passages`` has a numeric id (``passage``), a ``text`` of single-space-separated words, and an occurrence count
(``copies``). A *span* is the set of a passage's windows that begin at word offsets in ``[start, end)``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.arrays import concat_ranges, slice_by_size, hash_windows
from orderwatch.llm.words import hash_words
from orderwatch.operators.partitioning import skew_join
from orderwatch.storage.scratch import ScratchDir

# Sentinel for the start of a walk. Edge hashes are always odd, so it cannot collide with one.
_NO_EDGE = 0


def find_repeated_paths(
    passages: DataFrame, window: int, scratch: ScratchDir
) -> DataFrame:
    """Return the span of each occurrence of a repeated path, with the path's first edge as ``path``.

    Edges are ASCII case-insensitive 64-bit hashes, so two spans of the same path may still differ.
    """
    edge_occurrences = passages.select("passage", "copies", "text").mapInArrow(
        partial(_emit_edges, window=window),
        "passage long, copies long, place int, edge long, before long",
    )
    unique_predecessor = F.when(
        F.min("before") == F.max("before"), F.min("before")
    ).otherwise(_NO_EDGE)
    edges = edge_occurrences.groupBy("edge").agg(
        F.sum("copies").alias("walks"), unique_predecessor.alias("before")
    )
    endpoints = scratch.keep(
        _find_path_endpoints(scratch.keep(edges.filter("walks > 1")))
    )

    # First and last edges alternate along a walk, so they can be sorted and zipped into spans.
    is_first = F.col("is_first")
    boundaries = skew_join(edge_occurrences, endpoints, ["edge"]).groupBy("passage")
    boundaries = boundaries.agg(
        F.sort_array(F.collect_list(F.when(is_first, F.struct("place", "edge")))).alias(
            "first"
        ),
        F.sort_array(F.collect_list(F.when(~is_first, F.col("place") + 1))).alias(
            "end"
        ),
    )
    spans = boundaries.select("passage", F.inline(F.arrays_zip("first", "end")))
    return spans.select(
        "passage",
        F.col("first.edge").alias("path"),
        F.col("first.place").alias("start"),
        "end",
    )


def verify_spans(
    paths: DataFrame, passages: DataFrame, window: int, scratch: ScratchDir
) -> DataFrame:
    """Check candidate spans against the passage text and return those that are exact repeats.

    A path is verified as a whole if all its spans have the same SHA-256. Otherwise its windows are compared
    individually, so edge hash collisions cause neither false positives nor false negatives.
    """
    spans = scratch.keep(_with_span_digests(paths, passages, window))
    digest_counts = spans.select("path", "digest").distinct().groupBy("path").count()
    mismatched_paths = scratch.keep(digest_counts.filter("count > 1").select("path"))
    if not mismatched_paths.isEmpty():
        windows = skew_join(spans, mismatched_paths, ["path"], "left_semi")
        windows = windows.withColumn(
            "start", F.explode(F.sequence("start", F.col("end") - 1))
        )
        windows = scratch.keep(
            _with_span_digests(
                windows.withColumn("end", F.col("start") + 1), passages, window
            )
        )
        repeated_digests = (
            windows.groupBy("digest")
            .agg(F.sum("copies").alias("walks"))
            .filter("walks > 1")
        )
        verified_spans = skew_join(spans, mismatched_paths, ["path"], "left_anti")
        spans = verified_spans.unionByName(
            skew_join(windows, repeated_digests, ["digest"], "left_semi")
        )
    return spans.select("passage", "start", "end")


def _find_path_endpoints(edges: DataFrame) -> DataFrame:
    """Return the first and last ``edge`` of each path. A single edge may be both.

    An edge extends a path if it has a unique predecessor with the same walk count.
    """
    has_unique_predecessor = F.col("before") != _NO_EDGE
    incoming_edges = edges.select(
        F.col("edge").alias("before"), "walks", F.lit(True).alias("arrives")
    )
    nodes = edges.filter(has_unique_predecessor).join(
        incoming_edges, ["before", "walks"], "full"
    )
    unmatched = nodes.filter("arrives IS NULL OR edge IS NULL")
    unmatched = unmatched.select(
        F.coalesce("edge", "before").alias("edge"),
        F.col("arrives").isNull().alias("is_first"),
    )
    return unmatched.union(
        edges.filter(~has_unique_predecessor).select("edge", F.lit(True))
    )


def _emit_edges(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(batch["text"]):
            word_hashes, offsets = hash_words(batch["text"][chunk])
            counts = np.diff(offsets) - window + 1
            edges = (
                hash_windows(word_hashes, window)[concat_ranges(offsets[:-1], counts)]
                | np.uint64(1)
            ).view(np.int64)
            positions = concat_ranges(np.zeros_like(counts), counts).astype(np.int32)
            passage_cols = {
                name: np.repeat(batch[name][chunk].to_numpy(), counts)
                for name in ("passage", "copies")
            }
            predecessors = np.where(positions > 0, np.roll(edges, 1), _NO_EDGE)
            yield pa.record_batch(
                passage_cols
                | {"place": positions, "edge": edges, "before": predecessors}
            )


def _with_span_digests(spans: DataFrame, passages: DataFrame, window: int) -> DataFrame:
    """Add each span's text ``digest`` and its passage's ``copies``, grouping spans so each text is joined only once."""

    @F.arrow_udf("array<binary>")
    def compute_digests(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        digests = (
            _hash_spans(*(scalar.as_py() for scalar in row), window)
            for row in zip(texts, starts, ends)
        )
        return pa.array(digests, pa.list_(pa.binary()))

    spans_by_passage = spans.groupBy("passage").agg(
        F.collect_list(F.struct("path", "start", "end")).alias("span")
    )
    joined = spans_by_passage.join(
        passages.select("passage", "copies", F.col("text").cast("binary")), "passage"
    )
    joined = joined.withColumn(
        "digest", compute_digests("text", "span.start", "span.end")
    )
    exploded = joined.select(
        "passage", "copies", F.inline_outer(F.arrays_zip("span", "digest"))
    )
    return exploded.select("passage", "copies", "span.*", "digest")


def _hash_spans(
    text: bytes, starts: list[int], ends: list[int], window: int
) -> list[bytes]:
    space_offsets = [
        -1,
        *np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" ")).tolist(),
        len(text),
    ]
    return [
        sha256(
            text[space_offsets[start] + 1 : space_offsets[end + window - 1]]
        ).digest()
        for start, end in zip(starts, ends)
    ]
