"""Remove long word sequences that occur more than once in a corpus.

Most windows are unique and are filtered out without being shuffled. Identical windows have the same *seed*: the
shorter n-gram within the window that has the smallest hash (the minimizer of Roberts et al., Bioinformatics 2004).
About a dozen adjacent windows share each seed. Only passages with repeated seeds are added to the ``de_bruijn``
graph, and identical passages are deduplicated first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.arrays import (
    concat_ranges,
    find_run_offsets,
    slice_by_size,
    hash_windows,
)
from orderwatch.llm.de_bruijn import find_repeated_paths, verify_spans
from orderwatch.llm.texts import limit_arrow_batch_size, sanitize_text
from orderwatch.llm.words import hash_words, is_space
from orderwatch.operators.partitioning import skew_join
from orderwatch.storage.scratch import ScratchDir, freeing_shuffles

# The text hash distinguishes rows with duplicate or null ids.
_ROW_KEY = ["row_id", "text_hash"]
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_CLEANED_TEXT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(_SPAN_TYPE),
    }
)


def drop_repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs at another position, in any row.

    Adds ``n_words`` (before removal), ``n_removed``, and ``removed``: the removed spans as zero-based word offsets,
    with ``start`` inclusive and ``end`` exclusive. Words are split on ASCII whitespace and compared exactly. All
    occurrences are removed, including overlapping ones within a text, and duplicates are detected on the original
    input. Each word is removed along with its trailing whitespace; everything else is preserved.

    Null text is treated as empty, and texts shorter than the window are unchanged. Each row counts as a separate
    document regardless of its id, even a null one, so repeated rows are duplicates of each other.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")

    @F.arrow_udf(
        "struct<text string, n_words long, n_removed long, removed array<struct<start int, end int>>>"
    )
    def clean_texts(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(texts, starts.to_pylist(), ends.to_pylist())
        return pa.array(
            [
                _remove_spans(text.as_py(), row_starts or [], row_ends or [], window)
                for text, row_starts, row_ends in rows
            ],
            _CLEANED_TEXT_TYPE,
        )

    key_cols = [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("row_id"),
        F.xxhash64("text").alias("text_hash"),
    ]
    keyed_docs = limit_arrow_batch_size(docs).select(
        F.struct("*").alias("row"), *key_cols
    )
    repeated_windows = _find_repeated_windows(
        keyed_docs.select(*_ROW_KEY, sanitize_text("row.text").alias("text")), window
    )
    cleaned_col = clean_texts(
        sanitize_text("row.text").cast("binary"), "starts", "ends"
    ).alias("cut")
    updated_row = F.col("row")
    for field in _CLEANED_TEXT_TYPE:
        updated_row = updated_row.withField(field.name, F.col("cut")[field.name])
    return (
        keyed_docs.join(repeated_windows, _ROW_KEY, "left")
        .select("row", cleaned_col)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _find_repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return the spans of repeated windows for each text that has any, in ``_merge_adjacent_spans`` format."""
    spark = texts.sparkSession
    with ScratchDir(spark) as scratch, freeing_shuffles(spark):
        occurrences = scratch.keep(_find_candidate_passages(texts, window, scratch))
        passages = occurrences.groupBy("wording").agg(
            F.first("text").alias("text"), F.count("*").alias("copies")
        )
        passages = scratch.keep(
            passages.withColumn("passage", F.monotonically_increasing_id())
        )
        spans = verify_spans(
            find_repeated_paths(passages, window, scratch), passages, window, scratch
        )

        passage_spans = _merge_adjacent_spans(spans, ["passage"]).join(
            passages.select("passage", "wording"), "passage"
        )
        doc_spans = skew_join(occurrences.drop("text"), passage_spans, ["wording"])
        doc_spans = doc_spans.select(
            *_ROW_KEY, "offset", F.inline(F.arrays_zip("starts", "ends"))
        )
        doc_spans = doc_spans.selectExpr(
            *_ROW_KEY, "offset + starts AS start", "offset + ends AS end"
        )
        return ScratchDir(spark).keep(_merge_adjacent_spans(doc_spans, _ROW_KEY))


def _find_candidate_passages(
    texts: DataFrame, window: int, scratch: ScratchDir
) -> DataFrame:
    """Return each run of windows with repeated seeds, with its word ``offset``, ``text`` and digest (``wording``)."""

    @F.arrow_udf("array<string>")
    def extract_passages(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(
            (text.as_py().split() for text in texts),
            starts.to_pylist(),
            ends.to_pylist(),
        )
        passages = [
            [b" ".join(words[start : end + window - 1]) for start, end in zip(*bounds)]
            for words, *bounds in rows
        ]
        return pa.array(passages, pa.list_(pa.string()))

    schema = "row_id long, text_hash long, seed long, start int, end int"
    seed_spans = scratch.keep(
        texts.mapInArrow(partial(_emit_minimizer_spans, window=window), schema)
    )
    repeated_seeds = seed_spans.groupBy("seed").count().filter("count > 1")
    candidate_spans = scratch.keep(
        _merge_adjacent_spans(
            skew_join(seed_spans, repeated_seeds, ["seed"], "left_semi"), _ROW_KEY
        )
    )
    candidates = texts.join(candidate_spans, _ROW_KEY).withColumn(
        "text", extract_passages(F.col("text").cast("binary"), "starts", "ends")
    )
    candidates = candidates.select(
        *_ROW_KEY, F.inline_outer(F.arrays_zip("starts", "text"))
    ).withColumnRenamed("starts", "offset")
    return candidates.withColumn("wording", F.unhex(F.sha2("text", 256)))


def _merge_adjacent_spans(spans: DataFrame, key: list[str]) -> DataFrame:
    """Merge adjacent spans per key into sorted ``starts`` and ``ends`` arrays. Input spans must not overlap."""
    starts = F.collect_set("start")
    ends = F.collect_set("end")
    return spans.groupBy(key).agg(
        F.sort_array(F.array_except(starts, ends)).alias("starts"),
        F.sort_array(F.array_except(ends, starts)).alias("ends"),
    )


def _emit_minimizer_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows that share a minimizer position."""
    seed_length = -(-window // 3)
    for batch in batches:
        for chunk in slice_by_size(batch["text"]):
            word_hashes, offsets = hash_words(batch["text"][chunk])
            window_starts = concat_ranges(
                offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0)
            )
            if len(window_starts):
                seed_hashes = hash_windows(word_hashes, seed_length)
                minimizer_positions = _sliding_argmin(
                    seed_hashes, window - seed_length + 1
                )[window_starts]
                run_offsets = find_run_offsets(minimizer_positions)
                row_indices = (
                    np.searchsorted(offsets, window_starts[run_offsets[:-1]], "right")
                    - 1
                )
                starts = (
                    window_starts[run_offsets[:-1]] - offsets[row_indices]
                ).astype(np.int32)
                span_cols = {
                    "start": starts,
                    "end": starts + np.diff(run_offsets).astype(np.int32),
                }
                key_cols = {
                    name: batch[name][chunk].take(row_indices) for name in _ROW_KEY
                }
                yield pa.record_batch(
                    key_cols
                    | {
                        "seed": seed_hashes[minimizer_positions[run_offsets[:-1]]].view(
                            np.int64
                        )
                    }
                    | span_cols
                )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing only the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)


def _remove_spans(
    text: bytes, starts: list[int], ends: list[int], window: int
) -> tuple[bytes, int, int, list[tuple[int, int]]]:
    if not starts:
        return text, len(text.split()), 0, []
    removed: list[tuple[int, int]] = []
    for start, end in zip(starts, ends):
        if removed and start <= removed[-1][1]:
            start, _ = removed.pop()
        removed.append((start, end + window - 1))
    word_boundaries = np.flatnonzero(
        np.diff(is_space(np.frombuffer(text, np.uint8)), prepend=True)
    )
    word_starts = np.append(word_boundaries[0::2], len(text))
    retained_bounds = [0, *word_starts[np.ravel(removed)], len(text)]
    cleaned_text = b"".join(
        text[start:end]
        for start, end in zip(retained_bounds[0::2], retained_bounds[1::2])
    )
    return (
        cleaned_text,
        len(word_starts) - 1,
        sum(end - start for start, end in removed),
        removed,
    )
