"""For every token in a corpus, count how often the n-grams ending at it occur in the training documents.

One row per token would shuffle many times the corpus size. Instead, documents are stored in *blocks* of a few
megabytes. Each block sends its distinct n-grams, with their local counts, to the *shard* that owns their hash
range. The shard sums the counts across blocks and responds with only the totals, in request order. A hot n-gram
therefore costs one entry per block, no table is broadcast, and nothing is pruned. Tuning documents are stored in
separate blocks, so that tuning reads only those.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.llm import arrays
from orderwatch.llm.words import hash_words
from orderwatch.storage.scratch import ScratchDir

_BEGIN, _END = arrays.mix64(np.array([1, 2], np.uint64))
_DOCUMENTS_TYPE = "array<struct<doc_id: long, training: boolean, n_tokens: long>>"
_PARTS = ("training", "tuning")
_COUNTS_SCHEMA = "block long, tuning boolean, shard int, counts binary"
# Approximate size of a word plus its space, so that a shard is about as large as a block.
_BYTES_PER_TOKEN = 8
_TOKENS_PER_CHUNK = 2**16


@dataclass(frozen=True)
class _DocumentBatch:
    """A batch of documents with concatenated tokens: each document's words, followed by an end token."""

    documents: pa.RecordBatch

    @property
    def starts(self) -> np.ndarray:
        return arrays.lengths_to_offsets(self.documents["n_tokens"].to_numpy())[:-1]

    def tokens_in(self, split: str) -> np.ndarray:
        return np.repeat(
            self.documents[split].to_numpy(zero_copy_only=False),
            self.documents["n_tokens"],
        )


@dataclass(frozen=True)
class NgramCounts(_DocumentBatch):
    """The count and block-local index of the n-gram ending at each token, indexed by n-gram size and token."""

    counts: np.ndarray
    ngrams: np.ndarray

    def own(self) -> np.ndarray:
        """Return how much the token's own document contributes to each count."""
        doc_indices = np.repeat(
            np.arange(len(self.documents)), self.documents["n_tokens"]
        )
        indices_by_size = [
            arrays.factorize_hashes(arrays.mix64(keys.view(np.uint64)))[1]
            for keys in doc_indices << 32 | self.ngrams
        ]
        return np.stack(
            [np.bincount(indices)[indices] for indices in indices_by_size]
        ) * self.tokens_in("training")


@dataclass(frozen=True)
class TokenBlock(_DocumentBatch):
    """Dictionary-encoded tokens, where ``codes`` are indices into the block-local ``vocabulary`` of hashes."""

    vocabulary: np.ndarray
    codes: np.ndarray

    @staticmethod
    def of(row: pa.RecordBatch) -> TokenBlock:
        documents = pa.RecordBatch.from_struct_array(row["documents"].flatten())
        return TokenBlock(
            documents,
            arrays.binary_to_matrix(row["vocabulary"], np.uint64)[0],
            arrays.decode_varints(row["codes"]),
        )

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and each token's index into them. A begin marker truncates the context."""
        if size == 1:
            distinct_hashes, indices = arrays.factorize_hashes(self.vocabulary)
            return distinct_hashes, indices[self.codes]
        hashes = self.vocabulary[self.codes]
        for _ in range(size - 1):
            hashes = np.roll(hashes, 1)
            hashes[self.starts] = _BEGIN
            hashes = arrays.mix64(hashes * arrays.GOLDEN + self.vocabulary[self.codes])
        return arrays.factorize_hashes(hashes)


class NgramCounter:
    """Counts all n-grams up to ``order`` in rows of ``doc_id``, ``text``, ``training`` and ``tuning``.

    Tuning documents are training documents whose contribution to each count is also tracked separately. ``tokens``
    and ``documents`` hold the totals for both splits, and ``vocabulary`` is the number of distinct training tokens.
    """

    def __init__(
        self, rows: DataFrame, order: int, block_bytes: int, scratch: ScratchDir
    ) -> None:
        schema = f"tuning boolean, documents {_DOCUMENTS_TYPE}, vocabulary binary, codes binary"
        blocks = rows.mapInArrow(
            partial(_encode_blocks, block_bytes=block_bytes), schema
        )
        self._order = order
        self._blocks = scratch.keep(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )

        def sum_by_split(value: Column) -> Column:
            return F.struct(
                *[
                    F.coalesce(F.sum(F.when(F.col(split), value)), F.lit(0)).alias(
                        split
                    )
                    for split in _PARTS
                ]
            )

        aggregates = (
            F.sum("n_tokens"),
            sum_by_split(F.col("n_tokens")),
            sum_by_split(F.lit(1)),
        )
        documents = self._blocks.select("tuning", F.inline("documents"))
        total_tokens, self.tokens, self.documents = documents.agg(*aggregates).first()
        num_shards = math.ceil((total_tokens or 1) * _BYTES_PER_TOKEN / block_bytes)

        # Limit peak disk usage by processing one n-gram size at a time, starting with the largest while little is stored.
        responses_by_size = []
        for size in range(order, 0, -1):
            requests = self._blocks.mapInArrow(
                partial(_emit_count_requests, size=size, shards=num_shards),
                f"{_COUNTS_SCHEMA}, hashes binary",
            )
            by_shard = requests.repartitionById(num_shards, "shard").groupBy("shard")
            responses = by_shard.applyInArrow(
                _aggregate_shard_counts, f"{_COUNTS_SCHEMA}, deleted binary, kinds long"
            )
            responses_by_size.append(
                scratch.keep(responses.withColumn("size", F.lit(size)))
            )
        self.vocabulary = responses_by_size[-1].agg(F.sum("kinds")).first()[0] or 0
        self._answers = reduce(DataFrame.union, responses_by_size)

    def map_documents(
        self, func: Callable[[NgramCounts], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the training counts of all documents, in chunks so that its arrays stay small."""
        return self._map(self._blocks, self._answers, func, schema)

    def map_tuning_documents(
        self, func: Callable[[NgramCounts], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the tuning documents, using counts from the non-tuning training documents only."""
        responses = self._answers.filter("tuning").withColumn(
            "counts", F.col("deleted")
        )
        return self._map(self._blocks.filter("tuning"), responses, func, schema)

    def _map(
        self, blocks: DataFrame, responses: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        sizes = range(1, self._order + 1)

        def process_block(block_table: pa.Table, response_table: pa.Table) -> pa.Table:
            block = TokenBlock.of(block_table.to_batches()[0])
            ngrams = np.stack(
                [block.ngrams(size)[1].astype(np.int32) for size in sizes]
            )
            totals = [_decode_total_counts(response_table, size) for size in sizes]
            offsets = arrays.lengths_to_offsets(block.documents["n_tokens"].to_numpy())
            results = []
            for start, end in pairwise(
                arrays.find_run_offsets(offsets[:-1] // _TOKENS_PER_CHUNK)
            ):
                chunk_ngrams = ngrams[:, offsets[start] : offsets[end]]
                counts = np.stack(
                    list(map(np.take, totals, chunk_ngrams)), dtype=np.int64
                )
                results.append(
                    func(NgramCounts(block.documents[start:end], counts, chunk_ngrams))
                )
            return pa.concat_tables(results)

        # Use as many partitions as blocks, regardless of the session's shuffle partition setting.
        num_partitions = max(blocks.count(), 1)
        inputs = (blocks, responses.select("block", "shard", "size", "counts"))
        grouped_blocks, grouped_responses = (
            df.repartition(num_partitions, "block").groupBy("block") for df in inputs
        )
        return grouped_blocks.cogroup(grouped_responses).applyInArrow(
            process_block, schema
        )


def _decode_total_counts(responses: pa.Table, size: int) -> np.ndarray:
    """Decode the total counts of a block's distinct n-grams into the narrowest signed dtype that fits."""
    counts = arrays.decode_varints(
        responses.filter(pc.equal(responses["size"], size)).sort_by("shard")["counts"]
    )
    return counts.astype(np.min_scalar_type(-counts.max() - 1))


def _batch_rows_by_size(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``block_bytes``, keeping tuning and non-tuning documents separate."""
    buffers: dict[bool, list[pa.RecordBatch]] = {}
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in arrays.slice_by_size(batch["text"], -(-block_bytes // 8))
    ):
        for is_tuning in rows["tuning"].unique().to_pylist():
            buffers.setdefault(is_tuning, []).append(
                rows.filter(pc.equal(rows["tuning"], is_tuning))
            )
            if sum(chunk.nbytes for chunk in buffers[is_tuning]) >= block_bytes:
                yield pa.concat_batches(buffers.pop(is_tuning))
    yield from map(pa.concat_batches, buffers.values())


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for rows in _batch_rows_by_size(batches, block_bytes):
        hashed_chunks = [
            hash_words(rows["text"][row_slice])
            for row_slice in arrays.slice_by_size(rows["text"])
        ]
        tokens = np.concatenate(
            [
                np.insert(word_hashes, offsets[1:], _END)
                for word_hashes, offsets in hashed_chunks
            ]
        )
        lengths = np.concatenate([np.diff(offsets) + 1 for _, offsets in hashed_chunks])
        documents = (
            rows.select(["doc_id", "training"])
            .append_column("n_tokens", pa.array(lengths))
            .to_struct_array()
        )

        # Sort the vocabulary by frequency so that frequent tokens get the shortest varints.
        vocabulary, indices = arrays.factorize_hashes(tokens)
        frequency_order = np.argsort(-np.bincount(indices))
        yield pa.record_batch(
            {
                "tuning": rows["tuning"][:1],
                "documents": pa.ListArray.from_arrays([0, len(rows)], documents),
                "vocabulary": arrays.matrix_to_binary(
                    vocabulary[None, frequency_order]
                ),
                "codes": arrays.encode_varints(
                    np.argsort(frequency_order)[indices], np.array([0, len(tokens)])
                ),
            }
        )


def _emit_count_requests(
    batches: Iterator[pa.RecordBatch], size: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        block = TokenBlock.of(row)
        hashes, indices = block.ngrams(size)
        shard_ids = ((hashes >> 32) * shards >> 32).astype(np.int32)
        offsets = arrays.find_run_offsets(shard_ids)
        counts = np.bincount(
            indices[block.tokens_in("training")], minlength=len(hashes)
        )
        columns = {
            name: pa.repeat(row[name][0], len(offsets) - 1)
            for name in ("block", "tuning")
        }
        columns |= {
            "shard": shard_ids[offsets[:-1]],
            "counts": arrays.encode_varints(counts, offsets),
        }
        yield pa.record_batch(
            {**columns, "hashes": arrays.to_binary_array(hashes, offsets)}
        )


def _aggregate_shard_counts(asked: pa.Table) -> pa.Table:
    """Sum one shard's counts across blocks, and return one response row per request.

    ``counts`` holds the totals over all training documents. For tuning blocks, ``deleted`` holds the totals
    excluding tuning documents. ``kinds``, in the first row only, is the shard's number of distinct training n-grams.
    """
    data, byte_offsets = arrays.flatten_bytes(asked["hashes"])
    _, indices = arrays.factorize_hashes(data.view(np.uint64))
    counts = arrays.decode_varints(asked["counts"])
    offsets = byte_offsets >> 3
    is_tuning_block = asked["tuning"].to_numpy()
    is_tuning_entry = np.repeat(is_tuning_block, np.diff(offsets))
    totals, non_tuning_totals = (
        np.bincount(indices, weights).astype(np.int64)
        for weights in (counts, counts * ~is_tuning_entry)
    )
    return pa.table(
        {
            **{name: asked[name] for name in ("block", "tuning", "shard")},
            "counts": arrays.encode_varints(totals[indices], offsets),
            "deleted": arrays.encode_varints(
                non_tuning_totals[indices[is_tuning_entry]],
                arrays.lengths_to_offsets(np.diff(offsets) * is_tuning_block),
            ),
            "kinds": np.pad([np.count_nonzero(totals)], (0, len(asked) - 1)),
        }
    )
