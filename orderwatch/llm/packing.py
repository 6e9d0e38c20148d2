"""Split tokenised documents into pieces, and bin-pack the pieces into training sequences with little padding.

Packing uses the sum-of-squares algorithm (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, JACM 2006).
Token ids are stored as binary values of little-endian unsigned 32-bit integers, which Spark can slice and concatenate.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from orderwatch.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    slice_by_size,
)
from orderwatch.llm.texts import CachedBroadcast, limit_arrow_batch_size, sanitize_text
from orderwatch.llm.words import WordCache
from orderwatch.operators.partitioning import skew_join
from orderwatch.storage.scratch import ScratchDir

_ID_BYTES = 4
_PROBE_TEXT = "Two  WORDS,\tit's\n\n3.5 e.g., Très \N{COMBINING ACUTE ACCENT}so..."
# Delimits words batched into one tokenizer call, which is much faster than one call per word.
_SEPARATOR = "\x01"
_WORDS_PER_CALL = 200
# In UTF-8, no combining mark starts with a smaller byte.
_FIRST_COMBINING_MARK_BYTE = 0xCC


class TextEncoder:
    """Tokenises text using a tokenizer file from the ``tokenizers`` library.

    As in that library, a special token that appears in a text gets its own id, unless ``special_tokens_as_text``
    is set. If the tokenizer discards whitespace, ignores case and splits letters from punctuation, each distinct
    word is tokenised only once and cached, which gives the same result.
    """

    def __init__(
        self, tokenizer_path: str | Path, special_tokens_as_text: bool = False
    ) -> None:
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._cache = WordCache()
        self._special_tokens_as_text = special_tokens_as_text

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._special_tokens_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _added_tokens(self) -> str:
        """Regex for the tokenizer's added tokens, which are matched against the raw text."""
        return "|".join(
            re.escape(token.content)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text."""
        if np.array_equal(
            self._ids(_PROBE_TEXT), self._encode_by_word(pa.array([_PROBE_TEXT]))[0]
        ):
            return self._encode_by_word(texts)
        ids = [self._ids(text.as_py()) for text in texts]
        return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        def has_added_token(strings: pa.Array) -> bool:
            return (
                bool(self._added_tokens)
                and pc.any(
                    pc.match_substring_regex(strings, self._added_tokens)
                ).as_py()
            )

        # Normalisation must neither create an added token nor break one.
        normalized = _normalize_case_and_punctuation(texts)
        words = pc.ascii_split_whitespace(
            texts
            if has_added_token(texts) or has_added_token(normalized)
            else normalized
        )
        ids, word_offsets = self._cache.encode(
            words.flatten().cast(pa.binary()), self._encode_words
        )
        return ids, word_offsets[words.offsets.to_numpy()]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        separator = self._ids(_SEPARATOR).tobytes()
        encoded = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            batch_ids = self._ids(
                f" {_SEPARATOR} ".encode().join(batch).decode()
            ).tobytes()
            ids_per_word = batch_ids.split(separator) if separator else []
            encoded += (
                ids_per_word
                if len(ids_per_word) == len(batch)
                else [self._ids(word.decode()).tobytes() for word in batch]
            )
        return encoded

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )


def _normalize_case_and_punctuation(texts: pa.Array) -> pa.Array:
    """Lowercase A to Z unless a combining mark may follow, and insert a space between a letter and a full stop or comma."""
    data, offsets = flatten_bytes(texts)
    next_bytes = np.append(data[1:], np.uint8(0))
    data = data + np.uint8(32) * (
        (data - np.uint8(ord("A")) < 26) & (next_bytes < _FIRST_COMBINING_MARK_BYTE)
    )
    is_letter = data - np.uint8(ord("a")) < 26
    insert_positions = (
        np.flatnonzero(
            is_letter & ((next_bytes == ord(".")) | (next_bytes == ord(",")))
        )
        + 1
    )
    return to_binary_array(
        np.insert(data, insert_positions, ord(" ")),
        offsets + np.searchsorted(insert_positions, offsets),
    ).cast(pa.string())


def chunk_documents(
    docs: DataFrame, encoder: TextEncoder, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``.

    Each document is encoded as its token ids followed by ``end_id``, so a null or empty text is one piece of
    length 1. Only documents longer than ``capacity`` are split, into full pieces and a remainder. Rows with a
    duplicate or null id are chunked like any other. Other columns are dropped.
    """
    broadcast_encoder = CachedBroadcast(docs.sparkSession, encoder)

    @F.arrow_udf("array<binary>")
    def tokenize_and_chunk(texts: pa.Array) -> pa.Array:
        encoded = (
            broadcast_encoder.value.encode(texts[row_slice])
            for row_slice in slice_by_size(texts, 2**22)
        )
        return pa.concat_arrays(
            [
                _chunk_token_ids(ids, offsets, end_id, capacity)
                for ids, offsets in encoded
            ]
        )

    chunked = limit_arrow_batch_size(docs).select(
        "doc_id", tokenize_and_chunk(sanitize_text()).alias("pieces")
    )
    # A plain posexplode would add a filter for empty arrays, which would run the tokenizer a second time.
    return chunked.select(
        "doc_id", F.posexplode_outer("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / _ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def _chunk_token_ids(
    ids: np.ndarray, offsets: np.ndarray, end_id: int, capacity: int
) -> pa.Array:
    ids = np.insert(ids, offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    piece_counts = -(-np.diff(offsets) // capacity)
    starts = np.repeat(offsets[:-1], piece_counts) + capacity * concat_ranges(
        np.zeros_like(piece_counts), piece_counts
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(piece_counts),
        to_binary_array(ids, np.append(starts, len(ids))),
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    key: Sequence[str] = ("doc_id", "piece"),
    shard_pieces: int = 8192,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence. Every ``length`` must be from 1 to ``capacity``.

    Pieces are hash-partitioned by ``key`` into shards of about ``shard_pieces``, which are packed independently.
    Every shard has the corpus's length distribution, so sharding costs about one extra sequence per shard. Ties are
    broken by ``key``, so the result doesn't depend on input order or partitioning. Duplicate rows are packed
    separately; only hot keys, which would fill over an eighth of a shard, are salted by their position in the input.
    """
    row = F.struct("*").alias("row")
    row_id = F.monotonically_increasing_id().alias("arrival")
    hashed = pieces.drop("sequence_id", "offset").select(
        row, row_id, F.xxhash64(*key, "length").alias("lot")
    )
    hashed = ScratchDir(pieces.sparkSession).keep(hashed)
    key_counts = hashed.groupBy("lot").count()
    is_hot_key = F.col("count") > max(shard_pieces // 8, 1)
    num_pieces, has_hot_keys = key_counts.agg(
        F.sum("count"), F.bool_or(is_hot_key)
    ).first()
    num_shards = math.ceil((num_pieces or 1) / shard_pieces)
    if has_hot_keys:
        hashed = skew_join(hashed, key_counts.filter(is_hot_key), ["lot"], "left")
        hashed = hashed.withColumn(
            "lot", F.when(is_hot_key, F.xxhash64("arrival")).otherwise(F.col("lot"))
        )

    def pack_shard(shard_key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(table["row"])
        rows = rows.sort_by(
            [("length", "descending"), *((name, "ascending") for name in key)]
        )
        lengths = rows["length"].fill_null(0).to_pylist()
        if not 0 < lengths[-1] <= lengths[0] <= capacity:
            raise ValueError(f"every length must be from 1 to {capacity}")
        packings = [
            pack_by_sum_of_squares(lengths, capacity, open_eagerly)
            for open_eagerly in (True, False)
        ]
        sequence_ids, offsets = min(packings, key=lambda packing: packing[0].max())
        rows = rows.append_column(
            "sequence_id", pa.array(sequence_ids * num_shards + shard_key[0].as_py())
        )
        return rows.append_column("offset", pa.array(offsets))

    schema = (
        StructType(list(hashed.schema["row"].dataType))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    sharded = hashed.select("row", F.pmod("lot", F.lit(num_shards)).alias("shard"))
    return sharded.groupBy("shard").applyInArrow(pack_shard, schema)


def pack_by_sum_of_squares(
    lengths: Sequence[int], capacity: int, open_eagerly: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence id and offset, greedily minimising the sum of squared sequence counts per gap size.

    Ties go to the tightest fit. If ``open_eagerly`` is false, a new sequence is opened only when no gap fits, which
    helps when lengths are too uniform for later pieces to fill the gaps.
    """
    gap_counts = np.zeros(capacity + 1, np.int32)
    sequences_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    placements = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for i, length in enumerate(lengths):
        # Entry r is the change in the sum if a gap of r + length shrinks to r. Full and new sequences don't count.
        costs = 2 * (gap_counts[:-length] - gap_counts[length:] + 1)
        costs[0] -= 1
        new_sequence_cost = costs[-1] - 1 if open_eagerly else 2**29
        costs[gap_counts[length:] == 0] = 2**30
        costs[-1] = new_sequence_cost
        remaining_gap = int(costs.argmin())
        gap = remaining_gap + length
        if gap == capacity:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if remaining_gap:
            sequences_by_gap[remaining_gap].append(sequence_id)
            gap_counts[remaining_gap] += 1
        placements[:, i] = sequence_id, capacity - gap
    return placements[0], placements[1]


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and, for attention masks, the start ``offsets`` of its pieces."""
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return grouped.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )
