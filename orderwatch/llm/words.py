"""Vectorised word hashing and encoding for batches of texts, avoiding a Python object per word."""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderwatch.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    mix64,
    concat_ranges,
)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x04)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes and per-text offsets, splitting on ASCII whitespace and ignoring ASCII case."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " " * 8
    )
    data, text_offsets = flatten_bytes(padded)
    boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
    starts, ends = boundaries[0::2], boundaries[1::2]

    # Read each word in 8-byte chunks and shift out the bytes past its end.
    chunk_counts = (ends - starts + 7) >> 3
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * concat_ranges(
        np.zeros_like(starts), chunk_counts
    )
    remaining = (np.repeat(ends, chunk_counts) - chunk_starts).astype(np.uint64)
    chunks = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))[chunk_starts]
    chunks <<= 64 - 8 * np.minimum(remaining, 8)
    hashes = np.add.reduceat(
        mix64(mix64(chunks) + remaining), lengths_to_offsets(chunk_counts)[:-1]
    )
    return hashes, np.searchsorted(starts, text_offsets)


class WordCache:
    """Cache of token ids by word, so that each worker encodes a frequent word only once.

    When the cache is full, the newer half is evicted, because frequent words tend to be seen first.
    """

    def __init__(self, max_words: int = 600_000, max_word_bytes: int = 64) -> None:
        self._max_words = max_words
        self._max_word_bytes = max_word_bytes
        self._ids: dict[bytes, bytes] = {}

    def encode(
        self, words: pa.Array, encode_uncached: Callable[[list[bytes]], list[bytes]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word offsets. ``encode_uncached`` gives each word's ids as little-endian uint32."""
        dictionary_array = words.dictionary_encode()
        unique_words = dictionary_array.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        ids = list(map(self._ids.get, unique_words))
        miss_indices = [index for index, word_ids in enumerate(ids) if word_ids is None]
        if len(self._ids) > self._max_words:
            self._ids = dict(islice(self._ids.items(), self._max_words // 2))
        for index, word_ids in zip(
            miss_indices,
            encode_uncached([unique_words[index] for index in miss_indices]),
        ):
            ids[index] = word_ids
            if len(unique_words[index]) <= self._max_word_bytes:
                self._ids[unique_words[index]] = word_ids
        data, byte_offsets = flatten_bytes(
            pa.array(ids, pa.large_binary()).take(dictionary_array.indices)
        )
        return data.view("<u4"), byte_offsets >> 2
