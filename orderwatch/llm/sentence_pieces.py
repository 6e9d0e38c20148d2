"""Encode and decode with a SentencePiece BPE model, matching the ``sentencepiece`` library's output exactly.

The library is only used to load and validate the model. Each task splits its texts into words, applies
vectorised rounds of BPE merges to the uncached words, and gathers the token ids.
"""

from __future__ import annotations

import re
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from sentencepiece import SentencePieceProcessor

from orderwatch.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    slice_by_size,
)
from orderwatch.llm.merging import MergeTable
from orderwatch.llm.texts import (
    CachedBroadcast,
    evaluate_once,
    limit_arrow_batch_size,
    sanitize_text,
)
from orderwatch.llm.words import WordCache

_SPACE_MARKER = "▁"
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
# Detects models that normalise, trim or prefix text in an unsupported way.
_PROBE_TEXT = "  Ｗide ﬁne\tprint,   unbelievably  12\n𐀀 "
# The text after a long run of spaces affects at most this many of the run's trailing pieces.
_LAST_BLANK_PIECES = 3


class SentencePieceModel:
    """A BPE model with byte fallback, a dummy prefix space and no normalisation. Other models raise ``ValueError``."""

    def __init__(self, model_file: str | Path) -> None:
        processor = SentencePieceProcessor(model_file=str(model_file))
        self._size = len(processor)
        self._begin = processor.bos_id()
        self._end = processor.eos_id()
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        reserved_ids = {
            *self._byte_ids.tolist(),
            processor.unk_id(),
            *filter(processor.is_control, range(self._size)),
        }
        piece_texts = [
            piece.replace(_SPACE_MARKER, " ")
            for piece in processor.id_to_piece(list(range(self._size)))
        ]
        vocab = {
            text: piece_id
            for piece_id, text in enumerate(piece_texts)
            if piece_id not in reserved_ids
        }
        if processor.unk_id() in self._byte_ids or any(
            " " in text.lstrip(" ") for text in vocab
        ):
            raise ValueError(
                f"{model_file} must have byte fallback, and no piece that spans words"
            )

        self._characters = np.array(
            sorted(
                (ord(text), piece_id)
                for text, piece_id in vocab.items()
                if len(text) == 1
            )
        )
        self._merges = self._merge_table(
            vocab,
            {piece_id: processor.get_score(piece_id) for piece_id in vocab.values()},
        )
        self._most_blanks = max(len(text) for text in vocab if not text.strip(" "))
        self._cache = WordCache(max_words=150_000)

        surfaces = [text.encode() for text in piece_texts]
        for piece_id in reserved_ids:
            surfaces[piece_id] = processor.decode([piece_id]).encode()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        unprefixed = [
            text if piece_id in reserved_ids else text.removeprefix(b" ")
            for piece_id, text in enumerate(surfaces)
        ]
        self._surfaces = pa.array(surfaces + unprefixed, pa.large_binary())
        self._is_silent = np.array([not text for text in surfaces])

        probes = [
            " " * n_spaces + _PROBE_TEXT
            for n_spaces in range(2 * _LAST_BLANK_PIECES * self._most_blanks)
        ]
        if self.encode(pa.array(probes)).to_pylist() != processor.encode(
            probes, add_bos=True, add_eos=True
        ):
            raise ValueError(
                f"{model_file} must be a BPE model that adds a leading blank and doesn't normalise"
            )

    def _merge_table(
        self, vocab: dict[str, int], scores: dict[int, float]
    ) -> MergeTable:
        """Build the merge table: adjacent symbols merge if they concatenate to a piece, ranked by its score."""
        ranks = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        symbols = {
            char: self._size + ord(char) for text in vocab for char in text
        } | vocab

        def split_into_pairs(text: str) -> list[tuple[int, int]]:
            splits = ((text[:i], text[i:]) for i in range(1, len(text)))
            return [
                (symbols[left], symbols[right])
                for left, right in splits
                if left in symbols and right in symbols
            ]

        merges = {
            pair: (ranks[scores[piece_id]], piece_id)
            for text, piece_id in vocab.items()
            for pair in split_into_pairs(text)
        }
        substrings = {
            text[start:end]
            for text in vocab
            for start, end in combinations(range(len(text) + 1), 2)
        }
        return MergeTable(
            merges,
            (
                pair
                for substring in substrings - vocab.keys()
                for pair in split_into_pairs(substring)
            ),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, wrapped in BOS and EOS."""
        texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARKER, " ")
        prefix = pc.if_else(pc.equal(texts, ""), "", " ")
        data, text_offsets = flatten_bytes(
            pc.binary_join_element_wise(prefix, texts, "")
        )

        # No piece contains a space after a non-space character, so merges never cross these boundaries.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = self._cache.encode(
            to_binary_array(data, word_offsets), self._encode_words
        )

        offsets = id_offsets[np.searchsorted(word_offsets, text_offsets)]
        with_bos_eos = np.insert(
            ids,
            np.repeat(offsets, 2)[1:-1],
            np.tile([self._begin, self._end], len(texts)),
        )
        return pa.ListArray.from_arrays(
            offsets + 2 * np.arange(len(offsets)), with_bos_eos.astype(np.int32)
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        code_points = np.frombuffer(b"".join(words).decode().encode("utf-32-le"), "<u4")
        known_code_points, known_ids = self._characters.T
        symbol_lookup = self._size + np.arange(
            max(known_code_points[-1], code_points.max(initial=0)) + 1
        )
        symbol_lookup[known_code_points] = known_ids
        word_offsets, segment_offsets = self._bounds_and_cuts(
            pa.array(words, pa.string())
        )
        symbols, offsets = self._merges.apply(
            symbol_lookup[code_points], segment_offsets
        )
        offsets = offsets[np.searchsorted(segment_offsets, word_offsets)]

        # Byte fallback: encode out-of-vocabulary characters as their UTF-8 bytes.
        oov = np.flatnonzero(symbols >= self._size)
        oov_bytes = [
            chr(code_point).encode()
            for code_point in (symbols[oov] - self._size).tolist()
        ]
        widths = np.ones(len(symbols), np.int64)
        widths[oov] = list(map(len, oov_bytes))
        ids = np.repeat(symbols, widths)
        id_offsets = lengths_to_offsets(widths)
        ids[concat_ranges(id_offsets[oov], widths[oov])] = self._byte_ids[
            np.frombuffer(b"".join(oov_bytes), np.uint8)
        ]
        return (
            to_binary_array(ids.astype("<u4"), id_offsets[offsets])
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def _bounds_and_cuts(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' character offsets, and the same offsets with extra splits inside long runs of spaces.

        Such a run encodes as the longest all-space piece, repeated from the left. Without the extra splits it
        would take one merge round per space.
        """
        lengths = pc.utf8_length(words).to_numpy()
        n_spaces = lengths - pc.utf8_length(pc.utf8_ltrim(words, " ")).to_numpy()
        offsets = lengths_to_offsets(lengths)
        n_splits = np.maximum(n_spaces // self._most_blanks - _LAST_BLANK_PIECES, 0)
        splits = np.repeat(offsets[:-1], n_splits) + self._most_blanks * concat_ranges(
            np.ones_like(n_splits), n_splits
        )
        return offsets, np.sort(np.concatenate([offsets, splits]))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.int64)
        if len(ids) and not 0 <= ids.min() <= ids.max() < self._size:
            raise ValueError(f"ids must lie between 0 and {self._size - 1}")
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())

        # Strip the dummy prefix space from the first non-empty piece of each text.
        non_empty = np.append(np.flatnonzero(~self._is_silent[ids]), len(ids))
        first_non_empty = non_empty[np.searchsorted(non_empty, offsets[:-1])]
        ids[first_non_empty[first_non_empty < offsets[1:]]] += self._size
        data, piece_offsets = flatten_bytes(self._surfaces.take(ids))
        texts = to_binary_array(data, piece_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [
                    _ESCAPED_BYTE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                    for text in escaped
                ],
                pa.string(),
            )


def with_piece_ids(
    docs: DataFrame,
    model: SentencePieceModel,
    text_col: str = "text",
    output_col: str = "ids",
) -> DataFrame:
    """Add a column of token ids, including BOS and EOS, without a shuffle. Null or empty text yields only those two."""
    broadcast_model = CachedBroadcast(docs.sparkSession, model)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_model.value.encode(texts[chunk])
                for chunk in slice_by_size(texts, 2**20)
            ]
        )

    return limit_arrow_batch_size(docs).withColumn(
        output_col, evaluate_once(encode(sanitize_text(text_col)))
    )


def with_decoded_text(
    df: DataFrame,
    model: SentencePieceModel,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column with the text decoded from each array of token ids, without a shuffle.

    A null or empty array decodes to an empty string, and each invalid UTF-8 byte decodes to U+FFFD.
    A null or out-of-range id raises an error, as it does in ``sentencepiece``.
    """
    broadcast_model = CachedBroadcast(df.sparkSession, model)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_model.value.decode(id_lists[chunk])
                for chunk in slice_by_size(id_lists, 2**18)
            ]
        )

    return limit_arrow_batch_size(df).withColumn(output_col, decode(ids_col))


@F.arrow_udf(returnType=BinaryType())
def id_bytes(id_lists: pa.Array) -> pa.Array:
    """Serialise arrays of token ids as little-endian uint32, the format used for training."""
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    return to_binary_array(id_lists.flatten().to_numpy().astype("<u4"), offsets)
