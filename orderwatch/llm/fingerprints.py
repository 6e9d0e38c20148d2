"""Order MinHash fingerprints (Marçais, DeBlasio, Pandey and Kingsford, Bioinformatics 2019).

Standard MinHash treats a text as a set, so it ignores repetition and reordering. Here each k-mer is tagged with
its occurrence index, and each signature slot selects the few lowest-ranked tagged k-mers and hashes them in text
order. Two slots match only if content, counts and order all match, so the fraction of matching slots decreases
as the edit distance grows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.arrays import GOLDEN, mix64, find_run_offsets, hash_windows
from orderwatch.llm.texts import limit_arrow_batch_size, sanitize_text

_NO_RANK = np.uint64(2**64 - 1)
_TURN_SHIFT = 54


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of ``slots`` hashes, each covering ``picks`` k-mers of ``k`` code points."""

    k: int = 8
    picks: int = 2
    slots: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.picks < self.k:
            raise ValueError("picks must be positive and smaller than k")
        if self.slots.bit_count() != 1 or not 0 < self.slots <= 512:
            raise ValueError("slots must be a power of two up to 512")

    def signature(self, text: str) -> np.ndarray:
        # Pad so that even an empty text has enough k-mers to select from.
        code_points = np.zeros(len(text) + 2 * (self.k - 1), np.uint64)
        code_points[self.k - 1 : self.k - 1 + len(text)] = (
            np.frombuffer(text.encode("utf-32-le"), "<u4") + 1
        )
        kmers = hash_windows(code_points, self.k)
        tagged_kmers = mix64(kmers + _occurrence_indices(kmers))
        num_rounds = min(self.slots, 8 * self.picks * self.slots // len(kmers) + 1)
        while (positions := self._lowest(tagged_kmers, num_rounds)) is None:
            num_rounds = min(self.slots, 2 * num_rounds)
        ordered_kmers = kmers[np.sort(positions, axis=1)]
        return (
            hash_windows(ordered_kmers.ravel(), self.picks)[:: self.picks] >> 32
        ).astype(np.int32)

    def _lowest(self, tagged_kmers: np.ndarray, num_rounds: int) -> np.ndarray | None:
        """Return the positions of each slot's lowest-ranked k-mers, or None if ``num_rounds`` can't fill every slot.

        Each k-mer probes one slot per round, following its own permutation, and is ranked first by round number.
        Later rounds can't displace earlier ones, so a long text needs one round instead of one hash per slot.
        """
        num_kmers = len(tagged_kmers)
        position_bits = len(tagged_kmers).bit_length()
        rounds = np.arange(num_rounds, dtype=np.uint64)[:, None]
        slot_ids = (
            ((tagged_kmers + rounds * (tagged_kmers >> 16 | 1)) & (self.slots - 1))
            .ravel()
            .view(np.int64)
        )
        hash_bits = (
            tagged_kmers * (mix64(rounds + GOLDEN) | 1)
            >> (64 - _TURN_SHIFT + position_bits)
        ) << position_bits
        ranks = (
            hash_bits | rounds << _TURN_SHIFT | np.arange(num_kmers, dtype=np.uint64)
        ).ravel()
        positions = np.empty((self.slots, self.picks), np.uint64)
        for pick in range(self.picks):
            min_ranks = np.full(self.slots, _NO_RANK)
            np.minimum.at(min_ranks, slot_ids, ranks)
            if min_ranks.max() == _NO_RANK:
                return None
            positions[:, pick] = min_ranks & (2**position_bits - 1)
            ranks[(min_ranks >> _TURN_SHIFT) * num_kmers + positions[:, pick]] = (
                _NO_RANK
            )
        return positions


def _occurrence_indices(kmers: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of the k-mer at each position."""
    position_bits = len(kmers).bit_length()
    positions = np.arange(len(kmers), dtype=np.uint64)
    sorted_keys = np.sort(kmers << position_bits | positions)
    run_offsets = find_run_offsets(sorted_keys >> position_bits)
    indices = np.empty_like(positions)
    indices[(sorted_keys & (2**position_bits - 1)).view(np.int64)] = (
        positions - np.repeat(positions[run_offsets[:-1]], np.diff(run_offsets))
    )
    return indices


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    hasher: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Add each text's signature as an integer array column, without a shuffle.

    A signature depends only on the text, so identical texts have identical signatures. Null is treated as empty,
    and texts shorter than ``k`` still get distinct signatures. Time and memory are roughly linear in text length.
    """

    @F.arrow_udf("array<int>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        flat_values = np.array(
            [hasher.signature(text.as_py()) for text in texts], np.int32
        ).ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * hasher.slots, flat_values
        )

    return limit_arrow_batch_size(docs).withColumn(
        output_col, compute_signatures(sanitize_text(text_col))
    )


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of matching slots in two fingerprints: 1 for identical texts, about 0 for unrelated ones."""
    matches = F.filter(
        F.zip_with(first, second, lambda left, right: left == right),
        lambda is_match: is_match,
    )
    return F.array_size(matches) / F.array_size(first)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a hex string with eight digits per slot."""
    hex_slots = F.transform(
        fingerprint,
        lambda slot: F.lpad(F.hex(slot.cast("long").bitwiseAND(2**32 - 1)), 8, "0"),
    )
    return F.array_join(hex_slots, "")
