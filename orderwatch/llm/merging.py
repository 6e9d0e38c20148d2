"""Apply byte-pair encoding (BPE) merges to many words at once, in vectorised rounds."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np

from orderwatch.llm.arrays import lengths_to_offsets, find_run_offsets

_REMOVED_SYMBOL = -1
_NO_MERGE_RANK = 2**31 - 1


class MergeTable:
    """Lookup table from symbol pairs to their rank and merged symbol. Lower ranks merge first, ties left to right.

    Two neighbouring symbols that are not adjacent in any vocabulary piece form a *boundary* that no merge can
    cross. Boundaries split a word into *segments* that merge independently, and more appear as symbols grow.
    This keeps the number of rounds low even for text without spaces.
    """

    def __init__(
        self,
        merges: Mapping[tuple[int, int], tuple[int, int]],
        adjacent_pairs: Iterable[tuple[int, int]],
    ) -> None:
        """``merges`` maps a pair of symbol ids, each below 2**31, to its rank and merged symbol.

        ``adjacent_pairs`` contains every pair that forms a substring of some vocabulary piece.
        """
        entries = dict.fromkeys(
            adjacent_pairs, (_NO_MERGE_RANK, _REMOVED_SYMBOL)
        ) | dict(merges)
        rows = sorted(
            (left << 32 | right, rank, merged)
            for (left, right), (rank, merged) in entries.items()
        )
        self._apart = len(rows)
        pairs, ranks, merged = np.array(
            [*rows, (2**63 - 1, _NO_MERGE_RANK, _REMOVED_SYMBOL)]
        ).T
        self._pairs = pairs.copy()
        self._ranks = ranks.astype(np.int32)
        self._merged = merged.astype(np.int32)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each word until no merge applies. Return the remaining symbols and their word offsets."""
        symbols = symbols.astype(np.int64)
        positions = np.arange(len(symbols))
        pair_indices = self._find(symbols, np.roll(symbols, -1))
        pair_indices[offsets[offsets > 0] - 1] = self._apart
        while len(positions):
            positions, pair_indices = self._round(symbols, positions, pair_indices)
        is_remaining = symbols != _REMOVED_SYMBOL
        return symbols[is_remaining], lengths_to_offsets(is_remaining)[offsets]

    def _round(
        self, symbols: np.ndarray, positions: np.ndarray, pair_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-ranked pairs in each segment, and compact the unfinished segments.

        ``positions`` indexes the symbols of the unfinished segments, and ``pair_indices`` holds the table row
        for each of those symbols paired with its right neighbour.
        """
        ranks = self._ranks[pair_indices]
        segment_ends = np.flatnonzero(pair_indices == self._apart) + 1
        lengths = np.diff(segment_ends, prepend=0)
        segment_ids = np.repeat(np.arange(len(segment_ends)), lengths)
        min_ranks = np.minimum.reduceat(ranks, segment_ends - lengths)[segment_ids]
        is_active = min_ranks < _NO_MERGE_RANK
        selected = np.flatnonzero(is_active & (ranks == min_ranks))
        # In a run of overlapping pairs, merge every other one.
        selected = selected[
            _subtract_group_start(selected, selected - np.arange(len(selected))) % 2
            == 0
        ]

        merged = self._merged[pair_indices[selected]].astype(np.int64)
        prev_symbols = np.where(
            selected - np.roll(selected, 1) == 2,
            np.roll(merged, 1),
            symbols[positions[selected - 1]],
        )
        next_symbols = symbols[positions.take(selected + 2, mode="clip")]
        left_pairs = np.where(
            pair_indices[selected - 1] == self._apart,
            self._apart,
            self._find(prev_symbols, merged),
        )
        right_pairs = np.where(
            pair_indices[selected + 1] == self._apart,
            self._apart,
            self._find(merged, next_symbols),
        )

        # A merge can create a pair that takes priority over the segment's later merges, which must then be deferred.
        preempts_later = (
            np.minimum(self._ranks[left_pairs], self._ranks[right_pairs])
            <= min_ranks[selected]
        )
        is_ready = (
            _subtract_group_start(
                lengths_to_offsets(preempts_later)[:-1], segment_ids[selected]
            )
            == 0
        )
        selected = selected[is_ready]
        symbols[positions[selected]], symbols[positions[selected + 1]] = (
            _REMOVED_SYMBOL,
            merged[is_ready],
        )
        pair_indices[selected + 1] = right_pairs[is_ready]
        pair_indices[selected - 1] = left_pairs[is_ready]
        is_active[selected] = False
        return positions[is_active], pair_indices[is_active]

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = np.searchsorted(self._pairs, keys)
        return np.where(self._pairs[indices] == keys, indices, self._apart)


def _subtract_group_start(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Subtract from each value the first value in its run of equal ``groups``."""
    run_offsets = find_run_offsets(groups)
    return values - np.repeat(values[run_offsets[:-1]], np.diff(run_offsets))
