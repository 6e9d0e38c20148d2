"""Hashed word shingles, MinHash signatures, and exact Jaccard clustering within a group of bounded size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from orderwatch.llm.arrays import (
    GOLDEN,
    lengths_to_offsets,
    argsort_hashes,
    mix64,
    concat_ranges,
    find_run_offsets,
    slice_by_size,
    hash_windows,
)
from orderwatch.llm.words import hash_words

SIGNATURE_SIZE = 128

_MULTIPLIERS = (
    mix64(np.arange(SIGNATURE_SIZE, dtype=np.uint64) + GOLDEN).astype(np.uint32)[
        :, None
    ]
    | 1
)
_SHINGLES_PER_CHUNK = 1024


def compute_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes. Fewer than ``width`` words form one shingle."""
    for chunk in slice_by_size(texts):
        word_hashes, offsets = hash_words(texts[chunk])
        for start, end in pairwise(offsets.tolist()):
            shingles = np.sort(
                hash_windows(word_hashes[start:end], min(width, end - start) or 1)
            )
            yield shingles[find_run_offsets(shingles)[:-1]]


def compute_minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Return the low 16 bits of the minimum shingle hash under each of ``SIGNATURE_SIZE`` random permutations."""
    min_hashes = np.full(SIGNATURE_SIZE, 2**32 - 1, np.uint32)
    hashes32 = shingles.astype(np.uint32)
    for start in range(0, len(hashes32), _SHINGLES_PER_CHUNK):
        np.minimum(
            min_hashes,
            (_MULTIPLIERS * hashes32[start : start + _SHINGLES_PER_CHUNK]).min(axis=1),
            out=min_hashes,
        )
    return min_hashes.astype(np.uint16)


def cluster_by_jaccard(
    shingle_sets: Sequence[np.ndarray], min_percent: int
) -> np.ndarray:
    """Label each set with the lowest index in its connected component.

    Two sets are connected if their Jaccard similarity is at least ``min_percent`` percent.
    """
    n_sets = len(shingle_sets)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    set_ids, posting_offsets = _diff_against_majority(shingle_sets, sizes)
    diff_counts = np.bincount(set_ids, minlength=n_sets)
    posting_lengths = np.diff(posting_offsets)
    postings_by_set = np.repeat(np.arange(len(posting_lengths)), posting_lengths)[
        np.argsort(set_ids, kind="stable")
    ]

    roots = np.arange(n_sets)
    for set_id, (start, end) in enumerate(
        pairwise(lengths_to_offsets(diff_counts[:-1]).tolist())
    ):
        posting_ids = postings_by_set[start:end]
        shared_diffs = np.bincount(
            set_ids[
                concat_ranges(
                    posting_offsets[posting_ids], posting_lengths[posting_ids]
                )
            ],
            minlength=n_sets,
        )
        sym_diff_sizes = diff_counts + diff_counts[set_id] - 2 * shared_diffs
        union_sizes = (sizes + sizes[set_id] + sym_diff_sizes) // 2
        merge_mask = np.zeros(n_sets, bool)
        merge_mask[
            roots[100 * (union_sizes - sym_diff_sizes) >= min_percent * union_sizes]
        ] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    return roots


def _diff_against_majority(
    shingle_sets: Sequence[np.ndarray], sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build an inverted index from each shingle to the sets that differ from the majority by having or lacking it.

    Returns the concatenated posting lists and their offsets. Two sets differ on a shingle exactly when only one
    of them differs from the majority, and near duplicates have few such differences, so the index stays small.
    """
    shingles = np.concatenate(shingle_sets)
    order = argsort_hashes(shingles)
    set_ids = np.repeat(np.arange(len(shingle_sets)), sizes)[order]
    doc_freqs = np.diff(find_run_offsets(shingles[order]))
    is_majority = 2 * doc_freqs > len(shingle_sets)
    majority_mask = np.repeat(is_majority, doc_freqs)
    is_missing = np.ones((is_majority.sum(), len(shingle_sets)), bool)
    is_missing[
        np.repeat(np.arange(len(is_missing)), doc_freqs[is_majority]),
        set_ids[majority_mask],
    ] = False
    postings = np.concatenate([set_ids[~majority_mask], is_missing.nonzero()[1]])
    return postings, lengths_to_offsets(
        np.concatenate(
            [doc_freqs[~is_majority], len(shingle_sets) - doc_freqs[is_majority]]
        )
    )
