from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderwatch.llm.arrays import GOLDEN, mix64, hash_windows
from orderwatch.llm.fingerprints import (
    OrderMinHash,
    fingerprint_to_hex,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, apply_random_edits, prose


def compute_reference_signature(text, method):
    """Compute the signature by brute force, ranking every k-mer occurrence in every slot."""
    padding = [0] * (method.k - 1)
    kmers = hash_windows(
        np.array([*padding, *(ord(char) + 1 for char in text), *padding], np.uint64),
        method.k,
    )
    kmer_counts = Counter()
    slot_candidates = [[] for _ in range(method.slots)]
    multipliers = (
        mix64(np.arange(method.slots, dtype=np.uint64) + GOLDEN) | 1
    ).tolist()
    for position, kmer in enumerate(kmers.tolist()):
        occurrence_hash = int(
            mix64(np.array([(kmer + kmer_counts[kmer]) % 2**64], np.uint64))[0]
        )
        kmer_counts[kmer] += 1
        for probe, multiplier in enumerate(multipliers):
            slot = (
                occurrence_hash + probe * (occurrence_hash >> 16 | 1)
            ) % method.slots
            slot_candidates[slot].append(
                (probe, occurrence_hash * multiplier % 2**64, position)
            )
    selected_positions = [
        sorted(position for *_, position in sorted(candidates)[: method.picks])
        for candidates in slot_candidates
    ]
    return [
        (hash_windows(kmers[positions], method.picks) >> 32).astype(np.int32)[0]
        for positions in selected_positions
    ]


def compute_signature_similarity(left, right, method=OrderMinHash(slots=512)):
    return (method.signature(left) == method.signature(right)).mean()


@pytest.mark.parametrize(
    "method", [OrderMinHash(), OrderMinHash(k=4, picks=3, slots=8)]
)
@pytest.mark.parametrize(
    "text", ["", "x", "🙂é", "ab" * 90, prose(1, 40), prose(2, 400)], ids=len
)
def test_signature_matches_brute_force(text, method):
    assert method.signature(text).tolist() == compute_reference_signature(text, method)


def test_similarity_decreases_with_edit_count():
    text = prose(1, 1000)
    similarities = [
        compute_signature_similarity(text, apply_random_edits(text, edits, seed=1))
        for edits in (0, 10, 60, 250, 1000)
    ]
    assert (
        similarities == sorted(similarities, reverse=True)
        and similarities[0] == 1
        and similarities[1] > 0.8
        and similarities[-1] < 0.01
    )


def test_similarity_is_sensitive_to_order_and_repetition():
    first, second = prose(1, 500), prose(2, 500)
    assert (
        compute_signature_similarity(
            first + second, second + first, OrderMinHash(picks=1, slots=512)
        )
        > 0.95
    )
    assert compute_signature_similarity(
        first + second, second + first
    ) == pytest.approx(0.5, abs=0.1)
    assert compute_signature_similarity(first, first * 2) == pytest.approx(
        0.25, abs=0.1
    )


def test_fingerprint_depends_only_on_text_for_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "x"), (None, "x")]
    docs = with_fingerprint(
        documents(spark, rows).withColumns(
            {"fingerprint": F.lit("old"), "lang": F.lit("en")}
        )
    )
    result = docs.select(
        "*",
        fingerprint_to_hex("fingerprint").alias("hex"),
        fingerprint_similarity("fingerprint", "fingerprint"),
    ).collect()
    assert (
        len(result) == len(rows)
        and len({row.hex for row in result}) == len(EDGE_CASE_TEXTS) - 1
    )
    for row in result:
        expected = OrderMinHash().signature(row.text or "")
        assert row[2:] == (
            expected.tolist(),
            "en",
            expected.astype(">i4").tobytes().hex().upper(),
            1.0,
        )
    assert with_fingerprint(documents(spark, [])).collect() == []
