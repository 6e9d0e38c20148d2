"""Detect credentials in text using known patterns and a characters-per-token heuristic.

A BPE vocabulary trained on natural language encodes words and names as long tokens, but splits a
random string into tokens of one or two characters. A long string with few characters per token is
therefore likely to be a key, unless it looks like a digest or an identifier.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.texts import (
    CachedBroadcast,
    evaluate_once,
    limit_arrow_batch_size,
    sanitize_text,
)

# Maps each kind to (regex, minimum length of its last capture group). The full match is reported.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)

# Pre-tokenisation regex that byte-level BPE tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}={0,2}"
_ALLOWLIST_PATTERN = re.compile(
    r"""
    # digests, and integrity attributes
      (?i: [0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64} | [0-9a-f]{96} | [0-9a-f]{128} )
    | sha(?: 1 | 256 | 384 | 512 ) - .+
    # UUIDs, alone or in a name
    | (?: .*[/_-] )? (?i: [0-9a-f]{8} (?: -[0-9a-f]{4} ){3} -[0-9a-f]{12} ) (?: [/_-].* )?
    # numbers, dates and times
    | [0-9+/_TZ-]+
    # names and paths, each part of which is a word, a number, or a word and a number
    | (?: (?: [a-z]++ | [A-Z][a-z]++ | [A-Z]++ )? [0-9]*+ [/_-] )++ (?: [A-Za-z][a-z]* | [A-Z]+ )? [0-9]*
    """,
    re.VERBOSE,
)
_DIGEST_LABEL_PATTERN = re.compile(
    r"(?i)\b(?:md5|sha-?\d+|checksum|digest|commit|etag)\W{1,4}\Z"
)
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


class SecretScanner:
    """Finds secret spans in a batch of texts.

    A string of 16 or more characters is classified as random if it averages at most ``max_chars_per_token``.
    Long words in languages that the vocabulary covers poorly come close to that threshold, so a word-like string
    (all letters, in a single case after the first) must also be at least ``min_word_chars`` long.
    """

    def __init__(
        self,
        ranks_file: str | Path,
        max_chars_per_token: float = 1.85,
        min_word_chars: int = 24,
    ) -> None:
        self._ranks = Path(ranks_file).read_bytes()
        self._max_chars_per_token = max_chars_per_token
        self._min_word_chars = min_word_chars

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._ranks.splitlines())
        }
        return tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def scan(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        spans: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
        for kind, (pattern, min_chars) in SECRET_PATTERNS.items():
            for row, text in _filter_matching_rows(texts, pattern):
                matches = re.finditer(pattern, text, re.ASCII)
                spans[row] += [
                    (kind, *match.span())
                    for match in matches
                    if len(match.groups()[-1]) >= min_chars
                ]
        for row, text in _filter_matching_rows(texts, _CANDIDATE_PATTERN):
            covered = bytearray(len(text))
            for _, start, end in spans[row]:
                covered[start:end] = b"\x01" * (end - start)
            candidates = (
                match
                for match in re.finditer(_CANDIDATE_PATTERN, text)
                if covered.find(0, *match.span()) >= 0
            )
            spans[row] += [
                (RANDOM_KIND, *match.span())
                for match in candidates
                if self._is_random(match)
            ]
        return [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans]

    def _is_random(self, match: re.Match[str]) -> bool:
        value = match[0].rstrip("=")
        if (
            value.isalpha()
            and len(value) < self._min_word_chars
            and (value[1:].islower() or value.isupper())
        ):
            return False
        if _ALLOWLIST_PATTERN.fullmatch(value) or _DIGEST_LABEL_PATTERN.search(
            match.string, max(match.start() - 16, 0), match.start()
        ):
            return False
        if value.isalpha() and value.isupper():
            value = value.lower()
        # Encode in chunks because BPE merging is quadratic in word length.
        n_tokens = sum(
            len(self._encoding.encode_ordinary(value[i : i + 256]))
            for i in range(0, len(value), 256)
        )
        return (
            len(value) <= self._max_chars_per_token * n_tokens and len(set(value)) > 4
        )


def _filter_matching_rows(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield the index and text of each matching row. Prefiltering in Arrow is much faster than Python's ``re``."""
    indices = np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    )
    return ((row, texts[row].as_py()) for row in indices.tolist())


def with_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) structs, without a shuffle.

    Offsets are zero-based code points, with exclusive ends. Spans are sorted by start, then in ``SECRET_KINDS``
    order; spans of different kinds may overlap. A known pattern is always reported, even if it could be a digest.
    A random string is reported only if known patterns don't fully cover it. Null and empty texts have no spans.
    """
    broadcast_scanner = CachedBroadcast(docs.sparkSession, scanner)

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_scanner.value.scan(texts), _SPANS_TYPE)

    return limit_arrow_batch_size(docs).withColumn(
        "secrets", evaluate_once(scan(sanitize_text()))
    )


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret span in ``text`` (see ``with_secrets``) with ``marker``, merging overlapping spans.

    Texts without secrets are unchanged, and nulls are preserved.
    """
    broadcast_scanner = CachedBroadcast(docs.sparkSession, scanner)

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        scanned = zip(texts, broadcast_scanner.value.scan(texts))
        return pa.array(
            [
                (
                    marker.join(_iter_text_outside_spans(text.as_py(), spans))
                    if spans
                    else None
                )
                for text, spans in scanned
            ],
            "str",
        )

    return limit_arrow_batch_size(docs).withColumn(
        "text", F.coalesce(redact(sanitize_text()), "text")
    )


def _iter_text_outside_spans(
    text: str, spans: list[tuple[str, int, int]]
) -> Iterator[str]:
    cursor = 0
    for _, start, end in spans:
        if start >= cursor:
            yield text[cursor:start]
        cursor = max(cursor, end)
    yield text[cursor:]


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")
