from __future__ import annotations

import random
import re
import string
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderwatch.llm import queries
from orderwatch.llm.secret_scan import redact_secrets, with_secrets
from orderwatch.llm.texts import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_column_by_id,
)

# All keys, passwords and digests in this file are fake test data.
FAKE_SECRET = "q7ZxV2mKp9RtL4wYbN8cJ3hF"
FAKE_ACCESS_KEY = "AKIA0123456789ABCD"
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


@pytest.fixture(scope="module")
def scanner():
    return queries.build_secret_scanner()


def scan_text(scanner, text):
    return [
        (kind, text[start:end])
        for kind, start, end in scanner.scan(pa.array([text]))[0]
    ]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("🙂 'API_Key' : 'twelve-chars'", [("assign", "API_Key' : 'twelve-chars")]),
        ("password=eleven-char, toKen=twelve-chars, secret\n=twelve-chars", []),
        (
            f"{FAKE_ACCESS_KEY} {FAKE_ACCESS_KEY[:-1].replace('AKIA', 'AKIA ')}",
            [("access", FAKE_ACCESS_KEY)],
        ),
        (
            "token=0123456789abcdef 0123456789abcde",
            [("assign", "token=0123456789abcdef"), ("hex", "0123456789abcdef")],
        ),
        (f"Authorization: Bearer {FAKE_SECRET}.", [("random", FAKE_SECRET)]),
        (f"url?sig={FAKE_SECRET}==&page=2", [("random", f"{FAKE_SECRET}==")]),
        (f"secret={FAKE_SECRET}", [("assign", f"secret={FAKE_SECRET}")]),
    ],
)
def test_detects_spans_by_kind(scanner, text, expected):
    assert scan_text(scanner, text.replace("toKen", "to\N{KELVIN SIGN}en")) == expected


@pytest.mark.parametrize(
    "text",
    [
        "internationalization and Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean2 get_user_by_id_v2 MAX_RX_BUF_SZ_X86_64 /usr/lib/x86_64-linux-gnu/qt5",
        "id 3F2504E0-4F89-11D3-9A0C-0305E82C3301 at 2024-01-18T10-15-30Z",
        "9E107D9D372BB6826BD81D3542A419D6",
        f"integrity=sha384-{FAKE_SECRET}{FAKE_SECRET[::-1]} checksum: {FAKE_SECRET}",
        "-" * 80 + " " + "xq" * 40,
    ],
)
def test_does_not_flag_words_identifiers_or_digests(scanner, text):
    assert scan_text(scanner, text) == []


def test_detects_random_keys_with_high_recall(scanner):
    rng = random.Random(1)
    alphanumerics = string.ascii_letters + string.digits
    for alphabet, length in (
        (alphanumerics, 20),
        (alphanumerics + "+/", 40),
        (alphanumerics[26:], 24),
        (alphanumerics + "-_", 32),
    ):
        keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(300)]
        assert (
            sum(
                scan_text(scanner, f"use {key} here") == [("random", key)]
                for key in keys
            )
            >= 291
        )


def test_query_matches_regex_reference(spark, medium_dir, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "Secret",
        "=",
        ":",
        " ",
        "'",
        "AKIA",
        "0123456789",
        "abcdef",
        "é🙂",
        "\n",
        "Z",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *read_column_by_id(medium_dir).values(),
        *("".join(rng.choices(fragments, k=60)) for _ in range(300)),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result = collect_by_id(queries.secret_spans(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in PATTERNS.items()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        serialized_spans = [
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        ]
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert result[doc_id][1:5] == (
            *counts,
            sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", result[doc_id].spans)
            == serialized_spans
        )
        assert result[doc_id].n_random == 0 or doc_id >= len(texts) - 300


def test_redaction_merges_overlapping_spans_and_preserves_other_rows(spark, scanner):
    raw_text = f"é token=0123456789abcdef and {FAKE_SECRET}"
    redacted_text = "é [REDACTED] and [REDACTED]"
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, (None, raw_text), (None, raw_text)]
    ).withColumn("secrets", F.lit("clash"))
    result = redact_secrets(docs, scanner)
    assert [row.text for row in result.orderBy("doc_id").collect()] == [
        redacted_text,
        redacted_text,
        *EDGE_CASE_TEXTS,
    ]
    assert {len(row.secrets) for row in with_secrets(result, scanner).collect()} == {0}
    assert with_secrets(documents(spark, []), scanner).collect() == []


def test_random_spans_agree_with_reference_tokenizer_counts(scanner):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    rng = random.Random(2)

    def make_noisy_identifier():
        words = rng.choices(
            ["Order", "Value", "Request", "Handler", "Table"], k=rng.randrange(4)
        )
        noise = rng.choices(string.ascii_letters + string.digits, k=rng.randrange(25))
        return "".join(["get", *words, *noise, "7Q"])

    names = [make_noisy_identifier() for _ in range(500)]
    chars_per_token = {
        name: len(name) / len(tokenizer.encode(name, add_special_tokens=False))
        for name in names
    }
    expected = [
        ("random", name)
        for name in names
        if len(name) >= 16 and chars_per_token[name] <= 1.85
    ]
    assert scan_text(scanner, " ".join(names)) == expected and 100 < len(expected) < 400
