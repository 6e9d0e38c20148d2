from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql import functions as F

from orderwatch.llm import queries
from orderwatch.llm.de_bruijn import find_repeated_paths
from orderwatch.llm.substring_dedup import drop_repeated_spans
from orderwatch.plain_sql import build_statement
from orderwatch.storage.scratch import ScratchDir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    prose,
    read_column_by_id,
)


def deduplicate_brute_force(texts, window):
    """Yield each text's original word count and the words left after removing repeated n-grams."""
    tokenized = [(text or "").encode().split() for text in texts]
    ngrams_per_doc = [
        [tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for words, ngrams in zip(tokenized, ngrams_per_doc):
        duplicate_positions = {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield len(words), [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]


@pytest.mark.parametrize("window", [1, 6, 35])
def test_removes_all_and_only_repeated_ngrams(spark, window):
    rng = random.Random(window)
    shared_text = prose(0, 80)
    small_vocab_texts = [
        " ".join(rng.choices(["a", "A", "b", "é"], k=rng.randrange(70)))
        for _ in range(40)
    ]
    overlapping_texts = [
        f"{prose(seed, 40)}\n{shared_text[seed * 9 :]} {prose(-seed - 50, 20)}"
        for seed in range(1, 30)
    ]
    near_duplicates = [
        apply_random_edits(prose(99, 300), 3, seed) for seed in range(30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *small_vocab_texts,
        *overlapping_texts,
        *near_duplicates,
        *[prose(98)] * 60,
        prose(97),
        prose(97).title(),
    ]

    result = collect_by_id(drop_repeated_spans(documents(spark, texts), window))
    for doc_id, (n_words, retained_words) in enumerate(
        deduplicate_brute_force(texts, window)
    ):
        row = result[doc_id]
        assert (row.n_words, row.n_removed, row.text.encode().split()) == (
            n_words,
            n_words - len(retained_words),
            retained_words,
        )
        assert row.n_removed == sum(span.end - span.start for span in row.removed)
        assert row.n_removed or row.text == (texts[doc_id] or "")


def test_path_compaction_stops_where_walks_join_or_leave(spark):
    texts = ["x a b c d e f g y", "z a b c d e f g", "d e f w", "k l m n"]
    rows = [
        (passage_id, 2 if passage_id == 3 else 1, text)
        for passage_id, text in enumerate(texts)
    ]
    with ScratchDir(spark) as scratch:
        passages_df = spark.createDataFrame(
            rows, "passage long, copies long, text string"
        )
        spans = find_repeated_paths(passages_df, 2, scratch).collect()
    path_counts = Counter(
        (span.path, "".join(texts[span.passage].split()[span.start : span.end + 1]))
        for span in spans
    )
    assert sorted((words, count) for (_, words), count in path_counts.items()) == [
        ("abcd", 2),
        ("def", 3),
        ("fg", 2),
        ("klmn", 1),
    ]


def test_handles_whitespace_duplicate_and_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, " Own\tstart\none  two\r\nthree\n\nend "),
        (1, "one two three"),
        (None, "x y z"),
        (None, None),
    ]
    rows += [(2, "p q r s"), (2, "p q r s"), (0, "x y Z")]
    extra_columns = {
        name: F.lit(name)
        for name in ("row", "cut", "starts", "row_id", "text_hash", "n_words")
    }
    result = (
        drop_repeated_spans(documents(spark, rows).withColumns(extra_columns), 3)
        .orderBy("doc_id", "text")
        .collect()
    )
    expected = [
        (None, ""),
        (None, "x y z"),
        (0, "x y Z"),
        (1, ""),
        (1, " Own\tstart\nend "),
        (2, ""),
        (2, ""),
    ]
    assert [row[:2] for row in result] == expected
    assert result[4][2:] == (
        "row",
        "cut",
        "starts",
        "row_id",
        "text_hash",
        6,
        3,
        [(2, 5)],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_spans(documents(spark, [])).collect() == []


def test_query_matches_brute_force_and_plain_sql(spark, medium_dir):
    texts = read_column_by_id(medium_dir)
    expected = sorted(
        (
            doc_id,
            n_words,
            n_words - len(retained_words),
            sha256(b" ".join(retained_words)).hexdigest(),
        )
        for doc_id, (n_words, retained_words) in zip(
            texts, deduplicate_brute_force(texts.values(), 35)
        )
    )
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert sorted(queries.deduplicated_spans(spark, medium_dir).collect()) == expected
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
        )
        assert (
            sorted(connection.execute(build_statement("deduplicated_spans")).fetchall())
            == expected
        )
