from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import duckdb
from pyspark.sql import functions as F

from orderwatch.llm import queries
from orderwatch.llm.line_dedup import drop_repeated_lines
from orderwatch.plain_sql import build_statement
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    read_column_by_id,
)

FOOTER = "Été: this footer has exactly forty chars"


def test_keeps_duplicate_line_only_in_document_with_max_id(spark):
    texts = [
        f"own\n{FOOTER}\nend\n",
        f" \t{FOOTER}\r",
        FOOTER.replace("this", "THIS"),
        *[f"{FOOTER}\n" * 2] * 2,
    ]
    result = collect_by_id(drop_repeated_lines(documents(spark, texts)))
    expected = [
        ("own\nend\n", 4, 1),
        ("", 1, 1),
        ("", 1, 1),
        ("", 3, 2),
        (texts[4], 3, 0),
    ]
    assert [result[doc_id][1:] for doc_id in range(5)] == expected


def test_keeps_lines_just_below_length_and_document_count_thresholds(spark):
    in_four_documents = [f"{FOOTER}\n{FOOTER}"] * 4 + [
        FOOTER.replace("É", "é"),
        FOOTER + " ",
    ]
    too_short = [f"   {FOOTER[:39]}   "] * 6
    result = drop_repeated_lines(documents(spark, in_four_documents + too_short))
    assert [
        row.text for row in result.orderBy("doc_id").collect()
    ] == in_four_documents + too_short


def test_handles_duplicate_and_null_ids_and_column_collisions(spark):
    rows = [
        (1, FOOTER),
        (1, FOOTER),
        (1, f"a\n{FOOTER}"),
        (None, f"{FOOTER}\nb"),
        (None, None),
        (2, FOOTER),
    ]
    colliding_columns = {
        name: F.lit(name)
        for name in ("row", "lines", "dropped", "text_hash", "loser", "n_lines")
    }
    docs = documents(spark, rows).withColumns(colliding_columns)
    result = (
        drop_repeated_lines(docs, min_documents=2).orderBy("doc_id", "text").collect()
    )
    assert [row[:2] for row in result] == [
        (None, ""),
        (None, "b"),
        (1, ""),
        (1, ""),
        (1, "a"),
        (2, FOOTER),
    ]
    assert result[-1][2:] == ("row", "lines", "dropped", "text_hash", "loser", 1, 0)
    assert drop_repeated_lines(docs, min_documents=3).filter("n_dropped > 0").isEmpty()
    assert drop_repeated_lines(documents(spark, [])).collect() == []


def test_query_matches_python_reference_on_sample(spark, medium_dir):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    lines_by_doc = {
        doc_id: text.split("\n")
        for doc_id, text in read_column_by_id(medium_dir).items()
    }
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    canonical_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    result = collect_by_id(queries.deduplicated_lines(spark, medium_dir))
    assert canonical_id_by_line and result.keys() == lines_by_doc.keys()
    for doc_id, lines in lines_by_doc.items():
        retained_lines = [
            line
            for line in lines
            if canonical_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        assert result[doc_id][1:] == (
            len(lines),
            len(lines) - len(retained_lines),
            sha256("\n".join(retained_lines).encode()).hexdigest(),
        )


def test_query_matches_duckdb_and_uses_no_python_udf(spark, medium_dir, tmp_path):
    rng = random.Random(1)
    lines = [prose(seed, 8) for seed in range(60)]
    random_texts = ["\n".join(rng.choices(lines, k=5)) for _ in range(60)]
    documents(
        spark, [*EDGE_CASE_TEXTS * 5, "\n".join(lines * 400), *random_texts]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    for data_dir, glob_suffix in ((medium_dir, ""), (tmp_path, "/*.parquet")):
        result = queries.deduplicated_lines(spark, str(data_dir))
        with duckdb.connect() as connection:
            connection.execute(
                f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet{glob_suffix}'"
            )
            assert sorted(result.collect()) == sorted(
                connection.execute(build_statement("deduplicated_lines")).fetchall()
            )
        assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
