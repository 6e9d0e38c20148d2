from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, apply_random_edits, prose


def write_tables(spark, folder, rows):
    extra_columns = {
        "lang": F.lit(None).cast("string"),
        "source": F.lit("web"),
        "n_chars": F.length("text").cast("long"),
    }
    docs_df = (
        documents(spark, rows)
        .withColumns(extra_columns)
        .withColumn("toxicity", F.lit("clash"))
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    labels_df = spark.createDataFrame(
        [(20, 1), (21, 0), (22, None)], "doc_id long, toxic int"
    )
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The insult and the password are synthetic test data.
    footer, original = prose(0, 40), prose(1)
    texts = {
        **dict(enumerate(EDGE_CASE_TEXTS)),
        20: "you stupid idiot",
        21: original,
        None: prose(2),
    }
    texts |= {
        22: f"{apply_random_edits(original, 1, 1)}\n{footer}",
        23: "log in with password=made-up-value now",
    }
    texts |= {doc_id: f"{prose(doc_id)}\n{footer}" for doc_id in range(30, 34)}
    docs_df = write_tables(spark, tmp_path, [*texts.items(), (21, original)])
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        stage_outputs.append(docs_df.collect())

    for rows in stage_outputs[:-1]:
        assert all(
            row[2:] == (None, "web", None if row.text is None else len(row.text))
            for row in rows
        )
    filtered, trimmed, deduplicated, redacted = (
        {row.doc_id: row.text for row in rows} for rows in stage_outputs[:-1]
    )
    assert filtered == {doc_id: text for doc_id, text in texts.items() if doc_id != 20}
    assert trimmed == filtered | {0: ""} | {
        doc_id: texts[doc_id].split("\n")[0] for doc_id in (22, 30, 31, 32)
    }
    assert deduplicated == {
        doc_id: text for doc_id, text in trimmed.items() if doc_id != 22
    }
    assert redacted == deduplicated | {23: "log in with [REDACTED] now"} and len(
        stage_outputs[3]
    ) == len(redacted)
    assert {row.doc_id for row in stage_outputs[4]} == set(redacted)
    assert set(corpus_pipeline.run(spark, str(tmp_path)).collect()) == set(
        stage_outputs[4]
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
