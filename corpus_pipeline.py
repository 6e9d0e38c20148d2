"""From raw documents to a plan of training sequences: screen, deduplicate, redact and pack.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except
the last return ``DOCUMENT_COLUMNS``: extra columns are dropped, and ``n_chars`` is recomputed if the stage can
modify text. ``lang`` and ``source`` are nullable pass-through columns. Empty input produces empty output.
Text is never truncated. Duplicate rows are processed identically until near-deduplication keeps one of them.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.llm import queries
from orderwatch.llm.line_dedup import drop_repeated_lines
from orderwatch.llm.near_dedup import drop_near_duplicates
from orderwatch.llm.secret_scan import redact_secrets
from orderwatch.llm.toxicity import add_toxicity_score
from orderwatch.session import start_session
from orderwatch.storage.scratch import ScratchDir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents scored as toxic by a lexicon trained on ``labels``. Null and empty texts are kept."""
    scored = add_toxicity_score(docs, queries.train_toxicity_lexicon(docs, sf_dir))
    return scored.filter(F.col("toxicity") < queries.TOXICITY_THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping each in only one document.

    No rows are dropped. Null texts become empty strings.
    """
    return _recompute_n_chars(drop_repeated_lines(docs.select(*DOCUMENT_COLUMNS)))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one row with the smallest ID.

    Texts with no words are never treated as duplicates and are always kept.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, min_percent=80
    )


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker. No rows are dropped, and texts without secrets are unchanged."""
    return _recompute_n_chars(redact_secrets(docs, queries.build_secret_scanner()))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its position in a sequence. Null or empty text counts as one token."""
    return queries.build_packing_plan(docs)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("minhash_near_dedup", without_near_duplicates),
    ("secret_scan", without_secrets),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared scratch directory."""
    docs = queries.read(spark, sf_dir)
    with ScratchDir(spark) as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return ScratchDir(spark).keep(STAGES[-1][1](spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the plan of sequences"
    )
    options = parser.parse_args()
    run(start_session(), options.data).write.parquet(options.output)
