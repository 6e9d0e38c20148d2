"""Queries that run the corpus operators with production settings on a directory of input tables.

When an operator returns full texts or token ids, its query returns a digest instead, for auditing and comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.llm import (
    licence_scan,
    line_dedup,
    packing,
    secret_scan,
    sentence_pieces,
    toxicity,
)
from orderwatch.llm.embedding_dedup import find_embedding_duplicate_groups
from orderwatch.llm.fitting import held_out
from orderwatch.llm.language_model import compute_language_model_scores
from orderwatch.llm.near_dedup import find_near_duplicate_groups
from orderwatch.llm.substring_dedup import drop_repeated_spans
from orderwatch.llm.texts import resolve_tokenizer_path
from orderwatch.operators.partitioning import repartition_if_few_splits

TOXICITY_THRESHOLD = 0.7
SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT_ID = 1


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents for Python UDFs, which justify a shuffle when there are too few splits to use all cores."""
    return repartition_if_few_splits(read(spark, data_dir))


def build_secret_scanner() -> secret_scan.SecretScanner:
    return secret_scan.SecretScanner(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


def train_toxicity_lexicon(docs: DataFrame, data_dir: str) -> toxicity.Lexicon:
    """Train the lexicon on two thirds of the labels, holding out the rest for evaluation."""
    return toxicity.train_lexicon(
        docs, read(docs.sparkSession, data_dir, "labels").filter(~held_out(3))
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each document chunk a position in a training sequence, replacing its token ids with a checksum."""
    encoder = packing.TextEncoder(resolve_tokenizer_path("word_bpe_49k.json"))
    chunks = packing.chunk_documents(docs, encoder, END_OF_DOCUMENT_ID, SEQUENCE_LENGTH)
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by five or more documents, and return line counts and a digest of each remaining text."""
    deduplicated = line_dedup.drop_repeated_lines(
        read(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def deduplicated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated 35-word spans, and return word counts and a digest of each document's remaining words."""
    deduplicated = drop_repeated_spans(
        read(spark, data_dir).select("doc_id", "text"), window=35
    )
    normalised_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% Jaccard similarity over three-word shingles."""
    return find_near_duplicate_groups(
        _read_repartitioned_documents(spark, data_dir), shingle_words=3, min_percent=85
    )


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's duplicate group and neighbour count at a cosine similarity threshold of 0.9."""
    return find_embedding_duplicate_groups(
        read(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on 80% of the corpus, flagging the held-out 20%."""
    scores = compute_language_model_scores(
        _read_repartitioned_documents(spark, data_dir), training=~held_out(5)
    )
    return scores.withColumn("training", ~F.col("training")).withColumnRenamed(
        "training", "held_out"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's chunks and their positions in 4,096-token training sequences."""
    return build_packing_plan(_read_repartitioned_documents(spark, data_dir))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece token ids and of the text they decode to."""
    model = sentence_pieces.SentencePieceModel(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )
    encoded = sentence_pieces.with_piece_ids(
        _read_repartitioned_documents(spark, data_dir), model
    )
    return sentence_pieces.with_decoded_text(encoded, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(sentence_pieces.id_bytes("ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind, and a digest of the spans that match known patterns."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_by_kind(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    return secret_scan.with_secrets(
        read(spark, data_dir), build_secret_scanner()
    ).select(
        "doc_id",
        *map(count_by_kind, secret_scan.SECRET_PATTERNS),
        F.sha2(
            secret_scan.listed(filter_by_kind(*secret_scan.SECRET_PATTERNS)), 256
        ).alias("base_sha256"),
        secret_scan.listed(F.col("secrets")).alias("spans"),
        count_by_kind(secret_scan.RANDOM_KIND),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, flagging the documents held out from training."""
    docs = _read_repartitioned_documents(spark, data_dir)
    scored = toxicity.add_toxicity_score(
        docs, train_toxicity_lexicon(docs, data_dir), "score"
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out(3).alias("held_out"), "score", predicted.alias("predicted")
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licence families and its notices as ``paragraph:family:probability:match``."""

    def format_notice(notice: Column) -> Column:
        scores = (F.round(notice[name], 3) for name in ("probability", "match"))
        return F.concat_ws(":", notice["paragraph"], notice["family"], *scores)

    docs = read(spark, data_dir)
    return licence_scan.with_licences(
        docs, licence_scan.train_licence_model(docs)
    ).select(
        "doc_id",
        F.when(F.size("licences") > 0, F.array_join("licences", ","))
        .otherwise(licence_scan.UNKNOWN)
        .alias("licences"),
        F.size("notices").cast("long").alias("n_notices"),
        F.array_join(F.transform("notices", format_notice), ",").alias("notices"),
    )
