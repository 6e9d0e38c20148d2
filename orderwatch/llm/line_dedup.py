"""Remove lines that many documents share, such as menus, footers and notices. Runs entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.texts import ASCII_WHITESPACE, ascii_lower, sanitize_text
from orderwatch.operators.partitioning import skew_join
from orderwatch.storage.scratch import ScratchDir

# Use a 128-bit hash, since a 64-bit one would have collisions over a trillion lines.
_KEY_HASH_COLUMNS = ("key_high", "key_low")


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Drop repeated lines from ``text``, and add ``n_lines`` (before dropping) and ``n_dropped``.

    A line's deduplication key is the line with ASCII whitespace trimmed and A to Z lowercased. If a key has
    at least ``min_chars`` code points and occurs in at least ``min_documents`` documents, it is kept only in
    the document with the largest ``doc_id``, including all occurrences there. Remaining lines keep their order.

    A null or empty text counts as one empty line, and a text whose lines are all dropped becomes empty. Rows that
    share an id count as one document. Rows with a null id are not counted and never keep a repeated line.
    The line-level shuffle carries only hashes and positions; each text is shuffled once, to join it with the
    positions to drop.
    """
    lines = ScratchDir(docs.sparkSession).keep(_hash_lines(docs, min_chars))
    key_stats = lines.groupBy(*_KEY_HASH_COLUMNS).agg(
        F.count_distinct("doc_id").alias("holders"), F.max("doc_id").alias("owner")
    )
    repeated_keys = key_stats.filter(F.col("holders") >= min_documents).drop("holders")
    dropped_positions = (
        skew_join(lines, repeated_keys, _KEY_HASH_COLUMNS)
        .filter(~F.col("doc_id").eqNullSafe(F.col("owner")))
        .groupBy(F.col("doc_id").alias("loser"), "text_hash")
        .agg(F.collect_set("position").alias("dropped"))
    )

    join_condition = F.col("row.doc_id").eqNullSafe(F.col("loser")) & (
        F.xxhash64("row.text") == F.col("text_hash")
    )
    joined = docs.select(F.struct("*").alias("row")).join(
        dropped_positions, join_condition, "left"
    )
    split_docs = joined.select(
        "row",
        F.split(sanitize_text("row.text"), "\n").alias("lines"),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_row = (
        F.col("row")
        .withField(
            "text",
            F.array_join(
                F.transform(
                    retained_positions, lambda position: F.get("lines", position)
                ),
                "\n",
            ),
        )
        .withField("n_lines", F.size("lines").cast("long"))
        .withField("n_dropped", F.size("dropped").cast("long"))
    )
    return split_docs.select(cleaned_row.alias("row")).select("row.*")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the position and key hash of each long enough line. ``text_hash`` distinguishes rows that share an id."""
    texts = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), sanitize_text().alias("text")
    )
    lines = texts.select(
        "doc_id",
        "text_hash",
        F.posexplode(F.split("text", "\n")).alias("position", "line"),
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(ASCII_WHITESPACE))).filter(
        F.length("line") >= min_chars
    )
    keyed = trimmed.withColumn("key", ascii_lower(F.col("line")))
    hash_columns = [
        F.xxhash64(F.lit(name), "key").alias(name) for name in _KEY_HASH_COLUMNS
    ]
    return keyed.select("doc_id", "text_hash", "position", *hash_columns)
