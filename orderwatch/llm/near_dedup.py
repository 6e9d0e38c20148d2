"""Group near-duplicate documents by the Jaccard similarity of their word shingles, and keep one per group.

Identical shingle sets are deduplicated first. A Chosen Path similarity join on the remaining MinHash signatures
produces candidate groups, and only those texts are shuffled again, to verify their links on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.llm.chosen_paths import ChosenPathForest, generate_candidate_links
from orderwatch.llm.confirming import JaccardComparator, verify_candidate_groups
from orderwatch.llm.graphs import find_connected_components, with_component
from orderwatch.llm.shingles import compute_minhash_signature, compute_shingle_sets
from orderwatch.llm.texts import limit_arrow_batch_size, sanitize_text
from orderwatch.operators.partitioning import skew_join
from orderwatch.storage.scratch import ScratchDir, materialize, freeing_shuffles


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    recall: float = 0.999,
    block_shingles: int = 2**19,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept``.

    Words are split on ASCII whitespace, with A to Z lowercased. Two documents are linked if the Jaccard similarity
    of their shingle sets is at least ``min_percent`` percent. There are no false positives; see ``ChosenPathForest``
    for ``recall``. A task verifies about ``block_shingles`` shingles at a time, or twice that.

    A text with fewer than ``shingle_words`` words is one shingle. A null text or one without words has no shingles
    and is never linked. Rows that share an id are treated as one document with the union of their links. A row
    with a null id has a null component and is kept. Other columns are dropped.
    """
    if not (shingle_words > 0 and 0 < min_percent <= 100 and 0 < recall < 1):
        raise ValueError(
            "shingle_words must be positive, min_percent from 1 to 100, and recall between 0 and 1"
        )
    texts = limit_arrow_batch_size(docs).select(
        F.col("doc_id").cast("long").alias("node"), sanitize_text().alias("text")
    )
    with ScratchDir(docs.sparkSession) as scratch, freeing_shuffles(docs.sparkSession):
        signature_fn = partial(_compute_signatures, shingle_words=shingle_words)
        signatures = scratch.keep(
            texts.mapInArrow(
                signature_fn,
                "node long, n_shingles long, digest binary, signature binary",
            )
        )
        valid_signatures = signatures.filter("node IS NOT NULL AND n_shingles > 0")
        grouped_by_set = valid_signatures.groupBy("digest", "n_shingles", "signature")
        distinct_sets = scratch.keep(
            grouped_by_set.agg(
                F.min("node").alias("node"), F.count("*").alias("copies")
            )
        )
        representatives = distinct_sets.filter("copies > 1").select(
            "digest", F.col("node").alias("neighbour")
        )
        exact_links = skew_join(
            valid_signatures.select("digest", "node"), representatives, ["digest"]
        ).drop("digest")

        candidates = generate_candidate_links(
            distinct_sets.select("node", "signature"),
            ChosenPathForest(min_percent / 100, recall),
            scratch,
        )
        groups = (
            find_connected_components(candidates, scratch)
            .withColumnRenamed("component", "group")
            .join(distinct_sets, "node")
        )
        verified_links = verify_candidate_groups(
            groups,
            texts,
            JaccardComparator(shingle_words, min_percent),
            block_shingles,
            scratch,
        )

        components = find_connected_components(
            verified_links.union(exact_links), scratch
        )
        shingle_counts = signatures.select(F.col("node").alias("doc_id"), "n_shingles")
        return materialize(with_component(shingle_counts, "doc_id", components))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the documents that ``find_near_duplicate_groups`` marks as kept, with all their columns.

    Rows that share an id are deduplicated to one, chosen by text hash. Rows with a null id are deduplicated by text.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, min_percent)
    dropped_ids = groups.filter(~F.col("kept")).select(F.col("doc_id").alias("dropped"))
    keyed = docs.select(
        F.struct("*").alias("row"),
        F.coalesce("doc_id", F.xxhash64("text")).alias("identity"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy(F.xxhash64("row.text"))
    )
    deduplicated = keyed.withColumn("repeat", row_number).filter("repeat = 1")
    # The optimizer would push an anti-join below the window, which then couldn't drop duplicates before the shuffle.
    return (
        deduplicated.join(dropped_ids, F.col("identity") == F.col("dropped"), "left")
        .filter("dropped IS NULL")
        .select("row.*")
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        shingle_sets = compute_shingle_sets(batch["text"], shingle_words)
        columns = zip(
            *[
                (
                    len(shingles),
                    xxhash.xxh3_128_digest(shingles),
                    compute_minhash_signature(shingles).tobytes(),
                )
                for shingles in shingle_sets
            ]
        )
        yield pa.record_batch(
            [batch["node"], *map(pa.array, columns)],
            ["node", "n_shingles", "digest", "signature"],
        )
