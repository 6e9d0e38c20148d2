"""Fingerprints of data and settings, used by jobs to detect stale stored results."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.functions.cells import named


def fingerprint(*values: object) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()[:32]


def row_digest(columns: Iterable[str]) -> Column:
    """Hash a row's values. Spark's hash functions skip nulls, so each column's null flag is hashed too."""
    return F.xxhash64(
        *[
            expr
            for name in sorted(columns)
            for expr in (named(name).isNull(), named(name))
        ]
    )


def file_digest() -> Column:
    """Hash the path, size and modification time of a row's source file. Apply directly after the file scan."""
    return F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )


def aggregate_digests(digest: Column) -> Column:
    """Aggregate digests into an order-independent checksum that is sensitive to duplicates."""
    return F.sum(digest.cast("decimal(38, 0)"))


def table_fingerprint(df: DataFrame) -> str:
    return fingerprint(
        sorted(df.columns), df.agg(aggregate_digests(row_digest(df.columns))).first()[0]
    )


def export_fingerprints(
    digests: DataFrame, *extra_digests: DataFrame
) -> dict[date, str]:
    """Return a fingerprint per export in ``digests``, oldest first, over the (export date, digest) rows of all inputs."""
    combined = digests.toDF("export_date", "digest").withColumn(
        "is_export", F.lit(True)
    )
    for df in extra_digests:
        combined = combined.union(df.withColumn("is_export", F.lit(False)))
    exports = combined.groupBy("export_date").agg(
        F.bool_or("is_export"), aggregate_digests(F.col("digest"))
    )
    return {
        day: fingerprint(int(digest))
        for day, is_export, digest in sorted(exports.collect())
        if is_export
    }
