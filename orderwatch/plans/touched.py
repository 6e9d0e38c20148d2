"""Read and replace rows by key in tables that are partitioned by day and bucketed by that key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.operators.clocks import per_export
from orderwatch.operators.partitioning import KeyBloomFilter, fits_broadcast, skew_join
from orderwatch.storage.buckets import (
    BUCKET_COLUMN,
    MAX_BUCKETS,
    bucket_count,
    bucket_id,
    get_enclosing_buckets,
    folder_bucket,
)
from orderwatch.storage.scratch import materialize
from orderwatch.storage.tables import Partition, Table

# Number of buckets per day. Missing days default to one bucket.
BucketCounts = Mapping[date, int]


def compute_bucket_counts(dates_df: DataFrame, rows_per_bucket: int) -> BucketCounts:
    """Compute the number of buckets per day. ``dates_df`` holds the rows to write, projected to their date column."""
    return {
        day: bucket_count(row_count, rows_per_bucket)
        for day, row_count in dates_df.groupBy(dates_df.columns).count().collect()
    }


def assign_buckets(
    rows: DataFrame,
    key: Column | str,
    counts: BucketCounts,
    date_col: str = "export_date",
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Add ``BUCKET_COLUMN`` and cluster rows for writing: few files per bucket, with skewed buckets split across tasks."""
    rows = rows.withColumn(
        BUCKET_COLUMN,
        bucket_id(key, F.coalesce(per_export(counts, "int", date_col), F.lit(1))),
    )
    if order:
        return rows.orderBy(date_col, BUCKET_COLUMN, *order)
    return (
        rows.hint("rebalance", date_col, BUCKET_COLUMN)
        if max(counts.values(), default=1) > 1
        else rows
    )


class AffectedKeys:
    """The (day, key) pairs affected by a change, built from a DataFrame with those two columns.

    Only their ``days`` and bucket IDs are collected to the driver, at most ``MAX_BUCKETS`` per day.
    """

    def __init__(self, keys_df: DataFrame) -> None:
        self._day, self._key = keys_df.columns
        keys_df = materialize(keys_df.distinct())
        self._are_few = fits_broadcast(keys_df)
        self._pairs = F.broadcast(keys_df) if self._are_few else keys_df
        bucket_ids_df = self._pairs.groupBy(self._day).agg(
            F.collect_set(bucket_id(self._key, MAX_BUCKETS))
        )
        self._buckets = {
            day: get_enclosing_buckets(bucket_ids)
            for day, bucket_ids in bucket_ids_df.collect()
        }
        self.days = sorted(self._buckets)

    def folders(self, stored_folders: Iterable[str], day: date) -> list[str]:
        """Prune the stored folders to those that may contain an affected key for the given day."""
        return [
            folder
            for folder in stored_folders
            if folder_bucket(folder) in self._buckets.get(day, ())
        ]

    def buckets_of(
        self,
        table: Table,
        days: Iterable[date] | None = None,
        keys_of: date | None = None,
    ) -> DataFrame:
        """Read all rows of the affected buckets. If ``keys_of`` is set, use that day's keys to prune every day read."""
        days = self.days if days is None else days
        return table.read_parts(
            {"folders": self.folders(table.folders(day), keys_of or day)}
            for day in days
        )

    def among(self, rows: DataFrame) -> DataFrame:
        candidates_df = rows if self._are_few else self._sieve.sift(rows)
        return skew_join(candidates_df, self._pairs, self._pairs.columns, "left_semi")

    def all_but(self, rows: DataFrame) -> DataFrame:
        return skew_join(rows, self._pairs, self._pairs.columns, "left_anti")

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        counts: BucketCounts,
        order: Sequence[Column | str] = (),
    ) -> None:
        """Replace all rows of the affected keys with ``rows``. Only the affected buckets are read and rewritten."""
        table.commit(table.parts | self.stage(table, rows, counts, order=order))

    def stage(
        self,
        table: Table,
        rows: DataFrame,
        counts: BucketCounts,
        days: Sequence[date] | None = None,
        order: Sequence[Column | str] = (),
    ) -> dict[str, Partition]:
        """Stage and return the partitions that ``replace`` would commit, optionally limited to ``days``."""
        affected_folders = {
            str(day): self.folders(table.folders(day), day) for day in days or self.days
        }
        if any(affected_folders.values()):
            rows = rows.unionByName(
                self.all_but(self.buckets_of(table, days)), allowMissingColumns=True
            )
        staged = table.stage_partitions(
            assign_buckets(rows, self._key, counts, self._day, order), affected_folders
        )
        unchanged_folders = {
            day: sorted(set(table.folders(day)).difference(affected_folders[day]))
            for day in staged
        }
        return {
            day: part | {"folders": unchanged_folders[day] + part["folders"]}
            for day, part in staged.items()
        }

    @cached_property
    def _sieve(self) -> KeyBloomFilter:
        return KeyBloomFilter(self._pairs)
