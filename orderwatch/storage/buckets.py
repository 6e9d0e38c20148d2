"""Hash-partition a day's rows into bucket folders, so that a subset of keys can be read or replaced independently.

The bucket count is a power of two that scales with the row count. With n buckets, IDs range from n to 2n - 1,
so a folder's name identifies the keys it may contain, and folders written with different bucket counts can
coexist as a day's data grows. The hash function is the one Spark uses for ``repartition`` and bucketed tables.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET_COLUMN = "_bucket"
ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 2**16


def next_power_of_two(min_value: float) -> int:
    return 1 << (max(1, math.ceil(min_value)) - 1).bit_length()


def target_parallelism(spark: SparkSession) -> int:
    """Return a task count that keeps all cores busy. More tasks would only add files and sort buffer overhead."""
    return min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        2 * spark.sparkContext.defaultParallelism,
    )


def bucket_count(row_count: int, rows_per_bucket: float) -> int:
    return min(next_power_of_two(row_count / rows_per_bucket), MAX_BUCKETS)


def bucket_id(key: Column | str, count: Column | int) -> Column:
    return F.pmod(F.hash(key), count) + count


def get_enclosing_buckets(finest_buckets: Iterable[int]) -> set[int]:
    """Map buckets at ``MAX_BUCKETS`` granularity to the bucket IDs that contain their keys at every bucket count."""
    counts = [1 << bits for bits in range(MAX_BUCKETS.bit_length())]
    return {count + bucket % count for bucket in finest_buckets for count in counts}


def folder_bucket(folder: str) -> int:
    """Parse the bucket ID from a folder path. An unbucketed folder is bucket 1, which contains all keys."""
    _, is_bucketed, bucket = folder.rpartition(f"/{BUCKET_COLUMN}=")
    return int(bucket) if is_bucketed else 1


def save_bucketed(
    spark: SparkSession, writer: DataFrameWriter, location: str, key: str, count: int
) -> None:
    """Write bucketed Parquet files that ``read_bucketed`` can read."""
    with _temporary_catalog_table(spark) as table_name:
        writer.bucketBy(count, key).option("path", location).saveAsTable(table_name)


def read_bucketed(
    spark: SparkSession, location: str, schema: StructType, key: str, count: int
) -> DataFrame:
    """Read the files under a path or glob as ``count`` partitions that can be grouped by ``key`` without a shuffle."""
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet OPTIONS (recursiveFileLookup true) "
            f"CLUSTERED BY ({key}) INTO {count} BUCKETS LOCATION '{escaped_location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. The table is external, so dropping it keeps the files.
    """
    table_name = f"orderwatch_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
