"""File formats configured to round-trip values losslessly."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Each open Parquet file buffers at most one row group, so these two limits bound a write task's memory usage.
_OPEN_FILES, _ROW_GROUP_BYTES = 32, 16 * 2**20
_PARTITIONED_PARQUET_OPTIONS = {
    "parquet.block.size": str(_ROW_GROUP_BYTES),
    # Lookups in large dictionaries account for half of the write time. High-cardinality columns quickly
    # exceed this size and fall back to plain encoding, which the stronger compression codec compensates for.
    "parquet.dictionary.page.size": str(32 * 2**10),
    "parquet.compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
# Per-session reference count of the active writes that depend on _OPEN_FILES_SETTING.
_ACTIVE_WRITES: Counter[object] = Counter()
_ACTIVE_WRITES_LOCK = Lock()


@dataclass(frozen=True)
class FileFormat:
    name: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format(self.name).options(**self.read_options)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.name).options(**self.write_options)

    @contextmanager
    def writer_by(
        self, df: DataFrame, partition_columns: Sequence[str]
    ) -> Iterator[DataFrameWriter]:
        """Yield a writer that partitions by the given columns and keeps one file open per partition.

        By default Spark sorts each task's rows by partition, which can spill to disk. With concurrent writers, only
        tasks that write many partitions need the sort. This requires a session config, which is restored on exit.
        """
        if not partition_columns:
            yield self.writer(df)
            return
        with _concurrent_file_writers(df.sparkSession):
            yield self.writer(df).partitionBy(*partition_columns).options(
                **_PARTITIONED_PARQUET_OPTIONS
            )


_RFC_4180_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

PARQUET = FileFormat("parquet")

# Null is written as an empty field and the empty string as "". Spark reads both as null unless nullValue
# is set to something else, so use a random sentinel that won't appear in any file.
CSV = FileFormat(
    "csv",
    {**_RFC_4180_OPTIONS, "multiLine": "true", "nullValue": uuid.uuid4().hex},
    _RFC_4180_OPTIONS,
)

FORMATS = {"parquet": PARQUET, "csv": CSV}


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(
            [F.lit(None).cast(column.dataType).alias(column.name) for column in schema]
        )
        .limit(0)
    )


@contextmanager
def _concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers, unless the user has already configured a limit.

    Writes may overlap, so the last one to finish resets the config.
    """
    session = spark._jsparkSession
    with _ACTIVE_WRITES_LOCK:
        if (
            manages_config := session in _ACTIVE_WRITES
            or spark.conf.get(_OPEN_FILES_SETTING) == "0"
        ):
            spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
            _ACTIVE_WRITES[session] += 1
    try:
        yield
    finally:
        if manages_config:
            with _ACTIVE_WRITES_LOCK:
                _ACTIVE_WRITES[session] -= 1
                if not _ACTIVE_WRITES[session]:
                    del _ACTIVE_WRITES[session]
                    spark.conf.unset(_OPEN_FILES_SETTING)
