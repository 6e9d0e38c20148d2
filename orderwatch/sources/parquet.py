"""Read Parquet inputs and validate them against their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderwatch import schemas
from orderwatch.schemas import SchemaError
from orderwatch.storage.folders import Folder

# Stored types that the Parquet reader widens to a declared type without loss.
_WIDENABLE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
    "timestamp_ntz": {"timestamp"},
}

TABLE_SCHEMAS = {
    "order_lines": schemas.ORDER_LINES,
    "stock": schemas.STOCK,
    "history_sheets": schemas.HISTORY_SHEETS,
    "watchlist": schemas.WATCHLIST,
    "export_workbooks": schemas.WORKBOOKS,
    "history_workbooks": schemas.HISTORY_WORKBOOKS,
    "sheet_rows": schemas.SHEET_ROWS,
}


def checked_schema(
    spark: SparkSession, path: str, declared: StructType, every_file: bool = False
) -> StructType:
    """Validate the stored schema and return the declared columns followed by any extra columns.

    The stored schema is inferred from one file, or merged across all files if ``every_file`` is set. Without this
    check, Spark would read a missing column as nulls, and cleaning would then silently drop every row.
    """
    stored_schema = spark.read.parquet(path, mergeSchema=every_file).schema
    missing = [name for name in declared.names if name not in stored_schema.names]
    if missing:
        raise SchemaError(f"{path} lacks the required column(s): {', '.join(missing)}")
    for field in declared:
        expected_type = field.dataType.simpleString()
        stored_type = stored_schema[field.name].dataType.simpleString()
        if stored_type != expected_type and stored_type not in _WIDENABLE_TYPES.get(
            expected_type, ()
        ):
            raise SchemaError(
                f"{path} holds {field.name} as {stored_type}, but it must be {expected_type}"
            )
    return StructType(
        declared.fields
        + [field for field in stored_schema if field.name not in declared.names]
    )


def read_table(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    return spark.read.schema(checked_schema(spark, path, declared)).parquet(path)


def stream_table(
    spark: SparkSession,
    path: str,
    declared: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a folder of incoming Parquet files, or a single file, as a stream."""
    source = Folder(spark, path)
    has_files = any(not name.startswith(("_", ".")) for name in source.names())
    reader = spark.readStream.schema(
        checked_schema(spark, path, declared) if has_files else declared
    )
    # By default Spark skips files over a week older than the newest one, which can affect moved or copied files.
    reader = reader.option("maxFileAge", "100000d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if source.is_file():
        # The file source accepts only folders and globs, so use a glob that matches just this file.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return reader.parquet(path)


@dataclass(frozen=True)
class DataFolder:
    """A folder that stores each input table as ``<name>.parquet``."""

    spark: SparkSession
    path: str

    def location(self, table: str) -> str:
        return f"{self.path}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.location(table), TABLE_SCHEMAS[table])

    def stream(self, table: str) -> DataFrame:
        return stream_table(self.spark, self.location(table), TABLE_SCHEMAS[table])
