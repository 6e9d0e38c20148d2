"""Read order lines with schema evolution, where extra columns are added and removed between exports."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from orderwatch.functions.cells import ABSENT_FROM, named
from orderwatch.operators.digests import file_digest
from orderwatch.schemas import ORDER_LINES, escape_reserved_name
from orderwatch.session import run_concurrently
from orderwatch.sources.csv_exports import list_export_folders
from orderwatch.sources.parquet import checked_schema, read_table

_FILE_SCHEMA = StructType(
    [field for field in ORDER_LINES if field.name != "export_date"]
)


@dataclass(frozen=True)
class StoredExports:
    """The raw ``lines``, plus each line's export date and file digest, computed without reading any data column."""

    lines: DataFrame
    file_digests: DataFrame


def read_exports(spark: SparkSession, path: str) -> StoredExports:
    """Read Parquet order lines with the declared columns first, followed by all extra columns in their stored types.

    If the data is partitioned into ``export_date=yyyy-MM-dd`` folders, each export's schema comes from its own files.
    An extra column is null in exports that lack it. Its metadata lists those exports, so that cleaning doesn't treat
    the nulls as blank cells. If it reappears with a different type, it becomes a separate column with the type
    appended to its name. For reserved column names, see ``escape_reserved_name``.
    """
    folders = dict(sorted(list_export_folders(spark, path).items()))
    export_schemas = run_concurrently(
        spark,
        *[
            partial(checked_schema, spark, folder, _FILE_SCHEMA, True)
            for folder in folders.values()
        ],
    )
    dates_by_schema = defaultdict(list)
    for export_date, schema in zip(folders, export_schemas):
        dates_by_schema[StructType([ORDER_LINES["export_date"], *schema])].append(
            export_date
        )
    scans = [
        (
            spark.read.schema(schema)
            .option("basePath", path)
            .parquet(*map(folders.get, dates)),
            dates,
        )
        for schema, dates in dates_by_schema.items()
    ] or [(read_table(spark, path, ORDER_LINES), [])]

    first_seen: dict[str, StructField] = {}
    dates_by_column: dict[str, set[date]] = defaultdict(set)
    renamed_scans = []
    for scan, dates in scans:
        extra_fields = [
            field for field in scan.schema if field.name not in ORDER_LINES.names
        ]
        names = [
            _resolve_column_name(
                field, first_seen.setdefault(field.name.lower(), field)
            )
            for field in extra_fields
        ]
        extra_columns = [
            named(field.name).alias(name) for field, name in zip(extra_fields, names)
        ]
        renamed_scans.append(scan.select(*ORDER_LINES.names, *extra_columns))
        for name in names:
            dates_by_column[name].update(dates)
    metadata = {
        name: {ABSENT_FROM: [str(day) for day in folders if day not in dates]}
        for name, dates in dates_by_column.items()
    }
    lines = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), renamed_scans
    )
    lines = lines.select(
        *ORDER_LINES.names,
        *[named(name).alias(name, metadata=metadata[name]) for name in metadata],
    )
    digests = [scan.select("export_date", file_digest()) for scan, _ in scans]
    return StoredExports(lines, reduce(DataFrame.union, digests))


def _resolve_column_name(field: StructField, first_seen: StructField) -> str:
    type_suffix = re.sub(r"\W+", "_", field.dataType.simpleString()).strip("_")
    return escape_reserved_name(
        first_seen.name
        if field.dataType == first_seen.dataType
        else f"{first_seen.name}_{type_suffix}"
    )
