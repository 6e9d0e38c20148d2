"""Order exports that arrive as CSV files, one folder ``export_date=yyyy-MM-dd`` per export."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from orderwatch.functions.cells import column_name_text, is_finite, named, whole_number
from orderwatch.operators.cleaning import (
    invalid_date_checks,
    blank_cell_checks,
    get_invalid_rows,
    normalize_columns,
    parse_order_lines,
)
from orderwatch.schemas import (
    DECIMAL_COLUMNS,
    EXPORT_COLUMNS,
    QUANTITY_COLUMNS,
    SchemaError,
)
from orderwatch.session import run_concurrently
from orderwatch.storage.folders import Folder
from orderwatch.storage.formats import CSV, empty_dataframe

# Holds the raw text of a row that has too few or too many fields.
_CORRUPT_RECORD_COLUMN = "malformed_record"


def list_export_folders(spark: SparkSession, path: str) -> dict[date, str]:
    names = [
        name for name in Folder(spark, path).names() if name.startswith("export_date=")
    ]
    return {
        date.fromisoformat(name.removeprefix("export_date=")): f"{path}/{name}"
        for name in names
    }


def read_csv_exports(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the valid, typed lines of all categories, and the rejected rows as strings with their ``reason``.

    Exports may differ in header spelling and column order, and may have extra columns. All files
    in one export must have the same header, which Spark validates as it reads each file.

    Raises:
        SchemaError: An export is missing a required column or has a duplicate column.
    """
    folders = list_export_folders(spark, path).values()
    folders_by_header = defaultdict(list)
    for folder, header in zip(
        folders,
        run_concurrently(
            spark, *[partial(_read_header, spark, folder) for folder in folders]
        ),
    ):
        folders_by_header[header].append(folder)

    read_csv = partial(
        CSV.reader(spark).load,
        basePath=path,
        enforceSchema=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    raw_dfs = [
        normalize_columns(read_csv(paths, schema=_build_string_schema(header)))
        for header, paths in folders_by_header.items()
    ]
    raw_dfs = raw_dfs or [empty_dataframe(spark, _build_string_schema(EXPORT_COLUMNS))]
    return _union_all(map(_parse_valid_rows, raw_dfs)), _union_all(
        map(_get_rejected_rows, raw_dfs)
    )


def _read_header(spark: SparkSession, folder: str) -> tuple[str, ...]:
    header = tuple(CSV.reader(spark).load(folder).columns)
    name_counts = Counter(map(column_name_text, header))
    invalid_names = [
        name
        for name in dict.fromkeys([*EXPORT_COLUMNS, *name_counts])
        if name_counts[name] != 1
    ]
    if invalid_names:
        raise SchemaError(
            f"{folder} must name each column exactly once, but doesn't for: {', '.join(invalid_names)}"
        )
    return header


def _build_string_schema(header: Sequence[str]) -> StructType:
    return StructType(
        [StructField(name, StringType()) for name in (*header, _CORRUPT_RECORD_COLUMN)]
    ).add("export_date", DateType())


def _parse_numeric_columns() -> dict[str, Column]:
    decimals = {name: F.col(name).try_cast("double") for name in DECIMAL_COLUMNS}
    return decimals | {name: whole_number(F.col(name)) for name in QUANTITY_COLUMNS}


def _parse_valid_rows(text: DataFrame) -> DataFrame:
    lines = parse_order_lines(
        text.filter(F.col(_CORRUPT_RECORD_COLUMN).isNull())
        .drop(_CORRUPT_RECORD_COLUMN)
        .withColumns(_parse_numeric_columns())
    )
    return lines.select(
        *map(named, dict.fromkeys(["export_date", *EXPORT_COLUMNS, *lines.columns]))
    )


def _get_rejected_rows(text: DataFrame) -> DataFrame:
    numeric_columns = _parse_numeric_columns()
    non_finite_checks = {
        name: F.col(name).isNull() | ~is_finite(numeric_columns[name])
        for name in DECIMAL_COLUMNS
    }
    return get_invalid_rows(
        text,
        malformed_row={
            _CORRUPT_RECORD_COLUMN: F.col(_CORRUPT_RECORD_COLUMN).isNotNull()
        },
        blank_cell={
            **blank_cell_checks(text.drop(_CORRUPT_RECORD_COLUMN)),
            **non_finite_checks,
        },
        bad_date=invalid_date_checks(),
        bad_number={name: value.isNull() for name, value in numeric_columns.items()},
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
