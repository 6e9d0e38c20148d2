"""Predefined data quality queries for archived sheets, run against a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwatch.sources import sheets
from orderwatch.sources.parquet import DataFolder


def sheet_header_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of archived sheets, with column names taken from each sheet's header row."""
    return sheets.extract_named_cells(
        DataFolder(spark, data_dir).read("sheet_rows"), "archive_id"
    )


def sheet_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing sheets and missing, duplicate or unknown columns in each archived workbook."""
    return sheets.detect_schema_drift(
        DataFolder(spark, data_dir).read("sheet_rows"), "archive_id"
    )


def sheet_cell_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell that prevents an archived order row from being parsed."""
    errors = sheets.find_cell_errors(
        DataFolder(spark, data_dir).read("sheet_rows"), "archive_id"
    )
    return errors.select(
        "archive_id", "row_no", "column_no", "column_name", "problem", "cell"
    )
