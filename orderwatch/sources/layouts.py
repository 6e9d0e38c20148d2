"""Detect the sheet and header row of export workbooks with a non-standard layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.sources.sheets import SheetLayout, header_names
from orderwatch.sources.workbooks import FILE_COLUMNS


def discover_headers(sheet_rows: DataFrame, standard_layout: SheetLayout) -> DataFrame:
    """Search each file's sheets for a header that has every required column exactly once, for ``typed_sheet``.

    ``status`` is 'standard' if a valid header is in the standard position. Otherwise it is 'other' for the topmost
    header of the last sheet that has one, or 'not_found'. Corrupt sheets are skipped; if a file has any and no header
    is found, its status is 'unreadable' instead.
    """
    # Normalizing header names is expensive, so prefilter on the last word of the last required column name.
    is_candidate = F.lower(F.concat_ws("", "cells")).contains(
        standard_layout.required[-1].rpartition("_")[2]
    )
    valid_headers = F.filter(
        F.array(header_names()),
        lambda names: F.size(standard_layout.misnamed(names)) == 0,
    )
    candidates = sheet_rows.filter(F.col("row_no").isNull() | is_candidate).withColumn(
        "names", F.explode_outer(valid_headers)
    )
    ranking_key = F.struct(
        standard_layout.is_header().alias("is_standard"),
        "sheet_no",
        (-F.col("row_no")).alias("height"),
        "sheet_name",
        "names",
    )
    error_aggs = [F.max(name).alias(name) for name in ("reason", "detail")]
    best_header = F.max(F.when(F.col("names").isNotNull(), ranking_key))
    sheets = candidates.groupBy(*FILE_COLUMNS, "sheet_no").agg(
        best_header.alias("best"), *error_aggs
    )
    files = sheets.groupBy(*FILE_COLUMNS).agg(
        F.max(F.when(F.isnull("reason"), F.col("best"))).alias("best"), *error_aggs
    )

    reason = F.when(F.col("best").isNull(), F.coalesce("reason", F.lit("not_found")))
    return files.select(
        *FILE_COLUMNS,
        "best.sheet_name",
        (-F.col("best.height")).alias("header_row"),
        "best.names",
        reason.alias("reason"),
        "detail",
        F.coalesce(
            reason, F.when(F.col("best.is_standard"), "standard").otherwise("other")
        ).alias("status"),
    )
