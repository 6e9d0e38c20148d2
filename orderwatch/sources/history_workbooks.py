"""Read a wide-format promise history from spreadsheets with one sheet per snapshot.

A *history sheet* has ``item_index`` and at least one promise column in its first row. Its snapshot date comes from
the latest promise column, regardless of the sheet name. Planners copy sheets, so each file's sheets are deduplicated
by date, keeping the last. A full sheet and its continuations (the following sheets with the same header, named
'<name>_2' and so on) are treated as one sheet.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwatch.functions.dates import parse_label_date, snapshot_label
from orderwatch.functions.tokens import is_token, parse_token_fields, build_trail_entry
from orderwatch.operators.partitioning import broadcast_if_small, skew_join
from orderwatch.operators.wide_history import HistoryImport
from orderwatch.sources.sheets import header_names
from orderwatch.sources.workbooks import read_all_sheets
from orderwatch.storage.scratch import materialize
from orderwatch.storage.workbook_sink import MAX_SHEET_ROWS


def describe_sheets(
    sheet_rows: DataFrame,
    file_columns: Sequence[str],
    sheet_capacity: int = MAX_SHEET_ROWS,
) -> DataFrame:
    """Return one metadata row per sheet of the unpacked files. The first of ``file_columns`` is the file key.

    ``status`` is 'counts' (active), 'superseded' or 'skipped'. ``reason`` and ``detail`` describe any read error.
    ``rows_before`` is the row offset of a continuation sheet.
    """

    def parse_promise_header(name: Column, index: Column) -> Column:
        label_date = parse_label_date(name)
        is_first_occurrence = F.array_position("names", name) == index + 1
        return F.when(
            is_first_occurrence & label_date.isNotNull(),
            F.struct(label_date.alias("day"), index.alias("at")),
        )

    sheets = (
        sheet_rows.filter(f"row_no IN (0, {sheet_capacity}) OR row_no IS NULL")
        .groupBy(*file_columns, "sheet_no", "sheet_name")
        .agg(
            F.max("reason").alias("reason"),
            F.max("detail").alias("detail"),
            F.first(
                F.when(F.col("row_no") == 0, header_names()), ignorenulls=True
            ).alias("names"),
            (F.max("row_no") == sheet_capacity).alias("is_full"),
        )
        .withColumn(
            "promises",
            F.sort_array(
                F.array_compact(F.transform("names", parse_promise_header)), asc=False
            ),
        )
        .withColumn(
            "snapshot_date",
            F.when(
                F.array_contains("names", "item_index"), F.get("promises", 0)["day"]
            ),
        )
    )
    tab_window = Window.partitionBy(file_columns[0]).orderBy("sheet_no")
    name = F.col("sheet_name")
    signature = F.struct("names", strip_page_suffix(name))
    is_continuation = (
        F.lag("is_full").over(tab_window)
        & (F.lag(signature).over(tab_window) == signature)
        & (name != strip_page_suffix(name))
    )
    first_tab = F.max(F.when(~F.col("continues"), F.col("sheet_no"))).over(tab_window)
    sheets = sheets.withColumn(
        "continues", is_continuation.eqNullSafe(True)
    ).withColumn("first_tab", first_tab)
    is_last = F.col("first_tab") == F.max("first_tab").over(
        Window.partitionBy(file_columns[0], "snapshot_date")
    )
    status = (
        F.when(F.col("snapshot_date").isNull(), "skipped")
        .when(is_last, "counts")
        .otherwise("superseded")
    )
    row_offset = (F.col("sheet_no") - F.col("first_tab")) * sheet_capacity
    return sheets.withColumns({"status": status, "rows_before": row_offset}).drop(
        "is_full", "continues", "first_tab"
    )


def strip_page_suffix(sheet_name: Column) -> Column:
    """Remove the trailing '_<number>' continuation suffix from a sheet name, if present."""
    return F.regexp_replace(sheet_name, r"_[0-9]+\z", "")


def validate_files(sheets: DataFrame, file_columns: Sequence[str]) -> DataFrame:
    """Return one row per file, with ``reason`` set to 'unreadable' or 'no_history_sheet' if it is rejected."""
    reason = F.coalesce(
        F.max("reason"), F.when(F.count("snapshot_date") == 0, "no_history_sheet")
    )
    return sheets.groupBy(*file_columns).agg(
        reason.alias("reason"), F.max("detail").alias("detail")
    )


def history_rows(
    sheet_rows: DataFrame,
    sheets: DataFrame,
    file_columns: Sequence[str],
    also: Sequence[str] = (),
) -> HistoryImport:
    """Extract the rows of the active ``sheets`` (status 'counts'), each with its file, sheet and ``row_no``.

    Additional columns listed in ``also`` are included as strings, named ``<name>_cell``.
    """

    def get_cell(name: str) -> Column:
        return F.get("cells", (F.array_position("names", name) - 1).cast("int")).alias(
            name
        )

    def build_entry(promise: Column) -> Column:
        text = F.get("cells", promise["at"])
        return F.struct(
            promise["day"].alias("day"),
            text.alias("text"),
            is_token(text).alias("is_token"),
        )

    sheet_keys = [file_columns[0], "sheet_no"]
    active_sheets = sheets.filter("status = 'counts'").select(
        *sheet_keys, "names", "promises", "snapshot_date", "rows_before"
    )
    location_columns = [*file_columns, "snapshot_date", "sheet_name", "row_no"]
    body = skew_join(sheet_rows.filter("row_no > 0"), active_sheets, sheet_keys)
    body = body.withColumn("row_no", F.col("row_no") + F.col("rows_before")).select(
        *location_columns,
        "cells",
        get_cell("item_index"),
        get_cell("so_mat_index"),
        F.transform("promises", build_entry).alias("all"),
        *[get_cell(name).alias(f"{name}_cell") for name in also],
    )

    valid_entries = F.filter("all", lambda entry: entry["is_token"])
    invalid_entries = F.filter(
        "all", lambda entry: entry["text"].isNotNull() & ~entry["is_token"]
    )
    latest_entry = F.get("all", 0)
    is_missing_key = F.col("item_index").isNull()
    rows = body.filter(~is_missing_key).select(
        *location_columns,
        "item_index",
        "so_mat_index",
        F.when(latest_entry["is_token"], latest_entry["text"]).alias("token"),
        F.array_join(
            F.transform(
                valid_entries,
                lambda entry: build_trail_entry(entry["day"], entry["text"]),
            ),
            ";",
        ).alias("trail"),
        F.size(invalid_entries).alias("bad_cells"),
        *[f"{name}_cell" for name in also],
    )
    invalid_columns = F.array_join(
        F.transform(invalid_entries["day"], snapshot_label), ","
    )
    rejects = body.filter(is_missing_key | (F.size(invalid_entries) > 0)).select(
        *location_columns,
        "cells",
        F.when(is_missing_key, "no_item_index").otherwise("bad_token").alias("reason"),
        F.when(is_missing_key, "item_index")
        .otherwise(invalid_columns)
        .alias("bad_columns"),
    )
    return HistoryImport(
        rows.withColumns(parse_token_fields(F.col("token"))),
        rejects,
        source=body.drop(*file_columns),
    )


def read_history_workbooks(
    spark: SparkSession, path: str, sheet_capacity: int = MAX_SHEET_ROWS
) -> HistoryImport:
    """Read a history workbook, or a folder of workbooks sharing one history, for import. All must be readable."""
    sheet_rows = materialize(read_all_sheets(spark, path).drop("file_name", "kinds"))
    history = history_rows(
        sheet_rows,
        broadcast_if_small(describe_sheets(sheet_rows, ["path"], sheet_capacity)),
        ["path"],
    )
    return replace(history, rows=history.rows.drop("path", "sheet_name", "row_no"))
