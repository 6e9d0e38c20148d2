"""Publish reports as tables and as spreadsheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.operators.cleaning import item_index
from orderwatch.operators.items import REPORT_COLUMNS
from orderwatch.operators.partitioning import skew_join
from orderwatch.operators.wide_history import REPORT_ORDER, to_wide
from orderwatch.plans.wide_sheets import (
    build_history_sheet_rows,
    write_product_line_workbooks,
)
from orderwatch.sources.history_workbooks import describe_sheets
from orderwatch.sources.sheets import SheetLayout
from orderwatch.sources.workbook_scan import scan_workbooks
from orderwatch.sources.workbooks import read_all_sheets
from orderwatch.storage.folders import Folder
from orderwatch.storage.scratch import materialize
from orderwatch.storage.spreadsheets import (
    FIRST_SHEET,
    WorkbookShelf,
    new_sheet_columns,
    safe_file_name,
    render_text_cells,
    typed_cells,
)
from orderwatch.storage.store import Store
from orderwatch.storage.tables import Table
from orderwatch.storage.workbook_sink import MAX_SHEET_ROWS

_REPORT_SHEET = SheetLayout(
    FIRST_SHEET,
    header_row=0,
    texts=REPORT_COLUMNS[:9],
    dates=REPORT_COLUMNS[9:12],
    quantities=REPORT_COLUMNS[12:],
)


def unconfirmed_report(reported_df: DataFrame) -> DataFrame:
    """Select the report columns and sort the items. The key is a string, so item 100 sorts before item 20."""
    sort_cols = ["export_date", "item_index"]
    # Materialize first: orderBy samples its input, which would otherwise recompute the roll-up.
    return (
        materialize(reported_df.select(*sort_cols, *REPORT_COLUMNS))
        .orderBy(sort_cols)
        .drop("item_index")
    )


def write_wide_report(changes_df: DataFrame, table: Table) -> None:
    """Overwrite a table with the change report, pivoted to one promise column per snapshot."""
    table.overwrite(to_wide(changes_df).orderBy(*REPORT_ORDER))


def write_controller_workbooks(
    reported_df: DataFrame, shelf: WorkbookShelf, sheet_capacity: int = MAX_SHEET_ROWS
) -> None:
    """Write the reported items to one workbook per export and material controller."""
    file_stem = F.concat_ws(
        "_",
        F.col("export_date").cast("string"),
        safe_file_name(F.col("mrp_controller")),
    )
    shelf.replace(
        reported_df,
        REPORT_COLUMNS,
        F.concat(file_stem, F.lit(".xlsx")),
        ["item_index"],
        sheet_capacity,
    )


def build_report_sheet_rows(reported_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Build the report rows of each ``_file`` for ``replace_sheets``. Files without items get only a header row."""
    sheet_cols = new_sheet_columns(F.lit(FIRST_SHEET))
    items_df = reported_df.select(
        *sheet_cols,
        typed_cells(reported_df, REPORT_COLUMNS).alias("cells"),
        "item_index",
    )
    headers_df = files_df.select(
        *sheet_cols, render_text_cells(F.lit(list(REPORT_COLUMNS))).alias("cells")
    )
    return items_df.unionByName(headers_df, allowMissingColumns=True)


def write_history_workbook(store: Store, original_path: str | None = None) -> str:
    """Write a review's full history as one workbook with a sheet per snapshot, and return its folder.

    If the history was imported from a single workbook at ``original_path``, its sheets are preserved unchanged.
    """
    shelf = store.shelf("history_workbook")
    history = store.history()
    file_name = F.lit("history.xlsx")
    changes_df, originals_df = history.read(), None
    if original_path and Folder(store.spark, original_path).is_file():
        cells_df = materialize(
            scan_workbooks(store.spark, original_path).withColumn("_file", file_name)
        )
        sheets_df = describe_sheets(cells_df, ["_file"]).select(
            "sheet_no", "snapshot_date", "status"
        )
        changes_df = history.read_runs()
        originals_df = skew_join(cells_df, sheets_df, ["sheet_no"])
    shelf.replace_sheets(
        build_history_sheet_rows(
            changes_df.withColumn("_file", file_name), originals_df
        ),
        REPORT_ORDER,
    )
    return shelf.current()


def write_latest_workbooks(store: Store) -> list[str]:
    """Write a review's latest unconfirmed report and change report as spreadsheets, and return their folders."""
    report_table = store.by_export("unconfirmed_report")
    history = store.history()
    if not report_table.exists:
        return []
    controller_shelf = store.shelf("controller_workbooks")
    change_shelf = store.shelf("change_workbooks")
    write_controller_workbooks(
        report_table.read().withColumn("item_index", item_index()), controller_shelf
    )
    latest_df = history.read(
        run for run in history.snapshots if run.export_date in report_table.days
    )
    write_product_line_workbooks(latest_df, change_shelf)
    return [controller_shelf.current(), change_shelf.current()]


def read_controller_workbooks(
    spark: SparkSession, folder: str, sheet_capacity: int = MAX_SHEET_ROWS
) -> DataFrame:
    """Read the output of ``write_controller_workbooks`` as typed rows. ``place`` is a row's position in its file."""
    items_df = read_all_sheets(spark, folder).filter("row_no > 0")
    return items_df.select(
        F.substring_index("file_name", "_", 1).cast("date").alias("export_date"),
        (F.col("sheet_no").cast("bigint") * sheet_capacity + F.col("row_no")).alias(
            "place"
        ),
        "file_name",
        *typed_report_cells(),
    )


def typed_report_cells() -> list[Column]:
    """Return expressions that parse the ``cells`` of a sheet row into typed report columns."""
    return _REPORT_SHEET.typed_cells(
        F.col("cells"), F.lit(list(range(len(REPORT_COLUMNS))))
    )
