"""Load raw exports into stored tables and quarantine invalid rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.operators.cleaning import get_incomplete_rows
from orderwatch.operators.digests import table_fingerprint
from orderwatch.operators.wide_history import HistoryImport
from orderwatch.plans.backlog import Backlog
from orderwatch.schemas import EXTRAS
from orderwatch.session import run_concurrently
from orderwatch.sources.csv_exports import list_export_folders, read_csv_exports
from orderwatch.sources.layouts import discover_headers
from orderwatch.sources.sheets import SheetLayout
from orderwatch.sources.workbook_scan import unpack_files
from orderwatch.sources.workbooks import (
    LoadedSheet,
    load_sheet,
    sheet_cells,
    typed_sheet,
)
from orderwatch.sources.xlsx import ALL_SHEETS, unpack_sheets
from orderwatch.storage.history import History
from orderwatch.storage.scratch import ScratchDir, materialize
from orderwatch.storage.store import Store


def find_changed_keys(
    new_df: DataFrame, old_df: DataFrame, keys: Sequence[str], digest_col: str
) -> DataFrame:
    """Return the keys that exist in only one of the two DataFrames or whose digests differ."""
    combined_df = new_df.select(*keys, digest_col, F.lit(True).alias("is_new")).union(
        old_df.select(*keys, digest_col, F.lit(False))
    )
    compared_df = combined_df.groupBy(*keys, digest_col).agg(
        (F.bool_and("is_new") == F.bool_or("is_new")).alias("one_sided")
    )
    return compared_df.filter("one_sided").select(*keys).distinct()


def quarantine_rows(backlog: Backlog, store: Store, days: Sequence[date]) -> None:
    """Overwrite these exports' quarantine partitions with the lines and stock rows excluded from the order book."""
    date_filter = F.col("export_date").isin(days)
    rejected_lines_df = backlog.rejected.filter(date_filter)
    rejected_stock_df = get_incomplete_rows(backlog.raw_stock.filter(date_filter))
    run_concurrently(
        store.spark,
        lambda: store.by_export("quarantine/order_lines").replace_partitions(
            rejected_lines_df, days
        ),
        lambda: store.by_export("quarantine/stock").replace_partitions(
            rejected_stock_df, days
        ),
    )


def load_order_book(backlog: Backlog, store: Store) -> DataFrame:
    """Load exports into the stored order book and return it. Reloading an export overwrites its partition."""
    table = store.by_export("order_book")
    days = backlog.raw_days
    run_concurrently(
        store.spark,
        lambda: table.replace_partitions(backlog.book, days),
        lambda: quarantine_rows(backlog, store, days),
    )
    return table.read()


def import_history(sheets: HistoryImport | DataFrame, store: Store) -> History:
    """Store each sheet of a wide-format history as a snapshot, and quarantine data that can't be parsed.

    Corrected sheets replace all imported snapshots, which invalidates the runs built on them. Reimporting
    identical sheets is a no-op.
    """
    sheets = (
        sheets if isinstance(sheets, HistoryImport) else HistoryImport.of_table(sheets)
    )
    history = store.history()
    if history.imported_from is None or history.imported_from != table_fingerprint(
        sheets.source
    ):
        staged_snapshots, source_fingerprint, _ = run_concurrently(
            store.spark,
            lambda: history.stage_imported(sheets.rows),
            lambda: table_fingerprint(sheets.source),
            lambda: store.table("quarantine/history_sheets").overwrite(sheets.rejects),
        )
        history.set_imported(staged_snapshots, source_fingerprint)
    return history


def load_csv_exports(path: str, store: Store) -> DataFrame:
    """Load folders of CSV exports into the ``typed_lines`` table and return it."""
    lines_df, rejected_df = read_csv_exports(store.spark, path)
    table = store.by_export("typed_lines")
    days = list(list_export_folders(store.spark, path))
    run_concurrently(
        store.spark,
        lambda: table.replace_partitions(lines_df, days),
        lambda: store.by_export("quarantine/csv_rows").replace_partitions(
            rejected_df, days
        ),
    )
    return table.read()


def load_workbooks(
    files_df: DataFrame, layout: SheetLayout, store: Store, table_name: str
) -> DataFrame:
    """Overwrite ``table_name`` with the typed rows of one sheet from each workbook, and return the table."""
    with ScratchDir(store.spark) as scratch:
        return _write_sheet_table(
            load_sheet(files_df, scratch, layout), store, table_name
        )


def load_any_layout(
    files_df: DataFrame, layouts_by_role: Mapping[str, SheetLayout], store: Store
) -> DataFrame:
    """Overwrite one table per role with the rows under each workbook's best-matching header for that role.

    Returns the ``discover_headers`` result and the loaded row count for each file and role.
    """

    def load_role(unpacked_df: DataFrame, role: str, layout: SheetLayout) -> DataFrame:
        headers_df = materialize(discover_headers(unpacked_df, layout))
        counts_df = (
            _write_sheet_table(
                typed_sheet(unpacked_df, headers_df, layout), store, role
            )
            .groupBy("workbook_id")
            .count()
        )
        return headers_df.join(counts_df, "workbook_id", "left").select(
            "workbook_id",
            F.lit(role).alias("role"),
            "branch_id",
            "export_date",
            "status",
            "sheet_name",
            "header_row",
            F.coalesce("count", F.lit(0)).alias("loaded_rows"),
        )

    with ScratchDir(store.spark) as scratch:
        unpacked_df = scratch.keep(unpack_files(files_df, ALL_SHEETS).drop("kinds"))
        summary_dfs = run_concurrently(
            store.spark,
            *[
                partial(load_role, unpacked_df, *role_and_layout)
                for role_and_layout in layouts_by_role.items()
            ],
        )
    return reduce(DataFrame.union, summary_dfs)


def load_last_sheets(files_df: DataFrame, store: Store) -> DataFrame:
    """Unpack the last sheet of every workbook and return its cells. Unreadable files are listed in quarantine."""
    table = store.table("last_sheets")
    table.overwrite(
        unpack_sheets(files_df.select("workbook_id", "file_name", "content"))
    )
    unreadable_df = (
        table.read()
        .dropna(subset="reason")
        .select("workbook_id", "file_name", "reason", "detail")
    )
    store.table("quarantine/last_sheets_files").overwrite(unreadable_df)
    return sheet_cells(table.read())


def _write_sheet_table(sheet: LoadedSheet, store: Store, table_name: str) -> DataFrame:
    table = store.table(table_name)
    run_concurrently(
        store.spark,
        lambda: table.overwrite(sheet.rows.drop(EXTRAS.name)),
        lambda: store.table(f"quarantine/{table_name}_files").overwrite(
            sheet.rejected_files
        ),
        lambda: store.table(f"quarantine/{table_name}_rows").overwrite(
            sheet.rejected_rows
        ),
    )
    return table.read()
