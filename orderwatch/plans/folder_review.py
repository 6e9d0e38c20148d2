"""The scheduled review of senders' folders, for planners who work with nothing but spreadsheets.

A sender drops its export files into a folder. Each one replaces the unconfirmed report there and adds a sheet to
the history workbook there. That workbook is the history: a run compares with it as the last run, or a planner, left
it. The store holds only the run log and the quarantine.

A folder's files take their *turns* one after the other, but all folders' first turns are the same Spark jobs, as are
their second ones. A run is logged once its files are in place, and making it again before that gives the same files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderwatch.operators.book import BOOK_COLUMNS, order_book
from orderwatch.operators.changes import (
    change_count_aggregates,
    change_report,
    build_initial_report,
    select_tracked_columns,
)
from orderwatch.operators.cleaning import (
    get_invalid_rows,
    item_index,
    filter_and_key_orders,
    category_mismatch_checks,
)
from orderwatch.operators.clocks import compute_reference_dates
from orderwatch.operators.confirmations import current_lines
from orderwatch.operators.focus import mark_watched
from orderwatch.operators.items import (
    roll_up_with_line_counts,
    compute_export_totals,
    is_reported,
)
from orderwatch.operators.partitioning import broadcast_if_small, skew_join
from orderwatch.operators.wide_history import REPORT_ORDER, HistoryImport
from orderwatch.plans.reports import build_report_sheet_rows, typed_report_cells
from orderwatch.plans.review import LOG_COUNT_COLUMNS, RUN_LOG
from orderwatch.plans.wide_sheets import build_history_sheet_rows
from orderwatch.rules import DEFAULT_RULES, Rules
from orderwatch.schemas import EXTRAS, WORKBOOKS
from orderwatch.session import run_concurrently
from orderwatch.sources.history_workbooks import describe_sheets, history_rows
from orderwatch.sources.sheets import EXPORT_SHEETS, SheetLayout
from orderwatch.sources.workbook_scan import scan_workbooks, unpack_files
from orderwatch.sources.workbooks import (
    WorkbookExports,
    read_all_sheets,
    read_workbook_folder,
)
from orderwatch.storage.folders import Folder
from orderwatch.storage.scratch import ScratchDir, materialize
from orderwatch.storage.spreadsheets import WorkbookShelf
from orderwatch.storage.store import Store

# A run is known by its export file.
_RUN_KEY = ["workbook_id"]
_SHEET_KEY = [*_RUN_KEY, "sheet_no"]
_FILE_FIELDS = [WORKBOOKS[name] for name in ("workbook_id", "file_name", "received_at")]
_LOG_SCHEMA = StructType([StructField("folder", StringType()), *_FILE_FIELDS, *RUN_LOG])
# What the runs read of a line besides its columns of the order book.
_CONTEXT_COLUMNS = (
    *_RUN_KEY,
    EXTRAS.name,
    "folder",
    "turn",
    "delivery_cutoff",
    "snapshot_date",
    "watched",
)
# What matching reads of a history row.
_MATCH_COLUMNS = (
    *_RUN_KEY,
    "item_index",
    "token",
    "confirmed_date",
    "confirmed_quantity",
    "trail",
)


@dataclass(frozen=True)
class FolderFiles:
    """The names of the two files that the review keeps in every sender's folder."""

    report: str = "Not_confirmed_orders.xlsx"
    history: str = "Delivery_confirmations.xlsx"


DEFAULT_FILE_NAMES = FolderFiles()


class FolderReview:
    """Reviews one sender's folder, or all senders' folders below ``root``.

    Args:
        store: Where the run log and the quarantine are kept.
        layouts: The names and header rows of the order and the stock sheet.
    """

    def __init__(
        self,
        root: str,
        store: Store,
        rules: Rules = DEFAULT_RULES,
        layouts: tuple[SheetLayout, SheetLayout] = EXPORT_SHEETS,
        names: FolderFiles = DEFAULT_FILE_NAMES,
    ) -> None:
        self._spark = store.spark
        self._store = store
        self._rules = rules
        self._layouts = layouts
        self._names = names
        self._root = Folder(store.spark, root).full_path()
        self._log = store.by_export("run_log", schema=_LOG_SCHEMA)

    def run_log(self) -> DataFrame:
        return self._log.read()

    def review(
        self, watchlist: DataFrame, exports: DataFrame | None = None
    ) -> DataFrame:
        """Make a run for every export file that hasn't had one, in order of arrival, and return the run log.

        A run replaces the report even with an empty or older one, and the sheet of its own snapshot date. Later
        sheets are never redone. A rejected file goes to quarantine and leaves its folder as it was. If a history
        workbook can't be read, it isn't touched either: its folder's files are noted in quarantine, and wait.

        Args:
            exports: A table of export files, each with the ``folder`` below the root that it is meant for. By
                default, the XLSX files that lie in the folders.
        """
        if exports is None:
            exports = self._all_files().filter(~self._is_result())
        new = exports.select(_RUN_KEY)
        rejected = self._store.by_export(
            "quarantine/files", schema=StructType(_FILE_FIELDS)
        )
        new = broadcast_if_small(
            new.subtract(
                self.run_log().select(_RUN_KEY).union(rejected.read().select(_RUN_KEY))
            )
        )
        if not new.isEmpty():
            with ScratchDir(self._spark) as scratch:
                tables = self._prepare(exports.join(new, _RUN_KEY), watchlist, scratch)
                # The paths of the history workbooks are collected, as any scan lists its files.
                last_turns = dict(
                    tables[0]
                    .groupBy(_file_path_column(self._names.history))
                    .max("turn")
                    .collect()
                )
                for turn in range(1, max(last_turns.values(), default=0) + 1):
                    names = [name for name, last in last_turns.items() if last >= turn]
                    self._take_turn(
                        names, *(rows.filter(F.col("turn") == turn) for rows in tables)
                    )
        return self.run_log()

    def contents(self) -> DataFrame:
        """The rows of all folders' reports and history sheets, as the files hold them now."""
        paths = self._all_files().filter(self._is_result()).select("path").collect()
        cells = read_all_sheets(
            self._spark,
            self._root,
            [path.removeprefix(f"{self._root}/") for (path,) in paths],
        )
        cells = materialize(
            cells.drop("kinds").withColumn("folder", self._folder_of_path())
        )
        file = ["folder", "file_name"]
        histories = cells.filter(F.col("file_name") == self._names.history)
        rows = history_rows(
            histories,
            broadcast_if_small(describe_sheets(histories, file)),
            file,
            also=["focus"],
        ).rows
        focus = F.coalesce("focus_cell", F.lit("")).alias("focus")
        rows = rows.select(
            *file, "snapshot_date", "item_index", "confirmed_date", focus, "trail"
        )
        items = cells.filter(
            (F.col("file_name") == self._names.report) & (F.col("row_no") > 0)
        )
        items = items.select(*file, *typed_report_cells()).withColumn(
            "item_index", item_index()
        )
        items = items.select(*file, "item_index", "confirmed_date", "not_confirmed")
        return rows.unionByName(items, allowMissingColumns=True)

    def _prepare(
        self, files: DataFrame, watchlist: DataFrame, scratch: ScratchDir
    ) -> list[DataFrame]:
        """All that needs no history, for all turns at once: the runs, their current lines and their reported items."""
        cells = unpack_files(
            files, [layout.sheet_name for layout in self._layouts]
        ).drop("kinds")
        cells = _write_partitioned_by_row_type(
            scratch, cells, [layout.is_body() for layout in self._layouts]
        )
        exports = WorkbookExports.of(cells, scratch, self._layouts, every_file=True)
        orders = scratch.keep(exports.orders)

        def reviewed() -> list[DataFrame]:
            lines = filter_and_key_orders(
                orders.drop("branch_id", "row_no"), self._rules
            )
            turn = F.row_number().over(
                Window.partitionBy("folder").orderBy("received_at", *_RUN_KEY)
            )
            runs = exports.used.join(
                files.select(*_RUN_KEY, "folder"), _RUN_KEY
            ).withColumn("turn", turn)
            runs = scratch.keep(
                runs.join(
                    compute_reference_dates(lines, _RUN_KEY),
                    [*_RUN_KEY, "export_date"],
                    "left",
                )
            )
            book = skew_join(
                order_book(lines, exports.stock, _RUN_KEY),
                runs,
                [*_RUN_KEY, "export_date"],
            )
            book = scratch.keep(
                mark_watched(book, watchlist).select(*BOOK_COLUMNS, *_CONTEXT_COLUMNS),
                "turn",
            )
            current = select_tracked_columns(
                current_lines(book), *_RUN_KEY, EXTRAS.name, "turn"
            )
            items = scratch.keep(
                roll_up_with_line_counts(book, [*_RUN_KEY, "folder", "turn"]), "turn"
            )
            runs = runs.join(
                compute_export_totals(items, self._rules, _RUN_KEY),
                [*_RUN_KEY, "export_date"],
                "left",
            )
            return [
                scratch.keep(runs, "turn"),
                current,
                items.filter(is_reported(self._rules)),
            ]

        others = get_invalid_rows(
            orders, not_an_order=category_mismatch_checks(self._rules)
        )
        tables, *_ = run_concurrently(
            self._spark,
            reviewed,
            lambda: self._quarantine("sheet_rows", exports.rejected_rows),
            lambda: self._quarantine("order_lines", others),
        )
        self._quarantine("files", exports.rejected_files)
        return tables

    def _take_turn(
        self,
        names: Sequence[str],
        runs: DataFrame,
        current: DataFrame,
        reported: DataFrame,
    ) -> None:
        """Make at most one run per folder. ``names`` are the runs' history workbooks."""
        with ScratchDir(self._spark) as scratch:
            cells = _write_partitioned_by_row_type(
                scratch, self._history_cells(names, runs), [F.col("row_no") > 0]
            )
            sheets = scratch.keep(
                describe_sheets(cells, [*_RUN_KEY, "export_date", "_file"])
            )
            damaged = sheets.dropna(subset="reason").select(
                *_RUN_KEY, "export_date", "_file", "reason", "detail"
            )
            runs = scratch.keep(
                _with_previous(runs, cells, sheets).join(damaged, _RUN_KEY, "left_anti")
            )
            runs, run_file = runs.select("*", _file_path_column(self._names.history)), [
                *_RUN_KEY,
                "_file",
            ]

            previous = _previous_rows(runs, cells, sheets)
            first, further = (
                skew_join(
                    current.drop("turn"),
                    runs.filter(f"previous_snapshot_date IS {state}"),
                    _RUN_KEY,
                    "left_semi",
                )
                for state in ("NULL", "NOT NULL")
            )
            # Matching reads both sides twice: to measure the items, and to pair them.
            changes = change_report(
                further,
                scratch.keep(previous.rows.select(*_MATCH_COLUMNS)),
                _RUN_KEY,
                self._rules,
            )
            changes = changes.unionByName(
                build_initial_report(first, _RUN_KEY, self._rules)
            )
            changes = scratch.keep(skew_join(changes, runs.select(run_file), _RUN_KEY))

            originals = skew_join(
                cells, sheets.select(*_SHEET_KEY, "snapshot_date", "status"), _SHEET_KEY
            )
            run_concurrently(
                self._spark,
                lambda: self._publish(runs, changes, originals, reported),
                lambda: self._quarantine(
                    "history_files", damaged.withColumnRenamed("_file", "file_name")
                ),
                lambda: self._quarantine("history_rows", previous.rejects),
            )
            counted = runs.join(
                changes.groupBy(run_file).agg(*change_count_aggregates()),
                run_file,
                "left",
            )
            self._log.append(
                counted.select(_LOG_SCHEMA.names).fillna(0, list(LOG_COUNT_COLUMNS))
            )

    def _history_cells(self, names: Sequence[str], runs: DataFrame) -> DataFrame:
        """The rows of the named history workbooks, each with its run."""
        files = runs.select(
            *_RUN_KEY, "export_date", _file_path_column(self._names.history)
        )
        cells = scan_workbooks(self._spark, self._root, names=names)
        return skew_join(
            cells.withColumn("_file", self._below_root()).drop("path"), files, ["_file"]
        )

    def _publish(
        self,
        runs: DataFrame,
        changes: DataFrame,
        originals: DataFrame,
        reported: DataFrame,
    ) -> None:
        reports = runs.select(*_RUN_KEY, _file_path_column(self._names.report))
        rows = build_history_sheet_rows(changes.drop(*_RUN_KEY), originals)
        items = build_report_sheet_rows(skew_join(reported, reports, _RUN_KEY), reports)
        WorkbookShelf(self._spark, self._root).put(
            rows.unionByName(items, allowMissingColumns=True), REPORT_ORDER
        )

    def _quarantine(self, name: str, rows: DataFrame) -> None:
        """Add rows, unless an earlier start has done so for their export file."""
        table = self._store.by_export(f"quarantine/{name}", schema=rows.schema)
        table.append(
            skew_join(
                rows, table.read().select(_RUN_KEY).distinct(), _RUN_KEY, "left_anti"
            )
        )

    def _all_files(self) -> DataFrame:
        return read_workbook_folder(self._spark, self._root).withColumn(
            "folder", self._folder_of_path()
        )

    def _is_result(self) -> Column:
        return F.col("file_name").isin(self._names.report, self._names.history)

    def _below_root(self) -> Column:
        return F.substr("path", F.lit(len(self._root) + 2))

    def _folder_of_path(self) -> Column:
        return F.regexp_extract(self._below_root(), "(?s)^(.*)/", 1)


def _file_path_column(name: str) -> Column:
    return F.concat_ws("/", F.nullif("folder", F.lit("")), F.lit(name)).alias("_file")


def _write_partitioned_by_row_type(
    scratch: ScratchDir, cells: DataFrame, bodies: Sequence[Column]
) -> DataFrame:
    """Store sheet rows with each kind of body in files of its own, and headers and all other rows in further ones.

    A step that filters by sheet name and row number then skips the other files by their Parquet statistics.
    """
    kind = F.coalesce(
        *[F.when(is_body, number) for number, is_body in enumerate(bodies, 1)], F.lit(0)
    )
    return scratch.keep(cells.withColumn("_body", kind), "_body").drop("_body")


def _with_previous(runs: DataFrame, cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Add the date of the newest earlier snapshot that has rows in each run's history workbook."""
    dates = runs.select(*_RUN_KEY, F.col("snapshot_date").alias("run_date"))
    filled = history_rows(
        cells, sheets.join(dates, _RUN_KEY).filter("snapshot_date < run_date"), _RUN_KEY
    ).rows
    return runs.join(
        filled.groupBy(_RUN_KEY).agg(
            F.max("snapshot_date").alias("previous_snapshot_date")
        ),
        _RUN_KEY,
        "left",
    )


def _previous_rows(
    runs: DataFrame, cells: DataFrame, sheets: DataFrame
) -> HistoryImport:
    """The snapshot that each run compares with. Its cells are picked out once, for both its rows and its rejects."""
    compared = runs.select(
        *_RUN_KEY, F.col("previous_snapshot_date").alias("snapshot_date")
    ).dropna()
    wanted = (
        sheets.filter("status = 'counts'")
        .join(compared, compared.columns)
        .select(_SHEET_KEY)
    )
    body = cells.filter("row_no > 0").select(
        *_SHEET_KEY, "export_date", "sheet_name", "row_no", "cells"
    )
    return history_rows(
        materialize(skew_join(body, wanted, _SHEET_KEY)),
        sheets,
        [*_RUN_KEY, "export_date"],
    )
