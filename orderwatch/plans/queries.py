"""Predefined queries that run the review and its individual steps on a folder of input tables.

Queries that write data use a new temporary store and return the result read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.functions.cells import named
from orderwatch.operators import wide_history
from orderwatch.operators.book import BOOK_COLUMNS
from orderwatch.operators.clocks import per_export
from orderwatch.operators.confirmations import (
    get_top_forgotten_lines,
    filter_partly_delivered,
)
from orderwatch.operators.focus import create_watchlist
from orderwatch.plans import (
    item_tables,
    loading,
    reports,
    restatement,
    review,
    tracking,
    wide_sheets,
)
from orderwatch.plans.backlog import Backlog
from orderwatch.plans.branch_histories import ImportedHistories
from orderwatch.plans.branch_review import BranchReview
from orderwatch.plans.late_lines import track_micro_batch
from orderwatch.rules import DEFAULT_RULES, Rules
from orderwatch.schemas import CHANGE_REPORT
from orderwatch.session import run_concurrently
from orderwatch.sources.history_workbooks import read_history_workbooks
from orderwatch.sources.parquet import DataFolder
from orderwatch.sources.sheets import ORDER_SHEET, STOCK_SHEET
from orderwatch.storage.history import History
from orderwatch.storage.scratch import materialize
from orderwatch.storage.store import Store

_IMPORTED_COLUMNS = (
    "item_index",
    "so_mat_index",
    "confirmed_date",
    "confirmed_quantity",
    "open_qty",
    "trail",
    "bad_cells",
)
_RULES_WITH_EXTRAS = Rules(extras_tell_apart=True)


def order_review_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review every export, oldest first, and return the run log."""
    folder = DataFolder(spark, data_dir)
    return _run_review(
        folder, Store.temporary(spark), folder.read("watchlist"), DEFAULT_RULES
    )


def review_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings added or removed by rerunning the review with different settings.

    The rerun is dated a week later and uses Monday deliveries, a four-week horizon and an empty watchlist.
    """
    folder = DataFolder(spark, data_dir)
    store = Store.temporary(spark)
    _run_review(folder, store, folder.read("watchlist"), DEFAULT_RULES)
    baseline_df = materialize(restatement.read_findings(store))
    _run_review(
        folder,
        store,
        create_watchlist(spark, []),
        Rules(delivery_weekday=1, horizon_days=28, days_after_export=7),
    )
    return restatement.diff_findings(baseline_df, restatement.read_findings(store))


def branch_workbook_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review every branch's workbooks against its own stock and history, and return the run log."""
    folder = DataFolder(spark, data_dir)
    return BranchReview(Store.temporary(spark)).review(
        folder.read("export_workbooks"), folder.read("watchlist")
    )


def history_workbook_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import and return each branch's promise history from its latest valid history workbook."""
    histories = ImportedHistories(Store.temporary(spark))
    histories.take_in(DataFolder(spark, data_dir).read("history_workbooks"))
    return histories.read().select(
        "branch_id",
        "snapshot_date",
        "row_no",
        "history_id",
        "sheet_name",
        *_IMPORTED_COLUMNS,
    )


def history_workbook_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheets that each branch's exports add to its history workbook, read back from the written files."""
    folder = DataFolder(spark, data_dir)
    branch_review = BranchReview(Store.temporary(spark), _RULES_WITH_EXTRAS)
    branch_review.imported.take_in(folder.read("history_workbooks"))
    branch_review.review(folder.read("export_workbooks"), folder.read("watchlist"))
    return wide_sheets.read_new_sheets(
        spark, branch_review.write_workbooks(), branch_review.run_snapshots()
    )


def history_workbook_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows that change when branches send corrected history workbooks after the initial import."""
    folder = DataFolder(spark, data_dir)
    store = Store.temporary(spark, keep_replaced=True)
    branch_review = BranchReview(store, _RULES_WITH_EXTRAS)
    files_df = folder.read("history_workbooks")
    trail_dfs = []
    for received_df in (branch_review.imported.first_accepted(files_df), files_df):
        branch_review.imported.take_in(received_df)
        branch_review.review(folder.read("export_workbooks"), folder.read("watchlist"))
        trail_dfs.append(branch_review.stored_trails())
    return restatement.diff_row_counts(*trail_dfs)


def workbook_layout_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected sheet, header row and loaded row count for each workbook's orders and stock."""
    files_df = DataFolder(spark, data_dir).read("export_workbooks")
    return loading.load_any_layout(
        files_df, {"orders": ORDER_SHEET, "stock": STOCK_SHEET}, Store.temporary(spark)
    )


def workbook_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order sheets of all workbooks into one typed table, quarantining invalid files and rows."""
    files_df = DataFolder(spark, data_dir).read("export_workbooks")
    return loading.load_workbooks(
        files_df, ORDER_SHEET, Store.temporary(spark), "workbook_orders"
    )


def workbook_stock_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stock sheets of all workbooks into one typed table, quarantining invalid files and rows."""
    files_df = DataFolder(spark, data_dir).read("export_workbooks")
    return loading.load_workbooks(
        files_df, STOCK_SHEET, Store.temporary(spark), "workbook_stock"
    )


def workbook_last_sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw cells of every workbook's last sheet."""
    return loading.load_last_sheets(
        DataFolder(spark, data_dir).read("export_workbooks"), Store.temporary(spark)
    )


def order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, typed and keyed order lines of every export, with their stock level."""
    return loading.load_order_book(
        Backlog.read(spark, data_dir), Store.temporary(spark)
    ).select(*BOOK_COLUMNS)


def item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per export and order item, with its unconfirmed quantity."""
    return Backlog.read(spark, data_dir, with_levels=True).items


def unconfirmed_orders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items that are requested within six weeks, at least two weeks old and not yet fully confirmed."""
    table = Store.temporary(spark).by_export("unconfirmed_report")
    table.overwrite(reports.unconfirmed_report(Backlog.read(spark, data_dir).reported))
    return table.read()


def controller_report_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unconfirmed report as one workbook per export and material controller, and read it back."""
    workbook_store = Store.temporary(spark).shelf("controller_workbooks")
    reports.write_controller_workbooks(
        Backlog.read(spark, data_dir).reported, workbook_store
    )
    return reports.read_controller_workbooks(spark, workbook_store.current())


def current_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's current confirmations, flagging those that are overdue and were never collected."""
    return Backlog.read(spark, data_dir).current.select(
        "export_date",
        "snapshot_date",
        "item_index",
        "so_mat_index",
        "material",
        "pl",
        "sold_to_party",
        "sold_to_party_text",
        "requested_date",
        "confirmed_date",
        "confirmed_quantity",
        "open_qty",
        "total_stock",
        "token",
        "forgotten",
    )


def partly_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmed lines that are excluded from tracking because they are due and goods have already shipped."""
    backlog = Backlog.read(spark, data_dir)
    return filter_partly_delivered(backlog.clocks.add_to(backlog.book)).select(
        "export_date",
        "delivery_cutoff",
        "item_index",
        "material",
        "sold_to_party",
        "confirmed_date",
        "order_quantity",
        "confirmed_quantity",
        "delivery_quantity",
        "open_qty",
    )


def forgotten_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five uncollected lines of each export, with the total count."""
    return get_top_forgotten_lines(Backlog.read(spark, data_dir).weighted_current)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's reference dates and its row counts at every stage, from raw lines to reported items."""
    return review.summarize_exports(Backlog.read(spark, data_dir))


def history_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the wide-format history, which has one column per snapshot, into a table with a fixed schema."""
    history = loading.import_history(
        DataFolder(spark, data_dir).read("history_sheets"), Store.temporary(spark)
    )
    return history.read().select("snapshot_date", *_IMPORTED_COLUMNS)


def history_live_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty promise columns of each history sheet."""
    return wide_history.get_populated_columns(
        DataFolder(spark, data_dir).read("history_sheets")
    )


def history_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed an empty history from the earliest export and return the resulting snapshot."""
    history = Store.temporary(spark).history()
    tracking.seed_history(
        Backlog.read(spark, data_dir),
        DataFolder(spark, data_dir).read("watchlist"),
        history,
    )
    return history.read().select(CHANGE_REPORT.names)


def confirmation_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the earliest export with the imported history, flagging and tagging changed promises."""
    return _compute_initial_changes(spark, data_dir).select(CHANGE_REPORT.names)


def history_wide_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest export's change report, pivoted to one promise column per snapshot.

    The written table has a separate column for each. Their names depend on the data, so the result lists them in
    ``headers`` and each row's values in ``cells``.
    """
    table = Store.temporary(spark).table("wide_report")
    reports.write_wide_report(_compute_initial_changes(spark, data_dir), table)
    wide_df = table.read()
    promise_columns = list(wide_history.get_promise_columns(wide_df))
    return wide_df.select(
        *wide_history.DESCRIPTIVE_COLUMNS,
        *wide_history.DERIVED_COLUMNS,
        F.lit(";".join(promise_columns)).alias("headers"),
        F.concat_ws(
            ";", *[F.coalesce(named(name), F.lit("")) for name in promise_columns]
        ).alias("cells"),
    )


def change_report_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every run's wide change report as numbered workbooks per product line, and reimport them as history."""
    workbook_store = Store.temporary(spark).shelf("change_workbooks")
    wide_sheets.write_product_line_workbooks(
        _compute_all_changes(spark, data_dir), workbook_store
    )
    imported_df = read_history_workbooks(spark, workbook_store.current()).rows
    return imported_df.select(
        "snapshot_date", "item_index", "so_mat_index", "token", "trail"
    )


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all exports in order on top of the imported history and return the resulting snapshots."""
    return _compute_all_changes(spark, data_dir).select(CHANGE_REPORT.names)


def history_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the earliest export with its on-time rows, rerun it including late rows, and return the full history."""
    backlog, watchlist, history = _load_tracking_inputs(spark, data_dir, earliest=True)
    tracking.run_exports(
        backlog.where(F.to_date("received_at") <= F.col("export_date")),
        watchlist,
        history,
    )
    tracking.run_exports(backlog, watchlist, history)
    return history.read().select("snapshot_date", "item_index", "so_mat_index", "trail")


def late_export_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings that change when a history built in arrival order is reprocessed in date order."""
    backlog, watchlist, history = _load_tracking_inputs(spark, data_dir)
    with tracking.ChangeTracker(backlog, watchlist, history) as tracker:
        for export_date in tracking.get_arrival_order(backlog.raw_lines):
            tracker.run(export_date)
        original_snapshots = history.snapshots
        if tracking.find_late_exports(history):
            tracker.catch_up()
    return tracking.find_changed_findings(history, original_snapshots)


def late_line_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the lines received on each export's first day, repair items with late lines, and return the snapshots."""
    folder = DataFolder(spark, data_dir)
    store = Store.temporary(spark)
    backlog = Backlog.read(spark, data_dir)
    loading.import_history(folder.read("history_sheets"), store)
    received_date = F.to_date("received_at")
    first_received_dates = dict(
        backlog.raw_lines.groupBy("export_date").agg(F.min(received_date)).collect()
    )
    is_late = received_date > per_export(first_received_dates, "date")
    for batch_id, batch_filter in enumerate([~is_late, is_late]):
        batch = Backlog(backlog.raw_lines.filter(batch_filter), backlog.raw_stock)
        track_micro_batch(batch, batch_id, folder.read("watchlist"), store)
    return store.history().read_runs().select(CHANGE_REPORT.names)


def item_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each export into the item state table and return one row per item ever seen."""
    return item_tables.update_item_states(
        Backlog.read(spark, data_dir), Store.temporary(spark)
    )


def item_promise_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions of each item's delivery schedule, with their validity dates (SCD Type 2)."""
    return item_tables.update_promise_versions(
        Backlog.read(spark, data_dir), Store.temporary(spark)
    )


def _run_review(
    folder: DataFolder, store: Store, watchlist: DataFrame, rules: Rules
) -> DataFrame:
    lines_path, stock_path, sheets_path = map(
        folder.location, ("order_lines", "stock", "history_sheets")
    )
    return review.review_orders(
        store.spark, lines_path, stock_path, store.path, watchlist, sheets_path, rules
    )


def _load_tracking_inputs(
    spark: SparkSession, data_dir: str, earliest: bool = False
) -> tuple[Backlog, DataFrame, History]:
    """Import the history while computing reference dates and fingerprints for all exports, or only the earliest."""

    def load_backlog() -> Backlog:
        backlog = Backlog.read(spark, data_dir)
        backlog = backlog.earliest() if earliest else backlog
        run_concurrently(spark, lambda: backlog.clocks, lambda: backlog.fingerprints)
        return backlog

    folder = DataFolder(spark, data_dir)
    store = Store.temporary(spark, keep_replaced=True)
    sheets_df = folder.read("history_sheets")
    backlog, history = run_concurrently(
        spark, load_backlog, lambda: loading.import_history(sheets_df, store)
    )
    return backlog, folder.read("watchlist"), history


def _compute_initial_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    backlog, watchlist, history = _load_tracking_inputs(spark, data_dir, earliest=True)
    tracking.run_exports(backlog, watchlist, history)
    return history.read_runs()


def _compute_all_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    backlog, watchlist, history = _load_tracking_inputs(spark, data_dir)
    tracking.backfill(backlog, watchlist, history)
    return history.read_runs()
