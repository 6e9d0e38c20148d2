"""Incremental order review job, run whenever new exports arrive."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from itertools import dropwhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from orderwatch import schemas
from orderwatch.functions.dates import snapshot_label
from orderwatch.operators.changes import CHANGE_COUNTS
from orderwatch.operators.clocks import ReferenceDates, per_export
from orderwatch.operators.confirmations import get_top_forgotten_lines
from orderwatch.operators.digests import export_fingerprints, file_digest, fingerprint
from orderwatch.operators.focus import watchlist_fingerprint
from orderwatch.operators.items import (
    roll_up_with_line_counts,
    compute_export_totals,
    is_reported,
)
from orderwatch.operators.wide_history import HistoryImport
from orderwatch.plans.backlog import Backlog
from orderwatch.plans.late_lines import repair_late_rows
from orderwatch.plans.loading import import_history, quarantine_rows
from orderwatch.plans.reports import unconfirmed_report
from orderwatch.plans.tracking import ChangeTracker
from orderwatch.plans.unpacking import UnpackedFiles
from orderwatch.rules import DEFAULT_RULES, Rules
from orderwatch.session import run_concurrently
from orderwatch.sources.changing_columns import read_exports
from orderwatch.sources.history_workbooks import read_history_workbooks
from orderwatch.sources.parquet import read_table
from orderwatch.sources.sheets import EXPORT_SHEETS, SheetLayout
from orderwatch.sources.workbooks import WorkbookExports, read_workbook_folder
from orderwatch.storage.formats import PARQUET, FileFormat
from orderwatch.storage.history import History
from orderwatch.storage.scratch import ScratchDir, materialize
from orderwatch.storage.store import Store
from orderwatch.storage.tables import Partition

LOG_COUNT_COLUMNS = (
    "partly_delivered_lines",
    "forgotten_lines",
    "short_items",
    "reported_items",
    *CHANGE_COUNTS,
)
RUN_LOG = schemas.build_schema(
    export_date=DateType(),
    snapshot_date=DateType(),
    previous_snapshot_date=DateType(),
    **dict.fromkeys(LOG_COUNT_COLUMNS, LongType()),
)


def review_orders(
    spark: SparkSession,
    order_lines: str,
    stock: str,
    output: str,
    watchlist: DataFrame,
    history_sheets: str | None = None,
    rules: Rules = DEFAULT_RULES,
    report_format: FileFormat = PARQUET,
    keep_order_book: bool = False,
) -> DataFrame:
    """Review all pending exports, oldest first, and return the run log.

    Under ``output``, a run appends to ``history``, overwrites ``unconfirmed_report``, and adds to
    ``forgotten_preview``, ``quarantine`` and ``run_log``. A run is complete only once it is logged, and
    every earlier step is idempotent, so the job can be interrupted at any point and restarted.

    If any row of an export changes, that export and all later ones are reprocessed. All exports are reprocessed
    when the rules, the watchlist or the initial history change. An export removed from the input keeps its
    results until an earlier one is reprocessed. If the only changes are rows that arrived after the last review,
    only the affected items are matched again. If the files and the category are unchanged, the quarantine, the
    preview and the order book are not rewritten.

    Args:
        order_lines: Path to the raw order lines of all exports. Columns outside the export schema are passed
            through to the history. They may differ between exports if each export has its own folder.
        stock: Path to the raw stock rows of those exports.
        output: Output folder.
        watchlist: Customers flagged for special attention, keyed by ``sold_to_party_text``.
        history_sheets: Path to a wide-format history used to seed the history.
        rules: The category, delivery weekday, both horizons, and whether extra columns distinguish lines.
        keep_order_book: Also persist each export's lines, with their stock and extra columns, as ``order_book``.
    """
    exports = read_exports(spark, order_lines)
    stock_df = read_table(spark, stock, schemas.STOCK)
    history_import = history_sheets and HistoryImport.of_table(
        read_table(spark, history_sheets, schemas.HISTORY_SHEETS)
    )
    store = Store(spark, output)
    history, file_fingerprints = run_concurrently(
        spark,
        lambda: (
            import_history(history_import, store) if history_import else store.history()
        ),
        lambda: export_fingerprints(
            exports.file_digests, stock_df.select("export_date", file_digest())
        ),
    )

    def load_backlog(days: Sequence[date], _scratch: ScratchDir) -> Backlog:
        return Backlog(exports.lines, stock_df, rules).where(
            F.col("export_date").isin(days)
        )

    return _ReviewJob(
        store, history, watchlist, rules, report_format, load_backlog, keep_order_book
    ).catch_up(file_fingerprints)


def review_workbooks(
    spark: SparkSession,
    workbooks: str,
    output: str,
    watchlist: DataFrame,
    history_workbook: str | None = None,
    rules: Rules = DEFAULT_RULES,
    report_format: FileFormat = PARQUET,
    layouts: tuple[SheetLayout, SheetLayout] = EXPORT_SHEETS,
) -> DataFrame:
    """Run the same review as ``review_orders`` on one branch's folder of workbooks, dated by file name.

    Order columns outside the export schema are passed through to the change report.

    Args:
        history_workbook: Path to a wide-format history spreadsheet used to seed the history.
        layouts: The names and header rows of the order and stock sheets.
    """
    store = Store(spark, output)
    sheet_names = [layout.sheet_name for layout in layouts]
    unpacked = UnpackedFiles(
        read_workbook_folder(spark, workbooks), sheet_names, store, "unpacked_exports"
    )
    if unpacked.listed.select("branch_id").distinct().count() > 1:
        raise ValueError(
            f"{workbooks} holds the files of several branches, which need the branch review"
        )
    history_import = history_workbook and read_history_workbooks(
        spark, history_workbook
    )
    history = (
        import_history(history_import, store) if history_import else store.history()
    )
    file_fingerprints = export_fingerprints(
        unpacked.listed.select(
            "export_date", F.xxhash64("digest", F.lit(repr(layouts)))
        )
    )

    def load_backlog(days: Sequence[date], scratch: ScratchDir) -> Backlog:
        date_filter = F.col("export_date").isin(days)
        exports = WorkbookExports.of(
            unpacked.rows_of(unpacked.listed.filter(date_filter)).filter(date_filter),
            scratch,
            layouts,
        )
        store.by_export("quarantine/files").replace_partitions(
            exports.rejected_files, days
        )
        store.by_export("quarantine/sheet_rows").replace_partitions(
            exports.rejected_rows, days
        )
        lines_df, stock_df = exports.as_raw_tables()
        return Backlog(lines_df, scratch.keep(stock_df), rules)

    return _ReviewJob(
        store, history, watchlist, rules, report_format, load_backlog
    ).catch_up(file_fingerprints)


def summarize_exports(backlog: Backlog) -> DataFrame:
    """Return each export's reference dates and counts, from raw lines to reported items, even if it has no valid lines."""
    raw_counts_df = backlog.raw_lines.groupBy("export_date").agg(
        F.count("*").alias("raw_lines")
    )
    totals_df = compute_export_totals(
        roll_up_with_line_counts(backlog.weighted_with_clocks), backlog.rules
    )
    counts_df = raw_counts_df.join(totals_df, "export_date", "left").fillna(0)
    label = snapshot_label(F.col("snapshot_date")).alias("snapshot_label")
    return backlog.clocks.add_to(counts_df).select(
        "export_date",
        "delivery_cutoff",
        "snapshot_date",
        label,
        *counts_df.drop("export_date").columns,
    )


class _ReviewJob:
    """A single execution of the review. ``load_backlog`` returns the backlog for the given export dates."""

    def __init__(
        self,
        store: Store,
        history: History,
        watchlist: DataFrame,
        rules: Rules,
        report_format: FileFormat,
        load_backlog: Callable[[Sequence[date], ScratchDir], Backlog],
        keep_order_book: bool = False,
    ) -> None:
        self._store = store
        self._history = history
        self._watchlist = watchlist
        self._rules = rules
        self._load = load_backlog
        self._log = store.by_export("run_log", schema=RUN_LOG)
        self._keep_book = keep_order_book
        self._report = store.by_export("unconfirmed_report", report_format)
        self._seen_until = self._log.facts.get("seen_until", "")
        self._settings = (
            rules,
            report_format.name,
            keep_order_book,
            watchlist_fingerprint(watchlist),
            history.imported_from,
        )

    def catch_up(self, file_fingerprints: Mapping[date, str]) -> DataFrame:
        """Read exports from the first file or settings change onward, and reprocess from the first whose inputs differ."""
        review_fingerprints = {
            day: fingerprint(self._settings, file_fingerprints[day])
            for day in file_fingerprints
        }
        if candidate_days := self._from_first_change("files", review_fingerprints):
            with ScratchDir(self._store.spark) as scratch:
                backlog = self._load(candidate_days, scratch)
                validation_settings = (
                    self._rules.category,
                    self._keep_book,
                    backlog.raw_lines.dtypes,
                    backlog.raw_stock.dtypes,
                )
                source_fingerprints = {
                    day: fingerprint(validation_settings, file_fingerprints[day])
                    for day in candidate_days
                }
                if is_validated := self._is_checked(source_fingerprints):
                    row_fingerprints, last_arrival = (
                        self._noted_fingerprints(candidate_days),
                        self._seen_until,
                    )
                    backlog.raw_days, backlog.fingerprints = (
                        list(row_fingerprints),
                        row_fingerprints,
                    )
                else:
                    # A persisted order book doubles as the validated copy of the lines.
                    backlog = (
                        backlog
                        if self._keep_book
                        else backlog.classified(scratch, described=candidate_days[-1])
                    )
                    last_arrival, row_fingerprints = (
                        backlog.last_arrival,
                        backlog.fingerprints,
                    )
                input_fingerprints = {
                    day: fingerprint(self._settings, row_fingerprints.get(day))
                    for day in candidate_days
                }
                stale_days = self._from_first_change("inputs", input_fingerprints)
                staged = (
                    self._redo(
                        backlog.of_days(stale_days), stale_days, scratch, is_validated
                    )
                    if stale_days
                    else {}
                )
            partitions = self._log.parts | staged
            for day in candidate_days:
                metadata = {
                    "files": review_fingerprints[day],
                    "inputs": input_fingerprints[day],
                    "source": source_fingerprints[day],
                    "rows": row_fingerprints.get(day),
                }
                partitions[str(day)] = partitions[str(day)] | metadata
            self._log.commit(partitions, seen_until=max(self._seen_until, last_arrival))
        return self._log.read()

    def _from_first_change(
        self, metadata_key: str, fingerprints: Mapping[date, str]
    ) -> list[date]:
        return list(
            dropwhile(
                lambda day: self._log.parts.get(str(day), {}).get(metadata_key)
                == fingerprints[day],
                fingerprints,
            )
        )

    def _is_checked(self, source_fingerprints: Mapping[date, str]) -> bool:
        """Return whether the log ends with exactly these exports, validated from the same files with the same settings."""
        first_day = min(source_fingerprints)
        logged_partitions = {
            day: self._log.parts[str(day)] for day in self._log.days if day >= first_day
        }
        return source_fingerprints == {
            day: "clocks" in part and part["source"]
            for day, part in logged_partitions.items()
        }

    def _noted_fingerprints(self, days: Sequence[date]) -> dict[date, str]:
        return {
            day: row_fingerprint
            for day in days
            if (row_fingerprint := self._log.parts[str(day)]["rows"])
        }

    def _noted_clocks(self, days: Sequence[date]) -> ReferenceDates:
        cutoffs, snapshot_dates = {}, {}
        for day in days:
            if logged_dates := self._log.parts[str(day)]["clocks"]:
                cutoffs[day], snapshot_dates[day] = (
                    iso_date and date.fromisoformat(iso_date)
                    for iso_date in logged_dates
                )
        return ReferenceDates(cutoffs, snapshot_dates)

    def _redo(
        self,
        backlog: Backlog,
        stale_days: Sequence[date],
        scratch: ScratchDir,
        is_validated: bool,
    ) -> dict[str, Partition]:
        """Overwrite the results from the first stale day onward, and return the staged run log partitions.

        If the lines are already validated, results that depend only on them are not rewritten.
        """
        days = sorted(
            {*stale_days, *(day for day in self._log.days if day > stale_days[0])}
        )
        if is_validated:
            backlog.clocks = self._noted_clocks(days)
        self._log.keep_days(day for day in self._log.days if day < days[0])
        if self._keep_book:
            order_book_table = self._store.by_export("order_book")
            if not is_validated:
                order_book_table.replace_partitions(backlog.book, days)
            backlog = backlog.with_book(order_book_table.read(days))
        # Precompute these because several of the concurrent steps depend on them.
        run_concurrently(
            self._store.spark, lambda: backlog.clocks, lambda: backlog.weighted
        )
        steps = [
            lambda: self._track(backlog, days, is_validated),
            lambda: self._publish(backlog, stale_days[-1], scratch),
        ]
        if not is_validated:
            preview_table = self._store.by_export("forgotten_preview")
            steps.append(
                lambda: preview_table.replace_partitions(
                    get_top_forgotten_lines(backlog.weighted_current), days
                )
            )
            steps.append(lambda: quarantine_rows(backlog, self._store, days))
        run_cols, totals_df, *_ = run_concurrently(self._store.spark, *steps)
        log_df = (
            totals_df.withColumns(run_cols)
            .select(RUN_LOG.names)
            .fillna(0, list(LOG_COUNT_COLUMNS))
        )
        staged = self._log.stage_partitions(log_df, stale_days)
        return {
            str(day): staged[str(day)]
            | {"clocks": _format_reference_dates(backlog.clocks, day)}
            for day in stale_days
        }

    def _track(
        self, backlog: Backlog, days: Sequence[date], is_validated: bool
    ) -> dict[str, Column]:
        """Update the history, and return the run log columns for each run's snapshot dates and change counts."""
        # Previously validated files cannot contain new late-arriving rows.
        runs = repair_late_rows(
            backlog,
            [] if is_validated else days,
            self._seen_until,
            self._watchlist,
            self._history,
        )
        if remaining_days := days[len(runs) :]:
            with ChangeTracker(
                backlog.of_days(remaining_days) if runs else backlog,
                self._watchlist,
                self._history,
            ) as tracker:
                runs += filter(None, map(tracker.ensure, remaining_days))
        run_metadata = {
            run.export_date: vars(run) | dict(zip(CHANGE_COUNTS, run.counts))
            for run in runs
        }
        return {
            name: per_export(
                {day: run[name] for day, run in run_metadata.items()},
                RUN_LOG[name].dataType.simpleString(),
            )
            for name in ("snapshot_date", "previous_snapshot_date", *CHANGE_COUNTS)
        }

    def _publish(
        self, backlog: Backlog, last_export_date: date, scratch: ScratchDir
    ) -> DataFrame:
        """Publish only the latest export's report, since it supersedes the others, and return totals for all exports."""
        order_book_df = backlog.weighted_with_clocks
        latest_days = backlog.calendar.days[-1:]
        is_latest = F.col("export_date").isin(latest_days)
        items_df = materialize(
            roll_up_with_line_counts(order_book_df.filter(is_latest))
        )
        if latest_days == [last_export_date]:
            self._replace_report(items_df.filter(is_reported(self._rules)), latest_days)
        elif latest_days:
            # The last export has no valid lines, and the validated copy of the others lacks the report's text columns.
            latest_backlog = Backlog(
                backlog.raw_lines, backlog.raw_stock, self._rules
            ).where(is_latest)
            self._replace_report(latest_backlog.reported, latest_days)
        elif self._report.days != (latest_days := self._log.filled_days[-1:]):
            # A correction has left the published export without valid lines.
            self._replace_report(self._load(latest_days, scratch).reported, latest_days)
        other_totals_df = compute_export_totals(
            roll_up_with_line_counts(order_book_df.filter(~is_latest)), self._rules
        )
        return materialize(
            other_totals_df.union(compute_export_totals(items_df, self._rules))
        )

    def _replace_report(self, reported_df: DataFrame, days: Sequence[date]) -> None:
        self._report.commit(
            self._report.stage_partitions(unconfirmed_report(reported_df), days)
        )


def _format_reference_dates(
    reference_dates: ReferenceDates, day: date
) -> list[str | None]:
    """Serialize an export's cutoff and snapshot date for the run log. The list is empty if it has no valid lines."""
    date_maps = (reference_dates.delivery_cutoffs, reference_dates.snapshot_dates)
    return [dates[day] and str(dates[day]) for dates in date_maps if day in dates]
