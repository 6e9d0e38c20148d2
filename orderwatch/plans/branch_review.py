"""The order review for many branches, from their workbooks to their reports.

Branches share only the watchlist. All that exported on one day are reviewed by the same Spark jobs,
with ``branch_id`` in every key, so the number of jobs follows the calendar and not the branches.

Every table is partitioned by day and by a bucket of branches, of which a day has as many as its rows call
for. Redoing a branch reads and writes only its own buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderwatch.operators.book import order_book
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
from orderwatch.operators.confirmations import current_lines, get_top_forgotten_lines
from orderwatch.operators.digests import (
    aggregate_digests,
    export_fingerprints,
    fingerprint,
)
from orderwatch.operators.focus import mark_watched, watchlist_fingerprint
from orderwatch.operators.items import (
    REPORT_COLUMNS,
    roll_up_with_line_counts,
    compute_export_totals,
    is_reported,
)
from orderwatch.operators.partitioning import skew_join
from orderwatch.operators.wide_history import REPORT_ORDER
from orderwatch.plans.branch_histories import ImportedHistories
from orderwatch.plans.loading import find_changed_keys
from orderwatch.plans.review import LOG_COUNT_COLUMNS
from orderwatch.plans.touched import BucketCounts, AffectedKeys, compute_bucket_counts
from orderwatch.plans.unpacking import UnpackedFiles
from orderwatch.plans.wide_sheets import build_history_sheet_rows
from orderwatch.rules import DEFAULT_RULES, Rules
from orderwatch.schemas import CHANGE_REPORT, EXTRAS, WORKBOOKS
from orderwatch.session import run_concurrently
from orderwatch.sources.sheets import EXPORT_SHEETS, SheetLayout
from orderwatch.sources.workbooks import BRANCH_EXPORT, WorkbookExports
from orderwatch.storage.scratch import ScratchDir, materialize
from orderwatch.storage.store import Store
from orderwatch.storage.workbook_sink import MAX_SHEET_ROWS

_SCOPE = ("branch_id",)
_SNAPSHOT_KEY = ("branch_id", "snapshot_date")
_HISTORY_SCHEMA = StructType([*CHANGE_REPORT, WORKBOOKS["branch_id"], EXTRAS])
_RUN_COLUMNS = (
    *BRANCH_EXPORT,
    "workbook_id",
    "snapshot_date",
    "previous_snapshot_date",
)


@dataclass(frozen=True)
class _StaleExports:
    """The ``exports``, by date and branch, whose results must be made again or withdrawn.

    ``inputs`` has what the results of every export should rest on, and ``inputs_by_day`` a fingerprint of that.
    The numbers of buckets are those for tables with a row ``per_export`` and for those with rows ``per_line``.
    """

    exports: AffectedKeys
    inputs: DataFrame
    inputs_by_day: Mapping[date, str]
    per_export: BucketCounts
    per_line: BucketCounts = field(default_factory=dict)


class BranchReview:
    """The stored reports, histories and run log of all branches, each partitioned by export date.

    Histories start empty, or from the workbooks that ``imported`` has taken in.

    Args:
        layouts: The names and header rows of the order and the stock sheet.
    """

    def __init__(
        self,
        store: Store,
        rules: Rules = DEFAULT_RULES,
        layouts: tuple[SheetLayout, SheetLayout] = EXPORT_SHEETS,
    ) -> None:
        self._store = store
        self._rules = rules
        self._layouts = layouts
        self._log = store.by_export("run_log")
        self._history = store.by_export("history", schema=_HISTORY_SCHEMA)
        self._done = store.by_export("reviewed_inputs")
        self.imported = ImportedHistories(store)

    def run_log(self) -> DataFrame:
        return self._log.read()

    def reports(self) -> DataFrame:
        """Each branch's unconfirmed report: that of its latest run, even if it is empty."""
        return self._of_latest_runs(
            self._store.by_export("unconfirmed_report").read(), "branch_id"
        )

    def histories(self) -> DataFrame:
        """The snapshots that runs wrote. Of a branch's runs with the same snapshot date, the latest counts."""
        return self._of_latest_runs(self._history.read(), *_SNAPSHOT_KEY)

    def run_snapshots(self) -> DataFrame:
        """The branches and snapshot dates of ``histories``."""
        return self.run_log().select(*_SNAPSHOT_KEY).dropna().distinct()

    def stored_trails(self) -> DataFrame:
        """Every row of every history, whose ``origin`` is 'run', or 'sheet' if it was imported and not replaced."""
        sheets = skew_join(
            self.imported.read(), self.run_snapshots(), _SNAPSHOT_KEY, "left_anti"
        )
        runs = self.histories().select(
            *_SNAPSHOT_KEY, F.lit("run").alias("origin"), "item_index", "trail"
        )
        return runs.union(
            sheets.select(*_SNAPSHOT_KEY, F.lit("sheet"), "item_index", "trail")
        )

    def write_workbooks(self, sheet_capacity: int = MAX_SHEET_ROWS) -> str:
        """Write each branch's history workbook with the sheets of its runs added, and return their folder."""
        shelf = self._store.shelf("history_workbooks")
        name = F.format_string("history_%d.xlsx", "branch_id")
        originals = (
            self.imported.original_sheets().withColumn("_file", name)
            if self.imported.exist
            else None
        )
        rows = build_history_sheet_rows(
            self.histories().withColumn("_file", name).drop("branch_id"), originals
        )
        shelf.replace_sheets(rows, REPORT_ORDER, sheet_capacity)
        return shelf.current()

    def review(self, files: DataFrame, watchlist: DataFrame) -> DataFrame:
        """Bring the results in line with the workbooks, and return the run log.

        A branch's export is the last file of that day whose order and stock sheets are both accepted. The
        store notes which files, imported history and settings each export's results rest on. The job redoes
        only a changed branch, from its first changed day, and unpacks only files that it hasn't seen.
        """
        sheet_names = [layout.sheet_name for layout in self._layouts]
        unpacked = UnpackedFiles(files, sheet_names, self._store, "unpacked_exports")
        if self._done.exists:
            outdated = self._outdate(unpacked.listed, watchlist)
            if not outdated.exports.days and self._log.exists:
                return self.run_log()
            cells = unpacked.rows_of(outdated.exports.among(unpacked.listed))
        else:
            steps = lambda: self._outdate(unpacked.listed, watchlist), unpacked.rows_of
            outdated, cells = run_concurrently(self._store.spark, *steps)

        touched = outdated.exports
        with ScratchDir(self._store.spark) as scratch:
            exports = WorkbookExports.of(
                cells.filter(F.col("export_date").isin(touched.days)),
                scratch,
                self._layouts,
            )
            exports = replace(exports, orders=scratch.keep(exports.orders))
            runs, book = self._runs_and_book(exports, watchlist, outdated, scratch)
            all_lines = book.select("export_date").union(
                self._history.read(touched.days).select("export_date")
            )
            outdated = replace(
                outdated,
                per_line=compute_bucket_counts(all_lines, self._store.rows_per_bucket),
            )
            totals, done, *_ = run_concurrently(
                self._store.spark,
                lambda: self._publish(book, outdated),
                lambda: touched.stage(
                    self._done, touched.among(outdated.inputs), outdated.per_export
                ),
                lambda: self._track(book, runs, outdated),
                lambda: self._set_aside(exports, book, outdated),
            )
            touched.replace(
                self._log, self._log_rows(runs, totals, touched), outdated.per_export
            )
        self._done.commit(self._done.parts | done)
        return self.run_log()

    def _outdate(self, files: DataFrame, watchlist: DataFrame) -> _StaleExports:
        """Find the exports whose inputs have changed, and mark them so that they stay outdated if the job stops."""
        exports = inputs = materialize(self._inputs(files, watchlist))
        if self._done.exists:
            exports = materialize(
                find_changed_keys(inputs, self._done.read(), BRANCH_EXPORT, "inputs")
            )
        touched = AffectedKeys(exports.select("export_date", "branch_id"))
        counts = compute_bucket_counts(
            inputs.select("export_date"), self._store.rows_per_bucket
        )
        if touched.days:
            touched.replace(
                self._done,
                exports.withColumn("inputs", F.lit(None).cast("bigint")),
                counts,
            )
        return _StaleExports(
            touched,
            inputs,
            export_fingerprints(inputs.select("export_date", "inputs")),
            counts,
        )

    def _inputs(self, files: DataFrame, watchlist: DataFrame) -> DataFrame:
        """Per branch and export date, a hash of the settings, its imported history and its files up to that day."""
        digests = files.select(*BRANCH_EXPORT, "digest")
        digests = digests.unionByName(
            self.imported.read().select(*BRANCH_EXPORT, "digest").distinct()
        )
        days = digests.groupBy(*BRANCH_EXPORT).agg(
            aggregate_digests(F.col("digest")).alias("digest")
        )
        so_far = aggregate_digests(F.col("digest")).over(
            Window.partitionBy("branch_id").orderBy("export_date")
        )
        settings = fingerprint(
            self._rules, self._layouts, watchlist_fingerprint(watchlist)
        )
        return days.select(
            *BRANCH_EXPORT, F.xxhash64(F.lit(settings), so_far).alias("inputs")
        ).dropna()

    def _runs_and_book(
        self,
        exports: WorkbookExports,
        watchlist: DataFrame,
        outdated: _StaleExports,
        scratch: ScratchDir,
    ) -> tuple[DataFrame, DataFrame]:
        lines = filter_and_key_orders(
            exports.orders.drop("workbook_id", "row_no"), self._rules
        )
        runs = exports.used.join(
            compute_reference_dates(lines, _SCOPE), list(BRANCH_EXPORT), "left"
        )
        runs = scratch.keep(self._with_previous(runs, outdated))
        book = skew_join(order_book(lines, exports.stock, _SCOPE), runs, BRANCH_EXPORT)
        return runs, scratch.keep(mark_watched(book, watchlist), "export_date")

    def _with_previous(self, runs: DataFrame, outdated: _StaleExports) -> DataFrame:
        """Name the snapshot of the same branch that each run compares with. An imported one has no export.

        That follows from the dates alone, and a branch has at most one run and one sheet per calendar day.
        """
        stored = self.imported.read().select(*BRANCH_EXPORT, "snapshot_date").distinct()
        if self._log.exists:
            stored = stored.union(
                outdated.exports.all_but(self.run_log()).select(stored.columns)
            )
        runs = runs.unionByName(stored, allowMissingColumns=True)
        before = (
            Window.partitionBy("branch_id")
            .orderBy("export_date")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        earlier = F.collect_list(F.struct("snapshot_date", "export_date")).over(before)
        previous = F.array_max(
            F.filter(
                "earlier", lambda run: run["snapshot_date"] < F.col("snapshot_date")
            )
        )
        links = {
            "previous_snapshot_date": previous["snapshot_date"],
            "previous_export": previous["export_date"],
        }
        return (
            runs.withColumn("earlier", earlier)
            .dropna(subset="workbook_id")
            .withColumns(links)
            .drop("earlier")
        )

    def _track(self, book: DataFrame, runs: DataFrame, outdated: _StaleExports) -> None:
        current = current_lines(book)
        is_first = F.col("previous_snapshot_date").isNull()
        seeds = build_initial_report(
            select_tracked_columns(current.filter(is_first), *_SCOPE, EXTRAS.name),
            _SCOPE,
            self._rules,
        )
        followers = select_tracked_columns(
            current.filter(~is_first), *_SCOPE, EXTRAS.name
        )
        linked_days = (
            runs.filter(~is_first)
            .select("export_date", "previous_export")
            .distinct()
            .collect()
        )

        for day in outdated.exports.days:
            inputs = outdated.inputs_by_day.get(day, "no files")
            if self._history.rests_on(day, inputs):
                continue
            on_day = F.col("export_date") == day
            rows = seeds.filter(on_day)
            if sources := [
                previous for export_date, previous in linked_days if export_date == day
            ]:
                previous = self._previous_rows(
                    runs.filter(on_day), sources, outdated.exports, day
                )
                rows = rows.unionByName(
                    change_report(
                        followers.filter(on_day), previous, _SCOPE, self._rules
                    )
                )
            (part,) = outdated.exports.stage(
                self._history, rows, outdated.per_line, [day]
            ).values()
            self._history.commit(
                self._history.parts | {str(day): part | {"inputs": inputs}}
            )

    def _previous_rows(
        self,
        runs: DataFrame,
        sources: Sequence[date | None],
        touched: AffectedKeys,
        day: date,
    ) -> DataFrame:
        stored = touched.buckets_of(self._history, filter(None, sources), keys_of=day)
        if None in sources:
            sheets = touched.buckets_of(
                self.imported.table, self.imported.table.days, keys_of=day
            )
            stored = stored.unionByName(sheets, allowMissingColumns=True)
        imported = F.lit(date(1970, 1, 1))
        wanted = runs.select(
            "branch_id",
            "previous_snapshot_date",
            F.coalesce("previous_export", imported),
        )
        stored = stored.withColumn("export_date", F.coalesce("export_date", imported))
        return skew_join(
            stored,
            wanted.toDF(*_SNAPSHOT_KEY, "export_date"),
            [*_SNAPSHOT_KEY, "export_date"],
            "left_semi",
        )

    def _publish(self, book: DataFrame, outdated: _StaleExports) -> DataFrame:
        """Replace the unconfirmed reports, and return each export's totals from the same roll-up."""
        table = self._store.by_export("unconfirmed_report")
        items = materialize(roll_up_with_line_counts(book, _SCOPE))
        reported = items.filter(is_reported(self._rules)).select(
            "export_date", *_SCOPE, *REPORT_COLUMNS
        )
        outdated.exports.replace(
            table, reported, outdated.per_line, order=[*_SCOPE, item_index()]
        )
        return compute_export_totals(items, self._rules, _SCOPE)

    def _set_aside(
        self, exports: WorkbookExports, book: DataFrame, outdated: _StaleExports
    ) -> None:
        others = get_invalid_rows(
            exports.orders, not_an_order=category_mismatch_checks(self._rules)
        )
        tables = {
            "forgotten_preview": get_top_forgotten_lines(
                current_lines(book), scope=_SCOPE
            ),
            "quarantine/files": exports.rejected_files,
            "quarantine/sheet_rows": exports.rejected_rows,
            "quarantine/order_lines": others,
        }
        for name, rows in tables.items():
            outdated.exports.replace(
                self._store.by_export(name), rows, outdated.per_line
            )

    def _log_rows(
        self, runs: DataFrame, totals: DataFrame, touched: AffectedKeys
    ) -> DataFrame:
        export = list(BRANCH_EXPORT)
        changes = (
            touched.buckets_of(self._history)
            .groupBy(export)
            .agg(*change_count_aggregates())
        )
        counted = runs.join(totals, export, "left").join(changes, export, "left")
        return counted.select(*_RUN_COLUMNS, *LOG_COUNT_COLUMNS).fillna(
            0, list(LOG_COUNT_COLUMNS)
        )

    def _of_latest_runs(self, rows: DataFrame, *group: str) -> DataFrame:
        latest = (
            self.run_log()
            .groupBy(*group)
            .agg(F.max("export_date").alias("export_date"))
        )
        return skew_join(rows, latest, BRANCH_EXPORT, "left_semi")
