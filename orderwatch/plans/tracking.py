"""Track changes to delivery promises across exports.

Each run reads the previous run's snapshot, so exports are processed sequentially, with the items of each
export processed in parallel. Snapshots are committed individually, so an interrupted job loses at most one.
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import ExitStack
from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from orderwatch.functions.cells import named
from orderwatch.operators.book import row_weight, get_extra_columns
from orderwatch.operators.changes import (
    CHANGE_COUNTS,
    change_count_aggregates,
    change_report,
    build_initial_report,
    select_tracked_columns,
)
from orderwatch.operators.digests import fingerprint
from orderwatch.operators.focus import (
    mark_watched,
    recompute_tags,
    watchlist_fingerprint,
)
from orderwatch.plans.backlog import Backlog
from orderwatch.plans.restatement import diff_row_counts
from orderwatch.rules import Rules
from orderwatch.schemas import CHANGE_REPORT
from orderwatch.session import run_concurrently
from orderwatch.storage.history import (
    History,
    Snapshot,
    get_active_snapshots,
    get_latest_snapshot_before,
)
from orderwatch.storage.scratch import ScratchDir

# Whether a row is inserted into a snapshot (1), rewritten unchanged (0) or deleted (-1).
CHANGE_COLUMN = "_change"


class ChangeTracker(ExitStack):
    """Runs change tracking over a backlog's exports. Use it as a context manager to clean up its scratch data.

    No snapshot is stored for an export without current lines.
    """

    def __init__(
        self, backlog: Backlog, watchlist: DataFrame, history: History
    ) -> None:
        super().__init__()
        self._backlog = backlog
        self._watchlist = watchlist
        self._history = history
        reference_dates, row_fingerprints, watchlist_hash = run_concurrently(
            backlog.spark,
            lambda: backlog.clocks,
            lambda: backlog.fingerprints,
            lambda: watchlist_fingerprint(watchlist),
        )
        self._snapshot_dates = reference_dates.snapshot_dates
        self._cutoffs = reference_dates.delivery_cutoffs
        self._inputs = {
            day: run_input_fingerprint(
                row_fingerprints[day], backlog.rules, watchlist_hash
            )
            for day in row_fingerprints
        }
        self._sizes: dict[date, int] = {}

    def run(self, export_date: date) -> Snapshot | None:
        """Compare an export with the latest earlier snapshot currently stored, and store the result.

        Rerunning an export replaces its snapshot. Later snapshots are left unchanged.
        """
        snapshot_date = self._snapshot_dates.get(export_date)
        if snapshot_date is None:
            return None
        run = self._stage(
            export_date,
            get_latest_snapshot_before(self._history.snapshots, snapshot_date),
        )
        self._history.append(run)
        return run

    def ensure(self, export_date: date) -> Snapshot | None:
        """Ensure an export has the snapshot it would get if each export were run once, in full and in date order.

        A stored snapshot is reused if it was built from the same rows, rules and watchlist, and the correct
        predecessor. Calling this for all exports, oldest first, therefore resumes an interrupted job and
        recomputes only the stale runs. If a stale run's line matches are still valid, they are reused and only
        its flags and tags are recomputed.
        """
        run, snapshots = None, self._history.snapshots
        if snapshot_date := self._snapshot_dates.get(export_date):
            previous = self._history.predecessor(export_date, snapshot_date)
            run_key = (export_date, self._inputs[export_date])
            reusable = [
                s
                for s in snapshots
                if (s.export_date, s.inputs) == run_key and s.follows(previous)
            ]
            run = reusable[0] if reusable else self._redo(export_date, previous)
        self._history.set_run(export_date, run)
        return run

    def catch_up(self) -> None:
        """Call ``ensure`` for every export in the backlog."""
        self._history.restore_export_order()
        for export_date in self._backlog.raw_days:
            self.ensure(export_date)

    def _redo(self, day: date, previous: Snapshot | None) -> Snapshot:
        run = self._empty_run(day, previous)
        reusable_snapshot = next(
            (s for s in self._history.snapshots if s.pairs_from == run.pairs_from), None
        )
        if reusable_snapshot is None:
            return self._stage(day, previous)
        extra_cols = map(named, get_extra_columns(self._backlog.lines))
        stored_df = self._history.read([reusable_snapshot]).select(
            *CHANGE_REPORT.names, *extra_cols
        )
        retagged_df = recompute_tags(stored_df, self._watchlist, self._backlog.rules)
        return stage_with_counts(
            self._history,
            run,
            retagged_df.withColumn(CHANGE_COLUMN, F.lit(1)),
            reusable_snapshot.bucket_count,
        )

    def _empty_run(self, day: date, previous: Snapshot | None) -> Snapshot:
        backlog = self._backlog
        rules = self._backlog.rules
        match_inputs = (
            day,
            backlog.fingerprints[day],
            backlog.raw_lines.dtypes,
            rules.category,
            rules.extras_tell_apart,
        )
        run = Snapshot(
            (),
            self._snapshot_dates[day],
            day,
            self._cutoffs[day],
            self._inputs[day],
            counts=(0, 0, 0),
        )
        return replace(
            run,
            previous_snapshot_date=previous and previous.snapshot_date,
            previous_version=previous and previous.version,
            pairs_from=fingerprint(
                match_inputs, previous and (previous.pairs_from or previous.version)
            ),
        )

    def _stage(self, day: date, previous: Snapshot | None) -> Snapshot:
        current_df = self._current.filter(F.col("export_date") == day)
        rules = self._backlog.rules
        run = self._empty_run(day, previous)
        num_buckets = self._history.bucket_count(self._sizes[day])
        if previous is None:
            snapshot_df = run_rows(
                (
                    current_df.repartition(num_buckets, "item_index")
                    if num_buckets > 1
                    else current_df
                ),
                None,
                rules,
            )
        else:
            snapshot_df = run_rows(
                current_df,
                self._history.read_by_item(previous),
                rules,
                previous.bucket_count,
            )
        return stage_with_counts(
            self._history,
            run,
            snapshot_df.withColumn(CHANGE_COLUMN, F.lit(1)),
            num_buckets,
        )

    @cached_property
    def _current(self) -> DataFrame:
        """The current lines of all exports, computed in one pass and partitioned so that each run reads only its own.

        Row counts per export are collected during the write and used to size each snapshot.
        """
        observation = Observation()
        days = self._snapshot_dates
        count_exprs = [
            F.count_if(F.col("export_date") == day).alias(str(day)) for day in days
        ]
        current_df = get_tracked_lines(self._backlog, self._watchlist).observe(
            observation, *count_exprs
        )
        stored_df = self.enter_context(ScratchDir(self._backlog.spark)).keep(
            current_df, "export_date"
        )
        self._sizes = {
            date.fromisoformat(day): count for day, count in observation.get.items()
        }
        return stored_df


def run_input_fingerprint(export_fingerprint: str, rules: Rules, watchlist: str) -> str:
    """Combine the rules with the export and watchlist fingerprints into one fingerprint of a run's inputs."""
    return fingerprint(export_fingerprint, rules, watchlist)


def get_tracked_lines(backlog: Backlog, watchlist: DataFrame) -> DataFrame:
    """Return the current lines in the schema that ``run_rows`` expects."""
    promises_df = backlog.promises
    flagged_df = mark_watched(promises_df, watchlist).withColumn(
        "_copies", row_weight(promises_df)
    )
    return select_tracked_columns(
        flagged_df, "_copies", *get_extra_columns(backlog.lines)
    )


def run_rows(
    current: DataFrame, previous: DataFrame | None, rules: Rules, buckets: int = 1
) -> DataFrame:
    """Build the snapshot rows for some or all items of an export, or the initial report if ``previous`` is None."""
    if previous is None:
        exploded_df = current.withColumn(
            "_copies", F.explode(F.sequence(F.lit(1), "_copies"))
        )
        return build_initial_report(exploded_df.drop("_copies"), rules=rules)
    return change_report(
        current.drop("_copies"), previous, rules=rules, buckets=buckets
    )


def stage_with_counts(
    history: History, run: Snapshot, rows: DataFrame, buckets: int
) -> Snapshot:
    """Stage rows tagged with ``CHANGE_COLUMN`` as additional folders of a run, counting them during the write."""
    observation = Observation()
    output_df = (
        rows.observe(observation, *change_count_aggregates(F.col(CHANGE_COLUMN)))
        .filter(F.col(CHANGE_COLUMN) >= 0)
        .drop(CHANGE_COLUMN)
    )
    folders = history.stage_rows(output_df, run.snapshot_date, buckets)
    counts = tuple(
        count + observation.get[name] for count, name in zip(run.counts, CHANGE_COUNTS)
    )
    return replace(run, folders=tuple(sorted(run.folders + folders)), counts=counts)


def run_exports(backlog: Backlog, watchlist: DataFrame, history: History) -> None:
    """Run every export in the backlog, oldest first, including those that were already processed."""
    with ChangeTracker(backlog, watchlist, history) as tracker:
        for export_date in backlog.clocks.calendar.days:
            tracker.run(export_date)


def seed_history(backlog: Backlog, watchlist: DataFrame, history: History) -> None:
    """Initialize a missing or empty history from the earliest export. Does nothing if it already has snapshots."""
    if not history.snapshots:
        run_exports(backlog.earliest(), watchlist, history)


def backfill(backlog: Backlog, watchlist: DataFrame, history: History) -> None:
    """Bring the history up to date with the exports, computing only the missing or stale runs."""
    with ChangeTracker(backlog, watchlist, history) as tracker:
        tracker.catch_up()


def get_arrival_order(raw_lines_df: DataFrame) -> list[date]:
    """Return the export dates sorted by their earliest ``received_at``."""
    arrivals = (
        raw_lines_df.groupBy("export_date")
        .agg(F.min("received_at").alias("arrived"))
        .collect()
    )
    return [
        row.export_date
        for row in sorted(arrivals, key=lambda row: (row.arrived, row.export_date))
    ]


def find_late_exports(history: History) -> list[date]:
    """Return the exports processed after a newer one, which was therefore compared with the wrong snapshot."""
    late_dates, max_date = [], date.min
    for export_date in dict.fromkeys(
        run.export_date for run in history.snapshots if run.export_date
    ):
        if export_date < max_date:
            late_dates.append(export_date)
        max_date = max(max_date, export_date)
    return late_dates


def find_changed_findings(history: History, before: Iterable[Snapshot]) -> DataFrame:
    """Return the findings whose row count differs between an earlier state of the history and the current one."""
    old_runs, new_runs = (
        {run for run in get_active_snapshots(state) if run.export_date}
        for state in (before, history.snapshots)
    )
    finding_cols = ["snapshot_date", "item_index", "token", "previous_token", "focus"]
    return diff_row_counts(
        history.read(old_runs - new_runs).select(finding_cols),
        history.read(new_runs - old_runs).select(finding_cols),
    )
