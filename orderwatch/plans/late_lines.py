"""Update the history incrementally as export lines arrive out of order, at a cost that scales with the affected data.

Items are matched independently; the items of an export share only its two reference dates. Unless a late line
changes a reference date, it can therefore affect only its own item, in its export's snapshot and in later ones.
Those items are rematched, and only their buckets are read and written. New exports, changed reference dates and
changed settings require full runs.

Streaming jobs pass new lines to ``track_micro_batch``, where changed stock also requires full runs. Batch jobs, which
receive all rows again, use ``repair_late_rows`` to identify the new ones by arrival time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.operators.cleaning import get_incomplete_rows, item_index
from orderwatch.operators.clocks import ReferenceDates, collect_distinct_dates
from orderwatch.operators.confirmations import is_confirmed, is_current
from orderwatch.operators.digests import aggregate_digests, fingerprint, row_digest
from orderwatch.operators.focus import watchlist_fingerprint
from orderwatch.plans.backlog import Backlog
from orderwatch.plans.touched import AffectedKeys, assign_buckets
from orderwatch.plans.tracking import (
    CHANGE_COLUMN,
    backfill,
    run_input_fingerprint,
    run_rows,
    stage_with_counts,
    get_tracked_lines,
)
from orderwatch.rules import Rules
from orderwatch.session import run_concurrently
from orderwatch.storage.buckets import bucket_count
from orderwatch.storage.history import History, Snapshot
from orderwatch.storage.scratch import ScratchDir
from orderwatch.storage.store import Store


def track_micro_batch(
    batch: Backlog, number: int, watchlist: DataFrame, store: Store
) -> None:
    """Append a micro-batch and update the history to match a backfill of all lines received so far.

    ``batch`` contains the new lines and the stock of all exports. Batch numbers must increase, but replaying the last
    batch is idempotent, even after a failure at any point. Rejected rows are quarantined.
    """
    _MicroBatch(batch, number, watchlist, store).track()


def repair_late_rows(
    backlog: Backlog,
    days: Sequence[date],
    watermark: str,
    watchlist: DataFrame,
    history: History,
) -> list[Snapshot]:
    """Repair the runs of a prefix of ``days`` at item level and return them. The remaining exports need full runs.

    ``days`` lists all exports from the first changed one onwards, and ``watermark`` is the ``last_arrival`` of the last
    completed job. A run is repaired only if the rows up to the watermark match its input fingerprint, so edited,
    deleted and backdated rows are always detected. A late stock row affects the items that order its material.
    """
    runs = _runs_by_export(history)
    days = list(
        takewhile(lambda day: day in runs and day in backlog.fingerprints, days)
    )
    if not (days and watermark):
        return []
    backlog, watchlist_hash = backlog.of_days(days), watchlist_fingerprint(watchlist)
    processed_backlog, late_backlog = backlog.split_at(watermark)
    before_and_after = (processed_backlog.fingerprints, backlog.fingerprints)
    input_fingerprints = {
        day: [
            run_input_fingerprint(fingerprints.get(day), backlog.rules, watchlist_hash)
            for fingerprints in before_and_after
        ]
        for day in days
    }
    if (
        processed_backlog.fingerprints == backlog.fingerprints
        or runs[days[0]].inputs not in input_fingerprints[days[0]]
    ):
        return []

    def get_raw_lines(item_keys: AffectedKeys) -> DataFrame:
        return backlog.of_days(item_keys.days).raw_lines

    stock_affected_df = AffectedKeys(
        late_backlog.stock.select("export_date", "material")
    ).among(processed_backlog.lines)
    repair = _ItemRepair(
        history,
        get_raw_lines,
        backlog.raw_stock,
        watchlist,
        backlog.rules,
        reason=watermark,
    )
    repaired_days = repair.mend_runs(
        days, input_fingerprints, late_backlog.lines.unionByName(stock_affected_df)
    )
    runs = _runs_by_export(history)
    return [runs[day] for day in repaired_days]


class _MicroBatch:
    def __init__(
        self, batch: Backlog, number: int, watchlist: DataFrame, store: Store
    ) -> None:
        self._new = batch
        self._number = number
        self._watchlist = watchlist
        self._store = store
        self._arrived = store.by_export("arrived_lines")
        self._history = store.history()

    def track(self) -> None:
        spark, rules = self._store.spark, self._new.rules
        row_counts, batch_digests = _compute_counts_and_digests(self._new.raw_lines)
        days = sorted(
            day
            for day in {*self._arrived.days, *batch_digests}
            if day >= min(batch_digests, default=date.max)
        )
        stock_df = self._new.raw_stock.filter(F.col("export_date").isin(days))
        line_digests, (_, stock_digests), watchlist_hash, _ = run_concurrently(
            spark,
            lambda: self._keep_lines(row_counts, batch_digests),
            lambda: _compute_counts_and_digests(stock_df),
            lambda: watchlist_fingerprint(self._watchlist),
            self._quarantine_lines,
        )

        # Digests are additive, so an export's fingerprint can be computed without reading its earlier lines.
        new_fingerprints = {
            day: fingerprint(line_digests[day] + stock_digests[day]) for day in days
        }
        old_fingerprints = {
            day: fingerprint(
                line_digests[day] + stock_digests[day] - batch_digests[day]
            )
            for day in days
        }
        input_fingerprints = {
            day: [
                run_input_fingerprint(fingerprints[day], rules, watchlist_hash)
                for fingerprints in (old_fingerprints, new_fingerprints)
            ]
            for day in days
        }
        existing_days = list(
            takewhile(lambda day: line_digests[day] != batch_digests[day], days)
        )

        def update_history() -> None:
            repair = _ItemRepair(
                self._history,
                self._lines_of,
                stock_df,
                self._watchlist,
                rules,
                reason=self._number,
            )
            if backfill_days := days[
                len(
                    repair.mend_runs(existing_days, input_fingerprints, self._new.lines)
                ) :
            ]:
                backlog = Backlog(
                    self._arrived.read(backfill_days),
                    stock_df.filter(F.col("export_date").isin(backfill_days)),
                    rules,
                )
                backlog.raw_days, backlog.fingerprints = backfill_days, {
                    day: new_fingerprints[day] for day in backfill_days
                }
                backfill(backlog, self._watchlist, self._history)

        run_concurrently(
            spark,
            update_history,
            lambda: self._quarantine_stock(
                stock_df, {day: stock_digests[day] for day in days}
            ),
        )

    def _lines_of(self, item_keys: AffectedKeys) -> DataFrame:
        return item_keys.buckets_of(self._arrived)

    def _keep_lines(
        self, row_counts: Mapping[date, int], batch_digests: Mapping[date, int]
    ) -> dict[date, int]:
        """Append the batch's lines and return the cumulative digest of each export."""
        table = self._arrived
        if self._number > table.facts.get("batch_no", -1):
            bucket_counts = {
                day: bucket_count(row_count, self._store.rows_per_bucket)
                for day, row_count in row_counts.items()
            }
            digests = table.facts.get("digests", {})
            digests = digests | {
                str(day): digests.get(str(day), 0) + digest
                for day, digest in batch_digests.items()
            }
            table.append(
                assign_buckets(self._new.raw_lines, item_index(), bucket_counts),
                batch_no=self._number,
                digests=digests,
            )
        return {
            date.fromisoformat(day): digest
            for day, digest in table.facts["digests"].items()
        }

    def _quarantine_lines(self) -> None:
        table = self._store.by_export("quarantine/order_lines")
        if self._number > table.facts.get("batch_no", -1):
            table.append(self._new.rejected, batch_no=self._number)

    def _quarantine_stock(
        self, stock_df: DataFrame, digests: Mapping[date, int]
    ) -> None:
        table = self._store.by_export("quarantine/stock")
        stored_digests = table.facts.get("digests", {})
        if changed_days := [
            day
            for day, digest in digests.items()
            if stored_digests.get(str(day)) != digest
        ]:
            rejected_df = get_incomplete_rows(
                stock_df.filter(F.col("export_date").isin(changed_days))
            )
            table.replace_partitions(
                rejected_df,
                changed_days,
                digests=stored_digests
                | {str(day): digests[day] for day in changed_days},
            )


@dataclass(frozen=True)
class _ItemRepair:
    """Rematches the affected items of stored runs.

    Attributes:
        lines_of: Returns a superset of the given items' raw lines, both old and new.
        reason: Identifies the late rows, so that an interrupted repair can be recognized and resumed.
    """

    history: History
    lines_of: Callable[[AffectedKeys], DataFrame]
    raw_stock: DataFrame
    watchlist: DataFrame
    rules: Rules
    reason: int | str

    def mend_runs(
        self,
        days: Sequence[date],
        input_fingerprints: Mapping[date, Sequence[str]],
        changed_df: DataFrame,
    ) -> list[date]:
        """Repair the items in ``changed_df`` (cleaned lines) for a prefix of ``days``, and return that prefix.

        ``input_fingerprints`` holds each run's expected input fingerprint before and after the change.
        """

        def has_expected_inputs(day: date) -> bool:
            return (
                runs[day].inputs in input_fingerprints[day]
                if day in runs
                else len(set(input_fingerprints[day])) == 1
            )

        runs = _runs_by_export(self.history)
        days = list(takewhile(has_expected_inputs, days))
        if not days:
            return days
        reference_dates = ReferenceDates.of(runs.values())
        created_on = F.col("created_on")
        late_df = reference_dates.add_to(
            changed_df.filter(F.col("export_date").isin(days))
        )
        changes_cutoff = is_confirmed() & (created_on > F.col("delivery_cutoff"))
        invalidated_days = collect_distinct_dates(
            late_df.filter(
                changes_cutoff | (is_current() & (created_on > F.col("snapshot_date")))
            )
        )
        days = list(takewhile(lambda day: day not in invalidated_days, days))
        if not days:
            return days

        affected_export_dates = F.explode(
            F.filter(F.lit(days), lambda day: day >= F.col("export_date"))
        ).alias("export_date")
        item_keys = AffectedKeys(
            late_df.filter(is_current()).select(affected_export_dates, "item_index")
        )
        with ScratchDir(changed_df.sparkSession) as scratch:
            current_df = scratch.keep(
                self._current_lines(item_keys, reference_dates), "export_date"
            )
            # An item that is absent from a later export has no rows to replace there.
            item_keys = AffectedKeys(current_df.select("export_date", "item_index"))
            for index, day in enumerate(days):
                if day in runs and not self._mend(
                    runs[day], input_fingerprints[day][-1], item_keys, current_df
                ):
                    return days[:index]
        return days

    def _current_lines(
        self, item_keys: AffectedKeys, reference_dates: ReferenceDates
    ) -> DataFrame:
        """Return the items' tracked lines, old and new, using the reference dates of the full exports."""
        raw_df = item_keys.among(
            self.lines_of(item_keys).withColumn("item_index", item_index())
        ).drop("item_index")
        stock_df = self.raw_stock.filter(F.col("export_date").isin(item_keys.days))
        backlog = Backlog(
            raw_df,
            AffectedKeys(raw_df.select("export_date", "material")).among(stock_df),
            self.rules,
        )
        backlog.clocks = reference_dates
        return get_tracked_lines(backlog, self.watchlist)

    def _mend(
        self,
        run: Snapshot,
        input_fingerprint: str,
        item_keys: AffectedKeys,
        current_df: DataFrame,
    ) -> bool:
        """Rematch the items, or return False if other items have also changed in the previous snapshot."""
        day, history = run.export_date, self.history
        previous = history.predecessor(day, run.snapshot_date)
        if run.follows(previous):
            if run.inputs == input_fingerprint:
                return True
        elif previous is None or previous.repair_of != fingerprint(
            run.previous_version, self.reason
        ):
            return False

        repaired_run = replace(
            run,
            inputs=input_fingerprint,
            previous_version=previous and previous.version,
            pairs_from=None,
        )
        if day in item_keys.days:
            lines_df = current_df.filter(F.col("export_date") == day)
            num_buckets = run.bucket_count

            def join_stored_rows(snapshot: Snapshot, how: str) -> DataFrame:
                """Join stored rows to the item keys, co-partitioning the keys so the stored rows are never shuffled."""
                stored_df = history.read_buckets(
                    snapshot, item_keys.folders(snapshot.folders, day)
                )
                keys_df = lines_df[["item_index"]]
                if snapshot.bucket_count == 1:
                    keys_df = keys_df.distinct()
                else:
                    keys_df = (
                        keys_df.repartition(snapshot.bucket_count, "item_index")
                        .distinct()
                        .hint("shuffle_hash")
                    )
                return stored_df.join(
                    keys_df.withColumn(CHANGE_COLUMN, F.lit(-1)), "item_index", how
                )

            previous_df = previous and join_stored_rows(previous, "left_semi")
            new_df = run_rows(
                lines_df, previous_df, self.rules, (previous or run).bucket_count
            ).withColumn(CHANGE_COLUMN, F.lit(1))
            old_df = join_stored_rows(run, "left").withColumn(
                CHANGE_COLUMN, F.coalesce(CHANGE_COLUMN, F.lit(0))
            )
            if num_buckets == 1:
                combined_df = new_df.unionByName(old_df, allowMissingColumns=True).hint(
                    "rebalance"
                )
            else:
                combined_df = new_df.repartition(num_buckets, "item_index").unionByName(
                    old_df, allowMissingColumns=True
                )
            unaffected_folders = set(run.folders).difference(
                item_keys.folders(run.folders, day)
            )
            repaired_run = replace(
                repaired_run,
                folders=tuple(unaffected_folders),
                repair_of=fingerprint(run.version, self.reason),
            )
            repaired_run = stage_with_counts(
                history, repaired_run, combined_df, num_buckets
            )
        history.set_run(day, repaired_run)
        return True


def _runs_by_export(history: History) -> dict[date, Snapshot]:
    return {run.export_date: run for run in history.snapshots if run.export_date}


def _compute_counts_and_digests(df: DataFrame) -> tuple[Counter[date], Counter[date]]:
    export_stats = (
        df.groupBy("export_date")
        .agg(F.count("*"), aggregate_digests(row_digest(df.columns)))
        .collect()
    )
    return Counter({day: row_count for day, row_count, _ in export_stats}), Counter(
        {day: int(digest) for day, _, digest in export_stats}
    )
