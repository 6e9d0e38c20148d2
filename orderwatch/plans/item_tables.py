"""Item-level tables that are updated incrementally with each export.

Pending exports are merged in batches: the stored and new rows are grouped by item and the result overwrites the
table. The table metadata records a fingerprint of every merged export, so no export is counted twice.

Rows that arrive after their export was merged affect only their own items, which are recomputed and unioned with
the remaining stored rows. A late export, a changed delivery cutoff or an edited row can affect any item, so these
trigger a full rebuild.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.operators.cleaning import item_index
from orderwatch.operators.clocks import Calendar
from orderwatch.operators.partitioning import broadcast_if_small, skew_join
from orderwatch.plans.backlog import Backlog
from orderwatch.storage.scratch import ScratchDir
from orderwatch.storage.store import Store
from orderwatch.storage.tables import Table

EXPORTS_PER_MERGE = 5

_LATEST_VALUE_COLUMNS = (
    "sold_to_party",
    "material",
    "requested_date",
    "confirmed_date",
    "order_quantity",
    "delivery_quantity",
    "not_confirmed",
)

# Takes the incoming rows in the table's schema, the stored rows, and a calendar that starts with the
# last previously merged export. Returns the updated table contents.
_MergeFunction = Callable[[DataFrame, DataFrame, Calendar], DataFrame]


def update_item_states(
    backlog: Backlog, store: Store, exports_per_merge: int = EXPORTS_PER_MERGE
) -> DataFrame:
    """Upsert the latest values of each item and return the table, which has one row per item ever seen.

    An item is closed on the date of the first export that no longer contains it, and reopened if it reappears.
    """
    return _ItemTableUpdate(
        store.table("item_states"), _build_item_occurrences, _merge_states
    ).update(backlog, exports_per_merge)


def update_promise_versions(
    backlog: Backlog, store: Store, exports_per_merge: int = EXPORTS_PER_MERGE
) -> DataFrame:
    """Update the version history (SCD Type 2) of each item's delivery schedule and return the table.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is the first export in
    which the item's distinct current tokens differ or it has none.
    """
    return _ItemTableUpdate(
        store.table("promise_versions"), _build_schedule_versions, _merge_versions
    ).update(backlog, exports_per_merge)


def get_promises_as_of(versions_df: DataFrame, day: date) -> DataFrame:
    """Return the schedule version of each item that was valid on the given date."""
    return versions_df.filter(
        (F.col("valid_from") <= day)
        & (F.col("valid_to").isNull() | (F.col("valid_to") > day))
    )


class _ItemTableUpdate:
    """A single table update. ``build_rows`` returns a backlog's rows in the table's schema, plus ``export_date``."""

    def __init__(
        self,
        table: Table,
        build_rows: Callable[[Backlog], DataFrame],
        merge_fn: _MergeFunction,
    ) -> None:
        self._table = table
        self._rows_of = build_rows
        self._merge = merge_fn
        self._merged, self._cutoffs = (
            {
                date.fromisoformat(day): value
                for day, value in table.facts.get(metadata_key, {}).items()
            }
            for metadata_key in ("exports", "cutoffs")
        )
        self._seen_until = table.facts.get("seen_until", "")

    def update(self, backlog: Backlog, exports_per_merge: int) -> DataFrame:
        last_arrival = backlog.last_arrival
        fingerprints = backlog.fingerprints
        past_days = [
            day for day in fingerprints if day <= max(self._merged, default=date.min)
        ]
        if any(self._merged.get(day) != fingerprints[day] for day in past_days):
            if missing_days := sorted(self._merged.keys() - fingerprints.keys()):
                raise ValueError(
                    f"these exports must be merged again, but aren't given: {', '.join(map(str, missing_days))}"
                )
            if self._lacks_only_late_rows(merged_backlog := backlog.of_days(past_days)):
                self._redo_late_items(merged_backlog, last_arrival)
            else:
                self._merged, self._cutoffs, past_days = {}, {}, []
        self._add_exports(
            backlog.of_days(fingerprints.keys() - past_days),
            exports_per_merge,
            last_arrival,
        )
        return self._table.read()

    def _add_exports(
        self, pending_backlog: Backlog, size: int, last_arrival: str
    ) -> None:
        pending_df = self._rows_of(pending_backlog)
        stored_df = (
            self._table.read()
            if self._merged
            else pending_df.drop("export_date").limit(0)
        )
        for days in batched(pending_backlog.calendar.days, size):
            calendar = Calendar(
                [max(self._merged, default=days[0] - timedelta(1)), *days]
            )
            batch_df = pending_df.filter(F.col("export_date").isin(*days)).drop(
                "export_date"
            )
            self._replace(
                self._merge(batch_df, stored_df, calendar),
                pending_backlog,
                days[-1],
                last_arrival,
            )
            stored_df = self._table.read()
        if not self._merged:
            self._replace(stored_df, pending_backlog, date.min, last_arrival)

    def _lacks_only_late_rows(self, merged_backlog: Backlog) -> bool:
        """Check that previously processed rows are unchanged and that late rows change no delivery cutoff."""
        if not self._seen_until:
            return False
        processed_backlog, _ = merged_backlog.split_at(self._seen_until)
        return (
            processed_backlog.fingerprints == self._merged
            and _cutoffs(merged_backlog) == self._cutoffs
        )

    def _redo_late_items(self, merged_backlog: Backlog, last_arrival: str) -> None:
        _, late_backlog = merged_backlog.split_at(self._seen_until)
        items_df = _get_late_items(merged_backlog, late_backlog)
        days = merged_backlog.calendar.days
        lines_df = skew_join(
            merged_backlog.raw_lines.withColumn("item_index", item_index()),
            items_df,
            ["item_index"],
            "left_semi",
        )
        with ScratchDir(merged_backlog.spark) as scratch:
            affected_backlog = Backlog(
                scratch.keep(lines_df.drop("item_index")),
                merged_backlog.raw_stock,
                merged_backlog.rules,
            )
            affected_backlog.clocks, affected_backlog.repeats = (
                merged_backlog.clocks,
                merged_backlog.repeats,
            )
            affected_df = self._rows_of(affected_backlog).drop("export_date")
            recomputed_df = self._merge(
                affected_df,
                affected_df.limit(0),
                Calendar([days[0] - timedelta(1), *days]),
            )
            unaffected_df = skew_join(
                self._table.read(), items_df, ["item_index"], "left_anti"
            )
            self._replace(
                recomputed_df.unionByName(unaffected_df),
                merged_backlog,
                days[-1],
                last_arrival,
            )

    def _replace(
        self, rows: DataFrame, source: Backlog, last_day: date, last_arrival: str
    ) -> None:
        """Overwrite the table and record the exports of ``source`` up to and including ``last_day`` as merged."""
        self._merged |= {
            day: fingerprint
            for day, fingerprint in source.fingerprints.items()
            if day <= last_day
        }
        self._cutoffs |= {
            day: cutoff for day, cutoff in _cutoffs(source).items() if day <= last_day
        }
        self._table.overwrite(
            rows,
            exports={
                str(day): fingerprint for day, fingerprint in self._merged.items()
            },
            cutoffs={str(day): cutoff for day, cutoff in self._cutoffs.items()},
            seen_until=max(self._seen_until, last_arrival),
        )


def _cutoffs(backlog: Backlog) -> dict[date, str]:
    return {day: str(cutoff) for day, cutoff in backlog.clocks.delivery_cutoffs.items()}


def _get_late_items(backlog: Backlog, late_backlog: Backlog) -> DataFrame:
    """Return items that have late lines, or whose lines fan out because a late stock row duplicates a material."""
    join_keys = ["export_date", "material"]
    duplicate_keys_df = skew_join(
        late_backlog.stock.select(join_keys), backlog.repeats, join_keys, "left_semi"
    ).distinct()
    fanout_lines_df = skew_join(
        backlog.raw_lines, broadcast_if_small(duplicate_keys_df), join_keys, "left_semi"
    )
    return broadcast_if_small(
        late_backlog.lines.select("item_index")
        .union(fanout_lines_df.select(item_index()))
        .distinct()
    )


def _build_item_occurrences(backlog: Backlog) -> DataFrame:
    return backlog.items.select(
        "export_date",
        "item_index",
        F.col("export_date").alias("first_export"),
        F.col("export_date").alias("last_export"),
        F.lit(1).cast("bigint").alias("exports_seen"),
        F.lit(None).cast("date").alias("closed_on"),
        *_LATEST_VALUE_COLUMNS,
    )


def _build_schedule_versions(backlog: Backlog) -> DataFrame:
    tokens_df = backlog.weighted_current.groupBy("export_date", "item_index").agg(
        F.collect_set("token").alias("tokens")
    )
    return tokens_df.select(
        "export_date",
        "item_index",
        F.lit(None).cast("int").alias("version"),
        F.array_join(F.sort_array("tokens"), ";").alias("schedule"),
        F.col("export_date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(1).cast("bigint").alias("export_count"),
    )


def _merge_states(
    sightings: DataFrame, stored: DataFrame, calendar: Calendar
) -> DataFrame:
    merged_df = (
        sightings.unionByName(stored)
        .groupBy("item_index")
        .agg(
            F.min("first_export").alias("first_export"),
            F.max("last_export").alias("export_date"),
            F.sum("exports_seen").alias("exports_seen"),
            F.max_by("closed_on", "last_export").alias("closed_on"),
            F.max_by(F.struct(*_LATEST_VALUE_COLUMNS), "last_export").alias("latest"),
        )
    )
    return merged_df.select(
        "item_index",
        "first_export",
        F.col("export_date").alias("last_export"),
        "exports_seen",
        F.coalesce("closed_on", calendar.next_export()).alias("closed_on"),
        "latest.*",
    )


def _merge_versions(
    schedules: DataFrame, stored: DataFrame, calendar: Calendar
) -> DataFrame:
    """Append per-export intervals to each item's latest version, merging adjacent ones with the same schedule."""
    latest_version = F.max_by(F.struct(*stored.drop("item_index").columns), "version")
    latest_df = (
        stored.groupBy("item_index")
        .agg(latest_version.alias("newest"))
        .select("item_index", "newest.*")
    )
    latest_df = latest_df.withColumns(
        {
            "was_closed": F.col("valid_to").isNotNull(),
            "valid_to": F.coalesce("valid_to", F.lit(calendar.days[1])),
        }
    )
    new_df = schedules.withColumn("export_date", F.col("valid_from"))
    new_df = new_df.withColumns(
        {"was_closed": F.lit(False), "valid_to": calendar.next_export()}
    ).drop("export_date")

    item_window = Window.partitionBy("item_index").orderBy("valid_from")
    is_adjacent = F.lag("valid_to").over(item_window) == F.col("valid_from")
    is_same_version = is_adjacent & (
        F.lag("schedule").over(item_window) == F.col("schedule")
    )
    intervals_df = latest_df.unionByName(new_df).withColumn(
        "step", F.coalesce("version", F.when(is_same_version, 0).otherwise(1))
    )
    versioned_df = intervals_df.withColumn(
        "version", F.sum("step").over(item_window).cast("int")
    ).filter(~F.col("was_closed"))
    merged_df = versioned_df.groupBy("item_index", "version", "schedule").agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", "valid_from").alias("valid_to"),
        F.sum("export_count").alias("export_count"),
    )
    return merged_df.unionByName(stored.dropna(subset="valid_to"))
