"""Update the unconfirmed report incrementally as lines arrive, writing only what they change.

An item's totals can be merged from partial aggregates over any partitioning of its lines. Each micro-batch therefore
appends the totals of its own lines, bucketed by item, and only the items it contains are reaggregated. The report
uses the same bucketing, and a bucket is rewritten only if one of its rows is inserted, updated or deleted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from orderwatch.operators.items import REPORT_COLUMNS, is_reported, merge_rollups
from orderwatch.plans.backlog import Backlog
from orderwatch.plans.touched import BucketCounts, AffectedKeys, assign_buckets
from orderwatch.rules import Rules
from orderwatch.storage.buckets import bucket_count
from orderwatch.storage.scratch import ScratchDir
from orderwatch.storage.store import Store
from orderwatch.storage.tables import Partition, Table

_ITEM_KEY = ("export_date", "item_index")


def live_report(store: Store) -> Table:
    return store.by_export("live_report")


def update_live_report(batch: Backlog, batch_id: int, store: Store) -> None:
    """Apply a micro-batch so that the ``live_report`` table is the unconfirmed report of all lines received so far.

    ``batch`` contains the new lines and the stock of all exports. Batch IDs must increase, but replaying the last
    batch is idempotent, even after a failure at any point.
    """
    totals_table = store.by_export("live_items")
    report_table = live_report(store)
    row_counts = dict(batch.raw_lines.groupBy("export_date").count().collect())
    batch.raw_days = sorted(row_counts)
    bucket_counts = _append_item_totals(
        totals_table,
        batch.of_days(row_counts),
        row_counts,
        batch_id,
        store.rows_per_bucket,
    )

    existing_days = set(report_table.days)
    staged_partitions = {}
    if (
        new_days := sorted(row_counts.keys() - existing_days)
    ) or not report_table.exists:
        # An export's first batch produces one row per item, so there is nothing to merge or compare.
        report_df = _select_report_rows(totals_table.read(new_days), batch.rules)
        staged_partitions |= report_table.stage_partitions(
            assign_buckets(report_df, "item_index", bucket_counts), new_days
        )
    if late_days := row_counts.keys() & existing_days:
        staged_partitions |= _stage_changes(
            report_table, totals_table, batch.of_days(late_days), bucket_counts
        )
    if staged_partitions or not report_table.exists:
        report_table.commit(report_table.parts | staged_partitions)


def _append_item_totals(
    totals_table: Table,
    batch: Backlog,
    row_counts: Mapping[date, int],
    batch_id: int,
    rows_per_bucket: int,
) -> BucketCounts:
    """Append the batch's item totals and return bucket counts sized for each export's cumulative line count."""
    cumulative_counts = Counter(totals_table.facts.get("lines", {}))
    is_first_attempt = batch_id > totals_table.facts.get("batch_no", -1)
    if is_first_attempt:
        cumulative_counts.update(
            {str(day): row_count for day, row_count in row_counts.items()}
        )
    bucket_counts = {
        day: bucket_count(cumulative_counts[str(day)], rows_per_bucket)
        for day in row_counts
    }
    if is_first_attempt:
        totals_table.append(
            assign_buckets(batch.items, "item_index", bucket_counts),
            batch_no=batch_id,
            lines=cumulative_counts,
        )
    return bucket_counts


def _stage_changes(
    report_table: Table,
    totals_table: Table,
    late_backlog: Backlog,
    bucket_counts: BucketCounts,
) -> dict[str, Partition]:
    """Stage and return new partitions for the exports whose report rows are changed by the late lines."""
    item_keys = AffectedKeys(late_backlog.lines.select(*_ITEM_KEY))
    with ScratchDir(late_backlog.spark) as scratch:
        recomputed_df = scratch.keep(
            _select_report_rows(
                merge_rollups(item_keys.among(item_keys.buckets_of(totals_table))),
                late_backlog.rules,
            )
        )
        combined_df = recomputed_df.unionByName(
            item_keys.among(item_keys.buckets_of(report_table))
        )
        changed_keys = AffectedKeys(
            combined_df.groupBy(combined_df.columns)
            .count()
            .filter("count = 1")
            .select(*_ITEM_KEY)
        )
        return (
            changed_keys.stage(
                report_table, changed_keys.among(recomputed_df), bucket_counts
            )
            if changed_keys.days
            else {}
        )


def _select_report_rows(items_df: DataFrame, rules: Rules) -> DataFrame:
    return items_df.filter(is_reported(rules)).select(*_ITEM_KEY, *REPORT_COLUMNS)
