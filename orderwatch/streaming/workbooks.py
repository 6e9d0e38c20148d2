"""Ingest export workbooks as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderwatch.operators.clocks import collect_distinct_dates
from orderwatch.operators.partitioning import skew_join
from orderwatch.plans.touched import AffectedKeys, compute_bucket_counts
from orderwatch.schemas import EXTRAS
from orderwatch.session import run_concurrently
from orderwatch.sources.sheets import ORDER_SHEET, SheetLayout
from orderwatch.sources.workbooks import load_sheet, newest_files
from orderwatch.storage.scratch import ScratchDir, materialize
from orderwatch.storage.store import Store
from orderwatch.streaming.batches import append_batch, start_foreach_batch


def read_branch_orders(store: Store) -> DataFrame:
    """Read the order lines from the active file for each branch and day."""
    return store.by_export("branch_orders").read()


def start_workbook_intake(
    files: DataFrame,
    store: Store,
    layout: SheetLayout = ORDER_SHEET,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``branch_orders`` table: the lines of the most recently received valid file per branch and day.

    Files may arrive in any order. A newer file fully replaces the previous one, rewriting only that branch's
    bucket in the day's partition. Rejected files are quarantined and never replace existing data.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        active_files_table = store.by_export("files_in_use")
        export_dates = collect_distinct_dates(batch_df)
        with ScratchDir(store.spark) as scratch_dir:
            orders = load_sheet(batch_df, scratch_dir, layout)
            stored_files = (
                active_files_table.read(export_dates)
                if active_files_table.exists
                else newest_files(orders.files).limit(0)
            )
            latest_files = materialize(
                newest_files(
                    orders.files.select(stored_files.columns).union(stored_files)
                )
            )
            new_files = latest_files.join(
                stored_files.select("workbook_id"), "workbook_id", "left_anti"
            )
            new_lines = skew_join(
                orders.rows.drop(EXTRAS.name), new_files, ["workbook_id"], "left_semi"
            )

            def replace_branch_orders() -> None:
                table = store.by_export("branch_orders", schema=new_lines.schema)
                affected_keys = AffectedKeys(
                    new_files.select("export_date", "branch_id")
                )
                all_line_dates = orders.row_days.union(
                    table.read(affected_keys.days).select("export_date")
                )
                affected_keys.replace(
                    table,
                    new_lines,
                    compute_bucket_counts(all_line_dates, store.rows_per_bucket),
                )

            run_concurrently(
                store.spark,
                replace_branch_orders,
                lambda: append_batch(
                    store.by_export("quarantine/intake_files"),
                    batch_id,
                    orders.rejected_files,
                ),
                lambda: append_batch(
                    store.by_export("quarantine/intake_rows"),
                    batch_id,
                    orders.rejected_rows,
                ),
            )
            active_files_table.replace_partitions(latest_files, export_dates)

    return start_foreach_batch(files, process_batch, store, "workbook_intake", every)
