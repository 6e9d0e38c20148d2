"""Incrementally update reports and history from a stream of order lines.

Stock is a static input. It is reloaded for every micro-batch, because a DataFrame only sees the files that existed
when it was created.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderwatch.functions.dates import NO_DATE
from orderwatch.operators.cleaning import is_complete
from orderwatch.operators.clocks import collect_distinct_dates
from orderwatch.plans.backlog import Backlog
from orderwatch.plans.late_lines import track_micro_batch
from orderwatch.plans.live_report import update_live_report
from orderwatch.rules import DEFAULT_RULES, Rules
from orderwatch.storage.scratch import materialize
from orderwatch.storage.store import Store
from orderwatch.storage.tables import Table
from orderwatch.streaming.batches import start_foreach_batch, merge_batch

_HOURLY_KEYS = ["export_date", "received_date", "received_hour"]


def start_tracking(
    lines: DataFrame,
    read_stock: Callable[[], DataFrame],
    watchlist: DataFrame,
    store: Store,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Match each incoming export against the stored history and add it to the history.

    A snapshot is always built from all lines of its export, so received lines are retained. Late lines cause only
    the affected items to be rematched; see ``plans.late_lines``. The history records its runs, so a replayed
    micro-batch does not repeat them.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        track_micro_batch(
            Backlog(batch_df, read_stock(), rules), batch_id, watchlist, store
        )

    return start_foreach_batch(lines, process_batch, store, "tracking", every)


def start_live_report(
    lines: DataFrame,
    read_stock: Callable[[], DataFrame],
    store: Store,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``live_report`` table (the unconfirmed report) as lines arrive in any order.

    Late lines are never dropped, so every item's totals must be retained. They are stored in a table rather than in
    executor memory, and each micro-batch aggregates only the affected items; see ``plans.live_report``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        update_live_report(Backlog(batch_df, read_stock(), rules), batch_id, store)

    return start_foreach_batch(lines, process_batch, store, "live_report", every)


def arrival_counts(store: Store) -> Table:
    return store.by_export("arrival_counts")


def start_arrival_monitor(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``arrival_counts`` table: total, incomplete and undated row counts per export and arrival hour.

    The state is only one row per export and hour, so no watermark is needed and no rows are dropped.
    """
    arrival_columns = {
        "received_date": F.to_date("received_at"),
        "received_hour": F.hour("received_at"),
    }
    hourly_counts = (
        lines.withColumns(arrival_columns)
        .groupBy(_HOURLY_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~is_complete(lines)).alias("incomplete_rows"),
            F.count_if(F.col("confirmed_date") == NO_DATE).alias("undated_rows"),
        )
        .withColumn("late", F.col("received_date") > F.col("export_date"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark only commits the aggregation state once the batch is consumed, so materialize even a replayed batch.
        batch_df = materialize(batch_df)
        merge_batch(
            arrival_counts(store),
            batch_id,
            batch_df,
            collect_distinct_dates(batch_df),
            get_latest_counts,
        )

    def get_latest_counts(df: DataFrame) -> DataFrame:
        """Return the latest counts per export and hour. Counts never decrease, so the maximum is the latest."""
        return df.groupBy(_HOURLY_KEYS).agg(
            *[F.max(name).alias(name) for name in df.drop(*_HOURLY_KEYS).columns]
        )

    return start_foreach_batch(
        hourly_counts, process_batch, store, "arrival_counts", every
    )
