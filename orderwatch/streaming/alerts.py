"""Streaming alerts, raised as soon as their input rows arrive. Each micro-batch writes only new or withdrawn alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderwatch.operators.cleaning import clean_lines, filter_complete_rows
from orderwatch.operators.confirmations import is_confirmed
from orderwatch.operators.focus import is_waiting_for_goods
from orderwatch.operators.partitioning import skew_join
from orderwatch.plans.touched import AffectedKeys, compute_bucket_counts, assign_buckets
from orderwatch.rules import DEFAULT_RULES, Rules
from orderwatch.storage.scratch import materialize
from orderwatch.storage.store import Store
from orderwatch.streaming.batches import append_batch, start_foreach_batch

_MATERIAL_KEYS = ["export_date", "material"]
_LINE_COLUMNS = (
    "export_date",
    "item_index",
    "material",
    "requested_date",
    "confirmed_date",
    "confirmed_quantity",
)
_STOCK_COLUMNS = (*_MATERIAL_KEYS, "total_stock")
_ALERT_COLUMNS = (*_LINE_COLUMNS, "total_stock")
_SLIP_COLUMNS = (
    "export_date",
    "item_index",
    "previous_export",
    "previous_date",
    "confirmed_date",
    "slip_days",
    "slip_number",
)


def availability_alerts(store: Store) -> DataFrame:
    return store.by_export("availability_alerts").read()


def start_availability_alerts(
    lines: DataFrame,
    stock: DataFrame,
    store: Store,
    rules: Rules = DEFAULT_RULES,
    max_hours_apart: int = 14 * 24,
    every: str | None = None,
) -> StreamingQuery:
    """Append to ``availability_alerts`` exactly once when an undelivered overdue line and its stock have both arrived.

    Rows from either stream may arrive first, out of order and arbitrarily late. The few qualifying lines and the
    positive stock rows are buffered in a table partitioned by export date and bucketed by material. Each micro-batch
    joins only its own rows, with each other and with the buffered rows, and appends the alerts not yet stored.
    A native stream-stream join would keep all rows in state indefinitely and send all rows of a hot key to one task.

    Args:
        max_hours_apart: The maximum time between receiving a line and a stock row for the pair to raise an alert.
    """
    overdue_lines = clean_lines(lines, rules).filter(
        (F.col("delivery_quantity") == 0) & is_waiting_for_goods(rules)
    )
    available_stock = filter_complete_rows(stock).filter(F.col("total_stock") > 0)
    combined_stream = overdue_lines.select(
        *_LINE_COLUMNS, F.col("received_at").alias("line_time")
    ).unionByName(
        available_stock.select(
            *_STOCK_COLUMNS, F.col("received_at").alias("stock_time")
        ),
        allowMissingColumns=True,
    )
    is_within_window = (
        F.abs(F.timestamp_diff("MICROSECOND", "line_time", "stock_time"))
        <= max_hours_apart * 3_600_000_000
    )

    def join_lines_to_stock(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        lines_df = left_df.select(*_LINE_COLUMNS, "line_time").dropna(
            subset="line_time"
        )
        stock_df = right_df.select(*_STOCK_COLUMNS, "stock_time").dropna(
            subset="stock_time"
        )
        return (
            skew_join(lines_df, stock_df, _MATERIAL_KEYS)
            .filter(is_within_window)
            .select(*_ALERT_COLUMNS)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(batch_df.distinct())
        buffer_table = store.by_export("alert_halves", schema=new_df.schema)
        alerts_table = store.by_export(
            "availability_alerts", schema=new_df.select(*_ALERT_COLUMNS).schema
        )
        affected_keys = AffectedKeys(new_df.select(_MATERIAL_KEYS))
        buffered_df = affected_keys.among(affected_keys.buckets_of(buffer_table))
        matched_df = (
            join_lines_to_stock(new_df, new_df.unionByName(buffered_df))
            .union(join_lines_to_stock(buffered_df, new_df))
            .distinct()
        )
        new_alerts = skew_join(
            matched_df,
            affected_keys.among(affected_keys.buckets_of(alerts_table)),
            _ALERT_COLUMNS,
            "left_anti",
        )

        bucket_counts = compute_bucket_counts(
            new_df.select("export_date"), store.rows_per_bucket
        )
        for table, df in ((alerts_table, new_alerts), (buffer_table, new_df)):
            append_batch(table, batch_id, assign_buckets(df, "material", bucket_counts))

    return start_foreach_batch(
        combined_stream, process_batch, store, "availability_alerts", every
    )


def read_slip_alert_log(store: Store) -> DataFrame:
    """Read all alerts with their ``batch_no``. An alert invalidated by late lines is logged again as ``withdrawn``."""
    return store.by_export("slip_alerts").read()


def slip_alerts(store: Store) -> DataFrame:
    """Read the slip alerts whose latest log entry is not a withdrawal."""
    latest_df = (
        read_slip_alert_log(store)
        .groupBy(*_SLIP_COLUMNS)
        .agg(F.max_by("withdrawn", "batch_no").alias("withdrawn"))
    )
    return latest_df.filter("NOT withdrawn").drop("withdrawn")


def start_slip_alerts(
    lines: DataFrame,
    store: Store,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Append to ``slip_alerts`` whenever an item's promised completion date moves later.

    Spark's state store holds one value per item: the distinct dates promised in each export. State therefore grows
    with the number of dates, not lines. Each micro-batch emits only the items it updates. An item's state is retained
    however many exports omit it, and late lines correct the alerts for their own export and for later ones.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = _get_slip_alert_changes(batch_df).withColumn(
            "batch_no", F.lit(batch_id)
        )
        append_batch(store.by_export("slip_alerts"), batch_id, changes_df)

    # The timestamp is constant within a micro-batch and across replays, so it separates new entries from stored ones.
    confirmed_lines = (
        clean_lines(lines, rules)
        .filter(is_confirmed())
        .withColumn("batch_time", F.current_timestamp())
    )
    promises_agg = F.collect_set(
        F.struct("export_date", "confirmed_date", "batch_time")
    ).alias("promises")
    items_df = (
        confirmed_lines.groupBy("item_index")
        .agg(promises_agg)
        .withColumn("now", F.current_timestamp())
    )
    return start_foreach_batch(items_df, process_batch, store, "slip_alerts", every)


def _get_slip_alert_changes(items_df: DataFrame) -> DataFrame:
    """Compute alerts with and without this micro-batch's entries, and return those that are new or withdrawn."""
    is_former_flags = F.when(
        F.col("batch_time") == F.col("now"), F.lit([False])
    ).otherwise(F.lit([False, True]))
    entries_df = items_df.repartition("item_index").select(
        "item_index", "now", F.inline("promises")
    )
    promises = entries_df.withColumn("is_former", F.explode(is_former_flags)).groupBy(
        "item_index", "is_former", "export_date"
    )
    promises = promises.agg(F.max("confirmed_date").alias("confirmed_date"))

    item_window = Window.partitionBy("item_index", "is_former").orderBy("export_date")
    lag_columns = {"previous_export": "export_date", "previous_date": "confirmed_date"}
    lagged_df = promises.withColumns(
        {name: F.lag(column).over(item_window) for name, column in lag_columns.items()}
    )
    slips_df = lagged_df.withColumn(
        "slip_days", F.datediff("confirmed_date", "previous_date")
    ).filter("slip_days > 0")
    alerts = slips_df.withColumn(
        "slip_number", F.row_number().over(item_window)
    ).groupBy(*_SLIP_COLUMNS)
    alerts = alerts.agg(
        F.count("*").alias("states"), F.bool_or("is_former").alias("withdrawn")
    )
    return alerts.filter("states = 1").drop("states")
