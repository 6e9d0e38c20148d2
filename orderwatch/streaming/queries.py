"""Query wrappers that run each streaming job over all available input in a temporary store and return the result."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderwatch.plans.live_report import live_report
from orderwatch.plans.loading import import_history
from orderwatch.schemas import CHANGE_REPORT
from orderwatch.sources.parquet import DataFolder
from orderwatch.storage.store import Store
from orderwatch.streaming import alerts, orders, stock, workbooks


def stream_confirmation_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots produced by matching each incoming export against the stored history."""
    source = DataFolder(spark, data_dir)
    store = Store.temporary(spark)
    import_history(source.read("history_sheets"), store)
    lines = source.stream("order_lines")
    read_stock = partial(source.read, "stock")
    orders.start_tracking(
        lines, read_stock, source.read("watchlist"), store
    ).awaitTermination()
    return store.history().read_runs().select(CHANGE_REPORT.names)


def stream_unconfirmed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unconfirmed report, built incrementally from the stream of order lines."""
    source = DataFolder(spark, data_dir)
    store = Store.temporary(spark)
    orders.start_live_report(
        source.stream("order_lines"), partial(source.read, "stock"), store
    ).awaitTermination()
    return live_report(store).read().drop("item_index")


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, incomplete and undated row counts per export and arrival hour."""
    store = Store.temporary(spark)
    orders.start_arrival_monitor(
        DataFolder(spark, data_dir).stream("order_lines"), store
    ).awaitTermination()
    return orders.arrival_counts(store).read()


def stream_overdue_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for overdue lines whose material is in stock, by joining the order line and stock streams."""
    source = DataFolder(spark, data_dir)
    store = Store.temporary(spark)
    alerts.start_availability_alerts(
        source.stream("order_lines"), source.stream("stock"), store
    ).awaitTermination()
    return alerts.availability_alerts(store)


def stream_slip_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each time an item's promised completion date moved later."""
    store = Store.temporary(spark)
    alerts.start_slip_alerts(
        DataFolder(spark, data_dir).stream("order_lines"), store
    ).awaitTermination()
    return alerts.slip_alerts(store)


def stream_latest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known stock level for each material."""
    store = Store.temporary(spark)
    stock.start_latest_stock(
        DataFolder(spark, data_dir).stream("stock"), store
    ).awaitTermination()
    return stock.latest_stock(store)


def stream_workbook_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines from the latest valid workbook for each branch and day."""
    store = Store.temporary(spark)
    workbooks.start_workbook_intake(
        DataFolder(spark, data_dir).stream("export_workbooks"), store
    ).awaitTermination()
    return workbooks.read_branch_orders(store)
