"""Create a Spark session with the project's default settings and run jobs on it concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # With document-sized rows, the default Arrow buffers of a few Python tasks exceed a small executor's memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Avoid recompiling the same generated classes in jobs that repeat one plan per export.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Spark allows re-registering a data source, but registration is not thread-safe.
_REGISTRATION_LOCK = Lock()


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the value passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("orderwatch").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def register_data_source(spark: SparkSession, source: type[DataSource]) -> str:
    """Register a Python data source with the session and return the name to pass to ``format``."""
    # Spark resolves Python data sources in the calling thread's active session, whichever session reads or writes.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    with _REGISTRATION_LOCK:
        spark.dataSource.register(source)
    return source.name()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently, so that small jobs use the cores that a large one leaves idle.

    Returns the results in submission order. If a job fails, its exception is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
