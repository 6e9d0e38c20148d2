"""Helpers to start queries checkpointed in the job's store and write their micro-batches to partitioned tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderwatch.storage.store import Store
from orderwatch.storage.tables import PartitionKey, Table


def get_checkpoint_location(store: Store, name: str) -> str:
    return store.location(f"checkpoints/{name}")


def start_foreach_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    store: Store,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query with a trigger ``interval`` such as '5 minutes'. Without one, process available data and stop."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", get_checkpoint_location(store, name)
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.outputMode("update").foreachBatch(batch_fn).start()


def append_batch(table: Table, batch_id: int, batch_df: DataFrame) -> None:
    """Append a micro-batch as new files. A replayed batch writes nothing to the table."""
    if batch_id > table.facts.get("batch_no", -1):
        table.append(batch_df, batch_no=batch_id)
    else:
        # Spark only commits a micro-batch's state once the batch is consumed.
        batch_df.write.format("noop").mode("append").save()


def merge_batch(
    table: Table,
    batch_id: int,
    batch_df: DataFrame,
    partition_keys: Sequence[PartitionKey],
    merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Merge a micro-batch into the affected partitions without reading any others. A replayed batch is skipped.

    If any of the partitions already exist, ``merge_fn`` receives the new and existing rows and returns those to keep.
    """
    if batch_id > table.facts.get("batch_no", -1):
        if any(str(key) in table.parts for key in partition_keys):
            batch_df = merge_fn(batch_df.unionByName(table.read(partition_keys)))
        table.replace_partitions(batch_df, partition_keys, batch_no=batch_id)
