"""Track the latest stock level per material from a stream that may contain late and duplicate rows.

Stock levels are held in Spark's state store, with one value per material. Each micro-batch reads and updates only
the materials it contains, regardless of the total state size, and late data is never dropped.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructType

from orderwatch.operators.cleaning import filter_complete_rows
from orderwatch.schemas import build_schema
from orderwatch.storage.folders import Folder
from orderwatch.storage.formats import empty_dataframe
from orderwatch.storage.store import Store
from orderwatch.streaming.batches import (
    append_batch,
    get_checkpoint_location,
    start_foreach_batch,
)

_STOCK_STATE_SCHEMA = build_schema(
    export_date=DateType(), total_stock=DoubleType(), stock_rows=LongType()
)
_STOCK_LEVEL_SCHEMA = StructType(
    [*build_schema(material=StringType()), *_STOCK_STATE_SCHEMA]
)


def latest_stock(store: Store) -> DataFrame:
    """Read the stock levels as of the last committed micro-batch. Safe to call while the query is running."""
    checkpoint = get_checkpoint_location(store, "latest_stock")
    if not any(map(str.isdigit, Folder(store.spark, f"{checkpoint}/commits").names())):
        return empty_dataframe(store.spark, _STOCK_LEVEL_SCHEMA)
    return (
        store.spark.read.format("statestore")
        .load(checkpoint)
        .select("key.material", "value.groupState.*")
    )


def stock_changes(store: Store) -> DataFrame:
    """Read the change log for incremental consumers: every stock level update, with the ``batch_no`` that made it."""
    return store.by_export("stock_changes").read()


def start_latest_stock(
    stock: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``latest_stock``: each material's latest export date, with that export's maximum stock and row count.

    Rows for the stored export date are merged into the state, and rows from older exports are ignored.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            store.by_export("stock_changes"),
            batch_id,
            batch_df.withColumn("batch_no", F.lit(batch_id)),
        )

    valid_df = filter_complete_rows(stock).select(
        "material", "export_date", "total_stock"
    )
    by_material = valid_df.mapInArrow(
        _pre_aggregate_stock, _STOCK_LEVEL_SCHEMA
    ).groupBy("material")
    updates_df = by_material.applyInPandasWithState(
        _upsert_stock_state,
        _STOCK_LEVEL_SCHEMA,
        _STOCK_STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return start_foreach_batch(updates_df, process_batch, store, "latest_stock", every)


def _pre_aggregate_stock(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate before the shuffle so that a skewed material does not send all its rows to one task."""
    for batch in batches:
        grouped = pa.table(batch).group_by(
            ["material", "export_date"], use_threads=False
        )
        aggregated = grouped.aggregate(
            [("total_stock", "max"), ("total_stock", "count")]
        )
        aggregated = aggregated.select(
            ["material", "export_date", "total_stock_max", "total_stock_count"]
        )
        yield from aggregated.rename_columns(_STOCK_LEVEL_SCHEMA.names).to_batches()


def _upsert_stock_state(
    material: tuple[str], arrived: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new rows into a material's state and emit the result if it changed.

    No built-in aggregate can count only the rows of the latest date using fixed-size state.
    """
    latest = previous = state.getOption
    for pdf in arrived:
        for _, export_date, total_stock, row_count in pdf.to_numpy().tolist():
            if latest is None or export_date > latest[0]:
                latest = (export_date, total_stock, row_count)
            elif export_date == latest[0]:
                latest = (
                    export_date,
                    max(total_stock, latest[1]),
                    row_count + latest[2],
                )
    if latest != previous:
        state.update(latest)
        yield pd.DataFrame([(*material, *latest)], columns=_STOCK_LEVEL_SCHEMA.names)


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
