"""Running aggregates and top-N rows over ordered groups of any size.

A window function processes each group in a single task. To avoid that, groups are range-partitioned
into consecutive blocks. Each block is accumulated independently and then combined with the totals of
the preceding blocks, so the group-wide window only sees one row per block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.storage.scratch import materialize

BLOCK_COLUMN = "_block"


def assign_range_blocks(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add ``BLOCK``, cutting the groups into ranges of about one partition each.

    The cuts come from a sample, so the result is stored: every reader must see the same blocks.
    """
    return materialize(
        df.repartitionByRange(*group_keys, *order_by).withColumn(
            BLOCK_COLUMN, F.spark_partition_id()
        )
    )


def accumulate_over_blocks(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str | Column],
    sums: Mapping[str, Column] | None = None,
    peaks: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running ``sums`` and running maxima (``peaks``), each up to and including the current row.

    ``BLOCK_COLUMN`` must be non-decreasing in each group's sort order, and the group keys must not be null.
    """
    sums, peaks = sums or {}, peaks or {}
    aggs = {name: (F.sum, expr) for name, expr in sums.items()}
    aggs |= {name: (F.max, expr) for name, expr in peaks.items()}
    block_keys = [*group_keys, BLOCK_COLUMN]

    block_totals = df.groupBy(*block_keys).agg(
        *[agg_fn(expr).alias(name) for name, (agg_fn, expr) in aggs.items()]
    )
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = [
        agg_fn(name).over(preceding_window).alias(name)
        for name, (agg_fn, _) in aggs.items()
    ]
    block_offsets = block_totals.select(
        *block_keys, F.struct(*offset_cols).alias("_start")
    )

    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_aggs = df.withColumns(
        {
            name: agg_fn(expr).over(running_window)
            for name, (agg_fn, expr) in aggs.items()
        }
    )
    running_cols = {
        name: F.col(name) + F.coalesce(F.col("_start")[name], F.lit(0)) for name in sums
    }
    running_cols |= {name: F.greatest(name, F.col("_start")[name]) for name in peaks}
    return (
        partial_aggs.join(block_offsets, block_keys)
        .withColumns(running_cols)
        .drop("_start", BLOCK_COLUMN)
    )


def with_running_aggregates(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str | Column],
    sums: Mapping[str, Column] | None = None,
    peaks: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Assign range blocks, then add running aggregates with ``accumulate_over_blocks``."""
    return accumulate_over_blocks(
        assign_range_blocks(df, group_keys, order_by), group_keys, order_by, sums, peaks
    )


def top_n_with_group_total(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    total: Column,
) -> DataFrame:
    """Return the top ``n`` rows per group with their rank (``place``) and the group-wide aggregate ``total``.

    Spark pushes the limit down to each input partition, so only a few rows per partition are shuffled. An
    aggregate over the same window would prevent that, so the total is computed separately and joined.
    """
    df = materialize(df)
    return top_n_per_group(df, group_keys, order_by, n).join(
        df.groupBy(*group_keys).agg(total), list(group_keys)
    )


def top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
