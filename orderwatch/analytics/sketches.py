"""Approximate aggregations using fixed-size, mergeable sketches to avoid shuffling the input rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.operators.book import count_lines
from orderwatch.operators.clocks import Calendar, collect_distinct_dates
from orderwatch.operators.confirmations import is_confirmed
from orderwatch.operators.focus import delay_days
from orderwatch.rules import DEFAULT_RULES, Rules
from orderwatch.storage.scratch import materialize
from orderwatch.storage.tables import Table

# Sketches of 2**14 entries have a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
_MAX_ITEMS_TRACKED = 4096
_MERGE_GROUPS = 64
_DISTINCT_COUNT_COLUMNS = {
    "item_count": "item_index",
    "customer_count": "sold_to_party",
    "material_count": "material",
}


def write_hll_sketches(
    order_book: DataFrame, table: Table, export_dates: Sequence[date] = ()
) -> None:
    """Write HyperLogLog sketches of unconfirmed lines per export and product line, preserving other exports.

    ``order_book`` must contain complete exports. Their partitions are overwritten, so reprocessing an export picks
    up late-arriving rows. Include its date in ``export_dates`` if it may no longer have any valid lines.
    """
    is_unconfirmed = ~is_confirmed()
    sketches = order_book.groupBy("export_date", "pl").agg(
        count_lines(order_book, is_unconfirmed).alias("line_count"),
        *[
            F.hll_sketch_agg(
                F.when(is_unconfirmed, F.xxhash64(key)), _HLL_LG_CONFIG_K
            ).alias(name)
            for name, key in _DISTINCT_COUNT_COLUMNS.items()
        ],
    )
    table.replace_partitions(sketches, export_dates)


def estimate_cumulative_distinct_counts(
    sketches: DataFrame, calendar: Calendar
) -> DataFrame:
    """Estimate cumulative distinct items, customers and materials on unconfirmed lines per export and product line."""
    window = Window.partitionBy("pl").orderBy("export_date")
    running_totals = sketches.filter("line_count > 0").select(
        F.col("export_date").alias("since"),
        F.lead("export_date").over(window).alias("until"),
        "pl",
        F.sum("line_count").over(window).alias("line_count"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name).over(window)).alias(name)
            for name in _DISTINCT_COUNT_COLUMNS
        ],
    )
    valid_from = F.col("since")
    valid_to = F.col("until")
    export_dates = F.filter(
        calendar.as_array(),
        lambda day: (day >= valid_from) & (valid_to.isNull() | (day < valid_to)),
    )
    return running_totals.select(
        F.explode(export_dates).alias("export_date"),
        "pl",
        "line_count",
        *_DISTINCT_COUNT_COLUMNS,
    )


def compute_delay_quantiles(
    current_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the median, 90th and 99th percentile of delay per export and product line.

    Delays are whole days, so a histogram is as compact as a sketch and gives exact results.
    """
    group_cols = ["export_date", "pl"]
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    histogram = current_lines.groupBy(
        *group_cols, delay_days(rules).alias("delay")
    ).agg(count_lines(current_lines).alias("lines"))
    window = Window.partitionBy(group_cols)
    histogram = histogram.withColumn(
        "share_so_far",
        F.sum("lines").over(window.orderBy("delay")) / F.sum("lines").over(window),
    )
    return histogram.groupBy(group_cols).agg(
        F.sum("lines").alias("line_count"),
        *[
            F.min(F.when(F.col("share_so_far") >= quantile, F.col("delay"))).alias(name)
            for name, quantile in quantiles.items()
        ],
    )


def find_unconfirmed_heavy_hitters(
    lines: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Find materials and customers with an estimated share of at least ``min_share`` of all unconfirmed lines.

    Counts come from frequent-items sketches, with an error below 0.1% of the unconfirmed line count. The sketches
    are merged in two stages, so no single task receives one from every input partition.
    """
    unpivoted = lines.filter(~is_confirmed()).unpivot(
        [], ["material", "sold_to_party"], "dimension", "value"
    )
    partial_sketches = (
        unpivoted.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("dimension", "merge_group")
        .agg(
            F.count("*").alias("lines"),
            F.expr(f"approx_top_k_accumulate(value, {_MAX_ITEMS_TRACKED})").alias(
                "sketch"
            ),
        )
    )
    merged_sketches = partial_sketches.groupBy("dimension").agg(
        F.sum("lines").alias("total_lines"),
        F.expr(f"approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED})").alias("sketch"),
    )
    frequent_items = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {_MAX_ITEMS_TRACKED})")
    ).alias("value", "line_count")
    counts = merged_sketches.select("dimension", frequent_items, "total_lines")
    return counts.filter(F.col("line_count") >= min_share * F.col("total_lines"))


def estimate_export_overlap(lines: DataFrame) -> DataFrame:
    """Estimate the distinct item counts and intersection size for each pair of exports using theta sketches."""
    sketch = F.theta_sketch_agg("item_index", _HLL_LG_CONFIG_K)
    export_sketches = materialize(
        lines.groupBy("export_date")
        .agg(sketch.alias("sketch"))
        .withColumn("items", F.theta_sketch_estimate("sketch"))
    )
    earlier = export_sketches.toDF("earlier_export", "earlier_sketch", "earlier_items")
    later = export_sketches.toDF("later_export", "later_sketch", "later_items")
    later_dates = F.filter(
        Calendar(collect_distinct_dates(export_sketches)).as_array(),
        lambda day: day > F.col("earlier_export"),
    )
    pairs = earlier.withColumn("later_export", F.explode(later_dates)).join(
        later, "later_export"
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("earlier_sketch", "later_sketch")
    )
    return pairs.select(
        "earlier_export",
        "later_export",
        F.datediff("later_export", "earlier_export").alias("days_apart"),
        "earlier_items",
        "later_items",
        F.least(intersection_size, "earlier_items", "later_items").alias(
            "shared_items"
        ),
    )
