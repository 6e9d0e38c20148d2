"""Match stock and uncollected goods to open customer demand.

Demand can be heavily skewed towards one material, so per-material running totals are computed in blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.operators.clocks import Calendar
from orderwatch.operators.confirmations import open_quantity
from orderwatch.operators.focus import AVAILABLE_TAG, is_due
from orderwatch.operators.items import is_short
from orderwatch.operators.partitioning import skew_join
from orderwatch.operators.running import (
    BLOCK_COLUMN,
    accumulate_over_blocks,
    with_running_aggregates,
)
from orderwatch.rules import DEFAULT_RULES, Rules
from orderwatch.storage.scratch import ScratchDir, materialize

_MATERIAL_KEY = ["export_date", "material"]
_DOCUMENT_KEY = ["export_date", "sales_document"]
_BLOCKS_PER_SIZE = 1024


def shippable_units() -> Column:
    """Return ``total_stock`` rounded down to whole units, or 0 if it is null or negative."""
    return F.greatest(F.floor("total_stock"), F.lit(0))


def compute_stock_coverage(items: DataFrame) -> DataFrame:
    """Compare open demand with stock per export and material, and find the requested date at which stock runs out.

    ``items`` must include a ``total_stock`` column. Demand is pre-aggregated, so each material's window
    partition has one row per requested date rather than one per item.
    """
    daily_demand = (
        items.filter(open_quantity() > 0)
        .groupBy(*_MATERIAL_KEY, "requested_date")
        .agg(
            F.count("*").alias("items"),
            F.sum(open_quantity()).alias("demand"),
            F.max("total_stock").alias("level"),
        )
    )
    window = Window.partitionBy(_MATERIAL_KEY)
    daily_demand = daily_demand.withColumns(
        {
            "total_stock": F.max("level").over(window),
            "demand_so_far": F.sum("demand").over(window.orderBy("requested_date")),
        }
    )
    usable_stock = F.least(F.max(shippable_units()), F.sum("demand"))
    return daily_demand.groupBy(_MATERIAL_KEY).agg(
        F.sum("items").alias("item_count"),
        F.sum("demand").alias("open_demand"),
        F.max("total_stock").alias("total_stock"),
        usable_stock.alias("usable_stock"),
        (F.sum("demand") - usable_stock).alias("uncovered"),
        F.min(
            F.when(F.col("demand_so_far") > shippable_units(), F.col("requested_date"))
        ).alias("runs_out_on"),
    )


def allocate_stock(
    promises: DataFrame, tagged_matches: DataFrame, levels: DataFrame
) -> DataFrame:
    """Allocate each material's stock to its overdue items tagged as available, earliest requested date first.

    Args:
        promises: Current lines, including the ``material`` column.
        tagged_matches: The pairs retained by matching those lines, including the ``focus`` column.
        levels: Stock levels, with one ``total_stock`` per export and material.
    """
    available = tagged_matches.filter(F.col("focus").contains(AVAILABLE_TAG))
    eligible_lines = skew_join(
        promises, available, ["export_date", "item_index", "token"], "left_semi"
    )
    demand = _aggregate_per_item(eligible_lines, "requested_date").filter("units > 0")
    demand = demand.withColumnsRenamed({"day": "requested_date", "units": "claim"})
    ranked_demand = with_running_aggregates(
        demand,
        _MATERIAL_KEY,
        ["requested_date", "item_index"],
        sums={"place": F.lit(1), "claimed": F.col("claim")},
    )
    remaining_stock = F.greatest(
        shippable_units() - (F.col("claimed") - F.col("claim")), F.lit(0)
    )
    return skew_join(ranked_demand, levels, _MATERIAL_KEY, "left").select(
        *_MATERIAL_KEY,
        "item_index",
        "place",
        "requested_date",
        "claim",
        F.least("claim", remaining_stock).alias("granted"),
    )


def reallocate_uncollected_goods(
    current_lines: DataFrame, reported_items: DataFrame
) -> DataFrame:
    """Match uncollected goods (oldest first) to reported items of the same material (earliest requested first)."""
    demand_cols = [
        F.col("requested_date").alias("day"),
        F.col("not_confirmed").alias("units"),
    ]
    demand = materialize(
        reported_items.select(*_MATERIAL_KEY, "item_index", *demand_cols)
    )
    uncollected = _aggregate_per_item(
        current_lines.filter("forgotten AND confirmed_quantity > 0"), "confirmed_date"
    )
    supply = uncollected.join(demand, ["export_date", "item_index"], "left_anti")
    lots = demand.withColumn("gives", F.lit(False)).unionByName(
        supply.withColumn("gives", F.lit(True))
    )
    return match_supply_to_demand(lots, "item_index", ["day", "item_index"])


def match_supply_to_demand(
    lots: DataFrame, id_col: str, order_by: Sequence[str | Column]
) -> DataFrame:
    """Allocate ``units`` from supply rows (``gives`` is true) to demand rows per export and material.

    Each side is sorted by ``order_by`` and mapped to cumulative unit ranges, and overlapping ranges are matched.
    At the start of each range, the latest range from each side forms the candidate pair, which avoids a cross join.
    """
    ranges = with_running_aggregates(
        lots, [*_MATERIAL_KEY, "gives"], order_by, sums={"end": F.col("units")}
    )
    ranges = ranges.withColumn("start", F.col("end") - F.col("units"))
    unit_range = F.struct("start", "end", id_col)
    is_supply = F.col("gives")
    range_by_side = {
        "giver": F.when(is_supply, unit_range),
        "taker": F.when(~is_supply, unit_range),
    }
    paired_ranges = with_running_aggregates(
        ranges, _MATERIAL_KEY, ["start", "gives"], peaks=range_by_side
    )
    allocations = paired_ranges.dropna(subset=["giver", "taker"]).select(
        *_MATERIAL_KEY,
        *[F.col(side)[id_col].alias(f"{side}_{id_col}") for side in ("giver", "taker")],
        (F.least("giver.end", "taker.end") - F.col("start")).alias("units"),
    )
    return allocations.filter("units > 0")


def find_restocked_materials(
    items: DataFrame, levels: DataFrame, calendar: Calendar
) -> DataFrame:
    """Find restocked materials that still have items with a shortfall. Unknown stock levels are skipped."""
    window = Window.partitionBy("material").orderBy("export_date")
    in_stock = F.col("total_stock") > 0
    stock_history = levels.filter(F.col("export_date").isin(list(calendar.days)))
    stock_history = stock_history.withColumn(
        "was_in_stock", F.lag(in_stock, default=True).over(window)
    )
    stockout_date = F.when(F.col("was_in_stock") & ~in_stock, F.col("export_date"))
    restocked = stock_history.withColumn(
        "empty_since", F.max(stockout_date).over(window)
    ).filter(in_stock & ~F.col("was_in_stock"))

    short_by_material = items.filter(is_short()).groupBy(_MATERIAL_KEY)
    shortfalls = short_by_material.agg(
        F.count("*").alias("short_items"), F.sum("not_confirmed").alias("not_confirmed")
    )
    alerts = restocked.select(*_MATERIAL_KEY, "total_stock", "empty_since").join(
        shortfalls, _MATERIAL_KEY
    )
    return alerts.withColumn("coverable", shippable_units() >= F.col("not_confirmed"))


def release_complete_orders(
    items: DataFrame, levels: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag a maximal set of due orders that can all ship complete from stock.

    Each iteration ranks the pending orders per material, smallest first, and releases those with enough stock
    of every material even if all higher-priority orders are fulfilled. Orders that exceed the remaining stock
    are dropped. Orders of similar size are randomly reordered in each iteration, so long chains of orders
    blocking each other resolve within a few iterations.
    """
    with ScratchDir(items.sparkSession) as scratch:
        demand = scratch.keep(
            items.filter(open_quantity() > 0)
            .groupBy(*_DOCUMENT_KEY, "material")
            .agg(
                F.count("*").alias("items"),
                F.sum(open_quantity()).alias("need"),
                F.bool_and(is_due(rules)).alias("due"),
            )
        )
        demand = materialize(_exclude_orders(demand, ~F.col("due")))
        demand_with_stock = skew_join(demand, levels, _MATERIAL_KEY, "left")
        pending = scratch.keep(
            _filter_fulfillable_orders(
                demand_with_stock.select(
                    *_DOCUMENT_KEY, "material", "need", shippable_units().alias("left")
                )
            )
        )

        released, iteration = pending.select(_DOCUMENT_KEY).limit(0), 0
        while not pending.isEmpty():
            served = scratch.keep(_select_orders_to_serve(pending, seed=iteration))
            released, iteration = (
                released.union(served.select(_DOCUMENT_KEY)),
                iteration + 1,
            )
            pending = scratch.keep(
                _filter_fulfillable_orders(_deduct_served_orders(pending, served))
            )

        orders = demand.groupBy(_DOCUMENT_KEY).agg(
            F.sum("items").alias("item_count"), F.sum("need").alias("units")
        )
        flagged_orders = orders.join(
            released.distinct().withColumn("released", F.lit(True)),
            _DOCUMENT_KEY,
            "left",
        )
        return materialize(flagged_orders.fillna({"released": False}))


def _aggregate_per_item(lines: DataFrame, date_column: str) -> DataFrame:
    """Return the earliest date (``day``) and total ``units`` of distinct tokens per export, material and item."""
    item_key = [*_MATERIAL_KEY, "item_index"]
    distinct_tokens = lines.groupBy(*item_key, "token", "confirmed_quantity").agg(
        F.min(date_column).alias("day")
    )
    return distinct_tokens.groupBy(item_key).agg(
        F.min("day").alias("day"), F.sum("confirmed_quantity").alias("units")
    )


def _exclude_orders(demand: DataFrame, condition: Column) -> DataFrame:
    """Remove every order that has at least one row matching ``condition``."""
    return skew_join(
        demand,
        demand.filter(condition).select(_DOCUMENT_KEY).distinct(),
        _DOCUMENT_KEY,
        "left_anti",
    )


def _filter_fulfillable_orders(demand: DataFrame) -> DataFrame:
    return _exclude_orders(demand, F.col("need") > F.col("left"))


def _select_orders_to_serve(demand: DataFrame, seed: int) -> DataFrame:
    """Return rows of orders still fulfillable after all higher-priority orders. The first order always qualifies."""
    size_bucket = F.floor(F.log2(F.sum("need")))
    priority = size_bucket * _BLOCKS_PER_SIZE + F.pmod(
        F.xxhash64(F.lit(seed), "sales_document"), _BLOCKS_PER_SIZE
    )
    prioritized = skew_join(
        demand,
        demand.groupBy(_DOCUMENT_KEY).agg(priority.alias(BLOCK_COLUMN)),
        _DOCUMENT_KEY,
    )
    cumulative_demand = materialize(
        accumulate_over_blocks(
            prioritized,
            _MATERIAL_KEY,
            ["sales_document"],
            sums={"needed": F.col("need")},
        )
    )
    return _exclude_orders(cumulative_demand, F.col("needed") > F.col("left"))


def _deduct_served_orders(demand: DataFrame, served: DataFrame) -> DataFrame:
    allocated = served.groupBy(_MATERIAL_KEY).agg(F.sum("need").alias("taken"))
    pending = skew_join(
        demand, served.select(_DOCUMENT_KEY).distinct(), _DOCUMENT_KEY, "left_anti"
    )
    remaining_stock = F.col("left") - F.coalesce("taken", F.lit(0))
    return (
        skew_join(pending, allocated, _MATERIAL_KEY, "left")
        .withColumn("left", remaining_stock)
        .drop("taken")
    )
