"""Analytics on the unconfirmed report: worklists, subtotals, rankings, what-if scenarios and shortage clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.functions.aggregates import sum_where
from orderwatch.operators.clocks import Calendar
from orderwatch.operators.components import connected_components
from orderwatch.operators.items import is_short
from orderwatch.operators.partitioning import skew_join
from orderwatch.operators.running import (
    accumulate_over_blocks,
    top_n_with_group_total,
    assign_range_blocks,
)
from orderwatch.rules import DEFAULT_RULES, Rules
from orderwatch.storage.scratch import materialize


def build_worklist(
    reported_items: DataFrame, top_n: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each controller's top reported items, ranked by earliest requested date, then largest shortfall.

    ``reported_items`` must include a ``total_stock`` column.
    """
    controller_key = ["export_date", "mrp_controller"]
    item_cols = [
        "item_index",
        "material",
        "requested_date",
        "days_to_request",
        "not_confirmed",
        "total_stock",
    ]
    items = reported_items.withColumn(
        "days_to_request", F.datediff("requested_date", rules.today_column())
    )
    order_by = ["requested_date", F.desc("not_confirmed"), "item_index"]
    item_count = F.count("*").alias("reported_items")
    top_items = top_n_with_group_total(
        items.select(*controller_key, *item_cols),
        controller_key,
        order_by,
        top_n,
        item_count,
    )
    return top_items.select(*controller_key, "place", *item_cols, "reported_items")


def compute_subtotals(
    reported_items: DataFrame, calendar: Calendar, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute totals by controller, product line and export, with the shortfall change since the previous export."""
    grouping_sets = [
        ["export_date", "pl", "mrp_controller"],
        ["export_date", "pl"],
        ["export_date"],
    ]
    level = F.when(F.grouping("pl") == 1, "export").when(
        F.grouping("mrp_controller") == 1, "pl"
    )
    items = reported_items.withColumn(
        "past_due", F.col("requested_date") < rules.today_column()
    )
    totals = items.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        level.otherwise("controller").alias("level"),
        F.count("*").alias("item_count"),
        F.count_distinct("sold_to_party").alias("customer_count"),
        F.count_if("past_due").alias("past_due_items"),
        F.sum("not_confirmed").alias("not_confirmed"),
    )
    group_cols = ["level", "pl", "mrp_controller"]
    window = Window.partitionBy(*group_cols).orderBy("export_date")
    previous_export = calendar.previous_export()
    is_consecutive = F.lag("export_date").over(window) == previous_export
    previous_shortfall = F.when(
        is_consecutive, F.lag("not_confirmed").over(window)
    ).when(previous_export.isNotNull(), 0)
    metric_cols = ["item_count", "customer_count", "past_due_items", "not_confirmed"]
    change = (F.col("not_confirmed") - previous_shortfall).alias("not_confirmed_change")
    return totals.select("export_date", *group_cols, *metric_cols, change)


def rank_materials_by_shortfall(reported_items: DataFrame) -> DataFrame:
    """Rank each export's materials by shortfall. Band A covers the first 80% of the total and band B the next 15%."""
    materials = reported_items.groupBy("export_date", "material").agg(
        F.count("*").alias("item_count"), F.sum("not_confirmed").alias("not_confirmed")
    )
    export_key = ["export_date"]
    order_by = [F.desc("not_confirmed"), "material"]
    # Cast to decimal so that comparisons with the band thresholds are exact.
    shortfall = F.col("not_confirmed").cast("decimal(20, 0)")
    blocks = assign_range_blocks(materials, export_key, order_by)
    ranked = accumulate_over_blocks(
        blocks, export_key, order_by, sums={"place": F.lit(1), "so_far": shortfall}
    )
    export_totals = blocks.groupBy(export_key).agg(F.sum(shortfall).alias("total"))

    scaled_prior_sum = (F.col("so_far") - shortfall) * 100
    total = F.col("total")
    band = (
        F.when(scaled_prior_sum < total * 80, "A")
        .when(scaled_prior_sum < total * 95, "B")
        .otherwise("C")
    )
    return ranked.join(F.broadcast(export_totals), export_key).select(
        "export_date",
        "material",
        "place",
        "item_count",
        "not_confirmed",
        (F.col("so_far").cast("double") / total.cast("double")).alias(
            "cumulative_share"
        ),
        band.alias("band"),
    )


def simulate_report_horizons(
    items: DataFrame,
    horizons: Sequence[int] = (14, 28, 42, 56, 84),
    min_ages: Sequence[int] = (0, 7, 14, 28),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the size of each export's unconfirmed report for every combination of horizon and minimum age."""
    days_ahead = F.datediff("requested_date", rules.today_column())
    age = F.datediff(rules.today_column(), "created_on")
    # An item that meets a threshold also meets all looser ones, so pre-aggregate by the strictest thresholds met.
    strictest_horizon = F.coalesce(
        *[F.when(is_short() & (days_ahead <= days), days) for days in sorted(horizons)]
    )
    strictest_age = F.coalesce(
        *[
            F.when(is_short() & (age >= days), days)
            for days in sorted(min_ages, reverse=True)
        ]
    )
    pre_aggregated = items.groupBy(
        "export_date",
        strictest_horizon.alias("horizon"),
        strictest_age.alias("age"),
        F.when(is_short(), F.col("sold_to_party")).alias("customer"),
    ).agg(F.count("*").alias("items"), F.sum("not_confirmed").alias("shortfall"))

    scenarios = pre_aggregated.withColumn(
        "horizon_days", F.explode(F.lit(list(horizons)))
    )
    scenarios = scenarios.withColumn("min_age_days", F.explode(F.lit(list(min_ages))))
    qualifies = (F.col("horizon") <= F.col("horizon_days")) & (
        F.col("age") >= F.col("min_age_days")
    )
    return scenarios.groupBy("export_date", "horizon_days", "min_age_days").agg(
        sum_where(qualifies, "items").alias("item_count"),
        F.count_distinct(F.when(qualifies, F.col("customer"))).alias("customer_count"),
        sum_where(qualifies, "shortfall").alias("not_confirmed"),
    )


def cluster_competing_orders(reported_items: DataFrame) -> DataFrame:
    """Cluster each export's reported orders that are transitively linked by shared materials.

    To avoid a pairwise join of orders, each order adds an edge from each of its materials to its minimum
    material. The clusters are the connected components of this much smaller material graph.
    """
    document_key = ["export_date", "sales_document"]
    by_material = reported_items.groupBy(*document_key, F.col("material").alias("node"))
    order_materials = materialize(
        by_material.agg(F.sum("not_confirmed").alias("units"))
    )
    min_materials = order_materials.groupBy(document_key).agg(
        F.min("node").alias("neighbour")
    )
    components = connected_components(
        skew_join(order_materials, min_materials, document_key), scope=["export_date"]
    )

    cluster_key = ["export_date", "component"]
    labelled = skew_join(order_materials, components, ["export_date", "node"], "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    clusters = labelled.groupBy(cluster_key).agg(
        F.min("sales_document").alias("cluster_id"),
        F.count_distinct("sales_document").alias("cluster_documents"),
        F.count_distinct("node").alias("cluster_materials"),
        F.sum("units").alias("cluster_not_confirmed"),
    )
    return skew_join(
        labelled.select(*cluster_key, "sales_document").distinct(),
        clusters,
        cluster_key,
    ).drop("component")
