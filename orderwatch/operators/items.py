"""Roll up order lines into items, compute their shortfall and identify the items that need action."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.operators.book import LINE_COLUMNS, row_weight, count_lines
from orderwatch.operators.confirmations import (
    is_confirmed,
    is_current,
    is_forgotten,
    is_partly_delivered,
)
from orderwatch.rules import DEFAULT_RULES, Rules

# Columns of the unconfirmed report, in the display order that planners use.
REPORT_COLUMNS = (
    "pl",
    "sold_to_party",
    "sold_to_party_text",
    "sales_document",
    "customer_reference",
    "sales_document_item",
    "material",
    "material_text",
    "mrp_controller",
    "created_on",
    "requested_date",
    "confirmed_date",
    "order_quantity",
    "not_confirmed",
)
_LINE_TYPE_PREDICATES = {
    "confirmed_lines": is_confirmed,
    "partly_delivered_lines": is_partly_delivered,
    "current_lines": is_current,
    "forgotten_lines": is_forgotten,
}


def roll_up_items(
    order_book: DataFrame, scope: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Aggregate to one row per export and item, with ``line_count``, ``not_confirmed`` and any ``extra_aggs``.

    Confirmed quantities are summed over all lines. Every other column takes its maximum independently,
    so a row may mix values from different lines. Deliveries don't reduce the shortfall.
    """
    total_confirmed = F.sum(F.col("confirmed_quantity") * row_weight(order_book))
    return _aggregate_items(
        order_book,
        scope,
        {
            "confirmed_quantity": total_confirmed,
            "line_count": count_lines(order_book),
            **extra_aggs,
        },
    )


def merge_rollups(items: DataFrame) -> DataFrame:
    """Merge partial roll-ups of the same items. Equivalent to rolling up all their lines at once."""
    return _aggregate_items(
        items, (), {name: F.sum(name) for name in ("confirmed_quantity", "line_count")}
    )


def _aggregate_items(
    df: DataFrame, scope: Sequence[str], aggs: dict[str, Column]
) -> DataFrame:
    agg_exprs = {
        name: F.max(name) for name in LINE_COLUMNS if name in df.columns
    } | aggs
    # max() on strings forces a sort-based aggregate. Grouping by item first lets per-item windows reuse that sort.
    items = df.groupBy("item_index", "export_date", *scope).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    not_confirmed = (F.col("order_quantity") - F.col("confirmed_quantity")).alias(
        "not_confirmed"
    )
    return items.select(*scope, "export_date", "item_index", *agg_exprs, not_confirmed)


def is_short() -> Column:
    return F.col("not_confirmed") > 0


def is_reported(rules: Rules = DEFAULT_RULES) -> Column:
    """True if the item is short, requested by the end of the horizon, and old enough to have been planned."""
    today = rules.today_column()
    within_horizon = F.col("requested_date") <= F.date_add(today, rules.horizon_days)
    meets_min_age = F.col("created_on") <= F.date_sub(today, rules.min_age_days)
    return is_short() & within_horizon & meets_min_age


def roll_up_with_line_counts(
    order_book: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Roll up items with a line count per line type. Requires ``delivery_cutoff`` and ``snapshot_date``."""
    return roll_up_items(
        order_book,
        scope,
        **{
            name: count_lines(order_book, predicate())
            for name, predicate in _LINE_TYPE_PREDICATES.items()
        },
    )


def compute_export_totals(
    items: DataFrame, rules: Rules = DEFAULT_RULES, scope: Sequence[str] = ()
) -> DataFrame:
    """Count lines and items by type for each export, given the output of ``roll_up_with_line_counts``."""
    return items.groupBy(*scope, "export_date").agg(
        F.sum("line_count").alias("book_lines"),
        *[F.sum(name).alias(name) for name in _LINE_TYPE_PREDICATES],
        F.count("*").alias("item_count"),
        F.count_if(is_short()).alias("short_items"),
        F.count_if(is_reported(rules)).alias("reported_items"),
    )
