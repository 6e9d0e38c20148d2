"""Classify confirmed lines as partly delivered, current or forgotten.

All functions expect order-book rows that include their export's ``delivery_cutoff`` and ``snapshot_date``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.functions.tokens import build_line_token
from orderwatch.operators.book import row_weight
from orderwatch.operators.running import top_n_with_group_total, top_n_per_group


def open_quantity() -> Column:
    return F.col("order_quantity") - F.col("delivery_quantity")


def is_confirmed() -> Column:
    return F.col("confirmed_date").isNotNull()


def is_partly_delivered() -> Column:
    """True if the line is due and goods have shipped, so its confirmation is no longer tracked."""
    return (
        is_confirmed()
        & (F.col("delivery_quantity") > 0)
        & (F.col("confirmed_date") <= F.col("delivery_cutoff"))
    )


def is_current() -> Column:
    """True if the line is an active confirmation. Evaluated independently of the item's other lines."""
    return is_confirmed() & (
        (F.col("delivery_quantity") <= 0)
        | (F.col("confirmed_date") > F.col("delivery_cutoff"))
    )


def is_forgotten() -> Column:
    """True if the confirmed date has passed and nothing was delivered. Such a line still counts as current."""
    return (
        is_confirmed()
        & (F.col("delivery_quantity") == 0)
        & (F.col("confirmed_date") < F.col("snapshot_date"))
    )


def filter_partly_delivered(order_book: DataFrame) -> DataFrame:
    return order_book.filter(is_partly_delivered()).withColumn(
        "open_qty", open_quantity()
    )


def current_lines(order_book: DataFrame) -> DataFrame:
    """Return the active confirmations, adding ``open_qty``, ``token`` and ``forgotten``."""
    current_lines = order_book.filter(is_current()).withColumn(
        "open_qty", open_quantity()
    )
    return current_lines.withColumns(
        {"token": build_line_token(), "forgotten": is_forgotten()}
    )


def get_top_forgotten_lines(
    current_lines: DataFrame, n: int = 5, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` forgotten lines per export in report order, with the export's forgotten line count."""
    export_keys = [*scope, "export_date"]
    order_by = [
        "item_index",
        "confirmed_date",
        "token",
        "material",
        "sold_to_party_text",
    ]
    forgotten = current_lines.filter("forgotten").select(
        *export_keys, *order_by, row_weight(current_lines).alias("copies")
    )
    top_lines = top_n_with_group_total(
        forgotten,
        export_keys,
        order_by,
        n,
        total=F.sum("copies").alias("forgotten_lines"),
    )
    exploded = top_lines.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(n))))
    )
    return top_n_per_group(exploded, export_keys, order_by, n).select(
        *export_keys, "place", *order_by, "forgotten_lines"
    )
