"""Build the order book: clean order lines joined with the stock of their material."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.functions.aggregates import sum_where
from orderwatch.functions.cells import named
from orderwatch.operators.partitioning import skew_join
from orderwatch.schemas import EXPORT_COLUMNS, ORDER_LINES

# Export columns that must be populated but don't appear in any report.
_UNUSED_COLUMNS = (
    "product_hierarchy",
    "product_hierarchy_text",
    "plant",
    "order_value",
)

LINE_COLUMNS = (
    "so_mat_index",
    *(name for name in EXPORT_COLUMNS if name not in _UNUSED_COLUMNS),
    "total_stock",
)
BOOK_COLUMNS = ("export_date", "item_index", *LINE_COLUMNS)


def get_extra_columns(lines: DataFrame) -> list[str]:
    """Return the columns of clean lines or an order book that are in neither the export nor the book schema."""
    return [
        name
        for name in lines.columns
        if name not in ORDER_LINES.names and name not in BOOK_COLUMNS
    ]


def order_book(
    lines: DataFrame, stock: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Left-join clean lines to stock on export and material, keeping any extra columns at the end.

    A material with no stock row gets a null ``total_stock``; duplicate stock rows fan out the material's lines.
    """
    join_keys = [*scope, "export_date", "material"]
    book = skew_join(lines, stock.select(*join_keys, "total_stock"), join_keys, "left")
    return book.select(*BOOK_COLUMNS, *map(named, get_extra_columns(lines)))


def aggregate_stock_levels(stock: DataFrame, each_level: bool = False) -> DataFrame:
    """Return the maximum stock level, row count and count of positive rows per export and material.

    With ``each_level``, also group by stock level, so that only rows with the same level are combined.
    """
    level_key = [F.col("total_stock").alias("level")] if each_level else []
    levels = stock.groupBy("export_date", "material", *level_key).agg(
        F.max("total_stock").alias("total_stock"),
        F.count("*").alias("stock_rows"),
        F.count_if(F.col("total_stock") > 0).alias("positive_stock_rows"),
    )
    return levels.drop("level")


def find_duplicate_stock(stock: DataFrame) -> DataFrame:
    """Return row counts for the few materials duplicated in an export; enough for totals that ignore stock levels."""
    return (
        aggregate_stock_levels(stock)
        .filter("stock_rows > 1")
        .select("export_date", "material", "stock_rows")
    )


def build_weighted_book(lines: DataFrame, levels: DataFrame) -> DataFrame:
    """Build the order book for totals by joining lines to ``aggregate_stock_levels`` or ``find_duplicate_stock``.

    Duplicate stock rows increase a line's weight (see ``row_weight``) instead of fanning it out, which
    avoids a join explosion for materials that are frequent on both sides.
    """
    return skew_join(lines, levels, ["export_date", "material"], "left")


def row_weight(book: DataFrame) -> Column:
    """Return the number of order-book rows that each row represents, in a plain or weighted book."""
    default_weight = F.lit(1).cast("bigint")
    return (
        F.coalesce("stock_rows", default_weight)
        if _is_weighted(book)
        else default_weight
    )


def in_stock_weight(book: DataFrame) -> Column:
    """Return the part of ``row_weight`` that has a stock level above zero."""
    in_stock_count = (
        F.col("positive_stock_rows")
        if _is_weighted(book)
        else (F.col("total_stock") > 0).cast("bigint")
    )
    return F.coalesce(in_stock_count, F.lit(0))


def count_lines(book: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate expression that counts order-book rows, optionally only those matching ``condition``."""
    return (
        F.sum(row_weight(book))
        if condition is None
        else sum_where(condition, row_weight(book))
    )


def _is_weighted(book: DataFrame) -> bool:
    return "stock_rows" in book.columns
