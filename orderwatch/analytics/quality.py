"""Data quality checks for export issues that cause dropped lines or distorted reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.functions.aggregates import sum_where
from orderwatch.functions.cells import ascii_upper, is_filled, named
from orderwatch.functions.dates import NO_DATE, format_date
from orderwatch.operators.book import row_weight, get_extra_columns, build_weighted_book
from orderwatch.operators.cleaning import filter_complete_rows, is_complete
from orderwatch.operators.partitioning import repartition_if_few_splits, skew_join
from orderwatch.schemas import (
    DATE_COLUMNS,
    DECIMAL_COLUMNS,
    EXPORT_COLUMNS,
    TEXT_COLUMNS,
)

# Columns that should be the same on all lines of an item.
ITEM_LEVEL_COLUMNS = (
    "material",
    "sold_to_party",
    "created_on",
    "requested_date",
    "order_quantity",
    "delivery_quantity",
)


def profile_columns(raw_lines: DataFrame) -> DataFrame:
    """Profile raw lines per export and column: null, placeholder and distinct counts, and maximum string length.

    ``only_null_count`` is the number of lines in which this column is the only missing value.
    """

    def cast_to_string(name: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0, so equal numbers cast to the same string.
        value = F.col(name) + 0.0 if name in DECIMAL_COLUMNS else F.col(name)
        return F.when(is_filled(raw_lines.schema[name]), value.cast("string")).alias(
            name
        )

    missing_count = sum((~is_filled(field)).cast("int") for field in raw_lines.schema)
    repartitioned = repartition_if_few_splits(raw_lines, "sales_document")
    stringified = repartitioned.select(
        "export_date",
        (missing_count == 1).alias("one_blank"),
        *map(cast_to_string, EXPORT_COLUMNS),
    )
    value_counts = (
        stringified.unpivot(
            ["export_date", "one_blank"], list(EXPORT_COLUMNS), "column_name", "value"
        )
        .groupBy("export_date", "column_name", "value")
        .agg(
            F.count("*").alias("rows"), F.count_if("one_blank").alias("one_blank_rows")
        )
    )
    value = F.col("value")
    return value_counts.groupBy("export_date", "column_name").agg(
        F.sum("rows").alias("row_count"),
        sum_where(value.isNull(), "rows").alias("null_count"),
        sum_where(value.isNull(), "one_blank_rows").alias("only_null_count"),
        sum_where(value.isin(NO_DATE, ""), "rows").alias("placeholder_count"),
        F.count("value").alias("distinct_count"),
        F.max(
            F.when(
                F.col("column_name").isin(*TEXT_COLUMNS, *DATE_COLUMNS), F.length(value)
            )
        ).alias("longest"),
    )


def find_stock_lookup_problems(lines: DataFrame, raw_stock: DataFrame) -> DataFrame:
    """Find ordered materials that do not match exactly one valid stock row in their export.

    ``problem`` is 'repeated', 'incomplete' (all matching rows have missing values), 'spelling' (a valid row
    differs only in case or leading/trailing spaces) or 'missing'.
    """
    material_key = ["export_date", "material"]
    normalized_material = ascii_upper(F.trim("material")).alias("folded")
    order_counts = lines.groupBy(material_key).agg(F.count("*").alias("line_count"))
    stock_counts = raw_stock.groupBy(material_key).agg(
        F.count_if(is_complete(raw_stock)).alias("usable_rows")
    )
    normalized_stock = (
        filter_complete_rows(raw_stock)
        .select("export_date", normalized_material, F.lit(True).alias("misspelt"))
        .distinct()
    )

    stock_row_count = F.coalesce("usable_rows", F.lit(0))
    failed_lookups = (
        order_counts.join(stock_counts, material_key, "left")
        .filter(stock_row_count != 1)
        .select("*", normalized_material)
    )
    problem = (
        F.when(stock_row_count > 1, "repeated")
        .when(F.col("usable_rows") == 0, "incomplete")
        .when(F.col("misspelt"), "spelling")
        .otherwise("missing")
    )
    return failed_lookups.join(
        normalized_stock, ["export_date", "folded"], "left"
    ).select(
        *material_key,
        problem.alias("problem"),
        stock_row_count.alias("stock_rows"),
        "line_count",
        (F.col("line_count") * F.greatest(stock_row_count, F.lit(1))).alias(
            "book_lines"
        ),
    )


def find_line_conflicts(lines: DataFrame) -> DataFrame:
    """Find items whose lines have conflicting item-level values. The roll-up silently takes the maximum."""
    item_key = ["export_date", "item_index"]
    variants = lines.select(*item_key, *ITEM_LEVEL_COLUMNS).distinct()
    conflicting_items = variants.groupBy(item_key).count().filter("count > 1")

    def build_unpivot_struct(name: str) -> Column:
        dtype = lines.schema[name].dataType.simpleString()
        numeric_value = F.col(name) if dtype == "bigint" else F.lit(0).cast("bigint")
        string_value = (
            format_date(F.col(name)) if dtype == "date" else F.col(name).cast("string")
        )
        value = F.struct(numeric_value.alias("number"), string_value.alias("text"))
        return F.struct(F.lit(name).alias("column_name"), value.alias("value"))

    unpivoted = skew_join(variants, conflicting_items, item_key, "left_semi").select(
        *item_key, F.inline(F.array(*map(build_unpivot_struct, ITEM_LEVEL_COLUMNS)))
    )
    return (
        unpivoted.distinct()
        .groupBy(*item_key, "column_name")
        .agg(
            F.count("*").alias("value_count"),
            F.min("value")["text"].alias("least_value"),
            F.max("value")["text"].alias("greatest_value"),
        )
        .filter("value_count > 1")
    )


def find_inflated_confirmations(
    lines: DataFrame, duplicate_stock: DataFrame
) -> DataFrame:
    """Find items whose shortfall is understated because duplicate lines or stock rows inflate the confirmed total."""
    dedup_key = [
        "export_date",
        "item_index",
        *EXPORT_COLUMNS,
        *map(named, get_extra_columns(lines)),
    ]
    book = build_weighted_book(
        lines.groupBy(dedup_key).agg(F.count("*").alias("arrivals")), duplicate_stock
    )
    order_qty = F.max("order_quantity")
    confirmed_qty = F.col("confirmed_quantity")
    items = book.groupBy("export_date", "item_index").agg(
        (order_qty - F.sum(confirmed_qty * F.col("arrivals") * row_weight(book))).alias(
            "shown_not_confirmed"
        ),
        (order_qty - F.sum(confirmed_qty)).alias("single_not_confirmed"),
        F.sum(F.col("arrivals") - 1).alias("repeated_lines"),
        F.bool_or(row_weight(book) > 1).alias("repeated_stock"),
    )
    inflated_items = items.filter(
        F.col("single_not_confirmed") > F.greatest("shown_not_confirmed", F.lit(0))
    )
    return inflated_items.withColumn("hidden", F.col("shown_not_confirmed") <= 0)


def find_watchlist_near_matches(
    raw_lines: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Find unlisted customer names within edit distance 1 of a watchlist name, ignoring case and punctuation.

    A single edit leaves either the first or the second half of a name intact, so using the halves as
    blocking keys finds every match without a cross join.
    """
    name_col = "sold_to_party_text"
    watchlist_names = watchlist.select(name_col).dropna().distinct()
    unmatched_names = (
        raw_lines.groupBy(name_col)
        .agg(F.count("*").alias("line_count"))
        .join(watchlist_names, name_col, "left_anti")
    )

    candidates = _with_blocking_keys(unmatched_names, length_changes=[-1, 0, 1])
    targets = _with_blocking_keys(
        watchlist_names, length_changes=[0]
    ).withColumnsRenamed({name_col: "watchlist_name", "folded": "target"})
    pairs = skew_join(candidates, targets, ["half"]).withColumn(
        "edits", F.levenshtein("folded", "target", 1)
    )
    return (
        pairs.filter("edits >= 0")
        .select(name_col, "watchlist_name", "edits", "line_count")
        .distinct()
    )


def _with_blocking_keys(names: DataFrame, length_changes: list[int]) -> DataFrame:
    """Explode each name into a prefix and a suffix blocking key for each candidate match length."""
    normalized_name = F.regexp_replace(
        F.lower("sold_to_party_text"), r"[^\p{L}\p{Nd}]+", ""
    )
    names = names.withColumn("folded", normalized_name).filter(F.col("folded") != "")
    with_lengths = names.withColumn(
        "length",
        F.explode(F.array(*[F.length("folded") + delta for delta in length_changes])),
    )
    midpoint = F.expr("int(length div 2)")
    halves = {
        "head": F.left("folded", midpoint),
        "tail": F.right("folded", F.col("length") - midpoint),
    }
    blocking_keys = [
        F.struct("length", F.lit(side).alias("side"), text.alias("text"))
        for side, text in halves.items()
    ]
    return with_lengths.withColumn("half", F.explode(F.array(*blocking_keys))).drop(
        "length"
    )
