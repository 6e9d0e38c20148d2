"""Convert between the ``trail`` column and the wide format, which has one confirmation column per snapshot."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.functions.cells import named
from orderwatch.functions.dates import (
    LABEL_PREFIX,
    parse_validated_date,
    format_python_date,
    snapshot_label,
)
from orderwatch.functions.tokens import (
    is_token,
    parse_token_fields,
    build_trail_entry,
    trail_tokens,
)
from orderwatch.operators.clocks import collect_distinct_dates
from orderwatch.schemas import CHANGE_REPORT

DESCRIPTIVE_COLUMNS = (
    "item_index",
    "so_mat_index",
    "pl",
    "sold_to_party_text",
    "requested_date",
    "confirmed_date",
    "confirmed_quantity",
    "total_stock",
)
DERIVED_COLUMNS = ("focus", "open_qty", "changed", "improved", "overdue")
REPORT_ORDER = ("item_index", "confirmed_date")

# Matches confirmation column names in either the table format or the wide report format.
_PROMISE_COLUMN_PATTERN = re.compile(
    rf"confirmation_\d{{4}}_\d\d_\d\d|{LABEL_PREFIX}\d{{4}}\.\d\d\.\d\d", re.ASCII
)


@dataclass(frozen=True)
class HistoryImport:
    """Result of an import: the parsed history ``rows``, skipped or partly parsed ``rejects``, and their ``source``."""

    rows: DataFrame
    rejects: DataFrame
    source: DataFrame

    @classmethod
    def of_table(cls, sheets: DataFrame) -> HistoryImport:
        return cls(from_wide(sheets), get_import_rejects(sheets), sheets)


def get_promise_columns(sheets: DataFrame) -> dict[str, date]:
    """Map each confirmation column name to its snapshot date, newest first."""
    column_dates = {}
    for name in filter(_PROMISE_COLUMN_PATTERN.fullmatch, sheets.columns):
        try:
            column_dates[name] = date(*map(int, re.findall(r"\d+", name)))
        except ValueError:
            continue
    return dict(sorted(column_dates.items(), key=lambda entry: entry[1], reverse=True))


def from_wide(sheets: DataFrame) -> DataFrame:
    """Convert each sheet row with a non-null ``item_index`` to a history row.

    Cells that aren't exactly a valid token are excluded from the trail and counted in ``bad_cells``. The row's
    ``token`` comes from the column that matches its sheet date, and is null if that cell is blank or invalid.
    """
    column_dates = get_promise_columns(sheets)
    cells = [named(name).cast("string") for name in column_dates]
    validated = sheets.filter(F.col("item_index").isNotNull()).select(
        F.col("sheet_date").alias("snapshot_date"),
        "item_index",
        "so_mat_index",
        _count_non_null(cells).alias("filled_cells"),
        *[
            F.when(is_token(cell), cell).alias(f"token_{i}")
            for i, cell in enumerate(cells)
        ],
    )
    dated_tokens = [
        (F.lit(day), F.col(f"token_{i}")) for i, day in enumerate(column_dates.values())
    ]
    current_token = F.coalesce(
        *[F.when(F.col("snapshot_date") == day, token) for day, token in dated_tokens],
        F.lit(None).cast("string"),
    )
    history = validated.select(
        "snapshot_date",
        "item_index",
        "so_mat_index",
        current_token.alias("token"),
        F.concat_ws(
            ";", *[build_trail_entry(day, token) for day, token in dated_tokens]
        ).alias("trail"),
        (
            F.col("filled_cells")
            - _count_non_null([token for _, token in dated_tokens])
        ).alias("bad_cells"),
    )
    return history.withColumns(parse_token_fields(F.col("token")))


def get_import_rejects(sheets: DataFrame) -> DataFrame:
    """Return the sheet rows that ``from_wide`` skips or only partly parses, adding ``reason`` and ``bad_columns``."""
    cells = {name: named(name).cast("string") for name in get_promise_columns(sheets)}
    invalid_columns = [
        F.when(cell.isNotNull() & ~is_token(cell), name) for name, cell in cells.items()
    ]
    is_missing_key = F.col("item_index").isNull()
    error_cols = {
        "reason": F.when(is_missing_key, "no_item_index").otherwise("bad_token"),
        "bad_columns": F.when(is_missing_key, "item_index").otherwise(
            F.concat_ws(",", *invalid_columns)
        ),
    }
    return sheets.withColumns(error_cols).filter(F.col("bad_columns") != "")


def get_populated_columns(sheets: DataFrame) -> DataFrame:
    """Return each sheet's confirmation columns with any non-null value, ranked newest first. The rest can be dropped."""
    populated_dates = [
        F.when(named(name).isNotNull(), F.lit(day))
        for name, day in get_promise_columns(sheets).items()
    ]
    cells = sheets.select(
        "sheet_date",
        "item_index",
        F.explode(F.array(*populated_dates).cast("array<date>")).alias("column_date"),
    )
    counts = (
        cells.dropna(subset="column_date")
        .groupBy("sheet_date", "column_date")
        .agg(
            F.count("*").alias("filled_cells"),
            F.count_distinct("item_index").alias("item_count"),
        )
    )
    return counts.select(
        "sheet_date",
        "column_date",
        snapshot_label(F.col("column_date")).alias("label"),
        F.row_number()
        .over(Window.partitionBy("sheet_date").orderBy(F.desc("column_date")))
        .alias("place"),
        "filled_cells",
        "item_count",
    )


def to_wide(report: DataFrame) -> DataFrame:
    """Convert a change report to the planners' wide format: descriptive, extra, derived, then confirmation columns.

    Only dates that occur in at least one trail get a column, so a snapshot's column is dropped once no item
    references it. Rows of the same item are never merged.
    """
    parsed = report.withColumn("_tokens", trail_tokens(F.col("trail")))
    date_strings = parsed.select(
        F.explode(F.map_keys("_tokens")).alias("text")
    ).distinct()
    snapshot_dates = collect_distinct_dates(
        date_strings.select(parse_validated_date(F.col("text")).alias("day")), "day"
    )
    confirmation_cols = [
        F.col("_tokens")[format_python_date(day)].alias(
            LABEL_PREFIX + format_python_date(day)
        )
        for day in reversed(snapshot_dates)
    ]
    extra_cols = [
        named(name)
        for name in report.columns
        if name not in (*CHANGE_REPORT.names, "bad_cells")
    ]
    return parsed.select(
        *DESCRIPTIVE_COLUMNS, *extra_cols, *DERIVED_COLUMNS, *confirmation_cols
    )


def _count_non_null(columns: list[Column]) -> Column:
    return F.size(F.array_compact(F.array(*columns)))
