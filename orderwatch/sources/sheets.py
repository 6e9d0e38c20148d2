"""Map sheet cells to columns using each sheet's header row, then validate and parse them.

The input has one row per sheet row: a file key, ``sheet_name``, ``row_no`` and the string array ``cells``.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch import schemas
from orderwatch.functions.cells import column_name, is_decimal, whole_number
from orderwatch.functions.dates import NO_DATE, parse_validated_date, is_date
from orderwatch.operators.partitioning import skew_join


@dataclass(frozen=True)
class SheetLayout:
    """A sheet's name, zero-based header row index and required columns, grouped by type."""

    sheet_name: str
    header_row: int
    texts: tuple[str, ...] = ()
    decimals: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    quantities: tuple[str, ...] = ()

    @property
    def required(self) -> tuple[str, ...]:
        return self.texts + self.decimals + self.dates + self.quantities

    def is_header(self) -> Column:
        return (F.col("sheet_name") == self.sheet_name) & (
            F.col("row_no") == self.header_row
        )

    def is_body(self) -> Column:
        return (F.col("sheet_name") == self.sheet_name) & (
            F.col("row_no") > self.header_row
        )

    def required_names(self) -> Column:
        return F.split(F.lit(",".join(self.required)), ",")

    def misnamed(self, names: Column) -> Column:
        """Return the required column names that are missing or duplicated in the header."""
        return F.filter(
            self.required_names(),
            lambda expected: F.size(F.filter(names, lambda name: name == expected))
            != 1,
        )

    def positions(self, names: Column) -> Column:
        """Return the zero-based index of each required column in the header."""
        return F.transform(
            self.required_names(),
            lambda name: (F.array_position(names, name) - 1).cast("int"),
        )

    def extra_places(self, names: Column) -> Column:
        """Return the header's extra column names, sorted, each with the index (``at``) of its first occurrence."""
        extra_names = F.sort_array(
            F.array_except(F.array_compact(names), self.required_names())
        )

        def with_index(name: Column) -> Column:
            return F.struct(
                name.alias("name"),
                (F.array_position(names, name) - 1).cast("int").alias("at"),
            )

        return F.transform(extra_names, with_index)

    def cell_problem(self, name: Column, cell: Column) -> Column:
        """Return the validation error for a cell in the named column, or null if valid. Values are not trimmed."""
        is_unconfirmed = (name == "confirmed_date") & (cell == NO_DATE)
        return (
            F.when(cell.isNull(), "blank")
            .when(name.isin(*self.dates) & ~is_unconfirmed & ~is_date(cell), "bad_date")
            .when(
                name.isin(*self.decimals, *self.quantities) & ~is_decimal(cell),
                "bad_number",
            )
            .when(
                name.isin(*self.quantities) & whole_number(cell).isNull(), "not_whole"
            )
        )

    def is_typable(
        self, cells: Column, positions: Column, named_positions: Column
    ) -> Column:
        """Check that a row has no ``cell_problem`` errors. Accesses cells by position, avoiding name lookups."""
        values = self._required_cells(cells, positions)
        date_checks = {name: is_date(values[name]) for name in self.dates}
        if "confirmed_date" in date_checks:
            date_checks["confirmed_date"] |= values["confirmed_date"] == NO_DATE
        checks = [
            F.forall(named_positions, lambda index: F.get(cells, index).isNotNull()),
            *date_checks.values(),
            *[is_decimal(values[name]) for name in self.decimals],
            *[whole_number(values[name]).isNotNull() for name in self.quantities],
        ]
        return reduce(operator.and_, checks)

    def typed_cells(self, cells: Column, positions: Column) -> list[Column]:
        """Parse the required columns of a row that has no ``cell_problem`` errors."""
        values = self._required_cells(cells, positions)
        values |= {name: values[name].try_cast("double") for name in self.decimals}
        values |= {name: parse_validated_date(values[name]) for name in self.dates}
        values |= {name: whole_number(values[name]) for name in self.quantities}
        return [value.alias(name) for name, value in values.items()]

    def _required_cells(self, cells: Column, positions: Column) -> dict[str, Column]:
        return {
            name: F.get(cells, positions[index])
            for index, name in enumerate(self.required)
        }


# Layouts of the two sheets in an export workbook. Both have title rows above the header.
ORDER_SHEET = SheetLayout(
    "Open_orders_A101",
    header_row=2,
    texts=schemas.TEXT_COLUMNS,
    decimals=schemas.DECIMAL_COLUMNS,
    dates=schemas.DATE_COLUMNS,
    quantities=schemas.QUANTITY_COLUMNS,
)
STOCK_SHEET = SheetLayout(
    "MBEW_A101", header_row=1, texts=("material",), decimals=("total_stock",)
)
EXPORT_SHEETS = (ORDER_SHEET, STOCK_SHEET)


def header_names() -> Column:
    """Normalize a header row's cells to column names, with null for cells that contain no name."""
    return F.transform("cells", column_name)


def extract_named_cells(
    rows: DataFrame, file_key: str, layouts: Sequence[SheetLayout] = EXPORT_SHEETS
) -> DataFrame:
    """Return one row per non-null data cell in a named column. Title rows and other sheets are dropped."""
    is_header = reduce(operator.or_, [layout.is_header() for layout in layouts])
    is_body = reduce(operator.or_, [layout.is_body() for layout in layouts])
    headers = rows.filter(is_header).select(
        file_key, "sheet_name", header_names().alias("names")
    )
    return _unpivot_cells(rows.filter(is_body), headers, file_key).filter(
        F.col("cell").isNotNull()
    )


def find_cell_errors(
    rows: DataFrame, file_key: str, layout: SheetLayout = ORDER_SHEET
) -> DataFrame:
    """Return one row per invalid cell, with its ``problem``, for non-blank rows of sheets with a valid header."""
    # Use an aggregate so that header names are computed once per sheet instead of once per required column.
    headers = rows.filter(layout.is_header()).groupBy(file_key, "sheet_name")
    valid_headers = headers.agg(F.first(header_names()).alias("names")).filter(
        F.size(layout.misnamed(F.col("names"))) == 0
    )
    non_blank_rows = rows.filter(
        layout.is_body() & F.exists("cells", lambda cell: cell.isNotNull())
    )
    problem = layout.cell_problem(F.col("column_name"), F.col("cell"))
    return (
        _unpivot_cells(non_blank_rows, valid_headers, file_key)
        .withColumn("problem", problem)
        .dropna(subset="problem")
    )


def detect_schema_drift(
    rows: DataFrame, file_key: str, layouts: Sequence[SheetLayout] = EXPORT_SHEETS
) -> DataFrame:
    """For each file and expected sheet, report whether it exists and any missing, duplicate or unknown columns."""
    sheet_aggs = [
        F.struct(
            F.bool_or(F.col("sheet_name") == layout.sheet_name).alias("present"),
            F.first(F.when(layout.is_header(), header_names()), ignorenulls=True).alias(
                "names"
            ),
        )
        for layout in layouts
    ]
    files = rows.groupBy(file_key).agg(F.array(*sheet_aggs).alias("sheets"))
    checks = [
        _check_header(layout, F.col("sheets")[index])
        for index, layout in enumerate(layouts)
    ]
    return files.select(file_key, F.inline(F.array(*checks)))


def _check_header(layout: SheetLayout, sheet: Column) -> Column:
    def format_names(names: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(names)), ",")

    names = F.array_compact(F.coalesce(sheet["names"], F.array()))
    required = layout.required_names()
    return F.struct(
        F.lit(layout.sheet_name).alias("sheet_name"),
        sheet["present"].alias("present"),
        format_names(F.array_except(required, names)).alias("missing_names"),
        format_names(
            F.filter(names, lambda name, index: F.array_position(names, name) <= index)
        ).alias("repeated_names"),
        format_names(F.array_except(names, required)).alias("extra_names"),
        (F.size(layout.misnamed(names)) == 0).alias("loadable"),
    )


def _unpivot_cells(body: DataFrame, headers: DataFrame, file_key: str) -> DataFrame:
    sheet_keys = [file_key, "sheet_name"]
    exploded = skew_join(body, headers, sheet_keys).select(
        "*", F.posexplode("names").alias("column_no", "column_name")
    )
    return exploded.filter(F.col("column_name").isNotNull()).select(
        *sheet_keys,
        "row_no",
        "column_no",
        "column_name",
        F.get("cells", F.col("column_no")).alias("cell"),
    )
