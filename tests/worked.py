"""Two synthetic order backlogs that cover rule boundary cases and are small enough to verify by hand."""

from __future__ import annotations

from functools import partial

from orderwatch.schemas import EXPORT_COLUMNS
from tests.builders import FRIDAY, EXPORT_HEADER, parse_month_day, line, make_stock_row

FIRST = parse_month_day("08.04")
SECOND = parse_month_day("08.11")
THIRD = FRIDAY

make_old_line = partial(line, created_on="2023.07.01")
make_undated_line = partial(make_old_line, confirmed_date="#", confirmed_quantity=0)


def three_weeks() -> dict[str, list[dict]]:
    """Build order lines and stock rows for three consecutive weekly exports.

    Covers items that are unchanged, delayed, missing from one export, newly confirmed, re-entered under a new
    item number, deferred to a later requested date, and collected late.
    """
    order_lines = [
        line("1_10", export_date) for export_date in (FIRST, SECOND, THIRD)
    ] + [
        make_old_line("2_10", FIRST, confirmed_date="2023.08.11"),
        make_old_line("2_10", SECOND, confirmed_date="2023.08.25"),
        make_old_line("2_10", THIRD, confirmed_date="2023.08.22"),
        make_old_line("3_10", FIRST, material="M3", confirmed_quantity=4),
        make_old_line(
            "3_10",
            THIRD,
            material="M3",
            confirmed_quantity=6,
            confirmed_date="2023.09.14",
        ),
        make_undated_line("4_10", FIRST),
        make_undated_line("4_10", SECOND),
        make_old_line("4_10", THIRD),
        make_old_line("5_10", FIRST, confirmed_date="2023.08.10"),
        make_old_line(
            "5_20",
            SECOND,
            confirmed_date="2023.08.17",
            order_quantity=8,
            confirmed_quantity=8,
        ),
        make_undated_line("5_20", THIRD, order_quantity=8),
        make_old_line(
            "6_10",
            FIRST,
            material="M6",
            confirmed_quantity=7,
            requested_date="2023.09.15",
        ),
        make_old_line(
            "6_10",
            SECOND,
            material="M6",
            confirmed_quantity=7,
            requested_date="2023.09.23",
        ),
        make_old_line("7_10", FIRST, confirmed_date="2023.08.04"),
        make_old_line("7_10", SECOND, confirmed_date="2023.08.04"),
        make_old_line("7_10", THIRD, confirmed_date="2023.08.04", delivery_quantity=4),
    ]
    stock_rows = [
        make_stock_row("M3", 0.0, FIRST),
        make_stock_row("M3", 4.0, THIRD),
        make_stock_row("M1", 5.0, THIRD),
    ]
    return {"order_lines": order_lines, "stock": stock_rows}


def one_export() -> dict[str, list[dict]]:
    """Build order lines, stock rows, a watchlist and raw sheet rows for a single export.

    Covers shortages totalling 100 units, stale lines 7, 8, 28, 29, 91 and 92 days past their confirmed date,
    overdue lines, and duplicate lines.
    """
    make_overdue_line = partial(
        make_old_line, material="S", requested_date="2023.08.01"
    )
    order_lines = [
        line("1_10", sold_to_party_text="ACME ltd."),
        make_undated_line("11_10", material="P1", order_quantity=40),
        make_undated_line(
            "12_10", material="P2", order_quantity=40, requested_date="2023.09.02"
        ),
        *[
            make_undated_line(
                f"13_{n}", material="P3", order_quantity=5, requested_date="2023.08.17"
            )
            for n in (20, 30, 100)
        ],
        make_undated_line(
            "14_10",
            material="P4",
            order_quantity=5,
            requested_date="2023.09.29",
            created_on="2023.08.04",
        ),
        make_old_line(
            "21_10",
            material="F",
            confirmed_date="2023.08.11",
            sold_to_party_text="Acne Ltd",
        ),
        make_old_line(
            "22_10",
            material="F",
            confirmed_date="2023.08.10",
            sold_to_party_text="Acne Ltda",
        ),
        make_old_line("23_10", material="F", confirmed_date="2023.07.21"),
        make_old_line("24_10", material="F", confirmed_date="2023.07.20"),
        make_old_line("25_10", material="P3", confirmed_date="2023.05.19"),
        make_old_line(
            "26_10",
            material="P3",
            confirmed_date="2023.05.18",
            order_quantity=7,
            confirmed_quantity=7,
        ),
        make_overdue_line("31_10", standard_lead_time="62"),
        make_overdue_line("32_10", standard_lead_time="61"),
        make_overdue_line(
            "33_10", requested_date="2023.08.24", confirmed_date="2023.08.31"
        ),
        make_overdue_line("34_10", standard_lead_time="#", confirmed_date="2023.08.24"),
        line("41_10", material="R", confirmed_quantity=5),
        *[line("42_10", confirmed_quantity=3)] * 2,
        line("51_10", order_quantity=9, confirmed_quantity=50),
        line(
            "51_10",
            order_quantity=100,
            confirmed_quantity=50,
            confirmed_date="2023.09.08",
        ),
    ]
    stock_levels = [
        ("M1", 0.0),
        ("P1", 40.0),
        ("P2", -3.0),
        ("P3", None),
        (" f ", 1.0),
        ("S", 12.9),
        ("R", 0.0),
        ("R", 0.0),
    ]
    invalid_line = line(
        plant=None,
        order_value="1e3",
        created_on="#",
        order_quantity="4.0",
        delivery_quantity="2.5",
    )
    invalid_cells = [
        None if invalid_line[column] is None else str(invalid_line[column])
        for column in EXPORT_COLUMNS
    ]
    rows_by_sheet = {
        "Open_orders_A101": {2: EXPORT_HEADER, 3: invalid_cells, 4: []},
        "MBEW_A101": {
            0: ["Title"],
            1: [" Base-Unit ", " ", "Material", "MATERIAL"],
            3: ["", "unnamed", None, "M1"],
        },
    }
    return {
        "order_lines": order_lines,
        "stock": [make_stock_row(*stock_level) for stock_level in stock_levels],
        "watchlist": [{"sold_to_party_text": "Acme Ltd"}],
        "sheet_rows": [
            {
                "archive_id": 1,
                "sheet_name": sheet_name,
                "row_no": row_no,
                "cells": cells,
            }
            for sheet_name, rows in rows_by_sheet.items()
            for row_no, cells in rows.items()
        ],
    }
