"""Generate random synthetic input tables with a high rate of edge cases.

Values are drawn from small sets to produce ties, duplicates and conflicts. The exports include one with no
valid lines, one with no current lines, one with a duplicate snapshot date, and one whose snapshot date
is out of order.
"""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

from orderwatch.schemas import EXPORT_COLUMNS
from tests.builders import (
    make_export_sheets,
    history_file,
    line,
    make_stock_row,
    make_workbook,
    make_workbook_record,
)

EXPORT_DATES = [
    date(2024, 1, 5) + timedelta(days)
    for days in (-7, 0, 7, 8, 13, 21, 25, 28, 35, 42, 49)
]
DATES_WITHOUT_CLEAN_LINES = (EXPORT_DATES[0], EXPORT_DATES[6])
DATE_WITHOUT_CURRENT_LINES = EXPORT_DATES[7]
MAX_CREATED_DATE_BY_EXPORT = {
    EXPORT_DATES[3]: EXPORT_DATES[2],
    EXPORT_DATES[5]: EXPORT_DATES[1] + timedelta(2),
}
SHEET_DATES = [date(2023, 12, 15), date(2023, 12, 8), date(2023, 12, 1)]

CUSTOMER_NAMES = [
    "Acme Ltd",
    "acme ltd",
    "Acme, Ltd.",
    "Acne Ltd",
    "Юг 😀",
    "Юг ｚ",
    "Юл",
    "B",
    "",
    "--",
    'A "q"\r\nB',
]
MATERIALS = [
    "M1",
    "M1",
    "M1",
    "M2",
    "M3",
    "m3",
    "M4",
    "M5",
    "M6",
    "M7",
    "M8",
    "7",
    "",
    "😀",
    "ｚ",
]
BAD_DATES = [
    "2024.02.30",
    "2024.1.4",
    " 2024.01.11",
    "2024.01.11\n",
    "2024-01-18",
    "0000.00.00",
    "",
    "#",
]
BAD_TOKENS = [
    "",
    "ask",
    "#_0/5",
    "2024.02.30_1/2",
    "2024.01.04_01/2",
    "2024.01.04_-0/2",
    f"2024.01.04_{2**63}/2",
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    lines = _generate_order_lines(rng, items=60)
    files, sheet_rows, lines_by_branch = _generate_workbooks(rng)
    return {
        "order_lines": lines,
        "stock": _generate_stock(rng),
        "history_sheets": _generate_history_sheets(rng, lines),
        "watchlist": [
            {"sold_to_party_text": name}
            for name in ("Acme Ltd", "Acme Ltd", None, "Юг 😀", "C", "++")
        ],
        "export_workbooks": files,
        "sheet_rows": sheet_rows,
        "history_workbooks": _generate_history_workbooks(rng, lines_by_branch),
    }


def _generate_order_lines(rng: Random, items: int) -> list[dict]:
    keys = [
        ("1_2", "3"),
        ("1", "2_3"),
        *((str(rng.randint(1, 25)), str(10 * n)) for n in range(items)),
    ]
    lines = [row for key in keys for row in _generate_item_lines(rng, *key)]
    duplicates = rng.sample(lines, len(lines) // 20)
    lines += [
        row | {"received_at": row["received_at"] + timedelta(3)} for row in duplicates
    ]
    rng.shuffle(lines)
    return lines


def _generate_item_lines(rng: Random, document: str, item_number: str):
    def generate_confirmation():
        confirmed_date = requested_date + timedelta(
            rng.choice([-7, 0, 1, 3, 6, 7, 14, 21])
        )
        return None if rng.random() < 0.15 else confirmed_date, rng.choice(
            [2, 4, 5, 5, 6, 10, 10, 0, -1]
        )

    def maybe_replace(default, alternatives):
        return rng.choice(alternatives) if rng.random() < 0.04 else default

    created_date = EXPORT_DATES[1] + timedelta(
        rng.choice([-120, -30, -30, -14, -13, 0, 2, 7, 13, 28, 35, 42, 49])
    )
    requested_date = created_date + timedelta(rng.randint(0, 70))
    customer_id = rng.randrange(len(CUSTOMER_NAMES))
    material = rng.choice(MATERIALS)
    schedule, delivered_quantity = [
        generate_confirmation() for _ in range(rng.choice([1, 1, 2, 2, 3]))
    ], 0
    for export_date in EXPORT_DATES:
        if (
            created_date > MAX_CREATED_DATE_BY_EXPORT.get(export_date, export_date)
            or rng.random() < 0.1
        ):
            continue
        schedule = [
            generate_confirmation() if rng.random() < 0.3 else entry
            for entry in schedule
        ]
        schedule = maybe_replace(
            schedule, [schedule[:1], [*schedule, generate_confirmation()]]
        )
        delivered_quantity = maybe_replace(delivered_quantity, [4, 4, 12, -1])
        for confirmed_date, quantity in schedule:
            is_undated = (
                confirmed_date is None or export_date == DATE_WITHOUT_CURRENT_LINES
            )
            row = line(
                export_date=export_date,
                sales_document=document,
                sales_document_item=item_number,
                sd_document_category=(
                    "Returns"
                    if export_date in DATES_WITHOUT_CLEAN_LINES
                    else maybe_replace("Order", ["order", "Order "])
                ),
                sold_to_party=f"00{maybe_replace(customer_id, [0, 99])}",
                sold_to_party_text=maybe_replace(
                    CUSTOMER_NAMES[customer_id], CUSTOMER_NAMES
                ),
                customer_reference=rng.choice(["", "#", "NULL", " =1+1 ", 'a,"b"\\\n']),
                material=maybe_replace(material, MATERIALS),
                pl=f"0{len(material)}",
                mrp_controller=["K1", "k1", "K1 "][customer_id % 3],
                standard_lead_time=rng.choice(["7", "0028", "#", "12345", "7 "]),
                order_value=maybe_replace(
                    1.5, [0.0, -0.0, 1e20, float("nan"), float("-inf")]
                ),
                created_on=f"{created_date:%Y.%m.%d}",
                requested_date=f"{maybe_replace(requested_date, [created_date]):%Y.%m.%d}",
                confirmed_date="#" if is_undated else f"{confirmed_date:%Y.%m.%d}",
                order_quantity=maybe_replace(10, [9, 100]),
                confirmed_quantity=maybe_replace(0, [3]) if is_undated else quantity,
                delivery_quantity=maybe_replace(delivered_quantity, [0, 4]),
            )
            if rng.random() < 0.04:
                row |= dict.fromkeys(rng.sample(EXPORT_COLUMNS, rng.choice([1, 1, 2])))
            if rng.random() < 0.03:
                row[rng.choice(["created_on", "requested_date", "confirmed_date"])] = (
                    rng.choice(BAD_DATES)
                )
            days_late = (
                12 if export_date == EXPORT_DATES[2] else maybe_replace(0, [1, 14, 15])
            )
            yield row | {
                "received_at": row["received_at"]
                + timedelta(days_late, hours=rng.randint(0, 3))
            }


def _generate_stock(rng: Random) -> list[dict]:
    stock_levels = [
        0.0,
        0.0,
        -2.0,
        0.5,
        7.9,
        12.0,
        30.0,
        1e300,
        None,
        float("nan"),
        float("inf"),
    ]
    return [
        make_stock_row(
            material,
            rng.choice(stock_levels),
            export_date,
            base_unit=rng.choice(["PC"] * 9 + [None]),
        )
        for export_date in [*EXPORT_DATES, EXPORT_DATES[4] + timedelta(1)]
        for material in [
            "M1",
            "M2",
            "M3",
            " M4 ",
            "M5",
            "M6",
            "",
            "😀",
            "unordered",
            None,
        ]
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3]))
    ]


def _generate_history_sheets(rng: Random, lines: list[dict]) -> list[dict]:
    rows = []
    for order_line in (row for row in lines if row["export_date"] == EXPORT_DATES[1]):
        token = f"{order_line['confirmed_date']}_{order_line['confirmed_quantity']}/10"
        alternative_tokens = [
            "2024.01.04_5/10",
            "2024.01.11_4/10",
            f"2024.01.11_{-(2**63)}/10",
            None,
            rng.choice(BAD_TOKENS),
        ]
        for sheet_date in rng.sample(SHEET_DATES, 2):
            item_index = (
                f"{order_line['sales_document']}_{order_line['sales_document_item']}"
            )
            row = {
                "sheet_date": sheet_date,
                "item_index": rng.choice([item_index] * 9 + [None]),
                "so_mat_index": "1_M1",
            }
            for column_date in sorted(SHEET_DATES):
                cell = (
                    rng.choice([token, rng.choice(alternative_tokens)])
                    if column_date <= sheet_date
                    else None
                )
                row[f"confirmation_{column_date:%Y_%m_%d}"] = cell
            rows += [row | {"remark": token}] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_workbooks(
    rng: Random,
) -> tuple[list[dict], list[dict], dict[int, list[dict]]]:
    files, sheet_rows, lines_by_branch = [], [], {}
    for branch_id in (1, 2, 3):
        lines, stock = _generate_order_lines(rng, items=8), _generate_stock(rng)
        lines_by_branch[branch_id] = lines
        for export_date in rng.choices(EXPORT_DATES[1:8], k=11):
            sheets = make_export_sheets(
                *(
                    [row for row in rows if row["export_date"] == export_date]
                    for rows in (lines, stock)
                )
            )
            _inject_fault(rng, sheets)
            content = make_workbook(sheets, shared=rng.random() < 0.5)
            content = content[:200] if rng.random() < 0.08 else content
            files.append(
                make_workbook_record(
                    len(files),
                    content,
                    branch_id,
                    export_date,
                    hour=rng.choice([18, 19]),
                )
            )
            sheet_rows += [
                {
                    "archive_id": len(files),
                    "sheet_name": name,
                    "row_no": row_no,
                    "cells": [None if cell is None else str(cell) for cell in cells],
                }
                for name, rows in sheets.items()
                for row_no, cells in enumerate(rows)
            ]
    for export_date in EXPORT_DATES[8:]:
        files.append(
            make_workbook_record(
                len(files),
                _make_export_with_routes(lines_by_branch[3], export_date),
                3,
                export_date,
            )
        )
    return files, sheet_rows, lines_by_branch


def _make_export_with_routes(
    lines: list[dict], export_date: date
) -> dict[str, list[list]]:
    """Build an export in which every line appears twice, differing only in an extra column."""
    sheets = make_export_sheets(
        [row for row in lines if row["export_date"] == export_date] * 2
    )
    header, *rows = sheets["Open_orders_A101"][2:]
    header += ["Route", "Ä=;", "route"]
    for row_index, cells in enumerate(rows):
        cells += [row_index, "", "repeated name"]
    return sheets


def _generate_history_workbooks(
    rng: Random, lines_by_branch: dict[int, list[dict]]
) -> list[dict]:
    """Generate history workbooks for two branches with exports and one without.

    Sheet dates fall before, on and between the export dates.
    """

    def generate_sheet(lines: list[dict]) -> list[list]:
        column_dates = rng.choices(
            [*SHEET_DATES, EXPORT_DATES[1], EXPORT_DATES[2] + timedelta(3)],
            k=rng.randint(1, 3),
        )
        header = [
            rng.choice(["Item Index"] * 9 + ["item"]),
            rng.choice(["SO_Mat_index", 7, None]),
        ]
        header += [
            "Confirmation_2024.02.30",
            *(f" CONFIRMATION {column_date:%Y.%m.%d}" for column_date in column_dates),
        ]
        rows = []
        for order_line in rng.choices(lines, k=rng.choice([0, 8, 12, 12])):
            item_index = (
                f"{order_line['sales_document']}_{order_line['sales_document_item']}"
            )
            cells = [
                f"{order_line['confirmed_date']}_{order_line['confirmed_quantity']}/10"
            ] * 4 + [None, 5, *BAD_TOKENS[:2]]
            rows.append(
                [
                    rng.choice([item_index] * 9 + [None]),
                    "1_M1",
                    "x",
                    *rng.choices(cells, k=len(column_dates)),
                ]
            )
        return [cells[::-1] for cells in (header, [], *rows, *rows[:1])]

    files = []
    for branch_id, lines in [
        (1, lines_by_branch[1]),
        (2, lines_by_branch[2]),
        (4, lines_by_branch[3]),
    ] * 4:
        content = make_workbook(
            {
                f"Tab {sheet_index}": generate_sheet(lines)
                for sheet_index in range(rng.randint(1, 4))
            }
        )
        content = content[:200] if rng.random() < 0.2 else content
        files.append(
            history_file(len(files), content, branch_id, hour=rng.choice([18, 19]))
        )
    return files


def _inject_fault(rng: Random, sheets: dict[str, list[list]]) -> None:
    orders = sheets["Open_orders_A101"]
    header, fault_type = orders[2], rng.randrange(16)
    for cells in orders[3:]:
        if rng.random() < 0.15:
            cells[rng.choice([14, 18, 19, 20])] = rng.choice(
                ["4.0", "-0", 2.5, "12 pcs", "1e3", " 4", 2**63]
            )
    header[3] = rng.choice(["Sold-To Party", "\N{NO-BREAK SPACE}SOLD-TO \n party\t"])
    if fault_type == 0:
        del sheets[rng.choice(list(sheets))]
    elif fault_type == 1:
        orders.insert(0, ["one row too low"])
    elif fault_type == 2:
        header += ["material", "Note", "note"]
    elif fault_type == 3:
        header += [" ", "Ü Note"]
        for cells in orders[4:]:
            cells += [None, "seen"]
    elif fault_type == 4:
        sheets["Open_orders_A101"] = [
            *orders[:2],
            *(cells[::-1] for cells in orders[2:]),
            [],
            ["Total"],
        ]
    elif fault_type == 5:
        sheets["Notes"] = [[None, "a note"], [], [7]]
