"""Pure-Python reference implementation of the review, used to verify the Spark jobs."""

from __future__ import annotations

import io
import math
import re
import zipfile
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from functools import cache
from xml.dom import minidom

from orderwatch.schemas import DATE_COLUMNS, EXPORT_COLUMNS, QUANTITY_COLUMNS
from tests.builders import read_rows

DESCRIPTIVE_COLUMNS = (
    "item_index",
    "so_mat_index",
    "pl",
    "sold_to_party_text",
    "requested_date",
    "total_stock",
)
PROMISE_COLUMNS = ("confirmed_date", "confirmed_quantity", "open_qty", "token")


def group_by(rows, *keys) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def parse_date(text: str) -> date | None:
    try:
        return (
            date(*map(int, text.split(".")))
            if re.fullmatch(r"\d{4}\.\d\d\.\d\d", text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def next_weekday(day: date, weekday: int) -> date:
    return next(
        day + timedelta(offset)
        for offset in range(7)
        if (day + timedelta(offset)).isoweekday() == weekday
    )


def next_thursday(day: date) -> date:
    return next_weekday(day, 4)


def is_complete(row: dict) -> bool:
    return all(
        math.isfinite(value) if isinstance(value, float) else value is not None
        for value in row.values()
    )


def with_dates(row: dict) -> dict | None:
    dates = {name: parse_date(row[name]) for name in DATE_COLUMNS}
    valid = all(
        dates[name] or (name, row[name]) == ("confirmed_date", "#")
        for name in DATE_COLUMNS
    )
    return row | dates if valid else None


def build_order_book(lines, stock) -> list[dict]:
    stock_by_key = group_by(filter(is_complete, stock), "export_date", "material")
    return [
        row
        | {
            "item_index": f"{row['sales_document']}_{row['sales_document_item']}",
            "so_mat_index": f"{row['sales_document']}_{row['material']}",
            "total_stock": stock_row["total_stock"],
        }
        for row in map(with_dates, filter(is_complete, lines))
        if row and row["sd_document_category"] == "Order"
        for stock_row in stock_by_key.get(
            (row["export_date"], row["material"]), [{"total_stock": None}]
        )
    ]


def classify_matches(
    lines: list[dict], previous_rows: list[dict]
) -> list[tuple[dict, dict, str]]:
    """Cross join one item's distinct lines with its previous rows and label each pair with its match outcome."""
    pairs = [(line, row) for line in lines for row in previous_rows or [{}]]
    matched_tokens = {
        line["token"] for line, row in pairs if line["token"] == row.get("token")
    }

    def is_matched_elsewhere(line, row):
        return line["token"] != row.get("token") and bool(
            {line["token"], row.get("token")} & matched_tokens
        )

    def quantity_diff(line, row):
        return abs(line["confirmed_quantity"] - (row.get("confirmed_quantity") or 0))

    candidates = [pair for pair in pairs if not is_matched_elsewhere(*pair)]
    confirmed_total = sum(line["confirmed_quantity"] for line, _ in candidates)
    is_balanced = confirmed_total == max(line["open_qty"] for line, _ in candidates)
    max_diff = (
        math.inf if is_balanced else min(quantity_diff(*pair) for pair in candidates)
    )
    return [
        (
            *pair,
            (
                "settled_elsewhere"
                if is_matched_elsewhere(*pair)
                else "not_nearest" if quantity_diff(*pair) > max_diff else "kept"
            ),
        )
        for pair in pairs
    ]


def is_valid_token(cell: str | None) -> bool:
    match = re.fullmatch(r"(.{10})_(-?\d+)/(-?\d+)", cell or "")
    numbers = match.groups()[1:] if match else ()
    return (
        match
        and parse_date(match[1])
        and all(str(int(n)) == n and -(2**63) <= int(n) < 2**63 for n in numbers)
    )


def imported_history(sheet_rows) -> dict[date, list[dict]]:
    rows = []
    for record in (row for row in sheet_rows if row["item_index"] is not None):
        names = sorted(
            (name for name in record if name.startswith("confirmation_")), reverse=True
        )
        trail = ";".join(
            f"{name[13:].replace('_', '.')}={record[name]}"
            for name in names
            if is_valid_token(record[name])
        )
        keys = {name: record[name] for name in ("item_index", "so_mat_index")}
        rows.append({"snapshot_date": record["sheet_date"], **keys, "trail": trail})
    return dict(group_by(rows, "snapshot_date"))


def run(
    order_book: list[dict],
    history: dict[date, list[dict]],
    watchlist: set,
    weekday=4,
    days_later=0,
) -> dict:
    """Review one export's order book, store its snapshot in ``history``, and return its run log entry."""
    export_date = order_book[0]["export_date"] if order_book else None
    confirmed = [row for row in order_book if row["confirmed_date"]]
    cutoff = max((row["created_on"] for row in confirmed), default=None)
    current = [
        _with_token(row)
        for row in confirmed
        if row["delivery_quantity"] <= 0 or row["confirmed_date"] > cutoff
    ]
    snapshot_date = max((row["created_on"] for row in current), default=None)
    previous_date = max(
        (day for day in history if snapshot_date and day < snapshot_date), default=None
    )

    pairs = (
        _kept(current, history[previous_date])
        if previous_date
        else [(line, {}) for line in current]
    )
    changes = [
        _build_change_row(
            *pair,
            snapshot_date,
            export_date + timedelta(days_later),
            watchlist,
            weekday,
        )
        for pair in pairs
    ]
    if changes:
        history[snapshot_date] = changes

    def column_max(lines, name):
        return max(row[name] for row in lines)

    items = group_by(order_book, "item_index").values()
    short_items = [
        rows
        for rows in items
        if column_max(rows, "order_quantity")
        > sum(row["confirmed_quantity"] for row in rows)
    ]
    return {
        "export_date": export_date,
        "snapshot_date": snapshot_date,
        "previous_snapshot_date": previous_date,
        "partly_delivered_lines": len(confirmed) - len(current),
        "forgotten_lines": sum(
            row["delivery_quantity"] == 0 and row["confirmed_date"] < snapshot_date
            for row in current
        ),
        "short_items": len(short_items),
        "reported_items": sum(
            (column_max(rows, "requested_date") - export_date).days <= 42
            and (export_date - column_max(rows, "created_on")).days >= 14
            for rows in short_items
        ),
        "change_rows": len(changes),
        "changed_rows": sum(row["changed"] for row in changes),
        "focus_rows": sum(row["focus"] != "" for row in changes),
    }


def aggregate_items(order_book: list[dict]) -> list[dict]:
    items = []
    for rows in group_by(order_book, "export_date", "item_index").values():
        item = {
            name: max(
                (row[name] for row in rows if row[name] is not None), default=None
            )
            for name in rows[0]
        }
        items.append(
            item
            | {
                "not_confirmed": item["order_quantity"]
                - sum(row["confirmed_quantity"] for row in rows)
            }
        )
    return items


def is_reported(item: dict) -> bool:
    due_in = item["requested_date"] - item["export_date"]
    age = item["export_date"] - item["created_on"]
    return item["not_confirmed"] > 0 and due_in.days <= 42 and age.days >= 14


def get_run_history_rows(history: dict[date, list[dict]]) -> list[dict]:
    return [row for rows in history.values() for row in rows if "export_date" in row]


class ExportDataset:
    """The order lines, stock and watchlist of a data directory, with order books keyed by export date."""

    def __init__(self, data_dir: str) -> None:
        self.lines = read_rows(data_dir, "order_lines")
        self.stock = read_rows(data_dir, "stock")
        self.books = dict(
            sorted(
                group_by(
                    build_order_book(self.lines, self.stock), "export_date"
                ).items()
            )
        )
        self.watchlist = {
            row["sold_to_party_text"] for row in read_rows(data_dir, "watchlist")
        }
        self.sheets = read_rows(data_dir, "history_sheets")

    def history_after(self, order_books, imported=True) -> dict[date, list[dict]]:
        history = imported_history(self.sheets) if imported else {}
        for order_book in order_books:
            run(order_book, history, self.watchlist)
        return history

    def first_changes(self, imported=True) -> list[dict]:
        return get_run_history_rows(
            self.history_after([self.books[min(self.books)]], imported)
        )

    def all_changes(self) -> list[dict]:
        return get_run_history_rows(self.history_after(self.books.values()))


def _get_descriptive_columns(line: dict) -> tuple[str, ...]:
    return (*DESCRIPTIVE_COLUMNS, "extras") if "extras" in line else DESCRIPTIVE_COLUMNS


def _with_token(row: dict) -> dict:
    open_qty = row["order_quantity"] - row["delivery_quantity"]
    token = f"{row['confirmed_date']:%Y.%m.%d}_{row['confirmed_quantity']}/{open_qty}"
    return row | {"open_qty": open_qty, "token": token}


def _kept(
    current_lines: list[dict], snapshot_rows: list[dict]
) -> list[tuple[dict, dict]]:
    def parse_previous_row(row):
        entries = dict(entry.split("=") for entry in row["trail"].split(";") if entry)
        token = entries.get(f"{row['snapshot_date']:%Y.%m.%d}")
        return {
            "trail": row["trail"],
            "token": token,
            "confirmed_quantity": token and int(re.split("[_/]", token)[1]),
        }

    snapshot_by_item = group_by(snapshot_rows, "item_index")
    matches = []
    for item, lines in group_by(current_lines, "item_index").items():
        distinct = [
            group[0]
            for group in group_by(
                lines, *_get_descriptive_columns(lines[0]), "token"
            ).values()
        ]
        previous = [
            parse_previous_row(group[0])
            for group in group_by(snapshot_by_item[item], "trail").values()
        ]
        matches += [
            (line, row)
            for line, row, outcome in classify_matches(distinct, previous)
            if outcome == "kept"
        ]
    return matches


def _build_change_row(
    line: dict,
    previous: dict,
    snapshot_date: date,
    today: date,
    watchlist: set,
    weekday: int,
) -> dict:
    previous_token = previous.get("token")
    due_date = next_weekday(line["requested_date"], weekday)
    changed = previous_token not in (None, line["token"])
    improved = previous_token is None or line["token"][:10] < previous_token[:10]
    overdue = line["confirmed_date"] > due_date
    is_waiting = overdue and line["confirmed_date"] != next_weekday(today, weekday)
    on_watchlist = line["sold_to_party_text"] in watchlist
    tags = {
        "watchlist_overdue": on_watchlist and is_waiting,
        "watchlist_changed": on_watchlist and changed and not improved and overdue,
        "overdue+available": is_waiting
        and (line["total_stock"] or 0) > 0
        and due_date <= next_weekday(today, weekday),
    }
    return {
        name: line[name]
        for name in ("export_date", *_get_descriptive_columns(line), *PROMISE_COLUMNS)
    } | {
        "snapshot_date": snapshot_date,
        "focus": ", ".join(tag for tag, applies in tags.items() if applies),
        "changed": changed,
        "improved": improved,
        "overdue": overdue,
        "previous_token": previous_token,
        "trail": ";".join(
            filter(
                None,
                [f"{snapshot_date:%Y.%m.%d}={line['token']}", previous.get("trail")],
            )
        ),
    }


@cache
def sheets_of(content: bytes) -> dict[str, dict[tuple[int, int], tuple[str, bool]]]:
    """Parse a workbook into ``{sheet: {(row, column): (value, is_text)}}``. An unreadable file has no sheets."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(element, tag):
        return "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )

    strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheets = {}
    for tab in find_elements("xl/workbook.xml", "sheet"):
        cells = sheets[tab.getAttribute("name")] = {}
        for row in find_elements("xl/" + targets[tab.getAttribute("r:id")], "row"):
            for col, cell in enumerate(row.getElementsByTagName("c")):
                # A cell without an address takes its column from its position in the row.
                address = re.fullmatch(
                    r"([A-Z])(\d+)",
                    cell.getAttribute("r") or chr(65 + col) + row.getAttribute("r"),
                )
                cell_type = cell.getAttribute("t")
                value = get_text(cell, "v") + get_text(cell, "t")
                if cell.getElementsByTagName("v") or cell_type == "inlineStr":
                    position = int(address[2]) - 1, ord(address[1]) - 65
                    cells[position] = (
                        strings[int(value)] if cell_type == "s" else value,
                        bool(cell_type),
                    )
    return sheets


def parse_header_names(cells: dict, header_row: int) -> dict[int, str]:
    header = {
        col: "_".join(text.split())
        for (row_no, col), (text, _) in cells.items()
        if row_no == header_row
    }
    return {
        col: name.replace("-", "_").encode().lower().decode()
        for col, name in header.items()
        if name
    }


def get_first_column_indexes(names: dict[int, str]) -> dict[str, int]:
    return {name: col for col, name in sorted(names.items(), reverse=True)}


def sheet_rows(
    file: dict, sheet_name: str, header_row: int, required, with_extras=False
) -> list[dict] | None:
    """Return a sheet's valid rows with numbers parsed and dates left as strings, or None if the sheet is rejected."""
    cells = sheets_of(file["content"]).get(sheet_name, {})
    names = parse_header_names(cells, header_row)
    extras = sorted(
        (name, col)
        for name, col in get_first_column_indexes(names).items()
        if name not in required
    )
    if any(list(names.values()).count(name) != 1 for name in required):
        return None

    rows = []
    for row_no in sorted({row_no for row_no, _ in cells if row_no > header_row}):
        if all((row_no, col) in cells for col in names):
            row = {
                name: _number(name, cells[row_no, col][0])
                for col, name in names.items()
                if name in required
            }
            if None not in row.values() and (
                "created_on" not in row or with_dates(row)
            ):
                metadata = {
                    name: file[name]
                    for name in ("workbook_id", "branch_id", "export_date")
                }
                if with_extras:
                    row["extras"] = ";".join(
                        f"{name}={cells[row_no, col][0]}" for name, col in extras
                    )
                rows.append(row | metadata | {"row_no": row_no})
    return rows


def parse_order_rows(file: dict, with_extras=False) -> list[dict] | None:
    return sheet_rows(file, "Open_orders_A101", 2, EXPORT_COLUMNS, with_extras)


def stock_rows(file: dict) -> list[dict] | None:
    return sheet_rows(file, "MBEW_A101", 1, ("material", "total_stock"))


def is_accepted(file: dict) -> bool:
    return None not in (parse_order_rows(file), stock_rows(file))


def get_latest_files(files) -> list[dict]:
    """Return the most recently received file per branch and export date, sorted by those keys."""
    groups = sorted(group_by(files, "branch_id", "export_date").items())
    return [
        max(group, key=lambda file: (file["received_at"], file["workbook_id"]))
        for _, group in groups
    ]


def compute_branch_review(
    files, watchlist: set, imported=(), with_extras=False
) -> tuple[list[dict], list[dict]]:
    """Return the run log and the stored history rows for all branches."""
    histories, log = defaultdict(dict), []
    for (branch, snapshot_date), rows in group_by(
        imported, "branch_id", "snapshot_date"
    ).items():
        histories[branch][snapshot_date] = rows
    for file in get_latest_files(filter(is_accepted, files)):
        entry = run(
            build_order_book(parse_order_rows(file, with_extras), stock_rows(file)),
            histories[file["branch_id"]],
            watchlist,
        )
        log.append(
            entry
            | {name: file[name] for name in ("workbook_id", "branch_id", "export_date")}
        )
    return log, [
        row | {"branch_id": branch}
        for branch, history in histories.items()
        for row in sum(history.values(), [])
    ]


def compute_folder_review(
    files, history_workbooks, watchlist: set
) -> tuple[list[dict], list[dict]]:
    """Review accepted files in arrival order and return the run log and the rows of each branch's two output files."""
    histories = defaultdict(dict)
    reports = {}
    log = []
    for file in select_history_files(history_workbooks):
        for row in (
            row for rows in _parse_history_sheets(file).values() for row in rows
        ):
            cells = sheets_of(file["content"])[row["sheet_name"]]
            focus, *_ = cells.get(
                (
                    row["row_no"],
                    get_first_column_indexes(parse_header_names(cells, 0)).get("focus"),
                ),
                [""],
            )
            histories[file["branch_id"]].setdefault(row["snapshot_date"], []).append(
                row | {"focus": focus}
            )
    for file in sorted(
        filter(is_accepted, files),
        key=lambda file: (file["received_at"], file["workbook_id"]),
    ):
        order_book = build_order_book(
            parse_order_rows(file, with_extras=True), stock_rows(file)
        )
        entry = run(order_book, histories[file["branch_id"]], watchlist)
        log.append(
            entry | {name: file[name] for name in ("workbook_id", "export_date")}
        )
        reports[file["branch_id"]] = list(
            filter(is_reported, aggregate_items(order_book))
        )

    columns = (
        "snapshot_date",
        "item_index",
        "confirmed_date",
        "not_confirmed",
        "focus",
        "trail",
    )
    history_rows = {
        branch: sum(snapshots.values(), []) for branch, snapshots in histories.items()
    }
    return log, [
        {"branch_id": branch, "file_name": file_name}
        | {name: row.get(name) for name in columns}
        for file_name, rows_by_branch in {
            "Delivery_confirmations.xlsx": history_rows,
            "Not_confirmed_orders.xlsx": reports,
        }.items()
        for branch, rows in rows_by_branch.items()
        for row in rows
    ]


def select_history_files(files, selector=max) -> list[dict]:
    """Return each branch's latest accepted history workbook, or its earliest if ``selector`` is ``min``."""
    accepted = group_by(
        [file for file in files if _parse_history_sheets(file)], "branch_id"
    ).values()
    return [
        selector(group, key=lambda file: (file["received_at"], file["history_id"]))
        for group in accepted
    ]


def parse_history_workbooks(files, selector=max) -> list[dict]:
    return [
        row
        for file in select_history_files(files, selector)
        for rows in _parse_history_sheets(file).values()
        for row in rows
    ]


def _parse_history_sheets(file: dict) -> dict[str, list[dict]]:
    sheets = {}
    for sheet_name, cells in sheets_of(file["content"]).items():
        column_indexes = get_first_column_indexes(parse_header_names(cells, 0))
        dates = sorted(
            name[13:]
            for name in column_indexes
            if name.startswith("confirmation_") and parse_date(name[13:])
        )[::-1]
        if dates and "item_index" in column_indexes:
            metadata = {name: file[name] for name in ("branch_id", "history_id")} | {
                "sheet_name": sheet_name
            }
            sheets[dates[0]] = [
                _parse_history_row(
                    {
                        name: cells.get((row_no, col), [None])[0]
                        for name, col in column_indexes.items()
                    },
                    dates,
                )
                | dict(metadata, row_no=row_no)
                for row_no, column_no in cells
                if row_no > 0 and column_no == column_indexes["item_index"]
            ]
    return sheets


def _parse_history_row(cells: dict, dates: list[str]) -> dict:
    confirmations = {day: cells[f"confirmation_{day}"] for day in dates}
    token_parts = (
        re.split("[_/]", confirmations[dates[0]])
        if is_valid_token(confirmations[dates[0]])
        else None
    )
    return {
        "snapshot_date": parse_date(dates[0]),
        "item_index": cells["item_index"],
        "so_mat_index": cells.get("so_mat_index"),
        "confirmed_date": token_parts and parse_date(token_parts[0]),
        "confirmed_quantity": token_parts and int(token_parts[1]),
        "open_qty": token_parts and int(token_parts[2]),
        "trail": ";".join(
            f"{day}={cell}"
            for day, cell in confirmations.items()
            if is_valid_token(cell)
        ),
        "bad_cells": sum(
            cell is not None and not is_valid_token(cell)
            for cell in confirmations.values()
        ),
    }


def _number(column: str, text: str):
    if column not in ("order_value", "total_stock", *QUANTITY_COLUMNS):
        return text
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return None
    if column not in QUANTITY_COLUMNS:
        return float(text)
    number = Decimal(text)
    return int(number) if number == int(number) and -(2**63) <= number < 2**63 else None
