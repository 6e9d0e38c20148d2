"""Test the audit of manually maintained histories and the planning of stock transfers between branches."""

from __future__ import annotations

import math
import re
from collections import defaultdict

from orderwatch.analytics.history_audit import audit_history_edits
from orderwatch.analytics.transfers import plan_transfers
from orderwatch.plans.branch_histories import ImportedHistories
from tests import by_hand
from tests.builders import (
    assert_same_rows,
    parametrize_query,
    make_export_sheets,
    make_input_df,
    history_file,
    line,
    read_rows,
    make_stock_row,
    values,
    make_workbook_record,
)

TRANSFER_COLUMNS = (
    "export_date",
    "material",
    "taker_branch_id",
    "giver_branch_id",
    "units",
)


def compute_expected_findings(files):
    sheets_by_history_id = {
        file["history_id"]: by_hand.sheets_of(file["content"]) for file in files
    }
    for rows in by_hand.group_by(
        by_hand.parse_history_workbooks(files), "branch_id"
    ).values():
        rows_by_key = by_hand.group_by(rows, "snapshot_date", "item_index")
        for row in rows:
            latest_entry, _, older_entries = row["trail"].partition(";")
            current_token = (
                latest_entry[11:]
                if latest_entry.startswith(f"{row['snapshot_date']:%Y.%m.%d}=")
                else None
            )
            prior_history = older_entries if current_token else row["trail"]
            previous_date = max(
                (
                    snapshot_date
                    for snapshot_date, _ in rows_by_key
                    if snapshot_date < row["snapshot_date"]
                ),
                default=None,
            )
            previous_histories = {
                previous_row["trail"]
                for previous_row in rows_by_key.get(
                    (previous_date, row["item_index"]), []
                )
            } - {""}
            cells = sheets_by_history_id[row["history_id"]][row["sheet_name"]]
            column_indexes = by_hand.get_first_column_indexes(
                by_hand.parse_header_names(cells, 0)
            )
            token_columns = ("confirmed_date", "confirmed_quantity", "order_qty")
            token_fields = re.split("[_/]", current_token or "")
            cell_field_pairs = [
                (cells.get((row["row_no"], column_indexes.get(name))), field)
                for name, field in zip(token_columns, token_fields)
            ]
            findings = {
                "no_promise": not current_token,
                "promise_differs": current_token
                and any(cell and cell[0] != field for cell, field in cell_field_pairs),
                "past_lost": previous_histories and not prior_history,
                "past_differs": previous_date
                and prior_history
                and prior_history not in previous_histories,
            }
            output_columns = (
                "branch_id",
                "snapshot_date",
                "row_no",
                "history_id",
                "sheet_name",
                "item_index",
                "trail",
            )
            yield from (
                {name: row[name] for name in output_columns} | {"finding": name}
                for name in findings
                if findings[name]
            )


@parametrize_query("history_edit_audit", "messy_dir", "medium_dir")
def test_audit_matches_row_by_row_reference(result, data_dir):
    assert len(set(values(result, "finding"))) >= 3
    assert_same_rows(
        result, compute_expected_findings(read_rows(data_dir, "history_workbooks"))
    )


def test_audit_classifies_each_edit_type(spark, store):
    old_token = "2023.08.31_4/10"
    new_token = "2023.09.07_4/10"
    header = [
        "item_index",
        "Order qty",
        "Confirmation_2023.08.18",
        "Confirmation_2023.08.04",
    ]
    edited_rows = [
        ["sound", 10, new_token, old_token],
        ["erased", 10, None, old_token],
        ["retyped", "10.0", new_token, old_token],
    ]
    edited_rows += [
        ["cut", None, new_token, None],
        ["altered", 10, new_token, new_token],
        ["newcomer", 10, new_token],
        ["invented", 10, new_token, old_token],
    ]
    initial_sheet = [
        ["item_index", header[-1]],
        *([cells[0], old_token] for cells in edited_rows[:5]),
    ]
    sheets = {
        "A": initial_sheet,
        "No rows": [["item_index", "Confirmation_2023.08.11"]],
        "B": [header, *edited_rows],
    }
    histories = ImportedHistories(store)
    histories.take_in(
        make_input_df(spark, "history_workbooks", [history_file(1, sheets)])
    )
    assert values(
        audit_history_edits(histories.read()), "row_no", "item_index", "finding"
    ) == [
        (2, "erased", "no_promise"),
        (3, "retyped", "promise_differs"),
        (4, "cut", "past_lost"),
        (5, "altered", "past_differs"),
        (7, "invented", "past_differs"),
    ]


def compute_expected_transfers(files):
    supply = defaultdict(list)
    demand = defaultdict(list)
    for file in by_hand.get_latest_files(filter(by_hand.is_accepted, files)):
        stock = by_hand.stock_rows(file)
        items = by_hand.group_by(
            by_hand.aggregate_items(
                by_hand.build_order_book(by_hand.parse_order_rows(file), stock)
            ),
            "material",
        )
        for material in {*items, *values(stock, "material")}:
            stock_level = max(
                [
                    0,
                    *(
                        math.floor(row["total_stock"])
                        for row in stock
                        if row["material"] == material
                    ),
                ]
            )
            surplus = stock_level - sum(
                max(0, item["order_quantity"] - item["delivery_quantity"])
                for item in items[material]
            )
            reported_items, key = list(filter(by_hand.is_reported, items[material])), (
                file["export_date"],
                material,
            )
            if surplus > 0:
                supply[key].append((-surplus, file["branch_id"]))
            elif shortage := min(
                -surplus, sum(values(reported_items, "not_confirmed"))
            ):
                demand[key].append(
                    (
                        values(reported_items, "requested_date")[0],
                        file["branch_id"],
                        shortage,
                    )
                )
    for key, requests in demand.items():
        surplus_by_branch = {
            branch_id: -negated_surplus
            for negated_surplus, branch_id in sorted(supply[key])
        } | {None: math.inf}
        for _, destination, shortage in sorted(requests):
            for source in surplus_by_branch:
                if units := min(shortage, surplus_by_branch[source]):
                    shortage, surplus_by_branch[source] = (
                        shortage - units,
                        surplus_by_branch[source] - units,
                    )
                    yield dict(
                        zip(TRANSFER_COLUMNS, (*key, destination, source, units))
                    )


@parametrize_query("branch_stock_transfers", "messy_dir", "medium_dir")
def test_transfers_match_sequential_greedy_allocation(result, data_dir):
    assert result
    assert_same_rows(
        result, compute_expected_transfers(read_rows(data_dir, "export_workbooks"))
    )


def test_allocates_largest_surplus_to_earliest_request_first(spark, store):
    def make_branch_export(
        branch_id, stock_level, order_quantity=0, requested_date="2023.09.01"
    ):
        unconfirmed_line = line(
            created_on="2023.07.01",
            requested_date=requested_date,
            order_quantity=order_quantity,
            confirmed_quantity=0,
        )
        return make_workbook_record(
            branch_id,
            make_export_sheets(
                [unconfirmed_line], [make_stock_row(total_stock=stock_level)]
            ),
            branch_id,
        )

    files = [
        make_branch_export(1, 4.9),
        make_branch_export(2, 9.0, 2),
        make_branch_export(3, -5.0, 6),
        make_branch_export(4, 2.0, 10, "2023.08.20"),
    ]
    transfers_df = plan_transfers(
        make_input_df(
            spark, "export_workbooks", [*files, make_workbook_record(5, b"none", 5)]
        ),
        store,
    )
    assert values(transfers_df, *TRANSFER_COLUMNS[2:]) == [
        (3, None, 3),
        (3, 1, 3),
        (4, 1, 1),
        (4, 2, 7),
    ]
    assert set(
        values(store.table("quarantine/transfer_files").read(), "branch_id", "reason")
    ) == {(5, "unreadable")}
