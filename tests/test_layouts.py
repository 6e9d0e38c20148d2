from __future__ import annotations

from orderwatch.plans.loading import load_any_layout
from orderwatch.sources.sheets import ORDER_SHEET, STOCK_SHEET
from tests import by_hand
from tests.builders import (
    assert_same_rows,
    parametrize_query,
    make_input_df,
    read_rows,
    values,
    make_workbook_record,
)


def detect_layout_brute_force(file, standard_layout):
    sheets = by_hand.sheets_of(file["content"])
    fallback_locations = [
        (name, row_no)
        for name in reversed(sheets)
        for row_no in sorted({row_no for row_no, _ in sheets[name]})
    ]
    for i, location in enumerate(
        [(standard_layout.sheet_name, standard_layout.header_row), *fallback_locations]
    ):
        if (
            rows := by_hand.sheet_rows(file, *location, standard_layout.required)
        ) is not None:
            return "other" if i else "standard", *location, len(rows)
    return "not_found" if sheets else "unreadable", None, None, 0


@parametrize_query("workbook_layout_discovery", "messy_dir", "medium_dir")
def test_detected_layouts_match_brute_force_search(result, data_dir):
    expected = [
        dict(
            zip(
                ("status", "sheet_name", "header_row", "loaded_rows"),
                detect_layout_brute_force(file, standard_layout),
            ),
            role=role,
        )
        | {name: file[name] for name in ("workbook_id", "branch_id", "export_date")}
        for file in read_rows(data_dir, "export_workbooks")
        for role, standard_layout in {
            "orders": ORDER_SHEET,
            "stock": STOCK_SHEET,
        }.items()
    ]
    assert "other" in values(expected, "status")
    assert_same_rows(result, expected)


def test_prefers_standard_layout_then_first_header_of_last_matching_sheet(spark, store):
    header = ["Material", "TOTAL stock"]
    contents = [
        {"MBEW_A101": [header, header, ["standard", 1]], "Later": [header, ["no", 1]]},
        {
            "First": [header, ["no", 1]],
            "Last": [*[[]] * 500, header, ["low", 2], header],
            "Notes": [["stock"]],
        },
        {"MBEW_A101": [["Title"], [*header, "material"], ["no", 1, "no"]]},
        b"no workbook",
    ]
    files_df = make_input_df(
        spark,
        "export_workbooks",
        [
            make_workbook_record(*id_and_content)
            for id_and_content in enumerate(contents)
        ],
    )
    layouts_df = load_any_layout(files_df, {"stock": STOCK_SHEET}, store)
    assert values(
        layouts_df, "workbook_id", "status", "sheet_name", "header_row", "loaded_rows"
    ) == [
        (0, "standard", "MBEW_A101", 1, 1),
        (1, "other", "Last", 500, 1),
        (2, "not_found", None, None, 0),
        (3, "unreadable", None, None, 0),
    ]
    assert values(store.table("stock").read(), "material", "total_stock") == [
        ("low", 2.0),
        ("standard", 1.0),
    ]
    assert values(store.table("quarantine/stock_files").read(), "reason") == [
        "not_found",
        "unreadable",
    ]
    assert values(store.table("quarantine/stock_rows").read(), "row_no", "reason") == [
        (502, "bad_number")
    ]
