"""Each export file overwrites the report and appends to the history workbook in its sender's folder."""

from __future__ import annotations

import os

from orderwatch import Rules
from orderwatch.cli import main
from orderwatch.operators.items import REPORT_COLUMNS
from orderwatch.plans.folder_review import DEFAULT_FILE_NAMES, FolderReview
from orderwatch.sources.parquet import DataFolder
from orderwatch.storage import folders
from tests import by_hand
from tests.builders import (
    FRIDAY,
    assert_same_rows,
    parse_month_day,
    make_export_sheets,
    line,
    make_empty_watchlist,
    read_rows,
    stopped_at,
    values,
    make_workbook,
)

REPORT = DEFAULT_FILE_NAMES.report
HISTORY = DEFAULT_FILE_NAMES.history


def deliver_workbook(folder, hour, export_date, *lines, content=None):
    path = folder / f"export {export_date:%d.%m.%Y} at {hour}.xlsx"
    folder.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content or make_workbook(make_export_sheets(lines)))
    os.utime(path, (3600 * hour, 3600 * hour))


def read_sheet_values(path):
    """Return each sheet's rows as lists of values, with None for blank cells."""
    sheets = {}
    for name, cells in by_hand.sheets_of(path.read_bytes()).items():
        rows, columns = (range(max(indices) + 1) for indices in zip(*cells))
        sheets[name] = [
            [cells.get((row_no, col_no), [None])[0] for col_no in columns]
            for row_no in rows
        ]
    return sheets


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_multi_folder_review_matches_sequential_runs(spark, store, messy_dir, tmp_path):
    tables = DataFolder(spark, messy_dir)
    root = tmp_path / "senders"
    export_files = [
        file
        for file in read_rows(messy_dir, "export_workbooks")
        if file["workbook_id"] % 11 < 3
    ]
    history_files = read_rows(messy_dir, "history_workbooks")
    for file in by_hand.select_history_files(history_files):
        (root / str(file["branch_id"])).mkdir(parents=True)
        (root / str(file["branch_id"]) / HISTORY).write_bytes(file["content"])

    review = FolderReview(str(root), store, Rules(extras_tell_apart=True))
    exports_df = (
        tables.read("export_workbooks")
        .filter("workbook_id % 11 < 3")
        .selectExpr("*", "string(branch_id) folder")
    )
    log_df = review.review(tables.read("watchlist"), exports_df)

    watchlist = set(values(read_rows(messy_dir, "watchlist"), "sold_to_party_text"))
    expected_log, expected_contents = by_hand.compute_folder_review(
        export_files, history_files, watchlist
    )
    assert_same_rows(log_df.drop("folder", "file_name", "received_at"), expected_log)
    assert_same_rows(
        review.contents().selectExpr("* EXCEPT (folder)", "bigint(folder) branch_id"),
        expected_contents,
    )
    assert {path.name for path in get_file_mtimes(root)} == {REPORT, HISTORY}


def test_single_folder_handles_interruptions_manual_edits_and_restarts(
    store, tmp_path, monkeypatch
):
    def run_cli():
        monkeypatch.setattr(folders, "_OWN_PATHS", set())
        main(
            [
                "review-folders",
                "--folder",
                str(folder),
                "--output",
                store.path,
                "--report-file",
                "Open items.xlsx",
            ]
        )

    folder = tmp_path / "Deliveries ü"
    first_date = parse_month_day("08.11")
    unconfirmed_line = line(
        "2_10",
        first_date,
        created_on="2023.07.01",
        confirmed_date="#",
        confirmed_quantity=0,
    )
    deliver_workbook(
        folder,
        1,
        first_date,
        line("1_10", first_date),
        unconfirmed_line,
        line(plant=None),
        line(sd_document_category="Returns"),
    )
    deliver_workbook(folder, 2, first_date, content=b"not a workbook")
    with stopped_at(store.location("run_log")):
        run_cli()
    run_cli()
    header, row = read_sheet_values(folder / "Open items.xlsx")["Sheet1"]
    assert header == list(REPORT_COLUMNS) and row[-3:] == ["#", "10", "10"]
    (seed_sheet,) = read_sheet_values(folder / HISTORY).items()
    assert seed_sheet[0] == "Confirmation_2023.08.11" and [
        cells[-1] for cells in seed_sheet[1]
    ] == [seed_sheet[0], "2023.09.07_10/10"]
    expected_quarantine = {
        "files": ["unreadable"] * 2,
        "sheet_rows": ["blank"],
        "order_lines": ["not_an_order"],
    }
    for name, reasons in expected_quarantine.items():
        assert values(store.table(f"quarantine/{name}").read(), "reason") == reasons

    mtimes_before = get_file_mtimes(tmp_path)
    run_cli()
    assert get_file_mtimes(tmp_path) == mtimes_before

    seed_sheet[1][1][-1] = "2023.08.31_10/10"
    (folder / HISTORY).write_bytes(
        make_workbook({"Notes": [["call them"]], seed_sheet[0]: seed_sheet[1]})
    )
    deliver_workbook(folder, 3, FRIDAY, line("1_10"))
    run_cli()
    sheets = read_sheet_values(folder / HISTORY)
    assert list(sheets.items())[:2] == [("Notes", [["call them"]]), seed_sheet]
    assert sheets["Confirmation_2023.08.18"][1][-2:] == [
        "2023.09.07_10/10",
        "2023.08.31_10/10",
    ]
    assert (
        read_sheet_values(folder / "Open items.xlsx") == {"Sheet1": [header]}
        and len(get_file_mtimes(folder)) == 5
    )
    log_df = store.table("run_log").read()
    assert values(log_df, "folder", "export_date", "changed_rows") == [
        ("", first_date, 0),
        ("", FRIDAY, 1),
    ]


def test_defers_folder_with_unreadable_history_without_blocking_others(
    spark, store, tmp_path
):
    root = tmp_path / "senders"
    for name in ("north", "south"):
        deliver_workbook(root / name, 1, FRIDAY, line())
    (root / "north" / HISTORY).write_bytes(b"half a file")
    mtimes_before = get_file_mtimes(root / "north")
    assert values(
        FolderReview(str(root), store).review(make_empty_watchlist(spark)), "folder"
    ) == ["south"]
    assert get_file_mtimes(root / "north") == mtimes_before
    assert values(store.table("quarantine/history_files").read(), "file_name") == [
        f"north/{HISTORY}"
    ]

    (root / "north" / HISTORY).write_bytes(make_workbook({"Notes": [["mended"]]}))
    mtimes_before = get_file_mtimes(root / "south")
    assert values(
        FolderReview(str(root), store).review(make_empty_watchlist(spark)), "folder"
    ) == ["north", "south"]
    assert list(read_sheet_values(root / "north" / HISTORY)) == [
        "Notes",
        "Confirmation_2023.08.18",
    ]
    assert get_file_mtimes(root / "south") == mtimes_before
