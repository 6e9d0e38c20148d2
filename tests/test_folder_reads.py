"""Each folder review step reads only the partitions of the unpacked workbooks that it needs."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from orderwatch.plans import folder_review
from orderwatch.plans.folder_review import DEFAULT_FILE_NAMES, FolderReview
from orderwatch.storage.scratch import ScratchDir
from tests.builders import (
    FRIDAY,
    make_export_sheets,
    make_input_df,
    line,
    make_empty_watchlist,
    make_stock_row,
    values,
    make_workbook,
    make_workbook_record,
)


def make_history_sheet(month_day, *rows):
    return [["item_index", f"Confirmation_2023.{month_day}"], *rows]


def deliver_and_review(spark, root, store, files, history_sheets):
    for folder in {folder for folder, _ in files}:
        (root / folder).mkdir(parents=True)
        (root / folder / DEFAULT_FILE_NAMES.history).write_bytes(
            make_workbook(history_sheets)
        )
    export_dfs = [
        make_input_df(spark, "export_workbooks", [file]).withColumn(
            "folder", F.lit(folder)
        )
        for folder, file in files
    ]
    review = FolderReview(str(root), store)
    review.review(
        make_empty_watchlist(spark),
        export_dfs[0] if len(export_dfs) == 1 else export_dfs[0].union(export_dfs[1]),
    )
    return review


def test_partitions_headers_and_sheets_separately_and_parses_history_before_matching(
    spark, store, tmp_path, monkeypatch
):
    def spy_keep(scratch, df, *columns):
        persisted_df = original_keep(scratch, df, *columns)
        if df.sparkSession is spark and "cells" in df.columns:
            for file in persisted_df.inputFiles():
                file_rows = (
                    pq.ParquetFile(file.removeprefix("file:"))
                    .read(["sheet_name", "row_no"])
                    .to_pylist()
                )
                sections = {
                    (
                        row["sheet_name"],
                        (row["row_no"] or 0) > header_rows[row["sheet_name"]],
                    )
                    for row in file_rows
                }
                mixed_file_flags.append(
                    len(sections) > 1 and any(is_body for _, is_body in sections)
                )
        return persisted_df

    def spy_change_report(current_df, previous_df, *args):
        plans.append(previous_df._jdf.queryExecution().optimizedPlan().toString())
        return original_change_report(current_df, previous_df, *args)

    mixed_file_flags = []
    plans = []
    original_keep = ScratchDir.keep
    original_change_report = folder_review.change_report
    header_rows = {"Open_orders_A101": 2, "MBEW_A101": 1, "Old": 0}
    monkeypatch.setattr(ScratchDir, "keep", spy_keep)
    monkeypatch.setattr(folder_review, "change_report", spy_change_report)
    export = make_workbook_record(
        1, make_export_sheets([line("1_10")], [make_stock_row()])
    )
    history_sheets = {"Old": make_history_sheet("08.11", ["1_10", "2023.08.31_10/10"])}
    review = deliver_and_review(
        spark, tmp_path / "senders", store, [("north", export)], history_sheets
    )

    assert mixed_file_flags and not any(mixed_file_flags)
    assert plans and not any("cells" in plan for plan in plans)
    assert values(review.run_log(), "change_rows", "changed_rows") == [(1, 1)]


def test_joins_stock_once_and_quarantines_rows_only_from_compared_sheet(
    spark, store, tmp_path, monkeypatch
):
    def spy_keep(scratch, df, *columns):
        if df.sparkSession is spark and "total_stock" in df.columns:
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_keep(scratch, df, *columns)

    def spy_quarantine(review, name, df):
        if df.sparkSession is spark:
            input_files[name] = df.inputFiles()
        original_quarantine(review, name, df)

    plans = []
    input_files = {}
    original_keep = ScratchDir.keep
    original_quarantine = FolderReview._quarantine
    monkeypatch.setattr(ScratchDir, "keep", spy_keep)
    monkeypatch.setattr(FolderReview, "_quarantine", spy_quarantine)
    export = make_workbook_record(
        1,
        make_export_sheets(
            [line("1_10"), line("2_10", confirmed_date="#")], 2 * [make_stock_row()]
        ),
    )
    # The null key and the malformed tokens are synthetic test data.
    history_sheets = {
        "Older": make_history_sheet("08.04", ["1_10", "later"]),
        "Old": make_history_sheet(
            "08.11",
            *2 * [["1_10", "2023.08.31_10/10"]],
            [None, "2023.08.31_1/1"],
            ["2_10", "soon"],
        ),
    }
    review = deliver_and_review(
        spark, tmp_path / "senders", store, [("north", export)], history_sheets
    )

    assert values(review.run_log(), "change_rows", "changed_rows") == [(1, 1)]
    rejected_rows = values(
        store.table("quarantine/history_rows").read(), "sheet_name", "reason"
    )
    assert rejected_rows == [("Old", "bad_token"), ("Old", "no_item_index")]
    assert sum("MBEW_A101" in plan for plan in plans) == 1
    assert not any("_body=" in file for file in input_files["history_rows"])


def test_handles_null_keys_duplicates_empty_sheets_and_same_file_in_two_folders(
    spark, store, tmp_path
):
    valid_row = ["1_10", "2023.08.31_10/10"]
    history_sheets = {
        "Old": make_history_sheet(
            "08.04", [None, "2023.08.31_1/1"], valid_row, valid_row, ["2_10", "soon"]
        ),
        "Without keys": make_history_sheet("08.10", [None, "2023.08.31_10/10"]),
        "Empty": make_history_sheet("08.11"),
        "Later": make_history_sheet("08.25", valid_row),
    }
    lines = [line("1_10"), line("1_10"), line("2_10"), line("3_10", material=None)]
    export = make_workbook_record(
        1, make_export_sheets(lines, [make_stock_row(), make_stock_row(None)])
    )
    review = deliver_and_review(
        spark,
        tmp_path / "senders",
        store,
        [("north", export), ("south", export)],
        history_sheets,
    )

    log_rows = values(
        review.run_log(),
        "folder",
        "previous_snapshot_date",
        "change_rows",
        "changed_rows",
    )
    assert log_rows == [
        (folder, FRIDAY.replace(day=4), 2, 1) for folder in ("north", "south")
    ]
    new_snapshot_df = review.contents().filter(F.col("snapshot_date") == FRIDAY)
    assert values(new_snapshot_df, "folder", "item_index") == [
        (folder, item) for folder in ("north", "south") for item in ("1_10", "2_10")
    ]
    assert set(values(store.table("quarantine/history_rows").read(), "reason")) == {
        "no_item_index",
        "bad_token",
    }
    assert set(values(store.table("quarantine/sheet_rows").read(), "sheet_name")) == {
        "Open_orders_A101",
        "MBEW_A101",
    }
