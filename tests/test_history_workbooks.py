"""Tests for importing branch histories from workbooks, applying corrections and writing back new sheets."""

from __future__ import annotations

from collections import Counter
from orderwatch.plans.branch_histories import ImportedHistories
from orderwatch.plans.branch_review import BranchReview
from orderwatch.plans.wide_sheets import read_new_sheets
from tests import by_hand
from tests.builders import (
    FRIDAY,
    assert_same_rows,
    parametrize_query,
    parse_month_day,
    make_export_sheets,
    make_input_df,
    history_file,
    list_index_files,
    line,
    make_empty_watchlist,
    read_rows,
    stopped_at,
    values,
    make_workbook_record,
)

TOKEN = "2023.09.07_10/10"
RETYPED = "2023.08.31_10/10"


def make_history_sheet(*tokens, dated="2023.08.11"):
    return [
        ["Item Index", f"Confirmation_{dated}"],
        *(["1_10", token] for token in tokens),
    ]


def compute_expected_histories(data_dir, select_file=max):
    watchlist = set(values(read_rows(data_dir, "watchlist"), "sold_to_party_text"))
    imported_rows = by_hand.parse_history_workbooks(
        read_rows(data_dir, "history_workbooks"), select_file
    )
    return by_hand.compute_branch_review(
        read_rows(data_dir, "export_workbooks"),
        watchlist,
        imported_rows,
        with_extras=True,
    )[1]


@parametrize_query("history_workbook_import", "messy_dir", "medium_dir")
def test_imports_latest_accepted_file_per_branch(result, data_dir):
    assert result
    assert_same_rows(
        result,
        by_hand.parse_history_workbooks(read_rows(data_dir, "history_workbooks")),
    )


@parametrize_query("history_workbook_update", "messy_dir", "medium_dir")
def test_new_sheets_match_stored_run_history(result, data_dir):
    expected = [
        {
            name: row[name]
            for name in row
            if name not in ("export_date", "token", "previous_token")
        }
        | {"sheet_name": f"Confirmation_{row['snapshot_date']:%Y.%m.%d}"}
        for row in compute_expected_histories(data_dir)
        if "export_date" in row
    ]
    assert any(row["extras"] for row in expected)
    assert_same_rows(result, expected)


@parametrize_query("history_workbook_corrections", "messy_dir", "medium_dir")
def test_corrections_match_diff_between_two_full_rebuilds(result, data_dir):
    key_columns = ("branch_id", "snapshot_date", "origin", "item_index", "trail")
    counts_before, counts_after = (
        Counter(
            values(
                [
                    row | {"origin": "run" if "export_date" in row else "sheet"}
                    for row in rows
                ],
                *key_columns,
            )
        )
        for rows in (
            compute_expected_histories(data_dir, min),
            compute_expected_histories(data_dir),
        )
    )
    changed_keys = [
        key
        for key in counts_before | counts_after
        if counts_before[key] != counts_after[key]
    ]
    assert changed_keys
    assert_same_rows(
        result,
        [
            dict(
                zip(key_columns, key),
                rows_before=counts_before[key],
                rows_after=counts_after[key],
            )
            for key in changed_keys
        ],
    )


def test_records_reason_for_skipped_sheets_and_rejected_files_and_rows(spark, store):
    sheets = {
        "Real": make_history_sheet(RETYPED),
        "Copy": [*make_history_sheet(TOKEN, "ask"), [None, TOKEN]],
        "Notes": [["call"]],
        "Empty": [],
    }
    files = [
        history_file(1, sheets),
        history_file(2, {"Notes": [["item_index"]]}),
        history_file(3, b"no workbook"),
    ]
    ImportedHistories(store).take_in(make_input_df(spark, "history_workbooks", files))

    assert values(ImportedHistories(store).read(), "row_no", "token", "bad_cells") == [
        (1, TOKEN, 0),
        (2, None, 1),
    ]
    statuses = values(store.table("imported_sheets").read(), "sheet_no", "status")
    assert statuses == [
        (0, "superseded"),
        (1, "counts"),
        (2, "skipped"),
        (3, "skipped"),
    ]
    rejected_files_df, rejected_rows_df = (
        store.table(f"quarantine/history_{suffix}").read()
        for suffix in ("files", "rows")
    )
    assert values(rejected_files_df, "history_id", "reason") == [
        (2, "no_history_sheet"),
        (3, "unreadable"),
    ]
    assert values(rejected_rows_df, "row_no", "bad_columns") == [
        (2, "Confirmation_2023.08.11"),
        (3, "item_index"),
    ]


def test_correction_reprocesses_only_affected_file_and_branch_and_is_idempotent(
    spark, store
):
    def run_review():
        review = BranchReview(store)
        review.imported.take_in(make_input_df(spark, "history_workbooks", histories))
        review.review(
            make_input_df(spark, "export_workbooks", exports),
            make_empty_watchlist(spark),
        )
        return values(review.histories(), "branch_id", "previous_token")

    def get_other_branch_partitions():
        return (
            store.table("imported_history").parts["2023-08-04"],
            store.table("history").parts["2023-08-25"],
        )

    later_date = parse_month_day("08.25")
    exports = [
        make_workbook_record(
            n, make_export_sheets([line("1_10", export_date)]), n, export_date
        )
        for n, export_date in ((1, FRIDAY), (2, later_date))
    ]
    histories = [
        history_file(1, {"A": make_history_sheet(TOKEN)}),
        history_file(2, {"A": make_history_sheet(TOKEN, dated="2023.08.04")}, 2),
    ]
    assert run_review() == [(1, TOKEN), (2, TOKEN)]
    partitions_before = get_other_branch_partitions()

    histories.append(
        history_file(3, {"B": make_history_sheet(RETYPED, dated="2023.08.10")})
    )
    with stopped_at(store.location("run_log")):
        run_review()
    assert (
        run_review() == [(1, RETYPED), (2, TOKEN)]
        and get_other_branch_partitions() == partitions_before
    )
    assert values(ImportedHistories(store).read(), "snapshot_date") == [
        parse_month_day("08.04"),
        parse_month_day("08.10"),
    ]
    assert len(store.table("unpacked_exports").parts) == 1
    assert set(
        values(store.table("unpacked_histories").read(), "part", "history_id")
    ) == {("0", 1), ("0", 2), ("1", 3)}

    commits_before = list_index_files(store)
    run_review()
    assert list_index_files(store) == commits_before
