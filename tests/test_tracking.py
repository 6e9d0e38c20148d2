from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from orderwatch import Rules
from orderwatch.operators.focus import create_watchlist
from orderwatch.operators.wide_history import (
    DERIVED_COLUMNS,
    DESCRIPTIVE_COLUMNS,
    from_wide,
)
from orderwatch.plans import tracking
from orderwatch.plans.loading import import_history
from orderwatch.plans.reports import write_wide_report
from orderwatch.plans.wide_sheets import write_product_line_workbooks
from tests import by_hand
from tests.builders import (
    FRIDAY,
    assert_same_rows,
    make_backlog,
    parametrize_query,
    parse_month_day,
    make_input_df,
    line,
    make_empty_watchlist,
    make_stock_row,
    values,
)

EXPORT_DATES = [parse_month_day("08.04"), parse_month_day("08.11"), FRIDAY]


def select_columns(rows, *columns):
    return [{name: row[name] for name in columns} for row in rows]


@parametrize_query("history_seed", "messy_dir", "medium_dir")
def test_seed_contains_all_current_lines(result, data_dir):
    assert_same_rows(
        result, by_hand.ExportDataset(data_dir).first_changes(imported=False)
    )


@parametrize_query("confirmation_change_report", "messy_dir", "medium_dir")
def test_single_run_detects_changes_against_imported_history(result, data_dir):
    assert_same_rows(result, by_hand.ExportDataset(data_dir).first_changes())


@parametrize_query("history_backfill", "messy_dir")
def test_backfill_processes_all_exports_in_sequence(result, data_dir):
    assert_same_rows(result, by_hand.ExportDataset(data_dir).all_changes())


@parametrize_query("history_rerun", "messy_dir")
def test_rerun_with_late_rows_overwrites_snapshot(result, data_dir):
    dataset = by_hand.ExportDataset(data_dir)
    first_export_date = min(dataset.books)
    on_time_tables = [
        [
            row
            for row in rows
            if row["export_date"] == first_export_date == row["received_at"].date()
        ]
        for rows in (dataset.lines, dataset.stock)
    ]
    history = dataset.history_after(
        [by_hand.build_order_book(*on_time_tables), dataset.books[first_export_date]]
    )
    expected = select_columns(
        sum(history.values(), []),
        "snapshot_date",
        "item_index",
        "so_mat_index",
        "trail",
    )
    assert_same_rows(result, expected)


@parametrize_query("late_export_repair", "messy_dir")
def test_late_export_repair_reports_changed_rows(result, data_dir):
    dataset = by_hand.ExportDataset(data_dir)
    lines_by_export = by_hand.group_by(dataset.lines, "export_date")
    arrival_times = {
        export_date: min(values(rows, "received_at"))
        for export_date, rows in lines_by_export.items()
    }
    key_columns = ("snapshot_date", "item_index", "token", "previous_token", "focus")
    counts_before, counts_after = (
        Counter(
            values(
                by_hand.get_run_history_rows(
                    dataset.history_after(
                        dataset.books[export_date] for export_date in run_order
                    )
                ),
                *key_columns,
            )
        )
        for run_order in (sorted(dataset.books, key=arrival_times.get), dataset.books)
    )
    expected = [
        dict(
            zip(key_columns, key),
            rows_before=counts_before[key],
            rows_after=counts_after[key],
        )
        for key in counts_before | counts_after
        if counts_before[key] != counts_after[key]
    ]
    assert expected
    assert_same_rows(result, expected)


@parametrize_query("history_wide_report", "messy_dir")
def test_wide_report_pivots_trail_into_date_columns(result, data_dir):
    changes = by_hand.ExportDataset(data_dir).first_changes()
    trails = [
        dict(entry.split("=") for entry in row["trail"].split(";")) for row in changes
    ]
    dates = sorted({date for trail in trails for date in trail}, reverse=True)
    headers = ";".join(f"Confirmation_{date}" for date in dates)
    expected = [
        row
        | {"headers": headers, "cells": ";".join(trail.get(date, "") for date in dates)}
        for row, trail in zip(
            select_columns(changes, *DESCRIPTIVE_COLUMNS, *DERIVED_COLUMNS), trails
        )
    ]
    assert_same_rows(result, expected)


@parametrize_query("change_report_workbooks", "messy_dir")
def test_change_report_round_trips_through_workbooks(result, data_dir):
    changes = by_hand.ExportDataset(data_dir).all_changes()
    assert_same_rows(
        result,
        select_columns(
            changes, "snapshot_date", "item_index", "so_mat_index", "token", "trail"
        ),
    )


def test_backfill_recomputes_when_rules_watchlist_or_data_change(spark, store):
    def backfill_and_get_tags(watched_customers=(), total_stock=5.0, **rule_overrides):
        backlog = make_backlog(
            spark,
            [line(requested_date="2023.08.01")],
            [make_stock_row("M1", total_stock)],
            rules=Rules(**rule_overrides),
        )
        tracking.backfill(
            backlog, create_watchlist(spark, watched_customers), store.history()
        )
        return values(store.history().read(), "focus")

    assert backfill_and_get_tags() == ["overdue+available"]
    assert backfill_and_get_tags(total_stock=0.0) == [""]
    assert backfill_and_get_tags(["X"], total_stock=0.0) == ["watchlist_overdue"]
    assert backfill_and_get_tags(
        ["X"], total_stock=0.0, today=parse_month_day("09.05")
    ) == [""]
    assert backfill_and_get_tags(
        ["X"], total_stock=0.0, today=parse_month_day("09.05"), delivery_weekday=1
    ) == ["watchlist_overdue"]


def test_seed_keeps_duplicates_and_reseeding_is_noop(spark, store):
    tracking.seed_history(
        make_backlog(spark, [line()] * 2, [make_stock_row()] * 3),
        make_empty_watchlist(spark),
        store.history(),
    )
    seeded_snapshots = store.history().snapshots
    tracking.seed_history(
        make_backlog(spark, [line("2_10", EXPORT_DATES[0])]),
        make_empty_watchlist(spark),
        store.history(),
    )
    assert store.history().snapshots == seeded_snapshots
    assert (
        values(store.history().read(), "trail") == ["2023.08.18=2023.09.07_10/10"] * 6
    )


def test_item_missing_from_previous_snapshot_is_treated_as_new(spark, store):
    lines = [
        line("1_10", EXPORT_DATES[0]),
        line("1_10", EXPORT_DATES[2]),
        *[line("2_10", export_date) for export_date in EXPORT_DATES],
    ]
    tracking.backfill(
        make_backlog(spark, lines), make_empty_watchlist(spark), store.history()
    )
    latest_df = store.history().read().filter(F.col("snapshot_date") == FRIDAY)
    assert values(latest_df, "item_index", "previous_token", "improved") == [
        ("1_10", None, True),
        ("2_10", "2023.09.07_10/10", False),
    ]


def test_catch_up_recomputes_only_snapshots_invalidated_by_late_export(spark, store):
    history = store.history()
    with tracking.ChangeTracker(
        make_backlog(
            spark, [line("1_10", export_date) for export_date in EXPORT_DATES]
        ),
        make_empty_watchlist(spark),
        history,
    ) as tracker:
        first_snapshot, latest_snapshot, late_snapshot = [
            tracker.run(EXPORT_DATES[i]) for i in (0, 2, 1)
        ]
        assert tracking.find_late_exports(history) == [EXPORT_DATES[1]]
        assert latest_snapshot.previous_snapshot_date == EXPORT_DATES[0]
        tracker.catch_up()
        repaired_snapshots = history.snapshots
        tracker.catch_up()

    assert repaired_snapshots[:2] == [
        first_snapshot,
        late_snapshot,
    ] and repaired_snapshots[2].follows(late_snapshot)
    assert store.history().snapshots == repaired_snapshots
    assert tracking.find_late_exports(history) == []


def test_written_wide_report_is_sorted_and_round_trips(spark, store):
    lines = [
        line(item_index, export_date, note="fragile")
        for export_date in EXPORT_DATES[1:]
        for item_index in ("1_20", "1_100")
    ]
    tracking.backfill(
        make_backlog(spark, [*lines, line("0_10", note="new")]),
        make_empty_watchlist(spark),
        store.history(),
    )
    changes_df = store.history().read(store.history().snapshots[-1:])
    table = store.table("wide")
    write_wide_report(changes_df, table)

    confirmation_columns = ["Confirmation_2023.08.18", "Confirmation_2023.08.11"]
    assert table.read().columns == [
        *DESCRIPTIVE_COLUMNS,
        "note",
        *DERIVED_COLUMNS,
        *confirmation_columns,
    ]
    files = sorted(Path(table.path).rglob("part-*.parquet"))
    assert [
        row["item_index"] for file in files for row in pq.read_table(file).to_pylist()
    ] == ["0_10", "1_100", "1_20"]
    imported_df = from_wide(table.read().withColumn("sheet_date", F.lit(FRIDAY)))
    assert values(imported_df, "item_index", "trail") == values(
        changes_df, "item_index", "trail"
    )


def test_import_quarantines_null_keys_and_malformed_cells(spark, store):
    def make_sheet_row(item_index, latest_token):
        older_confirmations = {
            "confirmation_2023_08_04": "2023.09.07_4/10",
            "confirmation_2023_02_30": "no such day",
        }
        return {
            "sheet_date": EXPORT_DATES[1],
            "item_index": item_index,
            **older_confirmations,
            "confirmation_2023_08_11": latest_token,
        }

    sheet_rows = [
        make_sheet_row("1_10", "2023.09.14_4/10"),
        make_sheet_row("2_10", "ask"),
    ]
    sheet_rows += [make_sheet_row("3_10", None), make_sheet_row(None, None)]
    history = import_history(make_input_df(spark, "history_sheets", sheet_rows), store)
    assert values(
        history.read(), "item_index", "confirmed_date", "trail", "bad_cells"
    ) == [
        (
            "1_10",
            parse_month_day("09.14"),
            "2023.08.11=2023.09.14_4/10;2023.08.04=2023.09.07_4/10",
            0,
        ),
        ("2_10", None, "2023.08.04=2023.09.07_4/10", 1),
        ("3_10", None, "2023.08.04=2023.09.07_4/10", 0),
    ]
    assert values(
        store.table("quarantine/history_sheets").read(), "reason", "bad_columns"
    ) == [
        ("bad_token", "confirmation_2023_08_11"),
        ("no_item_index", "item_index"),
    ]
