"""Each batch writes only its own totals and the report rows it changes, and the result matches a full recompute."""

from __future__ import annotations

from dataclasses import replace

from orderwatch.operators.items import REPORT_COLUMNS
from orderwatch.plans.live_report import live_report, update_live_report
from orderwatch.storage.buckets import folder_bucket
from tests.builders import (
    FRIDAY,
    assert_same_rows,
    make_backlog,
    list_data_files,
    parse_month_day,
    line,
    count_rows_in_files,
    make_stock_row,
    stopped_at,
    values,
)

STOCK = [make_stock_row()]


def make_confirmed_line(order_no, quantity, export_date=FRIDAY, **overrides):
    """Build a line for a ten-unit item that appears in the report unless fully confirmed."""
    return line(
        f"{order_no}_10",
        export_date,
        created_on="2023.07.01",
        confirmed_quantity=quantity,
        **overrides,
    )


def ingest_lines(store, batch_id, lines):
    """Ingest the lines as one batch and return the data files it wrote."""
    files_before = list_data_files(store)
    update_live_report(make_backlog(store.spark, lines, STOCK), batch_id, store)
    return list_data_files(store) - files_before


def assert_matches_report(store, lines):
    expected_df = make_backlog(store.spark, lines, STOCK).reported.select(
        "export_date", "item_index", *REPORT_COLUMNS
    )
    assert_same_rows(live_report(store).read(), expected_df)


def test_late_lines_upsert_and_delete_items_without_rewriting_other_buckets(store):
    store = replace(store, rows_per_bucket=25)
    lines = [make_confirmed_line(order_no, 4) for order_no in range(600)]
    ingest_lines(store, 0, lines)
    folders_before = set(live_report(store).folders(FRIDAY))

    late_lines = [
        make_confirmed_line(1, 6),
        make_confirmed_line(2, 1),
        make_confirmed_line(2, 1),
        make_confirmed_line(900, 3),
    ]
    assert count_rows_in_files(ingest_lines(store, 1, late_lines), "live_items") == 3
    assert (
        len(folders_before) == 32
        and 1 <= len(folders_before.difference(live_report(store).folders(FRIDAY))) <= 3
    )
    affected_df = (
        live_report(store).read().filter("sales_document IN ('1', '2', '900')")
    )
    assert values(affected_df, "item_index", "not_confirmed") == [
        ("2_10", 4),
        ("900_10", 7),
    ]
    assert_matches_report(store, lines + late_lines)


def test_skips_report_write_when_no_report_row_changes(store):
    ingest_lines(store, 0, [make_confirmed_line(1, 4), make_confirmed_line(2, 10)])
    written_files = ingest_lines(
        store,
        1,
        [
            make_confirmed_line(1, 0),
            make_confirmed_line(2, 5),
            make_confirmed_line(3, 10),
            make_confirmed_line(4, 1, material=None),
        ],
    )
    assert (
        count_rows_in_files(written_files, "live_items") == 3
        and count_rows_in_files(written_files, "live_report") == 0
    )


def test_rebuckets_growing_export_and_applies_interrupted_batch_exactly_once(store):
    store = replace(store, rows_per_bucket=25)
    first_batch = [make_confirmed_line(order_no, 4) for order_no in range(10)]
    second_batch = [make_confirmed_line(order_no, 3) for order_no in range(5, 100)] + [
        make_confirmed_line(1, 2, parse_month_day("08.25"))
    ]
    ingest_lines(store, 0, first_batch)
    with stopped_at(store.location("live_report")):
        ingest_lines(store, 1, second_batch)
    ingest_lines(store, 1, second_batch)
    assert not ingest_lines(store, 1, second_batch)
    assert set(map(folder_bucket, live_report(store).folders(FRIDAY))) == set(
        range(8, 16)
    )
    assert_matches_report(store, first_batch + second_batch)
