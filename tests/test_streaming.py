"""Streaming jobs match the batch results regardless of input batching, restarts and replayed micro-batches."""

from __future__ import annotations

import os
import time
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from orderwatch.cli import STREAMING_JOBS, main
from orderwatch.plans.live_report import live_report
from orderwatch.plans.loading import import_history
from orderwatch.sources.parquet import TABLE_SCHEMAS, DataFolder, stream_table
from orderwatch.storage.store import Store
from orderwatch.streaming import alerts, orders, stock, workbooks
from tests import by_hand
from tests.builders import (
    FRIDAY,
    make_arrow_table,
    assert_same_rows,
    parametrize_query,
    list_data_files,
    parse_month_day,
    make_export_sheets,
    line,
    read_rows,
    count_rows_in_files,
    run_sql_statement,
    make_stock_row,
    stopped_at,
    values,
    make_workbook_record,
)
from tests.messy import EXPORT_DATES


@pytest.fixture
def replay(spark, tmp_path):
    """Return a function that runs a streaming job once per input batch and returns its store.

    The second batch's files are backdated by 30 days. After that batch runs, its checkpoint commit file is
    deleted to simulate a crash just before the file was written, so the batch is processed twice. If ``stop_at``
    is set, the first attempt at the third batch is interrupted just before it commits to that table.
    """

    def run_batches(start_job, batches, stop_at=None, setup_store=lambda store: None):
        def run_once():
            streams = [
                stream_table(spark, str(tmp_path / name), TABLE_SCHEMAS[name])
                for name in batches[0]
            ]
            start_job(*streams, store=store).awaitTermination()

        store = Store(spark, str(tmp_path / "store"))
        setup_store(store)
        for batch_id, tables in enumerate(batches):
            for name, rows in tables.items():
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(
                    make_arrow_table(name, rows),
                    tmp_path / name / f"{batch_id}.parquet",
                )
                if batch_id == 1:
                    os.utime(
                        tmp_path / name / "1.parquet", (time.time() - 30 * 86_400,) * 2
                    )
            if batch_id == 2 and stop_at:
                with stopped_at(store.location(stop_at)):
                    run_once()
            run_once()
            if batch_id == 1:
                for commit_file in Path(store.path).glob("checkpoints/*/commits/*1*"):
                    commit_file.unlink()
        return store

    return run_batches


def make_out_of_order_batches(data_dir, table_name):
    rows = read_rows(data_dir, table_name)
    Random(5).shuffle(rows)
    return [{table_name: rows[offset::3]} for offset in range(3)]


def make_late_arrival_batches(data_dir):
    """Batch order lines by arrival date: mostly complete exports, plus late rows and one out-of-order export."""
    batches = [{"order_lines": []} for _ in range(3)]
    for row in read_rows(data_dir, "order_lines"):
        batches[
            sum(
                row["received_at"].date() > cutoff
                for cutoff in (EXPORT_DATES[3], EXPORT_DATES[6])
            )
        ]["order_lines"].append(row)
    return batches


def test_tracking_matches_batch_result(spark, replay, messy_dir):
    read_table = DataFolder(spark, messy_dir).read
    store = replay(
        partial(
            orders.start_tracking,
            read_stock=partial(read_table, "stock"),
            watchlist=read_table("watchlist"),
        ),
        make_late_arrival_batches(messy_dir),
        stop_at="history",
        setup_store=partial(import_history, read_table("history_sheets")),
    )
    assert_same_rows(
        store.history().read_runs().drop("bad_cells"),
        by_hand.ExportDataset(messy_dir).all_changes(),
    )
    assert store.by_export("quarantine/order_lines").read().count() == len(
        run_sql_statement(messy_dir, "order_line_rejects")
    )


@parametrize_query("stream_confirmation_tracking", "sample_dir")
def test_tracking_handles_all_exports_in_one_batch(result, data_dir):
    assert_same_rows(result, by_hand.ExportDataset(data_dir).all_changes())


def test_live_report_matches_batch_result(replay, messy_dir, spark):
    start_job = partial(
        orders.start_live_report,
        read_stock=partial(DataFolder(spark, messy_dir).read, "stock"),
    )
    store = replay(
        start_job,
        make_out_of_order_batches(messy_dir, "order_lines"),
        stop_at="live_report",
    )
    report_df = live_report(store).read().drop("item_index")
    assert_same_rows(
        report_df, run_sql_statement(messy_dir, "unconfirmed_orders_report")
    )


def test_live_report_picks_up_new_stock_files_and_removes_confirmed_items(
    spark, store, tmp_path
):
    def write_input_file(table_name, file_id, *rows):
        (tmp_path / f"{table_name}.parquet").mkdir(exist_ok=True)
        pq.write_table(make_arrow_table(table_name, rows), tmp_path / "draft")
        (tmp_path / "draft").rename(
            tmp_path / f"{table_name}.parquet" / f"{file_id}.parquet"
        )

    def process_and_read_report():
        query.processAllAvailable()
        return values(live_report(store).read(), "export_date", "not_confirmed")

    folder = DataFolder(spark, str(tmp_path))
    next_export_date = parse_month_day("08.25")
    old_line = partial(line, created_on="2023.07.01")
    write_input_file("stock", 1, make_stock_row())
    write_input_file("order_lines", 1, old_line(confirmed_quantity=4))
    lines_stream = folder.stream("order_lines")
    read_stock = partial(folder.read, "stock")
    query = orders.start_live_report(
        lines_stream, read_stock, store, every="200 milliseconds"
    )
    try:
        assert process_and_read_report() == [(FRIDAY, 6)]
        write_input_file(
            "stock",
            2,
            make_stock_row(export_date=next_export_date),
            make_stock_row(export_date=next_export_date),
        )
        write_input_file(
            "order_lines",
            2,
            old_line(confirmed_quantity=6),
            old_line("1_10", next_export_date, confirmed_quantity=4),
        )
        assert process_and_read_report() == [(next_export_date, 2)]
    finally:
        query.stop()


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_streaming_job_starts_from_cli(spark, job, empty_dir, tmp_path):
    main(["stream", job, "--data", empty_dir, "--output", str(tmp_path)])
    assert list(tmp_path.glob("checkpoints/*/commits/0"))


def test_arrival_monitor_matches_batch_result(replay, messy_dir):
    store = replay(
        orders.start_arrival_monitor,
        make_out_of_order_batches(messy_dir, "order_lines"),
        stop_at="arrival_counts",
    )
    assert_same_rows(
        orders.arrival_counts(store).read(),
        run_sql_statement(messy_dir, "arrival_counts"),
    )


def test_availability_alerts_match_batch_result(replay, messy_dir):
    batch_pairs = zip(
        make_out_of_order_batches(messy_dir, "order_lines"),
        make_out_of_order_batches(messy_dir, "stock"),
    )
    store = replay(
        alerts.start_availability_alerts,
        [lines_batch | stock_batch for lines_batch, stock_batch in batch_pairs],
        "availability_alerts",
    )
    assert_same_rows(
        alerts.availability_alerts(store),
        run_sql_statement(messy_dir, "availability_alerts"),
    )


def test_availability_alert_is_raised_for_arbitrarily_late_line(replay):
    def make_overdue_line(item_index, export_date):
        return line(item_index, export_date, requested_date="2023.01.02")

    old_export_date = parse_month_day("01.06")
    stock_rows = [
        make_stock_row(export_date=export_date)
        for export_date in (old_export_date, FRIDAY)
    ]
    first_batch = {
        "order_lines": [make_overdue_line("1_10", FRIDAY)],
        "stock": stock_rows,
    }
    late_batch = {
        "order_lines": [
            make_overdue_line("1_10", FRIDAY),
            make_overdue_line("3_10", old_export_date),
        ],
        "stock": [],
    }
    store = replay(alerts.start_availability_alerts, [first_batch, late_batch])
    assert values(alerts.availability_alerts(store), "item_index") == ["1_10", "3_10"]
    assert not list(Path(store.path).glob("checkpoints/*/state"))


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_batch_does_not_rewrite_files_of_other_exports(spark, job, tmp_path):
    def ingest_export(batch_id, export_date):
        overdue_fields = {
            "requested_date": "2023.07.03",
            "confirmed_date": f"2023.09.1{batch_id}",
            "material": f"M{batch_id}",
        }
        shortfall_line = line(
            "2_10",
            export_date,
            created_on="2023.07.01",
            order_quantity=20,
            **overdue_fields,
        )
        lines = [line("1_10", export_date), shortfall_line]
        tables = {
            "order_lines": lines,
            "stock": [make_stock_row(f"M{batch_id}", export_date=export_date)],
            "export_workbooks": [
                make_workbook_record(
                    batch_id, make_export_sheets(lines), export_date=export_date
                )
            ],
        }
        for name, rows in tables.items():
            (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows),
                tmp_path / f"{name}.parquet" / f"{batch_id}.parquet",
            )
        main(
            [
                "stream",
                job,
                "--data",
                str(tmp_path),
                "--output",
                str(tmp_path / "store"),
            ]
        )
        return set((tmp_path / "store").rglob("part-*.parquet"))

    if job == "slip-alerts":
        # An item's first confirmed date raises no alert, so the first export alone would write no file.
        ingest_export(0, parse_month_day("08.04"))
    assert set() < ingest_export(1, parse_month_day("08.11")) < ingest_export(2, FRIDAY)


def test_slip_alerts_match_batch_result(replay, messy_dir):
    store = replay(
        alerts.start_slip_alerts,
        make_late_arrival_batches(messy_dir),
        stop_at="slip_alerts",
    )
    assert_same_rows(
        alerts.slip_alerts(store), run_sql_statement(messy_dir, "slip_alerts")
    )


def test_latest_stock_matches_batch_result(replay, messy_dir):
    store = replay(
        stock.start_latest_stock,
        make_out_of_order_batches(messy_dir, "stock"),
        stop_at="stock_changes",
    )
    assert_same_rows(
        stock.latest_stock(store), run_sql_statement(messy_dir, "latest_stock")
    )


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Restart a job with new input rows; return the new data files and (updated, total) state rows per operator."""

    def run_batch(start_job, **tables):
        for name, rows in tables.items():
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows),
                tmp_path / name / f"{len(os.listdir(tmp_path / name))}.parquet",
            )
        files_before = list_data_files(store)
        query = start_job(
            *[
                stream_table(spark, str(tmp_path / name), TABLE_SCHEMAS[name])
                for name in tables
            ],
            store=store,
        )
        query.awaitTermination()
        assert files_before <= list_data_files(store)
        state_operators = query.recentProgress[0].stateOperators
        return list_data_files(store) - files_before, [
            (op.numRowsUpdated, op.numRowsTotal) for op in state_operators
        ]

    return run_batch


def test_latest_stock_updates_only_materials_in_batch(store, deliver):
    assert stock.latest_stock(store).collect() == []
    hot_key_rows = [make_stock_row("M0", float(i)) for i in range(25_000)]
    assert deliver(
        stock.start_latest_stock,
        stock=hot_key_rows + [make_stock_row(f"M{n}") for n in range(500)],
    )[1] == [(500, 500)]
    second_batch = [
        make_stock_row("M1", 9.0),
        make_stock_row("M2", 1.0, parse_month_day("08.25")),
        make_stock_row("M3", 99.0, parse_month_day("01.06")),
    ]
    new_files, state_metrics = deliver(stock.start_latest_stock, stock=second_batch)
    assert (
        state_metrics == [(2, 500)]
        and count_rows_in_files(new_files, "stock_changes") == 2
    )
    latest_stock_df = stock.latest_stock(store).filter(
        "material IN ('M0', 'M1', 'M2', 'M3')"
    )
    assert values(latest_stock_df, "material", "total_stock", "stock_rows") == [
        ("M0", 24_999.0, 25_001),
        ("M1", 9.0, 2),
        ("M2", 1.0, 1),
        ("M3", 5.0, 1),
    ]
    assert values(stock.stock_changes(store).filter("batch_no = 1"), "material") == [
        "M1",
        "M2",
    ]


def test_slip_alerts_update_only_items_in_batch_and_write_only_changes(store, deliver):
    def make_confirmed_lines(export_date, day_of_month, order_numbers):
        return [
            line(
                f"{order_number}_10",
                export_date,
                confirmed_date=f"2023.09.{day_of_month}",
            )
            for order_number in order_numbers
        ]

    first_batch = make_confirmed_lines(
        parse_month_day("08.04"), 10, range(300)
    ) + make_confirmed_lines(FRIDAY, 20, range(300))
    assert deliver(alerts.start_slip_alerts, order_lines=first_batch)[1] == [(300, 300)]
    second_batch = (
        make_confirmed_lines(parse_month_day("08.11"), 25, [1])
        + make_confirmed_lines(FRIDAY, 20, [2])
        + make_confirmed_lines(parse_month_day("08.25"), 21, [3])
    )
    new_files, state_metrics = deliver(
        alerts.start_slip_alerts, order_lines=second_batch
    )
    assert (
        state_metrics == [(3, 300)]
        and count_rows_in_files(new_files, "slip_alerts") == 3
    )
    alert_log_df = alerts.read_slip_alert_log(store).filter("batch_no = 1")
    assert values(
        alert_log_df, "item_index", "slip_days", "slip_number", "withdrawn"
    ) == [
        ("1_10", 10, 1, True),
        ("1_10", 15, 1, False),
        ("3_10", 1, 2, False),
    ]
    assert alerts.slip_alerts(store).count() == 301


def test_availability_job_writes_only_new_alerts(store, deliver):
    def make_overdue_line(order_number, material_number, **overrides):
        return line(
            f"{order_number}_10",
            material=f"M{material_number}",
            requested_date="2023.08.01",
            **overrides,
        )

    def start_job(lines_stream, stock_stream, store):
        return alerts.start_availability_alerts(
            lines_stream, stock_stream, replace(store, rows_per_bucket=50)
        )

    lines = [make_overdue_line(i, i % 50) for i in range(200)]
    deliver(
        start_job,
        order_lines=lines,
        stock=[make_stock_row(f"M{i}") for i in range(1, 50)],
    )
    resent_line = make_overdue_line(
        1, 1, received_at=lines[1]["received_at"] + timedelta(1)
    )
    new_files, _ = deliver(
        start_job,
        order_lines=[resent_line, make_overdue_line(900, 2)],
        stock=[make_stock_row("M0"), make_stock_row("M3")],
    )
    assert (
        count_rows_in_files(new_files, "availability_alerts") == 1 + 4
        and count_rows_in_files(new_files, "alert_halves") == 4
    )
    assert alerts.availability_alerts(store).count() == 201


def get_latest_file_lines(data_dir):
    valid_files = [
        file
        for file in read_rows(data_dir, "export_workbooks")
        if by_hand.parse_order_rows(file) is not None
    ]
    return [
        by_hand.with_dates(row)
        for file in by_hand.get_latest_files(valid_files)
        for row in by_hand.parse_order_rows(file)
    ]


def test_workbook_intake_deduplicates_redelivered_files(replay, messy_dir):
    batches = make_out_of_order_batches(messy_dir, "export_workbooks")
    store = replay(
        workbooks.start_workbook_intake, [*batches, batches[0]], stop_at="files_in_use"
    )
    assert_same_rows(
        workbooks.read_branch_orders(store), get_latest_file_lines(messy_dir)
    )


@parametrize_query("stream_workbook_intake", "medium_dir")
def test_workbook_intake_handles_all_files_in_one_batch(result, data_dir):
    assert_same_rows(result, get_latest_file_lines(data_dir))
