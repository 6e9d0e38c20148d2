"""A review that persists its order book reads from that table in later steps."""

from __future__ import annotations

from orderwatch.plans.review import review_orders
from orderwatch.storage.scratch import ScratchDir
from tests import by_hand
from tests.builders import (
    FRIDAY,
    assert_same_rows,
    parse_month_day,
    line,
    make_empty_watchlist,
    make_stock_row,
    values,
    write_tables,
)

EXPORT_DATES = [parse_month_day("08.11"), FRIDAY]


def test_reuses_persisted_order_book_without_copying_lines_or_rejoining_stock(
    spark, store, tmp_path, monkeypatch
):
    def spy_keep(scratch, df, *columns):
        if df.sparkSession is spark:
            input_files.extend(df.inputFiles())
        return original_keep(scratch, df, *columns)

    input_files, original_keep = [], ScratchDir.keep
    monkeypatch.setattr(ScratchDir, "keep", spy_keep)
    partial_confirmation = {
        "created_on": "2023.07.01",
        "confirmed_date": "2023.07.06",
        "confirmed_quantity": 3,
    }
    lines = [
        row
        for export_date in EXPORT_DATES
        for row in (
            line("1_10", export_date, material="M2"),
            line("2_10", export_date, **partial_confirmation),
        )
    ]
    stock = [
        make_stock_row("M1", stock_level, export_date)
        for export_date in EXPORT_DATES
        for stock_level in (5.0, 5.0, 0.0)
    ]
    data_dir = write_tables(tmp_path / "data", order_lines=lines, stock=stock)
    table_paths = f"{data_dir}/order_lines.parquet", f"{data_dir}/stock.parquet"
    log_df = review_orders(
        spark,
        *table_paths,
        store.path,
        make_empty_watchlist(spark),
        keep_order_book=True,
    )

    assert input_files and all("/order_book/" in file for file in input_files)
    history = {}
    order_books = by_hand.group_by(
        by_hand.build_order_book(lines, stock), "export_date"
    )
    assert_same_rows(
        log_df,
        [
            by_hand.run(order_books[export_date], history, set())
            for export_date in EXPORT_DATES
        ],
    )
    assert_same_rows(store.history().read(), by_hand.get_run_history_rows(history))
    assert values(
        store.by_export("unconfirmed_report").read(), "sales_document", "not_confirmed"
    ) == [("2", 1)]
    assert values(store.by_export("forgotten_preview").read(), "place") == [
        1,
        1,
        2,
        2,
        3,
        3,
    ]
