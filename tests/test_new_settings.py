"""Rerunning a review on unchanged files with new settings recomputes only the settings-dependent outputs."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from orderwatch import Rules
from orderwatch.operators.focus import create_watchlist
from orderwatch.plans.backlog import Backlog
from orderwatch.plans.review import review_orders
from orderwatch.session import run_concurrently
from orderwatch.storage.store import Store
from tests.builders import (
    make_arrow_table,
    assert_same_rows,
    parse_month_day,
    to_dicts,
    line,
    make_stock_row,
    stopped_at,
    values,
    write_tables,
)

EXPORT_DATES = [parse_month_day("08.04"), parse_month_day("08.11")]
UPDATED_RULES = Rules(delivery_weekday=1, horizon_days=7, days_after_export=7)
PERSISTED_TABLES = ("forgotten_preview", "quarantine/order_lines", "quarantine/stock")


def make_edge_case_lines(export_date):
    stale_fields = {
        "created_on": "2023.07.01",
        "confirmed_date": "2023.07.06",
        "confirmed_quantity": 3,
    }
    duplicate_line = line("1_10", export_date)
    invalid_lines = [
        line("4_10", export_date, material=None),
        line("5_10", export_date, received_at=None),
    ]
    return [
        duplicate_line,
        duplicate_line,
        line("2_10", export_date, **stale_fields),
        line("3_10", export_date, sd_document_category="Quote"),
        *invalid_lines,
    ]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    """Write two regular exports, one with no confirmed date, and a final one with no valid lines."""
    lines = [
        line("1_10", parse_month_day("07.28"), confirmed_date="#"),
        *make_edge_case_lines(EXPORT_DATES[0]),
        *make_edge_case_lines(EXPORT_DATES[1]),
        line(pl=None),
    ]
    stock = [
        make_stock_row(material, 5.0, export_date)
        for export_date in EXPORT_DATES
        for material in ("M1", "M1", None)
    ]
    return write_tables(tmp_path_factory.mktemp("odd"), order_lines=lines, stock=stock)


def review(store, data_dir, watched=(), **options):
    input_paths = f"{data_dir}/order_lines.parquet", f"{data_dir}/stock.parquet"
    review_orders(
        store.spark,
        *input_paths,
        store.path,
        create_watchlist(store.spark, watched),
        **options,
    )
    return store


def assert_matches_fresh_run(store, data_dir, **options):
    tasks = [
        lambda target_store=target_store: review(target_store, data_dir, **options)
        for target_store in (store, Store.temporary(store.spark))
    ]
    rerun_store, fresh_store = run_concurrently(store.spark, *tasks)
    for name in ("run_log", "unconfirmed_report", *PERSISTED_TABLES):
        assert_same_rows(
            rerun_store.by_export(name).read(), fresh_store.by_export(name).read()
        )
    assert_same_rows(rerun_store.history().read(), fresh_store.history().read())


@pytest.mark.parametrize("keep_order_book", [False, True])
def test_rerun_skips_copying_fingerprinting_and_quarantining_lines(
    store, odd_dir, monkeypatch, keep_order_book
):
    def spy_on(method):
        return lambda backlog, *args, **kwargs: processed_dfs.append(
            backlog.raw_lines
        ) or method(backlog, *args, **kwargs)

    review(store, odd_dir, ["X"], keep_order_book=keep_order_book)
    initial_log = to_dicts(store.by_export("run_log").read())
    processed_dfs = []
    initial_parts = {
        name: store.by_export(name).parts for name in (*PERSISTED_TABLES, "order_book")
    }
    with monkeypatch.context() as patch:
        for name in ("classified", "_line_digests", "_line_arrivals"):
            patch.setattr(Backlog, name, spy_on(getattr(Backlog, name)))
        review(store, odd_dir, rules=UPDATED_RULES, keep_order_book=keep_order_book)

    assert not [df for df in processed_dfs if df.sparkSession is store.spark]
    assert initial_parts == {
        name: store.by_export(name).parts for name in initial_parts
    }
    assert values(store.by_export("run_log").read(), "reported_items") != values(
        initial_log, "reported_items"
    )
    assert_matches_fresh_run(
        store, odd_dir, rules=UPDATED_RULES, keep_order_book=keep_order_book
    )


def test_lines_are_revalidated_after_category_change_or_interrupted_run(store, odd_dir):
    review(store, odd_dir)
    with stopped_at(store.location("run_log"), after_commits=1):
        review(store, odd_dir, rules=Rules(category="Quote"))
    assert_matches_fresh_run(store, odd_dir, rules=UPDATED_RULES)
    assert_matches_fresh_run(store, odd_dir, rules=Rules(category="Quote"))
    # Only the first snapshot has a row for each of the two duplicate stock rows.
    assert values(store.history().read(), "export_date", "item_index") == [
        (EXPORT_DATES[i], "3_10") for i in (0, 0, 1)
    ]


def test_removing_an_export_deletes_its_results(spark, store, tmp_path):
    lines_dir = tmp_path / "lines"
    stock_path = f"{write_tables(tmp_path / 'data')}/stock.parquet"
    lines_dir.mkdir()
    for export_date in EXPORT_DATES:
        pq.write_table(
            make_arrow_table("order_lines", make_edge_case_lines(export_date)),
            lines_dir / f"{export_date}.parquet",
        )
    for lines_path, rules in (
        (lines_dir, Rules()),
        (lines_dir / f"{EXPORT_DATES[0]}.parquet", UPDATED_RULES),
    ):
        review_orders(
            spark,
            str(lines_path),
            stock_path,
            store.path,
            create_watchlist(spark, []),
            rules=rules,
        )
    for name in ("run_log", "forgotten_preview", "quarantine/order_lines"):
        assert set(values(store.by_export(name).read(), "export_date")) == {
            EXPORT_DATES[0]
        }
