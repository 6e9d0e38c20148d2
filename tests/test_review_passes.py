"""The review collects export metadata and diffs findings in as few passes over the data as possible."""

from __future__ import annotations

import pytest
from pyspark.sql import GroupedData

from orderwatch.plans.restatement import read_findings, diff_findings
from orderwatch.plans.tracking import backfill
from orderwatch.storage.history import History
from orderwatch.storage.scratch import ScratchDir
from tests.builders import (
    FRIDAY,
    make_backlog,
    parse_month_day,
    line,
    make_empty_watchlist,
    make_stock_row,
    values,
)

REJECTED = parse_month_day("07.28")
UNCONFIRMED = parse_month_day("08.04")
DELIVERED = parse_month_day("08.11")
STOCK_ONLY = parse_month_day("08.25")
DELIVERED_VALUES = {"confirmed_date": "2023.08.01", "delivery_quantity": 4}
EDGE_CASE_LINES = [
    line("1_10", REJECTED, material=None),
    line("1_10", UNCONFIRMED, confirmed_date="#"),
    line("1_10", DELIVERED, **DELIVERED_VALUES),
    line("2_10", DELIVERED, confirmed_date="#"),
    *2 * [line("1_10", created_on="2023.08.15", confirmed_date="2023.08.01")],
    line("2_10", created_on="2023.08.15", **DELIVERED_VALUES),
    line("3_10", created_on="2023.08.16", **DELIVERED_VALUES),
    line("4_10", sales_document=None),
    line("5_10", sd_document_category="Quote"),
    line("6_10", created_on="soon", received_at=None),
]
EDGE_CASE_STOCK = [
    make_stock_row(),
    make_stock_row(),
    make_stock_row(None),
    make_stock_row(export_date=STOCK_ONLY),
]


@pytest.mark.parametrize(
    "lines",
    [EDGE_CASE_LINES, []],
    ids=["null, repeated and rejected lines", "no lines"],
)
def test_clocks_do_not_reread_scratch_data_once_last_arrival_is_computed(spark, lines):
    raw_backlog = make_backlog(spark, lines, EDGE_CASE_STOCK)
    export_dates = [REJECTED, DELIVERED, FRIDAY]
    with ScratchDir(spark) as scratch:
        classified_backlog = raw_backlog.classified(scratch, FRIDAY)
        assert (classified_backlog.last_arrival, classified_backlog.fingerprints) == (
            raw_backlog.last_arrival,
            raw_backlog.fingerprints,
        )

    filtered_clocks = classified_backlog.of_days(export_dates).clocks
    assert (classified_backlog.clocks, filtered_clocks) == (
        raw_backlog.clocks,
        raw_backlog.of_days(export_dates).clocks,
    )
    assert filtered_clocks.snapshot_dates == (
        {DELIVERED: None, FRIDAY: parse_month_day("08.15")} if lines else {}
    )


def test_snapshot_buckets_are_sized_from_current_lines_without_extra_count(
    spark, store, monkeypatch
):
    def spy_bucket_count(history, line_count):
        if history._spark is spark:
            line_counts.append(line_count)
        return original_bucket_count(history, line_count)

    def spy_count(grouped_data):
        if grouped_data.session is spark:
            count_calls.append(grouped_data)
        return original_count(grouped_data)

    line_counts = []
    count_calls = []
    original_bucket_count = History.bucket_count
    original_count = GroupedData.count
    monkeypatch.setattr(History, "bucket_count", spy_bucket_count)
    monkeypatch.setattr(GroupedData, "count", spy_count)
    lines = [line("1_10", parse_month_day("07.21")), *EDGE_CASE_LINES]
    stock = [*EDGE_CASE_STOCK, make_stock_row(total_stock=0.0)]
    backfill(
        make_backlog(spark, lines, stock), make_empty_watchlist(spark), store.history()
    )

    # The last export has a duplicated line that joins to two distinct stock levels.
    assert line_counts == [1, 4]
    assert not count_calls


def test_diff_findings_uses_single_shuffle(spark, store):
    overdue_line = line(confirmed_date="2023.10.05")
    backfill(
        make_backlog(spark, [overdue_line, overdue_line]),
        make_empty_watchlist(spark),
        store.history(),
    )
    findings_df = read_findings(store)
    changes_df = diff_findings(findings_df, findings_df.filter("finding != 'overdue'"))
    assert (
        changes_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert values(changes_df, "item_index", "finding", "change") == [
        ("100_10", "overdue", "withdrawn")
    ]


def test_diff_findings_ignores_changes_in_duplicate_count(spark):
    def make_findings_df(*items):
        return spark.createDataFrame(
            [(item, "overdue") for item in items], "item_index string, finding string"
        )

    changes_df = diff_findings(
        make_findings_df("1", "1", "2", None, None),
        make_findings_df("1", "2", "2", "3", "3"),
    )
    assert values(changes_df, "change", "item_index") == [
        ("raised", "3"),
        ("withdrawn", None),
    ]
