"""Test that a single scan of the raw rows computes both the fingerprints and the latest arrival time."""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest

from orderwatch.plans.backlog import Backlog
from orderwatch.storage.scratch import ScratchDir
from tests.builders import (
    FRIDAY,
    make_backlog,
    parse_month_day,
    line,
    make_stock_row,
    write_tables,
)

EARLIER = parse_month_day("08.11")
LATER = parse_month_day("08.25")
EDGE_CASE_LINES = [
    line(),
    line(),
    line("2_10", material=None),
    line("3_10", EARLIER, received_at=None),
]
EDGE_CASE_STOCK = [
    make_stock_row(),
    make_stock_row(),
    make_stock_row(None),
    make_stock_row(export_date=LATER),
]


def test_fingerprints_trigger_no_spark_job_after_last_arrival_is_computed(
    spark, tmp_path
):
    backlog = Backlog.read(
        spark,
        write_tables(tmp_path, order_lines=EDGE_CASE_LINES, stock=EDGE_CASE_STOCK),
    )
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    assert backlog.last_arrival
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        assert list(backlog.fingerprints) == backlog.raw_days == [EARLIER, FRIDAY]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert not sc.statusTracker().getJobIdsForGroup(job_group_id)


@pytest.mark.parametrize(
    "lines, stock, arrived",
    [
        (EDGE_CASE_LINES, EDGE_CASE_STOCK, "2023-08-25 18:00:00"),
        (
            [*EDGE_CASE_LINES, line(received_at=datetime(2023, 8, 18, 18, 0, 0, 500))],
            [],
            "2023-08-18 18:00:00.0005",
        ),
        ([], [make_stock_row()], "2023-08-18 18:00:00"),
        ([line(received_at=None)], [], ""),
        ([], [], ""),
    ],
    ids=[
        "stock without lines comes last",
        "no stock",
        "no lines",
        "no time",
        "no rows",
    ],
)
def test_combined_scan_matches_separate_scan_for_null_duplicate_and_missing_rows(
    spark, lines, stock, arrived
):
    expected_fingerprints = make_backlog(spark, lines, stock).fingerprints
    with ScratchDir(spark) as scratch:
        for backlog in (
            make_backlog(spark, lines, stock),
            make_backlog(spark, lines, stock).classified(scratch, FRIDAY),
        ):
            assert backlog.last_arrival == arrived
            assert list(backlog.fingerprints.items()) == list(
                expected_fingerprints.items()
            )
