"""Every query with a SQL equivalent returns the same rows as that SQL statement."""

from __future__ import annotations

import pytest

from orderwatch.cli import QUERIES
from orderwatch.plain_sql import STATEMENTS
from tests.builders import assert_same_rows, run_sql_statement

STATEMENT_BY_QUERY = {name: name for name in QUERIES if name in STATEMENTS} | {
    "late_line_repair": "history_backfill",
    "stream_confirmation_tracking": "history_backfill",
    "stream_unconfirmed_report": "unconfirmed_orders_report",
    "stream_arrival_monitor": "arrival_counts",
    "stream_overdue_available": "availability_alerts",
    "stream_slip_alerts": "slip_alerts",
    "stream_latest_stock": "latest_stock",
}


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir"])
@pytest.mark.parametrize("query", STATEMENT_BY_QUERY)
def test_query_matches_sql_statement(query, data, data_dir, result):
    expected = run_sql_statement(data_dir, STATEMENT_BY_QUERY[query])
    assert expected or data == "sample_dir"
    assert_same_rows(result, expected)


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(result):
    assert result == []
