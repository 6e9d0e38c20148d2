"""Tests for preserving existing sheets when appending to a history workbook."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderwatch import Rules
from orderwatch.plans import tracking
from orderwatch.plans.wide_sheets import build_history_sheet_rows
from tests.builders import make_backlog, line, make_empty_watchlist, values


def test_existing_rows_are_not_shuffled_before_write(spark, settings):
    current_df = tracking.get_tracked_lines(
        make_backlog(spark, [line()]), make_empty_watchlist(spark)
    )
    changes_df = (
        tracking.run_rows(current_df, None, Rules())
        .withColumn("_file", F.lit("history.xlsx"))
        .localCheckpoint()
    )
    sheet_exprs = [
        "'history.xlsx' AS _file",
        "0 AS sheet_no",
        "'Notes' AS sheet_name",
        "date(null) AS snapshot_date",
    ]
    row_exprs = [
        "int(id) AS row_no",
        "array(string(id)) AS cells",
        "array('n') AS kinds",
    ]
    existing_df = (
        spark.range(3)
        .selectExpr(*sheet_exprs, "'skipped' AS status", *row_exprs)
        .localCheckpoint()
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    preserved_df = build_history_sheet_rows(changes_df, existing_df).filter(
        "sheet_no = 0"
    )

    assert (
        "SortMergeJoin"
        not in preserved_df._jdf.queryExecution().executedPlan().toString()
    )
    assert values(preserved_df, "cells") == [
        f'<c t="n"><v>{i}</v></c>' for i in range(3)
    ]
