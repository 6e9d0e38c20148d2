"""Sketch estimates stay within their documented error bounds of the exact values."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from orderwatch.analytics import queries, sketches
from orderwatch.operators.clocks import Calendar
from orderwatch.plans.backlog import Backlog
from tests import by_hand
from tests.builders import (
    assert_same_rows,
    parametrize_query,
    run_sql_statement,
    values,
)
from tests.messy import EXPORT_DATES


def is_close(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(2, 0.05 * (scale or exact))


@parametrize_query("approx_backlog_reach", "messy_dir", "medium_dir")
def test_backlog_reach(result, data_dir):
    order_book = run_sql_statement(data_dir, "order_book")
    unconfirmed_rows = [row for row in order_book if row["confirmed_date"] is None]
    expected = {
        (export_date, pl): rows
        for export_date in set(values(order_book, "export_date"))
        for pl, rows in by_hand.group_by(
            [row for row in unconfirmed_rows if row["export_date"] <= export_date], "pl"
        ).items()
    }
    assert values(result, "export_date", "pl") == sorted(expected)
    for row in result:
        rows = expected[row["export_date"], row["pl"]]
        assert row["line_count"] == len(rows)
        for metric, column in [
            ("item", "item_index"),
            ("customer", "sold_to_party"),
            ("material", "material"),
        ]:
            assert is_close(row[f"{metric}_count"], len(set(values(rows, column))))


def test_reach_updates_incrementally_without_earlier_exports(spark, store, messy_dir):
    order_book_df = Backlog.read(spark, messy_dir).weighted
    table = store.by_export("sketches")
    sketches.write_hll_sketches(
        order_book_df.filter(F.col("export_date") <= EXPORT_DATES[4]), table
    )
    sketches.write_hll_sketches(
        order_book_df.filter(F.col("export_date") >= EXPORT_DATES[4]), table
    )
    reach_df = sketches.estimate_cumulative_distinct_counts(
        table.read(), Calendar(table.days)
    )
    assert_same_rows(reach_df, queries.approx_backlog_reach(spark, messy_dir))


def test_reach_includes_late_arriving_export_and_rows(spark, store, messy_dir):
    order_book_df = Backlog.read(spark, messy_dir).weighted
    table = store.by_export("sketches")
    export_date_col = F.col("export_date")
    sketches.write_hll_sketches(
        order_book_df.filter(
            (export_date_col != EXPORT_DATES[2]) & (F.col("material") > "M3")
        ),
        table,
    )
    sketches.write_hll_sketches(order_book_df, table)
    reach_df = sketches.estimate_cumulative_distinct_counts(
        table.read(), Calendar(table.days)
    )
    assert_same_rows(reach_df, queries.approx_backlog_reach(spark, messy_dir))


@parametrize_query("approx_delay_quantiles", "messy_dir", "medium_dir")
def test_delay_quantiles(result, data_dir):
    groups = by_hand.group_by(
        run_sql_statement(data_dir, "current_confirmations"), "export_date", "pl"
    )
    assert values(result, "export_date", "pl") == sorted(groups)
    for row in result:
        lines = groups[row["export_date"], row["pl"]]
        delays = [
            (
                line["confirmed_date"] - by_hand.next_thursday(line["requested_date"])
            ).days
            for line in lines
        ]
        assert row["line_count"] == len(delays)
        for quantile, estimate in [
            (0.5, row["p50_days"]),
            (0.9, row["p90_days"]),
            (0.99, row["p99_days"]),
        ]:
            assert estimate in delays
            assert (
                sum(delay < estimate for delay in delays)
                <= (quantile + 0.005) * len(delays) + 1
            )
            assert (
                sum(delay <= estimate for delay in delays)
                >= (quantile - 0.005) * len(delays) - 1
            )


@parametrize_query("approx_frequent_unconfirmed", "messy_dir", "medium_dir")
def test_frequent_unconfirmed(result, data_dir):
    unconfirmed_rows = [
        row
        for row in run_sql_statement(data_dir, "clean_lines")
        if row["confirmed_date"] is None
    ]
    exact_counts = Counter(
        (dimension, row[dimension])
        for row in unconfirmed_rows
        for dimension in ("material", "sold_to_party")
    )
    heavy_hitters = {(row["dimension"], row["value"]): row for row in result}
    assert {
        key for key in exact_counts if exact_counts[key] >= 0.01 * len(unconfirmed_rows)
    } <= set(heavy_hitters)
    for key, row in heavy_hitters.items():
        assert row["total_lines"] == len(unconfirmed_rows)
        assert (
            abs(row["line_count"] - exact_counts[key])
            <= 0.005 * len(unconfirmed_rows)
            <= exact_counts[key]
        )


@parametrize_query("approx_export_overlap", "messy_dir", "medium_dir")
def test_export_overlap(result, data_dir):
    rows_by_export = by_hand.group_by(
        run_sql_statement(data_dir, "clean_lines"), "export_date"
    )
    items_by_export = {
        export_date: set(values(rows, "item_index"))
        for export_date, rows in rows_by_export.items()
    }
    assert values(result, "earlier_export", "later_export") == list(
        combinations(sorted(items_by_export), 2)
    )
    for row in result:
        earlier_items = items_by_export[row["earlier_export"]]
        later_items = items_by_export[row["later_export"]]
        assert row["days_apart"] == (row["later_export"] - row["earlier_export"]).days
        assert is_close(row["earlier_items"], len(earlier_items)) and is_close(
            row["later_items"], len(later_items)
        )
        assert is_close(
            row["shared_items"],
            len(earlier_items & later_items),
            scale=len(earlier_items | later_items),
        )


def test_error_bounds_hold_when_cardinality_far_exceeds_sketch_size(spark):
    num_rows = 300_000
    lines_df = spark.range(num_rows).selectExpr(
        "date_add(DATE'2024-01-05', int(id % 2)) AS export_date",
        "string(id div 2 + id % 2 * 50000) AS item_index",
        "CASE WHEN id % 100 = 0 THEN 'frequent' WHEN id % 250 = 1 THEN 'rare' ELSE string(id) END AS material",
        "string(id) AS sold_to_party",
        "date(NULL) AS confirmed_date",
    )
    (heavy_hitter,) = sketches.find_unconfirmed_heavy_hitters(lines_df).collect()
    assert (
        heavy_hitter.value == "frequent"
        and abs(heavy_hitter.line_count - num_rows / 100) <= 0.001 * num_rows
    )
    (overlap,) = sketches.estimate_export_overlap(lines_df).collect()
    assert is_close(overlap.earlier_items, 150_000) and is_close(
        overlap.shared_items, 100_000
    )
