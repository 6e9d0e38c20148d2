"""Check the analysis queries against hand-calculated results for the backlogs in ``tests.worked``."""

from __future__ import annotations

import math
from statistics import median

import pytest

from orderwatch.cli import QUERIES
from tests.builders import (
    parametrize_query,
    parse_month_day,
    to_dicts,
    line,
    make_stock_row,
    values,
    write_tables,
)
from tests.worked import FIRST, SECOND, THIRD, make_old_line


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a registered query on the given input tables."""
    return lambda query_name, **tables: to_dicts(
        QUERIES[query_name](spark, write_tables(tmp_path, **tables))
    )


def where(rows, column, *allowed_values):
    return [row for row in rows if row[column] in allowed_values]


@parametrize_query("export_item_diff", "three_weeks_dir")
def test_diff_marks_item_missing_from_one_export_as_gone_then_returned(result):
    columns = (
        "export_date",
        "item_index",
        "change",
        "changed_columns",
        "not_confirmed",
        "previous_not_confirmed",
    )
    assert values(result, *columns) == [
        (SECOND, "2_10", "changed", "confirmed_date", 0, 0),
        (SECOND, "3_10", "gone", "", None, 6),
        (SECOND, "5_10", "gone", "", None, 0),
        (SECOND, "5_20", "new", "", 0, None),
        (SECOND, "6_10", "changed", "requested_date", 3, 3),
        (THIRD, "2_10", "changed", "confirmed_date", 0, 0),
        (THIRD, "3_10", "returned", "", 4, None),
        (THIRD, "4_10", "changed", "confirmed_date,confirmed_quantity", 0, 10),
        (THIRD, "5_20", "changed", "confirmed_date,confirmed_quantity", 8, 0),
        (THIRD, "6_10", "gone", "", None, 3),
        (THIRD, "7_10", "changed", "delivery_quantity", 0, 0),
    ]


@parametrize_query("promise_slippage", "three_weeks_dir")
def test_slippage_skips_exports_with_missing_item_or_date(result):
    columns = (
        "item_index",
        "promise_count",
        "delays",
        "advances",
        "worst_delay_days",
        "net_slip_days",
    )
    selected_rows = where(result, "item_index", "2_10", "3_10", "4_10")
    assert values(selected_rows, *columns) == [
        ("2_10", 3, 1, 1, 14, 11),
        ("3_10", 2, 1, 0, 7, 7),
        ("4_10", 1, 0, 0, 0, 0),
    ]


@parametrize_query("unconfirmed_streaks", "three_weeks_dir")
def test_streaks_report_all_end_reasons(result):
    assert values(
        result,
        "item_index",
        "first_export",
        "export_count",
        "last_not_confirmed",
        "ended_by",
    ) == [
        ("3_10", FIRST, 1, 6, "gone"),
        ("3_10", THIRD, 1, 4, "open"),
        ("4_10", FIRST, 2, 10, "confirmed"),
        ("5_20", THIRD, 1, 8, "open"),
        ("6_10", FIRST, 1, 3, "deferred"),
    ]


@parametrize_query("item_status_transitions", "three_weeks_dir")
def test_status_transition_counts_and_shares(result):
    assert values(
        result, "export_date", "from_status", "to_status", "item_count", "share"
    ) == [
        (SECOND, "absent", "confirmed", 1, 1),
        (SECOND, "confirmed", "absent", 1, 1 / 4),
        (SECOND, "confirmed", "confirmed", 2, 2 / 4),
        (SECOND, "confirmed", "forgotten", 1, 1 / 4),
        (SECOND, "short", "absent", 1, 1 / 3),
        (SECOND, "short", "short", 2, 2 / 3),
        (THIRD, "absent", "short", 1, 1),
        (THIRD, "confirmed", "confirmed", 2, 2 / 3),
        (THIRD, "confirmed", "short", 1, 1 / 3),
        (THIRD, "forgotten", "delivering", 1, 1),
        (THIRD, "short", "absent", 1, 1 / 2),
        (THIRD, "short", "confirmed", 1, 1 / 2),
    ]


@parametrize_query("promise_outcomes", "three_weeks_dir")
def test_due_window_excludes_current_export_date_and_includes_next(result):
    columns = (
        "export_date",
        "due_items",
        "closed_items",
        "postponed_items",
        "withdrawn_items",
        "kept_share",
    )
    assert values(result, *columns) == [
        (FIRST, 2, 1, 1, 0, 0.5),
        (SECOND, 1, 0, 0, 1, 0),
    ]


@parametrize_query("reentered_items", "three_weeks_dir")
def test_reentered_item_is_matched_to_removed_item(result):
    pairs = values(
        result, "old_item_index", "new_item_index", "slip_days", "same_quantity"
    )
    assert pairs == [("5_10", "5_20", 7, False)]


@parametrize_query("time_to_confirmation", "three_weeks_dir")
def test_items_removed_before_confirmation_are_censored(result):
    columns = ("days", "at_risk", "confirmed_items", "censored_items", "still_short")
    assert values(result, *columns) == [
        (0, 4, 0, 1, 1),
        (7, 3, 0, 1, 1),
        (14, 2, 1, 1, 0.5),
    ]


@parametrize_query("shortfall_subtotals", "three_weeks_dir")
def test_subtotal_deltas_start_at_second_export(result):
    totals = values(
        where(result, "level", "export"),
        "export_date",
        "item_count",
        "not_confirmed_change",
    )
    assert totals == [(FIRST, 3, None), (SECOND, 1, 10 - 19), (THIRD, 2, 12 - 10)]


@parametrize_query("stock_arrival_alerts", "three_weeks_dir")
def test_unknown_stock_level_does_not_start_or_end_stockout(result):
    columns = ("export_date", "material", "empty_since", "not_confirmed", "coverable")
    assert values(result, *columns) == [(THIRD, "M3", FIRST, 4, True)]


@parametrize_query("shortfall_pareto", "one_export_dir")
def test_pareto_bands_change_at_exactly_80_and_95_percent(result):
    assert values(result, "place", "material", "cumulative_share", "band") == [
        (1, "P1", 0.4, "A"),
        (2, "P2", 0.8, "A"),
        (3, "P3", 0.95, "B"),
        (4, "P4", 1, "C"),
    ]


@parametrize_query("controller_worklist", "one_export_dir")
def test_worklist_breaks_ties_by_lexicographic_item_key(result):
    assert values(result, "place", "item_index", "days_to_request") == [
        (1, "13_100", -1),
        (2, "13_20", -1),
        (3, "13_30", -1),
        (4, "11_10", 14),
        (5, "12_10", 15),
        (6, "14_10", 42),
    ]


@parametrize_query("horizon_what_if", "one_export_dir")
def test_horizon_and_min_age_thresholds_are_inclusive(result):
    totals = {
        (row["horizon_days"], row["min_age_days"]): (
            row["item_count"],
            row["not_confirmed"],
        )
        for row in result
    }
    assert [totals[14, 0], totals[14, 7], totals[42, 14], totals[42, 28]] == [
        (5, 59),
        (4, 55),
        (6, 100),
        (5, 95),
    ]


@parametrize_query("forgotten_aging", "one_export_dir")
def test_age_band_bounds_are_inclusive(result):
    assert values(result, "oldest_days", "age_band", "line_count", "quantity") == [
        (7, "1-7", 1, 10),
        (28, "8-28", 2, 20),
        (91, "29-91", 2, 20),
        (92, "92+", 1, 7),
    ]


@parametrize_query("forgotten_release_offers", "one_export_dir")
def test_uncollected_goods_are_reallocated_in_fifo_order(result):
    offers = values(result, "giver_item_index", "taker_item_index", "units")
    assert offers == [
        ("25_10", "13_20", 3),
        ("25_10", "13_30", 5),
        ("26_10", "13_100", 5),
        ("26_10", "13_20", 2),
    ]


@parametrize_query("overdue_stock_shares", "one_export_dir")
def test_stock_is_allocated_in_whole_units_by_priority(result):
    assert values(result, "place", "item_index", "granted") == [
        (1, "31_10", 10),
        (2, "32_10", 2),
        (3, "33_10", 0),
    ]


@parametrize_query("material_stock_cover", "one_export_dir")
def test_stock_equal_to_demand_has_no_stockout_date(result):
    coverage = values(
        where(result, "material", "P1", "P2", "S"),
        "material",
        "usable_stock",
        "uncovered",
        "runs_out_on",
    )
    assert coverage == [
        ("P1", 40, 0, None),
        ("P2", 0, 40, parse_month_day("09.02")),
        ("S", 12, 28, parse_month_day("08.01")),
    ]


@parametrize_query("lead_time_breakdown", "one_export_dir")
def test_lead_time_ending_on_friday_rolls_to_next_delivery_date(result):
    causes = values(result, "cause", "item_count", "median_delay_days")
    assert causes == [
        ("short_notice", 1, 35),
        ("slow_supply", 3, median([35, 7, 1])),
        ("unknown_lead_time", 1, 21),
    ]


@parametrize_query("order_completion_dates", "one_export_dir")
def test_order_completion_date_is_determined_by_latest_item(result):
    orders = where(result, "sales_document", "13", "51")
    assert values(
        orders,
        "blocking_item",
        "unsettled_items",
        "wanted_on",
        "complete_on",
        "days_late",
    ) == [
        ("13_100", 3, parse_month_day("08.17"), None, None),
        ("51_10", 0, parse_month_day("09.07"), parse_month_day("09.14"), 7),
    ]


@parametrize_query("delivery_day_load", "one_export_dir")
def test_past_confirmed_dates_carry_over_to_next_delivery(result):
    assert values(
        result,
        "weeks_ahead",
        "delivery_day",
        "line_count",
        "carried_over_lines",
        "overdue_lines",
    ) == [
        (0, parse_month_day("08.24"), 7, 6, 1),
        (1, parse_month_day("08.31"), 1, 0, 1),
        (2, parse_month_day("09.07"), 8, 0, 2),
        (3, parse_month_day("09.14"), 1, 0, 1),
    ]


@parametrize_query("customer_scorecard", "one_export_dir")
def test_scorecard_counts_duplicate_lines(result):
    columns = (
        "watched",
        "item_count",
        "short_quantity",
        "current_lines",
        "forgotten_lines",
        "overdue_share",
    )
    assert values(result, *columns) == [(False, 20, 104, 17, 6, 5 / 17)]


@parametrize_query("masked_shortfalls", "one_export_dir")
def test_duplicate_stock_rows_and_duplicate_lines_both_mask_shortfalls(result):
    columns = (
        "shown_not_confirmed",
        "single_not_confirmed",
        "repeated_lines",
        "repeated_stock",
        "hidden",
    )
    assert values(result, "item_index", *columns) == [
        ("41_10", 0, 5, 0, True, True),
        ("42_10", 4, 7, 1, False, False),
    ]


@parametrize_query("stock_lookup_audit", "one_export_dir")
def test_stock_lookup_audit_reports_all_problem_types(result):
    assert values(result, "material", "problem", "line_count", "book_lines") == [
        ("F", "spelling", 4, 4),
        ("P3", "incomplete", 5, 5),
        ("P4", "missing", 1, 1),
        ("R", "repeated", 1, 2),
    ]


@parametrize_query("item_line_conflicts", "one_export_dir")
def test_conflicting_quantities_are_compared_numerically(result):
    assert values(result, "column_name", "least_value", "greatest_value") == [
        ("order_quantity", "9", "100")
    ]


@parametrize_query("watchlist_name_variants", "one_export_dir")
def test_name_variants_are_within_edit_distance_one(result):
    assert values(result, "sold_to_party_text", "edits") == [
        ("ACME ltd.", 0),
        ("Acne Ltd", 1),
    ]


@parametrize_query("sheet_header_promotion", "one_export_dir")
def test_header_promotion_keeps_only_populated_cells_in_named_columns(result):
    cells = values(
        where(result, "sheet_name", "MBEW_A101"),
        "row_no",
        "column_no",
        "column_name",
        "cell",
    )
    assert cells == [(3, 0, "base_unit", ""), (3, 3, "material", "M1")]


@parametrize_query("sheet_schema_drift", "one_export_dir")
def test_schema_drift_reports_missing_duplicate_and_extra_columns(result):
    assert values(
        result,
        "sheet_name",
        "missing_names",
        "repeated_names",
        "extra_names",
        "loadable",
    ) == [
        ("MBEW_A101", "total_stock", "material", "base_unit", False),
        ("Open_orders_A101", "", "", "", True),
    ]


@parametrize_query("sheet_cell_errors", "one_export_dir")
def test_cell_validation_reports_all_error_types(result):
    assert values(result, "column_name", "problem", "cell") == [
        ("created_on", "bad_date", "#"),
        ("delivery_quantity", "not_whole", "2.5"),
        ("order_value", "bad_number", "1e3"),
        ("plant", "blank", None),
    ]


def test_profile_counts_non_finite_numbers_as_null_and_lengths_in_code_points(run):
    lines = [
        *[line("1_10")] * 2,
        line("2_10", plant=None),
        line("3_10", plant=None, order_value=math.nan),
        line("4_10", order_value=math.inf, customer_reference="#"),
        line("5_10", order_value=0.0, customer_reference=""),
        line("6_10", order_value=-0.0, customer_reference="Mail \N{PACKAGE}"),
        line("7_10", SECOND, plant=None),
    ]
    profile = run("export_column_profile", order_lines=lines)
    selected_rows = where(
        profile, "column_name", "customer_reference", "order_value", "plant"
    )
    metric_columns = (
        "row_count",
        "null_count",
        "only_null_count",
        "placeholder_count",
        "distinct_count",
        "longest",
    )
    assert values(selected_rows, "export_date", "column_name", *metric_columns) == [
        (SECOND, "customer_reference", 1, 0, 0, 0, 1, 4),
        (SECOND, "order_value", 1, 0, 0, 0, 1, None),
        (SECOND, "plant", 1, 1, 1, 0, 0, None),
        (THIRD, "customer_reference", 7, 0, 0, 2, 4, 6),
        (THIRD, "order_value", 7, 2, 1, 0, 2, None),
        (THIRD, "plant", 7, 2, 1, 0, 1, 2),
    ]


def test_counts_overdue_and_next_delivery_lines_per_weekday(run):
    lines = [
        line("1_10", requested_date="2023.08.21", confirmed_date="2023.08.24"),
        line("2_10", requested_date="2023.08.16", confirmed_date="2023.08.25"),
        line(
            "3_10",
            requested_date="2023.08.16",
            confirmed_date="2023.08.25",
            material="unstocked",
        ),
        line("4_10", requested_date="2023.08.14", confirmed_date="2023.08.22"),
        line("5_10", requested_date="2023.09.01", confirmed_date="2023.09.07"),
    ]
    counts = run(
        "delivery_weekday_what_if", order_lines=lines, stock=[make_stock_row()]
    )
    assert values(
        counts,
        "weekday",
        "current_lines",
        "overdue_lines",
        "next_delivery_lines",
        "available_lines",
    ) == [
        (1, 5, 5, 0, 3),
        (2, 5, 5, 1, 2),
        (3, 5, 5, 0, 3),
        (4, 5, 3, 1, 2),
        *[(weekday, 5, 4, 0, 2) for weekday in (5, 6, 7)],
    ]


def test_spike_alert_requires_four_standard_errors_and_five_slips(run):
    def make_lines(controller, item_numbers, *confirmed_dates):
        confirmations = [
            (export_date, confirmed_date)
            for export_date, confirmed_date in zip(
                (FIRST, SECOND, THIRD), confirmed_dates
            )
            if confirmed_date
        ]
        return [
            line(
                f"{controller}_{item_number}",
                export_date,
                mrp_controller=controller,
                confirmed_date=f"2023.{confirmed_date}",
            )
            for item_number in item_numbers
            for export_date, confirmed_date in confirmations
        ]

    lines = [
        *make_lines("C", range(4), "09.07", "09.07", "09.14"),
        *make_lines("C", [4], None, "08.11", "09.14"),
    ]
    for controller, item_count in (("A", 16), ("B", 15)):
        lines += make_lines(controller, [0], "09.01", "09.07", "09.14") + make_lines(
            controller, [1], "09.07", "09.07", "09.14"
        )
        lines += make_lines(controller, range(2, item_count), None, "09.07", "09.14")
    columns = (
        "export_date",
        "mrp_controller",
        "exposed_items",
        "slipped_items",
        "usual_rate",
        "z_score",
        "alert",
    )
    assert values(run("slip_spike_alerts", order_lines=lines), *columns) == [
        (SECOND, "A", 2, 1, None, None, False),
        (SECOND, "B", 2, 1, None, None, False),
        (SECOND, "C", 4, 0, None, None, False),
        (THIRD, "A", 16, 16, 1 / 2, 4, True),
        (THIRD, "B", 15, 15, 1 / 2, pytest.approx(math.sqrt(15)), False),
        (THIRD, "C", 4, 4, 1 / 6, pytest.approx(math.sqrt(20)), False),
    ]


def test_projection_applies_observed_transition_rates_and_carries_forward_unobserved_statuses(
    run,
):
    lines = [
        *[
            line("1_10", export_date, confirmed_quantity=4)
            for export_date in (SECOND, THIRD)
        ],
        line("2_10", SECOND, confirmed_quantity=4),
        line("2_10", THIRD),
        *[line("3_10", export_date) for export_date in (SECOND, THIRD)],
        line("4_10", SECOND),
        make_old_line("5_10", THIRD, confirmed_date="2023.08.04", delivery_quantity=4),
        line("6_10", SECOND, pl="closed"),
    ]
    expected = {}
    for step in range(7):
        short_count = 1 / 2**step
        confirmed_count = (2 + step) / 2**step
        counts = {
            "short": short_count,
            "confirmed": confirmed_count,
            "absent": 3 - short_count - confirmed_count,
        }
        expected |= {
            ("02", step, status): n
            for status, n in (counts | {"delivering": 1, "forgotten": 0}).items()
        }
    projection = run("backlog_projection", order_lines=lines)
    assert {
        (row["pl"], row["step"], row["status"]): row["expected_items"]
        for row in projection
    } == expected
