"""Evaluate the models on exports held out from training."""

from __future__ import annotations

import re
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderwatch.models import first_promise, risk, segments
from orderwatch.plans.backlog import Backlog
from tests import by_hand
from tests.builders import (
    assert_same_rows,
    make_backlog,
    parametrize_query,
    parse_month_day,
    to_dicts,
    line,
    run_sql_statement,
    values,
)
from tests.messy import EXPORT_DATES


def area_under_curve(scores, outcomes):
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.array(outcomes, dtype=bool)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def load_labelled_cases(data_dir, model):
    """Return a risk model's cases, labelled with ``outcome``, and the sorted export dates."""
    items = {
        (row["export_date"], row["item_index"]): row
        for row in run_sql_statement(data_dir, "item_rollup")
    }
    export_dates = sorted({export_date for export_date, _ in items})
    next_export_dates = dict(zip(export_dates, export_dates[1:]))
    lines = (
        run_sql_statement(data_dir, "current_confirmations")
        if model == "forgotten"
        else []
    )
    forgotten_keys = {
        (row["export_date"], row["item_index"]) for row in lines if row["forgotten"]
    }
    cases = []
    for (export_date, item), row in items.items():
        days_ahead = (
            (row["confirmed_date"] - export_date).days if row["confirmed_date"] else -1
        )
        next_key = (next_export_dates.get(export_date), item)
        if model == "slip" and days_ahead > 0:
            outcome = (
                items.get(next_key, {}).get("confirmed_date") or export_date
            ) > row["confirmed_date"]
        elif (
            model == "forgotten"
            and 0 <= days_ahead <= 6
            and row["delivery_quantity"] == 0
        ):
            outcome = next_key in forgotten_keys
        else:
            continue
        cases.append(
            row | {"outcome": outcome if export_date in next_export_dates else None}
        )
    return cases, export_dates


@pytest.mark.parametrize(
    "query, label, group, data",
    [
        ("slip_risk_model", "slipped", "mrp_controller", "medium_dir"),
        ("forgotten_risk_model", "forgotten", "sold_to_party", "large_dir"),
        ("slip_risk_model", "slipped", "mrp_controller", "messy_dir"),
        ("forgotten_risk_model", "forgotten", "sold_to_party", "messy_dir"),
    ],
)
def test_risk_models_score_expected_cases_and_beat_group_rate_baseline(
    query, label, group, data, data_dir, result
):
    model = query.removesuffix("_risk_model")
    cases, export_dates = load_labelled_cases(data_dir, model)
    expected = [case for case in cases if case["export_date"] in export_dates[-2:]]
    assert values(result, "export_date", "item_index", label) == values(
        expected, "export_date", "item_index", "outcome"
    )
    assert all(0 <= row[f"{model}_probability"] <= 1 for row in result)
    if data == "messy_dir":
        return

    train_cases = [case for case in cases if case["export_date"] < export_dates[-2]]
    group_rates = {
        key: np.mean(values(rows, "outcome"))
        for key, rows in by_hand.group_by(train_cases, group).items()
    }
    overall_rate = np.mean(values(train_cases, "outcome"))
    holdout_cases = [case for case in cases if case["export_date"] == export_dates[-2]]
    scores = {
        row["item_index"]: row[f"{model}_probability"]
        for row in result
        if row["export_date"] == export_dates[-2]
    }
    outcomes = [case["outcome"] for case in holdout_cases]
    baseline_auc = area_under_curve(
        [group_rates.get(case[group], overall_rate) for case in holdout_cases], outcomes
    )
    assert (
        area_under_curve(
            [scores[case["item_index"]] for case in holdout_cases], outcomes
        )
        > baseline_auc
    )


def test_no_data_leakage_from_latest_export(spark, messy_dir):
    backlog = Backlog.read(spark, messy_dir, with_levels=True)
    is_latest = F.col("export_date") == EXPORT_DATES[-1]
    items_df = backlog.items_with_forgotten
    overrides = {
        "confirmed_date": F.lit(parse_month_day("12.24")),
        "not_confirmed": 77,
        "delivery_quantity": 0,
        "forgotten": True,
    }
    perturbed_df = items_df.withColumns(
        {
            name: F.when(is_latest, overrides[name]).otherwise(F.col(name))
            for name in overrides
        }
    )

    for predict in (risk.slip_risk, risk.forgotten_risk):
        scored_dfs = (
            predict(df, backlog.calendar).filter(~is_latest)
            for df in (items_df, perturbed_df)
        )
        assert_same_rows(
            *(scored_df.drop("slipped", "forgotten") for scored_df in scored_dfs)
        )
    prediction_dfs = (
        first_promise.predict_first_promises(df, backlog.calendar)
        for df in (items_df, perturbed_df)
    )
    assert_same_rows(
        *(prediction_df.drop("actual_date") for prediction_df in prediction_dfs)
    )


def test_models_fall_back_to_defaults_without_training_data(spark):
    backlog = make_backlog(
        spark,
        [line(confirmed_date="2023.08.21", standard_lead_time="30")],
        with_levels=True,
    )
    items_df = backlog.items_with_forgotten
    calendar = backlog.calendar
    assert values(
        risk.slip_risk(items_df, calendar), "slip_probability", "slipped"
    ) == [(0.5, None)]
    assert values(risk.forgotten_risk(items_df, calendar), "forgotten_probability") == [
        0.5
    ]
    assert values(
        first_promise.predict_first_promises(items_df, calendar), "predicted_date"
    ) == [parse_month_day("09.17")]


@parametrize_query("confirmation_date_model", "medium_dir")
def test_first_promise_model_beats_lead_time_baseline(result, data_dir):
    items = run_sql_statement(data_dir, "item_rollup")
    latest_date = max(values(items, "export_date"))
    train_keys = {
        row["item_index"]
        for row in items
        if row["confirmed_date"] and row["export_date"] < latest_date
    }
    holdout_rows = [
        row
        for row in items
        if row["export_date"] == latest_date and row["item_index"] not in train_keys
    ]
    assert values(result, "item_index", "actual_date") == values(
        holdout_rows, "item_index", "confirmed_date"
    )

    def predict_baseline(row):
        lead_time = (
            int(row["standard_lead_time"])
            if re.fullmatch("[0-9]{1,4}", row["standard_lead_time"])
            else 0
        )
        return max(row["requested_date"], row["created_on"] + timedelta(lead_time))

    def compute_clipped_mae(predict):
        labelled_rows = [row for row in holdout_rows if row["confirmed_date"]]
        return np.mean(
            [
                min(60, abs((predict(row) - row["confirmed_date"]).days))
                for row in labelled_rows
            ]
        )

    predictions = dict(values(result, "item_index", "predicted_date"))
    assert compute_clipped_mae(
        lambda row: predictions[row["item_index"]]
    ) < compute_clipped_mae(predict_baseline)


@parametrize_query("customer_segments", "messy_dir", "medium_dir")
def test_customers_are_assigned_to_nearest_centroid(result, data_dir):
    confirmations_by_customer = by_hand.group_by(
        run_sql_statement(data_dir, "current_confirmations"), "sold_to_party"
    )
    expected = [
        {
            "sold_to_party": customer,
            "line_count": len(rows),
            "undated_share": sum(row["confirmed_date"] is None for row in rows)
            / len(rows),
            "overdue_share": sum(
                row["confirmed_date"] > by_hand.next_thursday(row["requested_date"])
                for row in rows
                if row["confirmed_date"]
            )
            / len(rows),
            "forgotten_share": sum(
                row["forgotten"] for row in confirmations_by_customer[customer]
            )
            / len(rows),
        }
        for customer, rows in by_hand.group_by(
            run_sql_statement(data_dir, "order_book"), "sold_to_party"
        ).items()
    ]
    assignments = np.array([row.pop("segment") for row in result])
    assert_same_rows(result, expected)

    assert set(assignments) == {0, 1, 2, 3}
    features = np.array(
        [[row[name] for name in row if name.endswith("_share")] for row in result]
    )
    centroids = np.array(
        [features[assignments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest_centroids = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_centroids == assignments).mean() >= 0.97


@pytest.mark.parametrize("distinct_points", [1, 3, 4])
def test_assigns_one_segment_per_distinct_point_when_points_are_few(
    spark, distinct_points
):
    lines = [
        line(
            sold_to_party=f"{undated_count}-{duplicate_no}",
            confirmed_date="#" if line_no < undated_count else "2023.09.07",
        )
        for undated_count in range(distinct_points)
        for duplicate_no in range(2)
        for line_no in range(3)
    ]
    actual = to_dicts(
        segments.segment_customers(make_backlog(spark, lines).weighted_with_clocks)
    )
    assert (
        len(set(values(actual, "undated_share", "segment")))
        == len(set(values(actual, "segment")))
        == distinct_points
    )
