"""Query entry points that run each model on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwatch.models import clearing, first_promise, risk, segments
from orderwatch.plans.backlog import Backlog


def slip_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each open promise in the last two exports is postponed in the next export."""
    backlog = Backlog.read(spark, data_dir, with_levels=True)
    return risk.slip_risk(backlog.items, backlog.calendar)


def forgotten_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each item due soon in the last two exports is left uncollected."""
    backlog = Backlog.read(spark, data_dir)
    return risk.forgotten_risk(backlog.items_with_forgotten, backlog.calendar)


def confirmation_date_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the promised date of each item in the latest export that has no earlier confirmation."""
    backlog = Backlog.read(spark, data_dir, with_levels=True)
    return first_promise.predict_first_promises(backlog.items, backlog.calendar)


def time_to_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time to full confirmation for short items, per product line."""
    return clearing.estimate_survival_curves(Backlog.read(spark, data_dir).items)


def backlog_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast status counts of the currently open items over the next six exports, using observed transition rates."""
    backlog = Backlog.read(spark, data_dir)
    return clearing.forecast_status_counts(
        backlog.items_with_forgotten, backlog.calendar
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by their shares of undated, overdue and uncollected lines."""
    return segments.segment_customers(
        Backlog.read(spark, data_dir).weighted_with_clocks
    )
