"""Predict the risk that a promise is postponed, or an item is left uncollected, by the next export.

Both models are logistic regressions that train on all but the last two exports and score those two.
A sample's features come from its own and earlier exports, and every training label is known by the
second-latest export, so the scores have no look-ahead bias.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.operators.clocks import Calendar
from orderwatch.operators.confirmations import open_quantity
from orderwatch.operators.items import is_short
from orderwatch.operators.partitioning import skew_join
from orderwatch.operators.timeline import next_export_value, previous_export_value
from orderwatch.storage.scratch import materialize

# Target encoding smooths each group's rate towards the overall rate with this many pseudo-observations.
_PRIOR_CASES = 10
# Promises more than this many days ahead are placeholders, which don't change the way real dates do.
_PLACEHOLDER_DAYS = 3650


def slip_risk(items: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the probability that the next export postpones each future promise, and the outcome if known.

    ``items`` must have a ``total_stock`` column.
    """
    confirmed_date = F.col("confirmed_date")
    days_ahead = F.datediff(confirmed_date, "export_date")
    features = {
        "slipped_last_time": confirmed_date
        > previous_export_value(confirmed_date, calendar),
        "in_stock": F.col("total_stock") > 0,
        "covered": F.col("total_stock") >= open_quantity(),
        "short": is_short(),
        "placeholder": days_ahead > _PLACEHOLDER_DAYS,
        "distance": F.log1p(days_ahead),
        "lateness": F.asinh(F.datediff(confirmed_date, "requested_date")),
    }
    samples = _with_features(
        items, next_export_value(confirmed_date, calendar) > confirmed_date, features
    ).filter(days_ahead > 0)
    scored = _score_cases(
        samples,
        calendar,
        ["mrp_controller", "material"],
        list(features),
        shown=["confirmed_date"],
    )
    return scored.withColumnsRenamed({"risk": "slip_probability", "outcome": "slipped"})


def forgotten_risk(items: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the probability that each undelivered item due within a week is uncollected in the next export.

    ``items`` must have a ``forgotten`` column.
    """
    days_ahead = F.datediff("confirmed_date", "export_date")
    features = {
        "has_forgotten_line": F.col("forgotten"),
        "due_today": days_ahead == 0,
        "in_instalments": F.col("line_count") > 1,
    }
    samples = _with_features(items, next_export_value("forgotten", calendar), features)
    samples = samples.filter(
        (F.col("delivery_quantity") == 0) & days_ahead.between(0, 6)
    )
    scored = _score_cases(
        samples, calendar, ["sold_to_party"], list(features), shown=["sold_to_party"]
    )
    return scored.withColumnsRenamed(
        {"risk": "forgotten_probability", "outcome": "forgotten"}
    )


def _with_features(
    items: DataFrame, label: Column, features: Mapping[str, Column]
) -> DataFrame:
    columns = {"label": label, **features}
    return items.withColumns(
        {
            name: F.coalesce(value.cast("double"), F.lit(0.0))
            for name, value in columns.items()
        }
    )


def _score_cases(
    samples: DataFrame,
    calendar: Calendar,
    categorical_cols: Sequence[str],
    feature_cols: Sequence[str],
    shown: Sequence[str],
) -> DataFrame:
    """Return the samples of the last two exports with their predicted ``risk`` and, where known, their ``outcome``."""
    required_cols = dict.fromkeys(
        ["export_date", "item_index", *shown, *categorical_cols, *feature_cols, "label"]
    )
    samples = materialize(samples.select(*required_cols))
    is_training = F.col("export_date").isin(list(calendar.days[:-2]))
    training_count, positive_rate = (
        samples.filter(is_training).agg(F.count("*"), F.avg("label")).first()
    )

    if positive_rate in (None, 0, 1):
        scored = samples.filter(~is_training).withColumn(
            "risk",
            F.lit((training_count * (positive_rate or 0) + 1) / (training_count + 2)),
        )
    else:
        for group_col in categorical_cols:
            samples = skew_join(
                samples,
                _target_encode_log_odds(samples, group_col, is_training, positive_rate),
                [group_col, "export_date"],
            )
        input_cols = [
            *feature_cols,
            *[f"{group_col}_log_odds" for group_col in categorical_cols],
        ]
        samples = materialize(samples)
        training = samples.filter(is_training).select(
            "label", array_to_vector(F.array(*input_cols)).alias("features")
        )
        model = LogisticRegression(regParam=1 / training_count, maxIter=50).fit(
            training
        )
        # Task completion order affects the weights' last digits, so round them to keep scores reproducible.
        intercept, *weights = (
            round(float(weight), 4) for weight in (model.intercept, *model.coefficients)
        )
        margin = intercept + sum(
            weight * F.col(name) for weight, name in zip(weights, input_cols)
        )
        scored = samples.filter(~is_training).withColumn(
            "risk", 1 / (1 + F.exp(-margin))
        )

    outcome = F.when(calendar.next_export().isNotNull(), F.col("label") == 1).alias(
        "outcome"
    )
    return scored.select("export_date", "item_index", *shown, "risk", outcome)


def _target_encode_log_odds(
    samples: DataFrame, group_col: str, is_training: Column, overall_rate: float
) -> DataFrame:
    """Return the smoothed log odds of the label per group and export, from the training samples of other exports.

    Excluding a sample's own export prevents its label from leaking into its features.
    """
    counts = samples.groupBy(group_col, "export_date").agg(
        F.count_if(is_training & (F.col("label") == 1)).alias("hits"),
        F.count_if(is_training & (F.col("label") == 0)).alias("misses"),
    )
    positives, negatives = (
        F.sum(name).over(Window.partitionBy(group_col)) - F.col(name)
        for name in ("hits", "misses")
    )
    odds = (positives + _PRIOR_CASES * overall_rate) / (
        negatives + _PRIOR_CASES * (1 - overall_rate)
    )
    return counts.select(
        group_col, "export_date", F.log(odds).alias(f"{group_col}_log_odds")
    )
