"""Predict the first promised date of items that have no confirmation yet.

The baseline is the later of the requested date and the entry date plus the standard lead time. The model
adds the median residual of earlier first promises in the same feature bins. Medians minimise the
absolute error and are robust to far-future placeholder dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.functions.dates import parse_lead_time_days
from orderwatch.operators.clocks import Calendar
from orderwatch.operators.timeline import item_history_window
from orderwatch.storage.scratch import materialize

_MIN_CASES = 20
_SLACK_BIN_EDGES = (-40, -20, -10, -3, 10)
_AGE_BIN_EDGES = (28,)
_QUANTITY_BIN_EDGES = (10, 100)

# Grouping keys from most to least specific. The first level with enough samples supplies the correction.
_BACKOFF_LEVELS = (
    ("slack", "in_stock", "age", "quantity"),
    ("slack", "in_stock", "age"),
    ("slack", "age"),
)


def predict_first_promises(items: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the predicted and any actual date for each latest-export item with no earlier confirmed date.

    ``items`` must have a ``total_stock`` column.
    """
    lead_time_date = F.date_add(
        "created_on",
        F.coalesce(parse_lead_time_days(F.col("standard_lead_time")), F.lit(0)),
    )
    earlier_promises = F.count("confirmed_date").over(item_history_window()) - F.col(
        "confirmed_date"
    ).isNotNull().cast("int")
    previously_unconfirmed = materialize(
        items.select(
            "item_index",
            "created_on",
            "requested_date",
            "confirmed_date",
            calendar.next_export().isNull().alias("is_latest"),
            earlier_promises.alias("earlier_promises"),
            F.greatest("requested_date", lead_time_date).alias("rule_of_thumb"),
            _bin_index(
                F.datediff("requested_date", lead_time_date), _SLACK_BIN_EDGES
            ).alias("slack"),
            F.coalesce(F.col("total_stock") > 0, F.lit(False)).alias("in_stock"),
            _bin_index(F.datediff("export_date", "created_on"), _AGE_BIN_EDGES).alias(
                "age"
            ),
            _bin_index(F.col("order_quantity"), _QUANTITY_BIN_EDGES).alias("quantity"),
        ).filter("earlier_promises = 0")
    )
    training = previously_unconfirmed.filter(
        "NOT is_latest AND confirmed_date IS NOT NULL"
    )
    residual = F.datediff("confirmed_date", "rule_of_thumb")
    median_residual = F.when(
        F.count("*") >= _MIN_CASES, F.percentile_approx(residual, 0.5)
    )

    to_predict = previously_unconfirmed.filter("is_latest")
    for level, group_keys in enumerate(_BACKOFF_LEVELS):
        # Small enough to broadcast: at most one row for each of the 72 bin combinations.
        corrections = training.groupBy(*group_keys).agg(
            median_residual.alias(f"days_{level}")
        )
        to_predict = to_predict.join(F.broadcast(corrections), list(group_keys), "left")
    correction = F.coalesce(
        *[f"days_{level}" for level in range(len(_BACKOFF_LEVELS))], F.lit(0)
    )
    return to_predict.select(
        "item_index",
        "created_on",
        "requested_date",
        F.date_add("rule_of_thumb", correction).alias("predicted_date"),
        F.col("confirmed_date").alias("actual_date"),
    )


def _bin_index(value: Column, edges: Sequence[int]) -> Column:
    """Return the bin index of a value: the number of edges it exceeds."""
    return sum((value > edge).cast("int") for edge in edges)
