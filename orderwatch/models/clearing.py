"""Backlog clearance models: time-to-confirmation survival curves and an item status forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.analytics.lifecycle import ABSENT, STATUSES, item_status
from orderwatch.operators.clocks import Calendar
from orderwatch.operators.items import is_short
from orderwatch.operators.timeline import next_export_value, item_history_window


def estimate_survival_curves(items: DataFrame) -> DataFrame:
    """Return the Kaplan-Meier estimate of the share of short items still short, by product line and elapsed days.

    An item is observed from the first export in which it is short to the first in which it no longer is.
    If it stays short, it is censored at the last export that contains it.
    """
    short_since = F.min(F.when(is_short(), F.col("export_date"))).over(
        item_history_window()
    )
    confirmed_on = F.min(F.when(~is_short(), F.col("export_date")))
    durations = (
        items.withColumn("short_since", short_since)
        .dropna(subset="short_since")
        .groupBy("item_index")
        .agg(
            F.min_by("pl", "export_date").alias("pl"),
            F.datediff(
                F.coalesce(confirmed_on, F.max("export_date")), F.min("export_date")
            ).alias("days"),
            confirmed_on.isNotNull().alias("confirmed"),
        )
    )
    events = durations.groupBy("pl", "days").agg(
        F.count_if("confirmed").alias("confirmed_items"),
        F.count_if(~F.col("confirmed")).alias("censored_items"),
    )
    product_line_window = Window.partitionBy("pl")
    at_risk = F.sum(F.col("confirmed_items") + F.col("censored_items")).over(
        product_line_window.orderBy(F.desc("days"))
    )
    survival = F.product(1 - F.col("confirmed_items") / F.col("at_risk")).over(
        product_line_window.orderBy("days")
    )
    risk_table = events.select(
        "pl", "days", at_risk.alias("at_risk"), "confirmed_items", "censored_items"
    )
    return risk_table.withColumn("still_short", survival)


def forecast_status_counts(
    items: DataFrame, calendar: Calendar, steps: int = 6
) -> DataFrame:
    """Forecast how many of the latest export's items will be in each status in the next exports, per product line.

    Uses a Markov chain with transition probabilities estimated from all consecutive exports. A status with no
    observed transitions is absorbing. ``items`` must have a ``forgotten`` column.
    """
    next_status = F.coalesce(next_export_value("status", calendar), F.lit(ABSENT))
    transitions = (
        items.withColumn("status", item_status())
        .withColumn("target", F.when(calendar.next_export().isNotNull(), next_status))
        .groupBy("pl", "status", "target")
        .agg(F.count("*").alias("items"))
    )
    # Each product line's chain fits in one row, as there is at most one count per pair of statuses.
    chains = transitions.groupBy("pl").agg(
        F.collect_list(F.struct("status", "target", "items")).alias("moves")
    )
    statuses = F.lit(list(STATUSES))

    def transition_probability(status: Column, target: Column) -> Column:
        outgoing = F.filter(
            "moves", lambda t: (t["status"] == status) & t["target"].isNotNull()
        )
        to_target = F.filter(outgoing, lambda t: t["target"] == target)
        probability = F.try_divide(
            _array_sum(to_target["items"]), _array_sum(outgoing["items"])
        )
        return F.coalesce(probability, (status == target).cast("double"))

    def incoming_probabilities(target: Column) -> Column:
        return F.transform(
            statuses, lambda status: transition_probability(status, target)
        )

    def count_open_items(status: Column) -> Column:
        return _array_sum(
            F.filter("moves", lambda t: (t["status"] == status) & t["target"].isNull())[
                "items"
            ]
        )

    def append_next_step(acc: Column, _step: Column) -> Column:
        counts = F.element_at(acc, -1)
        next_counts = F.transform(
            "rates_into",
            lambda probs: _array_sum(F.zip_with(counts, probs, lambda n, p: n * p)),
        )
        return F.array_append(acc, next_counts)

    chain_params = chains.filter(
        F.exists("moves", lambda t: t["target"].isNull())
    ).select(
        "pl",
        F.transform(statuses, count_open_items).alias("start"),
        F.transform(statuses, incoming_probabilities).alias("rates_into"),
    )
    forecast = F.aggregate(
        F.array_repeat(F.lit(0), steps), F.array("start"), append_next_step
    )
    by_step = chain_params.select("pl", F.posexplode(forecast).alias("step", "numbers"))
    by_status = F.explode(F.map_from_arrays(statuses, "numbers"))
    return by_step.select("pl", "step", by_status.alias("status", "expected_items"))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
