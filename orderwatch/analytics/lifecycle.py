"""Item lifecycle analytics across exports: change feed, date slippage, report streaks and status transitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.functions.cells import join_matching_names
from orderwatch.operators.clocks import Calendar
from orderwatch.operators.items import is_reported, is_short
from orderwatch.operators.partitioning import skew_join
from orderwatch.operators.timeline import (
    get_state_transitions,
    next_export_value,
    previous_export_value,
    item_history_window,
)
from orderwatch.rules import DEFAULT_RULES, Rules
from orderwatch.storage.scratch import materialize

COMPARED_COLUMNS = (
    "requested_date",
    "confirmed_date",
    "order_quantity",
    "confirmed_quantity",
    "delivery_quantity",
)

ABSENT = "absent"
STATUSES = (ABSENT, "short", "forgotten", "delivering", "confirmed")


def item_status() -> Column:
    """Return the first matching status for an item. Requires the ``forgotten`` column."""
    return (
        F.when(is_short(), "short")
        .when(F.col("forgotten"), "forgotten")
        .when(F.col("delivery_quantity") > 0, "delivering")
        .otherwise("confirmed")
    )


def build_item_change_feed(items: DataFrame, calendar: Calendar) -> DataFrame:
    """Convert full exports into a change feed of 'new', 'returned', 'changed' and 'gone' items."""
    previous, current = F.col("before"), F.col("now")
    in_both = previous.isNotNull() & current.isNotNull()
    changed_cols = join_matching_names(
        {
            name: in_both & ~previous[name].eqNullSafe(current[name])
            for name in COMPARED_COLUMNS
        }
    )
    transitions = _steps_after_first_export(
        items, calendar, *COMPARED_COLUMNS, "not_confirmed"
    ).withColumn("changed_columns", changed_cols)
    return transitions.filter(~in_both | (F.col("changed_columns") != "")).select(
        "export_date",
        "item_index",
        F.coalesce(_presence_change_type(), F.lit("changed")).alias("change"),
        "changed_columns",
        current["not_confirmed"].alias("not_confirmed"),
        previous["not_confirmed"].alias("previous_not_confirmed"),
    )


def find_reentered_items(items: DataFrame, calendar: Calendar) -> DataFrame:
    """Match removed items to new items with the same document and material in the same export.

    Tracking classifies a re-entered item as new and improved, even though its date may have slipped.
    """
    transitions = _steps_after_first_export(
        items, calendar, "so_mat_index", "confirmed_date", "order_quantity"
    )
    events = transitions.withColumns(
        {"change": _presence_change_type(), "state": F.coalesce("now", "before")}
    )
    events = materialize(
        events.filter(F.col("change").isin("gone", "new")).select(
            "export_date", "change", "item_index", "state.*"
        )
    )

    def select_events(change_type: str, prefix: str) -> DataFrame:
        renames = {
            name: f"{prefix}_{name}"
            for name in ("item_index", "confirmed_date", "order_quantity")
        }
        return (
            events.filter(F.col("change") == change_type)
            .drop("change")
            .withColumnsRenamed(renames)
        )

    return skew_join(
        select_events("gone", "old"),
        select_events("new", "new"),
        ["export_date", "so_mat_index"],
    ).select(
        "export_date",
        "old_item_index",
        "new_item_index",
        "so_mat_index",
        "old_confirmed_date",
        "new_confirmed_date",
        F.datediff("new_confirmed_date", "old_confirmed_date").alias("slip_days"),
        (F.col("old_order_quantity") == F.col("new_order_quantity")).alias(
            "same_quantity"
        ),
    )


def compute_date_slippage(items: DataFrame) -> DataFrame:
    """Compute how often and how far each item's promised completion date moved. Rows with a null date are skipped."""
    shift_days = F.datediff(
        "confirmed_date", F.lag("confirmed_date").over(item_history_window())
    )
    promises = items.dropna(subset="confirmed_date").withColumn("move", shift_days)
    summary = promises.groupBy("item_index").agg(
        F.max_by("sold_to_party", "export_date").alias("sold_to_party"),
        F.max_by("material", "export_date").alias("material"),
        F.count("*").alias("promise_count"),
        F.min_by("confirmed_date", "export_date").alias("first_promise"),
        F.max_by("confirmed_date", "export_date").alias("last_promise"),
        F.count_if(F.col("move") > 0).alias("delays"),
        F.count_if(F.col("move") < 0).alias("advances"),
        F.greatest(F.max("move"), F.lit(0)).alias("worst_delay_days"),
    )
    return summary.withColumn(
        "net_slip_days", F.datediff("last_promise", "first_promise")
    )


def compute_report_streaks(
    items: DataFrame, calendar: Calendar, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each run of consecutive exports in which an item is on the unconfirmed report, with its end reason.

    ``ended_by`` is 'open', 'gone', 'confirmed', or 'deferred' if the item is still short but now falls
    outside the report's date range.
    """
    next_shortfall = F.col("next_shortfall")
    end_reason = (
        F.when(calendar.next_export().isNull(), "open")
        .when(next_shortfall.isNull(), "gone")
        .when(next_shortfall <= 0, "confirmed")
        .otherwise("deferred")
    )
    reported = items.withColumn(
        "next_shortfall", next_export_value("not_confirmed", calendar)
    ).filter(is_reported(rules))
    streak_id = calendar.export_number() - F.row_number().over(item_history_window())
    streaks = reported.withColumn("streak", streak_id).groupBy("item_index", "streak")
    return streaks.agg(
        F.min("export_date").alias("first_export"),
        F.max("export_date").alias("last_export"),
        F.count("*").alias("export_count"),
        F.min_by("not_confirmed", "export_date").alias("first_not_confirmed"),
        F.max_by("not_confirmed", "export_date").alias("last_not_confirmed"),
        F.max_by(end_reason, "export_date").alias("ended_by"),
    ).drop("streak")


def count_status_transitions(items: DataFrame, calendar: Calendar) -> DataFrame:
    """Count items per export and status transition, with each transition's share of its ``from_status`` total."""
    transitions = _steps_after_first_export(
        items, calendar, item_status().alias("status")
    )
    counts = transitions.groupBy(
        "export_date",
        F.coalesce("before.status", F.lit(ABSENT)).alias("from_status"),
        F.coalesce("now.status", F.lit(ABSENT)).alias("to_status"),
    ).agg(F.count("*").alias("item_count"))
    from_status_total = F.sum("item_count").over(
        Window.partitionBy("export_date", "from_status")
    )
    return counts.withColumn("share", F.col("item_count") / from_status_total)


def summarize_due_promise_outcomes(items: DataFrame, calendar: Calendar) -> DataFrame:
    """Summarize outcomes per export and MRP controller for fully confirmed items due by the next export."""
    promised_date = F.col("confirmed_date")
    next_state = F.col("later")
    with_next_state = items.withColumn(
        "later", next_export_value(F.struct(promised_date), calendar)
    )
    due_items = with_next_state.filter(
        ~is_short()
        & (promised_date > F.col("export_date"))
        & (promised_date <= calendar.next_export())
    )
    counts = due_items.groupBy("export_date", "mrp_controller").agg(
        F.count("*").alias("due_items"),
        F.count_if(next_state.isNull()).alias("closed_items"),
        F.count_if(next_state["confirmed_date"] <= promised_date).alias(
            "waiting_items"
        ),
        F.count_if(next_state["confirmed_date"] > promised_date).alias(
            "postponed_items"
        ),
        F.count_if(
            next_state.isNotNull() & next_state["confirmed_date"].isNull()
        ).alias("withdrawn_items"),
    )
    return counts.withColumn(
        "kept_share",
        (F.col("closed_items") + F.col("waiting_items")) / F.col("due_items"),
    )


def detect_slip_spikes(
    items: DataFrame, calendar: Calendar, min_z_score: float = 4.0, min_slips: int = 5
) -> DataFrame:
    """Flag exports where an MRP controller's open promises slipped far more often than their historical baseline."""
    with_previous_date = items.withColumn(
        "earlier_date", previous_export_value("confirmed_date", calendar)
    )
    open_promises = with_previous_date.dropna(subset="confirmed_date").filter(
        F.col("earlier_date") > calendar.previous_export()
    )
    counts = open_promises.groupBy("export_date", "mrp_controller").agg(
        F.count("*").alias("exposed_items"),
        F.count_if(F.col("confirmed_date") > F.col("earlier_date")).alias(
            "slipped_items"
        ),
    )
    baseline_window = (
        Window.partitionBy("mrp_controller")
        .orderBy("export_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    baseline_rate = (F.sum("slipped_items").over(baseline_window) + 1) / (
        F.sum("exposed_items").over(baseline_window) + 2
    )
    expected_slips = F.col("exposed_items") * F.col("usual_rate")
    z_score = (F.col("slipped_items") - expected_slips) / F.sqrt(
        expected_slips * (1 - F.col("usual_rate"))
    )
    is_spike = (F.col("z_score") >= min_z_score) & (F.col("slipped_items") >= min_slips)
    scored = counts.withColumn("usual_rate", baseline_rate).withColumn(
        "z_score", z_score
    )
    return scored.withColumn("alert", F.coalesce(is_spike, F.lit(False)))


def _steps_after_first_export(
    items: DataFrame, calendar: Calendar, *state_cols: Column | str
) -> DataFrame:
    """Return ``get_state_transitions`` excluding the first export, which has no predecessor to compare against."""
    return get_state_transitions(items, calendar, *state_cols).filter(
        calendar.previous_export().isNotNull()
    )


def _presence_change_type() -> Column:
    insert_type = F.when(F.col("seen_before"), "returned").otherwise("new")
    return F.when(F.col("now").isNull(), "gone").when(
        F.col("before").isNull(), insert_type
    )
