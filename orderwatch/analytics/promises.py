"""Compare the promises of each export with those of the preceding export.

Unlike tracking, this needs no stored history, so all exports are compared at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.functions.aggregates import sum_where
from orderwatch.operators.book import row_weight, count_lines
from orderwatch.operators.changes import PROMISE_COLUMNS, get_previous_promises
from orderwatch.operators.clocks import Calendar
from orderwatch.operators.confirmations import is_confirmed
from orderwatch.operators.focus import (
    is_overdue,
    mark_watched,
    tag_conditions,
    with_focus_tags,
)
from orderwatch.operators.matching import (
    explain_pairs,
    match_pairs,
    get_unmatched_lines,
)
from orderwatch.operators.timeline import get_state_transitions
from orderwatch.rules import DEFAULT_RULES, Rules
from orderwatch.storage.scratch import ScratchDir

_ITEM_KEY = ("export_date", "item_index")


def deduplicate_promises(current_lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate current lines on the matching columns and ``extra_cols``.

    The result is materialized because matching reads it on both sides of a self-join.
    """
    return ScratchDir(current_lines.sparkSession).keep(
        current_lines.select("export_date", *PROMISE_COLUMNS, *extra_cols).distinct()
    )


def explain_matches(promises: DataFrame, calendar: Calendar) -> DataFrame:
    """Pair each promise with every token its item had in the previous export and return the match outcome."""
    pairs = explain_pairs(
        promises, get_previous_promises(promises, calendar), _ITEM_KEY
    )
    return pairs.select("export_date", *PROMISE_COLUMNS, "previous_token", "outcome")


def tag_matches(
    promises: DataFrame,
    calendar: Calendar,
    watchlist: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the matched pairs with their flags and focus tags."""
    lines = promises.select("export_date", *PROMISE_COLUMNS)
    pairs = match_pairs(lines, get_previous_promises(promises, calendar), _ITEM_KEY)
    return with_focus_tags(mark_watched(pairs, watchlist), rules)


def find_unmatched_promises(
    current_lines: DataFrame, calendar: Calendar, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return current tokens that are unmatched and therefore missing from the change report, with the ``reason``."""
    lines = current_lines.groupBy("export_date", *PROMISE_COLUMNS).agg(
        count_lines(current_lines).alias("repeats")
    )
    lines = ScratchDir(current_lines.sparkSession).keep(lines)
    token_key = [*_ITEM_KEY, "token", "confirmed_date", "confirmed_quantity"]
    unmatched = get_unmatched_lines(
        lines, get_previous_promises(lines, calendar), _ITEM_KEY
    ).groupBy(*token_key, "reason")
    totals = unmatched.agg(
        F.sum("repeats").alias("line_count"),
        F.bool_or(is_overdue(rules)).alias("overdue"),
    )
    return totals.select(*token_key, "line_count", "overdue", "reason")


def detect_tag_changes(
    tagged_pairs: DataFrame, calendar: Calendar, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each item's tag changes since the previous export: 'raised', 'cleared', or 'left' if the item is gone."""
    conditions = tag_conditions(rules)
    active_tags = F.array_compact(
        F.array(
            *[
                F.when(F.bool_or(condition), tag)
                for tag, condition in conditions.items()
            ]
        )
    )
    transitions = get_state_transitions(
        tagged_pairs.groupBy(*_ITEM_KEY).agg(active_tags.alias("tags")),
        calendar,
        "tags",
    )
    old_tags, new_tags = (
        F.coalesce(f"{side}.tags", F.array()) for side in ("before", "now")
    )
    tag_changes = transitions.withColumn(
        "tag",
        F.explode(
            F.concat(
                F.array_except(new_tags, old_tags), F.array_except(old_tags, new_tags)
            )
        ),
    )
    change_type = F.when(F.col("now").isNull(), "left").when(
        F.array_contains(new_tags, F.col("tag")), "raised"
    )
    return tag_changes.select(
        *_ITEM_KEY, "tag", change_type.otherwise("cleared").alias("change")
    )


def compute_quantity_shifts(book: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute the quantity of each item that moved between promised dates since the previous export.

    Units in the two exports are matched FIFO by promised date. The cumulative quantity ranges are merged on
    their end offsets, which avoids exploding units or cross-joining lines and limits each item's window to
    one row per promised date. Units present in only one export have a null date for the other.
    """
    has_confirmed_quantity = is_confirmed() & (F.col("confirmed_quantity") > 0)
    units_by_date = book.groupBy(*_ITEM_KEY, "confirmed_date").agg(
        sum_where(
            has_confirmed_quantity, F.col("confirmed_quantity") * row_weight(book)
        ).alias("units")
    )
    is_old = F.col("is_old")
    old_and_new = (
        units_by_date.withColumn("is_old", F.explode(F.lit([False, True])))
        .withColumn(
            "export_date",
            F.when(is_old, calendar.next_export()).otherwise(F.col("export_date")),
        )
        .filter(calendar.previous_export().isNotNull())
    )

    item_window = Window.partitionBy(*_ITEM_KEY)
    date_window = item_window.orderBy("confirmed_date")
    old_end, new_end = (
        sum_where(side, "units").over(date_window) for side in (is_old, ~is_old)
    )
    in_both_exports = F.max(is_old).over(item_window) != F.min(is_old).over(item_window)
    ranges = old_and_new.withColumns(
        {
            "end": F.when(is_old, old_end).otherwise(new_end),
            "on_both_sides": in_both_exports,
        }
    )

    desc_window = item_window.orderBy(F.desc("end"), is_old)
    old_date, new_date = (
        F.min(F.when(side, F.col("confirmed_date"))).over(desc_window)
        for side in (is_old, ~is_old)
    )
    segments = ranges.filter("on_both_sides AND units > 0").select(
        *_ITEM_KEY,
        old_date.alias("previous_date"),
        new_date.alias("confirmed_date"),
        (F.col("end") - F.lead("end", default=0).over(desc_window)).alias("units"),
    )
    shifts = segments.filter(
        (F.col("units") > 0)
        & ~F.col("previous_date").eqNullSafe(F.col("confirmed_date"))
    )
    return shifts.withColumn(
        "shift_days", F.datediff("confirmed_date", "previous_date")
    )
