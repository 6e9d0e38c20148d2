"""Track items across consecutive exports.

An item has at most one rolled-up row per export, so a per-item window is bounded by the number of exports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderwatch.operators.clocks import Calendar


def item_history_window() -> WindowSpec:
    return Window.partitionBy("item_index").orderBy("export_date")


def next_export_value(column: Column | str, calendar: Calendar) -> Column:
    """Return the item's value in the next export, or null if it is absent there, even if it reappears later."""
    is_consecutive = (
        F.lead("export_date").over(item_history_window()) == calendar.next_export()
    )
    return F.when(is_consecutive, F.lead(column).over(item_history_window()))


def previous_export_value(column: Column | str, calendar: Calendar) -> Column:
    """Return the item's value in the previous export, or null if it was absent there."""
    is_consecutive = (
        F.lag("export_date").over(item_history_window()) == calendar.previous_export()
    )
    return F.when(is_consecutive, F.lag(column).over(item_history_window()))


def get_state_transitions(
    items: DataFrame, calendar: Calendar, *state_cols: Column | str
) -> DataFrame:
    """Return one row per export and item, for items present in that export or the previous one.

    ``before`` and ``now`` hold the item's ``state_cols`` in the two exports, and are null where it is absent.
    ``seen_before`` is true if any earlier export contains the item. Requires one shuffle and no self-join.
    """
    states = items.select(
        "export_date", "item_index", F.struct(*state_cols).alias("now")
    ).withColumns(
        {
            "before": previous_export_value("now", calendar),
            "seen_before": F.lag("export_date").over(item_history_window()).isNotNull(),
            "leaves": calendar.next_export().isNotNull()
            & next_export_value("export_date", calendar).isNull(),
        }
    )
    removal_flags = F.when(F.col("leaves"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    is_removed = F.col("gone")
    return states.withColumn("gone", F.explode(removal_flags)).select(
        F.when(is_removed, calendar.next_export())
        .otherwise(F.col("export_date"))
        .alias("export_date"),
        "item_index",
        F.when(is_removed, F.col("now")).otherwise(F.col("before")).alias("before"),
        F.when(~is_removed, F.col("now")).alias("now"),
        (is_removed | F.col("seen_before")).alias("seen_before"),
    )
