"""Build the change report: match current promises with previous ones, then flag and tag them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.functions.aggregates import sum_where
from orderwatch.functions.cells import named
from orderwatch.functions.tokens import prepend_trail_entry, build_trail_entry
from orderwatch.operators.clocks import Calendar
from orderwatch.operators.focus import with_focus_tags
from orderwatch.operators.matching import match_pairs
from orderwatch.rules import DEFAULT_RULES, Rules
from orderwatch.schemas import CHANGE_REPORT

# Columns tracked for each current line. An export's lines are deduplicated on these columns.
PROMISE_COLUMNS = (
    "item_index",
    "so_mat_index",
    "pl",
    "sold_to_party_text",
    "requested_date",
    "confirmed_date",
    "confirmed_quantity",
    "total_stock",
    "open_qty",
    "token",
)
CHANGE_COUNTS = ("change_rows", "changed_rows", "focus_rows")


def select_tracked_columns(current: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the columns that the change report needs. ``current`` must have a ``watched`` column."""
    return current.select(
        "export_date",
        "snapshot_date",
        *PROMISE_COLUMNS,
        "watched",
        *map(named, extra_cols),
    )


def build_initial_report(
    current: DataFrame, scope: Sequence[str] = (), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a history's first snapshot, treating every line from ``select_tracked_columns`` as unmatched and new."""
    null_string = F.lit(None).cast("string")
    null_previous_cols = {
        "previous_token": null_string,
        "previous_date": F.lit(None).cast("date"),
        "previous_trail": null_string,
    }
    return _report(
        current.withColumns(null_previous_cols),
        [*scope, *_get_extra_column_names(current, scope)],
        rules,
    )


def change_report(
    current: DataFrame,
    snapshot: DataFrame,
    scope: Sequence[str] = (),
    rules: Rules = DEFAULT_RULES,
    buckets: int = 1,
) -> DataFrame:
    """Match one export's lines from ``select_tracked_columns`` with the rows of a stored snapshot.

    Each matched pair extends the trail of its previous row. Items found only in the snapshot are dropped. Lines
    that differ only in extra columns are deduplicated, unless ``rules.extras_tell_apart`` is set. For
    ``buckets``, see ``match_pairs``.
    """
    join_keys = [*scope, "item_index"]
    extra_cols = _get_extra_column_names(current, scope)
    previous = snapshot.select(
        *join_keys, *_previous_column_aliases(), F.col("trail").alias("previous_trail")
    )
    pairs = match_pairs(
        current,
        previous,
        join_keys,
        carried=() if rules.extras_tell_apart else extra_cols,
        buckets=buckets,
    )
    return _report(pairs, [*scope, *extra_cols], rules)


def get_previous_promises(current: DataFrame, calendar: Calendar) -> DataFrame:
    """Shift each export's promises to the next export as its previous rows, for matching without stored history."""
    shifted = current.select(
        calendar.next_export().alias("export_date"),
        "item_index",
        *_previous_column_aliases(),
    )
    return shifted.filter(F.col("export_date").isNotNull())


def change_count_aggregates(weight: Column | None = None) -> list[Column]:
    """Return aggregates that summarise a change report for the run log, counting each row once or by ``weight``."""
    conditions = (F.lit(True), F.col("changed"), F.col("focus") != "")
    weight = F.lit(1) if weight is None else weight
    return [
        sum_where(condition, weight).alias(name)
        for name, condition in zip(CHANGE_COUNTS, conditions)
    ]


def _previous_column_aliases() -> list[Column]:
    return [
        F.col("token").alias("previous_token"),
        F.col("confirmed_date").alias("previous_date"),
        F.col("confirmed_quantity").alias("previous_quantity"),
    ]


def _get_extra_column_names(current: DataFrame, scope: Sequence[str]) -> list[str]:
    return [
        name
        for name in current.columns
        if name not in (*CHANGE_REPORT.names, *scope, "watched")
    ]


def _report(pairs: DataFrame, extra_cols: Sequence[str], rules: Rules) -> DataFrame:
    trail = prepend_trail_entry(
        build_trail_entry(F.col("snapshot_date"), F.col("token")),
        F.col("previous_trail"),
    )
    return (
        with_focus_tags(pairs, rules)
        .withColumn("trail", trail)
        .select(*CHANGE_REPORT.names, *map(named, extra_cols))
    )
