"""Detect manual edits in history workbooks that would cause incorrect tracking results.

A row's *promise* is the ``trail`` entry for the sheet's snapshot date, and ``past`` holds the remaining entries. Each
sheet is derived from the previous one, so ``past`` should equal one of the item's full trails in the previous sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.functions.dates import format_date
from orderwatch.operators.partitioning import skew_join

_SNAPSHOT_KEY = ["branch_id", "snapshot_date"]
_ITEM_KEY = [*_SNAPSHOT_KEY, "item_index"]


def audit_history_edits(history: DataFrame) -> DataFrame:
    """Validate ``ImportedHistories`` rows and return one row per failed check, named in ``finding``.

    - 'no_promise': the promise is missing or cannot be parsed.
    - 'promise_differs': the row's date or quantity cells do not match its promise.
    - 'past_lost': ``past`` is empty, but the item has a trail in the branch's previous snapshot.
    - 'past_differs': ``past`` matches none of the item's previous trails. Skipped for a branch's first snapshot.
    """
    window = Window.partitionBy("branch_id").orderBy("snapshot_date")
    adjacent_dates = {
        "previous": F.lag("snapshot_date").over(window),
        "next": F.lead("snapshot_date").over(window),
    }
    history = skew_join(
        history,
        history.select(_SNAPSHOT_KEY).distinct().withColumns(adjacent_dates),
        _SNAPSHOT_KEY,
    )

    # Add an empty-string join key for rows with an empty past, so one join covers both past_lost and past_differs.
    past_key = F.explode(F.array("trail", F.lit(""))).alias("past")
    lookup = history.filter("trail != '' AND next IS NOT NULL").withColumn(
        "snapshot_date", F.col("next")
    )
    lookup = (
        lookup.select(*_ITEM_KEY, past_key)
        .distinct()
        .withColumn("is_offered", F.lit(True))
    )
    has_promise = F.col("token").isNotNull()
    past_trail = F.when(
        has_promise, F.regexp_replace("trail", "^[^;]*;?", "")
    ).otherwise(F.col("trail"))
    joined = skew_join(
        history.withColumn("past", past_trail), lookup, [*_ITEM_KEY, "past"], "left"
    )

    has_cell_mismatch = (
        (F.col("confirmed_date_cell") != format_date(F.col("confirmed_date")))
        | (
            F.col("confirmed_quantity_cell")
            != F.col("confirmed_quantity").cast("string")
        )
        | (F.col("order_qty_cell") != F.col("open_qty").cast("string"))
    )
    checks = {
        "no_promise": ~has_promise,
        "promise_differs": has_cell_mismatch,
        "past_lost": (F.col("past") == "") & F.col("is_offered"),
        "past_differs": (F.col("past") != "")
        & F.col("is_offered").isNull()
        & F.col("previous").isNotNull(),
    }
    finding = F.explode(
        F.array_compact(
            F.array(*[F.when(condition, name) for name, condition in checks.items()])
        )
    )
    return joined.select(
        *_SNAPSHOT_KEY,
        "row_no",
        finding.alias("finding"),
        "history_id",
        "sheet_name",
        "item_index",
        "trail",
    )
