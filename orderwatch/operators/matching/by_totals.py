"""Match items of any size using aggregates per token and quantity, without generating the rejected pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.functions.aggregates import sum_where
from orderwatch.operators.matching.pairs import KEPT, NOT_NEAREST, SETTLED_ELSEWHERE
from orderwatch.operators.partitioning import skew_join
from orderwatch.operators.running import with_running_aggregates
from orderwatch.storage.scratch import materialize

# Wide enough for the difference of any two 64-bit quantities.
_WIDE_DECIMAL = "decimal(22, 0)"
_WORKING_COLUMNS = (
    "_settled",
    "_previous_settled",
    "_nearest_gap",
    "_allowed_gap",
    "_address",
)


class AggregateMatcher:
    """Expects deduplicated inputs. Adds a settled flag to both sides and the quantity gaps to the lines."""

    def __init__(self, lines: DataFrame, previous: DataFrame, item: list[str]) -> None:
        self._item = item
        new_items = skew_join(
            lines.select(item).distinct(),
            previous.select(item).distinct(),
            item,
            "left_anti",
        )
        previous = materialize(
            previous.unionByName(new_items, allowMissingColumns=True)
        )
        token_stats = materialize(_aggregate_by_token(lines, previous, item))

        line_tokens = skew_join(
            token_stats.filter("lines > 0"),
            _compute_quantity_gaps(token_stats, item),
            [*item, "quantity"],
        ).select(
            *item,
            "token",
            (F.col("rows") > 0).alias("_settled"),
            "_nearest_gap",
            "_allowed_gap",
        )
        settled_tokens = token_stats.filter("lines > 0 AND rows > 0").select(
            *item,
            F.col("token").alias("previous_token"),
            F.lit(True).alias("_previous_settled"),
        )
        self._lines = skew_join(lines, line_tokens, [*item, "token"])
        self._rows = skew_join(
            previous, settled_tokens, [*item, "previous_token"], "left"
        )

    def kept(self) -> DataFrame:
        """Return the matched pairs by exploding both sides on derived join keys and equi-joining on them.

        The join key (``_address``) is a settled token, a previous quantity, or the wildcard 'any' for the
        unsettled lines of an item whose confirmed quantities sum to its open quantity.
        """
        allowed_gap = F.col("_allowed_gap")
        wildcard = F.lit("any")
        quantity_keys = F.array_distinct(
            F.array(_quantity() - allowed_gap, _quantity() + allowed_gap)
        ).cast("array<string>")
        line_join_keys = (
            F.when(F.col("_settled"), F.array("token"))
            .when(allowed_gap.isNull(), F.array(wildcard))
            .otherwise(quantity_keys)
        )
        previous_join_keys = F.when(
            F.col("_previous_settled"), F.array("previous_token")
        ).otherwise(F.array(wildcard, _previous_quantity().cast("string")))
        lines = self._lines.withColumn("_address", F.explode(line_join_keys))
        previous = self._rows.withColumn("_address", F.explode(previous_join_keys))
        return skew_join(lines, previous, [*self._item, "_address"]).drop(
            *_WORKING_COLUMNS
        )

    def judged(self) -> DataFrame:
        outcome = (
            F.when(F.col("token") == F.col("previous_token"), KEPT)
            .when(F.col("_settled") | F.col("_previous_settled"), SETTLED_ELSEWHERE)
            .when(
                F.abs(_quantity() - _previous_quantity()) > F.col("_allowed_gap"),
                NOT_NEAREST,
            )
            .otherwise(KEPT)
        )
        return (
            skew_join(self._lines, self._rows, self._item)
            .withColumn("outcome", outcome)
            .drop(*_WORKING_COLUMNS)
        )

    def unmatched(self) -> DataFrame:
        nearest_gap = F.col("_nearest_gap")
        reason = F.when(nearest_gap.isNull(), SETTLED_ELSEWHERE).when(
            nearest_gap > F.col("_allowed_gap"), NOT_NEAREST
        )
        unsettled_lines = self._lines.filter(~F.col("_settled")).withColumn(
            "reason", reason
        )
        return unsettled_lines.dropna(subset="reason").drop(*_WORKING_COLUMNS)


def _aggregate_by_token(
    lines: DataFrame, previous: DataFrame, item: list[str]
) -> DataFrame:
    combined = lines.select(
        *item,
        "token",
        _quantity().alias("quantity"),
        "open_qty",
        F.lit(True).alias("is_line"),
    ).union(
        previous.select(
            *item, "previous_token", _previous_quantity(), F.lit(None), F.lit(False)
        )
    )
    return combined.groupBy(*item, "token", "quantity").agg(
        F.count_if("is_line").alias("lines"),
        F.count_if(~F.col("is_line")).alias("rows"),
        F.max("open_qty").alias("open_qty"),
    )


def _compute_quantity_gaps(token_stats: DataFrame, item: list[str]) -> DataFrame:
    """Compute, per item and quantity, the gap to the nearest unsettled previous row and the maximum allowed gap.

    ``_nearest_gap`` is null if the item has no unsettled previous rows. ``_allowed_gap`` is null if the
    item's confirmed quantities sum to its open quantity.
    """
    is_unsettled_line = F.col("rows") == 0
    quantity = F.col("quantity")
    quantity_stats = token_stats.groupBy(*item, "quantity").agg(
        F.sum(F.col("lines") * F.col("rows")).alias("settled_pairs"),
        F.max(F.when(~is_unsettled_line, F.col("open_qty"))).alias("settled_open"),
        sum_where(is_unsettled_line, "lines").alias("loose_lines"),
        F.max(F.when(is_unsettled_line, F.col("open_qty"))).alias("loose_open"),
        sum_where(F.col("lines") == 0, "rows").alias("loose_rows"),
    )
    candidate_qty = F.when(F.col("loose_rows") > 0, quantity)
    quantity_stats = with_running_aggregates(
        quantity_stats, item, [quantity], peaks={"below": candidate_qty}
    )
    quantity_stats = with_running_aggregates(
        quantity_stats, item, [quantity.desc()], peaks={"minus_above": -candidate_qty}
    )
    nearest_gap = F.least(quantity - F.col("below"), -F.col("minus_above") - quantity)
    quantity_stats = materialize(quantity_stats.withColumn("_nearest_gap", nearest_gap))

    unsettled_row_count = F.sum("loose_rows")
    total_confirmed = (
        F.sum(quantity * F.col("settled_pairs"))
        + F.sum(quantity * F.col("loose_lines")) * unsettled_row_count
    )
    open_qty = F.greatest(
        F.max("settled_open"), F.when(unsettled_row_count > 0, F.max("loose_open"))
    )
    min_gap = F.min(
        F.when(F.col("settled_pairs") > 0, 0).when(
            F.col("loose_lines") > 0, F.col("_nearest_gap")
        )
    )
    allowed_gaps = quantity_stats.groupBy(item).agg(
        F.when(total_confirmed != open_qty, min_gap).alias("_allowed_gap")
    )
    return skew_join(quantity_stats, allowed_gaps, item).select(
        *item, "quantity", "_nearest_gap", "_allowed_gap"
    )


def _quantity() -> Column:
    return F.col("confirmed_quantity").cast(_WIDE_DECIMAL)


def _previous_quantity() -> Column:
    return F.coalesce("previous_quantity", F.lit(0)).cast(_WIDE_DECIMAL)
