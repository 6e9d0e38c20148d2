"""Match items known to be small by comparing each line with every previous row of its item."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.operators.matching.pairs import (
    KEPT,
    NOT_NEAREST,
    SETTLED_ELSEWHERE,
    deduplicate_lines,
)

# Up to this quantity, an item's sums and gaps fit in 64 bits. Hand-edited tokens may hold larger quantities.
MAX_SAFE_QUANTITY = 2**40


class PairwiseMatcher:
    """Repartitions both sides by item once; all later steps reuse that partitioning and sort order."""

    def __init__(
        self,
        lines: DataFrame,
        previous: DataFrame,
        item: list[str],
        carried: Sequence[str],
        num_partitions: int,
    ) -> None:
        self._line_columns = lines.columns
        self._whole_item = Window.partitionBy(item)
        lines = deduplicate_lines(lines.repartition(num_partitions, *item), carried)
        lines = lines.withColumn(
            "_tokens", F.collect_list("token").over(self._whole_item)
        )
        row_struct = F.struct(*previous.drop(*item).columns)
        previous_by_item = (
            previous.repartition(num_partitions, *item)
            .groupBy(item)
            .agg(F.collect_set(row_struct).alias("_rows"))
        )

        same_token = F.col("token").eqNullSafe(F.col("previous_token"))
        is_previous_unsettled = ~F.array_contains(
            "_tokens", F.col("previous_token")
        ).eqNullSafe(True)
        self._pairs = (
            lines.join(previous_by_item.hint("merge"), item, "left")
            .withColumn(
                "_settled", F.array_contains("_rows.previous_token", F.col("token"))
            )
            .select("*", F.inline_outer("_rows"))
            .withColumn(
                "_remains",
                F.when(F.col("_settled"), same_token).otherwise(is_previous_unsettled),
            )
            .drop("_tokens", "_rows", "_settled")
        )

    def kept(self) -> DataFrame:
        """Return the matched pairs. Pairs that fail rule 1 are filtered as generated, never stored or sorted."""
        return (
            self._with_outcome(self._pairs.filter("_remains"))
            .filter(F.col("outcome") == KEPT)
            .drop("outcome")
        )

    def judged(self) -> DataFrame:
        return self._with_outcome(self._pairs)

    def unmatched(self) -> DataFrame:
        best_outcomes = (
            self.judged()
            .groupBy(self._line_columns)
            .agg(F.min("outcome").alias("reason"))
        )
        return best_outcomes.filter(F.col("reason") != KEPT)

    def _with_outcome(self, pairs: DataFrame) -> DataFrame:
        is_candidate = F.col("_remains")
        quantity = F.col("confirmed_quantity")
        gap = F.abs(quantity - F.coalesce("previous_quantity", F.lit(0)))
        open_qty = F.max(F.when(is_candidate, F.col("open_qty"))).over(self._whole_item)
        total_confirmed = F.sum(F.when(is_candidate, quantity)).over(self._whole_item)
        min_gap = F.min(F.when(is_candidate, gap)).over(self._whole_item)
        outcome = (
            F.when(~is_candidate, SETTLED_ELSEWHERE)
            .when((total_confirmed != open_qty) & (gap > min_gap), NOT_NEAREST)
            .otherwise(KEPT)
        )
        return pairs.withColumn("outcome", outcome).drop("_remains")
