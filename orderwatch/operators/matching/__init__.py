"""Match each current confirmation to its predecessor.

Lines have no unique key, so an item's current lines are matched to its previous rows by two rules:

1. A token present on both sides is *settled*: it is an exact match and pairs only with itself. The
   candidates are these settled pairs plus the cross product of the *unsettled* lines and rows.
2. If the candidates' confirmed quantities don't sum to the item's open quantity, only the pairs with
   the item's smallest gap between current and previous quantity are kept, including ties.

An item with no previous rows is matched to one null row, treated as quantity 0. Both sides are
deduplicated. The rules can leave a current line unmatched; ``get_unmatched_lines`` returns those lines.

``lines`` must have ``token``, ``confirmed_quantity`` and ``open_qty``; ``previous`` must have
``previous_token`` and ``previous_quantity``. Both need the ``item`` key columns and may have extra columns.

Item sizes are computed first. Regular items use ``PairwiseMatcher``, which shuffles each side once. Skewed
items, which would cause straggler tasks, use ``AggregateMatcher``, which gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.functions.aggregates import sum_where
from orderwatch.operators.matching.by_comparison import (
    MAX_SAFE_QUANTITY,
    PairwiseMatcher,
)
from orderwatch.operators.matching.by_totals import AggregateMatcher
from orderwatch.operators.matching.pairs import deduplicate_lines
from orderwatch.operators.partitioning import broadcast_if_small, skew_join
from orderwatch.storage.buckets import target_parallelism, next_power_of_two
from orderwatch.storage.scratch import materialize

# An item is treated as skewed if it needs more pairwise comparisons than this.
SKEW_PAIR_THRESHOLD = 50_000
_LEAST_PAIRS_PER_TASK = 20_000
_MOST_PAIRS_PER_TASK = 1_000_000


def match_pairs(
    lines: DataFrame,
    previous: DataFrame,
    item: Sequence[str],
    carried: Sequence[str] = (),
    crowded_pairs: int = SKEW_PAIR_THRESHOLD,
    buckets: int = 1,
) -> DataFrame:
    """Return the pairs that pass both matching rules.

    Args:
        carried: Line columns excluded from the deduplication key. Among duplicates, the greatest line is kept.
        buckets: The number of partitions by item that ``previous`` is read with. Unless this is far too few for
            the pair count, ``lines`` is repartitioned to match, which avoids shuffling ``previous``.
    """
    matchers = _build_matchers_by_size(
        lines, previous, list(item), carried, crowded_pairs, buckets
    )
    return _union_all([matcher.kept() for matcher in matchers])


def explain_pairs(
    lines: DataFrame,
    previous: DataFrame,
    item: Sequence[str],
    crowded_pairs: int = SKEW_PAIR_THRESHOLD,
) -> DataFrame:
    """Return every pair with its ``outcome``, for diagnostics. Tracking only needs ``match_pairs``."""
    return _union_all(
        [
            matcher.judged()
            for matcher in _build_matchers_by_size(
                lines, previous, list(item), (), crowded_pairs
            )
        ]
    )


def get_unmatched_lines(
    lines: DataFrame,
    previous: DataFrame,
    item: Sequence[str],
    crowded_pairs: int = SKEW_PAIR_THRESHOLD,
) -> DataFrame:
    """Return the lines with no kept pair. ``reason`` is 'not_nearest' if any of a line's pairs passed rule 1."""
    return _union_all(
        [
            matcher.unmatched()
            for matcher in _build_matchers_by_size(
                lines, previous, list(item), (), crowded_pairs
            )
        ]
    )


def _build_matchers_by_size(
    lines: DataFrame,
    previous: DataFrame,
    item: list[str],
    carried: Sequence[str],
    crowded_pairs: int,
    buckets: int = 1,
    are_distinct: bool = False,
) -> list[PairwiseMatcher | AggregateMatcher]:
    item_sizes = _compute_item_sizes(lines, previous, item)
    is_skewed = (F.col("pairs") > crowded_pairs) | F.col("may_overflow")
    has_skew, regular_pairs = item_sizes.agg(
        F.bool_or(is_skewed), sum_where(~is_skewed, "pairs")
    ).first()
    # Set the partition count explicitly: AQE would size partitions by input rows, not by the pairs they generate.
    parallelism = target_parallelism(lines.sparkSession)
    num_pairs = int(regular_pairs or 0)
    num_partitions = max(
        min(parallelism, 1 + num_pairs // _LEAST_PAIRS_PER_TASK),
        num_pairs // _MOST_PAIRS_PER_TASK,
    )
    # A power of two maps each partition to as few buckets of a stored snapshot as possible.
    num_partitions = (
        buckets
        if buckets > 1 and num_partitions <= 2 * buckets
        else next_power_of_two(num_partitions)
    )
    if not has_skew:
        return [PairwiseMatcher(lines, previous, item, carried, num_partitions)]

    skewed_items = broadcast_if_small(item_sizes.filter(is_skewed).select(*item))
    regular_inputs = [
        skew_join(df, skewed_items, item, "left_anti") for df in (lines, previous)
    ]
    regular_matcher = PairwiseMatcher(*regular_inputs, item, carried, num_partitions)
    lines, previous = (
        skew_join(df, skewed_items, item, "left_semi") for df in (lines, previous)
    )
    if are_distinct:
        return [regular_matcher, AggregateMatcher(lines, previous, item)]
    # The skew may come from duplicates alone, so deduplicate and recompute the item sizes.
    lines, previous = materialize(deduplicate_lines(lines, carried)), materialize(
        previous.distinct()
    )
    return [
        regular_matcher,
        *_build_matchers_by_size(
            lines, previous, item, carried, crowded_pairs, are_distinct=True
        ),
    ]


def _compute_item_sizes(
    lines: DataFrame, previous: DataFrame, item: list[str]
) -> DataFrame:
    combined = lines.select(
        *item, "confirmed_quantity", F.lit(True).alias("is_line")
    ).union(
        previous.select(*item, F.coalesce("previous_quantity", F.lit(0)), F.lit(False))
    )
    line_count, previous_count = (
        F.greatest(F.count_if(cond), F.lit(1.0))
        for cond in (combined.is_line, ~combined.is_line)
    )
    return combined.groupBy(*item).agg(
        (line_count * F.greatest(line_count, previous_count)).alias("pairs"),
        F.bool_or(
            ~F.col("confirmed_quantity").between(-MAX_SAFE_QUANTITY, MAX_SAFE_QUANTITY)
        ).alias("may_overflow"),
    )


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)
