"""Constants and helpers shared by both matching strategies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.functions.cells import named

# Pair outcomes. They sort alphabetically from best to worst, so min() returns the best one.
KEPT = "kept"
NOT_NEAREST = "not_nearest"
SETTLED_ELSEWHERE = "settled_elsewhere"


def deduplicate_lines(lines: DataFrame, carried: Sequence[str]) -> DataFrame:
    if not carried:
        return lines.distinct()
    dedup_keys = [name for name in lines.columns if name not in carried]
    max_carried = F.max(F.struct(*map(named, carried))).alias("_carried")
    return lines.groupBy(*dedup_keys).agg(max_carried).select(*dedup_keys, "_carried.*")
