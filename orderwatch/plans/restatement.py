"""Diff stored results before and after reprocessing, so planners can see what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.operators.cleaning import item_index
from orderwatch.storage.store import Store


def diff_row_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return distinct rows whose counts differ between two table versions, with ``rows_before`` and ``rows_after``."""
    combined_df = before_df.withColumn("is_old", F.lit(True)).unionByName(
        after_df.withColumn("is_old", F.lit(False))
    )
    counts_df = combined_df.groupBy(before_df.columns).agg(
        F.count_if("is_old").alias("rows_before"),
        F.count_if(~F.col("is_old")).alias("rows_after"),
    )
    return counts_df.filter("rows_before != rows_after")


def read_findings(store: Store) -> DataFrame:
    """Read a review's findings per export and item: 'unconfirmed', 'overdue' and attention tags.

    Findings are not deduplicated: each appears once per stored row that has it.
    """
    tags = F.array_append(F.split("focus", ", "), F.when(F.col("overdue"), "overdue"))
    findings_df = (
        store.history()
        .read_runs()
        .select("export_date", "item_index", F.explode(tags).alias("finding"))
    )
    report_table = store.by_export("unconfirmed_report")
    if report_table.exists:
        findings_df = findings_df.union(
            report_table.read().select(
                "export_date", item_index(), F.lit("unconfirmed")
            )
        )
    return findings_df.filter("finding != ''")


def diff_findings(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the distinct findings that exist only in ``before_df`` ('withdrawn') or only in ``after_df`` ('raised')."""
    change_type = F.when(F.col("rows_after") > 0, "raised").otherwise("withdrawn")
    unmatched_df = diff_row_counts(before_df, after_df).filter(
        "rows_before = 0 OR rows_after = 0"
    )
    return unmatched_df.select(*before_df.columns, change_type.alias("change"))
