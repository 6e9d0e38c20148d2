"""Task and file counts scale with the core and row counts, not with the number of shuffle partitions."""

from __future__ import annotations

from orderwatch.operators.matching import match_pairs


def test_bucket_size_stays_within_bounds_regardless_of_shuffle_partitions(
    spark, store, settings
):
    history = store.history()
    for shuffle_partitions in ("2", "200"):
        settings({"spark.sql.shuffle.partitions": shuffle_partitions})
        assert (
            history.bucket_count(300_000) <= 2 * spark.sparkContext.defaultParallelism
        )
        assert all(
            100_000 <= row_count / history.bucket_count(row_count) <= 200_000
            for row_count in (2 * 10**6, 10**8)
        )


def test_match_pairs_uses_two_partitions_per_core(spark, settings):
    settings({"spark.sql.shuffle.partitions": "200"})
    base_df = spark.range(30_000).selectExpr(
        "id % 1000 AS item", "string(id) AS token", "id"
    )
    lines_df = base_df.selectExpr(
        "item", "token", "id AS confirmed_quantity", "id AS open_qty"
    )
    previous_df = base_df.selectExpr(
        "item", "token AS previous_token", "id AS previous_quantity"
    )
    pairs_df = match_pairs(lines_df, previous_df, ["item"])
    assert (
        pairs_df.rdd.getNumPartitions() == 2 * spark.sparkContext.defaultParallelism
        and pairs_df.count() == 30_000
    )
