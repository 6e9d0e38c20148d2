"""Tests for operators that must spread a skewed group across tasks, and for the core queries' physical plans."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderwatch.analytics import supply
from orderwatch.operators.book import aggregate_stock_levels, build_weighted_book
from orderwatch.operators.components import connected_components
from orderwatch.operators.matching import match_pairs
from orderwatch.operators.partitioning import broadcast_if_small, skew_join
from orderwatch.operators.running import (
    BLOCK_COLUMN,
    accumulate_over_blocks,
    top_n_with_group_total,
    assign_range_blocks,
)
from orderwatch.plans.backlog import Backlog
from orderwatch.sources.parquet import DataFolder
from orderwatch.streaming.orders import arrival_counts, start_arrival_monitor
from tests import by_hand
from tests.builders import (
    FRIDAY,
    assert_same_rows,
    make_backlog,
    parametrize_query,
    parse_month_day,
    to_dicts,
    make_input_df,
    line,
    run_sql_statement,
    make_stock_row,
    values,
)

LARGE_JOB_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.shuffle.partitions": "16",
}


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_running_totals_split_skewed_group_and_match_window_function(spark, settings):
    settings(LARGE_JOB_CONFIG)
    df = spark.range(6000).selectExpr(
        "if(id % 2 = 0, 0, id % 97) AS key", "hash(id) % 50 AS weight", "id"
    )
    order_by = [F.desc("weight"), "id"]
    sparse_col = F.when(F.col("id") % 1000 == 0, F.col("id"))
    blocks_df = assign_range_blocks(df, ["key"], order_by)
    assert max(values(blocks_df.groupBy(BLOCK_COLUMN).count(), "count")) < 1000

    window = Window.partitionBy("key").orderBy(*order_by)
    expected_df = df.withColumns(
        {"total": F.sum("weight").over(window), "peak": F.max(sparse_col).over(window)}
    )
    assert_same_rows(
        accumulate_over_blocks(
            blocks_df,
            ["key"],
            order_by,
            {"total": F.col("weight")},
            {"peak": sparse_col},
        ),
        expected_df,
    )


def test_connected_components_handle_long_chains_and_isolate_scopes(spark):
    chain_df = spark.range(1500).selectExpr(
        "1 AS scope", "id AS node", "id + 1 AS neighbour"
    )
    split_chain_df = chain_df.filter("node % 100 != 99").withColumn("scope", F.lit(2))
    labeled_nodes = to_dicts(
        connected_components(
            chain_df.union(split_chain_df).filter("neighbour < 1500"), scope=["scope"]
        )
    )
    components = by_hand.group_by(labeled_nodes, "scope", "component")
    members = sorted(
        (scope, values(rows, "node")) for (scope, _), rows in components.items()
    )
    assert members == [
        (1, list(range(1500))),
        *[(2, list(range(start, start + 100))) for start in range(0, 1500, 100)],
    ]


def test_stock_join_splits_skewed_material_key(spark, settings):
    settings(LARGE_JOB_CONFIG)
    ids_df = spark.range(0, 30_000, 1, 8).withColumn("export_date", F.lit(FRIDAY))
    lines_df = ids_df.selectExpr(
        "export_date",
        "string(if(id % 3 > 0, 0, id)) AS material",
        "md5(string(id)) AS text",
    )
    stock_levels_df = aggregate_stock_levels(
        ids_df.selectExpr(
            "export_date", "string(id) AS material", "1.0d AS total_stock"
        )
    )
    by_material = build_weighted_book(lines_df, stock_levels_df).groupBy(
        "export_date", "material"
    )
    assert "SortMergeJoin(skew=true)" in get_executed_plan(
        by_material.agg(F.max("text"), F.sum("stock_rows"))
    )


@pytest.mark.parametrize(
    "max_bytes, join", [(10**6, "BroadcastHashJoin"), (10**4, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, settings, max_bytes, join):
    settings(LARGE_JOB_CONFIG)
    keys_df = spark.range(20).selectExpr("repeat(string(id), 1000) AS key")
    assert join in get_executed_plan(
        skew_join(keys_df, broadcast_if_small(keys_df, max_bytes), ["key"], "left")
    )


def test_top_n_applies_limit_before_shuffle(spark):
    df = spark.range(1000).selectExpr("id % 2 AS key", "id")
    top_n_df = top_n_with_group_total(df, ["key"], ["id"], 5, total=F.count("*"))
    assert re.search(r"WindowGroupLimit.*Partial", get_executed_plan(top_n_df))


def test_matching_shuffles_each_side_once(spark):
    ids_df = spark.range(30_000).selectExpr(
        "id % 10000 AS item", "string(id) AS token", "id"
    )
    lines_df = ids_df.selectExpr(
        "item", "token", "id AS confirmed_quantity", "id AS open_qty"
    )
    previous_df = ids_df.selectExpr(
        "item", "token AS previous_token", "id + 1 AS previous_quantity"
    )
    assert (
        get_executed_plan(match_pairs(lines_df, previous_df, ["item"])).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


def test_report_pushes_down_filters_and_avoids_python_udfs(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    backlog = Backlog.read(spark, sample_dir, with_levels=True)
    plan = get_executed_plan(backlog.of_days(backlog.raw_days[:1]).reported)
    pushed_filters = re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", plan)
    assert len(pushed_filters) == 2 and all(
        "EqualTo(export_date" in filters for filters in pushed_filters
    )
    assert "EqualTo(sd_document_category,Order)" in pushed_filters[0]
    assert not re.search("Python|NestedLoop|Cartesian|SinglePartition", plan)


def test_tables_partitioned_by_export_date_support_pruning_and_streaming(
    spark, store, tmp_path
):
    earlier_date = parse_month_day("08.11")
    tables = {
        "order_lines": [line("1_10"), line("2_10", earlier_date)],
        "stock": [make_stock_row(export_date=earlier_date)],
    }
    folder = DataFolder(spark, str(tmp_path))
    for name, rows in tables.items():
        make_input_df(spark, name, rows).write.partitionBy("export_date").parquet(
            folder.location(name)
        )

    order_book_df = Backlog.read(spark, folder.path).earliest().book
    assert values(order_book_df, "item_index", "total_stock") == [("2_10", 5.0)]
    assert (
        len(
            re.findall(
                r"PartitionFilters: \[[^]]*2023-08-11", get_executed_plan(order_book_df)
            )
        )
        == 2
    )
    start_arrival_monitor(folder.stream("order_lines"), store).awaitTermination()
    assert values(arrival_counts(store).read(), "export_date", "row_count") == [
        (earlier_date, 1),
        (FRIDAY, 1),
    ]


def assert_release_is_feasible_and_maximal(orders, items, order_book):
    rows_by_material = by_hand.group_by(order_book, "export_date", "material")
    stock_levels = {
        key: max(row["total_stock"] or 0 for row in rows)
        for key, rows in rows_by_material.items()
    }
    demand_by_order = {}
    open_items = [
        row for row in items if row["order_quantity"] > row["delivery_quantity"]
    ]
    for (export_date, document), rows in by_hand.group_by(
        open_items, "export_date", "sales_document"
    ).items():
        if all(
            row["requested_date"] <= by_hand.next_thursday(export_date) for row in rows
        ):
            demand = demand_by_order[export_date, document, len(rows)] = Counter()
            for row in rows:
                demand[export_date, row["material"]] += (
                    row["order_quantity"] - row["delivery_quantity"]
                )

    key_columns = ("export_date", "sales_document", "item_count")
    assert values(orders, *key_columns, "units") == sorted(
        (*key, demand.total()) for key, demand in demand_by_order.items()
    )
    released_keys = set(
        values([row for row in orders if row["released"]], *key_columns)
    )
    allocated = Counter()
    for key in released_keys:
        allocated.update(demand_by_order[key])
    assert released_keys and all(
        units <= stock_levels[material] for material, units in allocated.items()
    )
    for key in demand_by_order.keys() - released_keys:
        assert any(
            allocated[material] + units > stock_levels[material]
            for material, units in demand_by_order[key].items()
        )


@parametrize_query("complete_order_release", "messy_dir", "medium_dir")
def test_order_release_is_feasible_and_maximal(result, data_dir):
    assert_release_is_feasible_and_maximal(
        result,
        run_sql_statement(data_dir, "item_rollup"),
        run_sql_statement(data_dir, "order_book"),
    )


def test_order_release_resolves_long_chain_of_conflicting_orders(spark):
    rng = Random(2)
    due_fields = {"requested_date": "2023.08.01"}
    lines = [
        line(f"{order:03d}_{offset}", material=f"M{order + offset}", **due_fields)
        for order in range(200)
        for offset in (0, 1)
    ]
    backlog = make_backlog(
        spark,
        lines,
        [make_stock_row(f"M{i}", rng.choice([10.0, 19.9])) for i in range(201)],
    )
    orders = to_dicts(supply.release_complete_orders(backlog.items, backlog.levels))
    assert_release_is_feasible_and_maximal(
        orders, to_dicts(backlog.items), to_dicts(backlog.book)
    )
