from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderwatch.plans import item_tables
from orderwatch.plans.backlog import Backlog
from orderwatch.plans.item_tables import (
    get_promises_as_of,
    update_item_states,
    update_promise_versions,
)
from orderwatch.storage.store import Store
from tests.builders import (
    FRIDAY,
    assert_same_rows,
    make_backlog,
    parse_month_day,
    line,
    run_sql_statement,
    make_stock_row,
    values,
    write_tables,
)
from tests.messy import EXPORT_DATES

parametrize_item_tables = pytest.mark.parametrize(
    "update, statement",
    [
        (update_item_states, "item_state_merge"),
        (update_promise_versions, "item_promise_versions"),
    ],
)


@parametrize_item_tables
def test_resumed_incremental_merge_applies_each_export_exactly_once(
    spark, store, messy_dir, update, statement
):
    backlog = Backlog.read(spark, messy_dir)
    update(
        backlog.where(F.col("export_date") <= EXPORT_DATES[4]),
        store,
        exports_per_merge=1,
    )
    update(backlog, store, exports_per_merge=1)
    assert_same_rows(update(backlog, store), run_sql_statement(messy_dir, statement))


@parametrize_item_tables
def test_merging_late_export_and_late_rows_matches_full_rebuild(
    spark, store, messy_dir, update, statement
):
    backlog = Backlog.read(spark, messy_dir)
    export_date = F.col("export_date")
    on_time_backlog = backlog.where(
        (export_date != EXPORT_DATES[8]) | (F.col("material") > "M3")
    )
    update(
        on_time_backlog.where(export_date != EXPORT_DATES[2]),
        store,
        exports_per_merge=3,
    )
    assert_same_rows(
        update(on_time_backlog, store, exports_per_merge=3),
        update(on_time_backlog, Store.temporary(spark)),
    )
    assert_same_rows(update(backlog, store), run_sql_statement(messy_dir, statement))
    (write_dir,) = Path(store.path).glob("*/write=*")
    assert_same_rows(
        spark.read.parquet(str(write_dir)), run_sql_statement(messy_dir, statement)
    )


@pytest.fixture
def merged_items(spark, monkeypatch):
    """Record the keys of the items passed to a merge in this Spark session."""

    def make_spy(merge_fn):
        def spy_merge(df, *args):
            if df.sparkSession is spark:
                item_keys.update(values(df, "item_index"))
            return merge_fn(df, *args)

        return spy_merge

    item_keys = set()
    for name in ("_merge_states", "_merge_versions"):
        monkeypatch.setattr(item_tables, name, make_spy(getattr(item_tables, name)))
    return item_keys


@parametrize_item_tables
def test_reprocesses_only_items_affected_by_late_rows(
    spark, store, tmp_path, merged_items, update, statement
):
    export_dates = [parse_month_day("08.04"), parse_month_day("08.11"), FRIDAY]
    late_fields = {"received_at": datetime(2023, 8, 20)}
    lines = [
        line(f"{order_no}_10", export_date, material=f"M{order_no}")
        for export_date in export_dates
        for order_no in range(8)
    ]
    lines += [line("20_10", export_dates[0]), line("20_10", FRIDAY)]
    stock = [make_stock_row("M2"), make_stock_row("M3")]
    update(make_backlog(spark, lines, stock), store)
    merged_items.clear()

    lines += [line(item, export_dates[1], **late_fields) for item in ("20_10", "21_10")]
    lines += [line("1_10", export_dates[0], confirmed_date="2023.09.21", **late_fields)]
    stock += [make_stock_row("M2", **late_fields), make_stock_row("M4", **late_fields)]
    result_df = update(make_backlog(spark, lines, stock), store)
    assert merged_items == {"1_10", "2_10", "20_10", "21_10"}
    assert_same_rows(
        result_df,
        run_sql_statement(
            write_tables(tmp_path / "all", order_lines=lines, stock=stock), statement
        ),
    )


@pytest.mark.parametrize(
    "surprise",
    [
        {"confirmed_quantity": 3},
        {"created_on": "2023.08.19", "received_at": datetime(2023, 8, 20)},
    ],
    ids=["backdated row", "moved cutoff"],
)
def test_backdated_row_or_moved_cutoff_triggers_full_rebuild(
    spark, store, tmp_path, merged_items, surprise
):
    lines = [
        line("1_10"),
        line("2_10", confirmed_date="2023.08.19", delivery_quantity=4),
    ]
    update_promise_versions(make_backlog(spark, lines), store)
    merged_items.clear()
    lines.append(line("3_10", **surprise))
    result_df = update_promise_versions(make_backlog(spark, lines), store)
    assert "1_10" in merged_items
    assert_same_rows(
        result_df,
        run_sql_statement(
            write_tables(tmp_path / "all", order_lines=lines), "item_promise_versions"
        ),
    )


def test_rejects_late_rows_when_subsequent_exports_are_missing(spark, store):
    earlier_line = line(export_date=parse_month_day("08.11"))
    update_item_states(make_backlog(spark, [earlier_line, line()]), store)
    with pytest.raises(ValueError, match="2023-08-18"):
        update_item_states(make_backlog(spark, [earlier_line, earlier_line]), store)
    assert values(
        update_item_states(
            make_backlog(spark, [line(export_date=parse_month_day("08.25"))]), store
        ),
        "exports_seen",
    ) == [3]


def test_promise_versions_support_point_in_time_lookup(spark, store):
    lines = [
        line(export_date=parse_month_day("08.11")),
        line(confirmed_date="2023.09.14"),
    ]
    versions_df = update_promise_versions(make_backlog(spark, lines), store)
    schedules = [
        values(get_promises_as_of(versions_df, FRIDAY + timedelta(days)), "schedule")
        for days in (-8, -1, 0)
    ]
    assert schedules == [[], ["2023.09.07_10/10"], ["2023.09.14_10/10"]]
