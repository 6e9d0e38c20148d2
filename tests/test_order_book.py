from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderwatch import Rules, schemas
from orderwatch.operators.confirmations import get_top_forgotten_lines
from orderwatch.operators.items import roll_up_items
from orderwatch.plans.backlog import Backlog
from orderwatch.plans.loading import load_order_book
from orderwatch.sources.parquet import read_table
from tests.builders import (
    FRIDAY,
    make_arrow_table,
    assert_same_rows,
    make_backlog,
    parse_month_day,
    line,
    make_stock_row,
    values,
)


def test_schema_error_names_missing_or_mistyped_column(spark, tmp_path):
    table = make_arrow_table("stock", [make_stock_row()])
    path = str(tmp_path / "stock.parquet")
    pq.write_table(table.drop_columns("total_stock"), path)
    with pytest.raises(schemas.SchemaError, match="lacks .* total_stock"):
        read_table(spark, path, schemas.STOCK)

    pq.write_table(
        table.drop_columns("material").append_column("material", [[7]]), path
    )
    with pytest.raises(schemas.SchemaError, match="material as bigint"):
        read_table(spark, path, schemas.STOCK)


def test_narrower_types_are_widened(spark, tmp_path):
    table = make_arrow_table("stock", [make_stock_row()])
    path = str(tmp_path / "stock.parquet")
    narrow_types = {
        "total_stock": pa.int32(),
        "total_value": pa.float32(),
        "received_at": pa.timestamp("us", "UTC"),
    }
    pq.write_table(
        table.cast(
            pa.schema({field.name: field.type for field in table.schema} | narrow_types)
        ),
        path,
    )
    assert_same_rows(read_table(spark, path, schemas.STOCK), [make_stock_row()])


def test_load_keeps_extra_columns_and_quarantines_invalid_rows(spark, store):
    extra_fields = {"Note.1": "call"}
    lines = [
        line("1_10", **extra_fields),
        line("2_10"),
        line("3_10", created_on="#", confirmed_date="soon", **extra_fields),
        line("4_10", sd_document_category="order", **extra_fields),
    ]
    order_book_df = load_order_book(
        make_backlog(
            spark, lines, [make_stock_row(), make_stock_row(total_value=float("nan"))]
        ),
        store,
    )

    assert values(order_book_df, "item_index", "total_stock", "Note.1") == [
        ("1_10", 5.0, "call")
    ]
    assert values(
        store.by_export("quarantine/order_lines").read(),
        "sales_document",
        "reason",
        "bad_columns",
    ) == [
        ("2", "blank_cell", "Note.1"),
        ("3", "bad_date", "confirmed_date,created_on"),
        ("4", "not_an_order", "sd_document_category"),
    ]
    assert values(store.by_export("quarantine/stock").read(), "bad_columns") == [
        "total_value"
    ]


def test_reloading_export_overwrites_partition_even_with_no_rows(spark, store):
    earlier_date = parse_month_day("08.11")
    later_date = parse_month_day("08.25")
    initial_lines = [
        line("1_10", earlier_date),
        line("2_10"),
        line("3_10", plant=None),
        line("4_10", later_date),
    ]
    load_order_book(make_backlog(spark, initial_lines), store)
    order_book_df = load_order_book(
        make_backlog(spark, [line("5_10"), line("4_10", later_date, plant=None)]), store
    )

    assert values(order_book_df, "export_date", "item_index") == [
        (earlier_date, "1_10"),
        (FRIDAY, "5_10"),
    ]
    assert values(store.by_export("quarantine/order_lines").read(), "export_date") == [
        later_date
    ]


def test_weighted_rollup_matches_unweighted_rollup(spark, messy_dir):
    backlog = Backlog.read(spark, messy_dir)
    expected_df = roll_up_items(backlog.book)
    assert_same_rows(backlog.items, expected_df.drop("total_stock"))
    assert_same_rows(
        Backlog.read(spark, messy_dir, with_levels=True).items, expected_df
    )


def test_snapshot_date_ignores_partially_delivered_and_undated_lines(spark):
    lines = [
        line("1_10", created_on="2023.08.10"),
        line(
            "2_10",
            created_on="2023.08.17",
            confirmed_date="2023.08.17",
            delivery_quantity=1,
        ),
        line("3_10", created_on="2023.08.18", confirmed_date="#"),
        line("4_10", created_on="2023.08.01", confirmed_date="2023.08.10"),
        line("5_10", created_on="2023.08.01", confirmed_date="2023.08.09"),
    ]
    current_df = make_backlog(spark, lines).current
    assert set(values(current_df, "delivery_cutoff", "snapshot_date")) == {
        (parse_month_day("08.17"), parse_month_day("08.10"))
    }
    assert values(current_df, "item_index", "forgotten") == [
        ("1_10", False),
        ("4_10", False),
        ("5_10", True),
    ]


def test_preview_ranks_each_duplicate_of_a_forgotten_line(spark):
    lines = [
        line(item, confirmed_date="2023.08.01") for item in ("1_20", "1_100", "1_30")
    ]
    preview_df = get_top_forgotten_lines(
        make_backlog(spark, lines, [make_stock_row()] * 3).weighted_current
    )
    assert values(preview_df, "place", "item_index") == list(
        enumerate(["1_100"] * 3 + ["1_20"] * 2, start=1)
    )
    assert set(values(preview_df, "forgotten_lines")) == {9}


def test_rules_configure_category_horizons_and_reference_date(spark):
    def make_underconfirmed_line(item, created_on, requested_date, category="Rush"):
        dates = {"created_on": created_on, "requested_date": requested_date}
        return line(item, sd_document_category=category, confirmed_quantity=1, **dates)

    lines = [
        make_underconfirmed_line("1_10", "2023.08.29", "2023.09.08"),
        make_underconfirmed_line("2_10", "2023.08.30", "2023.09.08"),
        make_underconfirmed_line("3_10", "2023.08.29", "2023.09.09"),
        make_underconfirmed_line("4_10", "2023.08.29", "2023.09.08", category="Order"),
    ]
    rules = Rules(
        category="Rush", horizon_days=7, min_age_days=3, today=parse_month_day("09.01")
    )
    assert values(make_backlog(spark, lines, rules=rules).reported, "item_index") == [
        "1_10"
    ]
