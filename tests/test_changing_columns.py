"""Test that the main review handles schema evolution as exports add and drop columns."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from orderwatch import Rules
from orderwatch.operators.items import REPORT_COLUMNS
from orderwatch.plans.review import review_orders
from orderwatch.schemas import ORDER_LINES
from orderwatch.sources.changing_columns import read_exports
from tests.builders import (
    FRIDAY,
    make_arrow_table,
    list_data_files,
    parse_month_day,
    line,
    make_empty_watchlist,
    values,
    write_tables,
)

EXPORT_DATES = [parse_month_day("08.04"), parse_month_day("08.11"), FRIDAY]


def store_export(folder, export_date, rows=2, file="lines", **extra_columns):
    """Write a Parquet file of order lines, each confirming five units and identical except for the extra columns."""
    table = make_arrow_table(
        "order_lines", [line("1_10", export_date, confirmed_quantity=5)] * rows
    ).drop_columns("export_date")
    for name, column_values in extra_columns.items():
        table = table.append_column(name, pa.array(column_values))
    (folder / f"export_date={export_date}").mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / f"export_date={export_date}" / f"{file}.parquet")


def test_extra_columns_evolve_and_affect_deduplication_only_when_enabled(
    spark, store, tmp_path
):
    def run_review(**rule_overrides):
        stock_path = f"{tables_dir}/stock.parquet"
        options = {"rules": Rules(**rule_overrides), "keep_order_book": True}
        review_orders(
            spark,
            str(exports_dir),
            stock_path,
            store.path,
            make_empty_watchlist(spark),
            **options,
        )
        return store.history().read()

    exports_dir = tmp_path / "exports"
    tables_dir = write_tables(tmp_path / "tables")
    store_export(exports_dir, EXPORT_DATES[0])
    run_review(extras_tell_apart=True)
    initial_files = {
        file
        for file in list_data_files(store)
        if "history" in file.parts or "order_book" in file.parts
    }

    store_export(
        exports_dir,
        EXPORT_DATES[1],
        rows=3,
        route=["A", "a", "B"],
        lead_days=[7, 7, None],
    )
    store_export(exports_dir, FRIDAY, route=["A", "B"])
    history_df = run_review(extras_tell_apart=True)
    expected = [
        *[(EXPORT_DATES[0], None, None)] * 2,
        (EXPORT_DATES[1], "A", 7),
        (EXPORT_DATES[1], "a", 7),
    ]
    expected += [(FRIDAY, "A", None), (FRIDAY, "B", None)]
    for df in (history_df, store.table("order_book").read()):
        assert values(df, "export_date", "route", "lead_days") == expected
    assert initial_files and initial_files < list_data_files(store)
    assert values(
        store.table("quarantine/order_lines").read(), "route", "bad_columns"
    ) == [("B", "lead_days")]
    assert store.table("unconfirmed_report").read().columns == [
        "export_date",
        *REPORT_COLUMNS,
    ]

    assert values(run_review(), "route") == [None, None, "B", "a"]


def test_extra_columns_preserve_types_and_avoid_name_collisions(spark, tmp_path):
    store_export(tmp_path, EXPORT_DATES[0], rows=1, route=[7], Focus=[True])
    store_export(tmp_path, EXPORT_DATES[1], rows=1, Route=["north"])
    store_export(
        tmp_path,
        EXPORT_DATES[1],
        rows=1,
        file="late",
        Route=["south"],
        **{"kg.net": [1.5]},
    )
    store_export(tmp_path, FRIDAY, rows=1, ROUTE=[8])
    lines_df = read_exports(spark, str(tmp_path)).lines
    extra_dtypes = {
        "route": "bigint",
        "extra_Focus": "boolean",
        "route_string": "string",
        "kg.net": "double",
    }
    assert lines_df.dtypes[len(ORDER_LINES) :] == list(extra_dtypes.items())
    assert values(lines_df, "export_date", *extra_dtypes) == [
        (EXPORT_DATES[0], 7, True, None, None),
        (EXPORT_DATES[1], None, None, "north", None),
        (EXPORT_DATES[1], None, None, "south", 1.5),
        (FRIDAY, 8, None, None, None),
    ]
