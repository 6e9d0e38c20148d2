"""Test that the review's staged copy of the validated lines contains only the data read downstream."""

from __future__ import annotations

from orderwatch.plans.review import review_orders
from orderwatch.storage.scratch import ScratchDir
from tests.builders import (
    FRIDAY,
    parse_month_day,
    to_dicts,
    line,
    make_empty_watchlist,
    values,
    write_tables,
)


def test_text_columns_of_earlier_exports_are_pruned_in_staging_but_kept_in_report_and_quarantine(
    spark, store, tmp_path, monkeypatch
):
    def keep_spy(scratch, df, *columns):
        staged_df = original_keep(scratch, df, *columns)
        if df.sparkSession is spark and "_is_clean" in columns:
            staged_rows.extend(
                values(staged_df, "export_date", "material_text", "plant")
            )
        return staged_df

    staged_rows = []
    original_keep = ScratchDir.keep
    earlier_date = parse_month_day("08.11")
    monkeypatch.setattr(ScratchDir, "keep", keep_spy)
    partially_confirmed_line = line(
        "1_10", earlier_date, created_on="2023.07.01", confirmed_quantity=3
    )
    rejected_lines = [
        line("2_10", export_date, pl=None) for export_date in (earlier_date, FRIDAY)
    ]
    data_dir = write_tables(
        tmp_path / "data", order_lines=[partially_confirmed_line, *rejected_lines]
    )
    review_orders(
        spark,
        f"{data_dir}/order_lines.parquet",
        f"{data_dir}/stock.parquet",
        store.path,
        make_empty_watchlist(spark),
    )

    assert staged_rows == [
        (earlier_date, None, None),
        (earlier_date, "Valve", "W1"),
        (FRIDAY, "Valve", "W1"),
    ]
    (item,) = to_dicts(store.by_export("unconfirmed_report").read())
    assert (item["export_date"], item["material_text"], item["not_confirmed"]) == (
        earlier_date,
        "Valve",
        7,
    )
    assert None not in item.values()
    assert values(
        store.by_export("quarantine/order_lines").read(), *partially_confirmed_line
    ) == values(rejected_lines, *partially_confirmed_line)
