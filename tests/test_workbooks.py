from __future__ import annotations

import io
import os
import zipfile
from pathlib import Path
from random import Random
from xml.dom import minidom

import pyarrow.parquet as pq
import pytest

from orderwatch.plans import loading, reports
from orderwatch.plans.backlog import Backlog
from orderwatch.plans.unpacking import UnpackedFiles
from orderwatch.sources.sheets import ORDER_SHEET, STOCK_SHEET
from orderwatch.sources.xlsx import unpack_sheets
from orderwatch.storage.spreadsheets import WorkbookShelf
from tests import by_hand
from tests.builders import (
    RawCell,
    make_arrow_table,
    assert_same_rows,
    parametrize_query,
    to_dicts,
    make_export_sheets,
    make_input_df,
    line,
    read_rows,
    run_sql_statement,
    make_stock_row,
    values,
    make_workbook,
    make_workbook_record,
    zip_parts,
)


def make_workbooks_df(spark, *contents):
    return make_input_df(
        spark,
        "export_workbooks",
        [
            make_workbook_record(workbook_id, content)
            for workbook_id, content in enumerate(contents)
        ],
    )


def truncate_sheet(content: bytes, part_name: str) -> bytes:
    """Return a deliberately corrupted workbook in which one sheet's XML is truncated after its last row."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    return zip_parts(
        {
            name: archive.read(name)[: -15 if name.endswith(part_name) else None]
            for name in archive.namelist()
        }
    )


@parametrize_query("workbook_order_ingest", "medium_dir", "messy_dir")
def test_ingests_order_sheets(result, data_dir):
    files = read_rows(data_dir, "export_workbooks")
    assert result
    assert_same_rows(
        result,
        [
            by_hand.with_dates(row)
            for file in files
            for row in by_hand.parse_order_rows(file) or []
        ],
    )


@parametrize_query("workbook_stock_ingest", "medium_dir", "messy_dir")
def test_ingests_stock_sheets(result, data_dir):
    files = read_rows(data_dir, "export_workbooks")
    assert result
    assert_same_rows(
        result, [row for file in files for row in by_hand.stock_rows(file) or []]
    )


@parametrize_query("workbook_last_sheet_cells", "medium_dir", "messy_dir")
def test_extracts_cells_from_last_sheet(result, data_dir):
    expected = [
        dict(
            workbook_id=file["workbook_id"],
            sheet_name=name,
            row_no=row_no,
            column_no=column_no,
            cell=cell,
            is_text=is_text,
        )
        for file in read_rows(data_dir, "export_workbooks")
        for name, sheet in list(by_hand.sheets_of(file["content"]).items())[-1:]
        for (row_no, column_no), (cell, is_text) in sheet.items()
    ]
    assert result
    assert_same_rows(result, expected)


def test_parses_all_cell_types(spark, store):
    rich_text_xml = "<is><r><t>for</t></r><r><t xml:space='preserve'>matted </t></r><rPh><t>hint</t></rPh></is>"
    cases = [
        (RawCell('t="inlineStr"', rich_text_xml), ("formatted ", True)),
        (RawCell("", "<f>1+1</f><v>2.50</v>"), ("2.50", False)),
        (RawCell('t="str"', "<f>A1</f><v>cached</v>"), ("cached", True)),
        (RawCell('t="str"', "<f>A1</f><v></v>"), ("", True)),
        (RawCell("", "<f>A1</f>"), None),
        (RawCell('s="3"', ""), None),
        (RawCell('t="b"', "<v>1</v>"), ("1", False)),
        (RawCell('t="e"', "<v>#N/A</v>"), ("#N/A", False)),
        ("a_x000D_b_x005F_x0041_", ("a\rb_x0041_", True)),
        ("", ("", True)),
    ]
    sheets = {
        "First": [["ignored"]],
        "Last": [[], [], [*[None] * 20, *[cell for cell, _ in cases]]],
    }
    cells_df = loading.load_last_sheets(
        make_workbooks_df(
            spark, sheets, truncate_sheet(make_workbook(sheets), "sheet1.xml"), b""
        ),
        store,
    )

    expected = [
        (0, "Last", 2, 20 + offset, *value)
        for offset, (_, value) in enumerate(cases)
        if value
    ]
    assert values(cells_df, *cells_df.columns) == expected
    assert values(
        store.table("quarantine/last_sheets_files").read(), "workbook_id"
    ) == [1, 2]


def test_quarantines_invalid_files_and_rows_with_reason(spark, store):
    lines = [
        line(),
        line(plant=None, pl=None),
        line(created_on="#"),
        line(order_value="1e3"),
        line(order_quantity=2.5),
    ]
    valid_sheets = make_export_sheets(lines, [make_stock_row()])
    duplicate_header_sheets = make_export_sheets()
    duplicate_header_sheets["Open_orders_A101"][2].append("PLANT")
    files_df = make_workbooks_df(
        spark,
        valid_sheets,
        duplicate_header_sheets,
        {"Notes": []},
        b"plain text",
        truncate_sheet(make_workbook(valid_sheets), "sheet2.xml"),
    )

    assert values(
        loading.load_workbooks(files_df, ORDER_SHEET, store, "orders"),
        "workbook_id",
        "row_no",
    ) == [(0, 3)]
    rejected_df = store.table("quarantine/orders_files").read()
    assert values(rejected_df, "workbook_id", "reason") == [
        (1, "bad_header"),
        (2, "missing_sheet"),
        (3, "unreadable"),
        (4, "unreadable"),
    ]
    assert values(rejected_df.filter("workbook_id = 1"), "detail") == ["plant"]
    assert values(
        store.table("quarantine/orders_rows").read(), "row_no", "reason", "bad_columns"
    ) == [
        (4, "blank", "pl,plant"),
        (5, "bad_date", "created_on"),
        (6, "bad_number", "order_value"),
        (7, "not_whole", "order_quantity"),
    ]
    assert values(
        loading.load_workbooks(files_df, STOCK_SHEET, store, "stock"), "workbook_id"
    ) == [0, 4]


def test_randomly_corrupted_files_do_not_fail_job(spark):
    # Simulate corruption by overwriting a few random bytes of a valid file.
    rng = Random(3)
    content = make_workbook(make_export_sheets([line()]))
    corrupted_files = [bytearray(content) for _ in range(3000)]
    for file_bytes in corrupted_files:
        for _ in range(rng.randint(1, 3)):
            file_bytes[rng.randrange(len(file_bytes))] = rng.randrange(256)
    rows_df = unpack_sheets(
        make_workbooks_df(spark, *map(bytes, corrupted_files)), [ORDER_SHEET.sheet_name]
    )
    assert values(rows_df.filter("row_no IS NULL"), "workbook_id") == list(
        range(len(corrupted_files))
    )


def assert_matches_report(rows, data_dir):
    rows_by_file = by_hand.group_by(rows, "file_name")
    assert len(rows_by_file) == len(
        by_hand.group_by(rows, "export_date", "mrp_controller")
    )
    for items in rows_by_file.values():
        items.sort(
            key=lambda item: f"{item['sales_document']}_{item['sales_document_item']}"
        )
        assert [item["place"] for item in items] == list(range(1, len(items) + 1))
    report_rows = [
        {name: row[name] for name in row if name not in ("place", "file_name")}
        for row in rows
    ]
    assert_same_rows(
        report_rows, run_sql_statement(data_dir, "unconfirmed_orders_report")
    )


@parametrize_query("controller_report_workbooks", "medium_dir")
def test_controller_workbooks_match_report(result, data_dir):
    assert_matches_report(result, data_dir)


def test_long_reports_span_multiple_sheets_and_rerun_removes_stale_files(
    spark, tmp_path, messy_dir
):
    workbook_store = WorkbookShelf(spark, str(tmp_path / "hand outs"))
    report_df = Backlog.read(spark, messy_dir).reported
    reports.write_controller_workbooks(report_df, workbook_store, sheet_capacity=2)
    assert_matches_report(
        to_dicts(
            reports.read_controller_workbooks(
                spark, workbook_store.current(), sheet_capacity=2
            )
        ),
        messy_dir,
    )

    single_workbook_df = report_df.filter(
        "mrp_controller = 'k1' AND export_date = '2024-02-02'"
    )
    user_file = tmp_path / "hand outs" / "notes.txt"
    user_file.write_text("mine")
    reports.write_controller_workbooks(
        single_workbook_df, workbook_store, sheet_capacity=2
    )
    (workbook_path,) = tmp_path.rglob("*.xlsx")
    assert (
        workbook_path.parent == Path(workbook_store.current())
        and user_file.read_text() == "mine"
    )
    archive = zipfile.ZipFile(workbook_path)
    assert "xl/worksheets/sheet2.xml" in archive.namelist()
    assert all(minidom.parseString(archive.read(part)) for part in archive.namelist())


def test_cached_workbooks_are_reread_only_when_source_file_changes(
    spark, store, tmp_path
):
    def write_source_file(file_name, *workbooks):
        rows = [
            make_workbook_record(workbook_id, {"S": [[text]]})
            for workbook_id, text in workbooks
        ]
        pq.write_table(
            make_arrow_table("export_workbooks", rows),
            source_dir / file_name,
            compression="none",
            use_dictionary=False,
        )
        return rows[0]["content"]

    def load_cells():
        unpacked = UnpackedFiles(
            spark.read.parquet(str(source_dir)), ["S"], store, "cells"
        )
        return values(
            unpacked.rows_of(unpacked.listed).filter("row_no = 0"),
            "workbook_id",
            "cells",
        )

    (source_dir := tmp_path / "files").mkdir()
    original_content = write_source_file("old.parquet", (1, "a"))
    write_source_file("other.parquet", (2, "b"), (3, "c"))
    assert load_cells() == [(1, ["a"]), (2, ["b"]), (3, ["c"])]

    # Deliberately corrupt the file without changing its size or mtime, so only rereading its content would detect it.
    old_path = source_dir / "old.parquet"
    mtime_ns = (source_dir / "old.parquet").stat().st_mtime_ns
    old_path.write_bytes(
        old_path.read_bytes().replace(original_content, bytes(len(original_content)))
    )
    os.utime(old_path, ns=(mtime_ns, mtime_ns))
    write_source_file("other.parquet", (2, "b"), (3, "corrected"), (4, "d"))
    assert load_cells() == [(1, ["a"]), (2, ["b"]), (3, ["corrected"]), (4, ["d"])]
