"""Test helpers for building input rows, tables and workbooks, and for comparing results."""

from __future__ import annotations

import io
import zipfile
from collections import Counter
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, time
from pathlib import Path
from unittest.mock import patch
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from orderwatch.operators.focus import create_watchlist
from orderwatch.plain_sql import build_statement
from orderwatch.plans.backlog import Backlog
from orderwatch.schemas import EXPORT_COLUMNS
from orderwatch.sources.parquet import TABLE_SCHEMAS
from orderwatch.storage.tables import Table

FRIDAY = date(2023, 8, 18)
EXPORT_HEADER = [name.replace("_", " ").title() for name in EXPORT_COLUMNS]


def parametrize_query(query: str, *dir_fixtures: str):
    """Parametrize a test so that ``result`` holds a built-in query's output for each data directory fixture."""
    return pytest.mark.parametrize(
        "query, data", [(query, name) for name in dir_fixtures]
    )


def parse_month_day(month_and_day: str) -> date:
    return date(2023, *map(int, month_and_day.split(".")))


def line(item="100_10", export_date=FRIDAY, **values) -> dict:
    """Build a valid raw order line created on its export date, which is therefore also its snapshot date."""
    document, _, item_number = item.rpartition("_")
    defaults = {
        "export_date": export_date,
        "sales_document": document,
        "sales_document_item": item_number,
        "sd_document_category": "Order",
        "sold_to_party": "0007",
        "sold_to_party_text": "X",
        "customer_reference": "mail",
        "material": "M1",
        "material_text": "Valve",
        "pl": "02",
        "mrp_controller": "K01",
        "standard_lead_time": "14",
        "product_hierarchy": "02001",
        "product_hierarchy_text": "Valves",
        "plant": "W1",
        "order_value": 12.5,
        "created_on": f"{export_date:%Y.%m.%d}",
        "requested_date": "2023.09.01",
        "confirmed_date": "2023.09.07",
        "order_quantity": 10,
        "confirmed_quantity": 10,
        "delivery_quantity": 0,
        "received_at": datetime.combine(export_date, time(18)),
    }
    return defaults | values


def make_stock_row(
    material="M1", total_stock=5.0, export_date=FRIDAY, **values
) -> dict:
    defaults = {
        "base_unit": "PC",
        "total_value": 1.0,
        "received_at": datetime.combine(export_date, time(18)),
    }
    return (
        {"export_date": export_date, "material": material, "total_stock": total_stock}
        | defaults
        | values
    )


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow table with an input table's declared schema. Extra keys become string columns."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    extras = dict.fromkeys(
        key for row in rows for key in row if key not in schema.names
    )
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([*schema, *[pa.field(key, pa.string()) for key in extras]]),
    )


def make_input_df(spark, table_name: str, rows) -> DataFrame:
    table = make_arrow_table(table_name, rows)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def make_backlog(spark, lines, stock=(), **options) -> Backlog:
    return Backlog(
        make_input_df(spark, "order_lines", lines),
        make_input_df(spark, "stock", stock),
        **options,
    )


def make_empty_watchlist(spark) -> DataFrame:
    return create_watchlist(spark, [])


def write_tables(folder: Path, **rows) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


@contextmanager
def stopped_at(table_path: str, after_commits: int = 0):
    """Allow ``after_commits`` commits to a table, then fail the next one and assert that the block raises."""
    original_commit = Table.commit
    allowed_commits = iter(range(after_commits))

    def failing_commit(table, parts, **metadata):
        if table.path == table_path and next(allowed_commits, None) is None:
            raise InterruptedError("stopped by the test")
        original_commit(table, parts, **metadata)

    with patch.object(Table, "commit", failing_commit), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def list_index_files(store) -> set[Path]:
    """Return the index files of all tables in a store, one per commit."""
    return set(Path(store.path).rglob("_index/*.json"))


def list_data_files(store) -> set[Path]:
    return set(Path(store.path).rglob("part-*.parquet"))


def count_rows_in_files(files, table_name: str) -> int:
    """Count the rows in the given files, ignoring files that belong to other tables."""
    return sum(
        pq.read_metadata(file).num_rows for file in files if table_name in file.parts
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql_statement(data_dir: str, statement_name: str) -> list[dict]:
    """Run one of the library's plain SQL statements in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        cursor = connection.execute(build_statement(statement_name))
        columns = [column[0] for column in cursor.description]
        return [dict(zip(columns, row)) for row in cursor.fetchall()]


def to_dicts(rows) -> list[dict]:
    return (
        [row.asDict() for row in rows.collect()]
        if isinstance(rows, DataFrame)
        else list(rows)
    )


def values(rows, *columns) -> list:
    """Return the values of one column, or tuples for several columns, sorted with nulls first."""
    sorted_rows = sorted(
        (tuple(row[name] for name in columns) for row in to_dicts(rows)),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, ignoring order but not duplicates. Floats are rounded to nine significant digits."""

    def normalize(value):
        return float(f"{value:.9g}") if isinstance(value, float) else value

    actual, expected = (
        Counter(
            tuple((name, normalize(row[name])) for name in sorted(row))
            for row in to_dicts(rows)
        )
        for rows in (actual, expected)
    )
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:2]}\nmissing: {missing[:2]}"


@dataclass(frozen=True)
class RawCell:
    """A worksheet cell specified by its raw XML attributes and content."""

    attributes: str
    content: str


def make_workbook(sheets: dict[str, list[list]], shared: bool = True) -> bytes:
    """Build an XLSX file with worksheet parts numbered in reverse tab order. Cells set to None are omitted."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    strings: dict[str, int] = {}

    def text_xml(value):
        return f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'

    def cell_xml(value, row_no, column_no):
        if isinstance(value, str) and shared:
            value = RawCell(
                't="s"', f"<v>{strings.setdefault(value, len(strings))}</v>"
            )
        elif isinstance(value, str):
            value = RawCell('t="inlineStr"', f"<is>{text_xml(value)}</is>")
        elif not isinstance(value, RawCell):
            value = RawCell("", f"<v>{value}</v>")
        column_letters = "A" * (column_no // 26) + chr(65 + column_no % 26)
        return f'<c r="{column_letters}{row_no + 1}" {value.attributes}>{value.content}</c>'

    def row_xml(cells, row_no):
        content = "".join(
            cell_xml(value, row_no, col)
            for col, value in enumerate(cells)
            if value is not None
        )
        return f'<row r="{row_no + 1}">{content}</row>' if content else ""

    def relationships_xml(targets):
        entries = "".join(
            f'<Relationship Id="{rel_id}" Type="{rels_namespace}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in targets
        )
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{entries}</Relationships>'

    parts = {}
    tabs = ""
    targets = [("strings", "sharedStrings", "/xl/sharedStrings.xml")]
    for index, (name, rows) in enumerate(sheets.items()):
        path = f"worksheets/sheet{len(sheets) - index}.xml"
        sheet_data = "".join(
            row_xml(cells, row_no) for row_no, cells in enumerate(rows)
        )
        parts[f"xl/{path}"] = (
            f"<worksheet {main_xmlns}><sheetData>{sheet_data}</sheetData></worksheet>"
        )
        tabs += f'<sheet name="{name}" sheetId="{index + 1}" r:id="tab{index}"/>'
        targets.append((f"tab{index}", "worksheet", path))
    parts["xl/sharedStrings.xml"] = (
        f"<sst {main_xmlns}>{''.join(f'<si>{text_xml(value)}</si>' for value in strings)}</sst>"
    )
    parts["xl/workbook.xml"] = (
        f'<workbook {main_xmlns} xmlns:r="{rels_namespace}"><sheets>{tabs}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = relationships_xml(targets)
    parts["_rels/.rels"] = relationships_xml(
        [("book", "officeDocument", "xl/workbook.xml")]
    )
    return zip_parts(parts)


def zip_parts(parts: dict) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_export_sheets(lines=(), stock=()) -> dict[str, list[list]]:
    """Build the order and stock sheets of an export, including their title and header rows."""
    order_rows = [[row[name] for name in EXPORT_COLUMNS] for row in lines]
    stock_rows = [
        [row["base_unit"], row["material"], row["total_stock"]] for row in stock
    ]
    return {
        "Open_orders_A101": [["Backlog"], [], list(EXPORT_HEADER), *order_rows],
        "MBEW_A101": [
            ["Stock"],
            ["Base Unit", "Material", "Total  Stock"],
            *stock_rows,
        ],
    }


def make_workbook_record(
    workbook_id, content, branch_id=1, export_date=FRIDAY, hour=18
) -> dict:
    return {
        "workbook_id": workbook_id,
        "branch_id": branch_id,
        "export_date": export_date,
        "received_at": datetime.combine(export_date, time(hour)),
        "file_name": f"backlog_{workbook_id}.xlsx",
        "content": make_workbook(content) if isinstance(content, dict) else content,
    }


def history_file(history_id, content, branch_id=1, hour=18) -> dict:
    record = make_workbook_record(history_id, content, branch_id, hour=hour) | {
        "history_id": history_id
    }
    return {name: record[name] for name in TABLE_SCHEMAS["history_workbooks"].names}
