from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderwatch.plans.loading import load_csv_exports
from orderwatch.schemas import EXPORT_COLUMNS, SchemaError
from orderwatch.sources.csv_exports import read_csv_exports
from orderwatch.storage.formats import CSV
from tests import by_hand
from tests.builders import (
    FRIDAY,
    assert_same_rows,
    parse_month_day,
    make_input_df,
    line,
    values,
)

# Synthetic values that exercise CSV parsing edge cases.
EDGE_CASE_VALUES = [
    "",
    " ",
    "NULL",
    "007",
    '""',
    '"',
    'a,"b"',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "\x00",
    "#a",
    "😀",
]
EDGE_CASE_VALUES.append("\N{BYTE ORDER MARK}a")


def write_export(
    export_dir,
    lines,
    export_date=FRIDAY,
    columns=EXPORT_COLUMNS,
    ending="\n",
    name="lines.csv",
):
    def format_field(value):
        return (
            ""
            if value is None
            else (
                '"' + value.replace('"', '""') + '"'
                if isinstance(value, str)
                else str(value)
            )
        )

    header = ",".join(column.replace("_", " ").title() for column in columns)
    rows = [
        (
            row
            if isinstance(row, str)
            else ",".join(format_field(row[column]) for column in columns)
        )
        for row in lines
    ]
    path = export_dir / f"export_date={export_date}" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(ending.join([header, *rows, ""]).encode())


def to_typed_rows(lines):
    return [
        {
            name: by_hand.with_dates(row)[name]
            for name in ("export_date", *EXPORT_COLUMNS)
        }
        for row in lines
    ]


@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.text(alphabet='a ,"\\\r\n\t#é'), min_size=100, max_size=100))
def test_arbitrary_text_round_trips_through_csv(spark, tmp_path_factory, texts):
    export_dir = str(tmp_path_factory.mktemp("csv") / "exports")
    lines = [
        line(sales_document=text, customer_reference=text, order_value=1e21)
        for text in [*EDGE_CASE_VALUES, *texts]
    ]
    input_df = make_input_df(
        spark, "order_lines", [*lines, line(plant=None), line(order_value=float("inf"))]
    )
    CSV.writer(input_df.drop("received_at")).save(export_dir, partitionBy="export_date")
    assert_same_rows(read_csv_exports(spark, export_dir)[0], to_typed_rows(lines))


def test_loads_exports_with_different_layouts_and_quarantines_invalid_rows(
    store, tmp_path
):
    export_dir = tmp_path / "exports"
    earlier_date = parse_month_day("08.11")
    invalid_lines = [
        line(plant=None),
        line(confirmed_date="soon"),
        line(order_quantity=2.5),
        "too,few,fields",
    ]
    write_export(export_dir, [line(confirmed_date="#"), *invalid_lines])
    write_export(
        export_dir,
        [line("2_10", earlier_date, note="x")],
        earlier_date,
        ["note", *EXPORT_COLUMNS[::-1]],
        ending="\r\n",
    )
    loaded_df = load_csv_exports(str(export_dir), store)

    assert_same_rows(
        loaded_df.drop("note"),
        to_typed_rows([line(confirmed_date="#"), line("2_10", earlier_date)]),
    )
    assert values(loaded_df, "note") == [None, "x"]
    assert values(
        store.by_export("quarantine/csv_rows").read(), "reason", "bad_columns"
    ) == [
        ("bad_date", "confirmed_date"),
        ("bad_number", "order_quantity"),
        ("blank_cell", "plant"),
        ("malformed_row", "malformed_record"),
    ]


def test_schema_error_lists_missing_and_duplicate_columns(spark, tmp_path):
    write_export(tmp_path, [line()], columns=["plant", *EXPORT_COLUMNS[1:]])
    with pytest.raises(SchemaError, match="sales_document, plant"):
        read_csv_exports(spark, str(tmp_path))


def test_read_fails_on_mismatched_headers_within_an_export(spark, tmp_path):
    write_export(tmp_path, [line()], name="a.csv")
    write_export(tmp_path, [line()], columns=EXPORT_COLUMNS[::-1], name="b.csv")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv_exports(spark, str(tmp_path))[0].collect()
