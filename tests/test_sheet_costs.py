"""Writing and reading large sheets avoids unnecessary shuffles, XML markup and memory use."""

from __future__ import annotations

import io
import tracemalloc
from collections import deque
from types import SimpleNamespace

from pyspark.sql import functions as F

from orderwatch import Rules
from orderwatch.plans import tracking
from orderwatch.plans.wide_sheets import write_product_line_workbooks
from orderwatch.sources.xlsx import ALL_SHEETS, iter_file_rows
from orderwatch.storage.spreadsheets import render_text_cells
from orderwatch.storage.workbook_sink import write_workbook
from tests.builders import make_backlog, line, make_empty_watchlist, values


def make_single_sheet_workbook(rows) -> io.BytesIO:
    stream = io.BytesIO()
    write_workbook(stream, [("Sheet1", enumerate(rows))])
    return stream


def test_change_rows_are_assigned_file_and_header_without_shuffle(spark, settings):
    lines = [line(f"{order_number}_10") for order_number in (1, 2, 2, 2, 3, 4, 5)]
    changes_df = tracking.run_rows(
        tracking.get_tracked_lines(
            make_backlog(spark, lines), make_empty_watchlist(spark)
        ),
        None,
        Rules(),
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    written_dfs = []
    stub_sink = SimpleNamespace(replace_sheets=lambda df, order: written_dfs.append(df))
    write_product_line_workbooks(
        changes_df.localCheckpoint(), stub_sink, rows_per_file=2
    )

    assert (
        "Exchange hashpartitioning"
        not in written_dfs[0]._jdf.queryExecution().executedPlan().toString()
    )
    file_numbers = [
        file_name[-9:-5]
        for item, file_name in values(written_dfs[0], "item_index", "file_name")
        if item
    ]
    assert file_numbers == ["0001"] * 4 + ["0003"] * 2 + ["0004"]


def test_escaping_and_xml_space_are_applied_only_when_needed(spark):
    plain_texts = ["", "a b", "4_10", "Größe 😀"]
    # Synthetic cases: every character that needs special handling, embedded in otherwise plain text.
    special_texts = [
        " a",
        "a ",
        "_x0041_",
        *(f"a{char}b" for char in [*map(chr, range(32)), *"&<>\ufffe\uffff"]),
    ]
    texts = [*plain_texts, None, *special_texts]
    (cells_xml,) = spark.range(1).select(render_text_cells(F.lit(texts))).first()

    assert cells_xml.count("xml:space") == len(special_texts)
    assert (
        list(
            next(iter_file_rows(make_single_sheet_workbook([cells_xml]), ALL_SHEETS))[3]
        )
        == texts
    )


def test_sheet_reader_memory_does_not_grow_with_row_count():
    stream = make_single_sheet_workbook(["<c><v>1</v></c>"] * 150_000)
    tracemalloc.start()
    try:
        rows = iter_file_rows(stream, ALL_SHEETS)
        (last_row,) = deque((next(rows) for _ in range(150_000)), maxlen=1)
        reader_filters = [
            tracemalloc.Filter(True, pattern)
            for pattern in ("*/ElementTree.py", "*/xlsx.py")
        ]
        retained_bytes = sum(
            trace.size
            for trace in tracemalloc.take_snapshot()
            .filter_traces(reader_filters)
            .traces
        )
    finally:
        tracemalloc.stop()
    assert last_row[2:4] == (149_999, ("1",)) and retained_bytes < 2 * 2**20
