"""Workbooks are published to fixed paths, and only when Spark commits the write."""

from __future__ import annotations

import subprocess
import sys
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import orderwatch
from orderwatch.storage.spreadsheets import WorkbookShelf
from orderwatch.storage.workbook_sink import WorkbookWriter
from tests.builders import values

SECOND_APP_SCRIPT = """
import sys
from pyspark.sql import functions as F
from orderwatch.session import start_session
from orderwatch.storage.spreadsheets import WorkbookShelf

spark = start_session("local[1]")
WorkbookShelf(spark, sys.argv[1]).replace(spark.range(3), ["id"], F.format_string("%d.xlsx", "id"), ["id"])
"""


def publish(workbook_store, df):
    workbook_store.replace(
        df, ["id"], F.format_string("%d.xlsx", F.col("id") % 10), ["id"]
    )


def read_file_contents(directory):
    return {
        str(path.relative_to(directory)): path.read_bytes()
        for path in directory.rglob("*")
        if path.is_file()
    }


def run_write_attempt(writer, *rows):
    return writer.write(
        iter(
            [
                pa.record_batch(
                    list(map(list, zip(*rows))), ["file", "sheet", "row_no", "cells"]
                )
            ]
        )
    )


def make_writer(output_dir, capacity=10):
    return WorkbookWriter(output_dir.as_uri(), "_staging-1", True, capacity, None)


def test_publishes_only_committed_task_attempts(tmp_path):
    writer = make_writer(tmp_path)
    run_write_attempt(
        writer, ("lost.xlsx", "S", 0, "<c/>"), ("a/b.xlsx", "S", 0, "<c><v>1</v></c>")
    )
    retry_message = run_write_attempt(writer, ("a/b.xlsx", "S", 0, "<c><v>2</v></c>"))
    assert not list(tmp_path.rglob("*.xlsx"))
    with pytest.raises(ValueError, match="one partition"):
        writer.commit([retry_message, retry_message])
    writer.commit([retry_message])
    assert sorted(read_file_contents(tmp_path)) == ["_published.json", "a/b.xlsx"]
    assert b"<v>2</v>" in zipfile.ZipFile(tmp_path / "a/b.xlsx").read(
        "xl/worksheets/sheet1.xml"
    )


def test_partial_commit_is_not_treated_as_complete(spark, tmp_path):
    writer = make_writer(tmp_path)
    workbook_store = WorkbookShelf(spark, str(tmp_path))
    commit_message = run_write_attempt(writer, ("a.xlsx", "S", 0, "<c/>"))
    commit_message.files.append(("b.xlsx", f"{tmp_path}/never written"))
    with pytest.raises(OSError):
        writer.commit([commit_message])
    with pytest.raises(FileNotFoundError, match="no complete set"):
        workbook_store.current()
    assert workbook_store.unused() == [f"{tmp_path}/a.xlsx", f"{tmp_path}/_staging-1"]

    writer.commit([run_write_attempt(writer, ("b.xlsx", "S", 0, "<c/>"))])
    assert workbook_store.files() == ["b.xlsx"] and workbook_store.unused() == [
        f"{tmp_path}/a.xlsx"
    ]
