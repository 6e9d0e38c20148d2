"""Parse XLSX files into rows of string cells, one file at a time per task.

This is the only read step that runs Python on executors. Header handling, validation and type casting are
applied to its output by Spark. Sheets are streamed, so a task holds at most one file and its shared strings in
memory. Files read from directories are not loaded into memory at all: see ``workbook_scan``.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from orderwatch.operators.partitioning import repartition_if_few_splits

# Sheet names, or a slice of the sheets in tab order.
SheetSelection = Sequence[str] | slice
LAST_SHEET = slice(-1, None)
ALL_SHEETS = slice(None)

ROW_SCHEMA = pa.schema(
    {
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
        "kinds": pa.list_(pa.string()),
        "reason": pa.string(),
        "detail": pa.string(),
    }
)
_BATCH_ROWS = 5_000
_XML_CHUNK_BYTES = 2**14
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    SyntaxError,
    LookupError,
    ValueError,
    EOFError,
    OSError,
    RuntimeError,
)
_COLUMN_LETTERS = re.compile("[A-Z]{1,3}")
_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")


def unpack_sheets(
    files_df: DataFrame, sheets: SheetSelection = LAST_SHEET
) -> DataFrame:
    """Parse the XLSX files in ``content`` into one row per sheet row, keeping the other input columns.

    ``row_no`` and positions in ``cells`` are zero-based, and formulas return their cached value. A cell's entry
    in ``kinds`` is 's' for text, 'n' for a number, 'b' for a boolean, 'd' for a date or 'e' for an error. Each sheet
    ends with a status row whose ``row_no`` is null. If its ``reason`` is set ('unreadable' or
    'missing_sheet'), the sheet's preceding rows are incomplete and must not be used.
    """
    schema = StructType(
        files_df.drop("content").schema.fields + from_arrow_schema(ROW_SCHEMA).fields
    )
    return repartition_if_few_splits(files_df).mapInArrow(
        lambda batches: _unpack(batches, sheets), schema
    )


def _unpack(
    batches: Iterable[pa.RecordBatch], sheets: SheetSelection
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        streams = (io.BytesIO(file.as_py()) for file in batch["content"])
        rows = (
            (file_index, *row)
            for file_index, stream in enumerate(streams)
            for row in iter_file_rows(stream, sheets)
        )
        for file_indices, *columns in iter_column_batches(rows):
            output_batch = batch.drop_columns("content").take(list(file_indices))
            for field, values in zip(ROW_SCHEMA, columns):
                output_batch = output_batch.append_column(
                    field, pa.array(values, field.type)
                )
            yield output_batch


def iter_column_batches(rows: Iterable[tuple]) -> Iterator[Iterator[tuple]]:
    """Split rows into batches of up to ``_BATCH_ROWS`` and transpose each batch into columns."""
    return (zip(*chunk) for chunk in batched(rows, _BATCH_ROWS))


def resolve_sheet_names(stream: BinaryIO, sheets: SheetSelection) -> list[str]:
    """Resolve a selection to sheet names. A slice resolves to an empty list if the workbook metadata is unreadable."""
    if not isinstance(sheets, slice):
        return list(sheets)
    try:
        return list(_read_sheet_paths(zipfile.ZipFile(stream))[0])[sheets]
    except _CORRUPT_FILE_ERRORS:
        return []


def iter_file_rows(stream: BinaryIO, sheets: SheetSelection) -> Iterator[tuple]:
    """Yield the rows of one seekable file as tuples matching ``ROW_SCHEMA``."""
    try:
        archive = zipfile.ZipFile(stream)
        sheet_paths, strings_path = _read_sheet_paths(archive)
        shared_strings = (
            [
                _extract_text(item)
                for item in _iter_elements(archive, strings_path, "si")
            ]
            if strings_path
            else []
        )
    except _CORRUPT_FILE_ERRORS as error:
        for name in [None] if isinstance(sheets, slice) else sheets:
            yield _make_status_row(name, "unreadable", error)
        return
    sheet_names = list(sheet_paths)
    for name in sheet_names[sheets] if isinstance(sheets, slice) else sheets:
        if name not in sheet_paths:
            yield _make_status_row(name, "missing_sheet")
            continue
        try:
            for row in _iter_sheet_rows(archive, sheet_paths[name], shared_strings):
                yield sheet_names.index(name), name, *row, None, None
            yield _make_status_row(name, sheet_no=sheet_names.index(name))
        except _CORRUPT_FILE_ERRORS as error:
            yield _make_status_row(name, "unreadable", error, sheet_names.index(name))


def _make_status_row(
    sheet_name: str | None,
    reason: str | None = None,
    error: Exception | None = None,
    sheet_no: int | None = None,
) -> tuple:
    return sheet_no, sheet_name, None, None, None, reason, error and ascii(error)


def _read_sheet_paths(archive: zipfile.ZipFile) -> tuple[dict[str, str], str | None]:
    """Return a mapping of sheet name to archive path, in tab order, and the path of the shared strings table."""
    workbook_path = dict(_read_relationships(archive, "").values())["officeDocument"]
    relationships = _read_relationships(archive, workbook_path)
    sheet_paths = {}
    for sheet in _iter_elements(archive, workbook_path, "sheet"):
        (rel_id,) = (
            value for attribute, value in sheet.items() if attribute.endswith("}id")
        )
        sheet_paths[_unescape(sheet.attrib["name"])] = relationships[rel_id][1]
    return sheet_paths, dict(relationships.values()).get("sharedStrings")


def _read_relationships(
    archive: zipfile.ZipFile, part_path: str
) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each relationship of an OOXML part, keyed by relationship ID."""
    folder, name = posixpath.split(part_path)
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in _iter_elements(
            archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
        )
    }


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[Element]:
    """Stream elements with this tag, pruning them from the tree during parsing. No Python runs for their descendants."""
    tag_suffix = "}" + tag
    builder = ElementTree.TreeBuilder()
    root = builder.start("top", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part_path) as stream:
        while chunk := stream.read(_XML_CHUNK_BYTES):
            parser.feed(chunk)
            parent = root
            # Only the last child of an element can be partially parsed.
            while len(parent) and not parent.tag.endswith(tag_suffix):
                yield from _iter_outermost_matches(parent[:-1], tag_suffix)
                del parent[:-1]
                parent = parent[0]
    parser.close()
    yield from _iter_outermost_matches(root, tag_suffix)


def _iter_outermost_matches(
    elements: Iterable[Element], tag_suffix: str
) -> Iterator[Element]:
    for element in elements:
        if element.tag.endswith(tag_suffix):
            yield element
        else:
            yield from _iter_outermost_matches(element, tag_suffix)


def _iter_sheet_rows(
    archive: zipfile.ZipFile, sheet_path: str, shared_strings: list[str]
) -> Iterator[tuple[int, list, list]]:
    row_no, column_cache = -1, {}
    for row in _iter_elements(archive, sheet_path, "row"):
        row_no = int(row.get("r", row_no + 2)) - 1
        if not 0 <= row_no < 2**31:
            raise ValueError(f"impossible row number {row_no + 1}")
        cells, kinds = _parse_row_cells(row, shared_strings, column_cache)
        if cells:
            yield row_no, cells, kinds


def _parse_row_cells(
    row: Element, shared_strings: list[str], column_cache: dict[str, int]
) -> tuple[tuple, tuple]:
    """Return cell values and types up to the last non-empty cell. ``column_cache`` maps column letters to indices."""
    namespace = row.tag.removesuffix("row")
    value_tag = f"{namespace}v"
    inline_tag = f"{namespace}is"
    text_tag = f"{namespace}t"
    cells, kinds, column_no = [], [], -1
    for cell in row.findall(f"{namespace}c"):
        column_no += 1
        if (cell_ref := cell.get("r")) and (letters := cell_ref.rstrip("0123456789")):
            if letters not in column_cache:
                column_cache[letters] = _column_index(letters)
            column_no = column_cache[letters]

        kind = cell.get("t")
        if kind == "inlineStr":
            if (inline := cell.find(inline_tag)) is None:
                continue
            is_plain = len(inline) == 1 and (child := inline[0]).tag == text_tag
            value = _unescape(child.text or "") if is_plain else _extract_text(inline)
            kind = "s"
        elif (value := cell.findtext(value_tag)) is not None and kind == "str":
            value, kind = _unescape(value), "s"
        elif not value:
            continue
        elif kind == "s":
            value = shared_strings[int(value)]
        elif kind not in ("b", "d", "e"):
            kind = "n"

        if column_no == len(cells):
            cells.append(value)
            kinds.append(kind)
        else:
            padding = [None] * (column_no + 1 - len(cells))
            cells += padding
            kinds += padding
            cells[column_no], kinds[column_no] = value, kind
    return tuple(cells), tuple(kinds)


def _column_index(letters: str) -> int:
    if not _COLUMN_LETTERS.fullmatch(letters):
        raise ValueError(f"impossible column {letters!r}")
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - 64
    return number - 1


def _extract_text(item: Element) -> str:
    """Concatenate the plain text and rich text runs of a string item, skipping phonetic runs."""
    namespace = item.tag[: item.tag.index("}") + 1]
    if len(item) == 1 and item[0].tag == f"{namespace}t":
        return _unescape(item[0].text or "")
    elements = [item, *item.findall(f"{namespace}r")]
    return "".join(
        _unescape(element.findtext(f"{namespace}t", "")) for element in elements
    )


def _unescape(text: str) -> str:
    """Decode the _xHHHH_ escapes that XLSX uses for characters that are illegal in XML."""
    if "_x" not in text:
        return text
    code_units = _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
