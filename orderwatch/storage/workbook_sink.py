"""A Spark data source that publishes XLSX files at fixed paths.

Tasks stream their files, in constant memory, into a hidden staging directory. ``commit`` then atomically moves each
file from a successful task attempt into place, replacing any previous version, while ``abort`` discards the staged
files. A failed job therefore changes nothing, and readers never see a partially written file.

Input rows have ``file_name``, an escaped ``sheet_name``, ``row_no`` and rendered ``cells``. Each file's rows must be
contiguous within one partition and grouped by sheet. A row with null cells only ensures that its sheet exists. A sheet
with null row numbers starts with its header and overflows into '<name>_2', '<name>_3' and so on when it is full.

Options:
    uri: The output directory, as a PyArrow filesystem URI. File names may include subdirectories.
    capacity: The maximum number of rows per sheet, excluding the header.
    header: The header for every sheet. If set, the input must not include header rows.

In 'append' mode, other files are ignored. In 'overwrite' mode, ``MANIFEST_FILE`` distinguishes the files of this write
from *stale* files, which an earlier write published and this one did not replace.
"""

from __future__ import annotations

import io
import json
import posixpath
import sys
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

# Maximum number of rows per sheet, excluding the header.
MAX_SHEET_ROWS = 1_048_575
MANIFEST_FILE = "_published.json"
STAGING_PREFIX = "_staging-"

# The highest of the fast compression levels. Higher levels are much slower and only slightly reduce the file size.
_ZIP_LEVEL = 3
_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_SHEET_NAMESPACE = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats"

# Each sheet's escaped name and its rendered rows, with zero-based row numbers.
_Sheets = Iterator[tuple[str, Iterable[tuple[int, str]]]]


class WorkbookSink(DataSource):
    @classmethod
    def name(cls) -> str:
        return "workbook_sink"

    def writer(self, schema: StructType, overwrite: bool) -> WorkbookWriter:
        capacity = int(self.options.get("capacity", MAX_SHEET_ROWS))
        staging_dir = STAGING_PREFIX + uuid.uuid4().hex
        return WorkbookWriter(
            self.options["uri"],
            staging_dir,
            overwrite,
            capacity,
            self.options.get("header"),
        )


@dataclass
class WorkbookCommitMessage(WriterCommitMessage):
    """The files written by one task attempt, as (file name, staged path) pairs."""

    files: list[tuple[str, str]]


@dataclass(frozen=True)
class WorkbookWriter(DataSourceArrowWriter):
    uri: str
    staging: str
    overwrite: bool
    capacity: int
    header: str | None

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WorkbookCommitMessage:
        (fs, output_dir), message = FileSystem.from_uri(
            self.uri
        ), WorkbookCommitMessage([])
        rows = (row for batch in iterator for row in zip(*batch.to_pydict().values()))
        for name, file_rows in groupby(rows, key=itemgetter(0)):
            if not name or any(
                segment in ("", ".", "..") for segment in name.split("/")
            ):
                raise ValueError(f"{name!r} names no file inside {self.uri}")
            if not message.files:
                fs.create_dir(f"{output_dir}/{self.staging}")
            staged_path = f"{output_dir}/{self.staging}/{uuid.uuid4().hex}"
            with fs.open_output_stream(staged_path) as stream:
                write_workbook(stream, self._sheets(file_rows))
            message.files.append((name, staged_path))
        return message

    def commit(self, messages: list[WorkbookCommitMessage]) -> None:
        def publish(name: str) -> bool:
            is_new = not fs.get_file_info(f"{output_dir}/{name}").is_file
            if is_new:
                fs.create_dir(posixpath.dirname(f"{output_dir}/{name}"))
            fs.move(staged_paths[name], f"{output_dir}/{name}")
            return is_new

        fs, output_dir = FileSystem.from_uri(self.uri)
        staged_paths = dict(pair for message in messages for pair in message.files)
        if len(staged_paths) < sum(len(message.files) for message in messages):
            raise ValueError(
                "the rows of each file must follow each other in one partition"
            )
        if self.overwrite:
            previous_files = self._published_before()
            self._write_listing(
                files=None,
                created=[],
                stale=sorted(previous_files | staged_paths.keys()),
            )
        with ThreadPoolExecutor(max_workers=16) as pool:
            created = [
                name
                for name, is_new in zip(staged_paths, pool.map(publish, staged_paths))
                if is_new
            ]
        if self.overwrite:
            self._write_listing(
                files=sorted(staged_paths),
                created=created,
                stale=sorted(previous_files - staged_paths.keys()),
            )
        self._drop_staging()

    def abort(self, messages: list[WorkbookCommitMessage | None]) -> None:
        self._drop_staging()

    def _sheets(self, rows: Iterable[tuple]) -> _Sheets:
        for name, sheet_rows in groupby(rows, key=itemgetter(1)):
            non_null_rows = (
                (row_no, cells) for *_, row_no, cells in sheet_rows if cells is not None
            )
            first_row = (
                [(None, self.header)] if self.header else list(islice(non_null_rows, 1))
            )
            if not first_row or first_row[0][0] is not None:
                yield name, chain(first_row, non_null_rows)
                continue
            page, next_row = 1, list(islice(non_null_rows, 1))
            while page == 1 or next_row:
                page_rows = chain(
                    first_row, next_row, islice(non_null_rows, self.capacity - 1)
                )
                yield name if page == 1 else f"{name}_{page}", enumerate(
                    cells for _, cells in page_rows
                )
                page = page + 1
                next_row = list(islice(non_null_rows, 1))

    def _published_before(self) -> set[str]:
        fs, output_dir = FileSystem.from_uri(self.uri)
        if not fs.get_file_info(f"{output_dir}/{MANIFEST_FILE}").is_file:
            return set()
        with fs.open_input_stream(f"{output_dir}/{MANIFEST_FILE}") as stream:
            manifest = json.load(stream)
        existing_stale_files = (
            name
            for name in manifest["stale"]
            if fs.get_file_info(f"{output_dir}/{name}").is_file
        )
        return {*(manifest["files"] or ()), *existing_stale_files}

    def _write_listing(self, **manifest: list[str] | None) -> None:
        """Write the manifest atomically. ``files`` is null during a commit and stays null if it is interrupted."""
        fs, output_dir = FileSystem.from_uri(self.uri)
        fs.create_dir(f"{output_dir}/{self.staging}")
        with fs.open_output_stream(
            f"{output_dir}/{self.staging}/{MANIFEST_FILE}"
        ) as stream:
            stream.write(json.dumps(manifest, indent=1).encode())
        fs.move(
            f"{output_dir}/{self.staging}/{MANIFEST_FILE}",
            f"{output_dir}/{MANIFEST_FILE}",
        )

    def _drop_staging(self) -> None:
        fs, output_dir = FileSystem.from_uri(self.uri)
        if fs.get_file_info(f"{output_dir}/{self.staging}").type == FileType.Directory:
            fs.delete_dir(f"{output_dir}/{self.staging}")


def write_workbook(stream: BinaryIO, sheets: _Sheets) -> None:
    with zipfile.ZipFile(
        stream, "w", zipfile.ZIP_DEFLATED, compresslevel=_ZIP_LEVEL
    ) as archive:
        sheet_names = {}
        for sheet_id, (name, rows) in enumerate(sheets, start=1):
            sheet_names[sheet_id] = name
            # Force ZIP64: the sheet size is not known in advance and may exceed the standard ZIP entry limit.
            entry = archive.open(
                f"xl/worksheets/sheet{sheet_id}.xml", "w", force_zip64=True
            )
            with io.TextIOWrapper(entry, "utf-8", newline="") as sheet:
                sheet.write(f'<worksheet xmlns="{_SHEET_NAMESPACE}"><sheetData>')
                for row_no, cells in rows:
                    if row_no > MAX_SHEET_ROWS:
                        raise ValueError(
                            f"sheet {name} has more rows than a spreadsheet can hold"
                        )
                    sheet.write(f'<row r="{row_no + 1}">{cells}</row>')
                sheet.write("</sheetData></worksheet>")
        for part_name, xml in _build_metadata_parts(sheet_names).items():
            archive.writestr(part_name, xml)


def _build_metadata_parts(sheet_names: dict[int, str]) -> dict[str, str]:
    """Build the workbook, relationship and content type XML parts that spreadsheet programs use to locate sheets."""

    def build_relationships(rel_type: str, targets: list[str]) -> str:
        entries = "".join(
            f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for rel_id, target in enumerate(targets, start=1)
        )
        return f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">{entries}</Relationships>'

    sheet_paths = [f"worksheets/sheet{sheet_id}.xml" for sheet_id in sheet_names]
    sheets_xml = "".join(
        f'<sheet name="{sheet_names[sheet_id]}" sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
        for sheet_id in sheet_names
    )
    overrides_xml = "".join(
        f'<Override PartName="/xl/{path}" ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.{part_type}+xml"/>'
        for path, part_type in {
            "workbook.xml": "sheet.main",
            **dict.fromkeys(sheet_paths, "worksheet"),
        }.items()
    )
    return {
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships("worksheet", sheet_paths),
        "_rels/.rels": build_relationships("officeDocument", ["xl/workbook.xml"]),
        "[Content_Types].xml": (
            f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
            f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}-package.relationships+xml"/>{overrides_xml}</Types>'
        ),
    }


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
