"""Write DataFrames to XLSX files in parallel. Spark renders the cell XML, and ``workbook_sink`` builds the files."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StructField

from orderwatch.functions.cells import named
from orderwatch.functions.dates import NO_DATE, format_date
from orderwatch.session import register_data_source
from orderwatch.storage.folders import Folder
from orderwatch.storage.workbook_sink import (
    MANIFEST_FILE,
    MAX_SHEET_ROWS,
    STAGING_PREFIX,
    WorkbookSink,
)

FIRST_SHEET = "Sheet1"

# Characters that are illegal in XML, plus the carriage return, which XML parsers normalize to a line feed.
_ILLEGAL_XML_CHARS = r"[\x00-\x08\x0B-\x1F\x{FFFE}\x{FFFF}]"
# Listing characters individually lets Java's regex engine use a lookup table. A multi-range class is many times slower.
_CONTROL_OR_MARKUP = "[&<>" + "".join(rf"\x{code:02X}" for code in range(32)) + "]"


class WorkbookShelf:
    """An output folder of workbooks that later runs, from any application, overwrite at the same paths.

    A file missing from the latest overwrite is deleted if the current application run created it. Stale files from
    earlier runs are never deleted: they are excluded from ``files`` and reported by ``unused``. Files not published
    through this class are ignored.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    @property
    def exists(self) -> bool:
        return not self._folder.is_file() and self._folder.has(MANIFEST_FILE)

    def files(self) -> list[str]:
        """Return the names of the files written by the latest overwrite."""
        names = self._listing().get("files")
        if names is None:
            raise FileNotFoundError(
                f"no complete set of workbooks has been written at {self._folder.path}"
            )
        return names

    def current(self) -> str:
        """Return the folder path, or raise ``FileNotFoundError`` if no complete set of files has been written."""
        self.files()
        return self._folder.path

    def unused(self) -> list[str]:
        """Return stale files and staging paths left by killed jobs. They are safe to delete while no job is running."""
        stale_names = filter(self._folder.has, self._listing().get("stale", ()))
        staging_names = (
            name for name in self._folder.names() if name.startswith(STAGING_PREFIX)
        )
        return [
            f"{self._folder.path}/{name}" for name in (*stale_names, *staging_names)
        ]

    def replace(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        file_name: Column,
        order: Sequence[str],
        max_sheet_rows: int = MAX_SHEET_ROWS,
    ) -> None:
        """Write one file per ``file_name``, with a header and rows sorted by ``order``, on as many sheets as needed.

        Dates are written as yyyy.MM.dd or '#', numbers and booleans keep their type, and text is never a formula.
        """
        header = (
            self._spark.range(1)
            .select(render_text_cells(F.lit(list(columns))))
            .first()[0]
        )
        rendered_df = rows.select(
            file_name.alias("_file"), typed_cells(rows, columns).alias("_cells"), *order
        )
        sorted_df = rendered_df.repartition("_file").sortWithinPartitions(
            "_file", *order
        )
        sorted_df = sorted_df.select(
            *new_sheet_columns(F.lit(FIRST_SHEET)), F.col("_cells").alias("cells")
        )
        self._replace_all(sorted_df, capacity=max_sheet_rows, header=header)

    def replace_sheets(
        self,
        rows: DataFrame,
        order: Sequence[str],
        max_sheet_rows: int = MAX_SHEET_ROWS,
    ) -> None:
        """Write workbooks from rows of ``file_name``, ``sheet_no``, ``sheet_name``, ``row_no`` and rendered ``cells``.

        Sheets with a null ``sheet_no`` come last, sorted by name. Rows with a null ``row_no`` are sorted by ``order``,
        header first, and span as many sheets as needed. A row without cells only ensures that its sheet exists.
        """
        self._replace_all(_repartition_by_file(rows, order), capacity=max_sheet_rows)

    def put(self, rows: DataFrame, order: Sequence[str]) -> None:
        """Write files like ``replace_sheets``, but leave all other files in the folder untouched."""
        self._write(_repartition_by_file(rows, order), "append")

    def _replace_all(self, sorted_df: DataFrame, **options: str | int) -> None:
        self._write(sorted_df, "overwrite", **options)
        manifest = self._listing()
        self._folder.mark_inside_as_own(manifest["created"])
        for name in manifest["stale"]:
            Folder(self._spark, f"{self._folder.path}/{name}").remove_if_own()

    def _write(self, sorted_df: DataFrame, mode: str, **options: str | int) -> None:
        sheet_name = F.replace(
            _escape_xml(F.col("sheet_name")), F.lit('"'), F.lit("&quot;")
        ).alias("sheet_name")
        writer = sorted_df.select(
            "file_name", sheet_name, "row_no", "cells"
        ).write.mode(mode)
        writer.format(register_data_source(sorted_df.sparkSession, WorkbookSink)).save(
            uri=self._folder.arrow_uri(), **options
        )

    def _listing(self) -> dict[str, list[str] | None]:
        return json.loads(self._folder.read_text(MANIFEST_FILE)) if self.exists else {}


def new_sheet_columns(sheet_name: Column) -> list[Column]:
    """Return the position columns that assign a row to a new sheet of its ``_file``, for ``replace_sheets``."""
    null_positions = [
        F.lit(None).cast("int").alias(column) for column in ("sheet_no", "row_no")
    ]
    return [
        F.col("_file").alias("file_name"),
        sheet_name.alias("sheet_name"),
        *null_positions,
    ]


def safe_file_name(text: Column) -> Column:
    """Sanitize text for use in a file name: a readable stem plus a hash suffix to avoid collisions."""
    stem = F.substring(F.regexp_replace(text, "[^A-Za-z0-9]+", "-"), 1, 40)
    return F.concat_ws("_", stem, F.substring(F.sha2(text, 256), 1, 16))


def typed_cells(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Render the given columns as cell XML according to their data types."""
    return F.concat(*[_render_cell(rows.schema[name]) for name in columns])


def render_text_cells(texts: Column) -> Column:
    """Render an array of strings as cell XML. Null elements become blank cells."""
    return F.array_join(F.transform(texts, _render_text_cell), "", "<c/>")


def render_unpacked_cells() -> Column:
    """Render the ``cells`` of a parsed sheet row as XML, preserving their original values and ``kinds``."""

    def render_cell(value: Column, kind: Column) -> Column:
        escaped_value = F.when(_is_plain(value), value).otherwise(_escape_xml(value))
        non_text_cell = F.concat(
            F.lit('<c t="'), kind, F.lit('"><v>'), escaped_value, F.lit("</v></c>")
        )
        return F.when(kind == "s", _render_text_cell(value)).otherwise(non_text_cell)

    return F.array_join(F.zip_with("cells", "kinds", render_cell), "", "<c/>")


def _repartition_by_file(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    sort_keys = [
        "file_name",
        F.asc_nulls_last("sheet_no"),
        "sheet_name",
        "row_no",
        *order,
    ]
    return rows.repartition("file_name").sortWithinPartitions(*sort_keys)


def _render_cell(field: StructField) -> Column:
    value = named(field.name)
    if isinstance(field.dataType, DateType):
        cell = _render_plain_cell(F.coalesce(format_date(value), F.lit(NO_DATE)))
    elif isinstance(field.dataType, BooleanType):
        cell = F.concat(
            F.lit('<c t="b"><v>'), value.cast("int").cast("string"), F.lit("</v></c>")
        )
    elif isinstance(field.dataType, NumericType):
        cell = F.concat(F.lit("<c><v>"), value.cast("string"), F.lit("</v></c>"))
    else:
        cell = _render_text_cell(value.cast("string"))
    return F.coalesce(cell, F.lit("<c/>"))


def _escape_xml(text: Column) -> Column:
    def escape_illegal_char(segment: Column) -> Column:
        return F.when(
            segment.rlike(_ILLEGAL_XML_CHARS),
            F.format_string("_x%04X_", F.ascii(segment)),
        ).otherwise(segment)

    escaped = F.regexp_replace(text, "_(?=x[0-9A-Fa-f]{4})", "_x005F_")
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    segments = F.transform(
        F.split(escaped, f"(?={_ILLEGAL_XML_CHARS})|(?<={_ILLEGAL_XML_CHARS})"),
        escape_illegal_char,
    )
    return F.when(text.rlike(_ILLEGAL_XML_CHARS), F.array_join(segments, "")).otherwise(
        escaped
    )


def _is_plain(text: Column) -> Column:
    """Check for the common case where text can be written as is: nothing to escape, no leading or trailing spaces."""
    has_special = (
        text.rlike(_CONTROL_OR_MARKUP)
        | text.contains("\ufffe")
        | text.contains("\uffff")
    )
    return ~(
        has_special | text.contains("_x") | text.startswith(" ") | text.endswith(" ")
    )


def _render_plain_cell(text: Column) -> Column:
    return F.concat(F.lit('<c t="inlineStr"><is><t>'), text, F.lit("</t></is></c>"))


def _render_text_cell(text: Column) -> Column:
    escaped_cell = F.concat(
        F.lit('<c t="inlineStr"><is><t xml:space="preserve">'),
        _escape_xml(text),
        F.lit("</t></is></c>"),
    )
    return F.when(_is_plain(text), _render_plain_cell(text)).when(
        text.isNotNull(), escaped_cell
    )
