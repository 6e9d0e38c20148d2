"""The root storage location for a job's tables."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from orderwatch.schemas import CHANGE_REPORT
from orderwatch.storage.buckets import ROWS_PER_BUCKET
from orderwatch.storage.folders import Folder
from orderwatch.storage.formats import PARQUET, FileFormat
from orderwatch.storage.history import History
from orderwatch.storage.scratch import ScratchDir
from orderwatch.storage.spreadsheets import WorkbookShelf
from orderwatch.storage.tables import Table


@dataclass(frozen=True)
class Store:
    """Opens tables by name under a root path.

    Attributes:
        keep_replaced: Keep previous table versions readable.
        rows_per_bucket: Approximate maximum rows rewritten per table and day when one item or branch changes.
    """

    spark: SparkSession
    path: str
    keep_replaced: bool = False
    rows_per_bucket: int = ROWS_PER_BUCKET

    @classmethod
    def temporary(cls, spark: SparkSession, keep_replaced: bool = False) -> Store:
        """Create a store in the shared checkpoint directory that is deleted when the application exits."""
        return cls(spark, ScratchDir(spark).path, keep_replaced)

    def location(self, name: str) -> str:
        return f"{self.path}/{name}"

    def table(
        self,
        name: str,
        file_format: FileFormat = PARQUET,
        by: str | None = None,
        schema: StructType | None = None,
    ) -> Table:
        return Table(
            self.spark, self.location(name), by, file_format, schema, self.keep_replaced
        )

    def by_export(
        self,
        name: str,
        file_format: FileFormat = PARQUET,
        schema: StructType | None = None,
    ) -> Table:
        return self.table(name, file_format, "export_date", schema)

    def history(self) -> History:
        return History(
            self.table("history", by="snapshot_date", schema=CHANGE_REPORT),
            self.rows_per_bucket,
        )

    def shelf(self, name: str) -> WorkbookShelf:
        return WorkbookShelf(self.spark, self.location(name))

    def unused_folders(self) -> Iterator[str]:
        """Yield unreferenced paths from all tables and workbook folders. They are safe to delete while no job is running."""
        quarantine_tables = [
            f"quarantine/{name}"
            for name in Folder(self.spark, self.location("quarantine")).names()
        ]
        for name in Folder(self.spark, self.path).names() + quarantine_tables:
            yield from self.table(name).unused_folders()
            yield from self.shelf(name).unused()
