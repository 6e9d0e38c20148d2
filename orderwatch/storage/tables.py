"""Output tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are in place, so a failure in between
loses data. Here every write goes to a new directory, and a small versioned index file, written last, lists
the active directories::

    <table>/_index/00000007.json
    <table>/write=<id>/export_date=2024-01-05/part-*.parquet

Data with a ``BUCKET_COLUMN`` gets an extra directory level, which is hidden from readers.

After a commit, a replaced directory is deleted if the same application run wrote it. Directories from earlier runs
are never deleted; ``unused_folders`` lists them for cleanup. Only one job may write to a table at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import date
from functools import reduce
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from orderwatch.storage.buckets import BUCKET_COLUMN
from orderwatch.storage.folders import Folder
from orderwatch.storage.formats import FORMATS, PARQUET, FileFormat, empty_dataframe

Partition = dict[str, Any]
PartitionKey = str | date | int


class Table:
    """A table of named partitions, each with a list of data ``folders`` and any metadata its job records.

    ``facts`` holds the table-level metadata recorded by the job.

    Args:
        by: A low-cardinality column, usually a date, to partition the files by.
        file_format: The format of new partitions. It is recorded per partition, so readers don't need to specify it.
        schema: The schema to use before the first write. Without it, reading a missing table fails.
        keep_replaced: Retain all replaced partitions, for readers of an earlier table version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by: str | None = None,
        file_format: FileFormat = PARQUET,
        schema: StructType | None = None,
        keep_replaced: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._by = by
        self._format = file_format
        self._index = Folder(spark, f"{self.path}/_index")
        self._version = 0
        self._keep_replaced = keep_replaced
        self.parts: dict[str, Partition] = {}
        self.facts: dict[str, Any] = {}
        self._schema = schema or StructType()
        index_files = [name for name in self._index.names() if name.endswith(".json")]
        if index_files:
            index = json.loads(self._index.read_text(index_files[-1]))
            self._version = index["version"]
            self.parts = index["parts"]
            self.facts = index.get("facts", {})
            self._schema = StructType.fromJson(index["schema"])

    @property
    def exists(self) -> bool:
        return self._version > 0

    @property
    def days(self) -> list[date]:
        """The sorted partition dates of a date-partitioned table."""
        return sorted(map(date.fromisoformat, self.parts))

    @property
    def filled_days(self) -> list[date]:
        """The sorted dates of the non-empty partitions."""
        return list(filter(self.folders, self.days))

    def folders(self, key: PartitionKey) -> list[str]:
        return self.parts.get(str(key), {}).get("folders", [])

    def read(self, keys: Iterable[PartitionKey] | None = None) -> DataFrame:
        """Read all partitions, or only those in ``keys``. Missing partitions are ignored."""
        selected_keys = self.parts if keys is None else set(map(str, keys))
        return self.read_parts(
            partition for key, partition in self.parts.items() if key in selected_keys
        )

    def read_parts(self, parts: Iterable[Partition]) -> DataFrame:
        """Read the given partitions, which may include staged ones or those retained after replacement."""
        if not self._schema.fields:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        # A single scan can only read directories with the same format and depth.
        paths_by_layout = defaultdict(list)
        for partition in parts:
            for folder in partition["folders"]:
                paths_by_layout[
                    partition.get("format", PARQUET.name), folder.count("/")
                ].append(f"{self.path}/{folder}")
        scans = [
            FORMATS[format_name]
            .reader(self.spark)
            .load(paths, schema=self._schema, basePath=self.path)
            .to(self._schema)
            for (format_name, _), paths in paths_by_layout.items()
        ]
        return (
            reduce(DataFrame.union, scans)
            if scans
            else empty_dataframe(self.spark, self._schema)
        )

    def overwrite(self, df: DataFrame, **facts: Any) -> None:
        """Overwrite the whole table, even if ``df`` is empty."""
        self._schema = StructType()
        self.commit(
            self.stage_partitions(df) if self._by else {"all": self.stage(df)}, **facts
        )

    def put(
        self,
        key: PartitionKey,
        df: DataFrame | None,
        input_fingerprint: str | None = None,
    ) -> None:
        """Add or replace a partition and record the fingerprint of its inputs."""
        partition = {"folders": []} if df is None else self.stage(df)
        self.commit(
            {**self.parts, str(key): {**partition, "inputs": input_fingerprint}}
        )

    def rests_on(self, key: PartitionKey, input_fingerprint: str) -> bool:
        """Return whether the partition exists and was built from the same inputs, so recomputing it can be skipped."""
        return self.parts.get(str(key), {}).get("inputs") == input_fingerprint

    def replace_partitions(
        self, df: DataFrame, keys: Iterable[PartitionKey], **facts: Any
    ) -> None:
        """Overwrite the given partitions, including those with no rows in ``df``, and keep the rest."""
        self.commit({**self.parts, **self.stage_partitions(df, keys)}, **facts)

    def append(self, df: DataFrame, **facts: Any) -> None:
        """Append rows to their partitions without reading or rewriting existing files."""
        staged = self.stage_partitions(df)
        updated = {
            key: part | {"folders": self.folders(key) + part["folders"]}
            for key, part in staged.items()
        }
        if updated or facts or not self.exists:
            self.commit(self.parts | updated, **facts)

    def keep_days(self, days: Iterable[date]) -> None:
        """Drop all partitions except those for the given dates."""
        retained = {
            str(day): self.parts[str(day)] for day in days if str(day) in self.parts
        }
        if retained != self.parts:
            self.commit(retained)

    def stage(
        self,
        df: DataFrame,
        save_fn: Callable[[DataFrameWriter, str], None] | None = None,
    ) -> Partition:
        """Write a partition that stays invisible to readers until it is committed."""
        folders = [f"write=w{uuid.uuid4().hex}"]
        write_dir = self._folder(folders[0])
        partition_cols = [
            name for name in (self._by, BUCKET_COLUMN) if name in df.columns
        ]
        with self._format.writer_by(df, partition_cols) as writer:
            (save_fn or DataFrameWriter.save)(writer, write_dir.full_path())
        write_dir.mark_as_own()
        for _ in partition_cols:
            folders = [
                child for folder in folders for child in self._partitions(folder)
            ]
        write_dir.mark_inside_as_own(
            folder.partition("/")[2] for folder in folders if partition_cols
        )
        if not folders:
            write_dir.remove_if_own()
        new_schema = df.drop(BUCKET_COLUMN).schema.toNullable()
        self._schema = StructType(
            new_schema.fields
            + [field for field in self._schema if field.name not in new_schema.names]
        )
        return {"folders": folders, "format": self._format.name}

    def stage_partitions(
        self, df: DataFrame, keys: Iterable[PartitionKey] = ()
    ) -> dict[str, Partition]:
        """Stage all partitions of ``df`` in a single job. Any of ``keys`` without rows gets an empty partition."""
        staged = self.stage(df)
        folders_by_key = {str(key): [] for key in keys}
        for folder in staged["folders"]:
            folders_by_key.setdefault(
                folder.split("/")[1].partition("=")[2], []
            ).append(folder)
        return {
            key: staged | {"folders": folders}
            for key, folders in folders_by_key.items()
        }

    def commit(self, parts: Mapping[str, Partition], **facts: Any) -> None:
        """Atomically set the table's partitions to ``parts`` and merge ``facts`` into its metadata."""
        version = self._version + 1
        previous_folders = self._used()
        index = {"version": version, "parts": dict(parts), "facts": self.facts | facts}
        self._index.add_text(
            f"{version:08d}.json",
            json.dumps(index | {"schema": self._schema.jsonValue()}),
        )
        self._version, self.parts, self.facts = version, index["parts"], index["facts"]
        if not self._keep_replaced:
            for folder in _with_parents(previous_folders) - _with_parents(self._used()):
                self._folder(folder).remove_if_own()

    def unused_folders(self) -> list[str]:
        """List directories left by replaced or incomplete writes. They are safe to delete while no job is running."""

        def find_unused(folders: Iterable[str]) -> Iterator[str]:
            for folder in folders:
                if folder not in required_folders:
                    yield f"{self.path}/{folder}"
                elif folder not in active_folders:
                    yield from find_unused(self._partitions(folder))

        active_folders = self._used()
        required_folders = _with_parents(active_folders)
        return list(
            find_unused(
                name
                for name in Folder(self.spark, self.path).names()
                if name.startswith("write=")
            )
        )

    def _used(self) -> set[str]:
        return {
            folder
            for partition in self.parts.values()
            for folder in partition["folders"]
        }

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _partitions(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}" for name in self._folder(folder).names() if "=" in name
        ]


def _with_parents(folders: set[str]) -> set[str]:
    return folders | {
        str(parent)
        for folder in folders
        for parent in PurePosixPath(folder).parents[:-1]
    }
