"""Cache parsed workbook cells so that later runs open only new and changed files."""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.operators.digests import file_digest, row_digest
from orderwatch.operators.partitioning import broadcast_if_small, skew_join
from orderwatch.sources.workbook_scan import unpack_files
from orderwatch.sources.xlsx import SheetSelection
from orderwatch.storage.scratch import materialize
from orderwatch.storage.store import Store


class UnpackedFiles:
    """Caches the selected sheets of ``files`` in the store under ``name``. The first column of ``files`` is the key.

    ``listed`` holds the file metadata without the content, plus a ``digest`` that changes when the file or the
    sheet selection does. For files with a ``path``, the key is assumed to change whenever the file does, so the
    digest is computed without reading the content. For files stored as rows of a table, the digests are cached:
    the content is reread only if its *container*, the table data file that holds the row, has changed.
    """

    def __init__(
        self, files: DataFrame, sheets: SheetSelection, store: Store, name: str
    ) -> None:
        self._sheets = sheets
        self._table = store.table(name)
        self._kept = store.table(f"{name}_digests")
        self._key = files.columns[0]
        self._has_containers = "path" not in files.columns and _has_file_metadata(files)
        digest_input_df = files.drop("content") if "path" in files.columns else files
        digest_cols = {
            "digest": F.xxhash64(
                F.lit(repr(sheets)), row_digest(digest_input_df.columns)
            )
        }
        if self._has_containers:
            digest_cols["_container"] = F.xxhash64(F.lit(repr(sheets)), file_digest())
        self._files = files.withColumns(digest_cols)

    @cached_property
    def listed(self) -> DataFrame:
        if not self._has_containers:
            return materialize(self._files.drop("content", "path"))
        metadata_df = self._files.drop("content", "digest")
        if not self._kept.exists:
            self._kept.put(0, self._files.drop("content"))
            return self._kept.read().drop("_container")
        uncached_df = materialize(
            metadata_df.subtract(self._kept.read().select(metadata_df.columns))
        )
        if not uncached_df.isEmpty():
            self._kept.put(
                len(self._kept.parts), self._with_bytes(uncached_df).drop("content")
            )
        digests_df = (
            self._kept.read()
            .select(F.struct(*metadata_df.columns).alias("_file"), "digest")
            .distinct()
        )
        listing_df = metadata_df.withColumn(
            "_file", F.struct(*metadata_df.columns)
        ).join(digests_df, "_file")
        return materialize(listing_df.drop("_file", "_container"))

    def rows_of(self, selected_df: DataFrame | None = None) -> DataFrame:
        """Return the ``unpack_sheets`` rows for a subset of the ``listed`` files, or for all of them by default."""
        if not self._table.exists:
            return self._table.read([self._unpack(selected_df)])
        cache_index_df = (
            self._table.read()
            .filter("row_no IS NULL")
            .select("digest", "part")
            .distinct()
        )
        file_partitions_df = materialize(
            (self.listed if selected_df is None else selected_df).join(
                cache_index_df, "digest", "left"
            )
        )
        partitions = {
            part for (part,) in file_partitions_df.select("part").distinct().collect()
        }
        if None in partitions:
            partitions.add(self._unpack(file_partitions_df.filter("part IS NULL")))
        digests_df = broadcast_if_small(file_partitions_df.select("digest"))
        return skew_join(
            self._table.read(partitions - {None}), digests_df, ["digest"], "left_semi"
        )

    def _unpack(self, uncached_df: DataFrame | None) -> str:
        part = str(len(self._table.parts))
        files_df = self._files if uncached_df is None else self._with_bytes(uncached_df)
        self._table.put(
            part,
            unpack_files(files_df.drop("_container"), self._sheets).withColumn(
                "part", F.lit(part)
            ),
        )
        return part

    def _with_bytes(self, selected_df: DataFrame) -> DataFrame:
        """Return the selected files with their content, scanning only their containers.

        The collected list of containers is no larger than the file listing that any scan needs.
        """
        files_df = self._files.join(
            broadcast_if_small(selected_df.select(self._key)), self._key, "left_semi"
        )
        if not self._has_containers:
            return files_df
        containers = [
            container
            for (container,) in files_df.select("_container").distinct().collect()
        ]
        return files_df.filter(F.col("_container").isin(containers))


def _has_file_metadata(df: DataFrame) -> bool:
    """Return whether the ``_metadata`` column, which identifies each row's source file, is available."""
    try:
        df.metadataColumn("_metadata")
    except AnalysisException:
        return False
    return True
