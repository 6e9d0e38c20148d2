"""Import of the confirmation histories that branches kept in spreadsheets before moving to this pipeline."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderwatch.operators.digests import table_fingerprint
from orderwatch.operators.partitioning import skew_join
from orderwatch.plans.loading import find_changed_keys
from orderwatch.plans.touched import AffectedKeys, compute_bucket_counts
from orderwatch.plans.unpacking import UnpackedFiles
from orderwatch.schemas import CHANGE_REPORT, HISTORY_WORKBOOKS
from orderwatch.session import run_concurrently
from orderwatch.sources.history_workbooks import (
    describe_sheets,
    validate_files,
    history_rows,
)
from orderwatch.sources.xlsx import ALL_SHEETS
from orderwatch.storage.scratch import materialize
from orderwatch.storage.store import Store

_CELLS_TABLE = "unpacked_histories"
_FILE_COLUMNS = ("history_id", "branch_id", "received_at", "file_name", "digest")
_SHEET_COLUMNS = (*_FILE_COLUMNS, "sheet_no", "sheet_name", "snapshot_date", "status")
_SNAPSHOT_KEY = ["snapshot_date", "branch_id"]
# Sheet cells that duplicate the fields of the row's confirmation. Retained for auditing only.
_PROMISE_CELLS = ("confirmed_date", "confirmed_quantity", "order_qty")
_ROW_SCHEMA = StructType(
    [*CHANGE_REPORT, HISTORY_WORKBOOKS["branch_id"], StructField("digest", LongType())]
)


class ImportedHistories:
    """Snapshots imported from each branch's history workbook, partitioned by ``snapshot_date`` and branch bucket.

    Every file contains a branch's full history, so the latest accepted file supersedes all others.
    """

    def __init__(self, store: Store) -> None:
        self._store = store
        self.table = store.table(
            "imported_history", by="snapshot_date", schema=_ROW_SCHEMA
        )
        self._sheets = store.table("imported_sheets")

    @property
    def exist(self) -> bool:
        return self._sheets.exists

    def read(self) -> DataFrame:
        return self.table.read()

    def original_sheets(self) -> DataFrame:
        """Return the unpacked rows of all sheets in the active files, with their ``snapshot_date`` and ``status``."""
        sheet_key = ["digest", "sheet_no"]
        cells = self._store.table(_CELLS_TABLE).read()
        return skew_join(
            cells,
            self._sheets.read().select(*sheet_key, "snapshot_date", "status"),
            sheet_key,
        )

    def first_accepted(self, files: DataFrame) -> DataFrame:
        """Return the earliest accepted file for each branch."""
        return self._accepted(files, F.min)

    def last_accepted(self, files: DataFrame) -> DataFrame:
        """Return the latest accepted file for each branch, which is the one ``take_in`` would use."""
        return self._accepted(files, F.max)

    def take_in(self, files: DataFrame) -> None:
        """Sync the snapshots with all files received so far, overwriting only the branches that changed.

        ``imported_sheets`` lists every sheet of the active files, including skipped and superseded sheets. Rejected
        files, rows without an item and unparseable cells are quarantined. Rerunning with the same files is a no-op.
        """
        unpacked = self._unpacked(files)
        input_fingerprint = table_fingerprint(unpacked.listed)
        if self._sheets.facts.get("inputs") == input_fingerprint:
            return
        if self.exist:
            self._sheets.commit(self._sheets.parts, inputs=None)

        cells = unpacked.rows_of()
        sheets = materialize(describe_sheets(cells, _FILE_COLUMNS))
        validated_files = validate_files(sheets, _FILE_COLUMNS)
        active_sheets = materialize(
            sheets.join(
                _select_file_per_branch(validated_files, F.max),
                "history_id",
                "left_semi",
            )
        )
        changed_branches = materialize(
            find_changed_keys(active_sheets, self.read(), ["branch_id"], "digest")
        )
        new_sheets = active_sheets.join(changed_branches, "branch_id", "left_semi")
        new_history = history_rows(
            cells,
            new_sheets,
            ["history_id", "branch_id", "digest"],
            also=_PROMISE_CELLS,
        )
        quarantine_table = self._store.table(
            "quarantine/history_rows",
            by="snapshot_date",
            schema=new_history.rejects.schema,
        )
        snapshot_keys = (
            active_sheets.select(_SNAPSHOT_KEY)
            .union(self.read().select(_SNAPSHOT_KEY))
            .dropna()
            .distinct()
        )
        stale_keys = (
            quarantine_table.read()
            .join(active_sheets, ["branch_id", "digest"], "left_anti")
            .select(_SNAPSHOT_KEY)
        )
        affected_keys = AffectedKeys(
            stale_keys.unionByName(
                snapshot_keys.join(changed_branches, "branch_id", "left_semi")
            )
        )
        all_rows = new_history.rows.select("snapshot_date").union(
            self.table.read(affected_keys.days).select("snapshot_date")
        )
        bucket_counts = compute_bucket_counts(all_rows, self._store.rows_per_bucket)

        staged_parts, *_ = run_concurrently(
            self._store.spark,
            lambda: affected_keys.stage(self.table, new_history.rows, bucket_counts),
            lambda: affected_keys.replace(
                quarantine_table, new_history.rejects, bucket_counts
            ),
            lambda: self._store.table("quarantine/history_files").overwrite(
                validated_files.dropna(subset="reason")
            ),
        )
        # Commit the history rows after the quarantine writes, because they mark a branch as processed.
        self.table.commit(self.table.parts | staged_parts)
        self._sheets.overwrite(
            active_sheets.select(*_SHEET_COLUMNS), inputs=input_fingerprint
        )

    def _accepted(
        self, files: DataFrame, agg_func: Callable[[Column], Column]
    ) -> DataFrame:
        validated_files = validate_files(
            describe_sheets(self._unpacked(files).rows_of(), _FILE_COLUMNS),
            _FILE_COLUMNS,
        )
        return files.join(
            materialize(_select_file_per_branch(validated_files, agg_func)),
            "history_id",
            "left_semi",
        )

    def _unpacked(self, files: DataFrame) -> UnpackedFiles:
        return UnpackedFiles(files, ALL_SHEETS, self._store, _CELLS_TABLE)


def _select_file_per_branch(
    validated_files: DataFrame, agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Select one accepted file per branch with ``agg_func``, ordering by ``received_at`` and then ``history_id``."""
    selected_id = agg_func(F.struct("received_at", "history_id"))["history_id"].alias(
        "history_id"
    )
    return (
        validated_files.filter("reason IS NULL")
        .groupBy("branch_id")
        .agg(selected_id)
        .drop("branch_id")
    )
