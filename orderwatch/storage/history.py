"""Promise history: stores each run's change report, which also serves as the input state for the next run.

Snapshots are bucketed by item, so the next run can match against them without a shuffle, and the rows for a
subset of items can be replaced without rewriting the other buckets.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderwatch.schemas import CHANGE_REPORT
from orderwatch.storage import buckets
from orderwatch.storage.folders import Folder
from orderwatch.storage.tables import Partition, Table

_DATE_FIELDS = (
    "snapshot_date",
    "export_date",
    "delivery_cutoff",
    "previous_snapshot_date",
)
_FILE_SCHEMA = StructType(
    [column for column in CHANGE_REPORT if column.name != "snapshot_date"]
)
# Each bucket becomes one task in the next run, so snapshots are spread across the cores within these size bounds.
_LEAST_LINES_PER_BUCKET = 5_000
_MOST_LINES_PER_BUCKET = 200_000


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one stored snapshot.

    Imported snapshots have only folders and a date. A run's snapshot also records its export, the fingerprint of
    its ``inputs``, the snapshot it was compared with, and ``counts`` of total, changed and tagged rows. If only some
    items were rematched, ``repair_of`` identifies the prior version and the reason. Otherwise ``pairs_from`` is the
    fingerprint of everything that determined the matched pairs, excluding settings that only flag and tag them.
    """

    folders: tuple[str, ...]
    snapshot_date: date
    export_date: date | None = None
    delivery_cutoff: date | None = None
    inputs: str | None = None
    counts: tuple[int, ...] = ()
    previous_snapshot_date: date | None = None
    previous_version: str | None = None
    repair_of: str | None = None
    pairs_from: str | None = None

    @property
    def name(self) -> str:
        return f"{self.snapshot_date} from {self.export_date or 'import'}"

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(self.folders).encode()).hexdigest()[:32]

    @property
    def bucket_count(self) -> int:
        return 1 << (
            max(map(buckets.folder_bucket, self.folders), default=1).bit_length() - 1
        )

    def follows(self, previous: Snapshot | None) -> bool:
        """Return whether this snapshot was computed against this exact version of ``previous``."""
        return self.previous_version == (previous.version if previous else None)

    def to_part(self) -> Partition:
        metadata = asdict(self)
        return metadata | {
            name: str(metadata[name]) for name in _DATE_FIELDS if metadata[name]
        }

    @classmethod
    def from_part(cls, partition: Partition) -> Snapshot:
        dates = {
            name: date.fromisoformat(partition[name])
            for name in _DATE_FIELDS
            if partition[name]
        }
        return cls(
            **partition
            | dates
            | {name: tuple(partition[name]) for name in ("folders", "counts")}
        )


def get_active_snapshots(snapshots: Iterable[Snapshot]) -> list[Snapshot]:
    """Deduplicate snapshots by date, keeping the last one for each, and return them in ascending date order."""
    by_date = {snapshot.snapshot_date: snapshot for snapshot in snapshots}
    return [by_date[day] for day in sorted(by_date)]


def get_latest_snapshot_before(
    snapshots: Iterable[Snapshot], run_date: date
) -> Snapshot | None:
    """Return the latest active snapshot strictly before ``run_date``, which is that run's comparison baseline."""
    earlier = [
        snapshot
        for snapshot in get_active_snapshots(snapshots)
        if snapshot.snapshot_date < run_date
    ]
    return earlier[-1] if earlier else None


class History:
    """A table of snapshots, partitioned by ``snapshot_date``. A missing table is treated as an empty history."""

    def __init__(
        self, table: Table, rows_per_bucket: int = buckets.ROWS_PER_BUCKET
    ) -> None:
        self._table = table
        self._spark = table.spark
        self._rows_per_bucket = rows_per_bucket

    @property
    def imported_from(self) -> str | None:
        """The fingerprint of the imported sheets."""
        return self._table.facts.get("imported_from")

    @property
    def snapshots(self) -> list[Snapshot]:
        """All snapshots in the order they were applied, including superseded ones."""
        return [
            Snapshot.from_part(partition) for partition in self._table.parts.values()
        ]

    def predecessor(self, export_date: date, snapshot_date: date) -> Snapshot | None:
        """Return the baseline snapshot for an export, assuming exports are processed in date order."""
        earlier = [
            other
            for other in self.snapshots
            if (other.export_date or date.min) < export_date
        ]
        return get_latest_snapshot_before(earlier, snapshot_date)

    def read(self, snapshots: Iterable[Snapshot] | None = None) -> DataFrame:
        """Read the given snapshots, or all active snapshots by default."""
        selected = (
            get_active_snapshots(self.snapshots) if snapshots is None else snapshots
        )
        return self._table.read_parts(snapshot.to_part() for snapshot in selected)

    def read_runs(self) -> DataFrame:
        """Read the active snapshots written by runs, excluding imported ones."""
        return self.read(
            snapshot
            for snapshot in get_active_snapshots(self.snapshots)
            if snapshot.export_date
        )

    def read_by_item(self, snapshot: Snapshot) -> DataFrame:
        """A snapshot's rows for matching, in one partition per bucket."""
        if snapshot.bucket_count == 1:
            return self.read([snapshot]).select(_FILE_SCHEMA.names)
        # The buckets of a repaired snapshot come from multiple writes.
        path_pattern = (
            _build_glob_pattern(snapshot.folders)
            if snapshot.repair_of
            else posixpath.dirname(snapshot.folders[0])
        )
        return self._read_bucketed(path_pattern, _FILE_SCHEMA, snapshot.bucket_count)

    def read_buckets(self, snapshot: Snapshot, folders: Iterable[str]) -> DataFrame:
        """Read a subset of a snapshot's folders like ``read_by_item``, but include any extra columns."""
        subset = replace(snapshot, folders=tuple(folders))
        if subset.bucket_count == 1:
            return self.read([subset]).drop("snapshot_date")
        schema = self.read([]).drop("snapshot_date").schema
        return self._read_bucketed(
            _build_glob_pattern(subset.folders), schema, subset.bucket_count
        )

    def bucket_count(self, line_count: int) -> int:
        """Return the number of buckets for a snapshot with ``line_count`` lines."""
        lines_per_task = max(
            line_count / buckets.target_parallelism(self._spark),
            _LEAST_LINES_PER_BUCKET,
        )
        return buckets.bucket_count(
            line_count,
            min(self._rows_per_bucket, lines_per_task, _MOST_LINES_PER_BUCKET),
        )

    def stage_imported(self, df: DataFrame) -> list[Snapshot]:
        staged = self._table.stage_partitions(df)
        return [
            Snapshot(tuple(partition["folders"]), date.fromisoformat(day))
            for day, partition in staged.items()
        ]

    def set_imported(self, imported: list[Snapshot], source_fingerprint: str) -> None:
        """Replace the imported snapshots. They are ordered before all runs, so they never supersede a run's snapshot."""
        runs = [snapshot for snapshot in self.snapshots if snapshot.export_date]
        self._table.commit(
            {snapshot.name: snapshot.to_part() for snapshot in imported + runs},
            imported_from=source_fingerprint,
        )

    def stage_rows(
        self, df: DataFrame, snapshot_date: date, count: int
    ) -> tuple[str, ...]:
        """Write a run's rows into ``count`` buckets, and return their folders for ``append`` or ``set_run``."""
        # A literal partition column lets the writer skip the sort.
        df = df.withColumn("snapshot_date", F.lit(snapshot_date))
        save_fn = None
        if count > 1:
            df = df.withColumn(
                buckets.BUCKET_COLUMN, buckets.bucket_id("item_index", count)
            )
            save_fn = partial(
                buckets.save_bucketed, self._spark, key="item_index", count=count
            )
        return tuple(self._table.stage(df, save_fn)["folders"])

    def append(self, run: Snapshot) -> None:
        """Commit a run as the last snapshot, superseding any other with the same date."""
        self._commit(
            [*(other for other in self.snapshots if other.name != run.name), run]
        )

    def set_run(self, export_date: date, run: Snapshot | None) -> None:
        """Replace all runs for an export with ``run`` and sort by export date. Pass None to only remove them."""
        others = [other for other in self.snapshots if other.export_date != export_date]
        self._commit(_sort_by_export_date([*others, run] if run else others))

    def restore_export_order(self) -> None:
        """Reorder the snapshots by export date, regardless of arrival order."""
        self._commit(_sort_by_export_date(self.snapshots))

    def _read_bucketed(
        self, path_pattern: str, schema: StructType, count: int
    ) -> DataFrame:
        location = f"{Folder(self._spark, self._table.path).full_path()}/{path_pattern}"
        return buckets.read_bucketed(self._spark, location, schema, "item_index", count)

    def _commit(self, snapshots: list[Snapshot]) -> None:
        if snapshots != self.snapshots:
            self._table.commit(
                {snapshot.name: snapshot.to_part() for snapshot in snapshots}
            )


def _build_glob_pattern(folders: Iterable[str]) -> str:
    return "{" + ",".join(folders) + "}"


def _sort_by_export_date(snapshots: Iterable[Snapshot]) -> list[Snapshot]:
    return sorted(snapshots, key=lambda snapshot: snapshot.export_date or date.min)
