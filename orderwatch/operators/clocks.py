"""The export calendar and the two reference dates derived from each export's data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F


def compute_reference_dates(lines: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per export in the clean lines, with its two reference dates.

    ``delivery_cutoff`` is the latest entry date of the confirmed lines, and ``snapshot_date`` that of
    the current lines. Which lines are current depends on the cutoff, so the lines are pre-aggregated to
    one row per entry date, which lets both dates be computed in a single pass.
    """
    export_keys = [*scope, "export_date"]
    is_undelivered = F.col("confirmed_date").isNotNull() & (
        F.col("delivery_quantity") <= 0
    )
    entry_dates = lines.groupBy(*export_keys, "created_on").agg(
        F.max("confirmed_date").alias("latest_promise"),
        F.bool_or(is_undelivered).alias("has_undelivered"),
    )
    cutoff = F.max(F.when(F.col("latest_promise").isNotNull(), F.col("created_on")))
    has_current = F.col("has_undelivered") | (
        F.col("latest_promise") > F.col("delivery_cutoff")
    )
    return (
        entry_dates.withColumn(
            "delivery_cutoff", cutoff.over(Window.partitionBy(*export_keys))
        )
        .groupBy(*export_keys, "delivery_cutoff")
        .agg(F.max(F.when(has_current, F.col("created_on"))).alias("snapshot_date"))
    )


def collect_distinct_dates(df: DataFrame, column: str = "export_date") -> list[date]:
    """Return a column's sorted distinct dates. Safe to collect at any table size: at most one per calendar day."""
    return sorted(day for (day,) in df.select(column).distinct().collect())


def per_export(
    values: Mapping[date, date | int | str | None],
    data_type: str,
    column: str = "export_date",
) -> Column:
    """Look up each row's date in ``values``, returning null if there is no entry.

    The mapping is passed to Spark as a single map expression, regardless of the number of exports.
    """
    entries = [
        f"DATE '{day}', CAST('{value}' AS {data_type})"
        for day, value in values.items()
        if value is not None
    ]
    return (
        F.expr(f"map({', '.join(entries)})[{column}]")
        if entries
        else F.lit(None).cast(data_type)
    )


@dataclass(frozen=True)
class Calendar:
    """The dates of the exports that have clean lines, oldest first.

    Its size is bounded by the number of calendar days, so it is embedded in query plans as literals. This
    avoids shuffling large tables on the low-cardinality export date.
    """

    days: Sequence[date]

    def previous_export(self) -> Column:
        return per_export(dict(zip(self.days[1:], self.days)), "date")

    def next_export(self) -> Column:
        return per_export(dict(zip(self.days, self.days[1:])), "date")

    def export_number(self) -> Column:
        return per_export({day: index for index, day in enumerate(self.days)}, "int")

    def as_array(self) -> Column:
        return F.array(*map(F.lit, self.days)).cast("array<date>")


@dataclass(frozen=True)
class ReferenceDates:
    """Collected ``compute_reference_dates`` output, keyed and sorted by export date; bounded like a ``Calendar``."""

    delivery_cutoffs: Mapping[date, date | None]
    snapshot_dates: Mapping[date, date | None]

    @classmethod
    def of(cls, exports: Iterable[Row]) -> ReferenceDates:
        exports = sorted(exports, key=lambda export: export.export_date)
        return cls(
            {export.export_date: export.delivery_cutoff for export in exports},
            {export.export_date: export.snapshot_date for export in exports},
        )

    @property
    def calendar(self) -> Calendar:
        return Calendar(list(self.snapshot_dates))

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the ``delivery_cutoff`` and ``snapshot_date`` of each row's export."""
        return df.withColumns(
            {
                "delivery_cutoff": per_export(self.delivery_cutoffs, "date"),
                "snapshot_date": per_export(self.snapshot_dates, "date"),
            }
        )
