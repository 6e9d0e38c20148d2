"""Standard DataFrame views over a set of exports, shared by the jobs and analyses."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderwatch.functions.cells import named
from orderwatch.functions.dates import format_python_date
from orderwatch.operators.book import (
    order_book,
    aggregate_stock_levels,
    find_duplicate_stock,
    build_weighted_book,
)
from orderwatch.operators.cleaning import (
    classify_lines,
    clean_lines,
    filter_complete_rows,
    filter_and_key_orders,
    get_rejected_lines,
    parse_order_lines,
    with_typed_dates,
)
from orderwatch.operators.clocks import (
    Calendar,
    ReferenceDates,
    compute_reference_dates,
    collect_distinct_dates,
    per_export,
)
from orderwatch.operators.confirmations import current_lines, is_confirmed, is_forgotten
from orderwatch.operators.digests import (
    aggregate_digests,
    export_fingerprints,
    fingerprint,
    row_digest,
)
from orderwatch.operators.items import is_reported, roll_up_items
from orderwatch.operators.partitioning import broadcast_if_small
from orderwatch.rules import DEFAULT_RULES, Rules
from orderwatch.schemas import DATE_COLUMNS
from orderwatch.sources.parquet import DataFolder
from orderwatch.storage.scratch import ScratchDir, materialize

_RECENT_WINDOW = timedelta(days=4)
# Export columns not used by change tracking or totals. Both use the parsed dates rather than the raw ones.
_UNTRACKED_COLUMNS = (
    *DATE_COLUMNS,
    *"sold_to_party customer_reference material_text mrp_controller standard_lead_time".split(),
    *"product_hierarchy product_hierarchy_text plant order_value".split(),
)


class Backlog:
    """Raw order lines and stock for any number of exports, with derived views.

    Each view is built lazily on first access, which may trigger a few small Spark jobs.

    Args:
        with_levels: Whether the weighted and item views include ``total_stock``. Most totals don't
            need it and are cheaper to compute without it.
    """

    def __init__(
        self,
        raw_lines: DataFrame,
        raw_stock: DataFrame,
        rules: Rules = DEFAULT_RULES,
        with_levels: bool = False,
    ) -> None:
        self.raw_lines = raw_lines
        self.raw_stock = raw_stock
        self.rules = rules
        self.spark = raw_lines.sparkSession
        self._with_levels = with_levels

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        rules: Rules = DEFAULT_RULES,
        with_levels: bool = False,
    ) -> Backlog:
        folder = DataFolder(spark, data_dir)
        return cls(folder.read("order_lines"), folder.read("stock"), rules, with_levels)

    def where(self, condition: Column) -> Backlog:
        """Return a backlog filtered by a condition, which is pushed down to both the line and stock scans."""
        lines = self.raw_lines.filter(condition)
        stock = self.raw_stock.filter(condition)
        return Backlog(lines, stock, self.rules, self._with_levels)

    def of_days(self, days: Collection[date]) -> Backlog:
        subset = self.where(F.col("export_date").isin(list(days)))
        subset.raw_days = [day for day in self.raw_days if day in days]
        if "fingerprints" in vars(self):
            subset.fingerprints = {
                day: self.fingerprints[day] for day in subset.raw_days
            }
        return subset

    def split_at(self, watermark: str) -> tuple[Backlog, Backlog]:
        """Split into the rows received up to ``watermark`` (an earlier ``last_arrival``) and all other rows."""
        received_at = F.col("received_at")
        return self.where(received_at <= watermark), self.where(
            (received_at > watermark) | received_at.isNull()
        )

    def classified(self, scratch: ScratchDir, described: date) -> Backlog:
        """Return an equivalent backlog backed by materialized classified lines, for jobs that need several views.

        The raw lines are read and validated once, and each view scans only the exports and columns it needs.
        Only rejected lines and lines of the ``described`` export keep all their columns. In all other valid lines,
        the columns not used by change tracking or totals are set to null.
        """
        classified_lines = classify_lines(self.raw_lines, self.rules).withColumn(
            "_digest", row_digest(self.raw_lines.columns)
        )
        keep_all_columns = ~F.col("_is_clean") | (F.col("export_date") == described)
        classified_lines = classified_lines.withColumns(
            {name: F.when(keep_all_columns, F.col(name)) for name in _UNTRACKED_COLUMNS}
        )
        return _ClassifiedBacklog(
            scratch.keep(classified_lines, "export_date", "_is_clean"), self
        )

    def with_book(self, stored_book: DataFrame) -> Backlog:
        """Return an equivalent backlog backed by a stored ``book``, so views skip the cleaning and the stock join."""
        backlog = self.of_days(self.raw_days)
        backlog.book = backlog.weighted = stored_book.select(
            *map(named, self.book.columns)
        )
        backlog.clocks = ReferenceDates.of(
            compute_reference_dates(backlog.book).collect()
        )
        backlog.promises = backlog.current
        return backlog

    def earliest(self) -> Backlog:
        """Return the first export with valid lines, without cleaning later exports."""
        exports = (self.of_days([day]) for day in self.raw_days)
        return next(
            (export for export in exports if export.clocks.snapshot_dates),
            self.of_days([]),
        )

    @cached_property
    def raw_days(self) -> list[date]:
        """All export dates, including those with no valid lines."""
        return collect_distinct_dates(self.raw_lines)

    @cached_property
    def fingerprints(self) -> dict[date, str]:
        """A content hash per date in ``raw_days``, covering every value in its lines and stock rows."""
        stock_digests = self.raw_stock.select(
            "export_date", row_digest(self.raw_stock.columns)
        )
        fingerprints_by_day = export_fingerprints(self._line_digests(), stock_digests)
        self.raw_days = list(fingerprints_by_day)
        return fingerprints_by_day

    @cached_property
    def last_arrival(self) -> str:
        """The latest ``received_at`` of any line or stock row, as a sortable string. Empty if there is none.

        The same pass computes ``fingerprints``, so jobs that need both should access this first.
        """
        lines = self._line_arrivals().withColumn("is_line", F.lit(True))
        stock = self.raw_stock.select(
            "export_date",
            "received_at",
            row_digest(self.raw_stock.columns),
            F.lit(False),
        )
        aggregates = (
            F.bool_or("is_line"),
            aggregate_digests(F.col("_digest")),
            F.max("received_at").cast("string"),
        )
        exports = sorted(
            lines.union(stock).groupBy("export_date").agg(*aggregates).collect()
        )
        self.fingerprints = {
            day: fingerprint(int(digest))
            for day, has_lines, digest, _ in exports
            if has_lines
        }
        self.raw_days = list(self.fingerprints)
        return max(
            (received_at for *_, received_at in exports if received_at), default=""
        )

    @cached_property
    def clocks(self) -> ReferenceDates:
        """The reference dates of each export.

        Both are maximum creation dates, so an export's older lines are scanned only if no recent line is current.
        """
        window_starts = {
            day: format_python_date(day - _RECENT_WINDOW) for day in self.raw_days
        }
        # The first predicate is implied by the second, but only the first can be pushed down to skip row groups.
        created_on = F.col("created_on")
        is_recent = (created_on >= min(window_starts.values(), default="")) & (
            created_on >= per_export(window_starts, "string")
        )
        date_rows = [
            export for export in self._clocks_where(is_recent) if export.snapshot_date
        ]
        if missing_days := set(self.raw_days) - {
            export.export_date for export in date_rows
        }:
            date_rows += self._clocks_where(F.col("export_date").isin(missing_days))
        return ReferenceDates.of(date_rows)

    @property
    def calendar(self) -> Calendar:
        """The calendar of exports that have valid lines."""
        return self.clocks.calendar

    @cached_property
    def rejected(self) -> DataFrame:
        """Raw lines that failed validation, with the rejection reason."""
        return get_rejected_lines(self.raw_lines, self.rules)

    @cached_property
    def lines(self) -> DataFrame:
        """Valid order lines with typed columns and keys."""
        return clean_lines(self.raw_lines, self.rules)

    @cached_property
    def stock(self) -> DataFrame:
        """Stock rows with no missing values."""
        return filter_complete_rows(self.raw_stock)

    @cached_property
    def levels(self) -> DataFrame:
        """One stock level per export and material."""
        return aggregate_stock_levels(self.stock)

    @cached_property
    def repeats(self) -> DataFrame:
        """Materials with multiple stock rows. Usually small enough to broadcast, which avoids shuffling the lines."""
        return broadcast_if_small(find_duplicate_stock(self.stock))

    @cached_property
    def book(self) -> DataFrame:
        """The full, unweighted order book."""
        return order_book(self.lines, self.stock)

    @cached_property
    def current(self) -> DataFrame:
        """The current confirmation lines of the unweighted order book."""
        return current_lines(self.clocks.add_to(self.book))

    @cached_property
    def promises(self) -> DataFrame:
        """Weighted current lines for matching, which needs a material's distinct stock levels kept separate."""
        return current_lines(
            self.clocks.add_to(
                build_weighted_book(
                    self.lines, aggregate_stock_levels(self.stock, each_level=True)
                )
            )
        )

    @cached_property
    def weighted(self) -> DataFrame:
        """The order book for totals, where duplicate stock rows increase a line's weight instead of fanning it out."""
        return build_weighted_book(
            self.lines, self.levels if self._with_levels else self.repeats
        )

    @cached_property
    def weighted_with_clocks(self) -> DataFrame:
        return self.clocks.add_to(self.weighted)

    @cached_property
    def weighted_current(self) -> DataFrame:
        return current_lines(self.weighted_with_clocks)

    @cached_property
    def items(self) -> DataFrame:
        """One row per export and item."""
        return roll_up_items(self.weighted)

    @cached_property
    def items_with_forgotten(self) -> DataFrame:
        """Items with a ``forgotten`` flag, which is true if any of the item's lines is forgotten."""
        return roll_up_items(
            self.weighted_with_clocks, forgotten=F.bool_or(is_forgotten())
        )

    @cached_property
    def reported(self) -> DataFrame:
        """Items included in the unconfirmed report, with all their columns."""
        return self.items.filter(is_reported(self.rules))

    def _line_digests(self) -> DataFrame:
        return self.raw_lines.select("export_date", row_digest(self.raw_lines.columns))

    def _line_arrivals(self) -> DataFrame:
        return self.raw_lines.select(
            "export_date",
            "received_at",
            row_digest(self.raw_lines.columns).alias("_digest"),
        )

    def _clocks_where(self, condition: Column) -> list[Row]:
        return compute_reference_dates(
            filter_and_key_orders(
                parse_order_lines(self.raw_lines.filter(condition)), self.rules
            )
        ).collect()


class _ClassifiedBacklog(Backlog):
    def __init__(self, classified_lines: DataFrame, source: Backlog) -> None:
        super().__init__(
            source.raw_lines, source.raw_stock, source.rules, source._with_levels
        )
        self._checked = classified_lines

    def where(self, condition: Column) -> Backlog:
        return _ClassifiedBacklog(
            self._checked.filter(condition), super().where(condition)
        )

    def of_days(self, days: Collection[date]) -> Backlog:
        subset = super().of_days(days)
        if "_entry_dates" in vars(self):
            subset._entry_dates = self._entry_dates.filter(
                F.col("export_date").isin(list(days))
            )
        return subset

    @cached_property
    def clocks(self) -> ReferenceDates:
        return ReferenceDates.of(
            compute_reference_dates(
                self._entry_dates.dropna(subset="created_on")
            ).collect()
        )

    @cached_property
    def rejected(self) -> DataFrame:
        invalid_lines = self._checked.filter(~F.col("_is_clean"))
        return get_rejected_lines(
            invalid_lines.select(*map(named, self.raw_lines.columns)), self.rules
        )

    @cached_property
    def lines(self) -> DataFrame:
        valid_lines = self._checked.filter("_is_clean").drop("_is_clean", "_digest")
        return filter_and_key_orders(with_typed_dates(valid_lines), self.rules)

    @cached_property
    def _entry_dates(self) -> DataFrame:
        """Lines pre-aggregated by export and creation date.

        This yields the same reference dates, fingerprints and last arrival as the full lines. Rejected lines
        don't affect the reference dates, so each export's are grouped into one row with a null date.
        """
        created_on = F.when(F.col("_is_clean"), F.col("created_on")).alias("created_on")
        grouped_lines = with_typed_dates(self._checked).groupBy(
            "export_date", created_on
        )
        return materialize(
            grouped_lines.agg(
                F.max("confirmed_date").alias("confirmed_date"),
                F.min(F.when(is_confirmed(), F.col("delivery_quantity"))).alias(
                    "delivery_quantity"
                ),
                F.max("received_at").alias("received_at"),
                aggregate_digests(F.col("_digest")).alias("_digest"),
            )
        )

    def _line_digests(self) -> DataFrame:
        return self._checked.select("export_date", "_digest")

    def _line_arrivals(self) -> DataFrame:
        return self._entry_dates.select("export_date", "received_at", "_digest")
