"""Business rules shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rules:
    """Settings for order filtering, the delivery schedule and the date range of the unconfirmed report.

    Attributes:
        category: The document category to keep (exact match).
        delivery_weekday: Day of the weekly delivery, from 1 for Monday to 7 for Sunday.
        horizon_days: Report items whose requested date is at most this many days from today.
        min_age_days: Report items that were created at least this many days ago.
        today: Reference date for horizons and the next delivery. Defaults to each export's own date.
        days_after_export: Days added to the export date to get the reference date when ``today`` is not set.
        extras_tell_apart: Whether lines that differ only in extra columns (those outside the export schema) are
            distinct promises. Otherwise they are deduplicated, keeping the greatest values.
    """

    category: str = "Order"
    delivery_weekday: int = 4
    horizon_days: int = 42
    min_age_days: int = 14
    today: date | None = None
    days_after_export: int = 0
    extras_tell_apart: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.delivery_weekday <= 7:
            raise ValueError(
                f"delivery_weekday must be from 1 to 7, not {self.delivery_weekday}"
            )

    def today_column(self) -> Column:
        return (
            F.date_add("export_date", self.days_after_export)
            if self.today is None
            else F.lit(self.today)
        )


DEFAULT_RULES = Rules()
