"""Column expressions for export dates and the weekly delivery calendar."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exports write dates as yyyy.MM.dd and a missing promise as '#'; a snapshot is labelled by its date.
DATE_PATTERN = r"(?!0000)[0-9]{4}\.[0-9]{2}\.[0-9]{2}"
NO_DATE = "#"
LABEL_PREFIX = "Confirmation_"

_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])\.(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])\.(?:29|30)|(?:0[13578]|1[02])\.31"
_LEAP_YEAR_PATTERN = (
    "[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
)
# Matches only valid calendar dates, so strings can be validated without parsing them.
VALID_DATE_PATTERN = rf"(?!0000)(?:[0-9]{{4}}\.(?:{_MONTH_DAY_PATTERN})|(?:{_LEAP_YEAR_PATTERN})\.02\.29)"


def is_date(text: Column) -> Column:
    """Check whether the text is a valid calendar date in strict yyyy.MM.dd format."""
    return text.isNotNull() & text.rlike(rf"^{VALID_DATE_PATTERN}\z")


def parse_validated_date(text: Column) -> Column:
    """Parse text already validated by ``is_date``, returning null for '#'."""
    return F.when(
        text != NO_DATE, F.replace(text, F.lit("."), F.lit("-")).try_cast("date")
    )


def parse_date(text: Column) -> Column:
    """Parse unvalidated text, returning null unless it is a valid date in strict yyyy.MM.dd format."""
    return F.when(text.rlike(rf"^{DATE_PATTERN}\z"), parse_validated_date(text))


def format_date(day: Column) -> Column:
    """Format a date as yyyy.MM.dd, regardless of the session time zone."""
    return F.replace(day.cast("string"), F.lit("-"), F.lit("."))


def format_python_date(day: date) -> str:
    return day.isoformat().replace("-", ".")


def snapshot_label(day: Column) -> Column:
    return F.concat(F.lit(LABEL_PREFIX), format_date(day))


def parse_label_date(label: Column) -> Column:
    """Extract the date from a snapshot label normalized to a column name, returning null for any other name."""
    return F.when(
        label.startswith(LABEL_PREFIX.lower()),
        parse_date(F.substr(label, F.lit(len(LABEL_PREFIX) + 1))),
    )


def delivery_day(day: Column | str, weekday: Column | int) -> Column:
    """Return the first ``weekday`` (1 for Monday to 7 for Sunday) on or after ``day``."""
    return F.date_add(day, (weekday + 6 - F.weekday(day)) % 7)


def parse_lead_time_days(text: Column) -> Column:
    """Parse a standard lead time of one to four digits as a number of days, returning null for other text."""
    return F.when(text.rlike(r"^[0-9]{1,4}\z"), text.try_cast("int"))
