"""Build and parse promise tokens and trails.

A token encodes one order line's delivery promise: its date, confirmed quantity and the item's open quantity,
e.g. ``2024.01.18_4/10``. A trail is a line's token history across snapshots, newest first, e.g.
``2023.12.15=2024.01.18_4/10;2023.12.08=2024.01.11_4/10``. Trails are stored as strings, so a run can extend
and compare them without parsing and the history schema never changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderwatch.functions.dates import (
    VALID_DATE_PATTERN,
    parse_validated_date,
    format_date,
)

_MAX_BIGINT_DIGITS = str(2**63 - 1)
# A number with as many digits as the maximum bigint is below it if the first differing digit is smaller.
_BELOW_MAX_BIGINT_PATTERN = "|".join(
    f"{_MAX_BIGINT_DIGITS[:i]}[0-{int(digit) - 1}][0-9]{{{len(_MAX_BIGINT_DIGITS) - i - 1}}}"
    for i, digit in enumerate(_MAX_BIGINT_DIGITS)
    if digit != "0"
)
_BIGINT_PATTERN = f"(?:0|-?(?!0)(?:[0-9]{{1,18}}|{_BELOW_MAX_BIGINT_PATTERN}|{_MAX_BIGINT_DIGITS})|{-(2**63)})"


def build_line_token() -> Column:
    """The token of a row's ``confirmed_date``, ``confirmed_quantity`` and ``open_qty``."""
    return F.concat(
        format_date(F.col("confirmed_date")),
        F.lit("_"),
        F.col("confirmed_quantity").cast("string"),
        F.lit("/"),
        F.col("open_qty").cast("string"),
    )


def parse_token_fields(token: Column) -> dict[str, Column]:
    """Parse a token already validated by ``is_token`` into its three typed fields."""
    quantities = F.substring_index(token, "_", -1)
    return {
        "confirmed_date": parse_validated_date(F.substring_index(token, "_", 1)),
        "confirmed_quantity": F.substring_index(quantities, "/", 1).try_cast("bigint"),
        "open_qty": F.substring_index(quantities, "/", -1).try_cast("bigint"),
    }


def is_token(text: Column) -> Column:
    """Check whether the text is a valid token in the exact format produced by ``build_line_token``."""
    return text.isNotNull() & text.rlike(
        rf"^{VALID_DATE_PATTERN}_{_BIGINT_PATTERN}/{_BIGINT_PATTERN}\z"
    )


def build_trail_entry(snapshot_date: Column, token: Column) -> Column:
    """Build a ``date=token`` trail entry, returning null if the token is null."""
    return F.concat(format_date(snapshot_date), F.lit("="), token)


def prepend_trail_entry(entry: Column, trail: Column) -> Column:
    """Prepend an entry to a trail, which may be empty or null."""
    return F.concat_ws(";", entry, F.when(trail != "", trail))


def trail_tokens(trail: Column) -> Column:
    """Parse a trail into a map from snapshot date (yyyy.MM.dd) to token, returning null for an empty trail."""
    return F.when(trail != "", F.str_to_map(trail, F.lit(";"), F.lit("=")))
