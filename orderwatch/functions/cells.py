"""Validation and conversion helpers for cell values and header names."""

from __future__ import annotations

import re
import string
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

# Column metadata key listing the dates of the exports that don't have the column.
ABSENT_FROM = "absent_from"

# Unicode White_Space characters. Java matches the named property much faster than an explicit character class.
_JAVA_WHITESPACE_PATTERN = r"\p{IsWhite_Space}+"
_WHITESPACE_PATTERN = (
    r"[\t-\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
)
_HEADER_CHARACTERS = " -" + string.ascii_uppercase
_NAME_CHARACTERS = "__" + string.ascii_lowercase


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def column_name(header: Column) -> Column:
    """A header cell as a column name, or null if nothing is left: ' Sold-To  Party ' gives 'sold_to_party'."""
    trimmed = F.trim(F.regexp_replace(header, _JAVA_WHITESPACE_PATTERN, " "))
    return F.when(
        trimmed != "", F.translate(trimmed, _HEADER_CHARACTERS, _NAME_CHARACTERS)
    )


def column_name_text(header: str) -> str:
    """Apply the ``column_name`` normalization to a Python string, for headers that are already part of a schema."""
    trimmed = re.sub(_WHITESPACE_PATTERN, " ", header).strip(" ")
    return trimmed.translate(str.maketrans(_HEADER_CHARACTERS, _NAME_CHARACTERS))


def ascii_upper(text: Column) -> Column:
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def is_finite(value: Column) -> Column:
    """Check that the value is neither infinite nor NaN. Spark orders NaN above infinity, so one comparison suffices."""
    return F.abs(value) < float("inf")


def is_filled(field: StructField) -> Column:
    """Check that the column is not null, NaN or infinite.

    Empty strings count as values, and rows from exports that don't have the column always pass.
    """
    value = named(field.name)
    is_floating = isinstance(field.dataType, (DoubleType, FloatType))
    has_value = (
        value.isNotNull() & is_finite(value) if is_floating else value.isNotNull()
    )
    if absent_dates := field.metadata.get(ABSENT_FROM):
        return has_value | F.col("export_date").isin(
            list(map(date.fromisoformat, absent_dates))
        )
    return has_value


def is_decimal(text: Column) -> Column:
    """Check whether the text is a plain decimal: an optional minus sign, digits and an optional fractional part."""
    return text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z")


def whole_number(text: Column) -> Column:
    """Parse an integer-valued decimal such as '4.0' as a bigint, returning null for other text or on overflow."""
    return F.when(
        text.rlike(r"^-?[0-9]+(\.0+)?\z"),
        F.substring_index(text, ".", 1).try_cast("bigint"),
    )


def join_matching_names(
    conditions: Mapping[str, Column], separator: str = ","
) -> Column:
    """Concatenate the names whose condition is true, in the given order. Return an empty string if none match."""
    return F.concat_ws(
        separator, *[F.when(condition, name) for name, condition in conditions.items()]
    )
