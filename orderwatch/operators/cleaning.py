"""Validate raw rows and split them into clean rows and rejected rows with a rejection reason."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.functions.cells import column_name_text, is_filled, join_matching_names
from orderwatch.functions.dates import NO_DATE, parse_date
from orderwatch.operators.partitioning import repartition_if_few_splits
from orderwatch.rules import DEFAULT_RULES, Rules
from orderwatch.schemas import DATE_COLUMNS

# Maps each column name to a condition that is true when the column fails validation.
ValidationChecks = Mapping[str, Column]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Turn headers such as 'Sold-To Party' into column names such as ``sold_to_party``."""
    return df.toDF(*map(column_name_text, df.columns))


def blank_cell_checks(df: DataFrame) -> ValidationChecks:
    return {field.name: ~is_filled(field) for field in df.schema}


def invalid_date_checks(
    parsed_dates: Mapping[str, Column] | None = None,
) -> ValidationChecks:
    """Return checks that flag unparseable dates. Only ``confirmed_date`` may be '#'."""
    checks = {
        name: parsed_date.isNull()
        for name, parsed_date in (parsed_dates or _date_parse_expressions()).items()
    }
    checks["confirmed_date"] &= F.col("confirmed_date") != NO_DATE
    return checks


def category_mismatch_checks(rules: Rules) -> ValidationChecks:
    return {"sd_document_category": F.col("sd_document_category") != rules.category}


def is_complete(df: DataFrame) -> Column:
    """Return a condition that is true when no column is null, NaN or infinite, including columns no report uses."""
    return reduce(operator.and_, map(is_filled, df.schema))


def filter_complete_rows(df: DataFrame) -> DataFrame:
    return df.filter(is_complete(df))


def parse_order_lines(raw: DataFrame) -> DataFrame:
    """Return complete order lines of any category with valid, parsed dates. A '#' ``confirmed_date`` becomes null."""
    return _parse_and_filter_dates(filter_complete_rows(raw))


def item_index() -> Column:
    return F.concat("sales_document", F.lit("_"), "sales_document_item")


def filter_and_key_orders(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter lines to the configured document category and add their two composite keys."""
    keys = {
        "item_index": item_index(),
        "so_mat_index": F.concat("sales_document", F.lit("_"), "material"),
    }
    return lines.filter(F.col("sd_document_category") == rules.category).withColumns(
        keys
    )


def clean_lines(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the valid lines for the order book, with typed dates and keys. Also supports streaming DataFrames."""
    return _parse_and_filter_dates(
        repartition_if_few_splits(
            filter_and_key_orders(filter_complete_rows(raw), rules), "item_index"
        )
    )


def classify_lines(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add parsed dates as ``_<name>`` columns and an ``_is_clean`` flag for the lines that ``clean_lines`` keeps."""
    is_clean = (
        is_complete(raw)
        & ~_any_check_fails(invalid_date_checks(_parsed_date_columns()))
        & ~_any_check_fails(category_mismatch_checks(rules))
    )
    return _with_parsed_dates(
        repartition_if_few_splits(raw, "sales_document")
    ).withColumn("_is_clean", is_clean)


def with_typed_dates(lines: DataFrame) -> DataFrame:
    """Replace the string date columns with their parsed ``_<name>`` counterparts."""
    return lines.withColumns(_parsed_date_columns()).drop(
        *_parsed_date_columns().values()
    )


def get_rejected_lines(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the raw lines that ``clean_lines`` drops, in the format of ``get_invalid_rows``."""
    return get_invalid_rows(
        raw,
        blank_cell=blank_cell_checks(raw),
        bad_date=invalid_date_checks(),
        not_an_order=category_mismatch_checks(rules),
    )


def get_incomplete_rows(raw: DataFrame) -> DataFrame:
    """Return the rows that ``filter_complete_rows`` drops, in the format of ``get_invalid_rows``."""
    return get_invalid_rows(raw, blank_cell=blank_cell_checks(raw))


def get_invalid_rows(df: DataFrame, **checks_by_reason: ValidationChecks) -> DataFrame:
    """Return the rows that fail validation, with the first applicable ``reason`` and its ``bad_columns``."""
    first_reason = F.coalesce(
        *[
            F.when(_any_check_fails(checks), reason)
            for reason, checks in checks_by_reason.items()
        ]
    )
    bad_column_exprs = [
        F.when(
            F.col("reason") == reason, join_matching_names(dict(sorted(checks.items())))
        )
        for reason, checks in checks_by_reason.items()
    ]
    invalid_df = _with_columns_evaluated_once(df, {"reason": first_reason}).filter(
        F.col("reason").isNotNull()
    )
    return invalid_df.withColumn("bad_columns", F.coalesce(*bad_column_exprs))


def _any_check_fails(checks: ValidationChecks) -> Column:
    return reduce(operator.or_, checks.values())


def _date_parse_expressions() -> dict[str, Column]:
    return {name: parse_date(F.col(name)) for name in DATE_COLUMNS}


def _parsed_date_columns() -> dict[str, Column]:
    return {name: F.col(f"_{name}") for name in DATE_COLUMNS}


def _with_parsed_dates(lines: DataFrame) -> DataFrame:
    return _with_columns_evaluated_once(
        lines,
        {
            f"_{name}": parsed_date
            for name, parsed_date in _date_parse_expressions().items()
        },
    )


def _parse_and_filter_dates(lines: DataFrame) -> DataFrame:
    return with_typed_dates(
        _with_parsed_dates(lines).filter(
            ~_any_check_fails(invalid_date_checks(_parsed_date_columns()))
        )
    )


def _with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns through a single-row generator so that they are evaluated only once.

    With a plain projection, Spark would inline the expression into every downstream filter that references it.
    Filters on the other columns are still pushed down to the scan.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )
