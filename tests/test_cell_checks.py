"""Test that valid cells are checked cheaply and that the checks agree with full parsing."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderwatch.functions.dates import is_date, parse_date
from orderwatch.functions.tokens import is_token
from tests.builders import values


def get_optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_is_date_accepts_only_valid_calendar_dates(spark):
    leap_days_df = spark.range(10_000).selectExpr(
        "format_string('%04d.02.29', id) AS text"
    )
    all_days_expr = (
        "format_string('%d.%02d.%02d', 2023 + id DIV 10000, id DIV 100 % 100, id % 100)"
    )
    candidates_df = leap_days_df.union(spark.range(20_000).selectExpr(all_days_expr))
    text_col = F.col("text")
    counts_df = candidates_df.groupBy(
        is_date(text_col).alias("checked"),
        parse_date(text_col).isNotNull().alias("parsed"),
    ).count()
    valid_count = 2424 + 365 + 366
    assert values(counts_df, "checked", "parsed", "count") == [
        (False, False, 30_000 - valid_count),
        (True, True, valid_count),
    ]


def test_is_token_checks_int64_range_without_casting(spark):
    offsets = [0, *(sign * 10**power for sign in (1, -1) for power in range(20))]
    numbers = [
        boundary + offset
        for boundary in (0, 10**18, 2**63 - 1, -(2**63))
        for offset in offsets
    ]
    cases = [
        (f"2024.02.29_{number}/{number}", -(2**63) <= number < 2**63)
        for number in numbers
    ] + [(None, False)]
    result_df = spark.createDataFrame(cases, "text string, fits boolean").withColumn(
        "accepted", is_token(F.col("text"))
    )
    assert set(values(result_df, "fits", "accepted")) == {(False, False), (True, True)}
    assert "cast(" not in get_optimized_plan(result_df)
