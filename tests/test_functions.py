from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from orderwatch import Rules
from orderwatch.functions import cells, dates, tokens


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = spark.range(1).select(
        F.explode(F.lit(list(inputs)).cast(f"array<{data_type}>")).alias("value")
    )
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    valid = {
        "2024.02.29": date(2024, 2, 29),
        "0001.01.01": date.min,
        "9999.12.31": date.max,
    }
    invalid = [
        "2023.02.29",
        "2024.1.4",
        " 2024.01.11",
        "2024.01.11\n",
        "2024-01-18",
        "0000.01.01",
        "２０２４.01.01",
        "#",
        "",
    ]
    invalid += [
        "2024.01.1 ",
        "2024.01.1T",
        "+024.01.01",
        "-024.01.01",
        "2024.1 .01",
        "2024.01-18",
        "02024.1.18",
        None,
    ]
    assert evaluate(spark, dates.parse_date, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_date_formatting_is_independent_of_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "Pacific/Apia"})
    date_skipped_in_apia = "2011-12-30"
    assert evaluate(
        spark, dates.snapshot_label, [date_skipped_in_apia, None], "date"
    ) == ["Confirmation_2011.12.30", None]


@pytest.mark.parametrize("weekday", range(1, 8))
def test_next_delivery_date_is_first_matching_weekday_on_or_after_date(spark, weekday):
    days = [
        start + timedelta(offset)
        for start in (date(1969, 12, 25), date(2024, 2, 23))
        for offset in range(10)
    ]
    delivery_dates = evaluate(
        spark, lambda day: dates.delivery_day(day, weekday), days, "date"
    )
    assert {delivery.isoweekday() for delivery in delivery_dates} == {weekday}
    assert all(
        0 <= (delivery - day).days <= 6 for day, delivery in zip(days, delivery_dates)
    )


def test_rules_reject_invalid_weekday():
    with pytest.raises(ValueError, match="delivery_weekday"):
        Rules(delivery_weekday=0)


def test_header_normalization_matches_in_spark_and_python(spark):
    expected_names = {
        " Sold-To  Party text ": "sold_to_party_text",
        "\N{NO-BREAK SPACE}MRP\r\n\N{IDEOGRAPHIC SPACE}Controller\x85": "mrp_controller",
        "Über - Größe": "Über___größe",
        "a\N{ZERO WIDTH SPACE}b": "a\N{ZERO WIDTH SPACE}b",
    }
    assert evaluate(spark, cells.column_name, [*expected_names, " \t", None]) == [
        *expected_names.values(),
        None,
        None,
    ]
    assert list(map(cells.column_name_text, expected_names)) == list(
        expected_names.values()
    )


def test_whole_number_accepts_only_plain_64_bit_integers(spark):
    valid = {"4": 4, "4.00": 4, "-0": 0, "0" * 30 + "7": 7, str(-(2**63)): -(2**63)}
    invalid = ["2.5", "4.", ".0", "+4", " 4", "4\n", "1e3", str(2**63), ""]
    assert evaluate(spark, cells.whole_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_only_canonical_tokens_are_valid_and_round_trip(spark):
    valid = ["2024.01.18_4/10", "2024.01.18_0/-3", f"2024.01.18_{-(2**63)}/{2**63 - 1}"]
    invalid = [
        "2024.01.18_04/10",
        "2024.01.18_-0/1",
        "2024.02.30_4/10",
        "2024.01.18_4/10 ",
    ]
    invalid += [f"2024.01.18_{2**63}/1", "#_0/5"]
    assert evaluate(spark, tokens.is_token, valid + invalid) == [True] * len(valid) + [
        False
    ] * len(invalid)

    tokens_df = spark.createDataFrame([(token,) for token in valid], "text string")
    round_trip_df = tokens_df.withColumns(
        tokens.parse_token_fields(F.col("text"))
    ).select(tokens.build_line_token())
    assert [token for (token,) in round_trip_df.collect()] == valid


def test_trail_entries_are_prepended_and_parsed_into_map_by_date(spark):
    entry = tokens.build_trail_entry(F.lit(date(2024, 1, 5)), F.lit("new"))
    trails = evaluate(
        spark,
        lambda trail: tokens.prepend_trail_entry(entry, trail),
        [None, "", "2023.12.15=old"],
    )
    assert trails == [
        "2024.01.05=new",
        "2024.01.05=new",
        "2024.01.05=new;2023.12.15=old",
    ]
    assert evaluate(spark, tokens.trail_tokens, [trails[2], ""]) == [
        {"2024.01.05": "new", "2023.12.15": "old"},
        None,
    ]
