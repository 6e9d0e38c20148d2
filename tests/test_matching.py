from __future__ import annotations

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from orderwatch.operators.matching import (
    SKEW_PAIR_THRESHOLD,
    explain_pairs,
    match_pairs,
    get_unmatched_lines,
)
from tests import by_hand
from tests.builders import assert_same_rows, to_dicts, values

LINES_SCHEMA = (
    "item string, token string, confirmed_quantity bigint, open_qty bigint, variant int"
)
PREVIOUS_SCHEMA = (
    "item string, previous_token string, previous_quantity bigint, trail int"
)

# Each case is (previous tokens, current tokens, expected matches formatted as current<previous).
CASES = {
    "unchanged": ("a_10/10", "a_10/10", "a_10/10<a_10/10"),
    "moved": ("a_10/10", "b_10/10", "b_10/10<a_10/10"),
    "new and fully confirmed": ("", "a_4/10 b_6/10", "a_4/10< b_6/10<"),
    "one of two lines moves": (
        "a_4/10 b_6/10",
        "a_4/10 c_6/10",
        "a_4/10<a_4/10 c_6/10<b_6/10",
    ),
    "both move and quantity decides": (
        "a_4/10 b_6/10",
        "c_4/10 d_6/10",
        "c_4/10<a_4/10 d_6/10<b_6/10",
    ),
    "ties all stay": (
        "a_5/10 b_5/10",
        "c_5/10 d_5/10",
        "c_5/10<a_5/10 c_5/10<b_5/10 d_5/10<a_5/10 d_5/10<b_5/10",
    ),
    "an added line is hidden": ("a_4/10", "a_4/10 c_6/10", "a_4/10<a_4/10"),
    "new and partly confirmed": ("", "a_3/10 b_5/10", "a_3/10<"),
    "only the open quantity changes": ("a_6/10", "a_6/6", "a_6/6<a_6/10"),
    "a split that adds up": (
        "a_10/10",
        "a_4/10 c_6/10",
        "a_4/10<a_10/10 c_6/10<a_10/10",
    ),
    "a cut is hidden": ("a_4/10 b_6/10", "a_4/10 b_5/10", "a_4/10<a_4/10"),
    "two lines merge": ("a_4/10 b_6/10", "c_10/10", "c_10/10<b_6/10"),
    "equal lines count once": ("", "a_5/10 a_5/10", "a_5/10<"),
}


def quantities(token):
    return (
        [int(part) for part in re.split("[_/]", token)[1:]] if token else [None, None]
    )


@pytest.mark.parametrize("crowded_pairs", [SKEW_PAIR_THRESHOLD, 0])
def test_match_pairs_on_example_cases(spark, crowded_pairs):
    lines = [
        (case, token, *quantities(token), 0)
        for case, (_, current, _) in CASES.items()
        for token in current.split()
    ]
    previous_rows = [
        (case, token, quantities(token)[0], 0)
        for case, (previous, _, _) in CASES.items()
        for token in previous.split()
    ]
    input_dfs = spark.createDataFrame(lines, LINES_SCHEMA), spark.createDataFrame(
        previous_rows, PREVIOUS_SCHEMA
    )
    matches = by_hand.group_by(
        to_dicts(match_pairs(*input_dfs, ["item"], crowded_pairs=crowded_pairs)), "item"
    )
    actual = {
        case: sorted(
            f"{pair['token']}<{pair['previous_token'] or ''}" for pair in matches[case]
        )
        for case in matches
    }
    assert actual == {
        case: expected.split() for case, (_, _, expected) in CASES.items()
    }


@pytest.fixture(scope="module")
def random_items(spark):
    """Return current and previous DataFrames for many small random items, plus each pair's reference outcome."""
    rng = Random(7)
    lines = []
    previous_rows = []
    expected = []

    def make_random_token():
        quantity = rng.choice([-2, 0, 1, 2, 2, 3, 4, 6, 6] * 5 + [2**63 - 1, -(2**63)])
        return f"{rng.choice('ab')}_{quantity}/{rng.choice([6, 6, 6, 8])}"

    for item in map(str, range(2000)):
        current = [
            (token, *quantities(token), rng.choice([0, 0, 1]))
            for token in [make_random_token() for _ in range(4)]
        ]
        previous = [
            (token, quantities(token)[0], rng.choice([0, 0, 1]))
            for token in [make_random_token(), make_random_token(), current[0][0], None]
        ]
        current, previous = rng.choices(current, k=rng.randint(0, 4)), rng.choices(
            previous, k=rng.randint(0, 4)
        )
        lines += [(item, *line) for line in current]
        previous_rows += [(item, *row) for row in previous]
        distinct_current = [
            dict(zip(["token", "confirmed_quantity", "open_qty", "variant"], line))
            for line in set(current)
        ]
        distinct_previous = [
            dict(zip(["token", "confirmed_quantity", "trail"], row))
            for row in set(previous)
        ]
        for line, row, outcome in (
            by_hand.classify_matches(distinct_current, distinct_previous)
            if current
            else []
        ):
            previous_fields = {
                "previous_token": row.get("token"),
                "previous_quantity": row.get("confirmed_quantity"),
            }
            expected.append(
                {
                    "item": item,
                    **line,
                    **previous_fields,
                    "trail": row.get("trail"),
                    "outcome": outcome,
                }
            )
    return (
        spark.createDataFrame(lines, LINES_SCHEMA),
        spark.createDataFrame(previous_rows, PREVIOUS_SCHEMA),
        expected,
    )


@pytest.mark.parametrize("crowded_pairs", [SKEW_PAIR_THRESHOLD, 4, 0])
def test_matches_are_independent_of_skew_threshold(random_items, crowded_pairs):
    lines_df, previous_df, expected = random_items
    matched_df = match_pairs(
        lines_df, previous_df, ["item"], crowded_pairs=crowded_pairs
    ).withColumn("outcome", F.lit("kept"))
    assert_same_rows(
        matched_df, [pair for pair in expected if pair["outcome"] == "kept"]
    )


@pytest.mark.parametrize("crowded_pairs", [SKEW_PAIR_THRESHOLD, 0])
def test_explain_pairs_returns_outcome_for_every_pair(random_items, crowded_pairs):
    lines_df, previous_df, expected = random_items
    assert_same_rows(
        explain_pairs(lines_df, previous_df, ["item"], crowded_pairs), expected
    )


@pytest.mark.parametrize("crowded_pairs", [SKEW_PAIR_THRESHOLD, 0])
def test_get_unmatched_lines_returns_lines_without_kept_pair(
    random_items, crowded_pairs
):
    lines_df, previous_df, expected = random_items
    pairs_by_line = by_hand.group_by(expected, "item", "token", "variant")
    outcomes_by_line = {
        key: set(values(pairs, "outcome")) for key, pairs in pairs_by_line.items()
    }
    expected_unmatched = sorted(
        (*key, min(outcomes))
        for key, outcomes in outcomes_by_line.items()
        if "kept" not in outcomes
    )
    unmatched_df = get_unmatched_lines(lines_df, previous_df, ["item"], crowded_pairs)
    assert (
        values(unmatched_df, "item", "token", "variant", "reason") == expected_unmatched
    )


def test_deduplication_ignores_passthrough_columns(spark):
    lines_df = spark.createDataFrame(
        [("1", "a_5/5", 5, 5, 1), ("1", "a_5/5", 5, 5, 2)], LINES_SCHEMA
    )
    matched_df = match_pairs(
        lines_df,
        spark.createDataFrame([], PREVIOUS_SCHEMA),
        ["item"],
        carried=["variant"],
    )
    assert values(matched_df, "variant") == [2]


def test_matches_skewed_item_with_billions_of_candidate_pairs(spark):
    num_rows = 100_000
    base_df = spark.range(num_rows).withColumn("item", F.lit("huge"))
    lines_df = base_df.selectExpr(
        "item", "concat('b_', id) token", "id * 10 confirmed_quantity", "1L open_qty"
    )
    previous_df = base_df.selectExpr(
        "item", "concat('a_', id) previous_token", "id * 10 + 1 previous_quantity"
    )
    gaps_df = match_pairs(lines_df, previous_df, ["item"]).selectExpr(
        "previous_quantity - confirmed_quantity AS gap"
    )
    assert values(gaps_df.groupBy("gap").count(), "gap", "count") == [(1, num_rows)]
