"""Tests for conversation repair. All chat turns are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from functools import cache
from hashlib import sha256
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from orderwatch.llm import derivations
from orderwatch.llm.conversation_repair import (
    compute_conversation_edits,
    build_repair_report,
    build_repaired_turns,
)
from tests.llm.corpus import EDGE_CASE_TEXTS

SCHEMA = "conv_id long, turn long, role string, text string"
WHITESPACE = " \t\n\x0b\x0c\r"
ROLES = ("user", "assistant")


def find_min_cost_repair(rows):
    """Return the cost, audit string and rows of the cheapest repair of ``(role, text, fault)`` rows by brute force."""

    @cache
    def search(index, role_initials, inserts_left):
        if not re.fullmatch("s?(ua)*u?", role_initials):
            return None
        role_initials = re.sub("^s?(ua)+", "ua", role_initials)
        choices = [
            (2, "I", [(role, "")], index, inserts_left - 1)
            for role in ROLES
            if inserts_left
        ]
        if index < len(rows):
            role, text, fault = rows[index]
            choices.append((3, "D", [], index + 1, 3))
            if fault in (None, "truncated"):
                role_edits = [
                    (0, "K", role),
                    *((2, "R", new_role) for new_role in ROLES),
                ]
                choices += [
                    (cost + bool(fault), edit, [(new_role, text)], index + 1, 3)
                    for cost, edit, new_role in role_edits
                ]
        repairs = (
            [(0, "", [])]
            if index == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials)
            else []
        )
        for cost, edit, emitted, next_index, next_inserts_left in choices:
            if tail := search(
                next_index,
                role_initials + "".join(role[:1] or "?" for role, _ in emitted),
                next_inserts_left,
            ):
                repairs.append((cost + tail[0], edit + tail[1], emitted + tail[2]))
        return min(repairs, default=None)

    return search(0, "", 3)


def compute_expected_repair(turns):
    """Return the report values (excluding the ID) and repaired rows for one conversation's ``(turn, role, text)``."""
    rows = []
    for _, _, role, text in sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in turns
    ):
        last_char = text.rstrip(WHITESPACE)[-1:]
        seen = [row[:2] for row in rows]
        faults = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        rows.append((role, text, next((name for name in faults if faults[name]), None)))
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = [
        sum(row[2] == name for row in rows)
        for name in ("blank", "duplicate", "truncated")
    ]
    illegal_transitions = sum(
        prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(rows)
    )
    cost, audit, repaired = find_min_cost_repair(rows)
    digest = sha256(
        "\n".join(f"{role}:{text}" for role, text in repaired).encode()
    ).hexdigest()
    return (gaps, *fault_counts, illegal_transitions, cost, audit, digest), repaired


def generate_messy_turns(lengths):
    rng = random.Random(3)
    roles = ["user", "assistant"] * 5 + [
        "system",
        "system",
        "User",
        "agent",
        "tool",
        "",
        None,
    ]
    for conv_id, length in zip([None, *range(len(lengths))], lengths):
        for index in range(length):
            edge_cases = [
                f"Cut {index}",
                "Again!",
                "Why? \n",
                "a.\x85",
                *EDGE_CASE_TEXTS[:4],
            ]
            text = rng.choice([f"Text {index}."] * 6 + edge_cases)
            turn = rng.choice([index] * 8 + [None, index // 2, index + 7])
            yield conv_id, turn, rng.choice([ROLES[index % 2], rng.choice(roles)]), text


def test_min_cost_path_matches_brute_force_for_all_short_sequences():
    rows = {
        symbol: (symbol.lower(), "", "truncated" if symbol.isupper() else None)
        for symbol in "suaoSUA"
    }
    rows[derivations.UNUSABLE] = ("user", "", "blank")
    for sequence in (
        sequence for length in range(5) for sequence in product(rows, repeat=length)
    ):
        steps = "".join(sequence) + derivations.END
        path = derivations.find_min_cost_path(
            derivations.row_edits(steps), len(steps), derivations.START, derivations.END
        )
        actual = sum(edit[2] for edit in path), "".join(edit[1] for edit in path)
        assert actual == find_min_cost_repair([rows[symbol] for symbol in sequence])[:2]


@pytest.mark.parametrize("block_rows", [3, 1024])
def test_repair_matches_reference_regardless_of_block_size(spark, block_rows):
    turns = [
        *generate_messy_turns([12, 80, 28, 27, *[1, 2, 3, 4, 5, 6, 7, 9] * 25]),
        *[(-1, 4, "user", "Same.")] * 50,
    ]
    turns += [
        (-2, index, ROLES[index % 2], text)
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    turns_by_conv = defaultdict(list)
    for conv_id, *turn in turns:
        turns_by_conv[conv_id].append(turn)
    expected = {
        conv_id: compute_expected_repair(rows)
        for conv_id, rows in turns_by_conv.items()
    }

    edits_df = compute_conversation_edits(
        spark.createDataFrame(turns, SCHEMA).repartition(3), block_rows
    )
    report = build_repair_report(edits_df).collect()
    assert len(report) == len(expected)
    assert {row[0]: row[1:] for row in report} == {
        key: columns for key, (columns, _) in expected.items()
    }
    expected_turns = [
        (key, index, *row)
        for key, (_, rows) in expected.items()
        for index, row in enumerate(rows)
    ]
    assert sorted(
        map(str, map(tuple, build_repaired_turns(edits_df).collect()))
    ) == sorted(map(str, expected_turns))
    assert (
        max(
            sum(edit.edit != "I" for edit in block.edits)
            for block in edits_df.collect()
        )
        <= block_rows
    )


def test_repair_handles_cost_tie_and_column_name_collisions(spark):
    """Inserting a user turn and keeping the truncated answer costs 3, the same as deleting it; D sorts before I."""
    turns = [
        (0, "system", "Be brief."),
        (1, "assistant", "Hello"),
        (4, "user", "Why?"),
        (5, "user", "Why?"),
    ]
    extra_columns = {
        name: F.lit(name)
        for name in ("conversation", "block", "blocks", "rows", "edit", "cost", "steps")
    }
    edits_df = compute_conversation_edits(
        spark.createDataFrame([(7, *turn) for turn in turns], SCHEMA).withColumns(
            extra_columns
        )
    )
    assert edits_df.select(F.inline("edits")).select(
        "edit", "cost", "new_role", "fault", "illegal", "gap"
    ).collect() == [
        ("K", 0, "system", None, False, 0),
        ("D", 3, None, "truncated", True, 0),
        ("K", 0, "user", None, False, 2),
        ("D", 3, None, "duplicate", True, 0),
        ("I", 2, "assistant", None, False, 0),
    ]


def test_short_conversations_use_one_shuffle_and_empty_input_returns_no_rows(spark):
    report_df = build_repair_report(
        compute_conversation_edits(
            spark.createDataFrame(list(generate_messy_turns([5, 5])), SCHEMA)
        )
    )
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange.*\n(?!.*<empty>)", plan)) == 1
    edits_df = compute_conversation_edits(spark.createDataFrame([], SCHEMA))
    assert (
        edits_df.collect()
        == build_repair_report(edits_df).collect()
        == build_repaired_turns(edits_df).collect()
        == []
    )
