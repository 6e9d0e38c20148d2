"""Repair chat transcripts into the training format: an optional system turn, then alternating user/assistant turns.

Spark sorts the rows, detects faults and applies the edits. Python receives only a block's signature (one character
per row), from which ``derivations`` computes the edits. A multi-block conversation is distributed across tasks: each
block is summarized by its minimum-cost state transitions, these determine the boundary states, and each block is then
repaired between its entry and exit states. The result is identical to repairing the conversation as a single block.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from orderwatch.llm import derivations
from orderwatch.llm.derivations import END, OTHER_ROLE, START, UNUSABLE, Item
from orderwatch.llm.texts import limit_arrow_batch_size, sanitize_text
from orderwatch.operators.partitioning import skew_join
from orderwatch.operators.running import with_running_aggregates
from orderwatch.storage.scratch import ScratchDir

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_BLOCK_KEY = ["conversation", "block", "blocks"]
_STATE_FIELDS = {"entry": pa.string(), "exit": pa.string()}
_EDIT_PATH_TYPE = pa.list_(
    pa.struct(
        {"place": pa.int32(), "edit": pa.string(), "cost": pa.int64(), **_STATE_FIELDS}
    )
)
_TRANSITIONS_TYPE = pa.list_(
    pa.struct({**_STATE_FIELDS, "cost": pa.int64(), "rank": pa.string()})
)

_EditGenerator = Callable[[Sequence], Iterable[Item]]


def compute_conversation_edits(turns: DataFrame, block_rows: int = 1024) -> DataFrame:
    """Compute the minimum-cost edits that make each conversation's role initials match ``(s?(ua)+)?``.

    ``turns`` has ``conv_id``, an integer ``turn``, ``role`` and ``text``. The result has one row per ``block``, with
    its ordered ``edits`` and the conversation's block count in ``blocks`` (usually 1). Every input row gets an
    ``edit``: K keeps it, R relabels it with ``new_role`` (user or assistant), and D deletes it. I inserts a row with
    empty text. See ``derivations`` for costs; ties are broken by the lexicographic order of the edit codes.

    A row's ``fault`` is the first match among 'blank' (only ASCII whitespace), 'duplicate' (same role and text as an
    earlier row) and 'truncated' (not ending in ``.!?``). Blank and duplicate rows must be deleted. ``illegal`` flags
    an invalid role transition from the previous row, and ``gap`` counts the turn numbers missing between the two.

    Rows are ordered by turn (nulls first), role and text. A null role or text is treated as empty, and rows with a
    null id form one conversation. Repeated rows count as duplicates. Other columns are dropped, and empty input
    returns no rows. ``block_rows`` caps the rows per conversation that a task holds at once and never affects the
    result.
    """
    if block_rows < 2:
        raise ValueError("a block must hold at least two rows")
    scratch = ScratchDir(turns.sparkSession)
    text_cols = [sanitize_text(name).alias(name) for name in ("role", "text")]
    rows = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long"),
        *text_cols,
    )
    block_counts = rows.groupBy("conversation").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    long_conversations = scratch.keep(block_counts.filter("blocks > 1"))
    if long_conversations.isEmpty():
        return _compute_block_edits(_build_single_blocks(rows))
    split_blocks = _split_into_blocks(
        skew_join(rows, long_conversations, ["conversation"]), block_rows, scratch
    )
    single_blocks = _build_single_blocks(
        skew_join(rows, long_conversations, ["conversation"], "left_anti")
    )
    return _compute_block_edits(single_blocks).unionByName(
        _compute_block_edits(
            _with_boundary_states(
                split_blocks, derivations.row_edits, block_rows, scratch
            )
        )
    )


def build_repaired_turns(blocks: DataFrame) -> DataFrame:
    """Apply the edits from ``compute_conversation_edits`` and renumber each conversation's turns from 0."""
    retained_edits = F.filter("edits", lambda edit: edit["edit"] != "D")
    blocks = blocks.select(
        F.struct("conv_id").alias("conversation"), "block", retained_edits.alias("kept")
    )
    running_counts = with_running_aggregates(
        blocks, ["conversation"], ["block"], sums={"so_far": F.size("kept")}
    )
    rows = running_counts.select(
        "conversation", F.expr("so_far - size(kept) AS earlier"), F.posexplode("kept")
    )
    return rows.selectExpr(
        "conversation.conv_id",
        "earlier + pos AS turn",
        "col.new_role AS role",
        "col.text",
    )


def build_repair_report(blocks: DataFrame) -> DataFrame:
    """Return one row per conversation with ``COUNT_COLUMNS``, its edit codes as ``audit``, and ``repaired_sha256``.

    The digest covers the repaired rows, formatted as ``role:text`` and joined by newlines. Hashing is sequential,
    so the blocks of a long conversation are streamed through a single task.
    """

    def sum_field(field: str) -> Column:
        return F.aggregate(
            F.col("edits")[field],
            F.lit(0).cast("long"),
            lambda acc, x: F.try_add(acc, x),
        )

    def count_matches(field: str, value: str | bool) -> Column:
        return F.size(F.filter("edits", lambda edit: edit[field] == value)).cast("long")

    lines = F.transform(
        "edits", lambda edit: F.concat(edit["new_role"], F.lit(":"), edit["text"])
    )
    blocks = blocks.select(
        "conv_id",
        "block",
        "blocks",
        sum_field("gap").alias("gaps"),
        *[
            count_matches("fault", name).alias(name)
            for name in ("blank", "duplicate", "truncated")
        ],
        count_matches("illegal", True).alias("illegal"),
        sum_field("cost").alias("cost"),
        F.array_join("edits.edit", "").alias("audit"),
        F.array_join(lines, "\n").alias("lines"),
    )
    single_blocks = blocks.filter("blocks = 1")
    single_blocks = single_blocks.select(
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        F.sha2("lines", 256).alias("repaired_sha256"),
    )
    split_blocks = (
        blocks.filter("blocks > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "block")
    )
    return single_blocks.union(
        limit_arrow_batch_size(split_blocks).mapInArrow(
            _merge_block_reports, single_blocks.schema.toNullable()
        )
    )


def _build_single_blocks(rows: DataFrame) -> DataFrame:
    """Collect each short conversation into a single block, using one shuffle."""
    rows = rows.withColumn("conv_id", F.col("conversation.conv_id")).repartition(
        "conv_id"
    )
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("conv_id", "role", "text").orderBy("turn")
        )
        > 1
    )
    blocks = (
        rows.withColumn("is_repeat", is_duplicate)
        .groupBy("conv_id")
        .agg(_collect_sorted_rows())
    )
    block_cols = {"block": F.lit(0).cast("long"), "blocks": F.lit(1).cast("long")}
    boundary_cols = {
        "before": F.lit(None).cast("struct<turn long, role string>"),
        "entry": F.lit(START),
        "exit": F.lit(END),
    }
    return blocks.withColumns(block_cols | boundary_cols).withColumn(
        "steps", _block_signature()
    )


def _split_into_blocks(
    rows: DataFrame, block_rows: int, scratch: ScratchDir
) -> DataFrame:
    """Split long conversations into blocks, each with the preceding row's turn and role in ``before``."""
    # A unique tiebreaker lets large groups of identical rows be spread across tasks.
    rows = scratch.keep(rows.withColumn("copy", F.monotonically_increasing_id()))
    rows = with_running_aggregates(
        rows,
        ["conversation"],
        ["turn", "role", "text", "copy"],
        sums={"number": F.lit(1)},
    )
    rows = scratch.keep(rows.withColumn("wording", F.sha2("text", 256)))
    dedup_keys = ["conversation", "role", "wording"]
    duplicates = (
        rows.groupBy(dedup_keys)
        .agg(F.min("number").alias("first"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    derived_cols = {
        "is_repeat": F.expr("(number > first) <=> true"),
        "block": F.expr(f"(number - 1) div {block_rows}"),
    }
    rows = skew_join(rows, duplicates, dedup_keys, "left").withColumns(derived_cols)
    blocks = scratch.keep(
        rows.groupBy(_BLOCK_KEY)
        .agg(_collect_sorted_rows())
        .withColumn("steps", _block_signature())
    )

    last_row = F.struct(
        *[F.element_at(f"rows.{name}", -1).alias(name) for name in ("turn", "role")]
    )
    previous_rows = blocks.select(
        "conversation",
        (F.col("block") + 1).alias("block"),
        "blocks",
        last_row.alias("before"),
    )
    return blocks.join(previous_rows, _BLOCK_KEY, "left").withColumn(
        "conv_id", F.col("conversation.conv_id")
    )


def _collect_sorted_rows() -> Column:
    text = F.col("text")
    fault = (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("is_repeat"), "duplicate")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*+\z"), "truncated")
    )
    row = F.struct("turn", "role", "text", "is_repeat", fault.alias("fault"))
    return F.sort_array(F.collect_list(row)).alias("rows")


def _role_initial(row: Column) -> Column:
    return F.substring(row["role"], 1, 1)


def _block_signature() -> Column:
    def encode_row(row: Column) -> Column:
        initial = F.when(
            _role_initial(row).isin("s", "u", "a"), _role_initial(row)
        ).otherwise(OTHER_ROLE)
        fault = row["fault"]
        return (
            F.when(fault.isNull(), initial)
            .when(fault == "truncated", F.upper(initial))
            .otherwise(UNUSABLE)
        )

    return F.concat_ws(
        "",
        F.transform("rows", encode_row),
        F.when(F.col("block") == F.col("blocks") - 1, END),
    )


def _with_boundary_states(
    blocks: DataFrame,
    generate_edits: _EditGenerator,
    group_size: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Add each block's ``entry`` and ``exit`` states along the minimum-cost repair path.

    Blocks are recursively grouped into parent blocks, one step per child, until each conversation has a single block.
    """
    split_blocks = blocks.filter("blocks > 1")
    if split_blocks.isEmpty():
        return blocks.withColumns({"entry": F.lit(START), "exit": F.lit(END)})

    @F.arrow_udf(from_arrow_type(_TRANSITIONS_TYPE))
    def compute_transitions(block_steps: pa.Array) -> pa.Array:
        transitions = [
            derivations.compute_block_transitions(generate_edits(steps), len(steps))
            for steps in block_steps.to_pylist()
        ]
        return pa.array(transitions, _TRANSITIONS_TYPE)

    parent_cols = {
        "block": F.expr(f"block div {group_size}"),
        "blocks": F.ceil(F.col("blocks") / group_size),
    }
    children = split_blocks.select(
        *_BLOCK_KEY,
        F.struct("block", compute_transitions("steps").alias("ways")).alias("member"),
    )
    sorted_children = F.sort_array(F.collect_list("member"))
    parents = (
        children.withColumns(parent_cols)
        .groupBy(_BLOCK_KEY)
        .agg(sorted_children["ways"].alias("steps"))
    )
    parents = _with_boundary_states(
        scratch.keep(parents), derivations.block_edits, group_size, scratch
    )
    states = parents.select(
        "conversation",
        "block",
        F.inline_outer(_best_edit_path(derivations.block_edits)),
    )
    states = states.selectExpr(
        "conversation", f"block * {group_size} + place AS block", "entry", "exit"
    )
    return blocks.join(scratch.keep(states), ["conversation", "block"], "left").fillna(
        {"entry": START, "exit": END}
    )


def _best_edit_path(generate_edits: _EditGenerator) -> Column:
    def find_path(steps: Sequence, entry_state: str, exit_state: str) -> list[tuple]:
        return derivations.find_min_cost_path(
            generate_edits(steps), len(steps), entry_state, exit_state
        )

    @F.arrow_udf(from_arrow_type(_EDIT_PATH_TYPE))
    def find_paths(
        block_steps: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        # Cache by signature, since most conversations share a few common ones.
        solver = find_path if pa.types.is_nested(block_steps.type) else cache(find_path)
        return pa.array(
            list(
                map(
                    solver,
                    block_steps.to_pylist(),
                    entry_states.to_pylist(),
                    exit_states.to_pylist(),
                )
            ),
            _EDIT_PATH_TYPE,
        )

    return find_paths("steps", "entry", "exit")


def _compute_block_edits(blocks: DataFrame) -> DataFrame:
    def build_edit_struct(step: Column) -> Column:
        edit, position = step["edit"], step["place"]
        row = F.when(edit != "I", F.get("rows", position))
        prev_row = {
            name: F.get("rows", position - 1)[name] for name in ("turn", "role")
        }
        prev_row = F.when(
            position > 0,
            F.struct(*[value.alias(name) for name, value in prev_row.items()]),
        )
        prev_row = F.coalesce(prev_row, "before")
        expected_role = F.when(step["exit"] == "u", "user").otherwise("assistant")
        columns = {
            "edit": edit,
            "cost": step["cost"],
            "turn": row["turn"],
            "role": row["role"],
            "new_role": F.when(edit == "K", row["role"]).when(
                edit != "D", expected_role
            ),
            "text": F.coalesce(row["text"], F.lit("")),
            "fault": row["fault"],
            "illegal": F.concat(_role_initial(prev_row), _role_initial(row))
            .isin("su", "ua", "au")
            .eqNullSafe(False),
            "gap": F.greatest(
                F.try_subtract(row["turn"], prev_row["turn"]) - 1, F.lit(0)
            ),
        }
        return F.struct(*[value.alias(name) for name, value in columns.items()])

    blocks_with_paths = blocks.withColumn(
        "route", _best_edit_path(derivations.row_edits)
    )
    edits = F.transform(
        F.filter("route", lambda step: step["exit"] != END), build_edit_struct
    )
    return blocks_with_paths.select("conv_id", "block", "blocks", edits.alias("edits"))


def _merge_block_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        (batch["conv_id"][i : i + 1], batch[i : i + 1])
        for batch in batches
        for i in range(len(batch))
    )
    for conv_id, blocks in groupby(rows, key=itemgetter(0)):
        counts, audit, digest, separator = Counter(), [], sha256(), b""
        for _, row_batch in blocks:
            (block,) = row_batch.to_pylist()
            counts.update({name: block[name] for name in COUNT_COLUMNS})
            audit.append(block["audit"])
            if block["lines"]:
                digest.update(separator + block["lines"].encode())
                separator = b"\n"
        totals = {name: [counts[name]] for name in COUNT_COLUMNS}
        yield pa.record_batch(
            {
                "conv_id": conv_id,
                **totals,
                "audit": ["".join(audit)],
                "repaired_sha256": [digest.hexdigest()],
            }
        )
