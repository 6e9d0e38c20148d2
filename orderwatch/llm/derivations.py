"""Find a block's minimum-cost repair as a lightest derivation (Knuth, Information Processing Letters 1977).

A search *node* is the number of steps consumed plus the current state: the initial of the last role emitted, ``START``
or ``END``. There are two kinds of item: an *edit* connects two nodes, and a *prefix* is a path from the origin to a
node. The only inference rule is a hyperedge with two premises::

    prefix to p    edit from p to q
    -------------------------------
              prefix to q

An item's weight is (cost, audit); the rule sums the costs and concatenates the audit strings. A prefix's audit starts
with a marker that sorts after every letter, so a conclusion never weighs less than either premise. Two equal-cost
audits to the same node are never prefixes of each other, so a lighter premise gives a lighter conclusion. The weight
function is therefore superior and monotone, and an item is final when first popped from the priority queue.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from typing import NamedTuple

START, END = "^", "$"
# Block signature symbols for a row that must be deleted, and for a role whose initial is not s, u or a.
UNUSABLE, OTHER_ROLE = "-", "o"

# Cost per edit code (keep, relabel role, delete, insert), and the penalty for retaining a truncated row.
EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED_COST = 1

_EXPECTED_NEXT_ROLE = {START: "u", "s": "u", "u": "a", "a": "u"}
_PREFIX_MARK = "~"

SearchNode = tuple[int, str]


class Item(NamedTuple):
    """An edit from ``start`` to ``end``, or a prefix ending in such an edit."""

    cost: int
    audit: str
    start: SearchNode
    end: SearchNode


def row_edits(shape: str) -> Iterator[Item]:
    """Yield all candidate edits for a block of rows.

    ``shape`` is the block signature, with one character per row: its role initial (uppercase if the row is
    truncated) or ``UNUSABLE``. ``END`` follows the last row of a conversation.
    """
    for position, symbol in enumerate(shape):
        for state, expected_role in _EXPECTED_NEXT_ROLE.items():
            node = (position, state)
            penalty = TRUNCATED_COST * symbol.isupper()
            yield Item(EDIT_COSTS["I"], "I", node, (position, expected_role))
            if symbol == END:
                if state in (START, "a"):
                    yield Item(0, "", node, (position + 1, END))
                continue
            yield Item(EDIT_COSTS["D"], "D", node, (position + 1, state))
            if symbol != UNUSABLE:
                yield Item(
                    EDIT_COSTS["R"] + penalty, "R", node, (position + 1, expected_role)
                )
            if symbol.lower() == expected_role or (state, symbol.lower()) == (
                START,
                "s",
            ):
                yield Item(
                    EDIT_COSTS["K"] + penalty, "K", node, (position + 1, symbol.lower())
                )


def block_edits(blocks: Sequence[Sequence[dict]]) -> Iterator[Item]:
    """Convert ``compute_block_transitions`` results for consecutive blocks to edits, so blocks are searched like rows."""
    for position, block in enumerate(blocks):
        for transition in block:
            yield Item(
                transition["cost"],
                transition["rank"],
                (position, transition["entry"]),
                (position + 1, transition["exit"]),
            )


def find_min_cost_prefixes(
    edits: Iterable[Item], origin: SearchNode, goal: SearchNode | None = None
) -> dict[SearchNode, Item]:
    """Return minimum-cost prefixes keyed by end node, stopping at ``goal`` or, without one, at all reachable nodes."""
    heap = [Item(0, _PREFIX_MARK, origin, origin), *edits]
    heapify(heap)
    prefixes: dict[SearchNode, Item] = {}
    outgoing_edits: dict[SearchNode, dict[SearchNode, Item]] = defaultdict(dict)

    def extend_prefix(prefix: Item, edit: Item) -> None:
        if edit.end not in prefixes:
            heappush(
                heap,
                Item(
                    prefix.cost + edit.cost,
                    prefix.audit + edit.audit,
                    edit.start,
                    edit.end,
                ),
            )

    while heap and goal not in prefixes:
        item = heappop(heap)
        is_prefix = item.audit.startswith(_PREFIX_MARK)
        if (prefixes if is_prefix else outgoing_edits[item.start]).setdefault(
            item.end, item
        ) is not item:
            continue
        if is_prefix:
            for edit in outgoing_edits[item.end].values():
                extend_prefix(item, edit)
        elif item.start in prefixes:
            extend_prefix(prefixes[item.start], item)
    return prefixes


def find_min_cost_path(
    edits: Iterable[Item], num_steps: int, entry_state: str, exit_state: str
) -> list[tuple[int, str, int, str, str]]:
    """Return the minimum-cost path through a block as (position, edit code, cost, from state, to state) tuples."""
    origin = (0, entry_state)
    node = (num_steps, exit_state)
    path = []
    prefixes = find_min_cost_prefixes(edits, origin, node)
    while node != origin:
        current = prefixes[node]
        node = current.start
        previous = prefixes[current.start]
        path.append(
            (
                node[0],
                current.audit[len(previous.audit) :],
                current.cost - previous.cost,
                node[1],
                current.end[1],
            )
        )
    return path[::-1]


def compute_block_transitions(
    edits: Iterable[Item], num_steps: int
) -> list[tuple[str, str, int, str]]:
    """Summarize a block's minimum-cost path for each pair of states as (entry, exit, cost, audit rank).

    Repairs with the same entry state but different exit states first diverge inside the block. The rank therefore
    breaks ties exactly as the full audit string would, and the summary size is independent of the row count.
    """
    edits, transitions = list(edits), []
    for entry_state in _EXPECTED_NEXT_ROLE:
        prefixes = find_min_cost_prefixes(edits, (0, entry_state)).values()
        complete_paths = sorted(
            (item for item in prefixes if item.end[0] == num_steps),
            key=lambda item: item.audit,
        )
        transitions += [
            (entry_state, item.end[1], item.cost, str(rank))
            for rank, item in enumerate(complete_paths)
        ]
    return transitions
