"""Lightest (minimum-cost) derivations over a sequence of steps (Knuth, "A generalization of
Dijkstra's algorithm", 1977).

An item is a transition between two states over a range of steps, with a cost and an audit string.
Single-step items are the axioms. Two adjacent items that share a boundary state derive an item for
the combined range: costs are summed and audits concatenated. Ranges form a balanced binary tree.

The agenda is a priority queue ordered by cost, then height, then audit. All derivations of an item
have the same height, so they are ranked by cost and audit alone; height ensures that a conclusion
sorts after both its premises even when one has zero cost. Combining items is monotone provided a
step's audits from the same state are prefix-free, so the first derivation popped is optimal.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple


class Item(NamedTuple):
    cost: int
    audit: str
    entry: int
    exit: int


def iter_finalized_items(steps: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Yield the minimum-cost item spanning all `steps` for each state pair, as it is finalized."""
    agenda = [
        _heap_entry(item, 0, index) for index, step in enumerate(steps) for item in step
    ]
    heapq.heapify(agenda)
    chart: dict[tuple[int, int], dict[tuple[int, int], Item]] = defaultdict(dict)
    while agenda:
        _, height, item, index = heapq.heappop(agenda)
        finalized = chart[height, index]
        last_index = (len(steps) - 1) >> height
        if (item.entry, item.exit) in finalized:
            continue
        finalized[item.entry, item.exit] = item
        if last_index == 0:
            yield item
        elif index == last_index and index % 2 == 0:
            heapq.heappush(agenda, _heap_entry(item, height + 1, index // 2))
        for sibling in chart[height, index ^ 1].values():
            left, right = (sibling, item) if index % 2 else (item, sibling)
            if left.exit == right.entry:
                heapq.heappush(
                    agenda, _heap_entry(_joined(left, right), height + 1, index // 2)
                )


def lightest(
    steps: Sequence[Iterable[Item]], entry_state: int, exit_state: int
) -> Item:
    """Return the minimum-cost item spanning all `steps` from `entry_state` to `exit_state`."""
    return next(
        item
        for item in iter_finalized_items(steps)
        if (item.entry, item.exit) == (entry_state, exit_state)
    )


def condense_steps(steps: Sequence[Iterable[Item]]) -> list[Item]:
    """Merge `steps` into one, encoding each audit as an order-preserving letter that indexes its item."""
    sorted_items = sorted(iter_finalized_items(steps), key=lambda item: item.audit)
    return [
        item._replace(audit=chr(ord("A") + rank))
        for rank, item in enumerate(sorted_items)
    ]


def backtrack_premises(
    steps: Sequence[Sequence[Item]], entry_state: int, exit_state: int
) -> list[Item]:
    """Return the item the minimum-cost derivation uses in each step built by `condense_steps`."""
    letters = lightest(steps, entry_state, exit_state).audit
    return [step[ord(letter) - ord("A")] for step, letter in zip(steps, letters)]


def _joined(left: Item, right: Item) -> Item:
    return Item(
        left.cost + right.cost, left.audit + right.audit, left.entry, right.exit
    )


def _heap_entry(item: Item, height: int, index: int) -> tuple:
    return item.cost, height, item, index
