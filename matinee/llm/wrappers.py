"""Wrapper induction: infer a union-free regular expression over tags by aligning a site's pages.

See Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). Text mismatches between token streams
become slots, and tag mismatches become optional or repeated groups. All traversals are iterative,
so pages can be nested to any depth.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

from xxhash import xxh32_intdigest

TEXT_LABEL = "#"

# Label suffixes for elements whose markup marks them as definite or likely boilerplate.
FURNITURE, HINT = "!", "~"

# Without a class attribute, these nodes can only be identified by their position among siblings.
ANONYMOUS_LABELS = frozenset([TEXT_LABEL, "div", "section", "table", "tr", "td"])

# A slot's child sequences are aligned within this many hash buckets, then merged across buckets.
MAX_BRANCHES = 4096

_BOUNDARY_KEY = ""


@dataclass(slots=True, eq=False, repr=False)
class Node:
    """An element or text node of a page or wrapper. Wrapper nodes hold totals over `count` matches."""

    label: str
    children: list[Node]
    count: int = 1
    chars: int = 0
    link_chars: int = 0
    text: str = ""
    has_title: bool = False
    # Page nodes only: the matching wrapper node.
    slot: Node | None = None
    # Wrapper nodes only: the term in the parent's expression, and site-level content statistics.
    term: Term | None = None
    required: int = 0
    weight: float = 0
    is_furniture: bool = False

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)


class Term(NamedTuple):
    """A child in an expression. Terms with the same `repeat` start position form a repeated group."""

    position: int
    optional: bool
    repeat: int | None


class Alignment(NamedTuple):
    """Aligned sequences: their merged key `order` and the transitions (`steps`) between keys."""

    order: tuple[str, ...]
    steps: tuple[tuple[str, str], ...]

    @classmethod
    def of(cls, keys: Sequence[str]) -> Alignment:
        return cls(
            tuple(dict.fromkeys(keys)),
            tuple(sorted({*pairwise([_BOUNDARY_KEY, *keys, _BOUNDARY_KEY])})),
        )

    @property
    def branch(self) -> int:
        return xxh32_intdigest(repr(tuple(self)).encode()) % MAX_BRANCHES

    def terms(self) -> list[Term]:
        """Resolve mismatches: backward transitions form repeated groups; skipped keys are optional."""
        size = len(self.order)
        positions = {key: position for position, key in enumerate(self.order)}
        transitions = [
            (positions.get(from_key, -1), positions.get(to_key, size))
            for from_key, to_key in self.steps
        ]
        repeats, group_ends = [None] * size, {}
        for first, last in sorted(
            (target, source) for source, target in transitions if target <= source
        ):
            group = first if repeats[first] is None else repeats[first]
            for position in range(group_ends.get(group, first - 1) + 1, last + 1):
                repeats[position], group_ends[group] = group, position
        skipped = set()
        for source, target in transitions:
            skipped.update(range(source + 1, target))
            if target <= source:
                group = repeats[source]
                skipped.update(
                    range(source + 1, group_ends[group] + 1), range(group, target)
                )
        return [
            Term(position, position in skipped, repeats[position])
            for position in range(size)
        ]


def align(alignments: Iterable[Alignment]) -> Alignment:
    """Merge alignments one at a time, sorting them first so the result is deterministic.

    Each new key is inserted directly after its predecessor in its source alignment.
    """
    successors = {_BOUNDARY_KEY: _BOUNDARY_KEY}
    transitions = set()
    for alignment in sorted(alignments):
        transitions.update(alignment.steps)
        for previous, key in pairwise([_BOUNDARY_KEY, *alignment.order]):
            if key not in successors:
                successors[key], successors[previous] = successors[previous], key
    order = [_BOUNDARY_KEY]
    while key := successors[order[-1]]:
        order.append(key)
    return Alignment(tuple(order[1:]), tuple(sorted(transitions)))


def make_key(label: str, place: int) -> str:
    return f"{label} {place}"


def infer_wrapper(pages: Sequence[Node]) -> Node:
    """Infer a wrapper locally from a small set of pages. Weights are based only on text length."""
    root = Node(pages[0].label, [])
    stack = [(root, pages)]
    while stack:
        slot, samples = stack.pop()
        slot.count, slot.chars = len(samples), sum(sample.chars for sample in samples)
        slot.link_chars = sum(sample.link_chars for sample in samples)
        slot.weight = max((slot.chars - slot.link_chars) / slot.count, 1)
        slot.is_furniture = (
            slot.label.endswith(FURNITURE) or 2 * slot.link_chars > slot.chars
        )

        children_by_key = defaultdict(list)
        buckets = defaultdict(list)
        for sample, keys in zip(samples, _assign_sibling_keys(samples)):
            alignment = Alignment.of(keys)
            buckets[alignment.branch].append(alignment)
            for key, child in zip(keys, sample.children):
                children_by_key[key].append(child)
        aligned = align(map(align, buckets.values()))
        for key, term in zip(aligned.order, aligned.terms()):
            slot.children.append(Node(children_by_key[key][0].label, [], term=term))
            slot.required += not term.optional
            stack.append((slot.children[-1], children_by_key[key]))
    return root


def match(page: Node, wrapper: Node) -> bool:
    """Return whether the page matches the wrapper. On success, every page node has its `slot` set."""
    page.slot = wrapper
    for node in page.walk():
        if not node.children and not node.slot.required:
            continue
        positions_by_label = defaultdict(list)
        required_before = [0]
        for position, slot in enumerate(node.slot.children):
            positions_by_label[slot.label].append(position)
            required_before.append(required_before[-1] + (not slot.term.optional))
        seen, last_position = Counter(), -1
        for child in node.children:
            if not (positions := positions_by_label[child.label]):
                return False
            position = positions[min(seen[child.label], len(positions) - 1)]
            child.slot, seen[child.label] = (
                node.slot.children[position],
                seen[child.label] + 1,
            )
            if not _is_valid_transition(
                node.slot.children, required_before, last_position, position
            ):
                return False
            last_position = position
        if required_before[last_position + 1] < node.slot.required:
            return False
    return True


def to_regex(wrapper: Node) -> str:
    """Render a wrapper or page as a regular expression over `<label>`, `</>` and `#` (text)."""
    patterns = {}

    def render_child(node: Node) -> str:
        return (
            f"({patterns.pop(node)})?"
            if node.term and node.term.optional
            else patterns.pop(node)
        )

    for node in reversed(list(wrapper.walk())):
        groups = groupby(node.children, lambda child: child.term and child.term.repeat)
        group_patterns = (
            (repeat, "".join(map(render_child, members))) for repeat, members in groups
        )
        parts = (
            pattern if repeat is None else f"({pattern})+"
            for repeat, pattern in group_patterns
        )
        patterns[node] = (
            TEXT_LABEL
            if node.label == TEXT_LABEL
            else f"<{node.label}>{''.join(parts)}</>"
        )
    return patterns[wrapper]


def _is_valid_transition(
    slots: list[Node], required_before: list[int], last: int, place: int
) -> bool:
    if place > last:
        return required_before[place] == required_before[last + 1]
    group = slots[place].term.repeat
    if group is None or group != slots[last].term.repeat:
        return False
    outer_terms = (slot.term for slot in slots[:place] + slots[last + 1 :])
    return all(term.optional for term in outer_terms if term.repeat == group)


def _assign_sibling_keys(samples: Sequence[Node]) -> Iterator[list[str]]:
    """Yield the alignment keys for each sample's children.

    Siblings with the same label share a key, unless the label is anonymous and has the same count
    in every sample that contains it.
    """
    sequences = [[child.label for child in sample.children] for sample in samples]
    label_counts = {pair for labels in sequences for pair in Counter(labels).items()}
    num_distinct_counts = Counter(label for label, _ in label_counts)
    for labels in sequences:
        seen, keys = Counter(), []
        for label in labels:
            keys.append(make_key(label, seen[label]))
            seen[label] += label in ANONYMOUS_LABELS and num_distinct_counts[label] == 1
        yield keys
