"""Flatten a page into a list of nodes, each identified by its slot in the host's wrapper."""

from __future__ import annotations

from collections.abc import Container, Sequence
from typing import NamedTuple

import pyarrow as pa
from xxhash import xxh64_intdigest

from matinee.llm.html_content import PROSE_TAGS
from matinee.llm.html_tokens import ARTICLE_TAGS, tag_from_label
from matinee.llm.wrappers import ANONYMOUS_LABELS, FURNITURE, TEXT_LABEL, Node

# Text roles derived from markup, in order: boilerplate or links, title, unmarked, anywhere inside
# an article element, and a paragraph directly under an article element.
AROUND, TITLE, UNMARKED, IN_ARTICLE, PARAGRAPH = range(5)

# Like paragraphs, lists and tables are treated as blocks within a container.
_TABLE_TAGS = frozenset("table caption thead tbody tfoot tr td th".split())
_BLOCK_TAGS = PROSE_TAGS | _TABLE_TAGS | {"li", "dt", "dd", "figcaption"}


class OutlineEntry(NamedTuple):
    """A flattened node whose `parent` and `container` are indices into the outline."""

    label: str
    parent: int
    container: int
    # Hash of the slot path from the root to this label, plus `place`.
    slot: int
    # For anonymous siblings with the same label, `place` is the index and `alike` is the count.
    place: int
    alike: int
    role: int
    digest: int | None
    chars: int
    link_chars: int


_ENTRY_FIELD_TYPES = (
    "string int32 int32 int64 int32 int32 int32 int64 int32 int32".split()
)
OUTLINE_TYPE = pa.list_(pa.struct(list(zip(OutlineEntry._fields, _ENTRY_FIELD_TYPES))))


def outline(host: str, page: Node) -> list[OutlineEntry]:
    """Flatten the page in `page.walk()` order, giving each anonymous sibling its own slot."""
    entries = []
    stack = [(page, -1, 0, _hash(host, 0), 0, 0, UNMARKED)]
    while stack:
        node, parent, container, slot, place, alike, role = stack.pop()
        index, digest = len(entries), None
        if node.label == TEXT_LABEL:
            role = (
                AROUND if role != TITLE and 2 * node.link_chars > node.chars else role
            )
            digest = _hash(node.text, 0)
        else:
            tag = tag_from_label(node.label)
            label_counts = {}
            ranks = []
            if tag not in _BLOCK_TAGS or ("." in node.label and role < IN_ARTICLE):
                container = index
            for child in node.children:
                ranks.append(label_counts.get(child.label, 0))
                label_counts[child.label] = ranks[-1] + (
                    child.label in ANONYMOUS_LABELS
                )
            for child, rank in zip(reversed(node.children), reversed(ranks)):
                slot_fields = (
                    child_slot_id(slot, child.label, rank),
                    rank,
                    label_counts[child.label],
                )
                stack.append(
                    (
                        child,
                        index,
                        container,
                        *slot_fields,
                        _resolve_role(child, tag, role),
                    )
                )
        text_fields = digest, node.chars, node.link_chars
        entries.append(
            OutlineEntry(
                node.label, parent, container, slot, place, alike, role, *text_fields
            )
        )
    return entries


def child_slot_id(parent: int, label: str, place: int) -> int:
    return _hash(label, parent) + place


def with_shared_slots(
    entries: Sequence[OutlineEntry], uneven: Container[int]
) -> list[OutlineEntry]:
    """Return the outline with the same-label siblings of each `uneven` slot merged into it."""
    remapped = [entries[0]]
    for entry in entries[1:]:
        place = 0 if entry.slot - entry.place in uneven else entry.place
        slot = child_slot_id(remapped[entry.parent].slot, entry.label, place)
        remapped.append(entry._replace(slot=slot, place=place))
    return remapped


def _resolve_role(node: Node, parent_tag: str, parent_role: int) -> int:
    if node.label == TEXT_LABEL or parent_role in (AROUND, TITLE):
        return parent_role
    tag = tag_from_label(node.label)
    if tag == "h1":
        return TITLE
    if node.label.endswith(FURNITURE) and not node.has_title:
        return AROUND
    if node.label == "p" and parent_tag == "article":
        return PARAGRAPH
    return IN_ARTICLE if tag in ARTICLE_TAGS else parent_role


def _hash(text: str, seed: int) -> int:
    """Return a 62-bit hash, so that adding `place` cannot overflow a signed 64-bit integer."""
    return xxh64_intdigest(text.encode(), seed) >> 2
