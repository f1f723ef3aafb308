"""Extract a page's article by matching the page against its site's wrapper."""

from __future__ import annotations

import html
from collections.abc import Container, Iterator
from dataclasses import dataclass

from matinee.llm import wrappers
from matinee.llm.html_tokens import ARTICLE_TAGS, HEADING_TAGS, tag_from_label
from matinee.llm.wrappers import TEXT_LABEL, Node

# Tags that can be part of an article but are never selected as its container.
PROSE_TAGS = HEADING_TAGS | {
    TEXT_LABEL,
    "p",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "dl",
    "figure",
}

# Score multipliers: a boost for containers with the title and a penalty for optional containers.
_TITLED, _OPTIONAL = 3, 0.5


@dataclass(slots=True, eq=False, repr=False)
class _ContentNode:
    """A candidate article node, weighted by the typical length of non-template text in its slot."""

    slot: Node
    tag: str
    text: str
    children: list[_ContentNode]
    weight: float = 0
    has_title: bool = False
    has_article: bool = False


def extract_article_text(
    page: Node, wrapper: Node | None, template: Container[Node] = ()
) -> str:
    """Return the article's blocks in document order, one per line, separated by blank lines.

    `template` holds the page's text nodes that recur across its site. If the page does not match
    the wrapper, fall back to a wrapper inferred from that page alone.
    """
    if wrapper is None or not wrappers.match(page, wrapper):
        wrappers.match(page, wrappers.infer_wrapper([page]))
    texts = list(
        _iter_texts(_select_article_nodes(_build_weighted_tree(page, template)))
    )
    # Keep a recurring paragraph if it shares a slot with page-specific text.
    content_slots = {part.slot for _, part in texts if part.weight}
    blocks, keep_block = [], False
    for tag, part in reversed(texts):
        # Keep a heading if the block below it is kept, even if it appears on every page.
        keep_block = part.slot in content_slots or (keep_block and tag in HEADING_TAGS)
        if keep_block:
            blocks.append(" ".join(html.unescape(part.text).split()))
    return "\n\n".join(filter(None, reversed(blocks)))


def _build_weighted_tree(page: Node, template: Container[Node]) -> _ContentNode:
    """Build the weighted tree without boilerplate, keeping only the title of an article header."""
    root = _ContentNode(page.slot, tag_from_label(page.label), "", [])
    queue = [(page, root, False, False)]
    for node, part, in_article, titles_only in queue:
        in_article = in_article or part.tag in ARTICLE_TAGS
        for child in node.children:
            candidate = _ContentNode(
                child.slot, tag_from_label(child.label), child.text, []
            )
            if titles_only and candidate.tag != "h1":
                queue.append((child, part, in_article, True))
            elif candidate.tag == TEXT_LABEL:
                # Other pages may fill a slot with links where this one has prose.
                is_link_heavy = (
                    child.slot.is_furniture and 2 * child.link_chars > child.chars
                )
                if not is_link_heavy or (in_article and part.tag in HEADING_TAGS):
                    candidate.weight = 0 if child in template else child.slot.weight
                    part.children.append(candidate)
            elif not child.slot.is_furniture or (
                in_article and "header" in child.label
            ):
                part.children.append(candidate)
                queue.append((child, candidate, in_article, child.slot.is_furniture))
    for part in reversed(dict.fromkeys(part for _, part, *_ in queue)):
        _aggregate_weight(part)
    return root


def _aggregate_weight(part: _ContentNode) -> None:
    """Sum child weights, taking the maximum per slot for repeated records such as comments."""
    max_weight_by_slot = {}
    part.has_title, part.has_article = part.tag == "h1", part.tag in ARTICLE_TAGS
    for child in part.children:
        if child.slot.term.repeat is None or _is_prose(child):
            part.weight += child.weight
        else:
            max_weight_by_slot[child.slot] = max(
                max_weight_by_slot.get(child.slot, 0), child.weight
            )
        part.has_title |= child.has_title
        part.has_article |= child.has_article
    part.weight += sum(max_weight_by_slot.values())


def _select_article_nodes(part: _ContentNode) -> list[_ContentNode]:
    """Descend to the smallest container with most of the weight and return it with its title."""
    title = []
    while part.children and part.tag != "article":
        article_children = [child for child in part.children if child.has_article]
        best = max(article_children or part.children, key=_content_score)
        siblings = [
            child for child in part.children if child is not best and child.weight
        ]
        if not article_children and (
            _is_prose(best) or _has_content_siblings(best, siblings)
        ):
            break
        if (
            not best.has_title
            and sum(child.slot.label == best.slot.label for child in article_children)
            > 1
        ):
            return [*title, *article_children]
        preceding = part.children[: part.children.index(best)]
        title = [*title, *_iter_titles(preceding)][-1:]
        part = best
    return [part] if part.has_title else [*title, part]


def _has_content_siblings(best: _ContentNode, siblings: list[_ContentNode]) -> bool:
    """Return whether the article extends to sibling paragraphs or similar sections of `best`."""
    if _content_score(best) < sum(
        sibling.weight * _reliability_factor(sibling) for sibling in siblings
    ):
        return True
    if best.has_title and best.tag != "section":
        return False

    def is_similar(sibling: _ContentNode) -> bool:
        return sibling.tag == best.tag == "section" or (
            sibling.slot is best.slot and is_named
        )

    is_named = "." in best.slot.label
    return any(sibling.tag == "p" or is_similar(sibling) for sibling in siblings)


def _content_score(part: _ContentNode) -> float:
    is_titled = part.has_title and not _is_prose(part)
    return part.weight * _reliability_factor(part) * (_TITLED if is_titled else 1)


def _reliability_factor(part: _ContentNode) -> float:
    return _OPTIONAL if part.slot.term.optional and not _is_prose(part) else 1


def _is_prose(part: _ContentNode) -> bool:
    return part.tag in PROSE_TAGS or (
        len(part.children) == 1 and part.children[0].tag == TEXT_LABEL
    )


def _iter_titles(parts: list[_ContentNode]) -> Iterator[_ContentNode]:
    stack = parts[::-1]
    while stack:
        if (part := stack.pop()).tag != "h1":
            stack += (child for child in reversed(part.children) if child.has_title)
        elif part.weight:
            yield part


def _iter_texts(parts: list[_ContentNode]) -> Iterator[tuple[str, _ContentNode]]:
    """Yield `(parent tag, text node)` for each text node under `parts`, in document order."""
    stack = [("", part) for part in reversed(parts)]
    while stack:
        tag, part = stack.pop()
        if part.tag == TEXT_LABEL:
            yield tag, part
        stack += ((part.tag, child) for child in reversed(part.children))
