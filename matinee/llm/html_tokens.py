"""Tokenize HTML into block tags and text runs, and nest them as a browser would."""

from __future__ import annotations

import re
from collections import Counter

from matinee.llm.wrappers import FURNITURE, HINT, TEXT_LABEL, Node

ARTICLE_TAGS = frozenset(["article", "main"])
HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])

# A tag ends at the first unquoted `>` or at the end of input, so matching never backtracks.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_HIDDEN_TAGS = "script|style|title|textarea|noscript|template|svg|iframe|select|button"

# Matches text, a comment, an element with hidden content, a tag, a declaration or a bare `<`.
_TOKEN = re.compile(
    r"([^<]++)|<!--.*?(?:-->|\Z)"
    rf"|<({_HIDDEN_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\2\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*+)({_ATTRIBUTES})(?:>|\Z)|<[!?][^>]*+>?|(<)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)

_INLINE_TAGS = frozenset(
    """a abbr acronym area b base bdi bdo big body br button cite code col data del dfn em embed
    font head html i img input ins kbd label link mark meta nobr param picture q rp rt ruby s samp
    script small source span strike strong sub sup svg time track tt u var wbr""".split()
)

# The open elements that each start tag implicitly closes. Every block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Tags, and words in a class, id or role, that mark menus, notices, ads, forms and comments.
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header login masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo related replies search
    share sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Adds words that only describe position or shape; a boilerplate name with them is still boilerplate.
_LAYOUT_WORDS = _BOILERPLATE_WORDS | frozenset(
    """area bar block body bottom box buttons container form global icons inner item left link links
    list main page panel post posts primary reader right secondary section site slot top wrap
    wrapper""".split()
)
# Names with these prefixes describe an element's content or context, not its role.
_MODIFIER_PREFIXES = ("has-", "no-", "with-", "without-", "tag-", "category-")
_NAME_ATTRIBUTES = re.compile(
    r"""\s(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.IGNORECASE
)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_ATTRIBUTE = re.compile(
    r""""[^"]*+"|'[^']*+'|\s(hidden)(?=\s|=|$)""", re.IGNORECASE
)
_DISPLAY_NONE = re.compile(r"display\s*+:\s*+none", re.IGNORECASE)


def parse_page(html: str) -> Node:
    """Parse possibly malformed HTML into a tree where `chars` is each subtree's text length.

    Inline tags are merged into the surrounding text. One `br` becomes a space; two end a block.
    """
    root = Node("body", [])
    node_stack = [root]
    tag_stack = [""]
    open_counts = Counter()
    text_buffer = []
    link_chars = 0
    in_link = False
    after_break = False
    skipped_tag = None

    def close_element() -> str:
        node, tag = node_stack.pop(), tag_stack.pop()
        open_counts[tag] -= 1
        node_stack[-1].chars += node.chars
        if node.has_title:
            node_stack[-1].has_title, node.label = True, node.label.removesuffix(HINT)
        return tag

    for text, _, is_end, tag, attributes, bracket in _TOKEN.findall(html):
        if text or bracket:
            if not skipped_tag:
                text_buffer.append(text or bracket)
                link_chars += len(text.strip()) if in_link else 0
                after_break = after_break and text.isspace()
            continue
        tag = tag.lower()
        if tag == "br":
            text_buffer.append(" ")
            if not after_break:
                after_break = True
                continue
        elif tag in _INLINE_TAGS or not tag:
            if tag == "a":
                in_link = not is_end and "href" in attributes.lower()
            elif tag == "code":
                open_counts[tag] = int(not is_end)
            elif is_end and tag == skipped_tag:
                skipped_tag = None
            # Inside code, span classes are syntax-highlighting token types, not boilerplate markers.
            elif tag == "span" and not (
                open_counts["pre"] or open_counts["code"] or skipped_tag
            ):
                skipped_tag = (
                    tag if _build_label(tag, attributes).endswith(FURNITURE) else None
                )
            continue

        if text_buffer:
            _add_text(node_stack[-1], text_buffer, link_chars)
            text_buffer = []
            link_chars = 0
            after_break = False
        skipped_tag = None
        if is_end:
            in_link = False
            closed_tag = None
            while open_counts[tag] and closed_tag != tag:
                closed_tag = close_element()
        elif tag not in ("br", "hr"):
            while tag_stack[-1] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                close_element()
            node_stack[-1].children.append(
                node := Node(_build_label(tag, attributes), [])
            )
            node.has_title = tag == "h1"
            node_stack.append(node)
            tag_stack.append(tag)
            open_counts[tag] += 1
    _add_text(node_stack[-1], text_buffer, link_chars)
    while tag_stack[-1]:
        close_element()
    _unmark_content_containers(root)
    return root


def tag_from_label(label: str) -> str:
    return label.rstrip(FURNITURE + HINT).partition(".")[0]


def _unmark_content_containers(page: Node) -> None:
    """Clear boilerplate markers from elements containing most of the text and the article's start.

    The start is an `h1` or the first article element, falling back to the first heading.
    """
    containers, node = [], page
    while node := next(
        (child for child in node.children if 2 * child.chars > page.chars), None
    ):
        containers.append(node)
    if not any(container.label.endswith((FURNITURE, HINT)) for container in containers):
        return
    nodes = list(page.walk())
    tag_groups = (ARTICLE_TAGS, () if page.has_title else HEADING_TAGS)
    start = next(
        (
            node
            for tags in tag_groups
            for node in nodes
            if tag_from_label(node.label) in tags
        ),
        None,
    )
    parents = {child: node for node in nodes for child in node.children}
    ancestors = set()
    while start:
        ancestors.add(start)
        start = parents.get(start)
    for container in containers:
        if container.has_title or container in ancestors:
            container.label = container.label.rstrip(FURNITURE + HINT)


def _add_text(parent: Node, text_buffer: list[str], link_chars: int) -> None:
    if text := "".join(text_buffer).strip():
        parent.children.append(Node(TEXT_LABEL, [], 1, len(text), link_chars, text))
        parent.chars += len(text)


def _build_label(tag: str, attributes: str) -> str:
    """Build a label from the tag, its first class, id or role name, and any boilerplate marker.

    Digits are stripped from the name because they vary between pages. A boilerplate word within a
    longer name or in a heading's anchor may just be a topic, so it only counts as a hint.
    """
    if not attributes:
        return tag + FURNITURE if tag in _BOILERPLATE_TAGS else tag
    names = " ".join(map("".join, _NAME_ATTRIBUTES.findall(attributes))).split()
    role_names = (name for name in names if not name.startswith(_MODIFIER_PREFIXES))
    word_sets = [{word.lower() for word in _WORD.findall(name)} for name in role_names]
    matches = [words for words in word_sets if words & _BOILERPLATE_WORDS]
    has_boilerplate_name = tag not in HEADING_TAGS and any(
        words <= _LAYOUT_WORDS for words in matches
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS or has_boilerplate_name or _is_invisible(attributes)
    )
    name = "-".join(_WORD.findall(names[0])) if names else ""
    return (f"{tag}.{name}" if name else tag) + (
        FURNITURE if is_boilerplate else HINT * bool(matches)
    )


def _is_invisible(attributes: str) -> bool:
    return any(_HIDDEN_ATTRIBUTE.findall(attributes)) or bool(
        _DISPLAY_NONE.search(attributes)
    )
