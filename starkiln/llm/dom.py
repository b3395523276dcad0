"""Parse HTML into a tree of block-level elements whose leaves are blocks of visible text."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

TEXT = "#text"

# Inline elements do not end a block, void elements have no content, and non-content elements hold no page text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr output picture q rb rp rt ruby s"
    " samp small span strike strong sub sup time tt u var".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)

# Maps a start tag to the open elements it implicitly closes and the containers that limit the search for them.
IMPLIED_ENDS = {
    "li": (("li",), ("ul", "ol", "menu", "table")),
    "dt": (("dd", "dt"), ("dl", "table")),
    "dd": (("dd", "dt"), ("dl", "table")),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("td", "th", "tr"), ("table",)),
    "body": (("head",), ()),
}

HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|(?<=[a-z])[0-9]+")
# Modifier classes such as `has-sidebar` describe what an element contains, not what it is.
MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_]\S*")
# Blogs add a post's author and topics as classes, so `tag-social` on a post does not indicate a share bar.
TOPIC_CLASS = re.compile(r"(?<!\S)(?:author|category|tag)-\S*")


@dataclass
class Node:
    """An element or text block. `chars`, `link_chars`, `blocks` and `controls` are totals over its subtree.

    `names` holds the tokens from its class, id and role, and from the tag of a custom element such as `<site-footer>`.
    A text block inherits the names of an inline element that wraps all of its text.
    """

    tag: str
    parent: int
    depth: int
    names: tuple[str, ...] = ()
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    blocks: int = 0
    controls: int = 0
    descendants: int = 0


@dataclass
class Page:
    """A parsed page. Nodes that contain text are stored in document order (preorder), starting with the root."""

    title: str = ""
    nodes: list[Node] = field(default_factory=lambda: [Node("#root", -1, 0)])

    def subtree(self, index: int) -> range:
        return range(index, index + self.nodes[index].descendants + 1)


def parse(html: str) -> Page:
    """Parse any string as HTML, tolerating missing and unmatched tags. Whitespace within a block is collapsed."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.finished()


class _OpenElement(NamedTuple):
    tag: str
    block: int
    unseen: bool
    inline_names: tuple[str, ...] = ()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self._page = Page()
        self._stack = [_OpenElement("#root", 0, False)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False
        self._piece_names: set[tuple[str, ...]] = set()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("input", "select", "textarea", "button"):
            self._page.nodes[self._stack[-1].block].controls += 1
        if tag in VOID:
            if tag in ("br", "hr") and not self._stack[-1].unseen:
                self._pieces.append(" ")
            return
        attributes = dict(attrs)
        if (
            tag not in INLINE
            and tag not in NON_CONTENT_TAGS
            and tag not in ("button", "label")
        ):
            self._end_implied(tag)
        _, block, hidden, inline_names = self._stack[-1]
        if tag in INLINE:
            inline_names = inline_names or _extract_name_tokens(tag, attributes)
        elif not hidden and tag not in NON_CONTENT_TAGS:
            self._end_block()
            block = self._add(tag, names=_extract_name_tokens(tag, attributes))
            inline_names = ()
        if tag == "a":
            self._in_link = "href" in attributes
        self._places[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(
                tag,
                block,
                hidden or tag in NON_CONTENT_TAGS or _is_hidden(tag, attributes),
                inline_names,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if not self._places[tag]:
            if tag in ("p", "br"):
                self.handle_starttag("br", [])
            return
        stack_index = self._places[tag][-1]
        if self._stack[stack_index - 1].block != self._stack[-1].block:
            if tag in INLINE:
                return
            self._end_block()
        while len(self._stack) > stack_index:
            self._places[self._stack.pop().tag].pop()
        self._in_link &= bool(self._places["a"])

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._pieces.append(data)
            if visible_chars := len(data.strip()):
                self._link_chars += self._in_link * visible_chars
                self._piece_names.add(self._stack[-1].inline_names)
        elif self._stack[-1].tag == "title" and not self._page.title:
            self._page.title = " ".join(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat `<![...>` as a comment, as browsers do. Some versions of the standard parser raise an error instead."""
        return self.parse_bogus_comment(i)

    def finished(self) -> Page:
        self._end_block()
        nodes = self._page.nodes
        for node in reversed(nodes[1:]):
            parent = nodes[node.parent]
            parent.controls += node.controls
            if node.chars:
                parent.chars += node.chars
                parent.link_chars += node.link_chars
                parent.blocks += node.blocks
                parent.descendants += node.descendants + 1
        retained_indices = [
            index for index, node in enumerate(nodes) if node.chars or not index
        ]
        index_map = {old: new for new, old in enumerate(retained_indices)}
        for index in retained_indices[1:]:
            nodes[index].parent = index_map[nodes[index].parent]
        return Page(self._page.title, [nodes[index] for index in retained_indices])

    def _end_implied(self, block_tag: str) -> None:
        """Apply implied end tags: a block closes a paragraph; a cell or item closes the last one and its children."""
        if self._page.nodes[self._stack[-1].block].tag == "p":
            self.handle_endtag("p")
        tags_to_close, containers = IMPLIED_ENDS.get(block_tag, ((), ()))
        for tag in tags_to_close:
            if self._innermost(tag) > max(map(self._innermost, containers), default=0):
                self.handle_endtag(tag)

    def _innermost(self, tag: str) -> int:
        return self._places[tag][-1] if self._places[tag] else 0

    def _end_block(self) -> None:
        if self._piece_names:
            text = " ".join("".join(self._pieces).split())
            names = self._piece_names.pop() if len(self._piece_names) == 1 else ()
            link_chars = min(self._link_chars, len(text))
            self._add(
                TEXT,
                names=names,
                text=text,
                chars=len(text),
                link_chars=link_chars,
                blocks=1,
            )
        self._pieces, self._piece_names, self._link_chars = [], set(), 0

    def _add(self, tag: str, **properties) -> int:
        nodes = self._page.nodes
        parent = self._stack[-1].block
        nodes.append(Node(tag, parent, nodes[parent].depth + 1, **properties))
        return len(nodes) - 1


def _extract_name_tokens(
    tag: str, attributes: dict[str, str | None]
) -> tuple[str, ...]:
    custom_tag = tag if "-" in tag else None
    raw_names = " ".join(
        filter(None, (custom_tag, *map(attributes.get, ("class", "id", "role"))))
    )
    if tag == "article" or "post" in raw_names.split():
        raw_names = TOPIC_CLASS.sub("", raw_names)
    return (
        tuple(
            part.lower()
            for part in NAME_PART.findall(MODIFIER_CLASS.sub("", raw_names))
        )
        if raw_names
        else ()
    )


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    """Return whether the element is hidden. `html` and `body` are exempt, since a script reveals them later."""
    hidden = "hidden" in attributes or bool(
        HIDING_STYLE.search(attributes.get("style") or "")
    )
    return hidden and tag not in ("html", "body")
