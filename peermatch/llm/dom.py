"""Parse HTML into a tree of block elements and a list of text blocks, tolerating malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section summary
    table td th tr ul""".split()
)
# Void elements and document-level wrappers, which are not part of the layout tree.
IGNORED_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
# Elements that can appear inside a word.
INLINE_TAGS = frozenset("b em i mark s small strong u wbr".split())
# Open elements implicitly closed by each start tag, innermost first. Any block tag also closes a paragraph.
CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags and class, id or role keywords that mark an element as boilerplate rather than main content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe menu nav noscript object select svg template video".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner promo sponsor sponsored
    breadcrumb breadcrumbs menu nav navbar navigation pagination
    complementary contentinfo footer header masthead related sidebar
    consent cookie cookies modal newsletter notice popup share social subscribe
    comment comments replies reply""".split()
)
# Elements nested beyond this depth still separate blocks, but do not create nodes.
MAX_DEPTH = 64

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea)(?![^\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_OUTER_TAGS = re.compile(r"\A<[^>]*>?|</\w+\s*>\Z")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#(\d{9,})")


class Node:
    """A block element or a run of matching siblings. `label` is the tag plus its first class or id with digits removed."""

    def __init__(
        self, tag: str, label: str, parent: Node | None, is_boilerplate: bool = False
    ) -> None:
        self.tag = tag
        self.label = label
        self.parent = parent
        self.declared_furniture = is_boilerplate
        self.path = f"{parent.path}{label}/" if parent else "/"
        self.lineage: tuple[Node, ...] = (*parent.lineage, self) if parent else (self,)
        self.children: list[Node] = []

    def enclosing(self, tag: str) -> Node | None:
        """Return the outermost ancestor (including this node) with the given tag, or None."""
        return next((node for node in self.lineage if node.tag == tag), None)


class Block(NamedTuple):
    node: Node
    text: str
    is_link: bool


def extract_text_blocks(page: str) -> list[Block]:
    """Return blocks not marked as boilerplate, in document order, with entities decoded and whitespace collapsed."""
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > position:
            builder.add_text(page[position : markup.start()])
        position = markup.end()
        _, closing, tag, attributes = markup.groups()
        if closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(page[position:])
    builder.end_block()
    nodes = {block.node for block in builder.blocks}
    boilerplate_nodes = {
        node
        for node in nodes
        if any(ancestor.declared_furniture for ancestor in node.lineage)
    }
    return [block for block in builder.blocks if block.node not in boilerplate_nodes]


def whole_text(page: str) -> str:
    """Return all page text, including the title and boilerplate, with tags, comments, scripts and styles removed."""

    def replace_markup(markup: re.Match[str]) -> str:
        if (markup[1] or "").lower() in ("title", "textarea"):
            return _OUTER_TAGS.sub(" ", markup[0])
        return "" if (markup[3] or "").lower() in INLINE_TAGS else " "

    return _unescape(_MARKUP.sub(replace_markup, page))


class _TreeBuilder:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._node = Node("", "", None)
        self._muted = False
        # Open tags, each with the node and text suppression flag to restore when it closes.
        self._stack: list[tuple[str, Node, bool]] = []
        self._n_open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_balance = 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        if tag in BLOCK_TAGS:
            self.end_block()
            for closed_tag in ("p", *CLOSED_BY.get(tag, ())):
                if self._node.tag == closed_tag:
                    self.close(closed_tag)
        if (
            tag in IGNORED_TAGS
            or tag not in BLOCK_TAGS
            and tag != "a"
            and attributes.endswith("/")
        ):
            return
        name, is_boilerplate = (
            _classify_element(tag, attributes) if attributes else ("", False)
        )
        is_boilerplate |= (
            tag in BOILERPLATE_TAGS or tag == "header" and not self._n_open["article"]
        )
        self._stack.append((tag, self._node, self._muted))
        self._n_open[tag] += 1
        if tag not in BLOCK_TAGS or len(self._node.lineage) > MAX_DEPTH:
            self._muted |= is_boilerplate
            return
        self._node = self._child(tag, f"{tag}.{name}" if name else tag, is_boilerplate)
        if (
            tag == "main"
            or tag == "h1"
            and self._n_open["article"]
            and not self._n_open["aside"]
        ):
            # Ancestors of the main content are layout containers, even forms or elements named as sidebar wrappers.
            for ancestor in self._node.lineage:
                ancestor.declared_furniture = False

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        n_open = self._n_open[tag]
        # An inline end tag does not close elements outside its enclosing block.
        while (
            n_open
            and self._n_open[tag] == n_open
            and (tag in BLOCK_TAGS or self._muted or self._in_inline())
        ):
            closed_tag, self._node, self._muted = self._stack.pop()
            self._n_open[closed_tag] -= 1

    def add_text(self, text: str) -> None:
        if not self._muted:
            self._texts.append(_unescape(text) if "&" in text else text)
            self._link_balance += len(text.strip()) * (1 if self._n_open["a"] else -2)

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(Block(self._node, text, self._link_balance > 0))
            self._texts, self._link_balance = [], 0

    def _in_inline(self) -> bool:
        return self._stack[-1][0] not in BLOCK_TAGS

    def _child(self, tag: str, label: str, is_boilerplate: bool) -> Node:
        siblings = self._node.children
        last = siblings[-1] if siblings else None
        if (
            not last
            or last.label != label
            or last.children
            or last.declared_furniture != is_boilerplate
        ):
            siblings.append(Node(tag, label, self._node, is_boilerplate))
        return siblings[-1]


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return the element's normalized first class or id, and whether its attributes mark it as hidden or boilerplate."""
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    classes = values.get("class", "").split()
    element_id = values.get("id", "")
    # State classes, topic classes and section anchor ids do not indicate the element's role.
    names = [
        name
        for name in classes
        if not name.startswith(("has-", "with-", "no-", "tag-", "category-"))
    ]
    names += [
        values.get("role", ""),
        element_id if tag in ("div", "ul", "ol", "table", "td", "p") else "",
    ]
    words = [
        *re.findall("[a-z]+", " ".join(names)),
        element_id if tag == "section" else "",
    ]
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    name = re.sub("[^a-z_-]", "", classes[0] if classes else element_id)[:40]
    return name, is_hidden or not BOILERPLATE_WORDS.isdisjoint(words)


def _unescape(text: str) -> str:
    # Truncate numeric references to avoid Python's int conversion limit. Nine digits already exceed any code point.
    return html.unescape(
        _OVERLONG_REFERENCE.sub(
            lambda match: f"&#{match[1].lstrip('0')[:9] or 0}", text
        )
    )
