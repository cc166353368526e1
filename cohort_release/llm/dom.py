"""A lenient HTML parser that builds a compact tree of block elements for alignment across pages."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tag categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BLOCK_TAGS = (
    PROSE_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        "article center details div fieldset main section table td th tr".split()
    )
)
# Open elements that each start tag implicitly closes, in addition to <p>.
CELL_TAGS = PROSE_TAGS | {"div", "td", "th"}
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": CELL_TAGS,
    "th": CELL_TAGS,
    "tr": CELL_TAGS | {"tr"},
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe widget""".split()
)
# Tags and attribute keywords that mark an element as an article container.
ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())

# Elements nested deeper than this are flattened into their ancestor, along with their text.
MAX_DEPTH = 64

_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Node:
    """A single element or a merged group of matching siblings, such as the paragraphs of an article.

    ``blocks`` holds the node's direct text content as (page position, text) pairs.
    """

    tag: str
    words: frozenset[str]
    repeated: bool = False
    children: list[Node] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)
    link_chars: int = 0

    def walk(self) -> Iterator[Node]:
        stack = [self]
        while stack:
            yield (node := stack.pop())
            if node.children:
                stack += node.children[::-1]

    def chars(self) -> int:
        return sum(len(text) for node in self.walk() for _, text in node.blocks)

    def holds(self, tag: str) -> bool:
        return any(node.tag == tag for node in self.walk())

    @property
    def is_named_article(self) -> bool:
        return not ARTICLE_KEYWORDS.isdisjoint([self.tag, *self.words])


def parse(html: str) -> Node:
    """Parse HTML into a tree, dropping hidden content and elements whose markup identifies them as boilerplate."""
    builder = _TreeBuilder()
    # HTMLParser rejects unknown marked sections, so turn them into comments as browsers do.
    builder.feed(html.removeprefix("\ufeff").replace("<![", "<!-["))
    builder.close()
    builder.end_block()
    _remove_boilerplate(builder.root, builder.root.chars(), in_article=False)
    return builder.root


def _remove_boilerplate(node: Node, page_chars: int, in_article: bool) -> None:
    def is_boilerplate(child: Node) -> bool:
        markers = (child.words & BOILERPLATE_KEYWORDS) | (
            {child.tag} & BOILERPLATE_TAGS
        )
        if not markers or child.holds("main"):
            return False
        # A headline may have its own header, and a form or class="has-sidebar" element may wrap the whole page.
        is_article_header = markers == {"header"} and (
            in_article or child.is_named_article
        )
        wraps_page = 2 * child.chars() > page_chars
        if child.holds("h1"):
            return not (is_article_header or wraps_page or child.holds("article"))
        return not (
            markers == {"form"}
            and wraps_page
            and any(descendant.is_named_article for descendant in child.walk())
        )

    node.children = [child for child in node.children if not is_boilerplate(child)]
    for child in node.children:
        _remove_boilerplate(child, page_chars, in_article or child.is_named_article)


@dataclass
class _OpenElement:
    """An entry in the stack of open elements.

    ``node`` receives the element's text, or is None if hidden. ``block`` is the stack index of the innermost open block.
    """

    tag: str
    node: Node | None
    depth: int
    block: int


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = Node("body", frozenset())
        self._open = [_OpenElement("", self.root, 0, 0)]
        self._open_tags = defaultdict(int)
        self._last_child: dict[tuple[Node, str, frozenset[str]], Node] = {}
        self._text: list[str] = []
        self._text_node = self.root
        self._position = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self.end_block()
            return
        if tag in BLOCK_TAGS:
            self._end_implied(tag)
        parent = self._open[-1]
        words = frozenset()
        is_hidden = tag in INVISIBLE_TAGS
        if attrs:
            attributes = {name: value or "" for name, value in attrs}
            # Ignore heading ids, which repeat the heading text, and syntax highlighting classes in code blocks.
            keyword_attrs = (
                ()
                if self._open_tags["pre"]
                else ("class",) if tag in HEADING_TAGS else ("class", "id", "role")
            )
            if attr_values := [
                attributes[name] for name in keyword_attrs if name in attributes
            ]:
                words = frozenset(map(str.lower, _WORD.findall(" ".join(attr_values))))
            is_hidden = (
                is_hidden
                or "hidden" in attributes
                or _HIDDEN_STYLE.search(attributes.get("style", ""))
            )
        block_index = (
            len(self._open)
            if tag in BLOCK_TAGS or tag in INVISIBLE_TAGS
            else parent.block
        )
        element = _OpenElement(tag, parent.node, parent.depth, block_index)
        if is_hidden or tag not in BLOCK_TAGS and words & BOILERPLATE_KEYWORDS:
            element.node = None
        elif tag in BLOCK_TAGS and parent.node:
            self.end_block()
            if parent.depth < MAX_DEPTH:
                element.node, element.depth = (
                    self._child(parent.node, tag, words),
                    parent.depth + 1,
                )
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        # An inline end tag other than </a> never closes its enclosing block.
        stop_index = (
            0
            if tag in BLOCK_TAGS or tag in INVISIBLE_TAGS or tag == "a"
            else self._open[-1].block
        )
        for index in range(len(self._open) - 1, stop_index, -1):
            if self._open[index].tag == tag:
                return self._close_from(index)

    def handle_data(self, data: str) -> None:
        if node := self._open[-1].node:
            self._text_node = node
            self._text.append(data)
            if self._open_tags["a"]:
                node.link_chars += len(data.strip())

    def end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            self._text_node.blocks.append((self._position, text))
            self._position += 1
        self._text.clear()

    def _end_implied(self, tag: str) -> None:
        while (
            open_tag := self._open[block_index := self._open[-1].block].tag
        ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close_from(block_index)

    def _close_from(self, index: int) -> None:
        while len(self._open) > index:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag in BLOCK_TAGS and element.node:
                self.end_block()

    def _child(self, parent: Node, tag: str, words: frozenset[str]) -> Node:
        """Get or create an element's node, reusing a matching sibling unless both are anonymous containers."""
        if (words or parent.repeated or tag in PROSE_TAGS) and (
            sibling := self._last_child.get((parent, tag, words))
        ):
            sibling.repeated = True
            return sibling
        child = self._last_child[parent, tag, words] = Node(tag, words)
        parent.children.append(child)
        return child
