"""A small document tree of an HTML page: its block elements, their text and where it stands."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section
summary table tbody td tfoot th thead tr ul""".split())
#: Elements whose text is never shown as running text.
HIDDEN = frozenset("""audio button canvas datalist embed head iframe input math meter noscript object option progress
script select style svg template textarea title video""".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Which open elements an opening one ends, and the elements that this does not reach beyond.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}


class Node:
    """A block element: tag, attribute tokens, children and its own pieces of text as (position, text, in a link)."""

    __slots__ = ("tag", "tokens", "parent", "children", "texts", "marked")

    def __init__(self, tag: str, tokens: list[str], parent: Node | None, marked: bool = False) -> None:
        self.tag, self.tokens, self.parent, self.marked = tag, tokens, parent, marked
        self.children: list[Node] = []
        self.texts: list[tuple[int, str, bool]] = []


def attribute_tokens(attributes: list[tuple[str, str | None]]) -> list[str]:
    """The lower-case words in an element's class, id and role."""
    named = " ".join(v for k, v in attributes if v and k in ("class", "id", "role"))
    return re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", named).lower()) if named else []


class PageParser(HTMLParser):
    """Builds the tree; elements left open end where HTML says or with the page.

    Text pieces are numbered in page order, and a new number begins with each block border.
    """

    def __init__(self, mark: str | None = None) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html", [], None)
        self.nodes = [self.root]
        self.mark = mark
        self.open: list[tuple[str, Node]] = [("html", self.root)]
        self.places: dict[str, list[int]] = defaultdict(list)  # where the open elements of each tag are in `open`
        self.hidden = self.links = self.block = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in BLOCKS:
            self._end({"p"}, {"table", "td", "th", "button"})
        if tag in IMPLIED_ENDS:
            self._end(*IMPLIED_ENDS[tag])
        parent = self.open[-1][1]
        if tag in BLOCKS:
            self.block += 1
        elif tag == "br":
            parent.texts.append((self.block, " ", self.links > 0))
        if tag in VOID:
            return
        if tag in BLOCKS:
            parent, outer = Node(tag, attribute_tokens(attrs), parent, any(k == self.mark for k, _ in attrs)), parent
            outer.children.append(parent)
            self.nodes.append(parent)
        self.places[tag].append(len(self.open))
        self.open.append((tag, parent))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag != "html" and tag not in VOID:
            self._end({tag}, {"table"} - {tag} if tag in BLOCKS and tag not in ("body", "div", "article") else set())

    def _end(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags`` with everything in it, unless one of ``within`` is in between."""
        at = max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)
        if at and not any(self.places[tag] and self.places[tag][-1] > at for tag in within):
            for tag, _ in self.open[at:]:
                self.places[tag].pop()
                self.block += tag in BLOCKS
                self.hidden -= tag in HIDDEN
                self.links -= tag == "a"
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.open[-1][1].texts.append((self.block, data, self.links > 0))


def parse_page(html: str, mark: str | None = None) -> list[Node]:
    """All block elements of a page in page order, the root first."""
    parser = PageParser(mark)
    parser.feed(html)
    parser.close()
    return parser.nodes
