"""Parse an HTML page into a stream of tag and word tokens, and into blocks of visible text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_CONTAINER_TAGS = set("article body center div html main section td".split())
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hgroup hr legend li menu nav ol p pre summary table tbody tfoot"
    " th thead tr ul".split()
)
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li option p td th tr".split())
_RELEVANT_ATTRIBUTES = {"class", "id", "role", "itemprop", "hidden", "style"}

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select textarea".split()
)
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb"
    " breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies"
    " dialog disqus footer header masthead menu menubar modal nav navbar navigation newsletter"
    " notice pager pagination popup promo related replies reply share sharing sidebar social"
    " sponsor sponsored subscribe toolbar topbar".split()
)
_HEADER_NAMES = {"header", "masthead"}
# A class such as "has-sidebar" or "tag-cookies" describes an element's content, not its purpose.
_DESCRIPTIVE_CLASS = re.compile(r"\b(has|with|without|no|tag|category)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"(?<=&#)0*([0-9]{8})[0-9]*")


class Block(NamedTuple):
    """The text between two block boundaries, whose words are the page's ``tokens[start:end]``."""

    start: int
    end: int
    mostly_links: bool


@dataclass(slots=True)
class Element:
    """An HTML element that contains the page's ``blocks[first:end]``.

    ``role`` is derived from the markup: ``article``, ``main``, ``furniture`` (boilerplate),
    ``heading`` (boilerplate unless inside an article), ``invisible``, ``container`` or ``None``.
    """

    tag: str
    token: str
    role: str | None
    first: int
    parent: Element | None = field(repr=False, compare=False)
    end: int = 0


class Page(HTMLParser):
    """An HTML page parsed into ``tokens``, ``blocks`` and ``elements``, tolerating malformed markup.

    Elements are listed in closing order, so children come before their parents.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tokens: list[str] = []
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self._open: list[Element] = []
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._link_chars = self._open_invisible = 0
        # Truncate numeric character references to eight digits, which is already outside the
        # Unicode range, because Python rejects integer strings with thousands of digits.
        self.feed(_OVERLONG_REFERENCE.sub(r"\1", html) if "&#" in html else html)
        self.close()
        self._end_block()
        while self._open:
            self._end_element()

    @classmethod
    def restore(cls, tokens: list[str], outline: list) -> Page:
        """Rebuild a page from its ``tokens`` and :meth:`outline` without reparsing the HTML."""
        page, (blocks, elements, parents) = cls(""), outline
        page.tokens, page.blocks = tokens, [Block(*block) for block in blocks]
        page.elements = [Element(*fields, None, end) for *fields, end in elements]
        for element, parent in zip(page.elements, parents):
            element.parent = None if parent is None else page.elements[parent]
        return page

    def outline(self) -> list:
        """Serialize the blocks and elements as flat lists of plain values."""
        index_by_id = {
            id(element): index for index, element in enumerate(self.elements)
        }
        elements = [
            (elem.tag, elem.token, elem.role, elem.first, elem.end)
            for elem in self.elements
        ]
        return [
            self.blocks,
            elements,
            [index_by_id.get(id(elem.parent)) for elem in self.elements],
        ]

    def text(self, block: Block) -> str:
        """Return the block's words, joined by single spaces."""
        return " ".join(self.tokens[block.start : block.end])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open_invisible:
            self._end_block()
        if self._open and _is_implicitly_closed(self._open[-1].tag, tag):
            self._end_element()
        token, role = _classify_tag(
            tag, tuple(attr for attr in attrs if attr[0] in _RELEVANT_ATTRIBUTES)
        )
        self.tokens.append(token)
        if tag not in _VOID_TAGS:
            parent = self._open[-1] if self._open else None
            self._open.append(Element(tag, token, role, len(self.blocks), parent))
            self._open_tags[tag] += 1
            self._open_invisible += role == "invisible"

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._open_invisible:
            self._end_block()
        self.tokens.append(f"</{tag} >")
        if self._open_tags.get(tag):
            while self._end_element().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open_invisible:
            self._text.append(data)
            self._link_chars += len(data.strip()) if self._open_tags.get("a") else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do, instead of failing."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i: int, j: int) -> int:
        """Skip line number tracking, which is not needed here."""
        return j

    def _end_block(self) -> None:
        if self._text and (words := "".join(self._text).split()):
            mostly_links = self._link_chars > 0 and 2 * self._link_chars > len(
                " ".join(words)
            )
            self.blocks.append(
                Block(len(self.tokens), len(self.tokens) + len(words), mostly_links)
            )
            self.tokens += words
        self._text, self._link_chars = [], 0

    def _end_element(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        self._open_invisible -= element.role == "invisible"
        element.end = len(self.blocks)
        if element.end > element.first:
            self.elements.append(element)
        return element


def _is_implicitly_closed(open_tag: str, new_tag: str) -> bool:
    if open_tag == "p":
        return new_tag in _BLOCK_TAGS and new_tag != "br"
    return open_tag == new_tag and open_tag in _IMPLICITLY_CLOSED_TAGS


@lru_cache(maxsize=4096)
def _classify_tag(
    tag: str, attrs: tuple[tuple[str, str | None], ...]
) -> tuple[str, str | None]:
    """Return a start tag's token and role. The token contains a space so it never equals a word."""
    attr_map = {name: value or "" for name, value in attrs}
    token = f"<{tag} {attr_map.get('class', '')}>"
    labels = " ".join(attr_map.get(name, "") for name in ("class", "id", "role"))
    names = {
        part.lower() for part in _NAME_PART.findall(_DESCRIPTIVE_CLASS.sub("", labels))
    }
    boilerplate_markers = (names & _BOILERPLATE_NAMES) | ({tag} & _BOILERPLATE_TAGS)
    if tag in ("html", "body"):
        return token, "container"
    if (
        tag in _INVISIBLE_TAGS
        or "hidden" in attr_map
        or _HIDDEN_STYLE.search(attr_map.get("style", ""))
    ):
        return token, "invisible"
    if tag == "main" or attr_map.get("role") == "main":
        return token, "main"
    if tag not in _BLOCK_TAGS:
        # Classes on inline elements are mostly for styling, such as "comment" in highlighted code.
        return token, (
            "invisible" if boilerplate_markers - {"comment", *_HEADER_NAMES} else None
        )
    if boilerplate_markers:
        return token, "heading" if boilerplate_markers <= _HEADER_NAMES else "furniture"
    if (
        tag == "article"
        or attr_map.get("role") == "article"
        or attr_map.get("itemprop") == "articleBody"
    ):
        return token, "article"
    return token, "container" if tag in _CONTAINER_TAGS else None
