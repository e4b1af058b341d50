"""Parse an HTML page into lines, one per text block, each with its tag count."""

from __future__ import annotations

import re
import string
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

# HTML element categories.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = _HEADING_TAGS | {"p"}
CONTAINER_TAGS = frozenset("article body div html main section td".split())
_BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "address aside blockquote br caption center dd details dialog dl dt fieldset figcaption figure footer "
        "form header hgroup hr legend li menu nav ol pre summary table tbody tfoot th thead tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_AUTO_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())

# Boilerplate is detected by tag, by ARIA role, and by keywords in a class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright disclaimer footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sharing sidebar social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
# A class or id with one of these prefixes describes the page's layout or topic, e.g. "has-sidebar".
_QUALIFIERS = frozenset("category has no tag with without".split())
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
# A few lines, such as a category and a date, may appear before or after a title.
MAX_TITLE_DISTANCE = 3
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
# int() rejects strings with thousands of digits. Eight digits already exceed the maximum code point.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element whose text spans lines ``first`` to ``stop - 1``.

    ``article`` is the enclosing element that the page declares as its article or main content, if any.
    """

    tag: str
    parent: Element | None = field(default=None, repr=False)
    kind: str = ""
    is_furniture: bool = False
    is_silent: bool = False
    first: int = 0
    stop: int = 0
    has_title: bool = False
    article: Element | None = field(default=None, repr=False)

    @property
    def declares_article(self) -> bool:
        return self.tag == "main" or (self.tag == "article" and self.has_title)


@dataclass(slots=True)
class Line:
    """A block's text, the number of ``tags`` since the previous line, and whether it is mostly links."""

    text: str
    tags: int
    is_links: bool
    block: Element


def _is_boilerplate(tag: str, attributes: dict[str, str | None]) -> bool:
    if tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    element_id = attributes.get("id") or ""
    keywords = _BOILERPLATE_KEYWORDS
    if tag in _HEADING_TAGS:
        # A heading's id is a slug of its text, and a "header" class does not make it boilerplate.
        element_id, keywords = "", keywords - {"header"}
    for name in f"{attributes.get('class') or ''} {element_id}".split():
        words = [
            word.lower().rstrip(string.digits) for word in _NAME_TOKEN.findall(name)
        ]
        if words and words[0] not in _QUALIFIERS and not keywords.isdisjoint(words):
            return True
    return False


class Page(HTMLParser):
    """A page parsed into ``lines`` and block ``elements`` (parents first). Tolerates malformed markup."""

    def __init__(self, html: str):
        super().__init__()
        self.lines: list[Line] = []
        self.elements = [Element("html")]
        self._open, self._open_blocks = self.elements[:], self.elements[:]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._tags = self._link_chars = 0
        self.feed(_LONG_NUMERIC_ENTITY.sub(r"&#\1", html))
        # On unterminated markup, close() would retry from every subsequent "<", taking quadratic time.
        if not _MARKUP_START.match(self.rawdata):
            self.close()
        self._end_line()
        for element in self._open:
            element.stop = len(self.lines)
        self._mark_furniture()
        self._mark_article()

    def _wrappers(self) -> set[Element]:
        """Propagate ``has_title`` upwards and return the content wrappers, which are never boilerplate.

        Wrappers are ``main``, an ``article`` with a title, a ``div`` or ``form`` with a title and over
        75% of the text, and all of their ancestors.
        """
        prefix_sums = list(
            accumulate((len(line.text) for line in self.lines), initial=0)
        )
        wrappers = set()
        for element in reversed(self.elements[1:]):
            element.parent.has_title |= element.has_title or element.tag == "h1"
            has_main_content = (
                element.has_title
                and prefix_sums[element.stop] - prefix_sums[element.first]
                > 0.75 * prefix_sums[-1]
            )
            if (
                element in wrappers
                or element.declares_article
                or (has_main_content and element.tag in ("div", "form"))
            ):
                wrappers |= {element, element.parent}
        return wrappers

    def _mark_furniture(self) -> None:
        wrappers = self._wrappers()
        for element in self.elements[1:]:
            element.is_furniture |= element.parent.is_furniture
            element.is_furniture &= element not in wrappers

    def _mark_article(self) -> None:
        """Set each element's enclosing ``article``.

        An untitled article qualifies only if it is the sole article; nested in another, it is treated as
        a comment. An article's title is not boilerplate, even inside a header.
        """
        articles = [
            element
            for element in self.elements
            if element.tag == "article" and not element.is_furniture
        ]
        for element in self.elements[1:]:
            enclosing = element.article = element.parent.article
            if enclosing and enclosing.tag == "article":
                is_comment = element.tag == "article" and not element.has_title
                element.is_furniture |= is_comment or element.parent.is_furniture
                element.is_furniture &= (
                    element.tag != "h1"
                    or element.first > enclosing.first + MAX_TITLE_DISTANCE
                )
            elif element.declares_article or [element] == articles:
                element.article = element

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...]>`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_line()
            innermost_tag = self._open_blocks[-1].tag
            if (innermost_tag == "p" and tag != "br") or (
                innermost_tag == tag and tag in _AUTO_CLOSED_TAGS
            ):
                self._close(innermost_tag)
        elif tag in _AUTO_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        attributes = dict(attrs)
        is_boilerplate = _is_boilerplate(tag, attributes)
        skip_text = (
            self._open[-1].is_silent
            or tag in _NON_TEXT_TAGS
            or (
                is_boilerplate
                and not is_block
                and not self._open_tags["code"]
                and not self._open_tags["pre"]
            )
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style") or "") is not None
        )
        css_class = attributes.get("class") or ""
        element = Element(
            tag,
            self._open_blocks[-1],
            css_class,
            is_boilerplate,
            skip_text,
            len(self.lines),
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self._open_blocks.append(element)
            self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_silent:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._open_blocks[-1]:
                self._end_line()
                self._open_blocks.pop().stop = len(self.lines)
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(
                    text,
                    self._tags,
                    self._link_chars > 0.7 * len(text),
                    self._open_blocks[-1],
                )
            )
            self._tags = 0
        self._pieces, self._link_chars = [], 0
