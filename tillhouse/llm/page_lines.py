"""Split an HTML page into lines, one per text block, in a single pass over the parser events.

Line breaks follow browser rendering rather than source newlines, so minifying a page does not change its lines.
"""

import re
from collections import Counter
from itertools import count
from typing import NamedTuple

from tillhouse.llm.markup import TolerantParser

# Container elements group text blocks. Block elements start a new line.
CONTAINER_TAGS = {"article", "body", "center", "div", "html", "main", "section"}
BLOCK_TAGS = CONTAINER_TAGS | set(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 header hr legend li menu nav ol p pre summary table td th tr ul".split()
)

# Void elements, which have no content, and the open elements that each start tag implicitly closes.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Elements whose content is not body text.
SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Boilerplate is detected by tag name, ARIA role, or a keyword in the class or id.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu nav navbar navigation newsletter notice pagination popup promo related share sidebar social "
    "sponsor sponsored subscribe".split()
)

# A class with one of these words, such as "has-sidebar", describes the element's content or neighbours, not its type.
QUALIFIERS = {"category", "has", "no", "tag", "with", "without"}

_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class ElementContext(NamedTuple):
    """An open element and the state it inherits from its ancestors."""

    tag: str = ""
    container: int = 0
    outer_container: int = 0
    unread: bool = False
    furniture: str = ""
    in_article: bool = False


class TextLine(NamedTuple):
    """A block's text, its link character count, the tag count since the previous line, and the element it starts in."""

    text: str
    link_chars: int
    tags: int
    place: ElementContext


def extract_text_lines(html: str) -> list[TextLine]:
    """Return the non-empty lines, with character references decoded and whitespace collapsed to single spaces."""
    parser = _LineParser()
    parser.read(html)
    parser.end_line()
    return parser.lines


class _LineParser(TolerantParser):
    def __init__(self):
        super().__init__()
        self.lines: list[TextLine] = []
        self._open = [ElementContext()]
        self._open_tags = Counter()
        self._numbers = count(1)
        self._pieces = []
        self._link_chars = 0
        self._tags = 0
        self._place = ElementContext()
        self._in_link = False

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
            if tag != "br":
                self._close("p")
            while self._open[-1].tag in IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._close(self._open[-1].tag)
        self._tags += 1
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attributes)
        if tag not in VOID_TAGS:
            self._open.append(self._enter(tag, dict(attributes)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCK_TAGS:
            self.end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._open[-1].unread or not (self._pieces or data.strip()):
            return
        if not self._pieces:
            self._place = self._open[-1]
        self._pieces.append(data)
        if self._in_link and self._open_tags["a"]:
            self._link_chars += len(" ".join(data.split()))

    def end_line(self) -> None:
        if self._pieces:
            self.lines.append(
                TextLine(
                    " ".join("".join(self._pieces).split()),
                    self._link_chars,
                    self._tags,
                    self._place,
                )
            )
            self._pieces, self._link_chars, self._tags = [], 0, 0

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            self._open_tags[self._open.pop().tag] -= 1

    def _enter(self, tag: str, attributes: dict) -> ElementContext:
        parent = self._open[-1]
        is_main = tag == "main" or attributes.get("role") == "main"
        is_article = is_main or tag == "article"
        boilerplate_type = _get_boilerplate_type(tag, attributes)
        # A header inside an article holds the title, so it is not boilerplate.
        boilerplate_type = (
            ""
            if boilerplate_type == "header" and parent.in_article
            else boilerplate_type
        )
        # Some sites wrap the whole page in a single form, or in an element with a class such as "sidebar-layout".
        in_page_wrapper = is_main or (
            parent.furniture == "form" and (is_article or boilerplate_type)
        )
        effective_type = (
            boilerplate_type
            if in_page_wrapper
            else parent.furniture or boilerplate_type
        )

        is_hidden = "hidden" in attributes or "display:none" in (
            attributes.get("style") or ""
        ).replace(" ", "")
        is_inline_boilerplate = boilerplate_type != "" and tag not in BLOCK_TAGS
        is_skipped = (
            parent.unread or is_hidden or is_inline_boilerplate or tag in SKIPPED_TAGS
        )

        # Treat an article as a single container, regardless of its internal structure.
        container_ids = parent.container, parent.outer_container
        if tag == "article" or (
            not parent.in_article and (is_article or tag in CONTAINER_TAGS)
        ):
            container_ids = next(self._numbers), parent.container
        return ElementContext(
            tag,
            *container_ids,
            is_skipped,
            effective_type,
            parent.in_article or is_article,
        )


def _get_boilerplate_type(tag: str, attributes: dict) -> str:
    """Return the boilerplate type indicated by an element's tag, role, class or id, or an empty string if none."""
    if tag in BOILERPLATE_TAGS:
        return tag
    if not attributes or tag in ("html", "body", "main"):
        return ""
    if attributes.get("role") in BOILERPLATE_ROLES:
        return attributes["role"]
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)}
        if tokens & BOILERPLATE_KEYWORDS and not tokens & QUALIFIERS:
            return min(tokens & BOILERPLATE_KEYWORDS)
    return ""
