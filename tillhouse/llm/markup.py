"""Extend the standard library's streaming HTML parser to tolerate the malformed markup found in web crawls."""

import re
from html.parser import HTMLParser

# Python's int() rejects strings with thousands of digits. Eight digits already exceed the Unicode range.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#(?=\d{8})0*(\d{1,8})\d*")

# Matches a tag or comment left unterminated at the end of the page.
_UNCLOSED_TAG_PATTERN = re.compile(r"<[a-zA-Z/!?]")


class TolerantParser(HTMLParser):
    """Parses malformed HTML as a browser would, in cases where the base class raises or emits markup as text."""

    def read(self, html: str) -> None:
        """Parse a complete page and dispatch its events to the handlers."""
        self.feed(_OVERSIZED_CHARREF_PATTERN.sub(r"&#\1", html))
        if not _UNCLOSED_TAG_PATTERN.match(self.rawdata):
            self.close()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat everything from ``<![`` to the next ``>`` as a comment, as HTML does."""
        return self.parse_bogus_comment(start, report)
