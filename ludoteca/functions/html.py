"""HTML markup to plain text.

A lenient, browser-like reading of markup needs a real tokenizer, so the text
is produced by the standard library's HTML parser inside an Arrow-batched pandas
UDF. The per-row helper only walks one document; all distribution is Spark's.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SKIPPED = frozenset({"script", "style"})
_WS_EDGES = re.compile(r"^\s+|\s+$")


def read_markup(parser: HTMLParser, html: str) -> None:
    """Feed a whole page to a parser, without the tag or comment that the page was cut off in."""
    parser.feed(html)
    # What the parser still holds is text, then perhaps markup without an end.
    parser.rawdata = re.split("<[A-Za-z/!?]", parser.rawdata, maxsplit=1)[0]
    parser.close()


class _TextWalker(HTMLParser):
    """Collects text nodes outside comments, scripts and styles, and the text of each <li>."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.items: list[list[str]] = []
        self._skip = 0
        self._in_item = False
        self._node_open = False

    def handle_starttag(self, tag, attrs):
        self._node_open = False
        if tag in _SKIPPED:
            self._skip += 1
        elif tag == "li":
            self.items.append([])
            self._in_item = True

    def handle_comment(self, data):
        self._node_open = False

    def handle_endtag(self, tag):
        self._node_open = False
        if tag in _SKIPPED:
            self._skip = max(0, self._skip - 1)
        elif tag == "li":
            self._in_item = False
        elif tag in ("ul", "ol"):
            self._in_item = False

    def handle_data(self, data):
        if self._skip:
            return
        # The parser hands over one text node in pieces where it holds a lone "<".
        for parts in (self.parts, self.items[-1]) if self._in_item and self.items else (self.parts,):
            if self._node_open and parts:
                parts[-1] += data
            else:
                parts.append(data)
        self._node_open = True


def _finish(parts: list[str]) -> str:
    return " ".join(parts).replace("\r", " ").replace("\n", " ").strip()


def text_of(html: str | None) -> str | None:
    """Plain text of one HTML fragment; NULL or empty input gives None."""
    if html is None or html == "":
        return None
    walker = _TextWalker()
    read_markup(walker, html)
    return _finish(walker.parts)


def parts_of(html: str | None) -> tuple[str | None, list[str] | None]:
    """Plain text of a fragment and the text of each of its list items."""
    if html is None or html == "":
        return None, None
    walker = _TextWalker()
    read_markup(walker, html)
    return _finish(walker.parts), [_finish(item) for item in walker.items]


@F.pandas_udf(T.StringType())
def html_to_text(html: pd.Series) -> pd.Series:
    """Text nodes joined by one space, entities decoded, line breaks as spaces, trimmed."""
    return html.map(text_of, na_action="ignore").astype(object).where(html.notna(), None)


_PARTS_TYPE = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("items", T.ArrayType(T.StringType())),
])


@F.pandas_udf(_PARTS_TYPE)
def html_parts(html: pd.Series) -> pd.DataFrame:
    """Struct of (text, items): the fragment's text and the text of each <li>."""
    pairs = [parts_of(h) if isinstance(h, str) else (None, None) for h in html]
    return pd.DataFrame({"text": [p[0] for p in pairs], "items": [p[1] for p in pairs]})


def strip_edges(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (Spark's trim keeps tabs)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")
