"""Main text of web pages by deducing each host's page template.

Pages of one host are filled-in copies of a few templates. Tokens (elements and texts) that occur
equally often on exactly the same pages belong to one part of a template. These classes nest: their
elements frame the slots that a page fills, and a text inside or beside an element of its own class is
the template's. What remains in the slots, those of the article if there is one, is the main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoteca.functions.html import read_markup
from ludoteca.llm.skew import spread_join
from ludoteca.session import stored

#: Pages with different texts that must share a token before it can be the template's.
TEMPLATE_PAGES = 3

_ARTICLE = {"article", "main"}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = _ARTICLE | set("""address aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr html li nav ol p pre section summary table tbody tfoot thead tr ul""".split())
#: Elements that end when one of the same set begins beside them.
_ENDED_BY = {**dict.fromkeys(_BLOCKS - {"html", "body"}, {"p"}), "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"},
             "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
#: Elements that hold others and keep them from ending ones further out.
_FENCES = set("article aside blockquote body div dl footer form header main nav ol section table td th ul".split())
_NOT_TEXT = set("""aside audio button canvas dialog footer form head iframe input label menu nav noscript object script
select style svg template textarea title video""".split())
#: Elements whose ids name their subject.
_SECTIONS = set("section h1 h2 h3 h4 h5 h6".split())
#: Words in a class, id or role that mark menus, notices, adverts and comments.
_NOT_TEXT_NAMES = set("""ad ads advert advertisement adverts adsense alert banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies dialog disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice
notification overlay pager pagination popup promo promoted promotion recommended related replies respond search share sharing
sidebar signup skip social sponsor sponsored subscribe subscription toolbar topbar widget""".split())
_COMMENTS = {"comment", "comments", "disqus", "replies", "respond"}
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def _names(attributes: list[tuple[str, str | None]], of: tuple[str, ...] = ("class", "id", "role")) -> str:
    """The words of an element's class, id and role."""
    values = " ".join(value or "" for name, value in attributes if name in of)
    return " ".join(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", values).lower()))


class Element(NamedTuple):
    """An element of a page; `above` is the number of the one around it."""

    tag: str
    path: str  # the names from the root to the element
    above: int
    aside: bool  # whether its tag or a hiding attribute sets it apart from main text
    named: str  # its own name, if a word in it tells of a menu, notice, advert or comments
    comments: int  # how many elements for comments it is in


class Page(HTMLParser):
    """The elements of a page and its texts, block by block.

    `texts` lists (element, block, text), where an element is its place in `elements`.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", "", 0, False, "", 0)]
        self.open = [0]
        self.texts: list[tuple[int, int, str]] = []
        self.block = 0
        read_markup(self, html)

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        ended = _ENDED_BY.get(tag, ())
        for k in range(len(self.open) - 1, 0, -1):
            name = self.elements[self.open[k]].tag
            if name in ended:
                del self.open[k:]
                break
            if name in _FENCES:
                break
        self.block += tag in _BLOCKS
        if tag in _VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        above = self.elements[self.open[-1]]
        aside, named, comments, names = tag in _NOT_TEXT, "", above.comments, ""
        if tag == "header":
            aside = not any(self.elements[k].tag in _ARTICLE for k in self.open)
        if attributes:
            given = dict(attributes)
            names = _names(attributes)
            aside = (aside or "hidden" in given or given.get("aria-hidden") == "true"
                     or bool(_HIDDEN.search(given.get("style") or "")))
            telling = set(names.split())
            if tag in _SECTIONS or "section" in telling:
                telling = set(_names(attributes, ("class", "role")).split())
            if tag not in _ARTICLE | {"html", "body"} and not _NOT_TEXT_NAMES.isdisjoint(telling):
                named = f"{tag}.{names}"
                comments += not _COMMENTS.isdisjoint(telling)
        path = f"{above.path}/{tag}" + (f".{names}" if names else "")
        self.elements.append(Element(tag, path, self.open[-1], aside, named, comments))
        self.open.append(len(self.elements) - 1)

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)  # in HTML the slash means nothing

    def handle_endtag(self, tag: str) -> None:
        self.block += tag in _BLOCKS
        for k in range(len(self.open) - 1, 0, -1):
            if self.elements[self.open[k]].tag == tag:
                del self.open[k:]
                return

    def handle_data(self, data: str) -> None:
        if self.elements[self.open[-1]].tag not in ("script", "style", "title"):
            self.texts.append((self.open[-1], self.block, data))

    def _around_main_text(self) -> set[int]:
        """The elements around the page's article, or else those around most of its text."""
        size = [0] * len(self.elements)
        for k, _, text in self.texts:
            size[k] += len(text.strip())
        for k in range(len(size) - 1, 0, -1):
            size[self.elements[k].above] += size[k]
        for tag in ("article", "main"):
            # Each comment may be an article too, but is in more elements for comments than the page's own.
            found = [k for k, e in enumerate(self.elements) if e.tag == tag and size[k]]
            if found:
                at, around = max(found, key=lambda k: (-self.elements[k].comments, size[k])), set()
                while at:
                    around.add(at)
                    at = self.elements[at].above
                return around
        return {k for k, e in enumerate(self.elements)
                if 2 * size[k] > size[0] and not e.comments and (e.tag == "form" or e.tag not in _NOT_TEXT)}

    def blocks(self, boilerplate: set[str] | None = None) -> list[tuple[str, int, str]]:
        """(path, mark, text) of every block of main text, white space made single.

        Blocks are those in articles, or else in main elements, or else all. `boilerplate` has the names
        that the host's template confirms; None takes every telling name. A mark stands for
        the path and whole text of a block, parts that are left out included.
        """
        around = self._around_main_text()
        out, inside = [False], [0]
        for k, e in enumerate(self.elements[1:], 1):
            apart = e.aside or bool(e.named) and (boilerplate is None or e.named in boilerplate)
            out.append(out[e.above] or apart and k not in around)
            inside.append(2 if e.tag == "article" else max(inside[e.above], int(e.tag == "main")))
        found = []
        for _, group in groupby(self.texts, lambda text: text[1]):
            parts = list(group)
            shown = [(k, text) for k, _, text in parts if not out[k]]
            text = " ".join("".join(text for _, text in shown).split())
            if text:
                path = self.elements[parts[0][0]].path
                whole = text if len(shown) == len(parts) else " ".join("".join(text for *_, text in parts).split())
                found.append((inside[shown[0][0]], path, xxhash.xxh64_intdigest(f"{path}\n{whole}") - (1 << 63), text))
        level = max((block[0] for block in found), default=0)
        return [block[1:] for block in found if block[0] == level]


def page_tokens(html: str) -> list[tuple[str, int, int, int | None]]:
    """(element, mark of a text or 0, occurrences, hash of the page's main text) of a page's tokens.

    Elements are paths, which begin with a slash, and telling names; "" stands for the page. Paths
    have no hash.
    """
    page = Page(html)
    blocks = page.blocks(set())
    whole = xxhash.xxh64_intdigest("\n".join(text for *_, text in blocks)) - (1 << 63)
    tokens = [(path, 0, n, None) for path, n in Counter(e.path for e in page.elements[1:]).items()]
    tokens += [(name, 0, 1, whole) for name in {"", *(e.named for e in page.elements)}]
    return tokens + [(*text, n, whole) for text, n in Counter(block[:2] for block in blocks).items()]


def _rank(path: str) -> int:
    """1 to 6 for headings, 7 for other elements."""
    heading = re.match(r"h([1-6])(?:\.|$)", path.rsplit("/", 1)[-1])
    return int(heading[1]) if heading else 7


def fill_of(html: str, boilerplate: set[str] | None, template_texts: set[int]) -> str:
    """What a page puts into the slots of its template, those of its articles if it has any.

    A heading that the template repeats stays where it titles a text of the page's own.
    """
    blocks = Page(html).blocks(boilerplate)
    kept, titled = [], 0
    # From the last block to the first, `titled` is the rank below which a heading titles what follows it.
    for path, mark, text in reversed(blocks):
        rank = _rank(path)
        if mark not in template_texts or rank < titled:
            kept.append(text)
            titled = rank
        elif rank == 7:
            titled = 0
    return "\n".join(kept[::-1] or [text for *_, text in blocks])


def _page_tokens(pages: DataFrame) -> DataFrame:
    """(host, page, element, mark, n, whole) for the tokens of every page; see `page_tokens`."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                rows = [(host, page, *token) for host, page, html in zip(*(part[c].to_pylist() for c in ("host", "page", "html")))
                        for token in page_tokens(html)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[k] for row in rows], kind) for k, kind in
                     enumerate((pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["host", "page", "element", "mark", "n", "whole"])

    return pages.mapInArrow(tokens, "host string, page long, element string, mark long, n long, whole long")


def _template_tokens(tokens: DataFrame) -> DataFrame:
    """(token) for the texts that are part of a host's template, and for names that several of its pages have.

    The name "" tells that the host has enough pages to know its template. A token is a hash of (host, element, mark).
    """
    # A token's occurrence vector is kept as one number, and copies of a page count once, so a host of
    # any size is summed in every task.
    token = ["host", "element", "mark"]
    vectors = stored(tokens.groupBy(*token, "whole").agg(F.bit_xor(F.xxhash64("page", "n")).alias("vector"), F.count("*").alias("pages"))
                     .groupBy(*token).agg(F.bit_xor("vector").alias("vector"),
                                          F.when(F.count("whole") > 0, F.count("whole")).otherwise(F.sum("pages")).alias("pages"))
                     .filter(F.col("pages") >= TEMPLATE_PAGES))
    is_path = F.col("element").startswith("/")
    names = vectors.filter((F.col("mark") == 0) & ~is_path)
    # A text belongs to the template part that an element of its class opens, around it or beside it.
    above = ["host", "vector", "above"]
    opened = vectors.filter((F.col("mark") == 0) & is_path).withColumn("above", F.regexp_replace("element", "[^/]*$", "")).select(*above).distinct()
    steps = F.split("element", "/")
    around = F.transform(F.sequence(F.lit(1), F.size(steps) - 1), lambda k: F.concat(F.array_join(F.slice(steps, 1, k), "/"), F.lit("/")))
    framed = vectors.filter("mark != 0").withColumn("above", F.explode(around)).join(opened, above, "left_semi")
    return names.select(*token).unionByName(framed.select(*token)).distinct().select(F.xxhash64(*token).alias("token"))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id_col, url_col, text) for every page: its article, one line per block.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles, hidden parts, reader
    comments and texts that the host's template repeats are left out, also inside articles; nothing else is. A heading that the template repeats
    inside articles stays if a text of the page's own follows it.
    An element around the article always stays, and one that only its name sets apart goes if several
    pages of the host have it, or the host has too few to tell. Character references are decoded and white
    space inside a block is one space. Without an article element, a page's text is all that its host's
    template does not repeat; a page with nothing else keeps the template's texts. A NULL or empty page has an empty text; pages without a host share one
    template; repeated rows are treated alike.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"),
                        host.alias("host"))
    rows = rows.withColumn("page", F.xxhash64("id", "url"))
    tokens = stored(_page_tokens(rows.select("host", "page", "html")))
    # Each page gets only those parts of the template that it has itself.
    own = tokens.filter((F.col("mark") != 0) | ~F.col("element").startswith("/")).select(
        "page", "element", "mark", F.xxhash64("host", "element", "mark").alias("token"))
    found = (spread_join(own, stored(_template_tokens(tokens)), "token", "page", "inner").groupBy("page")
             .agg(F.collect_set(F.when(F.col("mark") == 0, F.col("element"))).alias("names"),
                  F.collect_set(F.when(F.col("mark") != 0, F.col("mark"))).alias("texts")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("html", "names", "texts"))
            texts = [fill_of(html, set(names) if names else None, set(marks or ()))
                     for html, names, marks in zip(*columns)]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string())], names=["id", "url", "text"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, url string, text string"
    return rows.join(found, "page", "left").mapInArrow(extract, schema).toDF(id_col, url_col, "text")
