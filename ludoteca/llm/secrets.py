"""Secrets in texts: known forms, and strings that compression finds new.

A password or key is random: it compresses badly even when the compressor already knows the text
around it and the words that identifiers are made of. Long strings near a sensitive word are
measured by the bytes they add to the compressed text; those that add many are reported. Strings that
adjoin, such as the lines of a key block or the parts of a token between dots, are measured as one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoteca.llm.spans import span_digest

KINDS = ("assign", "access", "hex", "novel")
BASE_KINDS = 3

_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: What a candidate is made of, and the words that make its surroundings sensitive.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}")
#: What stands between candidates that adjoin, and the short last line of a block.
_LINE = r"[\x20\t]*(?:\r?\n|\\n)[\x20\t]*"
_BETWEEN = re.compile(rf"\.(?:[A-Za-z0-9_=-]*\.)?|{_LINE}")
_LAST_LINE = re.compile(rf"{_LINE}[A-Za-z0-9+/]+(?:={{1,2}}(?![A-Za-z0-9=])|(?={_LINE}-----END))")
_SENSITIVE = re.compile(r"passw|passphrase|secret|token|key|auth|bearer|credential|private|signature|login",
                        re.ASCII | re.IGNORECASE)
#: Code points before a candidate that are searched for sensitive words.
CONTEXT = 40
#: Code points on either side that the compressor knows beforehand.
SURROUNDINGS = 400
#: Compressed bytes per character from which a string counts as random.
NOVELTY = 0.68
#: The same for adjoining strings: the longer a random string, the less its first bytes weigh.
JOINED_NOVELTY = 0.62

#: Words that identifiers, paths and configuration files are made of.
_IDENTIFIER_WORDS = """
access account action address admin api app argument array async auth base boolean buffer build cache callback char
class client cloud code column command component config connection constant container content context controller cookie
count create credential current data database date debug default delete description device directory document domain
driver element email enable endpoint engine entry environment error event example exception execute export factory
field file filter format function gateway get global group handler hash header host http https identifier image import
index input insert instance integer interface item json key label language length level library line list local
location lock log login main manager map master member memory message metadata method model module monitor name
network node number object offset open option order output package page parameter parent parser password path pattern
payload permission plugin policy port private process profile project property protocol provider proxy public query
queue range read record register remote request resource response result role route rule schema scope script secret
"""
_compressor: zstandard.ZstdCompressor | None = None


def _compressed(text: str) -> int:
    global _compressor
    if _compressor is None:
        words = zstandard.ZstdCompressionDict(_IDENTIFIER_WORDS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        _compressor = zstandard.ZstdCompressor(level=9, dict_data=words, write_content_size=False, write_checksum=False)
    return len(_compressor.compress(text.lower().encode()))


def novelty(text: str, start: int, end: int) -> float:
    """Compressed bytes per character that text[start:end] adds to the text around it."""
    around = text[max(0, start - SURROUNDINGS) : start] + " " + text[end : end + SURROUNDINGS]
    return (_compressed(around + " " + text[start:end]) - _compressed(around)) / (end - start)


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, order, end) of every secret in a text, sorted; `order` is the kind's place in KINDS."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known = sorted(spans)
    at, reach, last = 0, 0, -1
    runs: list[list[tuple[int, int]]] = []  # adjoining candidates in sensitive surroundings
    sensitive = False
    for m in _CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            reach = max(reach, known[at][2])
            at += 1
        adjoins = last >= 0 and _BETWEEN.fullmatch(text, last, m.start()) is not None
        sensitive = adjoins and sensitive or _SENSITIVE.search(text, max(0, m.start() - CONTEXT), m.start()) is not None
        if reach <= m.start() and sensitive:
            if adjoins and runs and runs[-1][-1][1] == last:
                runs[-1].append(m.span())
            else:
                runs.append([m.span()])
        last = m.end()
    for run in runs:
        start, end = run[0][0], run[-1][1]
        tail = _LAST_LINE.match(text, end)
        end = tail.end() if tail else end
        if (len(run) > 1 or tail) and novelty(text, start, end) >= JOINED_NOVELTY:
            spans.append((start, 3, end))
        else:
            spans += [(a, 3, b) for a, b in run if novelty(text, a, b) >= NOVELTY]
    return sorted(spans)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, found) for every row: found lists (start, order, end) of each span, by start.

    Kinds: a value assigned to a word such as password or token, an access key id, a long run of
    hexadecimal digits, and `novel`, a string that compression finds new and that overlaps none of
    the others. Positions count code points, `end` is exclusive. NULL and empty texts have no spans.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"start": s, "order": o, "end": e} for s, o, e in secret_spans(text.as_py() or "")]
                     for text in batch["text"]]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("order", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, kind)], names=["id", "found"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, found array<struct<start:int,order:int,end:int>>"
    return rows.mapInArrow(search, schema).withColumnRenamed("id", id_col)


def secrets_digest(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts per known form, a hash over their spans and all spans as text; see `span_digest`."""
    return span_digest(found, KINDS, BASE_KINDS, id_col)
