"""Near-duplicate documents by MinHash.

1. Each text becomes its set of word shingles and, from it, a signature of many universal
   hash minima. Texts with equal sets are one class from here on, however many there are.
2. Signatures are cut into bands; classes that agree on a band are candidates. Candidates are
   gathered with connected components over one edge per class and band, never all pairs.
3. Inside each candidate group (dealt into blocks when it is large) signatures rule pairs out
   and full shingle sets confirm the links.
4. Connected components of the confirmed links are the groups of near duplicates.

A link is missed only when two texts agree on no band; `band_width` keeps that below one in
100,000 for two texts exactly at the threshold, and far below for closer ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludoteca.llm import wordhash
from ludoteca.llm.components import connected_components
from ludoteca.llm.skew import likely_in, spread_join
from ludoteca.session import stored

MINIMA = 168
#: Largest chance that two texts at the threshold agree on no band.
MISS = 1e-5
#: Signatures of linked texts agree less than the threshold minus this once in 10**7 pairs.
MARGIN = 0.15
#: Shingles compared in one task; larger candidate groups are dealt into blocks.
BLOCK_SHINGLES = 1_000_000
#: Each document counts as so many shingles more, which bounds the documents of a block.
DOCUMENT_COST = 256

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 1 << 31, (MINIMA, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, (MINIMA, 1), dtype=np.uint32)


def band_width(percent: int) -> int:
    """The most minima a band may hold for links of `percent` similarity to be found."""
    fits = [r for r in range(1, 13) if (1 - (percent / 100) ** r) ** (MINIMA // r) <= MISS]
    return max(fits, default=1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of every hash function over a set of shingle hashes."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 1024):
        np.minimum(lowest, (_FACTORS * values[at : at + 1024] + _SHIFTS).min(1), out=lowest)
    return lowest


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    hashes, offsets = wordhash.words(*wordhash.text_bytes(texts))
    for start, end in zip(offsets[:-1], offsets[1:]):
        yield wordhash.shingles(hashes[start:end], width)


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """(id, n_shingles, content: 128-bit hash of the shingle set, signature); no shingles, no content."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                sets = list(_shingle_sets(part["text"], width))
                yield pa.RecordBatch.from_arrays([
                    part["id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.md5(s).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                ], names=["id", "n_shingles", "content", "signature"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"id {kind}, n_shingles long, content binary, signature binary")


def _bands(rows: int) -> Column:
    """One hash for every `rows` minima of a signature."""
    return F.array(*[F.xxhash64(F.lit(k), F.substring("signature", 4 * rows * k + 1, 4 * rows))
                     for k in range(MINIMA // rows)])


def _candidates(classes: DataFrame) -> DataFrame:
    """(node, root): classes that agree on a band, directly or through others, share a root."""
    members = classes.select("id", F.explode("bands").alias("band"))
    hubs = members.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    return connected_components(spread_join(members, hubs.drop("n"), "band", "id", "inner"), "id", "hub")


def links_within(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first set that it is linked to, directly or through others.

    Sets are visited breadth first, and each is compared only with those not reached yet.
    """
    signatures = np.array([signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    values, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    seen = np.zeros(len(values), bool)
    group = np.full(len(sets), -1)
    left = np.arange(len(sets))
    while len(left):
        first, left = left[0], left[1:]
        group[first] = first
        reached = [first]
        while reached and len(left):
            at = reached.pop()
            agree = (signatures[left] == signatures[at]).mean(1)
            close = left[agree >= percent / 100 - MARGIN]
            own = tokens[starts[at] : starts[at + 1]]
            seen[own] = True
            if len(close) > 200:
                shared = np.add.reduceat(seen[tokens], starts[:-1], dtype=np.int64)[close]
            else:
                shared = np.array([np.count_nonzero(seen[tokens[starts[x] : starts[x + 1]]]) for x in close], int)
            seen[own] = False
            linked = close[100 * shared >= percent * (sizes[close] + sizes[at] - shared)]
            group[linked] = first
            reached.extend(linked)
            left = left[group[left] < 0]
    return group


def _confirmed(docs: DataFrame, candidates: DataFrame, width: int, percent: int) -> DataFrame:
    """(id, linked): each candidate with a text that it is linked to within its block."""
    blocks = candidates.groupBy("root").agg(
        F.ceil(F.sum(F.col("n_shingles") + DOCUMENT_COST) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.expr("filter(sequence(0, blocks - 1), x -> x != own or blocks = 1)"))
    # Stored, it tells its real size: texts stay in place while the list of candidates is small. Once it isn't,
    # only texts of candidates are shuffled.
    dealt = stored(spread_join(candidates, blocks, "root", "id", "inner").withColumn("own", own)
                   .select("id", "root", "own", other.alias("other"))
                   .select("id", "root", F.least("own", "other").alias("lower"), F.greatest("own", "other").alias("upper")))

    def link(block: pa.Table) -> pa.Table:
        ids = block["id"].combine_chunks()
        text = block["text"].cast(pa.large_string()).combine_chunks()
        return pa.table({"id": ids, "linked": ids.take(links_within(list(_shingle_sets(text, width)), percent))})

    kind = docs.schema["id"].dataType.simpleString()
    return (likely_in(docs, dealt, "id").join(dealt, "id").groupBy("root", "lower", "upper")
            .applyInArrow(link, f"id {kind}, linked {kind}").filter("id != linked"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """(id_col, n_shingles, component_id, kept) for every row of `docs`.

    Two texts are linked when their sets of `width`-word shingles have a Jaccard similarity of
    at least `percent` / 100; component_id is the smallest id reachable over links, and kept
    marks the row that has it. Letters A-Z count as lower case. A text of fewer words is one
    shingle; a NULL, empty or blank text has none and is linked with nothing. Rows repeated
    under one id are marked alike; a row without an id is kept and linked with nothing.
    Other columns, whatever their names, are not looked at.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = stored(_sketches(docs, width).withColumn("bands", F.when(F.col("content").isNotNull(), _bands(band_width(percent))))
                      .drop("signature"))
    # Equal shingle sets have equal bands, so one shuffle, with copies collapsed before it, makes the classes.
    equal = stored(sketches.filter("content is not null").groupBy("content").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"),
        F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")))
    candidates = stored(_candidates(equal.filter("id is not null")).withColumnRenamed("node", "id")
                        .join(equal.groupBy("id").agg(F.max("n_shingles").alias("n_shingles")), "id"))
    links = _confirmed(docs, candidates, width, percent)
    roots = connected_components(links, "id", "linked").withColumnRenamed("node", "id")
    groups = (equal.select("content", "id", "copies").join(roots, "id", "left").filter("copies > 1 or root is not null")
              .select("content", F.coalesce("root", "id").alias("root")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("root", "id"))
    return (spread_join(sketches.drop("bands"), groups, "content", "id")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.col("id").eqNullSafe(component).alias("kept")))
