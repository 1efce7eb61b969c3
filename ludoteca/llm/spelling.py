"""Spelling variants: words one edit apart, found with full-text indexes over the vocabulary.

The vocabulary is dealt into blocks of words of one length, each a text with a mark after every word.
An index of a block keeps the order of all its suffixes as ranks, so one look-up narrows an
interval of ranks by a character to the left; an index of the reversed words does the same to the
right. A word and its variant agree in the first or in the second half. So one half is
matched exactly from its end of the word, and the search goes on across the other half with one error allowed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludoteca.llm.skew import spread_join
from ludoteca.session import checkpointed

#: Characters of the words in a block of the index, and of those looked up in it at once.
BLOCK = 2_000_000
#: Intervals followed at once.
TOGETHER = 20_000


class WordIndex:
    """The suffix ranks of words of equal length, given as rows of character codes from 1 on."""

    def __init__(self, words: np.ndarray):
        count, length = words.shape
        text = np.concatenate([words, np.zeros((count, 1), words.dtype)], 1)
        # Ranks of suffixes by their first 1, 2, 4, ... characters; a mark ends a suffix.
        ranks, width = text.astype(np.int64), 1
        while width <= length:
            later = np.zeros_like(ranks)
            later[:, :-width] = ranks[:, width:]
            ranks = np.unique(ranks * (ranks.max() + 1) + later, return_inverse=True)[1].reshape(text.shape)
            width *= 2
        order = np.argsort(ranks, axis=None, kind="stable")
        self.size, self.words, self.letters = text.size, count, int(words.max(initial=0))
        self.word_at = order // (length + 1)
        #: For each rank the character before its suffix, and all (character, rank) in order.
        self.before = np.roll(text, 1, 1).ravel()[order].astype(np.int64)
        self.steps = np.sort(self.before * self.size + np.arange(self.size))

    def extend(self, character: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of suffixes that begin with a character and go on as those in [low, high)."""
        return tuple(np.searchsorted(self.steps, character * self.size + end) for end in (low, high))

    def characters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval, character) for the characters found before the suffixes of each interval."""
        wide = high - low > self.letters
        narrow = np.flatnonzero(~wide)
        sizes = (high - low)[narrow]
        owner = np.repeat(narrow, sizes)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        pairs = np.unique(owner * (self.letters + 1) + self.before[low[owner] + place])
        every = (np.flatnonzero(wide)[:, None] * (self.letters + 1) + np.arange(1, self.letters + 1)).ravel()
        owner, character = np.divmod(np.concatenate([pairs, every]), self.letters + 1)
        return owner[character > 0], character[character > 0]


def _half_search(index: WordIndex, queries: np.ndarray, edit: int, half: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, word) that agree from `half` on and differ by one edit before it.

    `edit` is the length of the index's words less that of the queries: 1, 0 or -1.
    """
    count, length = queries.shape
    exact = np.arange(count), np.zeros(count, int), np.full(count, index.words)
    wrong = tuple(np.zeros(0, int) for _ in range(3))

    def step(states: tuple, character: np.ndarray) -> tuple:
        low, high = index.extend(character, *states[1:])
        alive = low < high
        return states[0][alive], low[alive], high[alive]

    def other(states: tuple, unlike: np.ndarray | None = None) -> tuple:
        """States after one more character of the index's words, `unlike` the query's if given."""
        owner, character = index.characters(*states[1:])
        if unlike is not None:
            keep = character != unlike[owner]
            owner, character = owner[keep], character[keep]
        return step(tuple(column[owner] for column in states), character)

    def joined(a: tuple, b: tuple) -> tuple:
        return tuple(map(np.concatenate, zip(a, b)))

    for at in range(length - 1, -1, -1):
        if edit == 1 and at < half:
            wrong = joined(wrong, other(exact))
        wrong = step(wrong, queries[wrong[0], at])
        if edit == 0 and at < half:
            wrong = joined(wrong, other(exact, queries[exact[0], at]))
        elif edit == -1 and at < half:
            wrong = joined(wrong, exact)
        exact = step(exact, queries[exact[0], at])
    if edit == 1:
        wrong = joined(wrong, other(exact))
    return wrong[0], index.word_at[wrong[1]]


def one_edit_apart(queries: list[str], words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(query, word) places of all pairs that differ by one inserted, deleted or replaced code point.

    `words` are distinct and of one length, and so are `queries`, of a length that differs by at most 1.
    """
    points = [np.frombuffer("".join(side).encode("utf-32-le"), np.uint32).reshape(len(side), -1) for side in (queries, words)]
    alphabet = np.unique(points[1])
    codes = np.searchsorted(alphabet, points[0])
    # Characters that no word has get a code that matches nothing.
    codes = np.where(alphabet[np.minimum(codes, len(alphabet) - 1)] == points[0], codes + 1, len(alphabet) + 1)
    texts = np.searchsorted(alphabet, points[1]) + 1
    edit, length = texts.shape[1] - codes.shape[1], codes.shape[1]
    left, right = WordIndex(texts), WordIndex(texts[:, ::-1])
    found = []
    for at in range(0, len(codes), TOGETHER):
        part = codes[at : at + TOGETHER]
        for index, side, half in ((left, part, length // 2), (right, part[:, ::-1], length - length // 2)):
            query, word = _half_search(index, side, edit, half)
            found.append((query + at) * len(words) + word)
    return np.divmod(np.unique(np.concatenate(found)), len(words))


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", letters: str = "A-Za-z\u00c0-\u00ff") -> DataFrame:
    """(id, run) for every longest run of letters in every text, the letters A-Z made small."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = docs.select(F.col(id_col).alias("id"), F.explode(F.regexp_extract_all(text_col, F.lit(f"[{letters}]+"), F.lit(0))).alias("run"))
    small = F.when(F.col("run").rlike("[A-Z]"), F.translate("run", capitals, capitals.lower())).otherwise(F.col("run"))
    return runs.withColumn("run", small)


def vocabulary(words: DataFrame, word: Column | str = "run", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n): the words of at least `min_length` code points that occur at least `min_count` times.

    `words` has one row per occurrence; NULL is no word.
    """
    named = words.select((F.col(word) if isinstance(word, str) else word).alias("word"))
    return named.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every pair of `words` (word, n) that are one edit apart, in both directions.

    Words of one length are dealt into blocks; those of the same and neighbouring lengths are looked
    up in every block of them, again a block at a time, so no task holds a large part of the vocabulary.
    """
    words = words.withColumn("length", F.length("word"))
    blocks = words.groupBy("length").agg(F.ceil(F.count("*") * F.col("length") / BLOCK).alias("blocks"))
    own = spread_join(words, blocks, "length", "word", "inner").withColumn("block", F.pmod(F.xxhash64("word"), "blocks")).drop("blocks")
    near = own.withColumn("other", F.explode(F.array(*(F.col("length") + k for k in (-1, 0, 1)))))
    near = spread_join(near, blocks.toDF("other", "blocks"), "other", "word", "inner")
    near = near.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))

    # A word is looked up in every such block, and is itself in the block that theirs are looked up in.
    def cell(index: str, part: str, length: str, block: str, asked: bool) -> Column:
        return F.struct(*(F.col(c).cast("long").alias(name) for name, c in
                          (("index", index), ("part", part), ("length", length), ("block", block))), F.lit(asked).alias("asked"))

    cells = near.select("word", "n", F.explode(F.array(cell("other", "part", "length", "block", True),
                                                       cell("length", "block", "other", "part", False))).alias("cell"))

    def search(words: pa.Table) -> pa.Table:
        asked, given = words.filter(words["asked"]), words.filter(pc.invert(words["asked"]))
        query = word = np.zeros(0, int)
        if len(asked) and len(given):
            query, word = one_edit_apart(asked["word"].to_pylist(), given["word"].to_pylist())
        found = given.take(pa.array(word))
        return pa.table({"word": asked["word"].take(pa.array(query)), "near": found["word"], "near_n": found["n"]})

    return (cells.select("word", "n", "cell.*").groupBy("index", "part", "length", "block")
            .applyInArrow(search, "word string, near string, near_n long"))


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of `words` (word, n), whose words are distinct.

    `form` is the most frequent word one edit away (the first in code-point order of equally frequent ones)
    if it is at least `times` as frequent as the word, else NULL. `root` is where the forms end that
    begin with the word; a word without a form is its own root. `n_near` counts the words one edit away.
    """
    words = checkpointed(words.select("word", F.col("n").cast("long").alias("n")))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    fits = -F.col("best.order") >= F.lit(times) * F.col("n")
    rows = checkpointed(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("best.near")).alias("form"),
        F.when(fits, -F.col("best.order")).alias("form_n")))
    # Each round doubles the steps that `root` stands for.
    roots = rows.select("word", F.coalesce("form", "word").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpointed(spread_join(roots, further, "root", "word", "inner"))
        roots = moved.select("word", F.col("next").alias("root"))
        if moved.filter("next != root").isEmpty():
            break
    return rows.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")
