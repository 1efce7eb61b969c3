"""Token counts of texts by finite-state transducers compiled from a tokenizer file.

A byte-pair tokenizer cuts a text into words and merges each word's symbols. Both steps run as
finite-state machines here:

* The word splitter is an automaton over character classes. Long texts are cut into chunks; each
  chunk's map from entry state to exit state is computed for all chunks at once, the maps are
  composed by a parallel prefix scan, and then every chunk knows the state it starts in.
* The word machine reads a word token by token. Its states are the vocabulary's tokens, and an arc
  leads to each token that merging leaves as it is after the one before. One path spells a word, and
  a word's count is the number of its arcs. Arcs are worked out when first met.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters per chunk of the prefix scan.
CHUNK = 64
#: Characters split at once; texts are gathered up to it, longer ones are cut at white space.
BATCH_CHARACTERS = 1 << 20
#: Arcs of the word machine and starts of words that each process keeps; all are dropped beyond it.
KEPT_ARCS = 400_000
#: Symbols of a word that are looked up at once to find the token they start with.
LOOK_AHEAD = 6
#: Words that are kept, and the longest of them.
KEPT_WORDS, KEPT_WORD = 400_000, 64

_SPACE, _LETTER, _NUMBER, _OTHER, _SHORT_ENDING, _LONG_ENDING = range(6)
#: Next state of the word splitter for (state, class): 0 between tokens, 1 in letters, 2 in other
#: characters, 3 and 4 with one and two characters of an ending such as 's or 're to go.
_NEXT = np.array([[0, 1, 0, 2, 3, 4], [0, 1, 0, 2, 3, 4], [0, 1, 0, 2, 2, 2], [0] * 6, [3] * 6], np.uint8)
_STARTS = np.array([[0, 1, 1, 1, 1, 1], [0, 0, 1, 1, 1, 1], [0, 1, 1, 0, 0, 0], [0] * 6, [0] * 6], bool)

_PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


@lru_cache(1)
def _classes() -> np.ndarray:
    """Class of every Unicode character."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)], np.uint8)
    table[[9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _SPACE
    return table


@lru_cache(1)
def _maps() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every map from entry to exit state that a text can have, numbered from 0 for that of no text.

    Returns the number after one more character of a class, the number of two maps one after the
    other, and the state that each leads to from state 0.
    """
    maps = [tuple(range(len(_NEXT)))]
    for known in maps:  # grows while it is read
        maps += {tuple(_NEXT[list(known), kind].tolist()) for kind in range(_NEXT.shape[1])} - set(maps)
    number = {known: k for k, known in enumerate(maps)}
    longer = [[number[tuple(_NEXT[list(known), kind].tolist())] for kind in range(_NEXT.shape[1])] for known in maps]
    joined = [[number[tuple(then[state] for state in first)] for then in maps] for first in maps]
    return np.array(longer, np.uint8), np.array(joined, np.uint8), np.array([known[0] for known in maps], np.uint8)


def _entry_states(classes: np.ndarray) -> np.ndarray:
    """State of the splitter at the start of each row of a (chunks, CHUNK) array of classes."""
    longer, joined, exits = _maps()
    maps = np.zeros(len(classes), np.uint8)
    for column in classes.T:
        maps = longer[maps, column]
    reach = 1
    while reach < len(maps):
        maps[reach:] = joined[maps[:-reach], maps[reach:]]
        reach *= 2
    return np.concatenate([np.zeros(1, np.uint8), exits[maps[:-1]]])


def split_words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word of a normalised text."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = _classes()[points]
    quotes = np.flatnonzero(points[:-1] == ord("'"))
    for at in quotes:
        if points[at + 1] in (115, 116, 109, 100):
            classes[at] = _SHORT_ENDING
        elif text[at + 1 : at + 3] in ("re", "ve", "ll"):
            classes[at] = _LONG_ENDING
    rows = np.zeros(-(-len(points) // CHUNK) * CHUNK, np.uint8)
    rows[: len(points)] = classes
    rows = rows.reshape(-1, CHUNK)
    state = _entry_states(rows)
    starts = np.empty(rows.shape, bool)
    for k, column in enumerate(rows.T):
        starts[:, k] = _STARTS[state, column]
        state = _NEXT[state, column]
    starts = starts.ravel()[: len(points)]
    edges = np.append(np.flatnonzero(starts | (classes == _SPACE)), len(points))
    begins = np.flatnonzero(starts)
    return begins, edges[np.searchsorted(edges, begins) + 1]


class WordMachine(dict):
    """Number of tokens of each word, worked out by the transducer when a word is first asked for."""

    def __init__(self, vocabulary: dict[str, int], merges: list, ending: str):
        super().__init__()
        letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
        spare = iter(range(256, 512))
        self.letters = [chr(b) if b in letters else chr(next(spare)) for b in range(256)]
        self.final = {c: chr(0xE000 + k) for k, c in enumerate(self.letters)}
        self.ending = ending
        pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
        self.ranks = {(self._symbols(a), self._symbols(b)): k for k, (a, b) in reversed(list(enumerate(pairs)))}
        self.halves = {a + b: (a, b) for a, b in self.ranks}
        made = set(self.halves)
        # Each token comes of one merge, later than those of its halves: its edges tell when it was what.
        self.ordered = len(made) == len(self.ranks) and all(
            self.ranks.get(self.halves.get(half), -1) < rank for pair, rank in self.ranks.items() for half in pair)
        self.edges: tuple[dict[str, list], dict[str, list]] = {}, {}
        # A trie of the tokens: children by symbol, and under "" the token that ends at a node.
        self.trie: dict = {}
        self.shorter: dict[str, str] = {}
        for token in made | set(self.letters) | set(self.final.values()):
            node = self.trie
            for symbol in token:
                node = node.setdefault(symbol, {})
            node[""] = token
        self.forget()
        self.reach = max(map(len, made), default=1)
        for token in made:
            self.shorter[token] = self._longest(token[:-1])

    def forget(self) -> None:
        """Drop all arcs met so far."""
        self.held = 0
        self.follows: dict[str, dict[str, bool]] = {}
        self.ahead: dict[str, str] = {}

    def _longest(self, symbols: str) -> str:
        """The longest token that a string of symbols starts with; kept if its first few tell."""
        node, token = self.trie, ""
        for read, symbol in enumerate(symbols):
            if symbol not in node:
                break
            node = node[symbol]
            if "" in node:
                token = node[""]
        else:
            read = len(symbols)
        if read < LOOK_AHEAD:
            self.held += 1
            self.ahead[symbols[:LOOK_AHEAD]] = token
        return token

    def _symbols(self, token: str) -> str:
        """A vocabulary entry with its word ending folded into the last symbol."""
        if not token.endswith(self.ending) or token == self.ending:
            return token
        token = token.removesuffix(self.ending)
        return token[:-1] + self.final[token[-1]]

    def merged(self, symbols: str) -> list[str]:
        """The tokens that merging by rank makes of a string of symbols."""
        parts = list(symbols)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """What stands at the left (0) or right (1) end of a token while it is merged, each with the rank that ends it."""
        known = self.edges[side].get(token)
        if known is None:
            known, part, until = [], token, float("inf")
            while part in self.halves:
                known.append((part, until))
                until = self.ranks[self.halves[part]]
                part = self.halves[part][side]
            known.append((part, until))
            self.edges[side][token] = known
        return known

    def _stay_apart(self, before: str, token: str) -> bool:
        """Whether no merge joins the end of one token to the start of the next; of equal merges the left one is first."""
        ranks = self.ranks
        for right, right_until in self._edge(before, 1):
            for left, left_until in self._edge(token, 0):
                rank = ranks.get((right, left))
                if rank is not None and rank < right_until and rank <= left_until:
                    return False
        return True

    def _may_follow(self, token: str, before: str) -> bool:
        """Whether two tokens stay as they are side by side; a text's tokens are the one such chain."""
        arcs = self.follows.setdefault(before, {})
        if token not in arcs:
            self.held += 1
            if before and self.ordered:
                arcs[token] = self._may_follow(token, "") and self._stay_apart(before, token)
            else:
                arcs[token] = self.merged(before + token) == ([before, token] if before else [token])
        return arcs[token]

    def __missing__(self, word: str) -> int:
        symbols = "".join([self.letters[b] for b in word.encode("utf-8", "surrogatepass")])
        symbols = symbols[:-1] + self.final[symbols[-1]]
        if self.held > KEPT_ARCS:
            self.forget()
        ahead, follows, shorter, none = self.ahead, self.follows, self.shorter, {}
        path, at, before, end = [], 0, "", len(symbols)
        # Only one path leads to each place in a word, so a place without a way on is never tried again.
        closed = set()
        token = ahead.get(symbols[:LOOK_AHEAD]) or self._longest(symbols[: self.reach])
        while True:
            arcs = follows.get(before, none)
            while token:
                known = arcs.get(token)
                if (self._may_follow(token, before) if known is None else known) and at + len(token) not in closed:
                    break
                token = shorter.get(token)
            if token:
                path.append(token)
                at += len(token)
                if at == end:
                    break
                before = token
                token = ahead.get(symbols[at : at + LOOK_AHEAD]) or self._longest(symbols[at : at + self.reach])
            else:
                closed.add(at)
                last = path.pop()
                at -= len(last)
                before, token = path[-1] if path else "", shorter.get(last)
        if len(word) <= KEPT_WORD:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = len(path)
        return len(path)


class TokenCounter:
    """Counts tokens as the tokenizer in a .json file makes them, without added start or end tokens.

    The file must describe byte-pair merging with a word ending over lower-cased words. Special
    tokens written out in a text count as one token each.
    """

    def __init__(self, definition: dict):
        model = definition["model"]
        steps = definition["pre_tokenizer"].get("pretokenizers", [{}])
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or steps[0].get("pattern", {}).get("Regex") != _PRE_TOKENS:
            raise ValueError("the tokenizer is not one of byte pairs with word endings")
        special = [t["content"] for t in definition["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.words = WordMachine(model["vocab"], model["merges"], model["end_of_word_suffix"])

    def _normalised(self, text: str) -> str:
        # Letters are lowered one by one, so a capital sigma is always a plain small one.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _counted(self, texts: list[str]) -> list[int]:
        """Tokens of each text; texts are joined by spaces, which no word crosses."""
        ends = np.cumsum([len(text) + 1 for text in texts])
        joined = " ".join(texts) + " "
        begins, stops = split_words(joined)
        words = self.words
        tokens = np.array([words[joined[a:b]] for a, b in zip(begins.tolist(), stops.tolist())], np.int64)
        total = np.concatenate([[0], np.cumsum(tokens)])
        return np.diff(total[np.searchsorted(begins, ends)], prepend=0).tolist()

    def _pieces(self, text: str) -> Iterator[str]:
        """A normalised text in stretches of bounded length that cut no word."""
        at = 0
        while len(text) - at > BATCH_CHARACTERS:
            space = re.compile(r"\s").search(text, at + BATCH_CHARACTERS)
            stop = space.start() if space else len(text)
            yield text[at:stop]
            at = stop
        yield text[at:]

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; NULL counts as empty."""
        totals, parts, owners, size = [0] * len(texts), [], [], 0

        def flush() -> None:
            for owner, tokens in zip(owners, self._counted(parts) if parts else ()):
                totals[owner] += tokens
            parts.clear()
            owners.clear()

        for k, text in enumerate(texts):
            text = text or ""
            plain = self.special.split(text) if self.special and "<" in text else [text]
            totals[k] += len(plain) - 1
            for part in plain:
                for piece in self._pieces(self._normalised(part)):
                    parts.append(piece)
                    owners.append(k)
                    size += len(piece)
                    if size > BATCH_CHARACTERS:
                        flush()
                        size = 0
        flush()
        return totals


@lru_cache(2)
def load_counter(path: str) -> TokenCounter:
    with open(path, encoding="utf-8") as file:
        return TokenCounter(json.load(file))


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_bytes, n_tokens) for every row: UTF-8 bytes and tokens of the whole text.

    `tokenizer` is the path of a tokenizer file, which is sent to every executor. NULL and empty texts
    count 0. Repeated rows are counted alike.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(SparkFiles.get(name))
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                size = pc.fill_null(pc.binary_length(part["text"]), 0).cast(pa.int64())
                tokens = pa.array(counter.count(part["text"].to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([part["id"], size, tokens], names=["id", "n_bytes", "n_tokens"])
        counter.words.clear()  # the process may go on to other work
        counter.words.forget()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return rows.mapInArrow(count, schema).withColumnRenamed("id", id_col)
