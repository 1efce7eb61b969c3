"""Word and shingle hashes of whole Arrow text batches, computed with numpy.

A word is a run of bytes other than ASCII white space; letters A-Z count as lower case.
Hashes are 64-bit polynomials over random byte codes, so equal words get equal hashes in
every process and two different words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; a longer stretch is cut at white space.
SEGMENT_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _byte_codes() -> np.ndarray:
    codes = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2)
    codes += np.uint64(1)
    codes[65:91] = codes[97:123]
    return codes


_CODES = _byte_codes()
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _position_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse for n positions, grown when needed."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SEGMENT_BYTES + 1024)
        _powers = tuple(
            np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b)]), dtype=np.uint64)
            for b in (_BASE, _BASE_INVERSE)
        )
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and each row's offsets; NULL counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _segments(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of about SEGMENT_BYTES that cut no word."""
    at, end = 0, len(data)
    while at < end:
        stop = min(end, at + SEGMENT_BYTES)
        while stop < end and not _SPACE[data[stop]]:
            gap = np.flatnonzero(_SPACE[data[stop : stop + 4096]])
            stop = stop + int(gap[0]) if len(gap) else min(end, stop + 4096)
        yield at, stop
        at = stop


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each row the offsets of its own words."""
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for at, stop in _segments(data, offsets):
        part = data[at:stop]
        inside = ~_SPACE[part]
        new = first[at:stop]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | new[1:]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | new[1:]
        power, inverse = _position_powers(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODES[part] * power[: len(part)], out=total[1:])
        begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        hashes.append(mix((total[end] - total[begin]) * inverse[begin]))
        starts.append(begin + at)
    starts = np.concatenate(starts)
    return np.concatenate(hashes), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of every run of `width` words; fewer words make one run."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    runs = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        runs = runs * _BASE + hashes[k : len(hashes) - width + 1 + k]
    return np.unique(mix(runs))
