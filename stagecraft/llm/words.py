"""Words of whole Arrow string arrays as 64-bit hashes, found with numpy.

The UTF-8 bytes of many texts are scanned together. A word is a longest run of
bytes whose entry in a byte-class table is not zero; its hash is a polynomial
of the mapped bytes modulo 2**64, passed through a mixer, so equal words have
equal hashes in every text and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
CHUNK_BYTES = 1 << 18  # of texts handled at a time; their words take many times that
SCAN_BYTES = 1 << 19
_powers = np.ones((2, 1), np.uint64)


def mix(z: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mixer (the splitmix64 finaliser)."""
    z = z ^ (z >> np.uint64(30))
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


def byte_classes(separators: bytes, lower: bool = False) -> np.ndarray:
    """A table giving each byte a random 64-bit value, or 0 for a separator."""
    table = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


#: Words end at ASCII white space: tab, the line ends and the blank.
PLAIN = byte_classes(b"\t\n\v\f\r ")


class Words(NamedTuple):
    """Words of consecutive texts: byte spans, hashes and each text's first word."""

    data: np.ndarray  # the bytes of the texts
    texts: np.ndarray  # where each text starts in data, and the end
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words


def _power(n: int) -> np.ndarray:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
        grown = np.repeat(steps, max(n, SCAN_BYTES), axis=1)
        grown[:, 0] = 1
        _powers = np.multiply.accumulate(grown, axis=1)
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array without copying, and the texts' offsets; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, where, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[
        texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def _spans(data: np.ndarray, cuts: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and polynomials of the words of some bytes; none spans one of the ``cuts``."""
    mapped = table[data]
    inside = np.zeros(len(data) + 1, bool)
    np.not_equal(mapped, 0, out=inside[:-1])
    begins, stops = inside.copy(), inside[:-1].copy()
    begins[1:] &= ~inside[:-1]
    stops &= ~inside[1:]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    stops[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    power = _power(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mapped * power[0, :len(data)], out=sums[1:])
    return starts, ends, (sums[ends] - sums[starts]) * power[1][starts]


def find_words(texts: pa.Array, table: np.ndarray = PLAIN, size: int = SCAN_BYTES) -> Words:
    """All words of ``texts``; no word spans two texts.

    ``size`` bytes are scanned at once, so that a long text, or a long word,
    takes memory for its words and not several times its bytes.
    """
    data, offsets = text_bytes(texts)
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for at in range(0, len(data), size):
        lo, hi = np.searchsorted(offsets, [at, at + size])
        starts, ends, sums = _spans(data[at:at + size], offsets[lo:hi] - at, table)
        starts, ends = starts + at, ends + at
        if at and len(starts) and starts[0] == at and table[data[at - 1]] and offsets[lo] != at:
            first, last, total = (x[-1:] for x in parts[-1])  # this word began before
            total += sums[:1] * np.uint64(pow(_BASE, int(last[0] - first[0]), 1 << 64))
            last[0], starts, ends, sums = ends[0], starts[1:], ends[1:], sums[1:]
        if len(starts):
            parts.append((starts, ends, sums))
    starts, ends, sums = (np.concatenate(x) for x in zip(*parts)) if len(parts) > 2 else parts[-1]
    return Words(data, offsets, starts, ends, mix(sums), np.searchsorted(starts, offsets))


def in_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of ``texts`` holding about ``size`` bytes or one text, with their first index."""
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size)))
        to = min(to, len(texts))
        yield at, texts.slice(at, to - at)
        at = to


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside one text, and each text's first run.

    A text of one to ``n - 1`` words gives one run holding all of them.
    """
    h, count = words.hashes, np.diff(words.first)
    step = np.uint64(0xD1342543DE82EF95)
    out, keep = h.copy(), np.ones(len(h), bool)
    short = np.flatnonzero((count > 0) & (count < n))
    whole = h[words.first[short]]
    for k in range(1, n):
        run = out[:max(len(h) - k, 0)]
        run *= step
        run += h[k:]
        keep[(words.first[1:] - k)[count >= k]] = False
        longer = count[short] > k
        whole[longer] = whole[longer] * step + h[words.first[short[longer]] + k]
    out[words.first[short]], keep[words.first[short]] = whole, True
    first = np.concatenate([[0], np.cumsum(np.where((count > 0) & (count < n), 1, np.maximum(count - n + 1, 0)))])
    return mix(out[keep]), first


def segments(first: np.ndarray) -> np.ndarray:
    """The text number of every item, given each text's first item."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
