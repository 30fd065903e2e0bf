"""Finds stretches of a text that repeat the same words over and over.

A run has a period ``q``: words ``q`` apart are identical, and no neighbouring
word continues it. Runs of enough repeats are found while the words are
appended one by one:

1. A suffix automaton holds every distinct word sequence of the text; its links
   lead from each sequence to shorter endings of it.
2. Appending a word makes this place the last occurrence of all sequences that
   end here, which is the path of links from the current state to the root. A
   link-cut tree keeps such paths as segments with the same last occurrence, so
   that the whole path takes its new place by visiting few segments.
3. A segment that ended ``q`` words ago and holds sequences of ``n`` words shows
   that the last ``n + q`` words have period ``q``. With ``n >= q`` they hold a
   square; where the next word breaks the period, the run is complete.

Every three words of a run return within one period. Only stretches made of
such words are searched, which are few in ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from stagecraft.llm.columns import col, unused
from stagecraft.llm.words import Words, find_words, in_chunks, mix, segments


def suffix_automaton(symbols: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Per state the length of its longest sequence and its link; and the state of every prefix.

    State 1 is the root; 0 stands for no state.
    """
    length, link, after = [0, 0], [0, 0], [{}, {}]
    prefixes, last = [], 1
    for c in symbols:
        new = len(length)
        length.append(length[last] + 1)
        link.append(1)
        after.append({})
        p = last
        while p and c not in after[p]:
            after[p][c] = new
            p = link[p]
        if p:
            q = after[p][c]
            if length[q] != length[p] + 1:
                copy = len(length)
                length.append(length[p] + 1)
                link.append(link[q])
                after.append(after[q].copy())
                while p and after[p].get(c) == q:
                    after[p][c] = copy
                    p = link[p]
                link[q] = copy
                q = copy
            link[new] = q
        prefixes.append(new)
        last = new
    return length, link, prefixes


class LastPlaces:
    """A link-cut tree over the links of an automaton; each path segment knows where it occurred last."""

    def __init__(self, link: list[int]):
        self.up = link.copy()  # the parent in a segment's search tree, or the link that leaves the segment
        self.shorter, self.longer = [0] * len(link), [0] * len(link)
        self.place = [-1] * len(link)  # kept at the root of a segment's search tree

    def _splay(self, x: int) -> None:
        up, shorter, longer = self.up, self.shorter, self.longer

        def rotate(x: int, p: int) -> None:
            g = up[p]
            if shorter[g] == p:
                shorter[g] = x
            elif longer[g] == p:
                longer[g] = x
            if shorter[p] == x:
                moved = shorter[p] = longer[x]
                longer[x] = p
            else:
                moved = longer[p] = shorter[x]
                shorter[x] = p
            if moved:
                up[moved] = p
            up[p], up[x] = x, g
            self.place[x] = self.place[p]

        while (p := up[x]) and (shorter[p] == x or longer[p] == x):
            g = up[p]
            if g and (shorter[g] == p or longer[g] == p):
                rotate(*((p, g) if (shorter[g] == p) == (shorter[p] == x) else (x, p)))
                rotate(x, up[x])
            else:
                rotate(x, p)

    def move(self, state: int, place: int) -> Iterator[tuple[int, int]]:
        """Gives the path from ``state`` to the root a new place.

        Yields the segments it had: their longest state on the path and their last place.
        """
        below, x = 0, state
        while x:
            self._splay(x)
            before, cut = self.place[x], self.longer[x]
            if before >= 0:
                yield x, before
            self.place[cut] = before
            self.longer[x] = below
            below, x = x, self.up[x]
        self.place[below] = place


def runs(symbols: list[int], repeats: int, least: int) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs of at least ``least`` symbols and ``repeats`` periods."""
    length, link, prefixes = suffix_automaton(symbols)
    places, found, n = LastPlaces(link), [], len(symbols)
    for i, state in enumerate(prefixes):
        for x, before in places.move(state, i):
            q = i - before
            size = length[x] + q
            if size >= repeats * q and size >= least and (i + 1 == n or symbols[i + 1] != symbols[i + 1 - q]):
                found.append((i + 1 - size, size, q))
    return found


def returning(words: Words, repeats: int, least: int) -> Iterator[tuple[int, int]]:
    """Stretches of words that hold all runs: every three words occur again near enough."""
    h, count = words.hashes, np.diff(words.first)
    text = segments(words.first)
    step = np.uint64(0xD1342543DE82EF95)
    at = np.flatnonzero(np.repeat(words.first[1:], count) - np.arange(len(h)) >= 3)
    grams = mix((h[at] * step + h[at + 1]) * step + h[at + 2] + mix(text[at].astype(np.uint64)))
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    gap = np.where(same, at[order[1:]] - at[order[:-1]], len(h) + 1)
    near = np.full(len(at), len(h) + 1)
    near[order[1:]] = gap
    near[order[:-1]] = np.minimum(near[order[:-1]], gap)
    while True:
        at, near = at[near <= len(h)], near[near <= len(h)]
        if not len(at):
            return
        fresh = np.concatenate([[True], (np.diff(at) > 2) | (text[at[1:]] != text[at[:-1]])])
        group = np.cumsum(fresh) - 1
        starts = at[fresh]
        ends = at[np.concatenate([np.flatnonzero(fresh)[1:], [len(at)]]) - 1] + 3
        size = (ends - starts)[group]
        keep = (near * repeats <= size) & (size >= least)
        if keep.all():
            yield from zip(starts.tolist(), ends.tolist())
            return
        at, near = at[keep], near[keep]


def text_runs(texts: pa.Array, repeats: int, least: int) -> list[list[tuple[int, int, int]]]:
    """The runs of every text by start and period; starts count the text's words from 0."""
    words = find_words(texts)
    out: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    for lo, hi in returning(words, repeats, least):
        text = int(np.searchsorted(words.first, lo, side="right")) - 1
        symbols = np.unique(words.hashes[lo:hi], return_inverse=True)[1].tolist()
        shift = lo - int(words.first[text])
        out[text] += [(s + shift, n, q) for s, n, q in runs(symbols, repeats, least)]
    return [sorted(x, key=lambda r: (r[0], r[2])) for x in out]


def _collapsed(text: bytes, found: list[tuple[int, int, int]]) -> str:
    words = text.split()  # bytes are split at ASCII white space alone
    if found:
        kept = np.ones(len(words), bool)
        for start, n, q in found:
            kept[start + q:start + n] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode()


def collapse_runs(docs: DataFrame, repeats: int = 4, least: int = 6, text: str = "text") -> DataFrame:
    """``docs`` with every run of repeated words cut down to its first period.

    A run has at least ``least`` words and ``repeats`` periods (3 or more).
    ``text`` becomes the words that stay, joined by one blank; words end at
    ASCII white space. Adds ``runs``: ``start`` (word number from 0), ``length``
    and the smallest ``period`` in words, ordered by start and period. A null
    text becomes an empty one without runs. Searching takes memory in
    proportion to the longest stretch of a text that repeats itself.
    """
    if repeats < 3:
        raise ValueError("a run needs at least three periods")
    @arrow_udf("runs array<struct<start: long, length: long, period: long>>, text string")
    def collapsed(texts: pa.Array) -> pa.Array:
        found, left = [], []
        for _, part in in_chunks(texts):
            own = text_runs(part, repeats, least)
            found += own
            left += [_collapsed((t or "").encode(), r) for t, r in zip(part.to_pylist(), own)]
        cuts = np.concatenate([[0], np.cumsum(list(map(len, found)))]).astype(np.int32)
        flat = np.array([r for x in found for r in x], np.int64).reshape(-1, 3)
        rows = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], ["start", "length", "period"])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(cuts), rows), pa.array(left, pa.string())],
                                          ["runs", "text"])

    held = unused(docs, "collapsed")
    return docs.withColumn(held, collapsed(col(text))).select(
        *(col(held)["text"].alias(c) if c.lower() == text.lower() else col(c) for c in docs.columns
          if c.lower() != "runs"), col(held)["runs"].alias("runs"))
