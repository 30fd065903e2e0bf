"""I-Match fingerprints: hashes of a text's terms from randomised lexicons.

The lexicon holds the terms whose inverse document frequency lies in a chosen
band: frequent terms say little about a text, and rare ones change with every
typing error. From it, subsets are drawn at random. A text's distinct terms
that lie in a subset are sorted and hashed; the fingerprint lists one hash per
subset. Dense subsets agree only for nearly equal texts, sparse ones also for
texts that share a part, so the share of agreeing hashes grows with likeness.
A subset can show a shared part if it holds about one of the terms in which
two texts differ, so short texts need dense subsets and long texts sparse ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from stagecraft.llm.columns import col
from stagecraft.llm.words import Words, find_words, in_chunks, mix, segments

#: Subsets by the share of the lexicon they hold: the whole once, then 16 of each quarter of the
#: share before. The sparsest hold about one term of a text with 262,144 terms of the lexicon.
SHARES = (1.0, *(4.0 ** -k for k in range(1, 10) for _ in range(16)))


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of every text, sorted within the text, with the text's number."""
    text = segments(words.first)
    order = np.lexsort((words.hashes, text))
    term, text = words.hashes[order], text[order]
    new = np.ones(len(term), bool)
    new[1:] = (term[1:] != term[:-1]) | (text[1:] != text[:-1])
    return term[new], text[new]


def lexicon(docs: DataFrame, text: str = "text", most: float = 0.05, least: float = 0.0005) -> bytes:
    """Hashes of the terms that occur in a share of ``least`` to ``most`` of all documents.

    Its size has a bound that does not grow with the corpus: 1 / ``least``
    times the mean number of distinct terms in a document.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_terms(find_words(part))[0] for _, part in in_chunks(batch.column(0))]
            term, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(n)], ["term", "n"])

    n_docs = docs.count()
    kept = (docs.select(col(text)).mapInArrow(count, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n"))
            .filter(F.col("n").between(n_docs * least, max(n_docs * most, 1))).select("term"))
    return np.sort(kept.toArrow()["term"].to_numpy().astype(np.int64).view(np.uint64)).tobytes()


@lru_cache(maxsize=2)
def _members(lexicon: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lexicon, and the subsets of each of its terms as a flat list with starts."""
    terms = np.frombuffer(lexicon, np.uint64)
    within = np.empty((len(terms), len(SHARES)), bool)
    for k, share in enumerate(SHARES):
        within[:, k] = ((mix(terms ^ mix(np.full(1, k + 1, np.uint64))) >> np.uint64(11))
                        < np.uint64(int(share * (1 << 53))))
    starts = np.concatenate([[0], np.cumsum(within.sum(axis=1))])
    subsets = [np.nonzero(within[i:i + 4096])[1].astype(np.uint8) for i in range(0, len(terms), 4096)]
    return terms, np.concatenate([np.zeros(0, np.uint8), *subsets]), starts


def fingerprints(texts: pa.Array, lexicon: bytes) -> list[str]:
    """One fingerprint per text: eight hexadecimal digits for each subset."""
    terms, subsets, starts = _members(lexicon)
    term, text = _terms(find_words(texts))
    at = np.minimum(np.searchsorted(terms, term), max(len(terms) - 1, 0))
    known = terms[at] == term if len(terms) else np.zeros(len(term), bool)
    out = np.zeros((len(texts), len(SHARES)), np.uint64)
    n = np.diff(starts)[at[known]] if known.any() else np.zeros(0, np.int64)
    where = np.repeat(starts[at[known]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    np.add.at(out, (np.repeat(text[known], n), subsets[where]), np.repeat(mix(term[known]), n))
    # A text without a term of the lexicon is known by all its terms instead.
    bare = np.bincount(text[known], minlength=len(texts)) == 0
    sums = np.zeros(len(texts), np.uint64)
    np.add.at(sums, text, mix(term))
    out[bare] = mix(sums[bare] + np.uint64(1))[:, None] | np.uint64(1 << 32)
    digits = (out >> np.uint64(32)).astype(">u4")
    return [row.tobytes().hex() for row in digits]


def fingerprint(text: Column, lexicon: bytes) -> Column:
    """The fingerprint of every whole text; equal texts have equal ones, null is an empty text."""
    @arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([f for _, part in in_chunks(texts) for f in fingerprints(part, lexicon)],
                        pa.string())

    return of(text)


def likeness(a: Column, b: Column) -> Column:
    """The share of subsets with equal hashes, among those in which either text has a term."""
    none = F.lit(b"0" * 8)

    def part(x: Column, k: Column) -> Column:
        return F.substring(x.cast("binary"), 8 * k + 1, 8)  # of bytes, so it need not count characters

    subsets = F.sequence(F.lit(0), F.lit(len(SHARES) - 1))
    used = F.filter(subsets, lambda k: (part(a, k) != none) | (part(b, k) != none))
    same = F.filter(subsets, lambda k: (part(a, k) == part(b, k)) & (part(a, k) != none))
    return F.when(a == b, F.lit(1.0)).otherwise(F.size(same) / F.greatest(F.size(used), F.lit(1)))
