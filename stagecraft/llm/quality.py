"""Quality rules whose cutoffs carry a statistical guarantee.

Every rule scores a document from 0 to ``BINS`` and rejects scores above a
cutoff. Cutoffs come from labelled documents: per stratum and rule, cutoffs
are tried from the one that rejects least, and one is certified while an exact
binomial test shows that it rejects at most the allowed share of good
documents. The allowed share is divided among the rules, most of it for the
one that tells most, and the error probability among all strata and rules
(Bonferroni), so with probability
``1 - delta`` no stratum loses more than ``alpha`` of its good documents. Of
the certified cutoffs the one that separates bad from good documents best is
used. A rule without enough labels, or without use, rejects nothing.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from stagecraft.llm.columns import col, others, unused, with_fields
from stagecraft.llm.words import (PLAIN, Words, byte_classes, find_words, in_chunks, mix, segments,
                                  windows)

BINS = 200
#: Each rule's part of the good documents that may be rejected.
PARTS = {"signs": 0.8, "capitals": 0.1, "copied_words": 0.1}
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_signs",
           "n_capitals")
_LINES = byte_classes(b"\n")
#: Symbols are # * $ % & | < >; signs are those and ! ? = + ~ ^ _ @ \ / { } [ ].
_SYMBOL, _SIGN, _CAPITAL = (np.isin(np.arange(256), list(x)) for x in (
    b"#*$%&|<>", b"#*$%&|<>!?=+~^_@\\/{}[]", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_CODE_POINT = (PLAIN != 0) & ((np.arange(256) & 0xC0) != 0x80)


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of ``flags`` are set between consecutive ``bounds``."""
    cuts = bounds.tolist()
    return np.array([np.count_nonzero(flags[a:b]) for a, b in zip(cuts, cuts[1:])], np.int64)


def _repeats(hashes: np.ndarray, first: np.ndarray, size: int = 1 << 21) -> np.ndarray:
    """For every item, whether its text holds an equal item at another place.

    ``first`` has each text's first item. Equal items are looked for among about ``size`` at a time.
    """
    keys = hashes ^ np.repeat(mix(np.arange(len(first) - 1, dtype=np.uint64)), np.diff(first))
    parts, again = -(-len(keys) // size), np.zeros(len(keys), bool)
    for p in range(parts):
        own = np.flatnonzero(keys % np.uint64(parts) == p) if parts > 1 else slice(None)
        _, which, count = np.unique(keys[own], return_inverse=True, return_counts=True)
        again[own] = count[which] > 1
    return again


def _copied_lines(texts: pa.Array, words: Words) -> np.ndarray:
    """How many lines with a word equal an earlier line of their text."""
    lines = find_words(texts, _LINES)
    holds = np.searchsorted(words.starts, lines.starts) < np.searchsorted(words.starts, lines.ends)
    text = segments(lines.first)[holds]
    _, first = np.unique(lines.hashes[holds] ^ mix(text.astype(np.uint64)), return_index=True)
    n = len(texts)
    return np.bincount(text, minlength=n) - np.bincount(text[first], minlength=n)


def text_metrics(texts: pa.Array) -> list[np.ndarray]:
    """The ``METRICS`` of every text."""
    words = find_words(texts)
    runs, first = windows(words, 3)
    again, repeated = np.flatnonzero(_repeats(runs, first)), np.zeros(len(words.hashes) + 2, bool)
    for i in range(0, len(again), 1 << 20):
        run = again[i:i + (1 << 20)]
        text = np.searchsorted(first, run, side="right") - 1
        at = words.first[text] + run - first[text]
        for k in range(3):
            repeated[at + k] = True
    per_byte = [_per_text(t[words.data], words.texts) for t in (_CODE_POINT, _SYMBOL, _SIGN, _CAPITAL)]
    return [np.diff(words.first), per_byte[0], per_byte[1], _copied_lines(texts, words),
            _per_text(repeated[:len(words.hashes)], words.first), per_byte[2], per_byte[3]]


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the ``METRICS`` of every whole text; all are 0 for null or empty texts."""
    @arrow_udf(", ".join(f"{m} long" for m in METRICS))
    def metrics(texts: pa.Array) -> pa.Array:
        parts = [text_metrics(part) for _, part in in_chunks(texts)]
        columns = [np.concatenate(p) for p in zip(*parts)] or [np.zeros(0)] * len(METRICS)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(METRICS))

    # Not repeated for a filter on the measures, which would double the work.
    return with_fields(docs, metrics.asNondeterministic()(col(text)), *METRICS)


def scores() -> dict[str, Column]:
    """The rules: shares of a document's words, characters or lines, in ``BINS`` steps."""
    def share(part: str, whole: str) -> Column:
        ratio = F.col(part) / F.greatest(F.col(whole), F.lit(1))
        return F.least(F.floor(ratio * BINS), F.lit(BINS)).cast("int")

    return {"signs": share("n_signs", "n_words"), "capitals": share("n_capitals", "word_chars"),
            "copied_words": share("n_repeat_words", "n_words")}


def binomial_tail(k: int, n: int, p: float) -> float:
    """The probability of at most ``k`` successes in ``n`` trials, summed exactly."""
    if k >= n:
        return 1.0
    log = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
           + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1)]
    top = max(log)
    return min(1.0, math.exp(top) * math.fsum(math.exp(x - top) for x in log))


def certified_cutoff(good: np.ndarray, bad: np.ndarray, alpha: float, delta: float) -> int:
    """The best cutoff proven to reject at most ``alpha`` of the good documents.

    ``good`` and ``bad`` count documents per score. Returns ``BINS``, which
    rejects nothing, if no lower cutoff is certified or helps.
    """
    best, cutoff = 0.0, BINS
    n, n_bad = int(good.sum()), max(int(bad.sum()), 1)
    for c in range(BINS - 1, -1, -1):
        lost, caught = int(good[c + 1:].sum()), int(bad[c + 1:].sum())
        if lost > alpha * n or binomial_tail(lost, n, alpha) > delta:
            break
        gain = caught / n_bad - lost / n
        if gain > best:
            best, cutoff = gain, c
    return cutoff


def fit_cutoffs(labelled: DataFrame, good: Column, stratum: str, alpha: float = 0.05,
                delta: float = 0.05) -> DataFrame:
    """One row per stratum with its cutoff for each rule, from all labelled documents.

    ``labelled`` has the ``METRICS``. Only counts per stratum, rule, score and
    label reach the driver, however many documents are labelled; rows whose
    ``good`` is null do not count.
    """
    rules = scores()
    counted = (labelled.select(col(stratum).alias("stratum"), good.alias("good"),
                               F.explode(F.create_map(*(x for name, s in rules.items()
                                                        for x in (F.lit(name), s)))).alias("rule", "score"))
               .filter(F.col("good").isNotNull())
               .groupBy("stratum", "rule", "score", "good").count())
    seen = defaultdict(lambda: np.zeros((2, BINS + 1), np.int64))
    for r in counted.toLocalIterator():
        seen[r["stratum"], r["rule"]][int(r["good"]), r["score"]] += r["count"]
    strata = list(dict.fromkeys(s for s, _ in seen))
    tests = max(1, len(strata) * len(rules))
    rows = [(s, *(certified_cutoff(seen[s, r][1], seen[s, r][0], alpha * PARTS[r], delta / tests)
                  for r in rules)) for s in strata]
    kind = labelled.schema[stratum].dataType.simpleString()
    return labelled.sparkSession.createDataFrame(
        rows, f"stratum {kind}, " + ", ".join(f"{r} int" for r in rules))


def accepted(docs: DataFrame, cutoffs: DataFrame, stratum: str, name: str = "accepted") -> DataFrame:
    """``docs``, which have the ``METRICS``, with whether every rule of the stratum accepts them.

    Documents of a stratum without cutoffs are accepted.
    """
    rules = scores()
    held = unused(docs, "cutoffs")
    # One row per stratum that has labels.
    table = F.broadcast(cutoffs.select(F.col("stratum").alias(held + "_of"),
                                       F.struct(*rules).alias(held)))
    passes = [s <= F.col(held)[r] for r, s in rules.items()]
    verdict = passes[0]
    for p in passes[1:]:
        verdict = verdict & p
    return (docs.join(table, col(stratum).eqNullSafe(F.col(held + "_of")), "left")
            .select(*others(docs, name), F.coalesce(verdict, F.lit(True)).alias(name)))
