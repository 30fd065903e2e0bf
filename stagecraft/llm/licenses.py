"""Finds license texts in documents by patience alignment with templates.

A document is scanned for places that hold enough words of a template close
together. There, words that occur once in both the place and the template are
matched, the longest run of matches in the same order anchors the alignment,
and the gaps between anchors are aligned in the same way. The coverage is the
share of the template's words that found a partner, so a copy may be wrapped,
re-punctuated, or have words added, changed or left out.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from stagecraft.llm.columns import col, with_fields
from stagecraft.llm.words import byte_classes, find_words, in_chunks, segments

_GNU_HEADER = (
    "This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "{kind} License as published by the Free Software Foundation, either version {version} of the License")
_GNU_TITLE = (
    "GNU {kind} License Version {version} Free Software Foundation, Inc. Everyone is permitted to copy and "
    "distribute verbatim copies of this license document, but changing it is not allowed.")
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met: Redistributions of source code must retain the above copyright "
    "notice, this list of conditions and the following disclaimer. Redistributions in binary form must "
    "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution.")

_GNU = {"GPL": "General Public", "LGPL": "Lesser General Public", "AGPL": "Affero General Public"}
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
       "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_VERSIONS = (("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0"))


class Template(NamedTuple):
    """Words by which a license is known: a ``notice`` that names it, a file's ``header``, or its own ``text``."""

    license: str
    kind: str
    words: str


#: Notices hold just the words that name a license, so that what stands around them may vary. Headers
#: are what publishers ask for in each file. Long licenses are known by their titles and first sentences.
TEMPLATES = [
    Template("All rights reserved", "notice", "All rights reserved"),
    Template("Apache-2.0", "notice", "Licensed under the Apache License, Version 2.0"),
    Template("Apache-2.0", "notice", "under the Apache License 2.0"),
    Template("MIT", "notice", "under the MIT License"),
    Template("MPL-2.0", "notice", "under the Mozilla Public License 2.0"),
    *(Template(f"CC-{kind}-4.0", "notice", words.format(kind=kind, name=name)) for kind, name in _CC.items()
      for words in ("Licensed under CC {kind} 4.0", "Creative Commons {name} 4.0 International")),
    *(Template(f"{name}-{version}", "notice", f"GNU {_GNU[name]} License {written}") for name, version in _VERSIONS
      for written in (f"version {version.removesuffix('.0')}", f"v{version}", f"v{version.removesuffix('.0')}")),
    *(Template(name, "notice", f"SPDX-License-Identifier: {name}") for name in (
        "MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0", *map("-".join, _VERSIONS),
        *(f"CC-{kind}-4.0" for kind in _CC))),
    Template("MIT", "text", (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files, to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to "
        "do so, subject to the following conditions: The above copyright notice and this permission "
        "notice shall be included in all copies or substantial portions of the Software.")),
    Template("Apache-2.0", "header", (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0")),
    Template("Apache-2.0", "text", (
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ "
        "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION")),
    Template("BSD-2-Clause", "text", _BSD_CONDITIONS),
    Template("BSD-3-Clause", "text", _BSD_CONDITIONS + (
        " Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
        "or promote products derived from this software without specific prior written permission.")),
    Template("ISC", "text", (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
        "copies.")),
    Template("MPL-2.0", "header", (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
        "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.")),
    Template("MPL-2.0", "text", (
        "Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor means each individual or legal "
        "entity that creates, contributes to the creation of, or owns Covered Software.")),
    *(Template(f"{name}-{version}", "header",
               _GNU_HEADER.format(what=what, kind=kind, version=version.removesuffix(".0")))
      for name, version, what, kind in (
          ("GPL", "1.0", "program", "General Public"), ("GPL", "2.0", "program", "General Public"),
          ("LGPL", "2.0", "library", "Library General Public"), ("GPL", "3.0", "program", "General Public"),
          ("LGPL", "2.1", "library", "Lesser General Public"), ("LGPL", "3.0", "library", "Lesser General Public"),
          ("AGPL", "3.0", "program", "Affero General Public"))),
    *(Template(name, "text", _GNU_TITLE.format(kind=kind, version=version)) for name, kind, version in (
        ("GPL-1.0", "General Public", "1, February 1989 Copyright (C) 1989"),
        ("LGPL-2.0", "Library General Public", "2, June 1991 Copyright (C) 1991"),
        ("GPL-2.0", "General Public", "2, June 1991 Copyright (C) 1989, 1991"),
        ("GPL-3.0", "General Public", "3, 29 June 2007 Copyright (C) 2007"),
        ("LGPL-2.1", "Lesser General Public", "2.1, February 1999 Copyright (C) 1991, 1999"),
        ("LGPL-3.0", "Lesser General Public", "3, 29 June 2007 Copyright (C) 2007"),
        ("AGPL-3.0", "Affero General Public", "3, 19 November 2007 Copyright (C) 2007"),
        ("GFDL-1.2", "Free Documentation", "1.2, November 2002 Copyright (C) 2000, 2001, 2002"),
        ("GFDL-1.3", "Free Documentation", "1.3, 3 November 2008 Copyright (C) 2000, 2001, 2002, 2007, 2008"))),
]
#: Words that any English text is full of; they don't hint at a license.
_COMMON = "a all and any are as at be by for from if in is it not of on one or that the this to was with you"
#: Words are runs of letters and digits, without regard to the case of A to Z.
_WORDS = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


def _rising(values: list[int]) -> list[int]:
    """Positions of a longest increasing subsequence, by patience sorting."""
    tops, at, before = [], [], []
    for i, v in enumerate(values):
        k = bisect_left(tops, v)
        before.append(at[k - 1] if k else -1)
        tops[k:k + 1], at[k:k + 1] = [v], [i]
    out, i = [], at[-1] if at else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Matched positions of ``a`` and ``b``, increasing in both."""
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            out.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            out.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        where = {w: j for j, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        both = [(i, where[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in where]
        anchors = [both[k] for k in _rising([j for _, j in both])]
        if anchors:
            out += anchors
            ends = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(ends, ends[1:]) if k > i + 1 and m > j + 1]
    return sorted(out)


def _places(hits: np.ndarray, text: np.ndarray, need: int, width: int) -> np.ndarray:
    """The first of every ``need`` hits in one text that lie within ``width`` words."""
    if len(hits) < need:
        return hits[:0]
    last = slice(need - 1, None)
    first = slice(None, len(hits) - need + 1)
    return np.flatnonzero((hits[last] - hits[first] < width) & (text[hits[last]] == text[hits[first]]))


def _best(found: list[dict]) -> list[dict]:
    """Without findings that share over half their words with one that matches more words, in text order."""
    out = []
    for f in sorted(found, key=lambda f: (-f["matched"], -f["coverage"], f["license"])):
        def shared(g: dict) -> int:
            return min(f["last_word"], g["last_word"]) - max(f["first_word"], g["first_word"]) + 1

        if all(2 * shared(g) <= f["last_word"] - f["first_word"] + 1 for g in out):
            out.append(f)
    return [{k: v for k, v in f.items() if k != "matched"}
            for f in sorted(out, key=lambda f: (f["first_word"], f["license"]))]


def found_licenses(texts: pa.Array, templates: list[Template], coverage: float) -> list[list[dict]]:
    """For every text the templates found, with their coverage and their first and last word."""
    words = find_words(texts, _WORDS)
    text, out = segments(words.first), [[] for _ in range(len(texts))]
    common = find_words(pa.array([_COMMON]), _WORDS).hashes
    all_wanted = [find_words(pa.array([t.words]), _WORDS).hashes for t in templates]
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *all_wanted]))
    at = np.minimum(np.searchsorted(known, words.hashes), max(len(known) - 1, 0))
    somewhere = np.flatnonzero(known[at] == words.hashes) if len(known) else at[:0]
    code = at[somewhere]
    for template, wanted in zip(templates, all_wanted):
        need, slack = math.ceil(coverage * len(wanted)), len(wanted) // 4 + 1
        hits = somewhere[np.isin(known, wanted)[code]]
        places = _places(hits, text, need, 2 * len(wanted))
        # At most len(wanted) - need words are missing, so most of the telling ones are there.
        telling = wanted[~np.isin(wanted, common)]
        told = somewhere[np.isin(known, telling)[code]]
        near = np.searchsorted(told, hits[places] + 2 * len(wanted)) - np.searchsorted(told, hits[places])
        places = places[near >= len(telling) - (len(wanted) - need)]
        done = 0
        for k in places:
            doc = text[hits[k]]
            lo = max(hits[k] - slack, words.first[doc], done)
            hi = min(hits[k + need - 1] + slack + 1, words.first[doc + 1])
            pairs, longer = [], align(words.hashes[lo:hi].tolist(), wanted.tolist())
            while len(longer) > len(pairs):
                pairs = longer
                if need <= len(pairs) < len(wanted):  # the copy may go on behind this place
                    hi = min(lo + pairs[-1][0] + len(wanted) - pairs[-1][1] + slack, words.first[doc + 1])
                    longer = align(words.hashes[lo:hi].tolist(), wanted.tolist())
            if len(pairs) >= need and hits[k] >= done:
                done = lo + pairs[-1][0] + 1
                out[doc].append({"license": template.license, "kind": template.kind,
                                 "coverage": len(pairs) / len(wanted), "matched": len(pairs),
                                 "first_word": int(lo + pairs[0][0] - words.first[doc]),
                                 "last_word": int(done - 1 - words.first[doc])})
    return [_best(x) for x in out]


def scan_licenses(docs: DataFrame, templates: list[Template] | None = None, coverage: float = 0.85,
                  text: str = "text") -> DataFrame:
    """``docs`` with ``licenses``: every copy of a template in the whole text.

    A copy covers at least the share ``coverage`` of a template's words, and
    these lie within twice the template's length. Null and empty texts hold
    none. Where templates resemble each other, such as two versions of a notice,
    the one that matches the most words counts.
    """
    chosen = TEMPLATES if templates is None else templates
    kind = "array<struct<license: string, kind: string, coverage: double, first_word: int, last_word: int>>"
    arrow = pa.list_(pa.struct([("license", pa.string()), ("kind", pa.string()), ("coverage", pa.float64()),
                                ("first_word", pa.int32()), ("last_word", pa.int32())]))

    @arrow_udf(f"struct<licenses: {kind}>")
    def scan(texts: pa.Array) -> pa.Array:
        found = [f for _, part in in_chunks(texts) for f in found_licenses(part, chosen, coverage)]
        return pa.StructArray.from_arrays([pa.array(found, arrow)], ["licenses"])

    return with_fields(docs, scan(col(text)), "licenses")
