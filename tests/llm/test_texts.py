import random
import re
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from stagecraft.llm import chosen_path, imatch, licenses, line_runs, quality, queries
from stagecraft.llm.words import find_words, in_chunks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD.findall(text or "")
    runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_measures_equal_a_plain_count(spark, data_root, odd_docs):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    rows = queries.quality_verdicts(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = measures(texts[r.doc_id])
        assert tuple(r[1:6]) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r.kept <= (not r.base_failed)
    fields = quality.METRICS[:5]
    for r in quality.measured(odd_docs).collect():
        assert tuple(r[f] for f in fields) == measures(r.text)


def test_cutoffs_keep_their_promise():
    assert abs(quality.binomial_tail(2, 10, 0.3) - 0.3827827864) < 1e-9
    import numpy as np
    rng = random.Random(5)
    broken = 0
    for _ in range(300):  # good documents score like this in truth: 4 % above 60
        good, bad = np.zeros(quality.BINS + 1, int), np.zeros(quality.BINS + 1, int)
        for _ in range(400):
            good[rng.randrange(61, 100) if rng.random() < 0.04 else rng.randrange(60)] += 1
            bad[rng.randrange(40, 200)] += 1
        cutoff = quality.certified_cutoff(good, bad, alpha=0.02, delta=0.05)
        truth = 0.04 if cutoff <= 60 else 0.04 * max(0, 99 - cutoff) / 39
        broken += truth > 0.02
    assert broken <= 0.05 * 300 + 8
    assert quality.certified_cutoff(good * 0 + 1, bad, 0.01, 0.05) == quality.BINS  # too few labels


def test_quality_rules_keep_good_documents(spark, data_root):
    base = f"{data_root}/sf0.1"
    judged = queries.quality_verdicts(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    share = {r["quality"]: r["s"] for r in judged.filter("not base_failed").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("s")).collect()}
    assert share[1] >= 0.99 and share[0] <= 0.3


def test_a_language_with_few_labels_has_a_cutoff(spark, data_root):
    base = f"{data_root}/sf0.1"
    docs = quality.measured(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang", "text"))
    labelled = docs.filter(~queries.base_failed()).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    cutoffs = quality.fit_cutoffs(labelled, F.col("quality") == 1, "lang")
    assert cutoffs.filter(F.col("signs") == quality.BINS).count() == 0
    assert abs(sum(quality.PARTS.values()) - 1) < 1e-9 and quality.PARTS.keys() == quality.scores().keys()


def test_measures_do_not_depend_on_how_texts_are_scanned():
    rng = random.Random(4)
    for _ in range(300):
        texts = pa.array(["".join(rng.choice("ab \n\té") for _ in range(rng.randrange(40))) for _ in range(rng.randrange(6))],
                         pa.string())
        whole, parts = find_words(texts), find_words(texts, size=rng.randint(1, 9))
        assert all((a == b).all() for a, b in zip(whole, parts))
        first = np.array([0, len(whole.hashes)])
        assert (quality._repeats(whole.hashes, first) == quality._repeats(whole.hashes, first, size=3)).all()


def test_strata_without_labels_reject_nothing(odd_docs):
    docs = quality.measured(odd_docs)
    cutoffs = quality.fit_cutoffs(docs.filter("false"), F.lit(True), "lang")
    assert quality.accepted(docs, cutoffs, "lang").filter("not accepted").count() == 0


def grams(text):
    words = WORD.findall(text or "")
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_copies(seed):
    """Made-up documents: base texts with edited copies, exact copies and odd rows."""
    rng = random.Random(seed)
    docs = []
    for _ in range(25):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 5, 40, 120, 200]))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(99)}"
            docs.append(" ".join(copy))
    return [*docs, docs[0], docs[0], None, "", " \n", "one", "one two"]


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(chosen_path, "GROUP_TEXTS", 5)  # so that groups are compared in blocks
    texts = near_copies(7)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("class", F.lit("x"))
    sets = {t or "": grams(t) for t in texts}
    links, group = Counter(), {t: t for t in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            old, new = group[b], group[a]
            group = {t: new if g == old else g for t, g in group.items()}
    lowest = defaultdict(list)
    for i, t in enumerate(texts):
        lowest[group[t or ""]].append(i)
    rows = {r[0]: r for r in chosen_path.near_duplicates(docs).collect()}
    assert len(rows) == len(texts) and sum(links.values()) > 50
    for i, t in enumerate(texts):
        assert (rows[i]["class"], rows[i]["n_links"]) == (min(lowest[group[t or ""]]), links[t or ""])
    kept = chosen_path.one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(min, lowest.values()))

    # Classes stay apart, and whole, where all texts are candidates of each other.
    monkeypatch.setattr(chosen_path, "candidate_links", lambda texts, threshold, recall: texts.select(
        F.col("node").alias("src"), F.lit(texts.agg(F.min("node")).first()[0]).alias("dst")))
    kept = chosen_path.one_per_class(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(min, lowest.values()))


def test_work_grows_with_the_number_of_near_copies(spark, monkeypatch):
    """Made-up copies of one text, each with a word of its own, in groups of many blocks."""
    monkeypatch.setattr(chosen_path, "GROUP_TEXTS", 50)
    compared, exact_links = [], chosen_path.exact_links

    def counting(groups, threshold):
        compared[-1] += groups.drop("grams").count()
        return exact_links(groups, threshold)

    monkeypatch.setattr(chosen_path, "exact_links", counting)
    for n in (500, 1000, 2000):
        compared.append(0)
        docs = spark.range(n).select(F.col("id").alias("doc_id"), F.concat(
            F.lit(" ".join(f"w{i}" for i in range(100)) + " own"), "id").alias("text"))
        assert [r.doc_id for r in chosen_path.one_per_class(docs).collect()] == [0]
    assert compared[0] < 600 and compared[2] < 4.2 * compared[0]


def test_near_duplicates_of_odd_rows(odd_docs):
    kept = [r.text for r in chosen_path.one_per_class(odd_docs).collect()]
    assert len(kept) == len({r.text or "" for r in odd_docs.collect()})
    assert chosen_path.near_duplicates(odd_docs.limit(0)).count() == 0


def test_more_runs_are_needed_for_more_recall():
    assert chosen_path.runs_for(0.9, 0.8) < chosen_path.runs_for(0.999, 0.8) < 20


def deleted_by_brute_force(docs, least):
    runs, gone = defaultdict(list), defaultdict(set)
    for doc, text in sorted(docs.items()):
        lines = [(i, x, len(WORD.findall(x))) for i, x in enumerate((text or "").split("\n")) if WORD.search(x)]
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                if sum(x[2] for x in lines[a:b + 1]) >= least:
                    runs[tuple(x[1] for x in lines[a:b + 1])].append((doc, [x[0] for x in lines[a:b + 1]]))
    for (first, at), *later in runs.values():
        for doc, lines in later:
            if doc != first or lines[0] > at[-1]:
                gone[doc].update(lines)
    return gone


def test_repeated_line_runs_equal_brute_force(spark):
    rng = random.Random(3)
    choices = ["a b", "c", "d e f", "g h i j", "", "  "]
    for least in (1, 5, 12):
        docs = {i: "\n".join(rng.choice([*choices, f"u{rng.randrange(30)} v"]) for _ in range(rng.randrange(25)))
                for i in range(50)}
        docs |= {50: None, 51: "a b\n" * 30}
        want = deleted_by_brute_force(docs, least)
        table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
        seen = set()
        for r in sorted(line_runs.drop_repeated_runs(table, least).collect()):
            text = docs[r.doc_id]
            if text in seen and sum(measures(text)[:1]) >= least:
                assert r.text == ""  # a copy of a whole text
                continue
            seen.add(text)
            assert set(r.deleted_lines) == want[r.doc_id]
            assert r.text == (None if text is None else "\n".join(
                x for i, x in enumerate(text.split("\n")) if i not in want[r.doc_id]))


def test_repeated_line_runs_of_odd_rows(odd_docs):
    out = line_runs.drop_repeated_runs(odd_docs)
    assert out.columns == [*odd_docs.columns, "deleted_lines"] and out.count() == odd_docs.count()
    assert line_runs.drop_repeated_runs(odd_docs.limit(0)).count() == 0


def test_fingerprints_follow_likeness(spark, documents, odd_docs):
    terms = imatch.lexicon(documents, most=0.2)
    rows = documents.select(
        "doc_id", "text", F.concat(F.col("text"), F.lit(" odd end")).alias("near"), F.reverse("text").alias("far"))
    prints = rows.select(*(imatch.fingerprint(F.col(c), terms).alias(c) for c in ("text", "near", "far")))
    r = prints.select(F.avg(imatch.likeness(F.col("text"), F.col("near"))),
                      F.avg(imatch.likeness(F.col("text"), F.col("far"))),
                      F.min(imatch.likeness(F.col("text"), F.col("text")))).first()
    assert r[0] > 0.8 and r[1] < 0.1 and r[2] == 1
    found = odd_docs.select("text", imatch.fingerprint(F.col("text"), terms).alias("f")).collect()
    by_text = defaultdict(set)
    for x in found:
        by_text[x.text or ""].add(x.f)
    assert all(len(f) == 1 and len(next(iter(f))) == 8 * len(imatch.SHARES) for f in by_text.values())
    assert imatch.lexicon(odd_docs.limit(0)) == b""


def test_half_replaced_copies_are_told_from_other_texts_at_any_length(spark):
    rng = random.Random(11)
    known = [f"w{i}" for i in range(200_000)]
    terms = np.sort(find_words(pa.array([" ".join(known)])).hashes).tobytes()
    rows = []
    for length, n in ((10, 60), (40, 60), (300, 60), (3000, 40), (20_000, 20)):
        for _ in range(n):
            words = rng.sample(known, 2 * length)
            text, other = words[:length], words[length:]
            texts = (text, text[:length // 2] + other[:length // 2], other)
            rows.append((length, *imatch.fingerprints(pa.array([" ".join(t) for t in texts]), terms)))
    prints = spark.createDataFrame(rows, "length int, text string, edited string, other string")
    likeness = [imatch.likeness(F.col("text"), F.col(c)) for c in ("edited", "other")]
    found = prints.select("length", (likeness[0] > likeness[1]).cast("int").alias("told")).groupBy("length").avg("told")
    told = {r[0]: r[1] for r in found.collect()}
    assert len(told) == 5 and min(told.values()) >= 0.9, told


def test_license_copies_are_found_and_aligned():
    apache, mit = (next(t.words for t in licenses.TEMPLATES if t[:2] == x) for x in (("Apache-2.0", "notice"), ("MIT", "text")))
    changed = mit.replace("Software", "SOFTWARE").replace(", free of charge", "\n * free of any charge")
    texts = ["filler " * 9000 + apache + " more " + apache.upper(), changed, "the license under version 2", None, ""]
    found = licenses.found_licenses(pa.array(texts), licenses.TEMPLATES, 0.85)
    assert [[(f["license"], f["kind"]) for f in x] for x in found] == [
        [("Apache-2.0", "notice")] * 2, [("MIT", "text")], [], [], []]
    assert (found[0][0]["first_word"], found[0][0]["last_word"], found[0][0]["coverage"]) == (9000, 9007, 1.0)
    assert 0.95 < found[1][0]["coverage"] <= 1


def test_common_licenses_are_told_apart():
    gnu = ("# This {} is free software; you can redistribute it and/or\n# modify it under the terms of the GNU {} "
           "License\n# as published by the Free Software Foundation; either version {}\n# of the License, or (at "
           "your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met:\n 1. Redistributions of source code must retain the above "
           "copyright notice, this list of conditions and the following disclaimer.\n 2. Redistributions in binary "
           "form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
           "in the documentation and/or other materials provided with the distribution.\n")
    texts = {
        ("GPL-2.0", "header"): gnu.format("program", "General Public", 2),
        ("GPL-3.0", "header"): gnu.format("program", "General Public", 3),
        ("LGPL-2.1", "header"): gnu.format("library", "Lesser General Public", 2.1),
        ("BSD-2-Clause", "text"): bsd,
        ("BSD-3-Clause", "text"): bsd + " 3. Neither the name of the University nor the names of its contributors may be used "
                              "to endorse or promote products derived from this software without specific prior "
                              "written permission.",
        ("ISC", "text"): "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
               "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ("MPL-2.0", "header"): "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If "
                          "a copy of the MPL was not distributed with this\n * file, You can obtain one at "
                          "https://mozilla.org/MPL/2.0/.",
        ("GPL-3.0", "text"): "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nCopyright (C) 2007 Free Software "
                        "Foundation, Inc. <https://fsf.org/>\nEveryone is permitted to copy and distribute verbatim "
                        "copies of this license document, but changing it is not allowed.\n\nPreamble",
        ("CC-BY-SA-4.0", "notice"): "Licensed under CC BY-SA 4.0.",
        ("All rights reserved", "notice"): "(c) The Authors. All rights reserved.",
    }
    before = "You may read this in any of the forms that the program or the library is distributed in. "
    found = licenses.found_licenses(pa.array([before + t for t in texts.values()]), licenses.TEMPLATES, 0.85)
    assert [[(f["license"], f["kind"]) for f in x] for x in found] == [[name] for name in texts]


def test_everyday_notices_are_found_and_other_sentences_are_not():
    notices = {
        "This project is licensed under the MIT License - see the LICENSE file.": "MIT",
        "Distributed under the MIT License.": "MIT",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
        "Licensed under the GNU General Public License v3.0": "GPL-3.0",
        "released under the terms of the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "# SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
    }
    others = ["She got her license at MIT under the old rules.", "The MIT students licensed the design.",
              "Creative people in the commons met under an international license plate.",
              "The general public needs no license for version 3 of the game.", "The Apache license plate is under 2.0 metres."]
    found = licenses.found_licenses(pa.array([*notices, *others]), licenses.TEMPLATES, 0.85)
    assert [[f["license"] for f in x] for x in found] == [[x] for x in notices.values()] + [[]] * len(others)


def test_alignment_is_increasing_and_anchored():
    pairs = licenses.align(list("xabcdyze"), list("abqcdze"))
    assert pairs == sorted(pairs) and {(1, 0), (2, 1), (3, 3), (4, 4), (6, 5), (7, 6)} == set(pairs)


def test_alignment_is_no_longer_than_a_longest_common_subsequence():
    rng = random.Random(9)
    full = 0
    for _ in range(500):
        a = rng.choices(range(rng.choice([4, 60])), k=rng.randrange(40))
        b = [x for x in a if rng.random() < 0.9] if rng.random() < 0.7 else rng.choices(range(9), k=20)
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        pairs = licenses.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs) and len(pairs) <= best[-1][-1]
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
        full += len(pairs) == best[-1][-1]
    assert full > 250


def test_license_scan_of_odd_rows(odd_docs):
    assert licenses.scan_licenses(odd_docs).filter(F.size("licenses") > 0).count() == 0
    assert licenses.scan_licenses(odd_docs.limit(0)).count() == 0


def test_words_of_many_texts_take_little_memory():
    texts = pa.array(["some words of a text that is like many others " * 60] * 3000)
    tracemalloc.start()
    for _, part in in_chunks(texts):
        quality.text_metrics(part)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30 << 20
