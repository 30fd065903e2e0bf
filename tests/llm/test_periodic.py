import random
import re

import pytest
from pyspark.sql import functions as F

from stagecraft.llm import periodic


def runs_plainly(words, repeats, least):
    """All runs by comparing words at every distance."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(least, repeats * q):
                found.setdefault((i, j - i + q), q)  # multiples of the period come later
            i = max(j, i + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def collapsed_plainly(text, repeats=4, least=6):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    found = runs_plainly(words, repeats, least)
    gone = {i for s, n, q in found for i in range(s + q, s + n)}
    return found, " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def repeating():
    """Made-up texts of few different words, most of them with long or broken repeats."""
    rng, texts = random.Random(7), []
    for _ in range(400):
        n, kinds = rng.randint(0, 80), rng.randint(1, 4)
        words = [rng.choice("abcd"[:kinds]) * 2 for _ in range(n)]
        if n and rng.random() < 0.7:
            p = rng.randint(1, min(n, 15))
            words = [words[i % p] for i in range(n)]
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(n)] = "x"
        texts.append(rng.choice([" ", "\n", "\t  "]).join(words))
    return texts


def test_runs_equal_a_plain_search(repeating):
    for repeats, least in ((4, 6), (3, 4)):
        for text in repeating:
            words = text.split()
            assert sorted(periodic.runs(words, repeats, least), key=lambda r: (r[0], r[2])) == runs_plainly(
                words, repeats, least)


def test_collapsed_texts_equal_plain_ones(spark, odd_docs, repeating):
    texts = [r["text"] for r in odd_docs.select("text").collect()] + repeating
    texts += ["tail " + " ".join(str(i % 700) for i in range(5000)), "a\x85a\xa0a a\x1ca"]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "id long, body string, text string")
    result = periodic.collapse_runs(docs.withColumn("runs", F.lit(0)), text="body")
    assert result.columns == ["id", "body", "text", "runs"]
    for r in result.collect():
        assert ([tuple(x) for x in r["runs"]], r["body"]) == collapsed_plainly(texts[r["id"]]) and r["text"] == "z"


def test_ordinary_documents_and_an_empty_table(spark, documents):
    for r in periodic.collapse_runs(documents.select(F.col("text").alias("before"), "text")).collect():
        assert ([tuple(x) for x in r["runs"]], r["text"]) == collapsed_plainly(r["before"])
    assert periodic.collapse_runs(documents.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic.collapse_runs(documents, repeats=2)
