import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stagecraft.llm import bpe, packing, token_files

CAPACITY = 64


@pytest.fixture(scope="module")
def ranks():
    return bpe.rank_file("byte_bpe_50k.tiktoken")


def test_best_fit_equals_a_plain_search():
    rng = np.random.default_rng(5)
    for n in (0, 1, 300):
        sizes = rng.integers(0, 41, n)
        bins, place = packing.best_fit(sizes, 40)
        used: list[int] = []
        for i in np.argsort(-sizes, kind="stable"):
            fits = [b for b, u in enumerate(used) if u + sizes[i] <= 40]
            if not fits:
                used.append(0)
                fits = [len(used) - 1]
            best = max(used[b] for b in fits)
            assert place[i] == best or (sizes[i] == 0 and place[i] <= 40)
            b = next(b for b in fits if used[b] == best)
            used[b] += sizes[i]
        assert len(used) == len(set(bins.tolist()))


def check_layout(rows, capacity):
    """Every sequence is filled from 0 without gaps and within its capacity."""
    held = {}
    for r in rows:
        held.setdefault(r["sequence_id"], []).append((r["offset"], r["length"] or 0))
    for parts in held.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity or len(parts) == 1
    return len(held)


def test_pieces_hold_the_library_ids(spark, odd_docs, ranks):
    special = {"<|endoftext|>": 50256}
    pieces = packing.token_pieces(odd_docs, ranks, 2, CAPACITY, special)
    assert "text" not in pieces.columns and "a.b" in pieces.columns
    tokenizer = Tokenizer.from_str(token_files.tokenizer_file("byte_bpe_50k.json").decode())
    texts = [r["text"] or "" for r in odd_docs.select("text").collect()]
    expected = sorted(t.ids + [2] for t in tokenizer.encode_batch(texts, add_special_tokens=False))
    found, ids = [], []
    for r in pieces.collect():  # the pieces of a document follow each other
        part = np.frombuffer(bytes(r["token_ids"]), "<u4").tolist()
        if r["piece"] == 0:
            ids = []
            found.append(ids)
        assert r["start"] == len(ids) and r["length"] == len(part) <= CAPACITY
        assert r["piece"] == 0 or len(part) == CAPACITY
        ids += part
    assert sorted(found) == expected


def test_rounds_fill_the_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "CHILDREN", 3)
    sizes = spark.range(0, 4000, 1, 20).select("id", (F.hash("id") % 20 + 24).alias("length"), F.lit("x").alias("part"))
    rows = packing.pack(sizes, CAPACITY).collect()
    assert sorted(r["id"] for r in rows) == list(range(4000)) and rows[0]["part"] == "x"
    assert check_layout(rows, CAPACITY) <= 1.03 * sum(r["length"] for r in rows) / CAPACITY


def test_items_that_fit_nowhere(spark):
    rows = [(1, 40), (1, 40), (2, None), (3, -5), (4, 100), (5, 64), (6, 24)]
    found = packing.pack(spark.createDataFrame(rows, "id long, length long").repartition(3), CAPACITY).collect()
    assert sorted((r["id"], r["length"]) for r in found if r["length"]) == sorted(x for x in rows if x[1])
    assert len({r["sequence_id"] for r in found if (r["length"] or 0) > 0}) == 4
    none = packing.pack(spark.createDataFrame([], "id long, length long, offset string"), CAPACITY)
    assert none.columns == ["id", "length", "sequence_id", "offset"] and none.count() == 0


def test_sequences_join_the_pieces(spark, documents, ranks):
    packed = packing.pack(packing.token_pieces(documents.select("doc_id", "text"), ranks, 2, 1024), 1024)
    check_layout(packed.collect(), 1024)
    joined = packing.sequences(packed).collect()
    assert all(len(r["token_ids"]) == 4 * r["n_tokens"] <= 4096 for r in joined)
    assert sum(r["n_tokens"] for r in joined) == packed.agg(F.sum("length")).first()[0]
