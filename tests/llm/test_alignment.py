from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from tokenizers import Tokenizer

from stagecraft.llm import bpe, token_alignment, token_counts, token_files
from stagecraft.llm.perfect_hash import PerfectHash


@pytest.fixture(scope="module")
def files():
    return bpe.rank_file("byte_bpe_50k.tiktoken"), token_counts.model_file()


def test_perfect_hash_numbers_every_key_once():
    for n in (0, 1, 2, 50_000):
        keys = np.random.default_rng(n).choice(1 << 62, n, replace=False).astype(np.uint64)
        numbering = PerfectHash.from_bytes(PerfectHash.of(keys).to_bytes())
        assert sorted(numbering.number(keys).tolist()) == list(range(n))
        other = numbering.number(keys + np.uint64(1 << 63))
        assert ((other >= -1) & (other < max(n, 1))).all()
        assert len(numbering.words) * 64 < 5 * n + 700


def byte_spans(tokens):
    at, out = 0, []
    for i, raw in tokens:
        out.append((i, at, at + len(raw)))
        at += len(raw)
    return out


def aligned_plainly(texts, ranks, model):
    """Every result by comparing all tokens of a text with each other."""
    library = Tokenizer.from_str(token_files.tokenizer_file("byte_bpe_50k.json").decode())
    library.encode_special_tokens = True
    bytes_a, bytes_b = token_alignment.rank_bytes(ranks), token_alignment.piece_bytes(model)
    pieces = token_counts._processor(model)
    found, corpus = [], Counter()
    for t in texts:
        a = [(i, bytes_a[i]) for i in library.encode(" " + (t or ""), add_special_tokens=False).ids]
        b = [(i, bytes_b[i]) for i in pieces.encode(t or "")]
        whole = (" " + (t or "")).encode()
        if not t or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            found.append(([], [], []))
            continue
        a, b = byte_spans(a), byte_spans(b)
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        corpus.update(links)
        found.append((a, b, links))
    most = Counter()
    for (_, b), n in corpus.items():
        most[b] = max(most[b], n)
    rows = []
    for a, b, links in found:
        groups, i, j = [], 0, 0
        for end in sorted({x[2] for x in a} & {y[2] for y in b}):
            ids = [str(x[0]) for x in a if i < x[2] <= end], [str(y[0]) for y in b if i < y[2] <= end]
            groups.append("|".join(map(",".join, ids)))
            i = end
        rows.append((len(a), len(b), len(groups), len(links), sum(corpus[x] == most[x[1]] for x in links),
                     sum(corpus[x] for x in links), ";".join(groups)))
    return rows


@pytest.mark.parametrize("small", [False, True])
def test_alignment_equals_a_plain_comparison(spark, odd_docs, documents, files, monkeypatch, small):
    if small:  # several parts, blocks and levels of sums
        for name, value in (("PART_PAIRS", 50), ("BLOCK", 7), ("CHILDREN", 2), ("HELD_LINKS", 300)):
            monkeypatch.setattr(token_alignment, name, value)
    texts = [r["text"] for r in odd_docs.select("text").collect()]
    texts += ["a▁b", "<s> </s> <0x41>", "日本語 ﬁne ①", "\x00\n\n  x"]
    texts += [r["text"][:600] for r in documents.select("text").limit(40).collect() if r["text"]]
    docs = spark.createDataFrame(list(enumerate(texts)), "n_a long, text string").selectExpr(
        "n_a as id", "text", "'x' as groups", "1 as `a.b`").repartition(5)
    result = token_alignment.align_tokenizers(docs, *files)
    assert result.columns == ["id", "a.b", *token_alignment.RESULTS]
    rows = {r["id"]: tuple(r)[2:] for r in result.collect()}
    assert [rows[i] for i in range(len(texts))] == aligned_plainly(texts, *files)


def test_long_texts_are_aligned_in_stretches(files):
    text = "Über-lange Wörter, 12345 zusammengesetzt!  " * 50
    a = np.array(bpe.encode_text(" " + text, files[0]))
    b = np.array(token_counts._processor(files[1]).encode(text))
    lengths = [np.array(list(map(len, t))) for t in (token_alignment.rank_bytes(files[0]), token_alignment.piece_bytes(files[1]))]
    parts = list(token_alignment.stretches(a, b, lengths, 7))
    assert len(parts) > 20 and sum(n for *_, n in parts) == len(text.encode()) + 1
    assert np.concatenate([x for x, *_ in parts]).tolist() == a.tolist()
    assert all(lengths[0][x].sum() == lengths[1][y].sum() == n for x, y, n in parts)


def test_empty_table(spark, files):
    assert token_alignment.align_tokenizers(spark.createDataFrame([], "id long, text string"), *files).count() == 0


def test_words_are_encoded_once_with_the_ids_of_whole_texts(files):
    both, sizes = token_alignment._Encoder(*files), []
    both.calls = [lambda text, call=call: sizes.append(len(text)) or call(text) for call in both.calls]
    texts = pa.array([f"Some words, ümlauts\nand {n % 7} 'll  return.\n    " * 20 + "x" for n in range(500)])
    ids = both.encode(texts)
    assert sum(sizes) < 1000
    assert ids == both._whole(texts)
    rng = np.random.default_rng(5)
    signs = [*" " * 8, *"ab's1.,\n\t\r 　▁é日\x00\x85\x1c", "'ll", "}\r", "word", "̈", "<s>"]
    odd = pa.array(["".join(rng.choice(signs, n % 15)) for n in range(20_000)] + [None])  # made up for the test
    assert both.encode(odd) == both._whole(odd)
    cut = odd.filter(pc.invert(pc.match_substring_regex(odd, token_alignment._UNCUT)))
    assert len(cut) > 3000 and both._each_word(0, cut) and both._each_word(1, cut)
    both.calls = both.calls[:1] + [lambda text: [0]]  # a vocabulary that does not know the words
    assert pc.sum(pc.binary_length(both.encode(texts)[1])).as_py() == 0
