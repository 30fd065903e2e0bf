import hashlib
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stagecraft.llm import bpe, queries, token_counts, token_files


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_bpe_equals_the_library_and_decodes_to_the_text(spark, data_root):
    encoding = bpe.encoding(bpe.rank_file())
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    rows = queries.bpe_round_trip(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = encoding.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(packed(ids)).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_bpe_of_odd_rows(odd_docs):
    ranks = bpe.rank_file()
    encoding = bpe.encoding(ranks)
    out = bpe.encode(odd_docs, ranks)
    assert sorted(out.columns) == sorted([*odd_docs.columns, "token_ids"])
    rows = out.withColumn("back", bpe.decoded(F.col("token_ids"), ranks)).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert bytes(r.token_ids) == packed(encoding.encode_ordinary(r.text or ""))
        assert bytes(r.back) == (r.text or "").encode()
    assert bpe.encode(odd_docs.limit(0), ranks).count() == 0


@pytest.mark.parametrize("text", ["x" + " " * 2_000_000 + "y", "\n" * 1_500_000, "a b" * 50_000 + " " * 5000])
def test_long_runs_of_white_space(text):
    ranks = bpe.rank_file()
    ids = bpe.encode_text(text, ranks)
    assert bpe.encoding(ranks).decode_bytes(ids.tolist()) == text.encode()


def test_cutting_long_texts_changes_no_id():
    ranks = bpe.rank_file()
    text = "it's 12 words,  and\n\nmore\u3000  x \xa0 y!? " * 6000 + " " * 6000 + "z"
    assert bpe.encode_text(text, ranks).tolist() == bpe.encoding(ranks).encode_ordinary(text)


def test_token_counts_come_from_the_cache(odd_docs, scratch):
    model = token_counts.model_file()
    count = token_counts._processor(model).encode
    folder = f"{scratch}/counts"
    out = token_counts.count_tokens(odd_docs, model, folder)
    assert sorted(out.columns) == sorted(odd_docs.columns)
    rows = out.collect()
    assert len(rows) == odd_docs.count()
    assert all(r.n_tokens == len(count(r.text or "")) and r.digest == "kept" for r in rows)
    spark = odd_docs.sparkSession
    stored = spark.read.parquet(folder)
    distinct = len({r.text or "" for r in rows})
    assert stored.count() == distinct  # each text once
    more = odd_docs.unionByName(odd_docs.limit(1).withColumn("text", F.lit("a new text")))
    assert token_counts.count_tokens(more, model, folder).count() == len(rows) + 1
    spark.catalog.refreshByPath(folder)
    assert spark.read.parquet(folder).count() == distinct + 1  # only the new text was encoded
    assert token_counts.count_tokens(odd_docs.limit(0), model, folder).count() == 0


@pytest.mark.parametrize("top", [0, 3, 5000, 10**13])
def test_elias_fano_holds_any_sorted_sequence(top):
    values = np.sort(np.random.default_rng(top).integers(-5, top + 1, 3000))
    sequence, rest = token_files.EliasFano.from_bytes(token_files.EliasFano.of(values).to_bytes() + b"rest")
    assert (sequence.values() == values).all() and rest == b"rest"
    assert [sequence.select(i) for i in range(0, 3000, 17)] == values[::17].tolist()


def test_token_files_return_every_document_in_order(spark, documents, scratch):
    tokenizer = token_files.tokenizer_file()
    library = token_files.encoder(tokenizer).library
    files = token_files.write_token_files(documents, tokenizer, 2, f"{scratch}/tokens")
    assert files.agg(F.sum("n_docs")).first()[0] == documents.count()
    got = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch}/tokens").collect()}
    start = 0
    for d in documents.orderBy("doc_id").collect():
        ids = [*library.encode(d.text or "", add_special_tokens=False).ids, 2]
        r = got.pop(d.doc_id)
        assert (r.start, r.n_tokens, zlib.crc32(r.token_ids)) == (start, len(ids), zlib.crc32(packed(ids)))
        start += len(ids)
    assert not got


def test_token_files_of_odd_rows(odd_docs, scratch):
    tokenizer = token_files.tokenizer_file()
    library = token_files.encoder(tokenizer).library
    token_files.write_token_files(odd_docs, tokenizer, 2, f"{scratch}/odd")
    rows = token_files.read_token_files(odd_docs.sparkSession, f"{scratch}/odd").collect()
    want = sorted(packed([*library.encode(r.text or "", add_special_tokens=False).ids, 2]) for r in odd_docs.collect())
    assert sorted(bytes(r.token_ids) for r in rows) == want
    assert min(r.doc_id for r in rows) == -(1 << 62)
    token_files.write_token_files(odd_docs.limit(0), tokenizer, 2, f"{scratch}/none")
    assert token_files.read_token_files(odd_docs.sparkSession, f"{scratch}/none").count() == 0


def test_words_encoded_apart_give_the_ids_of_whole_texts():
    encoder = token_files.WordEncoder(token_files.tokenizer_file())
    # Texts made up for the test, with signs, marks and separators where a cut could change ids.
    texts = ["It's here, isn't it?!.'s", "a\0b \0 c", "\0", "x<|endoftext|>. <|endoftext|>, y|>", "I\u0307. \u0130. e\u0301, =\u0338 a=\u0338",
             "one\x1ctwo\xa0three\u3000four\x85", "", " \n\t ", "B2B, 3.5% (ok)...", "\u03a3\u03a3. \u03a3"]
    ids, lengths = encoder.encode(pa.array(texts), 2)
    want = [[*encoder.library.encode(t, add_special_tokens=False).ids, 2] for t in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == want


def test_repeated_words_are_not_handled_one_by_one():
    encoder = token_files.encoder(token_files.tokenizer_file())
    texts = pa.array(["many words, few different ones " * 200_000])
    tracemalloc.start()
    try:
        encoder.encode(texts, 2)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 20_000_000  # a million Python strings take over 50 MB
