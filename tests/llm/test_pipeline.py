"""The corpus pipeline as a whole, and each of its stages on ordinary, odd and no documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stagecraft.llm import bpe, mixing
from stagecraft.llm.columns import stored

corpus_pipeline = pytest.importorskip("corpus_pipeline")
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(params=["sf0.001", "odd", "none"])
def docs(request, spark, data_root):
    folder = f"{data_root}/{request.param if request.param != 'none' else 'sf0.001'}"
    table = spark.read.parquet(f"{folder}/documents.parquet")
    return folder, table if request.param != "none" else table.limit(0)


@pytest.mark.parametrize("name", STAGES)
def test_stages_take_any_documents(spark, docs, name):
    folder, table = docs
    before = {r.doc_id: r for r in table.collect()}
    out = STAGES[name](spark, table, folder)
    rows = out.collect()
    assert {r.doc_id for r in rows} <= before.keys()
    if name == "bpe_encoding":
        assert len(rows) == len(before)
        ranks = bpe.rank_file()
        for r in rows[:50]:
            ids = np.frombuffer(bytes(r.token_ids), "<u4")
            assert ids.tolist() == bpe.encode_text(before[r.doc_id].text or "", ranks).tolist()
        return
    assert out.columns == table.columns
    if name == "source_mix":
        assert len(rows) == len(before)
    if name != "line_dedup":  # the other stages choose documents and leave them as they are
        assert all(r == before[r.doc_id] for r in rows)
    if before and name in ("quality_rules", "near_duplicates"):
        assert 0 < len(rows) < len(before)


def test_the_result_keeps_the_order_of_the_mix(spark, documents):
    docs = stored(documents.repartition(7), "mix-input")
    mixed = mixing.mix(docs, size=F.octet_length("text"))
    order = [r.doc_id for r in mixed.orderBy("slot", "source_offset").collect()]
    files = stored(corpus_pipeline.mix_sources(spark, docs, ""), "mixed")
    found = corpus_pipeline.encode_documents(spark, files, "").orderBy("position").collect()
    assert [r.doc_id for r in found] == order


def test_whole_run(spark, data_root):
    rows = corpus_pipeline.run(spark, f"{data_root}/sf0.001").collect()
    assert len({r.doc_id for r in rows}) == len(rows) == len({r.position for r in rows}) > 50
