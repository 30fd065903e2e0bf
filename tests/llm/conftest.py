import pytest

#: Made-up texts: null, empty, blank, odd separators, long runs and repeats.
ODD = [None, "", "  \n\t ", "one", "a\x1cb c", "l'été d'Öl don't 12345 !!",
       "word " * 3000, " " * 5000 + "end", "x" * 9000, "<|endoftext|> text", "same text here", "same text here"]


@pytest.fixture()
def odd_docs(spark):
    """Documents with odd texts, ids that repeat or are missing, and columns named like results."""
    rows = [(i if i != 3 else None, t, "en" if i % 2 else None, "web" if i % 3 else None, -1, "kept", "x")
            for i, t in enumerate(ODD)]
    rows.append(rows[-1])
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_tokens int, digest string, `a.b` string")


@pytest.fixture()
def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
