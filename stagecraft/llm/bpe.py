"""Byte-level BPE encoding and decoding with a local rank file.

Texts are encoded with the tiktoken library. Long texts are first cut where
the split pattern must end a match whatever surrounds it: between a character
that is not white space and white space. Very long runs of white space, which
would exhaust the pattern matcher's stack, are handed over as the single
matches they are. The ids equal those of the uncut text.

Ids are packed as little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from stagecraft.llm.columns import col, with_fields

#: The split pattern of the byte-level vocabularies.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LONG_TEXT = 1 << 16
LONG_RUN = 1 << 12

_cut = regex.compile(r"(?<=\S)(?=[ \t\n\r])")
_run = regex.compile(
    r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_RUN)


def rank_file(name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> bytes:
    """The content of a rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


#: A pattern that takes any text as a single match.
WHOLE = r"(?s:.+)"


@lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file's content."""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def _pieces(text: str) -> Iterator[tuple[str, bool]]:
    """Parts of a text to encode one by one, and whether a part is a single match."""
    at = 0
    while len(text) - at > LONG_TEXT and (m := _cut.search(text, at + LONG_TEXT)):
        yield from _runs(text[at:m.start()])
        at = m.start()
    yield from _runs(text[at:])


def _runs(text: str) -> Iterator[tuple[str, bool]]:
    at = 0
    for m in _run.finditer(text):
        # The last white space before a word belongs to the next match.
        end = m.end() - (m.end() < len(text))
        yield text[at:m.start()], False
        yield text[m.start():end], True
        at = end
    yield text[at:], False


def encode_text(text: str, ranks: bytes, pattern: str = PATTERN) -> np.ndarray:
    """The ids of one text."""
    if len(text) < LONG_RUN:
        return encoding(ranks, pattern).encode_to_numpy(text, disallowed_special=())
    return np.concatenate([
        encoding(ranks, WHOLE if single else pattern).encode_to_numpy(part, disallowed_special=())
        for part, single in _pieces(text) if part])


def encode(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and the packed ``token_ids`` of every whole text.

    A null or empty text has no ids. Special tokens are neither added nor
    recognised. Repeated rows are encoded like any other.
    """
    @arrow_udf("n_tokens long, token_ids binary")
    def ids(texts: pa.Array) -> pa.Array:
        packed = pa.array((encode_text(t, ranks).astype("<u4", copy=False).tobytes() if t else b""
                           for t in map(pa.StringScalar.as_py, texts)), pa.binary())
        n_tokens = pc.divide(pc.binary_length(packed), 4).cast(pa.int64())
        return pa.StructArray.from_arrays([n_tokens, packed], ["n_tokens", "token_ids"])

    return with_fields(docs, ids(col(text)), "n_tokens", "token_ids")


def decoded(token_ids: Column, ranks: bytes) -> Column:
    """The bytes that packed ids stand for; null gives no bytes, an unknown id is an error."""
    @arrow_udf("binary")
    def raw(ids: pa.Array) -> pa.Array:
        decode = encoding(ranks).decode_bytes
        return pa.array((decode(np.frombuffer(x.as_buffer(), "<u4").tolist()) if x.is_valid else b""
                         for x in ids), pa.binary())

    return raw(token_ids)
