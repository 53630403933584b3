"""Byte-level BPE token ids of whole texts, and raw-byte decoding.

The tiktoken library encodes with a local rank file.  A long text is first cut
before white space that follows a non-space character: no match of the split
pattern crosses such a point and none looks back over it, so the ids of the
parts joined are the ids of the text, in bounded memory.

The library's pattern matching fails on very long runs of white space.  The
pattern takes such a run as one match, but for its last character if a word
follows, so these matches are cut out beforehand and encoded without it.

Null text counts as empty (no ids).  Decoding gives back the UTF-8 bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinscore.llm.texts import map_texts, read_texts

# Split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_50k.tiktoken"

# Characters encoded at a time.
PIECE_CHARS = 100_000

# Characters of white space that may be matched by the split pattern at once.
RUN_CHARS = 10_000

# White space as the split pattern understands it; Python's own class has four control characters more.
_BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CUT = re.compile(f"(?<=[^{_BLANK}])(?=[{_BLANK}])")
_LONG_RUN = re.compile(f"[{_BLANK}]{{{RUN_CHARS},}}")


def read_ranks(path: str | None = None) -> bytes:
    """Content of a rank file (under 1 MB); the default is the 50k file in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


@lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file's content, built once per process."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("local", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in parts of ``size`` characters or somewhat more, cut only where the split pattern must break."""
    start = 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(ranks: bytes, text: str) -> list[int]:
    """Token ids of a text of any length."""
    enc = encoding(ranks)
    ids: list[int] = []
    for part in pieces(text):
        start = 0
        for run in _LONG_RUN.finditer(part):
            end = run.end() - (run.end() < len(part))
            ids += enc.encode_ordinary(part[start:run.start()])
            ids += encoding(ranks, r"[\s\S]+").encode_ordinary(part[run.start():end])
            start = end
        ids += enc.encode_ordinary(part[start:])
    return ids


def encode_texts(docs: DataFrame, ranks: bytes, text_col: str = "text",
                 keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) and ``n_tokens``.

    The ids are decoded again; a text that does not come back is an error.
    """
    def make():
        def apply(texts):
            rows = texts.to_pylist()
            ids = [encode(ranks, t) for t in rows]
            if any(encoding(ranks).decode_bytes(x) != t.encode() for x, t in zip(ids, rows)):
                raise ValueError("the rank file lacks bytes of a text")
            return ids, [len(x) for x in ids]
        return apply
    return map_texts(docs, make, "token_ids array<int>, n_tokens long", text_col, keep)


def decode_tokens(docs: DataFrame, ranks: bytes, ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded``, the raw bytes of their token ids (null ids: no bytes)."""
    @F.pandas_udf("binary")
    def decoded(ids: pd.Series) -> pd.Series:
        enc = encoding(ranks)
        return ids.map(lambda x: b"" if x is None else enc.decode_bytes(list(x)))
    return docs.withColumn("decoded", decoded(ids_col))


def token_digests(docs: DataFrame, ranks: bytes, text_col: str = "text",
                  keep: Sequence[str] | None = None) -> DataFrame:
    """Encode, decode the ids again, and keep only counts and SHA-256 digests.

    ``n_tokens``; ``ids_sha256`` of the decimal ids joined by one space;
    ``decoded_sha256`` of the decoded bytes.  For comparing tokenised copies of
    a corpus without moving its ids.
    """
    def make():
        enc = encoding(ranks)
        decimal = [str(i) for i in range(enc.n_vocab)]

        def apply(texts):
            counts, ids_sha, text_sha = [], [], []
            for text in texts.to_pylist():
                ids = encode(ranks, text)
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(" ".join([decimal[i] for i in ids]).encode()).hexdigest())
                text_sha.append(hashlib.sha256(enc.decode_bytes(ids)).hexdigest())
            return counts, ids_sha, text_sha
        return apply
    return map_texts(docs, make, "n_tokens long, ids_sha256 string, decoded_sha256 string", text_col, keep)


def document_token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of every document: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    return token_digests(read_texts(spark, base_dir), read_ranks(), keep=["doc_id"])
