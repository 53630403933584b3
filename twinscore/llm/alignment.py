"""How the tokens of two tokenizers line up in the same texts, and which tokens correspond.

Tokenizer A is a byte-level BPE whose ids follow the order of its merges, and
encodes a space and the text; tokenizer B works on pieces and adds that space itself.  Both give the same bytes, cut at different
places.  Places where both end a token are found by divide and conquer: a shared end
near the middle of an interval is located by bisection among B's ends, and both
halves are searched on.  An interval without one is a group of tokens that only
correspond as a whole.  All texts of a batch are one long interval to begin with.

Two tokens are linked if their bytes overlap.  For every pair of token ids the
documents that hold it linked are counted over the whole corpus; the counts then tell
how usual the links of each document are.

Defined results: a null or empty text, or one that a tokenizer does not give back
byte for byte, has no tokens; special tokens in a text are plain text; repeated rows
count as documents of their own.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinscore.llm.texts import map_texts, read_texts
from twinscore.llm.tokens import encode
from twinscore.session import shared_dir

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"

# Pairs held by more than one in so many documents are few, at most that many
# times the pairs of an average document; their counts are broadcast.
COMMON_SHARE = 1000

# Shared ends are looked for so many tokens around a middle before a whole interval is searched.
NEAR = 4


def read_tokenizers(folder: str | None = None) -> tuple[bytes, bytes]:
    """Content of both tokenizer files (2 MB); the default folder is the one that TOKENIZER_DIR names."""
    found = []
    for name in FILES:
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
            found.append(f.read())
    return tuple(found)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it is printable, else one from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


@lru_cache(maxsize=2)
def _load(files: tuple[bytes, bytes]):
    """The ranks of tokenizer A, tokenizer B, and the bytes of each of their tokens."""
    model, letters = json.loads(files[0])["model"], _byte_letters()
    a_bytes = [b""] * len(model["vocab"])
    for token, i in model["vocab"].items():
        a_bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    if any(model["vocab"][token] != 256 + k for k, token in enumerate(merged)):
        raise ValueError("the ids of a byte-level tokenizer have to follow its merges")
    a = b"\n".join(b"%s %d" % (base64.b64encode(x), i) for i, x in enumerate(a_bytes[:256 + len(merged)]))
    b = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return a, b, a_bytes, b_bytes


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Places in ``a_ends`` of the ends that are in ``b_ends`` too.  Both ascend, and their last ends are equal."""
    def shared(places):
        ends = a_ends[places]
        return b_ends[np.searchsorted(b_ends, ends)] == ends

    found = [np.array([len(a_ends) - 1])]
    low, high = np.array([0]), found[0]  # first and last token of each interval; the end of the last one is shared
    while len(low):
        inside = low < high
        low, high = low[inside], high[inside]
        middle = (low + high) // 2
        cut = np.full(len(low), -1)
        for step in sorted(range(-NEAR, NEAR + 1), key=abs):
            open_ = np.flatnonzero((cut < 0) & (middle + step >= low) & (middle + step < high))
            hit = open_[shared(middle[open_] + step)]
            cut[hit] = middle[hit] + step
        for i in np.flatnonzero((cut < 0) & (high - low > 2 * NEAR)):
            places = np.arange(low[i], high[i])
            places = places[shared(places)]
            if len(places):
                cut[i] = places[np.abs(places - middle[i]).argmin()]
        split = cut >= 0
        found.append(cut[split])
        low, high = (np.concatenate([low[split], cut[split] + 1]), np.concatenate([cut[split], high[split]]))
    return np.sort(np.concatenate(found))


def _align(files: tuple[bytes, bytes]):
    a, b, a_bytes, b_bytes = _load(files)
    a_sizes, b_sizes = (np.array([len(x) for x in table]) for table in (a_bytes, b_bytes))
    # Decimal ids with what follows them: a comma within a side, else the end of the side.
    written = [f"{i}{end}".encode() for table, close in ((a_bytes, "|"), (b_bytes, ";")) for end in ("," + close)
               for i in range(len(table))]
    b_written = 2 * len(a_bytes)

    def tokens(text):
        if text:
            plain = (" " + text).encode()
            ids = encode(a, " " + text), b.encode(text, num_threads=1)
            if all(b"".join([table[i] for i in x]) == plain for x, table in zip(ids, (a_bytes, b_bytes))):
                return ids
        return [], []

    def apply(texts):
        ids = [tokens(t) for t in texts.to_pylist()]
        n_a, n_b = (np.array([len(x[side]) for x in ids]) for side in (0, 1))
        digests = [""] * len(ids)
        offsets = np.zeros(len(ids) + 1, np.int32)
        if not n_a.any():
            none = pa.ListArray.from_arrays(offsets, pa.array([], pa.int32()))
            return n_a, n_b, n_a, n_a, digests, none, none
        a_ids, b_ids = (np.concatenate([np.array(x[side], np.int64) for x in ids]) for side in (0, 1))
        a_ends, b_ends = np.cumsum(a_sizes[a_ids]), np.cumsum(b_sizes[b_ids])
        cuts = shared_ends(a_ends, b_ends)
        a_last, b_last = np.zeros(len(a_ids), bool), np.zeros(len(b_ids), bool)
        b_cuts = np.searchsorted(b_ends, a_ends[cuts])
        a_last[cuts] = b_last[b_cuts] = True

        # Both sides' tokens group by group: each stands after the other side's tokens of earlier groups, B after A.
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        line = np.empty(len(a_ids) + len(b_ids), np.int64)
        line[np.arange(len(a_ids)) + np.concatenate([[0], b_cuts + 1])[a_group]] = a_ids + a_last * len(a_bytes)
        line[np.arange(len(b_ids)) + (cuts + 1)[b_group]] = b_written + b_ids + b_last * len(b_bytes)

        # A link is a stretch of bytes between neighbouring ends of any side.
        order = np.argsort(np.concatenate([a_ends, b_ends]), kind="stable")  # merges the two
        from_a = order < len(a_ends)
        ends = np.concatenate([a_ends, b_ends])[order]
        first = np.concatenate([[True], ends[1:] != ends[:-1]])
        a_at = (np.cumsum(from_a) - from_a)[first]
        pairs = a_ids[a_at] * len(b_bytes) + b_ids[(np.cumsum(~from_a) - ~from_a)[first]]
        a_to, b_to = np.cumsum(n_a), np.cumsum(n_b)
        links_to = np.searchsorted(a_at, a_to)
        n_groups = np.diff(np.searchsorted(cuts, a_to), prepend=0)
        held, times = [], []
        for i in np.flatnonzero(n_a):
            row = line[a_to[i] - n_a[i] + b_to[i] - n_b[i]:a_to[i] + b_to[i]]
            digests[i] = hashlib.sha256(b"".join([written[x] for x in row.tolist()])[:-1]).hexdigest()
            pair, count = np.unique(pairs[links_to[i - 1] if i else 0:links_to[i]], return_counts=True)
            held.append(pair)
            times.append(count)
            offsets[i + 1] = len(pair)
        offsets = np.cumsum(offsets, dtype=np.int32)
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x), pa.int32())) for x in (held, times)]
        return n_a, n_b, n_groups, np.diff(links_to, prepend=0), digests, *lists
    return apply


def align_tokens(docs: DataFrame, files: tuple[bytes, bytes], text_col: str = "text",
                 keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with n_a, n_b, n_groups, n_links, groups_sha256, and their distinct linked ``pairs`` and how many ``times``.

    A pair is A's id times the size of B's vocabulary, plus B's id.  groups_sha256
    is the digest of all groups as ``a1,a2|b1;a3|b2,b3``, empty without tokens.
    """
    return map_texts(docs, lambda: _align(files), "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                     "pairs array<int>, times array<int>", text_col, keep)


def link_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """Per ``pair``, the documents ``n`` that hold it linked, and whether that is the ``best`` count of its A token."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = counts.withColumn("a", F.expr(f"pair div {b_size}"))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))  # no more rows than A has tokens
    return counts.join(F.broadcast(most), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def token_correspondence(docs: DataFrame, files: tuple[bytes, bytes], text_col: str = "text",
                         keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with the columns of ``align_tokens`` but the pairs, and ``n_best`` and ``count_sum``.

    n_best counts the links whose count is the best of their A token; count_sum adds
    up the counts of all links.  Counts of common pairs are broadcast, so only the
    rare pairs of a document are shuffled to meet theirs.
    """
    spark, folder = docs.sparkSession, shared_dir(docs.sparkSession, "alignment")

    def stored(frame, name):
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    aligned = stored(align_tokens(docs, files, text_col, keep).withColumn("_row", F.monotonically_increasing_id()), "texts")
    b_size = sentencepiece.SentencePieceProcessor(model_proto=files[1]).get_piece_size()
    counts = stored(link_counts(aligned, b_size), "counts")
    common = F.col("n") > aligned.count() / COMMON_SHARE
    links = (aligned.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("x"))
             .select("_row", F.col("x.pairs").alias("pair"), F.col("x.times").alias("times"))
             .join(F.broadcast(counts.filter(common)), "pair", "left"))
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("n")).alias("count_sum")]
    rare = links.filter("n is null").select("pair", "_row", "times").join(counts.filter(~common).hint("merge"), "pair")
    found = (links.filter("n is not null").groupBy("_row").agg(*sums).unionByName(rare.groupBy("_row").agg(*sums))
             .groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return (aligned.drop("pairs", "times").join(found, "_row", "left").drop("_row")
            .withColumns({c: F.coalesce(c, F.lit(0)) for c in ("n_best", "count_sum")}))


def document_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both tokenizers' tokens of every document lined up: counts, corpus-wide support of the links, digest of the groups."""
    return (token_correspondence(read_texts(spark, base_dir), read_tokenizers(), keep=["doc_id"])
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
