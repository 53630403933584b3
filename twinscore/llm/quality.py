"""Text quality from compression: how much better a dictionary of good text fits than one of bad text.

Two zstandard dictionaries are trained, one on texts labelled good and one on
texts labelled bad.  A text is compressed in short chunks with each of them, so
that the dictionary matters over the whole length of a long text.  The
difference of the two sizes, divided by their sum, and the size relative to
the raw bytes (text that repeats itself shrinks with any dictionary) go through
a logistic curve fitted on labelled texts that the dictionaries have not seen.

The model learns from a bounded sample: at most ``per_class`` labelled rows of
each class, and ``PIECES`` pieces of ``PIECE_CHARS`` characters from all over each.  Scoring covers every text
whole.  Null and empty texts get the prior share of good texts.  With one class
only, or no labels, every text gets the same score (the share of good texts
learnt, else 0.5).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinscore.llm.texts import fold, map_texts, read_texts

PER_CLASS = 3_000
PIECES = 8
PIECE_CHARS = 500
DICTIONARY_BYTES = 112_640
CHUNK_BYTES = 512
LEVEL = 3

# A text is accepted from this probability of being good on.
ACCEPT = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text, the logistic weights, and the share of good texts."""
    bad: bytes
    good: bytes
    weights: tuple[float, float, float]
    prior: float


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    d = zstandard.ZstdCompressionDict(content)
    d.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=d, write_content_size=False, write_checksum=False,
                                    write_dict_id=False)


def features(texts: Sequence[str], bad: bytes, good: bytes) -> np.ndarray:
    """Per text: 1, normalised size difference (higher: closer to good text), compressed share of the raw size."""
    by_bad, by_good = _compressor(bad), _compressor(good)
    out = np.ones((len(texts), 3))
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "surrogatepass")
        b = g = 0
        for k in range(0, len(raw), CHUNK_BYTES):
            chunk = raw[k:k + CHUNK_BYTES]
            b += len(by_bad.compress(chunk))
            g += len(by_good.compress(chunk))
        out[i, 1:] = (10 * (b - g) / (b + g), min(1.0, 2 * g / len(raw))) if raw else (0.0, 1.0)
    return out


def _fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 50, ridge: float = 1e-2) -> np.ndarray:
    """Newton's method with a small ridge penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(h, x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary; the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[:DICTIONARY_BYTES]


def spread_pieces(text_col: str, pieces: int = PIECES, piece_chars: int = PIECE_CHARS) -> Column:
    """A text whole if it is short, else equally spaced pieces from its beginning to its end, joined."""
    text, size = F.col(text_col), F.length(text_col)
    starts = [((size - piece_chars) * i / (pieces - 1)).cast("int") + 1 for i in range(pieces)]
    return (F.when(size <= pieces * piece_chars, text)
            .otherwise(F.concat(*[F.substring(text, start, F.lit(piece_chars)) for start in starts])))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> QualityModel:
    """Learn from documents and their labels (doc_id, quality 0 or 1); keep held-out rows out of ``labels``.

    The sample takes the first ``per_class`` ids of each class in the order of
    their hash; a third of it fits the curve, the rest the dictionaries.
    """
    counts = {r["quality"]: r["n"] for r in labels.filter("quality in (0, 1)").groupBy("quality")
              .agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        return QualityModel(b"", b"", (0.0, 0.0, 0.0), float(next(iter(counts), 0.5)))
    prior = counts[1] / (counts[0] + counts[1])
    picked = None
    for q in (0, 1):
        part = (labels.filter(F.col("quality") == q).select("doc_id", F.col("quality").alias("_q")).distinct()
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))
        picked = part if picked is None else picked.unionByName(part)
    rows = (docs.select("doc_id", spread_pieces("text").alias("piece"))
            .join(F.broadcast(picked), "doc_id")  # two times per_class ids at most
            .filter("piece <> ''").orderBy(F.xxhash64("doc_id"), "piece").limit(2 * per_class).collect())
    learn = {q: [r["piece"].encode() for i, r in enumerate(rows) if r["_q"] == q and i % 3] for q in (0, 1)}
    if not learn[0] or not learn[1]:
        return QualityModel(b"", b"", (0.0, 0.0, 0.0), prior)
    bad, good = _dictionary(learn[0]), _dictionary(learn[1])
    rest = rows[::3]
    y = np.array([float(r["_q"]) for r in rest])
    w = _fit_logistic(features([r["piece"] for r in rest], bad, good), y)
    if 0 < y.sum() < len(y):  # the sample holds the classes in other shares than the labels
        w[0] += math.log(prior / (1 - prior)) - math.log(y.sum() / (len(y) - y.sum()))
    return QualityModel(bad, good, tuple(map(float, w)), prior)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text",
                  keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good."""
    def make():
        w = np.array(model.weights)

        def apply(texts):
            rows = texts.to_pylist()
            if not model.bad:
                return [[model.prior] * len(rows)]
            p = 1 / (1 + np.exp(-np.clip(features(rows, model.bad, model.good) @ w, -30, 30)))
            return [[float(v) if t else model.prior for t, v in zip(rows, p)]]
        return apply
    return map_texts(docs, make, "score double", text_col, keep)


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels outside the held-out fifth of the ids."""
    return labels.filter(fold() != 0)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted."""
    docs = read_texts(spark, base_dir)
    model = fit_quality(docs, training_labels(read_texts(spark, base_dir, "labels")))
    return (score_quality(docs, model, keep=["doc_id"])
            .select("doc_id", (fold() == 0).alias("held_out"), "score",
                    (F.col("score") >= ACCEPT).cast("int").alias("predicted")))
