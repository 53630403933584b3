"""Documents that hold benchmark items, copied or paraphrased.

Latent semantic retrieval finds the candidates.  Texts are cut into passages of
WINDOW words, each half a window after the last one, and passages are weighted
by TF-IDF over hashed words, with document frequencies from the whole corpus.  A
randomised singular value decomposition of the benchmark's passages, computed by
Spark tasks that only exchange small matrices, gives a latent space; document
passages are projected into it and compared with the benchmark's by cosine.
(The space is that of the benchmark because the corpus's own leading directions
only tell its languages and topics apart.)  A passage is only projected if a
least part of its weight lies on words that the benchmark has.

Each candidate is then checked on its words.  The longest common subsequence
with the item must cover COPIED of the item's words.  Down to PARAPHRASED it
still counts if the item's answer, its last sentence, is there too.

The benchmark is taken in blocks of BLOCK_ITEMS items, so tasks hold a bounded
model whatever the benchmark's size.  Defined results: null and empty texts and
items match nothing; repeated rows each get their matches; an empty benchmark
or corpus gives no match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinscore.llm.texts import hash_words, map_texts, read_texts, summarise_texts, words_of

FEATURES = 1 << 18
WINDOW = 32

# Latent directions: so many, or one for every four items of a block.
RANK = 128
ITEMS_PER_DIRECTION = 4
MIN_COSINE = 0.6
MIN_CONTAINED = 0.7

# Least share of a passage's squared word weights that falls on words of the benchmark.
MIN_KNOWN = 0.25
COPIED, PARAPHRASED, ANSWER = 0.75, 0.55, 0.7
BLOCK_ITEMS = 2_000

# ASCII bytes that are no letter or digit; words are compared without them.
PUNCTUATION = bytes(i for i in range(128) if not chr(i).isalnum())


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of all texts, without punctuation, and where each text starts."""
    codes, words, starts = words_of(texts)
    return (hash_words(words, PUNCTUATION) % np.uint64(FEATURES)).astype(np.int64)[codes], starts


def inverse_frequencies(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Logarithm of documents per document frequency, for every hashed word (FEATURES numbers)."""
    def make():
        total = np.zeros(FEATURES + 1, np.int64)

        def add(texts):
            ids, starts = _features(texts)
            owner = np.repeat(np.arange(len(texts)), np.diff(starts))
            seen = np.sort(owner * FEATURES + ids)
            first = np.ones(len(seen), bool)
            first[1:] = seen[1:] != seen[:-1]
            total[:FEATURES] += np.bincount(seen[first] % FEATURES, minlength=FEATURES)
            total[FEATURES] += len(texts)

        def result():
            held = np.flatnonzero(total)
            yield held, total[held]
        return add, result
    rows = (summarise_texts(docs, make, "f int, n long", text_col).groupBy("f").agg(F.sum("n").alias("n"))
            .toArrow())  # FEATURES + 1 rows at most
    count = np.zeros(FEATURES + 1)
    count[rows["f"].to_numpy()] = rows["n"].to_numpy()
    return np.log((count[-1] + 1) / (count[:-1] + 1)).astype(np.float32) + np.float32(0.01)


def _passages(ids: np.ndarray) -> Iterator[np.ndarray]:
    for k in range(0, max(1, len(ids) - WINDOW // 2), WINDOW // 2):
        yield ids[k:k + WINDOW]


def _row(passage: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of a passage and their normalised TF-IDF weights."""
    f, n = np.unique(passage, return_counts=True)
    w = n * idf[f]
    return f, w / (np.linalg.norm(w) or 1.0)


def latent_basis(items: DataFrame, idf: np.ndarray, rank: int = RANK, text_col: str = "text"
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Randomised SVD of the items' passages: the features they have, and their right singular vectors.

    Two passes over the items.  The first sums the Gram matrix of the passages'
    random projections, which makes them orthogonal; the second sums the
    passages along those directions.
    """
    def projected(ids):
        for p in _passages(ids):
            f, w = _row(p, idf)
            signs = np.stack([np.random.default_rng(int(i)).standard_normal(rank) for i in f]) if len(f) else 0
            yield f, w, w @ signs

    def each(texts):
        ids, starts = _features(texts)
        for a, b in zip(starts, starts[1:]):
            if b > a:
                yield from projected(ids[a:b])

    def gram():
        total = np.zeros((rank, rank))

        def add(texts):
            for _, _, y in each(texts):
                total[:] += np.outer(y, y)
        return add, lambda: iter([([total.ravel()],)])

    size = np.zeros((rank, rank))
    for r in summarise_texts(items, gram, "m array<double>", text_col).toLocalIterator():
        size += np.array(r["m"]).reshape(rank, rank)
    values, vectors = np.linalg.eigh(size)
    good = values > max(values[-1], 1e-12) * 1e-9
    whiten = vectors[:, good] / np.sqrt(values[good])

    def directions():
        total: dict[int, np.ndarray] = {}

        def add(texts):
            for f, w, y in each(texts):
                q = y @ whiten
                for i, x in zip(f.tolist(), w):
                    total[i] = total.get(i, 0) + x * q
        return add, lambda: iter([(list(total), list(total.values()))] if total else [])

    summed: dict[int, np.ndarray] = {}
    for r in summarise_texts(items, directions, "f int, b array<double>", text_col).toLocalIterator():
        summed[r["f"]] = summed.get(r["f"], 0) + np.array(r["b"])
    if not summed:
        return np.empty(0, np.int64), np.zeros((0, 1), np.float32)
    b = np.stack(list(summed.values()))
    left, s, _ = np.linalg.svd(b, full_matrices=False)
    return np.array(list(summed)), left[:, s > s[0] * 1e-6].astype(np.float32)


@dataclass
class LatentIndex:
    """What a task needs: word weights, latent vectors of words and of item passages, and the items' words.

    ``posted`` and ``weights`` list the passages with each word and its weight there; ``posts`` is where its list starts.
    """
    idf: np.ndarray
    row_of: np.ndarray
    words: np.ndarray
    passages: np.ndarray
    posts: np.ndarray
    posted: np.ndarray
    weights: np.ndarray
    item_of: np.ndarray
    items: list[tuple[int, np.ndarray, np.ndarray]]


def build_index(items: DataFrame, idf: np.ndarray, rank: int = RANK) -> LatentIndex:
    """Index of a block of items (item_id, text)."""
    features, basis = latent_basis(items, idf, max(rank, items.count() // ITEMS_PER_DIRECTION))
    row_of = np.zeros(FEATURES, np.int32)
    row_of[features] = np.arange(1, len(features) + 1)
    words = np.concatenate([np.zeros((1, basis.shape[1]), np.float32), basis * idf[features, None]])
    kept, passages, item_of, held = [], [], [], [(np.empty(0, np.int64), np.empty(0, np.float32), np.empty(0, np.int64))]
    for r in items.filter("trim(text) <> ''").orderBy("item_id", "text").collect():  # BLOCK_ITEMS rows at most
        ids, _ = _features(pa.array([r["text"]]))
        if not len(ids):
            continue
        answer, _ = _features(pa.array([[s for s in re.split(r"[.!?]\s+|\n", r["text"]) if s.strip()][-1]]))
        for p in _passages(ids):
            f, w = _row(p, idf)
            held.append((row_of[f], w, np.full(len(f), len(passages))))
            passages.append(words[row_of[p]].sum(axis=0))
            item_of.append(len(kept))
        kept.append((r["item_id"], ids, answer))
    vectors = np.array(passages, np.float32).reshape(-1, words.shape[1])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    row, weight, passage = (np.concatenate(x) for x in zip(*held))
    order = np.argsort(row, kind="stable")
    posts = np.searchsorted(row[order], np.arange(len(words) + 1))
    return LatentIndex(idf, row_of, words, vectors, posts, passage[order], weight[order], np.array(item_of, np.int64), kept)


def common_share(wanted: np.ndarray, text: np.ndarray) -> float:
    """Longest common subsequence of two word sequences, as a share of the first (bit-parallel)."""
    places: dict[int, int] = {}
    for i, w in enumerate(wanted.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(wanted)) - 1
    free = full
    for w in text.tolist():
        hit = free & places.get(w, 0)
        free = (free + hit | free - hit) & full
    return (len(wanted) - free.bit_count()) / max(1, len(wanted))


def _contained(rows: np.ndarray, index: LatentIndex) -> np.ndarray:
    """Share of every item passage's squared weights that lies on words of each given passage (0: unknown word)."""
    rows = np.sort(rows, axis=1)
    rows[:, 1:][rows[:, 1:] == rows[:, :-1]] = 0
    text, place = np.nonzero(rows)
    row = rows[text, place]
    sizes = index.posts[row + 1] - index.posts[row]
    at = np.repeat(index.posts[row] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    cell = np.repeat(text, sizes) * len(index.passages) + index.posted[at]
    return np.bincount(cell, index.weights[at] ** 2, len(rows) * len(index.passages)).reshape(len(rows), -1)


def _candidates(ids: np.ndarray, starts: np.ndarray, index: LatentIndex, min_cosine: float
                ) -> Iterator[tuple[int, int, int]]:
    """Text number, first word and item number of every passage near an item."""
    half = WINDOW // 2
    sizes = np.diff(starts)
    windows = np.where(sizes > 0, np.maximum(1, -(-(sizes - half) // half)), 0)
    text_of = np.repeat(np.arange(len(sizes)), windows)
    at = starts[text_of] + half * (np.arange(len(text_of)) - np.repeat(np.cumsum(windows) - windows, windows))
    end = np.minimum(at + WINDOW, starts[text_of + 1])
    weight = index.idf[ids].astype(np.float64) ** 2
    rows = np.append(index.row_of[ids], 0)  # the last one fills up short passages
    whole = np.concatenate([[0], np.cumsum(weight)])
    known = np.concatenate([[0], np.cumsum(weight * (rows[:-1] > 0))])
    likely = np.flatnonzero(known[end] - known[at] > MIN_KNOWN * (whole[end] - whole[at]))
    for k in range(0, len(likely), 512):
        some = likely[k:k + 512]
        words = at[some, None] + np.arange(WINDOW)
        words[words >= end[some, None]] = len(ids)
        latent = index.words[rows[words]].sum(axis=1)
        latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
        held = _contained(rows[words], index) >= MIN_CONTAINED
        for i, p in np.argwhere((latent @ index.passages.T >= min_cosine) | held):
            yield int(text_of[some[i]]), int(at[some[i]]), int(index.item_of[p])


def find_leaks(docs: DataFrame, index: LatentIndex, text_col: str = "text", keep: list[str] | None = None,
               min_cosine: float = MIN_COSINE) -> DataFrame:
    """``docs`` with ``leaked_items`` (ids of the items found) and ``leaked_shares`` (of each item's words)."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def make():
        model = shared.value

        def apply(texts):
            found: list[dict[int, float]] = [{} for _ in range(len(texts))]
            if len(model.passages):
                ids, starts = _features(texts)
                for text, at, item in dict.fromkeys(_candidates(ids, starts, model, min_cosine)):
                    key, words, answer = model.items[item]
                    if found[text].get(key, 0) >= COPIED:
                        continue
                    region = ids[max(starts[text], at - len(words)):min(starts[text + 1], at + WINDOW + len(words))]
                    share = common_share(words, region)
                    if share >= COPIED or share >= PARAPHRASED and common_share(answer, region) >= ANSWER:
                        found[text][key] = max(share, found[text].get(key, 0))
            return [list(x) for x in found], [list(x.values()) for x in found]
        return apply
    return map_texts(docs, make, "leaked_items array<long>, leaked_shares array<double>", text_col, keep)


def benchmark_blocks(items: DataFrame, block_items: int = BLOCK_ITEMS) -> list[DataFrame]:
    """The items in blocks of about half ``block_items`` rows."""
    n = items.count()
    blocks = max(1, -(-2 * n // block_items)) if n > block_items else 1
    return [items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i) for i in range(blocks)]


def leaks(docs: DataFrame, items: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per document and benchmark item found in it: the kept columns, item_id, share."""
    idf = inverse_frequencies(docs)
    out = None
    for block in benchmark_blocks(items):
        part = (find_leaks(docs, build_index(block, idf), keep=keep).filter(F.size("leaked_items") > 0)
                .withColumn("_x", F.explode(F.arrays_zip("leaked_items", "leaked_shares")))
                .withColumns({"item_id": F.col("_x.leaked_items"), "share": F.col("_x.leaked_shares")})
                .drop("_x", "leaked_items", "leaked_shares"))
        out = part if out is None else out.unionByName(part)
    return out


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item."""
    columns, idf = docs.columns, inverse_frequencies(docs)
    for block in benchmark_blocks(items):
        docs = find_leaks(docs, build_index(block, idf)).filter(F.size("leaked_items") == 0).select(*columns)
    return docs


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items held by documents: doc_id, item_id, share of the item's words."""
    return leaks(read_texts(spark, base_dir), read_texts(spark, base_dir, "benchmark"), keep=["doc_id"])
