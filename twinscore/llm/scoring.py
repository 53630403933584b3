"""Probability of texts under a byte model that mixes context predictors, beside a word-frequency baseline.

The model works like a context-mixing compressor.  Every byte is predicted bit by
bit.  Each of several predictors looks up how often the bit was 1 after the same
preceding bytes, whose hash names the context.  The predictions are combined in
the logistic domain by weights; which weights apply is decided by a gate: the
longest context that was seen before, how often, and the bit's place in the byte.
A last table then corrects the mixed probability where it has proved too high or
too low.

A text is scored as its words, A-Z in lower case, with one space between and an
end mark, so that it can be compared with the baseline, which scores the same
words and end by their frequency.

The cost of a byte depends on itself and the few bytes before it that the longest
context covers.  Learning therefore starts from the distinct sequences of so many
bytes, counted by Spark over all training texts, whole.  Their number grows with
the corpus.  The texts are split in two halves by hash, copies together.  Spark
tasks go through the sequences and train the weights online, predicting each half
from the counts of the other; the tasks' weights are then averaged, each by how
much it has seen.  The corrections are learnt the same way.  The finished model
uses the counts of both halves.

The counts are sent to every task, so MAX_SEQUENCES bounds them.  Beyond it, the
rarest sequences still count, but only for the contexts of one and two bytes.

The baseline needs the count of every word.  The words that make up most of the
text are a bounded list and are looked up in each task; only the rare ones are
shuffled to their counts, which leaves no hot keys in that join.

Defined results: a null or empty text is its end mark alone; repeated rows each
get their score; without training texts every bit costs one bit and the
baseline is log10(0.5 / 0.5) = 0 per token.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinscore.llm.texts import fold, hash_words, map_texts, read_texts, summarise_texts, words_of
from twinscore.session import shared_dir

# Context predictors: the last 1, 2, 3 and 4 bytes, and the last 5 within the word.
PREDICTORS = 5

# Sequences whose long contexts the model holds.
MAX_SEQUENCES = 1 << 22

# Counts that a task gathers before it adds them up.
MERGE_ROWS = 500_000

# Tasks that train the mixer side by side, and how often their weights are averaged.
TRAINERS = 16
ROUNDS = 2

# A word with at least one in so many tokens is looked up in each task; there are no more such words than this.
FREQUENT_WORDS = 500_000

# UTF-8 has no such byte.
END = 0xFF

_LIMIT = 12.0
_STEPS = 33
_INPUTS = 2 * PREDICTORS + 1

# A context seen 1, 2 to 3, 4 to 15 or more times has a gate of its own for each bit.
_SEEN = (2, 4, 16)
_GATES = (PREDICTORS * (len(_SEEN) + 1) + 1) * 8


def _normalised(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts as their words with single spaces and an end mark, and where each text starts."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    joined = pc.binary_join(words, " ")
    parts = pc.binary_length(joined).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    starts = np.concatenate([[0], np.cumsum(parts)])
    data = np.empty(starts[-1], np.uint8)
    ends = np.zeros(starts[-1], bool)
    ends[starts[1:] - 1] = True
    joined = pa.concat_arrays([joined])
    offsets = np.frombuffer(joined.buffers()[1], np.int32)[joined.offset:joined.offset + len(joined) + 1]
    data[~ends] = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    data[ends] = END
    return data, starts


def _sequences(data: np.ndarray) -> np.ndarray:
    """Each byte (lowest) with the five bytes before it, as one number.

    The fifth only counts within the current word (with the space before it),
    and none before the start of a text; those are zero.
    """
    key = data.astype(np.uint64)
    for k in (1, 2, 4):
        back = key[:-k] << np.uint64(8 * k)
        key[k:] |= back
    index = np.arange(len(data), dtype=np.int32)
    word, text = (np.maximum.accumulate(np.where(x, index, -1)) for x in (data <= 0x20, data == END))
    word, text = (index - np.concatenate([[-1], x[:-1]]) for x in (word, text))  # distance back to the mark
    kept = np.minimum(np.clip(word, 4, 5), text - 1)
    return key & _KEPT[kept]


_KEPT = np.array([(1 << 8 * (k + 1)) - 1 for k in range(8)], np.uint64)


def _bits(keys: np.ndarray) -> np.ndarray:
    return np.stack([(keys >> np.uint64(7 - bit)) & np.uint64(1) for bit in range(8)]).astype(np.float32)


def count_sequences(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Distinct byte sequences ``seq`` of all texts, and how often each occurs in both halves of the texts (``a``, ``b``)."""
    def make():
        seen = [(np.empty(0, np.uint64), np.empty(0, np.int64))]  # sequences with their half as the last bit

        def merged():
            codes, back = np.unique(np.concatenate([k for k, _ in seen]), return_inverse=True)
            return codes, np.bincount(back, np.concatenate([n for _, n in seen])).astype(np.int64)

        def add(texts):
            half = np.array([zlib.crc32(t.as_buffer() or b"") & 1 for t in texts.cast(pa.binary())], np.uint64)
            data, starts = _normalised(texts)
            seen.append(np.unique(_sequences(data) << np.uint64(1) | np.repeat(half, np.diff(starts)), return_counts=True))
            if sum(len(k) for k, _ in seen[1:]) > MERGE_ROWS:
                seen[:] = [merged()]

        def result():
            codes, n = merged()
            keys, first = np.unique(codes >> np.uint64(1), return_index=True)
            if len(keys):
                second = codes & np.uint64(1) > 0
                columns = keys.astype(np.int64), np.add.reduceat(n * ~second, first), np.add.reduceat(n * second, first)
                for k in range(0, len(keys), 100_000):
                    yield [c[k:k + 100_000] for c in columns]
        return add, result
    return (summarise_texts(docs, make, "seq long, a long, b long", text_col).groupBy("seq")
            .agg(F.sum("a").alias("a"), F.sum("b").alias("b")))


def held_sequences(sequences: DataFrame, most: int = MAX_SEQUENCES) -> DataFrame:
    """The ``most`` frequent sequences at most; the others are added up by their last three bytes."""
    n = F.col("a") + F.col("b")
    sizes = sequences.groupBy(n.alias("n")).agg(F.count("*").alias("rows")).toArrow().sort_by([("n", "descending")])
    fit = np.cumsum(sizes["rows"].to_numpy()) <= most
    least = int(sizes["n"].to_numpy()[fit].min()) if fit.any() else np.iinfo(np.int64).max
    short = F.col("seq").bitwiseAND(F.lit(0xFFFFFF))
    return (sequences.groupBy(F.when(n >= least, F.col("seq")).otherwise(short).alias("seq"))
            .agg(F.sum("a").alias("a"), F.sum("b").alias("b")))


class ContextCounts:
    """How often each byte followed each context, per predictor, in each part of the texts.

    Entries are a hash of the context and then the byte, in order, with running
    counts: bytes that begin with the same bits are neighbours.
    """

    def __init__(self, keys: np.ndarray, parts: Sequence[np.ndarray]):
        self.entries, self.sums = [], []
        for i in range(PREDICTORS):
            entries, back = np.unique(self._contexts(keys, i) | keys & np.uint64(0xFF), return_inverse=True)
            self.entries.append(entries)
            self.sums.append(np.stack([np.cumsum(np.append(0, np.bincount(back, n, len(entries)))) for n in parts]))

    @staticmethod
    def _contexts(keys: np.ndarray, i: int) -> np.ndarray:
        return (keys >> np.uint64(8) & _KEPT[i]) * np.uint64(0x9E3779B97F4A7C15) << np.uint64(8)

    def zeros_and_ones(self, keys: np.ndarray, i: int, part: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """For the eight bits of each byte: how often predictor ``i`` saw a 0 and a 1 (bits x bytes)."""
        entries, sums = self.entries[i], self.sums[i][part]
        start = self._contexts(keys, i)
        low = sums[np.searchsorted(entries, start)]
        high = sums[np.searchsorted(entries, start | np.uint64(0xFF), "right")]
        zeros, ones = np.empty((2, 8, len(keys)), np.float32)
        for bit in range(8):
            half = np.uint64(0x80 >> bit)
            middle = sums[np.searchsorted(entries, start | half)]
            zeros[bit], ones[bit] = middle - low, high - middle
            one = keys & half > 0
            low, high = np.where(one, middle, low), np.where(one, high, middle)
            start = start | keys & half
        return zeros, ones


@dataclass
class ByteModel:
    """Context counts, mixing weights per gate, and the correction table (gate x step of the prediction)."""
    counts: ContextCounts
    weights: np.ndarray
    corrections: np.ndarray

    def inputs(self, keys: np.ndarray, part: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Predictor inputs and the gate of every bit, eight rows of bits one after another."""
        columns, seen = [], np.zeros(8 * len(keys), np.int64)
        for i in range(PREDICTORS):
            zeros, ones = (x.ravel() for x in self.counts.zeros_and_ones(keys, i, part))
            p, n = np.log((ones + np.float32(0.05)) / (zeros + np.float32(0.05))), zeros + ones
            columns += [p, p * np.minimum(np.log1p(n), 6) / 6]
            seen = np.where(n > 0, i * (len(_SEEN) + 1) + 1 + np.digitize(n, _SEEN), seen)
        columns.append(np.full(len(seen), 0.3, np.float32))
        return np.stack(columns, axis=1), seen * 8 + np.repeat(np.arange(8), len(keys))

    def mixed(self, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
        return np.clip((inputs * self.weights[gates]).sum(axis=1), -_LIMIT + 0.01, _LIMIT - 0.01)

    @staticmethod
    def step(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lower of the two steps around a prediction, and the share of the upper."""
        at = (x + _LIMIT) * (_STEPS - 1) / (2 * _LIMIT)
        low = at.astype(np.int64)
        return low, at - low

    def costs(self, keys: np.ndarray) -> np.ndarray:
        """Bits that each byte costs after its context."""
        total = np.empty(len(keys), np.float64)
        for k in range(0, len(keys), 1 << 14):
            some = keys[k:k + (1 << 14)]
            inputs, gates = self.inputs(some)
            x = self.mixed(inputs, gates)
            low, share = self.step(x)
            x = (x + self.corrections[gates, low] * (1 - share) + self.corrections[gates, low + 1] * share) / 2
            wrong = np.where(_bits(some).ravel() > 0, -x, x)
            total[k:k + len(some)] = np.logaddexp(0, wrong.astype(np.float64)).reshape(8, -1).sum(axis=0) / np.log(2)
        return total


def _lessons(model: ByteModel, keys: np.ndarray, halves: Sequence[np.ndarray], size: int = 1 << 12) -> Iterator[tuple]:
    """Inputs, gates, bits and occurrences of the sequences, each half of the texts seen from the other half's counts."""
    for k in range(0, len(keys), size):
        for half, n in enumerate(halves):
            some = np.flatnonzero(n[k:k + size]) + k
            if len(some):
                weight = np.tile(n[some].astype(np.float64), 8)
                yield *model.inputs(keys[some], 1 - half), _bits(keys[some]).ravel(), weight


def train_weights(model: ByteModel, keys: np.ndarray, halves: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Weights learnt online, one Newton step per batch, and the curvature seen on the way (how sure they are)."""
    learner = ByteModel(model.counts, model.weights.copy(), model.corrections)
    curvature = np.tile(np.eye(_INPUTS), (_GATES, 1, 1))
    for inputs, gates, ones, n in _lessons(model, keys, halves):
        p = 1 / (1 + np.exp(-learner.mixed(inputs, gates)))
        order = np.argsort(gates, kind="stable")
        present, starts = np.unique(gates[order], return_index=True)
        for gate, rows in zip(present, np.split(order, starts[1:])):
            x = inputs[rows].astype(np.float64)
            curvature[gate] += (x * (n[rows] * np.maximum(p[rows] * (1 - p[rows]), 1e-3))[:, None]).T @ x
            learner.weights[gate] += np.linalg.solve(curvature[gate], x.T @ (n[rows] * (ones[rows] - p[rows])))
    return learner.weights, curvature


def count_outcomes(model: ByteModel, keys: np.ndarray, halves: Sequence[np.ndarray]) -> np.ndarray:
    """Per gate and step of the mixed prediction: how many bits there were, and how many were 1."""
    total = np.zeros((2, _GATES * _STEPS))
    for inputs, gates, ones, n in _lessons(model, keys, halves):
        low, share = model.step(model.mixed(inputs, gates))
        for at, part in ((low, 1 - share), (low + 1, share)):
            for i, weight in enumerate((n * part, n * part * ones)):
                total[i] += np.bincount(gates * _STEPS + at, weight, _GATES * _STEPS)
    return total.reshape(2, _GATES, _STEPS)


def _by_task(sequences: DataFrame, model: ByteModel, learn: Callable[..., Sequence[np.ndarray]]) -> list[list[np.ndarray]]:
    """What ``learn`` returns for each of TRAINERS parts of the sequences: arrays of fixed size."""
    shared = sequences.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [np.concatenate(c) for c in zip(*([x.to_numpy() for x in b.columns] for b in batches if b.num_rows))]
        if columns:
            result = learn(shared.value, columns[0].view(np.uint64), columns[1:])
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(result)], pa.binary())], names=["learnt"])

    parts = (sequences.select("seq", "a", "b").repartition(TRAINERS, "seq").sortWithinPartitions(F.xxhash64("seq"))
             .mapInArrow(run, "learnt binary").collect())
    shared.destroy()
    return [pickle.loads(r["learnt"]) for r in parts]


def fit_byte_model(sequences: DataFrame) -> tuple[ByteModel, tuple[np.ndarray, np.ndarray]]:
    """Learn from all counted sequences (``seq``, ``a``, ``b``); also the sequences held, in order, and their costs."""
    held_rows = held_sequences(sequences)
    held = held_rows.toArrow()
    steps = np.linspace(-_LIMIT, _LIMIT, _STEPS)
    keys, a, b = held["seq"].to_numpy().view(np.uint64), held["a"].to_numpy(), held["b"].to_numpy()
    model = ByteModel(ContextCounts(keys, [a, b]),
                      np.full((_GATES, _INPUTS), 1 / PREDICTORS / 2), np.tile(steps, (_GATES, 1)))
    if not held.num_rows:
        model.weights[:], model.corrections[:] = 0, 0
        return model, (np.empty(0, np.uint64), np.empty(0, np.float32))
    for _ in range(ROUNDS):
        learnt = _by_task(sequences, model, train_weights)
        model.weights = np.linalg.solve(sum(c for _, c in learnt), sum(c @ w[..., None] for w, c in learnt))[..., 0]
    bits, ones = sum(_by_task(sequences, model, count_outcomes))
    expected = 1 / (1 + np.exp(-steps))
    p = (ones + 20 * expected) / (bits + 20)
    model = ByteModel(ContextCounts(keys, [a + b]), model.weights, np.log(p / (1 - p)))
    parts = _by_task(held_rows, model, lambda m, keys, _: (keys, m.costs(keys).astype(np.float32)))
    keys, costs = (np.concatenate(c) for c in zip(*parts))
    order = np.argsort(keys)
    return model, (keys[order], costs[order])


class CostMemory:
    """Costs of byte sequences, looked up or computed by the model when first met and kept in a hashed table."""

    def __init__(self, model: ByteModel, known: tuple[np.ndarray, np.ndarray]):
        self.model, self.known = model, known
        self.bits = min(23, max(21, len(known[0]).bit_length() + 1))
        self.keys = np.full(1 << self.bits, -1, np.int64).view(np.uint64)
        self.costs = np.zeros(1 << self.bits, np.float32)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        def place(k):
            return (k * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)
        at = place(keys)
        out = self.costs[at].astype(np.float64)
        new = np.flatnonzero(self.keys[at] != keys)
        if len(new):
            distinct, back = np.unique(keys[new], return_inverse=True)
            known, costs = self.known
            near = np.searchsorted(known, distinct)
            found = np.append(known, 0)[near] == distinct
            costs = np.append(costs, np.float32(0))[near]
            costs[~found] = self.model.costs(distinct[~found])
            self.keys[place(distinct)] = distinct
            self.costs[place(distinct)] = costs
            out[new] = costs[back]
        return out


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences ``n`` of every word, by its 64-bit hash ``word``, over all texts."""
    def make():
        seen: list[tuple[np.ndarray, np.ndarray]] = []

        def merged():
            words, back = np.unique(np.concatenate([w for w, _ in seen]), return_inverse=True)
            return words, np.bincount(back, np.concatenate([n for _, n in seen])).astype(np.int64)

        def add(texts):
            codes, words, _ = words_of(texts)
            n = np.bincount(codes, minlength=len(words))
            seen.append((hash_words(words).view(np.int64)[n > 0], n[n > 0]))
            if len(seen) == 16:
                seen[:] = [merged()]

        def result():
            if seen:
                words, n = merged()
                for k in range(0, len(words), 100_000):
                    yield words[k:k + 100_000], n[k:k + 100_000]
        return add, result
    return summarise_texts(docs, make, "word long, n long", text_col).groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text"
                ) -> DataFrame:
    """Per row of ``docs``: the kept columns, token counts, ``base_score`` and ``score`` (log10 probabilities).

    Both models learn from the texts of ``training``.  ``n_tokens`` counts the
    words and the end, ``n_known`` those seen in training, ``train_tokens``
    all tokens seen in training; ``bits_per_byte`` is the model's average cost.
    """
    spark = docs.sparkSession
    folder = shared_dir(spark, "text-scores")
    count_words(training, text_col).write.parquet(f"{folder}/words")
    counts = spark.read.parquet(f"{folder}/words")
    count_sequences(training, text_col).write.parquet(f"{folder}/sequences")
    model, costs = fit_byte_model(spark.read.parquet(f"{folder}/sequences"))
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = training.count()
    total, distinct = words + ends, distinct + (ends > 0)
    spread = total + 0.5 * (distinct + 1)
    least = total // FREQUENT_WORDS + 1
    frequent = counts.filter(F.col("n") >= least).toArrow().sort_by("word")
    shared = spark.sparkContext.broadcast((model, costs, frequent["word"].to_numpy(), frequent["n"].to_numpy()))

    def make():
        model, costs, known, n = shared.value
        known, n = np.append(known, np.iinfo(np.int64).max), np.append(n, 0)
        cost = CostMemory(model, costs)

        def apply(texts):
            codes, distinct_words, starts = words_of(texts)
            hashed = hash_words(distinct_words).view(np.int64)
            at = np.searchsorted(known, hashed)
            c = np.where(known[at] == hashed, n[at], 0)[codes]
            summed = np.concatenate([[0], np.cumsum(np.where(c > 0, np.log10((c + 0.5) / spread), 0))])
            found = np.concatenate([[0], np.cumsum(c > 0)])
            rare = np.flatnonzero(c == 0)
            cuts = np.searchsorted(rare, starts)
            data, begins = _normalised(texts)
            bits = np.add.reduceat(cost(_sequences(data)), begins[:-1])
            return (np.diff(starts) + 1, found[starts[1:]] - found[starts[:-1]], summed[starts[1:]] - summed[starts[:-1]],
                    -bits * np.log10(2), bits / np.diff(begins),
                    pa.ListArray.from_arrays(cuts.astype(np.int32), hashed[codes[rare]]))
        return apply

    scored = map_texts(docs, make, "n_tokens long, _found long, _base double, score double, bits_per_byte double, "
                       "_rare array<long>", text_col, keep)
    scored.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/scored")
    rows = spark.read.parquet(f"{folder}/scored")
    rare = (rows.select("_row", F.explode("_rare").alias("word")).join(counts, "word", "left")
            .groupBy("_row").agg(F.count("n").alias("_n"), F.sum(
                F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(spread))).alias("_b")))
    end = float(np.log10((ends + 0.5) / spread))
    return rows.join(rare, "_row", "left").select(
        *keep, "n_tokens", (F.col("_found") + F.coalesce("_n", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("_base") + F.coalesce("_b", F.lit(0.0)) + F.lit(end)).alias("base_score"), "score", "bits_per_byte")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model and baseline score of every document, learnt outside the held-out fifth."""
    docs = read_texts(spark, base_dir).select("doc_id", "text")
    held_out = fold() == 1
    return (score_texts(docs, docs.filter(~held_out)).withColumn("held_out", held_out)
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"))
