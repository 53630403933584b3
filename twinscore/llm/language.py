"""Language of a text by cross-parsing: how few phrases of a language's sample text it can be cut into.

For each language a suffix automaton is built from a bounded sample of labelled
text.  It accepts every substring of the sample, so following it from the start
finds the longest match; where no transition fits, a phrase ends and the next
one begins.  A letter that the sample lacks is a phrase of its own.  The number of phrases per character, times the logarithm of the
sample's length, estimates the cross entropy; the lowest wins.

All texts of a batch are parsed at once: they are cut into segments of equal
length, and one table lookup moves every segment by one character.

Defined results: a text that is null or has no letter is ``und`` with score 0;
equal phrase counts go to the first language in alphabetical order; with no
labelled text every document is ``und``.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinscore.llm.texts import fold, map_texts, read_texts

UNDETERMINED = "und"

# The sample of a language: pieces of so many characters from so many texts.
PIECE_CHARS = 400
PIECES = 80

# Symbols of the automata: 0 white space and all that is no letter, 1 to 61
# letters by frequency, 62 any other letter, 63 padding.
SYMBOLS, OTHER, PAD = 64, 62, 63
SEGMENT = 512


def sample_languages(docs: DataFrame, pieces: int = PIECES, piece_chars: int = PIECE_CHARS) -> dict[str, str]:
    """Sample text per language from rows with ``text`` and ``lang``: at most ``pieces`` pieces each."""
    first = Window.partitionBy("lang").orderBy(F.xxhash64("_piece"), "_piece")
    middle = F.greatest(F.lit(1), (F.length("text") / 2).cast("int") - piece_chars // 2)
    rows = (docs.filter("text is not null and lang is not null")
            .select("lang", F.substring(F.col("text"), middle, F.lit(piece_chars)).alias("_piece"))
            .withColumn("_n", F.row_number().over(first)).filter(F.col("_n") <= pieces)
            .orderBy("lang", "_n").collect())
    texts: dict[str, list[str]] = {}
    for r in rows:
        texts.setdefault(r["lang"], []).append(r["_piece"])
    return {lang: "\n".join(parts) for lang, parts in texts.items() if any(c.isalpha() for p in parts for c in p)}


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _automaton(symbols: list[int]) -> np.ndarray:
    """Transition table of the suffix automaton: next state times 2, plus 1 where a phrase ended before the symbol.

    The last state stands for a symbol that the sample lacks.
    """
    links, lengths, moves = [-1], [0], [{}]
    last = 0
    for s in symbols:
        state = len(lengths)
        lengths.append(lengths[last] + 1)
        moves.append({})
        links.append(0)
        p = last
        while p >= 0 and s not in moves[p]:
            moves[p][s] = state
            p = links[p]
        if p >= 0:
            q = moves[p][s]
            if lengths[p] + 1 == lengths[q]:
                links[state] = q
            else:
                copy = len(lengths)
                lengths.append(lengths[p] + 1)
                moves.append(dict(moves[q]))
                links.append(links[q])
                while p >= 0 and moves[p].get(s) == q:
                    moves[p][s] = copy
                    p = links[p]
                links[q] = links[state] = copy
        last = state
    start = np.full(SYMBOLS, len(moves), np.int32)
    for s, q in moves[0].items():
        start[s] = q
    table = np.tile(start * 2 + 1, (len(moves) + 1, 1))
    table[0] = start * 2
    for state, out in enumerate(moves):
        for s, q in out.items():
            table[state, s] = 2 * q
    table[:, PAD] = 2 * np.arange(len(table))
    return table.ravel()


@lru_cache(maxsize=4)
def _models(samples: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Symbol per code point, an automaton per sample, and the logarithm of each sample's length."""
    letters = Counter(c for _, text in samples for c in text.lower() if c.isalpha())
    symbol = np.zeros(sys.maxunicode + 1, np.uint8)
    symbol[[i for i in range(len(symbol)) if chr(i).isalpha()]] = OTHER
    for k, (c, _) in enumerate(sorted(letters.items(), key=lambda x: (-x[1], x[0]))[:OTHER - 1]):
        symbol[ord(c)] = k + 1
    coded = [symbol[_code_points(text.lower())] for _, text in samples]
    return symbol, [_automaton(x.tolist()) for x in coded], np.log2([len(x) + 1 for x in coded])


def phrase_counts(texts: Sequence[str], samples: tuple[tuple[str, str], ...]) -> np.ndarray:
    """Phrases per text (rows) and language (columns), times the logarithm of the sample length, per character."""
    symbol, tables, logs = _models(samples)
    coded = [symbol[_code_points(t.lower())] for t in texts]
    lengths = np.array([len(x) for x in coded])
    lanes = np.maximum(1, -(-lengths // SEGMENT))
    first = np.concatenate([[0], np.cumsum(lanes)])
    grid = np.full(first[-1] * SEGMENT, PAD, np.uint8)
    for x, at in zip(coded, first * SEGMENT):
        grid[at:at + len(x)] = x
    steps = np.ascontiguousarray(grid.reshape(-1, SEGMENT).T).astype(np.int32)
    out = np.empty((len(texts), len(tables)))
    for k, table in enumerate(tables):
        state = np.zeros(first[-1], np.int32)
        ended = np.zeros(first[-1], np.int32)
        for column in steps:
            moved = table[state * SYMBOLS + column]
            ended += moved & 1
            state = moved >> 1
        out[:, k] = np.add.reduceat(ended + 1, first[:-1]) * logs[k] / np.maximum(1, lengths)
    return out


def identify_language(docs: DataFrame, samples: dict[str, str], text_col: str = "text",
                      keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the margin by which the winner needs fewer phrases (0 to 1)."""
    fixed = tuple(sorted(samples.items()))

    def make():
        def apply(texts):
            rows = texts.to_pylist()
            names, scores = [UNDETERMINED] * len(rows), [0.0] * len(rows)
            known = [i for i, t in enumerate(rows) if fixed and any(c.isalpha() for c in t)]
            if known:
                cost = phrase_counts([rows[i] for i in known], fixed)
                ranked = np.sort(cost, axis=1)
                margin = 1 - ranked[:, 0] / ranked[:, 1] if len(fixed) > 1 else np.ones(len(known))
                for i, best, m in zip(known, cost.argmin(axis=1), margin):
                    names[i], scores[i] = fixed[best][0], float(m)
            return names, scores
        return apply
    return map_texts(docs, make, "lang_pred string, score double", text_col, keep)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learnt outside the held-out fifth: doc_id, held_out, lang_pred, score."""
    docs = read_texts(spark, base_dir)
    samples = sample_languages(docs.filter(fold() != 0))
    return (identify_language(docs, samples, keep=["doc_id"])
            .select("doc_id", (fold() == 0).alias("held_out"), "lang_pred", "score"))
