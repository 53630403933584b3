"""Token alignment against a plain version with sets, on made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from twinscore.llm import alignment


def test_shared_ends_are_all_found():
    r = np.random.default_rng(2)
    for n, span in [(1, 3), (5, 9), (300, 400), (300, 5000), (3000, 9000)]:
        a, b = (np.unique(np.append(r.integers(1, span, n), span)) for _ in range(2))
        b = b[(b < span // 3) | (b > span // 2) | ~np.isin(b, a)]  # a long stretch without shared ends
        assert a[alignment.shared_ends(a, b)].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


@pytest.mark.parametrize("share", [alignment.COMMON_SHARE, 3])
def test_groups_and_links_against_sets(docs, monkeypatch, share):
    monkeypatch.setattr(alignment, "COMMON_SHARE", share)
    r = random.Random(4)
    words = ["running", "Überraschung", "你好世界", "a", "<|endoftext|>", "<s>", "\n\n", "  ", "🙂", "1234", "don't", "\x00", "ﬁ"]
    texts = [None, "", " ", "▁x", "x" * 3000, " " * 50, *(" ".join(r.choices(words, k=r.randint(1, 60))) for _ in range(40))]
    texts += texts[:20]
    files = alignment.read_tokenizers()
    a = Tokenizer.from_buffer(files[0])
    a.encode_special_tokens = True
    _, b, a_bytes, b_bytes = alignment._load(files)
    want, linked = [], []
    for text in texts:
        plain = (" " + text).encode() if text else b""
        sides = []
        for ids, table in ((a.encode(" " + (text or ""), add_special_tokens=False).ids, a_bytes), (b.encode(text or ""), b_bytes)):
            at, spans = 0, []
            for i in ids:
                spans.append((at, at + len(table[i]), i))
                at += len(table[i])
            sides.append(spans if text and b"".join(table[i] for i in ids) == plain else None)
        if None in sides:
            want.append((0, 0, 0, 0, ""))
            linked.append([])
            continue
        ends = sorted({x[1] for x in sides[0]} & {x[1] for x in sides[1]})
        groups = ["|".join(",".join(str(i) for _, y, i in side if lo < y <= hi) for side in sides)
                  for lo, hi in zip([0, *ends], ends)]
        linked.append([(x[2], y[2]) for x in sides[0] for y in sides[1] if x[0] < y[1] and y[0] < x[1]])
        want.append((len(sides[0]), len(sides[1]), len(groups), len(linked[-1]),
                     hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(p for pairs in linked for p in set(pairs))
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    rows = alignment.token_correspondence(docs(texts), files).collect()
    assert len(rows) == len(texts) and sum(w[0] > 0 for w in want) > 50
    for row in rows:
        i = row["doc_id"]
        assert tuple(row[c] for c in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256")) == want[i]
        assert row["count_sum"] == sum(counts[p] for p in linked[i])
        assert row["n_best"] == sum(counts[p] == best[p[0]] for p in linked[i])
        assert row["score"] == "old"


def test_empty_table(docs):
    assert alignment.token_correspondence(docs([None]).limit(0), alignment.read_tokenizers()).collect() == []
