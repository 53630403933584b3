"""Source mixing and the Merkle manifest against plain versions, on made-up rows with nulls, blanks and repeats."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from twinscore.llm import manifest, mixing


def targets(sizes, weights, limit):
    """Share out all words by weight; what exceeds a source's limit goes to the others, until none is above."""
    total, capped = sum(sizes.values()), {}
    while True:
        free = [s for s in sizes if s not in capped]
        left = total - sum(capped.values())
        got = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        above = {s: limit * sizes[s] for s in free if got[s] > limit * sizes[s]}
        if not above:
            return capped | got
        capped |= above


@pytest.mark.parametrize("run_rows", [mixing.RUN_ROWS, 7])
def test_mix_keeps_targets(docs, monkeypatch, run_rows):
    monkeypatch.setattr(mixing, "RUN_ROWS", run_rows)
    r = random.Random(1)
    names = ["b", None, "a", "c", "é", "Z"]
    share = [60, 3, 1, 20, 2, 40]
    source = [s for s, n in zip(names, share) for _ in range(n * 3)]
    texts = [r.choice([None, " \t", " x  y ", "w " * r.randint(1, 40)]) for _ in source]
    rows = mixing.mix_sources(docs(texts, source=source)).collect()
    got = {x["doc_id"]: x for x in rows}
    sizes = {s: sum(len((t or "").split()) for t, x in zip(texts, source) if x == s) for s in names}
    order = sorted(sizes, key=lambda s: (s is None, s))
    want = targets(sizes, {s: [5, 2, 1][i % 3] for i, s in enumerate(order)}, 3)
    assert len(got) == len(texts) == len(rows)
    for i, (text, s) in enumerate(zip(texts, source)):
        assert got[i]["size"] == len((text or "").split()) and got[i]["source_size"] == sizes[s]
        assert got[i]["target"] == pytest.approx(want[s])
        assert got[i]["taken"] in {k * got[i]["size"] for k in range(4)}
    for s in names:
        assert abs(sum(got[i]["taken"] for i, x in enumerate(source) if x == s) - want[s]) <= 20
    first = [x["positions"][0] for x in rows if x["positions"]]
    assert first == sorted(first) and 0 <= first[0] and first[-1] <= 1


def test_training_order_follows_the_schedules(docs):
    source = ["a", "b", "c"] * 800
    mixed = mixing.training_order(docs(["one two"] * 2400, source=source)).collect()
    assert [x["position"] for x in mixed] == sorted(x["position"] for x in mixed) and "score" in mixed[0]
    for k, (early, late) in {"a": (6.25, 3.75), "b": (2, 2), "c": (0.75, 1.25)}.items():
        halves = [sum(x["source"] == k and (x["position"] >= 0.5) == half for x in mixed) for half in (False, True)]
        assert halves == pytest.approx([150 * early, 150 * late], abs=2)


def test_demand_is_inverted(spark):
    schedule = [(0.0, 0.0), (0.25, 4.0), (0.5, 0.0), (0.75, 0.0), (1.0, 1.0)]
    segments = mixing._segments(schedule)
    frame = spark.createDataFrame([(1.125, segments, k / 100) for k in range(100)], "_weight double, _segments array<struct<"
                                  "start double, length double, w0 double, w1 double, before double>>, share double")
    for row in frame.withColumn("t", mixing._time_of(F.col("share"))).collect():
        done = sum(min(max(row["t"] - a, 0), n) * (w0 + w0 + (w1 - w0) / n * min(max(row["t"] - a, 0), n)) / 2
                   for a, n, w0, w1, _ in segments)
        assert done == pytest.approx(row["share"] * 1.125)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """Root of a tree, and per leaf the siblings of every level as one text."""
    proofs, owners = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for x in run:
                for i in owners[x]:
                    proofs[i] += "".join(nodes[y] for y in run if y != x)
        nodes, owners = [sha("".join(nodes[x] for x in run)) for run in runs], [sum((owners[x] for x in run), []) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("levels, sizes", [(3, [1, 16, 17, 300]), (1, [1, 16, 17, 33, 257, 600]), (1, [*range(1, 20)]), (2, [5])])
def test_proofs_against_a_plain_tree(docs, levels, sizes):
    source = [None if k == 1 else f"s{k:02}" for k, n in enumerate(sizes) for _ in range(n)]
    texts = [[None, "", "é", "B"][i % 4] for i in range(len(source))]
    frame = docs(texts, source=source)
    leaves = frame.select("doc_id", "source", manifest.leaf_digest(["doc_id", "text"]).alias("leaf"),
                          manifest.leaf_digest(["doc_id", F.lower("text")]).alias("claimed"))
    got = {r["doc_id"]: r for r in manifest.prove_rows(leaves, "source", "doc_id", levels=levels).collect()}
    plain = [sha(f"{len(str(i))}:{i}" + ("-" if t is None else f"{len(t.encode())}:{t}")) for i, t in enumerate(texts)]
    trees = {s: plain_tree([plain[i] for i, x in enumerate(source) if x == s])
             for s in sorted(set(source), key=lambda s: (s is not None, s or ""))}
    root, upper = plain_tree([t[0] for t in trees.values()])
    for (s, (subroot, proofs)), above in zip(trees.items(), upper):
        for i, proof in zip([i for i, x in enumerate(source) if x == s], proofs):
            row = got.pop(i)
            assert (row["leaf"], row["subroot"], row["root"]) == (plain[i], subroot, root)
            assert row["proof_sha256"] == sha(proof + above)
            assert (row["folded_root"] == root) == (texts[i] != "B")
    assert not got


@pytest.mark.parametrize("run", [mixing.mix_sources, mixing.training_order, lambda d: manifest.prove_rows(
    d.selectExpr("doc_id", "source", "text as leaf", "text as claimed"), "source", "doc_id")])
def test_empty_tables(docs, run):
    assert run(docs([None]).limit(0)).collect() == []
