"""Second-level rankings and samples, recomputed in plain Python from the rows they rest on."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest

from conftest import data_root
from twinscore.plans import queries as Q


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def hub(spark, folder):
    return Q.hub_rows(spark, folder).collect()


def counts(hub, *flags):
    """Rows per segment with each of ``flags`` set (a flag may name two columns, joined by ``&``)."""
    found = defaultdict(Counter)
    for r in hub:
        found[r["segment"]]["rows"] += 1
        for f in flags:
            found[r["segment"]][f] += all(r[c] == 1 for c in f.split("&"))
    return found


def test_misaligned_segments(spark, folder, hub):
    found = counts(hub, "both_alert", "a_only_alert", "b_only_alert")
    share = {s: (c["a_only_alert"] + c["b_only_alert"]) / n for s, c in found.items()
             if (n := c["both_alert"] + c["a_only_alert"] + c["b_only_alert"])}
    rows = Q.top_misaligned(spark, folder).collect()
    want = sorted(share, key=lambda s: (-share[s], s))[:5]
    assert [(r["rank"], r["segment"]) for r in sorted(rows)] == list(enumerate(want, 1))
    assert all(r["mismatch_share"] == pytest.approx(share[r["segment"]]) for r in rows)
    got = {r["segment"]: r for r in Q.overlap_snapshot(spark, folder).collect()}
    for s, c in found.items():
        assert (got[s]["total_rows"], got[s]["both_cnt"]) == (c["rows"], c["both_alert"])
        assert got[s]["mismatch_share"] == (pytest.approx(share[s]) if s in share else None)


def test_alignment_and_fraud_peaks(spark, folder, hub):
    found = counts(hub, "a_alert", "b_alert", "a_alert&fraud", "b_alert&fraud", "both_alert&fraud", "a_only_alert&fraud",
                   "b_only_alert&fraud")

    def gap(c):
        alert = abs(c["a_alert"] - c["b_alert"]) / c["rows"]
        both = c["a_alert"] and c["b_alert"]
        return alert + (abs(c["a_alert&fraud"] / c["a_alert"] - c["b_alert&fraud"] / c["b_alert"]) if both else 0)
    rows = Q.alignment_rank(spark, folder).collect()
    for direction, sign in (("best", 1), ("worst", -1)):
        want = sorted(found, key=lambda s: (sign * gap(found[s]), s))[:5]
        got = sorted((r["rank"], r["segment"]) for r in rows if r["direction"] == direction)
        assert [s for _, s in got] == want
    assert all(r["gap_score"] == pytest.approx(gap(found[r["segment"]])) for r in rows)
    peaks = {}
    for s, c in found.items():
        n = c["both_alert&fraud"] + c["a_only_alert&fraud"] + c["b_only_alert&fraud"]
        if n:
            peaks[s] = max(c["a_only_alert&fraud"], c["b_only_alert&fraud"]) / n
    rows = sorted(Q.unique_fraud_peak(spark, folder).collect())
    assert [r["segment"] for r in rows] == sorted(peaks, key=lambda s: (-peaks[s], s))[:5]
    assert all(r["peak"] == pytest.approx(peaks[r["segment"]]) for r in rows)


def test_exact_margin_deciles(spark, folder, hub):
    margins = defaultdict(list)
    for r in hub:
        for side in "ab":
            if r[f"{side}_alert"] == 1:
                known = [m for m in (r[f"{side}_raw_margin"], r[f"{side}_mt_margin"]) if m is not None]
                margins[r["segment"], side.upper()].append(max(known))
    rows = Q.margin_quantiles_true_deciles(spark, folder).collect()
    assert {(r["segment"], r["side"]): r["rows"] for r in rows} == {k: len(v) for k, v in margins.items()}
    for r in rows:
        held = sorted(margins[r["segment"], r["side"]])
        for name, tenths in (("true_p10", 1), ("true_p50", 5), ("true_p90", 9)):
            assert r[name] == held[math.ceil(tenths * len(held) / 10) - 1]


def test_sample_and_allocation_summary(spark, folder, hub):
    sample = Q.both_examples(spark, folder).collect()
    both = [r for r in hub if r["both_alert"] == 1]
    assert len(sample) == min(20, len(both)) and sample == Q.both_examples(spark, folder).collect()
    assert {r["lifecycle_id"] for r in sample} <= {r["lifecycle_id"] for r in both}
    fair, rotate = ({(r["pool"], r["name"]): r for r in job(spark, folder).collect()}
                    for job in (Q.fair_allocate, Q.rotate_allocate))
    rows = Q.allocation_summary(spark, folder).collect()
    assert len(rows) == len(fair)
    for r in rows:
        f, o = fair[r["pool"], r["name"]], rotate[r["pool"], r["name"]]
        assert (r["fair_units"], r["rotate_units"], r["unit_diff"]) == (f["units"], o["units"], f["units"] - o["units"])
