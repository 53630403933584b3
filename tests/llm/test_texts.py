"""Text operators against plain versions, on small made-up rows: nulls, empty and long texts, repeats, empty tables."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from twinscore.llm import (chat, decontamination, language, line_rules, quality, scoring, shards, simhash, tokens, urls)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(n, seed, letters="abcdefgh"):
    r = random.Random(seed)
    return " ".join("".join(r.choices(letters, k=r.randint(2, 7))) for _ in range(n))


ODD = [None, "", "  \n\t", "one", "Two words", words(400, 1), words(400, 1), "x" * 30_000, "é ß 你好 <turn> \\ a\x0bb"]


# ---- tokens

def test_token_ids_are_those_of_the_whole_text_and_decode_to_it(docs):
    ranks = tokens.read_ranks()
    enc = tokens.encoding(ranks)
    long = "  ".join([words(300, i) for i in range(80)]) + "   "
    texts = [*ODD, long]
    rows = tokens.decode_tokens(tokens.encode_texts(docs(texts), ranks), ranks).orderBy("doc_id").collect()
    assert len(tokens.PIECE_CHARS * "x") < len(long) and len(list(tokens.pieces(long))) > 1
    for row, text in zip(rows, texts, strict=True):
        assert row["token_ids"] == enc.encode_ordinary(text or "")
        assert bytes(row["decoded"]) == (text or "").encode() and row["score"] == "old"


def test_long_runs_of_white_space(docs):
    ranks = tokens.read_ranks()
    enc = tokens.encoding(ranks)
    for run in [" " * 1000, "\n" * 999, " \t\x85" * 400]:
        for text in [run, run + "word", run + " word", "a" + run + "\nb" + run]:
            assert tokens.encode(ranks, text) == enc.encode_ordinary(text)
    short, tokens._LONG_RUN = tokens._LONG_RUN, re.compile(f"[{tokens._BLANK}]{{5,}}")
    texts = [a + b * 9 + c for a in ("", "x") for b in (" ", "\n", "\u3000 ", "\x1c") for c in ("", "y", "\ny", " 1")]
    assert [tokens.encode(ranks, t) for t in texts] == [enc.encode_ordinary(t) for t in texts]
    tokens._LONG_RUN = short
    long = ["x" + c * 2_000_000 + end for c in " \t\n" for end in ("", "word")] + ["x" * 300_000, "!" * 300_000]
    rows = tokens.decode_tokens(tokens.encode_texts(docs(long), ranks), ranks).collect()
    assert all(bytes(r["decoded"]).decode() == long[r["doc_id"]] for r in rows)


# ---- near-duplicates

def test_fingerprint_bits_are_majorities():
    for text in [t or "" for t in ODD]:
        w = WORD.findall(text.lower())
        h = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
        want = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
        assert simhash.fingerprint(text) % (1 << 64) == want


@pytest.mark.parametrize("bits", [0, 3, 4])
def test_every_pair_within_the_distance_shares_an_index_key(bits):
    masks = simhash.index_keys(bits)
    for places in itertools.combinations(range(8), bits):
        changed = sum(1 << 8 * p for p in places)
        assert any(changed & m == 0 for m in masks)


def test_groups_are_the_connected_components(spark):
    r = random.Random(3)
    prints = {r.getrandbits(63)}
    while len(prints) < 300:
        p = r.choice(sorted(prints))
        for _ in range(r.choice([1, 3, 5])):
            p ^= 1 << r.randrange(63)
        prints.add(p)
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    group = {p: p for p in prints}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p
    for a, b in itertools.combinations(prints, 2):
        if (a ^ b).bit_count() <= 3:
            x, y = sorted((root(a), root(b)))
            group[y] = x
    got = {r["node"]: r["root"] for r in simhash.connected_components(links).collect()}
    assert {p: got.get(p, p) for p in prints} == {p: root(p) for p in prints}


def test_one_document_of_each_group_stays(docs):
    frame = docs(ODD).union(docs(ODD).filter("doc_id = 5"))
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_groups(frame).collect()}
    assert groups[6] == 5 and groups[1] == groups[2] == 0
    assert sorted(r["doc_id"] for r in simhash.one_of_each_group(frame).collect()) == [0, 3, 4, 5, 7, 8]


# ---- quality rules

def test_statistics_against_a_plain_count(docs):
    texts = [*ODD, "a b c a b c a b x", "l\nl\n\nm\nl", "the " * 60, "a # b | <c>"]
    for row in line_rules.judge_documents(docs(texts)).collect():
        text = row["text"] or ""
        w = WORD.findall(text)
        seen = Counter(zip(w, w[1:], w[2:]))
        covered = {i + k for i in range(len(w) - 2) if seen[tuple(w[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert row["base_failed"] == (len(w) < 50 or 100 * len(covered) > 50 * len(w))


def test_boilerplate_depletes_but_copies_do_not(docs):
    menu = [words(60, 50), words(60, 51)]
    pages = [f"{menu[i % 2]}\n{words(3, i)}\n{menu[(i + 1) % 2]}\n{words(2, 900 + i)}" for i in range(30)]
    copies = ["\n".join(words(20, 70 + k) for k in range(5))] * 30
    good = [words(100, 200 + i) + "\n" + menu[0] for i in range(5)]
    rows = line_rules.judge_documents(docs(pages + copies + good)).filter("kept").collect()
    assert {r["doc_id"] for r in rows} == set(range(30, 65))


def test_every_line_of_a_repeated_block_counts(docs):
    menu = "\n".join(words(20, 50 + k) for k in range(3))
    pages = [f"{menu}\n{words(5, i)}" if i % 2 else f"{words(5, i)}\n{menu}" for i in range(30)]
    lines = [words(9, 70 + k) for k in range(15)]
    edited = ["\n".join([*lines[:i % 15], words(9, 300 + i), *lines[i % 15 + 1:]]) for i in range(30)]
    rows = line_rules.judge_documents(docs(pages + edited)).filter("kept").collect()
    assert {r["doc_id"] for r in rows} == set(range(30, 60))


def test_boilerplate_lines_are_cut_from_the_text(spark, docs):
    menu = [words(5, 50 + k) for k in range(3)]
    bodies = [f"{words(60, i)}\n\n{words(60, 100 + i)}\n" for i in range(20)]
    frame = docs(["\n".join([*menu, body]) for body in bodies] + [words(80, 900), None])
    rows = {r["doc_id"]: r["clean_text"] for r in line_rules.judge_documents(frame).collect()}
    assert rows == dict(enumerate([*bodies, words(80, 900), None]))
    kept = corpus_pipeline.drop_rule_breakers(spark, frame, "")
    assert kept.columns == frame.columns
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == dict(enumerate([*bodies, words(80, 900)]))


# ---- chat

def test_turns_and_loss_are_read_back(spark):
    hostile = ["</turn>", "<\\also>", "a<turn>b<says>", "\\", "\n", "<tu", None, ""]  # made up
    rows = [(c, i, ["user", "assistant", "assistant", None][(c + i) % 4], hostile[(c * 3 + i) % 8])
            for c in range(8) for i in range(7)]
    frame = spark.createDataFrame([*rows, rows[0]], "conv_id long, turn int, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(frame).collect()}
    for c in range(8):
        turns = sorted((i, r or "", t or "") for k, i, r, t in [*rows, rows[0]] if k == c)
        loss = "".join(t for _, r, t in turns if r == "assistant")
        assert got[c]["n_turns"] == len(turns) and got[c]["loss_chars"] == len(loss)
        assert got[c]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in turns).encode()).hexdigest()
        assert got[c]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


# ---- URLs

def test_verdicts_against_every_rule(spark):
    pages = [None, "", "no scheme.com/en/", "http://example.com", "http://EXAMPLE.com/en/x?y://z", "a://www.example.com/en/",
             "a://x.www.example.com/en/a/b", "a://net/es/", "a://x.net/fr", "a://badexample.com/en/", "a://x.org/"]
    frame = spark.createDataFrame([(i, u) for i, u in enumerate(pages)] * 2, "page_id long, url string")
    rules = spark.createDataFrame(urls.RULES, "verdict string, host string, path string")
    got = urls.judge_urls(frame, rules).collect()
    assert len(got) == 2 * len(pages)
    for row in got:
        m = re.match(r".*?://([^/?#]*)([^?#]*)", row["url"] or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for v, h, p in urls.RULES
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, *(max(fits)[1:] if fits else
                                                                                         (None, "allow")))


# ---- shards

@pytest.mark.parametrize("n, bits", [(2, 3), (3, 2)])
def test_hilbert_curve_visits_neighbours(spark, n, bits):
    cells = list(itertools.product(range(1 << bits), repeat=n))
    frame = spark.createDataFrame(cells, ", ".join(f"b{i} int" for i in range(n)))
    rows = frame.withColumn("h", shards.hilbert_index([F.col(f"b{i}") for i in range(n)], bits)).orderBy("h").collect()
    assert [r["h"] for r in rows] == list(range(len(cells)))
    assert all(sum(abs(a - b) for a, b in zip(x[:n], y[:n])) == 1 for x, y in itertools.pairwise(rows))


def test_shards_have_equal_rows_and_gapless_slots(docs):
    texts = ODD * 6
    frame = docs(texts, lang=[None, "en", "fr"] * 18)
    rows = shards.shard_documents(frame, shards=5, dimensions=["lang", "source"]).collect()
    held = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(5)}
    assert sum(map(len, held.values())) == len(texts) and {len(x) for x in held.values()} <= {10, 11}
    assert all(x == list(range(len(x))) for x in held.values())


def test_written_shards_let_a_filter_skip_files(docs, spark, tmp_path):
    texts = ODD * 40
    frame = docs(texts, lang=[["de", "en", "es", "fr"][i * 7 % 4] for i in range(360)], source=[f"s{i % 9}" for i in range(360)])
    frame = frame.union(frame.limit(1))
    shards.write_shards(frame, f"{tmp_path}/shards", shards=12, dimensions=["lang", "source"])
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(map(str, back.select(*frame.columns).collect())) == sorted(map(str, frame.collect()))
    assert back.groupBy("shard").count().select("count").distinct().count() <= 2
    spans = back.groupBy(F.input_file_name()).agg(F.min("lang").alias("lo"), F.max("lang").alias("hi")).collect()
    assert len(spans) >= 12 and sum(r["lo"] <= "en" <= r["hi"] for r in spans) <= len(spans) * 2 / 3


# ---- learnt models

def test_pieces_come_from_all_over_a_text(docs):
    long = words(3_000, 3)
    rows = docs([long[:4_000], long, None]).orderBy("doc_id").select(quality.spread_pieces("text")).collect()
    short, cut, none = (r[0] for r in rows)
    assert short == long[:4_000] and none is None and len(cut) == 4_000
    assert cut[:500] == long[:500] and cut[-500:] == long[-500:] and cut[500:1_000] in long[500:len(long) // 4]


def test_quality_of_held_out_texts(docs, spark):
    texts = [words(80, i) if i % 3 else " ".join(w + "!!" for w in words(80, i).upper().split()) for i in range(240)]
    frame = docs(texts)
    labels = frame.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    model = quality.fit_quality(frame, labels.filter("doc_id < 200"))
    rows = quality.score_quality(frame, model).filter("doc_id >= 200").collect()
    assert np.mean([(r["score"] >= 0.3) == (r["doc_id"] % 3 > 0) for r in rows]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(docs(ODD), model).collect())
    assert quality.fit_quality(frame, labels.limit(0)).prior == 0.5


def test_language_of_held_out_texts(docs):
    letters = {"aa": "abcdefg", "bb": "efghijk"}
    langs = ["aa", "bb"] * 40
    frame = docs([words(60, i, letters[x]) for i, x in enumerate(langs)], lang=langs)
    samples = language.sample_languages(frame.filter("doc_id < 60"))
    rows = language.identify_language(frame, samples).collect()
    assert all(r["lang_pred"] == r["lang"] for r in rows)
    odd = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(docs([None, "", "12 !", "abc"]), samples).collect()}
    assert [odd[i] for i in range(4)] == ["und", "und", "und", "aa"]
    assert {r["lang_pred"] for r in language.identify_language(frame, {}).collect()} == {"und"}


def test_phrases_against_a_plain_parser():
    r = random.Random(5)

    def phrases(text, sample):
        count = at = 0
        while at < len(text):
            size = 1
            while at + size < len(text) and text[at:at + size + 1] in sample:
                size += 1
            count, at = count + 1, at + size
        return count
    assert phrases("axbxa", "abab") == 5
    for _ in range(30):
        samples = tuple((str(k), "".join(r.choices("abcdef \U00010400"[k:k + 5], k=80))) for k in range(3))
        texts = ["axbxa", *("".join(r.choices("abcdefxy \U00010400", k=r.randint(1, 500))) for _ in range(5))]
        got = language.phrase_counts(texts, samples)
        seen = set("".join(x for _, x in samples))
        for text, row in zip(texts, got):
            plain = "".join(c if c in seen or c == " " else "?" for c in text.lower())
            lowered = [(k, s.lower()) for k, s in samples]
            want = [phrases(plain, s) * np.log2(len(s) + 1) / len(text) for _, s in lowered]
            assert row == pytest.approx(want)


def test_leaks_are_found_and_clean_texts_left(docs, spark):
    items = [(i, f"{words(25, 500 + i)}. {words(8, 600 + i)}.") for i in range(12)]
    benchmark = spark.createDataFrame([*items, (99, None), (98, " ")], "item_id long, text string")
    edited = items[2][1].split()
    edited[3::9] = ["new"] * len(edited[3::9])
    texts = [words(100, 1), f"{words(70, 2)} {items[1][1].upper()} {words(50, 3)}", f"{words(40, 4)} {' '.join(edited)}",
             items[3][1], None, ""]
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(docs(texts), benchmark).collect()}
    assert got == {(1, 1), (2, 2), (3, 3)}
    assert sorted(r["doc_id"] for r in decontamination.without_leaks(docs(texts), benchmark).collect()) == [0, 4, 5]


def test_copies_of_many_short_items_are_found(docs, spark):
    items = [(i, words(15 + i % 6, 5000 + i, "abcde")) for i in range(600)]
    texts = [f"{words(i % 40, i)} {text} {words(30, 900 + i)}" for i, text in items]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(docs(texts), benchmark).collect()}
    assert got >= {(i, i) for i, _ in items}


def test_scores_and_exact_baseline(docs):
    frame = docs([*ODD, *(words(200, i % 40) for i in range(60))])
    training = frame.filter("doc_id % 5 <> 1")
    seen = Counter(w for r in training.collect() for w in [*(r["text"] or "").encode().lower().split(), b""])
    total, spread = sum(seen.values()), sum(seen.values()) + 0.5 * (len(seen) + 1)
    text = {r["doc_id"]: r["text"] or "" for r in frame.collect()}
    for row in scoring.score_texts(frame, training).collect():
        w = [*text[row["doc_id"]].encode().lower().split(), b""]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(w), sum(seen[x] > 0 for x in w), total)
        assert row["base_score"] == pytest.approx(sum(np.log10((seen[x] + 0.5) / spread) for x in w))
        assert row["score"] < 0 and (row["doc_id"] < len(ODD) or row["bits_per_byte"] < 4)


def test_bits_after_each_context_against_a_plain_count(docs):
    texts = [*ODD, "abc abd abc", "xbc abd", *(words(50, i) for i in range(20))]
    rows = scoring.count_sequences(docs(texts)).toArrow()
    keys = rows["seq"].to_numpy().view(np.uint64)
    counts = scoring.ContextCounts(keys, [rows["a"].to_numpy() + rows["b"].to_numpy()])
    normal = [b" ".join((t or "").encode().lower().split()) + b"\xff" for t in texts]
    assert rows["a"].to_numpy().sum() + rows["b"].to_numpy().sum() == sum(map(len, normal))
    for i in range(4):  # the last 1 to 4 bytes, none before the text
        seen = Counter()
        for t in normal:
            for at, byte in enumerate(t):
                for bit in range(8):
                    seen[t[max(0, at - i - 1):at].rjust(i + 1, b"\0"), bit, byte >> 8 - bit, byte >> 7 - bit & 1] += 1
        zeros, ones = counts.zeros_and_ones(keys, i)
        for k, key in enumerate(keys.tolist()):
            context, byte = (key >> 8).to_bytes(7)[-i - 1:], key & 255
            for bit in range(8):
                assert (zeros[bit, k], ones[bit, k]) == tuple(seen[context, bit, byte >> 8 - bit, v] for v in (0, 1))


def test_rare_sequences_still_count_for_short_contexts(docs):
    rows = scoring.count_sequences(docs([words(300, i) for i in range(30)]))
    held = scoring.held_sequences(rows, 500)
    n = F.sum(F.col("a") + F.col("b"))
    assert held.filter("seq > 16777215").count() <= 500 < rows.count()
    tail = F.col("seq").bitwiseAND(F.lit(0xFFFFFF))
    assert sorted(held.groupBy(tail).agg(n).collect()) == sorted(rows.groupBy(tail).agg(n).collect())


def test_model_beats_word_frequencies_on_unseen_texts(docs):
    """Made-up words that follow each other in a fixed order, which only the model can learn."""
    chain = words(60, 5).split()
    frame = docs([" ".join(chain[(i * 7 + k) % 60] for k in range(200)) for i in range(60)])
    rows = scoring.score_texts(frame, frame.filter("doc_id < 40")).filter("doc_id >= 40").collect()
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)


@pytest.mark.parametrize("run", [
    simhash.near_duplicate_groups, line_rules.judge_documents, simhash.one_of_each_group,
    lambda d: shards.shard_documents(d, dimensions=["source"]), lambda d: scoring.score_texts(d, d)])
def test_empty_tables_give_empty_results(docs, run):
    assert run(docs(ODD).limit(0)).collect() == []
