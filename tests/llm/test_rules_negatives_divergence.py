"""Quality rules, hard negatives and source divergence against plain computations of everything."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesprep.llm import divergence, negatives, rules

# Invented texts: repeats, symbols, odd white space, long runs and characters beyond ASCII.
TEXTS = [
    None, "", " \t\n", "a", "a b", "a b c a b c", "x x x x x", "one two three\none two three\n\n one two three",
    "# a | b & c <d> $5 50% *", "Ünï çødé\x0bwörds\x0c\x1c ünï çødé wörds", "a b c d", "w " * 5000, " " * 50_000 + "end",
]


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    often = Counter(windows)
    repeated = {i + n for i, window in enumerate(windows) if often[window] > 1 for n in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_a_plain_count(spark):
    draw = random.Random(3)
    texts = TEXTS + [" ".join(draw.choices("abcd", k=draw.randint(0, 90))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = {r[0]: tuple(r[1:]) for r in rules.judge(docs).select("doc_id", *columns).collect()}
    for i, text in enumerate(texts):
        n, *others = plain_statistics(text)
        assert got[i] == (n, *others, n < 50 or 2 * others[-1] > n), text
    assert rules.judge(docs.limit(0)).count() == 0


def test_a_filter_on_the_verdict_keeps_the_work_small(spark):
    """A filter is moved below the statistics; it must not make them quadratic in a text's length."""
    text = " ".join(f"word{i}" for i in range(100_000))
    kept = rules.judge(spark.createDataFrame([(text,), (text,)], "text string")).where("kept and n_repeat_words = 0")
    assert kept.select("n_words").collect() == [(100_000,), (100_000,)]


def test_rules_keep_running_text_and_reject_the_rest(spark):
    """Invented texts, each broken in one way."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefg", k=draw.randint(2, 8))) for _ in range(400)]
    text = ". ".join(" ".join(words[i : i + 8]).capitalize() for i in range(0, 400, 8))
    broken = [text.upper(), text.replace(" ", " | "), re.sub(r"(\w+) ", r"\1 77 ", text), text.replace(" ", ""), text.replace(". ", "...\n")]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([text, *broken])], "doc_id long, text string")
    assert {r.doc_id for r in rules.judge(docs).where("kept").collect()} == {0}


def test_the_cascade_stops_at_the_first_rejection(spark):
    docs = spark.range(1000)
    fails = F.raise_error("evaluated after a rejection").isNotNull()
    tried = [rules.Rule("all", F.col("id") >= 0), rules.Rule("never reached", fails)]
    assert docs.select(rules.passes(tried).alias("kept")).distinct().collect() == [(False,)]
    unknown = rules.Rule("unknown", F.lit(None).cast("boolean"))
    assert docs.select(rules.passes([unknown]).alias("kept")).distinct().collect() == [(True,)]


def test_rules_that_reject_more_come_first(spark):
    sample = spark.range(1000).persist()
    some = [rules.Rule(str(n), F.col("id") < n) for n in (0, 900)]
    assert [rule.name for rule in rules.by_rejections_per_cost(sample, some)] == ["900", "0"]
    sample.unpersist()


def plain_negatives(rows, is_anchor):
    good = sorted({(i, label, tuple(math.floor(256 * x) for x in v)) for i, v, label in rows})
    out = set()
    for anchor, own, vector in good:
        if is_anchor(anchor):
            scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i, label) for i, label, v in good)
            for score, positive, _ in [s for s in scored if s[2] == own and s[1] != anchor][:5]:
                fitting = [s for s in scored if s[2] != own and -80 * score <= -100 * s[0] <= -100 * score][:5]
                out |= {(anchor, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(fitting, 1)}
    return out


@pytest.mark.parametrize("anchor_bytes", [negatives.ANCHOR_BYTES, 200])
def test_negatives_equal_a_plain_search(spark, monkeypatch, anchor_bytes):
    monkeypatch.setattr(negatives, "ANCHOR_BYTES", anchor_bytes)  # one block of anchors, and several
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(400, 4)).round(1)
    vectors[50:170] = vectors[50]  # equal scores go to the smaller id
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    bad = [(1000, None, 1), (1020, [1.0, None, 0.0, 0.0], 1), (1040, [math.inf, 0.0, 0.0, 0.0], 1), (1060, [1.0] * 4, None), (1080, [1.0], 1)]
    table = spark.createDataFrame(rows + rows[:30] + bad + [(None, [1.0] * 4, 1)], "vec_id long, embedding array<double>, label int")
    got = negatives.hard_negatives(table.withColumn("id", F.lit("clash")), F.col("vec_id") % 20 == 0).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_negatives(rows, lambda i: i % 20 == 0)
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_products_are_exact_beyond_what_doubles_hold():
    a = np.array([[2.0**40, 1.0]])
    assert negatives.products(a, np.array([[2.0**20, 3.0], [2.0**60, 0.0]])).tolist() == [[2**60 + 3, 2**63 - 1]]


def plain_divergence(rows):
    found, texts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        found[lang, source].update(terms)
        texts[lang].update(set(terms))
    out = set()
    for lang in {lang for lang, _ in groups}:
        known = [t for t, n in texts[lang].items() if n >= 3]
        sources = [s for own, s in groups if own == lang]

        def shares(counts, known=known):
            total = sum(counts[t] for t in known) + len(known)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in known}

        whole = shares(sum((found[lang, s] for s in sources), Counter()))
        own = {s: shares(found[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum((own[s][t] - own[o][t]) ** 2 // own[o][t] for t in known), o.encode()) for o in sources if o != s]
            telling = [t for t in known if found[lang, s][t] and own[s][t] > whole[t]]
            terms = [(-((own[s][t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in telling]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                out |= {(lang, s, part, item.decode(), -value, n) for n, (value, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("sources, terms", [(divergence.BLOCK_SOURCES, divergence.BLOCK_TERMS), (2, 5)])
def test_divergence_equals_a_plain_computation(spark, monkeypatch, sources, terms):
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", sources)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", terms)
    monkeypatch.setattr(divergence, "PIECE", 7)  # texts longer than this are split piece by piece
    draw = random.Random(9)
    words = ["the", "The", "cat", "ÉTÉ", "été", "x1y", "naïve", "日本", "a_b", "rare"]
    rows = [(draw.choice(["en", None]), draw.choice("abcde"), " ".join(draw.choices(words, k=draw.randint(0, 12)))) for _ in range(80)]
    rows += [("xx", "a", None), ("xx", "b", ""), ("xx", None, "12 !"), ("yy", "alone", "once")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, part int")
    got = divergence.divergence(docs).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_divergence(rows)
    assert divergence.divergence(docs.limit(0)).count() == 0


def test_shares_of_huge_counts_stay_exact(spark):
    """Counts as a corpus of trillions of words would have them."""
    row = spark.range(1).select(F.lit(7 * 10**14).alias("n"), F.lit(9 * 10**15 + 1).alias("total"))
    assert row.select(divergence._share("n", F.col("total"))).first()[0] == 1 + 10**9 * (7 * 10**14 + 1) // (9 * 10**15 + 1)
