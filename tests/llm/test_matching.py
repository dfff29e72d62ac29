"""Benchmark passages and near duplicates against plain comparisons of everything."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from salesprep.llm import components, decontaminate, simhash
from salesprep.llm.common import flat_text


def test_hits_equal_a_plain_search(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(12)]
    items = [(i, " ".join(draw.choices(words, k=n))) for i, n in enumerate([5, 13, 14, 40, 2, 60])]
    items += [(9, None), (None, "only here and nowhere else"), (10, "...")]
    texts = []
    for i in range(60):
        own = draw.choices(words, k=draw.randint(0, 60))
        text = items[draw.randrange(6)][1].split()
        start = draw.randrange(len(text))
        own[draw.randint(0, len(own)) : 0] = text[start : start + draw.randint(1, 30)]
        texts.append((i, ", ".join(own).upper()))
    docs = spark.createDataFrame([*texts, (60, None), (61, "!"), (61, "!")], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")

    windows = {}
    for item, text in items:
        own = [w for w in (text or "").split() if w.strip(".")]
        n = min(13, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            windows.setdefault(tuple(own[i : i + n]), set()).add(item)
    want = []
    for doc, text in [*texts, (60, ""), (61, ""), (61, "")]:
        own = [w for w in text.lower().split(", ") if w]
        hit, found = set(), set()
        for window, owners in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= owners
        want.append((doc, len(own), len(hit), sorted(str(i) for i in found if i is not None)))
    for part_words in (1_000_000, 10):
        got = decontaminate.contamination(docs, bench, part_words=part_words)
        rows = got.select("doc_id", "n_words", decontaminate.n_hit(), "items").collect()
        assert sorted(map(tuple, rows), key=str) == sorted(want, key=str)


def test_words_hash_alike_in_pieces_of_any_size(monkeypatch):
    draw = random.Random(7)
    texts = ["".join(draw.choices("abÉ -.9", k=draw.randint(0, 40))) for _ in range(80)] + ["a" * 90, ""]
    flat, bounds = flat_text(pa.array(texts))
    hashes, before = decontaminate.word_hashes(flat, bounds)
    words = [re.findall("[abÉé9]+", text.lower()) for text in texts]
    assert before.tolist() == np.cumsum([0, *map(len, words)]).tolist()
    assert len(set(hashes.tolist())) == len({w for own in words for w in own})
    for piece in (1, 7, 64):
        monkeypatch.setattr(decontaminate, "PIECE", piece)
        in_pieces = decontaminate.word_hashes(flat, bounds)
        assert (in_pieces[0] == hashes).all() and (in_pieces[1] == before).all()


def test_an_empty_side_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "some text", 5)], "doc_id long, text string, n_words int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contamination(docs, items).collect() == [(1, 2, [], [])]
    assert decontaminate.contamination(docs.limit(0), items).count() == 0


def test_linked_fingerprints_equal_all_pairs(spark):
    draw = random.Random(2)
    bits = set()
    for _ in range(40):
        value = draw.getrandbits(64)
        for _ in range(6):
            bits.add(value)
            for place in draw.sample(range(64), draw.randint(1, 4)):
                value ^= 1 << place
    signed = sorted(b - (1 << 64) if b >> 63 else b for b in bits)
    nodes = spark.createDataFrame([(b, i) for i, b in enumerate(signed)], "node long, label long")
    links = simhash.linked_fingerprints(nodes.selectExpr("node as bits"))
    got = {r.node: r.label for r in components.smallest_reachable(nodes, links).collect()}
    home = list(range(len(signed)))
    for a in range(len(signed)):
        for b in range(a):
            if ((signed[a] ^ signed[b]) & (1 << 64) - 1).bit_count() <= 3 and home[a] != home[b]:
                low, high = sorted((home[a], home[b]))
                home = [low if h == high else h for h in home]
    assert got == dict(zip(signed, home, strict=True))


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    groups = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(odd_docs).collect()}
    assert groups[6][1] == 1 and groups[3] == groups[2] == ("0" * 16, 2)
    assert simhash.near_duplicates(no_docs).count() == 0


def test_documents_without_an_id_still_link_others(spark, monkeypatch):
    """Made-up fingerprints: the middle one is three bits from both others, which are six apart."""
    rows = [(2, 0b111000), (None, 0), (1, 0b111), (1, -1), (None, 255 << 20)]
    marked = spark.createDataFrame(rows, "doc_id long, bits long")
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, key, text: marked)
    got = {(r.doc_id, int(r.fingerprint, 16)): r.component_id for r in simhash.near_duplicates(marked).collect()}
    assert got == {(2, 56): 1, (None, 0): 1, (1, 7): 1, (1, (1 << 64) - 1): 1, (None, 255 << 20): None}
