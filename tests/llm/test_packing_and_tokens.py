"""Packing plans against the best possible ones; tokens against the tokenizer's own encoding."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salesprep.llm import packing, tokens


def fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """The smallest number of sequences, by trying every way."""

    @lru_cache(maxsize=None)
    def go(left: tuple[int, ...], rooms: tuple[int, ...]) -> int:
        if not left:
            return len(rooms)
        first, rest = left[0], left[1:]
        ways = [go(rest, tuple(sorted((*rooms, capacity - first))))]
        for i, room in enumerate(rooms):
            if room >= first:
                ways.append(go(rest, tuple(sorted((*rooms[:i], room - first, *rooms[i + 1 :])))))
        return min(ways)

    return go(tuple(sorted(lengths, reverse=True)), ())


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=7))
def test_small_plans_use_the_fewest_sequences(lengths):
    plan = packing.Plan(Counter(lengths), 12)
    held = defaultdict(list)
    for length, _, count, sequence, offset in plan.rows:
        for i in range(count):
            held[sequence + i].append((offset, length))
    assert Counter(n for own in held.values() for _, n in own) == Counter(lengths)
    for own in held.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 12
    assert len(held) == plan.sequences == fewest(tuple(lengths), 12)


def test_packed_pieces_hold_every_token_once(odd_docs, no_docs):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(odd_docs).collect()
    for doc in odd_docs.collect():
        ids = np.array([*whole.encode(doc.text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.piece)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert sum(r.length for r in own) == len(ids) and all(r.length == 2048 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
    assert packing.pack_documents(no_docs).count() == 0


@pytest.mark.parametrize("blank", [" ", "\n", "\t", " \n"])
def test_long_blanks_give_the_tokenizers_ids(blank):
    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for n in (tokens.LONG_BLANK - 1, tokens.LONG_BLANK, 2_000_000):
        text = f"before{blank * (n // len(blank))}after it"
        assert tokens.encode(text, folder).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_crossing_tokens_follow_the_rule():
    ends, sizes = np.array([4, 4, 10]), np.array([3, 4, 3])  # the second token covers bytes 3 to 6
    assert [tokens.attribute(ends, sizes, rule)[0].tolist() for rule in ("first", "last", "most")] == [
        [2, 0, 1],
        [1, 0, 2],
        [1, 0, 2],
    ]


def test_line_counts_add_up_to_the_whole(odd_docs, no_docs):
    for rule in ("first", "last", "most"):
        rows = tokens.count_tokens(odd_docs, "doc_id", ["lang", "text"], rule=rule).collect()
        for doc in odd_docs.collect():
            own = [r for r in rows if r.doc_id == doc.doc_id]
            whole = tokens.encode(f"{doc.lang or ''}\n{doc.text or ''}", tokens.tokenizer_folder())
            assert sum(r.n_tokens for r in own) == len(whole)
            text = [r for r in own if r.field == "text"]
            assert sum(r.length for r in text) == len(doc.text or "")
    assert tokens.count_tokens(no_docs, "doc_id", ["text"]).count() == 0
