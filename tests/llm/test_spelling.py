"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np

from offerlens.llm.spelling import group_spellings, near_words, reduced_codes
from tests.llm.conftest import prose

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(rows, least_length: int, drop_one_in: int) -> set[tuple]:
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run[:h % len(run)] + run[h % len(run) + 1:] if h % drop_one_in == 0 else run] += 1
    n = {w: c for w, c in counts.items() if c >= 2 and len(w) >= least_length}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_grouping_equals_comparing_all_words(spark, odd_docs, odd_rows, no_docs):
    rng = random.Random(5)
    texts = []
    for word, n in (("correction", 2200), ("corection", 210), ("corectin", 20), ("corektin", 2), ("Éclairàge", 30),
                    ("Éclairage", 3), ("eclairage", 2), ("aaaaaaaa", 30), ("aaaaaaa", 3), ("aaaaaaaaa", 3), ("short", 9)):
        texts += [word] * n
    rng.shuffle(texts)
    rows = [(i, " ".join(texts[i::40]).upper() if i % 7 == 0 else "-".join(texts[i::40])) for i in range(40)]
    rows += [(r[0], r[1]) for r in odd_rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for drop_one_in in (3, 31):
        got = [tuple(r) for r in group_spellings(docs, drop_one_in=drop_one_in).collect()]
        assert len(got) == len(set(got)) and set(got) == expected(rows, 7, drop_one_in)
    assert {r.word: r.root for r in group_spellings(docs, drop_one_in=0).collect()}["corektin"] == "correction"
    assert {tuple(r) for r in group_spellings(odd_docs, least_length=3).collect()} == expected(
        [(r[0], r[1]) for r in odd_rows], 3, 31)
    assert group_spellings(no_docs).collect() == []


def test_every_near_pair_is_met(spark):
    words = sorted({w for w in prose(8, 3000).split(" ") if len(w) > 1})
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    pairs = {(a, b) for a in words for b in words if one_edit(a, b)}
    for symbols in (1, 2, 8):
        got = [(r.word, r.near) for r in near_words(table, symbols).collect()]
        assert len(got) == len(set(got)) and set(got) == pairs


def test_a_neighbourhood_has_every_edit():
    whole = reduced_codes(["abcdefgh"], 4, True)[0]
    letters = "abcdefghijklmnopqrstuvwxyz"
    edits = [w for i in range(9) for c in letters for w in ("abcdefgh"[:i] + c + "abcdefgh"[i:],
                                                             "abcdefgh"[:i] + c + "abcdefgh"[i + 1:])]
    edits += ["abcdefgh"[:i] + "abcdefgh"[i + 1:] for i in range(8)]
    for length in (7, 8, 9):
        codes = reduced_codes([w for w in edits if len(w) == length], 4, False)
        assert np.isin(codes, whole).all()
    assert not np.isin(reduced_codes(["hgfedcba"], 26, False), reduced_codes(["abcdefgh"], 26, True)).any()
