"""Importance resampling against a plain calculation, feature by feature."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from offerlens.llm import importance
from offerlens.llm.importance import Features, NGramTable, importance_resample, ngrams
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def runs(text, longest):
    words = WORD.findall((text or "").translate(LOWER))
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, longest, buckets, percent):
    def bucket(run):
        return zlib.crc32(run.encode()) % buckets

    s, t = (Counter(bucket(f) for text in texts for f in runs(text, longest)) for texts in ([d[1] for d in docs], target))
    n, m = s.total() + buckets, t.total() + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * n / ((s[b] + 1) * m))) for b in range(buckets)]
    out = []
    for doc_id, text in docs:
        weight = sum(gain[bucket(f)] for f in runs(text, longest))
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(runs(text, longest)), weight,
                    weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = [row for row, (_, text) in zip(out, docs) if len(runs(text, 1)) >= 20]
    able.sort(key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[4] = rank
    return Counter(map(tuple, out))


@pytest.mark.parametrize(("longest", "block"), [(1, 1 << 22), (3, 1 << 22), (2, 500)])
def test_resampling(spark, odd_docs, odd_rows, no_docs, monkeypatch, longest, block):
    monkeypatch.setattr(importance, "BLOCK", block)
    target = [prose(1, 50).upper(), None, "", "Two words, é 1a"]
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance_resample(odd_docs, goal, percent=60, features=Features(longest, 97))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == expected([r[:2] for r in odd_rows], target, longest, 97, 60)
    assert importance_resample(no_docs, goal).collect() == []


def test_equal_keys_of_unlike_ngrams_get_their_own_slots(monkeypatch):
    monkeypatch.setattr(importance, "xxh64_intdigest", lambda data: len(data) % 2)
    texts = ["abcdefghi abcdefghj abcdefgh abcdefghi x y x", "y abcdefghi"]
    text, starts, ends, _ = ngrams(texts, 2)
    table = NGramTable(text, starts, ends, 1000)
    found = [text[a:b] for a, b in zip(starts, ends)]
    assert len({*zip(found, table.slots.tolist())}) == len(set(found)) == len(np.unique(table.slots))
    for slot, run in zip(table.slots, found):
        assert table.count[slot] == found.count(run) and table.bucket[slot] == zlib.crc32(run) % 1000


def test_drawn_documents_are_like_the_target(spark):
    docs = [(i, prose(i, 60) if i % 20 else " ".join(prose(i % 3, 400).split(" ")[i % 300:][:60])) for i in range(400)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    target = spark.createDataFrame([(prose(k, 400),) for k in range(3)], "text string")
    drawn = {r.doc_id for r in importance_resample(table, target).collect() if r.rank}
    assert len(drawn) == 40 and drawn >= set(range(0, 400, 20))
