"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from tests.llm.conftest import prose


def test_one_row_of_each_group_of_near_copies_stays(spark):
    """Ids that are missing or repeated neither lose a document nor keep a copy."""
    a, b, c, d, e = (prose(i, 80) for i in range(5))
    rows = [(None, a), (None, b), (1, c), (1, c), (2, d), (2, e), (3, b), (0, e), (None, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter(
        [(None, a), (3, b), (1, c), (2, d), (0, e), (None, None), (4, "")])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents with odd rows, and columns named like those that stages add; every eighth document is toxic."""
    note = "\nContact us by mail or phone"
    rows = [(i, prose(i, 30 + i) + (" vile slur" * 3 if i % 8 == 0 else "") + note) for i in range(240)]
    rows += [(300, rows[1][1]), (301, None), (302, ""), (None, prose(400, 40)), (2, rows[2][1]), (2, rows[2][1])]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, "en", f"s{(i or 0) % 3}", len(t or ""), 0.9, -1, "r", [i or 0]) for i, t in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, score double, "
                                "n_dropped_lines long, document string, size array<long>").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 8 == 0)) for i in range(200)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = Counter(map(str, docs.drop("text").collect()))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.schema.simpleString() == docs.schema.simpleString(), name
        rows = Counter(map(str, result.drop("text").collect()))
        assert set(rows) <= set(before), name
        if name == "line dedup":
            assert rows == before
            assert not any("Contact us" in (r.text or "") for r in result.collect())
        if name == "toxicity":
            kept = {r.doc_id for r in result.collect()}
            assert not kept & set(range(200, 240, 8)) and kept >= {i for i in range(200, 240) if i % 8}
            assert {301, 302, None} <= kept
        assert stage(spark, docs.limit(0), folder).collect() == [], name


def test_whole_pipeline(spark, folder):
    pieces = defaultdict(list)
    for p in corpus_pipeline.run(spark, folder).collect():
        pieces[p.sequence_id].append((p.offset, p.length))
    for parts in pieces.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 4096
    assert pieces
