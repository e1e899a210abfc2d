"""Small made-up documents with the odd rows every corpus operator must bear."""

from __future__ import annotations

import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "id string, size string, kept string, row string, component string")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """(doc_id, text, lang, source): nulls, empty and long texts, copies, near copies, shared passages, repeated ids."""
    base, shared = prose(1, 300), prose(2, 70)
    near = base.split(" ")
    near[150] = "changed"
    rows = [(0, base, "en", "a"), (1, base.replace(" ", "\n", 5), "en", "a"), (2, " ".join(near), "en", "b"),
            (3, None, "en", None), (4, "", None, "a"), (5, " \t\n ", "en", "b"), (6, "Two words", "en", "a"),
            (7, "two WORDS", "de", "b"), (8, prose(3, 40) + " " + shared, "en", "a"),
            (9, shared + " " + prose(4, 60), "en", None), (10, prose(5, 5000), "en", "c"), (11, "é" * 3000, "fr", "c"),
            (12, prose(6, 10) + " " + shared + " " + shared, "en", "b"), (12, prose(7, 30), "en", "b"),
            (None, base, "en", "a"), (13, "x\x1cy\xa0z 1\x002", "en", "a"), (13, "x\x1cy\xa0z 1\x002", "en", "a")]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows in a table whose extra columns have names that operators might use themselves."""
    return spark.createDataFrame([(*r, None, "a", "b", "c", "d", "e") for r in odd_rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
