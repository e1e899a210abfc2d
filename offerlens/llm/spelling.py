"""Grouping spelling variants: words one edit apart, where the much more frequent one is taken as the right form.

Comparing all words isn't feasible, and neither is listing all strings one edit away
from each, as the alphabet has about 90 letters.  So letters are first mapped to a few symbols.
If two words are one edit apart, so are their reduced forms, or these are equal.
Each word therefore lists the whole one-edit neighbourhood of its reduced form and
meets there every word it can be near to.  The originals decide.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.hashing import mixed
from offerlens.session import materialize

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Most bits that tell which codes are in use (256 MB); bits in one of Spark's bitmaps.
MOST_BITS, _BITMAP = 1 << 31, 1 << 15
#: Distinct words a task counts before it passes them on.
BLOCK = 500_000


def word_frequencies(docs: DataFrame, least_length: int = 7, drop_one_in: int = 31, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """word and n for all words of at least ``least_length`` letters in the texts.

    A word is a run of Latin letters, with A-Z lower-cased.  As a stand-in for typing
    errors, one in ``drop_one_in`` distinct words of a document, chosen by a hash of the id and the
    word, loses a letter wherever it stands in that document; 0 leaves all words as they are.
    """
    letters = re.compile(r"[a-zÀ-ÿ]{%d,}" % least_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                # bytes.lower changes A-Z alone.
                runs = Counter(letters.findall((text.as_py() or "").encode("utf-8", "replace").lower().decode()))
                if drop_one_in:
                    start = zlib.crc32(f"{doc_id.as_py() or ''}:".encode())
                    for run in [r for r in runs if zlib.crc32(r.encode(), start) % drop_one_in == 0]:
                        at = zlib.crc32(run.encode(), start) % len(run)
                        total[run[:at] + run[at + 1:]] += runs.pop(run)
                total.update(runs)
                if len(total) >= BLOCK:
                    yield counted()
                    total.clear()
        yield counted()

    words = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), text_col).mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).filter(F.length("word") >= least_length)


def reduced_codes(words: list[str], symbols: int, neighbours: bool) -> np.ndarray:
    """A 64-bit code of the reduced form of each word, all of one length; one row per word.

    With ``neighbours`` a row has the codes of all strings at most one edit away from the
    reduced form.  The code is a polynomial in the symbols, so that an edit changes few terms.
    """
    length = len(words[0])
    points = np.array(words, f"U{length}").view(np.uint32).reshape(-1, length)
    reduced = mixed(points.astype(np.uint64)) % np.uint64(symbols) + np.uint64(1)
    powers = np.full(length + 1, _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.zeros((len(words), length + 1), np.uint64)
    np.cumsum(reduced * powers[:-1], axis=1, out=sums[:, 1:])
    whole = sums[:, -1:]
    if not neighbours:
        return mixed(whole)
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    found = [whole, sums[:, :-1] + (whole - sums[:, 1:]) * inverse]
    for symbol in np.arange(1, symbols + 1, dtype=np.uint64):
        found.append(whole + (symbol - reduced) * powers[:-1])
        found.append(sums + symbol * powers + (whole - sums) * _BASE)
    return mixed(np.concatenate(found, axis=1))


def _coded(words: DataFrame, symbols: int, filled: np.ndarray | None = None) -> DataFrame:
    """``words`` (word, n) with the code of the reduced form.

    Given the codes in use, as the bits ``filled``, there is a row for each code of the
    neighbourhood that falls on a set bit instead.
    """
    shared = None if filled is None else words.sparkSession.sparkContext.broadcast(filled)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(w.as_py()) for w in batch.column(0)])
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                for some in np.array_split(at, -(-len(at) * int(length) * symbols // BLOCK)):
                    codes = reduced_codes(batch.column(0).take(some).to_pylist(), symbols, shared is not None)
                    row, column = np.nonzero(np.ones(codes.shape, bool) if shared is None else _is_set(shared.value, codes))
                    found = codes[row, column]
                    order = np.lexsort((found, row))
                    row, found = row[order], found[order]
                    new = np.ones(len(row), bool)
                    new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
                    rows = pa.array(some[row[new]])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found[new].view(np.int64)), *(c.take(rows) for c in batch.columns)], ["code", "word", "n"])

    return words.mapInArrow(code, "code long, word string, n long")


def _is_set(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    place = codes >> np.uint64(64 - (8 * len(bits)).bit_length() + 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def codes_in_use(coded: DataFrame) -> np.ndarray:
    """A bit for each code that a word has, at the place that the code's first binary digits give.

    There are 16 to 32 bits a word, as long as that is at most :data:`MOST_BITS`.  Fuller bits
    let more codes through to the join and change no result.
    """
    digits = max(_BITMAP.bit_length(), min(MOST_BITS.bit_length() - 1, (16 * coded.count()).bit_length()))
    place = F.shiftrightunsigned("code", 64 - digits)
    maps = (coded.groupBy(F.floor(place / _BITMAP).alias("part"))
            .agg(F.bitmap_construct_agg(place % _BITMAP).alias("bits")))
    bits = np.zeros((1 << digits) // 8, np.uint8)
    for part, some in maps.toLocalIterator():
        bits[part * _BITMAP // 8:][:len(some)] = np.frombuffer(some, np.uint8)
    return bits


def near_words(words: DataFrame, symbols: int = 8) -> DataFrame:
    """word, n, near and near_n for each ordered pair of words exactly one inserted, deleted or replaced letter apart."""
    stored = materialize(_coded(words, symbols), "corpus", "reduced_words")
    listed = _coded(words, symbols, codes_in_use(stored))
    # The planner takes the neighbourhoods for as small as the words, so it mustn't choose to broadcast them.
    pairs = listed.hint("merge").join(stored.select("code", F.col("word").alias("near"), F.col("n").alias("near_n")), "code")
    return pairs.filter(F.levenshtein("word", "near", 1) == 1).drop("code")


def follow(forms: DataFrame) -> DataFrame:
    """word and root for each row of ``forms`` (word, form): where the forms of forms end.

    Every pass doubles the steps taken.  Forms must not lead in a circle.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        roots = materialize(roots, "corpus", "spelling_roots")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def group_spellings(docs: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10, drop_one_in: int = 31,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each word of the texts the more frequent word that it is probably a variant of.

    Words are those of :func:`word_frequencies` with at least ``least_count`` occurrences.
    A word's form is the most frequent word one edit away (ties: first in code-point order), if it
    is at least ``times`` as frequent; ``root`` is where following the forms ends, the word itself if it has none.

    Returns word, form, root, n, n_near (words one edit away) and form_n.  A NULL text
    has no words, a NULL id counts as empty text, and no words give an empty result.
    """
    counts = word_frequencies(docs, least_length, drop_one_in, id_col, text_col)
    words = materialize(counts.filter(F.col("n") >= least_count), "corpus", "spelling_words")
    best = F.min(F.struct((-F.col("near_n")).alias("falling"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    accepted = -F.col("best.falling") >= times * F.col("n")
    formed = materialize(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(accepted, F.col("best.near")).alias("form"),
            F.when(accepted, -F.col("best.falling")).alias("form_n")), "corpus", "spelling_forms")
    roots = follow(formed.filter("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                                     "n", "n_near", "form_n")
