"""Importance resampling: drawing the documents whose n-grams are those of a target text collection.

Runs of words are hashed into buckets, and each bucket's gain is the logarithm of how
much more frequent it is in the target than in the documents.  A document's weight is
the sum of its gains.  Adding Gumbel noise to the weights and taking the highest sums
draws without replacement, in proportion to the exponentials of the weights.

Texts are handled a batch at a time.  :class:`NGramTable` interns the n-grams of a batch,
so that each distinct one is bucketed once and its occurrences share one slot.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from offerlens.functions.ranking import row_numbers
from offerlens.llm.hashing import word_bounds
from offerlens.session import materialize

#: Letters, digits and all characters beyond ASCII belong to words, once A-Z are lower-cased.
_IN_WORD = np.array([b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A for b in range(256)])
#: Bytes of text whose n-grams are interned together.
BLOCK = 1 << 22


@dataclass(frozen=True)
class Features:
    """Runs of 1 to ``longest`` words, hashed into ``buckets``."""

    longest: int = 1
    buckets: int = 10_000


class NGramTable:
    """An open-addressed hash table over the n-grams of one block of text.

    A slot stands for one distinct n-gram and stores its bucket and its count.  The
    xxHash64 of an n-gram says where to look; that two n-grams are equal is decided
    by their bytes.
    """

    def __init__(self, text: bytes, starts: np.ndarray, ends: np.ndarray, buckets: int):
        padded = np.frombuffer(text + bytes(8), np.uint8)
        # Eight bytes from every position on, so that n-grams are compared in steps of eight.
        self._eights = np.lib.stride_tricks.as_strided(padded, (len(text) + 1, 8), (1, 1))
        self._starts, self._sizes = starts, ends - starts
        self._keys = np.fromiter((xxh64_intdigest(text[a:b]) for a, b in zip(starts.tolist(), ends.tolist())),
                                 np.uint64, len(starts))
        capacity = 1 << max(4, (2 * len(starts)).bit_length())
        first = np.full(capacity, -1)
        self.slots = self._intern(first)
        self.count = np.bincount(self.slots, minlength=capacity)
        self.bucket = np.zeros(capacity, np.int64)
        for slot in np.flatnonzero(self.count).tolist():
            at = first[slot]
            self.bucket[slot] = zlib.crc32(text[starts[at]:ends[at]]) % buckets

    def _intern(self, first: np.ndarray) -> np.ndarray:
        """The slot of each occurrence; ``first`` receives the occurrence that took each slot.

        All occurrences probe at once.  Of those that find the same free slot one
        takes it; those that differ from its owner go on to the next slot.
        """
        mask = np.uint64(len(first) - 1)
        slots = (self._keys & mask).astype(np.int64)
        waiting = np.arange(len(slots))
        while len(waiting):
            at = slots[waiting]
            free = first[at] < 0
            first[at[free]] = waiting[free]
            waiting = waiting[~self._equal(first[at], waiting)]
            slots[waiting] = (slots[waiting] + 1) & int(mask)
        return slots

    def _equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        same = (self._keys[a] == self._keys[b]) & (self._sizes[a] == self._sizes[b])
        open_pairs, step = np.flatnonzero(same & (a != b)), 0
        while len(open_pairs):
            x, y = a[open_pairs], b[open_pairs]
            left = self._sizes[x] - step
            differs = self._eights[self._starts[x] + step] != self._eights[self._starts[y] + step]
            unequal = (differs & (np.arange(8) < left[:, None])).any(1)
            same[open_pairs[unequal]] = False
            step += 8
            open_pairs = open_pairs[~unequal & (left > 8)]
        return same


def ngrams(texts: list[str | None], longest: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' words, each followed by a blank, and the start, end and text number of every run of words."""
    data = b"\n".join((t or "").encode("utf-8", "replace") for t in texts).lower()
    starts, ends = word_bounds(data, _IN_WORD)
    breaks = np.cumsum([len((t or "").encode("utf-8", "replace")) + 1 for t in texts])
    owner = np.searchsorted(breaks, starts, side="right")
    raw = np.frombuffer(data + b"\n", np.uint8).copy()
    raw[ends] = 0x20
    keep = _IN_WORD[raw]
    keep[ends] = True
    sizes = ends - starts
    new_ends = np.cumsum(sizes + 1) - 1
    new_starts = new_ends - sizes
    runs = []
    for n in range(1, longest + 1):
        if len(starts) >= n:
            whole = owner[:len(owner) - n + 1] == owner[n - 1:]
            runs.append((new_starts[:len(starts) - n + 1][whole], new_ends[n - 1:][whole], owner[n - 1:][whole]))
    if not runs:
        return b"", *[np.zeros(0, np.int64)] * 3
    return raw[keep].tobytes(), *(np.concatenate(part) for part in zip(*runs, strict=True))


def _blocks(column: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """The texts of a column in blocks of about :data:`BLOCK` characters, with the place of the first."""
    block, size, first = [], 0, 0
    for i, text in enumerate(column):
        block.append(text.as_py())
        size += len(block[-1] or "")
        if size >= BLOCK:
            yield first, block
            block, size, first = [], 0, i + 1
    if block:
        yield first, block


def bucket_counts(docs: DataFrame, features: Features, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for _, texts in _blocks(batch.column(0)):
                table = NGramTable(*ngrams(texts, features.longest)[:3], features.buckets)
                total += np.bincount(table.bucket, table.count, features.buckets).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["bucket", "n"])

    counted = docs.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(features.buckets, np.int64)
    for bucket, n in counted.collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source, each count raised by 1."""
    n, m = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * n / ((s + 1) * m)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)])


def importance_weights(docs: DataFrame, gains: np.ndarray, features: Features, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` but for the text, with n_words, n_features and weight of each text."""
    others = [c for c in docs.columns if c != text_col]
    selected = docs.select(*others, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _blocks(batch.column(len(others))):
                text, starts, ends, owner = ngrams(texts, features.longest)
                table = NGramTable(text, starts, ends, features.buckets)
                gain = shared.value[table.bucket][table.slots]
                n = np.bincount(owner, minlength=len(texts))
                # Runs of one word come first, one for each word.
                words = np.bincount(owner[:text.count(b" ")], minlength=len(texts))
                weight = np.zeros(len(texts), np.int64)
                np.add.at(weight, owner, gain)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, len(texts)).columns[:-1], *map(pa.array, (words, n, weight))],
                    [*others, "n_words", "n_features", "weight"])

    kept = "".join(f"`{c}` {selected.schema[c].dataType.simpleString()}, " for c in others)
    return selected.mapInArrow(weigh, f"{kept}n_words long, n_features long, weight long")


def gumbel_noise(id_col: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on the seed and the id alone."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 2.0**32)))


def importance_resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
                        features: Features = Features(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, by likeness to the texts of ``target``.

    Returns one row per document: the id column, n_features, weight, score and rank.
    The drawn ones are ranked from 1 by falling score, ties by rising id; the others'
    rank is NULL.  A NULL or empty text has no features and weight 0.  A NULL id
    draws its noise as empty text and comes first among ties.  Rows that repeat an id
    are scored and ranked each by itself.  An empty table gives an empty result.

    The driver holds one number per bucket.  Ranking sorts ids and scores in ranges.
    """
    gains = bucket_gains(bucket_counts(docs, features, text_col), bucket_counts(target, features, text_col))
    weighed = importance_weights(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), gains, features)
    scored = materialize(weighed.select(
        "*", (F.col("weight") + gumbel_noise(F.col("id"), seed)).alias("score"),
        F.monotonically_increasing_id().alias("row")), "corpus", "importance_scores")
    eligible = scored.filter(F.col("n_words") >= least_words)
    drawn = eligible.count() * percent // 100
    ranked = row_numbers(eligible.select("id", "row", (-F.col("score")).alias("falling")), ["falling", "id", "row"],
                         name="rank").filter(F.col("rank") <= drawn)
    return (scored.join(ranked.select("row", "rank"), "row", "left")
            .select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank"))
